"""Language identification using averaged subword embeddings and a linear softmax classifier.

The model follows Joulin et al. (2017), "Bag of Tricks for Efficient Text Classification". Subwords
are byte n-grams of length two to four within a word and its surrounding spaces, hashed into a fixed
number of buckets. The model is trained by stochastic gradient descent on a bounded sample, and then
labels whole texts in one scan without a shuffle.

Held-out examples calibrate the two rejection criteria: low confidence in the predicted language,
and low subword coverage (too few subwords seen in training, as with an unknown script).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddwood.functions.draws import DEFAULT_SEED, uniform
from oddwood.llm.batches import (
    rebatch_by_cost,
    limit_arrow_batch_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    to_binary,
)
from oddwood.llm.expressions import pack_row, unpack_row
from oddwood.llm.words import (
    NON_LETTER_TABLE,
    SPACE_BYTE,
    normalize_texts,
    sliding_int_view,
)
from oddwood.plans.bounded import prepare_lookup_table
from oddwood.plans.scratch import Workspace

UNDETERMINED = "und"

_BUCKET_BITS = 18
_NO_SUBWORD = 0
# Knuth's multiplier for hashing 32-bit integers.
_MULTIPLIER = np.uint32(2654435761)
_FIXED_POINT = 2**16
_WINDOW_BYTES = 2**14
_PREDICT_BYTES = 2**21
_PASSAGE_BYTES = (8, 400)
_PASSAGES_PER_BATCH = 2000
_CALIBRATE_EVERY = 5
# Unlike an embedding, the output layer is updated on every step, so it uses a lower learning rate.
_OUTPUT_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. `max_examples` and `max_bytes` bound sample size and memory use."""

    max_examples: int = 4000
    max_bytes: int = 2**25
    steps: int = 30_000
    learning_rate: float = 2.0
    max_dimensions: int = 16
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    `table` has one row per hash bucket: a fixed-point embedding, a seen-in-training flag, and a
    constant 1 for counting subwords. Integer sums are order-independent, so a text gets exactly the
    same score in any batch.
    """

    languages: tuple[str, ...]
    table: np.ndarray
    output: np.ndarray
    temperature: float = 1.0
    min_familiarity: float = 0.0

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's logits and coverage, the fraction of its subwords seen in training."""
        content, offsets = normalize_texts(texts, NON_LETTER_TABLE)
        totals = np.zeros((len(texts), self.table.shape[1]), np.int64)
        for start in range(0, offsets[-1], _WINDOW_BYTES):
            end = min(start + _WINDOW_BYTES, offsets[-1])
            rows = sum(
                self.table.take(buckets, axis=0)
                for buckets in _hash_subwords(content, start, end)
            )
            first = offsets.searchsorted(start, side="right") - 1
            last = offsets.searchsorted(end)
            text_starts = np.maximum(offsets[first:last] - start, 0)
            totals[first:last] += np.add.reduceat(rows, text_starts, dtype=np.int64)
        means = totals / np.maximum(totals[:, -1:], 1)
        logits = (means[:, :-2, None] / _FIXED_POINT * self.output).sum(axis=1)
        return logits, means[:, -2]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's top `language`, its probability, and a coverage flag (`familiar`)."""
        logits, coverage = self.evidence(texts)
        probabilities = _softmax(logits / self.temperature)
        columns = [
            pa.array(self.languages).take(probabilities.argmax(axis=1)),
            probabilities.max(axis=1),
            coverage >= self.min_familiarity,
        ]
        return pa.StructArray.from_arrays(columns, ["language", "score", "familiar"])


def train_language_model(
    examples: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageModel | None:
    """Train a classifier on `text` and `lang`. Return None if no row has both a label and a letter.

    Texts are deduplicated, and the sample is roughly balanced across languages. The same rows and
    seed produce the same model regardless of partitioning.
    """
    sample = _sample_examples(examples, settings)
    if not len(sample):
        return None
    texts = sample["text"].combine_chunks()
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    index_in_language = np.arange(len(labels)) - np.searchsorted(labels, labels)
    held_out = index_in_language % _CALIBRATE_EVERY == _CALIBRATE_EVERY - 1

    rng = np.random.default_rng(settings.seed)
    table, output = _train_sgd(
        texts.filter(~held_out), labels[~held_out], settings, rng
    )
    model = LanguageModel(tuple(languages), table, output)
    if not held_out.any():
        return model
    return _calibrate(model, texts.filter(held_out), labels[held_out], rng)


def identify_languages(
    docs: DataFrame, model: LanguageModel | None, min_score: float = 0.5
) -> DataFrame:
    """Add `lang_pred`, its calibrated probability `score`, and `rejected`, based only on `text`.

    A text is rejected if its subword coverage is too low or it scores below `min_score`, which by
    default means its label is more likely wrong than right. Rejected texts still get their top
    language, with ties broken by name. A text that is null or has no letters is `UNDETERMINED`,
    scores 0 and is rejected. Without a model all texts are undetermined, but those with a letter
    are not rejected. All rows are preserved, including duplicates, and existing columns with these
    three names are replaced.
    """
    rows = pack_row(docs, text=F.col("text"), lettered=_has_letter())
    has_letter = F.col("lettered")
    language = UNDETERMINED
    score = 0.0
    accepted = F.lit(True)
    if model is not None:
        rows = rows.withColumn("guess", _predict_language(docs.sparkSession, model))
        language = F.col("guess.language")
        score = F.col("guess.score")
        accepted = F.col("guess.familiar") & (score >= min_score)
    output_columns = {
        "lang_pred": F.when(has_letter, language).otherwise(UNDETERMINED),
        "score": F.when(has_letter, score).otherwise(0.0),
        "rejected": ~(has_letter & accepted),
    }
    return unpack_row(rows, output_columns)


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    limit_arrow_batch_bytes(spark)
    broadcast_fields = spark.sparkContext.broadcast(vars(model))

    @F.arrow_udf("language STRING, score DOUBLE, familiar BOOLEAN")
    def predict_udf(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        executor_model = LanguageModel(**broadcast_fields.value)
        batches = (pa.record_batch({"text": texts}) for texts in text_arrays)
        for batch in rebatch_by_cost(batches, _PREDICT_BYTES):
            yield executor_model.predict(batch["text"])

    # Mark as nondeterministic so that a filter on the result does not evaluate the UDF twice.
    return predict_udf.asNondeterministic()("text")


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _sample_examples(examples: DataFrame, settings: TrainingSettings) -> pa.Table:
    """Sample whole labelled texts, sorted by language. Skip texts over 1/16 of `max_bytes`."""
    labelled = examples.select(
        F.col("lang").cast("string"),
        "text",
        uniform(settings.seed, "language", "text").alias("draw"),
        F.octet_length("text").alias("bytes"),
    ).filter(F.col("lang").isNotNull() & (F.col("bytes") <= settings.max_bytes // 16))

    with Workspace(examples.sparkSession) as workspace:
        candidates = workspace.stage(
            labelled.filter(_has_letter()).drop("text").distinct()
        )
        counts = prepare_lookup_table(candidates.groupBy("lang").count(), workspace)
        sort_keys = [F.col("draw") * F.col("count"), F.col("lang")]
        sampled_keys = (
            candidates.join(counts, "lang")
            .orderBy(*sort_keys)
            .limit(settings.max_examples)
            .withColumn("spent", F.sum("bytes").over(Window.orderBy(*sort_keys)))
            .filter(F.col("spent") <= settings.max_bytes)
        )
        sample = (
            labelled.join(F.broadcast(sampled_keys), ["lang", "draw"], "semi")
            .distinct()
            .toArrow()
        )
    return sample.sort_by([("lang", "ascending"), ("draw", "ascending")])


def _hash_subwords(content: np.ndarray, start: int, end: int) -> list[np.ndarray]:
    """Return the hash buckets of the within-word 2-, 3- and 4-byte n-grams at each position."""
    ngrams = sliding_int_view(content, "<u4")[start:end].copy()
    is_letter = content[start : end + 2] != SPACE_BYTE
    first = is_letter[:-2]
    second = is_letter[1:-1]
    third = is_letter[2:]
    within_word = {0xFFFF: first | second, 0xFFFFFF: second, 0xFFFFFFFF: second & third}
    return [
        (((ngrams & mask) * _MULTIPLIER >> 32 - _BUCKET_BITS) + 1) * valid
        for mask, valid in within_word.items()
    ]


def _sample_passages(
    normalized: tuple[np.ndarray, np.ndarray], count: int, rng: np.random.Generator
) -> tuple[pa.Array, np.ndarray]:
    """Return random passages of log-uniform length, and the index of each one's source text."""
    content, offsets = normalized
    text_ids = rng.integers(len(offsets) - 1, size=count)
    text_lengths = np.diff(offsets)[text_ids]
    target_lengths = np.exp(rng.uniform(*np.log(_PASSAGE_BYTES), size=count)).astype(
        np.int64
    )
    lengths = np.minimum(target_lengths, text_lengths)
    starts = offsets[text_ids] + rng.integers(text_lengths - lengths + 1)
    return (
        to_binary(content[ranges(starts, lengths)], lengths_to_offsets(lengths)),
        text_ids,
    )


def _iter_subword_bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Iterate over each text's distinct subword buckets and their relative frequencies."""
    content, offsets = normalize_texts(texts, NON_LETTER_TABLE)
    buckets = np.stack(_hash_subwords(content, 0, offsets[-1]))
    keys = (offsets_to_segment_ids(offsets) << 32 | buckets)[buckets != _NO_SUBWORD]
    keys, counts = np.unique(keys, return_counts=True)
    freqs = (counts / np.bincount(keys >> 32, counts)[keys >> 32]).astype(np.float32)
    boundaries = np.searchsorted(keys >> 32, np.arange(1, len(texts)))
    return zip(np.split(keys & 0xFFFFFFFF, boundaries), np.split(freqs, boundaries))


def _train_sgd(
    texts: pa.Array,
    labels: np.ndarray,
    settings: TrainingSettings,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Run one SGD step per passage, with a learning rate that decays linearly to zero."""
    num_languages = labels.max() + 1
    dimensions = min(settings.max_dimensions, num_languages)
    embeddings = np.zeros((2**_BUCKET_BITS + 1, dimensions), np.float32)
    seen = np.zeros(len(embeddings), bool)
    orthonormal_basis, _ = np.linalg.qr(
        rng.standard_normal((num_languages, dimensions))
    )
    output = orthonormal_basis.T.astype(np.float32)

    normalized = normalize_texts(texts, NON_LETTER_TABLE)
    lr_schedule = np.linspace(
        settings.learning_rate, 0, settings.steps, False, dtype=np.float32
    )
    for start in range(0, settings.steps, _PASSAGES_PER_BATCH):
        passages, text_ids = _sample_passages(normalized, _PASSAGES_PER_BATCH, rng)
        for (buckets, freqs), label, lr in zip(
            _iter_subword_bags(passages), labels[text_ids], lr_schedule[start:]
        ):
            vectors = embeddings.take(buckets, axis=0)
            mean = freqs @ vectors
            error = -lr * _softmax(mean @ output)
            error[label] += lr
            embeddings[buckets] = vectors + freqs[:, None] * (output @ error)
            output += mean[:, None] * error * _OUTPUT_LEARNING_RATE
            seen[buckets] = True

    is_subword = np.arange(len(embeddings)) != _NO_SUBWORD
    table = np.column_stack([np.rint(embeddings * _FIXED_POINT), seen, is_subword])
    return table.astype(np.int32), output


def _calibrate(
    model: LanguageModel, texts: pa.Array, labels: np.ndarray, rng: np.random.Generator
) -> LanguageModel:
    """Fit the temperature, and set the minimum coverage to half the held-out 1st percentile.

    Whole texts are rarely misclassified, so passages are added to provide low-confidence examples.
    """
    passages, text_ids = _sample_passages(
        normalize_texts(texts, NON_LETTER_TABLE), _PASSAGES_PER_BATCH, rng
    )
    text_logits, coverage = model.evidence(texts)
    logits = np.vstack([text_logits, model.evidence(passages)[0]])
    label_indices = np.arange(len(logits)), np.append(labels, labels[text_ids])
    temperature = max(
        np.geomspace(1 / 16, 16, 65),
        key=lambda candidate: np.log(
            _softmax(logits / candidate)[label_indices] + 1e-12
        ).sum(),
    )
    min_coverage = np.quantile(coverage, 0.01) / 2
    return replace(
        model, temperature=float(temperature), min_familiarity=float(min_coverage)
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
