"""Pack documents into fixed-length training sequences of related texts.

Implements retrieval-based packing (Zhao et al., 2024, "Analysing the Impact of Sequence Composition
on Language Model Pre-Training"):

1. Compute the document frequency of each term in a single scan.
2. Assign documents to roughly equal-sized shards by the MinHash of their words, so documents with
   more words in common are more likely to share a shard. A frequent MinHash spans many shards.
3. Look up each document's rarest words in a global index, since any document may become a seed.
   Colocate the document and its best match in one shard.
4. Build a BM25 index per shard. The first document in a sequence is its seed, and the unused
   documents that score highest against it fill the sequence. A document that overflows is split,
   and its remainder starts the next sequence.

Texts are shuffled twice: to join with their shard assignment and to repartition by shard. Only the
last sequence of a shard needs padding.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddwood.llm.batches import (
    Batches,
    rebatch_by_cost,
    apply_in_chunks,
    lengths_to_offsets,
    sum_over_partitions,
    text_cost,
    to_binary,
)
from oddwood.llm.bm25 import NUM_TERMS, Bm25Index, TermStatistics, term_counts
from oddwood.llm.rare_words import select_rarest_words, group_related_documents
from oddwood.llm.tokens import ENCODE_BYTES, Encoder
from oddwood.llm.words import PUNCTUATION_TABLE, hash_words
from oddwood.plans.bounded import HotKeys
from oddwood.plans.evaluation import get_parallelism
from oddwood.plans.scratch import Workspace, stage

SHARD_BYTES = 2**22

PIECE_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT, "
    "offset BIGINT, ids BINARY"
)

_DOC_SUMMARY_SCHEMA = "doc BIGINT, shard BIGINT, bytes BIGINT, words ARRAY<BIGINT>"
_NUM_TOPICS = 2**16
_HASH_BYTES = 2**19
_TASK_BYTES = 2**28


def pack_by_retrieval(
    docs: DataFrame,
    encoder: Encoder,
    seq_len: int = 4096,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Split documents into pieces and pack them into sequences of at most `seq_len` tokens.

    Each piece holds `length` tokens, beginning at `start`, of a document with `doc_tokens` tokens.
    It is placed at `offset` in sequence `sequence_id`. Sequence IDs are unique but not consecutive.
    `ids` holds the token IDs as little-endian uint32 bytes. Every token belongs to exactly one
    piece, and the result is independent of input partitioning.

    Every row is treated as a document, including duplicates and rows with a null ID. Null or empty
    text encodes to just the end token, and long texts span several sequences. Score ties are broken
    by the smaller `doc_id`. Empty input returns no rows. Other columns are ignored.
    """
    if seq_len < 1:
        raise ValueError("a window must hold at least one id")
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    doc_freqs, topic_bytes, totals = _parts(
        sum_over_partitions(texts.select("text"), _count_terms)
    )
    stats_bc = spark.sparkContext.broadcast(
        vars(TermStatistics.from_counts(doc_freqs, *totals))
    )
    topic_offsets_bc = spark.sparkContext.broadcast(lengths_to_offsets(topic_bytes))
    doc_freqs_bc = spark.sparkContext.broadcast(doc_freqs)

    def summarize_docs(batches: Batches) -> Batches:
        """Yield each document's initial shard, byte size and rarest words.

        Topics occupy consecutive byte ranges. A pseudorandom offset within the range of the
        document's topic determines its shard.
        """
        starts = topic_offsets_bc.value
        for batch in rebatch_by_cost(batches, _HASH_BYTES):
            words, offsets = _hash_words(batch["text"])
            topics = _compute_topic_hashes(words, offsets)
            positions = batch["doc"].to_numpy() % np.maximum(
                starts[topics + 1] - starts[topics], 1
            )
            rare_words, rare_offsets = select_rarest_words(
                words, offsets, doc_freqs_bc.value
            )
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "shard": (starts[topics] + positions) // shard_bytes,
                    "bytes": text_cost(batch),
                    "words": pa.ListArray.from_arrays(
                        rare_offsets, rare_words.view(np.int64)
                    ),
                }
            )

    def pack_shards(batches: Batches) -> Batches:
        # Duplicate rows can make a shard oversized. It is then indexed and packed in chunks.
        term_stats = TermStatistics(**stats_bc.value)
        next_sequence_id = 0
        for shard in rebatch_by_cost(batches, 2 * shard_bytes, key="shard"):
            next_sequence_id = max(next_sequence_id, shard["shard"][0].as_py() << 32)
            pieces = _pack_shard(shard, encoder, term_stats, seq_len, next_sequence_id)
            next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
            yield pieces

    keyed_docs = texts.withColumn("doc", F.xxhash64("doc_id", "text"))
    with Workspace(spark) as workspace:
        summaries = keyed_docs.select("doc", "text").mapInArrow(
            summarize_docs, _DOC_SUMMARY_SCHEMA
        )
        doc_shards = stage(
            _colocate_groups(summaries, int(totals[0]), shard_bytes, workspace)
        )
    num_partitions = max(get_parallelism(spark), int(topic_bytes.sum()) // _TASK_BYTES)
    return (
        keyed_docs.join(doc_shards.hint("shuffle_hash"), "doc")
        .repartitionById(num_partitions, (F.col("shard") % num_partitions).cast("int"))
        .sortWithinPartitions("shard", "doc_id", "doc")
        .mapInArrow(pack_shards, PIECE_SCHEMA)
    )


def _colocate_groups(
    summaries: DataFrame, num_docs: int, shard_bytes: int, workspace: Workspace
) -> DataFrame:
    """Return `(doc, shard)`, reassigning each group of related documents to one member's shard.

    Groups larger than `shard_bytes`, such as many duplicates of one text, keep their MinHash-based
    assignments.
    """
    docs = workspace.stage(
        summaries.groupBy("doc").agg(
            *(F.min(name).alias(name) for name in ("shard", "words")),
            F.sum("bytes").alias("bytes")
        )
    )
    groups = group_related_documents(docs, num_docs, workspace)
    members = workspace.stage(docs.drop("words").join(groups, "doc"))
    target_shards = members.groupBy("group").agg(
        F.max(F.when(F.col("doc") == F.col("group"), F.col("shard"))).alias("meeting"),
        F.sum("bytes").alias("group_bytes"),
    )
    target_shards = workspace.stage(
        target_shards.filter(F.col("group_bytes") <= shard_bytes)
    )
    reassignments = HotKeys(members, ["group"], workspace, num_docs).join(
        members, target_shards
    )
    assigned_docs = docs.join(reassignments.select("doc", "meeting"), "doc", "left")
    return assigned_docs.select("doc", F.coalesce("meeting", "shard").alias("shard"))


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return hash_words(texts, PUNCTUATION_TABLE)


def _parts(counts: np.ndarray) -> list[np.ndarray]:
    """Split `counts` into views: document frequencies, bytes per topic and document/word totals."""
    return np.split(counts, [NUM_TERMS, NUM_TERMS + _NUM_TOPICS])


def _count_terms(batches: Batches) -> np.ndarray:
    counts = np.zeros(NUM_TERMS + _NUM_TOPICS + 2, np.int64)
    doc_freqs, topic_bytes, totals = _parts(counts)
    for batch in rebatch_by_cost(batches, _HASH_BYTES):
        words, offsets = _hash_words(batch["text"])
        np.add.at(doc_freqs, term_counts(words, offsets)[1], 1)
        np.add.at(topic_bytes, _compute_topic_hashes(words, offsets), text_cost(batch))
        totals += (len(batch), len(words))
    return counts


def _compute_topic_hashes(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a truncated MinHash of each document's words, or 0 if it has no words."""
    topics = np.zeros(len(offsets) - 1, np.int64)
    non_empty = np.flatnonzero(np.diff(offsets))
    topics[non_empty] = np.minimum.reduceat(words, offsets[non_empty]) % _NUM_TOPICS
    return topics


def _retrieval_order(index: Bm25Index, lengths: list[int], seq_len: int) -> list[int]:
    """Return a shard's document indices in packing order, chosen greedily by BM25 score."""
    order, used = [], np.zeros(index.num_docs, bool)

    def append_doc(doc_idx: int) -> int:
        order.append(doc_idx)
        used[doc_idx] = True
        return lengths[doc_idx]

    num_tokens = 0
    while len(order) < index.num_docs:
        if num_tokens == 0:
            num_tokens = append_doc(used.argmin())
        else:
            scores = np.where(used, -1, index.scores(seed=order[-1]))
            while num_tokens < seq_len and len(order) < index.num_docs:
                num_tokens += append_doc(scores.argmax())
                scores[order[-1]] = -1
        num_tokens %= seq_len
    return order


def _pack_shard(
    shard: pa.RecordBatch,
    encoder: Encoder,
    term_stats: TermStatistics,
    seq_len: int,
    first_sequence_id: int,
) -> pa.RecordBatch:
    """Concatenate a shard's documents in retrieval order and split every `seq_len` tokens."""
    index = Bm25Index(
        *apply_in_chunks(_hash_words, shard["text"], _HASH_BYTES), term_stats
    )
    token_ids, token_offsets = apply_in_chunks(
        encoder.encode, shard["text"], ENCODE_BYTES
    )
    lengths = np.diff(token_offsets)
    tokens_by_doc = np.split(token_ids, token_offsets[1:-1])
    order = np.array(_retrieval_order(index, lengths.tolist(), seq_len))

    doc_starts = lengths_to_offsets(lengths[order])
    boundaries = np.union1d(doc_starts, np.arange(0, len(token_ids), seq_len))
    doc_positions = np.searchsorted(doc_starts, boundaries[:-1], side="right") - 1
    return pa.record_batch(
        {
            "doc_id": shard["doc_id"].take(order[doc_positions]),
            "start": boundaries[:-1] - doc_starts[doc_positions],
            "length": np.diff(boundaries),
            "doc_tokens": lengths[order[doc_positions]],
            "sequence_id": first_sequence_id + boundaries[:-1] // seq_len,
            "offset": boundaries[:-1] % seq_len,
            "ids": to_binary(
                np.concatenate([tokens_by_doc[i] for i in order]), boundaries
            ),
        }
    )
