"""Finding and redacting personal data by weak supervision, with built-in functions only.

No text has to be labelled by hand (Ratner et al., 2016, "Data Programming"):

1. Broad patterns propose spans, and the labelers of `pii_labelers` vote on each.
2. Expectation-maximisation estimates from their agreement how often each labeler is right.
3. The votes, weighted by that, give soft labels on which a logistic classifier is trained.

Learning covers every span of the corpus, but needs only the count of each combination of kind,
votes and traits. Their number is bounded, so the corpus is read once to learn and once to apply,
and no text is ever shuffled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddwood.functions.lists import let, record
from oddwood.llm.expressions import substrings, prefix_totals
from oddwood.llm.pii_labelers import KINDS, LABELERS, SPAN_FEATURES, find_candidates
from oddwood.plans.evaluation import with_pushdown_barrier
from oddwood.plans.scratch import checkpoint

# Before any evidence a labeler counts as right in 8 of 10 votes, and it always beats a coin.
_PRIOR_RIGHT, _PRIOR_VOTES = 8, 10
_RELIABILITY_RANGE = (0.55, 0.98)
# The log-odds of a span on which no labeler has an opinion.
_UNSUPPORTED_LOG_ODDS = -3.0
_SHRINKAGE = 0.1
_MAX_STEPS = 25
_TOLERANCE = 5e-3


@dataclass(frozen=True)
class SpanClassifier:
    """What was learnt: how often each labeler is right, and the weights of the final classifier."""

    reliabilities: dict[str, float]
    weights: Sequence[float]
    min_probability: float = 0.6

    def spans(self, text: Column) -> Column:
        """The personal data in `text`, as a list of `(kind, start, end, certain, probability)`.

        Positions are code points, the end excluded, and spans are ordered by start and then as in
        `KINDS`. Well-formed emails, IP addresses, card and phone numbers are `certain` and always
        reported. A malformed one that the classifier accepts has a kind such as `card_like`.
        Spans of different kinds may overlap. A null text has no spans.
        """
        names = F.array(*(F.lit(kind.name) for kind in KINDS))
        doubtful = F.array(
            *(F.lit(kind.name + "_like" * kind.certain) for kind in KINDS)
        )

        def judge(span: Column) -> Column:
            return record(
                kind=F.when(span["certain"], names).otherwise(doubtful)[span["kind"]],
                start=span["start"],
                end=span["end"],
                certain=span["certain"],
                probability=_sigmoid(_dot(_features(span), self.weights)),
            )

        def is_personal(span: Column) -> Column:
            return span["certain"] | (span["probability"] >= self.min_probability)

        proposed = F.sort_array(find_candidates(F.coalesce(text, F.lit(""))))
        return F.filter(F.transform(proposed, judge), is_personal)


def train_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Learn from all texts of `docs`. Without any candidate, the labelers count equally."""
    spans = docs.select(F.inline(find_candidates(F.coalesce("text", F.lit("")))))
    counts = checkpoint(spans.groupBy("kind", "votes", "traits").count().repartition(1))
    counts = counts.coalesce(1).select(
        F.struct("kind", "votes", "traits").alias("span"), "count"
    )
    reliabilities = estimate_reliabilities(
        counts.select("span.votes", "count"), len(LABELERS)
    )

    votes = F.col("span.votes")
    vote_weights = [*map(_log_odds, reliabilities)]
    voted_on = F.exists(votes, lambda vote: vote != 0)
    label = _sigmoid(
        F.when(voted_on, _dot(votes, vote_weights)).otherwise(_UNSUPPORTED_LOG_ODDS)
    )
    examples = counts.withColumns(
        {"features": _features(F.col("span")), "label": label}
    )
    start = [0.0, *vote_weights] * len(KINDS) + [0.0] * len(SPAN_FEATURES)
    return SpanClassifier(
        dict(zip(LABELERS, reliabilities)), _fit_logistic(examples, start)
    )


def find_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """`(doc_id, spans)` for every row, repeated or not; see `SpanClassifier.spans`."""
    return docs.select(
        "doc_id", with_pushdown_barrier(classifier.spans(F.col("text"))).alias("spans")
    )


def redact_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace each span in `text` by its kind, as in `[EMAIL]`, and keep all rows and columns.

    Overlapping spans become one, named after the first. Texts without spans, null ones included,
    stay exactly as they are.
    """
    text = F.col("text")

    def rewrite(spans: Column, covered: Column) -> Column:
        def gap(span: Column, start: Column) -> Column:
            mark = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return record(start=start, end=span["start"], mark=mark)

        def join(gaps: Column) -> Column:
            marked = F.zip_with(
                substrings(text, gaps), gaps["mark"], lambda a, b: F.concat(a, b)
            )
            return F.array_join(marked, "")

        gaps = F.filter(
            F.zip_with(spans, covered, gap), lambda it: it["start"] <= it["end"]
        )
        return F.concat(
            let(gaps, join), F.substr(text, F.array_max(spans["end"]).cast("int") + 1)
        )

    def redact(spans: Column) -> Column:
        rewritten = rewrite(spans, prefix_totals(spans["end"], F.greatest))
        return F.when(F.size(spans) > 0, rewritten).otherwise(text)

    return docs.withColumn(
        "text", with_pushdown_barrier(let(classifier.spans(text), redact))
    )


def estimate_reliabilities(counts: DataFrame, num_labelers: int) -> list[float]:
    """How often each labeler is right when it votes, from a table of `(votes, count)`.

    Labelers are taken to err independently. A step computes from the current reliabilities how
    likely each vote is to be right, and takes the mean of that as the new reliability.
    """
    reliabilities = [_PRIOR_RIGHT / _PRIOR_VOTES] * num_labelers
    for _ in range(_MAX_STEPS):
        evidence = _dot(F.col("votes"), [*map(_log_odds, reliabilities)]).alias(
            "evidence"
        )
        right = F.sum(F.col("count") * _sigmoid(F.col("vote") * F.col("evidence")))
        estimates = dict(
            counts.select(
                "count", evidence, F.posexplode("votes").alias("labeler", "vote")
            )
            .filter(F.col("vote") != 0)
            .groupBy("labeler")
            .agg((right + _PRIOR_RIGHT) / (F.sum("count") + _PRIOR_VOTES))
            .collect()
        )
        updated = [
            estimates.get(labeler, old) for labeler, old in enumerate(reliabilities)
        ]
        before, reliabilities = (
            reliabilities,
            np.clip(updated, *_RELIABILITY_RANGE).tolist(),
        )
        if math.dist(before, reliabilities) < _TOLERANCE:
            break
    return reliabilities


def _fit_logistic(examples: DataFrame, start: list[float]) -> list[float]:
    """Newton's method on `(features, label, count)`, with weights shrunk towards `start`."""
    weights = np.array(start)
    for _ in range(_MAX_STEPS):
        predicted = _sigmoid(_dot(F.col("features"), weights.tolist()))
        sums = (
            examples.select(
                "features",
                (F.col("count") * (predicted - F.col("label"))).alias("error"),
                (F.col("count") * predicted * (1 - predicted)).alias("slope"),
                F.posexplode("features").alias("row", "x"),
            )
            .select("*", F.posexplode("features").alias("column", "y"))
            .filter("x != 0 AND y != 0")
            .groupBy("row", "column")
            .agg(F.expr("sum(error * x)"), F.expr("sum(slope * x * y)"))
        )
        gradient = _SHRINKAGE * (weights - start)
        hessian = _SHRINKAGE * np.eye(len(weights))
        for row, column, error, curvature in sums.collect():
            gradient[row] += error * (row == column)
            hessian[row, column] += curvature
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights.tolist()


def _features(span: Column) -> Column:
    """A bias and the votes, in a place of their own for each kind, and then the traits."""

    def zeros(num_kinds: Column) -> Column:
        return F.array_repeat(F.lit(0), num_kinds * (1 + len(LABELERS)))

    earlier = zeros(span["kind"])
    later = zeros(len(KINDS) - 1 - span["kind"])
    return F.concat(earlier, F.array(F.lit(1)), span["votes"], later, span["traits"])


def _dot(values: Column, weights: Sequence[float]) -> Column:
    literal = F.expr(f"array({', '.join(f'{weight!r}D' for weight in weights)})")
    products = F.zip_with(values, literal, lambda value, weight: value * weight)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))
