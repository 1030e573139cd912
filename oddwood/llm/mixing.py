"""Temperature-based sampling from multiple sources, up to a token budget.

A source with t tokens gets a weight proportional to t ** exponent. An exponent of 1 keeps the
original proportions and 0 makes them uniform. Bisection finds the largest exponent that reaches a
target entropy, unless that would repeat the smallest source for too many epochs.

To fill its budget, each source is hashed into blocks, which are permuted again in every epoch. The
source-wide ordering is over blocks only, so a large source does not need a large sort, and no
document is repeated until all others in its source have been sampled.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddwood.functions.draws import DEFAULT_SEED
from oddwood.llm.expressions import pack_row, unpack_row
from oddwood.plans.bounded import join_lookup
from oddwood.plans.scratch import Workspace, stage
from oddwood.plans.segments import compute_segments, with_running_totals

_BISECTION_STEPS = 60
_ADDED_COLUMNS = ("n_tokens", "weight", "epoch", "position")


@dataclass(frozen=True)
class MixtureGoal:
    """Targets and constraints for a data mixture."""

    budget: float = 1.0
    """Number of tokens to sample, as a multiple of the corpus token count."""
    entropy: float = 1.0
    """Target entropy of the weights, as a fraction of the entropy of uniform weights."""
    max_epochs: float = 4.0
    """Maximum number of passes over any source. Takes precedence over the entropy target."""
    budget_is_floor: bool = False
    """Whether to sample beyond the budget, up to what `max_epochs` allows at the chosen weights."""

    def __post_init__(self):
        if not (0 < self.budget <= self.max_epochs and 0 <= self.entropy <= 1):
            raise ValueError(
                "need 0 < budget <= max_epochs, and an entropy from 0 to 1"
            )


def choose_exponent(
    tokens: np.ndarray, num_sources: np.ndarray, goal: MixtureGoal
) -> float:
    """Return the sampling exponent, given `num_sources[i]` sources of `tokens[i]` tokens each."""

    def compute_weights(exponent: float) -> np.ndarray:
        return tokens**exponent / (num_sources @ tokens**exponent)

    def is_below_target_entropy(exponent: float) -> bool:
        weights = compute_weights(exponent)
        entropy = -num_sources @ (weights * np.log(weights))
        return entropy < goal.entropy * np.log(num_sources.sum()) - 1e-15

    def is_within_max_epochs(exponent: float) -> bool:
        sampled_tokens = (
            goal.budget * (num_sources @ tokens) * compute_weights(exponent)
        )
        return (sampled_tokens / tokens).max() <= goal.max_epochs

    return max(
        _bisect_threshold(is_below_target_entropy),
        _bisect_threshold(is_within_max_epochs),
    )


def _bisect_threshold(predicate: Callable[[float], bool]) -> float:
    """Return the point in [0, 1] where a monotonic `predicate` becomes true, or 1 if none."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def mix_sources(
    docs: DataFrame,
    tokens: Column,
    goal: MixtureGoal = MixtureGoal(),
    block_tokens: int = 2**16,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample documents by `source` and `tokens` count, returning one row per sampled occurrence.

    Adds or replaces four columns: `n_tokens`, the source's `weight`, the zero-based `epoch`, and a
    `position` between 0 and 1. Sorting by `position` interleaves the sources in proportion to their
    weights. Each source deviates from its budget by at most half a document. The same seed
    produces the same result regardless of input partitioning.

    A null source is treated as a separate source. Every document counts as at least one token, even
    if its count is null. Rows with the same `doc_id`, `text` and `source` (null-safe) are sampled
    together. Empty input returns no rows.
    """
    keys = {"source_key": F.xxhash64("source"), "doc_key": F.xxhash64("doc_id", "text")}
    token_count = F.greatest(tokens.cast("long"), F.lit(1))
    with Workspace(docs.sparkSession) as workspace:
        doc_sizes = workspace.stage(
            pack_row(docs, **keys, n_tokens=token_count)
            .groupBy(*keys)
            .agg(F.max("n_tokens").alias("n_tokens"), F.sum("n_tokens").alias("cost"))
        )
        source_sizes = workspace.stage(
            doc_sizes.groupBy("source_key").agg(F.sum("cost").alias("tokens"))
        )
        candidates = join_lookup(
            doc_sizes,
            _with_budgets(source_sizes, goal),
            "source_key",
            workspace=workspace,
        )
        samples = stage(_sample_to_budget(candidates, block_tokens, seed, workspace))
    sampled_docs = pack_row(docs, **keys).join(samples, list(keys))
    return unpack_row(sampled_docs, {name: F.col(name) for name in _ADDED_COLUMNS})


def _with_budgets(source_sizes: DataFrame, goal: MixtureGoal) -> DataFrame:
    """Add each source's `weight` and `budget`.

    Only distinct source sizes are collected to the driver. A corpus of n tokens has fewer than
    sqrt(2n) of them, regardless of the number of sources.
    """
    histogram = sorted(source_sizes.groupBy("tokens").count().collect()) or [(1, 1)]
    tokens, num_sources = np.array(histogram, np.float64).T
    exponent = choose_exponent(tokens, num_sources, goal)
    weight = F.pow("tokens", exponent) / float(num_sources @ tokens**exponent)
    total_budget = goal.budget * (num_sources @ tokens)
    if goal.budget_is_floor:
        # The smallest source is the first to reach `max_epochs`.
        total_budget = (
            goal.max_epochs
            * tokens.min() ** (1 - exponent)
            * (num_sources @ tokens**exponent)
        )
    return source_sizes.withColumns(
        {"weight": weight, "budget": weight * float(total_budget)}
    )


def _sample_to_budget(
    candidates: DataFrame, block_tokens: int, seed: int, workspace: Workspace
) -> DataFrame:
    """Sample each source's documents block by block, in random order, up to its token budget."""

    def seeded_hash(*keys: str) -> Column:
        return F.xxhash64(F.lit(seed), *keys)

    block = F.pmod(seeded_hash("doc_key"), F.ceil(F.col("tokens") / block_tokens))
    candidates = candidates.withColumn("block", block)
    last_epoch = F.ceil(F.col("budget") / F.col("tokens")).cast("int") - 1
    epoch_blocks, num_epoch_blocks = workspace.stage_and_sum(
        candidates.groupBy("source_key", "tokens", "budget", "block")
        .agg(F.sum("cost").alias("block_cost"))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("turn", seeded_hash("source_key", "epoch", "block")),
        F.lit(1),
    )

    segments = compute_segments(
        epoch_blocks, ["source_key"], ["epoch", "turn"], num_rows=num_epoch_blocks
    )
    sampled_blocks = workspace.stage(
        with_running_totals(epoch_blocks, segments, {"spent": F.col("block_cost")})
        .withColumn("before_block", F.col("spent_so_far") - F.col("block_cost"))
        .filter(F.col("before_block") < F.col("budget"))
        .select("source_key", "block", "epoch", "before_block")
    )

    block_window = Window.partitionBy("source_key", "block", "epoch")
    running_total = F.col("before_block") + F.sum("cost").over(
        block_window.orderBy(seeded_hash("epoch", "doc_key"))
    )
    return (
        candidates.join(sampled_blocks, ["source_key", "block"])
        .withColumn("position", (running_total - F.col("cost") / 2) / F.col("budget"))
        .filter(F.col("position") < 1)
        .select("source_key", "doc_key", *_ADDED_COLUMNS)
    )
