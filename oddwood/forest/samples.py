"""Draw the training samples for all trees in a single pass.

Each tree samples each row independently, without needing a hash for every row and tree. The index
of the first tree to sample a row is geometrically distributed, so one uniform draw per row filters
out nearly all of a large table. Only the remaining rows are tested against each later tree.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddwood.forest.settings import ForestSettings
from oddwood.functions.draws import uniform
from oddwood.functions.numbers import is_valid_vector
from oddwood.plans.evaluation import with_pushdown_barrier

BATCH, DRAWN_BY = "_batch", "_drawn_by"

_SAMPLED_ROWS_PER_BATCH = 2**15
_MAX_TREES_PER_BATCH = 25


def trees_per_batch(settings: ForestSettings) -> int:
    """Return the number of consecutive trees that one task grows as a batch."""
    capacity = max(1, _SAMPLED_ROWS_PER_BATCH // settings.sample_size)
    return min(capacity, settings.num_trees, _MAX_TREES_PER_BATCH)


def count_batches(settings: ForestSettings) -> int:
    """Return the number of tree batches in a forest."""
    return math.ceil(settings.num_trees / trees_per_batch(settings))


def tree_samples(
    rows: DataFrame, key: Sequence[str], settings: ForestSettings
) -> DataFrame:
    """Return `tree_no` and `key` for exactly the rows that `fit_model` trains each tree on."""
    valid_df = rows.filter(is_valid_vector(settings.num_features))
    fraction = F.lit(settings.sample_size / max(valid_df.count(), 1))
    batch_size = trees_per_batch(settings)
    return (
        draw(valid_df, key, fraction, settings)
        .withColumn("_bit", F.explode(F.sequence(F.lit(0), F.lit(batch_size - 1))))
        .filter(F.bit_get(DRAWN_BY, "_bit") == 1)
        .select((F.col(BATCH) * batch_size + F.col("_bit")).alias("tree_no"), *key)
    )


def draw(
    rows: DataFrame, key: Sequence[str], fraction: Column, settings: ForestSettings
) -> DataFrame:
    """Draw a Bernoulli sample for each tree, including each row with probability `fraction`.

    A row is returned once for every `BATCH` that sampled it. `DRAWN_BY` is a bitmask in which
    bit i is set if tree i of that batch sampled the row.
    """
    if settings.profile.trees_share_a_sample:
        num_trials, hash_limit = 1, F.lit(math.inf)
    else:
        num_trials = settings.num_trees
        hash_limit = (fraction - 0.5) * 2.0**64

    rand = uniform(settings.seed, "trees", *key)
    # The logarithm is null when fraction >= 1, in which case the first tree samples every row.
    first_tree = F.coalesce(F.log1p(-rand) / F.log1p(-fraction), F.lit(0.0))
    cheap_prefilter = rand < fraction * num_trials
    sampling_state = F.struct(
        rand.alias("_luck"),
        first_tree.cast("int").alias("_first"),
        hash_limit.alias("_limit"),
    )

    batch_size = trees_per_batch(settings)
    first_batch = (F.col("_first") / batch_size).cast("int")
    return (
        rows.filter(cheap_prefilter & (first_tree < num_trials))
        .select("*", F.inline(F.array(sampling_state)))
        .withColumn(
            BATCH,
            F.explode(F.sequence(first_batch, F.lit(count_batches(settings) - 1))),
        )
        .withColumn(
            DRAWN_BY, with_pushdown_barrier(_drawn_by(settings.num_trees, batch_size))
        )
        .filter(F.col(DRAWN_BY) != 0)
        .drop("_luck", "_first", "_limit")
    )


def _drawn_by(num_trees: int, batch_size: int) -> Column:
    """Build a bitmask of a row's first tree and any later tree with a signed hash below `_limit`.

    The hash expressions are unrolled because a lambda over an array would be interpreted.
    """
    sampled_bits = " | ".join(
        f"if(xxhash64(_luck, {BATCH}, {bit}) < _limit, {1 << bit}, 0)"
        for bit in range(batch_size)
    )
    first_offset = f"(_first - {BATCH} * {batch_size})"
    trees_in_batch = f"least({num_trees} - {BATCH} * {batch_size}, {batch_size})"
    first_bit = f"if({first_offset} < 0, 0, shiftleft(1, {first_offset}))"
    start_mask = f"shiftleft(-1, greatest({first_offset}, 0))"
    end_mask = f"(shiftleft(1, {trees_in_batch}) - 1)"
    return F.expr(f"({sampled_bits} | {first_bit}) & {start_mask} & {end_mask}")
