"""Tree validation, statistics and aggregation.

Edges never cross pools, and most pools are small, so pools are routed by size: small pools are
processed with a single shuffle, and only large pools need iterative joins.
"""

import functools
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddwood.hierarchies import large_pools, small_pools
from oddwood.hierarchies.links import NODE, OK, PARENT, POOL
from oddwood.plans.bounded import prepare_lookup_table
from oddwood.plans.scratch import stage

MAX_SMALL_POOL = 200_000
_BUCKET_ROWS = 50_000


def _dispatch_by_pool_size(
    nodes: DataFrame,
    max_small_pool: int,
    small_pool_fn: Callable[[DataFrame, int], DataFrame],
    large_pool_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    parallelism = nodes.sparkSession.sparkContext.defaultParallelism
    sizes_df = nodes.groupBy(POOL).count()
    num_nodes, max_pool_size = (
        size or 0 for size in sizes_df.agg(F.sum("count"), F.max("count")).first()
    )
    num_buckets = max(parallelism, num_nodes // _BUCKET_ROWS)
    if max_pool_size <= max_small_pool:
        return small_pool_fn(nodes, num_buckets)
    large_pool_ids_df = prepare_lookup_table(
        sizes_df.filter(F.col("count") > max_small_pool).select(POOL)
    )
    small_pools_df = nodes.join(large_pool_ids_df, POOL, "left_anti").select(
        *nodes.columns
    )
    large_pools_df = nodes.join(large_pool_ids_df, POOL, "left_semi").select(
        *nodes.columns
    )
    return small_pool_fn(small_pools_df, num_buckets).unionByName(
        large_pool_fn(large_pools_df)
    )


def locate(nodes: DataFrame, max_small_pool: int = MAX_SMALL_POOL) -> DataFrame:
    """Add each node's `status`, `root_id`, `level_no` (1 at a root) and `is_leaf`.

    The status is 'ok', 'orphan' or 'cycle'. Only 'ok' nodes have a root and a level.
    """
    return _dispatch_by_pool_size(
        nodes, max_small_pool, small_pools.locate, large_pools.locate
    )


def tree_stats(
    nodes: DataFrame, value_col: str, max_small_pool: int = MAX_SMALL_POOL
) -> DataFrame:
    """Compute `n_nodes`, `n_leaves`, the `max_leaf` value and `depth` (in nodes) for each root."""
    located_df = locate(nodes.select(NODE, POOL, PARENT, value_col), max_small_pool)
    return (
        located_df.filter(F.col("status") == OK)
        .groupBy("root_id", POOL)
        .agg(
            F.count("*").alias("n_nodes"),
            F.count_if("is_leaf").alias("n_leaves"),
            F.max(F.when(F.col("is_leaf"), F.col(value_col))).alias("max_leaf"),
            F.max("level_no").alias("depth"),
        )
    )


def sum_upward(
    nodes: DataFrame,
    leaf_values: Mapping[str, Column],
    subtract_later_children: bool = False,
    max_small_pool: int = MAX_SMALL_POOL,
) -> DataFrame:
    """Sum integer `leaf_values` at every node reachable from a root, treating nulls as 0.

    With `subtract_later_children`, an internal node is its first child minus all other children.
    The absolute values in a tree must sum to less than 2^63.
    """
    value_cols = (
        F.coalesce(value.cast("bigint"), F.lit(0)).alias(name)
        for name, value in leaf_values.items()
    )
    sum_kwargs = {
        "values": list(leaf_values),
        "later_sign": -1 if subtract_later_children else 1,
    }
    return _dispatch_by_pool_size(
        nodes.select(NODE, POOL, PARENT, *value_cols),
        max_small_pool,
        functools.partial(small_pools.sum_upward, **sum_kwargs),
        functools.partial(large_pools.sum_upward, **sum_kwargs),
    )


def fold_by_level(
    nodes: DataFrame, leaf_value: Column, combine: Callable[[Column], Column]
) -> DataFrame:
    """Compute `folded` for every node reachable from a root, using an arbitrary aggregate.

    `combine` aggregates the results of a node's children into a value of the same type, and can
    use `node_id` to order them. Runs one job per level, deepest first, and each job reads only
    its own level. See also `fold_upward`.
    """
    located_df = locate(nodes.select(NODE, POOL, PARENT, leaf_value.alias("folded")))
    levels_df = stage(located_df.filter(F.col("status") == OK), "level_no")
    depth = levels_df.agg(F.max("level_no")).first()[0] or 1
    columns = [NODE, POOL, PARENT, "folded"]

    results = [levels_df.filter(F.col("level_no") == depth).select(*columns)]
    for level_no in range(depth - 1, 0, -1):
        child_agg_df = (
            results[-1]
            .groupBy(POOL, PARENT)
            .agg(combine(F.col("folded")).alias("combined"))
            .withColumnRenamed(PARENT, NODE)
        )
        current_df = levels_df.filter(F.col("level_no") == level_no).join(
            child_agg_df, [POOL, NODE], "left"
        )
        folded = F.when(F.col("is_leaf"), F.col("folded")).otherwise(F.col("combined"))
        results.append(stage(current_df.withColumn("folded", folded).select(*columns)))
    return functools.reduce(DataFrame.union, results).drop(PARENT)
