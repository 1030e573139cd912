"""Bottom-up tree aggregation with user-defined rules, in about log2(depth) iterations."""

import functools
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddwood.hierarchies.links import NODE, OK, PARENT, POOL
from oddwood.hierarchies.trees import MAX_SMALL_POOL, locate
from oddwood.plans.bounded import HotKeys
from oddwood.plans.scratch import Workspace, stage

_ANCESTOR = "_above"


@dataclass(frozen=True)
class TreeRule:
    """An aggregation rule: `leaf` at leaves, `lift(combine(child results), 1)` at internal nodes.

    `combine` must be an associative and commutative aggregate such as `max`, `sum` or `bit_or`.
    `lift(value, levels)` transforms a value as it propagates up that many levels, and must
    distribute over `combine`. Use `fold_by_level` for rules that do not meet these requirements.
    """

    leaf: Column
    combine: Callable[[Column], Column]
    lift: Callable[[Column, int], Column] = lambda value, levels: value


def fold_upward(
    nodes: DataFrame,
    rules: Mapping[str, TreeRule],
    max_small_pool: int = MAX_SMALL_POOL,
) -> DataFrame:
    """Evaluate each rule at every node reachable from a root.

    Uses pointer jumping: in iteration k, a node holds the aggregate of the leaves fewer than 2^k
    levels below it and propagates it to the ancestor 2^k levels above. Each leaf therefore
    contributes to each of its ancestors exactly once. Results are pre-aggregated before the
    shuffle, and a node is excluded from later iterations once it has reached its root.
    """

    def aggregate_by_node(df: DataFrame, *extra_aggs: Column) -> DataFrame:
        rule_aggs = (
            rule.combine(F.col(name)).alias(name) for name, rule in rules.items()
        )
        return df.groupBy(NODE, POOL).agg(*rule_aggs, *extra_aggs)

    leaf_cols = (rule.leaf.alias(name) for name, rule in rules.items())
    located_df = locate(nodes.select(NODE, POOL, PARENT, *leaf_cols), max_small_pool)
    initial_cols = (F.when(F.col("is_leaf"), F.col(name)).alias(name) for name in rules)
    rooted_df = located_df.filter(F.col("status") == OK)
    with Workspace(nodes.sparkSession) as workspace:
        initial_df = rooted_df.select(
            NODE, POOL, F.col(PARENT).alias(_ANCESTOR), *initial_cols
        )
        initial_df, num_active = workspace.stage_and_sum(initial_df, F.lit(1))
        contributions, active_df = [initial_df.drop(_ANCESTOR)], initial_df.filter(
            F.col(_ANCESTOR).isNotNull()
        )
        levels = 1
        while num_active or levels == 1:
            lifted_cols = (
                rule.lift(F.col(name), levels).alias(name)
                for name, rule in rules.items()
            )
            contributions.append(
                active_df.select(F.col(_ANCESTOR).alias(NODE), POOL, *lifted_cols)
            )
            pointers_df = active_df.select(POOL, NODE, _ANCESTOR).toDF(
                POOL, _ANCESTOR, "_further"
            )
            hot_keys = HotKeys(active_df, [POOL, _ANCESTOR], workspace, num_active)
            advanced_df = hot_keys.join(active_df, pointers_df).drop(_ANCESTOR)
            unioned_df = advanced_df.unionByName(
                contributions[-1], allowMissingColumns=True
            )
            aggregated_df = aggregate_by_node(
                unioned_df, F.max("_further").alias(_ANCESTOR)
            )
            next_active_df = aggregated_df.filter(F.col(_ANCESTOR).isNotNull())
            active_df, num_active = workspace.stage_and_sum(next_active_df, F.lit(1))
            levels *= 2
        return stage(
            aggregate_by_node(functools.reduce(DataFrame.unionByName, contributions))
        )
