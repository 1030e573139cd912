"""Hierarchy operations for pools of any size, using pointer jumping with iterative self-joins.

A node is *unresolved* until the end of its ancestor chain is known. After k iterations, the `above`
column of an unresolved node points to the ancestor 2^k levels up, so a tree of depth d takes about
log2(d) iterations, each over the remaining unresolved nodes. Rows are partitioned by node, never
by pool or root.

Each iteration is staged to shared storage, which truncates the query plan and tolerates executor
loss. Ancestors referenced by very many nodes are salted to mitigate join skew.
"""

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from oddwood.hierarchies.links import CYCLE, NODE, OK, ORPHAN, PARENT, POOL
from oddwood.plans.bounded import HotKeys
from oddwood.plans.scratch import stage

_IS_UNRESOLVED = "status IS NULL"


def locate(nodes: DataFrame) -> DataFrame:
    """Add `status`, `root_id`, `level_no` and `is_leaf`."""
    *earlier_dfs, last_df = _run_pointer_jumping(
        nodes.withColumn("sign", F.lit(1)), values=()
    )
    final_df = _union_by_name(
        [last_df, *(df.filter(f"NOT {_IS_UNRESOLVED}") for df in earlier_dfs)]
    )
    is_rooted = F.col("status") == OK
    return _with_is_leaf(final_df, nodes).select(
        *nodes.columns,
        F.coalesce("status", F.lit(CYCLE)).alias("status"),
        F.when(is_rooted, F.col("above")).alias("root_id"),
        F.when(is_rooted, F.col("steps") + 1).cast("int").alias("level_no"),
        "is_leaf",
    )


def sum_upward(nodes: DataFrame, values: Sequence[str], later_sign: int) -> DataFrame:
    """Replace each column in `values` with its signed sum over the leaves of the node's subtree.

    After k iterations, an unresolved node holds the sum of the leaves fewer than 2^k levels below
    it and propagates that sum to its current ancestor. A node's result is its initial value plus
    the contributions it received in all iterations.
    """
    signed_df = nodes.withColumn("sign", F.lit(1))
    if later_sign != 1:
        first_children_df = signed_df.groupBy(POOL, PARENT, "sign").agg(
            F.min(NODE).alias(NODE)
        )
        signed_df = nodes.join(first_children_df.drop(PARENT), [POOL, NODE], "left")
        signed_df = signed_df.fillna(later_sign, ["sign"])
    leaf_cols = {
        name: F.when(F.col("is_leaf"), F.col(name)).otherwise(0) for name in values
    }
    iterations = _run_pointer_jumping(
        _with_is_leaf(signed_df, nodes).withColumns(leaf_cols), values
    )

    initial_df = iterations[0].select(POOL, NODE, *values)
    contributions_df = _ancestor_contributions(
        _union_by_name(iterations).filter(_IS_UNRESOLVED), values
    )
    rooted_df = (
        _union_by_name(iterations)
        .filter(F.col("status") == OK)
        .select(POOL, NODE, "status")
    )
    return (
        _union_by_name([initial_df, contributions_df, rooted_df])
        .groupBy(NODE, POOL)
        .agg(F.count("status").alias("rooted"), *_safe_sums(values))
        .filter(F.col("rooted") > 0)
        .drop("rooted")
    )


def _run_pointer_jumping(nodes: DataFrame, values: Sequence[str]) -> list[DataFrame]:
    """Return the initial state of all nodes, followed by the nodes updated in each iteration."""
    is_root = F.col(PARENT).isNull()
    initial_cols = {
        "above": F.coalesce(PARENT, NODE),
        "steps": (~is_root).cast("bigint"),
        "status": F.when(is_root, OK),
    }
    iterations = []
    prev_num_unresolved = None
    state_df = nodes.withColumns(initial_cols)
    while True:
        observation = Observation()
        iterations.append(
            stage(
                state_df.observe(
                    observation, F.count_if(F.expr(_IS_UNRESOLVED)).alias("open")
                )
            )
        )
        # While any unresolved node has a finite ancestor chain, each iteration resolves the nodes
        # nearest its end. If an iteration resolves nothing, the rest are in or below a cycle.
        if (num_unresolved := observation.get["open"]) in (0, prev_num_unresolved):
            return iterations
        unresolved_df = iterations[-1].filter(_IS_UNRESOLVED)
        all_nodes_df = _union_by_name(
            [unresolved_df, _union_by_name(iterations).filter(f"NOT {_IS_UNRESOLVED}")]
        )
        hot_keys = HotKeys(unresolved_df, [POOL, "above"], max_rows=num_unresolved)
        state_df = _advance_pointers(
            _accumulate_contributions(unresolved_df, values), all_nodes_df, hot_keys
        )
        prev_num_unresolved = num_unresolved


def _advance_pointers(
    unresolved_df: DataFrame, all_nodes_df: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Replace each unresolved node's pointer with the pointer of its current ancestor."""
    ancestor_state = F.struct("above", "steps", "sign", "status").alias("onward")
    pointers_df = all_nodes_df.select(POOL, F.col(NODE).alias("above"), ancestor_state)
    updated_cols = {
        "above": F.col("onward.above"),
        "steps": F.col("steps") + F.col("onward.steps"),
        "sign": F.col("sign") * F.col("onward.sign"),
        "status": F.when(F.col("onward").isNull(), ORPHAN).otherwise(
            F.col("onward.status")
        ),
    }
    return (
        hot_keys.join(unresolved_df, pointers_df, "left")
        .withColumns(updated_cols)
        .drop("onward")
    )


def _ancestor_contributions(
    unresolved_df: DataFrame, values: Sequence[str]
) -> DataFrame:
    signed_cols = ((F.col("sign") * F.col(name)).alias(name) for name in values)
    return unresolved_df.select(POOL, F.col("above").alias(NODE), *signed_cols)


def _accumulate_contributions(
    unresolved_df: DataFrame, values: Sequence[str]
) -> DataFrame:
    """Add to each unresolved node the contributions of the unresolved nodes that point to it."""
    if not values:
        return unresolved_df
    sums = F.struct(*_safe_sums(values)).alias("received")
    contributions_df = (
        _ancestor_contributions(unresolved_df, values).groupBy(POOL, NODE).agg(sums)
    )
    updated_cols = {
        name: F.try_add(name, F.coalesce(f"received.{name}", F.lit(0)))
        for name in values
    }
    return (
        unresolved_df.join(contributions_df, [POOL, NODE], "left")
        .withColumns(updated_cols)
        .drop("received")
    )


def _safe_sums(values: Sequence[str]) -> list[Column]:
    """Build sums that return null on overflow; sums in a cycle can overflow but are discarded."""
    return [F.try_sum(name).alias(name) for name in values]


def _with_is_leaf(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    parents_df = nodes.select(POOL, F.col(PARENT).alias(NODE)).distinct()
    flagged_df = rows.join(
        parents_df.withColumn("is_leaf", F.lit(False)), [POOL, NODE], "left"
    )
    return flagged_df.fillna(True, ["is_leaf"])


def _union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
    )
