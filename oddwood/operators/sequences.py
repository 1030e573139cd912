"""Operations on ordered sequences of any length, one sequence per key.

Rows with the same `key` and `order_by` values must be exact duplicates and are counted once.
Deduplication also partitions by the ordering column, and windows never span more than one
segment, so no single task receives all of a long sequence.
"""

import functools
import math
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from oddwood.functions.lists import Combine, let
from oddwood.plans.bounded import prepare_lookup_table
from oddwood.plans.scratch import stage
from oddwood.plans.segments import (
    SEGMENT_COLUMN,
    compute_segments,
    with_running_totals,
    so_far,
)

_FOLD_BLOCK_ROWS = 100_000


def _product(factor: Column) -> Column:
    """Build an order-independent product aggregate that returns zero if any factor is zero.

    A partial product can overflow or underflow even when the final product would not. If the
    direct product is outside the range of doubles, fall back to a sum of logarithms.
    """
    direct = F.product(factor)
    from_logs = F.product(F.signum(factor)) * F.exp(F.sum(F.ln(F.abs(factor))))
    in_range = (F.abs(direct) >= sys.float_info.min) & (F.abs(direct) < math.inf)
    product = (
        F.when(F.bool_or(factor == 0), 0.0).when(in_range, direct).otherwise(from_logs)
    )
    return F.coalesce(product, F.lit(1.0))


def totals(
    df: DataFrame, key: str, order_by: str, addend: str, factor: str
) -> DataFrame:
    """Compute each sequence's `length`, `total` and `product`.

    The total and product ignore nulls and default to 0 and 1 respectively.
    """
    return (
        df.select(key, order_by, addend, factor)
        .distinct()
        .groupBy(key)
        .agg(
            F.count("*").alias("length"),
            F.coalesce(F.sum(addend), F.lit(0)).alias("total"),
            _product(F.col(factor)).alias("product"),
        )
    )


def with_positions(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Add each row's 1-based position in its sequence (`place`) and the sequence's `length`."""
    segments = compute_segments(df, [key], [order_by])
    numbered_df = with_running_totals(df.distinct(), segments, {"rows": F.lit(1)})
    return numbered_df.withColumnsRenamed(
        {"rows_so_far": "place", "rows_total": "length"}
    )


def trim(
    df: DataFrame, key: str, order_by: str, first: int = 0, last: int = 0
) -> DataFrame:
    """Drop rows from both ends of each sequence and renumber the rest from 1 in `place`."""
    pos = F.col("place")
    trimmed_df = with_positions(df, key, order_by).filter(
        (pos > first) & (pos <= F.col("length") - last)
    )
    return trimmed_df.withColumn("place", pos - max(first, 0)).drop("length")


def drop_while(df: DataFrame, key: str, order_by: str, condition: Column) -> DataFrame:
    """Drop each sequence's rows before the first one where `condition` is false or null."""
    failing_df = df.filter(~condition.eqNullSafe(True))
    starts_df = prepare_lookup_table(
        failing_df.groupBy(key).agg(F.min(order_by)).toDF("_key", "_first")
    )
    join_condition = F.col(key).eqNullSafe(F.col("_key")) & (
        F.col(order_by) >= F.col("_first")
    )
    # The explicit repartition lets adaptive execution split a hot key in the preceding join.
    return (
        df.join(starts_df, join_condition, "left_semi")
        .repartition(key, order_by)
        .distinct()
    )


def check_order(
    df: DataFrame,
    key: str,
    order_by: str,
    value: str,
    in_order: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return `length`, `n_breaks`, `first_break` and `is_sorted` for each sequence.

    A row counts as a break in the sort order unless `in_order(previous, current)` is true.
    """

    def merge_summaries(
        runs_df: DataFrame, window: WindowSpec, *group_cols: str
    ) -> DataFrame:
        previous = F.lag("tail").over(window)
        is_ordered = in_order(previous["value"], F.col("head.value")).eqNullSafe(True)
        boundary_break = F.when(previous.isNotNull() & ~is_ordered, F.col("head.at"))
        return (
            runs_df.withColumn("seam", boundary_break)
            .groupBy(*group_cols)
            .agg(
                F.min_by("head", "head.at").alias("head"),
                F.max_by("tail", "tail.at").alias("tail"),
                F.sum("length").alias("length"),
                (F.sum("n_breaks") + F.count("seam")).alias("n_breaks"),
                F.min(F.least("seam", "first_break")).alias("first_break"),
            )
        )

    segments = compute_segments(df, [key], [order_by])
    entry = F.struct(F.col(order_by).alias("at"), F.col(value).alias("value"))
    row_runs_df = segments.assign(
        df.select(key, order_by, value).distinct()
    ).withColumns(
        {
            "head": entry,
            "tail": entry,
            "length": F.lit(1),
            "n_breaks": F.lit(0),
            "first_break": F.lit(None),
        }
    )
    summary_df = merge_summaries(
        merge_summaries(row_runs_df, segments.within, key, SEGMENT_COLUMN),
        segments.across,
        key,
    )
    return summary_df.drop("head", "tail").withColumn(
        "is_sorted", F.col("n_breaks") == 0
    )


def merge_runs(
    runs_df: DataFrame, keys: Sequence[str], levels: Sequence[str]
) -> DataFrame:
    """Merge each key's consecutive runs of amounts into one and add its zero-floored balances.

    A run is summarized by its `length`, `last` ordering value, `total`, and the `lowest` and
    `highest` values of its running sum. These are enough to compute a balance floored at zero:
    `forward` is the increase since the running sum's minimum, and `reverse` is its maximum.

    The first column in `levels` orders the runs. Each subsequent column groups the previous one
    into coarser ranges, and runs are merged one level at a time.
    """
    for index, order_by in enumerate(levels):
        group_cols = [*keys, *levels[index + 1 :]]
        running_total = F.sum("total").over(
            so_far(Window.partitionBy(*group_cols).orderBy(order_by))
        )
        runs_df = (
            runs_df.withColumn("opening", running_total - F.col("total"))
            .groupBy(*group_cols)
            .agg(
                F.sum("length").alias("length"),
                F.max("last").alias("last"),
                F.sum("total").alias("total"),
                F.min(F.col("opening") + F.col("lowest")).alias("lowest"),
                F.max(F.col("opening") + F.col("highest")).alias("highest"),
            )
        )
    forward = F.col("total") - F.least("lowest", F.lit(0))
    return runs_df.withColumns(
        {"forward": forward, "reverse": F.greatest("highest", F.lit(0))}
    )


def floored_balances(df: DataFrame, key: str, order_by: str, amount: str) -> DataFrame:
    """Fold `max(0, balance + amount)` from 0 over each sequence, `forward` and in `reverse`."""
    delta = F.coalesce(amount, F.lit(0))
    run_cols = {"length": F.lit(1), "last": F.col(order_by)}
    run_cols |= dict.fromkeys(["total", "lowest", "highest"], delta)
    segments = compute_segments(df, [key], [order_by])
    runs_df = segments.assign(df.select(key, order_by, amount).distinct()).withColumns(
        run_cols
    )
    return merge_runs(runs_df, [key], [order_by, SEGMENT_COLUMN]).select(
        key, "forward", "reverse"
    )


class FoldDirection(Enum):
    FORWARD = "forward"
    REVERSE = "reverse"


@dataclass(frozen=True)
class FoldRule:
    """An order-dependent fold rule whose consecutive state updates can be composed.

    `effect(row)` returns a row's state update and `apply(state, effect)` applies it.
    `then(first, second)` composes two effects, in that order, into one of the same type.
    """

    effect: Callable[[Column], Column]
    apply: Combine
    then: Combine


def fold_associative(
    df: DataFrame,
    key: str,
    order_by: str,
    initial: Column,
    rule: FoldRule,
    directions: Mapping[str, FoldDirection],
    block_rows: int = _FOLD_BLOCK_ROWS,
) -> DataFrame:
    """Fold each sequence from `initial` using `rule`, with one column per entry in `directions`.

    Effects are composed within blocks of rows, then within segments, before being applied to the
    state. This distributes the work and takes a fixed number of stages for any sequence length.
    """

    def reduce_groups(
        effects_df: DataFrame,
        group_cols: Sequence[str],
        sort_col: str,
        reducer: Callable,
    ) -> DataFrame:
        sorted_effects = F.sort_array(
            F.collect_list(F.struct(sort_col, *directions))
        ).alias("_parts")
        effects = {name: F.col("_parts")[name] for name in directions}
        results = (
            reducer(
                F.reverse(effects[name])
                if direction is FoldDirection.REVERSE
                else effects[name]
            )
            for name, direction in directions.items()
        )
        return (
            effects_df.groupBy(*group_cols)
            .agg(sorted_effects)
            .select(*group_cols, *results)
            .toDF(*group_cols, *directions)
        )

    def compose_effects(effects: Column) -> Column:
        def compose_bound(items: Column) -> Column:
            first = items[0].cast(effect_type)
            rest = F.slice(items, 2, F.size(items))
            return F.aggregate(rest, first, lambda acc, item: rule.then(acc, item))

        return let(effects, compose_bound)

    def apply_effects(effects: Column) -> Column:
        return F.aggregate(
            effects, initial, lambda state, item: rule.apply(state, item)
        )

    segments = compute_segments(df, [key], [order_by])
    effect = rule.effect(F.struct(*df.columns))
    effect_type = df.select(effect).schema[0].dataType.simpleString()
    block_id = F.floor(F.row_number().over(segments.within) / block_rows)
    steps_df = segments.assign(df.distinct()).withColumn("_block", block_id)
    steps_df = steps_df.withColumns(dict.fromkeys(directions, effect))
    blocks_df = reduce_groups(
        steps_df, [key, SEGMENT_COLUMN, "_block"], order_by, compose_effects
    )
    return reduce_groups(
        reduce_groups(blocks_df, [key, SEGMENT_COLUMN], "_block", compose_effects),
        [key],
        SEGMENT_COLUMN,
        apply_effects,
    )


def fold_sequential(
    df: DataFrame,
    key: str,
    order_by: str,
    initial: Column,
    step: Callable[[Column, Column], Column],
    reverse: bool = False,
    block_rows: int = _FOLD_BLOCK_ROWS,
) -> DataFrame:
    """Reduce each sequence to `folded` using `step(state, row)`, which need not be associative.

    Sequences are split into blocks of at most `block_rows` rows. One job folds the first block of
    every key, and each subsequent job folds the next block of the unfinished sequences.
    A very long sequence takes many jobs, so prefer `fold_associative` where the rule allows it.
    """
    step_index = F.col("length") - F.col("place") if reverse else F.col("place") - 1
    entry = F.struct(step_index.alias("index"), F.struct(*df.columns).alias("row"))
    blocks_df = (
        with_positions(df, key, order_by)
        .groupBy(key, "length", F.floor(step_index / block_rows).alias("block"))
        .agg(F.sort_array(F.collect_list(entry))["row"].alias("entries"))
        .withColumn("is_last", (F.col("block") + 1) * block_rows >= F.col("length"))
    )
    blocks_df = stage(blocks_df, "block")
    last_block_id = blocks_df.agg(F.max("block")).first()[0] or 0

    def fold_block(block_df: DataFrame, state: Column) -> DataFrame:
        return block_df.select(
            key, "is_last", F.aggregate("entries", state, step).alias("folded")
        )

    state_dfs = [fold_block(blocks_df.filter(F.col("block") == 0), initial)]
    for block_id in range(1, last_block_id + 1):
        unfinished_df = state_dfs[-1].filter(~F.col("is_last")).drop("is_last")
        block_df = blocks_df.filter(F.col("block") == block_id).join(unfinished_df, key)
        state_dfs.append(stage(fold_block(block_df, F.col("folded"))))
    return (
        functools.reduce(DataFrame.union, state_dfs).filter("is_last").drop("is_last")
    )
