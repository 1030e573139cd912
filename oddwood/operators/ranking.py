"""Compute exact ranks and cutoffs without sorting an entire table or group in a single task."""

import bisect
import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from oddwood.plans.bounded import HotKeys
from oddwood.plans.evaluation import coalesce_for_sketches
from oddwood.plans.scratch import Workspace, stage
from oddwood.plans.segments import (
    SEGMENT_COLUMN,
    compute_segments,
    with_running_totals,
    so_far,
    whole,
)


def get_first_rows(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first `n` rows with a 1-based `row_no`. Each task emits at most `n` rows."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn("row_no", F.row_number().over(Window.orderBy(*order_by)))


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with their rank in `place`.

    Spark applies the limit in every task before the shuffle, so skewed groups stay distributed.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the highest-version row per key, using partial aggregation before the shuffle."""
    value_cols = [
        name for name in df.columns if name not in key_cols and name not in version_cols
    ]
    latest = F.max_by(
        F.struct(*version_cols, *value_cols), F.struct(*version_cols)
    ).alias("latest")
    return (
        df.groupBy(*key_cols)
        .agg(latest)
        .select(*key_cols, "latest.*")
        .select(*df.columns)
    )


def get_values_at_ranks(
    df: DataFrame, order_by: Sequence[str], ranks: Sequence[int], num_rows: int
) -> list[Row]:
    """Return the `order_by` values at the given 1-based ranks among `num_rows` rows.

    Per-segment row counts identify the segments containing those ranks, and only they are sorted.
    """
    if not ranks:
        return []
    segments = compute_segments(df, (), order_by, num_rows=num_rows)
    segmented_df = segments.assign(df.select(*order_by))
    segment_sizes = sorted(segmented_df.groupBy(SEGMENT_COLUMN).count().collect())
    rows_before = [0, *itertools.accumulate(size for _, size in segment_sizes)]

    def locate_rank(rank: int) -> tuple[int, int]:
        index = bisect.bisect_left(rows_before, rank) - 1
        return segment_sizes[index][SEGMENT_COLUMN], rank - rows_before[index]

    locations = [locate_rank(rank) for rank in ranks]
    candidates_df = (
        segmented_df.filter(
            F.col(SEGMENT_COLUMN).isin([segment for segment, _ in locations])
        )
        .withColumn("_offset", F.row_number().over(segments.within))
        .filter(F.col("_offset").isin([offset for _, offset in locations]))
        .select(SEGMENT_COLUMN, "_offset", F.struct(*order_by))
    )
    values = {
        (segment, offset): value for segment, offset, value in candidates_df.collect()
    }
    return [values[location] for location in locations]


def get_scores_at_ranks(
    scored_df: DataFrame, key: str, ranks: Sequence[int], num_rows: int
) -> list[tuple[float, object]]:
    """Return `(score, key)` at each rank, by descending `score` and then ascending unique `key`."""
    sort_keys_df = scored_df.select((-F.col("score")).alias("negated"), key)
    values = get_values_at_ranks(sort_keys_df, sort_keys_df.columns, ranks, num_rows)
    return [(-negated, tie_breaker) for negated, tie_breaker in values]


def is_at_or_above_cutoff(cutoff: tuple[float, object], key: str) -> Column:
    """Check whether a row ranks at or above a cutoff from `get_scores_at_ranks`."""
    score, tie_breaker = cutoff
    return (F.col("score") > score) | (
        (F.col("score") == score) & (F.col(key) <= tie_breaker)
    )


def top_percent_count(num_rows: int, percent: int) -> int:
    """Return the number of rows in the top `percent`, rounded up."""
    return -(-num_rows * percent // 100)


def flag_top_percent(scored_df: DataFrame, key: str, percent: int) -> DataFrame:
    """Return the top `percent` of rows by `score`, including ties, with the exact `cutoff`."""
    scored_df, num_rows = Workspace(scored_df.sparkSession).stage_and_sum(
        scored_df, F.lit(1)
    )
    ranks = [top_percent_count(num_rows, percent)] if num_rows else []
    cutoffs = get_scores_at_ranks(scored_df, key, ranks, num_rows)
    cutoff = F.lit(cutoffs[0][0] if cutoffs else None).cast("double")
    return scored_df.filter(F.col("score") >= cutoff).withColumn("cutoff", cutoff)


def decile_lift(scored_df: DataFrame, key: str) -> DataFrame:
    """Compute lift and cumulative gain for `label` 1 by exact `score` decile (1 is the highest)."""
    scored_df = stage(scored_df.select(key, "score", "label"))
    num_rows = scored_df.count()
    cutoff_ranks = [
        top_percent_count(num_rows, percent)
        for percent in range(10, 100, 10)
        if num_rows
    ]
    cutoffs = get_scores_at_ranks(scored_df, key, cutoff_ranks, num_rows)
    decile = sum(
        ((~is_at_or_above_cutoff(cutoff, key)).cast("int") for cutoff in cutoffs),
        F.lit(1),
    )

    deciles_df = scored_df.groupBy(decile.alias("decile")).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("label") == 1).alias("n_positive"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )
    decile_window = Window.orderBy(
        "decile"
    )  # At most ten rows, so no partitioning is needed.
    total_positives = F.sum("n_positive").over(whole(decile_window))
    positive_rate = F.col("n_positive") / F.col("n_rows")
    return deciles_df.withColumns(
        {
            "positive_rate": positive_rate,
            "lift": F.try_divide(positive_rate, total_positives / num_rows),
            "caught_share": F.try_divide(
                F.sum("n_positive").over(so_far(decile_window)), total_positives
            ),
        }
    )


def approx_cutoffs(
    scored_df: DataFrame,
    group_by: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate `score` percentiles per group, with relative rank error at most `1 / accuracy`."""
    cutoffs = F.percentile_approx(
        "score", [percentile / 100 for percentile in percentiles], accuracy
    )
    cutoffs_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), cutoffs)
    return (
        coalesce_for_sketches(scored_df)
        .groupBy(*group_by)
        .agg(cutoffs_by_percentile.alias("cutoffs"), F.count("*").alias("n_rows"))
        .select(
            *group_by, F.explode("cutoffs").alias("percentile_no", "cutoff"), "n_rows"
        )
    )


def _compute_centred_ranks(
    pairs_df: DataFrame, column: str, num_pairs: int
) -> DataFrame:
    """Return each distinct value's average rank minus the overall mean rank."""
    value_counts_df = pairs_df.groupBy(column).agg(F.sum("count").alias("n"))
    segments = compute_segments(pairs_df, (), [column], num_rows=num_pairs)
    totals_df = with_running_totals(value_counts_df, segments, {"rows": F.col("n")})
    rank = F.col("rows_so_far") - (F.col("n") + F.col("rows_total")) / 2
    return totals_df.select(column, rank.alias(f"{column}_rank"))


def with_ranks(pairs_df: DataFrame, x_col: str, y_col: str) -> DataFrame:
    """Add `<column>_rank` for both columns of a staged `groupBy(x_col, y_col).count()`.

    Duplicate pairs are already aggregated into one row. Join keys that remain skewed are salted.
    """
    num_pairs = pairs_df.count()
    ranked_df = pairs_df
    for column in (x_col, y_col):
        hot_keys = HotKeys(pairs_df, [column], max_rows=num_pairs)
        ranked_df = hot_keys.join(
            ranked_df, _compute_centred_ranks(pairs_df, column, num_pairs), "left"
        )
    return ranked_df


def rank_correlation(x_col: str, y_col: str) -> Column:
    """Aggregate `with_ranks` output into Spearman's correlation; null if a column is constant."""
    weight = F.col("count")
    x = F.col(f"{x_col}_rank")
    y = F.col(f"{y_col}_rank")
    denominator = F.sqrt(F.sum(weight * x * x) * F.sum(weight * y * y))
    return F.try_divide(F.sum(weight * x * y), denominator)
