"""Range segmentation for ordered operations on skewed keys.

A window over `partitionBy(key).orderBy(order)` sends all rows of a key to one task, or the whole
table if there is no key. This module samples `(key, order)` values to split the table into
segments of roughly equal size, so a hot key spans many segments. Operators process each
`(key, segment)` in parallel and then combine one summary row per segment.

The boundaries are literals in the plan, so they are identical across branches and task retries.
They affect only load balancing, never the result.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from oddwood.plans.evaluation import with_pushdown_barrier, get_parallelism

SEGMENT_COLUMN = "_segment"

MAX_SEGMENTS = 2**14
MIN_SEGMENT_ROWS = 500
_LARGE_SEGMENT_ROWS = 2_000_000
_SEGMENTS_PER_TASK = 4
_SAMPLES_PER_SEGMENT = 32


@dataclass(frozen=True)
class Segments:
    """A partitioning of a table into consecutive ranges of `(keys, order)`."""

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[str] = ()
    """The 2^k - 1 sorted segment boundaries, as JSON objects."""
    split_key_hashes: Sequence[int] = ()

    @property
    def count(self) -> int:
        return len(self.cuts) + 1

    @property
    def key_is_split(self) -> Column:
        """True for keys that span a segment boundary. There are fewer than `count` such keys."""
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.split_key_hashes)
        return F.expr(f"{_key_hash(self.keys)} IN ({hashes})" if hashes else "false")

    def assign(self, df: DataFrame) -> DataFrame:
        """Add `SEGMENT_COLUMN`, an ID that is non-decreasing in sort order and equal for ties.

        The ID is found by binary search over the boundaries, with one projection per step.
        """
        columns = [*self.keys, *self.order]
        array_type = ArrayType(df.select(*columns).schema)
        segment_id = F.col(SEGMENT_COLUMN)
        df = df.withColumns({"_position": F.struct(*columns), SEGMENT_COLUMN: F.lit(0)})
        stride = self.count
        while stride := stride // 2:
            midpoints = ",".join(self.cuts[stride - 1 :: 2 * stride])
            midpoint = F.get(
                F.from_json(F.lit(f"[{midpoints}]"), array_type), segment_id
            )
            df = df.withColumn(
                SEGMENT_COLUMN,
                2 * segment_id + (F.col("_position") >= midpoint).cast("int"),
            )
        return df.withColumn(SEGMENT_COLUMN, with_pushdown_barrier(segment_id)).drop(
            "_position"
        )

    @property
    def within(self) -> WindowSpec:
        """An ordered window over one key's rows within a segment."""
        return Window.partitionBy(*self.keys, SEGMENT_COLUMN).orderBy(*self.order)

    @property
    def across(self) -> WindowSpec:
        """An ordered window over one key's segment summaries (at most `MAX_SEGMENTS` rows)."""
        return Window.partitionBy(*self.keys).orderBy(SEGMENT_COLUMN)


def so_far(window: WindowSpec) -> WindowSpec:
    """Return `window` with a cumulative frame, from the first row to the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole(window: WindowSpec) -> WindowSpec:
    """Return `window` with an unbounded frame covering the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def compute_segments(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    min_rows: int = MIN_SEGMENT_ROWS,
    num_rows: int | None = None,
) -> Segments:
    """Count and sample `df` to compute segments of roughly `min_rows` rows or more.

    Both passes read only the key and ordering columns. Pass a table or checkpoint rather than an
    expensive plan; the segments can be reused for anything filtered or aggregated from it.
    """
    sort_keys_df = df.select(*keys, *order_by)
    num_rows = sort_keys_df.count() if num_rows is None else num_rows
    num_segments = _segment_count(df.sparkSession, num_rows, min_rows)
    if num_segments == 1:
        return Segments(keys, order_by)

    # The limit is well above the expected sample size and only guarantees an upper bound.
    expected_size = num_segments * _SAMPLES_PER_SEGMENT
    sort_key_json = F.to_json(F.struct(*sort_keys_df.columns))
    sample = (
        sort_keys_df.sample(min(1.0, expected_size / num_rows), seed=0)
        .orderBy(*sort_keys_df.columns)
        .limit(2 * expected_size)
        .select(
            sort_key_json.alias("position"), F.expr(_key_hash(keys)).alias("key_hash")
        )
        .toArrow()
    )
    boundaries = sample.take(
        [len(sample) * index // num_segments for index in range(1, num_segments)]
    )
    return Segments(
        keys,
        order_by,
        boundaries["position"].to_pylist(),
        boundaries["key_hash"].unique().tolist(),
    )


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(['0', *(f'`{key}`' for key in keys)])})"


def _segment_count(spark: SparkSession, num_rows: int, min_rows: int) -> int:
    """Return a power-of-two segment count that keeps all tasks busy, subject to the size limits."""
    target_count = max(
        _SEGMENTS_PER_TASK * get_parallelism(spark), num_rows // _LARGE_SEGMENT_ROWS
    )
    return 2 ** int(
        math.log2(max(1, min(target_count, num_rows // min_rows, MAX_SEGMENTS)))
    )


def with_running_totals(
    df: DataFrame, segments: Segments, amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a per-key running sum (`<name>_so_far`) and total (`<name>_total`) for each amount.

    Amounts must be non-null, and ordering values must be unique within a key. Only keys that span
    a boundary need subtotals from other segments. There are at most two such rows per segment
    regardless of table size, so they are broadcast.
    """
    segmented_df = segments.assign(df)
    join_key = F.struct(*segments.keys, SEGMENT_COLUMN)
    subtotals_df = (
        segmented_df.filter(segments.key_is_split)
        .groupBy(*segments.keys, SEGMENT_COLUMN)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
    )

    offset_cols, total_cols = {"_piece": join_key}, {}
    for name, amount in amounts.items():
        for suffix, frame in (("so_far", so_far), ("total", whole)):
            offset_name = f"_{name}_{suffix}_elsewhere"
            offset_cols[offset_name] = F.sum(name).over(frame(segments.across)) - F.col(
                name
            )
            segment_sum = F.sum(amount).over(frame(segments.within))
            total_cols[f"{name}_{suffix}"] = segment_sum + F.coalesce(
                offset_name, F.lit(0)
            )

    offsets_df = F.broadcast(subtotals_df.withColumns(offset_cols).select(*offset_cols))
    joined_df = segmented_df.join(offsets_df, join_key == F.col("_piece"), "left")
    return joined_df.withColumns(total_cols).drop(SEGMENT_COLUMN, *offset_cols)
