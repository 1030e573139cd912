"""Discretize features into bin indices and pack them into blocks for cheap repeated scans."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddwood.forest.arrays import to_matrix
from oddwood.functions.numbers import is_labelled, is_valid_vector
from oddwood.plans.scratch import checkpoint

# As in MLlib, bin edges are computed from a sample. The trees are still trained on all rows.
_MIN_EDGE_SAMPLE = 10_000

# Blocks are large enough to amortize NumPy overhead and small enough to fit in the CPU cache.
_MAX_BLOCK_ROWS = 70_000
_MAX_BLOCK_CELLS = 2**24
_MAX_ROWS_PER_TASK = 2_000_000

# Up to this many edges, comparing values with all of them is faster than a binary search.
_MAX_COMPARED_EDGES = 64

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 2**33

_ARROW_BATCH_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_UNLIMITED_BATCH_BYTES = 2**31 - 1

_PACKED_SCHEMA = (
    "part_no BIGINT, position BIGINT, codes BINARY, edges ARRAY<ARRAY<DOUBLE>>"
)


def validate_examples(examples: DataFrame, width: int) -> DataFrame:
    """`(label, features)`; reading a row fails unless a model can learn from it."""
    error = F.raise_error(
        f"a training row needs a label of 0 or 1 and {width} finite features"
    )
    features = F.when(
        is_labelled() & is_valid_vector(width), F.col("features")
    ).otherwise(error)
    return examples.select("label", features.cast("array<double>").alias("features"))


def _compute_bin_edges(
    examples: DataFrame, num_rows: int, max_bins: int, seed: int
) -> Column:
    """Return a scalar subquery with each feature's ascending edges for at most `max_bins` bins."""

    def compute_feature_edges(value_counts: pa.Table) -> pa.Table:
        value_counts = value_counts.sort_by("value")
        edges = _equal_frequency_edges(
            value_counts["value"].to_numpy(), value_counts["count"].to_numpy(), max_bins
        )
        return pa.table({"feature": value_counts["feature"][:1], "edges": [edges]})

    fraction = min(1.0, max(_MIN_EDGE_SAMPLE, max_bins**2) / num_rows)
    values_df = examples.sample(fraction, seed).select(
        F.posexplode("features").alias("feature", "value")
    )
    by_feature = values_df.groupBy("feature", "value").count().groupBy("feature")
    edges_df = by_feature.applyInArrow(
        compute_feature_edges, "feature INT, edges ARRAY<DOUBLE>"
    )
    return edges_df.agg(
        F.sort_array(F.collect_list(F.struct("feature", "edges")))["edges"]
    ).scalar()


def _equal_frequency_edges(
    values: np.ndarray, counts: np.ndarray, max_bins: int
) -> np.ndarray:
    """Return midpoints between sorted distinct values that approximate equal-frequency bins."""
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) <= max_bins:
        return midpoints
    rows_per_bin, edges = counts.sum() / max_bins, []
    for midpoint, cumulative_count, next_count in zip(
        midpoints, counts.cumsum(), counts[1:]
    ):
        if cumulative_count + next_count / 2 > rows_per_bin * (len(edges) + 1):
            edges.append(midpoint)
    return np.array(edges)


def get_code_dtype(edges: list[np.ndarray]) -> np.dtype:
    """Return the smallest dtype that fits every code: one byte for up to 128 bins."""
    return np.min_scalar_type(2 * max(map(len, edges)) + 1)


def build_binned_blocks(
    examples: DataFrame, num_rows: int, width: int, max_bins: int, seed: int
) -> tuple[DataFrame, list[np.ndarray]]:
    """Return all rows encoded as `(block_no, codes)`, along with each feature's bin edges.

    Codes are (features x rows) matrices of 2 * bin + label. A single query computes edges and
    codes, so both reuse the same shuffle of `examples` and only the codes are materialized.

    A block's number and content depend only on the partitioning and row order of `examples`, which
    a retry may change. Blocks are therefore checkpointed before being evenly repartitioned.
    """
    spark = examples.sparkSession
    rows_per_block = min(_MAX_BLOCK_ROWS, math.ceil(_MAX_BLOCK_CELLS / width))

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        edges = [
            np.array(feature_edges) for feature_edges in first_batch["edges"][0].as_py()
        ]
        encoded = (
            _encode_batch(batch, edges) for batch in chain([first_batch], batches)
        )
        for position, codes in enumerate(_rebatch_matrices(encoded, rows_per_block)):
            block_key = {
                "part_no": [TaskContext.get().partitionId()],
                "position": [position],
            }
            yield pa.record_batch(
                block_key
                | {"codes": [codes.tobytes()], "edges": first_batch["edges"][:1]}
            )

    is_first_in_partition = F.monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    first_row_edges = F.when(
        is_first_in_partition, _compute_bin_edges(examples, num_rows, max_bins, seed)
    )
    with _limit_batches_by_rows(spark, rows_per_block):
        packed_df = checkpoint(
            examples.withColumn("edges", first_row_edges).mapInArrow(
                pack_blocks, _PACKED_SCHEMA
            )
        )

    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = num_cores * math.ceil(num_rows / _MAX_ROWS_PER_TASK / num_cores)
    block_no = F.col("position") * packed_df.rdd.getNumPartitions() + F.col("part_no")
    blocks = packed_df.select(block_no.alias("block_no"), "codes")
    repartitioned_df = checkpoint(
        blocks.repartitionById(
            num_partitions, (F.col("block_no") % num_partitions).cast("int")
        )
    )
    return repartitioned_df, [
        np.array(feature_edges)
        for feature_edges in packed_df.select("edges").first().edges
    ]


@contextmanager
def _limit_batches_by_rows(spark: SparkSession, max_rows: int) -> Iterator[None]:
    """Disable Spark's per-row Arrow batch size check if batches already have at most `max_rows`.

    A byte limit set explicitly on the session is preserved.
    """
    is_bounded = 0 < int(spark.conf.get(_ARROW_BATCH_ROWS_KEY)) <= max_rows
    if not is_bounded or spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is not None:
        yield
        return
    spark.conf.set(_ARROW_BATCH_BYTES_KEY, _UNLIMITED_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(_ARROW_BATCH_BYTES_KEY)


def _encode_batch(batch: pa.RecordBatch, edges: list[np.ndarray]) -> np.ndarray:
    """Encode a batch as (features x rows) codes. A value's bin is the number of edges below it."""
    dtype = get_code_dtype(edges)

    def assign_bins(feature_edges: np.ndarray, column: np.ndarray) -> np.ndarray:
        if len(feature_edges) > _MAX_COMPARED_EDGES:
            return np.searchsorted(feature_edges, column)
        return (
            (column > feature_edges[:, None]).view(np.uint8).sum(axis=0, dtype=np.uint8)
        )

    columns = np.ascontiguousarray(to_matrix(batch["features"], len(edges)).T)
    bins = np.array(
        [
            assign_bins(feature_edges, column)
            for feature_edges, column in zip(edges, columns)
        ],
        dtype,
    )
    return 2 * bins + batch["label"].to_numpy(zero_copy_only=False).astype(dtype)


def _rebatch_matrices(
    matrices: Iterable[np.ndarray], length: int
) -> Iterator[np.ndarray]:
    """Yield the columns of `matrices` in order, in chunks of `length`; the last may be smaller."""
    buffer = None
    for matrix in matrices:
        buffer = matrix if buffer is None else np.hstack([buffer, matrix])
        while buffer.shape[1] > length:
            yield buffer[:, :length]
            buffer = buffer[:, length:]
    if buffer is not None:
        yield buffer
