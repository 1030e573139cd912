"""Shared vector search helpers: input validation, size-bounded query blocks and final ranking."""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddwood.plans.bounded import collect_if_small
from oddwood.plans.scratch import Workspace, new_scratch_path

MAX_BLOCK_BYTES = 2**25


class QueryBlock(NamedTuple):
    """Queries of the same dimension. The broadcast holds their ascending ids and vector matrix."""

    size: int
    width: int
    shared: Broadcast


def filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return `(vec_id, vector)` for rows with a non-null id and a vector of finite values."""
    vectors = df.select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.col(vector_column).alias("vector"),
    )
    # NaN sorts above infinity, and a null component makes the condition null, so both are dropped.
    all_finite = F.forall(
        "vector", lambda value: F.abs(value.cast("double")) < math.inf
    )
    return vectors.filter(F.col("vec_id").isNotNull() & all_finite)


def squared_norm(vector: Column | str) -> Column:
    """Return the squared L2 norm in double precision."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, value: acc + F.pow(value, 2))


def as_matrix(batch: pa.RecordBatch, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in `batch` and a matrix with one row per vector."""
    return batch["vec_id"].to_numpy(), batch["vector"].flatten().to_numpy().reshape(
        len(batch), dim
    )


def search_in_blocks(
    queries: DataFrame,
    search_block: Callable[[QueryBlock], DataFrame],
    score_order: Column,
    k: int,
    score_type: str,
    max_block_rows: int,
) -> DataFrame:
    """Return each query's top `k` of the `(query_id, vec_id, score)` rows from `search_block`.

    Blocks are limited to `max_block_rows` queries and `MAX_BLOCK_BYTES`, and only one is in memory
    at a time, so any number of queries is supported. Queries are deduplicated by id, keeping the
    lexicographically smallest vector.
    """
    spark = queries.sparkSession
    path = new_scratch_path(spark, "neighbours")
    schema = f"query_id BIGINT, rank INT, vec_id BIGINT, score {score_type}"
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(score_order, "vec_id")
    )
    results = spark.createDataFrame([], schema)
    with Workspace(spark) as workspace:
        deduped = workspace.stage(
            queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
        )
        for block in _split_query_blocks(deduped, max_block_rows):
            top_k = (
                search_block(block).withColumn("rank", rank).filter(F.col("rank") <= k)
            )
            top_k.select(*results.columns).write.mode("append").parquet(path)
            block.shared.destroy()
            results = spark.read.schema(schema).parquet(path)
    return results


def _split_query_blocks(queries: DataFrame, max_rows: int) -> Iterator[QueryBlock]:
    """Partition queries by dimension and id hash, splitting any oversized block in two."""
    broadcast = queries.sparkSession.sparkContext.broadcast
    for dim, count in queries.groupBy(F.size("vector")).count().collect():
        row_limit = max(1, min(max_rows, MAX_BLOCK_BYTES // (8 * dim + 8)))
        dim_queries = queries.filter(F.size("vector") == dim)
        num_blocks = 1 if count <= row_limit else math.ceil(1.25 * count / row_limit)
        pending_buckets = [(num_blocks, remainder) for remainder in range(num_blocks)]
        while pending_buckets:
            modulus, remainder = pending_buckets.pop()
            bucket = dim_queries.filter(
                F.pmod(F.xxhash64("vec_id"), F.lit(modulus)) == remainder
            )
            rows = collect_if_small(bucket, row_limit)
            if rows is None:
                pending_buckets += [
                    (2 * modulus, remainder),
                    (2 * modulus, remainder + modulus),
                ]
            elif len(rows):
                (batch,) = rows.sort_by("vec_id").combine_chunks().to_batches()
                yield QueryBlock(len(rows), dim, broadcast(as_matrix(batch, dim)))
