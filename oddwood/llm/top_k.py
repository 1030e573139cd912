"""Exact top-k search by integer inner product, through histogram selection.

All scores are computed but never sorted or shuffled. A pass over the corpus counts each query's
scores in the bins of a range. The bin in which its k-th highest lies is the range of the next
pass, until bins are single values. A last pass keeps what reaches that value.

The corpus stays where it is. In any pass a task sends at most k rows per query, so masses of equal
vectors cost no more than distinct ones.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddwood.llm.batches import Batches
from oddwood.llm.vectors import (
    QueryBlock,
    as_matrix,
    search_in_blocks,
    squared_norm,
    filter_valid_vectors,
)

MAX_BLOCK_ROWS = 4096

_BIN_BITS = 9
_NUM_BINS = 2**_BIN_BITS
_SCORES_PER_TILE = 2**21
_INT64 = np.iinfo(np.int64)


def top_inner_products(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    scale: float = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    max_block_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Each query's `k` highest scores in `corpus`, as `(query_id, rank, vec_id, score)`.

    Every component x becomes the integer `floor(scale * x)`, and a score is the exact inner
    product. Both stop at the ends of the 64-bit range. Ties go to the smaller id.

    A query's candidates are the rows with another id and a vector of the same length. If they are
    fewer than `k` it gets them all. A repeated candidate counts each time, and a repeated query
    once. Rows with a null id, a null vector or a null or non-finite component take no part. Empty
    tables give no rows. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def quantised(rows: DataFrame) -> DataFrame:
        whole = F.transform(
            "vector", lambda value: F.floor(value.cast("double") * scale)
        )
        return filter_valid_vectors(rows, id_column, vector_column).withColumn(
            "vector", whole
        )

    queries, corpus = quantised(queries), quantised(corpus)
    # No inner product exceeds the largest squared norm. The margin covers its rounding.
    (largest,) = queries.union(corpus).agg(F.max(squared_norm("vector"))).first()
    score_bits = min(int((largest or 0) * (1 + 1e-6)).bit_length() + 1, 64)

    def search(block: QueryBlock) -> DataFrame:
        candidates = corpus.filter(F.size("vector") == block.width)
        return _select_local_top_k(
            candidates, block, _find_kth_scores(candidates, block, k, score_bits), k
        )

    return search_in_blocks(
        queries, search, F.desc("score"), k, "BIGINT", max_block_rows
    )


def _find_kth_scores(
    candidates: DataFrame, block: QueryBlock, k: int, score_bits: int
) -> np.ndarray:
    """Each query's k-th highest score, or its lowest. A pass settles `_BIN_BITS` of its bits."""
    lowest = np.full(block.size, -_NUM_BINS // 2)
    wanted = np.full(block.size, k)
    from_top = Window.partitionBy("query").orderBy(F.desc("bin"))
    for level in reversed(range(math.ceil(score_bits / _BIN_BITS))):
        located = (
            _build_score_histograms(
                candidates, block, lowest, level * _BIN_BITS, wanted
            )
            .repartition("query")
            .groupBy("query", "wanted", "bin")
            .agg(F.sum("count").alias("count"))
            .withColumn("above", F.sum("count").over(from_top) - F.col("count"))
            .filter(F.col("above") < F.col("wanted"))
            .groupBy("query")
            .agg(F.min("bin").alias("bin"), F.max("above").alias("above"))
            .toArrow()
        )
        query, bins, above = (
            located[name].to_numpy() for name in ("query", "bin", "above")
        )
        lowest[query] += bins
        wanted[query] -= above
        if level:
            lowest <<= _BIN_BITS
    return lowest


def _build_score_histograms(
    candidates: DataFrame,
    block: QueryBlock,
    lowest: np.ndarray,
    shift: int,
    wanted: np.ndarray,
) -> DataFrame:
    """Each task's counts of `score >> shift` in the bins from each query's `lowest` upwards.

    A task leaves out the bins below its own `wanted`-th score, since the global one is no lower.
    """

    def count(batches: Batches) -> Batches:
        counts = np.zeros((block.size, _NUM_BINS), np.int64)
        first_cells = _NUM_BINS * np.arange(block.size)[:, None]
        for _, scores, allowed in _score_tiles(batches, block):
            bins = (scores >> shift) - lowest[:, None]
            in_range = allowed & (bins >= 0) & (bins < _NUM_BINS)
            np.add.at(counts.reshape(-1), (bins + first_cells)[in_range], 1)
        above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        query, bins = np.nonzero((counts > 0) & (above < wanted[:, None]))
        yield pa.record_batch(
            {
                "query": query,
                "wanted": wanted[query],
                "bin": bins,
                "count": counts[query, bins],
            }
        )

    return candidates.mapInArrow(
        count, "query BIGINT, wanted BIGINT, bin BIGINT, count BIGINT"
    )


def _select_local_top_k(
    candidates: DataFrame, block: QueryBlock, kth: np.ndarray, k: int
) -> DataFrame:
    """The scores of at least `kth`: each task's best `k` per query, ties to the smaller id."""

    def keep(batches: Batches) -> Batches:
        best = np.empty((3, 0), np.int64)
        for ids, scores, allowed in _score_tiles(batches, block):
            tied = allowed & (scores == kth[:, None])
            tied &= tied.cumsum(axis=1, dtype=np.int32) <= k
            query, row = np.nonzero(tied | (allowed & (scores > kth[:, None])))
            best = np.hstack([best, [query, ids[row], scores[query, row]]])
            best = best[:, np.lexsort((best[1], ~best[2], best[0]))]
            best = best[
                :, np.arange(best.shape[1]) - np.searchsorted(best[0], best[0]) < k
            ]
        query_ids, _ = block.shared.value
        yield pa.record_batch(
            {"query_id": query_ids[best[0]], "vec_id": best[1], "score": best[2]}
        )

    return candidates.mapInArrow(keep, "query_id BIGINT, vec_id BIGINT, score BIGINT")


def _score_tiles(
    batches: Batches, block: QueryBlock
) -> Iterator[tuple[np.ndarray, ...]]:
    """For a few candidates at a time: their ids, ascending, all scores, and which of them count."""
    query_ids, queries = block.shared.value
    step = max(1, _SCORES_PER_TILE // block.size)
    for batch in batches:
        ids, vectors = as_matrix(batch.sort_by("vec_id"), block.width)
        for start in range(0, len(ids), step):
            tile = slice(start, start + step)
            yield ids[tile], _inner_products(queries, vectors[tile]), query_ids[
                :, None
            ] != ids[tile]


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products: in doubles where they hold every partial sum, else in big integers."""
    left_real = left.astype(np.float64)
    right_real = right.astype(np.float64)
    large_left = np.linalg.norm(left_real, axis=1) >= 2**26
    large_right = np.linalg.norm(right_real, axis=1) >= 2**26
    left_real[large_left], right_real[large_right] = 0, 0
    products = (left_real @ right_real.T).astype(np.int64)
    if large_left.any():
        products[large_left] = _bigint_inner_products(left[large_left], right)
    if large_right.any():
        products[:, large_right] = _bigint_inner_products(left, right[large_right])
    return products


def _bigint_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(object) @ right.astype(object).T).clip(_INT64.min, _INT64.max)
