"""Approximate nearest neighbour search using an LSH Forest.

Based on Bawa, Condie and Ganesan (2005). Each tree hashes a vector to 56 bits, one per random
hyperplane, and is stored as a sorted array of hashes. A search starts at the query's longest
matching prefix, then shortens the prefix one bit at a time across all trees. Every row that shares
a prefix becomes a candidate and is ranked by exact distance.

The search stops once any row closer than the current k-th best would have been found with
probability `recall`. Search effort therefore adapts to the data, with no training or tuning.
Hyperplane hashes only capture angles, so each shard holds vectors of similar norm, which allows a
distance to be converted to an angle.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddwood.functions.draws import DEFAULT_SEED
from oddwood.llm.batches import Batches, rebatch_by_cost, ranges
from oddwood.llm.vectors import (
    QueryBlock,
    as_matrix,
    search_in_blocks,
    squared_norm,
    filter_valid_vectors,
)
from oddwood.plans.bounded import prepare_lookup_table
from oddwood.plans.evaluation import get_parallelism
from oddwood.plans.scratch import Workspace

HASH_BITS = 56
MAX_TREES = 2 ** (64 - HASH_BITS)
SHARD_BYTES = 2**24
MAX_BLOCK_ROWS = 2**16

_ENTRY_BYTES = 12
_QUERIES_PER_BATCH = 1024
# Levels near the leaves add few candidates, so batch them across levels before scoring.
_MIN_ENTRIES_TO_MEASURE = 256


class PrefixForest:
    """LSH Forest index for one shard. Each key is a tree index followed by the hash bits."""

    def __init__(self, vectors: np.ndarray, num_trees: int, seed: int):
        self._vectors = vectors
        self._num_trees = num_trees
        self._seed = seed
        self._squared_norms = np.square(vectors).sum(axis=1)
        self._norm_range = np.sqrt(
            [self._squared_norms.min(), self._squared_norms.max()]
        )
        keys = np.ascontiguousarray(self.keys_of(vectors).T)
        order = np.argsort(keys, axis=1)
        self._keys = np.take_along_axis(keys, order, axis=1).ravel()
        self._rows = order.astype(np.int32).ravel()

    def keys_of(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the hash keys, with one row per vector and one column per tree."""
        keys = np.empty((len(vectors), self._num_trees, 8), np.uint8)
        rng = np.random.default_rng(self._seed)
        for tree_idx in range(self._num_trees):
            hyperplanes = rng.standard_normal((vectors.shape[1], HASH_BITS))
            keys[:, tree_idx, 0] = tree_idx
            keys[:, tree_idx, 1:] = np.packbits(vectors @ hyperplanes > 0, axis=1)
        return keys.view(">u8")[:, :, 0].astype(np.uint64)

    def search(
        self,
        query: np.ndarray,
        keys: np.ndarray,
        unvisited: np.ndarray,
        k: int,
        recall: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and distances of the `k` nearest rows found.

        Updates the `unvisited` mask in place, setting scored rows to False.
        """
        prev_low = prev_high = np.searchsorted(self._keys, keys)
        adjacent_keys = self._keys[
            np.clip([prev_low - 1, prev_low], 0, len(self._keys) - 1)
        ]
        max_prefix_len = HASH_BITS - int((adjacent_keys ^ keys).min()).bit_length()

        top_k = np.empty(0, np.int32)
        distances = np.empty(0)
        for depth in range(max_prefix_len, -1, -1):
            suffix_mask = np.uint64(2 ** (HASH_BITS - depth) - 1)
            low = np.searchsorted(self._keys, keys & ~suffix_mask)
            high = np.searchsorted(self._keys, keys | suffix_mask, side="right")
            starts = np.append(low, prev_high)
            lengths = np.append(prev_low - low, high - prev_high)
            if depth and lengths.sum() < _MIN_ENTRIES_TO_MEASURE:
                continue
            prev_low, prev_high = low, high

            is_candidate = np.zeros_like(unvisited)
            is_candidate[self._rows[ranges(starts, lengths)]] = True
            new_rows = np.flatnonzero(is_candidate & unvisited)
            unvisited[new_rows] = False
            top_k, distances = self._nearest(query, np.append(top_k, new_rows), k)
            if (
                len(top_k) == k
                and self._miss_chance(query, distances[-1], depth) < 1 - recall
            ):
                break
            if not unvisited.any():
                break
        return top_k, distances

    def _nearest(
        self, query: np.ndarray, rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the `k` nearest of `rows` and their distances.

        Inner products prune most candidates but lose precision, so the remaining distances are
        recomputed directly.
        """
        if len(rows) > k:
            approx_scores = self._squared_norms[rows] - 2 * (
                self._vectors.take(rows, axis=0) @ query
            )
            tolerance = 1e-9 * (self._norm_range[1] ** 2 + query @ query)
            rows = rows[
                ~(approx_scores > np.partition(approx_scores, k - 1)[k - 1] + tolerance)
            ]
        distances = np.sqrt(np.square(self._vectors[rows] - query).sum(axis=1))
        order = np.lexsort((rows, distances))[:k]
        return rows[order], distances[order]

    def _miss_chance(self, query: np.ndarray, radius: float, depth: int) -> float:
        """Upper-bound the probability that all trees miss a row within `radius` at `depth`."""
        norm = np.linalg.norm(query)
        # The row norm that allows the largest angle to the query.
        row_norm = np.clip(np.sqrt(max(norm**2 - radius**2, 0)), *self._norm_range)
        cosine = np.clip(
            (norm**2 + row_norm**2 - radius**2) / (2 * norm * row_norm), -1, 1
        )
        collision_prob = 1 - np.arccos(cosine) / np.pi
        return (1 - collision_prob**depth) ** self._num_trees


def nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    recall: float = 0.95,
    num_trees: int = 128,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    seed: int = DEFAULT_SEED,
    shard_bytes: int = SHARD_BYTES,
    max_block_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query in `corpus`.

    Returns `(query_id, rank, vec_id, score)`, where `score` is the Euclidean distance in double
    precision. Every row is indexed, and each true neighbour is found with probability at least
    `recall`; `recall=1` makes the search exact. Ties are broken by the smaller ID. Results are
    deterministic for a given seed, regardless of input partitioning.

    A query's candidates are the rows with a different ID and the same vector dimension. If there
    are fewer than `k`, all are returned. Duplicate candidates are kept, while queries are
    deduplicated. Rows with a null ID, a null, empty or zero vector, or a null or non-finite
    component are excluded. Empty input returns no rows. Other columns are ignored.
    """
    if k < 1 or not 0 < recall <= 1 or not 1 <= num_trees <= MAX_TREES:
        raise ValueError(f"need k >= 1, 0 < recall <= 1 and 1 to {MAX_TREES} trees")

    def prepare_vectors(df: DataFrame) -> DataFrame:
        vectors = filter_valid_vectors(df, id_column, vector_column)
        non_zero = vectors.filter(F.exists("vector", lambda value: value != 0))
        return non_zero.withColumn("vector", F.col("vector").cast("array<double>"))

    def search_shard(shard: pa.RecordBatch, block: QueryBlock) -> Batches:
        ids, vectors = as_matrix(shard, block.width)
        forest = PrefixForest(vectors, num_trees, seed)
        for start in range(0, block.size, _QUERIES_PER_BATCH):
            batch_ids, batch_vectors = (
                part[start:][:_QUERIES_PER_BATCH] for part in block.shared.value
            )
            results = [
                forest.search(query, keys, ids != query_id, k, recall)
                for query_id, query, keys in zip(
                    batch_ids, batch_vectors, forest.keys_of(batch_vectors)
                )
            ]
            rows, distances = map(np.concatenate, zip(*results))
            query_ids = np.repeat(batch_ids, [len(top_k) for top_k, _ in results])
            yield pa.record_batch(
                {"query_id": query_ids, "vec_id": ids[rows], "score": distances}
            )

    # Within a band, squared norms differ by less than a factor of two.
    band = F.zeroifnull(F.floor(F.log2(squared_norm("vector")) + 0.5))
    banded = prepare_vectors(corpus).withColumns(
        {"width": F.size("vector"), "band": band}
    )
    spark = corpus.sparkSession
    with Workspace(spark) as workspace:
        band_counts = prepare_lookup_table(
            banded.groupBy("width", "band").count(), workspace
        )
        rows_per_width = dict(band_counts.groupBy("width").sum("count").collect())

        def search_block(block: QueryBlock) -> DataFrame:
            shard_rows = max(
                1, shard_bytes // (8 * block.width + _ENTRY_BYTES * num_trees)
            )
            num_shards = math.ceil(rows_per_width.get(block.width, 0) / shard_rows)

            def search_shards(batches: Batches) -> Batches:
                for shard in rebatch_by_cost(
                    batches, 2 * shard_rows, _unit_costs, key="shard"
                ):
                    yield from search_shard(shard, block)

            row_hash = F.xxhash64("vec_id", "vector")
            shard_key = F.xxhash64(
                "band", F.pmod(row_hash, F.ceil(F.col("count") / shard_rows))
            )
            return (
                banded.filter(F.col("width") == block.width)
                .join(band_counts, ["width", "band"])
                .select("vec_id", "vector", shard_key.alias("shard"))
                .repartition(max(get_parallelism(spark), num_shards), "shard")
                .sortWithinPartitions("shard", "vec_id", row_hash)
                .mapInArrow(
                    search_shards, "query_id BIGINT, vec_id BIGINT, score DOUBLE"
                )
            )

        sort_order = F.asc("score")
        return search_in_blocks(
            prepare_vectors(queries),
            search_block,
            sort_order,
            k,
            "DOUBLE",
            max_block_rows,
        )


def _unit_costs(batch: pa.RecordBatch) -> np.ndarray:
    return np.ones(len(batch), np.int64)


def measure_recall(approx: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of `(query_id, vec_id)` pairs in `exact` that also appear in `approx`.

    Returns 1 if `exact` is empty.
    """
    total = exact.count()
    return (
        exact.join(approx, ["query_id", "vec_id"], "semi").count() / total
        if total
        else 1.0
    )
