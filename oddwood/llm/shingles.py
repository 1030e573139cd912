"""Build shingle sets from texts and prune those that cannot be similar to any other set.

Identical sets share a `set_id`, so downstream steps treat exact duplicates as a single set.
"""

import math
from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddwood.llm.batches import (
    Batches,
    rebatch_by_cost,
    from_binary,
    limit_arrow_batch_bytes,
    ranges,
    release_memory,
    to_binary,
)
from oddwood.llm.words import mix64, build_shingle_sets
from oddwood.plans.bounded import prepare_lookup_table
from oddwood.plans.scratch import Workspace

_HASH_BYTES = 2**19
_COMBINE_BYTES = 2**22
_BUCKET_SHINGLES = 2**21
_MAX_TASKS = 2**17
_MULTIPLE_SETS_ID = 0
_PACKED_SCHEMA = "bucket INT, set_ids BINARY, values BINARY"


def row_key() -> Column:
    """Return a hash key that distinguishes rows even when their ids are null or duplicated."""
    return F.xxhash64("doc_id", "text")


def min_required_overlap(threshold: Fraction) -> Column:
    """Return the minimum number of shingles a set of `size` must share with any similar set."""
    numerator, denominator = threshold.as_integer_ratio()
    return F.expr(f"(size * {numerator} + {denominator - 1}) div {denominator}")


def build_candidate_sets(
    docs: DataFrame, width: int, threshold: Fraction, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the row-to-set mapping and the sets with enough shared shingles to have a match.

    The first DataFrame is `(doc_id, row_key, set_id, size)`, with a null `set_id` for empty sets.
    The second is `(set_id, size, shingles)`, with shingles sorted by ascending frequency. It only
    includes shingles that occur in multiple sets, since no others contribute to an overlap.
    """
    limit_arrow_batch_bytes(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long"), row_key().alias("row_key"), "text"
    )
    set_sizes = _sets(texts, width, with_shingles=False)
    doc_sets, num_shingles = workspace.stage_and_sum(set_sizes, F.col("size"))

    representatives = (
        doc_sets.filter(F.col("size") > 0)
        .unionByName(
            _count_exclusive_shingles(texts, width, num_shingles),
            allowMissingColumns=True,
        )
        .groupBy("set_id")
        .agg(
            F.min("row_key").alias("row_key"),
            F.max("size").alias("size"),
            F.zeroifnull(F.sum("n_private")).alias("n_private"),
        )
        .filter(F.col("size") - F.col("n_private") >= min_required_overlap(threshold))
    )
    candidates = texts.join(
        prepare_lookup_table(representatives.select("row_key"), workspace),
        "row_key",
        "semi",
    )
    sets = workspace.stage(_sets(candidates.distinct(), width, with_shingles=True))

    postings = sets.select("set_id", "size", F.explode("shingles").alias("shingle"))
    shingle_freqs = workspace.stage(
        postings.groupBy("shingle").count().filter(F.col("count") > 1)
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"]
    shared_shingles = (
        postings.join(shingle_freqs, "shingle")
        .repartition("set_id")
        .groupBy("set_id", "size")
        .agg(rarest_first.alias("shingles"))
    )
    return doc_sets, shared_shingles.filter(
        F.size("shingles") >= min_required_overlap(threshold)
    )


def _set_ids(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
    return mix64(np.diff(prefix_sums[offsets])).view(np.int64)


def _sets(texts: DataFrame, width: int, with_shingles: bool) -> DataFrame:
    def compute_sets(batches: Batches) -> Batches:
        for batch in rebatch_by_cost(batches, _HASH_BYTES):
            shingles, offsets = build_shingle_sets(batch["text"], width)
            sizes = np.diff(offsets)
            columns = {
                "doc_id": batch["doc_id"],
                "row_key": batch["row_key"],
                "set_id": pa.array(_set_ids(shingles, offsets), mask=sizes == 0),
                "size": sizes,
            }
            if with_shingles:
                columns["shingles"] = pa.ListArray.from_arrays(
                    offsets, shingles.view(np.int64)
                )
            yield pa.record_batch(columns)

    schema = "doc_id BIGINT, row_key BIGINT, set_id BIGINT, size BIGINT"
    return texts.mapInArrow(
        compute_sets, schema + ", shingles ARRAY<BIGINT>" * with_shingles
    )


def _count_exclusive_shingles(
    texts: DataFrame, width: int, num_shingles: int
) -> DataFrame:
    """Count each set's shingles that occur in no other set, as `(set_id, n_private)`.

    This is the only step that shuffles every shingle, so many entries are packed into each row and
    shingles are truncated to 32-bit hashes. A collision makes a shingle look shared, which can
    retain an extra candidate but never drop one. A frequent shingle is emitted once per batch.
    """
    num_buckets = max(1, math.ceil(num_shingles / _BUCKET_SHINGLES))

    def pack_by_bucket(
        keys: np.ndarray, set_ids: np.ndarray, values: np.ndarray
    ) -> pa.RecordBatch:
        buckets = (keys.view(np.uint64) >> 32) * num_buckets >> 32
        buckets = buckets.astype(np.min_scalar_type(num_buckets))
        order = np.argsort(buckets, kind="stable")
        bucket_ids, starts = np.unique(buckets[order], return_index=True)
        offsets = np.append(starts, len(order))
        return pa.record_batch(
            {
                "bucket": bucket_ids.astype(np.int32),
                "set_ids": to_binary(set_ids[order], offsets),
                "values": to_binary(values.astype(np.uint32)[order], offsets),
            }
        )

    def reduce_by_bucket(
        packed: DataFrame, reducer: Callable, schema: str
    ) -> DataFrame:
        def unpack_and_reduce(bucket: pa.Table) -> pa.Table:
            release_memory()
            set_ids, _ = from_binary(bucket["set_ids"].combine_chunks(), np.int64)
            values, _ = from_binary(bucket["values"].combine_chunks(), np.uint32)
            return pa.table(reducer(set_ids, values))

        partitioned = packed.repartitionById(min(num_buckets, _MAX_TASKS), "bucket")
        return partitioned.groupBy("bucket").applyInArrow(unpack_and_reduce, schema)

    def emit_shingles(batches: Batches) -> Batches:
        for batch in rebatch_by_cost(batches, _COMBINE_BYTES):
            shingles, set_ids = _distinct_shingles(batch, width)
            yield pack_by_bucket(shingles, set_ids, shingles)

    def count_exclusive(
        shingle_set_ids: np.ndarray, shingles: np.ndarray
    ) -> pa.RecordBatch:
        is_exclusive = _occurs_once(shingles) & (shingle_set_ids != _MULTIPLE_SETS_ID)
        set_ids, counts = np.unique(shingle_set_ids[is_exclusive], return_counts=True)
        return pack_by_bucket(set_ids, set_ids, counts)

    def sum_counts(set_ids: np.ndarray, counts: np.ndarray) -> pa.Table:
        partial_counts = pa.table({"set_id": set_ids, "count": counts.astype(np.int64)})
        sums = partial_counts.group_by("set_id", use_threads=False).aggregate(
            [("count", "sum")]
        )
        return sums.rename_columns({"count_sum": "n_private"})

    packed_shingles = texts.select("text").mapInArrow(emit_shingles, _PACKED_SCHEMA)
    packed_counts = reduce_by_bucket(packed_shingles, count_exclusive, _PACKED_SCHEMA)
    return reduce_by_bucket(
        packed_counts, sum_counts, "set_id BIGINT, n_private BIGINT"
    )


def _distinct_shingles(
    batch: pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's distinct shingles and their set ids (`_MULTIPLE_SETS_ID` if shared)."""
    parts = [
        build_shingle_sets(part["text"], width)
        for part in rebatch_by_cost([batch], _HASH_BYTES)
    ]
    sizes = np.concatenate([np.diff(offsets) for _, offsets in parts])
    all_set_ids = np.concatenate([_set_ids(*part) for part in parts])
    set_ids, first_rows = np.unique(all_set_ids, return_index=True)
    deduped_indices = ranges((np.cumsum(sizes) - sizes)[first_rows], sizes[first_rows])
    shingles = np.concatenate([values for values, _ in parts])[deduped_indices]

    is_unique = _occurs_once(shingles)
    duplicates, _ = np.unique(shingles[~is_unique], return_counts=True)
    shingle_set_ids = [
        np.repeat(set_ids, sizes[first_rows])[is_unique],
        np.full(len(duplicates), _MULTIPLE_SETS_ID),
    ]
    return np.concatenate([shingles[is_unique], duplicates]), np.concatenate(
        shingle_set_ids
    )


def _occurs_once(hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes whose lower 32 bits are unique."""
    # Packing hash and index into one sort key is several times faster than `argsort`.
    keys = hashes.astype(np.uint64)
    keys <<= 32
    keys |= np.arange(len(keys), dtype=np.uint32)
    keys.sort()
    repeats = np.flatnonzero((keys[1:] ^ keys[:-1]) < 2**32)
    is_unique = np.ones(len(keys), bool)
    is_unique[keys[repeats].astype(np.uint32)] = is_unique[
        keys[repeats + 1].astype(np.uint32)
    ] = False
    return is_unique
