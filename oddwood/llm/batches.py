"""Conversions between Arrow batches and NumPy arrays inside tasks, with bounded memory use."""

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

Batches = Iterator[pa.RecordBatch]

# Per-row overhead added to the text size, so that a byte limit also bounds the row count.
ROW_BYTES = 256

_SUM_BLOCK = 2**14
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Lower the session's maximum Arrow batch size in bytes, unless the user has already set it.

    Text data fills Spark's default of 64 MB, and a task holds several such batches off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))


def release_memory() -> None:
    """Release unused Arrow pool memory, which a reused worker would otherwise hold across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def text_cost(batch: pa.RecordBatch) -> np.ndarray:
    """Return each row's cost in bytes: the size of its `text` column plus `ROW_BYTES`."""
    return (
        pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        + ROW_BYTES
    )


def rebatch_by_cost(
    batches: Iterable[pa.RecordBatch],
    max_cost: int,
    cost_fn: Callable[[pa.RecordBatch], np.ndarray] = text_cost,
    key: str | None = None,
) -> Batches:
    """Regroup consecutive rows into batches that share a `key` and cost at most `max_cost`.

    A row that exceeds `max_cost` gets its own batch. Costs must be positive. The output does not
    depend on the input batch boundaries.
    """
    pending, total_cost, current_key = [], 0, None
    for batch in batches:
        keys = batch[key].to_pylist() if key else itertools.repeat(None)
        start = 0
        for row_idx, (row_cost, row_key) in enumerate(
            zip(cost_fn(batch).tolist(), keys)
        ):
            if total_cost and (
                row_key != current_key or total_cost + row_cost > max_cost
            ):
                yield pa.concat_batches([*pending, batch[start:row_idx]])
                pending, total_cost, start = [], 0, row_idx
            total_cost = total_cost + row_cost
            current_key = row_key
        pending.append(batch[start:])
    if total_cost:
        yield pa.concat_batches(pending)


def apply_in_chunks(
    func: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    texts: pa.Array,
    max_bytes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Apply `func` to `texts` in chunks of `max_bytes` and merge the values and offsets."""
    chunks = rebatch_by_cost([pa.record_batch({"text": texts})], max_bytes)
    values, offsets = zip(*(func(chunk["text"]) for chunk in chunks))
    return np.concatenate(values), lengths_to_offsets(
        np.concatenate([*map(np.diff, offsets)])
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def from_binary(
    values: pa.Array, dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary array to a flat array and offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return data, (offsets - offsets[0]) // data.itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the segments of a flat array as an Arrow binary array, without copying the values."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data]
    )


def from_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert an array of non-null lists to a flat array and offsets."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def sum_over_partitions(
    df: DataFrame, count_fn: Callable[[Batches], np.ndarray]
) -> np.ndarray:
    """Sum the equal-length int64 vectors that `count_fn` returns for each partition.

    The vectors are summed block by block on the executors, so only the total is collected.
    """
    schema = "start BIGINT, counts BINARY"

    def encode_blocks(blocks: dict[int, np.ndarray]) -> Batches:
        for start, counts in blocks.items():
            yield pa.record_batch({"start": [start], "counts": [counts.tobytes()]})

    def decode_blocks(
        batch: pa.RecordBatch | pa.Table,
    ) -> Iterator[tuple[int, np.ndarray]]:
        for start, counts in zip(batch["start"], batch["counts"]):
            yield start.as_py(), np.frombuffer(counts.as_py(), np.int64)

    def count_partition(batches: Batches) -> Batches:
        counts = count_fn(batches)
        starts = range(0, len(counts), _SUM_BLOCK)
        blocks = {start: counts[start : start + _SUM_BLOCK] for start in starts}
        return encode_blocks(
            {start: block for start, block in blocks.items() if block.any()}
        )

    def sum_blocks(batches: Batches) -> Batches:
        sums = {}
        for start, counts in itertools.chain.from_iterable(map(decode_blocks, batches)):
            sums[start] = sums.get(start, 0) + counts
        return encode_blocks(sums)

    total = count_fn(iter(()))
    sums_df = (
        df.mapInArrow(count_partition, schema)
        .repartition("start")
        .mapInArrow(sum_blocks, schema)
    )
    for start, counts in decode_blocks(sums_df.toArrow()):
        total[start : start + len(counts)] = counts
    return total
