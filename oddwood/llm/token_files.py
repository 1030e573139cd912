"""Read and write a tokenised corpus as flat binary files that a trainer can memory-map.

A corpus is a directory of shards ordered by ascending `doc_id`. Each shard consists of three
headerless little-endian arrays:

    <shard>.tokens   token ids: uint16, or uint32 if the vocabulary requires it
    <shard>.offsets  uint64: each document's start offset, followed by the final end offset
    <shard>.docs     int64: document ids

The Parquet table `manifest` has one row per shard. Its `base` column, the token count of all
earlier shards, converts shard offsets to global offsets. Each task attempt writes under a unique
name and the manifest is written last, so files from failed or speculative attempts are never read.
"""

import uuid

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddwood.llm.batches import ROW_BYTES, Batches, rebatch_by_cost, to_binary
from oddwood.llm.tokens import ENCODE_BYTES, ID_TYPE, Encoder
from oddwood.plans.evaluation import get_parallelism
from oddwood.sources.folders import Folder

SHARD_BYTES = 2**28

_SHARD_SCHEMA = (
    "position BIGINT, shard STRING, id_bytes BIGINT, n_docs BIGINT, n_null_ids BIGINT, "
    "n_tokens BIGINT"
)
_OFFSET_TYPE = np.dtype("<u8")
_DOC_ID_TYPE = np.dtype("<i8")
_TOKENS_PER_BATCH = 2**20


def write_token_files(
    docs: DataFrame, encoder: Encoder, path: str, shard_bytes: int = SHARD_BYTES
) -> None:
    """Tokenise every text and write the corpus to `path`, which must be new or empty.

    Targets one shard per `shard_bytes` of text, and at least one per core. Executors write shards
    through PyArrow, so `path` must be on a file system that both PyArrow and Spark can access.

    Every row is a document: duplicates are preserved, and a null or empty text is encoded as just
    the end token. Null document ids sort first, and ties are broken by a hash of the text. Empty
    input produces an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    output_dir = Folder(spark, path)
    if output_dir.names():
        raise FileExistsError(path)
    corpus_uri = output_dir.uri
    token_dtype = np.dtype("<u2" if encoder.max_id < 2**16 else "<u4")

    def write_shard(batches: Batches) -> Batches:
        rebatched = rebatch_by_cost(batches, ENCODE_BYTES)
        if (batch := next(rebatched, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        shard = f"shard-{partition_id:06d}-{uuid.uuid4().hex}"
        fs, root = _resolve_file_system(corpus_uri)
        fs.create_dir(root)
        n_docs = n_null_ids = n_tokens = 0
        with (
            fs.open_output_stream(f"{root}/{shard}.tokens") as token_file,
            fs.open_output_stream(f"{root}/{shard}.offsets") as offset_file,
            fs.open_output_stream(f"{root}/{shard}.docs") as doc_file,
        ):
            offset_file.write(np.zeros(1, _OFFSET_TYPE))
            while batch is not None:
                token_ids, offsets = encoder.encode(batch["text"])
                token_file.write(token_ids.astype(token_dtype))
                offset_file.write((offsets[1:] + n_tokens).astype(_OFFSET_TYPE))
                doc_file.write(
                    batch["doc_id"].fill_null(0).to_numpy().astype(_DOC_ID_TYPE)
                )
                n_docs += len(batch)
                n_null_ids += batch["doc_id"].null_count
                n_tokens += len(token_ids)
                batch = next(rebatched, None)
        metadata = {
            "position": partition_id,
            "shard": shard,
            "id_bytes": token_dtype.itemsize,
        }
        counts = {"n_docs": n_docs, "n_null_ids": n_null_ids, "n_tokens": n_tokens}
        yield pa.RecordBatch.from_pylist([metadata | counts])

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    (total_bytes,) = texts.agg(
        F.sum(F.zeroifnull(F.octet_length("text")) + ROW_BYTES)
    ).first()
    num_shards = max(get_parallelism(spark), (total_bytes or 0) // shard_bytes)
    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    shards = (
        texts.repartitionByRange(num_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_shard, _SHARD_SCHEMA)
    )
    # An unpartitioned window is safe here: there is only one small row per shard.
    running_total = F.sum("n_tokens").over(Window.orderBy("position"))
    shards.withColumn("base", running_total - F.col("n_tokens")).write.parquet(
        f"{path}/manifest"
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest of the corpus at `path`: each shard's position, name, counts and `base`."""
    return spark.read.schema(f"{_SHARD_SCHEMA}, base BIGINT").parquet(
        f"{path}/manifest"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the corpus at `path` as one `(doc_id, start, n_tokens, ids)` row per document.

    `start` is the document's global token offset. `ids` is binary: little-endian uint32.
    """
    corpus_uri = Folder(spark, path).uri

    def read_shards(batches: Batches) -> Batches:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_shard_documents(corpus_uri, entry)

    manifest = read_manifest(spark, path)
    partitioned = manifest.repartitionById(
        max(1, manifest.count()), F.col("position").cast("int")
    )
    schema = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    return partitioned.mapInArrow(read_shards, schema)


def _read_shard_documents(corpus_uri: str, entry: dict) -> Batches:
    """Yield batches of documents from the shard described by a manifest entry."""
    stem = f"{corpus_uri}/{entry['shard']}"
    token_dtype = np.dtype(f"<u{entry['id_bytes']}")
    with _open(f"{stem}.offsets") as offset_file, _open(f"{stem}.docs") as doc_file:
        offsets = np.frombuffer(offset_file.read_buffer(), _OFFSET_TYPE).astype(
            np.int64
        )
        doc_ids = np.frombuffer(doc_file.read_buffer(), _DOC_ID_TYPE).astype(np.int64)
    doc_ids = pa.array(doc_ids, mask=np.arange(len(doc_ids)) < entry["n_null_ids"])

    with _open(f"{stem}.tokens") as token_file:
        actual_counts = (
            len(doc_ids),
            len(offsets) - 1,
            token_file.size() / token_dtype.itemsize,
        )
        if actual_counts != (entry["n_docs"], entry["n_docs"], entry["n_tokens"]):
            raise OSError(
                f"the files of {stem} do not have the sizes that the manifest states"
            )
        start = 0
        while start < len(doc_ids):
            end = np.searchsorted(offsets[:-1], offsets[start] + _TOKENS_PER_BATCH)
            bounds = offsets[start : end + 1]
            token_file.seek(bounds[0] * token_dtype.itemsize)
            buffer = token_file.read_buffer(
                (bounds[-1] - bounds[0]) * token_dtype.itemsize
            )
            token_ids = np.frombuffer(buffer, token_dtype).astype(ID_TYPE)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:end],
                    "start": entry["base"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": to_binary(token_ids, bounds - bounds[0]),
                }
            )
            start = end


def _open(uri: str) -> pa.NativeFile:
    """Memory-map a local file, or open a remote file for range reads."""
    fs, path = _resolve_file_system(uri)
    is_local = isinstance(fs, pyarrow.fs.LocalFileSystem)
    return pa.memory_map(path) if is_local else fs.open_input_file(path)


def _resolve_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), rest
    return pyarrow.fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)
