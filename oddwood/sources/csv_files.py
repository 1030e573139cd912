"""Read directories of CSV files in batch or streaming mode.

A file named `<number>.csv` uses that number as its `file_id`. A large file may be split into parts
named `<number>.part<k>.csv`, which are treated as one file ordered by k. Any other file is
identified by a hash of its path.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from oddwood.functions import text
from oddwood.plans.bounded import prepare_lookup_table
from oddwood.plans.evaluation import with_pushdown_barrier
from oddwood.plans.scratch import stage
from oddwood.plans.segments import so_far

Reader = DataFrameReader | DataStreamReader

_NUMBERED_FILE_PATTERN = r"\A(-?[0-9]+)(?:\.part([0-9]+))?\.csv(?:\.\w+)?\z"

# Spark's default file open cost of 4 MB results in one task for every 32 small files.
# Parsing that much text takes far longer than opening a file.
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
_OPEN_COST = "32k"


def _extract_file_name_number(group: int) -> Column:
    return text.extract_integer("_metadata.file_name", _NUMBERED_FILE_PATTERN, group)


def file_id() -> Column:
    """Return the ID of each row's source file. Must be selected directly from a file scan."""
    return F.coalesce(
        _extract_file_name_number(1), F.xxhash64("_metadata.file_path")
    ).alias("file_id")


def list_files(reader: DataFrameReader, path: str) -> DataFrame:
    """Return a `(file_id, file_path)` lookup for non-empty files without reading their content."""
    parts_df = reader.format("binaryFile").load(path).select(file_id(), "path")
    return parts_df.groupBy("file_id").agg(F.min("path").alias("file_path"))


def read_lines(reader: Reader, path: str) -> DataFrame:
    """Return `(file_id, line)` for every line under `path`, without a shuffle."""
    return read_line_blocks(reader, path).drop("block")


def read_line_blocks(reader: Reader, path: str) -> DataFrame:
    """Return `(file_id, block, line)`, where `block` identifies the file split read by one task."""
    block = F.struct(
        _extract_file_name_number(2).alias("part"), "_metadata.file_block_start"
    )
    return reader.text(path).select(
        file_id(), block.alias("block"), F.col("value").alias("line")
    )


def stage_in_file_order(df: DataFrame) -> DataFrame:
    """Stage `df` with the row IDs required by `number_in_file_order`.

    `df` must derive from `read_line_blocks` through projections and filters only, so that row IDs
    are consecutive within a block. The IDs are materialized because a rescan could change them.
    """
    with _pack_small_files(df.sparkSession):
        return stage(df.withColumn("_row_id", F.monotonically_increasing_id()))


@contextmanager
def _pack_small_files(spark: SparkSession) -> Iterator[None]:
    """Lower the file open cost, unless explicitly set, so scans are partitioned mainly by size."""
    if spark.conf.get(_OPEN_COST_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_OPEN_COST_SETTING, _OPEN_COST)
    try:
        yield
    finally:
        spark.conf.unset(_OPEN_COST_SETTING)


def number_in_file_order(df: DataFrame, output_col: str) -> DataFrame:
    """Add 1-based row numbers per file to the output of `stage_in_file_order`.

    A per-block offset converts row IDs to row numbers, which avoids sorting the files.
    """
    block_stats_df = df.groupBy("file_id", "block").agg(
        F.count("*").alias("size"), F.max("_row_id").alias("last_id")
    )
    last_row_number = F.sum("size").over(
        so_far(Window.partitionBy("file_id").orderBy("block"))
    )
    offsets_df = block_stats_df.select(
        "file_id", "block", (last_row_number - F.col("last_id")).alias("_offset")
    )
    return (
        df.join(prepare_lookup_table(offsets_df), ["file_id", "block"])
        .withColumn(output_col, F.col("_row_id") + F.col("_offset"))
        .drop("block", "_row_id", "_offset")
    )


def read_numbered_lines(reader: DataFrameReader, path: str) -> DataFrame:
    """Return `(file_id, line_no, line)` for every line under `path`."""
    lines = number_in_file_order(
        stage_in_file_order(read_line_blocks(reader, path)), "line_no"
    )
    return lines.select("file_id", "line_no", "line")


def read_headers(reader: DataFrameReader, path: str) -> DataFrame:
    """Return each file's first line as `(file_id, header)`, aggregating only first blocks."""
    sort_key = F.struct(_extract_file_name_number(2), F.monotonically_increasing_id())
    first_blocks_df = _read_first_blocks(reader, path).select(
        file_id(), sort_key.alias("place"), "value"
    )
    return first_blocks_df.groupBy("file_id").agg(
        F.min_by("value", "place").alias("header")
    )


def read_first_lines(reader: DataFrameReader, path: str) -> DataFrame:
    """Return the first `line` of every file and part file, reading only first blocks."""
    return (
        _flag_first_lines(_read_first_blocks(reader, path))
        .filter("is_first")
        .select("line")
    )


def read_lines_after_first(reader: Reader, path: str) -> DataFrame:
    """Return `(file_id, line)`, always skipping the first line of every file and part file."""
    return _flag_first_lines(reader.text(path)).filter("NOT is_first").drop("is_first")


def to_fields(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse each CSV `line` into string columns by position, handling quoted fields.

    Empty and missing fields become null. Any extra fields are ignored.
    """
    split_df = lines.select(
        with_pushdown_barrier(text.split_quoted(F.col("line"))).alias("fields")
    )
    fields = (text.unquote(F.get("fields", position)) for position in range(len(names)))
    return split_df.select(*(F.nullif(field, F.lit("")) for field in fields)).toDF(
        *names
    )


def _read_first_blocks(reader: DataFrameReader, path: str) -> DataFrame:
    return reader.text(path).filter(F.col("_metadata.file_block_start") == 0)


def _flag_first_lines(scan_df: DataFrame) -> DataFrame:
    """Return `(file_id, line, is_first)` for a batch or streaming text scan, without a shuffle.

    Scans have no line numbers but read each block sequentially, so line 1 is the start of a file's
    first block. Only one integer per line is sent to Python to detect that boundary.
    """

    @F.arrow_udf("boolean")
    def is_file_start(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_id = 0
        for batch in batches:
            block_ids = np.append(previous_id, batch.to_numpy())
            yield pa.array((block_ids[1:] != block_ids[:-1]) & (block_ids[1:] != 0))
            previous_id = block_ids[-1]

    in_first_block = F.col("_metadata.file_block_start") == 0
    first_block_id = F.when(
        in_first_block, F.xxhash64("_metadata.file_path")
    ).otherwise(0)
    # Mark the UDF as non-deterministic so Spark cannot push downstream filters below it.
    is_first = is_file_start.asNondeterministic()(first_block_id)
    return scan_df.select(
        file_id(), F.col("value").alias("line"), is_first.alias("is_first")
    )
