"""Streaming file sources. Files must be fully written before they appear in the input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from oddwood.functions import text
from oddwood.plans.evaluation import with_pushdown_barrier
from oddwood.sources import csv_files
from oddwood.sources.tables import SCHEMAS

_BATCH_BYTES_PER_CORE = 2**29


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a reader that splits a backlog into bounded batches and never skips old files."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    num_cores = spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", num_cores * _BATCH_BYTES_PER_CORE)


def read_table_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files with the schema of `table`, such as 'application_feed' or 'postings'."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table])
        .parquet(path)
    )


def read_line_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream `(file_id, line)` rows from CSV files."""
    return csv_files.read_lines(_create_stream_reader(spark, files_per_batch), path)


def read_label_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream `(file_id, label)` from quoted CSV files; the label is the second field, as text."""
    lines = csv_files.read_lines_after_first(
        _create_stream_reader(spark, files_per_batch), path
    )
    second_field = with_pushdown_barrier(F.get(text.split_quoted(F.col("line")), 1))
    labels = lines.select("file_id", second_field.alias("label"))
    return labels.withColumn("label", text.unquote(F.col("label")))
