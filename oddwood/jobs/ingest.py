"""Jobs that ingest delivered CSV files into tables.

Output paths must not already exist. Jobs that take `lines_df` expect the columns
`(file_id, line_no, line)`, as returned by `csv_files.read_numbered_lines` for a directory.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddwood.jobs import report
from oddwood.operators import headed_csv, headers, numeric_csv
from oddwood.operators.numeric_csv import CREDIT_LAYOUT, CsvLayout
from oddwood.plans.bounded import prepare_lookup_table
from oddwood.plans.scratch import checkpoint, write_table
from oddwood.sources import csv_files

RECORD_KEY = ("file_id", "record_no")


class Records(NamedTuple):
    """The valid records in a directory, parsed once for reuse."""

    rows: DataFrame
    placed: DataFrame
    """The rows with their `RECORD_KEY` columns, which requires an extra join."""
    num_rows: int


def read_layout(spark: SparkSession, input_path: str) -> CsvLayout:
    """Infer the label name, feature names and feature count from the file headers."""
    return headers.infer_layout(csv_files.read_first_lines(spark.read, input_path))


def read_feature_names(lines_df: DataFrame, layout: CsvLayout) -> list[str]:
    """Return the feature names from the top-ranked complete header, falling back to `layout`."""
    header_candidates = headers.find_plain_headers(lines_df, layout)
    return headers.normalize_feature_names(
        (report.select_header(header_candidates) or layout.header)[2:]
    )


def read_records(
    spark: SparkSession, input_path: str, layout: CsvLayout = CREDIT_LAYOUT
) -> Records:
    """Parse the files and report how many lines were not accepted.

    Records are identified by `RECORD_KEY`, which is independent of both their values and the input
    partitioning, so it is a stable key for sampling and train/test splits.
    """
    lines_df = csv_files.read_line_blocks(spark.read, input_path)
    line_counter = report.LineCounter(numeric_csv.classify_lines(lines_df, layout))
    records_df = csv_files.stage_in_file_order(numeric_csv.records(line_counter.lines))
    line_counter.report()
    keyed_df = csv_files.number_in_file_order(records_df, "record_no")
    return Records(records_df, keyed_df, line_counter.counts[numeric_csv.RECORD])


def load_numeric(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    layout: CsvLayout = CREDIT_LAYOUT,
) -> DataFrame:
    """Write each valid line's label and features to a table, using the header's feature names."""
    lines_df = csv_files.read_lines(spark.read, input_path)
    feature_cols = numeric_csv.feature_columns(read_feature_names(lines_df, layout))
    line_counter = report.LineCounter(numeric_csv.classify_lines(lines_df, layout))
    output_df = write_table(
        numeric_csv.records(line_counter.lines).select("label", *feature_cols),
        output_path,
    )
    line_counter.report()
    return output_df


def load_valid_files(
    lines_df: DataFrame,
    output_path: str,
    expected: DataFrame | None = None,
    layout: CsvLayout = CREDIT_LAYOUT,
) -> DataFrame:
    """Load only the files with no malformed lines, and return the status of each file.

    Files listed in `expected` get a status even if they have no lines. `n_loaded` is counted from
    the output table, so it also serves as a reconciliation check.
    """
    classified_df = numeric_csv.classify_lines(lines_df, layout)
    statuses_df = checkpoint(numeric_csv.get_file_statuses(classified_df, expected))
    valid_files_df = prepare_lookup_table(
        statuses_df.filter(F.col("status") == "loaded").select("file_id")
    )
    valid_lines_df = lines_df.join(valid_files_df, "file_id", "left_semi")
    records_df = numeric_csv.records(numeric_csv.classify_lines(valid_lines_df, layout))
    feature_cols = numeric_csv.feature_columns(layout.feature_names)
    output_df = write_table(
        records_df.select("file_id", "row_ref", "label", *feature_cols), output_path
    )
    loaded_counts_df = output_df.groupBy("file_id").agg(F.count("*").alias("n_loaded"))
    return statuses_df.join(loaded_counts_df, "file_id", "left").fillna(0, ["n_loaded"])


def quarantine(
    lines_df: DataFrame, output_path: str, layout: CsvLayout = CREDIT_LAYOUT
) -> DataFrame:
    """Write every line that the numeric load would reject, with its location and the reason."""
    classified_df = numeric_csv.classify_lines(lines_df, layout)
    return write_table(
        numeric_csv.get_rejected_lines(classified_df, layout), output_path
    )


def read_mixed_layouts(
    spark: SparkSession, input_path: str, column_mapping: Mapping[str, str | int]
) -> DataFrame:
    """Read files with differing headers into the mapped string columns; empty fields are null."""
    headers_df = csv_files.read_headers(spark.read, input_path)
    selected_df = headed_csv.pick_fields(
        csv_files.read_lines(spark.read, input_path), headers_df, column_mapping
    )
    return selected_df.replace("", None, list(column_mapping))
