"""Queries for parsing broker CSV lines, where each file has its own column layout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddwood.operators import headed_csv
from oddwood.operators.numeric_csv import CREDIT_LAYOUT
from oddwood.queries import sql_fragments as sql
from oddwood.sources.tables import read_table


def describe_columns(spark: SparkSession, folder: str) -> DataFrame:
    """List each file's columns, with position-to-name and name-to-position lookups."""
    headers_df = headed_csv.extract_headers(read_table(spark, folder, "broker_lines"))
    return headed_csv.describe_columns(headers_df)


FILE_COLUMNS_SQL = f"""
    SELECT *, 'string' AS data_type,
           max(column_no) OVER (PARTITION BY file_id, column_name) AS lookup_no
    FROM (
        SELECT file_id, unnest(range(len(names)))::INTEGER AS column_no,
               unnest(names) AS column_name
        FROM {sql.BROKER_HEADERS}
    )
"""


def select_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Select each record's `income` field, plus the value and column name at position 3."""
    lines_df = read_table(spark, folder, "broker_lines")
    position = 3
    name_at_position = F.get(headed_csv.parse_header_names(), position)
    headers_df = headed_csv.extract_headers(lines_df).withColumn(
        "position_name", name_at_position
    )
    selected_df = headed_csv.pick_fields(
        lines_df, headers_df, {"by_name": "income", "by_position": position}
    )
    return selected_df.select(
        "file_id", "line_no", "by_name", "by_position", "position_name"
    )


SELECTED_FIELDS_SQL = f"""
    SELECT file_id, line_no, {sql.field_by_name("income")} AS by_name, fields[4] AS by_position,
           names[4] AS position_name
    FROM {sql.BROKER_RECORDS}
"""


def labeled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Extract training examples with age, income and debt share features from any file layout."""
    lines_df = read_table(spark, folder, "broker_lines")
    feature_names = ["age", "income", "debt_share"]
    return headed_csv.extract_labelled_features(
        lines_df,
        headed_csv.extract_headers(lines_df),
        CREDIT_LAYOUT.label_name,
        feature_names,
    )


LABELLED_FEATURES_SQL = f"""
    SELECT file_id, line_no, numbers[1] AS label, numbers[2:] AS features
    FROM (
        SELECT *, list_transform(
            [{sql.field_by_name("SeriousDlqin2yrs")}, {sql.field_by_name("age")},
             {sql.field_by_name("income")}, {sql.field_by_name("debt_share")}],
            lambda f: {sql.number_or_missing("f")}) AS numbers
        FROM {sql.BROKER_RECORDS}
    )
    WHERE list_count(numbers) = 4 AND numbers[1] IN (0, 1)
"""
