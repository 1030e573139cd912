"""Queries for inspecting, cleaning and loading lender CSV lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddwood.jobs import ingest
from oddwood.jobs.deliveries import RecordTable
from oddwood.operators import fields, numeric_csv, ranking
from oddwood.operators.numeric_csv import CREDIT_LAYOUT
from oddwood.plans.scratch import new_scratch_path
from oddwood.queries import sql_fragments as sql
from oddwood.sources.tables import read_table


def _read_split_lines(spark: SparkSession, folder: str) -> DataFrame:
    return fields.split_lines(read_table(spark, folder, "credit_lines"))


def read_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Split each line on commas into raw fields, for initial inspection of unknown files."""
    return _read_split_lines(spark, folder).withColumn("n_fields", F.size("fields"))


DELIMITED_FIELDS_SQL = """
    SELECT file_id, line_no, string_split(line, ',') AS fields, len(fields)::INTEGER AS n_fields
    FROM credit_lines
"""


def trim_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Trim leading and trailing whitespace from each field."""
    return fields.trim_fields(_read_split_lines(spark, folder))


TRIMMED_FIELDS_SQL = f"SELECT file_id, line_no, fields FROM {sql.CREDIT_FIELDS}"


def fill_missing_token(spark: SparkSession, folder: str) -> DataFrame:
    """Trim each field and replace exact `NA` matches with `-1.0`."""
    return fields.fill_missing_token(trim_fields(spark, folder))


FILLED_FIELDS_SQL = f"""
    SELECT file_id, line_no, list_transform(fields, lambda f: if(f = 'NA', '-1.0', f)) AS fields
    FROM {sql.CREDIT_FIELDS}
"""


def drop_leading_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Drop each line's first field, the record number, which should not be used as a feature."""
    return fields.drop_leading_fields(_read_split_lines(spark, folder))


FIELDS_AFTER_FIRST_SQL = """
    SELECT file_id, line_no, string_split(line, ',')[2:] AS fields FROM credit_lines
"""


def drop_header_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Split lines into fields and drop header rows, including those repeated within a file."""
    return fields.drop_header_rows(
        _read_split_lines(spark, folder), 1, CREDIT_LAYOUT.label_name
    )


FIELDS_WITHOUT_HEADERS_SQL = f"""
    SELECT file_id, line_no, string_split(line, ',') AS fields
    FROM {sql.CREDIT_FIELDS} trimmed WHERE trimmed.fields[2] IS DISTINCT FROM 'SeriousDlqin2yrs'
"""


def cast_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Cast each field to a number, or null if it is not a finite decimal."""
    return fields.cast_numeric(_read_split_lines(spark, folder), on_error="null")


NUMERIC_FIELDS_SQL = f"""
    SELECT file_id, line_no, list_transform(fields, lambda f: {sql.number("f")}) AS fields
    FROM {sql.CREDIT_FIELDS}
"""


def column_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Sum each raw column with and without -1 imputation, and count missing and invalid values."""
    complete_df = drop_header_rows(spark, folder).filter(
        F.size("fields") == CREDIT_LAYOUT.num_fields
    )
    return fields.sum_fields(complete_df, range(1, CREDIT_LAYOUT.num_fields))


COLUMN_SUMS_SQL = f"""
    WITH positions AS (SELECT range::INTEGER AS column_no FROM range(1, 12)),
    cells AS (
        SELECT unnest(range(1, 12)) AS position, unnest(fields[2:]) AS field
        FROM {sql.CREDIT_FIELDS} WHERE len(fields) = 12 AND fields[2] <> 'SeriousDlqin2yrs'
    )
    SELECT column_no, count({sql.number("field")}) AS n_numbers,
           count(*) FILTER (field = 'NA') AS n_missing,
           count(field) - n_numbers - n_missing AS n_other,
           sum({sql.number("field")}) AS raw_sum,
           sum({sql.number_or_missing("field")}) AS filled_sum
    FROM positions LEFT JOIN cells ON position = column_no
    GROUP BY column_no
"""


def head_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the first 100 valid records, ordered by file and line."""
    classified_df = numeric_csv.classify_lines(
        read_table(spark, folder, "credit_lines")
    )
    records_df = numeric_csv.records(classified_df).drop("features")
    preview_df = ranking.get_first_rows(records_df, ["file_id", "line_no"], 100)
    return preview_df.select("row_no", *records_df.columns)


FIRST_RECORDS_SQL = f"""
    SELECT (row_number() OVER (ORDER BY file_id, line_no))::INTEGER AS row_no,
           file_id, line_no, row_ref, label
    FROM {sql.CREDIT_RECORDS} QUALIFY row_no <= 100
"""


def csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine lines that would fail the numeric load and return them with rejection reasons."""
    lines_df = read_table(spark, folder, "credit_lines")
    return ingest.quarantine(lines_df, new_scratch_path(spark, "quarantine"))


REJECTED_LINES_SQL = f"""
    SELECT file_id, line_no, line, len(fields)::INTEGER AS n_fields,
           if(n_fields = 12, 'not_a_number', 'field_count') AS reason,
           CASE WHEN n_fields = 12
                THEN list_position(list_transform(numbers, lambda x: x IS NULL), true)
           END AS bad_position
    FROM {sql.CREDIT_DATA_LINES} WHERE NOT is_good
"""


def load_numeric_csv_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Load only files with no invalid lines and return the load status of every file."""
    return ingest.load_valid_files(
        read_table(spark, folder, "credit_lines"),
        new_scratch_path(spark, "records"),
        expected=read_table(spark, folder, "credit_files"),
    )


FILE_VERDICTS_SQL = f"""
    SELECT file_id,
           CASE WHEN count(is_good) = 0 THEN 'empty'
                WHEN bool_and(is_good) THEN 'loaded' ELSE 'refused' END AS status,
           count(is_good) AS n_data, count(*) FILTER (NOT is_good) AS n_bad,
           min(line_no) FILTER (NOT is_good) AS first_bad_line,
           if(n_bad = 0, n_data, 0) AS n_loaded
    FROM (SELECT file_id FROM credit_lines UNION SELECT file_id FROM credit_files)
    LEFT JOIN {sql.CREDIT_DATA_LINES} USING (file_id)
    GROUP BY file_id
"""


def csv_delivery_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert deliveries one quarter at a time in arrival order and return the current records."""
    table = RecordTable(spark, new_scratch_path(spark, "records"))
    table.catch_up(
        read_table(spark, folder, "credit_lines"),
        read_table(spark, folder, "credit_files"),
    )
    return table.read()


CURRENT_RECORDS_SQL = f"""
    SELECT row_ref, file_id, label, {sql.NAMED_FEATURES}
    FROM {sql.CREDIT_RECORDS} LEFT JOIN credit_files USING (file_id)
    QUALIFY row_number() OVER (
        PARTITION BY row_ref ORDER BY exported_at DESC NULLS LAST, file_id DESC, line_no DESC) = 1
"""
