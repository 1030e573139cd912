"""SQL queries over a directory of credit CSV files, registered as a view with string columns."""

from pyspark.sql import DataFrame, SparkSession

from oddwood.functions.text import NUMBER_FIELD_PATTERN
from oddwood.jobs import report
from oddwood.operators import headers
from oddwood.operators.numeric_csv import CREDIT_LAYOUT, CsvLayout
from oddwood.sources import csv_files

TABLE_NAME = "credit"


def _number(field: str) -> str:
    """Build a SQL expression that parses a field as a finite decimal, or null if it is invalid."""
    value = f"try_cast({field} AS DOUBLE)"
    is_decimal = f"{field} RLIKE r'{NUMBER_FIELD_PATTERN}'"
    return f"if({is_decimal} AND abs({value}) < double('Infinity'), {value}, NULL)"


LABEL_SUM_STATEMENT = f"""
    SELECT sum(label) AS label_sum, count(label) AS n_summed
    FROM (SELECT {_number("IDENTIFIER(:label)")} AS label FROM {TABLE_NAME})
"""

# Columns are aliased by position so that the query also works on files with different headers.
ARREARS_BY_AGE_STATEMENT = f"""
    SELECT try_multiply(floor(age / 10), 10) AS age_from,
           count(*) AS n_records,
           count_if(label = 1) AS n_in_arrears
    FROM (
        SELECT {_number("age")} AS age, {_number("label")} AS label
        FROM {TABLE_NAME} AS records(row_ref, label, {", ".join(CREDIT_LAYOUT.feature_names)})
    )
    WHERE label IN (0, 1)
    GROUP BY age_from
"""


def register_files(
    spark: SparkSession,
    input_path: str,
    view_name: str = TABLE_NAME,
    layout: CsvLayout = CREDIT_LAYOUT,
) -> DataFrame:
    """Register the files as a temporary view with the columns of `layout`. No data is copied.

    Column names come from the top-ranked complete header, or `layout` if no file starts with one.
    """
    header_candidates = headers.find_quoted_headers(
        csv_files.read_first_lines(spark.read, input_path), layout
    )
    column_names = headers.deduplicate_names(
        report.select_header(header_candidates) or layout.header
    )
    df = csv_files.read_lines_after_first(spark.read, input_path).transform(
        csv_files.to_fields, column_names
    )
    df.createOrReplaceTempView(view_name)
    return df


def run_statement(
    spark: SparkSession,
    input_path: str,
    statement: str = ARREARS_BY_AGE_STATEMENT,
    layout: CsvLayout = CREDIT_LAYOUT,
) -> DataFrame:
    """Run a Spark SQL statement against the `credit` view."""
    register_files(spark, input_path, layout=layout)
    return spark.sql(statement)


def sum_labels(
    spark: SparkSession, input_path: str, layout: CsvLayout = CREDIT_LAYOUT
) -> DataFrame:
    """Preview the files, then sum the second (label) column, skipping non-numeric values."""
    df = register_files(spark, input_path, layout=layout)
    report.show(f"Preview of {TABLE_NAME}", df)
    report.show_schema(f"Schema of {TABLE_NAME}", df)
    quoted_label_col = "`" + df.columns[1].replace("`", "``") + "`"
    return spark.sql(LABEL_SUM_STATEMENT, {"label": quoted_label_col})
