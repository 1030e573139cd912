"""Composable cleaning steps for delimited text with any layout.

Each step is a projection or filter on the `fields` array column, so chained steps run in a
single pass without a shuffle. For files with a known numeric layout, `numeric_csv` does the same
work with one regex match per line.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddwood.functions import text


def split_lines(lines: DataFrame) -> DataFrame:
    """Replace `line` with a `fields` array of its raw comma-separated values."""
    return lines.withColumn("fields", text.split_plain(F.col("line"))).drop("line")


def trim_fields(rows: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces, tabs and control characters from every field."""
    return rows.withColumn("fields", F.transform("fields", text.trim))


def fill_missing_token(
    rows: DataFrame, token: str = text.MISSING_TOKEN, value: float = text.MISSING_VALUE
) -> DataFrame:
    """Replace fields that exactly match `token` with `value`."""
    filled = F.transform(
        "fields", lambda field: text.replace_token(field, token, value)
    )
    return rows.withColumn("fields", filled)


def drop_leading_fields(rows: DataFrame, count: int = 1) -> DataFrame:
    """Drop the first `count` fields. Shorter rows get an empty array."""
    return rows.withColumn(
        "fields", F.slice("fields", max(count, 0) + 1, F.size("fields"))
    )


def drop_header_rows(rows: DataFrame, position: int, name: str) -> DataFrame:
    """Drop header rows anywhere in the input, identified by column name `name` at `position`."""
    return rows.filter(~text.trim(F.get("fields", position)).eqNullSafe(name))


def cast_numeric(
    rows: DataFrame, on_error: Literal["fail", "null"] = "fail"
) -> DataFrame:
    """Parse fields as finite decimals. Invalid ones fail the job or become null, per `on_error`."""
    if on_error not in ("fail", "null"):
        raise ValueError(f"on_error must be 'fail' or 'null', not {on_error!r}")

    def parse_field(field: Column) -> Column:
        if on_error == "null":
            return text.to_number(field)
        error_message = F.format_string("not a number: '%s'", field)
        return F.coalesce(text.to_number(field), F.raise_error(error_message))

    return rows.withColumn("fields", F.transform("fields", parse_field))


def sum_fields(rows: DataFrame, positions: range) -> DataFrame:
    """Sum the numeric values and count the missing and unparseable fields at each position.

    `filled_sum` is the sum after replacing missing-value tokens with `text.MISSING_VALUE`.
    """
    selected_fields = F.slice("fields", positions.start + 1, len(positions))
    values_df = rows.select(
        F.posexplode(selected_fields).alias("offset", "field")
    ).select(
        (F.col("offset") + positions.start).alias("column_no"),
        text.to_number(F.col("field")).alias("number"),
        text.is_missing(F.col("field")).alias("missing"),
    )
    # Placeholder rows keep every position in the result, even if no line has that field.
    placeholders_df = rows.sparkSession.range(
        positions.start, positions.stop, 1, 1
    ).select(F.col("id").cast("int").alias("column_no"))
    filled = F.when(F.col("missing"), text.MISSING_VALUE).otherwise(F.col("number"))
    return (
        values_df.unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("column_no")
        .agg(
            F.count("number").alias("n_numbers"),
            F.count_if("missing").alias("n_missing"),
            F.count_if(F.col("number").isNull() & ~F.col("missing")).alias("n_other"),
            F.sum("number").alias("raw_sum"),
            F.sum(filled).alias("filled_sum"),
        )
    )
