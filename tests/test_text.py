"""Test field-level parsing. The malformed inputs are synthetic."""

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from oddwood.functions import text
from oddwood.operators import fields, numeric_csv
from oddwood.sources.tables import SCHEMAS
from tests import odd_tables
from tests.comparison import assert_rows_equal

PADDING = "".join(map(chr, range(0x21)))


def apply(spark, column_fn, values):
    df = spark.createDataFrame([(value,) for value in values], "value STRING")
    return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]


def test_to_number_accepts_only_finite_ascii_decimals(spark):
    numbers = {"1": 1.0, " -.5\t": -0.5, "+41.0": 41.0, "4.2e+03": 4200.0, "7.": 7.0}
    invalid = [
        "",
        ".",
        "NA",
        "NaN",
        "Infinity",
        "1e999",
        "1f",
        "0x1p3",
        "４",
        "1\xa0",
        "1\x85",
        None,
    ]
    assert apply(spark, text.to_number, [*numbers, *invalid]) == [
        *numbers.values(),
        *[None] * 12,
    ]


def test_trim_preserves_inner_and_non_ascii_whitespace(spark):
    values = ["", " \t", "\x00a \t b\x1f", "\xa0x", "a \x85", None]
    assert apply(spark, text.trim, values) == [
        "",
        "",
        "a \t b",
        "\xa0x",
        "a \x85",
        None,
    ]


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(st.text('a,"\\ \tヌ', max_size=6), min_size=1), min_size=20),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_quoted_fields_round_trip(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    lines = buffer.getvalue().splitlines()
    parsed = apply(
        spark, lambda line: F.transform(text.split_quoted(line), text.unquote), lines
    )
    assert parsed == [[field.strip(PADDING) for field in record] for record in records]


def test_parses_megabyte_field_without_truncation(spark):
    field = "x" + ' ,"' * 200_000 + " " * 400_000 + "y"
    line = 'a,"' + field.replace('"', '""') + '"'
    assert apply(
        spark, lambda value: text.unquote(text.split_quoted(value)[1]), [line]
    ) == [field]


def test_cast_numeric_raises_on_invalid_field_unless_on_error_is_null(spark):
    df = spark.createDataFrame([(["1", "abc"],)], "fields ARRAY<STRING>")
    assert fields.cast_numeric(df, on_error="null").first().fields == [1.0, None]
    with pytest.raises(SparkRuntimeException, match="not a number: 'abc'"):
        fields.cast_numeric(df).collect()


def test_chained_field_transforms_match_numeric_csv_load(spark):
    lines_df = spark.createDataFrame(odd_tables.credit_lines(), SCHEMAS["credit_lines"])
    parsed_df = (
        lines_df.transform(fields.split_lines)
        .transform(fields.trim_fields)
        .transform(fields.drop_header_rows, 1, "SeriousDlqin2yrs")
        .transform(fields.drop_leading_fields)
        .transform(fields.fill_missing_token)
        .transform(fields.cast_numeric, on_error="null")
    )
    valid_rows = [
        row for row in parsed_df.collect() if len(row[2]) == 11 and None not in row[2]
    ]
    records_df = numeric_csv.records(numeric_csv.classify_lines(lines_df))
    assert len(valid_rows) == 17
    assert_rows_equal(
        records_df.select("file_id", "line_no", F.expr("array(label) || features")),
        valid_rows,
    )
