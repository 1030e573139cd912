"""Parse quoted CSV lines from files that each have their own header.

Spark's CSV reader applies one schema to all files by position. This module stores each file's
header as a row, resolves column names to positions once per file, and joins those positions to
the file's lines. Names are case-sensitive, and duplicates resolve to the last occurrence.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddwood.functions import text
from oddwood.functions.numbers import all_finite, is_labelled
from oddwood.plans.bounded import join_lookup
from oddwood.plans.evaluation import with_pushdown_barrier


def extract_headers(lines_df: DataFrame) -> DataFrame:
    """Return the first line of each file as `(file_id, header)`."""
    return lines_df.filter(F.col("line_no") == 1).select(
        "file_id", F.col("line").alias("header")
    )


def parse_header_names() -> Column:
    """Parse the `header` column into an array of unquoted, trimmed names."""
    return F.transform(text.split_quoted(F.col("header")), text.unquote)


def describe_columns(headers_df: DataFrame) -> DataFrame:
    """Return one row per column of each file, with the position its name resolves to."""
    columns_df = headers_df.select(
        "file_id", F.posexplode(parse_header_names()).alias("column_no", "column_name")
    )
    name_window = Window.partitionBy("file_id", "column_name")
    return columns_df.withColumns(
        {
            "data_type": F.lit("string"),
            "lookup_no": F.max("column_no").over(name_window),
        }
    )


def _resolve_field_position(field: str | int) -> Column:
    if isinstance(field, int):
        return F.lit(field)
    position_from_end = F.nullif(F.array_position(F.reverse("_names"), field), F.lit(0))
    return (F.size("_names") - position_from_end).cast("int")


def pick_fields(
    lines_df: DataFrame, headers_df: DataFrame, field_map: Mapping[str, str | int]
) -> DataFrame:
    """Replace each record's `line` with the selected fields.

    `field_map` maps output column names to source field names or positions. Blank lines and exact
    copies of a file's header are dropped. A field is null if its name is not in the header or the
    line is too short. Extra columns in `headers_df` are preserved.
    """
    header, line = F.col("header"), F.col("line")
    # Store only a few bytes of metadata per file, so the lookup stays small for wide headers.
    layout_columns = {
        "_positions": F.array(
            *(_resolve_field_position(field) for field in field_map.values())
        ),
        "_header_size": F.octet_length(header),
        "_header_digest": F.sha2(header, 256),
    }
    layouts_df = headers_df.withColumn("_names", parse_header_names()).withColumns(
        layout_columns
    )
    matches_header_size = F.octet_length(line) == F.col("_header_size")
    is_header = matches_header_size & (F.sha2(line, 256) == F.col("_header_digest"))
    joined_df = join_lookup(lines_df, layouts_df.drop("header", "_names"), "file_id")
    records_df = joined_df.filter(~is_header & ~text.is_blank(line))
    output_columns = {
        name: text.unquote(F.get("_fields", F.get("_positions", index)))
        for index, name in enumerate(field_map)
    }
    return (
        records_df.withColumn("_fields", text.split_quoted(line))
        .withColumns(output_columns)
        .drop("line", "_fields", *layout_columns)
    )


def extract_labelled_features(
    lines_df: DataFrame,
    headers_df: DataFrame,
    label_name: str,
    feature_names: Sequence[str],
) -> DataFrame:
    """Extract `label` and `features` in the given order, dropping rows with any invalid value."""
    field_map = {
        f"_field_{index}": name
        for index, name in enumerate([label_name, *feature_names])
    }
    label, *features = (
        text.to_number(text.replace_token(F.col(field))) for field in field_map
    )
    example = F.struct(label.alias("label"), F.array(*features).alias("features"))
    parsed_df = pick_fields(lines_df, headers_df, field_map).withColumn(
        "_example", with_pushdown_barrier(example)
    )
    examples_df = parsed_df.select("*", "_example.*").drop("_example", *field_map)
    return examples_df.filter(is_labelled() & all_finite("features"))
