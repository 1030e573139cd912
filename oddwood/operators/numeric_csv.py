"""Parse numeric CSV lines consisting of a record number, a label and features.

Lines are split on every comma, with no quote handling. A line is a valid record if it has the
expected field count and each field after the first is a finite decimal or the missing-value token.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddwood.functions import text
from oddwood.functions.numbers import all_finite
from oddwood.plans.evaluation import with_pushdown_barrier
from oddwood.sources.tables import FEATURE_NAMES

RECORD, HEADER, BLANK, BAD = KINDS = ("record", "header", "blank", "bad")


@dataclass(frozen=True)
class CsvLayout:
    """Expected CSV column layout. Any line with `label_name` as its second field is a header."""

    label_name: str
    feature_names: Sequence[str]

    @property
    def num_features(self) -> int:
        return len(self.feature_names)

    @property
    def num_fields(self) -> int:
        return self.num_features + 2

    @property
    def header(self) -> list[str]:
        """The expected column names. The record number column is unnamed."""
        return ["", self.label_name, *self.feature_names]


# Layout of the lenders' credit files. The label indicates borrower delinquency.
CREDIT_LAYOUT = CsvLayout("SeriousDlqin2yrs", FEATURE_NAMES)


def is_header(layout: CsvLayout) -> Column:
    """Check whether the second field of `line` is the label column name."""
    pad = text.PADDING_PATTERN
    return F.col("line").rlike(
        rf"\A[^,]*+,{pad}{re.escape(layout.label_name)}{pad}(?:,|\z)"
    )


def _parse_numbers(layout: CsvLayout) -> Column:
    """Parse the label and features from `line`, returning null if it is malformed.

    After the full line matches, the missing-value token can only occur as an entire field, so a
    single replace and cast converts all fields.
    """
    pad, line = text.PADDING_PATTERN, F.col("line")
    field_pattern = f",{pad}(?:{text.DECIMAL_PATTERN}|{text.MISSING_TOKEN}){pad}"
    is_well_formed = line.rlike(
        rf"\A[^,]*+(?:{field_pattern}){{{layout.num_fields - 1}}}+\z"
    )
    values_text = F.substr(line, F.instr(line, ",") + 1)
    filled = F.replace(
        values_text, F.lit(text.MISSING_TOKEN), F.lit(repr(text.MISSING_VALUE))
    )
    return F.when(is_well_formed, text.split_plain(filled).try_cast("array<double>"))


def classify_lines(lines_df: DataFrame, layout: CsvLayout = CREDIT_LAYOUT) -> DataFrame:
    """Add each line's `kind` (one of `KINDS`) and the parsed `numbers` for valid records."""
    parsed_df = lines_df.withColumn(
        "numbers", with_pushdown_barrier(_parse_numbers(layout))
    )
    kind = (
        F.when(all_finite("numbers"), RECORD)
        .when(is_header(layout), HEADER)
        .when(text.is_blank(F.col("line")), BLANK)
        .otherwise(BAD)
    )
    return parsed_df.withColumn("kind", kind)


def record_fields() -> dict[str, Column]:
    """Return the `row_ref`, `label` and `features` expressions for lines classified as records."""
    return {
        "row_ref": text.trim(F.substring_index("line", ",", 1)),
        "label": F.get("numbers", 0),
        "features": F.slice("numbers", 2, F.size("numbers")),
    }


def records(classified_df: DataFrame) -> DataFrame:
    """Return the valid records, replacing the raw text with `record_fields`."""
    valid_df = classified_df.filter(F.col("kind") == RECORD)
    return valid_df.withColumns(record_fields()).drop("line", "numbers", "kind")


def diagnostic_columns(layout: CsvLayout) -> dict[str, Column]:
    """Return expressions for a malformed line's `n_fields`, `reason` and first `bad_position`."""
    fields = text.split_plain(F.col("line"))
    has_expected_count = F.size(fields) == layout.num_fields
    invalid_flags = F.transform(
        F.slice(fields, 2, layout.num_fields),
        lambda field: text.to_number(field).isNull() & ~text.is_missing(field),
    )
    return {
        "n_fields": F.size(fields),
        "reason": F.when(has_expected_count, "not_a_number").otherwise("field_count"),
        "bad_position": F.when(
            has_expected_count, F.array_position(invalid_flags, True)
        ).cast("int"),
    }


def get_rejected_lines(
    classified_df: DataFrame, layout: CsvLayout = CREDIT_LAYOUT
) -> DataFrame:
    """Return the malformed lines with their `diagnostic_columns`."""
    rejected_df = classified_df.filter(F.col("kind") == BAD)
    return rejected_df.withColumns(diagnostic_columns(layout)).drop("numbers", "kind")


def feature_columns(names: Sequence[str]) -> list[Column]:
    """Expand the `features` array into one named column per element."""
    return [
        F.get("features", position).alias(name) for position, name in enumerate(names)
    ]


def get_file_statuses(
    classified_df: DataFrame, expected_files_df: DataFrame | None = None
) -> DataFrame:
    """Return each file's status: 'empty', 'refused' if any line is malformed, or else 'loaded'.

    `expected_files_df` supplies additional `file_id`s so that files with no lines get a status too.
    """
    kinds_df = classified_df.select("file_id", "line_no", "kind")
    if expected_files_df is not None:
        kinds_df = kinds_df.unionByName(
            expected_files_df.select("file_id"), allowMissingColumns=True
        )
    is_malformed = F.col("kind") == BAD
    counts_df = kinds_df.groupBy("file_id").agg(
        F.count_if(F.col("kind").isin(RECORD, BAD)).alias("n_data"),
        F.count_if(is_malformed).alias("n_bad"),
        F.min(F.when(is_malformed, F.col("line_no"))).alias("first_bad_line"),
    )
    status = F.when(F.col("n_data") == 0, "empty").when(F.col("n_bad") > 0, "refused")
    return counts_df.select(
        "file_id",
        status.otherwise("loaded").alias("status"),
        "n_data",
        "n_bad",
        "first_bad_line",
    )
