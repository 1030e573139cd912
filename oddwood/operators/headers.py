"""Select a single header for a directory of files whose headers may differ.

The result depends only on the distinct headers and their frequencies, not on file order or size.
"""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddwood.functions import text
from oddwood.operators.numeric_csv import CsvLayout, is_header

MAX_REPORTED_HEADERS = 10


class Header(NamedTuple):
    names: list[str]
    occurrences: int


def find_plain_headers(lines_df: DataFrame, layout: CsvLayout) -> list[Header]:
    """Return the complete headers for `layout` found anywhere in `lines_df`, best match first."""
    names = F.transform(text.split_plain(F.col("line")), text.trim)
    headers_df = lines_df.filter(
        F.col("line").contains(layout.label_name) & is_header(layout)
    )
    return _rank_headers(headers_df.select(names.alias("names")), layout)


def find_quoted_headers(first_lines_df: DataFrame, layout: CsvLayout) -> list[Header]:
    """Return the non-data first lines that have the field count of `layout`, best match first."""
    names = F.transform(text.split_quoted(F.col("line")), text.unquote)
    return _rank_headers(
        first_lines_df.select(names.alias("names")).filter(_has_label_name()), layout
    )


def infer_layout(first_lines_df: DataFrame) -> CsvLayout:
    """Infer the layout (ID, label, features) from the most common first-line header."""
    names = F.transform(text.split_plain(F.col("line")), text.trim)
    headers = _rank_headers(
        first_lines_df.select(names.alias("names")).filter(_has_label_name()), None
    )
    if not headers:
        raise ValueError(
            "no file opens with a header that names an id, a label and a feature"
        )
    _, label_name, *feature_names = headers[0].names
    return CsvLayout(label_name, normalize_feature_names(feature_names))


def normalize_feature_names(names: Sequence[str]) -> list[str]:
    """Return unique lowercase feature names that do not collide with the other record columns."""
    return deduplicate_names(
        [name.lower() for name in names], taken=("file_id", "row_ref", "label")
    )


def deduplicate_names(names: Sequence[str], taken: Sequence[str] = ()) -> list[str]:
    """Make empty or duplicate names unique with a position suffix, as Spark's CSV reader does."""
    name_counts = Counter(name.lower() for name in [*names, *taken])
    unique_names = []
    for position, name in enumerate(names):
        if not name or name_counts[name.lower()] > 1:
            name = f"{name or '_c'}{position}"
            while name_counts[name.lower()]:
                name += "_"
            name_counts[name.lower()] = 1
        unique_names.append(name)
    return unique_names


def _has_label_name() -> Column:
    label = F.get("names", 1)
    is_data_value = (
        (label == "") | text.is_missing(label) | label.rlike(text.NUMBER_FIELD_PATTERN)
    )
    return (F.size("names") >= 3) & ~is_data_value


def _rank_headers(headers_df: DataFrame, layout: CsvLayout | None) -> list[Header]:
    """Rank headers by fewest mismatches with `layout`, then by frequency, then alphabetically."""
    order_by = [F.desc("count"), F.col("names")]
    if layout is not None:
        headers_df = headers_df.filter(F.size("names") == layout.num_fields)
        expected_names = F.lit([name.lower() for name in layout.header])
        matches = F.zip_with(
            "names", expected_names, lambda name, expected: F.lower(name) == expected
        )
        order_by.insert(0, F.size(F.array_remove(matches, True)))
    ranked_df = (
        headers_df.groupBy("names")
        .count()
        .orderBy(*order_by)
        .limit(1 + MAX_REPORTED_HEADERS)
    )
    return [Header(*row) for row in ranked_df.collect()]
