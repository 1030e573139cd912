"""Column expressions for text spans, and helpers for passing input columns through in a struct."""

import operator
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddwood.functions.lists import Combine, let, exclusive_scan

ROW = "row"

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def prefix_totals(values: Column, combine: Combine = operator.add) -> Column:
    """Return the exclusive scan of an integer array, starting from 0 (a prefix sum by default)."""
    return exclusive_scan(values, F.lit(0), combine)


def substrings(text: Column, spans: Column) -> Column:
    """Extract a substring for each `(start, end)` span, in 0-based, end-exclusive code points.

    `substring` scans a string from the start, so the text is encoded as UTF-32 for random access.
    """

    def extract_span(encoded: Column, span: Column) -> Column:
        start = 4 * span["start"] + 1
        length = 4 * (span["end"] - span["start"])
        span_bytes = F.substring(encoded, start.cast("int"), length.cast("int"))
        # Decoding strips one leading byte order mark, so prepend one to preserve any in the text.
        return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), span_bytes), "UTF-32")

    utf32 = F.encode(text, "UTF-32")
    return let(
        utf32,
        lambda encoded: F.transform(spans, lambda span: extract_span(encoded, span)),
    )


def pack_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Select `columns`, packing all input columns into the `ROW` struct to avoid name collisions."""
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return rows.select(F.struct("*").alias(ROW), *aliased_columns)


def unpack_row(rows: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Reverse `pack_row` and append `new_columns`, replacing any columns with the same names."""
    retained = [
        name
        for name in rows.schema[ROW].dataType.names
        if name.lower() not in new_columns
    ]
    return rows.select(
        *(F.col(ROW)[name].alias(name) for name in retained),
        *(column.alias(name) for name, column in new_columns.items()),
    )
