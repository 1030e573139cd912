"""Column functions for splitting, trimming and parsing CSV fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from oddwood.functions.numbers import is_finite

# The missing-value token in input files, and the sentinel that replaces it in feature arrays.
MISSING_TOKEN = "NA"
MISSING_VALUE = -1.0

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
PADDING_PATTERN = r"[\x00-\x20]*+"
DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
NUMBER_FIELD_PATTERN = rf"\A{PADDING_PATTERN}{DECIMAL_PATTERN}{PADDING_PATTERN}\z"
_QUOTED_PATTERN = rf'{PADDING_PATTERN}"((?:[^"]++|"")*+)"{PADDING_PATTERN}'


def trim(field: Column) -> Column:
    """Strip all characters up to U+0020 from both ends; Spark's built-in `trim` leaves tabs."""
    return F.regexp_extract(field, r"(?s)[^\x00-\x20](?:.*[^\x00-\x20])?", 0)


def is_blank(line: Column) -> Column:
    """Return whether the line is empty after trimming."""
    return ~line.rlike(r"[^\x00-\x20]")


def split_plain(line: Column) -> Column:
    """Split on every comma, even inside quotes, keeping leading and trailing empty fields."""
    return F.split(line, ",")


def split_quoted(line: Column) -> Column:
    """Split on commas outside double quotes, for any number of fields.

    Quotes are preserved so that callers only run `unquote` on the fields they need.
    """
    field_pattern = F.lit(f"({_QUOTED_PATTERN}|[^,]*+),")
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), field_pattern, 1)
    return F.when(line.contains('"'), fields).otherwise(split_plain(line))


def unquote(field: Column) -> Column:
    """Remove enclosing quotes, unescape doubled quotes inside them, then trim."""
    quoted_field_pattern = rf"\A{_QUOTED_PATTERN}\z"
    unescaped = F.replace(
        F.regexp_extract(field, quoted_field_pattern, 1), F.lit('""'), F.lit('"')
    )
    return trim(F.when(field.rlike(quoted_field_pattern), unescaped).otherwise(field))


def is_missing(field: Column) -> Column:
    """Return whether the field is the missing-value token, ignoring padding."""
    return field.rlike(rf"\A{PADDING_PATTERN}{MISSING_TOKEN}{PADDING_PATTERN}\z")


def replace_token(
    field: Column, token: str = MISSING_TOKEN, value: float = MISSING_VALUE
) -> Column:
    """Replace the field with `value` if it equals `token` exactly; `DNA` does not match `NA`."""
    return F.when(field == token, repr(value)).otherwise(field)


def extract_integer(field: Column | str, pattern: str, group: int) -> Column:
    """Extract an integer from a capture group of `pattern`, or null if there is no match.

    Empty matches are set to null first, because a failed cast costs an exception per row.
    """
    return F.nullif(F.regexp_extract(field, pattern, group), F.lit("")).try_cast(
        "bigint"
    )


def to_number(field: Column) -> Column:
    """Parse a finite ASCII decimal with optional padding; return null for anything else.

    A plain cast would also accept `NaN`, `Infinity`, `12f` and hexadecimal literals.
    """
    number = field.try_cast("double")
    return F.when(field.rlike(NUMBER_FIELD_PATTERN), F.when(is_finite(number), number))
