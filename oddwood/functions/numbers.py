"""Validation and fallback expressions for numbers, labels and feature vectors."""

import json
import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: list[float], element_type: str) -> Column:
    """Build a constant array column, avoiding the per-element JVM calls that `lit` would make."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def is_finite(value: Column) -> Column:
    """Return whether a value is finite, or null for null input.

    Spark orders NaN above infinity, so the comparison also rejects NaN.
    """
    return F.abs(value) < math.inf


def is_labelled(label_col: str = "label") -> Column:
    """Return whether the label is known (0 or 1)."""
    return F.col(label_col).isin(0, 1)


def all_finite(values: Column | str) -> Column:
    """Return whether an array is non-empty and has no null, NaN or infinite values. Never null.

    `array_contains` returns null if the array has a null and no match. Unlike `forall`, these
    functions support whole-stage code generation.
    """
    finite = (F.array_max(values) < math.inf) & ~F.array_contains(values, -math.inf)
    return F.coalesce(finite, F.lit(False))


def is_valid_vector(width: int, features: str = "features") -> Column:
    """Return whether a feature vector is valid model input: exactly `width` finite values."""
    return (F.size(features) == width) & all_finite(features)


def first_valid_with_source(
    candidates: Mapping[str, Column],
    is_valid: Callable[[Column], Column],
    default: object,
) -> Column:
    """Return the first valid candidate as `struct(value, source)`.

    Falls back to `default` with source 'default' if no candidate is valid.
    """
    choices = [
        F.when(
            is_valid(value),
            F.struct(value.alias("value"), F.lit(source).alias("source")),
        )
        for source, value in candidates.items()
    ]
    fallback = F.struct(F.lit(default).alias("value"), F.lit("default").alias("source"))
    return F.coalesce(*choices, fallback)


def split_side(value: Column, threshold: Column | float) -> Column:
    """Return 'left' below the threshold, 'right' at or above it, and null for null or NaN."""
    return F.when(value < threshold, "left").when(value <= math.inf, "right")
