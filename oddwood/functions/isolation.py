"""Isolation forest formulas (Liu, Ting and Zhou, ICDM 2008)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Euler-Mascheroni constant, to the ten decimal places used in the score definition.
EULER_GAMMA = 0.5772156649


def _twice_harmonic(size: Column) -> Column:
    return 2 * (F.ln(size - 1) + EULER_GAMMA)


def expected_depth(size: Column) -> Column:
    """Return the expected number of random splits needed to isolate one of `size` rows."""
    estimate = _twice_harmonic(size) - 2.0 * (size - 1) / size
    return F.when(size > 2, estimate).when(size == 2, 1.0).when(size < 2, 0.0)


def integer_expected_depth(size: Column) -> Column:
    """Return an integer approximation of `expected_depth`, or null for fewer than two rows."""
    return F.floor(_twice_harmonic(size) - 1).cast("int")


def anomaly_score(mean_path: Column, typical_path: Column | float) -> Column:
    """Return a score in (0, 1]: 0.5 for a path of typical length, and higher for shorter paths."""
    return F.pow(2.0, -mean_path / typical_path)


def bit_length(number: Column) -> Column:
    """Return the number of binary digits, avoiding the rounding error of floating-point `log2`."""
    return F.length(F.bin(number))


def node_depth(node_no: Column) -> Column:
    """Return a node's depth in edges. The root is node 1; node i has children 2i and 2i + 1."""
    return bit_length(node_no) - 1
