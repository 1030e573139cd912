"""Deterministic pseudorandom numbers derived from a row's key.

`rand` and `sample` depend on partitioning and row order. Hashing the key produces the same value
across clusters, reruns and task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default seed for all sampling, splitting and fitting.
DEFAULT_SEED = 1337


def uniform(seed: int, salt: str, *key: Column | str) -> Column:
    """Return a uniform value in [0, 1), independent across keys, seeds and salts."""
    key_hash = F.xxhash64(F.lit(f"{salt}:{seed}"), *key)
    return F.shiftrightunsigned(key_hash, 11) * 2.0**-53
