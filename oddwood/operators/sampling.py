"""Seeded sampling and train/test splits. `key_cols` lists the columns that identify a row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddwood.functions.draws import DEFAULT_SEED, uniform

TRAIN, TEST = "train", "test"


def _validate_fraction(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(f"a probability lies between 0 and 1, not at {fraction}")


def bernoulli_sample(
    df: DataFrame, key_cols: Sequence[str], fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each row independently with probability `fraction`."""
    _validate_fraction(fraction)
    return df.filter(uniform(seed, "sample", *key_cols) < fraction)


def assign_split(
    key_cols: Sequence[str], train_fraction: float = 0.8, seed: int = DEFAULT_SEED
) -> Column:
    """Assign each row to 'train' with probability `train_fraction`, otherwise to 'test'.

    Assignments are stable as the table grows, so test rows never leak into later training runs.
    """
    _validate_fraction(train_fraction)
    return F.when(uniform(seed, "split", *key_cols) < train_fraction, TRAIN).otherwise(
        TEST
    )
