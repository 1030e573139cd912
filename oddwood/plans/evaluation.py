"""Helpers for controlling expression re-evaluation and task parallelism."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap `expr` so downstream filters read the resulting column instead of recomputing it.

    Predicate pushdown inlines a projected expression into the filter once per reference. The
    filter cannot be pushed below a generator, so this uses one that yields exactly one row.
    """
    return F.explode(F.array(expr))


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the configured shuffle partition count."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def coalesce_for_sketches(df: DataFrame) -> DataFrame:
    """Coalesce the input to a few partitions per core, without a shuffle.

    Each partition produces one sketch per group, and a single task must merge a group's sketches.
    """
    return df.coalesce(4 * get_parallelism(df.sparkSession))
