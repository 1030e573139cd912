"""Profile a DataFrame with a `features` array column before model training.

All statistics use map-side partial aggregation, so a skewed group shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddwood.functions.numbers import is_valid_vector
from oddwood.functions.text import MISSING_VALUE
from oddwood.plans.evaluation import coalesce_for_sketches


def count_rows_by_validity(
    df: DataFrame, num_features: int, group_by: Sequence[str] = ()
) -> DataFrame:
    """Count rows whose `features` array is null, the wrong length, not all finite, or valid."""
    size = F.array_size("features")
    is_valid = is_valid_vector(num_features)
    return df.groupBy(*group_by).agg(
        F.count("*").alias("n_rows"),
        F.count_if(size.isNull()).alias("n_null"),
        F.min(size).alias("min_width"),
        F.max(size).alias("max_width"),
        F.count_if(size != num_features).alias("n_ragged"),
        F.count_if((size == num_features) & ~is_valid).alias("n_bad_values"),
        F.count_if(is_valid).alias("n_valid"),
    )


def compute_feature_ranges(
    df: DataFrame, num_features: int, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute each feature's counts, min, max and mean over valid rows. Supports streaming input.

    All features are computed in one aggregation, and only the result is exploded into rows.
    """
    stats_sql = ", ".join(f"""struct(
            count_if(features[{index}] = {MISSING_VALUE}D) AS n_missing,
            min(features[{index}]) AS col_min,
            max(features[{index}]) AS col_max,
            avg(features[{index}]) AS col_mean)""" for index in range(num_features))
    return (
        df.filter(is_valid_vector(num_features))
        .groupBy(*group_by)
        .agg(
            F.count("*").alias("n_rows"), F.expr(f"array({stats_sql})").alias("figures")
        )
        .filter(F.col("n_rows") > 0)
        .select(
            *group_by, "n_rows", F.posexplode("figures").alias("feature_no", "figure")
        )
        .select(*group_by, "feature_no", "n_rows", "figure.*")
    )


def _explode_features(df: DataFrame, num_features: int) -> DataFrame:
    exploded = F.posexplode("features").alias("feature_no", "feature_value")
    return (
        df.filter(is_valid_vector(num_features)).select("*", exploded).drop("features")
    )


def compute_feature_bins(
    df: DataFrame, num_features: int, num_bins: int = 32, accuracy: int = 2000
) -> DataFrame:
    """Compute equal-frequency bin boundaries, with relative rank error at most `1 / accuracy`."""
    probabilities = [cut_no / num_bins for cut_no in range(1, num_bins)]
    return (
        coalesce_for_sketches(_explode_features(df, num_features))
        .groupBy("feature_no")
        .agg(
            F.percentile_approx("feature_value", probabilities, accuracy).alias("cuts"),
            F.count("*").alias("n_rows"),
        )
        .select(
            "feature_no", F.posexplode("cuts").alias("cut_no", "cut_value"), "n_rows"
        )
        .withColumn("cut_no", F.col("cut_no") + 1)
    )


def find_out_of_range_values(
    incoming_df: DataFrame, training_df: DataFrame, num_features: int
) -> DataFrame:
    """Return one row per incoming value outside its feature's range in `training_df`."""
    # Safe to broadcast: one row per feature, regardless of the size of the training data.
    ranges_df = F.broadcast(
        compute_feature_ranges(training_df, num_features).select(
            "feature_no", "col_min", "col_max"
        )
    )
    joined_df = _explode_features(incoming_df, num_features).join(
        ranges_df, "feature_no"
    )
    return joined_df.filter(
        ~F.col("feature_value").between(F.col("col_min"), F.col("col_max"))
    )
