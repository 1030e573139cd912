"""Queries for profiling, cleaning and sampling applications before model training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddwood.functions.numbers import first_valid_with_source, is_finite, split_side
from oddwood.functions.text import MISSING_VALUE
from oddwood.operators import profiling, sampling
from oddwood.queries import sql_fragments as sql
from oddwood.sources.tables import FEATURE_NAMES, NUM_FEATURES, read_table

AGE = FEATURE_NAMES.index("age")
INCOME = FEATURE_NAMES.index("income")


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Count each lender's rows, including how many have the wrong width or invalid values."""
    applications_df = read_table(spark, folder, "applications")
    return profiling.count_rows_by_validity(
        applications_df, NUM_FEATURES, ["lender_id"]
    )


TABLE_SHAPE_SQL = f"""
    SELECT lender_id, count(*) AS n_rows, count(*) FILTER (features IS NULL) AS n_null,
           min(len(features))::INTEGER AS min_width, max(len(features))::INTEGER AS max_width,
           count(*) FILTER (len(features) <> 10) AS n_ragged,
           count(*) FILTER (len(features) = 10 AND NOT {sql.is_valid()}) AS n_bad_values,
           count(*) FILTER ({sql.is_valid()}) AS n_valid
    FROM applications GROUP BY lender_id
"""


def column_range(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the minimum, maximum and missing value count per lender and feature."""
    applications_df = read_table(spark, folder, "applications")
    ranges_df = profiling.compute_feature_ranges(
        applications_df, NUM_FEATURES, ["lender_id"]
    )
    return ranges_df.select(
        "lender_id", "feature_no", "n_rows", "col_min", "col_max", "n_missing"
    )


FEATURE_RANGES_SQL = f"""
    SELECT lender_id, feature_no, count(*) AS n_rows, min(feature_value) AS col_min,
           max(feature_value) AS col_max, count(*) FILTER (feature_value = -1) AS n_missing
    FROM {sql.unnest_features("applications")} GROUP BY lender_id, feature_no
"""


def feature_bins_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate boundaries that divide each feature into the classifier's 32 bins."""
    applications_df = read_table(spark, folder, "applications")
    return profiling.compute_feature_bins(
        applications_df.select("features"), NUM_FEATURES
    )


def feed_range_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find incoming feature values outside the training range.

    A forest cannot distinguish moderate from extreme outliers beyond that range.
    """
    feed_df = read_table(spark, folder, "application_feed")
    applications_df = read_table(spark, folder, "applications")
    out_of_range_df = profiling.find_out_of_range_values(
        feed_df, applications_df, NUM_FEATURES
    )
    columns = [
        "message_id",
        "feature_no",
        "app_id",
        "feature_value",
        "col_min",
        "col_max",
    ]
    return out_of_range_df.select(*columns).distinct()


VALUES_OUT_OF_RANGE_SQL = f"""
    SELECT message_id, feature_no, app_id, feature_value, col_min, col_max
    FROM {sql.unnest_features(sql.DISTINCT_MESSAGES)}
    JOIN (
        SELECT feature_no, min(feature_value) AS col_min, max(feature_value) AS col_max
        FROM {sql.unnest_features("applications")} GROUP BY feature_no
    ) USING (feature_no)
    WHERE feature_value < col_min OR feature_value > col_max
"""


def threshold_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split applications on an age threshold of 45, as a decision tree node would."""
    age = F.get("features", AGE)
    split_df = read_table(spark, folder, "applications").select(
        "app_id", age.alias("tested_value"), split_side(age, 45).alias("side")
    )
    return split_df.filter(F.col("side").isNotNull())


AGE_SIDES_SQL = """
    SELECT app_id, features[2] AS tested_value, if(features[2] < 45, 'left', 'right') AS side
    FROM applications WHERE NOT isnan(features[2])
"""


def is_usable_income(income: Column) -> Column:
    """Check that `income` is finite and non-negative, which excludes the missing value sentinel."""
    return is_finite(income) & (income >= 0)


def resolved_income() -> Column:
    """Return the first valid income as `struct(value, source)`.

    Uses the stated income, falling back to the bureau income and then to `MISSING_VALUE`.
    """
    sources = {"stated": F.get("features", INCOME), "bureau": F.col("bureau_income")}
    return first_valid_with_source(sources, is_usable_income, MISSING_VALUE)


def resolve_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each application's resolved income and its source."""
    income = resolved_income()
    return read_table(spark, folder, "applications").select(
        "app_id",
        income["value"].alias("income"),
        income["source"].alias("income_source"),
    )


RESOLVED_INCOMES_SQL = """
    SELECT app_id, coalesce(stated, bureau, -1) AS income,
           CASE WHEN stated IS NOT NULL THEN 'stated'
                WHEN bureau IS NOT NULL THEN 'bureau' ELSE 'default' END AS income_source
    FROM (
        SELECT app_id, if(isfinite(features[5]) AND features[5] >= 0, features[5], NULL) AS stated,
               if(isfinite(bureau_income) AND bureau_income >= 0, bureau_income, NULL) AS bureau
        FROM applications
    )
"""


def bernoulli_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible 10% random sample of the applications."""
    applications_df = read_table(spark, folder, "applications").select(
        "app_id", "lender_id", "label"
    )
    return sampling.bernoulli_sample(applications_df, ["app_id"], 0.1)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each application to the training or test set using an 80/20 split."""
    subset = sampling.assign_split(["app_id"]).alias("subset")
    return read_table(spark, folder, "applications").select("app_id", "label", subset)


def sql_rate_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the arrears rate by lender segment and month using Spark SQL on temporary views.

    Applications are pre-aggregated per lender so that large lenders do not skew the join.
    """
    for table_name in ("applications", "lenders"):
        read_table(spark, folder, table_name).createOrReplaceTempView(table_name)
    return spark.sql("""
        WITH per_lender AS (
            SELECT lender_id, trunc(CAST(applied_at AS DATE), 'month') AS month_start,
                   count(*) AS n_rows, count_if(label IN (0, 1)) AS n_labelled,
                   count_if(label = 1) AS n_positive
            FROM applications GROUP BY ALL
        )
        SELECT segment, month_start, sum(n_rows) AS n_rows, sum(n_labelled) AS n_labelled,
               sum(n_positive) AS n_positive,
               try_divide(sum(n_positive), sum(n_labelled)) AS positive_rate
        FROM per_lender LEFT JOIN lenders USING (lender_id)
        GROUP BY segment, month_start
    """)


RATE_BY_SEGMENT_SQL = """
    SELECT segment, date_trunc('month', applied_at)::DATE AS month_start, count(*) AS n_rows,
           count(*) FILTER (label IN (0, 1)) AS n_labelled,
           count(*) FILTER (label = 1) AS n_positive,
           n_positive / nullif(n_labelled, 0) AS positive_rate
    FROM applications LEFT JOIN lenders USING (lender_id)
    GROUP BY segment, month_start
"""
