"""Queries that fit isolation forests. Fitting is randomised, so tests check invariants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddwood.forest import WHOLE_NUMBER, ForestSettings, fit_forest, fit_model
from oddwood.forest.many import fit_and_score_by_name
from oddwood.forest.refinement import trim_and_refit, evaluate_param_grid
from oddwood.forest.samples import tree_samples
from oddwood.forest.whole_tree import grow_whole_tree
from oddwood.functions.text import extract_integer
from oddwood.jobs import anomalies
from oddwood.plans.scratch import checkpoint, new_scratch_path
from oddwood.sources.tables import NUM_FEATURES, read_table

_CREDIT_FOREST_SETTINGS = ForestSettings(NUM_FEATURES)
_WEEKS_OF_SPENDING = 104


def _build_node_report(model: DataFrame) -> DataFrame:
    split_columns = ["split_column", "split_value", "col_min", "col_max"]
    return model.select(
        "tree_no", "node_no", "depth", "n_rows", *split_columns, "num_rows"
    )


def _fit_and_score(df: DataFrame, key: str) -> DataFrame:
    """Fit a standard forest on all columns except `key` and add a `score` column."""
    feature_names = df.drop(key).columns
    assembled_df = df.withColumn(
        "features", F.array(*(F.col(name).cast("double") for name in feature_names))
    )
    forest = fit_forest(assembled_df, [key], ForestSettings(len(feature_names)))
    return assembled_df.select(*df.columns, forest.score().alias("score"))


def iforest_tree_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the applications sampled to train each of a standard forest's 100 trees."""
    return tree_samples(
        read_table(spark, folder, "applications"), ["app_id"], _CREDIT_FOREST_SETTINGS
    )


def iforest_grow_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Grow one tree of maximum depth 6 on all valid applications, without sampling."""
    return grow_whole_tree(
        read_table(spark, folder, "applications"), NUM_FEATURES, max_depth=6
    )


def iforest_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a `WHOLE_NUMBER` forest of two shallow trees on a shared sample and return its nodes."""
    settings = ForestSettings(NUM_FEATURES, num_trees=2, profile=WHOLE_NUMBER)
    return _build_node_report(
        fit_model(read_table(spark, folder, "applications"), ["app_id"], settings)
    )


def iforest_fit_standard(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a standard forest of 100 trees, each on its own sample, and return its nodes."""
    applications = read_table(spark, folder, "applications")
    return _build_node_report(
        fit_model(applications, ["app_id"], _CREDIT_FOREST_SETTINGS)
    )


def iforest_score_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a two-tree forest and return each application's label, path lengths and score."""
    applications = read_table(spark, folder, "applications")
    _, scored_df = anomalies.score_report(applications, ["app_id"], NUM_FEATURES)
    return scored_df.select("app_id", "label", "path_0", "path_1", "score")


def fit_save_score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and reload a standard forest, then write every application's score."""
    return anomalies.fit_save_score(
        read_table(spark, folder, "applications").select("app_id", "label", "features"),
        ["app_id"],
        _CREDIT_FOREST_SETTINGS,
        model_path=new_scratch_path(spark, "model"),
        output_path=new_scratch_path(spark, "scores"),
    )


def iforest_fit_per_lender(spark: SparkSession, folder: str) -> DataFrame:
    """Fit one forest per lender and use it to score that lender's applications."""
    applications = read_table(spark, folder, "applications").select(
        "app_id",
        "lender_id",
        F.col("lender_id").cast("string").alias("forest_name"),
        "features",
    )
    return fit_and_score_by_name(
        applications, ["app_id"], _CREDIT_FOREST_SETTINGS
    ).drop("forest_name")


def iforest_tuning_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate a 3x3 parameter grid of tree counts and sample sizes against the labels."""
    applications = read_table(spark, folder, "applications")
    return evaluate_param_grid(
        applications, ["app_id"], _CREDIT_FOREST_SETTINGS, (2, 25, 100), (64, 256, 1024)
    )


def iforest_trim_and_refit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit three times, removing the top-scoring 1% each round, to detect masked anomalies."""
    trimmed_df = trim_and_refit(
        read_table(spark, folder, "applications"), "app_id", _CREDIT_FOREST_SETTINGS
    )
    return trimmed_df.withColumnRenamed("removed_by", "removed_round")


def iforest_wide_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each card's anomaly score from two years of weekly spending."""
    profiles = read_table(spark, folder, "spend_profiles")
    cards = profiles.withColumnRenamed("weekly_spend", "features")
    forest = fit_forest(cards, ["card_id"], ForestSettings(_WEEKS_OF_SPENDING))
    scored_df = cards.withColumns(
        {"is_valid": forest.accepts(), "score": forest.score()}
    )
    return scored_df.drop("features")


def order_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each order's anomaly score from its price, date and priority."""
    orders = read_table(spark, folder, "orders").select(
        "o_orderkey",
        F.col("o_totalprice").cast("double").alias("price"),
        F.datediff(F.col("o_orderdate").cast("date"), F.lit("1995-01-01")).alias(
            "order_day"
        ),
        extract_integer("o_orderpriority", r"\A[0-9]", 0).cast("int").alias("priority"),
    )
    return _fit_and_score(orders, "o_orderkey")


def account_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's anomaly score from the count, sum, min and max of its amounts."""
    amounts = read_table(spark, folder, "postings").select(
        "account_id", "seq_no", "amount_cents"
    )
    account_stats = (
        amounts.filter(F.col("amount_cents").isNotNull())
        .distinct()
        .groupBy("account_id")
        .agg(
            F.count("*").alias("n_amounts"),
            F.sum("amount_cents").alias("total_cents"),
            F.min("amount_cents").alias("min_cents"),
            F.max("amount_cents").alias("max_cents"),
        )
    )
    return _fit_and_score(checkpoint(account_stats), "account_id")
