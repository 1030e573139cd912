"""Evaluation queries for saved forest scores and the bureau risk score."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddwood.forest import load_forest, monitoring
from oddwood.functions.numbers import is_labelled, is_valid_vector
from oddwood.operators import ranking, roc
from oddwood.plans.scratch import stage
from oddwood.queries import sql_fragments as sql
from oddwood.queries.scoring import ranked_applications, scored_applications
from oddwood.sources.tables import NUM_FEATURES, read_table


def _application_month() -> Column:
    return F.trunc(F.col("applied_at").cast("date"), "month")


def _read_bureau_scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "applications").withColumnRenamed(
        "bureau_risk", "score"
    )


_BUREAU_SCORES_SQL = """
    SELECT *, bureau_risk AS score, 0 AS everyone FROM applications
    WHERE label IN (0, 1) AND isfinite(bureau_risk)
"""


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC AUC of the bureau risk score."""
    return roc.roc_auc(_read_bureau_scores(spark, folder))


BUREAU_AUC_SQL = f"""
    SELECT coalesce(max(n_positive), 0) AS n_positive, coalesce(max(n_negative), 0) AS n_negative,
           (SELECT count(*) FROM applications) - coalesce(max(n_positive + n_negative), 0)
               AS n_skipped,
           max(auc) AS auc
    FROM ({sql.area_under_roc(_BUREAU_SCORES_SQL, "everyone")})
"""


def roc_auc_per_lender(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the bureau score's ROC AUC per lender, to compare performance across lenders."""
    valid_df = _read_bureau_scores(spark, folder).filter(
        roc.has_valid_label_and_score()
    )
    return roc.roc_auc(valid_df, ["lender_id"]).drop("n_skipped")


BUREAU_AUC_PER_LENDER_SQL = sql.area_under_roc(_BUREAU_SCORES_SQL, "lender_id")


def roc_auc_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the bureau score's monthly ROC AUC to within 0.005 in a single pass."""
    monthly_df = _read_bureau_scores(spark, folder).withColumn(
        "month_start", _application_month()
    )
    return roc.approx_roc_auc(monthly_df, ["month_start"])


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return every point on the bureau score's ROC curve, for threshold selection."""
    return roc.roc_curve(_read_bureau_scores(spark, folder))


ROC_POINTS_SQL = f"""
    SELECT threshold,
           (sum(positives) OVER falling)::BIGINT AS tp, (sum(negatives) OVER falling)::BIGINT AS fp,
           tp / nullif(sum(positives) OVER (), 0) AS tpr,
           fp / nullif(sum(negatives) OVER (), 0) AS fpr
    FROM (
        SELECT score AS threshold, count(*) FILTER (label = 1) AS positives,
               count(*) FILTER (label = 0) AS negatives
        FROM ({_BUREAU_SCORES_SQL}) GROUP BY score
    )
    WINDOW falling AS (ORDER BY threshold DESC ROWS UNBOUNDED PRECEDING)
"""


def hard_class_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix and ROC AUC, predicting arrears for bureau scores above 0.5."""
    valid_df = _read_bureau_scores(spark, folder).filter(
        roc.has_valid_label_and_score()
    )
    return roc.compute_confusion_matrix(
        valid_df.withColumn("prediction", (F.col("score") > 0.5).cast("int"))
    )


CONFUSION_SQL = f"""
    SELECT count(*) FILTER (score > 0.5 AND label = 1) AS tp,
           count(*) FILTER (score > 0.5 AND label = 0) AS fp,
           count(*) FILTER (score <= 0.5 AND label = 0) AS tn,
           count(*) FILTER (score <= 0.5 AND label = 1) AS fn,
           (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS auc
    FROM ({_BUREAU_SCORES_SQL})
"""


def iforest_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC AUC of each of the three global forests, scoring in one scan."""
    score_columns = {
        name: monitoring.round_for_ranking(load_forest(spark, folder, name).score())
        for name in ("pair", "main", "candidate")
    }
    applications = read_table(spark, folder, "applications")
    valid_df = applications.filter(is_labelled() & is_valid_vector(NUM_FEATURES))
    scored_df = stage(
        valid_df.withColumns(score_columns).select("label", *score_columns)
    )
    return roc.roc_auc_of_columns(scored_df, list(score_columns), "forest_name").drop(
        "n_skipped"
    )


FOREST_AUCS_SQL = f"""
    {sql.application_traversal_ctes("pair", "main", "candidate")}
    SELECT forest_name, coalesce(n_positive, 0) AS n_positive,
           coalesce(n_negative, 0) AS n_negative, auc
    FROM (SELECT unnest(['pair', 'main', 'candidate']) AS forest_name)
    LEFT JOIN (
        {sql.area_under_roc("SELECT forest_name, label, rankable score FROM scored", "forest_name")}
    ) USING (forest_name)
"""


def score_decile_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the arrears rate, lift and cumulative capture rate by anomaly score decile."""
    return ranking.decile_lift(
        ranked_applications(spark, folder).filter(is_labelled()), "app_id"
    )


DECILE_LIFT_SQL = f"""
    {sql.application_traversal_ctes("main")},
    deciles AS (
        SELECT decile, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_positive,
               min(rankable) AS min_score, max(rankable) AS max_score,
               n_positive / n_rows AS positive_rate
        FROM (
            SELECT *, (10 * (row_number() OVER (ORDER BY rankable DESC, app_id) - 1)
                       // count(*) OVER () + 1)::INTEGER AS decile
            FROM scored WHERE label IN (0, 1)
        )
        GROUP BY decile
    )
    SELECT *, positive_rate / nullif(sum(n_positive) OVER () / sum(n_rows) OVER (), 0) AS lift,
           sum(n_positive) OVER (ORDER BY decile) / nullif(sum(n_positive) OVER (), 0)
               AS caught_share
    FROM deciles
"""


def score_drift_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Measure monthly score drift against the first month, to show when to refit."""
    dated_df = scored_applications(spark, folder).filter(
        F.col("applied_at").isNotNull()
    )
    return monitoring.score_drift(
        dated_df.withColumn("month_start", _application_month()), "month_start"
    )


MONTHLY_DRIFT_SQL = f"""
    {sql.application_traversal_ctes("main")},
    dated AS (
        SELECT date_trunc('month', applied_at)::DATE AS month_start, score
        FROM scored WHERE applied_at IS NOT NULL
    ),
    shares AS (
        SELECT month_start, floor(50 * score) AS band,
               count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS share
        FROM dated GROUP BY month_start, band
    ),
    overlap AS (
        SELECT s.month_start, sum(least(s.share, coalesce(f.share, 0))) AS common
        FROM shares s
        LEFT JOIN (SELECT * FROM shares QUALIFY rank() OVER (ORDER BY month_start) = 1) f
            USING (band)
        GROUP BY s.month_start
    )
    SELECT month_start, count(*) AS n_rows, avg(score) AS mean_score,
           count(*) FILTER (score >= 0.6) AS n_flagged, round(1 - common, 14) AS drift
    FROM dated JOIN overlap USING (month_start)
    GROUP BY month_start, common
"""


def score_convergence(spark: SparkSession, folder: str) -> DataFrame:
    """Compare scores from the first 2, 10, 25 and 50 trees with all 100, to size the forest."""
    applications = read_table(spark, folder, "applications")
    forest = load_forest(spark, folder, "main")
    return monitoring.score_convergence(applications, forest, (2, 10, 25, 50))


CONVERGENCE_SQL = f"""
    {sql.application_traversal_ctes("main")},
    counts AS (SELECT unnest([2, 10, 25, 50]) AS num_trees),
    early AS (
        SELECT id, num_trees, pow(2, -avg(path) / {sql.expected_depth("sample_size")}) AS estimate
        FROM leaves JOIN counts ON tree_no < num_trees JOIN forests USING (forest_name)
        GROUP BY id, num_trees, sample_size
    )
    SELECT num_trees, count(id) AS n_rows, avg(abs(estimate - score)) AS mean_abs_diff,
           max(abs(estimate - score)) AS max_abs_diff,
           count(*) FILTER ((estimate >= 0.6) <> (score >= 0.6)) AS n_flipped
    FROM counts LEFT JOIN early USING (num_trees) LEFT JOIN scores USING (id)
    GROUP BY num_trees
"""


def forest_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compute flag agreement and rank correlation between the production and candidate forests."""
    return monitoring.compare_forests(
        read_table(spark, folder, "applications"),
        main=load_forest(spark, folder, "main"),
        candidate=load_forest(spark, folder, "candidate"),
    )


FOREST_AGREEMENT_SQL = f"""
    {sql.application_traversal_ctes("main", "candidate")},
    ranks AS (
        SELECT app_id, forest_name, rankable >= 0.6 AS flagged,
               rank() OVER (PARTITION BY forest_name ORDER BY rankable)
                   + (count(*) OVER (PARTITION BY forest_name, rankable) - 1) / 2 AS mean_rank
        FROM scored
    )
    SELECT count(*) AS n_rows, count(*) FILTER (m.flagged AND c.flagged) AS n_both,
           count(*) FILTER (m.flagged AND NOT c.flagged) AS n_main_only,
           count(*) FILTER (c.flagged AND NOT m.flagged) AS n_candidate_only,
           nullif(corr(m.mean_rank, c.mean_rank), 'NaN') AS rank_correlation
    FROM ranks m JOIN ranks c USING (app_id)
    WHERE m.forest_name = 'main' AND c.forest_name = 'candidate'
"""
