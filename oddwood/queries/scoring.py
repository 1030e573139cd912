"""Queries that score applications with saved forests, then rank and flag anomalies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddwood.forest import WHOLE_NUMBER, load_forest, read_models
from oddwood.forest.many import score_by_name
from oddwood.forest.monitoring import round_for_ranking
from oddwood.jobs.rescoring import ScoreTable
from oddwood.operators import ranking
from oddwood.plans.bounded import join_lookup
from oddwood.plans.scratch import new_scratch_path
from oddwood.queries import sql_fragments as sql
from oddwood.queries.applications import INCOME, resolved_income
from oddwood.sources.tables import NUM_FEATURES, read_table


def scored_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid applications with a `score` column from the 'main' forest."""
    forest = load_forest(spark, folder, "main")
    valid_df = read_table(spark, folder, "applications").filter(forest.accepts())
    return valid_df.withColumn("score", forest.score())


def ranked_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Return `scored_applications` with scores rounded to nine decimal places for ranking."""
    return scored_applications(spark, folder).withColumn(
        "score", round_for_ranking(F.col("score"))
    )


def iforest_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score every application with the two-tree forest, using integer path lengths."""
    forest = load_forest(spark, folder, "pair", WHOLE_NUMBER)
    scored_df = forest.with_scores(read_table(spark, folder, "applications"))
    return scored_df.select("app_id", "label", "mean_path", "score")


WHOLE_NUMBER_SCORES_SQL = f"""
    {sql.application_traversal_ctes("pair")}
    SELECT app_id, label, avg(whole_path) AS mean_path,
           pow(2, -mean_path / {sql.whole_expected_depth("max(num_rows)")}) AS score
    FROM applications LEFT JOIN leaves ON id = app_id LEFT JOIN forests USING (forest_name)
    GROUP BY app_id, label
"""


def iforest_score_standard(spark: SparkSession, folder: str) -> DataFrame:
    """Compute every application's standard anomaly score with the 100-tree forest."""
    forest = load_forest(spark, folder, "main")
    scored_df = forest.with_scores(read_table(spark, folder, "applications"))
    return scored_df.select("app_id", "label", "mean_path", "score")


STANDARD_SCORES_SQL = f"""
    {sql.application_traversal_ctes("main")}
    SELECT app_id, label, mean_path, score FROM applications LEFT JOIN scores ON id = app_id
"""


def iforest_score_per_lender(spark: SparkSession, folder: str) -> DataFrame:
    """Score each application with its lender's forest, falling back to 'main' if there is none."""
    lenders = read_table(spark, folder, "lenders")
    forests = read_table(spark, folder, "forests")
    lender_forests = lenders.join(forests, "forest_name", "left_semi").select(
        "lender_id", "forest_name"
    )
    applications = read_table(spark, folder, "applications")
    features_df = applications.select("app_id", "lender_id", "features")
    assigned_df = join_lookup(features_df, lender_forests, "lender_id", "left").select(
        "app_id",
        F.coalesce("forest_name", F.lit("main")).alias("forest_name"),
        "features",
    )
    return score_by_name(
        assigned_df, read_models(spark, folder), ["app_id"], NUM_FEATURES
    )


_ASSIGNED_FORESTS_SQL = """
    SELECT app_id AS id, coalesce(f.forest_name, 'main') AS forest_name, features
    FROM applications LEFT JOIN lenders l USING (lender_id)
    LEFT JOIN forests f ON f.forest_name = l.forest_name
"""
PER_LENDER_SCORES_SQL = f"""
    {sql.traversal_ctes(_ASSIGNED_FORESTS_SQL)}
    SELECT id AS app_id, forest_name, score
    FROM ({_ASSIGNED_FORESTS_SQL}) LEFT JOIN scores USING (id, forest_name)
"""


def incremental_rescore(spark: SparkSession, folder: str) -> DataFrame:
    """Write all application scores, upsert corrections from the feed and return the table."""
    table = ScoreTable(
        spark, new_scratch_path(spark, "scores"), load_forest(spark, folder, "main")
    )
    table.initialise(read_table(spark, folder, "applications"))
    table.merge(read_table(spark, folder, "application_feed"))
    return table.read()


_CURRENT_APPLICATIONS_SQL = f"""
    SELECT app_id AS id, 'main' AS forest_name,
           CASE WHEN m.app_id IS NULL THEN 'kept'
                WHEN a.app_id IS NULL THEN 'inserted' ELSE 'updated' END AS origin,
           if(m.app_id IS NULL, a.label, m.label) AS label,
           if(m.app_id IS NULL, a.features, m.features) AS features
    FROM applications a FULL JOIN {sql.LATEST_MESSAGES} m USING (app_id)
"""
MERGED_SCORES_SQL = f"""
    {sql.traversal_ctes(_CURRENT_APPLICATIONS_SQL)}
    SELECT id AS app_id, origin, label, score
    FROM ({_CURRENT_APPLICATIONS_SQL}) LEFT JOIN scores USING (id)
"""


def resolve_and_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score applications with no valid stated income before and after imputing bureau income."""
    forest = load_forest(spark, folder, "main")
    income = resolved_income()
    imputed_features = F.concat(
        F.slice("features", 1, INCOME),
        F.array("income"),
        F.slice("features", INCOME + 2, NUM_FEATURES),
    )
    return (
        read_table(spark, folder, "applications")
        .filter((F.size("features") == NUM_FEATURES) & (income["source"] != "stated"))
        .withColumn("income", income["value"])
        .withColumn("repaired", imputed_features)
        .select(
            "app_id",
            "income",
            forest.score().alias("score_before"),
            forest.score("repaired").alias("score_after"),
        )
    )


_INCOME_REPAIRS_SQL = """(
    SELECT app_id, features,
           if(isfinite(bureau_income) AND bureau_income >= 0, bureau_income, -1) AS income
    FROM applications
    WHERE len(features) = 10 AND NOT coalesce(isfinite(features[5]) AND features[5] >= 0, false)
)"""
_BEFORE_AND_AFTER_REPAIR_SQL = f"""
    SELECT [app_id, 0] AS id, 'main' AS forest_name, features FROM {_INCOME_REPAIRS_SQL}
    UNION ALL
    SELECT [app_id, 1], 'main', features[:4] || [income] || features[6:] FROM {_INCOME_REPAIRS_SQL}
"""
REPAIRED_SCORES_SQL = f"""
    {sql.traversal_ctes(_BEFORE_AND_AFTER_REPAIR_SQL)}
    SELECT app_id, income, b.score AS score_before, a.score AS score_after
    FROM {_INCOME_REPAIRS_SQL}
    LEFT JOIN scores b ON b.id = [app_id, 0] LEFT JOIN scores a ON a.id = [app_id, 1]
"""


def top_anomalies_per_lender(spark: SparkSession, folder: str) -> DataFrame:
    """Return each lender's ten most anomalous applications for manual review."""
    scored_df = ranked_applications(spark, folder).select(
        "lender_id", "app_id", "label", "score"
    )
    top_df = ranking.top_n_per_group(
        scored_df, ["lender_id"], [F.desc("score"), "app_id"], 10
    )
    return top_df.select("lender_id", "place", "app_id", "label", "score")


TOP_ANOMALIES_SQL = f"""
    {sql.application_traversal_ctes("main")}
    SELECT lender_id,
           (row_number() OVER (PARTITION BY lender_id ORDER BY rankable DESC, app_id))::INTEGER
               AS place,
           app_id, label, rankable AS score
    FROM scored QUALIFY place <= 10
"""


def flag_top_percent(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most anomalous 1% of applications, using an exact cutoff and including ties."""
    scored_df = ranked_applications(spark, folder).select("app_id", "label", "score")
    return ranking.flag_top_percent(scored_df, "app_id", 1)


TOP_PERCENT_SQL = f"""
    {sql.application_traversal_ctes("main")}
    SELECT app_id, label, rankable AS score, (
        SELECT rankable FROM scored
        QUALIFY row_number() OVER (ORDER BY rankable DESC) = (count(*) OVER () + 99) // 100
    ) AS cutoff
    FROM scored WHERE rankable >= cutoff
"""


def score_cutoffs_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the score cutoffs that would flag 10%, 5% and 1% of each lender's applications."""
    return ranking.approx_cutoffs(
        scored_applications(spark, folder), ["lender_id"], (90, 95, 99)
    )
