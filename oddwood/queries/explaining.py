"""Explainability queries for saved forests and their scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddwood.forest import WHOLE_NUMBER, explain, load_forest
from oddwood.forest.monitoring import is_alert
from oddwood.forest.storage import read_nodes
from oddwood.plans.evaluation import with_pushdown_barrier
from oddwood.queries import sql_fragments as sql
from oddwood.sources.tables import read_table


def iforest_path_length(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid application's leaf and path length per tree of the two-tree forest."""
    applications = read_table(spark, folder, "applications").select(
        "app_id", "features"
    )
    forest = load_forest(spark, folder, "pair", WHOLE_NUMBER)
    return explain.path_lengths(applications, forest).drop("features")


PATH_LENGTHS_SQL = f"""
    {sql.application_traversal_ctes("pair")}
    SELECT id AS app_id, tree_no, node_no AS leaf_no, depth AS n_edges, whole_path AS path_length
    FROM leaves
"""


def iforest_decision_path(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid application's root-to-leaf decision paths in the two-tree forest."""
    applications = read_table(spark, folder, "applications")
    return explain.decision_paths(
        applications, load_forest(spark, folder, "pair"), ["app_id"]
    )


DECISION_PATHS_SQL = f"""
    {sql.application_traversal_ctes("pair")}
    SELECT id AS app_id, tree_no, depth, node_no, split_column, split_value,
           features[split_column + 1] AS feature_value,
           if(feature_value < split_value, 'left', 'right') AS outcome, NULL::BIGINT AS leaf_size
    FROM visits WHERE split_column >= 0
    UNION ALL
    SELECT id, tree_no, depth, node_no, NULL, NULL, NULL, 'leaf', leaf_size
    FROM visits WHERE split_column < 0
"""


def iforest_split_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how each split in the two-tree forest divides the full applications table."""
    applications = read_table(spark, folder, "applications")
    return explain.split_report(applications, load_forest(spark, folder, "pair"))


SPLIT_REPORT_SQL = f"""
    {sql.application_traversal_ctes("pair")}
    SELECT tree_no, node_no, split_column, split_value,
           min(tested) AS col_min, max(tested) AS col_max,
           count(*) FILTER (tested < split_value) AS left_size,
           count(*) FILTER (tested >= split_value) AS right_size
    FROM forest_nodes
    LEFT JOIN (SELECT tree_no, node_no, features[split_column + 1] AS tested FROM visits)
        USING (tree_no, node_no)
    WHERE forest_name = 'pair' AND split_column >= 0
    GROUP BY ALL
"""


def iforest_leaf_recount(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the 100-tree forest's current and training leaf distributions to detect drift."""
    applications = read_table(spark, folder, "applications")
    return explain.compare_leaf_distributions(
        applications, load_forest(spark, folder, "main")
    )


LEAF_RECOUNT_SQL = f"""
    {sql.application_traversal_ctes("main")}
    SELECT *, n_rows / nullif(sum(n_rows) OVER tree, 0) AS current_share,
           leaf_size / nullif(sum(leaf_size) OVER tree, 0) AS fitted_share
    FROM (
        SELECT tree_no, node_no, leaf_size, count(id) AS n_rows
        FROM forest_nodes LEFT JOIN leaves USING (forest_name, tree_no, node_no)
        WHERE forest_name = 'main' AND split_column < 0
        GROUP BY ALL
    )
    WINDOW tree AS (PARTITION BY tree_no)
"""


def anomaly_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return the features that isolated each flagged application, with a tree count for each."""
    forest = load_forest(spark, folder, "main")
    scored_df = read_table(spark, folder, "applications").select(
        "app_id", "features", with_pushdown_barrier(forest.score()).alias("score")
    )
    reasons = explain.summarise_isolating_features(
        scored_df.filter(is_alert()), forest, ["app_id", "score"]
    )
    return reasons.select(
        "app_id", "feature_no", "score", F.col("n_trees").cast("int"), "weight"
    )


DECIDING_FEATURES_SQL = f"""
    {sql.application_traversal_ctes("main")}
    SELECT id AS app_id, split_column AS feature_no, score, count(*)::INTEGER AS n_trees,
           sum(1 / depth) AS weight
    FROM scores JOIN leaves l USING (id, forest_name)
    JOIN forest_nodes n
      ON n.forest_name = l.forest_name AND n.tree_no = l.tree_no AND n.node_no = l.node_no // 2
    WHERE score >= 0.6
    GROUP BY ALL
"""


def iforest_model_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the size, depth and leaves of each tree in every saved forest."""
    return explain.summarise_trees(read_nodes(spark, folder))


TREE_SUMMARIES_SQL = """
    SELECT forest_name, tree_no, count(*) AS n_nodes,
           count(*) FILTER (split_column = -1) AS n_leaves,
           count(*) FILTER (split_column = -1 AND leaf_size = 0) AS n_empty_leaves,
           (floor(log2(max(node_no))) + 1)::INTEGER AS n_levels,
           max(leaf_size) FILTER (split_column = -1) AS max_leaf_size,
           (sum(leaf_size) FILTER (split_column = -1))::BIGINT AS n_sampled,
           count(DISTINCT nullif(split_column, -1))::INTEGER AS n_features_used
    FROM forest_nodes GROUP BY forest_name, tree_no
"""
