"""Loan pool queries over parent-child hierarchies with exposures at the leaf nodes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddwood import hierarchies
from oddwood.sources.tables import read_table

# `descent` holds the nodes reachable from a root or an orphaned node. `lines` pairs each leaf of a
# rooted tree with itself and every ancestor, along with the leaf's sign and height at that node.
_TREE_TRAVERSAL_CTE = """
    WITH RECURSIVE nodes AS (
        SELECT *,
               NOT EXISTS (SELECT 1 FROM pool_nodes c
                           WHERE c.pool_id = n.pool_id AND c.parent_id = n.node_id) AS is_leaf,
               NOT EXISTS (SELECT 1 FROM pool_nodes p
                           WHERE p.pool_id = n.pool_id AND p.node_id = n.parent_id) AS is_top,
               if(node_id = min(node_id) OVER (PARTITION BY pool_id, parent_id), 1, -1) AS side
        FROM pool_nodes n
    ),
    descent AS (
        SELECT *, if(parent_id IS NULL, node_id, NULL) AS root_id, 1 AS level_no
        FROM nodes WHERE is_top
        UNION ALL
        SELECT n.*, root_id, level_no + 1
        FROM descent d JOIN nodes n ON n.pool_id = d.pool_id AND n.parent_id = d.node_id
    ),
    lines AS (
        SELECT node_id, pool_id, coalesce(exposure_cents, 0) AS cents, 1 AS sign,
               exposure_cents AS leaf_cents, 1 AS height
        FROM descent WHERE is_leaf AND root_id IS NOT NULL
        UNION ALL
        SELECT parent_id, pool_id, cents, sign * side, leaf_cents, height + 1
        FROM lines JOIN nodes USING (node_id, pool_id) WHERE parent_id IS NOT NULL
    )
"""


def tree_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each node's root and level, marking unresolved nodes as 'orphan' or 'cycle'."""
    edges = read_table(spark, folder, "pool_nodes").drop("exposure_cents")
    return hierarchies.locate(edges).select(
        "node_id", "pool_id", "status", "root_id", "level_no"
    )


NODE_LOCATIONS_SQL = f"""
    {_TREE_TRAVERSAL_CTE}
    SELECT node_id, pool_id,
           CASE WHEN root_id IS NOT NULL THEN 'ok'
                WHEN level_no IS NOT NULL THEN 'orphan' ELSE 'cycle' END AS status,
           root_id, if(root_id IS NULL, NULL, level_no) AS level_no
    FROM pool_nodes LEFT JOIN descent USING (node_id, pool_id)
"""


def tree_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each tree's node count, leaf count, maximum leaf exposure and depth."""
    stats = hierarchies.tree_stats(
        read_table(spark, folder, "pool_nodes"), "exposure_cents"
    )
    return stats.withColumnRenamed("max_leaf", "max_leaf_cents")


TREE_STATS_SQL = f"""
    {_TREE_TRAVERSAL_CTE}
    SELECT root_id, pool_id, count(*) AS n_nodes, count(*) FILTER (is_leaf) AS n_leaves,
           max(exposure_cents) FILTER (is_leaf) AS max_leaf_cents, max(level_no) AS depth
    FROM descent WHERE root_id IS NOT NULL GROUP BY root_id, pool_id
"""


def tree_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the leaf count and the net and gross exposure for each node's subtree."""
    exposure = F.col("exposure_cents")
    measures = {
        "n_leaves": F.lit(1),
        "net_cents": exposure,
        "gross_cents": F.abs(exposure),
    }
    return hierarchies.sum_upward(read_table(spark, folder, "pool_nodes"), measures)


EXPOSURE_ROLLUP_SQL = f"""
    {_TREE_TRAVERSAL_CTE}
    SELECT node_id, pool_id, count(*) AS n_leaves, sum(cents)::BIGINT AS net_cents,
           sum(abs(cents))::BIGINT AS gross_cents
    FROM lines GROUP BY node_id, pool_id
"""


def tree_fold_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """Fold exposures bottom-up, subtracting each node's later children from its first child."""
    return hierarchies.sum_upward(
        read_table(spark, folder, "pool_nodes"),
        {"folded_cents": F.col("exposure_cents")},
        subtract_later_children=True,
    )


FIRST_MINUS_LATER_SQL = f"""
    {_TREE_TRAVERSAL_CTE}
    SELECT node_id, pool_id, sum(sign * cents)::BIGINT AS folded_cents
    FROM lines GROUP BY node_id, pool_id
"""


def tree_fold_custom(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the height (in nodes) and maximum leaf exposure of each node's subtree."""
    rules = {
        "height": hierarchies.TreeRule(
            F.lit(1), F.max, lambda height, levels: height + levels
        ),
        "max_leaf_cents": hierarchies.TreeRule(F.col("exposure_cents"), F.max),
    }
    return hierarchies.fold_upward(read_table(spark, folder, "pool_nodes"), rules)


HEIGHTS_AND_MAXIMA_SQL = f"""
    {_TREE_TRAVERSAL_CTE}
    SELECT node_id, pool_id, max(height) AS height, max(leaf_cents) AS max_leaf_cents
    FROM lines GROUP BY node_id, pool_id
"""
