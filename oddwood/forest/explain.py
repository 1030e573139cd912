"""Forest explainability: leaf assignments, decision paths and tree structure.

A leaf determines its entire path, so rows are only routed to their leaves. Everything else is
looked up in the forest's node table, whose size was validated at load time.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddwood.forest.arrays import to_matrix
from oddwood.forest.model import Forest
from oddwood.forest.routing import MAX_SHIPPED_NODES
from oddwood.functions.isolation import bit_length, node_depth

_NODE_KEY = ["tree_no", "node_no"]
_SPLIT_COLUMNS = ["split_column", "split_value"]


def _join_leaf_attributes(
    df: DataFrame, forest: Forest, attributes_df: DataFrame
) -> DataFrame:
    """Explode each valid row to one row per tree and join `attributes_df` on leaf `position`."""
    # A plain `explode` would add a filter on the array, causing a second tree traversal.
    routed_df = df.withColumn("_leaves", forest.leaves())
    exploded_df = routed_df.withColumn("position", F.explode_outer("_leaves"))
    return exploded_df.join(attributes_df, "position").drop("position", "_leaves")


def _leaves(forest: Forest, spark: SparkSession) -> DataFrame:
    return (
        forest.nodes(spark)
        .filter(F.col("split_column").isNull())
        .select(
            "position",
            "tree_no",
            F.col("node_no").alias("leaf_no"),
            node_depth(F.col("node_no")).alias("n_edges"),
            "path_length",
        )
    )


def _build_leaf_paths(forest: Forest, spark: SparkSession) -> DataFrame:
    """Return one row per node on each root-to-leaf path, with the `outcome` at that node."""
    nodes_df = forest.nodes(spark).select(*_NODE_KEY, *_SPLIT_COLUMNS, "n_rows")
    remaining_edges = F.col("n_edges") - F.col("depth")
    direction = F.when(
        F.bit_get("leaf_no", remaining_edges - 1) == 0, "left"
    ).otherwise("right")
    return (
        _leaves(forest, spark)
        .withColumn("depth", F.explode(F.sequence(F.lit(0), "n_edges")))
        .withColumn("node_no", F.expr("shiftright(leaf_no, n_edges - depth)"))
        .join(F.broadcast(nodes_df), _NODE_KEY)
        .withColumn(
            "outcome", F.when(remaining_edges == 0, "leaf").otherwise(direction)
        )
    )


def path_lengths(df: DataFrame, forest: Forest) -> DataFrame:
    """Return each valid row once per tree with `tree_no`, `leaf_no`, `n_edges`, `path_length`."""
    return _join_leaf_attributes(
        df, forest, F.broadcast(_leaves(forest, df.sparkSession))
    )


def decision_paths(df: DataFrame, forest: Forest, key_cols: Sequence[str]) -> DataFrame:
    """Return the split and outcome, or the leaf size, per valid row, tree and visited node."""
    paths_df = _build_leaf_paths(forest, df.sparkSession)
    if forest.num_nodes * (forest.trees.depth + 1) <= MAX_SHIPPED_NODES:
        paths_df = F.broadcast(paths_df)
    return _join_leaf_attributes(
        df.select(*key_cols, "features"), forest, paths_df
    ).select(
        *key_cols,
        "tree_no",
        "depth",
        "node_no",
        *_SPLIT_COLUMNS,
        F.get("features", "split_column").alias("feature_value"),
        "outcome",
        F.when(F.col("split_column").isNull(), F.col("n_rows")).alias("leaf_size"),
    )


def split_report(df: DataFrame, forest: Forest) -> DataFrame:
    """Report each branch's split feature range and left/right row counts for `df`."""
    stats_df = (
        decision_paths(df, forest, [])
        .groupBy(*_NODE_KEY)
        .agg(
            F.min("feature_value").alias("col_min"),
            F.max("feature_value").alias("col_max"),
            F.count_if(F.col("outcome") == "left").alias("left_size"),
            F.count_if(F.col("outcome") == "right").alias("right_size"),
        )
    )
    branches_df = forest.nodes(df.sparkSession).filter(
        F.col("split_column").isNotNull()
    )
    report_df = branches_df.select(*_NODE_KEY, *_SPLIT_COLUMNS).join(
        stats_df, _NODE_KEY, "left"
    )
    return report_df.fillna(0, ["left_size", "right_size"])


def fitted_split_report(model_df: DataFrame) -> DataFrame:
    """Return the equivalent of `split_report` for a newly fitted forest's training sample."""
    is_left = F.col("node_no") % 2 == 0
    child_sizes_df = model_df.groupBy(
        "tree_no", F.shiftright("node_no", 1).alias("node_no")
    ).agg(
        F.max(F.when(is_left, F.col("n_rows"))).alias("left_size"),
        F.max(F.when(~is_left, F.col("n_rows"))).alias("right_size"),
    )
    splits_df = model_df.select(*_NODE_KEY, *_SPLIT_COLUMNS, "col_min", "col_max")
    return splits_df.join(child_sizes_df, _NODE_KEY)


def compare_leaf_distributions(df: DataFrame, forest: Forest) -> DataFrame:
    """Compare each leaf's share of the rows in `df` with its share of the training sample.

    Each task pre-aggregates counts per node instead of emitting a row per (row, tree) pair.
    """
    trees = forest.trees

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(trees.left), np.int64)
        for batch in batches:
            for tile in trees.leaves(to_matrix(batch["features"], trees.width)):
                np.add.at(counts, tile.ravel(), 1)
        indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"position": indices.astype(np.int32), "arrivals": counts[indices]}
        )

    valid_df = df.filter(forest.accepts()).select("features")
    partial_counts_df = valid_df.mapInArrow(
        count_partition, "position INT, arrivals BIGINT"
    )
    totals_df = partial_counts_df.groupBy("position").agg(
        F.sum("arrivals").alias("arrivals")
    )
    leaves_df = forest.nodes(df.sparkSession).filter(F.col("split_column").isNull())

    row_count = F.coalesce("arrivals", F.lit(0))
    tree_window = Window.partitionBy("tree_no")
    return leaves_df.join(totals_df, "position", "left").select(
        *_NODE_KEY,
        F.col("n_rows").alias("leaf_size"),
        row_count.alias("n_rows"),
        F.try_divide(row_count, F.sum(row_count).over(tree_window)).alias(
            "current_share"
        ),
        F.try_divide("n_rows", F.sum("n_rows").over(tree_window)).alias("fitted_share"),
    )


def summarise_isolating_features(
    df: DataFrame, forest: Forest, group_cols: Sequence[str]
) -> DataFrame:
    """Count how often each feature is the last split on a path, per group and `feature_no`.

    `n_trees` holds the count. `weight` sums 1 / `n_edges` over those paths, so shorter paths
    contribute more.
    """
    last_splits_df = (
        _build_leaf_paths(forest, df.sparkSession)
        .filter(F.col("depth") == F.col("n_edges") - 1)
        .select("position", "n_edges", F.col("split_column").alias("feature_no"))
    )
    return (
        _join_leaf_attributes(df, forest, F.broadcast(last_splits_df))
        .groupBy(*group_cols, "feature_no")
        .agg(F.count("*").alias("n_trees"), F.sum(1 / F.col("n_edges")).alias("weight"))
    )


def summarise_trees(model_df: DataFrame) -> DataFrame:
    """Return size, depth and leaf statistics for every tree in a model table."""
    leaf_size = F.when(F.col("split_column").isNull(), F.col("n_rows"))
    return model_df.groupBy("forest_name", "tree_no").agg(
        F.count("*").alias("n_nodes"),
        F.count(leaf_size).alias("n_leaves"),
        F.count_if(leaf_size == 0).alias("n_empty_leaves"),
        bit_length(F.max("node_no")).alias("n_levels"),
        F.max(leaf_size).alias("max_leaf_size"),
        F.sum(leaf_size).alias("n_sampled"),
        F.count_distinct("split_column").cast("int").alias("n_features_used"),
    )
