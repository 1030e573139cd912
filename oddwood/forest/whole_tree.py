"""Grow a single isolation tree on a table of any size, without sampling."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddwood.forest.arrays import NODE_ORDER, Trees
from oddwood.forest.growth import NODE_SCHEMA, Level
from oddwood.forest.routing import MAX_SHIPPED_NODES, leaf_positions
from oddwood.functions.draws import DEFAULT_SEED
from oddwood.functions.numbers import array_literal

MAX_DEPTH = MAX_SHIPPED_NODES.bit_length() - 2


def grow_whole_tree(
    rows: DataFrame, num_features: int, max_depth: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Grow the tree and return its nodes with exact row counts and feature ranges.

    Each level takes one scan: rows are routed through the partial tree and aggregated by the node
    they reach. Input rows are never shuffled or cached, so skewed nodes add no cost. Only the tree
    itself is collected to the driver, and its size is bounded by `max_depth`.
    """
    if not 0 <= max_depth <= MAX_DEPTH:
        raise ValueError(
            f"max_depth lies between 0 and {MAX_DEPTH}, not at {max_depth}"
        )
    completed_levels = []
    level = Level.roots(seed, num_features, np.zeros(1))
    while len(level.nodes):
        sizes, low, high = _compute_node_stats(
            rows.select("features"), completed_levels, level
        )
        splits = level.splits(sizes, max_depth)
        completed_levels.append(level.to_table(sizes, splits, low, high))
        level = level.children(splits)
    nodes = pa.concat_tables(completed_levels).combine_chunks()
    return rows.sparkSession.createDataFrame(nodes, NODE_SCHEMA).drop("tree_no")


def _compute_node_stats(
    rows: DataFrame, completed_levels: list[pa.Table], level: Level
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the row count and the split feature's min and max for each node in `level`."""
    num_nodes = len(level.nodes)
    sizes = np.zeros(num_nodes, np.int64)
    low = np.zeros(num_nodes)
    high = np.zeros(num_nodes)
    frontier_leaves = level.to_table(sizes, np.zeros(num_nodes, bool), low, high)
    partial_tree = pa.concat_tables([*completed_levels, frontier_leaves]).sort_by(
        NODE_ORDER
    )

    # The slot is null for invalid rows and negative for rows that reached a shallower leaf.
    slot = leaf_positions(Trees(partial_tree, level.width))[0] - (
        partial_tree.num_rows - num_nodes
    )
    split_columns = array_literal(level.columns.tolist(), "int")
    feature_value = F.get("features", F.get(split_columns, F.col("slot")))
    routed_df = rows.withColumn("slot", slot).select(
        "slot", feature_value.alias("tested")
    )
    node_stats = routed_df.groupBy("slot").agg(
        F.count("*"), F.min("tested"), F.max("tested")
    )
    for index, *stats in node_stats.collect():
        if index is not None and index >= 0:
            sizes[index], low[index], high[index] = stats
    return sizes, low, high
