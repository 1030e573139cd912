"""Distributed computation of a graph's connected components."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddwood.plans.bounded import HotKeys
from oddwood.plans.scratch import Workspace


def relabel(
    df: DataFrame,
    node_col: str,
    labels_df: DataFrame,
    workspace: Workspace,
    max_rows: int,
) -> DataFrame:
    """Replace the nodes in `node_col` using the `(node, label)` mapping in `labels_df`.

    Unmatched nodes are unchanged. `max_rows` is an upper bound on the row count of `df`. Hot keys
    are salted to avoid join skew.
    """
    hot_keys = HotKeys(df, [node_col], workspace, max_rows)
    joined_df = hot_keys.join(df, labels_df.toDF(node_col, "_label"), "left")
    return joined_df.withColumn(node_col, F.coalesce("_label", node_col)).select(
        *df.columns
    )


def connected_components(edges_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Return `(node, label)` for the nodes in `edges_df`, an edge list of two integer columns.

    Each component is labelled with one of its nodes. Nodes with only self-loops are omitted.
    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration assigns new random
    priorities and merges every node into the minimum among itself and its neighbours. The number
    of iterations is logarithmic in component size, and adjacency lists are never collected.
    """
    edges_df = edges_df.toDF("node", "other")
    labels_df = edges_df.toDF("node", "label").limit(0)
    contractions = []
    for iteration in itertools.count():
        distinct_edges_df = edges_df.filter(F.col("node") != F.col("other")).distinct()
        edges_df, num_edges = workspace.stage_and_sum(distinct_edges_df, F.lit(1))
        if not num_edges:
            break
        node_is_min = _random_priority(iteration, "node") < _random_priority(
            iteration, "other"
        )
        min_endpoint = (
            F.when(node_is_min, F.col("node")).otherwise(F.col("other")).alias("first")
        )
        mapping_df = workspace.stage(
            edges_df.select(
                F.explode(F.array("node", "other")).alias("node"), min_endpoint
            )
            .groupBy("node")
            .agg(F.min_by("first", _random_priority(iteration, "first")).alias("label"))
        )
        contractions.append((mapping_df, 2 * num_edges))
        for endpoint_col in ("node", "other"):
            edges_df = relabel(edges_df, endpoint_col, mapping_df, workspace, num_edges)

    for mapping_df, max_nodes in reversed(contractions):
        labels_df = relabel(mapping_df, "label", labels_df, workspace, max_nodes)
    return workspace.stage(labels_df) if len(contractions) > 1 else labels_df


def _random_priority(iteration: int, node_col: str) -> Column:
    return F.xxhash64(F.lit(iteration), node_col)
