"""Hierarchy operations for pools of bounded size, each shuffled once and processed in one task."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from oddwood.hierarchies.links import CYCLE, NODE, OK, ORPHAN, PARENT, POOL


def locate(nodes: DataFrame, buckets: int) -> DataFrame:
    """Add `status`, `root_id`, `level_no` and `is_leaf`."""

    def locate_bucket(table: pa.Table) -> pa.Table:
        parent_idx = _find_parent_indices(table)
        top_idx, distance, is_rooted = _find_top_ancestors(table, parent_idx)
        hierarchy_cols = {
            "status": np.select(
                [is_rooted, parent_idx[top_idx] < 0], [OK, ORPHAN], CYCLE
            ),
            "root_id": table[NODE].take(pa.array(top_idx, mask=~is_rooted)),
            "level_no": pa.array(distance + 1, mask=~is_rooted).cast(pa.int32()),
            "is_leaf": np.bincount(parent_idx + 1, minlength=len(parent_idx) + 1)[1:]
            == 0,
        }
        return pa.table({name: table[name] for name in input_cols} | hierarchy_cols)

    input_cols = nodes.columns
    schema = (
        StructType(list(nodes.schema))
        .add("status", "string")
        .add("root_id", nodes.schema[NODE].dataType)
        .add("level_no", "integer")
        .add("is_leaf", "boolean")
    )
    return _group_by_bucket(nodes, buckets).applyInArrow(locate_bucket, schema)


def sum_upward(
    nodes: DataFrame, buckets: int, values: Sequence[str], later_sign: int
) -> DataFrame:
    """Replace each column in `values` with its signed sum over the leaves of the node's subtree."""

    def sum_bucket(table: pa.Table) -> pa.Table:
        table = table.sort_by(NODE)
        parent_idx = _find_parent_indices(table)
        _, _, is_rooted = _find_top_ancestors(table, parent_idx)
        internal_idx, first_child_idx = np.unique(parent_idx, return_index=True)
        sums = np.column_stack([table[name].to_numpy() for name in values])
        sums[internal_idx[internal_idx >= 0]] = 0
        sign = np.full(len(parent_idx), later_sign)
        sign[first_child_idx] = 1

        ancestor_idx = np.where(is_rooted, parent_idx, -1)
        while len(active_idx := np.flatnonzero(ancestor_idx >= 0)):
            target_idx = ancestor_idx[active_idx]
            np.add.at(sums, target_idx, sign[active_idx, None] * sums[active_idx])
            sign[active_idx] *= sign[target_idx]
            ancestor_idx[active_idx] = ancestor_idx[target_idx]
        columns = {NODE: table[NODE], POOL: table[POOL]} | dict(zip(values, sums.T))
        return pa.table(columns).filter(is_rooted)

    schema = nodes.select(NODE, POOL, *values).schema
    return _group_by_bucket(nodes, buckets).applyInArrow(sum_bucket, schema)


def _group_by_bucket(nodes: DataFrame, buckets: int) -> GroupedData:
    """Group pools into hash buckets, since most are too small to justify their own UDF call."""
    return nodes.withColumn("_bucket", F.pmod(F.xxhash64(POOL), buckets)).groupBy(
        "_bucket"
    )


def _find_parent_indices(table: pa.Table) -> np.ndarray:
    """Return the row index of each node's parent, or -1 if it has none."""
    row_idx = np.arange(table.num_rows)
    children = pa.table({POOL: table[POOL], NODE: table[PARENT], "child": row_idx})
    parents = pa.table({POOL: table[POOL], NODE: table[NODE], "parent": row_idx})
    edges = children.join(parents, [POOL, NODE], join_type="inner", use_threads=False)
    parent_idx = np.full(table.num_rows, -1)
    parent_idx[edges["child"].to_numpy()] = edges["parent"].to_numpy()
    return parent_idx


def _find_top_ancestors(
    table: pa.Table, parent_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's topmost ancestor index, the distance to it, and whether it is a root."""
    top_idx = np.where(parent_idx < 0, np.arange(len(parent_idx)), parent_idx)
    distance = (parent_idx >= 0).astype(np.int64)
    for _ in range(len(parent_idx).bit_length()):
        distance += distance[top_idx]
        top_idx = top_idx[top_idx]
    return top_idx, distance, table[PARENT].is_null().to_numpy()[top_idx]
