import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from oddwood import hierarchies
from tests import odd_tables
from tests.comparison import assert_rows_equal

SCHEMA = "node_id BIGINT, pool_id BIGINT, parent_id BIGINT, value BIGINT"

# The tree ((1, (10, -1)), 2).
SMALL_TREE = [(1, 0, None, None), (2, 0, 1, None), (3, 0, 1, 2), (4, 0, 2, 1)]
SMALL_TREE += [(5, 0, 2, None), (10, 0, 5, 10), (11, 0, 5, -1)]

parametrize_strategies = pytest.mark.parametrize(
    "max_small_pool", [1000, 1], ids=["in tasks", "by joins"]
)


@pytest.fixture(scope="module")
def nodes():
    """Return the nodes of the edge-case pools plus a random pool that reuses their node IDs."""
    rng = random.Random(0)
    node_ids = rng.sample(range(300), 300)
    parent_ids = [
        None,
        *(rng.choice(node_ids[max(0, i - 9) : i]) for i in range(1, 300)),
    ]
    return odd_tables.pool_nodes() + [
        (node, 9, parent, rng.randint(-99, 99))
        for node, parent in zip(node_ids, parent_ids)
    ]


def build_children_map(nodes):
    children = defaultdict(list)
    for node in sorted(nodes, key=lambda node: node[0]):
        children[node[1], node[2]].append(node)
    return children


def resolve_root(nodes, node_id, pool_id):
    parents = {(n, p): parent for n, p, parent, _ in nodes}
    path = []
    while node_id is not None:
        if node_id in path:
            return "cycle", None, None
        if (node_id, pool_id) not in parents:
            return "orphan", None, None
        path.append(node_id)
        node_id = parents[node_id, pool_id]
    return "ok", path[-1], len(path)


@parametrize_strategies
def test_locate(spark, nodes, max_small_pool):
    children = build_children_map(nodes)
    expected = [
        (*row, *resolve_root(nodes, *row[:2]), not children[row[1], row[0]])
        for row in nodes
    ]
    assert_rows_equal(
        hierarchies.locate(spark.createDataFrame(nodes, SCHEMA), max_small_pool),
        expected,
    )


@parametrize_strategies
@pytest.mark.parametrize("subtract", [False, True])
def test_sum_upward(spark, nodes, max_small_pool, subtract):
    children = build_children_map(nodes)

    def fold(node_id, pool_id, _, value):
        first, *rest = [fold(*child) for child in children[pool_id, node_id]] or [
            value or 0
        ]
        return first - sum(rest) if subtract else first + sum(rest)

    df = spark.createDataFrame(nodes, SCHEMA)
    assert_rows_equal(
        hierarchies.sum_upward(df, {"total": F.col("value")}, subtract, max_small_pool),
        [
            (*row[:2], fold(*row))
            for row in nodes
            if resolve_root(nodes, *row[:2])[0] == "ok"
        ],
    )


@parametrize_strategies
def test_depth_is_measured_in_nodes(spark, max_small_pool):
    df = spark.createDataFrame([*SMALL_TREE, (7, 0, None, None)], SCHEMA)
    stats_df = hierarchies.tree_stats(df, "value", max_small_pool)
    assert_rows_equal(stats_df, [(1, 0, 7, 4, 10, 4), (7, 0, 1, 1, None, 1)])


def test_fold_upward_applies_custom_rules(spark, nodes):
    children = build_children_map(nodes)

    def fold(node_id, pool_id, _, value):
        child_results = [fold(*child) for child in children[pool_id, node_id]]
        if not child_results:
            return 1, value, 1.0
        heights, max_values, weights = zip(*child_results)
        non_null_values = [x for x in max_values if x is not None]
        return 1 + max(heights), max(non_null_values, default=None), sum(weights) / 2

    rules = {
        "height": hierarchies.TreeRule(
            F.lit(1), F.max, lambda height, levels: height + levels
        ),
        "largest": hierarchies.TreeRule(F.col("value"), F.max),
        "halved": hierarchies.TreeRule(
            F.lit(1.0), F.sum, lambda x, levels: x / 2.0**levels
        ),
    }
    expected = [
        (*row[:2], *fold(*row))
        for row in nodes
        if resolve_root(nodes, *row[:2])[0] == "ok"
    ]
    assert max(row[2] for row in expected) >= 70
    assert_rows_equal(
        hierarchies.fold_upward(spark.createDataFrame(nodes, SCHEMA), rules), expected
    )


def test_fold_by_level_supports_non_additive_aggregation(spark):
    def format_pair(child):
        return F.format_string(
            "(%s, %s)", F.min_by(child, "node_id"), F.max_by(child, "node_id")
        )

    df = spark.createDataFrame([*SMALL_TREE, (8, 0, 8, 1)], SCHEMA)
    folded_df = hierarchies.fold_by_level(
        df, F.col("value").cast("string"), format_pair
    )
    by_node = {row.node_id: row.folded for row in folded_df.collect()}
    assert (len(by_node), by_node[1], by_node[5]) == (
        7,
        "((1, (10, -1)), 2)",
        "(10, -1)",
    )
