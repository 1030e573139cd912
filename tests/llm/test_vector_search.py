"""Tests comparing exact top-k and approximate nearest neighbour search with brute force."""

import math

import numpy as np
import pytest

from oddwood.llm import queries
from oddwood.llm.prefix_forest import PrefixForest, measure_recall, nearest_neighbours
from oddwood.llm.top_k import top_inner_products
from oddwood.sources.tables import read_table
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import with_conflicting_columns

INVALID_VECTORS = [
    (900, None),
    (901, [1.0, None, 1.0]),
    (902, [math.nan, 0.0, 0.0]),
    (903, [0.0, -math.inf, 0.0]),
    (None, [1.0, 1.0, 1.0]),
]


def table(spark, rows):
    vectors = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    return with_conflicting_columns(vectors)


def brute_force_search(query_rows, rows, k, score_fn, sign):
    results = []
    for query_id, query in dict(query_rows).items():
        candidates = [
            (i, vector)
            for i, vector in rows
            if i != query_id and len(vector) == len(query)
        ]
        top_k = sorted(
            (sign * score_fn(query, vector), vec_id) for vec_id, vector in candidates
        )[:k]
        results += [
            (query_id, n + 1, vec_id, sign * value)
            for n, (value, vec_id) in enumerate(top_k)
        ]
    return results


def whole_product(left, right):
    def clamp_to_int64(value):
        return max(-(2**63), min(2**63 - 1, math.floor(value)))

    return clamp_to_int64(
        sum(
            clamp_to_int64(256 * a) * clamp_to_int64(256 * b)
            for a, b in zip(left, right)
        )
    )


def test_top_inner_products_match_sql(spark, tables):
    result_df = queries.highest_inner_products(spark, tables)
    assert_matches_sql(result_df, queries.HIGHEST_INNER_PRODUCTS_SQL, tables)


def test_top_inner_products_with_ties_across_blocks(spark):
    points = np.random.default_rng(0).integers(-2, 3, (600, 3)) / 2
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    result_df = top_inner_products(
        table(spark, rows[:20]), table(spark, rows), 7, max_block_rows=12
    )
    assert_rows_equal(
        result_df, brute_force_search(rows[:20], rows, 7, whole_product, -1)
    )


def test_top_inner_products_with_edge_case_vectors(spark):
    rows = [
        (-50, [0.3, -0.7, 0.001]),
        (1, [0.0, 0.0, 0.0]),
        (2, [-0.001, 0.2, 0.9]),
        (2, [-0.001, 0.2, 0.9]),
        (3, [9_000_000.5, 7_000_001.25, -3.0]),
        (4, [9_000_001.5, -7_000_003.75, 1.0]),
        (5, [1e30, 0.0, 0.0]),
        (6, [1.0]),
        (7, [-1.0]),
        (8, [1.0, 2.0]),
        (9, []),
        (10, []),
    ]
    vectors = table(spark, rows + INVALID_VECTORS)
    result_df = top_inner_products(vectors, vectors, 5)
    assert_rows_equal(result_df, brute_force_search(rows, rows, 5, whole_product, -1))


@pytest.mark.parametrize("search", [top_inner_products, nearest_neighbours])
def test_search_without_candidates_returns_no_rows(spark, search):
    empty_df = table(spark, [])
    single_row_df = table(spark, [(1, [1.0])])
    for query_df, corpus_df in (
        (empty_df, empty_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        result_df = search(query_df, corpus_df, 3)
        assert (result_df.columns, result_df.collect()) == (
            ["query_id", "rank", "vec_id", "score"],
            [],
        )


def test_nearest_neighbours_meet_recall_target_on_sample_data(spark, tables):
    rows = (
        read_table(spark, tables, "embeddings").select("vec_id", "embedding").collect()
    )
    expected = brute_force_search(
        [row for row in rows if row.vec_id % 100 == 0], rows, 10, math.dist, 1
    )
    result_df = queries.nearest_embeddings(spark, tables)
    vectors = dict(rows)
    assert (
        measure_recall(result_df, spark.createDataFrame(expected, result_df.schema))
        >= 0.9
    )
    assert result_df.count() == len(expected)
    for row in result_df.collect():
        assert row.score == pytest.approx(
            math.dist(vectors[row.query_id], vectors[row.vec_id])
        )


def test_recall_holds_for_skewed_norms_and_any_partitioning(spark):
    rng = np.random.default_rng(1)
    points = (rng.normal(size=(3000, 16)) + 1) * rng.lognormal(0, 1, (3000, 1))
    rows = list(enumerate(points.tolist()))
    query_df = table(spark, rows[:60])
    corpus_df = table(spark, rows)
    result_df = nearest_neighbours(query_df, corpus_df, 10, shard_bytes=400_000)
    expected_df = spark.createDataFrame(
        brute_force_search(rows[:60], rows, 10, math.dist, 1), result_df.schema
    )
    assert measure_recall(result_df, expected_df) >= 0.95
    coalesced_df = corpus_df.coalesce(1)
    coalesced_result_df = nearest_neighbours(
        query_df, coalesced_df, 10, shard_bytes=400_000, max_block_rows=50
    )
    assert_rows_equal(coalesced_result_df, result_df.collect())


def test_full_recall_is_exact_on_edge_cases_and_ties(spark):
    rows = [(vec_id, [1.0, 2.0, 3.0]) for vec_id in range(30)]
    rows += [(40, [1.0, 2.0, 4.0])] * 2 + [
        (41, [-1e9, 0.0, 1e-9]),
        (42, [1.0]),
        (43, [-3.0]),
    ]
    vectors = table(spark, [*rows, *INVALID_VECTORS, (50, [0.0, 0.0, -0.0]), (51, [])])
    result_df = nearest_neighbours(vectors, vectors, 4, recall=1.0)
    assert_rows_equal(result_df, brute_force_search(rows, rows, 4, math.dist, 1))


def test_search_visits_few_candidates_for_clustered_vectors():
    rng = np.random.default_rng(2)
    points = np.repeat(rng.normal(size=(200, 32)), 25, axis=0)
    points += rng.normal(0, 0.1, (5000, 32))
    forest = PrefixForest(points, 32, seed=0)
    unvisited = np.arange(5000) != 0
    indices, _ = forest.search(
        points[0], forest.keys_of(points[:1])[0], unvisited, 10, 0.95
    )
    assert set(indices) < set(range(1, 25))
    assert np.count_nonzero(~unvisited) < 100
