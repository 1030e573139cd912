import statistics
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from oddwood.forest import WHOLE_NUMBER, ForestSettings, fit_forest, fit_model
from oddwood.forest.growth import NODE_SCHEMA
from oddwood.forest.refinement import trim_and_refit
from oddwood.forest.samples import tree_samples
from oddwood.forest.whole_tree import grow_whole_tree
from oddwood.queries import fitting
from oddwood.sources.tables import read_table
from tests import brute_force
from tests.brute_force import (
    assert_matches_reference_fit,
    assert_tree_matches_points,
    is_valid,
)
from tests.comparison import assert_rows_equal


def read_applications_by_id(spark, data_dir):
    return {
        row.app_id: row for row in read_table(spark, data_dir, "applications").collect()
    }


def read_valid_features(spark, data_dir):
    rows = read_applications_by_id(spark, data_dir).values()
    return {row.app_id: row.features for row in rows if is_valid(row.features)}


def assert_scores_match_reference(scores, vectors, num_features=10):
    """Assert that exactly the valid vectors are scored and that duplicates get the same score.

    With at least 256 scored rows, also compare the scores against an independent reference fit.
    """
    assert [score is not None for score in scores] == [
        is_valid(v, num_features) for v in vectors
    ]
    scored = [
        (score, tuple(v)) for score, v in zip(scores, vectors) if score is not None
    ]
    assert all(0 < score <= 1 for score, _ in scored)
    assert len(set(scored)) == len({point for _, point in scored})
    if len(scored) >= 256:
        assert_matches_reference_fit(*zip(*scored))


@pytest.fixture
def cloud(spark):
    """Return 2,000 points in the unit hypercube and 20 distant outliers with label 1."""
    label = (F.col("id") < 20).cast("double")
    coords = (
        F.pmod(F.xxhash64("id", F.lit(i)), 1000) / 1000 + 5 * label for i in range(4)
    )
    return spark.range(2020).select(
        "id", label.alias("label"), F.array(*coords).alias("features")
    )


@pytest.mark.parametrize(
    ("query", "settings", "max_depth"),
    [
        (fitting.iforest_fit, ForestSettings(10, num_trees=2, profile=WHOLE_NUMBER), 6),
        (fitting.iforest_fit_standard, ForestSettings(10), 8),
    ],
    ids=["whole number", "standard"],
)
def test_each_tree_matches_its_training_sample(
    spark, any_folder, query, settings, max_depth
):
    points = read_valid_features(spark, any_folder)
    trees = defaultdict(list)
    samples = defaultdict(set)
    for node in query(spark, any_folder).collect():
        assert node.num_rows == len(points)
        trees[node.tree_no].append(node)
    df = read_table(spark, any_folder, "applications")
    for tree_no, app_id in tree_samples(df, ["app_id"], settings).collect():
        samples[tree_no].add(app_id)

    assert set(trees) == set(range(settings.num_trees))
    assert (samples[0] == samples[1]) == (
        settings.profile is WHOLE_NUMBER or len(points) <= 256
    )
    for tree_no, nodes in trees.items():
        assert min(160, len(points)) <= len(samples[tree_no]) <= 360
        assert_tree_matches_points(
            nodes, [points[key] for key in samples[tree_no]], max_depth
        )


def test_features_and_thresholds_are_sampled_uniformly(cloud):
    splits_df = fit_model(cloud, ["id"], ForestSettings(4)).filter("col_min < col_max")
    threshold_bin = F.expr("floor(4 * (split_value - col_min) / (col_max - col_min))")
    bin_counts = Counter(splits_df.select("split_column", threshold_bin).collect())
    assert list(bin_counts.values()) == pytest.approx(
        [bin_counts.total() / 16] * 16, rel=0.25
    )


def test_full_table_tree_matches_all_valid_rows(spark, any_folder):
    nodes = fitting.iforest_grow_tree(spark, any_folder).collect()
    assert_tree_matches_points(
        nodes, list(read_valid_features(spark, any_folder).values()), 6
    )


def test_distributed_and_single_task_fits_build_same_tree(cloud):
    df = cloud.filter("label = 0")
    expected_df = fit_model(
        df, ["id"], ForestSettings(4, num_trees=1, sample_size=2000)
    )
    columns = [field.split()[0] for field in NODE_SCHEMA.split(",")][1:]
    assert_rows_equal(
        grow_whole_tree(df, 4, max_depth=11), expected_df.select(*columns).collect()
    )


def test_identical_rows_produce_degenerate_tree_with_empty_left_leaves(spark):
    df = spark.range(5).withColumn("features", F.array(F.lit(0.1)))
    tree_df = grow_whole_tree(df, 1, max_depth=2).select(
        "node_no", "n_rows", "split_value"
    )
    assert_rows_equal(
        tree_df, [(1, 5, 0.1), (2, 0, None), (3, 5, 0.1), (6, 0, None), (7, 5, None)]
    )


def test_splits_feature_range_that_overflows_double(spark):
    df = spark.range(-1, 2).withColumn("features", F.array(F.col("id") * 1.7e308))
    nodes = fit_model(df, ["id"], ForestSettings(1, num_trees=1)).collect()
    assert_tree_matches_points(nodes, [[-1.7e308], [0.0], [1.7e308]], 2)


def test_fit_depends_on_seed_but_not_on_labels_or_partitioning(cloud):
    def fit_nodes(df, seed):
        return set(
            fit_model(df, ["id"], ForestSettings(4, num_trees=5, seed=seed)).collect()
        )

    assert fit_nodes(cloud, 1) == fit_nodes(
        cloud.withColumn("label", F.lit(0)).repartition(5), 1
    )
    assert fit_nodes(cloud, 1) != fit_nodes(cloud, -1)


def test_job_count_is_independent_of_tree_count(spark, cloud):
    def count_fit_jobs(num_trees):
        spark.sparkContext.setJobGroup(f"{num_trees} trees", "counting jobs")
        fit_model(cloud, ["id"], ForestSettings(4, num_trees)).collect()
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"{num_trees} trees")
        )

    assert count_fit_jobs(300) == count_fit_jobs(2)


def test_injected_outliers_rank_highest(cloud):
    forest = fit_forest(cloud, ["id"], ForestSettings(4))
    assert (
        brute_force.area_under_roc(cloud.select(forest.score(), "label").collect())
        > 0.99
    )


def test_rejects_too_few_rows_and_invalid_settings(cloud):
    with pytest.raises(ValueError, match="3 valid rows"):
        fit_model(cloud.limit(2), ["id"], ForestSettings(4))
    for invalid_kwargs in (
        {"num_trees": 0},
        {"sample_size": 1},
        {"sample_size": 10**9},
    ):
        with pytest.raises(ValueError):
            ForestSettings(4, **invalid_kwargs)


def test_saved_scores_match_fitted_forest(spark, any_folder):
    df = read_table(spark, any_folder, "applications")
    forest = fit_forest(df, ["app_id"], ForestSettings(10))
    expected = df.select("app_id", "label", forest.score(), "features").collect()
    assert_rows_equal(
        fitting.fit_save_score_job(spark, any_folder), [row[:3] for row in expected]
    )
    assert_scores_match_reference(
        [row[2] for row in expected], [row[3] for row in expected]
    )


def test_score_report_matches_fitted_trees(spark, any_folder):
    nodes = {
        node[:2]: node for node in fitting.iforest_fit(spark, any_folder).collect()
    }
    points = read_valid_features(spark, any_folder)

    def compute_path_length(tree_no, point):
        node = nodes[tree_no, 1]
        while node.split_column is not None:
            node = nodes[
                tree_no,
                2 * node.node_no + (point[node.split_column] >= node.split_value),
            ]
        return float(node.depth + brute_force.integer_leaf_adjustment(node.n_rows))

    def build_expected(row):
        if row.app_id not in points:
            return row.app_id, row.label, None, None, None
        path_lengths = [
            compute_path_length(tree_no, row.features) for tree_no in (0, 1)
        ]
        expected_depth = brute_force.integer_leaf_adjustment(len(points))
        return (
            row.app_id,
            row.label,
            *path_lengths,
            2 ** (-sum(path_lengths) / 2 / expected_depth),
        )

    rows = read_applications_by_id(spark, any_folder).values()
    assert_rows_equal(
        fitting.iforest_score_report(spark, any_folder), map(build_expected, rows)
    )


def test_each_lender_is_scored_by_its_own_model(spark, any_folder):
    rows_by_id = read_applications_by_id(spark, any_folder)
    by_lender = defaultdict(list)
    for app_id, lender_id, score in fitting.iforest_fit_per_lender(
        spark, any_folder
    ).collect():
        by_lender[lender_id].append((score, rows_by_id.pop(app_id).features))
    assert not rows_by_id
    for lender_id, scored in by_lender.items():
        scores, vectors = zip(*scored)
        if lender_id is None or sum(map(is_valid, vectors)) < 3:
            assert set(scores) == {None}
        else:
            assert_scores_match_reference(scores, vectors)

    top_lender = max(by_lender, key=lambda lender_id: len(by_lender[lender_id]))
    lender_df = read_table(spark, any_folder, "applications").filter(
        F.col("lender_id") == top_lender
    )
    forest = fit_forest(lender_df, ["app_id"], ForestSettings(10))
    assert_rows_equal(
        lender_df.select(forest.score()), [row[:1] for row in by_lender[top_lender]]
    )


def test_tuning_grid_matches_separate_fits(spark, any_folder):
    grid = {
        row[:2]: row for row in fitting.iforest_tuning_grid(spark, any_folder).collect()
    }
    assert set(grid) == {
        (trees, size) for trees in (2, 25, 100) for size in (64, 256, 1024)
    }
    df = read_table(spark, any_folder, "applications")
    for params in ((2, 64), (25, 1024), (100, 256)):
        forest = fit_forest(df, ["app_id"], ForestSettings(10, *params))
        scored = df.filter(forest.accepts()).select(forest.score(), "label").collect()
        assert grid[params].n_labelled == sum(label in (0, 1) for _, label in scored)
        assert grid[params].mean_score == pytest.approx(
            statistics.mean(row[0] for row in scored)
        )
        assert grid[params].auc == pytest.approx(brute_force.area_under_roc(scored))
    if len(scored) >= 5000:
        assert all(grid[100, size].auc > 0.7 for size in (64, 256, 1024))


def test_each_refit_removes_top_percent_of_remaining_rows(spark, any_folder):
    df, remaining, expected = read_table(spark, any_folder, "applications"), [], []
    for fit_no in (1, 2, 3):
        df = df.filter(~F.col("app_id").isin([app_id for app_id, _, _ in expected]))
        forest = fit_forest(df, ["app_id"], ForestSettings(10))
        scored = df.filter(forest.accepts()).select(-forest.score(), "app_id").collect()
        num_removed = -(-len(scored) // 100)
        removed, remaining = sorted(scored)[:num_removed], sorted(scored)[num_removed:]
        expected += [(app_id, fit_no, -neg_score) for neg_score, app_id in removed]
    expected += [(app_id, None, -neg_score) for neg_score, app_id in remaining]
    assert_rows_equal(fitting.iforest_trim_and_refit(spark, any_folder), expected)


@pytest.mark.parametrize(
    ("size", "removed_by"), [(2, [None, None]), (4, [1, 2, None, None])]
)
def test_refitting_stops_below_three_rows(spark, size, removed_by):
    df = spark.range(size).withColumn("features", F.array(F.lit(1.0)))
    trimmed = sorted(trim_and_refit(df, "id", ForestSettings(1)).collect())
    assert [row.removed_by for row in trimmed] == removed_by
    assert all((row.score is None) == (size < 3) for row in trimmed)


def test_wide_vectors(spark, any_folder):
    profiles = sorted(read_table(spark, any_folder, "spend_profiles").collect())
    scored = sorted(fitting.iforest_wide_vectors(spark, any_folder).collect())
    assert [row[:2] for row in scored] == [
        (key, is_valid(v, 104)) for key, v in profiles
    ]
    assert_scores_match_reference(
        [row.score for row in scored], [v for _, v in profiles], 104
    )


def test_order_outliers(spark, any_folder):
    def get_features(order):
        day_offset = (
            order.o_orderdate and (order.o_orderdate.date() - date(1995, 1, 1)).days
        )
        priority = (order.o_orderpriority or "-")[0]
        return (
            order.o_totalprice,
            day_offset,
            int(priority) if priority in "0123456789" else None,
        )

    result_df = fitting.order_outliers(spark, any_folder)
    orders = read_table(spark, any_folder, "orders").collect()
    assert_rows_equal(
        result_df.drop("score"),
        [(row.o_orderkey, *get_features(row)) for row in orders],
    )
    scored = result_df.collect()
    assert_scores_match_reference(
        [row.score for row in scored], [row[1:4] for row in scored], 3
    )


def test_account_outliers(spark, any_folder):
    amounts_by_account = defaultdict(list)
    postings_df = read_table(spark, any_folder, "postings").filter(
        "amount_cents IS NOT NULL"
    )
    for account_id, _, amount in set(postings_df.drop("posted_at", "growth").collect()):
        amounts_by_account[account_id].append(amount)
    result_df = fitting.account_outliers(spark, any_folder)
    expected = [
        (k, len(v), sum(v), min(v), max(v)) for k, v in amounts_by_account.items()
    ]
    assert_rows_equal(result_df.drop("score"), expected)
    scored = result_df.collect()
    assert_scores_match_reference(
        [row.score for row in scored], [row[1:5] for row in scored], 4
    )
