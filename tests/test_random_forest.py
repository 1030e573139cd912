import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors

from oddwood import classifier
from oddwood.classifier import ClassifierSettings, train_classifier
from oddwood.forest import ForestSettings
from oddwood.jobs import baseline
from oddwood.queries.baseline import rf_train
from oddwood.random_forest import bins, growth, tallies
from tests.brute_force import area_under_roc
from tests.test_classifier import compute_mean_leaf_probabilities

SMALL_FOREST_SETTINGS = ClassifierSettings(num_trees=5, max_depth=2)
STUMP_SETTINGS = ClassifierSettings(max_depth=1)


@pytest.fixture
def no_weights_per_row_and_tree(monkeypatch):
    def fail_on_fit(*_):
        pytest.fail("MLlib's forest would keep a weight per row and tree")

    monkeypatch.setattr(RandomForestClassifier, "fit", fail_on_fit)


@pytest.fixture
def treated_as_large(monkeypatch, no_weights_per_row_and_tree):
    monkeypatch.setattr(classifier, "_MAX_MLLIB_WEIGHTS", 0)
    monkeypatch.setattr(bins, "_MAX_BLOCK_ROWS", 700)


@pytest.fixture
def noisy(spark):
    return spark.range(5000).selectExpr(
        "id",
        "double(hash(id) % 5 + id % 7 + id % 101 / 20 > 6) AS label",
        "array(id % 101 / 1, id % 7 / 1, hash(id, 1) / 1000, 3D, -id / 1) AS features",
    )


@pytest.fixture
def large(spark):
    return spark.range(260_000).selectExpr(
        "id",
        "double(id % 10 > 6) AS label",
        "array(id % 10 / 1, id % 7 / 1) AS features",
    )


def test_large_table_prediction_does_not_store_bootstrap_weights(
    large, no_weights_per_row_and_tree
):
    predictions_df = baseline.predict_all(large, ["id"], 2, STUMP_SETTINGS)
    assert predictions_df.filter("probability = label").count() == 260_000


def test_large_table_comparison_does_not_store_bootstrap_weights(
    large, no_weights_per_row_and_tree
):
    metrics_df = baseline.compare_with_detector(
        large, ["id"], ForestSettings(2), STUMP_SETTINGS
    )
    detector_metrics, forest_metrics = sorted(metrics_df.collect())
    assert forest_metrics == ("random_forest", 260_000, detector_metrics.n_test, 1.0)


def test_trains_full_model_on_large_table(spark, tmp_path, no_weights_per_row_and_tree):
    features_expr = (
        "transform(sequence(0, 9), feature -> hash(id, feature) / 1000) AS features"
    )
    df = spark.range(200_001).selectExpr("id AS app_id", features_expr)
    df = df.selectExpr("*", "double(features[2] + features[7] > 0) AS label")
    df.write.parquet(f"{tmp_path}/applications.parquet")
    nodes = rf_train(spark, str(tmp_path)).collect()
    assert {node.tree_no for node in nodes} == set(range(250))
    assert {node.num_rows for node in nodes} == {200_001}
    assert max(node.node_no for node in nodes).bit_length() - 1 == 5
    thresholds = {(node.split_column, node.split_value) for node in nodes}
    assert max(Counter(column for column, _ in thresholds).values()) == 31
    sample_rows = df.take(1000)
    scores = compute_mean_leaf_probabilities(
        nodes, [row.features for row in sample_rows]
    )
    assert (
        area_under_roc([(score, row.label) for score, row in zip(scores, sample_rows)])
        > 0.99
    )


@pytest.mark.parametrize("max_bins", [32, 200])
def test_tree_matches_mllib_without_bootstrapping(
    noisy, treated_as_large, monkeypatch, max_bins
):
    monkeypatch.setattr(growth, "_poisson_quantiles", lambda: np.ones(2**16, np.uint8))
    df = noisy.selectExpr(
        "id", "label", "array(id % 101 + id / 8192, id % 7 / 1) AS features"
    )
    model = train_classifier(df, ["id"], ClassifierSettings(1, 4, max_bins))
    (tree,) = RandomForestClassificationModel.load(model.path).trees
    vectors_df = df.withColumn("features", array_to_vector("features"))
    expected = DecisionTreeClassifier(maxDepth=4, maxBins=max_bins).fit(vectors_df)
    assert (
        tree.toDebugString.splitlines()[1:] == expected.toDebugString.splitlines()[1:]
    )
    assert list(tree.featureImportances) == pytest.approx(
        list(expected.featureImportances)
    )
    for row in model.predict(df.filter("id < 101")).collect():
        vector = Vectors.dense(row.features)
        assert row.probability == pytest.approx(expected.predictProbability(vector)[1])
        assert row.probability == pytest.approx(tree.predictProbability(vector)[1])


def test_trees_sample_rows_and_features_independently(spark, noisy, treated_as_large):
    null_key_df = noisy.selectExpr("int(null) AS id", "label", "features")
    model = train_classifier(null_key_df, ["id"], STUMP_SETTINGS)
    nodes_df = spark.read.parquet(f"{model.path}/data").select("nodeData.*")
    roots = nodes_df.filter("id = 0").collect()
    sample_sizes = [root.rawCount for root in roots]
    assert len(roots) == 250
    assert np.mean(sample_sizes) == pytest.approx(5000, abs=20)
    assert np.var(sample_sizes) == pytest.approx(5000, rel=0.3)
    # Each root samples three of the five features, so the best is a candidate in 60% of the trees.
    assert np.mean([root.split.featureIndex == 1 for root in roots]) == pytest.approx(
        0.6, abs=0.1
    )


def test_model_is_independent_of_partitioning_and_batch_size(
    spark, noisy, treated_as_large, configure, monkeypatch
):
    first_model = train_classifier(noisy, ["id"], SMALL_FOREST_SETTINGS)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "333"})
    monkeypatch.setattr(bins, "_MAX_ROWS_PER_TASK", 400)
    monkeypatch.setattr(growth, "_MAX_COUNTS", 800)
    second_model = train_classifier(noisy.repartition(3), ["id"], SMALL_FOREST_SETTINGS)
    assert set(first_model.nodes(spark).collect()) == set(
        second_model.nodes(spark).collect()
    )


@pytest.mark.parametrize("label, features", [(0.0, "features"), (1.0, "array(3D)")])
def test_tree_is_single_leaf_without_information_gain(
    spark, noisy, treated_as_large, label, features
):
    df = noisy.selectExpr("id", f"{label}D AS label", f"{features} AS features")
    nodes = train_classifier(df, ["id"], SMALL_FOREST_SETTINGS).nodes(spark).collect()
    assert [(node.node_no, node.positive_share) for node in nodes] == [(1, label)] * 5


@pytest.mark.parametrize(
    "label, features", [("2D", "features"), ("label", "array(1D)")]
)
def test_rejects_invalid_training_row(noisy, treated_as_large, label, features):
    invalid_df = noisy.filter("id = 4999").selectExpr("id", label, features)
    with pytest.raises(Exception, match="a training row needs"):
        train_classifier(noisy.union(invalid_df), ["id"], SMALL_FOREST_SETTINGS)


def test_builds_histogram_only_for_smaller_child(noisy, treated_as_large, monkeypatch):
    counted_nodes = set()
    node_weights = []
    original_bin_counts = growth._bin_counts

    def spy_bin_counts(blocks, edges, splits, nodes, seed):
        counted_nodes.update(nodes)
        return original_bin_counts(blocks, edges, splits, nodes, seed)

    def record_node_weights(tree):
        node_weights.append(
            {no: node.negatives + node.positives for no, node in tree.items()}
        )
        return tree

    monkeypatch.setattr(growth, "_bin_counts", spy_bin_counts)
    monkeypatch.setattr(growth, "_pruned", record_node_weights)
    baseline.compare_with_detector(
        noisy, ["id"], ForestSettings(5), ClassifierSettings(5, 3)
    )
    children = {(tree_no, node_no) for tree_no, node_no in counted_nodes if node_no > 1}
    assert len(children) > 5
    for tree_no, node_no in children:
        assert (tree_no, node_no ^ 1) not in children
        assert node_weights[tree_no][node_no] <= node_weights[tree_no][node_no ^ 1]


@pytest.mark.parametrize("max_bins", [32, 200])
def test_histogram_subtraction_produces_same_model(
    spark, noisy, treated_as_large, monkeypatch, max_bins
):
    def train_and_read_nodes():
        model = train_classifier(noisy, ["id"], ClassifierSettings(30, 5, max_bins))
        return spark.read.parquet(f"{model.path}/data").collect()

    monkeypatch.setattr(growth, "_TREES_AT_ONCE", 17)
    nodes_with_subtraction = train_and_read_nodes()
    monkeypatch.setattr(growth, "_MAX_NARROW_FEATURES", 0)
    assert nodes_with_subtraction == train_and_read_nodes()


def test_equivalent_split_paths_reuse_row_selection(monkeypatch):
    codes = np.random.default_rng(0).integers(0, 64, (10, 1001), np.uint8)
    splits = [
        {1: (0, 9), 3: (4, 20)},
        {1: (4, 20), 2: (0, 9)},
        {1: (0, 9), 3: (0, 5)},
    ] * 83
    nodes = list(enumerate([6, 5, 6] * 83))
    selected_row_counts = []
    original_by_cell = tallies.by_cell

    def spy_by_cell(cells, weights, size):
        selected_row_counts.append(len(cells))
        return original_by_cell(cells, weights, size)

    monkeypatch.setattr(tallies, "by_cell", spy_by_cell)
    histograms = np.zeros((len(nodes), 10, 64), np.int64)
    growth._make_full_histogram_builder(splits, nodes, 10, seed=7)(histograms, 3, codes)

    node_mask = (codes[0] // 2 > 9) & (codes[4] // 2 <= 20)
    assert selected_row_counts == [node_mask.sum(), 0]
    poisson_quantiles = growth._poisson_quantiles()
    for tree_no, histogram in enumerate(histograms):
        draws = np.random.default_rng([7, 0, tree_no, 3]).integers(
            0, 2**16, 1001, np.uint16
        )
        weights = poisson_quantiles[draws] * node_mask * (tree_no % 3 < 2)
        assert np.array_equal(
            histogram, [np.bincount(column, weights, 64) for column in codes]
        )


def test_features_are_shuffled_once_and_never_checkpointed(
    spark, noisy, treated_as_large, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    saved_cols = set()
    checkpoint = type(noisy).checkpoint

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def spy_checkpoint(df):
        saved_cols.update(df.columns)
        return checkpoint(df)

    monkeypatch.setattr(type(noisy), "checkpoint", spy_checkpoint)
    train_classifier(
        noisy.mapInArrow(count_rows, noisy.schema), ["id"], SMALL_FOREST_SETTINGS
    )
    assert "codes" in saved_cols and "features" not in saved_cols
    # The input is scanned twice: once for the row count and once for the shuffle.
    assert rows_read.value == 2 * 5000


def test_histogram_builder_holds_one_bootstrap_sample_in_memory():
    codes = np.random.default_rng(0).integers(0, 64, (10, 40_001), np.uint8)
    splits = [{1: divmod(tree_no, 25)} for tree_no in range(250)]
    nodes = [(tree_no, 2) for tree_no in range(250)]
    histograms = np.zeros((250, 10, 64), np.int64)
    add_block = growth._make_full_histogram_builder(splits, nodes, 10, seed=7)
    tracemalloc.start()
    try:
        add_block(histograms, 3, codes)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    assert peak_bytes < 250 * 40_001
    poisson_quantiles = growth._poisson_quantiles()
    for tree_no, histogram in enumerate(histograms):
        feature, last_bin = splits[tree_no][1]
        node_mask = codes[feature] // 2 <= last_bin
        weights = (
            poisson_quantiles[growth._bootstrap_draws(7, tree_no, 3, 40_001)]
            * node_mask
        )
        assert np.array_equal(
            histogram, [np.bincount(column, weights, 64) for column in codes]
        )


@pytest.mark.parametrize("num_rows", [1, 17, 1001])
def test_root_histograms_count_every_bin_code(num_rows):
    codes = np.random.default_rng(0).geometric(0.4, (10, num_rows)).astype(np.uint8)
    histograms = np.zeros((3, 10, 64), np.int64)
    nodes = [(0, 1), (1, 1), (2, 1)]
    growth._make_full_histogram_builder([{}] * 3, nodes, 10, seed=7)(
        histograms, 3, codes
    )
    for tree_no, histogram in enumerate(histograms):
        weights = growth._poisson_quantiles()[
            growth._bootstrap_draws(7, tree_no, 3, num_rows)
        ]
        assert np.array_equal(
            histogram, [np.bincount(column, weights, 64) for column in codes]
        )


@pytest.mark.parametrize("features", ["null", "array()"])
def test_invalid_input_leaves_session_config_unchanged(
    spark, noisy, treated_as_large, features
):
    df = noisy.selectExpr(
        "id", "label", f"cast({features} AS ARRAY<DOUBLE>) AS features"
    )
    original_conf = spark.conf.getAll
    with pytest.raises(Exception, match="a training row needs"):
        train_classifier(df, ["id"], SMALL_FOREST_SETTINGS)
    assert spark.conf.getAll == original_conf
