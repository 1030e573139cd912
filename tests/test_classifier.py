import subprocess
import sys
from collections import Counter
from math import sqrt
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.linalg import Vectors

from oddwood.classifier import Classifier, ClassifierSettings, train_classifier
from oddwood.forest import ForestSettings
from oddwood.jobs.baseline import compare_with_detector, predict_all
from oddwood.queries import baseline
from oddwood.sources.tables import read_table
from tests.brute_force import area_under_roc, is_valid

SMALL_FOREST_SETTINGS = ClassifierSettings(num_trees=5)


def compute_mean_leaf_probabilities(nodes, points):
    """Average each point's leaf probability across trees, asserting each node is visited exactly once."""
    unvisited, points = {node[:2]: node for node in nodes}, np.array(points)
    trees = {node.tree_no for node in nodes}
    total = np.zeros(len(points))

    def visit(tree_no, node_no, point_indices):
        node = unvisited.pop((tree_no, node_no))
        assert (node.positive_share is None) == (node.split_value is not None)
        if node.split_column is None:
            total[point_indices] += node.positive_share
            return
        left_mask = points[point_indices, node.split_column] <= node.split_value
        visit(tree_no, 2 * node_no, point_indices[left_mask])
        visit(tree_no, 2 * node_no + 1, point_indices[~left_mask])

    for tree_no in trees:
        visit(tree_no, 1, np.arange(len(points)))
    assert not unvisited
    return total / len(trees)


@pytest.fixture(scope="module")
def valid_rows(spark, tables):
    rows = read_table(spark, tables, "applications").collect()
    return [row for row in rows if is_valid(row.features)]


@pytest.fixture
def examples(spark):
    return spark.range(300).selectExpr(
        "id",
        "double(id % 10 + id % 7 > 9) AS label",
        "array(id % 10 / 1, id % 7 / 1) AS features",
    )


def test_predictions_and_exported_nodes_match_mllib(spark, examples):
    classifier = train_classifier(examples, ["id"], SMALL_FOREST_SETTINGS)
    boundary_df = spark.range(300).selectExpr(
        "array(id % 20 / 2, id % 13 / 2) AS features"
    )
    predictions = classifier.predict(boundary_df).collect()
    points = [row.features for row in predictions]
    model = RandomForestClassificationModel.load(classifier.path)
    expected = pytest.approx(
        [model.predictProbability(Vectors.dense(point))[1] for point in points]
    )
    assert [row.probability for row in predictions] == expected
    assert (
        list(compute_mean_leaf_probabilities(classifier.nodes(spark).collect(), points))
        == expected
    )


def test_training_is_independent_of_partitioning(spark, examples):
    first = train_classifier(examples, ["id"], SMALL_FOREST_SETTINGS)
    second = train_classifier(examples.repartition(3), ["id"], SMALL_FOREST_SETTINGS)
    assert set(first.nodes(spark).collect()) == set(second.nodes(spark).collect())


TWO_CORE_TRAINING_SCRIPT = """
import sys
from oddwood.classifier import ClassifierSettings, train_classifier
from oddwood.session import build_session

folder = sys.argv[1]
options = {"spark.master": "local[2]", "spark.ui.enabled": "false", "spark.checkpoint.dir": folder}
rows = build_session(options).read.parquet(f"{folder}/rows")
train_classifier(rows, ["id"], ClassifierSettings(num_trees=5), f"{folder}/model")
"""


def test_training_is_independent_of_core_count(spark, tmp_path):
    df = spark.range(30_000).selectExpr(
        "id",
        "double(hash(id) % 9 + id % 7 > 3) AS label",
        "array(id % 99 / 1, id % 7 / 1) AS features",
    )
    df.write.parquet(f"{tmp_path}/rows")
    command = [sys.executable, "-c", TWO_CORE_TRAINING_SCRIPT, str(tmp_path)]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=250)
    two_core_model = Classifier(f"{tmp_path}/model", 30_000, 2, SMALL_FOREST_SETTINGS)
    eight_core_model = train_classifier(df, ["id"], SMALL_FOREST_SETTINGS)
    assert set(two_core_model.nodes(spark).collect()) == set(
        eight_core_model.nodes(spark).collect()
    )


@pytest.mark.parametrize("label", [0.0, 1.0])
def test_training_supports_single_class(examples, label):
    classifier = train_classifier(
        examples.filter(f"label = {label}"), ["id"], SMALL_FOREST_SETTINGS
    )
    assert {row.probability for row in classifier.predict(examples).collect()} == {
        label
    }


def test_training_rejects_empty_input(examples):
    with pytest.raises(ValueError):
        train_classifier(examples.limit(0), ["id"])


def test_held_out_labels_do_not_leak_into_training(examples):
    def fit_and_predict(df):
        return predict_all(df, ["id"], 2, SMALL_FOREST_SETTINGS)

    original_df = fit_and_predict(examples)
    flipped_df = original_df.selectExpr(
        "id", "if(subset = 'test', 1 - label, label) AS label", "features"
    )
    assert set(
        fit_and_predict(flipped_df).select("id", "probability").collect()
    ) == set(original_df.select("id", "probability").collect())


def test_invalid_rows_are_dropped_or_marked_unlabelled(spark, odd_folder):
    df = read_table(spark, odd_folder, "applications")
    valid = [row for row in df.collect() if is_valid(row.features)]
    predictions = predict_all(df, ["app_id"], 10, SMALL_FOREST_SETTINGS).collect()
    assert sorted(row.app_id for row in predictions) == sorted(
        row.app_id for row in valid
    )
    assert all(
        (row.subset == "unlabelled") == (row.label not in (0, 1)) for row in predictions
    )
    subset_counts = Counter(row.subset for row in predictions)
    metrics = compare_with_detector(
        df, ["app_id"], ForestSettings(10), SMALL_FOREST_SETTINGS
    ).collect()
    expected_counts = (
        subset_counts["train"] + subset_counts["test"],
        subset_counts["test"],
    )
    assert [(row.n_rows, row.n_test) for row in metrics] == [
        expected_counts,
        expected_counts,
    ]


def test_full_model_structure_and_training_auc(spark, tables, valid_rows):
    labelled = [row for row in valid_rows if row.label in (0, 1)]
    nodes = baseline.rf_train(spark, tables).collect()
    assert {node.tree_no for node in nodes} == set(range(250))
    assert all(node.node_no < 64 and node.num_rows == len(labelled) for node in nodes)
    thresholds = {(node.split_column, node.split_value) for node in nodes}
    assert max(Counter(column for column, _ in thresholds).values()) <= 31
    probabilities = compute_mean_leaf_probabilities(
        nodes, [row.features for row in labelled]
    )
    assert (
        area_under_roc(
            [(prob, row.label) for prob, row in zip(probabilities, labelled)]
        )
        > 0.8
    )


def test_held_out_auc(spark, tables, valid_rows):
    predictions = baseline.rf_predict(spark, tables).collect()
    assert len(predictions) == len(valid_rows)
    assert all(row.prediction == (row.probability > 0.5) for row in predictions)
    test_rows = [row for row in predictions if row.subset == "test"]
    n_labelled = sum(row.label in (0, 1) for row in valid_rows)
    assert abs(len(test_rows) - 0.2 * n_labelled) <= 2 * sqrt(n_labelled)
    auc = area_under_roc([(row.probability, row.label) for row in test_rows])
    assert auc > 0.8
    assert area_under_roc([(row.prediction, row.label) for row in test_rows]) > 0.55

    detector, classifier = sorted(
        baseline.detector_vs_classifier(spark, tables).collect()
    )
    assert classifier == (
        "random_forest",
        n_labelled,
        len(test_rows),
        pytest.approx(auc),
    )
    assert detector[:3] == ("isolation_forest", n_labelled, len(test_rows))
    assert detector.auc > 0.7
