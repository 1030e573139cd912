"""Brute-force reference implementations that share no code with the library."""

import math

import numpy as np
import pandas as pd


def is_valid(features, width=10):
    if features is None or len(features) != width:
        return False
    return all(value is not None and math.isfinite(value) for value in features)


def expected_depth(size):
    if size <= 2:
        return float(size == 2)
    return 2 * (math.log(size - 1) + 0.5772156649) - 2 * (size - 1) / size


def integer_leaf_adjustment(size):
    return math.floor(2 * (math.log(size - 1) + 0.5772156649) - 1) if size > 1 else 1


def isolation_scores(train_points, points, num_trees=200, sample_size=256):
    """Score `points` with a standard, recursively built isolation forest that uses its own RNG."""
    train_points, points = np.array(train_points, float), np.array(points, float)
    rng = np.random.default_rng(0)
    size = min(sample_size, len(train_points))
    path_length_sums = np.zeros(len(points))

    def grow_tree(sample, indices, depth):
        if len(sample) <= 1 or depth >= math.ceil(math.log2(size)):
            path_length_sums[indices] += depth + expected_depth(len(sample))
            return
        column = rng.integers(train_points.shape[1])
        threshold = rng.uniform(sample[:, column].min(), sample[:, column].max())
        grow_tree(
            sample[sample[:, column] < threshold],
            indices[points[indices, column] < threshold],
            depth + 1,
        )
        grow_tree(
            sample[sample[:, column] >= threshold],
            indices[points[indices, column] >= threshold],
            depth + 1,
        )

    for _ in range(num_trees):
        grow_tree(
            rng.choice(train_points, size, replace=False), np.arange(len(points)), 0
        )
    return 2 ** (-path_length_sums / num_trees / expected_depth(size))


def rank_correlation(x, y):
    return pd.Series(x).rank().corr(pd.Series(y).rank())


def assert_matches_reference_fit(scores, points, train_points=None):
    reference_scores = isolation_scores(
        points if train_points is None else train_points, points
    )
    assert np.abs(np.array(scores) - reference_scores).mean() < 0.03
    assert rank_correlation(scores, reference_scores) > 0.8


def area_under_roc(pairs):
    """Compute ROC AUC from `(score, label)` pairs by comparing each positive with each negative."""
    positives = np.array([score for score, label in pairs if label == 1])
    negatives = np.array([score for score, label in pairs if label == 0])
    if not len(positives) or not len(negatives):
        return None
    return float((np.sign(positives[:, None] - negatives).mean() + 1) / 2)


def assert_tree_matches_points(nodes, points, max_depth):
    """Assert that routing `points` through the tree reproduces its counts, ranges and leaves."""
    unvisited = {node.node_no: node for node in nodes}
    assert len(unvisited) == len(nodes)

    def visit(node_no, depth, node_points):
        node = unvisited.pop(node_no)
        assert (node.depth, node.n_rows) == (depth, len(node_points))
        if depth == max_depth or len(node_points) <= 1:
            assert (
                node.split_column,
                node.split_value,
                node.col_min,
                node.col_max,
            ) == (None,) * 4
            return
        values = node_points[:, node.split_column]
        assert (node.col_min, node.col_max) == (values.min(), values.max())
        assert node.col_min <= node.split_value <= node.col_max
        visit(2 * node_no, depth + 1, node_points[values < node.split_value])
        visit(2 * node_no + 1, depth + 1, node_points[values >= node.split_value])

    visit(1, 0, np.array(points, float))
    assert not unvisited
