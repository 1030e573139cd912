"""Tests for ROC AUC, exact ranks and approximate quantiles."""

import random
from collections import defaultdict
from math import nan

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from oddwood.operators import ranking, roc
from oddwood.queries import applications, evaluation, scoring
from oddwood.sources.tables import read_table
from tests import brute_force
from tests.comparison import assert_rows_equal
from tests.plans import get_final_plan

SCHEMA = "kind STRING, score DOUBLE, label DOUBLE"


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(0)

    def sample(size, score_fn):
        labels = (float(rng.random() < 0.2) for _ in range(size))
        return [(score_fn(rng.random() + label / 3), label) for label in labels]

    return {
        "smooth": sample(9000, float),
        "tied": sample(4000, lambda x: float(round(2 * x))),
        "crowded": sample(4000, lambda x: x**80 if x > 0.4 else 0.0),
        "one class": [(0.1, 1.0), (0.2, 1.0)],
        "one pair": [(0.2, 0.0), (0.1, 1.0)],
        None: [(0.9, 1.0), (0.6, 1.0), (0.6, 0.0), (0.4, 1.0), (0.3, 0.0), (0.1, 0.0)],
    } | {f"small {size}": sample(size, float) for size in (7, 30, 333, 1100)}


@pytest.fixture(scope="module")
def scored(spark, groups):
    rows = [(kind, *pair) for kind, pairs in groups.items() for pair in pairs]
    return spark.createDataFrame(rows, SCHEMA)


def test_exact_auc_matches_brute_force(scored, groups):
    expected = [
        (kind, brute_force.area_under_roc(rows)) for kind, rows in groups.items()
    ]
    assert_rows_equal(roc.roc_auc(scored, ["kind"]).select("kind", "auc"), expected)


def test_exact_auc_matches_mllib(scored):
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    assert roc.roc_auc(scored).first().auc == pytest.approx(
        evaluator.evaluate(scored), abs=1e-12
    )


def test_invalid_rows_are_counted_as_skipped(spark):
    rows = [
        ("", nan, 1.0),
        ("", None, 0.0),
        ("", 0.5, None),
        ("", 0.5, 2.0),
        ("", 0.5, 1.0),
    ]
    assert_rows_equal(
        roc.roc_auc(spark.createDataFrame(rows, SCHEMA)), [(1, 0, 4, None)]
    )


def test_approx_auc_is_within_error_bound(scored, groups):
    estimates = roc.approx_roc_auc(scored, ["kind"]).collect()
    assert len(estimates) == len(groups)
    for kind, n_positive, n_negative, auc in estimates:
        labels = [label for _, label in groups[kind]]
        assert (n_positive, n_negative) == (labels.count(1), labels.count(0))
        assert auc == pytest.approx(brute_force.area_under_roc(groups[kind]), abs=0.004)


def test_monthly_approx_auc_is_close_to_exact(spark, any_folder):
    rows_by_month = defaultdict(list)
    for row in read_table(spark, any_folder, "applications").drop("features").collect():
        if row.label in (0, 1) and brute_force.is_valid([row.bureau_risk], 1):
            month = row.applied_at and row.applied_at.date().replace(day=1)
            rows_by_month[month].append((row.bureau_risk, row.label))
    estimates = evaluation.roc_auc_approx(spark, any_folder)
    actual = dict(estimates.select("month_start", "auc").collect())
    expected = {
        month: brute_force.area_under_roc(rows) for month, rows in rows_by_month.items()
    }
    assert actual == pytest.approx(expected, abs=0.005)


def test_ranks_are_exact_with_many_ties(spark):
    df = spark.range(20_000).select("id", (F.xxhash64("id") % 3 / 4).alias("score"))
    ordered = sorted(
        ((score, key) for key, score in df.collect()), key=lambda x: (-x[0], x[1])
    )
    ranks = [1, 2, 625, 626, 9_999, 9_999, 20_000]
    cutoffs = ranking.get_scores_at_ranks(df, "id", ranks, 20_000)
    assert cutoffs == [ordered[rank - 1] for rank in ranks]
    assert df.filter(ranking.is_at_or_above_cutoff(cutoffs[4], "id")).count() == 9_999


def test_approx_cutoffs_coalesces_partitions_to_limit_sketch_count(spark):
    df = spark.range(10_000, numPartitions=500).selectExpr(
        "0 AS key", "double(id) AS score"
    )
    cutoffs = ranking.approx_cutoffs(df, ["key"], [50])
    assert "Coalesce 32" in get_final_plan(cutoffs)
    assert cutoffs.first().cutoff == pytest.approx(5000, abs=10)


def test_top_n_applies_partial_limit_before_shuffle(scored):
    plan = get_final_plan(
        ranking.top_n_per_group(scored, ["kind"], [F.desc("score")], 10)
    )
    assert "Partial" in plan.split("Exchange")[1]


def assert_near_quantile(value, quantile, values):
    assert (values < value).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= value).sum() >= (quantile - 0.001) * len(values) - 1
    assert value in values


def test_feature_bins_are_within_rank_error_bound(spark, any_folder):
    feature_vectors = [
        row.features for row in read_table(spark, any_folder, "applications").collect()
    ]
    points = np.array(list(filter(brute_force.is_valid, feature_vectors)))
    bin_edges = sorted(applications.feature_bins_approx(spark, any_folder).collect())
    assert [edge[:2] for edge in bin_edges] == [
        (f, n) for f in range(10) for n in range(1, 32)
    ]
    for feature_no, cut_no, value, n_rows in bin_edges:
        assert n_rows == len(points)
        assert_near_quantile(value, cut_no / 32, points[:, feature_no])


def test_cutoffs_are_within_rank_error_bound(spark, any_folder):
    scores_by_lender = defaultdict(list)
    for row in scoring.scored_applications(spark, any_folder).collect():
        scores_by_lender[row.lender_id].append(row.score)
    cutoffs = scoring.score_cutoffs_approx(spark, any_folder).collect()
    assert len(cutoffs) == 3 * len(scores_by_lender)
    for lender_id, percentile_no, cutoff, n_rows in cutoffs:
        assert n_rows == len(scores_by_lender[lender_id])
        assert_near_quantile(
            cutoff, percentile_no / 100, np.array(scores_by_lender[lender_id])
        )
