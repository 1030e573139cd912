from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from oddwood.llm import queries
from oddwood.llm.mixing import MixtureGoal, choose_exponent, mix_sources
from tests.comparison import assert_rows_equal
from tests.llm.corpora import documents, with_conflicting_columns

SIZES = np.array([100.0, 1000.0, 50_000.0])
SOURCES = np.array([2.0, 1.0, 1.0])


def weights(exponent):
    powers = np.repeat(SIZES, SOURCES.astype(int)) ** exponent
    return powers / powers.sum()


def test_bisection_reaches_target_entropy():
    shares = weights(
        choose_exponent(SIZES, SOURCES, MixtureGoal(entropy=0.7, max_epochs=1000))
    )
    assert -(shares * np.log(shares)).sum() == pytest.approx(0.7 * np.log(4))


def test_max_epochs_overrides_target_entropy():
    shares = weights(
        choose_exponent(SIZES, SOURCES, MixtureGoal(entropy=0.7, max_epochs=3))
    )
    assert shares[0] * 51_200 / 100 == pytest.approx(3)


def test_exponent_bounds_and_goal_validation():
    assert choose_exponent(SIZES, SOURCES, MixtureGoal(entropy=0.01)) == 1
    assert choose_exponent(SIZES, SOURCES, MixtureGoal(max_epochs=1000)) < 1e-6
    with pytest.raises(ValueError):
        MixtureGoal(budget=2, max_epochs=1)


def test_token_budgets_are_filled_in_epoch_order_regardless_of_partitioning(spark):
    sources = ["hot"] * 3000 + ["middle"] * 500 + [None] * 120
    rows = [(n, "x" * (1 + n % 20), None, source) for n, source in enumerate(sources)]
    docs = documents(spark, rows)
    goal = MixtureGoal(budget=0.8, entropy=0.95, max_epochs=3.5)
    sampled = mix_sources(docs, F.col("n_chars"), goal, block_tokens=20).collect()
    assert_rows_equal(
        mix_sources(docs.repartition(3), F.col("n_chars"), goal, block_tokens=20),
        sampled,
    )

    budget = 0.8 * sum(len(row[1]) for row in rows)
    by_source = defaultdict(list)
    for row in sampled:
        by_source[row.source].append(row)
    assert sum(
        source_rows[0].weight for source_rows in by_source.values()
    ) == pytest.approx(1)
    for source, source_rows in by_source.items():
        target_tokens = source_rows[0].weight * budget
        assert sum(row.n_tokens for row in source_rows) == pytest.approx(
            target_tokens, abs=10
        )
        first_quarter_tokens = sum(
            row.n_tokens for row in source_rows if row.position < 0.25
        )
        assert first_quarter_tokens == pytest.approx(target_tokens / 4, abs=10)
        *full_epoch_counts, _ = (
            count
            for _, count in sorted(Counter(row.epoch for row in source_rows).items())
        )
        assert set(full_epoch_counts) <= {sources.count(source)}
    assert len({(row.doc_id, row.epoch) for row in sampled}) == len(sampled)
    assert max(row.epoch for row in by_source[None]) == 3


def test_edge_case_rows_from_single_source_are_each_sampled_once(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "x" * 10**6),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    sampled = mix_sources(docs.selectExpr("*", "'old' AS weight"), F.length("text"))
    assert sampled.columns == [*docs.columns, "n_tokens", "weight", "epoch", "position"]
    expected = [(doc_id, max(len(text or ""), 1), 1.0, 0) for doc_id, text in rows]
    assert_rows_equal(sampled.select("doc_id", "n_tokens", "weight", "epoch"), expected)
    assert mix_sources(docs.limit(0), F.length("text")).collect() == []


def test_sample_mixture_is_balanced_across_sources(spark, tables):
    totals = (
        queries.source_mixture(spark, tables)
        .groupBy("source")
        .sum("n_tokens")
        .collect()
    )
    shares = np.array([tokens for _, tokens in totals]) / sum(
        tokens for _, tokens in totals
    )
    assert -(shares * np.log(shares)).sum() / np.log(len(shares)) == pytest.approx(
        0.999, abs=3e-4
    )
