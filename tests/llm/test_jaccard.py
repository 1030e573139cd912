import itertools
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oddwood.llm import jaccard, queries
from oddwood.llm.batches import lengths_to_offsets
from oddwood.llm.components import connected_components
from oddwood.llm.divide_skip import InvertedLists
from oddwood.llm.jaccard import Similarity
from oddwood.plans import bounded
from oddwood.plans.scratch import Workspace
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)


def shingle_set(text, width):
    tokens = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    starts = range(max(len(tokens) - width + 1, bool(tokens)))
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def are_similar(a, b, threshold):
    return bool(a) and len(a & b) >= threshold * len(a | b)


def brute_force_components(rows, similarity):
    sets = [shingle_set(text, similarity.width) for _, text in rows]
    labels = np.arange(len(rows))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if labels[a] != labels[b] and are_similar(
            sets[a], sets[b], similarity.fraction
        ):
            labels[labels == labels[b]] = labels[a]
    for (doc_id, _), shingles, label in zip(rows, sets, labels):
        member_ids = [
            i for (i, _), other in zip(rows, labels) if other == label and i is not None
        ]
        yield doc_id, len(shingles), min(member_ids, default=None)


def generate_near_duplicates(seed):
    """Generate clusters of near-duplicates using small random edits. Some clusters share a passage."""
    rng = random.Random(seed)
    passage = words(40, "passage")
    texts = []
    for cluster in range(12):
        members = [
            words(rng.randint(1, 90), (seed, cluster).__repr__())
            + passage * (cluster % 2)
        ]
        for _ in range(rng.randint(1, 50)):
            tokens = list(rng.choice(members))
            for _ in range(rng.randint(0, 2)):
                pos = rng.randrange(len(tokens) + 1)
                tokens[pos : pos + rng.randint(0, 1)] = words(
                    rng.randint(0, 1), rng.random()
                )
            members.append(tokens)
        texts += map(" ".join, members)
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_sample_matches_sql(spark, tables):
    assert_matches_sql(
        queries.near_duplicates(spark, tables), queries.NEAR_DUPLICATES_SQL, tables
    )


@pytest.mark.parametrize(
    "similarity", [Similarity(3, 0.9), Similarity(5, 0.8), Similarity(1, 0.5)]
)
def test_components_across_tiny_shards_match_brute_force(
    spark, monkeypatch, similarity
):
    monkeypatch.setattr(jaccard, "_VISITORS_PER_COPY", 5)
    rows = generate_near_duplicates(similarity.width)
    actual = jaccard.near_duplicate_components(documents(spark, rows), similarity, 1000)
    assert_rows_equal(actual, brute_force_components(rows, similarity))


def test_salting_large_groups_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(bounded, "ROWS_PER_SALT", 10)
    rows, similarity = generate_near_duplicates(2), Similarity(3, 0.9)
    rows += [(1000 + i, rows[0][1]) for i in range(150)]
    rows += [(2000 + i, None) for i in range(30)]
    actual = jaccard.near_duplicate_components(documents(spark, rows), similarity, 1000)
    assert_rows_equal(actual, brute_force_components(rows, similarity))


def test_each_similar_pair_is_returned_once(spark):
    rows = generate_near_duplicates(7)
    similarity = Similarity(3, 0.9)
    pairs, members = jaccard.similar_pairs(documents(spark, rows), similarity, 1000)
    sets = {
        key: shingle_set(rows[doc_id][1], 3) for doc_id, key in members.collect() if key
    }
    assert len(set(sets.values())) == len(sets)
    expected = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in itertools.combinations(sorted(sets), 2)
        if are_similar(sets[a], sets[b], similarity.fraction)
    ]
    assert len(expected) > 100
    assert_rows_equal(pairs, expected)


def test_edge_case_rows_and_threshold_boundary_match_brute_force(spark):
    tokens = [f"w{i}" for i in range(12)]
    long_text = generate_text(60_000, 0)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "ONE",
                "two\x0bWORDS ",
                "É",
                "é",
                "x" * 5001,
            ]
        )
    )
    rows += [
        (30, " ".join(tokens)),
        (31, " ".join(tokens[:11])),
        (32, " ".join(tokens[2:])),
    ]
    rows += [
        (40, long_text),
        (41, f"{long_text} more"),
        (None, "one"),
        (None, "alone"),
        (3, "one"),
        (3, "z"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    similarity = Similarity(3, 0.9)
    expected = list(brute_force_components(rows, similarity))
    assert {(31, 9, 30), (32, 8, 32)} < set(expected)
    assert_rows_equal(jaccard.near_duplicate_components(docs, similarity), expected)


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_text(100, 0)
    rows = [
        (5, text),
        (2, f"{text} more"),
        (None, text),
        (7, "twice"),
        (7, "twice"),
        (7, "other"),
    ]
    rows += [(8, None), (9, ""), (9, "")]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped = jaccard.drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert_rows_equal(deduped.select("doc_id", "text"), [rows[1], *rows[4:]])


def test_empty_table_returns_no_rows(spark):
    assert jaccard.near_duplicate_components(documents(spark, [])).collect() == []


def test_large_near_duplicate_cluster_needs_few_index_probes(spark, monkeypatch):
    base = words(150, 0)
    probe_counts = []
    original_visit = jaccard._visit

    def count_probes(index, probes, *args):
        probe_counts.append(probes.count())
        return original_visit(index, probes, *args)

    monkeypatch.setattr(jaccard, "_visit", count_probes)
    rows = [
        (n, " ".join([*base[: n % 150], f"own{n}", *base[n % 150 + 1 :]]))
        for n in range(3000)
    ]
    actual = jaccard.near_duplicate_components(
        documents(spark, rows), Similarity(3, 0.9), 10_000
    )
    assert Counter(row.component_id for row in actual.collect()) == {0: 3000}
    assert sum(probe_counts) < 500


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 14), min_size=1), min_size=2), st.integers(1, 10)
)
def test_divide_skip_finds_exactly_the_similar_sets(sets, threshold_tenths):
    (query, *sets), threshold = sets, Fraction(threshold_tenths, 10)
    sizes = np.array([len(candidate) for candidate in sets])
    set_ids = np.arange(len(sets))
    index = InvertedLists(
        sizes, np.array([*itertools.chain(*sets)]), lengths_to_offsets(sizes), threshold
    )
    actual = index.search(len(query), np.array([*query]), set_ids >= 0, set_ids)
    similar_ids = [
        i
        for i, candidate in enumerate(sets)
        if are_similar(query, candidate, threshold)
    ]
    assert list(actual) == [(i, len(query & sets[i])) for i in similar_ids]


@pytest.mark.parametrize("rows_per_salt", [bounded.ROWS_PER_SALT, 20])
def test_connected_components_of_chain_and_star_graphs(
    spark, monkeypatch, rows_per_salt
):
    monkeypatch.setattr(bounded, "ROWS_PER_SALT", rows_per_salt)
    edges = (
        [(n, n + 1) for n in range(100)]
        + [(500, n) for n in range(501, 700)]
        + [(900, 900)]
    )
    with Workspace(spark) as workspace:
        graph = spark.createDataFrame(edges, "a BIGINT, b BIGINT")
        labels = dict(connected_components(graph, workspace).collect())
    assert labels == {n: labels[0] for n in range(101)} | {
        n: labels[500] for n in range(500, 700)
    }
    assert labels[0] <= 100 < labels[500]
