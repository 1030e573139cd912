"""Tests for URL filtering. All hosts and links are synthetic."""

import numpy as np
import pytest

from oddwood.llm import queries, url_filter
from oddwood.llm.__main__ import main
from oddwood.llm.link_graph import host_links, personalised_page_rank
from oddwood.llm.url_filter import classify_urls, create_rules_table
from oddwood.plans import bounded
from oddwood.plans.scratch import Workspace
from oddwood.sources.tables import read_table
from tests.comparison import assert_rows_equal
from tests.llm.corpora import with_conflicting_columns
from tests.plans import get_final_plan

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def make_links_html(*hosts):
    return "".join(f'<a href="https://{host}/x">link</a>' for host in hosts)


@pytest.mark.parametrize("max_bytes", [bounded.MAX_BROADCAST_BYTES, 0])
def test_longest_matching_rule_takes_precedence(spark, monkeypatch, max_bytes):
    monkeypatch.setattr(bounded, "MAX_BROADCAST_BYTES", max_bytes)
    long_host = "a." * 50_000 + "com"
    site = "www.example.com"
    cases = [
        (
            "http://A.Example.COM/en/1?x=/y",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (f"https://m.{site}/en/#t", f"m.{site}", "/en/", f"{site}/en/", "allow"),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("https://example.com?u=http://b.net/es/", "example.com", "", None, "allow"),
        ("ftp://net/fr/\nx", "net", "/fr/\nx", "net/fr/", "block"),
        ("http://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
        (f"http://{long_host}/", long_host, "/", "com/", "allow"),
        ("file:///es/", "", "/es/", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    pages = spark.createDataFrame(
        [(None, url, None) for url, *_ in cases], PAGES_SCHEMA
    )
    rules = create_rules_table(
        spark, [*queries.URL_RULES, (None, "/", "block"), ("com", "/en/", None)]
    )
    classified_df = classify_urls(with_conflicting_columns(pages), rules)
    assert_rows_equal(
        classified_df.select("host", "path", "rule", "verdict"),
        [case[1:] for case in cases],
    )


def test_host_with_many_rules_uses_prefix_matching(spark):
    rules = [("tube.test", f"/v/{i}/", "block") for i in range(5000)]
    rules += [("tube.test", "/v/7/é", "allow"), ("tube.test", "/v/8/", "allow")]
    rules += [("test", "/", "allow"), ("kids.tube.test", "/v/", "allow")]
    assert len(rules) > url_filter.MAX_LISTED_RULES
    cases = [
        *[("http://m.tube.test/v/4999/x", "tube.test/v/4999/", "block")] * 2,
        ("http://tube.test/v/5000/", "test/", "allow"),
        ("http://tube.test/v/7/éa", "tube.test/v/7/é", "allow"),
        ("http://tube.test/v/8/", "tube.test/v/8/", "block"),
        ("http://tube.test/v/8", "test/", "allow"),
        ("http://kids.tube.test/v/12/", "kids.tube.test/v/", "allow"),
        ("http://kids.tube.test/v/1234/", "tube.test/v/1234/", "block"),
        ("http://mytube.test/v/1/", "test/", "allow"),
        (None, None, "allow"),
    ]
    pages = spark.createDataFrame(
        [(n, url, None) for n, (url, *_) in enumerate(cases)], PAGES_SCHEMA
    )
    rules_df = spark.createDataFrame(rules, "host STRING, path STRING, verdict STRING")
    classified_df = classify_urls(pages, rules_df).select("page_id", "rule", "verdict")
    assert_rows_equal(classified_df, [(n, *case[1:]) for n, case in enumerate(cases)])


def test_distrust_propagates_backward_and_trust_forward(spark):
    links = {
        "bad.test": ["victim.org"],
        "good.test": ["friend.org"],
        "friend.org": ["bad.test"],
        "farm.org": ["bad.test"],
        "feeder.org": ["farm.org"],
        "victim.org": [],
        "apart.org": [],
    }
    rows = [
        (0, f"http://{host}/", make_links_html(*targets))
        for host, targets in links.items()
    ]
    rules = [
        ("bad.test", None, "block"),
        ("bad.test", "", "allow"),
        ("GOOD.test", "/", "allow"),
    ]
    classified_df = classify_urls(
        spark.createDataFrame(rows, PAGES_SCHEMA), create_rules_table(spark, rules)
    )
    blocked_df = classified_df.filter("verdict = 'block'").select("host", "rule")
    assert_rows_equal(
        blocked_df, [("bad.test", "bad.test"), ("farm.org", None), ("feeder.org", None)]
    )


@pytest.mark.parametrize("unrelated", ["http://shop{}.com/", "http://spam{}.net/es/"])
def test_unrelated_seed_hosts_do_not_affect_scores_or_verdicts(spark, unrelated):
    links = {
        "http://x.net/es/1": [],
        "http://a.org/": ["x.net"],
        "http://b.org/": ["a.org"],
        "http://c.org/": ["b.org"],
    }
    unrelated_links = {unrelated.format(i): ["outside.org"] for i in range(3000)}

    def collect_org_results(links):
        rows = [(0, url, make_links_html(*targets)) for url, targets in links.items()]
        pages = classify_urls(
            spark.createDataFrame(rows, PAGES_SCHEMA),
            create_rules_table(spark, queries.URL_RULES),
        )
        return pages.filter("host LIKE '%.org'").orderBy("host").collect()

    baseline_rows = collect_org_results(links)
    assert [row.verdict for row in baseline_rows] == ["block"] * 3
    assert baseline_rows[-1].distrust == pytest.approx(
        0.85**3 / sum(0.85**step for step in range(4))
    )
    assert collect_org_results(links | unrelated_links) == baseline_rows


def test_independent_seed_scores_sum_within_tolerance_with_high_mass_signal(spark):
    edges = [("s", 0, 1), ("s", 1, 0), ("s", 1, 2), ("s", 3, 2), ("heavy", 0, 1)]
    masses = [("s", 0, 1.0), ("s", 3, 0.5), ("heavy", 0, 1e6)]
    expected = np.zeros(4)
    for _, seed, mass in masses[:2]:
        restart_vector = np.eye(4)[seed]
        transitions = np.array(
            [[0, 1, 0, 0], [0.5, 0, 0.5, 0], restart_vector, [0, 0, 1, 0]]
        )
        expected += np.linalg.solve(
            np.eye(4) - 0.5 * transitions.T, 0.5 * mass * restart_vector
        )

    with Workspace(spark) as workspace:
        scores = personalised_page_rank(
            spark.createDataFrame(edges, "signal STRING, host INT, target INT"),
            spark.createDataFrame(masses, "signal STRING, host INT, mass DOUBLE"),
            workspace,
            damping=0.5,
            independent_seeds=True,
        )
        actual = dict(scores.filter("signal = 's'").drop("signal").collect())
    assert [actual.get(host, 0) for host in range(4)] == pytest.approx(
        expected, abs=1e-3
    )


def test_only_links_to_other_hosts_are_edges(spark):
    html = (
        "<A class=x HREF='HTTP://One.org/a'><a href=//two.org?x><a href=\"/own\">"
        '<link href="http://style.org/"><a data-href="http://no.org">'
    ) + make_links_html("one.org", "self.org")
    pages = spark.createDataFrame(
        [("self.org", html), ("", html)], "host STRING, html STRING"
    )
    assert_rows_equal(
        host_links(pages), [("self.org", "one.org"), ("self.org", "two.org")]
    )


@pytest.mark.parametrize("rows_per_salt", [bounded.ROWS_PER_SALT, 2])
def test_page_rank_matches_linear_system_solution(spark, monkeypatch, rows_per_salt):
    monkeypatch.setattr(bounded, "ROWS_PER_SALT", rows_per_salt)
    adjacency = np.random.default_rng(0).random((30, 30)) < 0.08
    seeds = np.array([1.0, 0.5] + [0.0] * 28)
    degrees = adjacency.sum(axis=1, keepdims=True)
    transitions = np.where(
        degrees > 0, adjacency / np.maximum(degrees, 1), seeds / seeds.sum()
    )
    expected = np.linalg.solve(np.eye(30) - 0.5 * transitions.T, 0.5 * seeds)

    edges = [("s", *edge) for edge in np.argwhere(adjacency).tolist()]
    masses = [("s", 0, 1.0), ("s", 1, 0.5)]
    with Workspace(spark) as workspace:
        scores = personalised_page_rank(
            spark.createDataFrame(edges, "signal STRING, host INT, target INT"),
            spark.createDataFrame(masses, "signal STRING, host INT, mass DOUBLE"),
            workspace,
            damping=0.5,
        )
        actual = dict(scores.drop("signal").collect())
    assert [actual.get(host, 0) for host in range(30)] == pytest.approx(
        expected, abs=1e-3
    )


def test_handles_empty_pages_or_rules(spark):
    pages = spark.createDataFrame(
        [(1, "http://a.org/", make_links_html("b.org"))], PAGES_SCHEMA
    )
    assert (
        classify_urls(
            pages.limit(0), create_rules_table(spark, queries.URL_RULES)
        ).collect()
        == []
    )
    without_rules = classify_urls(pages, create_rules_table(spark, []))
    assert_rows_equal(without_rules, [(1, "a.org", "/", None, "allow", 0.0, 0.0)])


def test_classifies_sample_pages_without_shuffle_or_html_scan(spark, tables):
    classified_df = queries.url_verdicts(spark, tables)
    plan = get_final_plan(classified_df)
    assert (
        "Exchange hashpartitioning" not in plan
        and "html" not in plan
        and "Python" not in plan
    )
    for row in classified_df.collect():
        blocked_prefixes = ("/en/",) if row.host.endswith(".com") else ("/es/", "/fr/")
        assert (row.verdict == "block") == (
            row.path.startswith(blocked_prefixes) and ".org" not in row.host
        )


def test_cli_writes_verdicts(spark, tables, tmp_path):
    main(["url_verdicts", tables, "--output", f"{tmp_path}/out"])
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert output_df.count() == read_table(spark, tables, "pages").count()
