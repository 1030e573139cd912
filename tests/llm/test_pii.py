"""Tests for PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from oddwood.llm import pii, queries
from oddwood.sources.tables import read_table
from tests.comparison import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.plans import get_final_plan


def passes_luhn_check(digits):
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def certain_spans(text):
    spans = []
    for pii_type, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            if (
                pii_type == "email"
                or (pii_type == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    pii_type == "card"
                    and 12 <= len(digits) <= 19
                    and passes_luhn_check(digits)
                )
                or (pii_type == "phone" and 9 <= len(digits) <= 15)
            ):
                spans.append((pii_type, *match.span()))
    return sorted(spans, key=lambda span: span[1])


def assert_report(spark, data_dir):
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    report = queries.personal_data(spark, data_dir)
    total_counts = Counter()
    rows = report.collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = certain_spans(texts[row.doc_id])
        entries, counts = [":".join(map(str, span)) for span in spans], Counter(
            s[0] for s in spans
        )
        assert row.base_sha256 == hashlib.sha256(",".join(entries).encode()).hexdigest()
        assert row[1:5] == tuple(counts[pii_type] for pii_type in REFERENCE_PATTERNS)
        assert [entry for entry in row.spans.split(",") if entry in entries] == entries
        total_counts += counts
    assert total_counts.keys() == REFERENCE_PATTERNS.keys()
    return report


def train_and_redact(docs):
    return pii.redact_personal_data(docs, pii.train_span_classifier(docs))


def test_sample_matches_reference_patterns_without_python_udfs_or_shuffle(
    spark, tables
):
    plan = get_final_plan(assert_report(spark, tables))
    assert not re.search("Python|Arrow|Exchange", plan)


def test_random_texts_match_reference_patterns(spark, tmp_path):
    fragments = [*"@..--  ++()_%a0192😀\n", "a@b.c", "255", "256", "0007", "1.2."]
    fragments += ["4111111111111111", "5555"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(4000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "999.1.2.3.4",
        "1.2.3.4.5.6.7.8",
        "é😀 a@b.c " * 700,
    ]
    documents(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_report(spark, str(tmp_path))


def test_voting_redacts_additional_spans_and_preserves_non_pii_text(spark):
    redactions = {
        "Dear Zorba Quill, hello": "Dear [NAME], hello",
        "we met Mary Smith there": "we met [NAME] there",
        "call me at (212) 555-0187.": "call me at [LOCAL_PHONE].",
        "ask zorba [at] example (dot) org": "ask [SPELLED_EMAIL]",
        "SSN: 078-05-1120": "SSN: [NATIONAL_ID]",
        "pay to DE89 3704 0044 0532 0130 00 now": "pay to [IBAN] now",
        "born on 1980-02-29": "born on [BIRTH_DATE]",
        "she lives at 12 Old Mill Road": "she lives at [STREET]",
        'token = "0123abcd0123abcd0123abcd"': 'token = "[SECRET]"',
        "card number 4111 1111 1111 1112": "card number [CARD_LIKE]",
        "﻿😀 +1 (212) 555-0187 a@b.org+49 30 1234567": "﻿😀 [PHONE] [EMAIL][PHONE]",
        "x 4111111111111111@10.0.0.1 y": "x [EMAIL] y",
    }
    non_pii = [
        "the General Public License, version 300.1.2.3",
        "The The and Blue Moon near Lake George",
        "commit 0123abcd0123abcd0123abcd, or just 9999abcd0123abcd0123abcd",
        "released on 2020-01-01 under ISBN 978-3-16-148410-1",
        "password: xxxxxxxxxxxxxxxxxxxx1",
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, t) for t in [*redactions, *non_pii] * 2])
    )
    result = train_and_redact(docs)
    assert result.columns == docs.columns
    assert_rows_equal(
        result.select("text"),
        [(text,) for text in [*redactions.values(), *non_pii] * 2],
    )


def test_very_long_texts_avoid_stack_overflow_and_quadratic_time(spark):
    texts = ["1" * 300_000, "1 " * 200_000, "a" * 500_000 + "@ 1", "Ab" * 200_000]
    texts.append("+1" + " " * 100_000)
    rows = list(enumerate([*texts, "a@" + "b." * 100_000 + "c", "é a@b.co " * 30_000]))
    expected = [*texts, "[EMAIL]", "é [EMAIL] " * 30_000]
    actual = train_and_redact(documents(spark, rows)).select("doc_id", "text").collect()
    assert [text for _, text in sorted(actual)] == expected


def test_empty_table_falls_back_to_prior_reliabilities(spark):
    docs = documents(spark, [])
    classifier = pii.train_span_classifier(docs)
    assert set(classifier.reliabilities.values()) == {0.8}
    assert pii.find_personal_data(docs, classifier).collect() == []


def test_reliabilities_are_recovered_without_labels(spark):
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(
        rng.random((50_000, 4)) < true_reliabilities, true_labels, -true_labels
    )
    votes *= rng.random((50_000, 4)) < 0.8
    counts = [
        (list(row), count) for row, count in Counter(map(tuple, votes.tolist())).items()
    ]
    counts_df = spark.createDataFrame(counts, "votes ARRAY<INT>, count BIGINT")
    assert pii.estimate_reliabilities(counts_df, 4) == pytest.approx(
        true_reliabilities, abs=0.04
    )
