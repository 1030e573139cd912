import numpy as np
import pytest

from oddwood.llm import language_id, queries
from oddwood.llm.language_id import (
    TrainingSettings,
    identify_languages,
    train_language_model,
)
from oddwood.sources.tables import read_table
from tests.comparison import assert_rows_equal
from tests.llm.corpora import documents, generate_text, with_conflicting_columns

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "nu", "te"),
    "bb": ("sch", "ür", "ein", "zt", "te"),
}
FAST_TRAINING_SETTINGS = TrainingSettings(steps=4000)


def make_labelled_docs(count, language, first_id=0):
    ids = range(first_id, first_id + count)
    return [
        (n, generate_text(60, n, syllables=SYLLABLES[language]), language) for n in ids
    ]


@pytest.fixture(scope="module")
def examples(spark):
    invalid_rows = [(900, None, "cc"), (901, "123", "cc"), (902, "no label", None)]
    return documents(
        spark,
        make_labelled_docs(300, "aa")
        + make_labelled_docs(30, "bb", 500)
        + invalid_rows,
    )


def test_held_out_accuracy_is_high_and_rejection_rate_is_low(spark, tables):
    true_labels = dict(
        read_table(spark, tables, "documents").select("doc_id", "lang").collect()
    )
    rows = queries.document_languages(spark, tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    held_out = [row for row in rows if row.held_out]
    accuracy = np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out])
    assert 0.2 < len(held_out) / len(rows) < 0.3 and accuracy > 0.98
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.02)
    assert np.mean([row.rejected for row in rows]) < 0.01


def test_edge_case_texts_are_classified_or_rejected(spark, examples):
    model = train_language_model(
        with_conflicting_columns(examples), FAST_TRAINING_SETTINGS
    )
    assert model.languages == ("aa", "bb")
    lengths = {"aa": 5000, "bb": 100_000}
    mostly_bb_text = " ".join(
        generate_text(n, 0, syllables=SYLLABLES[lang]) for lang, n in lengths.items()
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 34 — !"),
        (4, "日本語の文章です"),
        (5, mostly_bb_text, "aa"),
    ]
    rows += [(None, "Kalo minu kate.")] * 2
    docs = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "'old' AS Score"
    )
    predictions = identify_languages(docs, model)
    assert predictions.columns == [*docs.columns[:-1], "lang_pred", "score", "rejected"]
    by_doc = {row.doc_id: row for row in predictions.collect()}
    assert predictions.count() == len(rows)
    assert all(by_doc[doc_id][-3:] == ("und", 0.0, True) for doc_id in (1, 2, 3))
    assert by_doc[4].rejected and by_doc[4].lang_pred in model.languages
    assert (by_doc[5].lang_pred, by_doc[5].rejected) == ("bb", False)
    assert (by_doc[None].lang_pred, by_doc[None].rejected) == ("aa", False)


def test_training_sample_is_bounded_balanced_and_deduplicated(spark, examples):
    duplicates = documents(spark, make_labelled_docs(1, "aa") * 500)
    sample = language_id._sample_examples(
        examples.union(duplicates), TrainingSettings(max_examples=40)
    )
    assert len(sample) == len(sample["text"].unique()) == 40
    assert 12 <= sample["lang"].to_pylist().count("bb") <= 28
    byte_limited = language_id._sample_examples(
        examples, TrainingSettings(max_bytes=16_000)
    )
    assert 15_000 < sum(byte_limited["bytes"].to_pylist()) <= 16_000


def test_partitioning_does_not_change_the_model(examples):
    first, second = (
        train_language_model(examples.repartition(n), FAST_TRAINING_SETTINGS)
        for n in (1, 7)
    )
    assert (
        np.array_equal(first.table, second.table)
        and first.temperature == second.temperature
    )


def test_handles_zero_or_one_training_example(spark):
    docs = documents(spark, [(1, "word", None), (2, None, "aa")])
    assert (
        train_language_model(docs) is None
        and train_language_model(docs.limit(0)) is None
    )
    predictions = identify_languages(docs, None).select(
        "doc_id", "lang_pred", "score", "rejected"
    )
    assert_rows_equal(predictions, [(1, "und", 0.0, False), (2, "und", 0.0, True)])

    model = train_language_model(
        documents(spark, [(1, "a", "aa")]), FAST_TRAINING_SETTINGS
    )
    assert identify_languages(docs, model).orderBy("doc_id").first()[-3:] == (
        "aa",
        1.0,
        False,
    )
    assert identify_languages(docs.limit(0), model).collect() == []
