"""Tests for the corpus pipeline. The injected documents and their PII are synthetic."""

import pytest

import corpus_pipeline
from oddwood.plans.scratch import stage
from oddwood.sources.tables import read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.llm.test_packing import assert_packs
from tests.llm.test_pii import certain_spans


def test_each_stage_transforms_previous_stage_output(spark, tables):
    sample = read_table(spark, tables, "documents")
    base = sample.filter("lang = 'en' AND n_chars > 3000").orderBy("doc_id").first()
    reversed_text = " ".join(reversed(base.text.split()))
    injected_rows = [
        (5000, f"{base.text} and the", "en", "src0"),
        (5001, f"{reversed_text} someone@mail.example.com", None, None),
        (5001, f"{reversed_text} someone@mail.example.com", None, None),
        (5002, "日本語の文章です。" * 20, None, "src0"),
        (None, base.text, "en", "src0"),
        *enumerate(EDGE_CASE_TEXTS, 6000),
    ]
    docs = with_conflicting_columns(sample.union(documents(spark, injected_rows)))
    texts_by_stage = [dict(docs.select("doc_id", "text").collect())]
    for _, transform in corpus_pipeline.STAGES[:-1]:
        stage_output = stage(transform(spark, docs, tables))
        assert stage_output.dtypes == docs.dtypes
        docs = stage_output
        texts_by_stage.append(dict(docs.select("doc_id", "text").collect()))
    raw, lang_filtered, deduped, redacted, mixed = texts_by_stage

    assert {5002, 6000, 6001, 6002} <= raw.keys() - lang_filtered.keys()
    assert len(lang_filtered) > 0.98 * len(raw)
    assert {5000, None} <= lang_filtered.keys() - deduped.keys() and {
        base.doc_id,
        5001,
    } <= deduped.keys()
    assert len(set(deduped.values())) == len(deduped)
    assert redacted.keys() == deduped.keys() and redacted[5001].endswith(" [EMAIL]")
    assert not any(map(certain_spans, redacted.values()))
    non_pii_ids = [
        doc_id for doc_id, text in deduped.items() if not set(text) & set("0123456789@")
    ]
    assert all(redacted[doc_id] == deduped[doc_id] for doc_id in non_pii_ids)
    assert mixed.items() < redacted.items() and docs.count() == len(mixed)
    retained_fraction = sum(map(len, mixed.values())) / sum(map(len, redacted.values()))
    assert retained_fraction == pytest.approx(0.9, abs=0.02)
    assert_packs(corpus_pipeline.pack(spark, docs, tables).collect(), mixed, 4096)


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        ([100], [100]),
        ([70] * 3, [70] * 3),
        ([100, 110], [100, 100]),
        ([20, 180], [20, 160]),
    ],
)
def test_mixing_downsamples_only_overrepresented_sources(
    spark, tables, sizes, expected
):
    sources = [f"src{i}" for i, size in enumerate(sizes) for _ in range(size)]
    docs = documents(
        spark, [(n, "a b c", "en", source) for n, source in enumerate(sources)]
    )
    sampled = corpus_pipeline.even_out_sources(spark, docs, tables).collect()
    assert [
        sum(row.source == name for row in sampled) for name in sorted(set(sources))
    ] == expected
    assert len({row.doc_id for row in sampled}) == len(sampled)


def test_pipeline_handles_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    chunks = corpus_pipeline.run(spark, str(tmp_path))
    assert chunks.collect() == [] and "sequence_id" in chunks.columns
