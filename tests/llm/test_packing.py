import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from oddwood.llm import bm25, queries
from oddwood.llm.packing import pack_by_retrieval
from oddwood.llm.words import PUNCTUATION_TABLE, hash_words
from oddwood.sources.tables import read_table
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.llm.test_tokens import WORD_VOCABULARY_PATH, reference_token_ids


def sequence_lengths(chunks):
    """Return the length of each sequence, asserting that its chunks have no gaps or overlaps."""
    lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id] and chunk.length > 0
        lengths[chunk.sequence_id] += chunk.length
    return list(lengths.values())


def assert_packs(chunks, texts_by_id, context_length):
    """Assert that every token of each document is in exactly one chunk with a correct checksum."""
    tokenizer = Tokenizer.from_file(WORD_VOCABULARY_PATH)
    by_doc = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        by_doc[chunk.doc_id].append(chunk)
    assert by_doc.keys() == texts_by_id.keys()
    for doc_id, doc_chunks in by_doc.items():
        ids = np.array(reference_token_ids(tokenizer, texts_by_id[doc_id]), "<u4")
        start = 0
        for chunk in doc_chunks:
            checksum = zlib.crc32(ids[start : start + chunk.length])
            assert (chunk.start, chunk.doc_tokens, chunk.ids_crc32) == (
                start,
                len(ids),
                checksum,
            )
            start += chunk.length
        assert start == len(ids)
    assert max(sequence_lengths(chunks)) <= context_length


def pack(docs, context_length, **options):
    chunks = pack_by_retrieval(
        docs, queries.word_encoder(docs.sparkSession), context_length, **options
    )
    return chunks.selectExpr("*", "crc32(ids) AS ids_crc32").drop("ids")


def test_sample_corpus_is_fully_packed_with_little_padding(spark, tables):
    chunks = queries.packed_documents(spark, tables).collect()
    texts = dict(
        read_table(spark, tables, "documents").select("doc_id", "text").collect()
    )
    assert_packs(chunks, texts, 4096)
    assert np.mean(sequence_lengths(chunks)) > 0.99 * 4096


def test_edge_case_rows_pack_identically_regardless_of_partitioning(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, generate_text(30_000, 0)),
    ]
    rows += [(100 + i, generate_text(40, i % 7)) for i in range(200)]
    docs = with_conflicting_columns(documents(spark, rows))
    chunks = pack(docs, 64, shard_bytes=8000).collect()
    assert_packs(chunks, dict(rows), 64)
    assert_rows_equal(pack(docs.repartition(3), 64, shard_bytes=8000), chunks)


def test_duplicate_rows_are_all_packed_in_bounded_batches(spark):
    chunks = pack(
        documents(spark, [(1, "a b c")] * 300), 1000, shard_bytes=4000
    ).collect()
    assert [(chunk.doc_id, chunk.length) for chunk in chunks] == [(1, 4)] * 300
    assert len(sequence_lengths(chunks)) == 10


def test_duplicate_texts_are_distributed_across_shards(spark):
    chunks = pack(
        documents(spark, [(n, "a b c") for n in range(1000)]), 8, shard_bytes=26_100
    )
    per_shard = Counter(chunk.sequence_id >> 32 for chunk in chunks.collect())
    assert len(per_shard) == 10 and max(per_shard.values()) < 150


def test_empty_table_returns_no_chunks(spark):
    assert pack(documents(spark, []), 64).collect() == []


def test_each_sequence_contains_documents_from_one_topic(spark):
    topics = ["cat dog horse", "red green blue", "north south east", "iron gold silver"]
    rows = [(doc_id, f"the {topics[doc_id % 4]}") for doc_id in range(32)]
    by_sequence = defaultdict(list)
    for chunk in (
        pack(documents(spark, rows), 20).orderBy("sequence_id", "offset").collect()
    ):
        by_sequence[chunk.sequence_id].append(chunk.doc_id)
    assert by_sequence[0] == [0, 4, 8, 12]
    assert all(
        len({doc_id % 4 for doc_id in doc_ids}) == 1 for doc_ids in by_sequence.values()
    )


@pytest.mark.parametrize("num_pairs", [100, 1000])
def test_documents_sharing_rare_words_are_colocated_regardless_of_shard_count(
    spark, num_pairs
):
    def make_text(doc_id):
        common_words = np.random.default_rng(doc_id).choice(100, 30, replace=False)
        return " ".join(
            [f"rare{doc_id // 2}", *(f"common{word}" for word in common_words)]
        )

    rows = [(doc_id, make_text(doc_id)) for doc_id in range(2 * num_pairs)]
    chunks = pack(documents(spark, rows), 256, shard_bytes=20_000).collect()
    assert_packs(chunks, dict(rows), 256)
    shards = {chunk.doc_id: chunk.sequence_id >> 32 for chunk in chunks}
    assert len(set(shards.values())) > num_pairs / 25
    assert (
        sum(shards[2 * pair] == shards[2 * pair + 1] for pair in range(num_pairs))
        == num_pairs
    )


def test_index_scores_match_bm25_formula():
    docs = [words(5 + 3 * i, i) for i in range(60)] + [[]]
    hashes, offsets = hash_words(
        pa.array([", ".join(doc) for doc in docs]), PUNCTUATION_TABLE
    )
    terms = [doc.tolist() for doc in np.split(hashes % bm25.NUM_TERMS, offsets[1:-1])]
    assert list(map(len, terms)) == list(map(len, docs))
    doc_freqs = np.bincount(
        bm25.term_counts(hashes, offsets)[1], minlength=bm25.NUM_TERMS
    )
    statistics = bm25.TermStatistics.from_counts(doc_freqs, len(docs), len(hashes))

    def score_term(term, doc):
        doc_freq = sum(term in other for other in terms)
        idf = math.log(1 + (len(docs) - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = 1.2 * (0.25 + 0.75 * len(doc) * len(docs) / len(hashes))
        return idf * doc.count(term) * 2.2 / (doc.count(term) + length_norm)

    for query_idx in (0, 17, 60):
        expected = [
            sum(score_term(term, doc) for term in set(terms[query_idx]))
            for doc in terms
        ]
        actual = bm25.Bm25Index(hashes, offsets, statistics).scores(query_idx)
        assert actual == pytest.approx(expected, rel=1e-5)
