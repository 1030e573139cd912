"""Tests for tokenization and token file storage."""

import json
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from oddwood.llm import queries
from oddwood.llm.fragment_cache import FragmentCache
from oddwood.llm.token_files import read_manifest, read_token_files, write_token_files
from oddwood.llm.tokens import Encoder, vocabulary_path
from oddwood.sources.tables import read_table
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

BYTE_VOCABULARY_PATH = vocabulary_path(queries.BYTE_VOCABULARY)
WORD_VOCABULARY_PATH = vocabulary_path(queries.WORD_VOCABULARY)
EDGE_CASE_STRINGS = [*"aZs.,' \n\t\r1é語😀 \u0085́   　", "<|endoftext|>", "'ll"]
FRAGMENTS = st.lists(st.sampled_from([b"a", b"\0", b"b" * 11]), min_size=1).map(
    b"".join
)


def reference_token_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def encode(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("path", [BYTE_VOCABULARY_PATH, WORD_VOCABULARY_PATH])
def test_fragment_encoding_matches_full_text_encoding(spark, path):
    encoder = Encoder(spark, path, 2)
    tokenizer = Tokenizer.from_file(path)
    assert encode(encoder, EDGE_CASE_TEXTS) == [
        reference_token_ids(tokenizer, text) for text in EDGE_CASE_TEXTS
    ]

    @settings(max_examples=500, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join) | st.text(),
            min_size=1,
        )
    )
    def assert_matches_reference(texts):
        assert encode(encoder, texts) == [
            reference_token_ids(tokenizer, text) for text in texts
        ]

    assert_matches_reference()


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.sets(FRAGMENTS)))
def test_small_cache_returns_correct_ids_on_hits(batches):
    def make_token_ids(fragments):
        return [
            np.full(len(fragment) % 9, zlib.crc32(fragment), "<u4").tobytes()
            for fragment in fragments
        ]

    cache = FragmentCache(capacity=8)
    for batch in batches:
        fragments = pa.array(batch, pa.binary())
        hit_mask, cached_ids = cache.recall(fragments)
        assert cached_ids.to_pylist() == make_token_ids(
            fragments.filter(hit_mask).to_pylist()
        )
        cache.remember(
            fragments, pa.array(make_token_ids(fragments.to_pylist()), pa.binary())
        )


def test_unsplittable_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    config = json.loads(Path(BYTE_VOCABULARY_PATH).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixed.json").write_text(json.dumps(config))
    expected = [
        reference_token_ids(Tokenizer.from_file(str(path)), text)
        for text in EDGE_CASE_TEXTS
    ]
    assert encode(Encoder(spark, str(path), 2), EDGE_CASE_TEXTS) == expected


def test_stored_corpus_matches_reference_encoding(spark, tables):
    tokenizer = Tokenizer.from_file(BYTE_VOCABULARY_PATH)
    expected = []
    start = 0
    for row in read_table(spark, tables, "documents").orderBy("doc_id").collect():
        ids = np.array(reference_token_ids(tokenizer, row.text), "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows_equal(queries.stored_tokens(spark, tables), expected)


def test_edge_case_rows_round_trip_and_files_can_be_memory_mapped(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (-5, "first"),
        (3, "one"),
        (3, "another"),
    ]
    rows.append((2**40, generate_text(400_000, 1)))
    path = str(tmp_path / "a corpus")
    tokenizer = Tokenizer.from_file(BYTE_VOCABULARY_PATH)
    write_token_files(
        with_conflicting_columns(documents(spark, rows)),
        Encoder(spark, BYTE_VOCABULARY_PATH, 2),
        path,
    )

    stored = read_token_files(spark, path).orderBy("start").collect()
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored]
    expected = [(doc_id, reference_token_ids(tokenizer, text)) for doc_id, text in rows]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert [doc_id for doc_id, _ in actual] == [
        None,
        *sorted(i for i, _ in rows if i is not None),
    ]

    all_tokens, starts = [], []
    for shard in read_manifest(spark, path).orderBy("position").collect():
        all_tokens += np.memmap(f"{path}/{shard.shard}.tokens", "<u2", "r").tolist()
        offsets = np.memmap(f"{path}/{shard.shard}.offsets", "<u8", "r")
        starts += (offsets[:-1] + shard.base).tolist()
    assert all_tokens == [token for _, ids in actual for token in ids]
    assert starts == [row.start for row in stored]


def test_large_token_ids_use_four_bytes(spark, tmp_path):
    write_token_files(
        documents(spark, [(1, "")]),
        Encoder(spark, BYTE_VOCABULARY_PATH, 70_000),
        str(tmp_path),
    )
    (row,) = read_token_files(spark, str(tmp_path)).collect()
    assert np.frombuffer(row.ids, "<u4").tolist() == [70_000]


def test_empty_corpus_is_stored_and_cannot_be_overwritten(spark, tmp_path):
    encoder = Encoder(spark, BYTE_VOCABULARY_PATH, 2)
    write_token_files(documents(spark, []), encoder, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, [(1, "a")]), encoder, str(tmp_path))


def test_files_from_failed_task_attempts_are_ignored(spark, tmp_path):
    class FailOnceEncoder(Encoder):
        def encode(self, texts):
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("staged failure")
            return super().encode(texts)

    docs = documents(spark, [(doc_id, "a b") for doc_id in range(20)])
    write_token_files(
        docs, FailOnceEncoder(spark, BYTE_VOCABULARY_PATH, 2), str(tmp_path)
    )
    stored = read_token_files(spark, str(tmp_path)).select("doc_id", "start")
    assert_rows_equal(stored, [(doc_id, 3 * doc_id) for doc_id in range(20)])
    assert (
        len(list(tmp_path.glob("*.tokens")))
        == 2 * read_manifest(spark, str(tmp_path)).count()
    )


def test_truncated_file_raises_error(spark, tmp_path):
    write_token_files(
        documents(spark, [(1, "a b c")]),
        Encoder(spark, BYTE_VOCABULARY_PATH, 2),
        str(tmp_path),
    )
    (token_file,) = tmp_path.glob("*.tokens")
    token_file.write_bytes(token_file.read_bytes()[:-2])
    with pytest.raises(Exception, match="sizes that the manifest states"):
        read_token_files(spark, str(tmp_path)).collect()
