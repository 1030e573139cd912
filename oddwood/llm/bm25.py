"""A BM25 inverted index over one shard of a corpus, weighted by corpus-wide statistics."""

from dataclasses import dataclass

import numpy as np

from oddwood.llm.batches import lengths_to_offsets, offsets_to_segment_ids, ranges

# Words are hashed to a fixed number of terms, so the statistics stay bounded for any vocabulary.
TERM_BITS = 20
NUM_TERMS = 2**TERM_BITS

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1 = 1.2
B = 0.75

# Terms in more than this fraction of a shard's documents get a dense row instead of a posting list.
_DENSE_SHARE = 1 / 16


@dataclass(frozen=True)
class TermStatistics:
    """Corpus-wide BM25 statistics: the IDF of each term and the mean document length."""

    idf: np.ndarray
    mean_length: float

    @classmethod
    def from_counts(
        cls, doc_freqs: np.ndarray, num_docs: int, num_words: int
    ) -> "TermStatistics":
        idf = np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
        return cls(idf.astype(np.float32), max(num_words, 1) / max(num_docs, 1))


def term_counts(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Count terms per document and return `(doc_ids, terms, term_freqs)`, sorted by document."""
    keys = offsets_to_segment_ids(offsets) << TERM_BITS
    keys |= words.astype(np.uint32) & (NUM_TERMS - 1)
    keys.sort()
    is_first = np.ones(len(keys) + 1, bool)
    is_first[1:-1] = keys[1:] != keys[:-1]
    term_freqs = np.diff(np.flatnonzero(is_first).astype(np.int32))
    keys = keys[is_first[:-1]]
    return (
        (keys >> TERM_BITS).astype(np.int32),
        keys.astype(np.int32) & NUM_TERMS - 1,
        term_freqs,
    )


class Bm25Index:
    """Scores the documents in a shard, using all terms of one of them as the query."""

    def __init__(self, words: np.ndarray, offsets: np.ndarray, stats: TermStatistics):
        self.num_docs = len(offsets) - 1
        doc_ids, terms, term_freqs = term_counts(words, offsets)
        length_norms = (K1 * (1 - B + B * np.diff(offsets) / stats.mean_length)).astype(
            np.float32
        )
        term_freqs = term_freqs.astype(np.float32)
        weights = (
            stats.idf[terms]
            * term_freqs
            * (K1 + 1)
            / (term_freqs + length_norms[doc_ids])
        )

        # Remap terms to shard-local ids.
        is_present = np.zeros(NUM_TERMS, bool)
        is_present[terms] = True
        terms = is_present.cumsum(dtype=np.int32)[terms]
        self._terms = terms
        self._term_offsets = np.searchsorted(doc_ids, np.arange(self.num_docs + 1))

        posting_counts = np.bincount(terms)
        dense_terms = np.flatnonzero(
            posting_counts > max(1, _DENSE_SHARE * self.num_docs)
        )
        self._row_of = np.full(len(posting_counts), -1, np.int32)
        self._row_of[dense_terms] = np.arange(len(dense_terms))
        rows = self._row_of[terms]
        dense_idx = np.flatnonzero(rows >= 0)
        sparse_idx = np.flatnonzero(rows < 0)
        self._rows = np.zeros((len(dense_terms), self.num_docs), np.float32)
        self._rows[rows[dense_idx], doc_ids[dense_idx]] = weights[dense_idx]

        sparse_idx = (
            np.sort((terms[sparse_idx].astype(np.int64) << 32) | sparse_idx)
            & 0xFFFFFFFF
        )
        posting_counts[dense_terms] = 0
        self._list_starts = lengths_to_offsets(posting_counts)
        self._listed_docs = doc_ids[sparse_idx]
        self._listed_weights = weights[sparse_idx]

    def scores(self, seed: int) -> np.ndarray:
        """Score every document, using the distinct terms of document `seed` as the query."""
        terms = self._terms[self._term_offsets[seed] : self._term_offsets[seed + 1]]
        starts = self._list_starts[terms]
        rows = self._row_of[terms]
        posting_idx = ranges(starts, self._list_starts[terms + 1] - starts)
        doc_ids = self._listed_docs[posting_idx]
        weights = self._listed_weights[posting_idx]
        return np.bincount(doc_ids, weights, self.num_docs) + self._rows[
            rows[rows >= 0]
        ].sum(axis=0)
