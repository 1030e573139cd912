"""Vectorized 64-bit hashing of words and word shingles over batches of texts."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from oddwood.llm.batches import from_binary, lengths_to_offsets, ranges

SPACE_BYTE = ord(" ")

# SplitMix64 constants.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

# Masks that keep the first 0 to 8 bytes of a little-endian machine word.
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ASCII `separators` to spaces."""
    from_chars = string.ascii_uppercase + separators
    return bytes.maketrans(
        from_chars.encode(), string.ascii_lowercase.ljust(len(from_chars)).encode()
    )


WHITESPACE_TABLE = _build_translation_table(string.whitespace)
PUNCTUATION_TABLE = _build_translation_table(string.whitespace + string.punctuation)
NON_LETTER_TABLE = _build_translation_table(
    string.whitespace + string.punctuation + string.digits
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def normalize_texts(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte buffer of the translated texts and the offset of each text.

    Each text is padded with a space on both sides. The buffer ends with eight extra spaces so
    that a 64-bit read from any position in a text stays in bounds.
    """
    space = pa.scalar(b" ", pa.large_binary())
    separator = pa.scalar(b"", pa.large_binary())
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    buffer, offsets = from_binary(
        pc.binary_join_element_wise(space, texts, space, separator)
    )
    return (
        np.frombuffer(
            buffer.tobytes().translate(translation_table) + b" " * 8, np.uint8
        ),
        offsets,
    )


def sliding_int_view(buffer: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view of `buffer` in which element `i` is the integer starting at byte `i`."""
    count = len(buffer) - np.dtype(dtype).itemsize + 1
    return np.ndarray(count, dtype, buffer, strides=(1,))


def hash_words(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts and return the word hashes in order, with per-text offsets."""
    buffer, offsets = normalize_texts(texts, translation_table)
    in_word = buffer != SPACE_BYTE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = np.ascontiguousarray(boundaries[::2])
    lengths = boundaries[1::2] - starts
    chunks = sliding_int_view(buffer, "<u8")
    hashes = chunks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    # For words over eight bytes, each additional chunk adds a position-dependent term.
    long_words = np.flatnonzero(lengths > 8)
    if len(long_words):
        counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, counts)
        byte_pos = 8 * ranges(np.ones_like(counts), counts)
        tail = (
            chunks[starts[word_idx] + byte_pos]
            & LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_pos, 8)]
        )
        terms = mix64(tail + byte_pos.view(np.uint64) * _GOLDEN_RATIO_64)
        hashes[long_words] += np.add.reduceat(terms, lengths_to_offsets(counts)[:-1])
    return mix64(hashes + lengths.view(np.uint64) * _GOLDEN_RATIO_64), np.searchsorted(
        starts, offsets
    )


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated word shingle hashes of each text, with per-text offsets.

    Words are split on ASCII whitespace and A-Z is lowercased. A text with fewer than
    `shingle_size` words yields one shingle of all its words. A text with no words yields none.
    """
    word_hashes, word_offsets = hash_words(texts, WHITESPACE_TABLE)
    num_words = np.diff(word_offsets)
    counts = np.maximum(num_words - shingle_size + 1, num_words > 0)

    # Zero-pad each text so that short texts fill a shingle. Zero does not match any word hash.
    padded = np.insert(word_hashes, np.repeat(word_offsets[1:], shingle_size - 1), 0)
    window_hashes = padded.copy()
    for step in range(1, shingle_size):
        window_hashes *= _GOLDEN_RATIO_64
        window_hashes[:-step] += padded[step:]
    shingles = mix64(
        window_hashes[
            ranges(lengths_to_offsets(num_words + shingle_size - 1)[:-1], counts)
        ]
    )

    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)
