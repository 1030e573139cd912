"""A cache from short byte strings to their token ids, with vectorised batch lookups."""

import numpy as np
import pyarrow as pa

from oddwood.llm.batches import from_binary, lengths_to_offsets, ranges, to_binary
from oddwood.llm.words import LOW_BYTE_MASKS, mix64, sliding_int_view

ID_TYPE = np.dtype("<u4")
"""The dtype of token ids stored in a binary column."""

# Key size in 64-bit words. A key holds the fragment's bytes followed by its length.
_KEY_WORDS = 3
_MAX_LENGTH = 8 * _KEY_WORDS - 1
_SLOTS_PER_ENTRY = 4
_IDS_PER_ENTRY = 5


class FragmentCache:
    """A fixed-size cache backed by flat arrays, at 64 bytes per entry. It is cleared when full.

    Keys are compared in full, so hits are exact. On a collision, the newer key evicts the older.
    """

    def __init__(self, capacity: int = 1_000_000):
        self._entry_in_slot = np.zeros(_SLOTS_PER_ENTRY * capacity, np.int32)
        self._keys = np.zeros((capacity, _KEY_WORDS), np.uint64)
        self._offsets = np.zeros(capacity + 1, np.int32)
        self._ids = np.zeros(_IDS_PER_ENTRY * capacity, ID_TYPE)
        # Entry 0 is an empty sentinel that unused slots point to.
        self._size = 1

    def recall(self, fragments: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Look up non-empty `fragments`, returning a hit mask and each hit's token ids as binary."""
        keys, is_cacheable = _keys(fragments)
        entries = self._entry_in_slot[self._slots(keys)]
        is_hit = is_cacheable & (self._keys.take(entries, axis=0) == keys).all(axis=1)
        starts = self._offsets[entries[is_hit]]
        counts = self._offsets[entries[is_hit] + 1] - starts
        return is_hit, to_binary(
            self._ids[ranges(starts, counts)], lengths_to_offsets(counts)
        )

    def remember(self, fragments: pa.Array, encoded: pa.Array) -> None:
        """Cache the token ids of the `fragments` that are short enough to fit in a key."""
        keys, is_cacheable = _keys(fragments)
        keys, (ids, offsets) = keys[is_cacheable], from_binary(
            encoded.filter(is_cacheable), ID_TYPE
        )
        if not self._has_room(len(keys), len(ids)):
            self._entry_in_slot[:], self._size = 0, 1
        if self._has_room(len(keys), len(ids)):
            entries = np.arange(len(keys)) + self._size
            start = self._offsets[self._size]
            self._entry_in_slot[self._slots(keys)] = entries
            self._keys[entries], self._offsets[entries + 1] = keys, start + offsets[1:]
            self._ids[start : start + len(ids)] = ids
            self._size += len(keys)

    def _has_room(self, num_keys: int, num_ids: int) -> bool:
        free_ids = len(self._ids) - self._offsets[self._size]
        return num_keys <= len(self._keys) - self._size and num_ids <= free_ids

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(keys), np.uint64)
        for word in keys.T:
            hashes = mix64(hashes + word)
        return ((hashes >> 32) * len(self._entry_in_slot) >> 32).view(np.int64)


def _keys(fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each fragment's cache key and a mask of the fragments that fit without truncation."""
    data, offsets = from_binary(fragments)
    words = sliding_int_view(np.append(data, np.zeros(8 * _KEY_WORDS, np.uint8)), "<u8")
    lengths = np.diff(offsets)
    word_offsets = 8 * np.arange(_KEY_WORDS)
    keys = (
        words[offsets[:-1, None] + word_offsets]
        & LOW_BYTE_MASKS[np.clip(lengths[:, None] - word_offsets, 0, 8)]
    )
    keys[:, -1] |= lengths.view(np.uint64) << 56
    return keys, lengths <= _MAX_LENGTH
