"""T-occurrence search over the inverted index of one shard of sets.

A set can match a query only if it occurs in at least T of the query's posting lists. DivideSkip
(Li, Lu and Lu, 2008) excludes the L longest lists, heap-merges the rest to find candidates that
occur at least T - L times, and then probes the long lists for each candidate by binary search.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from oddwood.llm.batches import offsets_to_segment_ids

# The paper's coefficient for choosing L. Kept small because probes are vectorised but merges aren't.
_MU = 0.002


class InvertedLists:
    """Maps each shingle to the sorted ids of the shard's sets that contain it.

    Each set is represented by its size and the shingles it shares with at least one other set.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        shingles: np.ndarray,
        offsets: np.ndarray,
        threshold: Fraction,
    ):
        self._sizes = sizes
        self._num_shared = np.diff(offsets)
        self._overlap_share = threshold / (1 + threshold)
        self._shingles, list_ids = np.unique(shingles, return_inverse=True)
        # Store all posting lists in one sorted array of keys: list_id * num_sets + set_id.
        self._keys = np.sort(list_ids * len(sizes) + offsets_to_segment_ids(offsets))
        self._sets = memoryview((self._keys % len(sizes)).astype(np.int32))
        self._starts = np.searchsorted(
            self._keys, np.arange(len(self._shingles) + 1) * len(sizes)
        )

    def search(
        self,
        query_size: int,
        shingles: np.ndarray,
        allowed_mask: np.ndarray,
        group_ids: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Yield `(set_id, overlap)` for the first similar set per group, within `allowed_mask`."""
        positions = np.searchsorted(self._shingles, shingles)
        list_ids = positions[self._shingles.take(positions, mode="clip") == shingles]
        ratio = self._overlap_share
        min_overlaps = -(
            -(query_size + self._sizes) * ratio.numerator // ratio.denominator
        )
        is_candidate = allowed_mask & (
            min_overlaps <= np.minimum(self._num_shared, len(list_ids))
        )
        if not is_candidate.any():
            return

        lengths = self._starts[list_ids + 1] - self._starts[list_ids]
        min_count = int(min_overlaps[is_candidate].min())
        num_long = min(
            int(min_count / (_MU * math.log2(lengths.max()) + 1)), min_count - 1
        )
        short_ids, long_ids = np.split(
            list_ids[np.argsort(lengths)], [len(list_ids) - num_long]
        )
        long_keys = np.sort(long_ids) * len(self._sizes)

        active_mask = bytearray(is_candidate)
        for set_id, overlap in self._merge_skip(
            short_ids, min_count - num_long, active_mask
        ):
            if overlap + num_long < min_overlaps[set_id]:
                continue
            probe_keys = long_keys + set_id
            found_keys = self._keys.take(
                np.searchsorted(self._keys, probe_keys), mode="clip"
            )
            overlap += np.count_nonzero(found_keys == probe_keys)
            if overlap >= min_overlaps[set_id]:
                np.frombuffer(active_mask, bool)[group_ids == group_ids[set_id]] = False
                yield set_id, overlap

    def _merge_skip(
        self, list_ids: np.ndarray, min_count: int, active_mask: bytearray
    ) -> Iterator[tuple[int, int]]:
        """Yield `(set_id, count)` for each still-active set in at least `min_count` of the lists."""
        set_ids = self._sets
        bounds = zip(
            self._starts[list_ids].tolist(), self._starts[list_ids + 1].tolist()
        )
        heap = [(set_ids[start], start, end) for start, end in bounds]
        heapq.heapify(heap)
        while len(heap) >= min_count:
            # No set id smaller than the last popped head can occur in enough lists.
            heads = [heapq.heappop(heap) for _ in range(min_count)]
            target_id = heads[-1][0]
            if heads[0][0] == target_id and active_mask[target_id]:
                while heap and heap[0][0] == target_id:
                    heads.append(heapq.heappop(heap))
                yield target_id, len(heads)
                target_id += 1
            target_id = active_mask.find(True, target_id)
            if target_id < 0:
                return
            for _, position, end in heads:
                position = bisect_left(set_ids, target_id, position, end)
                if position < end:
                    heapq.heappush(heap, (set_ids[position], position, end))
