"""Flat array representation of trees, for vectorised leaf lookup within a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

NODE_ORDER = [("tree_no", "ascending"), ("node_no", "ascending")]

# Number of (row, tree) pairs per tile, chosen so that the working arrays fit in the CPU cache.
_TILE_CELLS = 2**14

# Bitmasks take time to build and need one lookup per feature, so they are only faster for batches
# with many rows and few features.
_MASKS_MIN_ROWS = 5_000
_MASKS_MAX_FEATURES = 24
_MASKS_MAX_BITS = 2**28


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list column to a matrix, skipping nulls. Lists must have length `width`."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return (
        vectors.flatten().to_numpy().astype(np.float64, copy=False).reshape(-1, width)
    )


def restore_null_positions(
    results: pa.Array, vectors: pa.Array | pa.ChunkedArray
) -> pa.Array:
    """Align `results` (one per non-null vector) with `vectors`, reinserting the nulls."""
    not_null = vectors.is_valid().to_numpy(zero_copy_only=False)
    return results.take(pa.array(np.cumsum(not_null) - 1, mask=~not_null))


class Trees:
    """The nodes of a forest, indexed by their position in `NODE_ORDER`."""

    def __init__(self, nodes: pa.Table, width: int, ties_go_left: bool = False):
        """`nodes` must be sorted, and every branch must have both of its children."""
        node_no = nodes["node_no"].to_numpy()
        self.width = width
        self.is_branch = nodes["split_column"].is_valid().to_numpy()
        self.column = nodes["split_column"].fill_null(0).to_numpy().astype(np.intp)
        self.threshold = nodes["split_value"].fill_null(np.inf).to_numpy()
        if ties_go_left:
            self.threshold = np.nextafter(self.threshold, np.inf)
        self.roots = np.flatnonzero(node_no == 1)
        self.depth = int(node_no.max()).bit_length() - 1

        # In this order, the k-th left child belongs to the k-th branch. A leaf points to itself.
        children = np.flatnonzero(node_no > 1)
        if not np.array_equal(
            node_no[children] // 2, node_no[self.is_branch].repeat(2)
        ):
            raise ValueError("the nodes do not form complete binary trees")
        if not 0 <= self.column.min() <= self.column.max() < width:
            raise ValueError(
                f"the trees test a feature outside the {width} that rows have"
            )
        self.left = np.arange(len(node_no))
        self.left[self.is_branch] = children[::2]
        self._masks = None

    def leaves(self, points: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each point's leaf position in each tree, as consecutive (rows x trees) tiles."""
        if (
            self._masks is None
            and len(points) >= _MASKS_MIN_ROWS
            and _LeafMasks.suit(self)
        ):
            self._masks = _LeafMasks(self)
        find_leaves, inputs = self._walk, points
        if self._masks is not None:
            find_leaves = self._masks.find
            inputs = self._masks.intervals(points)
        rows_per_tile = max(1, _TILE_CELLS // len(self.roots))
        for start in range(0, max(1, len(points)), rows_per_tile):
            yield find_leaves(inputs[start : start + rows_per_tile])

    def mean_at_leaves(self, points: np.ndarray, node_values: np.ndarray) -> np.ndarray:
        """Return each point's leaf value averaged over all trees."""
        sums = [
            node_values.take(tile, mode="wrap").sum(axis=1)
            for tile in self.leaves(points)
        ]
        return np.concatenate(sums) / len(self.roots)

    def _walk(self, points: np.ndarray) -> np.ndarray:
        """Traverse all trees level by level for all points. Mode 'wrap' skips bounds checks."""
        row_offsets = np.arange(len(points))[:, None] * self.width
        positions = np.tile(self.roots, (len(points), 1))
        for _ in range(self.depth):
            values = points.take(
                self.column.take(positions, mode="wrap") + row_offsets, mode="wrap"
            )
            goes_right = values >= self.threshold.take(positions, mode="wrap")
            positions = self.left.take(positions, mode="wrap")
            positions += goes_right
        return positions


class _LeafMasks:
    """Leaf lookup without tree traversal, based on QuickScorer (Lucchese et al., SIGIR 2015).

    The thresholds divide each feature's range into intervals. Each interval has a bitmask of the
    leaves that its values can reach. The bitwise AND of a point's masks has exactly one set bit
    per tree. Trees are aligned to word boundaries, so each word has at most one set bit.
    """

    def __init__(self, trees: Trees):
        leaves = np.flatnonzero(~trees.is_branch)
        leaves_by_tree = np.split(leaves, np.searchsorted(leaves, trees.roots[1:]))
        padded = [
            np.append(group, np.full(-len(group) % 64, -1)) for group in leaves_by_tree
        ]
        self._leaf_of_bit = np.concatenate(padded)
        self._num_trees = len(trees.roots)

        low, high = self._bounds(trees)
        self._cuts, self._masks = [], []
        for feature in range(trees.width):
            edges = np.unique(
                trees.threshold[trees.is_branch & (trees.column == feature)]
            )
            self._cuts.append(edges)
            self._masks.append(
                self._interval_masks(edges, low[:, feature], high[:, feature])
            )

    @staticmethod
    def suit(trees: Trees) -> bool:
        """Return whether the feature count and mask size are small enough to justify bitmasks."""
        num_branches = int(trees.is_branch.sum())
        estimated_bits = num_branches * (num_branches + 64 * len(trees.roots))
        return trees.width <= _MASKS_MAX_FEATURES and estimated_bits <= _MASKS_MAX_BITS

    def intervals(self, points: np.ndarray) -> np.ndarray:
        """Return the interval index for each feature value of each point."""
        indices = [
            np.searchsorted(edges, col, "right")
            for edges, col in zip(self._cuts, points.T)
        ]
        return np.array(indices).T

    def find(self, intervals: np.ndarray) -> np.ndarray:
        """Return the (rows x trees) leaf positions for the rows of `intervals`."""
        words = self._masks[0].take(intervals[:, 0], axis=0)
        for feature in range(1, len(self._masks)):
            words &= self._masks[feature].take(intervals[:, feature], axis=0)
        bits = np.bitwise_count(words - np.uint64(1)) + np.arange(
            0, len(self._leaf_of_bit), 64
        )
        leaf_positions = self._leaf_of_bit.take(bits[words != 0], mode="wrap")
        return leaf_positions.reshape(-1, self._num_trees)

    @staticmethod
    def _bounds(trees: Trees) -> tuple[np.ndarray, np.ndarray]:
        """Return the range [low, high) of values that reach each node, per feature."""
        low = np.full((len(trees.left), trees.width), -np.inf)
        high = -low
        parents = trees.roots
        while len(parents := parents[trees.is_branch[parents]]):
            left = trees.left[parents]
            col = trees.column[parents]
            threshold = trees.threshold[parents]
            low[left] = low[left + 1] = low[parents]
            high[left] = high[left + 1] = high[parents]
            high[left, col] = np.minimum(high[left, col], threshold)
            low[left + 1, col] = np.maximum(low[left + 1, col], threshold)
            parents = np.concatenate([left, left + 1])
        return low, high

    def _interval_masks(
        self, edges: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Build masks by toggling each leaf's bit at its range bounds, then taking a prefix XOR."""
        bits = np.flatnonzero(
            (self._leaf_of_bit >= 0) & (low < high)[self._leaf_of_bit]
        )
        starts = np.append(-np.inf, edges)
        flips = np.zeros((len(starts) + 1, len(self._leaf_of_bit) // 64), np.uint64)
        for bound in (low, high):
            interval = np.searchsorted(starts, bound[self._leaf_of_bit[bits]])
            np.bitwise_xor.at(
                flips, (interval, bits // 64), 1 << (bits % 64).astype(np.uint64)
            )
        return np.bitwise_xor.accumulate(flips)
