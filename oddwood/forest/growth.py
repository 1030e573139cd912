"""Node splitting and in-memory tree growth for samples that fit in a single task."""

import numpy as np
import pyarrow as pa

NODE_SCHEMA = (
    "tree_no INT, node_no BIGINT, depth INT, n_rows BIGINT, "
    "split_column INT, split_value DOUBLE, col_min DOUBLE, col_max DOUBLE"
)


def _splitmix64(state: np.ndarray) -> np.ndarray:
    """Apply one step of the SplitMix64 generator (Steele, Lea and Flood, OOPSLA 2014)."""
    state = state + np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return state ^ (state >> np.uint64(31))


class Level:
    """The nodes at a given depth across a set of trees.

    A node's random draws depend only on the seed, tree number and node number. Its split feature
    is therefore known before any row is read, and trees are reproducible across tasks and jobs.
    """

    def __init__(
        self, seed: int, width: int, depth: int, trees: np.ndarray, nodes: np.ndarray
    ):
        self.seed = seed
        self.width = width
        self.depth = depth
        self.trees = trees
        self.nodes = nodes
        state = np.full(len(nodes), seed % 2**64, np.uint64)
        for key_part in (trees, nodes):
            state = _splitmix64(state) ^ key_part.astype(np.uint64)
        state = _splitmix64(state)
        self.columns = (state % np.uint64(width)).astype(np.int32)
        self._shares = (_splitmix64(state) >> np.uint64(11)) * 2.0**-53

    @classmethod
    def roots(cls, seed: int, width: int, trees: np.ndarray) -> "Level":
        """Create the root level for the given tree numbers."""
        return cls(
            seed, width, 0, trees.astype(np.int32), np.ones(len(trees), np.int64)
        )

    def splits(self, sizes: np.ndarray, max_depth: int) -> np.ndarray:
        """Return a boolean mask of the nodes to split."""
        return (sizes > 1) & (self.depth < max_depth)

    def thresholds(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Sample a threshold uniformly from each range, using an overflow-safe formula."""
        return np.clip(low * (1 - self._shares) + high * self._shares, low, high)

    def children(self, is_branch: np.ndarray) -> "Level":
        """Return the next level: both children of every branch, left first."""
        nodes = (2 * self.nodes[is_branch, None] + [0, 1]).ravel()
        return Level(
            self.seed,
            self.width,
            self.depth + 1,
            self.trees[is_branch].repeat(2),
            nodes,
        )

    def to_table(
        self,
        sizes: np.ndarray,
        is_branch: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> pa.Table:
        """Convert the nodes to an Arrow table matching `NODE_SCHEMA`."""
        split_cols = {
            "split_column": self.columns,
            "split_value": self.thresholds(low, high),
            "col_min": low,
            "col_max": high,
        }
        depths = np.full(len(sizes), self.depth, np.int32)
        node_cols = {
            "tree_no": self.trees,
            "node_no": self.nodes,
            "depth": depths,
            "n_rows": sizes,
        }
        masked_cols = {
            name: pa.array(col, mask=~is_branch) for name, col in split_cols.items()
        }
        return pa.table(node_cols | masked_cols)


def grow_trees(
    points: np.ndarray,
    row_idx: np.ndarray,
    node_idx: np.ndarray,
    level: Level,
    max_depth: int,
) -> pa.Table:
    """Grow all trees breadth-first, starting from `level`.

    Point `row_idx[i]` starts at the node with index `node_idx[i]` in that level.
    """
    tables = []
    while len(level.nodes):
        sizes = np.bincount(node_idx, minlength=len(level.nodes))
        is_branch = level.splits(sizes, max_depth)
        is_active = is_branch[node_idx]
        row_idx = row_idx[is_active]
        node_idx = node_idx[is_active]

        values = points[row_idx, level.columns[node_idx]]
        low = np.where(is_branch, np.inf, 0.0)
        high = np.where(is_branch, -np.inf, 0.0)
        np.minimum.at(low, node_idx, values)
        np.maximum.at(high, node_idx, values)
        tables.append(level.to_table(sizes, is_branch, low, high))

        left_child_idx = 2 * (np.cumsum(is_branch) - 1)
        node_idx = left_child_idx[node_idx] + (
            values >= level.thresholds(low, high)[node_idx]
        )
        level = level.children(is_branch)
    return pa.concat_tables(tables).combine_chunks()
