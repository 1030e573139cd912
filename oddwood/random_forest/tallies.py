"""Build bootstrap-weighted histograms from a single (features x rows) block of codes."""

from collections.abc import Callable, Iterator, Sequence
from functools import cache, reduce
from itertools import starmap

import numpy as np

# Maps each internal node to its split feature and the last bin routed to its left child.
Splits = dict[int, tuple[int, int]]

# The split conditions leading to a node, as (feature, last_bin, goes_right).
DecisionPath = frozenset[tuple[int, int, bool]]

# Bootstrap weights are below 16, so this many can be summed in one byte without overflow.
_WEIGHTS_PER_BYTE = 16

# Usable bits in an int64 count, excluding the sign bit.
_EXACT_BITS = 63


def get_decision_path(node_no: int, splits: Splits) -> DecisionPath:
    """Return the split conditions leading to a node. Nodes with equal paths get the same rows."""
    path_nodes = (node_no >> shift for shift in range(node_no.bit_length() - 1))
    return frozenset(
        (*splits[child_no // 2], child_no % 2 == 1) for child_no in path_nodes
    )


def make_mask_builder(codes: np.ndarray) -> Callable[[DecisionPath], np.ndarray]:
    """Return a function that maps a decision path to a row bitmask, caching each condition."""

    @cache
    def evaluate_condition(feature: int, last_bin: int, goes_right: bool) -> np.ndarray:
        return np.packbits((codes[feature] > 2 * last_bin + 1) == goes_right)

    return lambda path: reduce(np.bitwise_and, starmap(evaluate_condition, path))


def mask_to_indices(mask: np.ndarray) -> np.ndarray:
    """Return the indices of the set bits in a packed mask."""
    (byte_indices,) = mask.astype(bool).nonzero()
    if 2 * len(byte_indices) > len(mask):
        return np.unpackbits(mask).view(bool).nonzero()[0]
    (bit_indices,) = np.unpackbits(mask.take(byte_indices)).view(bool).nonzero()
    return (byte_indices << 3).take(bit_indices >> 3) + (bit_indices & 7)


def route_rows(
    codes: np.ndarray, splits: Splits, rows: np.ndarray, node_no: int = 1
) -> Iterator[tuple[int, np.ndarray]]:
    """Route a block's `rows` through the tree and yield each leaf reached with its row indices."""
    if node_no not in splits:
        yield node_no, rows
        return
    feature, last_bin = splits[node_no]
    goes_right = codes[feature].take(rows) > 2 * last_bin + 1
    for child_no, child_mask in enumerate((~goes_right, goes_right), 2 * node_no):
        if len(child_rows := rows.compress(child_mask)):
            yield from route_rows(codes, splits, child_rows, child_no)


def compute_root_histograms(
    codes: np.ndarray, weights_by_row: np.ndarray, num_codes: int
) -> np.ndarray:
    """Compute (trees x features x codes) histograms from a block's (rows x trees) weights.

    After the first feature, the most frequent code's sum is derived by subtraction from the total.
    """
    num_trees = weights_by_row.shape[1]
    histograms = np.zeros((len(codes), num_codes, num_trees), np.uint32)
    for feature, column in enumerate(codes):
        code_counts = np.bincount(column)
        order = column.argsort(kind="stable")
        most_frequent_code = code_counts.argmax() if feature else None
        for code, (count, end) in enumerate(
            zip(code_counts.tolist(), code_counts.cumsum().tolist())
        ):
            if count and code != most_frequent_code:
                histograms[feature, code] = _column_sums(
                    weights_by_row.take(order[end - count : end], axis=0)
                )
        if feature:
            histograms[feature, most_frequent_code] = histograms[0].sum(
                axis=0
            ) - histograms[feature].sum(axis=0)
    return histograms.transpose(2, 0, 1)


def _column_sums(weights: np.ndarray) -> np.ndarray:
    remainder = len(weights) % _WEIGHTS_PER_BYTE
    chunks = weights[remainder:].reshape(_WEIGHTS_PER_BYTE, -1, weights.shape[1])
    partial_sums = np.concatenate(
        [weights[:remainder], chunks.sum(axis=0, dtype=np.uint8)]
    )
    return partial_sums.sum(axis=0, dtype=np.uint32)


def update_histogram(
    histogram: np.ndarray, cells: np.ndarray, weights: np.ndarray
) -> None:
    """Add each row's weight to `histogram` in place, at the (rows x features) indices in `cells`."""
    cell_weights = weights.astype(histogram.dtype, copy=False).repeat(cells.shape[1])
    np.add.at(histogram, cells.ravel(), cell_weights)


def by_cell(cells: np.ndarray, weights: Sequence[np.ndarray], size: int) -> np.ndarray:
    """Sum each tree's `weights` by the (rows x features) indices in `cells`, all below `size`.

    Several trees are bit-packed and summed at once, each in a field wide enough for its total.
    """
    weights_by_tree = np.array(weights)
    bits_per_tree = max(
        1, int(weights_by_tree.sum(axis=1, dtype=np.uint32).max())
    ).bit_length()
    shifts = np.arange(_EXACT_BITS // bits_per_tree)[:, None] * bits_per_tree
    histograms = np.empty((len(weights_by_tree), size), np.int64)
    for start in range(0, len(weights_by_tree), len(shifts)):
        batch_weights = weights_by_tree[start : start + len(shifts)]
        packed_histogram = np.zeros(size, np.int64)
        batch_shifts = shifts[: len(batch_weights)]
        update_histogram(
            packed_histogram,
            cells,
            (batch_weights.astype(np.int64) << batch_shifts).sum(axis=0),
        )
        histograms[start : start + len(shifts)] = (packed_histogram >> batch_shifts) & (
            2**bits_per_tree - 1
        )
    return histograms
