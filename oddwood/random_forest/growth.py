"""Grow all trees level by level, with one pass over the binned rows per level.

Tasks build per-bin label histograms for each active node. These are grouped by parent and summed
to find each node's best split, so only the model is collected to the driver. Bootstrap weights are
regenerated from the seed on each pass, so nothing has to be stored per row and tree.

With few features, histogram subtraction is used: only the lower-weight child is counted, and its
sibling is derived from the parent. This requires histograms for all features, not just candidates.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddwood.plans.scratch import Workspace
from oddwood.random_forest import bins, tallies

# Maximum histogram entries in memory per task (32 MB). Larger levels take multiple passes.
_MAX_COUNTS = 2**22

# Above these limits, counting every feature can cost more than histogram subtraction saves.
_MAX_NARROW_FEATURES = 16
_MAX_NARROW_BINS = 256

# Number of trees whose weights a task keeps in memory, each using up to one byte per block row.
_TREES_AT_ONCE = 256

_BOOTSTRAP, _CANDIDATES = range(2)
_PARENT_KEY = ("tree_no", "parent_no")
_COUNTS_SCHEMA = "tree_no BIGINT, node_no BIGINT, counts BINARY"
_SPLIT_COLUMNS = (
    "negatives",
    "positives",
    "left_negatives",
    "left_positives",
    "feature",
    "bin_no",
)


@dataclass
class Node:
    """A tree node with its bootstrap-weighted label counts and, for internal nodes, its split."""

    negatives: int = 0
    positives: int = 0
    feature: int | None = None
    threshold: float | None = None
    gain: float | None = None

    @property
    def weight(self) -> int:
        return self.negatives + self.positives

    @property
    def prediction(self) -> float:
        return float(self.positives > self.negatives)


# A tree's nodes by number: the root is 1, and node i has the children 2i and 2i + 1.
Tree = dict[int, Node]

# Maps each active (tree_no, node_no) at one depth to whether it uses histogram subtraction.
_Level = dict[tuple[int, int], bool]

# Updates (nodes x features x codes) histograms in place, given a block's number and codes.
_HistogramBuilder = Callable[[np.ndarray, int, np.ndarray], None]


def grow_forest(
    examples: DataFrame,
    num_rows: int,
    width: int,
    *,
    num_trees: int,
    max_depth: int,
    max_bins: int,
    seed: int,
) -> list[Tree]:
    """Train trees on bootstrap samples of `examples`, using MLlib's Gini split and pruning rules.

    Sampling depends on each row's partition and position in `examples`.
    """
    if num_trees < 1 or max_depth < 0 or max_bins < 2:
        raise ValueError(
            "a forest needs at least one tree and two bins, and no negative depth"
        )
    examples = bins.validate_examples(examples, width)
    blocks, edges = bins.build_binned_blocks(examples, num_rows, width, max_bins, seed)

    trees: list[Tree] = [{1: Node()} for _ in range(num_trees)]
    splits: list[tallies.Splits] = [{} for _ in trees]

    def split_nodes(best_splits_df: DataFrame) -> _Level:
        next_level = {}
        for best in sorted(best_splits_df.drop("counts").collect()):
            tree, node_no = trees[best.tree_no], best.node_no
            node = tree[node_no] = Node(best.negatives, best.positives)
            if not best.gain or not max_depth:
                continue
            node.feature, node.gain = best.feature, best.gain
            node.threshold = float(edges[best.feature][best.bin_no])
            splits[best.tree_no][node_no] = (best.feature, best.bin_no)
            left = Node(best.left_negatives, best.left_positives)
            right = Node(
                node.negatives - left.negatives, node.positives - left.positives
            )
            larger_child_no = 2 * node_no + (right.weight > left.weight)
            for child_no, child in enumerate((left, right), 2 * node_no):
                tree[child_no] = child
                if child.negatives and child.positives and child_no < 2**max_depth:
                    next_level[best.tree_no, child_no] = (
                        child_no == larger_child_no and _is_narrow(edges)
                    )
        return next_level

    level, best_splits_df = {(tree_no, 1): False for tree_no in range(num_trees)}, None
    with Workspace(examples.sparkSession) as workspace:
        while level:
            histograms_df = _compute_level_histograms(
                blocks, edges, splits, level, best_splits_df, seed
            )
            best_splits_df = workspace.stage(
                _find_best_splits(histograms_df, edges, level, seed)
            )
            level = split_nodes(best_splits_df)
    return [_pruned(tree) for tree in trees]


def _create_rng(seed: int, *stream_key: int) -> np.random.Generator:
    return np.random.default_rng([seed % 2**64, *stream_key])


def _poisson_quantiles() -> np.ndarray:
    """Return a lookup table from 16-bit random draws to Poisson(1) bootstrap weights."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    return np.searchsorted(cdf, (np.arange(2**16) + 0.5) / 2**16).astype(np.uint8)


def _bootstrap_draws(
    seed: int, tree_no: int, block_no: int, num_rows: int
) -> np.ndarray:
    """Generate one 16-bit random draw per row for the given tree and block."""
    bit_generator = _create_rng(seed, _BOOTSTRAP, tree_no, block_no).bit_generator
    return bit_generator.random_raw(math.ceil(num_rows / 4)).view(np.uint16)[:num_rows]


def _num_candidate_features(width: int) -> int:
    return math.ceil(math.sqrt(width))


def _sample_candidate_features(
    seed: int, node_key: tuple[int, int], width: int
) -> np.ndarray:
    """Sample a node's candidate split features and return them in ascending order."""
    rng = _create_rng(seed, _CANDIDATES, *node_key)
    return np.sort(rng.choice(width, _num_candidate_features(width), False))


def _is_narrow(edges: list[np.ndarray]) -> bool:
    return (
        len(edges) <= _MAX_NARROW_FEATURES and max(map(len, edges)) < _MAX_NARROW_BINS
    )


def _histogram_shape(edges: list[np.ndarray]) -> tuple[int, int, int]:
    """Return the (features, bins, labels) shape of a node's histogram."""
    num_features = (
        len(edges) if _is_narrow(edges) else _num_candidate_features(len(edges))
    )
    return num_features, max(map(len, edges)) + 1, 2


def _compute_level_histograms(
    blocks: DataFrame,
    edges: list[np.ndarray],
    splits: Sequence[tallies.Splits],
    level: _Level,
    parents_df: DataFrame | None,
    seed: int,
) -> DataFrame:
    """Return the partial and parent histograms needed for a level's nodes, keyed by `parent_no`."""
    nodes = sorted(
        {
            (tree_no, node_no ^ 1 if level[tree_no, node_no] else node_no)
            for tree_no, node_no in level
        }
    )
    nodes_per_pass = max(1, _MAX_COUNTS // math.prod(_histogram_shape(edges)))
    pass_dfs = [
        _bin_counts(blocks, edges, splits, nodes[start : start + nodes_per_pass], seed)
        for start in range(0, len(nodes), nodes_per_pass)
    ]
    histograms_df = reduce(DataFrame.union, pass_dfs).withColumn(
        "parent_no", F.shiftright("node_no", 1)
    )
    if not any(level.values()):
        return histograms_df
    return histograms_df.union(
        parents_df.selectExpr("tree_no", "node_no", "counts", "node_no AS parent_no")
    )


def _bin_counts(
    blocks: DataFrame,
    edges: list[np.ndarray],
    splits: Sequence[tallies.Splits],
    nodes: Sequence[tuple[int, int]],
    seed: int,
) -> DataFrame:
    """Compute a weighted label histogram of shape `_histogram_shape` per partition and node."""
    width = len(edges)
    dtype = bins.get_code_dtype(edges)
    shape = _histogram_shape(edges)
    make_builder = (
        _make_full_histogram_builder
        if _is_narrow(edges)
        else _make_candidate_histogram_builder
    )
    add_block = make_builder(splits, nodes, width, seed)

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(nodes), *shape), np.int64)
        counts_by_code = counts.reshape(len(nodes), shape[0], -1)
        for batch in batches:
            for block_no, packed in zip(batch["block_no"].to_pylist(), batch["codes"]):
                codes = np.frombuffer(packed.as_buffer(), dtype).reshape(width, -1)
                add_block(counts_by_code, block_no, codes)
        nonempty_slots = np.flatnonzero(counts_by_code.any(axis=(1, 2)))
        tree_nos, node_nos = np.array(nodes)[nonempty_slots].T
        packed = pa.array(
            [counts[slot].tobytes() for slot in nonempty_slots], pa.binary()
        )
        yield pa.record_batch(
            {"tree_no": tree_nos, "node_no": node_nos, "counts": packed}
        )

    return blocks.mapInArrow(build_histograms, _COUNTS_SCHEMA)


def _make_candidate_histogram_builder(
    splits: Sequence[tallies.Splits],
    nodes: Sequence[tuple[int, int]],
    width: int,
    seed: int,
) -> _HistogramBuilder:
    """Return a builder that counts only each node's candidate features, one tree at a time."""
    candidates = np.array(
        [_sample_candidate_features(seed, node_key, width) for node_key in nodes]
    )
    slots_by_tree = defaultdict(dict)
    for slot, (tree_no, node_no) in enumerate(nodes):
        slots_by_tree[tree_no][node_no] = slot
    splits_by_tree = {tree_no: splits[tree_no] for tree_no in slots_by_tree}
    weight_lookup = _poisson_quantiles()

    def add_block(counts: np.ndarray, block_no: int, codes: np.ndarray) -> None:
        for tree_no, slot_by_node in slots_by_tree.items():
            weights = weight_lookup.take(
                _bootstrap_draws(seed, tree_no, block_no, codes.shape[1])
            )
            in_bag_rows = np.flatnonzero(weights > 0)
            for node_no, rows in tallies.route_rows(
                codes, splits_by_tree[tree_no], in_bag_rows
            ):
                if (slot := slot_by_node.get(node_no)) is None:
                    continue
                row_weights = weights.take(rows).astype(np.float64)
                for histogram, feature in zip(counts[slot], candidates[slot]):
                    histogram += np.bincount(
                        codes[feature].take(rows), row_weights, len(histogram)
                    ).astype(int)

    return add_block


def _make_full_histogram_builder(
    splits: Sequence[tallies.Splits],
    nodes: Sequence[tuple[int, int]],
    width: int,
    seed: int,
) -> _HistogramBuilder:
    """Return a builder that counts all features for batches of trees.

    With few features, most nodes share their decision path with other trees. Each tree's random
    draws are consumed before the next tree's are generated, so they stay in the CPU cache. For
    paths unique to one tree, only that tree's in-bag rows are visited.
    """
    tree_batches = defaultdict(lambda: defaultdict(dict))
    for slot, (tree_no, node_no) in enumerate(nodes):
        tree_batches[tree_no // _TREES_AT_ONCE][tree_no][
            tallies.get_decision_path(node_no, splits[tree_no])
        ] = slot
    shared_paths = [
        _find_shared_paths(chain(*trees.values())) for trees in tree_batches.values()
    ]
    weight_lookup = _poisson_quantiles()
    min_in_bag_draw = int(np.searchsorted(weight_lookup, 1))

    def update_root_histograms(
        counts: np.ndarray, block_no: int, codes: np.ndarray
    ) -> None:
        for trees in tree_batches.values():
            draws = (
                _bootstrap_draws(seed, tree_no, block_no, codes.shape[1])
                for tree_no in trees
            )
            tree_weights_dtype = np.dtype((np.uint8, (codes.shape[1],)))
            weights_by_row = np.fromiter(
                map(weight_lookup.take, draws), tree_weights_dtype, len(trees)
            ).T.copy()
            slots = [
                slot
                for slot_by_path in trees.values()
                for slot in slot_by_path.values()
            ]
            counts[slots] += tallies.compute_root_histograms(
                codes, weights_by_row, counts.shape[2]
            )

    def update_child_histograms(
        counts: np.ndarray, block_no: int, codes: np.ndarray
    ) -> None:
        counts_by_cell = counts.reshape(len(counts), -1)
        build_mask = tallies.make_mask_builder(codes)
        cells = np.ascontiguousarray(
            codes.T + np.arange(width, dtype=np.uint16) * counts.shape[2]
        )
        for trees, paths in zip(tree_batches.values(), shared_paths):
            shared_rows = {
                path: tallies.mask_to_indices(build_mask(path)) for path in paths
            }
            weights_by_path = defaultdict(dict)
            for tree_no, slot_by_path in trees.items():
                draws = _bootstrap_draws(seed, tree_no, block_no, len(cells))
                in_bag_mask = np.packbits(draws >= min_in_bag_draw)
                for path, slot in slot_by_path.items():
                    if path in shared_rows:
                        weights_by_path[path][slot] = weight_lookup.take(
                            draws.take(shared_rows[path])
                        )
                        continue
                    rows = tallies.mask_to_indices(build_mask(path) & in_bag_mask)
                    row_weights = weight_lookup.take(draws.take(rows))
                    tallies.update_histogram(
                        counts_by_cell[slot], cells.take(rows, axis=0), row_weights
                    )
            for path, rows in shared_rows.items():
                path_cells = cells.take(rows, axis=0)
                tree_weights = list(weights_by_path[path].values())
                counts_by_cell[list(weights_by_path[path])] += tallies.by_cell(
                    path_cells, tree_weights, counts_by_cell.shape[1]
                )

    return update_child_histograms if any(splits) else update_root_histograms


def _find_shared_paths(
    paths: Iterable[tallies.DecisionPath],
) -> list[tallies.DecisionPath]:
    return [path for path, count in Counter(paths).items() if count > 1]


def _find_best_splits(
    histograms_df: DataFrame, edges: list[np.ndarray], level: _Level, seed: int
) -> DataFrame:
    """Return the aggregated `counts`, label weights and best split for each node in a level."""
    width = len(edges)
    shape = _histogram_shape(edges)
    is_narrow = _is_narrow(edges)
    schema = ", ".join(
        [_COUNTS_SCHEMA, *(f"{name} BIGINT" for name in _SPLIT_COLUMNS), "gain DOUBLE"]
    )

    def find_child_splits(
        parent_key: tuple[pa.Scalar, ...], group: pa.Table
    ) -> pa.Table:
        tree_no, parent_no = (key.as_py() for key in parent_key)
        histograms, records = defaultdict(int), []
        for node_no, packed in zip(group["node_no"].to_pylist(), group["counts"]):
            histograms[node_no] += np.frombuffer(packed.as_buffer(), np.int64).reshape(
                shape
            )
        for node_no in (2 * parent_no, 2 * parent_no + 1):
            if level.get((tree_no, node_no)):
                histograms[node_no] = histograms[parent_no] - histograms[node_no ^ 1]
            if (tree_no, node_no) in level and node_no in histograms:
                counts = histograms[node_no]
                candidates = _sample_candidate_features(seed, (tree_no, node_no), width)
                record = {
                    "tree_no": tree_no,
                    "node_no": node_no,
                    "counts": counts.tobytes(),
                }
                best = _find_best_split(
                    counts[candidates] if is_narrow else counts, candidates
                )
                records.append(record | best)
        return pa.Table.from_pylist(records)

    # Histograms are small but expensive to process, so prevent Spark from coalescing partitions.
    repartitioned_df = histograms_df.repartition(
        histograms_df.sparkSession.sparkContext.defaultParallelism, *_PARENT_KEY
    )
    return repartitioned_df.groupBy(*_PARENT_KEY).applyInArrow(
        find_child_splits, schema
    )


def _find_best_split(
    counts: np.ndarray, features: np.ndarray
) -> dict[str, int | float]:
    """Return the first split among `features` with the highest Gini `gain`, which may be 0."""
    label_counts = counts[0].sum(axis=0)
    left_counts = counts.cumsum(axis=1)
    total = label_counts.sum()
    left_total = left_counts.sum(axis=2)
    left_positives = left_counts[..., 1]
    right_positive_rate = (label_counts[1] - left_positives) / np.maximum(
        total - left_total, 1
    )
    rate_diff = left_positives / np.maximum(left_total, 1) - right_positive_rate
    gain = 2 * (left_total / total) * (1 - left_total / total) * rate_diff**2
    feature_idx, bin_no = best_idx = np.unravel_index(gain.argmax(), gain.shape)
    split = (*label_counts, *left_counts[best_idx], features[feature_idx], bin_no)
    return dict(zip(_SPLIT_COLUMNS, map(int, split)), gain=float(gain[best_idx]))


def _pruned(tree: Tree) -> Tree:
    """Return a copy of the tree, merging sibling leaves with the same prediction bottom-up."""
    pruned_tree = dict(tree)
    for node_no in sorted(tree, reverse=True):
        node = tree[node_no]
        if node.feature is None:
            continue
        left = pruned_tree[2 * node_no]
        right = pruned_tree[2 * node_no + 1]
        if (
            left.feature is None
            and right.feature is None
            and left.prediction == right.prediction
        ):
            pruned_tree[node_no] = Node(node.negatives, node.positives)
            del pruned_tree[2 * node_no], pruned_tree[2 * node_no + 1]
    return pruned_tree
