"""Tree traversal as column expressions, which need no shuffle and also work on streams.

Very small forests compile to nested conditionals that run in the JVM. Larger ones are sent to the
tasks as arrays and applied to Arrow batches. Both return null for invalid rows.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from oddwood.forest.arrays import Trees, restore_null_positions, to_matrix
from oddwood.functions.numbers import is_finite, is_valid_vector

# Maximum number of nodes to collect and send to every task (about 35 MB as arrays).
MAX_SHIPPED_NODES = 1_000_000

# Each node adds planning and compilation time, so nested conditionals are limited to a few trees.
_MAX_JVM_NODES = 256


def leaf_positions(trees: Trees, features: str = "features") -> Column:
    """Return an array with the position in `trees` of the leaf a row reaches in each tree."""
    if len(trees.left) <= _MAX_JVM_NODES:
        positions = [str(position) for position in range(len(trees.left))]
        return _if_valid(
            trees,
            features,
            F.array(*_build_tree_expressions(trees, features, positions)),
        )

    @F.arrow_udf("array<int>")
    def find_leaves(vectors: pa.Array) -> pa.Array:
        leaves = np.concatenate(
            list(trees.leaves(to_matrix(vectors, trees.width))), dtype=np.int32
        )
        offsets = np.arange(len(leaves) + 1, dtype=np.int32) * len(trees.roots)
        return restore_null_positions(
            pa.ListArray.from_arrays(offsets, leaves.ravel()), vectors
        )

    return find_leaves(F.when(is_valid_vector(trees.width, features), F.col(features)))


def leaf_mean(trees: Trees, values: np.ndarray, features: str = "features") -> Column:
    """Return the mean of `values` at the leaves a row reaches across all trees."""
    if len(trees.left) <= _MAX_JVM_NODES:
        literals = [f"{value!r}D" for value in values.tolist()]
        total = sum(_build_tree_expressions(trees, features, literals))
        return _if_valid(trees, features, total / len(trees.roots))

    leaf_mean_udf = F.arrow_udf(batch_leaf_mean(trees, values), "double")
    return leaf_mean_udf(
        F.when(is_valid_vector(trees.width, features), F.col(features))
    )


def batch_leaf_mean(trees: Trees, values: np.ndarray) -> Callable[[pa.Array], pa.Array]:
    """Return a function that computes `leaf_mean` for an Arrow batch of valid or null vectors."""

    def mean_at_leaves(vectors: pa.Array) -> pa.Array:
        means = trees.mean_at_leaves(to_matrix(vectors, trees.width), values)
        return restore_null_positions(pa.array(means), vectors)

    return mean_at_leaves


def _build_tree_expressions(
    trees: Trees, features: str, literals: Sequence[str]
) -> list[Column]:
    """Build one expression per tree that maps a valid row to its leaf's entry in `literals`."""

    def to_sql(node: int) -> str:
        if not trees.is_branch[node]:
            return literals[node]
        condition = (
            f"`{features}`[{trees.column[node]}] < {float(trees.threshold[node])!r}D"
        )
        return f"if({condition}, {to_sql(trees.left[node])}, {to_sql(trees.left[node] + 1)})"

    return [F.expr(to_sql(root)) for root in trees.roots]


def _if_valid(trees: Trees, features: str, result: Column) -> Column:
    """Return `result` for valid rows and null otherwise.

    Using `forall` deliberately excludes the projection from whole-stage code generation, which
    would put all conditionals in one method too large to JIT-compile and several times slower.
    """
    return F.when(
        (F.size(features) == trees.width) & F.forall(features, is_finite), result
    )
