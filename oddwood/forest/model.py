"""Fitted isolation forest model that exposes its scores as column expressions."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddwood.forest.arrays import NODE_ORDER, Trees
from oddwood.forest.routing import (
    MAX_SHIPPED_NODES,
    batch_leaf_mean,
    leaf_mean,
    leaf_positions,
)
from oddwood.forest.settings import STANDARD, Profile
from oddwood.functions.isolation import anomaly_score, node_depth
from oddwood.functions.numbers import array_literal, is_valid_vector
from oddwood.plans.bounded import collect_if_small


def with_path_lengths(models: DataFrame, profile: Profile) -> DataFrame:
    """Add each leaf's `path_length` and its forest's `typical_path` to a model table."""
    path_length = node_depth(F.col("node_no")) + profile.leaf_credit(F.col("n_rows"))
    typical_path = profile.typical_path(F.col("num_rows"), F.col("sample_size"))
    return models.withColumns(
        {
            "path_length": path_length.cast("double"),
            "typical_path": typical_path.cast("double"),
        }
    )


class ForestTooLarge(ValueError):
    """Raised when a forest is too large to send to every task. Use `score_by_name` instead."""


class Forest:
    """A single fitted isolation forest, ready for scoring."""

    def __init__(self, nodes: pa.Table):
        """Initialize from one forest's model table rows, as returned by `with_path_lengths`."""
        self._nodes = nodes.sort_by(NODE_ORDER)
        self.num_rows = nodes["num_rows"][0].as_py()
        self.num_features = nodes["num_features"][0].as_py()
        self.typical_path = nodes["typical_path"][0].as_py()
        self.trees = Trees(self._nodes, self.num_features)
        self._path_lengths = self._nodes["path_length"].fill_null(0.0).to_numpy()

    @classmethod
    def from_model(cls, model: DataFrame, profile: Profile = STANDARD) -> "Forest":
        """Collect a single-forest model table to the driver after checking its size."""
        nodes = collect_if_small(with_path_lengths(model, profile), MAX_SHIPPED_NODES)
        if nodes is None:
            raise ForestTooLarge(
                "this forest is too large to collect; apply it with score_by_name"
            )
        names = nodes["forest_name"].unique()
        if len(names) != 1:
            raise LookupError(f"expected exactly one forest, found {len(names)}")
        return cls(nodes)

    @property
    def num_trees(self) -> int:
        return len(self.trees.roots)

    @property
    def num_nodes(self) -> int:
        return self._nodes.num_rows

    def first_trees(self, count: int) -> "Forest":
        """Return a forest containing only the trees with `tree_no` below `count`."""
        return Forest(self._nodes.filter(pc.field("tree_no") < count))

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return the model table with each node's `position`. It is small enough to broadcast."""
        positions = pa.array(np.arange(self.num_nodes, dtype=np.int32))
        return spark.createDataFrame(self._nodes.append_column("position", positions))

    def accepts(self, features: str = "features") -> Column:
        """Return whether a row's feature vector is valid for this forest."""
        return is_valid_vector(self.num_features, features)

    def leaves(self, features: str = "features") -> Column:
        """Return an array with the `position` of the leaf a row reaches in each tree."""
        return leaf_positions(self.trees, features)

    def mean_path(self, features: str = "features") -> Column:
        """Return a row's mean path length across trees, or null for an invalid row."""
        return leaf_mean(self.trees, self._path_lengths, features)

    def mean_path_function(self) -> Callable[[pa.Array], pa.Array]:
        """Return a batch version of `mean_path` for use in a task, on valid or null vectors."""
        return batch_leaf_mean(self.trees, self._path_lengths)

    def score(self, features: str = "features") -> Column:
        """Return a row's anomaly score in (0, 1], or null if invalid. Higher is more anomalous."""
        return anomaly_score(self.mean_path(features), self.typical_path)

    def with_scores(self, rows: DataFrame) -> DataFrame:
        """Add `mean_path` and `score` to every row."""
        mean_path_df = rows.withColumn("mean_path", self.mean_path())
        return mean_path_df.withColumn(
            "score", anomaly_score(F.col("mean_path"), self.typical_path)
        )

    def with_paths(self, rows: DataFrame) -> DataFrame:
        """Add one path length column per tree (`path_0`, `path_1`, ...) and `score`."""
        lengths = array_literal(self._path_lengths.tolist(), "double")
        paths = {
            f"path_{tree}": lengths[F.col("_leaves")[tree]]
            for tree in range(self.num_trees)
        }
        mean_path = F.expr(" + ".join(paths)) / self.num_trees
        return (
            rows.withColumn("_leaves", self.leaves())
            .withColumns(paths)
            .withColumn("score", anomaly_score(mean_path, self.typical_path))
            .drop("_leaves")
        )
