"""Save trained trees in the format read by MLlib's `RandomForestClassificationModel.load`."""

import json
import time
import uuid
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import SparkSession

from oddwood.random_forest.growth import Tree

_NODES_SCHEMA = """treeID INT, nodeData STRUCT<
    id: INT, prediction: DOUBLE, impurity: DOUBLE, impurityStats: ARRAY<DOUBLE>, rawCount: BIGINT,
    gain: DOUBLE, leftChild: INT, rightChild: INT,
    split: STRUCT<featureIndex: INT, leftCategoriesOrThreshold: ARRAY<DOUBLE>, numCategories: INT>
>"""
_TREES_SCHEMA = "treeID INT, metadata STRING, weights DOUBLE"
_TREE_PARAMS = ("featuresCol", "impurity", "maxDepth", "maxBins", "seed")


def save_forest(
    spark: SparkSession,
    trees: Sequence[Tree],
    width: int,
    params: Mapping[str, object],
    path: str,
) -> None:
    """Write the model to `path`, which must not already contain one. `params` uses MLlib names."""

    def build_metadata(
        class_name: str, param_map: Mapping[str, object], **extra: int
    ) -> str:
        metadata = {
            "class": f"org.apache.spark.ml.classification.{class_name}",
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
            "uid": f"{class_name}_{uuid.uuid4().hex[:12]}",
            "paramMap": dict(param_map),
            "defaultParamMap": {},
        }
        return json.dumps(metadata | extra)

    def write_rows(
        subdir: str, rows: list[tuple], schema: str, file_format: str = "parquet"
    ) -> None:
        df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 1), schema)
        df.write.save(f"{path}/{subdir}", file_format)

    dimensions = {"numFeatures": width, "numClasses": 2, "numTrees": len(trees)}
    forest_metadata = build_metadata(
        "RandomForestClassificationModel", params, **dimensions
    )
    write_rows("metadata", [(forest_metadata,)], "value STRING", "text")

    tree_params = {name: params[name] for name in _TREE_PARAMS}
    trees_metadata = [
        build_metadata("DecisionTreeClassificationModel", tree_params) for _ in trees
    ]
    write_rows(
        "treesMetadata",
        [(*entry, 1.0) for entry in enumerate(trees_metadata)],
        _TREES_SCHEMA,
    )

    nodes = [
        (tree_no, node)
        for tree_no, tree in enumerate(trees)
        for node in _serialize_nodes(tree)
    ]
    write_rows("data", nodes, _NODES_SCHEMA)


def _serialize_nodes(tree: Tree) -> Iterator[tuple]:
    """Yield node records with preorder IDs, assigned by sorting node numbers as binary strings."""
    node_ids = {
        node_no: position for position, node_no in enumerate(sorted(tree, key=bin))
    }
    for node_no, node_id in node_ids.items():
        node = tree[node_no]
        total = node.negatives + node.positives
        impurity = 2 * node.negatives * node.positives / max(1, total) ** 2
        impurity_stats = [float(node.negatives), float(node.positives)]
        split_fields = (-1.0, -1, -1, (-1, [], -1))
        if node.feature is not None:
            split = (node.feature, [node.threshold], -1)
            split_fields = (
                node.gain,
                node_ids[2 * node_no],
                node_ids[2 * node_no + 1],
                split,
            )
        yield node_id, node.prediction, impurity, impurity_stats, total, *split_fields
