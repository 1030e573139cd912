"""The supervised baseline: a random forest on `features` and a `label` of 0 or 1."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddwood.forest.arrays import NODE_ORDER, Trees
from oddwood.forest.routing import MAX_SHIPPED_NODES, leaf_mean
from oddwood.functions.draws import DEFAULT_SEED
from oddwood.functions.isolation import node_depth
from oddwood.plans.scratch import checkpoint, new_scratch_path
from oddwood.random_forest.growth import grow_forest
from oddwood.random_forest.storage import save_forest

# MLlib stores a weight per row and tree, so its partitions are far larger than the input's.
_MAX_ROWS_PER_TASK = 200_000
_MIN_ROWS_PER_TASK = 2_000
_SMALL_TABLE_TASKS = 8

# Limit on rows x trees, above which MLlib training takes too much time and memory.
_MAX_MLLIB_WEIGHTS = 50_000_000


@dataclass(frozen=True)
class ClassifierSettings:
    """Random forest hyperparameters.

    Each split minimises Gini impurity over ceil(sqrt(num_features)) candidate features.
    """

    num_trees: int = 250
    max_depth: int = 5
    max_bins: int = 32
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.num_trees * 2 ** (self.max_depth + 1) > MAX_SHIPPED_NODES:
            raise ValueError("such a forest could grow too large to send to every task")


@dataclass(frozen=True)
class Classifier:
    """A trained random forest, saved at `path` in MLlib's format."""

    path: str
    num_rows: int
    num_features: int
    settings: ClassifierSettings

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the `probability` of label 1 and the `prediction`; both are null for invalid rows.

        Reuses the isolation forest's tree traversal, which returns the same probabilities as
        MLlib's `transform` and is several times faster.
        """
        nodes = self.nodes(rows.sparkSession).toArrow().sort_by(NODE_ORDER)
        trees = Trees(nodes, self.num_features, ties_go_left=True)
        leaf_probabilities = nodes["positive_share"].fill_null(0.0).to_numpy()
        scored_df = rows.withColumn("probability", leaf_mean(trees, leaf_probabilities))
        return scored_df.withColumn(
            "prediction", (F.col("probability") > 0.5).cast("double")
        )

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return one row per node. Values <= `split_value` go left; leaves have a `positive_share`.

        MLlib links its saved nodes by id. Here the root is node 1 and node i has children
        2i and 2i + 1, so the bits of a node's number encode its path from the root.
        """
        model_df = spark.read.parquet(f"{self.path}/data")
        by_id = F.map_from_entries(F.collect_list(F.struct("nodeData.id", "nodeData")))
        trees_df = model_df.groupBy(F.col("treeID").alias("tree_no")).agg(
            by_id.alias("by_id")
        )

        def get_child(node: Column, bit: Column) -> Column:
            child_id = F.when(bit == "0", node["leftChild"]).otherwise(
                node["rightChild"]
            )
            return F.try_element_at("by_id", child_id)

        node_no = F.col("node_no")
        numbers = F.sequence(
            F.lit(1).cast("bigint"), F.lit(2 ** (self.settings.max_depth + 1) - 1)
        )
        bits = F.slice(F.split(F.bin(node_no), ""), 2, node_depth(node_no))
        nodes_df = (
            trees_df.withColumn("node_no", F.explode(numbers))
            .withColumn(
                "node",
                F.aggregate(bits, F.try_element_at("by_id", F.lit(0)), get_child),
            )
            .filter(F.col("node").isNotNull())
        )
        is_branch = F.col("node.leftChild") >= 0
        class_counts = F.col("node.impurityStats")
        positive_share = F.try_divide(
            class_counts[1], class_counts[0] + class_counts[1]
        )
        return nodes_df.select(
            "tree_no",
            "node_no",
            F.when(is_branch, F.col("node.split.featureIndex")).alias("split_column"),
            F.get("node.split.leftCategoriesOrThreshold", 0).alias("split_value"),
            F.when(~is_branch, positive_share).alias("positive_share"),
            F.lit(self.num_rows).cast("bigint").alias("num_rows"),
        )


def train_classifier(
    rows: DataFrame,
    key: Sequence[str],
    settings: ClassifierSettings = ClassifierSettings(),
    path: str | None = None,
) -> Classifier:
    """Train on all `rows` and save the model to `path` (default: the shared scratch directory).

    Bootstrap samples depend on partition and row position, so the input is repartitioned and
    sorted by `key`, with a partition count based only on the row count. This makes the model
    reproducible across clusters and input layouts, and rebalances skewed input.

    Small tables are trained with MLlib. Large ones use `grow_forest`, which runs the same
    algorithm with its own random draws. For each row it stores one byte per feature, whereas MLlib
    stores several per tree.
    """
    spark = rows.sparkSession
    max_width = F.greatest(F.max(F.size("features")), F.lit(1))
    num_rows, num_features = rows.agg(F.count("*"), max_width).first()
    if not num_rows:
        raise ValueError("there are no rows to train a classifier on")
    min_partitions = min(_SMALL_TABLE_TASKS, num_rows // _MIN_ROWS_PER_TASK)
    num_partitions = max(1, min_partitions, num_rows // _MAX_ROWS_PER_TASK)

    train_df = (
        rows.repartition(num_partitions, *key)
        .sortWithinPartitions(*key)
        .select("label", "features")
    )
    estimator = RandomForestClassifier(
        featuresCol="_vector",
        numTrees=settings.num_trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        impurity="gini",
        featureSubsetStrategy="sqrt",
        cacheNodeIds=True,
        seed=settings.seed,
    )
    path = path or new_scratch_path(spark, "classifier")
    if num_rows * settings.num_trees <= _MAX_MLLIB_WEIGHTS:
        model = estimator.fit(checkpoint(_to_training_vectors(train_df)))
        model.save(path)
        return Classifier(path, num_rows, model.numFeatures, settings)

    trees = grow_forest(train_df, num_rows, num_features, **asdict(settings))
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    save_forest(spark, trees, num_features, params, path)
    return Classifier(path, num_rows, num_features, settings)


def _to_training_vectors(train_df: DataFrame) -> DataFrame:
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    return train_df.select(
        F.col("label").alias("label", metadata=label_metadata),
        array_to_vector("features").alias("_vector"),
    )
