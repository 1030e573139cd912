"""Save and load forests as a folder with the Parquet tables `forests` and `forest_nodes`.

Stored nodes use sentinels instead of nulls: `split_column` is -1 for leaves, and `leaf_size` is -1
for branches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddwood.forest.model import Forest
from oddwood.forest.settings import DEFAULT_NAME, STANDARD, Profile
from oddwood.sources.tables import NUM_FEATURES, read_table, table_path


def save_models(models: DataFrame, folder: str) -> None:
    """Write a model table to a folder that does not already contain models.

    `models` is evaluated twice. The `forests` table is written last, so an interrupted save is
    never mistaken for a complete model.
    """
    is_leaf = F.col("split_column").isNull()
    nodes = models.select(
        "forest_name",
        "tree_no",
        "node_no",
        F.coalesce("split_column", F.lit(-1)).alias("split_column"),
        F.coalesce("split_value", F.lit(0.0)).alias("split_value"),
        F.when(is_leaf, F.col("n_rows")).otherwise(-1).alias("leaf_size"),
    )
    roots = models.filter(F.col("node_no") == 1)
    forests = roots.select(
        "forest_name", "num_rows", "sample_size", "num_features"
    ).distinct()
    nodes.write.parquet(table_path(folder, "forest_nodes"))
    forests.write.parquet(table_path(folder, "forests"))


def read_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the node columns of the model table, without forest-level metadata."""
    is_branch = F.col("split_column") >= 0
    return read_table(spark, folder, "forest_nodes").select(
        "forest_name",
        "tree_no",
        "node_no",
        F.when(is_branch, F.col("split_column")).alias("split_column"),
        F.when(is_branch, F.col("split_value")).alias("split_value"),
        F.when(~is_branch, F.col("leaf_size")).alias("n_rows"),
    )


def read_models(spark: SparkSession, folder: str) -> DataFrame:
    """Read all saved forests as a model table.

    A missing `num_features` defaults to the number of credit features.
    """
    forests = read_table(spark, folder, "forests").fillna(
        NUM_FEATURES, ["num_features"]
    )
    return forests.join(read_nodes(spark, folder), "forest_name")


def load_forest(
    spark: SparkSession,
    folder: str,
    name: str = DEFAULT_NAME,
    profile: Profile = STANDARD,
) -> Forest:
    """Load a saved forest by name for scoring with `profile`."""
    model = read_models(spark, folder).filter(F.col("forest_name") == name)
    try:
        return Forest.from_model(model, profile)
    except LookupError as error:
        raise LookupError(f"{folder} holds no forest named {name!r}") from error
