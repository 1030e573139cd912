"""Score each row with the forest named in its `forest_name` column.

The score is null if the row is invalid, or if its name is null or matches no forest.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from oddwood.forest.arrays import NODE_ORDER, Trees, restore_null_positions, to_matrix
from oddwood.forest.model import ForestTooLarge, with_path_lengths
from oddwood.forest.routing import MAX_SHIPPED_NODES
from oddwood.forest.settings import STANDARD, ForestSettings, Profile
from oddwood.forest.storage import load_forest, read_models
from oddwood.forest.training import count_per_forest, fit_model_per_name
from oddwood.functions.isolation import anomaly_score
from oddwood.functions.numbers import is_valid_vector
from oddwood.plans.bounded import collect_if_small, prepare_lookup_table
from oddwood.plans.evaluation import get_parallelism
from oddwood.plans.scratch import stage

# Sending about 140 MB of forests to each executor is cheaper than shuffling a much larger table.
_MAX_SHIPPED_FITTED_NODES = 4 * MAX_SHIPPED_NODES
_VALUES_PER_SHARD = 1_000_000
_COPIES_PER_STEP = 256


def score_by_name(
    rows: DataFrame,
    models: DataFrame,
    key: Sequence[str],
    num_features: int,
    profile: Profile = STANDARD,
    max_shipped_nodes: int = MAX_SHIPPED_NODES,
) -> DataFrame:
    """Score each row with its named forest, replacing `features` with `score`.

    If the models fit within `max_shipped_nodes` in total, they are sent to every task to avoid
    shuffling the rows. Otherwise, rows and models are shuffled and cogrouped.
    """
    nodes = _prepare_scoring_nodes(models, profile)
    collected_nodes = collect_if_small(nodes, max_shipped_nodes)
    if collected_nodes is None:
        counts = prepare_lookup_table(count_per_forest(rows, num_features))
        return _score_in_shards(rows, nodes, counts, key, num_features)
    score = anomaly_score(_relative_path(collected_nodes, num_features), 1.0)
    return rows.withColumn("score", score).drop("features")


def score_with_saved_forest(
    rows: DataFrame,
    key: Sequence[str],
    folder: str,
    name: str,
    num_features: int,
    profile: Profile = STANDARD,
) -> DataFrame:
    """Score rows with one saved forest of any size, replacing `features` with `score`."""
    spark = rows.sparkSession
    try:
        forest = load_forest(spark, folder, name, profile)
        width, scored_df = forest.num_features, rows.withColumn("score", forest.score())
    except ForestTooLarge:
        model = read_models(spark, folder).filter(F.col("forest_name") == name)
        named_df = stage(rows).withColumn("forest_name", F.lit(name))
        width = model.first().num_features
        scored_df = score_by_name(
            named_df, model, key, width, profile, max_shipped_nodes=0
        )
    if width != num_features:
        raise ValueError(f"the rows do not have the forest's {width} features")
    return scored_df.select(*rows.drop("features", "score").columns, "score")


def fit_and_score_by_name(
    rows: DataFrame, key: Sequence[str], settings: ForestSettings
) -> DataFrame:
    """Fit one forest per name and score its rows, replacing `features` with `score`.

    Supports any number of forests. Total model size scales with the number of names rather than
    rows, so for a large table the models are sent to the tasks when they are small enough, which
    avoids shuffling the rows.
    """
    width = settings.num_features
    profile = settings.profile
    counts = prepare_lookup_table(count_per_forest(rows, width))
    models = fit_model_per_name(rows, counts, key, settings)
    (rows_per_forest,) = counts.agg(F.zeroifnull(F.avg("num_all"))).first()
    if rows_per_forest * width > settings.num_trees * profile.max_nodes(
        settings.sample_size
    ):
        return score_by_name(
            rows, stage(models), key, width, profile, _MAX_SHIPPED_FITTED_NODES
        )
    return _score_in_shards(
        rows, _prepare_scoring_nodes(models, profile), counts, key, width
    )


def _prepare_scoring_nodes(models: DataFrame, profile: Profile) -> DataFrame:
    """Select the node columns used for scoring, normalizing path lengths by `typical_path`."""
    relative_path = F.coalesce(F.col("path_length") / F.col("typical_path"), F.lit(0.0))
    return with_path_lengths(models, profile).select(
        "forest_name",
        "tree_no",
        "node_no",
        "split_column",
        "split_value",
        relative_path.alias("relative_path"),
    )


class _Scorer:
    def __init__(self, nodes: pa.Table, width: int):
        nodes = nodes.sort_by(NODE_ORDER)
        self._trees = Trees(nodes, width)
        self._paths = nodes["relative_path"].to_numpy()

    def relative_paths(self, points: np.ndarray) -> np.ndarray:
        return self._trees.mean_at_leaves(points, self._paths)


def _group_indices_by_name(names: pa.Array | pa.ChunkedArray) -> dict[str, np.ndarray]:
    indexed_names = pa.table({"name": names, "row": np.arange(len(names))})
    groups = indexed_names.group_by("name", use_threads=False).aggregate(
        [("row", "list")]
    )
    indices = (group.values.to_numpy() for group in groups["row_list"])
    return dict(zip(groups["name"].to_pylist(), indices))


def _relative_path(nodes: pa.Table, width: int) -> Column:
    node_indices = _group_indices_by_name(nodes["forest_name"])
    scorers = {
        name: _Scorer(nodes.take(indices), width)
        for name, indices in node_indices.items()
    }

    @F.arrow_udf("double")
    def relative_path(names: pa.Array, vectors: pa.Array) -> pa.Array:
        points = to_matrix(vectors, width)
        paths = np.full(len(points), np.nan)
        for name, indices in _group_indices_by_name(
            pc.filter(names, vectors.is_valid())
        ).items():
            if name in scorers:
                paths[indices] = scorers[name].relative_paths(points[indices])
        return restore_null_positions(pa.array(paths, mask=np.isnan(paths)), vectors)

    return relative_path(
        "forest_name", F.when(is_valid_vector(width), F.col("features"))
    )


def _score_in_shards(
    rows: DataFrame, nodes: DataFrame, counts: DataFrame, key: Sequence[str], width: int
) -> DataFrame:
    """Hash each name's rows into bounded-size shards and score each with a copy of its forest."""
    base_schema = rows.drop("features", "score").schema

    def score_shard(shard: pa.Table, forest: pa.Table) -> pa.Table:
        paths = pa.nulls(shard.num_rows, pa.float64())
        if forest.num_rows and shard.num_rows:
            valid_paths = _Scorer(forest, width).relative_paths(
                to_matrix(shard["features"], width)
            )
            paths = restore_null_positions(pa.array(valid_paths), shard["features"])
        return shard.select(base_schema.names).append_column("relative_path", paths)

    shard_counts = counts.select(
        F.col("forest_name").alias("_name"),
        F.ceil(F.col("num_all") * width / _VALUES_PER_SHARD).alias("_shards"),
    )
    join_cond = F.col("forest_name").eqNullSafe(F.col("_name"))
    sharded_df = rows.join(shard_counts, join_cond).select(
        *base_schema.names,
        F.when(is_valid_vector(width), F.col("features")).alias("features"),
        F.pmod(F.xxhash64(*key), F.col("_shards")).alias("_shard"),
    )
    max_shards = shard_counts.agg(F.max("_shards")).first()[0] or 1
    replicas = _replicate_per_shard(
        nodes.join(shard_counts, join_cond).drop("_name"), max_shards
    )

    def group_by_shard(df: DataFrame) -> GroupedData:
        repartitioned_df = df.repartition(
            get_parallelism(df.sparkSession), "forest_name", "_shard"
        )
        return repartitioned_df.groupBy("forest_name", "_shard")

    cogrouped = group_by_shard(sharded_df).cogroup(group_by_shard(replicas))
    scored_df = cogrouped.applyInArrow(
        score_shard, StructType(list(base_schema)).add("relative_path", "double")
    )
    return scored_df.select(
        *base_schema.names, anomaly_score(F.col("relative_path"), 1.0).alias("score")
    )


def _replicate_per_shard(nodes: DataFrame, max_shards: int) -> DataFrame:
    """Replicate each node once for every `_shard` in [0, `_shards`).

    Replication fans out in steps with a shuffle between them, so that the few tasks holding a
    hot key's forest do not have to write all of its replicas.
    """
    stride = 1
    while stride * _COPIES_PER_STEP < max_shards:
        stride *= _COPIES_PER_STEP
    replicas = nodes.withColumn("_shard", F.lit(0).cast("bigint"))
    while stride:
        end = F.least(F.col("_shard") + stride * _COPIES_PER_STEP, "_shards") - 1
        replicas = replicas.withColumn(
            "_shard", F.explode(F.sequence("_shard", end, F.lit(stride)))
        )
        stride //= _COPIES_PER_STEP
        if stride:
            replicas = replicas.repartition(
                get_parallelism(nodes.sparkSession), "forest_name", "_shard"
            )
    return replicas.drop("_shards")
