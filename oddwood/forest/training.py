"""Fit forests in two scans, regardless of the number of trees or forests.

The first scan counts the valid rows. The second draws the samples for all trees. Only sampled rows
are shuffled: about `num_trees * sample_size` per forest, regardless of table size or skew. Each
task then grows a small batch of trees.

The `key` columns must form a unique key. No other columns determine which rows are sampled.
"""

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddwood.forest.arrays import to_matrix
from oddwood.forest.growth import NODE_SCHEMA, Level, grow_trees
from oddwood.forest.model import Forest, ForestTooLarge
from oddwood.forest.routing import MAX_SHIPPED_NODES
from oddwood.forest.samples import BATCH, DRAWN_BY, count_batches, draw, trees_per_batch
from oddwood.forest.settings import DEFAULT_NAME, MIN_TRAINING_ROWS, ForestSettings
from oddwood.functions.numbers import is_valid_vector
from oddwood.plans.evaluation import get_parallelism

MODEL_SCHEMA = f"forest_name STRING, num_rows BIGINT, sample_size BIGINT, num_features INT, {NODE_SCHEMA}"


class _TargetForest(NamedTuple):
    """Column expressions describing the forest that a row may be sampled for."""

    name: Column
    num_rows: Column
    wanted_size: Column


def fit_forest(
    rows: DataFrame,
    key: Sequence[str],
    settings: ForestSettings,
    num_rows: int | None = None,
) -> Forest:
    """Fit a forest and collect it for scoring.

    Fails fast with `ForestTooLarge` if the settings could produce a forest too large to send to
    every task. In that case, use `fit_model` and `score_by_name`.
    """
    if (
        settings.num_trees * settings.profile.max_nodes(settings.sample_size)
        > MAX_SHIPPED_NODES
    ):
        raise ForestTooLarge(
            "such a forest could grow too large to collect; use fit_model"
        )
    return Forest.from_model(fit_model(rows, key, settings, num_rows), settings.profile)


def fit_model(
    rows: DataFrame,
    key: Sequence[str],
    settings: ForestSettings,
    num_rows: int | None = None,
    name: str = DEFAULT_NAME,
) -> DataFrame:
    """Fit a forest and return its model table. Pass the valid row count to skip the first scan."""
    valid_df = rows.filter(is_valid_vector(settings.num_features))
    row_count = _require_min_rows(valid_df.count() if num_rows is None else num_rows)
    target = _TargetForest(F.lit(name), row_count, F.lit(settings.sample_size))
    return _train_forests(valid_df, key, target, settings, count_batches(settings))


def fit_model_per_sample_size(
    rows: DataFrame,
    key: Sequence[str],
    settings: ForestSettings,
    sample_sizes: Sequence[int],
) -> DataFrame:
    """Fit one forest per sample size, named after that size, in the same two scans."""
    valid_df = rows.filter(is_valid_vector(settings.num_features))
    train_df = valid_df.withColumn("_size", F.explode(F.lit(list(sample_sizes))))
    target = _TargetForest(
        F.col("_size").cast("string"),
        _require_min_rows(valid_df.count()),
        F.col("_size"),
    )
    max_settings = replace(settings, sample_size=max(sample_sizes))
    return _train_forests(
        train_df,
        key,
        target,
        max_settings,
        len(sample_sizes) * count_batches(max_settings),
    )


def count_per_forest(rows: DataFrame, num_features: int) -> DataFrame:
    """Count valid rows (`num_rows`) and total rows (`num_all`) per `forest_name`."""
    return rows.groupBy("forest_name").agg(
        F.count_if(is_valid_vector(num_features)).alias("num_rows"),
        F.count("*").alias("num_all"),
    )


def fit_model_per_name(
    rows: DataFrame, counts: DataFrame, key: Sequence[str], settings: ForestSettings
) -> DataFrame:
    """Fit a separate forest for each `forest_name` group with enough valid rows in `counts`."""
    eligible_forests = counts.filter(F.col("num_rows") >= MIN_TRAINING_ROWS)
    row_counts = eligible_forests.select(
        "forest_name", F.col("num_rows").alias("_num_rows")
    )
    train_df = rows.filter(is_valid_vector(settings.num_features)).join(
        row_counts, "forest_name"
    )
    target = _TargetForest(
        F.col("forest_name"), F.col("_num_rows"), F.lit(settings.sample_size)
    )
    return _train_forests(
        train_df, key, target, settings, get_parallelism(rows.sparkSession)
    )


def _require_min_rows(num_rows: int) -> Column:
    if num_rows < MIN_TRAINING_ROWS:
        raise ValueError(
            f"a forest needs {MIN_TRAINING_ROWS} valid rows or more, not {num_rows}"
        )
    return F.lit(num_rows).cast("bigint")


def _train_forests(
    rows: DataFrame,
    key: Sequence[str],
    target: _TargetForest,
    settings: ForestSettings,
    num_partitions: int,
) -> DataFrame:
    width = settings.num_features
    seed = settings.seed
    num_trees = settings.num_trees
    batch_size = trees_per_batch(settings)

    def grow_batch(group_key: tuple[pa.Scalar, ...], sample: pa.Table) -> pa.Table:
        name, num_rows, sample_size, max_depth, batch = group_key
        start = batch.as_py() * batch_size
        roots = Level.roots(
            seed, width, np.arange(start, min(start + batch_size, num_trees))
        )
        points = to_matrix(sample["features"], width)
        is_sampled = (sample[DRAWN_BY].to_numpy()[:, None] >> np.arange(batch_size)) & 1
        nodes = grow_trees(points, *np.nonzero(is_sampled), roots, max_depth.as_py())
        metadata = {
            "forest_name": name,
            "num_rows": num_rows,
            "sample_size": sample_size,
            "num_features": pa.scalar(width, pa.int32()),
        }
        metadata_cols = {
            col: pa.repeat(value, nodes.num_rows) for col, value in metadata.items()
        }
        return pa.table(metadata_cols | dict(zip(nodes.column_names, nodes.columns)))

    samples = draw(rows, key, target.wanted_size / target.num_rows, settings).select(
        target.name.alias("forest_name"),
        target.num_rows.alias("num_rows"),
        F.least(target.num_rows, target.wanted_size).alias("sample_size"),
        settings.profile.max_depth(target.num_rows, target.wanted_size).alias(
            "max_depth"
        ),
        BATCH,
        DRAWN_BY,
        "features",
    )
    # Samples are small but compute-heavy, so AQE must not coalesce their partitions. The explicit
    # repartition also lets an upstream join on the name split skewed partitions.
    return (
        samples.repartition(num_partitions, "forest_name", BATCH)
        .groupBy("forest_name", "num_rows", "sample_size", "max_depth", BATCH)
        .applyInArrow(grow_batch, MODEL_SCHEMA)
    )
