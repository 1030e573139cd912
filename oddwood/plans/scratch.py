"""Staging and checkpointing on shared storage, so intermediate results survive executor loss."""

import re
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from oddwood.sources.folders import Folder, TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(TemporaryFolder(spark, tempfile.gettempdir()).path)
    return sc.getCheckpointDir()


class Workspace:
    """A temporary subdirectory of the checkpoint directory for one job's intermediate tables.

    It is deleted when its `with` block exits, or otherwise when the application ends. A job must
    therefore not return a DataFrame that reads from a workspace it has already closed.
    """

    def __init__(self, spark: SparkSession):
        self._folder = TemporaryFolder(spark, get_checkpoint_dir(spark))

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the workspace and its tables."""
        self._folder.remove()

    def path(self, prefix: str) -> str:
        """Return a unique path within the workspace."""
        return f"{self._folder.path}/{prefix}-{uuid.uuid4().hex[:12]}"

    def stage(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize `df` as Parquet, enabling pruning and accurate size statistics downstream."""
        return write_table(df, self.path("stage"), *partition_by)

    def stage_and_sum(
        self, df: DataFrame, amount: Column
    ) -> tuple[DataFrame, int | float]:
        """Stage `df` and sum `amount` in the same pass. The sum is 0 for empty input."""
        observation = Observation()
        staged_df = self.stage(df.observe(observation, F.sum(amount).alias("total")))
        return staged_df, observation.get["total"] or 0


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory for data kept until the application ends."""
    return Workspace(spark).path(prefix)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df`, truncating its lineage. The cheapest way to reuse a small result."""
    spark = df.sparkSession
    checkpoint_uri = Folder(spark, get_checkpoint_dir(spark)).uri
    if not f"{spark.sparkContext.getCheckpointDir()}/".startswith(f"{checkpoint_uri}/"):
        spark.sparkContext.setCheckpointDir(checkpoint_uri)
    return df.checkpoint()


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write `df` as Parquet and read it back. `path` must not already exist."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize `df` like `checkpoint`, but as Parquet for pruning and accurate size stats."""
    return Workspace(df.sparkSession).stage(df, *partition_by)
