"""Maintain the current score for each application by scoring incoming records incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddwood.forest import Forest
from oddwood.operators.ranking import get_latest_per_key
from oddwood.sources.stored import KeyedTable

_VERSION = ["sent_at", "message_id"]


class ScoreTable:
    """The score of the latest message per `app_id`, ordered by `sent_at`, then `message_id`."""

    def __init__(self, spark: SparkSession, path: str, forest: Forest):
        self._forest = forest
        self._table = KeyedTable(
            spark,
            path,
            "app_id BIGINT, sent_at TIMESTAMP_NTZ, message_id BIGINT, origin STRING, "
            "label DOUBLE, score DOUBLE",
            key=["app_id"],
            version=_VERSION,
        )

    def initialise(self, applications_df: DataFrame) -> None:
        """Score and store the existing applications. No-op if the table already has a commit."""
        if not self._table.is_new():
            return
        scored_df = applications_df.select(
            "app_id",
            F.lit("kept").alias("origin"),
            "label",
            self._forest.score().alias("score"),
        )
        self._table.replace(scored_df, "applications")

    def merge(self, feed_df: DataFrame) -> None:
        """Score and upsert each application's latest message if it is newer than the stored row."""
        messages_df = feed_df.select("app_id", *_VERSION, "label", "features")
        affected_df = self._table.read(matching=messages_df.select("app_id").distinct())
        stored_df = affected_df.select(
            "app_id", F.struct(*_VERSION).alias("stored"), "origin"
        )
        changes_df = (
            get_latest_per_key(messages_df, ["app_id"], _VERSION)
            .join(stored_df, "app_id", "left")
            .filter(F.col("stored").isNull() | (F.col("stored") < F.struct(*_VERSION)))
        )
        origin = F.when(F.col("origin") != "inserted", "updated").otherwise("inserted")
        scored_df = changes_df.withColumns(
            {"origin": origin, "score": self._forest.score()}
        )
        self._table.upsert(scored_df.drop("stored", "features"))

    def compact(self) -> None:
        """Write a snapshot, after which all earlier commits may be expired."""
        self._table.compact()

    def read(self) -> DataFrame:
        """Return `app_id`, `label`, `score` and `origin` ('kept', 'updated' or 'inserted')."""
        return self._table.read().drop(*_VERSION)
