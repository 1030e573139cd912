"""Streaming jobs over the application feed, which has late, duplicate and out-of-order messages.

No job uses a watermark, because that would drop late messages. Running counts increase
monotonically, so they serve as row versions and make upserting a batch idempotent.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from oddwood.forest import Forest
from oddwood.forest.monitoring import is_alert
from oddwood.functions.isolation import anomaly_score
from oddwood.operators.profiling import compute_feature_ranges
from oddwood.operators.ranking import get_latest_per_key
from oddwood.sources.stored import KeyedTable
from oddwood.streaming.job import StreamJob, deduplicate_messages, thin_out_replays


def _upsert_changes(aggregated_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    writer = aggregated_df.writeStream.outputMode("update")
    return writer.foreachBatch(lambda batch_df, _: table.upsert(batch_df))


def _deduplicate_and_score(messages: DataFrame, forest: Forest) -> DataFrame:
    """Like `deduplicate_messages`, but replace `features` with `score` in the same Python pass."""
    compute_mean_paths = forest.mean_path_function()

    def deduplicate_and_add_mean_path(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in thin_out_replays(batches):
            mean_paths = compute_mean_paths(batch["features"])
            yield batch.drop_columns("features").append_column("mean_path", mean_paths)

    schema = (
        messages.drop("features")
        .withColumn("mean_path", F.lit(None).cast("double"))
        .schema
    )
    return (
        messages.withColumn("features", F.when(forest.accepts(), F.col("features")))
        .mapInArrow(deduplicate_and_add_mean_path, schema)
        .withColumn("score", anomaly_score(F.col("mean_path"), forest.typical_path))
        .drop("mean_path")
        .dropDuplicates(["message_id"])
    )


class MessageScores(StreamJob):
    """Appends one score per message. Messages with invalid features get a null score."""

    def __init__(self, spark: SparkSession, folder: str, forest: Forest):
        super().__init__(spark, folder)
        self._forest = forest

    def read(self) -> DataFrame:
        schema = "message_id BIGINT, app_id BIGINT, sent_at TIMESTAMP_NTZ, score DOUBLE"
        return self._read_appended("scores", schema)

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        messages = stream.select("message_id", "app_id", "sent_at", "features")
        return {
            "scores": self._append_to(
                "scores", _deduplicate_and_score(messages, self._forest)
            )
        }


class CurrentScores(StreamJob):
    """Maintains the score of each application's latest message, without streaming state."""

    _VERSION = ("sent_at", "message_id")

    def __init__(self, spark: SparkSession, folder: str, forest: Forest):
        super().__init__(spark, folder)
        self._forest = forest
        self._scores = KeyedTable(
            spark,
            f"{folder}/scores",
            "app_id BIGINT, message_id BIGINT, sent_at TIMESTAMP_NTZ, label DOUBLE, score DOUBLE",
            key=["app_id"],
            version=self._VERSION,
        )

    def read(self) -> DataFrame:
        return self._scores.read()

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        messages = stream.select("app_id", *self._VERSION, "label", "features")
        return {"scores": messages.writeStream.foreachBatch(self._upsert_batch)}

    def _upsert_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_df = get_latest_per_key(batch_df, ["app_id"], self._VERSION)
        scores = latest_df.withColumn("score", self._forest.score()).drop("features")
        self._scores.upsert(scores, f"batch-{batch_id}")


class DailyAlerts(StreamJob):
    """Counts messages and alerts per lender and sent date, updating past dates for late data."""

    def __init__(self, spark: SparkSession, folder: str, forest: Forest):
        super().__init__(spark, folder)
        self._forest = forest
        self._days = KeyedTable(
            spark,
            f"{folder}/days",
            "lender_id BIGINT, sent_day DATE, n_messages BIGINT, n_scored BIGINT, "
            "n_alerts BIGINT, max_score DOUBLE",
            key=["lender_id", "sent_day"],
            version=["n_messages"],
            first_buckets=1,
        )

    def read(self) -> DataFrame:
        return self._days.read()

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        sent_day = F.col("sent_at").cast("date").alias("sent_day")
        messages = stream.select("message_id", "lender_id", sent_day, "features")
        daily_stats = (
            _deduplicate_and_score(messages, self._forest)
            .groupBy("lender_id", "sent_day")
            .agg(
                F.count("*").alias("n_messages"),
                F.count("score").alias("n_scored"),
                F.count_if(is_alert()).alias("n_alerts"),
                F.max("score").alias("max_score"),
            )
        )
        return {"days": _upsert_changes(daily_stats, self._days)}


class FeatureRangesJob(StreamJob):
    """Maintains each feature's count, range and mean over all valid messages."""

    def __init__(self, spark: SparkSession, folder: str, num_features: int):
        super().__init__(spark, folder)
        self._num_features = num_features
        self._ranges = KeyedTable(
            spark,
            f"{folder}/ranges",
            "feature_no INT, n_rows BIGINT, n_missing BIGINT, col_min DOUBLE, col_max DOUBLE, "
            "col_mean DOUBLE",
            key=["feature_no"],
            version=["n_rows"],
            first_buckets=1,
        )

    def read(self) -> DataFrame:
        return self._ranges.read()

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        messages = deduplicate_messages(stream.select("message_id", "features"))
        ranges = compute_feature_ranges(messages, self._num_features)
        return {"ranges": _upsert_changes(ranges, self._ranges)}
