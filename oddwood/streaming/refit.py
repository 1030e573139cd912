"""Retraining for drift: score each week's messages with a forest fitted on the previous week."""

import functools
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from oddwood.forest.many import score_by_name
from oddwood.forest.settings import MIN_TRAINING_ROWS, ForestSettings
from oddwood.forest.training import MODEL_SCHEMA, fit_model_per_name
from oddwood.functions.numbers import is_valid_vector
from oddwood.sources.stored import KeyedTable, TransactionalTable
from oddwood.streaming.job import StreamJob, deduplicate_messages

_WEEK = timedelta(days=7)
_MESSAGE_SCHEMA = "message_id BIGINT, week_start DATE, features ARRAY<DOUBLE>"


class WeeklyRefitJob(StreamJob):
    """Scores a feed that arrives approximately in `received_at` order.

    A week is closed once a message from a later week arrives. Its forest is then fitted and
    saved under the date of its Monday. If late data arrives for a closed week, that week is
    refitted and the next one rescored, so results never depend on micro-batch boundaries.
    """

    def __init__(self, spark: SparkSession, folder: str, settings: ForestSettings):
        super().__init__(spark, folder)
        self._settings = settings
        self._messages: dict[date, TransactionalTable] = {}
        self._sizes = TransactionalTable(
            spark, f"{folder}/sizes", "week_start DATE, num_rows BIGINT"
        )
        self._models = TransactionalTable(spark, f"{folder}/models", MODEL_SCHEMA)
        self._scores = KeyedTable(
            spark,
            f"{folder}/scores",
            "message_id BIGINT, week_start DATE, n_train BIGINT, score DOUBLE",
            key=["message_id"],
            version=["n_train"],
        )

    def read(self) -> DataFrame:
        return self._scores.read()

    def read_models(self) -> DataFrame:
        """Return the current forest for each closed week, as a model table."""
        return self._models.read().join(
            self._named_sizes(), ["forest_name", "num_rows"]
        )

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        week_start = F.trunc(F.col("received_at").cast("date"), "week").alias(
            "week_start"
        )
        messages = deduplicate_messages(
            stream.select("message_id", week_start, "features")
        )
        return {"scores": messages.writeStream.foreachBatch(self._process)}

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        commit_name = f"batch-{batch_id}"
        batch_df.persist()
        try:
            weeks = self._store(batch_df, commit_name)
            if weeks:
                self._fit_finished_weeks(commit_name)
                self._scores.upsert(self._score(batch_df, weeks), commit_name)
        finally:
            batch_df.unpersist()

    def _store(self, batch_df: DataFrame, commit_name: str) -> list[date]:
        """Store the messages, update weekly valid row counts, and return the batch's weeks."""
        valid_count = F.count_if(is_valid_vector(self._settings.num_features)).alias(
            "num_rows"
        )
        batch_counts = batch_df.groupBy("week_start").agg(valid_count).toArrow()
        all_counts = self._sizes.read().unionByName(
            self._spark.createDataFrame(batch_counts)
        )
        totals = all_counts.groupBy("week_start").agg(
            F.sum("num_rows").alias("num_rows")
        )
        weeks = batch_counts["week_start"].to_pylist()
        for week in weeks:
            self._messages_of(week).append(
                batch_df.filter(F.col("week_start") == week), commit_name
            )
        self._sizes.replace(totals, commit_name)
        return weeks

    def _fit_finished_weeks(self, commit_name: str) -> None:
        """Fit and save a forest for each closed week with no model for its current row count."""
        *closed_weeks, _ = sorted(self._sizes.read().collect())
        first_tree_roots = self._models.read().filter("tree_no = 0 AND node_no = 1")
        fitted_weeks = set(
            first_tree_roots.select(F.to_date("forest_name"), "num_rows").collect()
        )
        weeks_to_fit = [
            week
            for week, num_rows in set(closed_weeks) - fitted_weeks
            if num_rows >= MIN_TRAINING_ROWS
        ]
        if weeks_to_fit:
            train_df = self._stored(weeks_to_fit).withColumn(
                "forest_name", _name(F.col("week_start"))
            )
            models = fit_model_per_name(
                train_df, self._named_sizes(), ["message_id"], self._settings
            )
            self._models.append(models, commit_name)

    def _score(self, batch_df: DataFrame, weeks: list[date]) -> DataFrame:
        """Score the batch, and rescore every week whose scoring model the batch changed."""
        rescore_weeks = [week + _WEEK for week in weeks]
        messages = batch_df.filter(
            ~F.col("week_start").isin(rescore_weeks)
        ).unionByName(self._stored(rescore_weeks))
        keyed_df = messages.withColumn(
            "forest_name", _name(F.date_sub("week_start", _WEEK.days))
        )
        model_filter = F.col("forest_name").isin(
            [str(week - _WEEK) for week in weeks + rescore_weeks]
        )
        scored_df = score_by_name(
            keyed_df.join(self._named_sizes(), "forest_name", "left"),
            self.read_models().filter(model_filter),
            ["message_id"],
            self._settings.num_features,
            self._settings.profile,
        )
        n_train = F.coalesce("num_rows", F.lit(0)).alias("n_train")
        return scored_df.select("message_id", "week_start", n_train, "score")

    def _messages_of(self, week: date) -> TransactionalTable:
        """Return the message table for `week`. One table per week avoids scanning older weeks."""
        if week not in self._messages:
            path = f"{self._folder}/messages/{week}"
            self._messages[week] = TransactionalTable(
                self._spark, path, _MESSAGE_SCHEMA
            )
        return self._messages[week]

    def _stored(self, weeks: list[date]) -> DataFrame:
        return functools.reduce(
            DataFrame.union, (self._messages_of(week).read() for week in weeks)
        )

    def _named_sizes(self) -> DataFrame:
        """Return row counts by forest name. One row per week is small enough to broadcast."""
        forest_name = _name(F.col("week_start")).alias("forest_name")
        return F.broadcast(self._sizes.read().select(forest_name, "num_rows"))


def _name(week_start: Column) -> Column:
    return week_start.cast("string")
