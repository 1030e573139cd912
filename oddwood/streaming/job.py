"""Base class and helpers for streaming jobs: storage locations, triggers and deduplication."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Lateness is unbounded, so state can never expire. RocksDB keeps it off the executor heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class StreamJob(ABC):
    """A streaming job that stores its results and checkpoints under `folder`.

    A job started on a previously used folder resumes from the last checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the results committed so far."""

    @abstractmethod
    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by output name."""

    def start(
        self, stream: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries, triggered every `interval` (e.g. '1 minute') or by `availableNow`."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint_dir = f"{self._folder}/progress"
        with _apply_default_conf(self._spark, _STATE_STORE_CONF):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{checkpoint_dir}/{name}"
                )
                for name, writer in self._writers(stream).items()
            ]

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        # By default, Spark launches one listing task per file for a large batch.
        num_cores = self._spark.sparkContext.defaultParallelism
        with _apply_default_conf(
            self._spark, {_LISTING_PARALLELISM_KEY: str(num_cores)}
        ):
            queries = self.start(stream)
            try:
                for query in queries:
                    query.awaitTermination()
            finally:
                for query in queries:
                    query.stop()

    def _append_to(self, name: str, df: DataFrame) -> DataStreamWriter:
        """Return a writer for Spark's Parquet sink, whose commit log makes it exactly-once."""
        return df.writeStream.format("parquet").option("path", f"{self._folder}/{name}")

    def _read_appended(self, name: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(f"{self._folder}/{name}")


@contextmanager
def _apply_default_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` not already set. Queries keep the conf they started with."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by `message_id`, no matter how late the duplicates arrive."""
    return messages.mapInArrow(thin_out_replays, messages.schema).dropDuplicates(
        ["message_id"]
    )


def thin_out_replays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by `message_id`.

    Streaming deduplication has no map-side step. Without this one, a heavily duplicated message
    would cause skew, with every copy shuffled to the task that holds its state.
    """
    for batch in batches:
        _, first_indices = np.unique(batch["message_id"].to_numpy(), return_index=True)
        yield batch.take(first_indices)
