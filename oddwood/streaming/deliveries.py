"""Streaming jobs over a landing directory of credit CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from oddwood.functions.text import to_number
from oddwood.operators import numeric_csv
from oddwood.operators.numeric_csv import CREDIT_LAYOUT, CsvLayout
from oddwood.sources.stored import TransactionalTable
from oddwood.streaming.job import StreamJob


class CsvIngestJob(StreamJob):
    """Parses a stream of CSV lines, appending valid records and quarantining malformed lines.

    Both outputs are partitions of a single sink, so each line is parsed once and a micro-batch
    is committed to both atomically.
    """

    def __init__(
        self, spark: SparkSession, folder: str, layout: CsvLayout = CREDIT_LAYOUT
    ):
        super().__init__(spark, folder)
        self._layout = layout

    def read(self) -> DataFrame:
        numeric_ddl = ", ".join(
            f"`{name}` DOUBLE" for name in ("label", *self._layout.feature_names)
        )
        return self._read_part(
            "records", f"file_id BIGINT, row_ref STRING, {numeric_ddl}"
        )

    def read_quarantine(self) -> DataFrame:
        """Return the lines quarantined so far, with their rejection reasons."""
        schema = (
            "file_id BIGINT, line STRING, n_fields INT, reason STRING, bad_position INT"
        )
        return self._read_part("quarantine", schema)

    def _read_part(self, destination: str, schema: str) -> DataFrame:
        lines = self._read_appended("lines", f"{schema}, destination STRING")
        return lines.filter(F.col("destination") == destination).drop("destination")

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        is_record = F.col("kind") == numeric_csv.RECORD
        diagnostic_cols = numeric_csv.diagnostic_columns(self._layout) | {
            "line": F.col("line")
        }
        lines = (
            numeric_csv.classify_lines(stream, self._layout)
            .filter(is_record | (F.col("kind") == numeric_csv.BAD))
            .withColumns(numeric_csv.record_fields())
            .select(
                "file_id",
                "row_ref",
                "label",
                *numeric_csv.feature_columns(self._layout.feature_names),
                *(
                    F.when(~is_record, col).alias(name)
                    for name, col in diagnostic_cols.items()
                ),
                F.when(is_record, "records")
                .otherwise("quarantine")
                .alias("destination"),
            )
        )
        return {"lines": self._append_to("lines", lines).partitionBy("destination")}


class LabelSumsJob(StreamJob):
    """Maintains per-lender label sums over a stream of `(file_id, label)` with raw text labels.

    Each micro-batch is pre-aggregated by file before joining the delivery log `files`. The new
    totals replace the old in a commit named after the batch ID, so retries never double-count.
    """

    def __init__(self, spark: SparkSession, folder: str, files: DataFrame):
        super().__init__(spark, folder)
        self._senders = files.select("file_id", "lender_id")
        self._totals = TransactionalTable(
            spark,
            f"{folder}/totals",
            "lender_id BIGINT, n_summed BIGINT, label_sum DOUBLE",
        )

    def read(self) -> DataFrame:
        return self._totals.read()

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"totals": stream.writeStream.foreachBatch(self._add_batch)}

    def _add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        file_totals = (
            batch_df.withColumn("label", to_number(F.col("label")))
            .groupBy("file_id")
            .agg(F.count("label").alias("n_summed"), F.sum("label").alias("label_sum"))
            .filter(F.col("n_summed") > 0)
        )
        lender_totals = (
            file_totals.join(self._senders, "file_id", "left")
            .drop("file_id")
            .unionByName(self._totals.read())
            .groupBy("lender_id")
            .agg(
                F.sum("n_summed").alias("n_summed"),
                F.sum("label_sum").alias("label_sum"),
            )
        )
        self._totals.replace(lender_totals, f"batch-{batch_id}")
