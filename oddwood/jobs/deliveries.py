"""Maintain the latest record per `row_ref` across late, duplicate and corrected deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddwood.operators import numeric_csv
from oddwood.operators.numeric_csv import CREDIT_LAYOUT, CsvLayout
from oddwood.plans.bounded import join_lookup
from oddwood.plans.scratch import checkpoint
from oddwood.sources.stored import KeyedTable


class RecordTable:
    """The latest version of each record, ordered by export time, then file id, then line number.

    `lines_df` has the columns `(file_id, line_no, line)`, and `files_df` is the delivery log with
    `exported_at` and `arrived_at`. A file that has no export time or is missing from the log is
    treated as the oldest.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: CsvLayout = CREDIT_LAYOUT
    ):
        self._layout = layout
        self._table = KeyedTable(
            spark,
            path,
            "row_ref STRING, exported_at TIMESTAMP_NTZ, file_id BIGINT, line_no BIGINT, "
            "label DOUBLE, features ARRAY<DOUBLE>",
            key=["row_ref"],
            version=["exported_at", "file_id", "line_no"],
        )

    def load(self, lines_df: DataFrame, files_df: DataFrame) -> None:
        """Upsert a batch's valid records. Batches may overlap, repeat or arrive out of order."""
        self._upsert(
            join_lookup(
                lines_df, files_df.select("file_id", "exported_at"), "file_id", "left"
            )
        )

    def catch_up(
        self, lines_df: DataFrame, files_df: DataFrame, period: str = "quarter"
    ) -> None:
        """Backfill all files in arrival order, with one batch per calendar `period`.

        Each batch is identified by a hash of its file metadata, so a rerun skips completed batches
        but reprocesses any period that has since received a new file.
        """
        deliveries_df = (
            lines_df.groupBy("file_id").count().join(files_df, "file_id", "left")
        )
        arrival_period = F.trunc(F.col("arrived_at").cast("date"), period).alias(
            "period"
        )
        manifest_df = checkpoint(
            deliveries_df.select("file_id", "count", "exported_at", arrival_period)
        )
        digest = F.hex(F.bit_xor(F.xxhash64("file_id", "count", "exported_at")))
        batches_df = manifest_df.groupBy("period").agg(
            digest, F.min("file_id"), F.max("file_id")
        )
        for period_start, batch_digest, min_file_id, max_file_id in batches_df.orderBy(
            F.asc_nulls_last("period")
        ).collect():
            batch_files_df = manifest_df.filter(
                F.col("period").eqNullSafe(period_start)
            ).select("file_id", "exported_at")
            # Redundant with the join, but this filter lets the scan skip data from other periods.
            pruned_df = lines_df.filter(
                F.col("file_id").between(min_file_id, max_file_id)
            )
            self._upsert(
                join_lookup(pruned_df, batch_files_df, "file_id"),
                f"{period_start}-{batch_digest}",
            )

    def read(self) -> DataFrame:
        """Return the current `row_ref`, `file_id`, `label` and feature columns of every record."""
        feature_cols = numeric_csv.feature_columns(self._layout.feature_names)
        return self._table.read().select("row_ref", "file_id", "label", *feature_cols)

    def _upsert(
        self, timestamped_lines_df: DataFrame, commit_name: str | None = None
    ) -> None:
        classified_df = numeric_csv.classify_lines(timestamped_lines_df, self._layout)
        self._table.upsert(numeric_csv.records(classified_df), commit_name)
