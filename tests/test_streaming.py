"""Test that each streaming job matches the equivalent batch result across restarts."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from oddwood.forest import ForestSettings, fit_forest, load_forest
from oddwood.operators import numeric_csv
from oddwood.operators.profiling import compute_feature_ranges
from oddwood.sources.stored import TransactionalTable
from oddwood.sources.tables import read_table
from oddwood.streaming import inbox
from oddwood.streaming.balances import BalancesJob
from oddwood.streaming.deliveries import CsvIngestJob, LabelSumsJob
from oddwood.streaming.feed import (
    CurrentScores,
    DailyAlerts,
    FeatureRangesJob,
    MessageScores,
)
from oddwood.streaming.refit import WeeklyRefitJob
from tests import odd_tables
from tests.brute_force import is_valid
from tests.comparison import assert_rows_equal


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def arrivals(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def replay(spark, odd_folder, arrivals, crash_before_commit):
    """Return a function that streams a table through a job in three batches.

    Rows arrive in random order by default. A crash can be injected in the second batch.
    """

    def run(job, table_name, crash_after=None, order_by=None):
        rows = pq.read_table(f"{odd_folder}/{table_name}.parquet")
        rows = rows.take(random.Random(0).sample(range(len(rows)), len(rows)))
        rows = rows.sort_by(order_by) if order_by else rows
        for batch_no in range(3):
            start = len(rows) * batch_no // 3
            end = len(rows) * (batch_no + 1) // 3
            duplicates = range(0, start, 5)
            pq.write_table(
                rows.take([*range(start, end), *duplicates]),
                arrivals / f"{batch_no}.parquet",
            )
            stream = inbox.read_table_stream(spark, str(arrivals), table_name)
            if batch_no == 1 and crash_after is not None:
                with crash_before_commit(crash_after):
                    job.catch_up(stream)
            job.catch_up(stream)
        return job.read()

    return run


@pytest.fixture(scope="module")
def forest(spark, odd_folder):
    return load_forest(spark, odd_folder)


@pytest.fixture
def messages(spark, odd_folder, forest):
    feed_df = read_table(spark, odd_folder, "application_feed")
    return feed_df.dropDuplicates(["message_id"]).withColumn("score", forest.score())


def write_input_files(arrivals, file_ids):
    for file_id in file_ids:
        lines = [
            f"{line}\n" for key, _, line in odd_tables.credit_lines() if key == file_id
        ]
        (arrivals / f"{file_id}.csv").write_text("".join(lines), "utf-8")


def remove_last_batch_commit(job_dir):
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    for commits_dir in job_dir.glob("progress/*/commits"):
        last_batch_id = max(int(entry.name) for entry in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_ingest_loads_each_line_exactly_once(
    spark, odd_folder, arrivals, tmp_path, folder
):
    job = CsvIngestJob(spark, folder)
    for file_ids in ([7, 2, 3], [1, 4, 5]):
        write_input_files(arrivals, file_ids)
        job.catch_up(inbox.read_line_stream(spark, str(arrivals), files_per_batch=2))
        remove_last_batch_commit(tmp_path / "job")
    lines_df = read_table(spark, odd_folder, "credit_lines").drop("line_no")
    classified_df = numeric_csv.classify_lines(lines_df)
    records = numeric_csv.records(classified_df).collect()
    assert_rows_equal(job.read(), [(*row[:3], *row.features) for row in records])
    assert_rows_equal(
        job.read_quarantine(), numeric_csv.get_rejected_lines(classified_df).collect()
    )


def test_label_sums_add_each_batch_exactly_once(
    spark, odd_folder, arrivals, tmp_path, folder
):
    job = LabelSumsJob(spark, folder, read_table(spark, odd_folder, "credit_files"))
    for file_ids in ([7, 2, 3], [1, 4, 5]):
        write_input_files(arrivals, file_ids)
        job.catch_up(inbox.read_label_stream(spark, str(arrivals), files_per_batch=2))
        remove_last_batch_commit(tmp_path / "job")
    assert_rows_equal(job.read(), [(0, 22, 21.0), (1, 12, 3.0), (None, 3, 3.0)])


def test_scores_each_message_exactly_once(spark, folder, forest, replay, messages):
    scores_df = replay(MessageScores(spark, folder, forest), "application_feed")
    assert sorted(scores_df.collect()) == sorted(
        messages.select(*scores_df.columns).collect()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_current_scores_keep_latest_message_per_application(
    spark, folder, forest, replay, messages
):
    current_df = replay(
        CurrentScores(spark, folder, forest), "application_feed", crash_after=0
    )
    sorted_rows = (
        messages.select(*current_df.columns).orderBy("sent_at", "message_id").collect()
    )
    assert_rows_equal(current_df, {row.app_id: row for row in sorted_rows}.values())


def test_late_messages_update_daily_aggregates(spark, folder, forest, replay, messages):
    daily_scores = defaultdict(list)
    for row in messages.collect():
        daily_scores[row.lender_id, row.sent_at.date()].append(row.score)
    expected = []
    for key, scores in daily_scores.items():
        valid_scores = [score for score in scores if score is not None]
        num_alerts = sum(score >= 0.6 for score in valid_scores)
        expected.append(
            (
                *key,
                len(scores),
                len(valid_scores),
                num_alerts,
                max(valid_scores, default=None),
            )
        )
    job = DailyAlerts(spark, folder, forest)
    assert_rows_equal(replay(job, "application_feed", crash_after=0), expected)


def test_feature_ranges(spark, folder, replay, messages):
    ranges_df = replay(
        FeatureRangesJob(spark, folder, 10), "application_feed", crash_after=0
    )
    assert_rows_equal(ranges_df, compute_feature_ranges(messages, 10).collect())


def test_late_postings_are_applied_in_sequence_order(spark, folder, replay):
    ledgers, expected = defaultdict(dict), []
    for account_id, seq_no, _, amount, _ in odd_tables.postings():
        ledgers[account_id][seq_no] = amount or 0
    for account_id, amounts in ledgers.items():
        balance = 0
        for seq_no in sorted(amounts):
            balance = max(0, balance + amounts[seq_no])
        expected.append((account_id, len(amounts), max(amounts), balance))
    assert_rows_equal(
        replay(BalancesJob(spark, folder), "postings", crash_after=1), expected
    )


def test_single_posting_batch_reads_and_writes_one_bucket_per_table(
    spark, folder, arrivals, tmp_path, monkeypatch
):
    def ingest_postings(count, seq_no):
        columns = ["id AS account_id", f"{seq_no}L AS seq_no", "5L AS amount_cents"]
        spark.range(count).selectExpr(*columns).write.mode("append").parquet(
            str(arrivals)
        )
        job.catch_up(inbox.read_table_stream(spark, str(arrivals), "postings"))
        return set(tmp_path.glob("job/*/data/*/_bucket=*"))

    def spy_scan(table, paths):
        paths = list(paths)
        scanned_buckets.update(
            (path.split("/")[-4], path.split("/")[-1]) for path in paths
        )
        return original_scan(table, paths)

    job = BalancesJob(spark, folder)
    scanned_buckets = set()
    original_scan = TransactionalTable._scan
    initial_buckets = ingest_postings(200, seq_no=1)
    monkeypatch.setattr(TransactionalTable, "_scan", spy_scan)
    written_buckets = ingest_postings(1, seq_no=2) - initial_buckets
    assert sorted(table for table, _ in scanned_buckets) == ["chapters", "pages"]
    assert (len(initial_buckets), len(written_buckets)) == (3 * 8, 3)
    assert_rows_equal(
        job.read().filter("account_id < 2"), [(0, 2, 2, 10), (1, 1, 1, 5)]
    )


@pytest.mark.parametrize(
    "order_by", ["received_at", None], ids=["in order", "with stragglers"]
)
def test_scores_each_week_with_previous_week_model(
    spark, folder, replay, messages, order_by
):
    settings = ForestSettings(10, num_trees=20)
    job = WeeklyRefitJob(spark, folder, settings)
    scores_df = replay(job, "application_feed", crash_after=3, order_by=order_by)

    ids_by_week = defaultdict(list)
    valid_counts = Counter()
    expected = []
    for row in messages.collect():
        week = row.received_at.date() - timedelta(row.received_at.weekday())
        ids_by_week[week].append(row.message_id)
        valid_counts[week] += is_valid(row.features)
    for week, ids in ids_by_week.items():
        prev_week, score = week - timedelta(7), F.lit(None)
        if valid_counts[prev_week] >= 3:
            train_df = messages.filter(F.col("message_id").isin(ids_by_week[prev_week]))
            score = fit_forest(train_df, ["message_id"], settings).score()
        week_df = messages.filter(F.col("message_id").isin(ids)).select(
            "message_id", score
        )
        expected += [
            (key, week, valid_counts[prev_week], value)
            for key, value in week_df.collect()
        ]

    assert_rows_equal(scores_df, expected)
    tree_counts_df = (
        job.read_models().filter("node_no = 1").groupBy("forest_name").count()
    )
    assert_rows_equal(
        tree_counts_df, [(str(week), 20) for week in sorted(ids_by_week)[:-1]]
    )
