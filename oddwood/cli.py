"""Run the batch jobs, streaming jobs and ready-made queries from the command line."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from oddwood import queries
from oddwood.forest import ForestSettings, load_forest
from oddwood.forest.settings import DEFAULT_NAME
from oddwood.jobs import anomalies, baseline, ingest, sql
from oddwood.plans.bounded import prepare_lookup_table
from oddwood.session import build_session
from oddwood.sources import csv_files
from oddwood.sources.tables import NUM_FEATURES, read_table
from oddwood.streaming import inbox
from oddwood.streaming.balances import BalancesJob
from oddwood.streaming.deliveries import CsvIngestJob, LabelSumsJob
from oddwood.streaming.feed import (
    CurrentScores,
    DailyAlerts,
    FeatureRangesJob,
    MessageScores,
)
from oddwood.streaming.job import StreamJob
from oddwood.streaming.refit import WeeklyRefitJob

_SCORING_STREAMS = {
    "scores": MessageScores,
    "current-scores": CurrentScores,
    "alerts": DailyAlerts,
}
_STREAMS = ("ingest", "label-sums", "balances", "ranges", "refit", *_SCORING_STREAMS)


def _anomalies(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit two trees on numeric CSV files of any width, and score every record."""
    return anomalies.find_anomalies_in_any_layout(spark, args.files)


def _classify(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a random forest on 80% of the records in CSV files and test it on the rest."""
    return baseline.evaluate_classifier(spark, args.files)


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a statement on CSV files as the table `credit`; by default, sum the labels."""
    if args.statement:
        return sql.run_statement(spark, args.files, args.statement)
    return sql.sum_labels(spark, args.files)


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Turn CSV files into a numeric table."""
    if not args.whole_files:
        return ingest.load_numeric(spark, args.files, args.table)
    lines = csv_files.read_numbered_lines(spark.read, args.files)
    return _with_file_paths(ingest.load_valid_files(lines, args.table), args.files)


def _quarantine(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the lines of CSV files that cannot be loaded, with their reasons."""
    lines = csv_files.read_numbered_lines(spark.read, args.files)
    return ingest.quarantine(_with_file_paths(lines, args.files), args.table)


def _with_file_paths(rows: DataFrame, files: str) -> DataFrame:
    return rows.join(
        prepare_lookup_table(csv_files.list_files(rows.sparkSession.read, files)),
        "file_id",
    )


def _fit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit and save a forest on a Parquet table with a `features` list, and score that table."""
    settings = ForestSettings(args.width, args.trees, args.sample_size, args.seed)
    rows = spark.read.parquet(args.rows)
    return anomalies.fit_save_score(rows, args.key, settings, args.model, args.table)


def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score CSV files with a saved forest."""
    return anomalies.score_files(spark, args.files, args.model, args.forest, args.table)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query on a folder of tables; `query --help` lists them."""
    return queries.by_name()[args.name](spark, args.tables)


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Process the files that arrive in an inbox, keeping results and progress in a folder."""
    job, arrivals = _build_stream_job(spark, args)
    if args.every:
        job.start(arrivals, args.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(arrivals)
    return job.read()


def _build_stream_job(
    spark: SparkSession, args: Namespace
) -> tuple[StreamJob, DataFrame]:
    if args.job == "ingest":
        return CsvIngestJob(spark, args.folder), inbox.read_line_stream(
            spark, args.inbox
        )
    if args.job == "label-sums":
        files = read_table(spark, args.tables, "credit_files")
        return LabelSumsJob(spark, args.folder, files), inbox.read_label_stream(
            spark, args.inbox
        )
    if args.job == "balances":
        return BalancesJob(spark, args.folder), inbox.read_table_stream(
            spark, args.inbox, "postings"
        )
    feed = inbox.read_table_stream(spark, args.inbox, "application_feed")
    if args.job == "ranges":
        return FeatureRangesJob(spark, args.folder, NUM_FEATURES), feed
    if args.job == "refit":
        return WeeklyRefitJob(spark, args.folder, ForestSettings(NUM_FEATURES)), feed
    forest = load_forest(spark, args.tables, args.forest)
    return _SCORING_STREAMS[args.job](spark, args.folder, forest), feed


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="oddwood", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *paths: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(run.__name__[1:], help=run.__doc__.replace("%", "%%"))
        for path in paths:
            sub.add_argument(path)
        sub.add_argument(
            "--output", help="write the result here as Parquet instead of showing it"
        )
        sub.set_defaults(run=run)
        return sub

    command(_anomalies, "files")
    command(_classify, "files")
    command(_sql, "files").add_argument("statement", nargs="?")
    load = command(_load, "files", "table")
    load.add_argument(
        "--whole-files", action="store_true", help="refuse files with any bad line"
    )
    command(_quarantine, "files", "table")

    fit = command(_fit, "rows", "model", "table")
    fit.add_argument(
        "--key", nargs="+", required=True, help="columns that tell rows apart"
    )
    fit.add_argument(
        "--width", type=int, default=NUM_FEATURES, help="the number of features"
    )
    fit.add_argument("--trees", type=int, default=ForestSettings.num_trees)
    fit.add_argument("--sample-size", type=int, default=ForestSettings.sample_size)
    fit.add_argument("--seed", type=int, default=ForestSettings.seed)
    command(_score, "files", "model", "table").add_argument(
        "--forest", default=DEFAULT_NAME
    )

    query, known = command(_query), queries.by_name()
    query.add_argument("name", choices=known, metavar="name")
    query.add_argument("tables")
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}: {known[name].__doc__.splitlines()[0]}" for name in known
    )

    stream = command(_stream)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument("inbox")
    stream.add_argument("folder")
    stream.add_argument(
        "--tables", default=".", help="where the forests and the delivery log are"
    )
    stream.add_argument("--forest", default=DEFAULT_NAME)
    stream.add_argument(
        "--every", help="keep running, with a batch every '1 minute' or so"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then show the start of its result or write all of it."""
    args = _build_parser().parse_args(argv)
    result = args.run(SparkSession.getActiveSession() or build_session(), args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=100)
