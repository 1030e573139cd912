"""Integration tests for batch jobs, using files of synthetic records and malformed lines."""

from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from oddwood import cli
from oddwood.classifier import ClassifierSettings
from oddwood.forest import ForestSettings, fit_forest, load_forest, model
from oddwood.jobs import anomalies, baseline, ingest, sql
from oddwood.jobs.deliveries import RecordTable
from oddwood.jobs.rescoring import ScoreTable
from oddwood.operators import headed_csv
from oddwood.operators.numeric_csv import CsvLayout
from oddwood.plans import bounded
from oddwood.queries import credit_lines, scoring
from oddwood.sources.folders import Folder
from oddwood.sources.tables import read_table
from tests import brute_force, odd_tables
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.odd_tables import HEADER, record
from tests.plans import LOW_SKEW_THRESHOLD_CONF, get_final_plan

SMALL_LAYOUT = CsvLayout("SeriousDlqin2yrs", ("first", "second"))
SMALL_FILE = """\
,SeriousDlqin2yrs,DNA,income
1,1, 0.5 ,9000
2,0,0.25,NA
,SeriousDlqin2yrs,DNA,income
3,0,0.75,\tNA

4,1,2.0,100
"5,a","1",abc
"""


def write_files(directory, files):
    directory.mkdir()
    for name, lines in files.items():
        (directory / f"{name}.csv").write_text(
            "".join(f"{line}\n" for line in lines), "utf-8"
        )
    return str(directory)


@pytest.fixture
def small_folder(tmp_path):
    return write_files(tmp_path / "in", {"training": SMALL_FILE.splitlines()})


def test_load_numeric(spark, small_folder, tmp_path, capsys):
    output_dir = str(tmp_path / "out")
    loaded_df = ingest.load_numeric(spark, small_folder, output_dir, SMALL_LAYOUT)
    assert loaded_df.columns == ["label", "dna", "income"]
    expected = [
        (1.0, 0.5, 9000.0),
        (0.0, 0.25, -1.0),
        (0.0, 0.75, -1.0),
        (1.0, 2.0, 100.0),
    ]
    assert_rows_equal(spark.read.parquet(output_dir), expected)
    report = "Accepted 4 lines. Not accepted: 1 bad lines, 2 headers and 1 blank lines."
    assert report in capsys.readouterr().err
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        ingest.load_numeric(spark, small_folder, output_dir, SMALL_LAYOUT)


def test_sum_labels_parses_quoted_values_and_skips_non_numeric(
    spark, small_folder, capsys
):
    assert_rows_equal(sql.sum_labels(spark, small_folder, SMALL_LAYOUT), [(3.0, 5)])
    assert "DNA: string" in capsys.readouterr().err
    statement = "SELECT sum(try_cast(income AS DOUBLE)) FROM credit"
    assert_rows_equal(
        sql.run_statement(spark, small_folder, statement, SMALL_LAYOUT), [(9100.0,)]
    )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    files = {
        1: ["a,b", '1,"x, ""y"""', "a,b", "", "2"],
        2: ["b,A,b", "3,4, NA ,5", ",,"],
    }
    input_dir = write_files(tmp_path / "in", files)
    assert_rows_equal(
        ingest.read_mixed_layouts(spark, input_dir, {"one": "a", "two": "b"}),
        [(1, "1", 'x, "y"'), (1, "2", None), (2, None, "NA"), (2, None, None)],
    )


def test_oversized_file_triggers_skew_join(spark, configure, monkeypatch):
    monkeypatch.setattr(bounded, "MAX_BROADCAST_BYTES", 400)
    configure(LOW_SKEW_THRESHOLD_CONF)
    lines_df = spark.range(30_000).selectExpr(
        "if(id < 300, id % 30, 0) AS file_id",
        "id DIV 30 + 1 AS line_no",
        "md5(string(id)) AS line",
    )
    fields_df = headed_csv.pick_fields(
        lines_df, headed_csv.extract_headers(lines_df), {"first": 0}
    )
    assert "skew=true" in get_final_plan(fields_df)


def generate_csv_files(label_fn):
    """Generate 900 records across three files, including 300 identical records and one outlier."""
    lines = [record(n, label_fn(n), str(1000 + 7 * n)) for n in range(599)]
    lines += [record("copy", label_fn(0))] * 300 + ["far,0" + ",9e6" * 10]
    return {file_id: [HEADER, *lines[file_id::3], "junk"] for file_id in range(3)}


def test_anomaly_job(spark, tmp_path, capsys, configure):
    input_dir = write_files(tmp_path / "in", generate_csv_files(lambda n: n % 2))
    scored_df = anomalies.find_anomalies(spark, input_dir)
    rows = scored_df.collect()
    report = capsys.readouterr().err
    for fragment in (
        "Accepted 900",
        "3 bad lines",
        "financed_lines",
        "left_size",
        "First scores",
    ):
        assert fragment in report
    assert len(rows) == 900
    assert len({row[3:] for row in rows if row.row_ref == "copy"}) == 1
    expected_depth = brute_force.integer_leaf_adjustment(900)
    for row in rows:
        assert row.score == pytest.approx(
            2 ** (-(row.path_0 + row.path_1) / 2 / expected_depth)
        )

    configure({"spark.sql.files.maxPartitionBytes": "3k"})
    relabelled_dir = write_files(
        tmp_path / "relabelled", generate_csv_files(lambda n: "NA")
    )
    rescored_df = anomalies.find_anomalies(spark, relabelled_dir)
    assert_rows_equal(rescored_df.drop("label"), scored_df.drop("label").collect())


def test_classifier_job(spark, tmp_path):
    files = generate_csv_files(lambda n: "NA" if n == 0 else int(n > 400))
    input_dir = write_files(tmp_path / "in", files)
    result = baseline.evaluate_classifier(
        spark, input_dir, settings=ClassifierSettings(30)
    ).first()
    assert (result.n_rows, result.n_positive) == (599, 198)
    assert result.n_train + result.tp + result.fp + result.tn + result.fn == 599
    assert result.n_train == pytest.approx(0.8 * 599, abs=49)
    recalls = result.tp / (result.tp + result.fn), result.tn / (result.tn + result.fp)
    assert result.auc == pytest.approx(sum(recalls) / 2)


def test_file_scores_match_dataframe_scores(spark, tables, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {4: [HEADER, record("a", "1", "NA"), "junk"]}
    )
    scores_df = anomalies.score_files(
        spark, input_dir, tables, "main", str(tmp_path / "out")
    )
    df = spark.createDataFrame(
        [(odd_tables.features_with_value(4, -1.0),)], "features ARRAY<DOUBLE>"
    )
    (expected_score,) = df.select(load_forest(spark, tables).score()).first()
    assert_rows_equal(scores_df, [(4, "a", 1.0, expected_score)])


def test_delivery_load_resumes_after_crash_and_ingests_late_files(
    spark, odd_folder, tmp_path, crash_before_commit
):
    lines_df = read_table(spark, odd_folder, "credit_lines")
    files_df = read_table(spark, odd_folder, "credit_files")
    table = RecordTable(spark, str(tmp_path))
    commits_dir = Folder(spark, f"{tmp_path}/commits")
    with crash_before_commit(2):
        table.catch_up(lines_df.filter("file_id <> 2"), files_df)
    assert len(commits_dir.names()) == 2
    for _ in range(2):
        table.catch_up(lines_df, files_df)
        assert len(commits_dir.names()) == 6
    table.load(lines_df.filter("file_id = 2"), files_df)
    assert_matches_sql(table.read(), credit_lines.CURRENT_RECORDS_SQL, odd_folder)


def test_merge_is_incremental_crash_safe_and_idempotent(
    spark, odd_folder, tmp_path, crash_before_commit
):
    feed_df = read_table(spark, odd_folder, "application_feed")
    table = ScoreTable(spark, str(tmp_path), load_forest(spark, odd_folder))
    table.initialise(read_table(spark, odd_folder, "applications"))
    table.merge(feed_df.filter(feed_df.received_at > datetime(2025, 1, 10)))
    with crash_before_commit(0):
        table.merge(feed_df)
    table.initialise(read_table(spark, odd_folder, "applications"))
    table.merge(feed_df)

    def count_written_rows():
        return spark.read.parquet(f"{tmp_path}/data", recursiveFileLookup=True).count()

    count_before = count_written_rows()
    table.merge(feed_df)
    assert count_written_rows() == count_before
    assert_matches_sql(table.read(), scoring.MERGED_SCORES_SQL, odd_folder)


def test_reinitialising_after_commit_expiry_preserves_merges(
    spark, odd_folder, tmp_path
):
    forest = load_forest(spark, odd_folder)
    df = read_table(spark, odd_folder, "applications")
    table = ScoreTable(spark, str(tmp_path), forest)
    table.initialise(df)
    table.merge(read_table(spark, odd_folder, "application_feed"))
    table.compact()
    for commit_marker in sorted(tmp_path.glob("commits/[0-9]*"))[:-1]:
        commit_marker.unlink()
    reopened = ScoreTable(spark, str(tmp_path), forest)
    reopened.initialise(df)
    assert_matches_sql(reopened.read(), scoring.MERGED_SCORES_SQL, odd_folder)


def test_fit_save_score_handles_forest_too_large_to_broadcast(
    spark, odd_folder, tmp_path, monkeypatch
):
    df = read_table(spark, odd_folder, "applications")
    settings = ForestSettings(10, num_trees=10)

    def run_job(run_name):
        paths = f"{tmp_path}/{run_name}/model", f"{tmp_path}/{run_name}/scores"
        return anomalies.fit_save_score(df, ["app_id"], settings, *paths)

    expected = run_job("shipped").collect()
    monkeypatch.setattr(model, "MAX_SHIPPED_NODES", 20)
    assert_rows_equal(run_job("shuffled"), expected)
    with pytest.raises(model.ForestTooLarge, match="could grow"):
        fit_forest(
            df, ["app_id"], ForestSettings(10, num_trees=500, sample_size=16_384)
        )


def test_cli_commands(spark, odd_folder, tmp_path, capsys):
    input_dir = write_files(
        tmp_path / "in", {1: [HEADER, record("first")], 2: [HEADER, "junk"]}
    )
    model_dir = f"{tmp_path}/model"
    source = f"{odd_folder}/applications.parquet"
    cli.main(
        [
            "fit",
            source,
            model_dir,
            f"{tmp_path}/fitted",
            "--key",
            "app_id",
            "--trees",
            "3",
        ]
    )
    assert load_forest(spark, model_dir).num_trees == 3
    cli.main(["score", input_dir, model_dir, f"{tmp_path}/scores"])
    assert "first" in capsys.readouterr().out
    cli.main(
        [
            "load",
            input_dir,
            f"{tmp_path}/loaded",
            "--whole-files",
            "--output",
            f"{tmp_path}/log",
        ]
    )
    status_df = spark.read.parquet(f"{tmp_path}/log")
    expected = [(1, "loaded", 1, 0, None, 1), (2, "refused", 1, 1, 2, 0)]
    assert_rows_equal(
        status_df, [(*row, f"file:{input_dir}/{row[0]}.csv") for row in expected]
    )
    cli.main(["query", "hard_class_auc", odd_folder])
    assert "auc" in capsys.readouterr().out
