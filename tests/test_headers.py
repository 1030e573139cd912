"""Tests for CSV edge cases in first lines, headers and field counts. All data is synthetic."""

import pytest

from oddwood import cli
from oddwood.jobs import anomalies, ingest, sql
from oddwood.operators.headers import deduplicate_names
from oddwood.sources.tables import FEATURE_NAMES
from oddwood.streaming import inbox
from oddwood.streaming.deliveries import LabelSumsJob
from tests.comparison import assert_rows_equal
from tests.odd_tables import HEADER, record
from tests.test_jobs import write_files

HEADER_EDGE_CASES = {
    "renamed": HEADER.replace("income", "salary"),
    "repeated": HEADER.replace("income", "AGE"),
    "short": ",SeriousDlqin2yrs,card_use",
    "note": "exported on Monday",
}


@pytest.fixture
def awkward_files(tmp_path):
    """Write irregular CSV files with six valid labels that sum to 4.

    The record on line 1 of file 4 is excluded because the first line is always skipped.
    """
    files = {
        1: [HEADER, record(1, "1") + ",x" * 300_000, record(2, "0")],
        2: ["", record(3, "1"), record(4, ' "1" ')],
        3: ["a note, with a comma", record('"5,a"', "0") + ',"y"' * 300_000],
        4: [record(6, "1"), "7,1"],
    }
    return write_files(tmp_path / "in", files)


def test_sql_skips_only_first_line_and_accepts_any_field_count(spark, awkward_files):
    assert_rows_equal(sql.sum_labels(spark, awkward_files), [(4.0, 6)])
    assert spark.table("credit").columns == ["_c0", *HEADER.split(",")[1:]]
    assert_rows_equal(
        sql.run_statement(spark, awkward_files), [(40, 5, 3), (None, 1, 1)]
    )


def test_streaming_matches_batch_on_irregular_files(spark, awkward_files, tmp_path):
    file_lenders_df = spark.createDataFrame(
        [(1, 10), (2, 20)], "file_id BIGINT, lender_id BIGINT"
    )
    job = LabelSumsJob(spark, str(tmp_path / "job"), file_lenders_df)
    job.catch_up(inbox.read_label_stream(spark, awkward_files))
    assert_rows_equal(job.read(), [(10, 2, 1.0), (20, 2, 2.0), (None, 2, 1.0)])


def test_parses_ages_and_labels_written_as_decimals(spark, tmp_path):
    lines = ["1,1.0,0,+41.0", "2,0e0,0,4.1e1", "3,+1,0,49.9", "4,1,0,NA"]
    lines += ["5,0.5,0,30", "6,0,0,1e30"]
    input_dir = write_files(
        tmp_path / "in", {1: [HEADER_EDGE_CASES["repeated"], *lines]}
    )
    assert_rows_equal(sql.run_statement(spark, input_dir), [(40, 3, 2), (None, 2, 1)])


@pytest.mark.parametrize("odd", HEADER_EDGE_CASES)
@pytest.mark.parametrize("sizes", [(1, 50), (50, 1)])
def test_header_selection_is_independent_of_file_size(
    spark, tmp_path, capsys, odd, sizes
):
    files = {
        1: [HEADER, *[record(1)] * sizes[0]],
        2: [HEADER_EDGE_CASES[odd], *[record(2)] * sizes[1]],
    }
    input_dir = write_files(tmp_path / "in", files)
    loaded_df = ingest.load_numeric(spark, input_dir, str(tmp_path / "out"))
    assert (loaded_df.columns, loaded_df.count()) == (["label", *FEATURE_NAMES], 51)
    assert sql.register_files(spark, input_dir).columns == [
        "_c0",
        *HEADER.split(",")[1:],
    ]
    num_warnings = capsys.readouterr().err.count(
        f"header, found 1 times: {HEADER_EDGE_CASES[odd]}"
    )
    assert num_warnings == (2 if odd in ("renamed", "repeated") else 0)


def test_load_resolves_column_name_collisions(spark, tmp_path):
    header = (
        HEADER_EDGE_CASES["repeated"]
        .replace("card_use", "Label")
        .replace("household", "")
    )
    input_dir = write_files(tmp_path / "in", {1: [header, record(1)]})
    columns = ingest.load_numeric(spark, input_dir, str(tmp_path / "out")).columns
    assert (columns[:3], columns[5], columns[-1]) == (
        ["label", "label0", "age1"],
        "age4",
        "_c9",
    )


def test_renames_empty_and_duplicate_column_names():
    assert deduplicate_names(["", "a,b", "x", "X", "x2"]) == [
        "_c0",
        "a,b",
        "x2_",
        "X3",
        "x2",
    ]


def test_cli_infers_layout_from_files(spark, tmp_path, capsys):
    header = "key, fraud ,score,a.b,Features"
    lines = [f"{n},{n % 2},{n % 7},NA,{n}" for n in range(300)]
    files = {
        1: [header, *lines[:100], header, "1,2,3"],
        2: [header, *lines[100:]],
        3: ["a,b,c"],
    }
    cli.main(
        [
            "anomalies",
            write_files(tmp_path / "in", files),
            "--output",
            f"{tmp_path}/out",
        ]
    )
    scored_df = spark.read.parquet(f"{tmp_path}/out").filter("score > 0")
    result_df = scored_df.select("row_ref", "label", "label_name", "n_features")
    assert_rows_equal(
        result_df, [(str(n), float(n % 2), "fraud", 3) for n in range(300)]
    )
    assert "2 bad lines, 3 headers" in capsys.readouterr().err


def test_layout_inference_fails_without_header(spark, tmp_path):
    with pytest.raises(ValueError, match="no file opens with a header"):
        anomalies.find_anomalies_in_any_layout(
            spark, write_files(tmp_path / "in", {1: ["1,0,5"]})
        )
