"""Tests for reading directories of CSV files. All file contents are synthetic."""

import gzip

import pytest

from oddwood.sources import csv_files
from tests.comparison import assert_rows_equal

LINES_BY_FILE_ID = {
    7: [f"line {n}" if n % 5 else "" for n in range(1, 3000)],
    -2: ["b,a", "ヌ,\t"],
}


@pytest.fixture
def folder(tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    parts = {
        "7.part2": LINES_BY_FILE_ID[7][:1700],
        "7.part10": LINES_BY_FILE_ID[7][1700:],
        "-2": LINES_BY_FILE_ID[-2],
        "3": [],
    }
    for name, lines in parts.items():
        (tmp_path / f"{name}.csv").write_text(
            "".join(f"{line}\n" for line in lines), "utf-8"
        )
    return str(tmp_path)


def test_lines_are_numbered_across_blocks_and_parts(spark, folder):
    expected = [
        (file_id, n, line)
        for file_id, lines in LINES_BY_FILE_ID.items()
        for n, line in enumerate(lines, 1)
    ]
    assert_rows_equal(csv_files.read_numbered_lines(spark.read, folder), expected)


def test_header_is_first_line_of_first_part(spark, folder):
    assert_rows_equal(
        csv_files.read_headers(spark.read, folder), [(7, "line 1"), (-2, "b,a")]
    )


def test_arbitrary_file_names_get_distinct_ids(spark, tmp_path):
    (tmp_path / "march export.csv").write_text("a\n")
    (tmp_path / "april.txt").write_text("b\n")
    (tmp_path / "12.csv.gz").write_bytes(gzip.compress(b"c\n"))
    ids = {
        line: file_id
        for file_id, line in csv_files.read_lines(spark.read, str(tmp_path)).collect()
    }
    assert ids["c"] == 12
    assert len(set(ids.values())) == 3


def test_separates_only_first_line_of_each_part(spark, folder, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    first_lines = csv_files.read_first_lines(spark.read, folder)
    assert_rows_equal(first_lines, [("line 1",), ("line 1701",), ("b,a",)])
    expected = [
        (7, line) for line in LINES_BY_FILE_ID[7][1:1700] + LINES_BY_FILE_ID[7][1701:]
    ] + [(-2, "ヌ,\t")]
    lines = csv_files.read_lines_after_first(spark.read, folder)
    assert_rows_equal(lines, expected)
    assert_rows_equal(lines.filter("line = 'line 2'"), [(7, "line 2")])


def test_quoted_fields_are_parsed_by_position(spark, tmp_path):
    (tmp_path / "1.csv").write_text(',"a,b",x,X\n1,2\n1,"2,""3",4,5,6\n')
    assert_rows_equal(
        csv_files.to_fields(
            csv_files.read_lines_after_first(spark.read, str(tmp_path)), list("abcd")
        ),
        [("1", "2", None, None), ("1", '2,"3', "4", "5")],
    )


@pytest.mark.parametrize("open_cost", [None, "4m"])
def test_small_file_packing_respects_session_open_cost(
    spark, tmp_path, configure, open_cost
):
    conf_key = "spark.sql.files.openCostInBytes"
    configure({conf_key: open_cost} if open_cost else {})
    for file_id in range(640):
        (tmp_path / f"{file_id}.csv").write_text("first\nsecond\n")
    staged_df = csv_files.stage_in_file_order(
        csv_files.read_line_blocks(spark.read, str(tmp_path))
    )
    assert len(staged_df.inputFiles()) == (20 if open_cost else 8)
    assert spark.conf.get(conf_key, None) == open_cost
    lines = [("first", 1), ("second", 2)]
    expected = [(file_id, *line) for file_id in range(640) for line in lines]
    assert_rows_equal(csv_files.number_in_file_order(staged_df, "line_no"), expected)
