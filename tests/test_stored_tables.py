import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from oddwood.sources import stored
from oddwood.sources.stored import KeyedTable, TransactionalTable
from tests.comparison import assert_rows_equal
from tests.plans import get_final_plan

SCHEMA = "key INT, version INT, value STRING"


def test_commits_are_idempotent(spark, tmp_path):
    table = TransactionalTable(spark, str(tmp_path), "id BIGINT")
    assert_rows_equal(table.read(), [])
    for commit_name in ("first", "second", "first"):
        table.append(spark.range(1), commit_name)
    snapshot_df = table.read()
    table.replace(spark.range(5, 6), "third")
    assert_rows_equal(snapshot_df, [(0,), (0,)])
    assert_rows_equal(
        TransactionalTable(spark, str(tmp_path), "id BIGINT").read(), [(5,)]
    )


def test_reader_sees_subsequent_commits(spark, tmp_path):
    reader, writer = (
        TransactionalTable(spark, str(tmp_path), "id BIGINT") for _ in range(2)
    )
    writer.append(spark.range(1), "first")
    assert reader.read().count() == 1
    writer.append(spark.range(2), "second")
    writer.append(spark.range(4), "third")
    assert reader.read().count() == 7


def test_failed_write_is_not_committed_and_can_be_retried(spark, tmp_path):
    table = TransactionalTable(spark, str(tmp_path), "id BIGINT")
    failing_df = spark.range(4).filter(F.assert_true(F.col("id") < 3).isNull())
    with pytest.raises(PySparkException):
        table.append(failing_df, "load")
    assert_rows_equal(table.read(), [])
    table.append(spark.range(2), "load")
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_rejects_path_traversal_in_commit_name(spark, tmp_path):
    with pytest.raises(ValueError):
        TransactionalTable(spark, str(tmp_path), "id BIGINT").append(
            spark.range(1), "../elsewhere"
        )


@pytest.mark.parametrize("compact_after", [2, 10])
def test_upsert_keeps_highest_version_regardless_of_arrival_order(
    spark, tmp_path, compact_after
):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], ["version"], compact_after
    )
    batches = [
        [(1, 5, None), (2, None, "only"), (None, 1, "old")],
        [(1, 4, "late"), (None, 2, "new"), (None, 2, "new")],
        [(1, None, "undated")],
    ]
    for rows in batches:
        table.upsert(spark.createDataFrame(rows, SCHEMA))
    assert_rows_equal(table.read(), [(1, 5, None), (2, None, "only"), (None, 2, "new")])
    assert_rows_equal(
        table.read(spark.createDataFrame([(1,), (1,)], "key INT")), [(1, 5, None)]
    )


def test_reads_compacted_table_without_shuffle(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], ["version"])
    table.upsert(spark.createDataFrame([(1, 1, "a"), (1, 2, "b")], SCHEMA))
    table.compact()
    assert_rows_equal(table.read(), [(1, 2, "b")])
    assert "Exchange" not in get_final_plan(table.read())


def test_rejects_conflicting_concurrent_write(spark, tmp_path, monkeypatch):
    slow_writer, fast_writer = (
        TransactionalTable(spark, str(tmp_path), "id BIGINT") for _ in range(2)
    )

    def inject_concurrent_commit(df, kind):
        fast_writer.append(spark.range(1), "quick")
        return df.write

    monkeypatch.setattr(slow_writer, "_writer", inject_concurrent_commit)
    with pytest.raises(RuntimeError, match="another writer"):
        slow_writer.append(spark.range(5), "slow")
    assert_rows_equal(slow_writer.read(), [(0,)])


def test_small_upserts_write_one_bucket_without_rewriting_base_files(spark, tmp_path):
    def create_df(count, version):
        columns = [
            "int(id) AS key",
            f"{version} AS version",
            "md5(string(id)) AS value",
        ]
        return spark.range(count).selectExpr(*columns)

    def open_table():
        return KeyedTable(
            spark, str(tmp_path), SCHEMA, ["key"], ["version"], compact_after=3
        )

    def get_buckets(files):
        return {re.search("_bucket=[^/]+", str(file))[0] for file in files}

    table = open_table()
    table.replace(create_df(40_000, 0), "start")
    base_files = set(tmp_path.rglob("*.parquet"))
    for version in range(1, 5):
        table.upsert(create_df(1, version))
    lookup_df = table.read(matching=spark.range(1).toDF("key"))
    assert_rows_equal(lookup_df.drop("value"), [(0, 4)])
    (updated_bucket,) = get_buckets(set(tmp_path.rglob("*.parquet")) - base_files)
    assert get_buckets(lookup_df.inputFiles()) == {updated_bucket}
    assert len(open_table().read().inputFiles()) == len(base_files) + 1

    table.upsert(create_df(20_000, 2))
    active_paths = "".join(open_table().read().inputFiles())
    assert get_buckets(
        file for file in base_files if str(file) not in active_paths
    ) == {updated_bucket}
    assert_rows_equal(
        open_table().read().groupBy("version").count(),
        [(0, 20_000), (2, 19_999), (4, 1)],
    )


def test_compacts_all_eligible_buckets_in_one_write(spark, tmp_path):
    def create_df(keys, version):
        return keys.selectExpr(
            "key", f"{version} AS version", "md5(string(key)) AS value"
        )

    def open_table():
        return KeyedTable(
            spark, str(tmp_path), SCHEMA, ["key"], ["version"], 3, first_buckets=2
        )

    keys = spark.range(10_000).selectExpr("int(id) AS key")
    changed = keys.filter("pmod(xxhash64(key), 2) = 0 OR key < 20")
    open_table().replace(create_df(keys, 0), "start")
    base_files = set(open_table().read().inputFiles())
    for version in (2, 1):
        open_table().upsert(create_df(changed, version))

    assert len(list(tmp_path.glob("commits/[0-9]*"))) == 4
    active_files = set(open_table().read().inputFiles())
    assert len(active_files) == 3 and len(active_files & base_files) == 1
    assert_rows_equal(
        open_table().read(),
        create_df(changed, 2).union(create_df(keys.subtract(changed), 0)).collect(),
    )


def test_bucket_count_grows_with_table_size_even_after_crash(
    spark, tmp_path, monkeypatch, crash_before_commit
):
    monkeypatch.setattr(stored, "MAX_BUCKET_BYTES", 20_000)
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], ["version"], first_buckets=1
    )
    large_df = spark.range(1000).selectExpr(
        "int(id) AS key", "1 AS version", "md5(string(id)) value"
    )
    with crash_before_commit(1):
        table.upsert(large_df)
    for version in (2, 3):
        table.upsert(spark.createDataFrame([(7, version, "new")], SCHEMA))
    assert all("-of-4/" in file for file in table.read().inputFiles())
    assert table.read().count() == 1000
    assert_rows_equal(
        table.read(matching=spark.range(7, 8).toDF("key")), [(7, 3, "new")]
    )
