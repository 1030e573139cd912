"""Test that hot keys are distributed across tasks and that task retries do not change results."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from oddwood import hierarchies
from oddwood.forest import ForestSettings, fit_model, many
from oddwood.hierarchies import large_pools
from oddwood.hierarchies.folds import TreeRule, fold_upward
from oddwood.operators import ranking, roc, sequences
from oddwood.operators.overdrafts import decline_overdrafts
from oddwood.plans import bounded
from oddwood.plans.scratch import stage
from oddwood.sources import csv_files
from oddwood.sources.stored import TransactionalTable
from tests.comparison import assert_rows_equal
from tests.plans import LOW_SKEW_THRESHOLD_CONF, get_final_plan

OPERATORS = {
    "trim": lambda df: sequences.trim(df, "forest_name", "id", 3, 1),
    "drop while": lambda df: sequences.drop_while(
        df, "forest_name", "id", F.col("id") < 9
    ),
    "overdrafts": lambda df: decline_overdrafts(df, "forest_name", "id", "amount", 500),
    "roc curve": roc.roc_curve,
    "own forests": lambda df: many.fit_and_score_by_name(
        df, ["id"], ForestSettings(1, 2)
    ),
}


@pytest.fixture
def one_key(spark):
    return spark.range(20_000).selectExpr(
        "id",
        "'hot' AS forest_name",
        "id % 100 - 10 AS amount",
        "id % 2 AS label",
        "1 / (id + 1) AS score",
        "array(id / 7) AS features",
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_hot_key_is_distributed_across_partitions(
    one_key, configure, monkeypatch, name
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(many, "_VALUES_PER_SHARD", 500)
    monkeypatch.setattr(many, "_MAX_SHIPPED_FITTED_NODES", 0)
    partition_counts = (
        OPERATORS[name](one_key).groupBy(F.spark_partition_id()).count().collect()
    )
    sizes = [size for _, size in partition_counts]
    assert sum(sizes) > 19_990
    assert max(sizes) < sum(sizes) / 3


def test_small_forests_score_large_table_without_shuffle(one_key, monkeypatch):
    map_side_df = OPERATORS["own forests"](one_key)
    assert "Exchange" not in get_final_plan(map_side_df)
    monkeypatch.setattr(many, "_MAX_SHIPPED_FITTED_NODES", 0)
    assert_rows_equal(OPERATORS["own forests"](one_key), map_side_df.collect())


def test_high_fanout_parent_uses_skew_join(spark, configure, monkeypatch):
    configure(LOW_SKEW_THRESHOLD_CONF)
    plans = []

    def spy_stage(df):
        plans.append(get_final_plan(df))
        return stage(df)

    monkeypatch.setattr(large_pools, "stage", spy_stage)
    nodes_df = spark.range(20_000).selectExpr(
        "id AS node_id", "1 AS pool_id", "if(id > 0, 0L, NULL) AS parent_id"
    )
    assert (
        hierarchies.locate(nodes_df, max_small_pool=100).filter("level_no = 2").count()
        == 19_999
    )
    assert "skew=true" in plans[-1]


def test_salting_high_fanout_parent_preserves_fold_results(spark, monkeypatch):
    monkeypatch.setattr(bounded, "ROWS_PER_SALT", 50)
    nodes_df = spark.range(300).selectExpr(
        "id AS node_id",
        "1L AS pool_id",
        "if(id > 0, least(id - 1, 1), NULL) AS parent_id",
    )
    result_df = fold_upward(
        nodes_df, {"leaves": TreeRule(F.lit(1), F.sum)}, max_small_pool=100
    )
    expected = [(node, 298 if node < 2 else 1) for node in range(300)]
    assert_rows_equal(result_df.select("node_id", "leaves"), expected)


def test_salting_tied_scores_preserves_ranks(spark, monkeypatch):
    pairs_df = spark.range(300).selectExpr(
        "greatest(id, 199) / 2 AS x", "id / 3 AS y", "1L AS count"
    )
    unsalted_rows = ranking.with_ranks(pairs_df, "x", "y").collect()
    monkeypatch.setattr(bounded, "ROWS_PER_SALT", 50)
    salted_df = ranking.with_ranks(pairs_df, "x", "y")
    assert "_salt" in get_final_plan(salted_df)
    assert_rows_equal(salted_df, unsalted_rows)


def inject_task_failures(df):
    """Pass rows through unchanged, failing each task's first attempt after it emits all its rows."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("staged loss of a task")

    return df.mapInArrow(fail_once, df.schema)


def test_task_retries_do_not_change_fitted_model(one_key):
    settings = ForestSettings(1, num_trees=3)
    expected = fit_model(one_key, ["id"], settings).collect()
    assert_rows_equal(
        fit_model(inject_task_failures(one_key), ["id"], settings), expected
    )


def test_task_retries_do_not_change_line_numbers_or_written_rows(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    (tmp_path / "1.csv").write_text("".join(f"{n}\n" for n in range(1, 1000)))
    lines_df = inject_task_failures(
        csv_files.read_line_blocks(spark.read, str(tmp_path / "1.csv"))
    )
    table = TransactionalTable(
        spark, str(tmp_path / "table"), "line STRING, line_no BIGINT"
    )
    numbered_df = csv_files.number_in_file_order(
        csv_files.stage_in_file_order(lines_df), "line_no"
    )
    table.append(inject_task_failures(numbered_df), "load")
    assert_rows_equal(table.read(), [(str(n), n) for n in range(1, 1000)])
