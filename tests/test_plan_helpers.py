from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from oddwood.plans import bounded, scratch
from oddwood.plans.bounded import (
    HotKeys,
    collect_if_small,
    join_lookup,
    prepare_lookup_table,
)
from oddwood.plans.segments import (
    SEGMENT_COLUMN,
    compute_segments,
    with_running_totals,
    so_far,
    whole,
)
from tests.comparison import assert_rows_equal
from tests.plans import LOW_SKEW_THRESHOLD_CONF, count_jobs, get_final_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with two-thirds null keys and increasing gaps in the sort column."""
    return spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, F.col("id") % 500).alias("key"),
        (F.col("id") * F.col("id") * F.col("id")).alias("order"),
    )


def test_hot_key_is_split_into_balanced_segments(skewed):
    segments = compute_segments(skewed, ["key"], ["order"])
    sizes = [
        size
        for _, size in segments.assign(skewed).groupBy(SEGMENT_COLUMN).count().collect()
    ]
    assert len(sizes) == segments.count >= 32
    assert max(sizes) < 2 * 30_000 / segments.count


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_match_native_window(skewed, keys):
    amount = F.col("order") % 7 - 3
    window = Window.partitionBy(*keys).orderBy("order")
    expected_df = skewed.select(
        "*", *(F.sum(amount).over(frame(window)) for frame in (so_far, whole))
    )
    result_df = with_running_totals(
        skewed, compute_segments(skewed, keys, ["order"]), {"amount": amount}
    )
    assert_rows_equal(result_df, expected_df.collect())


def test_collect_if_small_returns_all_rows_or_none(spark):
    assert collect_if_small(spark.range(5), 5).num_rows == 5
    assert collect_if_small(spark.range(6), 5) is None


@pytest.mark.parametrize(
    ("limit", "expected"), [(40_000, "BroadcastHashJoin"), (400, "skew=true")]
)
def test_hot_key_uses_broadcast_or_skew_join(
    skewed, configure, monkeypatch, limit, expected
):
    monkeypatch.setattr(bounded, "MAX_BROADCAST_BYTES", limit)
    configure(LOW_SKEW_THRESHOLD_CONF)
    df = skewed.fillna(-1)
    joined_df = df.join(prepare_lookup_table(df.groupBy("key").count()), "key")
    assert expected in get_final_plan(joined_df)


def test_salts_hot_key_when_lookup_is_too_large_to_broadcast(
    skewed, configure, monkeypatch
):
    monkeypatch.setattr(bounded, "MAX_BROADCAST_BYTES", 400)
    monkeypatch.setattr(bounded, "ROWS_PER_SALT", 200)
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    df = skewed.fillna(-1)
    counts_df = df.filter("key < 400").groupBy("key").count()
    joined_df = join_lookup(df, counts_df, "key", "left")
    assert_rows_equal(joined_df, df.join(counts_df, "key", "left").collect())
    partitions_df = (
        joined_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(count for _, count in partitions_df.collect()) < 30_000 / 4


def test_salts_hot_composite_key_containing_null(skewed, configure, monkeypatch):
    monkeypatch.setattr(bounded, "ROWS_PER_SALT", 200)
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    df = skewed.withColumns({"kind": F.lit("a"), "a.b": F.lit(0)})
    join_keys = ["kind", "key"]
    counts_df = df.groupBy(*join_keys).count()
    joined_df = HotKeys(df, join_keys).join(df, counts_df, "left")
    assert_rows_equal(joined_df, df.join(counts_df, join_keys, "left").collect())
    rows = joined_df.select(F.spark_partition_id().alias("task"), "count").collect()
    assert max(Counter(row.task for row in rows).values()) < 30_000 / 4


def test_skips_hot_key_detection_for_known_small_table(spark, skewed):
    assert count_jobs(spark, lambda: HotKeys(skewed, ["key"], max_rows=30_000)) == 0


@pytest.mark.parametrize("wide", ["repeat('x', 50000)", "array_repeat(1L, 10000)"])
def test_wide_rows_over_byte_limit_are_not_broadcast(
    spark, configure, monkeypatch, wide
):
    monkeypatch.setattr(bounded, "MAX_BROADCAST_BYTES", 100_000)
    configure(LOW_SKEW_THRESHOLD_CONF)
    lookup_df = prepare_lookup_table(
        spark.range(3).selectExpr("id", f"{wide} AS value")
    )
    assert "Broadcast" not in get_final_plan(spark.range(100).join(lookup_df, "id"))


def test_workspace_cleans_up_only_its_own_tables(spark):
    external_df = scratch.stage(spark.range(3))
    with scratch.Workspace(spark) as workspace:
        temp_df, total = workspace.stage_and_sum(spark.range(5), F.col("id"))
        files = [Path(urlparse(file).path) for file in temp_df.inputFiles()]
        assert total == 10 and all(file.exists() for file in files)
    assert not any(file.exists() for file in files) and external_df.count() == 3


def test_intermediate_results_use_session_checkpoint_dir(spark, tmp_path):
    configured_dir = spark.conf.get("spark.checkpoint.dir")
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    assert all(
        configured_dir in path for path in scratch.stage(spark.range(3)).inputFiles()
    )
    assert scratch.checkpoint(spark.range(3)).count() == 3
    assert configured_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
