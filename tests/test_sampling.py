import itertools
import statistics
from collections import Counter, defaultdict
from math import sqrt

import pytest
from pyspark.sql import functions as F

from oddwood.forest import ForestSettings
from oddwood.forest.samples import tree_samples
from oddwood.operators.sampling import bernoulli_sample, assign_split
from oddwood.queries import applications, fitting
from oddwood.sources.tables import read_table
from tests import brute_force


def get_group_keys(row):
    return [
        "all",
        ("lender", row.lender_id),
        ("label", str(row.label)),
        ("id", row.app_id % 7),
    ]


def assert_proportional_sample(rows, sampled_ids, fraction, tolerance):
    group_sizes = Counter(key for row in rows for key in get_group_keys(row))
    sample_sizes = Counter(
        key for row in rows if row.app_id in sampled_ids for key in get_group_keys(row)
    )
    for key, size in group_sizes.items():
        assert abs(sample_sizes[key] - fraction * size) <= tolerance(size)


def test_sample_is_proportional_across_groups(spark, any_folder):
    rows = read_table(spark, any_folder, "applications").collect()
    sampled_ids = [
        row.app_id for row in applications.bernoulli_sample(spark, any_folder).collect()
    ]
    assert len(sampled_ids) == len(set(sampled_ids))
    assert_proportional_sample(
        rows, set(sampled_ids), 0.1, lambda size: 1.5 * sqrt(size) + 3
    )


def test_split_covers_all_rows_and_is_proportional_across_groups(spark, any_folder):
    rows = read_table(spark, any_folder, "applications").collect()
    split_rows = applications.train_test_split(spark, any_folder).collect()
    assert sorted(row.app_id for row in split_rows) == sorted(
        row.app_id for row in rows
    )
    assert {row.subset for row in split_rows} == {"train", "test"}
    train_ids = {row.app_id for row in split_rows if row.subset == "train"}
    assert_proportional_sample(rows, train_ids, 0.8, lambda size: 2 * sqrt(size) + 2)


def test_sampling_depends_on_seed_and_operation_but_not_partitioning(spark):
    df = spark.range(20_000)
    sampled_rows = set(bernoulli_sample(df, ["id"], 0.5).collect())
    assert sampled_rows == set(
        bernoulli_sample(df.repartition(3), ["id"], 0.5).collect()
    )
    reseeded_df = bernoulli_sample(df, ["id"], 0.5, seed=1338)
    train_df = df.filter(assign_split(["id"], 0.5) == "train")
    for other_df in (reseeded_df, train_df):
        assert len(sampled_rows & set(other_df.collect())) == pytest.approx(
            5000, abs=300
        )


def test_rejects_out_of_range_sample_fraction(spark):
    with pytest.raises(ValueError):
        bernoulli_sample(spark.range(1), ["id"], 1.5)


def group_samples_by_tree(pairs):
    samples = defaultdict(set)
    for tree_no, key in pairs:
        samples[tree_no].add(key)
    assert sum(map(len, samples.values())) == len(pairs)
    assert set(samples) == set(range(100))
    return samples


@pytest.mark.parametrize("size", [1000, 300_000])
def test_trees_draw_independent_samples(spark, size):
    df = spark.range(size).withColumn("features", F.array(F.lit(1.0)))
    pairs = tree_samples(df, ["id"], ForestSettings(1)).collect()
    samples = group_samples_by_tree(pairs).values()
    assert all(160 <= len(sample) <= 360 for sample in samples)
    assert len(pairs) / 100 == pytest.approx(256, abs=10)
    assert 0.47 < statistics.mean(key < size / 2 for _, key in pairs) < 0.53
    overlap_sizes = [
        len(first & second) for first, second in itertools.combinations(samples, 2)
    ]
    assert statistics.mean(overlap_sizes) == pytest.approx(256**2 / size, rel=0.15)


def test_every_tree_samples_all_valid_rows_of_small_table(spark, odd_folder):
    rows = read_table(spark, odd_folder, "applications").collect()
    valid_ids = {row.app_id for row in rows if brute_force.is_valid(row.features)}
    samples = group_samples_by_tree(
        fitting.iforest_tree_samples(spark, odd_folder).collect()
    )
    assert all(sample == valid_ids for sample in samples.values())
