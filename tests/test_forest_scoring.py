from math import inf, nan

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from oddwood.forest import STANDARD, WHOLE_NUMBER, Forest, many, model, routing
from oddwood.forest.explain import fitted_split_report
from oddwood.forest.storage import load_forest, read_models, save_models
from oddwood.functions.isolation import expected_depth, integer_expected_depth
from oddwood.queries import explaining, scoring
from oddwood.sources.tables import read_table
from tests.comparison import assert_rows_equal
from tests.plans import get_final_plan

# tree_no, node_no, n_rows, split_column, split_value
MANUAL_FOREST_NODES = [
    (0, 1, 103, 0, 5.0),
    (0, 2, 101, 1, 2.0),
    (0, 3, 2, None, None),
    (0, 4, 1, None, None),
    (0, 5, 100, None, None),
    (1, 1, 103, 1, 1.0),
    (1, 2, 0, None, None),
    (1, 3, 103, 0, 8.0),
    (1, 6, 100, None, None),
    (1, 7, 3, None, None),
]
POINTS = [[1.0, 3.0], [5.0, 1.0], [1.0, 0.5], [9.0, 9.0]]
INVALID_POINTS = [
    None,
    [],
    [1.0],
    [1.0, 2.0, 3.0],
    [None, 1.0],
    [nan, 1.0],
    [1.0, inf],
    [-inf, 1.0],
]


def create_forest_df(spark, nodes=MANUAL_FOREST_NODES, width=2):
    schema = "tree_no INT, node_no BIGINT, n_rows BIGINT, split_column INT, split_value DOUBLE"
    return spark.createDataFrame(nodes, schema).selectExpr(
        "*",
        "'main' forest_name",
        "1500L num_rows",
        "100L sample_size",
        f"{width} num_features",
    )


def collect_scores(spark, forest, vectors):
    df = spark.createDataFrame([(v,) for v in vectors], "features ARRAY<DOUBLE>")
    return [score for (score,) in df.select(forest.score()).collect()]


def test_expected_depths(spark):
    expected = [
        (0, None, 0.0),
        (1, None, 0.0),
        (2, 0, 1.0),
        (3, 1, 1.207392),
        (256, 11, 10.244771),
    ]
    expected += [(150_000, 23, 22.991212), (2**62, 86, 85.104682)]
    df = spark.createDataFrame([row[:1] for row in expected], "n BIGINT")
    size = F.col("n")
    depths_df = df.select(
        size, integer_expected_depth(size), F.round(expected_depth(size), 6)
    )
    assert_rows_equal(depths_df, expected)


@pytest.mark.parametrize("jvm_nodes", [256, 0], ids=["in the JVM", "in Arrow batches"])
@pytest.mark.parametrize(
    ("profile", "expected"),
    [
        (WHOLE_NUMBER, [0.580065, 0.742997, 0.883577, 0.905724]),
        (STANDARD, [0.423637, 0.599113, 0.883116, 0.805930]),
    ],
)
def test_scores_match_hand_computed_values(
    spark, monkeypatch, jvm_nodes, profile, expected
):
    monkeypatch.setattr(routing, "_MAX_JVM_NODES", jvm_nodes)
    scores = collect_scores(
        spark,
        Forest.from_model(create_forest_df(spark), profile),
        INVALID_POINTS + POINTS,
    )
    assert scores == pytest.approx([None] * len(INVALID_POINTS) + expected, abs=1e-6)


def test_leaf_assignment_is_independent_of_batch_size(spark, tables):
    trees = load_forest(spark, tables, "candidate").trees
    rng = np.random.default_rng(0)
    thresholds = [
        trees.threshold[trees.is_branch & (trees.column == i)] for i in range(10)
    ]
    points = np.column_stack(
        [rng.choice([*values, -1e308, 1e308], 6000) for values in thresholds]
    )
    points[::2] = np.nextafter(points[::2], -inf)
    batched = [chunk for batch in np.split(points, 60) for chunk in trees.leaves(batch)]
    assert np.array_equal(
        np.concatenate(list(trees.leaves(points))), np.concatenate(batched)
    )
    assert len(trees.mean_at_leaves(points[:0], trees.threshold)) == 0


def test_no_points_are_routed_to_unreachable_leaf(spark):
    nodes = [
        (0, 1, 3, 0, 5.0),
        (0, 2, 2, 0, 7.0),
        *((0, n, 1, None, None) for n in (3, 4, 5)),
    ]
    trees = Forest.from_model(create_forest_df(spark, nodes, 1)).trees
    leaf_chunks = trees.leaves(np.linspace(0, 10, 6000)[:, None])
    assert set(np.concatenate(list(leaf_chunks)).ravel()) == {2, 3}


def test_saved_forest_round_trips_and_is_not_overwritten(spark, tmp_path):
    save_models(create_forest_df(spark), str(tmp_path))
    original = Forest.from_model(create_forest_df(spark))
    loaded = load_forest(spark, str(tmp_path))
    assert (loaded.num_rows, loaded.num_features, loaded.num_trees) == (1500, 2, 2)
    assert collect_scores(spark, loaded, POINTS) == collect_scores(
        spark, original, POINTS
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        save_models(create_forest_df(spark), str(tmp_path))


def test_rejects_malformed_missing_and_oversized_models(spark, tables, monkeypatch):
    with pytest.raises(ValueError, match="complete binary trees"):
        Forest.from_model(create_forest_df(spark, MANUAL_FOREST_NODES[:-1]))
    with pytest.raises(ValueError, match="feature outside"):
        Forest.from_model(create_forest_df(spark, width=1))
    with pytest.raises(LookupError):
        load_forest(spark, tables, "no such forest")
    monkeypatch.setattr(model, "MAX_SHIPPED_NODES", 9)
    with pytest.raises(ValueError, match="too large"):
        Forest.from_model(create_forest_df(spark))


def test_split_report_includes_both_child_sizes(spark):
    nodes_df = create_forest_df(spark).withColumns(
        {"col_min": F.lit(0.0), "col_max": F.lit(10.0)}
    )
    sizes_df = fitted_split_report(nodes_df).select(
        "tree_no", "node_no", "left_size", "right_size"
    )
    assert_rows_equal(
        sizes_df, [(0, 1, 101, 2), (0, 2, 1, 100), (1, 1, 0, 103), (1, 3, 100, 3)]
    )


def test_shuffle_fallback_matches_broadcast_scores(spark, odd_folder, monkeypatch):
    monkeypatch.setattr(many, "_VALUES_PER_SHARD", 100)
    monkeypatch.setattr(many, "_COPIES_PER_STEP", 2)
    name_col = F.lit(["main", "own_01", "main", "unknown", None])[
        F.pmod("app_id", 5).cast("int")
    ]
    applications_df = read_table(spark, odd_folder, "applications")
    df = applications_df.select("app_id", name_col.alias("forest_name"), "features")
    models_df = read_models(spark, odd_folder)
    broadcast_df = many.score_by_name(df, models_df, ["app_id"], 10)
    shuffled_df = many.score_by_name(
        df, models_df, ["app_id"], 10, max_shipped_nodes=1000
    )
    assert "Exchange" not in get_final_plan(broadcast_df)
    assert sorted(shuffled_df.collect()) == sorted(broadcast_df.collect())
    assert {row.forest_name for row in broadcast_df.collect() if row.score} == {
        "main",
        "own_01",
    }


def test_scoring_avoids_shuffles_and_prunes_columns(spark, tables):
    jvm_plan = get_final_plan(scoring.iforest_score(spark, tables))
    arrow_plan = get_final_plan(scoring.iforest_score_standard(spark, tables))
    assert (jvm_plan.count("EvalPython"), arrow_plan.count("ArrowEvalPython")) == (0, 1)
    for plan in (jvm_plan, arrow_plan):
        assert "Exchange" not in plan
        assert "bureau" not in plan


def test_filtering_on_score_evaluates_udf_once(spark, tables):
    assert (
        get_final_plan(explaining.anomaly_reasons(spark, tables)).count(
            "mean_at_leaves("
        )
        == 1
    )
