"""End-to-end jobs for forest training and scoring. Output paths must not already exist."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddwood.forest import (
    WHOLE_NUMBER,
    Forest,
    ForestSettings,
    fit_forest,
    fit_model,
    save_models,
)
from oddwood.forest.explain import fitted_split_report
from oddwood.forest.many import score_with_saved_forest
from oddwood.forest.settings import DEFAULT_NAME
from oddwood.jobs import report
from oddwood.jobs.ingest import (
    RECORD_KEY,
    read_feature_names,
    read_layout,
    read_records,
)
from oddwood.operators import numeric_csv
from oddwood.operators.numeric_csv import CREDIT_LAYOUT, CsvLayout
from oddwood.plans.scratch import checkpoint, write_table
from oddwood.sources import csv_files


def _two_tree_settings(num_features: int) -> ForestSettings:
    return ForestSettings(num_features, num_trees=2, profile=WHOLE_NUMBER)


def score_report(
    df: DataFrame, key_cols: Sequence[str], num_features: int
) -> tuple[Forest, DataFrame]:
    """Fit two `WHOLE_NUMBER` trees as a quick preview, and add `path_0`, `path_1` and `score`."""
    forest = fit_forest(df, key_cols, _two_tree_settings(num_features))
    return forest, forest.with_paths(df)


def find_anomalies_in_any_layout(spark: SparkSession, input_path: str) -> DataFrame:
    """Score records like `find_anomalies`, inferring the layout from the header.

    Accepts any numeric CSV with id, label and feature columns. The inferred `label_name` and
    `n_features` are added to every record.
    """
    layout = read_layout(spark, input_path)
    layout_cols = {
        "label_name": F.lit(layout.label_name),
        "n_features": F.lit(layout.num_features),
    }
    return _score_records(spark, input_path, layout, layout.feature_names).withColumns(
        layout_cols
    )


def find_anomalies(
    spark: SparkSession, input_path: str, layout: CsvLayout = CREDIT_LAYOUT
) -> DataFrame:
    """Load CSV files, fit a two-tree forest, and return each record's score and label."""
    feature_names = read_feature_names(
        csv_files.read_lines(spark.read, input_path), layout
    )
    return _score_records(spark, input_path, layout, feature_names)


def _score_records(
    spark: SparkSession,
    input_path: str,
    layout: CsvLayout,
    feature_names: Sequence[str],
) -> DataFrame:
    records = read_records(spark, input_path, layout)
    preview_df = spark.createDataFrame(
        records.placed.orderBy(*RECORD_KEY).limit(100).toArrow()
    )
    report.note(f"Columns: {', '.join([layout.label_name, *feature_names])}")
    report.show(
        "First records",
        preview_df.select("label", *numeric_csv.feature_columns(feature_names)),
        10,
    )

    settings = _two_tree_settings(layout.num_features)
    forest = fit_forest(records.placed, RECORD_KEY, settings, records.num_rows)
    scored_df = forest.with_paths(records.rows)
    splits_df = fitted_split_report(forest.nodes(spark)).orderBy("tree_no", "node_no")
    report.show("Splits", splits_df, forest.num_nodes)
    report.show(
        "First scores",
        preview_df.select("row_ref", forest.score().alias("score"), "label"),
        100,
    )
    return scored_df.select("file_id", "row_ref", "label", "path_0", "path_1", "score")


def score_files(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    forest_name: str,
    output_path: str,
    layout: CsvLayout = CREDIT_LAYOUT,
) -> DataFrame:
    """Score CSV records with a saved forest, in one pass if the model can be sent to executors."""
    lines_df = csv_files.read_lines(spark.read, input_path)
    line_counter = report.LineCounter(numeric_csv.classify_lines(lines_df, layout))
    records_df = numeric_csv.records(line_counter.lines)
    key_cols = ["file_id", "row_ref"]
    scored_df = score_with_saved_forest(
        records_df, key_cols, model_path, forest_name, layout.num_features
    )
    output_df = write_table(scored_df, output_path)
    line_counter.report()
    return output_df


def fit_save_score(
    df: DataFrame,
    key_cols: Sequence[str],
    settings: ForestSettings,
    model_path: str,
    output_path: str,
) -> DataFrame:
    """Fit and save a forest, then write `df` with `score` in place of `features`.

    Scoring reloads the saved model, which verifies that it can be reused.
    """
    save_models(checkpoint(fit_model(df, key_cols, settings)), model_path)
    report.note(f"Saved {settings.num_trees} trees in {model_path}.")
    num_features = settings.num_features
    profile = settings.profile
    scored_df = score_with_saved_forest(
        df, key_cols, model_path, DEFAULT_NAME, num_features, profile
    )
    return write_table(scored_df, output_path)
