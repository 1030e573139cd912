"""Model tuning: hyperparameter grid search and refitting after outlier removal."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddwood.forest.model import Forest
from oddwood.forest.settings import MIN_TRAINING_ROWS, ForestSettings
from oddwood.forest.training import fit_forest, fit_model_per_sample_size
from oddwood.functions.numbers import is_valid_vector
from oddwood.operators.ranking import (
    is_at_or_above_cutoff,
    get_scores_at_ranks,
    top_percent_count,
)
from oddwood.operators.roc import roc_auc
from oddwood.plans.scratch import Workspace, checkpoint, stage


def evaluate_param_grid(
    rows: DataFrame,
    key: Sequence[str],
    settings: ForestSettings,
    tree_counts: Sequence[int],
    sample_sizes: Sequence[int],
) -> DataFrame:
    """Compute the mean score and ROC AUC against `label` for every parameter combination.

    Trees are independent, so a smaller forest is a prefix of a larger one. Only the largest is
    fitted for each sample size, and a single scan scores the rows for all combinations.
    """
    max_settings = replace(settings, num_trees=max(tree_counts))
    models = checkpoint(
        fit_model_per_sample_size(rows, key, max_settings, sample_sizes)
    )
    scores, structs = {}, []
    for size in sample_sizes:
        model = models.filter(F.col("forest_name") == str(size))
        forest = Forest.from_model(model, settings.profile)
        for count in tree_counts:
            name = f"score_{count}_{size}"
            scores[name] = forest.first_trees(count).score()
            structs.append(
                f"struct({count} AS num_trees, {size} AS sample_size, {name} AS score)"
            )

    valid_df = rows.filter(is_valid_vector(settings.num_features))
    wide_df = stage(valid_df.withColumns(scores).select("label", *scores))
    long_df = wide_df.select("label", F.inline(F.array(*map(F.expr, structs))))
    grid_cols = ["num_trees", "sample_size"]
    means = long_df.groupBy(*grid_cols).agg(F.avg("score").alias("mean_score"))
    num_labelled = (F.col("n_positive") + F.col("n_negative")).alias("n_labelled")
    return (
        roc_auc(long_df, grid_cols)
        .join(means, grid_cols)
        .select(*grid_cols, num_labelled, "mean_score", "auc")
    )


def trim_and_refit(
    rows: DataFrame,
    key: str,
    settings: ForestSettings,
    max_fits: int = 3,
    percent: int = 1,
) -> DataFrame:
    """Detect anomalies masked by stronger ones by removing the top `percent` after each fit.

    Returns each valid row's `key`, the fit that removed it (`removed_by`, null if never removed)
    and its last `score`. On ties at the cutoff, the smaller key is removed first.
    """
    valid_df = rows.filter(is_valid_vector(settings.num_features))
    remaining_df = valid_df.select(
        key, "features", F.lit(None).cast("double").alias("score")
    )
    num_rows = remaining_df.count()

    def select_output(df: DataFrame, fit_no: int | None) -> DataFrame:
        return df.select(key, F.lit(fit_no).cast("int").alias("removed_by"), "score")

    removed_df = select_output(remaining_df.limit(0), None)
    with Workspace(rows.sparkSession) as workspace:
        for fit_no in range(1, max_fits + 1):
            if num_rows < MIN_TRAINING_ROWS:
                break
            forest = fit_forest(remaining_df, [key], settings, num_rows)
            scored_df = workspace.stage(
                remaining_df.withColumn("score", forest.score())
            )
            num_to_remove = top_percent_count(num_rows, percent)
            (cutoff,) = get_scores_at_ranks(scored_df, key, [num_to_remove], num_rows)
            is_removed = is_at_or_above_cutoff(cutoff, key)
            removed_df = removed_df.union(
                select_output(scored_df.filter(is_removed), fit_no)
            )
            remaining_df, num_rows = (
                scored_df.filter(~is_removed),
                num_rows - num_to_remove,
            )
        return stage(removed_df.union(select_output(remaining_df, None)))
