"""Binary classification metrics for a `score` against a 0/1 `label`.

The area under the ROC curve (AUC) is the fraction of (positive, negative) pairs in which the
positive scores higher, with ties counting as half. Pairs are never materialized: rows are counted
per distinct score, and each positive contributes the cumulative count of lower-scoring negatives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from oddwood.functions.numbers import is_finite, is_labelled
from oddwood.plans.evaluation import coalesce_for_sketches
from oddwood.plans.segments import (
    SEGMENT_COLUMN,
    compute_segments,
    with_running_totals,
    so_far,
)


def has_valid_label_and_score() -> Column:
    """Check whether a row has a valid label and a finite score."""
    return is_labelled() & is_finite(F.col("score"))


def _class_counts() -> list[Column]:
    has_finite_score = is_finite(F.col("score"))
    return [
        F.count_if(has_finite_score & (F.col("label") == 1)).alias("n_positive"),
        F.count_if(has_finite_score & (F.col("label") == 0)).alias("n_negative"),
    ]


def _merge_score_ranges(
    ranges_df: DataFrame, ascending_window: WindowSpec, group_by: Sequence[str]
) -> DataFrame:
    """Merge consecutive score ranges, combining their class and concordant pair (`won`) counts.

    Pair counts use doubles because they can overflow 64-bit integers.
    """
    negatives_below = F.sum("n_negative").over(so_far(ascending_window)) - F.col(
        "n_negative"
    )
    concordant_pairs = (
        F.col("won") + F.col("n_positive").cast("double") * negatives_below
    )
    sums = (
        F.sum(name).alias(name)
        for name in ("n_positive", "n_negative", "n_rows", "won")
    )
    return ranges_df.withColumn("won", concordant_pairs).groupBy(*group_by).agg(*sums)


def _aggregate_by_score(rows: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Build one initial range per distinct score. All pairs within such a range are ties."""
    counts_df = rows.groupBy(*group_by, "score").agg(
        *_class_counts(), F.count("*").alias("n_rows")
    )
    return counts_df.withColumn("won", F.col("n_positive") / 2 * F.col("n_negative"))


def _auc_column() -> Column:
    num_pairs = F.col("n_positive").cast("double") * F.col("n_negative")
    return F.try_divide("won", num_pairs).alias("auc")


def roc_auc(rows: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC per group, or null if either class is absent.

    Invalid rows are counted in `n_skipped`. `rows` is sampled before it is aggregated, so
    checkpoint scores that are expensive to compute.
    """
    segments = compute_segments(rows, group_by, ["score"])
    scores_df = segments.assign(_aggregate_by_score(rows, group_by))
    per_segment_df = _merge_score_ranges(
        scores_df, segments.within, [*group_by, SEGMENT_COLUMN]
    )
    totals_df = _merge_score_ranges(per_segment_df, segments.across, group_by)
    num_skipped = F.col("n_rows") - F.col("n_positive") - F.col("n_negative")
    auc_df = totals_df.select(
        *group_by,
        "n_positive",
        "n_negative",
        num_skipped.alias("n_skipped"),
        _auc_column(),
    )
    return auc_df.fillna(0, ["n_positive", "n_negative", "n_skipped"])


def roc_auc_of_columns(
    rows: DataFrame, score_cols: Sequence[str], name_col: str
) -> DataFrame:
    """Compute `roc_auc` per score column, always returning one row each, keyed by `name_col`."""
    unpivoted_df = rows.unpivot("label", list(score_cols), name_col, "score")
    names_df = rows.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(score_cols))).alias(name_col)
    )
    auc_df = names_df.join(roc_auc(unpivoted_df, [name_col]), name_col, "left")
    return auc_df.fillna(0, ["n_positive", "n_negative", "n_skipped"])


def roc_curve(rows: DataFrame) -> DataFrame:
    """Compute true and false positive counts and rates at each distinct score threshold."""
    valid_df = rows.filter(has_valid_label_and_score()).withColumn(
        "falling", -F.col("score")
    )
    counts_df = valid_df.groupBy("score", "falling").agg(*_class_counts())
    increments = {"tp": F.col("n_positive"), "fp": F.col("n_negative")}
    return with_running_totals(
        counts_df, compute_segments(valid_df, (), ["falling"]), increments
    ).select(
        F.col("score").alias("threshold"),
        F.col("tp_so_far").alias("tp"),
        F.col("fp_so_far").alias("fp"),
        F.try_divide("tp_so_far", "tp_total").alias("tpr"),
        F.try_divide("fp_so_far", "fp_total").alias("fpr"),
    )


def approx_roc_auc(
    rows: DataFrame, group_by: Sequence[str], max_error: float = 0.004
) -> DataFrame:
    """Estimate AUC per group within `max_error`, in one pass that shuffles only quantile sketches.

    Each class is approximated by k evenly spaced score quantiles. With a sketch accuracy of 2k,
    the error in each CDF is at most 1/k, so the AUC error is at most 2/k. Unlike fixed-width bins,
    quantiles adapt to ties and tightly clustered scores.
    """
    num_quantiles = round(2 / max_error)
    probabilities = F.expr(
        f"array({', '.join(f'{(i + 0.5) / num_quantiles}D' for i in range(num_quantiles))})"
    )
    class_stats_df = (
        coalesce_for_sketches(rows.filter(has_valid_label_and_score()))
        .groupBy(*group_by, "label")
        .agg(
            F.percentile_approx("score", probabilities, 2 * num_quantiles).alias(
                "quantiles"
            ),
            F.count("*").alias("size"),
        )
    )
    window = Window.partitionBy(*group_by)
    class_sizes = {
        name: F.sum(F.col("size") * (F.col("label") == label).cast("int")).over(window)
        for name, label in (("positives", 1), ("negatives", 0))
    }
    quantiles_df = class_stats_df.withColumns(class_sizes).withColumn(
        "score", F.explode("quantiles")
    )
    keys = [*group_by, *class_sizes]
    return _merge_score_ranges(
        _aggregate_by_score(quantiles_df, keys), window.orderBy("score"), keys
    ).select(
        *group_by,
        F.col("positives").alias("n_positive"),
        F.col("negatives").alias("n_negative"),
        _auc_column(),
    )


def compute_confusion_matrix(rows: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row with the confusion matrix and AUC of a 0/1 `prediction` against `label`.

    Rows without a prediction are not counted. `extra_aggs` are computed in the same pass.
    """
    cells = {"tp": (1, 1), "fp": (1, 0), "tn": (0, 0), "fn": (0, 1)}
    counts = (
        F.count_if(
            (F.col("prediction") == predicted) & (F.col("label") == actual)
        ).alias(name)
        for name, (predicted, actual) in cells.items()
    )
    auc = F.expr("(try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2")
    return rows.agg(*extra_aggs, *counts).withColumn("auc", auc)
