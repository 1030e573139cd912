"""Monitoring for deployed forests: score drift, convergence and candidate model comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddwood.forest.model import Forest
from oddwood.operators.ranking import rank_correlation, with_ranks
from oddwood.plans.scratch import stage

ALERT_SCORE = 0.6


def is_alert(score_col: str = "score") -> Column:
    """Return whether a score is at or above the alert threshold."""
    return F.col(score_col) >= ALERT_SCORE


def round_for_ranking(score: Column) -> Column:
    """Round a score to nine decimal places so that floating-point noise cannot break ties."""
    return F.rint(score * 1e9) / 1e9


def score_drift(scored_df: DataFrame, period_col: str, num_bins: int = 50) -> DataFrame:
    """Compute each period's mean score, alert count and `drift` from the earliest period.

    Drift is the total variation distance between the two periods' score histograms.
    """
    score_bin = F.floor(F.col("score") * num_bins).cast("int").alias("band")
    bin_stats = scored_df.groupBy(period_col, score_bin).agg(
        F.count("*").alias("n_rows"),
        F.sum("score").alias("total"),
        F.count_if(is_alert()).alias("n_flagged"),
    )
    period_stats = bin_stats.groupBy(period_col).agg(
        F.sum("n_rows").alias("n_rows"),
        (F.sum("total") / F.sum("n_rows")).alias("mean_score"),
        F.sum("n_flagged").alias("n_flagged"),
        F.map_from_entries(F.collect_list(F.struct("band", "n_rows"))).alias(
            "histogram"
        ),
    )
    fraction = F.coalesce(F.try_element_at("histogram", "band"), F.lit(0)) / F.col(
        "n_rows"
    )
    baseline_fraction = F.first(fraction).over(
        Window.partitionBy("band").orderBy(period_col)
    )
    return (
        period_stats.withColumn(
            "band", F.explode(F.sequence(F.lit(0), F.lit(num_bins)))
        )
        .withColumn("gap", F.abs(fraction - baseline_fraction))
        .groupBy(period_col, "n_rows", "mean_score", "n_flagged")
        .agg(F.least(F.sum("gap") / 2, F.lit(1.0)).alias("drift"))
    )


def score_convergence(
    rows: DataFrame, forest: Forest, tree_counts: Sequence[int]
) -> DataFrame:
    """Compare scores from the first N trees with the full forest's, for each N in `tree_counts`."""
    partial_scores = {
        f"score_{count}": forest.first_trees(count).score() for count in tree_counts
    }
    scored_df = rows.select("features").withColumns(
        {"score": forest.score(), **partial_scores}
    )

    def build_metrics(num_trees: int, score_col: str) -> Column:
        abs_diff = F.abs(F.col(score_col) - F.col("score"))
        return F.struct(
            F.lit(num_trees).alias("num_trees"),
            F.count("score").alias("n_rows"),
            F.avg(abs_diff).alias("mean_abs_diff"),
            F.max(abs_diff).alias("max_abs_diff"),
            F.count_if(is_alert(score_col) != is_alert()).alias("n_flipped"),
        )

    metrics = F.array(*map(build_metrics, tree_counts, partial_scores)).alias("figures")
    return scored_df.agg(metrics).select(F.inline("figures"))


def compare_forests(rows: DataFrame, main: Forest, candidate: Forest) -> DataFrame:
    """Return a one-row summary of two forests' alert overlap and exact rank correlation."""
    scores = {
        "main": round_for_ranking(main.score()),
        "candidate": round_for_ranking(candidate.score()),
    }
    scored_df = rows.filter(main.accepts() & candidate.accepts()).withColumns(scores)
    pair_counts = stage(scored_df.groupBy(*scores).count())

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    main_alert = is_alert("main")
    candidate_alert = is_alert("candidate")
    return with_ranks(pair_counts, *scores).agg(
        count_rows_where(F.lit(True)).alias("n_rows"),
        count_rows_where(main_alert & candidate_alert).alias("n_both"),
        count_rows_where(main_alert & ~candidate_alert).alias("n_main_only"),
        count_rows_where(candidate_alert & ~main_alert).alias("n_candidate_only"),
        rank_correlation(*scores).alias("rank_correlation"),
    )
