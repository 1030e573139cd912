"""Verify that every query with an exact expected result matches its reference SQL."""

import pytest

from oddwood.queries import (
    applications,
    broker_lines,
    credit_lines,
    evaluation,
    explaining,
    ledgers,
    pools,
    scoring,
)
from tests.comparison import assert_matches_sql

CASES = [
    (credit_lines.read_delimited, credit_lines.DELIMITED_FIELDS_SQL),
    (credit_lines.trim_fields, credit_lines.TRIMMED_FIELDS_SQL),
    (credit_lines.fill_missing_token, credit_lines.FILLED_FIELDS_SQL),
    (credit_lines.drop_leading_columns, credit_lines.FIELDS_AFTER_FIRST_SQL),
    (credit_lines.drop_header_rows, credit_lines.FIELDS_WITHOUT_HEADERS_SQL),
    (credit_lines.cast_numeric, credit_lines.NUMERIC_FIELDS_SQL),
    (credit_lines.column_sum, credit_lines.COLUMN_SUMS_SQL),
    (credit_lines.head_rows, credit_lines.FIRST_RECORDS_SQL),
    (credit_lines.csv_rejects, credit_lines.REJECTED_LINES_SQL),
    (credit_lines.load_numeric_csv_strict, credit_lines.FILE_VERDICTS_SQL),
    (credit_lines.csv_delivery_upsert, credit_lines.CURRENT_RECORDS_SQL),
    (broker_lines.describe_columns, broker_lines.FILE_COLUMNS_SQL),
    (broker_lines.select_fields, broker_lines.SELECTED_FIELDS_SQL),
    (broker_lines.labeled_features, broker_lines.LABELLED_FEATURES_SQL),
    (applications.table_shape, applications.TABLE_SHAPE_SQL),
    (applications.column_range, applications.FEATURE_RANGES_SQL),
    (applications.feed_range_check, applications.VALUES_OUT_OF_RANGE_SQL),
    (applications.threshold_split, applications.AGE_SIDES_SQL),
    (applications.resolve_missing, applications.RESOLVED_INCOMES_SQL),
    (applications.sql_rate_by_segment, applications.RATE_BY_SEGMENT_SQL),
    (scoring.iforest_score, scoring.WHOLE_NUMBER_SCORES_SQL),
    (scoring.iforest_score_standard, scoring.STANDARD_SCORES_SQL),
    (scoring.iforest_score_per_lender, scoring.PER_LENDER_SCORES_SQL),
    (scoring.incremental_rescore, scoring.MERGED_SCORES_SQL),
    (scoring.resolve_and_score, scoring.REPAIRED_SCORES_SQL),
    (scoring.top_anomalies_per_lender, scoring.TOP_ANOMALIES_SQL),
    (scoring.flag_top_percent, scoring.TOP_PERCENT_SQL),
    (explaining.iforest_path_length, explaining.PATH_LENGTHS_SQL),
    (explaining.iforest_decision_path, explaining.DECISION_PATHS_SQL),
    (explaining.iforest_split_report, explaining.SPLIT_REPORT_SQL),
    (explaining.iforest_leaf_recount, explaining.LEAF_RECOUNT_SQL),
    (explaining.anomaly_reasons, explaining.DECIDING_FEATURES_SQL),
    (explaining.iforest_model_summary, explaining.TREE_SUMMARIES_SQL),
    (evaluation.roc_auc, evaluation.BUREAU_AUC_SQL),
    (evaluation.roc_auc_per_lender, evaluation.BUREAU_AUC_PER_LENDER_SQL),
    (evaluation.roc_curve, evaluation.ROC_POINTS_SQL),
    (evaluation.hard_class_auc, evaluation.CONFUSION_SQL),
    (evaluation.iforest_auc, evaluation.FOREST_AUCS_SQL),
    (evaluation.score_decile_lift, evaluation.DECILE_LIFT_SQL),
    (evaluation.score_drift_by_month, evaluation.MONTHLY_DRIFT_SQL),
    (evaluation.score_convergence, evaluation.CONVERGENCE_SQL),
    (evaluation.forest_comparison, evaluation.FOREST_AGREEMENT_SQL),
    (ledgers.iforest_cost, ledgers.EXPECTED_DEPTHS_SQL),
    (ledgers.sequence_totals, ledgers.LEDGER_TOTALS_SQL),
    (ledgers.sequence_fold, ledgers.FLOORED_BALANCES_SQL),
    (ledgers.sequence_fold_custom, ledgers.REVALUED_BALANCES_SQL),
    (ledgers.sequence_running_fold, ledgers.DECLINED_OVERDRAFTS_SQL),
    (ledgers.sequence_trim, ledgers.TRIMMED_LEDGERS_SQL),
    (ledgers.sequence_drop_while, ledgers.LEDGERS_FROM_FIRST_CREDIT_SQL),
    (ledgers.sequence_is_sorted, ledgers.TIME_ORDER_BREAKS_SQL),
    (pools.tree_validate, pools.NODE_LOCATIONS_SQL),
    (pools.tree_stats, pools.TREE_STATS_SQL),
    (pools.tree_rollup, pools.EXPOSURE_ROLLUP_SQL),
    (pools.tree_fold_ordered, pools.FIRST_MINUS_LATER_SQL),
    (pools.tree_fold_custom, pools.HEIGHTS_AND_MAXIMA_SQL),
]
parametrize_queries = pytest.mark.parametrize(
    ("query", "statement"), CASES, ids=[query.__name__ for query, _ in CASES]
)


@parametrize_queries
def test_query_matches_sql_on_sample_tables(spark, tables, query, statement):
    assert_matches_sql(query(spark, tables), statement, tables)


@parametrize_queries
def test_query_matches_sql_on_edge_cases(spark, odd_folder, query, statement):
    assert_matches_sql(query(spark, odd_folder), statement, odd_folder)
