"""Schemas and readers for the credit tables, each a `<table>.parquet` file or directory."""

from pyspark.sql import DataFrame, SparkSession

# Application features, in feature vector order. Missing values are encoded as -1.
FEATURE_NAMES = (
    "card_use",
    "age",
    "late_short",
    "debt_share",
    "income",
    "financed_lines",
    "late_long",
    "home_loans",
    "months_at_job",
    "household",
)
NUM_FEATURES = len(FEATURE_NAMES)

_LINES_SCHEMA = "file_id BIGINT, line_no BIGINT, line STRING"

SCHEMAS = {
    "credit_lines": _LINES_SCHEMA,
    "broker_lines": _LINES_SCHEMA,
    "credit_files": (
        "file_id BIGINT, file_name STRING, lender_id BIGINT, exported_at TIMESTAMP_NTZ, "
        "arrived_at TIMESTAMP_NTZ"
    ),
    "applications": (
        "app_id BIGINT, lender_id BIGINT, applied_at TIMESTAMP_NTZ, label DOUBLE, "
        "features ARRAY<DOUBLE>, bureau_risk DOUBLE, bureau_income DOUBLE"
    ),
    "application_feed": (
        "message_id BIGINT, app_id BIGINT, lender_id BIGINT, sent_at TIMESTAMP_NTZ, "
        "received_at TIMESTAMP_NTZ, label DOUBLE, features ARRAY<DOUBLE>"
    ),
    "spend_profiles": "card_id BIGINT, weekly_spend ARRAY<FLOAT>",
    "lenders": "lender_id BIGINT, lender_name STRING, segment STRING, forest_name STRING",
    "forests": "forest_name STRING, num_rows BIGINT, sample_size BIGINT, num_features INT",
    "forest_nodes": (
        "forest_name STRING, tree_no INT, node_no BIGINT, split_column INT, split_value DOUBLE, "
        "leaf_size BIGINT"
    ),
    "postings": (
        "account_id BIGINT, seq_no BIGINT, posted_at TIMESTAMP_NTZ, amount_cents BIGINT, "
        "growth DOUBLE"
    ),
    "pool_nodes": "node_id BIGINT, pool_id BIGINT, parent_id BIGINT, exposure_cents BIGINT",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table `name` under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, using its declared schema, if any, to avoid a schema inference job."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))
