"""Test helpers for inspecting executed Spark plans and job counts."""

import io
import uuid
from contextlib import redirect_stdout


def get_final_plan(df):
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def count_jobs(spark, action):
    """Call `action` and return the number of Spark jobs it triggers."""
    job_group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group_id))


# Disable auto-broadcast and lower the AQE thresholds so a few thousand test rows count as skewed.
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}
