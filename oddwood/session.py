"""Build a Spark session with recommended settings for these jobs. Any other session also works."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Let Spark clean up checkpoints that are no longer referenced by any DataFrame.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Create a Spark session, or reuse the one set up by `spark-submit`."""
    conf = _SPARK_CONF | dict(overrides or {})
    return SparkSession.builder.appName("oddwood").config(map=conf).getOrCreate()
