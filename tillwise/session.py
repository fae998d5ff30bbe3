"""Spark session setup for the CLI. Library functions work with any caller-provided session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings that can only be applied at Spark startup.
STARTUP_SETTINGS = {
    # Let Spark clean up checkpoints that are no longer referenced by any DataFrame.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs and streams reuse more generated classes than the default 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down iterative jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults applied only when the session has not set these keys.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Purchase lines compress so well that even a file of a few megabytes is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "1m",
}


def build_session(
    app_name: str = "tillwise",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Master, memory and partition settings come from ``spark-submit`` unless provided."""
    builder = SparkSession.builder.appName(app_name).config(
        map=STARTUP_SETTINGS | dict(settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        spark.conf.set(key, spark.conf.get(key, None) or value)
    return spark
