"""Build a Spark session tuned for this library.

Results never depend on these settings, so any other session works too.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These can only be set before Spark starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Many stages process one row per series, so zeroing 64 MB memory pages would dominate their run time.
    "spark.buffer.pageSize": "4m",
    # A build generates several hundred classes, which a stream or a scheduler's session reuses.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These apply unless overridden by the cluster or spark-submit.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.ui.explainMode": "simple",
    # Snapshots compress about 50x, so an input split has far more rows than its size suggests.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    # For the same reason, choose broadcast joins from runtime statistics and only rarely from file size.
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "4m",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join, which avoids sorting, when every partition on one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("palimpsest").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    current_conf = spark.conf.getAll
    for name, value in DEFAULT_SETTINGS.items():
        if name not in current_conf:
            spark.conf.set(name, value)
    return spark
