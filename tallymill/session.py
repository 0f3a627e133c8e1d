"""SparkSession setup with default configuration tuned for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Limit coalescing: small shuffles feed expensive stages, such as writing a file per month.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Jobs generate more classes than the default 100 entries, and recompiled classes need warm-up.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # With one directory per month, listing a table on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Recording the Python call site of every column operation slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to spark-submit.

    These settings do not affect results, so the jobs also work with any other session.
    """
    builder = SparkSession.builder.appName("tallymill").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
