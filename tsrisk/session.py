"""Build a SparkSession with the recommended settings for these jobs."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Readings compress to a few bytes each, so even a small shuffle partition can be expensive to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Jobs and micro-batches repeat the same query plans. These two settings let them share the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Local mode runs in a single JVM, where throughput matters more than short GC pauses.
LOCAL_SETTINGS = {
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Results do not depend on these settings, so any other session also works."""
    local_settings = LOCAL_SETTINGS if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName("tsrisk").config(
        map={**RECOMMENDED_SETTINGS, **local_settings, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
