"""SparkSession setup for the CLI. The jobs themselves accept any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Prevent long-running streams from accumulating a checkpoint for every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Order IDs share long prefixes and are slow to sort, so prefer shuffled hash joins when partitions are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A nightly run generates several hundred classes. Cache them all to avoid repeated compilation and JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds classes to its session, so generated code can skip remote class lookups.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_spark_session(
    app_name: str = "marginbook", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and parallelism are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
