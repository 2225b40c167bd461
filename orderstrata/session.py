"""SparkSession factory with the recommended settings for these jobs.

Results do not depend on these settings: every job also runs on a caller-provided session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These are read when Spark starts, so only the caller's settings can override them.
STARTUP_SETTINGS = {
    # The Spark UI is opt-in for scheduled jobs.
    "spark.ui.enabled": "false",
    # Avoid several extra JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs add no JARs, and per-session class loaders force each stream to recompile its code.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Use RocksDB because streaming state (one entry per order or change) outgrows the JVM heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Defaults that apply only if neither the caller nor the cluster has set them.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Spark's default, INT96, has no min/max statistics, so timestamp filters cannot skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. ``settings`` override all defaults in this module."""
    startup_conf = {**STARTUP_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName("orderstrata")
        .config(map=startup_conf)
        .getOrCreate()
    )
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
