"""Spark session setup, with the configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# The restatement alerts keep state for every bar, which is too much for the JVM heap.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

DEFAULT_SPARK_CONFIG = {
    **ROCKSDB_STATE_CONFIG,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # Without this, Spark rejects the nanosecond timestamps in Parquet files written by pandas.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sorted prices compress so well that a small shuffle partition can still take seconds to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # One refresh generates several hundred classes, and later jobs reuse those generated for staging.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Each stream runs in its own session and would recompile all generated code if isolation were enabled.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression takes longer than many of the jobs themselves.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("quotemill").config(
        map={**DEFAULT_SPARK_CONFIG, **(overrides or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()
