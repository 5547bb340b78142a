"""Spark session settings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Applied to every session that opens tables, because results depend on them.
REQUIRED_SETTINGS = {
    # Keep the last value for duplicate keys in a JSON object or header list.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Applied to every session that opens tables, unless the caller has already set them.
PREFERRED_SETTINGS = {
    # A row may hold a full response, and a Python worker needs many times the batch size in memory to parse it.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# Applied only to sessions that this library starts.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split join partitions skewed by a large source or run, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, which projections of wide records would exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Feeds compress about 15x, so use smaller input partitions than the default.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "512k",
    # Use small batches because a row may hold a full response.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Reduce planning overhead: one ingestion builds thousands of expressions, and explains and compiles hundreds of plans.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Streaming state has one key per job or event, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings and any unset preferred settings to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    for name, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("feedloom").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())
