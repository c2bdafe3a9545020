"""Spark session setup and helpers for reading and overriding session configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Parquet has no statistics for Spark's default INT96 timestamps, which prevents data skipping on time filters.
PARQUET_WRITE_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# The feeds compress so well that even a small file is worth splitting over several tasks.
SMALL_SPLIT_CONF = {"spark.sql.files.openCostInBytes": "64k"}

# Snapshots are large rows that compress about 100x. With Spark's defaults a task would parse
# gigabytes of text and hold 4,096 documents in memory at a time.
SNAPSHOT_SCAN_CONF = SMALL_SPLIT_CONF | {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.parquet.columnarReaderBatchSize": "128",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session in local mode if ``local_cores`` is given, otherwise on the master set by spark-submit."""
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Capturing the Python call site of every column expression makes plans slow to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A chain of jobs generates more classes than fit in the default codegen cache of 100 entries.
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    if local_cores:
        conf |= SMALL_SPLIT_CONF | {
            "spark.master": f"local[{local_cores}]",
            "spark.ui.showConsoleProgress": "false",
            SHUFFLE_PARTITIONS_KEY: str(local_cores),
        }
    return (
        SparkSession.builder.appName("dockcast")
        .config(map=conf | dict(settings or {}))
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for stages that adaptive query execution cannot size by bytes."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)))
    )


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``defaults`` that are not explicitly set in the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
