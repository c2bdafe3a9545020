"""Deduplicate a stream to the first row per station and 10-minute bucket, with bounded state.

The watermark only advances between micro-batches, trailing the newest bucket seen by the lateness
threshold. Later micro-batches drop rows for buckets at or before it and evict their state.

Both variants store their state and the watermark in the stream's checkpoint.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    greatest,
    lit,
    struct,
    timestamp_seconds,
)

from dockcast.functions.clock import floor_time

LATENESS_MINUTES = 30

_DEDUP_KEY = ["station_id", "ts"]
# The watermark column must be part of the key, or state would never be evicted.
_STATE_KEY = [*_DEDUP_KEY, "event_time"]


def deduplicate_buckets(
    df: DataFrame, lateness_minutes: int = LATENESS_MINUTES
) -> DataFrame:
    """Keep an arbitrary row per key from the first micro-batch containing it. Only keys are stored in state."""
    return (
        _with_watermark(df, lateness_minutes)
        .dropDuplicates(_STATE_KEY)
        .drop("event_time")
    )


def deduplicate_by_first_arrival(
    df: DataFrame,
    arrival_order: Sequence[str],
    lateness_minutes: int = LATENESS_MINUTES,
) -> DataFrame:
    """Keep the first row per key by ``arrival_order``, since ``dropDuplicates`` does not support ordering.

    Write streams in update mode. A key is emitted only while all its rows come from one micro-batch,
    which happens exactly once, so the sink can simply append. Also works on batch DataFrames.
    """
    value_columns = [
        name for name in df.columns if name not in (*_DEDUP_KEY, *arrival_order)
    ]
    return (
        _with_watermark(
            df.withColumn("batch_time", current_timestamp()), lateness_minutes
        )
        .groupBy(_STATE_KEY)
        .agg(
            F.min(struct(*arrival_order, *value_columns)).alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .select(*_DEDUP_KEY, "first.*")
    )


def _with_watermark(df: DataFrame, lateness_minutes: int) -> DataFrame:
    return (
        df.filter(col("ts").isNotNull())
        .withColumn("ts", floor_time("ts"))
        # Spark's watermark starts at the epoch. Without clamping, even the first run would drop rows from a reset clock.
        .withColumn("event_time", greatest("ts", timestamp_seconds(lit(1))))
        .withWatermark("event_time", f"{lateness_minutes} minutes")
    )
