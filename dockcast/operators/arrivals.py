"""Audit the reading stream for data that a lateness threshold or deduplication would drop."""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    timestamp_seconds,
)

from dockcast.functions.clock import BUCKET, MINUTE, floor_time, period_number
from dockcast.operators.skew import with_range_chunks, semi_join_distinct, salted_join
from dockcast.sources.files import limit_task_size
from dockcast.sources.scratch import materialize

# 19 years of 10-minute buckets, 16 MB.
MAX_BROADCAST_BUCKETS = 1_000_000
LATENESS_THRESHOLDS_MINUTES = (10, 30, 60, 180, 720, 1440, 2880)


def _drop_null_keys(readings: DataFrame) -> DataFrame:
    return readings.filter(col("station_id").isNotNull() & col("ts").isNotNull())


def split_by_arrival(df: DataFrame, *boundaries: datetime) -> list[DataFrame]:
    """Split rows by ``arrived_at``: before the first boundary, between each pair, and from the last one onward."""
    boundary_reached = [
        lit(True),
        *(col("arrived_at") >= lit(boundary) for boundary in boundaries),
        lit(False),
    ]
    return [
        df.filter(after_start & ~after_end)
        for after_start, after_end in pairwise(boundary_reached)
    ]


def find_conflicting_buckets(readings: DataFrame) -> DataFrame:
    """Return buckets with conflicting ``bikes`` values, with their range and the value that deduplication keeps.

    Conflicts are rare, so a cheap aggregation finds them first and distinct values are counted only for those buckets.
    """
    keys = ["station_id", "ts"]
    bucketed = _drop_null_keys(readings).withColumn("ts", floor_time("ts"))
    is_partly_null = count("bikes").between(1, count("*") - 1)
    buckets = bucketed.groupBy(keys).agg(
        ((F.min("bikes") < F.max("bikes")) | is_partly_null).alias("disputed")
    )
    with limit_task_size(readings):
        conflicts = materialize(buckets.filter("disputed"))
        conflicting_readings = materialize(
            semi_join_distinct(
                bucketed.select(*keys, "reading_id", "bikes"), conflicts, keys
            )
        )
    value_counts = conflicting_readings.groupBy(*keys, "bikes").agg(
        count("*").alias("n_readings"),
        F.min("reading_id").alias("first_id"),
        F.max("reading_id").alias("last_id"),
    )
    return (
        value_counts.groupBy(keys)
        .agg(
            F.sum("n_readings").alias("n_readings"),
            count("*").alias("n_values"),
            min_by("bikes", "first_id").alias("kept_bikes"),
            max_by("bikes", "last_id").alias("last_bikes"),
            F.min("bikes").alias("min_bikes"),
            F.max("bikes").alias("max_bikes"),
        )
        .filter(col("n_values") > 1)
    )


def find_late_arrivals(
    readings: DataFrame,
    threshold_minutes: int = 30,
    most_broadcast_buckets: int = MAX_BROADCAST_BUCKETS,
) -> DataFrame:
    """Return readings whose bucket is at least ``threshold_minutes`` behind the latest bucket delivered before them.

    ``bucket_lost`` is true if the station's bucket has no on-time reading and would be missing from the gold table.
    """
    bucketed = _drop_null_keys(readings).select(
        "reading_id", "station_id", period_number("ts").alias("bucket")
    )
    lateness = _with_lateness_minutes(bucketed, most_broadcast_buckets)
    late_readings = materialize(
        lateness.filter(col("minutes_behind") >= threshold_minutes).distinct()
    )

    # Lateness never decreases within a bucket, so the bucket is lost if its first reading is late.
    keys = ["station_id", "bucket"]
    first_readings = (
        bucketed.groupBy(keys)
        .agg(F.min("reading_id").alias("first_id"))
        .join(late_readings.select(keys).distinct(), keys)
    )
    lost_buckets = first_readings.join(
        late_readings.select(col("reading_id").alias("first_id")),
        "first_id",
        "left_semi",
    )
    return salted_join(
        late_readings, lost_buckets, keys, col("reading_id"), how="left"
    ).select(
        "reading_id",
        "station_id",
        timestamp_seconds(col("bucket") * BUCKET).alias("bucket_ts"),
        "minutes_behind",
        col("first_id").isNotNull().alias("bucket_lost"),
    )


def count_lost_buckets_by_threshold(
    readings: DataFrame, thresholds_minutes: Sequence[int] = LATENESS_THRESHOLDS_MINUTES
) -> DataFrame:
    """Count the station buckets that the gold table would lose, per feed and lateness threshold.

    A bucket is attributed to the feed of its first reading, and is lost if that reading is late.
    """
    first_readings = (
        _drop_null_keys(readings)
        .groupBy("station_id", period_number("ts").alias("bucket"))
        .agg(
            F.min("reading_id").alias("reading_id"),
            min_by("feed_id", "reading_id").alias("feed_id"),
        )
    )
    with limit_task_size(readings):
        first_readings = materialize(first_readings.drop("station_id"))
    lost_counts = [
        count_if(col("minutes_behind") >= threshold) for threshold in thresholds_minutes
    ]
    lost_by_threshold = explode(
        map_from_arrays(lit(list(thresholds_minutes)), "losses")
    ).alias("limit_minutes", "n_lost")
    return (
        _with_lateness_minutes(first_readings, MAX_BROADCAST_BUCKETS)
        .groupBy("feed_id")
        .agg(count("*").alias("n_buckets"), array(*lost_counts).alias("losses"))
        .select("feed_id", lost_by_threshold, "n_buckets")
        .withColumn("lost_share", col("n_lost") / col("n_buckets"))
    )


def _with_lateness_minutes(df: DataFrame, most_broadcast_buckets: int) -> DataFrame:
    """Add ``minutes_behind``: how far each row's ``bucket`` lags the latest bucket as of its ``reading_id``.

    The latest bucket is a global running maximum, but it can only increase at the first reading of
    a bucket. If there are few enough buckets, those first readings are broadcast as a lookup table
    to avoid sorting the rows.
    """
    first_readings = df.groupBy("bucket").agg(F.min("reading_id").alias("reading_id"))
    lookup = first_readings.limit(most_broadcast_buckets + 1).toArrow()
    running_max_df = (
        _with_running_max_by_lookup(df, lookup)
        if len(lookup) <= most_broadcast_buckets
        else _with_running_max_by_window(df)
    )
    return running_max_df.withColumn(
        "minutes_behind", (col("newest") - col("bucket")) * (BUCKET // MINUTE)
    )


def _with_running_max_by_lookup(df: DataFrame, lookup: pa.Table) -> DataFrame:
    """Add ``newest``, the maximum bucket up to and including each reading, by binary search in a broadcast lookup."""
    lookup = lookup.sort_by("reading_id")
    broadcast_lookup = df.sparkSession.sparkContext.broadcast(
        (
            lookup["reading_id"].to_numpy(),
            np.maximum.accumulate(lookup["bucket"].to_numpy()),
        )
    )

    @arrow_udf("long")
    def get_running_max(reading_ids: pa.Array) -> pa.Array:
        first_ids, max_buckets = broadcast_lookup.value
        return pa.array(
            max_buckets[
                np.searchsorted(first_ids, reading_ids.to_numpy(), side="right") - 1
            ]
        )

    # Mark the UDF nondeterministic to prevent filter pushdown, which would evaluate it twice.
    return df.withColumn("newest", get_running_max.asNondeterministic()("reading_id"))


def _with_running_max_by_window(df: DataFrame) -> DataFrame:
    """Add ``newest`` by combining each chunk's running maximum with the maximum of all preceding chunks."""
    chunked = materialize(with_range_chunks(df.distinct(), "reading_id"))
    preceding_window = Window.orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_max = chunked.groupBy("chunk").agg(
        F.max(F.max("bucket")).over(preceding_window).alias("carried")
    )
    chunk_running_max = F.max("bucket").over(
        Window.partitionBy("chunk").orderBy("reading_id")
    )
    return chunked.join(preceding_max, "chunk").select(
        *df.columns, greatest("carried", chunk_running_max).alias("newest")
    )
