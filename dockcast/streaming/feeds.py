"""Streaming aggregations over readings: latest station status and feed delivery sessions.

Both use partial aggregation before the shuffle and keep one state row per station or session, so
they need no watermark and never drop late readings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, session_window, struct

from dockcast.functions.clock import MINUTE, add_seconds
from dockcast.operators.series import drop_null_stations, get_time_range
from dockcast.sources.scratch import materialized
from dockcast.sources.warehouse import Warehouse
from dockcast.streaming.runner import for_each_batch

# Merge sessions within each partition first. Otherwise all of a feed's readings are shuffled to one task.
_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def track_station_status(
    readings: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    silence_minutes: int = 30,
) -> None:
    """Update ``station_status`` with the latest reading for each station.

    A station is flagged ``silent`` when it lags the newest reading overall by more than ``silence_minutes``.
    """
    latest_reading = F.max(
        struct("ts", "reading_id", "bikes", "maintenance", "station_name")
    ).alias("latest")
    status_df = (
        drop_null_stations(readings)
        .filter(col("ts").isNotNull())
        .groupBy("station_id")
        .agg(latest_reading)
        .select("station_id", "latest.*")
        .withColumnRenamed("ts", "last_ts")
    )

    def write_batch(batch_df: DataFrame, _: str) -> None:
        with materialized(batch_df) as stations_df:
            _, max_ts = get_time_range(stations_df, "last_ts")
            is_silent = add_seconds("last_ts", silence_minutes * MINUTE) < max_ts
            warehouse.table("station_status").overwrite(
                stations_df.withColumn("silent", is_silent)
            )

    for_each_batch(status_df, write_batch, checkpoint, "complete")


def track_feed_sessions(
    readings: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    gap_minutes: int = 30,
    delay_minutes: int = 30,
) -> None:
    """Sessionize each feed's readings into ``feed_sessions``, splitting on gaps longer than ``gap_minutes``.

    ``n_delayed`` counts the readings that took more than ``delay_minutes`` to arrive. A delayed reading
    can fill a gap and merge two sessions.
    """
    is_delayed = col("arrived_at") > add_seconds("ts", delay_minutes * MINUTE)
    sessions_df = (
        readings.filter(col("ts").isNotNull())
        .groupBy("feed_id", session_window("ts", f"{gap_minutes} minutes"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("n_rows"),
            count_if(is_delayed).alias("n_delayed"),
        )
    )

    def write_batch(batch_df: DataFrame, _: str) -> None:
        warehouse.table("feed_sessions").overwrite(batch_df)

    for_each_batch(
        sessions_df, write_batch, checkpoint, "complete", _LOCAL_SESSION_MERGE_CONF
    )
