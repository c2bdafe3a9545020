"""Reports on when and where bikes are available."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    grouping,
    lag,
    lit,
    try_divide,
    when,
)

from dockcast.functions.calendar import Holidays, day_type
from dockcast.functions.clock import (
    BUCKET,
    MINUTE,
    add_seconds,
    period_number,
    seconds_between,
    utc_date,
    utc_hour,
)
from dockcast.functions.parsing import district
from dockcast.operators.series import (
    first_arrivals,
    drop_null_stations,
    filter_observations,
    station_time_window,
)

BAND_PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def aggregate_by_district(readings: DataFrame) -> DataFrame:
    """Aggregate daily availability per feed and district, with an ``is_total`` subtotal row per feed and day."""
    district_readings = readings.withColumn("district", district(col("station_name")))
    station_days = (
        filter_observations(
            first_arrivals(district_readings, "bikes", "feed_id", "district")
        )
        .groupBy("feed_id", utc_date("ts").alias("day"), "district", "station_id")
        .agg(
            count("*").alias("n"),
            F.sum("bikes").alias("total"),
            count_if(col("bikes") == 0).alias("n_empty"),
        )
    )
    return (
        station_days.groupingSets(
            [["feed_id", "day", "district"], ["feed_id", "day"]],
            "feed_id",
            "day",
            "district",
        )
        .agg(
            grouping("district").cast("boolean").alias("is_total"),
            count_distinct("station_id").alias("n_stations"),
            F.sum("n").alias("n_observations"),
            (F.sum("total") / F.sum("n")).alias("mean_bikes"),
            (F.sum("n_empty") / F.sum("n")).alias("empty_share"),
        )
        .select(
            "feed_id",
            "day",
            "is_total",
            "district",
            "n_stations",
            "n_observations",
            "mean_bikes",
            "empty_share",
        )
    )


def find_outage_periods(readings: DataFrame) -> DataFrame:
    """Find runs of consecutive buckets in which a station was empty or under maintenance (which takes precedence)."""
    reason = when(col("maintenance"), "maintenance").when(col("bikes") == 0, "empty")
    # Gaps and islands: bucket number minus row number is constant across consecutive buckets.
    row_number = F.row_number().over(
        Window.partitionBy("station_id", "reason").orderBy("ts")
    )
    return (
        first_arrivals(drop_null_stations(readings), "bikes", "maintenance")
        .withColumn("reason", reason)
        .filter(col("reason").isNotNull())
        .withColumn("spell", period_number("ts") - row_number)
        .groupBy("station_id", "reason", "spell")
        .agg(
            F.min("ts").alias("spell_start"),
            add_seconds(F.max("ts"), BUCKET).alias("spell_end"),
            (count("*") * (BUCKET // MINUTE)).alias("minutes"),
        )
        .select("station_id", "spell_start", "spell_end", "reason", "minutes")
    )


def compute_daily_flows(observations: DataFrame) -> DataFrame:
    """Compute each station's daily bike inflow and outflow from the changes between adjacent buckets."""
    window = station_time_window()
    is_adjacent = seconds_between(lag("ts").over(window), "ts") == BUCKET
    change = col("change")
    return (
        observations.withColumn(
            "change", when(is_adjacent, col("bikes") - lag("bikes").over(window))
        )
        .filter(change.isNotNull())
        .groupBy("station_id", utc_date("ts").alias("day"))
        .agg(
            count("*").alias("n_steps"),
            F.sum(greatest(change, lit(0))).alias("bikes_in"),
            F.sum(greatest(-change, lit(0))).alias("bikes_out"),
            F.max(F.abs(change)).alias("largest_change"),
        )
    )


def aggregate_by_day_type(observations: DataFrame, holidays: Holidays) -> DataFrame:
    """Compute each station's hourly mean bike count on holidays, weekends and workdays, and its ratio to workdays."""
    mean_if_workday = when(col("day_type") == "workday", col("mean_bikes"))
    workday_mean = F.max(mean_if_workday).over(Window.partitionBy("station_id", "hour"))
    return (
        observations.groupBy(
            "station_id",
            day_type("ts", holidays).alias("day_type"),
            utc_hour("ts").alias("hour"),
        )
        .agg(count("*").alias("n"), avg("bikes").alias("mean_bikes"))
        .withColumn("workday_ratio", try_divide("mean_bikes", workday_mean))
    )


def compute_hourly_percentiles(observations: DataFrame) -> DataFrame:
    """Compute the 10th, 50th and 90th percentiles of each station's bike count per hour of the day.

    Counts are small integers, so a histogram is both exact and cheaper than a quantile sketch.
    """
    keys = ["station_id", "hour"]
    cumulative_window = Window.partitionBy(keys).orderBy("bikes")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    percentiles = [
        F.min(when(col("share") >= quantile, col("bikes"))).alias(name)
        for name, quantile in BAND_PERCENTILES.items()
    ]
    # Repartition once so that the count, the window and the final aggregation share a single shuffle.
    return (
        observations.withColumn("hour", utc_hour("ts"))
        .repartition(*keys)
        .groupBy(*keys, "bikes")
        .count()
        .withColumn(
            "share",
            F.sum("count").over(cumulative_window) / F.sum("count").over(full_window),
        )
        .groupBy(keys)
        .agg(F.sum("count").alias("n"), *percentiles)
    )
