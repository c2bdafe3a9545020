"""Build each station's 10-minute time series and derive gap, stuck-counter and lag features from it.

A station may report any number of readings, but :func:`first_arrivals` deduplicates them before the
shuffle to at most 144 rows per day. All windows and per-station tasks in this package run on that
series, so their size is bounded by the time range, not by the number of readings or stations.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    get,
    lag,
    lead,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from dockcast.functions.clock import (
    BUCKET,
    BUCKETS_PER_DAY,
    DAY,
    HOUR,
    MINUTE,
    WEEK,
    add_seconds,
    floor_time,
    period_number,
    seconds_between,
)
from dockcast.sources.files import split_large_scans

LAG_INTERVALS = {
    "bikes_10m": BUCKET,
    "bikes_1h": HOUR,
    "bikes_1d": DAY,
    "bikes_7d": WEEK,
}


def first_arrivals(
    readings: DataFrame, *columns: str, by_hour: bool = False
) -> DataFrame:
    """Deduplicate by ``station_id`` and 10-minute ``ts``, taking ``columns`` from the lowest ``reading_id``.

    Readings with a null timestamp are dropped, null station IDs form one group, and null values are kept.

    ``by_hour`` returns the same rows but shuffles only one row per station and hour. Use it when the
    result is persisted or regrouped, but not when it is immediately joined on station and time.
    """
    timestamped = readings.filter(col("ts").isNotNull())
    if by_hour:
        return _deduplicate_readings_by_hour(timestamped, columns)
    buckets = timestamped.groupBy("station_id", floor_time("ts").alias("ts"))
    return buckets.agg(
        *(min_by(column, "reading_id").alias(column) for column in columns)
    )


def _deduplicate_readings_by_hour(
    readings: DataFrame, columns: tuple[str, ...]
) -> DataFrame:
    slots, slot = range(HOUR // BUCKET), col("slot")

    def first_value_per_slot(column: str) -> Column:
        return array(
            *(min_by(column, when(slot == index, col("reading_id"))) for index in slots)
        )

    hour_start = floor_time("ts", HOUR)
    return (
        split_large_scans(readings, "station_id", hour_start)
        .withColumn("slot", pmod(period_number("ts"), lit(len(slots))).cast("int"))
        .groupBy("station_id", hour_start.alias("start"))
        .agg(
            expr("bit_or(shiftleft(1, slot)) AS present"),
            *(first_value_per_slot(column).alias(column) for column in columns),
        )
        .withColumn("slot", explode(lit(list(slots))))
        .filter(bit_get("present", slot) == 1)
        .select(
            "station_id",
            add_seconds("start", slot * BUCKET).alias("ts"),
            *(get(column, slot).alias(column) for column in columns),
        )
    )


def filter_new_buckets(df: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the rows whose station and bucket are not in ``existing``, using a null-safe anti join."""
    return df.join(
        existing,
        [df[key].eqNullSafe(existing[key]) for key in ("station_id", "ts")],
        "left_anti",
    )


def filter_bucket_range(
    readings: DataFrame, first_bucket: Column | datetime, last_bucket: Column | datetime
) -> DataFrame:
    """Filter readings to an inclusive bucket range. Unlike filtering on floored time, this allows predicate pushdown."""
    ts = col("ts")
    return readings.filter(
        (ts >= lit(first_bucket)) & (ts < add_seconds(lit(last_bucket), BUCKET))
    )


def get_time_range(df: DataFrame, time_column: str = "ts") -> tuple[Column, Column]:
    """Return the minimum and maximum timestamps in ``df`` as literals, which are null if it is empty."""
    min_micros, max_micros = df.agg(
        unix_micros(F.min(time_column)), unix_micros(F.max(time_column))
    ).first()
    return timestamp_micros(lit(min_micros).cast("long")), timestamp_micros(
        lit(max_micros).cast("long")
    )


def drop_null_stations(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``station_id``."""
    return df.filter(col("station_id").isNotNull())


def filter_observations(gold: DataFrame) -> DataFrame:
    """Return the rows of a series with non-null ``station_id`` and ``bikes``."""
    return drop_null_stations(gold).filter(col("bikes").isNotNull())


def build_station_series(readings: DataFrame, by_hour: bool = False) -> DataFrame:
    """Return one ``station_id, ts, bikes`` row per non-null station and bucket; ``bikes`` may be null."""
    return first_arrivals(drop_null_stations(readings), "bikes", by_hour=by_hour)


def build_station_observations(readings: DataFrame) -> DataFrame:
    """Build the series without null counts, as used for model training and evaluation."""
    return filter_observations(build_station_series(readings))


def merge_first_arrivals(stored: DataFrame, load: DataFrame) -> DataFrame:
    """Merge bucketed ``station_id, ts, reading_id, load_number, bikes`` rows into one per station and bucket.

    Keeps the lowest ``reading_id``, breaking ties by the lowest ``load_number``. The merge is
    therefore idempotent and independent of the order in which loads are applied.
    """
    first_arrival = F.min(struct("reading_id", "load_number", "bikes")).alias("winner")
    return (
        stored.unionByName(load)
        .groupBy("station_id", "ts")
        .agg(first_arrival)
        .select("station_id", "ts", "winner.*")
    )


def station_time_window() -> WindowSpec:
    """Return a window partitioned by station and ordered by time."""
    return Window.partitionBy("station_id").orderBy("ts")


def _buckets_to_next() -> Column:
    return (
        seconds_between("ts", lead("ts").over(station_time_window())) / BUCKET
    ).cast("long")


def find_gaps(observations: DataFrame) -> DataFrame:
    """Find ranges of missing buckets between a station's observations, with the counts before and after."""
    return (
        observations.withColumn("n_missing", _buckets_to_next() - 1)
        .withColumn("bikes_after", lead("bikes").over(station_time_window()))
        .filter(col("n_missing") > 0)
        .select(
            "station_id",
            add_seconds("ts", BUCKET).alias("gap_start"),
            add_seconds("ts", col("n_missing") * BUCKET).alias("gap_end"),
            "n_missing",
            col("bikes").alias("bikes_before"),
            "bikes_after",
        )
    )


def find_stuck_counts(
    observations: DataFrame, min_observations: int = BUCKETS_PER_DAY
) -> DataFrame:
    """Find runs of at least ``min_observations`` in which a station reports the same non-zero count.

    Such runs suggest a stuck counter and would be misleading as training data.
    """
    window = station_time_window()
    count_changed = ~col("bikes").eqNullSafe(lag("bikes").over(window))
    return (
        observations.withColumn(
            "run",
            count_if(count_changed).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter(col("bikes") != 0)
        .groupBy("station_id", "run", "bikes")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("n_observations"),
        )
        .filter(col("n_observations") >= min_observations)
        .select("station_id", "first_ts", "last_ts", "bikes", "n_observations")
    )


def fill_gaps(observations: DataFrame, max_age_minutes: int = 60) -> DataFrame:
    """Forward-fill each observation until the next one, for at most ``max_age_minutes``."""
    last_step = least(
        coalesce(_buckets_to_next() - 1, lit(0)),
        lit(max_age_minutes * MINUTE // BUCKET),
    )
    return (
        observations.withColumn("last_step", last_step)
        .withColumn("step", explode(sequence(lit(0), "last_step")))
        .select(
            "station_id",
            add_seconds("ts", col("step") * BUCKET).alias("ts"),
            "bikes",
            (col("step") * (BUCKET // MINUTE)).cast("int").alias("age_minutes"),
        )
    )


def with_lags(series: DataFrame) -> DataFrame:
    """Add lagged counts at the exact offsets in ``LAG_INTERVALS`` and the rolling mean of the previous 24 hours.

    The mean is computed from differences of cumulative sums, because Spark would re-aggregate a
    sliding frame for every row.
    """
    window = Window.partitionBy("station_id").orderBy("bucket")

    def lagged_bikes(seconds: int) -> Column:
        return first("bikes").over(
            window.rangeBetween(-seconds // BUCKET, -seconds // BUCKET)
        )

    def rolling_24h_total(aggregate: Column) -> Column:
        total_before_row = aggregate.over(
            window.rangeBetween(Window.unboundedPreceding, -1)
        )
        total_before_frame = aggregate.over(
            window.rangeBetween(Window.unboundedPreceding, -BUCKETS_PER_DAY - 1)
        )
        return total_before_row - coalesce(total_before_frame, lit(0))

    n_24h = rolling_24h_total(count("bikes"))
    return series.withColumn("bucket", period_number("ts")).select(
        *series.columns,
        *(lagged_bikes(seconds).alias(name) for name, seconds in LAG_INTERVALS.items()),
        try_divide(rolling_24h_total(F.sum("bikes")), n_24h).alias("mean_24h"),
        n_24h.alias("n_24h"),
    )
