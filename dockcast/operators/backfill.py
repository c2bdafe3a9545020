"""Find gaps in the predictions table and the point-in-time model version to backfill each one with.

Each station-day is one row with a bitmask of its 144 buckets. Only missing buckets are exploded into rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bit_get,
    col,
    explode,
    expr,
    get,
    lit,
    pmod,
    sequence,
    size,
    timestamp_micros,
    unix_micros,
    when,
)

from dockcast.functions.clock import (
    BUCKET,
    BUCKETS_PER_DAY,
    DAY,
    add_seconds,
    floor_time,
    period_number,
)
from dockcast.operators.registry import version_number

_STATION_DAY_KEY = ["station_id", "day_start"]
_BITS_PER_MASK = 48


def find_incomplete_days(
    readings: DataFrame, predictions: DataFrame, configs: DataFrame
) -> DataFrame:
    """Return the days on which a configured station has a reading but not all 144 predictions.

    Returns:
        ``model_name, station_id, day_start`` and ``holes``, the zero-based indices of the missing buckets.
    """
    day_start = floor_time("ts", DAY).alias("day_start")
    station_days = readings.select("station_id", day_start).dropna().distinct()
    step = pmod(period_number("ts"), lit(BUCKETS_PER_DAY)).cast("int").alias("step")
    masks = [
        expr(
            f"bit_or(IF(step div {_BITS_PER_MASK} = {mask_index}, shiftleft(1L, step % {_BITS_PER_MASK}), 0))"
        )
        for mask_index in range(BUCKETS_PER_DAY // _BITS_PER_MASK)
    ]
    coverage = (
        predictions.filter(col("ts") == floor_time("ts"))
        .select("station_id", day_start, step)
        .groupBy(_STATION_DAY_KEY)
        .agg(array(*masks).alias("filled"))
    )

    def is_missing(bucket_index: Column) -> Column:
        mask = get("filled", (bucket_index / _BITS_PER_MASK).cast("int"))
        return ~bit_get(mask, bucket_index % _BITS_PER_MASK).eqNullSafe(1)

    missing_buckets = F.filter(sequence(lit(0), lit(BUCKETS_PER_DAY - 1)), is_missing)
    return (
        station_days.join(coverage, _STATION_DAY_KEY, "left")
        .filter(~array_min("filled").eqNullSafe(2**_BITS_PER_MASK - 1))
        .join(configs, "station_id")
        .select("model_name", *_STATION_DAY_KEY, missing_buckets.alias("holes"))
    )


def with_as_of_version(days: DataFrame, versions: DataFrame) -> DataFrame:
    """Add ``model_version``: the highest version of ``model_name`` as of ``day_start``, or null if none existed.

    Versions are first aggregated to the highest per effective date, so a model's window partition
    holds at most two rows per day, however many versions it has.
    """
    effective_date = add_seconds(
        floor_time(timestamp_micros(unix_micros("created_at") - 1), DAY), DAY
    )
    daily_versions = versions.groupBy(
        "model_name", effective_date.alias("day_start")
    ).agg(F.max(version_number()).alias("number"))
    as_of_version = F.max("number").over(
        Window.partitionBy("model_name").orderBy("day_start")
    )
    return (
        days.withColumn("is_asked", lit(True))
        .unionByName(daily_versions, allowMissingColumns=True)
        .withColumn("model_version", as_of_version.cast("string"))
        .filter("is_asked")
        .drop("is_asked", "number")
    )


def build_backfill_rows(scored_days: DataFrame) -> DataFrame:
    """Build a prediction row for each missing bucket in ``holes``, for the days that have a ``forecast``."""
    return (
        scored_days.filter(col("forecast").isNotNull())
        .withColumn("step", explode("holes"))
        .select(
            "station_id",
            add_seconds("day_start", col("step") * BUCKET).alias("ts"),
            get("forecast", "step").alias("bikes"),
            "model_version",
            col("day_start").alias("prediction_date"),
        )
    )


def unfilled_days(scored_days: DataFrame) -> DataFrame:
    """Return the days without a forecast, with ``n_holes`` and a ``reason`` of 'no_version' or 'cannot_predict'."""
    reason = when(col("model_version").isNull(), "no_version").otherwise(
        "cannot_predict"
    )
    return scored_days.filter(col("forecast").isNull()).select(
        *_STATION_DAY_KEY,
        "model_name",
        "model_version",
        size("holes").alias("n_holes"),
        reason.alias("reason"),
    )
