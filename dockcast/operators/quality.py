"""Forecast quality metrics, computed from the output of ``monitoring.get_scored_pairs``.

Unless stated otherwise, days and weeks refer to the scoring run rather than the forecast target time.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    floor,
    inline,
    lit,
    percentile_approx,
    row_number,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from dockcast.functions.clock import (
    DAY,
    HOUR,
    add_seconds,
    floor_time,
    seconds_between,
    utc_date,
    utc_hour,
    utc_weekday,
    week_start,
)
from dockcast.operators.predictions import PREDICTION_KEY
from dockcast.operators.skew import hint_sort_merge

# Limits the rank error of approximate quantiles to 1/2000 of a day's pairs.
_QUANTILE_ACCURACY = 2_000


def scoring_day() -> Column:
    """Return the UTC date of a row's scoring run, aliased as ``day``."""
    return utc_date("prediction_date").alias("day")


def _regression_metrics() -> list[Column]:
    error, bikes = col("error"), col("bikes")
    mean_squared_error = avg(error * error)
    return [
        count("*").alias("n"),
        avg(error).alias("bias"),
        avg(F.abs(error)).alias("mae"),
        sqrt(mean_squared_error).alias("rmse"),
        avg(F.abs(try_divide(error, bikes))).alias("mape"),
        when(
            F.min(bikes) < F.max(bikes),
            1 - try_divide(mean_squared_error, var_pop(bikes)),
        ).alias("r2"),
    ]


def compute_daily_metrics(pairs: DataFrame) -> DataFrame:
    """Compute bias, MAE, RMSE, MAPE and R-squared per station, model version and day."""
    return pairs.groupBy("station_id", "model_version", scoring_day()).agg(
        *_regression_metrics()
    )


def compute_weekly_metrics(pairs: DataFrame) -> DataFrame:
    """Compute regression metrics per station, model version and week (starting Monday).

    A null ``model_version`` denotes the rollup over all of a station's versions.
    """
    keys = ["station_id", "model_version", "week_start"]
    pairs_with_week = pairs.withColumn("week_start", week_start(scoring_day()))
    return pairs_with_week.groupingSets(
        [keys, ["station_id", "week_start"]], *keys
    ).agg(*_regression_metrics())


def explode_slices(slice_columns: list[str]) -> Column:
    """Generate ``slice_key, slice_value`` rows: one for 'all' and one for each slice column."""
    slices = {"all": lit("all")} | {
        name: col(name).cast("string") for name in slice_columns
    }
    entries = (
        struct(lit(key).alias("slice_key"), value.alias("slice_value"))
        for key, value in slices.items()
    )
    return inline(array(*entries))


def compute_slice_metrics(
    pairs: DataFrame, slices: Mapping[str, Column] | None = None
) -> DataFrame:
    """Compute daily error metrics across all stations, both overall and per slice value.

    The default slices are the hour, the weekday and whether the station was empty. Pairs are
    pre-aggregated by slice combination, so only the partial sums are exploded.
    """
    if slices is None:
        slices = {
            "hour": utc_hour("ts"),
            "day_of_week": utc_weekday("ts"),
            "empty": col("bikes") == 0,
        }
    error, n = col("error"), F.sum("n")
    return (
        pairs.groupBy(
            scoring_day(), *(value.alias(name) for name, value in slices.items())
        )
        .agg(
            count("*").alias("n"),
            F.sum(error).alias("signed"),
            F.sum(F.abs(error)).alias("absolute"),
            F.sum(error * error).alias("squared"),
        )
        .select("*", explode_slices(list(slices)))
        .groupBy("day", "slice_key", "slice_value")
        .agg(
            n.alias("n"),
            (F.sum("signed") / n).alias("bias"),
            (F.sum("absolute") / n).alias("mae"),
            sqrt(F.sum("squared") / n).alias("rmse"),
        )
    )


def find_largest_errors(pairs: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` largest absolute errors per forecast target day. Each task shuffles only its local top ``k``."""
    rank = row_number().over(
        Window.partitionBy("day").orderBy(desc("abs_error"), *PREDICTION_KEY)
    )
    return (
        pairs.withColumns({"day": utc_date("ts"), "abs_error": F.abs("error")})
        .withColumn("error_rank", rank)
        .filter(col("error_rank") <= k)
        .select(
            "day",
            "error_rank",
            *PREDICTION_KEY,
            "bikes",
            "prediction",
            "model_version",
            "abs_error",
        )
    )


def compute_skill_by_horizon(pairs: DataFrame, observations: DataFrame) -> DataFrame:
    """Compute forecast skill per hour of lead time against a seasonal naive baseline (the count 24 hours earlier)."""
    naive = observations.select(
        "station_id", add_seconds("ts", DAY).alias("ts"), col("bikes").alias("naive")
    )
    horizon = floor(seconds_between(floor_time("prediction_date"), "ts") / HOUR)
    return (
        pairs.join(hint_sort_merge(naive), PREDICTION_KEY)
        .groupBy(horizon.alias("horizon_hours"))
        .agg(
            count("*").alias("n"),
            avg(F.abs("error")).alias("mae"),
            avg(F.abs(col("naive") - col("bikes"))).alias("naive_mae"),
        )
        .withColumn("skill", 1 - try_divide("mae", "naive_mae"))
    )


def estimate_error_quantiles(pairs: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of each day's absolute errors using mergeable sketches."""
    quantiles = percentile_approx(F.abs("error"), [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return pairs.groupBy(scoring_day()).agg(
        count("*").alias("n"),
        quantiles[0].alias("p50"),
        quantiles[1].alias("p90"),
        quantiles[2].alias("p99"),
    )


def compute_live_errors(
    pairs: DataFrame, models: DataFrame, tolerance: float = 1.5
) -> DataFrame:
    """Compare each model's MAE on live forecasts with the ``test_mae`` used to promote it.

    Args:
        pairs: Scored pairs for all model versions.
        models: ``model_name, station_id, model_version, test_mae``.
        tolerance: A model is flagged as ``degraded`` if its live MAE exceeds this multiple of its test MAE.
    """
    join_key = ["station_id", "model_version"]
    live_metrics = pairs.groupBy(join_key).agg(
        count("*").alias("n"), avg(F.abs("error")).alias("live_mae")
    )
    return (
        models.join(live_metrics, join_key, "left")
        .fillna({"n": 0})
        .withColumn("degraded", col("live_mae") > tolerance * col("test_mae"))
        .select("model_name", "model_version", "test_mae", "n", "live_mae", "degraded")
    )
