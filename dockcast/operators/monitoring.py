"""Join actual bike counts with predictions for model monitoring."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count_if, desc, try_divide

from dockcast.functions.clock import is_on_dates, utc_date
from dockcast.operators.predictions import PREDICTION_KEY
from dockcast.operators.skew import hint_sort_merge

# 19 years of one station's 10-minute forecasts, about 50 MB.
MAX_BROADCAST_FORECASTS = 1_000_000

_FORECAST_COLUMNS = ["prediction", "model_version", "prediction_date"]


def _select_forecasts(predictions: DataFrame) -> DataFrame:
    return predictions.withColumnRenamed("bikes", "prediction").select(
        *PREDICTION_KEY, *_FORECAST_COLUMNS
    )


def join_predictions(
    series: DataFrame,
    predictions: DataFrame,
    predicted_days: Collection[date] | None = None,
) -> DataFrame:
    """Left join the series to predictions on station and timestamp.

    If given, ``predicted_days`` must include every UTC date with predictions. Other dates skip the shuffle and sort.
    """
    forecasts = hint_sort_merge(_select_forecasts(predictions))
    if predicted_days is None:
        return series.join(forecasts, PREDICTION_KEY, "left")
    may_match = is_on_dates("ts", predicted_days)
    unmatched = series.filter(~may_match.eqNullSafe(True))
    return (
        series.filter(may_match)
        .join(forecasts, PREDICTION_KEY, "left")
        .unionByName(unmatched, allowMissingColumns=True)
    )


def join_predictions_on_time(
    series: DataFrame,
    predictions: DataFrame,
    most_broadcast_rows: int = MAX_BROADCAST_FORECASTS,
) -> DataFrame:
    """Left join the series to a single station's predictions on timestamp only.

    Intended for single-model deployments. Uses the station with the most predictions, and
    broadcasts them if they do not exceed ``most_broadcast_rows``.
    """
    top_station = (
        predictions.groupBy("station_id")
        .count()
        .orderBy(desc("count"), "station_id")
        .first()
    )
    station_id, n_rows = top_station or (None, 0)
    forecast = (
        _select_forecasts(predictions)
        .filter(col("station_id") == station_id)
        .drop("station_id")
    )
    if n_rows <= most_broadcast_rows:
        forecast = broadcast(forecast)
    return series.join(forecast, "ts", "left").select(
        *PREDICTION_KEY, "bikes", *_FORECAST_COLUMNS
    )


def get_scored_pairs(monitoring: DataFrame) -> DataFrame:
    """Keep rows with both an actual count and a prediction, and add ``error`` (prediction minus actual)."""
    pairs = monitoring.filter(col("bikes").isNotNull() & col("prediction").isNotNull())
    return pairs.withColumn("error", col("prediction") - col("bikes"))


def compute_daily_coverage(
    observations: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Compute coverage and counts of matched and unmatched observations and predictions per station and day."""
    has_actual = col("bikes").isNotNull()
    has_forecast = col("prediction").isNotNull()
    return (
        observations.join(
            hint_sort_merge(_select_forecasts(predictions).filter(has_forecast)),
            PREDICTION_KEY,
            "full",
        )
        .groupBy("station_id", utc_date("ts").alias("day"))
        .agg(
            count_if(has_actual & has_forecast).alias("n_matched"),
            count_if(~has_forecast).alias("n_unscored"),
            count_if(~has_actual).alias("n_unobserved"),
        )
        .withColumn(
            "coverage", try_divide("n_matched", col("n_matched") + col("n_unscored"))
        )
    )
