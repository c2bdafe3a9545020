"""Baseline models: each station's overall mean and its mean per weekday and hour.

Bike counts are small integers, so observations are first aggregated into a frequency table. This
takes a single pass and is sufficient to compute both the mean and its absolute error.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, lit, try_divide, unix_date, when

from dockcast.functions.clock import utc_date, utc_hour, utc_weekday
from dockcast.operators.splits import is_training


def _count_where(condition: Column) -> Column:
    return F.sum(when(condition, col("count")).otherwise(0))


def _mean_over(window: WindowSpec, condition: Column) -> Column:
    total = F.sum(when(condition, col("bikes").cast("double") * col("count")))
    return try_divide(total.over(window), _count_where(condition).over(window))


def _mae_where(prediction: Column, condition: Column) -> Column:
    total = F.sum(when(condition, F.abs(prediction - col("bikes")) * col("count")))
    return try_divide(total, _count_where(condition))


def fit_means(observations: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Compute the training mean and its errors for each station in ``cutoffs`` with both training and test rows."""
    is_train = col("training")
    mean = col("mean_bikes")
    return (
        observations.join(cutoffs.select("station_id", "cutoff"), "station_id")
        .groupBy("station_id", is_training().alias("training"), "bikes")
        .count()
        .withColumn(
            "mean_bikes", _mean_over(Window.partitionBy("station_id"), is_train)
        )
        .groupBy("station_id", "mean_bikes")
        .agg(
            _count_where(is_train).alias("n_train"),
            _count_where(~is_train).alias("n_test"),
            _mae_where(mean, is_train).alias("train_mae"),
            _mae_where(mean, ~is_train).alias("test_mae"),
        )
        .filter((col("n_train") > 0) & (col("n_test") > 0))
    )


def weekly_profile_errors(observations: DataFrame, cutoff: datetime) -> DataFrame:
    """Compare the MAE of each station's mean per weekday and hour with that of its overall mean.

    Falls back to the overall mean for weekday and hour combinations missing from the training set.
    """
    is_train = col("training")
    overall_mean = col("overall_mean")
    hour_mean = col("hour_mean")
    prediction = coalesce(hour_mean, overall_mean)
    # Repartition once so the count, both windows and the final aggregation share a single shuffle.
    return (
        observations.repartition("station_id")
        .groupBy(
            "station_id",
            utc_weekday("ts").alias("weekday"),
            utc_hour("ts").alias("hour"),
            is_training(cutoff).alias("training"),
            "bikes",
        )
        .count()
        .withColumn(
            "hour_mean",
            _mean_over(Window.partitionBy("station_id", "weekday", "hour"), is_train),
        )
        .withColumn(
            "overall_mean", _mean_over(Window.partitionBy("station_id"), is_train)
        )
        .groupBy("station_id")
        .agg(
            _count_where(is_train).alias("n_train"),
            _count_where(~is_train).alias("n_test"),
            _count_where(~is_train & hour_mean.isNull()).alias("n_fallback"),
            _mae_where(prediction, is_train).alias("train_mae"),
            _mae_where(prediction, ~is_train).alias("test_mae"),
            _mae_where(overall_mean, ~is_train).alias("baseline_mae"),
        )
        .filter(col("n_train") > 0)
    )


def retraining_backtest(observations: DataFrame) -> DataFrame:
    """Compare, per station and day, the MAE of the mean of all prior days with that of the first day's mean."""
    all_rows = lit(True)
    day_window = Window.partitionBy("station_id").orderBy(unix_date("day"))
    prior_days = day_window.rangeBetween(Window.unboundedPreceding, -1)
    return (
        observations.groupBy("station_id", utc_date("ts").alias("day"), "bikes")
        .count()
        .withColumns(
            {
                "n_train": F.sum("count").over(prior_days),
                "mean_bikes": _mean_over(prior_days, all_rows),
            }
        )
        .filter(col("n_train").isNotNull())
        .withColumn("first_mean", first("mean_bikes").over(day_window))
        .groupBy("station_id", "day")
        .agg(
            first("n_train").alias("n_train"),
            F.sum("count").alias("n_test"),
            first("mean_bikes").alias("mean_bikes"),
            _mae_where(col("mean_bikes"), all_rows).alias("retrained_mae"),
            _mae_where(col("first_mean"), all_rows).alias("frozen_mae"),
        )
    )
