"""Streaming jobs that upsert forecasts and evaluate them against incoming actuals.

Rows may arrive arbitrarily late, and a reading with a lower ID may still replace an actual count.
Spark's state would grow without bound, so state is stored in tables partitioned by day instead.
Each micro-batch is idempotent, and reads and rewrites only the affected partitions.
"""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, window

from dockcast.functions.clock import is_on_dates
from dockcast.operators.monitoring import join_predictions, get_scored_pairs
from dockcast.operators.predictions import PREDICTION_KEY, freshest
from dockcast.operators.series import first_arrivals, drop_null_stations
from dockcast.sources.table import get_distinct_dates
from dockcast.sources.warehouse import Warehouse
from dockcast.streaming.runner import for_each_batch

READING_COLUMNS = ["station_id", "ts", "reading_id", "bikes"]


def upsert_latest_predictions(
    scored: DataFrame, warehouse: Warehouse, checkpoint: str
) -> None:
    """Upsert scored rows into ``predictions``, never replacing a newer forecast with an older one.

    Rows with a null key or ``prediction_date`` are quarantined in ``unplaced_predictions``.
    """
    is_valid = (
        col("station_id").isNotNull()
        & col("ts").isNotNull()
        & col("prediction_date").isNotNull()
    )

    def merge_batch(batch_df: DataFrame, label: str) -> None:
        warehouse.table("unplaced_predictions").append(
            batch_df.filter(~is_valid), label
        )
        warehouse.table("predictions").merge(batch_df.filter(is_valid), freshest)

    for_each_batch(scored, merge_batch, checkpoint)


def match_arriving_actuals(
    readings: DataFrame, warehouse: Warehouse, checkpoint: str
) -> None:
    """Update ``forecast_matches`` with new actuals. :func:`match_arriving_forecasts` handles the other join side."""

    def keep_first(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return first_arrivals(
            existing_df.unionByName(incoming_df), "reading_id", "bikes"
        )

    def merge_batch(batch_df: DataFrame, _: str) -> None:
        days = get_distinct_dates(batch_df)
        warehouse.table("match_actuals").merge(batch_df, keep_first, days)
        _refresh_matches(warehouse, days)

    for_each_batch(
        drop_null_stations(readings).select(READING_COLUMNS), merge_batch, checkpoint
    )


def match_arriving_forecasts(
    scored: DataFrame, warehouse: Warehouse, checkpoint: str
) -> None:
    """Join all forecasts, including superseded ones, to their actuals and write them to ``forecast_matches``.

    This job and :func:`match_arriving_actuals` may run in either order, but not concurrently.
    """

    def merge_batch(batch_df: DataFrame, _: str) -> None:
        days = get_distinct_dates(batch_df)
        warehouse.table("match_forecasts").merge(
            batch_df,
            lambda existing_df, incoming_df: existing_df.unionByName(
                incoming_df
            ).distinct(),
            days,
        )
        _refresh_matches(warehouse, days)

    for_each_batch(
        scored.dropna(subset=[*PREDICTION_KEY, "bikes"]), merge_batch, checkpoint
    )


def _refresh_matches(warehouse: Warehouse, days: Collection[date]) -> None:
    actuals = warehouse.table("match_actuals")
    forecasts = warehouse.table("match_forecasts")
    days = set(days) & actuals.written_days() & forecasts.written_days()
    if days:
        forecasts_df = forecasts.read_days(days).withColumnRenamed(
            "bikes", "prediction"
        )
        warehouse.table("forecast_matches").replace_days(
            get_scored_pairs(
                forecasts_df.join(actuals.read_days(days), PREDICTION_KEY)
            ),
            days,
        )


def track_rolling_quality(
    readings: DataFrame, warehouse: Warehouse, checkpoint: str
) -> None:
    """Update ``rolling_quality`` with each station's forecast error over 24-hour windows sliding every 6 hours."""
    pairs_table = warehouse.table("rolling_pairs")

    def keep_first(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return first_arrivals(
            existing_df.unionByName(incoming_df), "reading_id", "error"
        )

    def update_metrics(batch_df: DataFrame, _: str) -> None:
        forecasts_df = (
            warehouse.table("predictions")
            .read_days(get_distinct_dates(batch_df))
            .dropna(subset="bikes")
        )
        days = get_distinct_dates(forecasts_df)
        actuals_df = first_arrivals(
            batch_df.filter(is_on_dates("ts", days)), "reading_id", "bikes"
        )
        matched_df = join_predictions(actuals_df, forecasts_df).dropna(
            subset="prediction"
        )
        pairs_table.merge(
            matched_df.withColumn("error", col("prediction") - col("bikes")),
            keep_first,
            days,
        )

        window_start_days = _include_adjacent_days(days, -1)
        metrics_df = (
            pairs_table.read_days(_include_adjacent_days(window_start_days, 1))
            .filter(col("error").isNotNull())
            .groupBy(
                "station_id",
                window("ts", "24 hours", "6 hours")["start"].alias("window_start"),
            )
            .agg(
                count("*").alias("n"),
                avg("error").alias("bias"),
                avg(F.abs("error")).alias("mae"),
            )
            .filter(is_on_dates("window_start", window_start_days))
        )
        warehouse.table("rolling_quality").replace_days(metrics_df, window_start_days)

    for_each_batch(
        drop_null_stations(readings).select(READING_COLUMNS), update_metrics, checkpoint
    )


def _include_adjacent_days(days: Collection[date], offset_days: int) -> set[date]:
    return {*days, *(day + timedelta(days=offset_days) for day in days)}
