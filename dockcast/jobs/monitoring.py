"""Monitoring job that joins actual counts to predictions and computes quality and drift metrics."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame

from dockcast.operators.changes import compute_change_feed
from dockcast.operators.monitoring import join_predictions, get_scored_pairs
from dockcast.operators.predictions import PREDICTION_KEY
from dockcast.operators.profiles import (
    DRIFT_COLUMNS,
    SEGMENT_KEY,
    compute_daily_histograms,
    compute_segment_statistics,
)
from dockcast.operators.quality import compute_daily_metrics, compute_weekly_metrics
from dockcast.operators.series import drop_null_stations
from dockcast.sources.scratch import materialize
from dockcast.sources.table import get_distinct_dates
from dockcast.sources.warehouse import Warehouse


def run_monitoring(warehouse: Warehouse) -> DataFrame:
    """Overwrite ``monitoring`` from gold and the predictions, and refresh the daily and weekly quality metrics."""
    predictions = warehouse.read("predictions")
    joined = join_predictions(
        drop_null_stations(warehouse.read("gold")),
        predictions,
        get_distinct_dates(predictions),
    )
    monitoring = warehouse.table("monitoring").overwrite(joined)
    warehouse.table("quality_daily").overwrite(
        compute_daily_metrics(get_scored_pairs(monitoring))
    )
    warehouse.table("quality_weekly").overwrite(
        compute_weekly_metrics(get_scored_pairs(monitoring))
    )
    return monitoring


def monitoring_changes(
    warehouse: Warehouse, since: int | None = None, until: int | None = None
) -> DataFrame:
    """Return the change feed between two versions of ``monitoring``, by default the latest two.

    Version 0 is the empty table.
    """
    table = warehouse.table("monitoring")
    until = table.version() if until is None else until
    since = until - 1 if since is None else since
    end_snapshot = table.read(until)
    return compute_change_feed(
        table.read(since) if since else end_snapshot.limit(0),
        end_snapshot,
        PREDICTION_KEY,
    )


def refresh_profiles(
    warehouse: Warehouse,
    monitoring: DataFrame,
    slices: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Overwrite ``monitor_histograms``, ``monitor_profiles`` and ``monitor_drift``.

    Returns:
        The profile and drift statistics in a single DataFrame.
    """
    histograms = warehouse.table("monitor_histograms").overwrite(
        compute_daily_histograms(monitoring, slices)
    )
    statistics = materialize(compute_segment_statistics(histograms))
    warehouse.table("monitor_profiles").overwrite(statistics.drop(*DRIFT_COLUMNS))
    drift = statistics.selectExpr(
        *SEGMENT_KEY, "window_start", "n_rows - n_null AS n", *DRIFT_COLUMNS
    )
    warehouse.table("monitor_drift").overwrite(drift.dropna(subset=DRIFT_COLUMNS))
    return statistics
