"""Jobs that write the ``predictions`` table."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from dockcast.functions.clock import as_utc, grid_bounds
from dockcast.jobs.registry import Registry
from dockcast.models.scoring import MODEL_COLUMNS, forecast_next_day, with_day_forecasts
from dockcast.operators.backfill import (
    find_incomplete_days,
    build_backfill_rows,
    unfilled_days,
    with_as_of_version,
)
from dockcast.operators.predictions import (
    PREDICTION_KEY,
    find_ambiguous_batches,
    deduplicate_by_latest_batch,
)
from dockcast.operators.registry import CHAMPION
from dockcast.operators.skew import hint_sort_merge, salted_join
from dockcast.sources.files import limit_task_size, estimate_task_count
from dockcast.sources.scratch import materialize
from dockcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Tree models compress far better than time series, so file size is a poor estimate of task memory usage.
_VERSIONS_PER_TASK = 5_000


@dataclass(frozen=True)
class InferenceReport:
    """The first and last timestamps of the forecast grid, and the number of predictions written."""

    first_ts: datetime
    last_ts: datetime
    rows_written: int


@dataclass(frozen=True)
class BackfillReport:
    """The rows inserted by a backfill, and the station-days that still have missing predictions."""

    inserted: DataFrame
    unfilled: DataFrame


def run_inference(warehouse: Warehouse, now: datetime | None = None) -> InferenceReport:
    """Forecast the 24 hours from ``now`` with each station's Champion model and upsert into ``predictions``."""
    now = as_utc(now)
    registry = Registry(warehouse)
    predictions = warehouse.table("predictions")
    predictions.create_if_missing()

    champions = registry.serving(CHAMPION).select(
        "station_id", "model_version", *MODEL_COLUMNS
    )
    first_ts, last_ts = grid_bounds(now)
    forecasts = materialize(
        forecast_next_day(
            champions, now, registry.holidays([first_ts.year, last_ts.year])
        )
    )
    updates = forecasts.withColumns(
        {"prediction_date": lit(now), "batch_id": lit(None).cast("long")}
    )
    predictions.upsert(updates, PREDICTION_KEY, days={first_ts.date(), last_ts.date()})

    report = InferenceReport(first_ts, last_ts, forecasts.count())
    log.info(
        "Wrote %d predictions for %s to %s", report.rows_written, first_ts, last_ts
    )
    return report


def run_backfill(
    warehouse: Warehouse, readings: DataFrame | None = None
) -> BackfillReport:
    """Backfill missing rows in ``predictions`` using the latest model version as of the start of each day.

    Covers the days on which a configured station has ``readings`` (gold by default). Existing rows are preserved,
    so the job is idempotent. A day with no model version, or with any scoring failure, gets no rows and is
    recorded in ``unfilled_days``. Falling back to an older version would misrepresent which model was in service.
    """
    registry = Registry(warehouse)
    predictions = warehouse.table("predictions")
    predictions.create_if_missing()
    readings = warehouse.read("gold") if readings is None else readings

    join_keys = ["model_name", "model_version"]
    days = with_as_of_version(
        find_incomplete_days(readings, predictions.read(), registry.configs),
        registry.versions,
    )
    # Station-day rows are small but slow to score, so set the partition count explicitly instead of relying on size.
    repartitioned = days.repartition(
        max(estimate_task_count(days), registry.versions.count() // _VERSIONS_PER_TASK),
        *join_keys,
    )
    models = repartitioned.join(
        hint_sort_merge(registry.versions.select(*join_keys, *MODEL_COLUMNS)),
        join_keys,
        "left",
    )
    with limit_task_size(models):
        scored = materialize(
            with_day_forecasts(
                models, Registry(warehouse.with_views(gold=readings)).holidays()
            )
        )

    report = BackfillReport(
        build_backfill_rows(scored),
        warehouse.table("unfilled_days").overwrite(unfilled_days(scored)),
    )
    predictions.merge(
        report.inserted.withColumn("batch_id", lit(None).cast("long")),
        DataFrame.unionByName,
    )
    if n_unfilled := report.unfilled.count():
        log.warning(
            "%d station days keep their holes; see the table unfilled_days", n_unfilled
        )
    return report


def merge_backlog(warehouse: Warehouse, batches: DataFrame) -> DataFrame:
    """Upsert scored batches into ``predictions`` in one atomic write, equivalent to applying them sequentially.

    Returns:
        The ``rejected_batches`` table, listing batches skipped entirely because of null or conflicting keys.
    """
    predictions = warehouse.table("predictions")
    predictions.create_if_missing()
    rejected = warehouse.table("rejected_batches").overwrite(
        find_ambiguous_batches(batches)
    )
    accepted = salted_join(
        batches,
        rejected,
        ["batch_id"],
        struct(*PREDICTION_KEY),
        rows_per_salt=1_000_000,
        how="left_anti",
    )
    predictions.upsert(
        materialize(deduplicate_by_latest_batch(accepted)), PREDICTION_KEY
    )
    return rejected
