"""Streaming queries that process all available input and return the resulting sink table."""

from pyspark.sql import DataFrame, SparkSession

from dockcast.jobs.registry import Registry
from dockcast.operators.predictions import PREDICTION_COLUMNS
from dockcast.operators.registry import CHAMPION, with_test_error
from dockcast.plans.shared_sql import (
    ALIASED_CTE,
    OBSERVATIONS_CTE,
    PAIRS_CTE,
    bucket_sql,
    model_predictions_sql,
)
from dockcast.sources.inputs import DataFolder
from dockcast.streaming import feeds, forecasts
from dockcast.streaming.alerts import raise_alerts


def stream_predictions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed prediction batches into the predictions table, keeping the latest forecasts."""
    data_folder = DataFolder(spark, data_dir)
    warehouse = data_folder.scratch_warehouse("stored_predictions")
    forecasts.upsert_latest_predictions(
        data_folder.stream("prediction_batches"),
        warehouse,
        warehouse.location("checkpoint"),
    )
    return warehouse.read("predictions").select(PREDICTION_COLUMNS)


STREAM_PREDICTIONS_UPSERT_SQL = """
SELECT station_id, ts::TIMESTAMP AS ts, bikes, model_version, prediction_date::TIMESTAMP AS prediction_date
FROM (FROM prediction_batches UNION ALL BY NAME FROM stored_predictions)
WHERE station_id IS NOT NULL AND ts IS NOT NULL AND prediction_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, ts
    ORDER BY prediction_date DESC, batch_id DESC, bikes DESC, model_version DESC) = 1
"""


def stream_monitoring_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every streamed forecast, including superseded ones, to its actual count from the reading stream."""
    data_folder = DataFolder(spark, data_dir)
    warehouse = data_folder.scratch_warehouse()
    readings = data_folder.stream("station_readings", *forecasts.READING_COLUMNS)
    forecasts.match_arriving_actuals(
        readings, warehouse, warehouse.location("checkpoints/actuals")
    )
    predictions = data_folder.stream("prediction_batches")
    forecasts.match_arriving_forecasts(
        predictions, warehouse, warehouse.location("checkpoints/forecasts")
    )
    return warehouse.read("forecast_matches")


STREAM_MONITORING_JOIN_SQL = f"""
WITH {OBSERVATIONS_CTE}, issued AS (SELECT DISTINCT * FROM prediction_batches WHERE bikes IS NOT NULL)
SELECT batch_id, o.station_id, o.ts, model_version, i.bikes AS prediction, o.bikes, i.bikes - o.bikes AS "error"
FROM issued i JOIN observations o ON o.station_id = i.station_id AND o.ts = i.ts::TIMESTAMP
"""


def stream_rolling_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each station's forecast error over sliding 24-hour windows from the reading stream."""
    data_folder = DataFolder(spark, data_dir)
    warehouse = data_folder.scratch_warehouse("stored_predictions")
    readings = data_folder.stream("station_readings", *forecasts.READING_COLUMNS)
    forecasts.track_rolling_quality(
        readings, warehouse, warehouse.location("checkpoint")
    )
    return warehouse.read("rolling_quality")


STREAM_ROLLING_QUALITY_SQL = f"""
WITH {PAIRS_CTE}
SELECT station_id, time_bucket(INTERVAL 6 HOURS, ts) - to_hours(6 * step) AS window_start, count(*) AS n,
    avg(miss) AS bias, avg(abs(miss)) AS mae
FROM pairs, range(4) steps(step) GROUP BY ALL
"""


def stream_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each station's current state from the reading stream, and flag stations that stopped reporting."""
    data_folder = DataFolder(spark, data_dir)
    warehouse = data_folder.scratch_warehouse()
    readings = data_folder.stream(
        "station_readings", *forecasts.READING_COLUMNS, "maintenance", "station_name"
    )
    feeds.track_station_status(readings, warehouse, warehouse.location("checkpoint"))
    return warehouse.read("station_status")


STREAM_STATION_STATUS_SQL = """
SELECT station_id, ts::TIMESTAMP AS last_ts, bikes, maintenance, station_name,
    ts < max(ts) OVER () - INTERVAL 30 MINUTES AS silent
FROM station_readings WHERE station_id IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY ts DESC, reading_id DESC) = 1
"""


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each feed's readings into periods of continuous delivery. Gaps between sessions are outages."""
    data_folder = DataFolder(spark, data_dir)
    warehouse = data_folder.scratch_warehouse()
    readings = data_folder.stream("station_readings", "feed_id", "ts", "arrived_at")
    feeds.track_feed_sessions(readings, warehouse, warehouse.location("checkpoint"))
    return warehouse.read("feed_sessions")


STREAM_FEED_SESSIONS_SQL = """
WITH starts AS (
    SELECT feed_id, ts, arrived_at > ts + INTERVAL 30 MINUTES AS delayed,
        ts > lag(ts) OVER (PARTITION BY feed_id ORDER BY ts) + INTERVAL 30 MINUTES AS opens
    FROM station_readings WHERE ts IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY feed_id ORDER BY ts) AS session FROM starts)
SELECT feed_id, min(ts)::TIMESTAMP AS first_ts, max(ts)::TIMESTAMP AS last_ts, count(*) AS n_rows,
    count(*) FILTER (delayed) AS n_delayed
FROM numbered GROUP BY feed_id, session
"""


def stream_champion_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on readings that deviate from the Champion model's prediction by more than three times its test MAE."""
    data_folder = DataFolder(spark, data_dir)
    tables = (
        "model_configs",
        "model_aliases",
        "model_versions",
        "model_runs",
        "public_holidays",
    )
    warehouse = data_folder.scratch_warehouse(*tables)
    registry = Registry(warehouse)
    champions = with_test_error(registry.serving(CHAMPION), registry.runs)
    readings = data_folder.stream("station_readings", *forecasts.READING_COLUMNS)
    raise_alerts(
        readings,
        champions,
        registry.holidays(),
        warehouse.table("alerts"),
        warehouse.location("checkpoint"),
    )
    return warehouse.read("alerts")


STREAM_CHAMPION_ALERTS_SQL = f"""
WITH RECURSIVE {ALIASED_CTE},
times AS (
    SELECT DISTINCT reading_id, station_id, ts::TIMESTAMP AS seen_at, {bucket_sql("ts")} AS ts, bikes, model_name,
        model_version, test_mae
    FROM station_readings JOIN champions USING (station_id) WHERE ts IS NOT NULL),
{model_predictions_sql("champions", "times")}
SELECT reading_id, station_id, seen_at AS ts, bikes, prediction, model_version
FROM times JOIN model_values USING (model_name, model_version, ts) WHERE abs(prediction - bikes) > 3 * test_mae
"""
