"""Queries that score stored models and maintain the predictions table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dockcast.functions.clock import utc_date
from dockcast.jobs.cycle import run_daily_cycle
from dockcast.jobs.inference import merge_backlog, run_backfill, run_inference
from dockcast.models.scoring import MODEL_COLUMNS, evaluate_models, with_predictions
from dockcast.operators.predictions import PREDICTION_COLUMNS, build_scoring_grid
from dockcast.operators.registry import BASELINE, CHALLENGER, CHAMPION
from dockcast.operators.series import (
    filter_observations,
    filter_bucket_range,
    build_station_observations,
)
from dockcast.plans.common import (
    read_holidays,
    read_readings,
    read_series,
    read_serving_models,
    read_table,
    scratch_warehouse,
)
from dockcast.plans.shared_sql import (
    ALIASED_CTE,
    CALENDAR_FEATURES_SQL,
    OBSERVATIONS_CTE,
    SERIES_CTE,
    model_predictions_sql,
)

GRID_TIME = datetime(2025, 4, 30, 16, 38, 9, tzinfo=UTC)
INFERENCE_TIME = datetime(2025, 5, 8, 9, 47, 12, tzinfo=UTC)
CYCLE_TIME = datetime(2025, 5, 7, tzinfo=UTC)
EVALUATION_BUCKETS = datetime(2025, 4, 24, 0, 10, tzinfo=UTC), datetime(
    2025, 5, 4, tzinfo=UTC
)

_PREDICTION_COLUMNS = """station_id, ts::TIMESTAMP AS ts, bikes, model_version,
    prediction_date::TIMESTAMP AS prediction_date"""


def prediction_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scoring input: 24 hours in 10-minute steps with calendar features, for every configured station."""
    return build_scoring_grid(
        read_table(spark, data_dir, "model_configs"),
        GRID_TIME,
        read_holidays(spark, data_dir),
    )


PREDICTION_GRID_SQL = f"""
WITH grid AS (SELECT TIMESTAMP '2025-04-30 16:30:00' + to_minutes(10 * step) AS ts FROM range(144) steps(step))
SELECT station_id, ts, {CALENDAR_FEATURES_SQL} FROM model_configs, grid
"""


def inference_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the next 24 hours with every Champion, and return the predictions table after the upsert."""
    tables = (
        "model_configs",
        "model_aliases",
        "model_versions",
        "public_holidays",
        "stored_predictions",
    )
    warehouse = scratch_warehouse(spark, data_dir, *tables)
    run_inference(warehouse, INFERENCE_TIME)
    return warehouse.read("predictions").select(PREDICTION_COLUMNS)


INFERENCE_JOB_SQL = f"""
WITH RECURSIVE {ALIASED_CTE},
times AS (
    SELECT model_name, model_version, TIMESTAMP '2025-05-08 09:40:00' + to_minutes(10 * step) AS ts
    FROM champions, range(144) steps(step)),
{model_predictions_sql("champions", "times")},
scored AS (
    SELECT station_id, ts, prediction AS bikes, model_version, TIMESTAMP '2025-05-08 09:47:12' AS prediction_date
    FROM model_values JOIN model_configs USING (model_name)
    QUALIFY count(prediction) OVER (PARTITION BY station_id) = 144)
SELECT * FROM scored UNION ALL
SELECT * FROM (SELECT {_PREDICTION_COLUMNS} FROM stored_predictions) ANTI JOIN scored USING (station_id, ts)
"""


def prediction_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill predictions for missed runs with the latest model version as of each day; return the inserted rows."""
    tables = (
        "model_configs",
        "model_versions",
        "public_holidays",
        "stored_predictions",
    )
    return run_backfill(
        scratch_warehouse(spark, data_dir, *tables), read_readings(spark, data_dir)
    ).inserted


PREDICTION_BACKFILL_JOB_SQL = f"""
WITH RECURSIVE days AS (SELECT DISTINCT station_id, ts::DATE::TIMESTAMP AS prediction_date FROM station_readings),
in_force AS (
    SELECT station_id, prediction_date, model_name, max(model_version::INT)::VARCHAR AS model_version
    FROM days JOIN model_configs USING (station_id) JOIN model_versions USING (model_name)
    WHERE created_at::TIMESTAMP <= prediction_date GROUP BY ALL),
times AS (SELECT *, prediction_date + to_minutes(10 * step) AS ts FROM in_force, range(144) steps(step)),
{model_predictions_sql("model_versions", "times")},
scored AS (
    SELECT station_id, ts, prediction AS bikes, model_version, prediction_date
    FROM times JOIN model_values USING (model_name, model_version, ts)
    QUALIFY count(prediction) OVER (PARTITION BY station_id, prediction_date) = 144)
SELECT * FROM scored ANTI JOIN (SELECT {_PREDICTION_COLUMNS} FROM stored_predictions) USING (station_id, ts)
"""


def upsert_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the backlog of scored batches, skipping any with null or conflicting keys; return the predictions table."""
    warehouse = scratch_warehouse(spark, data_dir, "stored_predictions")
    merge_backlog(warehouse, read_table(spark, data_dir, "prediction_batches"))
    return warehouse.read("predictions").select(PREDICTION_COLUMNS)


UPSERT_PREDICTIONS_SQL = f"""
WITH batches AS (SELECT DISTINCT * FROM prediction_batches),
rejected AS (
    SELECT batch_id FROM batches GROUP BY batch_id, station_id, ts
    HAVING count(*) > 1 OR station_id IS NULL OR ts IS NULL),
offered AS (
    SELECT * FROM batches ANTI JOIN rejected USING (batch_id) UNION ALL BY NAME SELECT * FROM stored_predictions)
SELECT {_PREDICTION_COLUMNS} FROM offered
QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY batch_id DESC NULLS LAST) = 1
"""


def champion_backscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's full series with its Champion's predictions for the same timestamps."""
    champions = read_serving_models(spark, data_dir, CHAMPION).select(
        "station_id", "model_version", *MODEL_COLUMNS
    )
    return with_predictions(
        read_series(spark, data_dir), champions, read_holidays(spark, data_dir)
    )


CHAMPION_BACKSCORE_SQL = f"""
WITH RECURSIVE {SERIES_CTE}, {ALIASED_CTE},
times AS (SELECT series.*, model_name, model_version FROM series JOIN champions USING (station_id)),
{model_predictions_sql("champions", "times")}
SELECT station_id, ts, bikes, model_version, prediction
FROM times JOIN model_values USING (model_name, model_version, ts)
"""


def fixed_window_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate Baseline, Challenger and Champion on the same ten days, so that their errors are comparable."""
    id_columns = ["model_name", "alias_name", "model_version"]
    models = read_serving_models(
        spark, data_dir, BASELINE, CHALLENGER, CHAMPION
    ).select("station_id", *id_columns, *MODEL_COLUMNS)
    observations = build_station_observations(
        filter_bucket_range(read_readings(spark, data_dir), *EVALUATION_BUCKETS)
    )
    return evaluate_models(models, observations, read_holidays(spark, data_dir)).drop(
        "station_id"
    )


FIXED_WINDOW_EVALUATION_SQL = f"""
WITH RECURSIVE {OBSERVATIONS_CTE}, {ALIASED_CTE},
rivals AS (SELECT * FROM aliased WHERE alias_name IN ('Baseline', 'Challenger', 'Champion')),
times AS (
    SELECT DISTINCT model_name, model_version, ts, bikes FROM observations JOIN rivals USING (station_id)
    WHERE ts > TIMESTAMP '2025-04-24' AND ts <= TIMESTAMP '2025-05-04'),
{model_predictions_sql("model_versions", "times")}
SELECT model_name, alias_name, model_version, count(bikes) AS n_rows, count(prediction) AS n_scored,
    avg(abs(prediction - bikes)) AS mae
FROM rivals LEFT JOIN times USING (model_name, model_version)
LEFT JOIN model_values USING (model_name, model_version, ts) GROUP BY ALL
"""


def daily_cycle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily job cycle from an empty registry, and return that day's observations with their forecasts."""
    warehouse = scratch_warehouse(spark, data_dir, "model_configs", "public_holidays")
    monitoring = run_daily_cycle(warehouse, read_readings(spark, data_dir), CYCLE_TIME)
    return filter_observations(monitoring).filter(
        utc_date("ts") == lit(CYCLE_TIME.date())
    )
