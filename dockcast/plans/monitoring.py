"""Queries that compare predictions with observed values."""

from datetime import UTC, datetime
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from dockcast.functions.clock import DAY, add_seconds, utc_date
from dockcast.jobs.monitoring import refresh_profiles, run_monitoring
from dockcast.jobs.publishing import refresh_catalog_tables
from dockcast.operators import drift, monitoring, quality
from dockcast.operators.changes import compute_change_feed, upserted
from dockcast.operators.predictions import PREDICTION_KEY, deduplicate_by_latest_batch
from dockcast.operators.profiles import compute_daily_profile
from dockcast.operators.registry import CHAMPION, with_test_error
from dockcast.operators.series import (
    filter_bucket_range,
    build_station_observations,
    build_station_series,
    get_time_range,
)
from dockcast.plans.common import (
    CUTOFF,
    read_observations,
    read_readings,
    read_series,
    read_serving_models,
    read_table,
    scratch_warehouse,
    create_warehouse_with_gold_view,
)
from dockcast.plans.shared_sql import (
    ALIASED_CTE,
    FORECASTS_CTE,
    OBSERVATIONS_CTE,
    PAIRS_CTE,
    SERIES_CTE,
    bucket_sql,
)
from dockcast.sources.scratch import materialize, create_scratch_folder

EARLIER_RUN = datetime(2025, 5, 7, 12, tzinfo=UTC)
FIRST_PUBLICATION = datetime(2025, 5, 7, tzinfo=UTC)
RETAINED_FROM = datetime(2025, 4, 3, 12, tzinfo=UTC)

_PUBLISHED_VALUES = {
    "gold": "bikes",
    "predictions": "bikes",
    "monitoring": "prediction",
}
_ERRORS = "count(*) AS n, avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse"
_REGRESSION = f"""{_ERRORS}, avg(abs(miss / bikes)) FILTER (bikes <> 0) AS mape,
    CASE WHEN min(bikes) < max(bikes) THEN 1 - sum(miss * miss) / (count(*) * var_pop(bikes)) END AS r2"""


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_predictions")


def _build_monitoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monitoring rows for the time range covered by predictions. Readings outside it are not scanned."""
    predictions = _read_predictions(spark, data_dir)
    readings = filter_bucket_range(
        read_readings(spark, data_dir), *get_time_range(predictions)
    )
    return monitoring.join_predictions(build_station_series(readings), predictions)


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.get_scored_pairs(_build_monitoring_rows(spark, data_dir))


def monitoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monitoring table and its quality metrics, and return the table."""
    return run_monitoring(
        create_warehouse_with_gold_view(spark, data_dir, "stored_predictions")
    )


MONITORING_JOB_SQL = f"WITH {SERIES_CTE}, {FORECASTS_CTE} SELECT * FROM series LEFT JOIN forecasts USING (station_id, ts)"


def catalog_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold, predictions and monitoring in three runs (the last a no-op), summarizing the tables after each."""
    readings = read_readings(spark, data_dir)
    predictions = _read_predictions(spark, data_dir)
    cutoff = lit(FIRST_PUBLICATION)
    initial_inputs = readings.filter(col("arrived_at") < cutoff), predictions.filter(
        col("prediction_date") < cutoff
    )
    catalog = "spark_catalog"
    schema = f"dockcast_{uuid4().hex}"
    location = create_scratch_folder(spark)
    run_totals, totals_by_files = [], {}
    for run_number, inputs in enumerate(
        [initial_inputs, (readings, predictions), (readings, predictions)], 1
    ):
        refresh_catalog_tables(*inputs, catalog, schema, location=location)
        # A table version's files are immutable, so totals can be reused while the tables point to the same files.
        files = _list_published_files(spark, f"{catalog}.{schema}")
        if files not in totals_by_files:
            totals_by_files[files] = materialize(
                _published_totals(spark, f"{catalog}.{schema}")
            )
        run_totals.append(
            totals_by_files[files].select(lit(run_number).alias("run_number"), "*")
        )
    return reduce(DataFrame.unionByName, run_totals)


def _list_published_files(
    spark: SparkSession, namespace: str
) -> tuple[frozenset[str], ...]:
    return tuple(
        frozenset(spark.table(f"{namespace}.{name}").inputFiles())
        for name in _PUBLISHED_VALUES
    )


def _published_totals(spark: SparkSession, namespace: str) -> DataFrame:
    totals = [
        spark.table(f"{namespace}.{name}")
        .groupBy(
            lit(name).alias("table_name"), "station_id", utc_date("ts").alias("day")
        )
        .agg(
            count("*").alias("n_rows"),
            count(value_col).alias("n_values"),
            avg(value_col).alias("mean_value"),
        )
        for name, value_col in _PUBLISHED_VALUES.items()
    ]
    return reduce(DataFrame.unionByName, totals)


CATALOG_TABLES_JOB_SQL = f"""
WITH {FORECASTS_CTE}, runs(run_number) AS (VALUES (1), (2), (3)),
gold AS (
    SELECT run_number, station_id, {bucket_sql("ts")} AS ts, arg_min_null(bikes, reading_id) AS bikes
    FROM station_readings, runs
    WHERE ts IS NOT NULL AND (run_number > 1 OR arrived_at < TIMESTAMP '2025-05-07') GROUP BY ALL),
seen AS (SELECT * FROM forecasts, runs WHERE run_number > 1 OR prediction_date < TIMESTAMP '2025-05-07'),
published AS (
    SELECT run_number, 'gold' AS table_name, station_id, ts, bikes AS value FROM gold
    UNION ALL SELECT run_number, 'predictions', station_id, ts, prediction FROM seen
    UNION ALL SELECT run_number, 'monitoring', station_id, ts, prediction
    FROM gold LEFT JOIN seen USING (run_number, station_id, ts))
SELECT run_number, table_name, station_id, ts::DATE AS day, count(*) AS n_rows, count(value) AS n_values,
    avg(value) AS mean_value
FROM published GROUP BY ALL
"""


def monitoring_join_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the single-model monitoring table by joining one station's forecast to all stations on timestamp."""
    joined = monitoring.join_predictions_on_time(
        read_series(spark, data_dir), _read_predictions(spark, data_dir)
    )
    return scratch_warehouse(spark, data_dir).table("monitoring").overwrite(joined)


MONITORING_JOIN_ON_TIME_SQL = f"""
WITH {SERIES_CTE}, {FORECASTS_CTE}, watched AS (
    SELECT * EXCLUDE (station_id) FROM forecasts
    WHERE station_id = (SELECT station_id FROM forecasts GROUP BY ALL ORDER BY count(*) DESC, station_id LIMIT 1))
SELECT * FROM series LEFT JOIN watched USING (ts)
"""


def monitoring_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitoring change feed after applying late readings, pending batches and the retention cutoff."""
    readings = read_readings(spark, data_dir)
    stored = _read_predictions(spark, data_dir)
    merged = upserted(
        stored,
        deduplicate_by_latest_batch(
            read_table(spark, data_dir, "prediction_batches")
        ).drop("batch_id"),
        PREDICTION_KEY,
    )
    old_series = build_station_series(
        readings.filter(col("arrived_at") < lit(EARLIER_RUN))
    )
    new_series = build_station_series(readings.filter(col("ts") >= lit(RETAINED_FROM)))
    old_monitoring = monitoring.join_predictions(old_series, stored)
    return compute_change_feed(
        old_monitoring, monitoring.join_predictions(new_series, merged), PREDICTION_KEY
    )


MONITORING_CHANGE_FEED_SQL = f"""
WITH {FORECASTS_CTE},
readings AS (
    SELECT * REPLACE ({bucket_sql("ts")} AS ts) FROM station_readings WHERE station_id IS NOT NULL AND ts IS NOT NULL),
waiting AS (
    SELECT station_id, ts::TIMESTAMP AS ts, bikes AS prediction, model_version,
        prediction_date::TIMESTAMP AS prediction_date
    FROM prediction_batches QUALIFY row_number() OVER (PARTITION BY station_id, ts
        ORDER BY batch_id DESC, bikes DESC, model_version DESC, prediction_date DESC) = 1),
merged AS (SELECT * FROM waiting UNION ALL SELECT * FROM forecasts ANTI JOIN waiting USING (station_id, ts)),
earlier AS (
    SELECT * FROM (SELECT station_id, ts, arg_min_null(bikes, reading_id) AS bikes FROM readings
                   WHERE arrived_at::TIMESTAMP < TIMESTAMP '2025-05-07 12:00:00' GROUP BY ALL)
    LEFT JOIN forecasts USING (station_id, ts)),
later AS (
    SELECT * FROM (SELECT station_id, ts, arg_min_null(bikes, reading_id) AS bikes FROM readings
                   WHERE ts >= TIMESTAMP '2025-04-03 12:00:00' GROUP BY ALL)
    LEFT JOIN merged USING (station_id, ts)),
images AS (
    SELECT *, false AS is_new FROM (FROM earlier EXCEPT FROM later)
    UNION ALL SELECT *, true FROM (FROM later EXCEPT FROM earlier))
SELECT station_id, ts,
    CASE WHEN count(*) OVER (PARTITION BY station_id, ts) = 1 THEN if(is_new, 'insert', 'delete')
         ELSE if(is_new, 'update_postimage', 'update_preimage') END AS change_type,
    bikes, prediction, model_version, prediction_date
FROM images
"""


def quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return regression metrics per station, model version and scoring date."""
    metrics = quality.compute_daily_metrics(_pairs(spark, data_dir))
    return scratch_warehouse(spark, data_dir).table("quality_daily").overwrite(metrics)


QUALITY_DAILY_SQL = f"WITH {PAIRS_CTE} SELECT station_id, model_version, day, {_REGRESSION} FROM pairs GROUP BY ALL"


def quality_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return regression metrics per station, week and model version, with a rollup across versions."""
    metrics = quality.compute_weekly_metrics(_pairs(spark, data_dir))
    return scratch_warehouse(spark, data_dir).table("quality_weekly").overwrite(metrics)


QUALITY_WEEKLY_SQL = f"""
WITH {PAIRS_CTE}, weeks AS (SELECT *, date_trunc('week', day)::DATE AS week_start FROM pairs)
SELECT station_id, model_version, week_start, {_REGRESSION}
FROM weeks GROUP BY station_id, week_start, ROLLUP (model_version)
"""


def quality_sliced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily error metrics across stations, overall and by hour, weekday and whether the station was empty."""
    return quality.compute_slice_metrics(_pairs(spark, data_dir))


QUALITY_SLICED_SQL = f"""
WITH {PAIRS_CTE}, sliced AS (
    SELECT day, miss, unnest(['all', 'hour', 'day_of_week', 'empty']) AS slice_key,
        unnest(['all', hour(ts)::VARCHAR, (isodow(ts) - 1)::VARCHAR, (bikes = 0)::VARCHAR]) AS slice_value
    FROM pairs)
SELECT day, slice_key, slice_value, {_ERRORS} FROM sliced GROUP BY ALL
"""


def monitor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics of actual and predicted bike counts per scoring date."""
    return compute_daily_profile(_build_monitoring_rows(spark, data_dir))


MONITOR_PROFILE_SQL = f"""
WITH {SERIES_CTE}, {FORECASTS_CTE}, measures AS (
    SELECT prediction_date::DATE AS day, unnest(['bikes', 'prediction']) AS column_name,
        unnest([bikes::DOUBLE, prediction]) AS x
    FROM series JOIN forecasts USING (station_id, ts))
SELECT day, column_name, count(*) AS n_rows, count(*) - count(x) AS n_null, count(*) FILTER (x = 0) AS n_zero,
    count(DISTINCT x) AS n_distinct, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value,
    stddev_samp(x) AS stddev_value
FROM measures GROUP BY ALL
"""


def monitor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drift in each station's actual and predicted bike counts between consecutive scoring dates."""
    return drift.compute_daily_station_drift(_pairs(spark, data_dir))


MONITOR_DRIFT_SQL = f"""
WITH {PAIRS_CTE},
measures AS (
    SELECT station_id, day, unnest(['bikes', 'prediction']) AS column_name, unnest([bikes::DOUBLE, prediction]) AS x
    FROM pairs),
samples AS (SELECT station_id, day, column_name, list(x) AS xs FROM measures GROUP BY ALL),
steps AS (
    SELECT a.*, b.xs AS earlier, unnest(list_distinct(a.xs || b.xs)) AS step
    FROM samples a
    JOIN samples b ON a.station_id = b.station_id AND a.column_name = b.column_name AND a.day = b.day + 1),
gaps AS (
    SELECT station_id, day, column_name, len(xs) AS n, len(earlier) AS n_before,
        list_avg(xs) - list_avg(earlier) AS mean_shift,
        abs(len(list_filter(xs, lambda x: x <= step)) / n - len(list_filter(earlier, lambda x: x <= step)) / n_before)
            AS gap,
        lead(step) OVER (PARTITION BY station_id, day, column_name ORDER BY step) - step AS width
    FROM steps)
SELECT station_id, day, column_name, n, n_before, mean_shift, max(gap) AS ks_distance,
    coalesce(sum(gap * width), 0) AS wasserstein_distance
FROM gaps GROUP BY ALL
"""


def monitor_baseline_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's weekly population stability index (PSI) of bike counts against its training period."""
    return drift.compute_weekly_psi(read_observations(spark, data_dir), CUTOFF)


MONITOR_BASELINE_DRIFT_SQL = f"""
WITH {OBSERVATIONS_CTE},
binned AS (
    SELECT station_id, CASE WHEN ts > TIMESTAMP '2025-04-24' THEN date_trunc('week', ts)::DATE END AS week_start,
        len(list_filter([0, 2, 5, 10, 20], lambda upper_end: bikes > upper_end)) AS own_bin
    FROM observations),
shares AS (
    SELECT station_id, week_start, bin, count(*) AS n, (count(*) FILTER (own_bin = bin) + 0.5) / (count(*) + 3) AS share
    FROM binned, range(6) bins(bin) GROUP BY ALL)
SELECT station_id, w.week_start, b.n AS n_baseline, w.n AS n_week,
    sum((w.share - b.share) * ln(w.share / b.share)) AS stability_index
FROM shares w JOIN shares b USING (station_id, bin) WHERE w.week_start IS NOT NULL AND b.week_start IS NULL GROUP BY ALL
"""


def monitor_refresh_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh daily and weekly profile and drift metrics for every measure, per model version and slice."""
    return refresh_profiles(
        scratch_warehouse(spark, data_dir), _build_monitoring_rows(spark, data_dir)
    )


def monitoring_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction coverage per station and day, with counts of unmatched observations and predictions."""
    return monitoring.compute_daily_coverage(
        read_observations(spark, data_dir), _read_predictions(spark, data_dir)
    )


MONITORING_COVERAGE_SQL = f"""
WITH {OBSERVATIONS_CTE}, {FORECASTS_CTE}
SELECT station_id, ts::DATE AS day, count(bikes + prediction) AS n_matched, count(bikes) - n_matched AS n_unscored,
    count(prediction) - n_matched AS n_unobserved, n_matched / nullif(count(bikes), 0) AS coverage
FROM observations FULL JOIN (FROM forecasts WHERE prediction IS NOT NULL) USING (station_id, ts) GROUP BY 1, 2
"""


def champion_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each Champion's production MAE with its test MAE to flag degraded models for replacement."""
    champions = with_test_error(
        read_serving_models(spark, data_dir, CHAMPION),
        read_table(spark, data_dir, "model_runs"),
    )
    return quality.compute_live_errors(_pairs(spark, data_dir), champions)


CHAMPION_DEGRADATION_SQL = f"""
WITH {PAIRS_CTE}, {ALIASED_CTE}
SELECT model_name, model_version, test_mae, count(miss) AS n, avg(abs(miss)) AS live_mae,
    live_mae > 1.5 * test_mae AS degraded
FROM champions LEFT JOIN pairs USING (station_id, model_version) GROUP BY 1, 2, 3
"""


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest absolute forecast errors per day across all stations."""
    return quality.find_largest_errors(_pairs(spark, data_dir))


WORST_PREDICTIONS_SQL = f"""
WITH {PAIRS_CTE}
SELECT ts::DATE AS day,
    (row_number() OVER (PARTITION BY ts::DATE ORDER BY abs(miss) DESC, station_id, ts))::INT AS error_rank,
    station_id, ts, bikes, prediction, model_version, abs(miss) AS abs_error
FROM pairs QUALIFY error_rank <= 10
"""


def forecast_skill_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE and forecast skill by horizon against a seasonal naive baseline (the count 24 hours earlier)."""
    predictions = _read_predictions(spark, data_dir)
    start_ts, end_ts = get_time_range(predictions)
    readings = filter_bucket_range(
        read_readings(spark, data_dir), add_seconds(start_ts, -DAY), end_ts
    )
    observations = build_station_observations(readings)
    pairs = monitoring.get_scored_pairs(
        monitoring.join_predictions(observations, predictions)
    )
    return quality.compute_skill_by_horizon(pairs, observations)


FORECAST_SKILL_BY_HORIZON_SQL = f"""
WITH {PAIRS_CTE}
SELECT floor(epoch(p.ts - {bucket_sql("prediction_date")}) / 3600)::BIGINT AS horizon_hours, count(*) AS n,
    avg(abs(miss)) AS mae, avg(abs(o.bikes - p.bikes)) AS naive_mae, 1 - mae / nullif(naive_mae, 0) AS skill
FROM pairs p JOIN observations o ON o.station_id = p.station_id AND o.ts = p.ts - INTERVAL 24 HOURS GROUP BY 1
"""


def error_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily percentiles of the absolute forecast error across all stations."""
    return quality.estimate_error_quantiles(_pairs(spark, data_dir))
