"""Queries on the readings and on each station's 10-minute time series."""

from pyspark.sql import DataFrame, SparkSession

from dockcast.functions.calendar import calendar_features
from dockcast.operators import arrivals, availability, series
from dockcast.operators.holidays import reconcile_holidays
from dockcast.plans.common import (
    read_holidays,
    read_observations,
    read_readings,
    read_series,
    read_table,
)
from dockcast.plans.shared_sql import (
    CALENDAR_FEATURES_SQL,
    DISTRICT_SQL,
    IS_HOLIDAY_SQL,
    OBSERVATIONS_CTE,
    SERIES_CTE,
    bucket_sql,
)

_READINGS = f"""readings AS (
    SELECT DISTINCT * REPLACE ({bucket_sql("ts")} AS ts) FROM station_readings
    WHERE station_id IS NOT NULL AND ts IS NOT NULL)"""
_FIRST_READINGS = f"""{_READINGS},
firsts AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY reading_id) = 1)"""
_BEHIND = f"""{_READINGS}, behind AS (
    SELECT reading_id, station_id, feed_id, ts AS bucket_ts, coalesce(date_diff('minute', ts,
        max(ts) OVER (ORDER BY reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), 0) AS minutes_behind
    FROM readings)"""


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that a 30-minute watermark would drop, and flag whether gold would lose their bucket."""
    return arrivals.find_late_arrivals(read_readings(spark, data_dir))


LATE_READINGS_SQL = f"""
WITH {_BEHIND}
SELECT * EXCLUDE (feed_id), bool_and(minutes_behind >= 30) OVER (PARTITION BY station_id, bucket_ts) AS bucket_lost
FROM behind QUALIFY minutes_behind >= 30
"""


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the gold buckets each feed would lose at watermark delays from ten minutes to two days."""
    return arrivals.count_lost_buckets_by_threshold(read_readings(spark, data_dir))


LATENESS_TRADEOFF_SQL = f"""
WITH {_BEHIND}, buckets AS (
    SELECT arg_min(feed_id, reading_id) AS feed_id, min(minutes_behind) AS minutes_behind
    FROM behind GROUP BY station_id, bucket_ts)
SELECT feed_id, limit_minutes, count(*) FILTER (minutes_behind >= limit_minutes) AS n_lost, count(*) AS n_buckets,
    n_lost / n_buckets AS lost_share
FROM buckets, unnest([10, 30, 60, 180, 720, 1440, 2880]) limits(limit_minutes) GROUP BY 1, 2
"""


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buckets whose duplicate readings have conflicting bike counts."""
    return arrivals.find_conflicting_buckets(read_readings(spark, data_dir))


CONFLICTING_READINGS_SQL = f"""
WITH {_READINGS}
SELECT station_id, ts, count(*) AS n_readings, count(DISTINCT [bikes]) AS n_values,
    arg_min_null(bikes, reading_id) AS kept_bikes, arg_max_null(bikes, reading_id) AS last_bikes,
    min(bikes) AS min_bikes, max(bikes) AS max_bikes
FROM readings GROUP BY ALL HAVING n_values > 1
"""


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals of missing values in each station's time series."""
    return series.find_gaps(read_observations(spark, data_dir))


SERIES_GAPS_SQL = f"""
WITH {OBSERVATIONS_CTE}
SELECT station_id, ts + INTERVAL 10 MINUTES AS gap_start, lead(ts) OVER timeline - INTERVAL 10 MINUTES AS gap_end,
    date_diff('minute', ts, lead(ts) OVER timeline) // 10 - 1 AS n_missing, bikes AS bikes_before,
    lead(bikes) OVER timeline AS bikes_after
FROM observations WINDOW timeline AS (PARTITION BY station_id ORDER BY ts) QUALIFY n_missing > 0
"""


def stuck_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a station reported the same non-zero count for at least a day's worth of observations."""
    return series.find_stuck_counts(read_observations(spark, data_dir))


STUCK_COUNTERS_SQL = f"""
WITH {OBSERVATIONS_CTE}, runs AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ts)
        - row_number() OVER (PARTITION BY station_id, bikes ORDER BY ts) AS run
    FROM observations)
SELECT station_id, min(ts) AS first_ts, max(ts) AS last_ts, bikes, count(*) AS n_observations
FROM runs WHERE bikes <> 0 GROUP BY station_id, bikes, run HAVING n_observations >= 144
"""


def series_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill gaps in each station's time series for up to an hour."""
    return series.fill_gaps(read_observations(spark, data_dir))


SERIES_GAP_FILL_SQL = f"""
WITH {OBSERVATIONS_CTE}, grid AS (
    SELECT station_id, unnest(generate_series(min(ts), max(ts), INTERVAL 10 MINUTES)) AS ts
    FROM observations GROUP BY station_id)
SELECT g.station_id, g.ts, bikes, date_diff('minute', o.ts, g.ts)::INT AS age_minutes
FROM grid g ASOF JOIN observations o ON g.station_id = o.station_id AND g.ts >= o.ts WHERE age_minutes <= 60
"""


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the calendar and holiday features used by the models to each series row."""
    return read_series(spark, data_dir).withColumns(
        calendar_features("ts", read_holidays(spark, data_dir))
    )


TIME_FEATURES_SQL = f"WITH {SERIES_CTE} SELECT *, {CALENDAR_FEATURES_SQL} FROM series"


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the station's lagged bike counts and trailing 24-hour mean to each series row."""
    return series.with_lags(read_series(spark, data_dir))


LAG_FEATURES_SQL = f"""
WITH {SERIES_CTE}
SELECT s.*, m.bikes AS bikes_10m, h.bikes AS bikes_1h, d.bikes AS bikes_1d, w.bikes AS bikes_7d,
    avg(s.bikes) OVER previous_day AS mean_24h, count(s.bikes) OVER previous_day AS n_24h
FROM series s
LEFT JOIN series m ON m.station_id = s.station_id AND m.ts = s.ts - INTERVAL 10 MINUTES
LEFT JOIN series h ON h.station_id = s.station_id AND h.ts = s.ts - INTERVAL 1 HOUR
LEFT JOIN series d ON d.station_id = s.station_id AND d.ts = s.ts - INTERVAL 1 DAY
LEFT JOIN series w ON w.station_id = s.station_id AND w.ts = s.ts - INTERVAL 7 DAYS
WINDOW previous_day AS (PARTITION BY s.station_id ORDER BY s.ts
                        RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 SECOND PRECEDING)
"""


def district_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily bike availability per feed and district, with a rollup per feed."""
    return availability.aggregate_by_district(read_readings(spark, data_dir))


DISTRICT_AVAILABILITY_SQL = f"""
WITH {_FIRST_READINGS},
located AS (SELECT *, ts::DATE AS day, {DISTRICT_SQL} AS district FROM firsts WHERE bikes IS NOT NULL)
SELECT feed_id, day, grouping(district) = 1 AS is_total, district, count(DISTINCT station_id) AS n_stations,
    count(*) AS n_observations, avg(bikes) AS mean_bikes, avg((bikes = 0)::INT) AS empty_share
FROM located GROUP BY feed_id, day, ROLLUP (district)
"""


def unavailable_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous periods in which a station was under maintenance or had no bikes."""
    return availability.find_outage_periods(read_readings(spark, data_dir))


UNAVAILABLE_SPELLS_SQL = f"""
WITH {_FIRST_READINGS},
reasons AS (SELECT *, CASE WHEN maintenance THEN 'maintenance' WHEN bikes = 0 THEN 'empty' END AS reason FROM firsts),
starts AS (
    SELECT *, (lag(reason) OVER timeline = reason AND lag(ts) OVER timeline = ts - INTERVAL 10 MINUTES) IS NOT TRUE
        AS opens
    FROM reasons WINDOW timeline AS (PARTITION BY station_id ORDER BY ts)),
spells AS (SELECT *, sum(opens::INT) OVER (PARTITION BY station_id ORDER BY ts) AS spell FROM starts)
SELECT station_id, min(ts) AS spell_start, max(ts) + INTERVAL 10 MINUTES AS spell_end, reason, 10 * count(*) AS minutes
FROM spells WHERE reason IS NOT NULL GROUP BY station_id, spell, reason
"""


def station_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily pickups and returns per station from changes in its bike count."""
    return availability.compute_daily_flows(read_observations(spark, data_dir))


STATION_FLOWS_SQL = f"""
WITH {OBSERVATIONS_CTE}, steps AS (
    SELECT b.station_id, b.ts::DATE AS day, b.bikes - a.bikes AS change
    FROM observations a JOIN observations b ON a.station_id = b.station_id AND b.ts = a.ts + INTERVAL 10 MINUTES)
SELECT station_id, day, count(*) AS n_steps, sum(greatest(change, 0))::BIGINT AS bikes_in,
    sum(greatest(-change, 0))::BIGINT AS bikes_out, max(abs(change)) AS largest_change
FROM steps GROUP BY ALL
"""


def holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's hourly availability on holidays and weekends with workdays."""
    return availability.aggregate_by_day_type(
        read_observations(spark, data_dir), read_holidays(spark, data_dir)
    )


HOLIDAY_EFFECT_SQL = f"""
WITH {OBSERVATIONS_CTE}, means AS (
    SELECT station_id,
        CASE WHEN {IS_HOLIDAY_SQL} THEN 'holiday' WHEN isodow(ts) >= 6 THEN 'weekend' ELSE 'workday' END AS day_type,
        hour(ts)::INT AS hour, count(*) AS n, avg(bikes) AS mean_bikes
    FROM observations GROUP BY 1, 2, 3)
SELECT m.*, m.mean_bikes / nullif(w.mean_bikes, 0) AS workday_ratio
FROM means m LEFT JOIN means w ON w.station_id = m.station_id AND w.hour = m.hour AND w.day_type = 'workday'
"""


def holiday_calendar_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the holiday table with statutory holidays in the observed years, reporting affected observations."""
    return reconcile_holidays(
        read_observations(spark, data_dir),
        read_table(spark, data_dir, "public_holidays"),
    )


def availability_bands_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bike count percentiles per station and hour, giving an empirical 80% prediction interval."""
    return availability.compute_hourly_percentiles(read_observations(spark, data_dir))
