"""Check that sketch and histogram estimates match exact results within their documented error bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from dockcast.jobs.monitoring import refresh_profiles
from dockcast.plans import monitoring, series, snapshots
from dockcast.plans.shared_sql import FILENAME_TIME_SQL, OBSERVATIONS_CTE, PAIRS_CTE
from tests.support.comparing import connect_duckdb
from tests.support.rows import (
    GOLD_SCHEMA,
    parse_utc,
    make_dataframe,
    collect_sorted_rows,
)


def assert_quantiles(
    rows: list[tuple], samples: list[tuple], probabilities: tuple, rank_error: float
) -> None:
    """Assert that each quantile estimate is within ``rank_error`` of its target rank.

    ``rows`` hold group keys, a count and three estimates; ``samples`` hold the same keys and their sorted values.
    """
    for (*key, n, low, middle, high), (*expected_key, values) in zip(
        rows, samples, strict=True
    ):
        assert (key, n) == (expected_key, len(values))
        for probability, estimate in zip(
            probabilities, (low, middle, high), strict=True
        ):
            min_rank = math.floor((probability - rank_error) * n)
            max_rank = math.ceil((probability + rank_error) * n) + 1
            assert (
                values[max(min_rank, 1) - 1] <= estimate <= values[min(max_rank, n) - 1]
            )


def test_error_quantiles(spark, data_dir):
    exact_sql = f"WITH {PAIRS_CTE} SELECT day, list_sort(list(abs(miss))) FROM pairs GROUP BY 1 ORDER BY 1"
    rows = collect_sorted_rows(monitoring.error_quantiles_approx(spark, data_dir))
    assert_quantiles(
        rows,
        connect_duckdb(data_dir).sql(exact_sql).fetchall(),
        (0.5, 0.9, 0.99),
        rank_error=0.002,
    )


def test_availability_bands(spark, data_dir):
    exact_sql = f"""WITH {OBSERVATIONS_CTE}
        SELECT station_id, hour(ts), list_sort(list(bikes)) FROM observations GROUP BY 1, 2 ORDER BY 1, 2"""
    rows = collect_sorted_rows(series.availability_bands_approx(spark, data_dir))
    assert_quantiles(
        rows,
        connect_duckdb(data_dir).sql(exact_sql).fetchall(),
        (0.1, 0.5, 0.9),
        rank_error=0.01,
    )


def test_distinct_bikes(spark, data_dir):
    exact_sql = f"""
        WITH countries AS (SELECT feed_id, ({FILENAME_TIME_SQL})::DATE AS day, unnest(countries) AS c FROM bronze_snapshots),
        cities AS (SELECT feed_id, day, unnest(c.cities) AS city FROM countries WHERE day IS NOT NULL),
        places AS (SELECT feed_id, day, unnest(city.places) AS place FROM cities),
        sightings AS (SELECT feed_id, day, unnest(place.bike_numbers) AS bike FROM places)
        SELECT feed_id, day, count(*), count(DISTINCT bike) FROM sightings WHERE bike IS NOT NULL
        GROUP BY CUBE (feed_id, day) ORDER BY 1, 2"""
    expected = [
        (*rest, pytest.approx(n, rel=0.05, abs=2))
        for *rest, n in connect_duckdb(data_dir).sql(exact_sql).fetchall()
    ]
    assert (
        collect_sorted_rows(snapshots.distinct_bikes_approx(spark, data_dir))
        == expected
    )


def measures_by_segment(data_dir: str) -> dict[tuple, pd.Series]:
    """Return the unaggregated values for each monitored segment, column and window."""
    measures_pdf = connect_duckdb(data_dir).sql(f"""
        WITH rows AS (FROM ({monitoring.MONITORING_JOB_SQL}) WHERE prediction_date IS NOT NULL),
        windowed AS (
            SELECT *, unnest(['day', 'week']) AS granularity,
                unnest([prediction_date::DATE, date_trunc('week', prediction_date)::DATE]) AS window_start FROM rows),
        versioned AS (SELECT *, unnest([model_version, 'all']) AS version FROM windowed),
        sliced AS (
            SELECT *, unnest(['all', 'day_part', 'weekend', 'empty']) AS slice_key,
                unnest(['all', ['night', 'morning', 'afternoon', 'evening'][hour(ts) // 6 + 1],
                        (isodow(ts) > 5)::VARCHAR, coalesce((bikes = 0)::VARCHAR, 'unknown')]) AS slice_value
            FROM versioned)
        SELECT granularity, version, slice_key, slice_value,
            unnest(['bikes', 'prediction', 'error', 'lead_hours']) AS column_name, window_start,
            unnest([bikes, prediction, prediction - bikes, epoch(ts - prediction_date) / 3600]) AS x
        FROM sliced""").df()
    return dict(iter(measures_pdf.groupby(list(measures_pdf.columns[:-1])).x))


def test_drift_of_less_than_one_bike_is_measured_exactly(warehouse):
    prediction_by_day = {parse_utc("2025-05-01"): 4.6, parse_utc("2025-05-02"): 5.4}
    rows = [
        (station, day, 5, prediction, "1", day)
        for day, prediction in prediction_by_day.items()
        for station in range(3)
    ]
    schema = f"{GOLD_SCHEMA}, prediction double, model_version string, prediction_date timestamp"
    refresh_profiles(warehouse, make_dataframe(schema, rows))
    overall_filter = "column_name = 'prediction' AND slice_key = 'all' AND granularity = 'day' AND model_version IS NULL"
    profiles_df, drift_df = (
        warehouse.read(name).where(overall_filter)
        for name in ("monitor_profiles", "monitor_drift")
    )
    assert collect_sorted_rows(profiles_df, "p25", "p50", "p75", "max_value") == [
        (4.6,) * 4,
        (5.4,) * 4,
    ]
    assert collect_sorted_rows(
        drift_df, "n", "ks_distance", "wasserstein_distance"
    ) == [(3, 1, pytest.approx(0.8))]


def test_full_monitor_refresh_matches_per_segment_reference(
    spark, awkward_dir, many_tasks
):
    segments = measures_by_segment(awkward_dir)
    result_pdf = (
        monitoring.monitor_refresh_full(spark, awkward_dir).toArrow().to_pandas()
    )
    assert len(result_pdf) == len(segments)

    for row in result_pdf.itertuples():
        segment = (
            row.granularity,
            row.model_version or "all",
            row.slice_key,
            row.slice_value or "unknown",
        )
        window_start = pd.Timestamp(row.window_start)
        window_length = pd.Timedelta(days=7 if row.granularity == "week" else 1)
        current = segments[*segment, row.column_name, window_start]
        assert (row.n_rows, row.n_null, row.n_zero) == (
            len(current),
            current.isna().sum(),
            (current == 0).sum(),
        )
        stats = [row.min_value, row.max_value, row.mean_value, row.stddev_value]
        np.testing.assert_allclose(
            stats,
            [current.min(), current.max(), current.mean(), current.std()],
            atol=1e-6,
        )

        previous = segments.get(
            (*segment, row.column_name, window_start - window_length), current[:0]
        )
        current_sorted, previous_sorted = np.sort(current.dropna()), np.sort(
            previous.dropna()
        )
        if len(current_sorted):
            assert [row.p25, row.p50, row.p75] == np.quantile(
                current_sorted, [0.25, 0.5, 0.75], method="inverted_cdf"
            ).tolist()
        expected_drift = [math.nan] * 3
        if len(current_sorted) and len(previous_sorted):
            support = np.union1d(current_sorted, previous_sorted)
            cdf_diffs = np.abs(
                np.subtract(
                    *(
                        sample.searchsorted(support, "right") / len(sample)
                        for sample in (current_sorted, previous_sorted)
                    )
                )
            )
            expected_drift = [
                current.mean() - previous.mean(),
                cdf_diffs.max(),
                cdf_diffs[:-1] @ np.diff(support),
            ]
        np.testing.assert_allclose(
            [row.mean_shift, row.ks_distance, row.wasserstein_distance],
            expected_drift,
            atol=1e-9,
        )
