"""Edge-case tests for each query, using small synthetic inputs and hand-computed expected results."""

import math
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pytest import approx

from dockcast.plans import (
    inference,
    ingestion,
    monitoring,
    registry,
    series,
    snapshots,
    stations,
)
from dockcast.sources.schemas import INPUT_TABLE_SCHEMAS
from tests.support.feeds import make_snapshot_json, make_station
from tests.support.rows import (
    make_arrow_table,
    parse_utc,
    collect_sorted_rows,
    make_stump,
)

# Three consecutive days, starting on a Monday.
DAY_1 = date(2025, 5, 5)
DAY_2 = date(2025, 5, 6)
DAY_3 = date(2025, 5, 7)
DAY, WEEK = 1440, 7 * 1440
# The default training cutoff (24 April), as an offset in minutes from DAY_1.
CUTOFF = -11 * DAY


def at_minute(minutes: float):
    return parse_utc("2025-05-05") + timedelta(minutes=minutes)


def make_readings(*rows: tuple, extra: str = "") -> list[dict]:
    """Build readings from (station_id, minutes, bikes, extra fields...) tuples, assigning IDs in arrival order."""
    columns = ["station_id", "ts", "bikes", *extra.split()]
    return [
        dict(zip(columns, row, strict=True))
        | {"ts": at_minute(row[1]), "reading_id": i}
        for i, row in enumerate(rows)
    ]


def make_station_readings(bikes_by_minute: dict[int, int | None]) -> list[dict]:
    """Build readings for station 1."""
    return make_readings(*((1, *entry) for entry in bikes_by_minute.items()))


def make_predictions(
    bikes_by_minute: dict[int, float | None], version: str = "1"
) -> list[tuple]:
    """Build predictions for station 1, each issued at the start of its target day."""
    return [
        (1, at_minute(minute), bikes, version, at_minute(minute // DAY * DAY))
        for minute, bikes in bikes_by_minute.items()
    ]


def bronze(*rows: tuple[int | None, list]) -> list[tuple]:
    """Build bronze snapshots for feed 1 from (minutes, places). If minutes is None, the file name is invalid."""
    file_names = [
        "bad.json" if minutes is None else f"{at_minute(minutes):%FT%H-%M-%S}Z.json"
        for minutes, _ in rows
    ]
    return [
        (i, 1, file_names[i], at_minute(0), [{"cities": [{"places": places}]}])
        for i, (_, places) in enumerate(rows)
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, station_readings=(), **tables) -> list[tuple]:
        for name in INPUT_TABLE_SCHEMAS:
            rows = (tables | {"station_readings": station_readings}).get(name, [])
            pq.write_table(make_arrow_table(name, rows), tmp_path / f"{name}.parquet")
        return collect_sorted_rows(query(spark, str(tmp_path)))

    return run_query


def test_reading_is_late_when_delayed_at_least_thirty_minutes(run):
    rows = make_readings((1, 20, 0), (2, 60, 0), (1, 40, 0), (1, 39, 0), (1, 25, 0))
    assert run(series.late_readings, rows * 2) == [
        (3, 1, at_minute(30), 30, True),
        (4, 1, at_minute(20), 40, False),
    ]
    expected_losses = [
        (None, 10, 2, 4, 0.5),
        (None, 30, 1, 4, 0.25),
        (None, 60, 0, 4, 0),
    ]
    assert run(series.lateness_tradeoff, rows)[:3] == expected_losses


def test_conflicting_readings_counts_nulls_and_ignores_duplicates(run):
    rows = make_station_readings({9: None, 0: 4, 5: 2, 10: 3, 11: 3})
    assert run(series.conflicting_readings, rows * 2) == [
        (1, at_minute(0), 3, 3, None, 2, 2, 4)
    ]


def test_gaps_include_null_counts_and_are_forward_filled_up_to_one_hour(run):
    rows = make_station_readings({0: 1, 10: 2, 20: None, 100: 3})
    assert run(series.series_gaps, rows) == [(1, at_minute(20), at_minute(90), 8, 2, 3)]
    forward_filled = [
        (1, at_minute(10 + age), 2, age) for age in (0, 10, 20, 30, 40, 50, 60)
    ]
    assert run(series.series_gap_fill, rows) == [
        (1, at_minute(0), 1, 0),
        *forward_filled,
        (1, at_minute(100), 3, 0),
    ]


def test_stuck_counters_flags_nonzero_counts_unchanged_for_one_day(run):
    rows = make_station_readings(
        {10 * i: bikes for i, bikes in enumerate([5] * 144 + [6] * 143 + [0] * 200)}
    )
    assert run(series.stuck_counters, rows) == [
        (1, at_minute(0), at_minute(1430), 5, 144)
    ]


def test_lags_use_exact_offsets_and_rolling_mean_excludes_current_row(run):
    rows = make_station_readings(
        {-WEEK: 7, -DAY - 10: 100, -DAY: 1, -60: None, -20: 3, 0: 9}
    )
    assert run(series.lag_features, rows)[-1] == (
        1,
        at_minute(0),
        9,
        None,
        None,
        1,
        7,
        2.0,
        2,
    )


def test_unavailable_interval_ends_on_missing_bucket_or_reason_change(run):
    rows = make_readings(
        (1, 0, 0, None),
        (1, 10, 0, False),
        (1, 20, 0, True),
        (1, 40, 5, True),
        extra="maintenance",
    )
    assert run(series.unavailable_spells, rows) == [
        (1, at_minute(0), at_minute(20), "empty", 20),
        (1, at_minute(20), at_minute(30), "maintenance", 10),
        (1, at_minute(40), at_minute(50), "maintenance", 10),
    ]


def test_station_flows_assigns_deltas_to_later_day_and_skips_gaps(run):
    assert run(
        series.station_flows, make_station_readings({-10: 5, 0: 8, 10: 1, 30: 50})
    ) == [(1, DAY_1, 2, 3, 7, 7)]


def test_only_hungarian_holidays_apply_and_take_precedence_over_weekends(run):
    holidays = [
        (date(2025, 5, 4), "HU", "One"),
        (date(2025, 5, 4), "HU", "Two"),
        (DAY_1, "AT", "Other"),
    ]
    assert run(
        series.holiday_effect,
        make_station_readings({-2 * DAY + 60: 3, -DAY: 2, 0: 8}),
        public_holidays=holidays,
    ) == [
        (1, "holiday", 0, 1, 2.0, 0.25),
        (1, "weekend", 1, 1, 3.0, None),
        (1, "workday", 0, 1, 8.0, 1.0),
    ]


def test_rollup_total_is_distinct_from_null_district_group(run):
    rows = [(1, 0, 0, "05 Park", 1), (1, 10, 6, "5 Park", 1), (2, 0, 9, "Hill", 1)]
    assert run(
        series.district_availability, make_readings(*rows, extra="station_name feed_id")
    ) == [
        (1, DAY_1, False, 5, 1, 2, 3.0, 0.5),
        (1, DAY_1, False, None, 1, 1, 9.0, 0.0),
        (1, DAY_1, True, None, 2, 3, 5.0, approx(1 / 3)),
    ]


def test_station_dimension_and_history_handle_reverted_rename(run):
    states = [
        (1, "07 A", 1, 2),
        (5, "07 a", 3, 4),
        (5, "07 A", 1, 2),
        (6, "07 A", 1, 2),
        (9, None, 91, 0),
    ]
    rows = (
        make_readings(
            *((1, minute, 0, *state) for minute, *state in states),
            extra="station_name lat lng",
        )
        * 2
    )
    assert run(stations.station_dimension, rows) == [
        (1, "07 A", 1, 2, 7, at_minute(1), at_minute(9), 2)
    ]
    assert run(stations.station_history, rows) == [
        (1, 1, "07 A", 1, 2, at_minute(1), at_minute(5), 1),
        (1, 2, "07 a", 3, 4, at_minute(5), at_minute(5), 1),
        (1, 3, "07 A", 1, 2, at_minute(5), None, 2),
    ]


def test_correlation_requires_shared_timestamps_and_nonzero_variance(run):
    observations = [
        (1, 0, 1),
        (1, 10, 3),
        (2, 0, 9),
        (2, 10, 4),
        (3, 0, 5),
        (3, 10, 5),
        (4, 20, 1),
    ]
    rows = make_readings(*((*row, 0, row[0]) for row in observations), extra="lat lng")
    expected = [(1, 1, 2, 2, approx(-1)), (1, 2, 3, 2, None), (1, 3, 4, 0, None)]
    assert run(stations.neighbour_correlation, rows)[:3] == expected


def test_bike_moves_breaks_timestamp_ties_by_lowest_station_id(run):
    origin, destination, free_floating = (
        make_station(place_id, 1, bike_numbers=["a", None], bike=place_id == 3)
        for place_id in (1, 2, 3)
    )
    rows = bronze(
        (0, [destination, origin]),
        (0, [destination]),
        (2, [free_floating]),
        (None, [origin]),
        (7, [destination]),
        (20, [destination]),
    )
    assert run(snapshots.bike_moves, bronze_snapshots=rows) == [(1, 1, 2, 1, 1, 7.0)]


def test_fleet_inventory_uses_latest_observation_per_bike(run):
    def make_place(state: str, free_floating: bool = False) -> dict:
        return {
            "bike": free_floating,
            "bike_list": [
                {"number": "a", "state": state, "active": True},
                {"state": "no number"},
            ],
        }

    rows = bronze(
        (10, [make_place("first"), make_place("last", free_floating=True)]),
        (0, [make_place("older")]),
        (None, [make_place("untimed")]),
    )
    assert run(snapshots.fleet_inventory, bronze_snapshots=rows) == [
        (1, None, "last", 1, 1, 1)
    ]


def test_occupancy_is_uncapped_and_drops_buckets_with_invalid_first_arrival(run):
    counts_by_minute = {0: (15, 10), 10: (5, 0), 11: (5, 10), 50: (1, 10)}
    rows = bronze(
        *(
            (minute, [make_station(1, bikes, bike_racks=racks)])
            for minute, (bikes, racks) in counts_by_minute.items()
        )
    )
    assert run(snapshots.rack_occupancy, bronze_snapshots=rows) == [
        (1, at_minute(0), 2, 0.8, 1)
    ]


def test_city_totals_check_preserves_array_positions_and_flags_missing_total(run):
    places = [{"bikes_available_to_rent": 4}, None, {"bike": True}]
    cities = [
        None,
        {"num_places": 2, "available_bikes": 4, "places": places},
        {"num_places": 0},
    ]
    actual = run(
        snapshots.city_totals_check,
        bronze_snapshots=[(0, 1, "bad.json", at_minute(0), [None, {"cities": cities}])],
    )
    assert actual == [(0, 2, 2, 2, 2, 4, 4, True), (0, 2, 3, 0, 0, None, 0, False)]


def test_strict_rules_drop_ambiguous_bike_flags_colon_file_names_and_warm_up_period(
    run,
):
    places = [
        make_station(1, 5),
        make_station(2, 5, bike=None),
        make_station(3, 5, bike=True),
    ]
    flattened = run(
        snapshots.flatten_stations_strict, bronze_snapshots=bronze((3, places))
    )
    assert flattened == [(0, at_minute(3), 1, 5, None, None, None, None)]
    file_names = [
        "2025-05-09T17-59-59Z.json",
        "2025-05-09T18-00-00 (copy)",
        "2025-05-09T19:00:00Z.json",
    ]
    files = [
        (file_id, 1, name, at_minute(0), make_snapshot_json(*places))
        for file_id, name in enumerate(file_names)
    ]
    assert run(ingestion.strict_ingestion_job, landing_files=files) == [
        (1, parse_utc("2025-05-09 18:00"), 5)
    ]


REGISTRY_TABLES = {
    "model_configs": [{"station_id": 1, "model_name": "m"}],
    "model_runs": [
        ("a", "m", 1, "boosted", "FINISHED", at_minute(0), 0.5, 2.0),
        ("b", "m", 1, "boosted", "FINISHED", at_minute(1), 0.5, 2.0),
        ("c", "m", 1, "boosted", "FAILED", at_minute(2), None, None),
        ("d", "m", 1, "boosted", "FINISHED", at_minute(2), 0.5, 3.0),
        ("e", "m", None, None, "RUNNING", at_minute(0), None, None),
    ],
    "model_versions": [
        (
            "m",
            "9",
            "b",
            at_minute(1),
            1.0,
            [make_stump("hour", 12, 0, 9), make_stump("hour", 1, 2, 0)],
        ),
        ("m", "10", None, at_minute(2), 1.0, [make_stump("weather", 1, 0, 0)]),
    ],
    "model_aliases": [
        ("m", "Baseline", "1"),
        ("m", "Challenger", "10"),
        ("m", "Champion", "9"),
    ],
    "version_tags": [
        ("m", "9", "can_predict", "True"),
        ("m", "1", "metric_mae_passed", "stale"),
    ],
}


def test_versions_are_compared_numerically_and_dangling_references_are_reported(run):
    assert run(registry.latest_model_version, **REGISTRY_TABLES) == [
        ("m", "10", None, at_minute(2), 2)
    ]
    assert run(registry.alias_overview, **REGISTRY_TABLES) == [
        ("m", "Baseline", "1", "no_version", None, None, None, "stale", None),
        ("m", "Challenger", "10", "no_run", None, None, 0, None, None),
        ("m", "Champion", "9", "ok", "boosted", 2.0, 1, None, "True"),
    ]


def test_latest_and_best_run_breaks_ties(run):
    expected = [
        ("m", "boosted", 4, "c", None, "b", 2.0),
        ("m", None, 1, "e", None, None, None),
    ]
    assert run(registry.latest_and_best_run, **REGISTRY_TABLES) == expected


def test_feature_usage_and_degradation_use_only_champion_version(run):
    assert run(registry.champion_feature_usage, **REGISTRY_TABLES) == [
        ("hour", 1, 2, True)
    ]
    predictions = make_predictions({0: 8.0}, "9") + make_predictions({10: 99.0}, "10")
    actual = run(
        monitoring.champion_degradation,
        make_station_readings({0: 5, 10: 5}),
        stored_predictions=predictions,
        **REGISTRY_TABLES,
    )
    assert actual == [("m", "9", 2.0, 1, 3.0, False)]


def test_fixed_window_excludes_start_and_includes_end(run):
    rows = make_station_readings(
        {CUTOFF + 9: 50, CUTOFF + 10: 4, -DAY + 9: 6, -DAY + 10: 50}
    )
    expected = [
        ("m", "Challenger", "10", 2, 0, None),
        ("m", "Champion", "9", 2, 2, 2.0),
    ]
    assert run(inference.fixed_window_evaluation, rows, **REGISTRY_TABLES) == expected


def test_drift_handles_tied_values_and_skips_day_after_gap(run):
    bikes_by_minute = {0: 1, 10: 3, DAY: 3, DAY + 10: 7, 3 * DAY: 9}
    assert run(
        monitoring.monitor_drift,
        make_station_readings(bikes_by_minute),
        stored_predictions=make_predictions(dict.fromkeys(bikes_by_minute, 2.5)),
    ) == [
        (1, DAY_2, "bikes", 2, 2, 3.0, 0.5, 3.0),
        (1, DAY_2, "prediction", 2, 2, 0.0, 0.0, 0.0),
    ]


def test_profile_counts_nulls_and_coverage_excludes_them(run):
    rows = make_station_readings({0: 0, 10: 2, 20: None})
    predictions = make_predictions({0: 1.5, 10: None, 20: None, DAY: 1.0})
    assert run(monitoring.monitor_profile, rows, stored_predictions=predictions) == [
        (DAY_1, "bikes", 3, 1, 1, 2, 0.0, 2.0, 1.0, approx(math.sqrt(2))),
        (DAY_1, "prediction", 3, 2, 0, 1, 1.5, 1.5, 1.5, None),
    ]
    expected_coverage = [(1, DAY_1, 1, 1, 0, 0.5), (1, DAY_2, 0, 0, 1, None)]
    assert (
        run(monitoring.monitoring_coverage, rows, stored_predictions=predictions)
        == expected_coverage
    )


def test_population_stability_index_changes_only_across_bin_boundaries(run):
    assert run(
        monitoring.monitor_baseline_drift,
        make_station_readings({CUTOFF: 11, -10: 20, 0: 21}),
    ) == [
        (1, date(2025, 4, 28), 1, 1, 0.0),
        (1, DAY_1, 1, 1, approx(math.log(3) / 2)),
    ]


def test_each_matched_prediction_contributes_to_four_slices(run):
    actual = run(
        monitoring.quality_sliced,
        make_station_readings({0: 0, 10: 9}),
        stored_predictions=make_predictions({0: 1.0, 10: 2.0}),
    )
    assert actual == [
        (DAY_1, "all", "all", 2, -3.0, 4.0, 5.0),
        (DAY_1, "day_of_week", "0", 2, -3.0, 4.0, 5.0),
        (DAY_1, "empty", "false", 1, -7.0, 7.0, 7.0),
        (DAY_1, "empty", "true", 1, 1.0, 1.0, 1.0),
        (DAY_1, "hour", "0", 2, -3.0, 4.0, 5.0),
    ]


def test_worst_predictions_breaks_ties_by_timestamp_and_keeps_top_ten(run):
    bikes_by_minute = dict.fromkeys(range(0, 110, 10), 3) | {110: -1}
    actual = run(
        monitoring.worst_predictions,
        make_station_readings(bikes_by_minute),
        stored_predictions=make_predictions(dict.fromkeys(bikes_by_minute, 2.0)),
    )
    tied_rows = [
        (DAY_1, 2 + i, 1, at_minute(10 * i), 3, 2.0, "1", 1.0) for i in range(9)
    ]
    assert actual == [(DAY_1, 1, 1, at_minute(110), -1, 2.0, "1", 3.0), *tied_rows]


def test_forecast_skill_requires_previous_day_count_and_nonzero_naive_error(run):
    rows = make_station_readings({50 - DAY: 1, 60 - DAY: 5, 50: 5, 60: 5, 70: 5})
    actual = run(
        monitoring.forecast_skill_by_horizon,
        rows,
        stored_predictions=make_predictions({50: 4.0, 60: 7.0, 70: 0.0}),
    )
    assert actual == [(0, 1, 1.0, 4.0, 0.75), (1, 1, 2.0, 0.0, None)]
