"""Tests for column expressions: file name timestamps, cutoffs, districts and calendar arithmetic."""

from datetime import UTC, date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from dockcast.functions.calendar import calendar_features
from dockcast.functions.clock import floor_time, grid_bounds, utc_date, week_start
from dockcast.functions.parsing import district, given_cutoff, name_time, prefix_time
from dockcast.operators.holidays import easter_sunday, reconcile_holidays
from dockcast.operators.predictions import build_scoring_grid
from dockcast.operators.snapshots import SnapshotRules, parse_file_timestamps
from tests.support.rows import (
    GOLD_SCHEMA,
    parse_utc,
    make_dataframe,
    collect_sorted_rows,
)


def assert_maps_text(column_fn, expected: dict) -> None:
    input_df = make_dataframe("text string", [(text,) for text in expected])
    assert (
        dict(collect_sorted_rows(input_df.select("text", column_fn(col("text")))))
        == expected
    )


def test_filename_timestamp_requires_exact_format():
    ts = parse_utc("2025-06-01 07:45:09")
    invalid = [
        *(
            None,
            "",
            "snapshot.json",
            "2025-06-01T07-45:09Z.json",
            "2025-06-01t07-45-09Z.json",
        ),
        *(
            "2025-06-31T07-45-09Z.json",
            "2025-06-01T24-00-00Z.json",
            "2025-06-01T07-45-60Z.json",
        ),
        *(
            " 2025-06-01T07-45-09Z.json",
            "2025-06-01T07-45-09Z.json\n",
            "２０２５-06-01T07-45-09Z.json",
        ),
    ]
    valid = {"2025-06-01T07-45-09Z.json": ts, "2025-06-01T07:45:09Z.json": ts}
    assert_maps_text(name_time, valid | dict.fromkeys(invalid))


def test_filename_prefix_timestamp_requires_dash_separators():
    expected = {
        "2025-06-01T07-45-09 copy.txt": parse_utc("2025-06-01 07:45:09"),
        "2025-06-01T07:45:09Z.json": None,
    }
    assert_maps_text(prefix_time, expected)


def test_strict_mode_error_includes_invalid_filename():
    landing_df = make_dataframe(
        "landing_files", [{"file_id": 1, "filename": "latest.json"}]
    )
    with pytest.raises(
        PySparkException, match="Invalid snapshot file name: latest.json"
    ):
        parse_file_timestamps(
            landing_df, SnapshotRules(fail_on_invalid_name=True)
        ).collect()


def test_parses_supported_cutoff_formats():
    valid = {
        "2025-04-20": parse_utc("2025-04-20"),
        "2025-04-20T00:00.000": parse_utc("2025-04-20"),
        "2025-04-20 06:30.5": parse_utc("2025-04-20 06:30:00.5"),
        "2025-04-20T06:30:15.123456Z": parse_utc("2025-04-20 06:30:15.123456"),
        "2025-04-20T06:30-02:30": parse_utc("2025-04-20 09:00"),
        "2025-04-20T06:00:00+18:00": parse_utc("2025-04-19 12:00"),
    }
    invalid = [
        None,
        "",
        "2025",
        "2025-02-29",
        "2025-04-20Z",
        "2025-04-20T06",
        "2025-04-20T06:00+18:01",
        "2025-04-20 ",
    ]
    assert_maps_text(given_cutoff, valid | dict.fromkeys(invalid))


def test_parses_district_from_station_name():
    expected = {
        "05 Park": 5,
        "1304-Gate": 13,
        " 7 Gate": 7,
        "7 Gate": 7,
        "-1": -1,
        "+3": 3,
        "8": 8,
    }
    assert_maps_text(
        district, expected | dict.fromkeys([None, "", "A1", "1.", "- ", "٣٣"])
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.datetimes(
            datetime(1900, 1, 8), datetime(2200, 1, 1), timezones=st.just(UTC)
        ),
        min_size=20,
    )
)
def test_calendar_arithmetic_matches_python(timestamps):
    holidays = {ts.date() for ts in timestamps[::3]}
    features = calendar_features("ts", holidays).values()
    timestamps_df = make_dataframe("ts timestamp", [(ts,) for ts in timestamps])
    result_df = timestamps_df.select(
        "ts", floor_time("ts"), week_start(utc_date("ts")), *features
    )
    for ts, bucket, monday, *feature_values in collect_sorted_rows(result_df):
        assert bucket == ts.replace(
            minute=ts.minute - ts.minute % 10, second=0, microsecond=0
        )
        assert monday == ts.date() - timedelta(days=ts.weekday())
        assert feature_values == [
            ts.hour,
            ts.minute,
            ts.weekday(),
            ts.month,
            ts.date() in holidays,
        ]


def test_scoring_grid_covers_24_hours_across_dst_transition():
    now = parse_utc("2025-04-05 09:27:31")
    expected = [
        parse_utc("2025-04-05 09:20") + timedelta(minutes=10 * step)
        for step in range(144)
    ]
    assert [
        ts
        for (ts,) in collect_sorted_rows(
            build_scoring_grid(make_dataframe("station_id bigint", [(1,)]), now, []),
            "ts",
        )
    ] == expected
    assert grid_bounds(now) == (expected[0], expected[-1])


def test_computes_easter_sunday():
    sundays = [
        date(1954, 4, 18),
        date(1981, 4, 19),
        date(2008, 3, 23),
        date(2025, 4, 20),
        date(2038, 4, 25),
    ]
    years_df = make_dataframe("year int", [(sunday.year,) for sunday in sundays])
    assert [
        sunday
        for (sunday,) in collect_sorted_rows(
            years_df.select(easter_sunday(col("year")))
        )
    ] == sundays


def test_distinguishes_listed_and_statutory_holidays():
    observations_df = make_dataframe(
        GOLD_SCHEMA,
        [
            (1, parse_utc("2025-05-01"), 3),
            (2, parse_utc("2025-05-01"), 3),
            (1, parse_utc("2025-04-21"), 3),
        ],
    )
    holiday_rows = [
        (date(2025, 5, 1), "HU"),
        (date(2025, 5, 2), "HU"),
        (date(2025, 7, 14), "FR"),
        (date(2024, 5, 1), "HU"),
    ]
    holidays_df = make_dataframe("holiday_date date, country string", holiday_rows * 2)
    report = {
        day: rest
        for day, *rest in collect_sorted_rows(
            reconcile_holidays(observations_df, holidays_df)
        )
    }
    assert len(report) == 14
    assert report[date(2025, 5, 1)] == [True, True, 2, 2]
    assert report[date(2025, 5, 2)] == [True, False, 0, 0]
    assert report[date(2025, 4, 21)] == [False, True, 1, 1]
