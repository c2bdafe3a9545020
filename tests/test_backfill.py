"""Tests for which prediction gaps the backfill fills and the values it inserts."""

from datetime import timedelta

from dockcast.jobs.inference import run_backfill
from dockcast.operators.predictions import PREDICTION_COLUMNS, PREDICTION_KEY
from tests.support.rows import (
    GOLD_SCHEMA,
    parse_utc,
    make_dataframe,
    collect_sorted_rows,
    make_stump,
)

MONDAY, TUESDAY, WEDNESDAY, THURSDAY = (
    parse_utc(f"2025-02-0{day}") for day in (3, 4, 5, 6)
)
STEP = timedelta(minutes=10)
INSTANT = timedelta(microseconds=1)


def test_fills_gaps_idempotently_with_point_in_time_model_version(warehouse):
    observations = [
        (1, MONDAY, 3),
        (1, TUESDAY + 143 * STEP, None),
        (1, WEDNESDAY, 3),
        (1, THURSDAY, 3),
        (2, TUESDAY, 3),
    ]
    model_versions = [
        ("m1", "10", None, TUESDAY, 5.0, [make_stump("hour", 12, -7.0, 0.25)]),
        ("m1", "9", None, MONDAY + INSTANT, 1.0, []),
        ("m1", "11", None, TUESDAY + INSTANT, 5.0, [make_stump("hour", 1, None, 1.0)]),
    ]
    stored_rows = [
        (1, TUESDAY + STEP, None, "9", MONDAY),
        (1, TUESDAY + 2 * STEP + INSTANT, 1.0, "9", MONDAY),
        # Version 11 fails only in this hour, which has no missing predictions.
        *((1, WEDNESDAY + step * STEP, 1.0, "9", MONDAY) for step in range(6)),
        *((1, THURSDAY + step * STEP, 1.0, "9", MONDAY) for step in range(144)),
    ]
    warehouse.table("gold").overwrite(make_dataframe(GOLD_SCHEMA, observations))
    warehouse.table("model_configs").overwrite(
        make_dataframe("model_configs", [{"station_id": 1, "model_name": "m1"}])
    )
    warehouse.table("model_versions").overwrite(
        make_dataframe("model_versions", model_versions)
    )
    predictions = warehouse.table("predictions")
    predictions.upsert(
        make_dataframe("stored_predictions", stored_rows), PREDICTION_KEY
    )

    backfill = run_backfill(warehouse)
    expected_inserted = [
        (1, TUESDAY + n * STEP, -2.0 if n < 72 else 5.25, "10", TUESDAY)
        for n in range(144)
        if n != 1
    ]
    expected_unfilled = [
        (1, MONDAY, "m1", None, 144, "no_version"),
        (1, WEDNESDAY, "m1", "11", 138, "cannot_predict"),
    ]
    assert collect_sorted_rows(backfill.inserted) == expected_inserted
    assert collect_sorted_rows(warehouse.read("unfilled_days")) == expected_unfilled
    assert collect_sorted_rows(predictions.read(), *PREDICTION_COLUMNS) == sorted(
        [*stored_rows, *expected_inserted]
    )

    table_version = predictions.version()
    rerun = run_backfill(warehouse)
    assert (
        collect_sorted_rows(rerun.inserted),
        collect_sorted_rows(rerun.unfilled),
        predictions.version(),
    ) == ([], expected_unfilled, table_version)


def test_empty_deployment_has_nothing_to_backfill(warehouse):
    backfill = run_backfill(warehouse, make_dataframe(GOLD_SCHEMA, []))
    assert (
        collect_sorted_rows(backfill.inserted),
        collect_sorted_rows(backfill.unfilled),
    ) == ([], [])
