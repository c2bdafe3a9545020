"""Tests for the warehouse tables written by the training, inference and monitoring jobs."""

from datetime import timedelta

import pytest

from dockcast.jobs import training
from dockcast.jobs.inference import InferenceReport, merge_backlog, run_inference
from dockcast.jobs.monitoring import monitoring_changes, run_monitoring
from dockcast.operators.predictions import PREDICTION_COLUMNS
from dockcast.sources.warehouse import Warehouse
from tests.support.rows import (
    GOLD_SCHEMA,
    parse_utc,
    make_dataframe,
    collect_sorted_rows,
    make_stump,
)

NOW = parse_utc("2025-02-03")


def overwrite_tables(warehouse: Warehouse, **tables: list) -> None:
    for name, rows in tables.items():
        warehouse.table(name).overwrite(
            make_dataframe(GOLD_SCHEMA if name == "gold" else name, rows)
        )


def config(station_id: int, **overrides) -> dict:
    return {
        "station_id": station_id,
        "model_name": f"m{station_id}",
        "deploy_target": "prod",
    } | overrides


def make_model_run(
    run_id: str, model_name: str, test_mae: float | None, day: int
) -> tuple:
    return (
        run_id,
        model_name,
        None,
        "boosted",
        "FINISHED",
        parse_utc(f"2025-01-0{day}"),
        1.0,
        test_mae,
    )


def version(
    model_name: str, model_version: str, run_id: str, trees: list | None
) -> tuple:
    return model_name, model_version, run_id, NOW, 5.0, trees


def make_commuter_series(station_id: int) -> list[tuple]:
    """Return four weeks of hourly rows up to ``NOW``, with two bikes before noon and ten from noon on."""
    timestamps = [NOW - timedelta(hours=hours) for hours in range(1, 28 * 24 + 1)]
    return [(station_id, ts, 2 if ts.hour < 12 else 10) for ts in timestamps]


def test_training_chain_promotes_champion_and_rejects_tied_challenger(warehouse):
    overwrite_tables(
        warehouse, gold=make_commuter_series(1), model_configs=[config(1), config(2)]
    )
    training.run_training_chain(warehouse, train_cutoff="2025-01-19T23:00", now=NOW)
    expected_aliases = [
        ("m1", "Baseline", "1"),
        ("m1", "Challenger", "2"),
        ("m1", "Champion", "2"),
    ]
    assert collect_sorted_rows(warehouse.read("model_aliases")) == expected_aliases
    assert collect_sorted_rows(
        warehouse.read("model_runs"), "run_type", "station_id"
    ) == [("boosted", 1), ("dummy", None)]
    assert collect_sorted_rows(
        warehouse.read("version_tags"), "model_version", "tag_key", "tag_value"
    ) == [
        ("1", "test_mae", "4.0"),
        ("1", "type", "dummy"),
        ("2", "can_predict", "True"),
        ("2", "metric_mae_passed", "True"),
    ]

    rerun_result = training.run_training_chain(
        warehouse, train_cutoff="2025-01-19T23:00", now=NOW
    )
    assert collect_sorted_rows(rerun_result.baselines, "model_name", "outcome") == [
        ("m1", "skipped"),
        ("m2", "no_data"),
    ]
    assert collect_sorted_rows(rerun_result.trainings, "n_train", "n_test") == [
        (14 * 24, 14 * 24)
    ]
    assert collect_sorted_rows(
        rerun_result.validations, "challenger_version", "outcome", "champion_version"
    ) == [("3", "rejected", "2")]


def test_failed_task_stops_downstream_tasks(warehouse, monkeypatch):
    def raise_memory_error(*_):
        raise MemoryError

    overwrite_tables(warehouse, gold=make_commuter_series(1), model_configs=[config(1)])
    monkeypatch.setattr(training, "train_and_test", raise_memory_error)
    with pytest.raises(MemoryError):
        training.run_training_chain(warehouse, now=NOW)
    assert collect_sorted_rows(warehouse.read("model_aliases"), "alias_name") == [
        ("Baseline",)
    ]


def test_forced_baseline_retrain_updates_only_its_own_alias(warehouse):
    other_aliases = [("m1", "Champion", "9"), ("m2", "Baseline", "1")]
    overwrite_tables(
        warehouse,
        gold=make_commuter_series(1),
        model_configs=[config(1)],
        model_versions=[version("m1", "9", "a", [])],
        model_aliases=[("m1", "Baseline", "9"), *other_aliases],
    )
    training.run_baseline(warehouse, "2025-01-19T23:00", force_retrain=True)
    assert collect_sorted_rows(warehouse.read("model_aliases")) == [
        ("m1", "Baseline", "10"),
        *other_aliases,
    ]
    stored_versions = collect_sorted_rows(
        warehouse.read("model_versions"), "model_version", "base_score", "trees"
    )
    assert stored_versions == [("10", 6.0, []), ("9", 5.0, [])]


def test_model_with_missing_artifact_is_promoted_only_when_forced(warehouse):
    overwrite_tables(
        warehouse,
        gold=make_commuter_series(1),
        model_configs=[config(1)],
        model_runs=[
            make_model_run("base", "m1", 2.0, day=1),
            make_model_run("worse", "m1", 3.0, day=2),
        ],
        model_versions=[version("m1", "1", "base", [])],
        model_aliases=[("m1", "Baseline", "1")],
    )
    assert collect_sorted_rows(training.run_promotion(warehouse), "outcome") == [
        ("rejected",)
    ]
    assert collect_sorted_rows(
        training.run_promotion(warehouse, target="dev"), "outcome"
    ) == [("dev_override",)]
    assert collect_sorted_rows(
        warehouse.read("model_versions"), "model_version", "run_id"
    ) == [("1", "base"), ("2", "worse")]

    assert collect_sorted_rows(
        training.run_validation(warehouse), "can_predict", "outcome"
    ) == [(False, "rejected")]
    training.run_validation(warehouse, force_promotion="TRUE")
    assert ("m1", "Champion", "2") in collect_sorted_rows(
        warehouse.read("model_aliases")
    )


def test_latest_evaluated_run_is_registered_once(warehouse):
    overwrite_tables(
        warehouse,
        model_runs=[
            make_model_run("a", "m1", 1.0, 1),
            make_model_run("b", "m1", 3.126, 2),
            make_model_run("c", "m1", None, 3),
        ],
    )
    assert collect_sorted_rows(
        training.register_freshest(warehouse), "run_id", "is_new"
    ) == [("b", True)]
    assert collect_sorted_rows(
        training.register_freshest(warehouse), "is_new", "former_champion"
    ) == [(False, "1")]
    assert warehouse.read("model_versions").count() == 1
    assert collect_sorted_rows(warehouse.read("version_tags"), "tag_value") == [
        ("3.13",),
        ("boosted",),
    ]


def test_inference_overwrites_overlapping_forecasts_and_is_idempotent(warehouse):
    overwrite_tables(
        warehouse,
        model_configs=[config(1), config(2)],
        model_versions=[
            version("m1", "3", "a", [make_stump("hour", 12, -1.0, 1.0)]),
            version("m2", "1", "b", [make_stump("hour", 23, 0.0, None)]),
        ],
        model_aliases=[("m1", "Champion", "3"), ("m2", "Champion", "1")],
    )
    second_run_time = parse_utc("2025-02-03 12:07:30")
    assert run_inference(warehouse, NOW) == InferenceReport(
        NOW, parse_utc("2025-02-03 23:50"), rows_written=144
    )
    run_inference(warehouse, second_run_time)
    predictions = collect_sorted_rows(
        warehouse.read("predictions"), *PREDICTION_COLUMNS
    )
    assert len(predictions) == 72 + 144
    assert predictions[71] == (1, parse_utc("2025-02-03 11:50"), 4.0, "3", NOW)
    assert predictions[72] == (
        1,
        parse_utc("2025-02-03 12:00"),
        6.0,
        "3",
        second_run_time,
    )

    run_inference(warehouse, second_run_time)
    assert (
        collect_sorted_rows(warehouse.read("predictions"), *PREDICTION_COLUMNS)
        == predictions
    )


def test_inference_without_champions_creates_an_empty_table(warehouse):
    assert run_inference(warehouse).rows_written == 0
    assert warehouse.has("predictions")
    assert warehouse.read("predictions").isEmpty()


def test_batches_with_conflicting_or_null_keys_are_reported_and_skipped(warehouse):
    batch_rows = [
        (1, 7, 1.0),
        (1, 7, 1.0),
        (2, 7, 2.0),
        (2, 7, None),
        (3, 7, 3.0),
        (3, None, 3.0),
    ]
    batches = make_dataframe(
        "prediction_batches",
        [
            (batch_id, station_id, NOW, bikes, "1", NOW)
            for batch_id, station_id, bikes in batch_rows
        ],
    )
    assert collect_sorted_rows(merge_backlog(warehouse, batches)) == [
        (2, 0, 1),
        (3, 1, 0),
    ]
    assert collect_sorted_rows(
        warehouse.read("predictions"), "station_id", "bikes"
    ) == [(7, 1.0)]


def test_monitoring_refreshes_metrics_and_records_change_feed(warehouse):
    overwrite_tables(warehouse, gold=[(1, NOW, 4), (2, NOW, 0)])
    run_monitoring(warehouse)
    assert collect_sorted_rows(
        monitoring_changes(warehouse), "station_id", "change_type"
    ) == [(1, "insert"), (2, "insert")]
    assert warehouse.read("quality_daily").isEmpty()

    overwrite_tables(warehouse, gold=[(1, NOW, 4)])
    merge_backlog(
        warehouse, make_dataframe("prediction_batches", [(1, 1, NOW, 6.0, "2", NOW)])
    )
    run_monitoring(warehouse)
    assert collect_sorted_rows(
        monitoring_changes(warehouse), "station_id", "change_type", "prediction"
    ) == [
        (1, "update_postimage", 6.0),
        (1, "update_preimage", None),
        (2, "delete", None),
    ]
    assert collect_sorted_rows(warehouse.read("quality_daily")) == [
        (1, "2", NOW.date(), 1, 2.0, 2.0, 2.0, 0.5, None)
    ]
    assert collect_sorted_rows(
        warehouse.read("quality_weekly"), "model_version", "mae"
    ) == [("2", 2.0), (None, 2.0)]
