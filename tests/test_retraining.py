"""Tests for retraining selected stations: promotion decisions and the resulting registry state."""

from datetime import timedelta

import pytest

from dockcast.cli import main
from dockcast.jobs.retraining import retrain_stations
from dockcast.plans.common import REGISTRY_TABLES
from dockcast.sources.warehouse import Warehouse
from tests.support.comparing import connect_duckdb
from tests.support.rows import (
    GOLD_SCHEMA,
    parse_utc,
    make_dataframe,
    collect_sorted_rows,
    make_stump,
)

START = parse_utc("2025-01-06 01:00")
CUTOFF = "2025-01-20"
END = parse_utc("2025-01-27")
PERFECT = [make_stump("hour", 12, -4.0, 4.0)]
FLAT = []
DAMAGED = [make_stump("hour", 12, -4.0, None)]
# Station ID -> (Champion trees, target, force_promotion, whether the daily pattern reverses after the cutoff).
RETRAINING_CASES = {
    1: (FLAT, "prod", None, False),
    2: (PERFECT, "prod", " true", False),
    3: (PERFECT, "prod", "TRUE", False),
    4: (DAMAGED, "prod", None, False),
    5: (FLAT, "prod", "true", True),
    6: (FLAT, "dev_2", None, True),
    7: (FLAT, "prod", None, False),
}


@pytest.fixture
def deployment(warehouse) -> Warehouse:
    """Seed the registry and gold tables: 2 bikes before noon, 10 after, and outliers past the evaluation end."""
    tables = {name: [] for name in ("model_configs", *REGISTRY_TABLES)}
    gold_rows = [(8, START, 3)]
    for station_id, (
        trees,
        target,
        force_promotion,
        pattern_reverses,
    ) in RETRAINING_CASES.items():
        for ts in (START + timedelta(hours=hours) for hours in range(28 * 24)):
            is_low = (ts.hour < 12) != (pattern_reverses and ts > parse_utc(CUTOFF))
            gold_rows.append((station_id, ts, 200 if ts > END else 2 if is_low else 10))
        model_name = f"m{station_id}"
        tables["model_configs"].append(
            (station_id, model_name, target, force_promotion, station_id != 7, CUTOFF)
        )
        tables["model_runs"].append(
            (model_name, model_name, station_id, "boosted", "FINISHED", START, 0.0, 0.0)
        )
        tables["model_versions"].append(
            (model_name, "9", model_name, START, 6.0, trees)
        )
        tables["model_aliases"].append((model_name, "Champion", "9"))
        tables["version_tags"].append((model_name, "9", "note", "kept"))
    tables["model_configs"] += [
        (station_id, f"m{station_id}", "prod", None, True, CUTOFF)
        for station_id in (8, 9)
    ]
    for name, rows in tables.items():
        warehouse.table(name).overwrite(make_dataframe(name, rows))
    warehouse.table("gold").overwrite(make_dataframe(GOLD_SCHEMA, gold_rows))
    return warehouse


def test_retraining_applies_promotion_rules_and_leaves_other_models_unchanged(
    deployment,
):
    def collect_skipped_model_rows() -> list:
        return [
            collect_sorted_rows(deployment.read(name).filter("model_name >= 'm7'"))
            for name in REGISTRY_TABLES
        ]

    def get_new_versions_with_alias(alias_name: str) -> dict[str, str]:
        aliases = collect_sorted_rows(deployment.read("model_aliases"))
        return {
            model: version
            for model, name, version in aliases
            if name == alias_name and version != "9"
        }

    rows_before = collect_skipped_model_rows()
    outcomes_df = retrain_stations(deployment, evaluation_end=END)
    assert collect_sorted_rows(outcomes_df.drop("test_mae")) == [
        ("m1", 336, 168, "10", 4.0, 4.0, "champion"),
        ("m2", 336, 168, "10", 4.0, 0.0, "challenger"),
        ("m3", 336, 168, "10", 4.0, 0.0, "champion"),
        ("m4", 336, 168, "10", 4.0, None, "champion"),
        ("m5", 336, 168, "10", 4.0, 4.0, "rejected"),
        ("m6", 336, 168, "10", 4.0, 4.0, "challenger"),
        ("m8", 1, 0, None, None, None, "no_data"),
        ("m9", 0, 0, None, None, None, "no_data"),
    ]
    assert collect_skipped_model_rows() == rows_before
    assert get_new_versions_with_alias("Baseline") == dict.fromkeys(
        ["m1", "m2", "m3", "m4", "m5", "m6"], "10"
    )
    assert get_new_versions_with_alias("Challenger") == dict.fromkeys(
        ["m1", "m2", "m3", "m4", "m6"], "11"
    )
    assert get_new_versions_with_alias("Champion") == dict.fromkeys(
        ["m1", "m3", "m4"], "11"
    )

    runs_df = deployment.read("model_runs").filter("run_id != model_name")
    for run_type, mae_col in {"dummy": "baseline_mae", "boosted": "test_mae"}.items():
        logged_metrics = collect_sorted_rows(
            runs_df.filter(runs_df.run_type == run_type), "model_name", "test_mae"
        )
        assert logged_metrics == collect_sorted_rows(
            outcomes_df.dropna(subset=mae_col), "model_name", mae_col
        )
    versions_df = (
        deployment.read("model_versions")
        .join(runs_df, ["model_name", "run_id"])
        .filter("model_name IN ('m1', 'm5')")
    )
    assert collect_sorted_rows(
        versions_df.selectExpr(
            "model_name", "model_version", "run_type", "base_score", "size(trees) > 0"
        )
    ) == [
        ("m1", "10", "dummy", 6.0, False),
        ("m1", "11", "boosted", 6.0, True),
        ("m5", "10", "dummy", 6.0, False),
    ]
    # The stations' data differs only after the training cutoff, so all trained models are identical.
    assert deployment.read("run_models").select("trees").distinct().count() == 1


def test_retraining_accepts_explicit_stations_and_evaluation_period(deployment):
    single_station_df = retrain_stations(
        deployment, 7, "2025-01-13", parse_utc("2025-01-14")
    )
    assert collect_sorted_rows(
        single_station_df, "model_name", "n_train", "n_test", "baseline_version"
    ) == [("m7", 168, 24, "10")]
    warehouse_args = ["--catalog", deployment.catalog, "--schema", deployment.schema]
    main(
        [
            "retrain",
            "--stations",
            "1",
            "7",
            "--evaluation-end",
            "2025-01-21",
            *warehouse_args,
        ]
    )
    cli_outcomes = collect_sorted_rows(
        deployment.read("retraining_outcomes"),
        "model_name",
        "n_test",
        "baseline_version",
    )
    assert cli_outcomes == [("m1", 24, "10"), ("m7", 24, "12")]
