"""End-to-end CLI tests against a new deployment."""

from datetime import timedelta

import pytest

from dockcast.cli import main
from dockcast.plans.catalog import discover_queries
from tests.support.feeds import write_landing_file, make_snapshot_json, make_station
from tests.support.rows import parse_utc, collect_sorted_rows


@pytest.fixture
def job(warehouse):
    return lambda *args: main(
        [*args, "--catalog", warehouse.catalog, "--schema", warehouse.schema]
    )


def test_pipeline_runs_from_snapshot_files_to_quality_metrics(
    warehouse, job, tmp_path, capsys
):
    landing_dir = tmp_path / "landing"
    for hours in range(0, 8 * 24, 6):
        ts = parse_utc("2025-02-03") + timedelta(hours=hours)
        places = [
            make_station(
                station_id,
                station_id * ts.hour // 6,
                lat=47.5,
                lng=19.0 + station_id / 100,
            )
            for station_id in (1, 2)
        ]
        write_landing_file(
            landing_dir, f"{ts:%FT%H-%M-%S}Z.json", make_snapshot_json(*places)
        )

    job("check-landing", "--landing", str(landing_dir))
    job(
        "ingest",
        "--landing",
        str(landing_dir),
        "--checkpoints",
        str(tmp_path / "checkpoints"),
    )
    job("closest-stations")
    job("configure", "--station-id", "2")
    job("training-chain", "--train-cutoff", "2025-02-08")
    job("infer", "--now", "2025-02-10")
    job("monitor", "--publish-as", "bikes")
    for name in ("gold", "predictions", "model_versions", "quarantine"):
        assert collect_sorted_rows(
            warehouse.spark.table(f"bikes.{name}")
        ) == collect_sorted_rows(warehouse.read(name))
    assert collect_sorted_rows(warehouse.read("closest_stations")) == [
        (1, [2], [751]),
        (2, [1], [751]),
    ]
    low_mae_df = warehouse.read("quality_daily").filter("mae < 1")
    assert collect_sorted_rows(low_mae_df, "station_id", "model_version", "n") == [
        (2, "2", 4)
    ]

    job("configure", "--target", "dev")
    capsys.readouterr()
    job("sql", "SELECT concat(model_name, ' on ', deploy_target) FROM model_configs")
    stdout = capsys.readouterr().out
    assert "station_1 on dev" in stdout
    assert "station_2 on prod" in stdout


def test_existing_tables_can_be_attached(spark, warehouse, job, awkward_dir, tmp_path):
    job("attach", "station_readings", f"{awkward_dir}/station_readings.parquet")
    job("rebuild-gold")
    main(["query", "gold_rebuild", awkward_dir, "--output", str(tmp_path / "gold")])
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "gold"))
    ) == collect_sorted_rows(warehouse.read("gold"))


def test_lists_every_query_with_description(capsys):
    main(["queries"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()


def test_rejects_empty_catalog_name():
    with pytest.raises(ValueError, match="catalog"):
        main(["monitor", "--catalog", "", "--schema", "prod"])
