"""Tests for the Spark catalog tables visible to downstream jobs after each publishing run."""

from unittest.mock import Mock
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from dockcast.cli import main
from dockcast.jobs.publishing import PublishingReport, refresh_catalog_tables
from dockcast.operators.changes import compute_content_hash
from dockcast.plans import monitoring
from dockcast.plans.common import read_readings, read_table
from dockcast.sources.catalog import CatalogSchema
from tests.support.rows import (
    READINGS_SCHEMA,
    make_arrow_table,
    parse_utc,
    make_dataframe,
    collect_sorted_rows,
)

NOON = parse_utc("2025-02-03 12:00")
FIRST_READINGS = [
    (2, 1, parse_utc("2025-02-03 12:01"), 5),
    (3, 1, NOON, 6),
    (4, None, NOON, 7),
    (5, 1, None, 8),
]
EARLIER_READING = (1, 1, parse_utc("2025-02-03 12:09"), None)


@pytest.fixture
def tables(spark) -> CatalogSchema:
    return CatalogSchema(spark, "spark_catalog", f"test_{uuid4().hex}")


@pytest.fixture
def publish(tables, tmp_path):
    def run_publishing(
        readings: list, prediction: float, kept_versions: int = 2
    ) -> PublishingReport:
        inputs = make_dataframe(READINGS_SCHEMA, readings), make_dataframe(
            "stored_predictions", [(1, NOON, prediction, "3", NOON)]
        )
        return refresh_catalog_tables(
            *inputs,
            tables.catalog,
            tables.schema,
            kept_versions,
            f"{tmp_path}/it's here",
        )

    return run_publishing


def test_separate_session_reads_latest_published_data(spark, tables, publish):
    reader_session = spark.newSession()
    table_name = f"spark_catalog.{tables.schema}.monitoring"
    publish(FIRST_READINGS, 4.5)
    assert collect_sorted_rows(reader_session.table(table_name)) == [
        (1, NOON, 5, 4.5, "3", NOON),
        (None, NOON, 7, None, None, None),
    ]
    publish([*FIRST_READINGS, EARLIER_READING], 4.5)
    assert collect_sorted_rows(
        reader_session.table(table_name), "station_id", "bikes"
    ) == [(1, None), (None, 7)]


def test_only_tables_with_new_input_are_rewritten(publish, tmp_path):
    assert publish(FIRST_READINGS, 4.5).written == ["gold", "predictions", "monitoring"]
    paths_before = set(tmp_path.rglob("*"))
    assert publish(FIRST_READINGS[::-1], 4.5) == PublishingReport([], [])
    assert set(tmp_path.rglob("*")) == paths_before
    assert publish(FIRST_READINGS, 4.0).written == ["predictions", "monitoring"]
    assert publish([], 4.0).written == ["gold", "monitoring"]
    assert [path.name for path in tmp_path.iterdir()] == ["it's here"]


def test_noop_run_computes_only_content_hashes(
    spark, tables, awkward_dir, tmp_path, monkeypatch
):
    def count_spark_jobs(action) -> int:
        sc, tag = spark.sparkContext, uuid4().hex
        sc.addJobTag(tag)
        try:
            action()
        finally:
            sc.removeJobTag(tag)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc._jsc.sc().statusTracker().getJobIdsForTag(tag))

    def run_publishing() -> PublishingReport:
        return refresh_catalog_tables(
            *inputs, tables.catalog, tables.schema, location=str(tmp_path)
        )

    monkeypatch.setattr("dockcast.sources.files._stored_bytes", lambda df: 16 * 2**20)
    inputs = read_readings(spark, awkward_dir), read_table(
        spark, awkward_dir, "stored_predictions"
    )
    assert run_publishing().written == ["gold", "predictions", "monitoring"]
    assert (
        count_spark_jobs(run_publishing)
        == count_spark_jobs(lambda: [compute_content_hash(df) for df in inputs])
        > 0
    )


@pytest.mark.parametrize(("copies", "runs_that_write"), [(0, 1), (2, 2)])
def test_unchanged_tables_are_aggregated_once(
    spark, tmp_path, monkeypatch, copies, runs_that_write
):
    columns = ["reading_id", "station_id", "ts", "bikes", "arrived_at"]
    arrivals = [
        *((*row, NOON) for row in FIRST_READINGS),
        (*EARLIER_READING, monitoring.FIRST_PUBLICATION),
    ]
    readings = [dict(zip(columns, row, strict=True)) for row in arrivals] * copies
    for name, rows in {"station_readings": readings, "stored_predictions": []}.items():
        pq.write_table(make_arrow_table(name, rows), tmp_path / f"{name}.parquet")
    totals_spy = Mock(wraps=monitoring._published_totals)
    monkeypatch.setattr(monitoring, "_published_totals", totals_spy)

    actual_df = monitoring.catalog_tables_job(spark, str(tmp_path))
    expected = [
        (
            run_number,
            name,
            station_id,
            NOON.date(),
            1,
            *(bike_totals if name == "gold" else (0, None)),
        )
        for run_number in (1, 2, 3)
        for name in ("gold", "monitoring")
        for station_id, bike_totals in {
            1: (1, 5.0) if run_number == 1 else (0, None),
            None: (1, 7.0),
        }.items()
    ]
    assert collect_sorted_rows(actual_df) == (expected if copies else [])
    assert totals_spy.call_count == runs_that_write


def test_totals_reflect_view_rollback_in_last_run(spark, awkward_dir, monkeypatch):
    def refresh_and_roll_back(readings, predictions, catalog, schema, location):
        if not refresh_catalog_tables(
            readings, predictions, catalog, schema, location=location
        ).written:
            spark.sql(f"ALTER VIEW {schema}.gold AS SELECT * FROM {schema}.gold_v1")

    monkeypatch.setattr(monitoring, "refresh_catalog_tables", refresh_and_roll_back)
    gold_totals = monitoring.catalog_tables_job(spark, awkward_dir).filter(
        "table_name = 'gold'"
    )
    first_run, second_run, third_run = (
        collect_sorted_rows(
            gold_totals.filter(f"run_number = {run_number}").drop("run_number")
        )
        for run_number in (1, 2, 3)
    )
    assert third_run == first_run != second_run


def test_retention_expires_old_versions_but_keeps_current_version_and_unrelated_tables(
    spark, tables, publish
):
    publish(FIRST_READINGS, 1.0)
    spark.range(1).write.saveAsTable(f"{tables.schema}.gold_v7")
    assert publish(FIRST_READINGS, 2.0).expired_folders == []
    expired_predictions_path, _ = publish(FIRST_READINGS, 3.0).expired_folders
    assert collect_sorted_rows(
        spark.read.parquet(expired_predictions_path), "bikes"
    ) == [(1.0,)]
    assert (tables.versions("gold"), tables.versions("predictions")) == ([1], [2, 3])

    publish(FIRST_READINGS, 3.0, kept_versions=1)
    assert (tables.versions("gold"), tables.versions("predictions")) == ([1], [3])
    assert collect_sorted_rows(tables.read("predictions"), "bikes") == [(3.0,)]
    assert tables.read("gold_v7").count() == 1
    with pytest.raises(ValueError, match="current version"):
        publish(FIRST_READINGS, 3.0, kept_versions=0)


def test_next_run_recovers_from_interruption_before_view_swap(
    tables, publish, monkeypatch
):
    def raise_interrupted_error(*_):
        raise InterruptedError

    publish(FIRST_READINGS, 4.5)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(CatalogSchema, "_show", raise_interrupted_error)
        publish([EARLIER_READING], 4.5)
    assert collect_sorted_rows(tables.read("gold"), "bikes") == [(5,), (7,)]
    assert publish([EARLIER_READING], 4.5).written == ["monitoring"]
    assert (
        collect_sorted_rows(tables.read("gold"), "bikes")
        == collect_sorted_rows(tables.read("monitoring"), "bikes")
        == [(None,)]
    )


@pytest.mark.parametrize("names", [("", "prod"), ("spark_catalog", " ")])
def test_blank_catalog_or_schema_name_is_rejected(awkward_dir, names):
    readings_path, predictions_path = (
        f"{awkward_dir}/{name}.parquet"
        for name in ("station_readings", "stored_predictions")
    )
    with pytest.raises(ValueError, match="must not be empty"):
        main(
            [
                "catalog-tables",
                *names,
                "--readings",
                readings_path,
                "--predictions",
                predictions_path,
            ]
        )


def test_content_hash_detects_swapped_column_values_and_duplicate_row_pairs():
    variants = [[], [(1, None)], [(None, 1)], [(1, 1)] * 2, [(2, 2)] * 2]
    assert len(
        {
            compute_content_hash(make_dataframe("a bigint, b bigint", rows))
            for rows in variants
        }
    ) == len(variants)
