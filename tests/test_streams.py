"""Tests for streaming queries with checkpoint restarts and out-of-order input."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_seconds

from dockcast.jobs.ingestion import deduplicate_readings
from dockcast.jobs.registry import Registry
from dockcast.operators.predictions import PREDICTION_COLUMNS
from dockcast.operators.registry import CHAMPION, with_test_error
from dockcast.plans import ingestion, streams
from dockcast.plans.common import REGISTRY_TABLES, scratch_warehouse
from dockcast.sources.inputs import read_parquet_stream
from dockcast.sources.schemas import INPUT_TABLE_SCHEMAS
from dockcast.sources.table import DailyTable
from dockcast.streaming import feeds, forecasts
from dockcast.streaming.alerts import raise_alerts
from dockcast.streaming.dedup import deduplicate_by_first_arrival
from dockcast.streaming.runner import StreamReport
from tests.support.comparing import assert_same_rows, connect_duckdb
from tests.support.crashes import crash_after
from tests.support.rows import (
    READINGS_SCHEMA,
    parse_utc,
    make_dataframe,
    collect_sorted_rows,
)


@pytest.fixture
def stocked(spark, awkward_dir):
    """Return a warehouse preloaded with predictions and the model registry."""
    tables = (
        "stored_predictions",
        "model_configs",
        "public_holidays",
        *REGISTRY_TABLES,
    )
    return scratch_warehouse(spark, awkward_dir, *tables)


@pytest.fixture
def checkpoint(tmp_path) -> str:
    return str(tmp_path / "checkpoint")


def stream_in_two_batches(
    data_dir: str, table_name: str, base_dir: Path
) -> Iterator[DataFrame]:
    """Write a table in two random halves, yielding its stream after each and once more with no new data."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    source_dir = base_dir / table_name
    source_dir.mkdir()
    for batch_id, row_indices in enumerate(
        [*np.array_split(np.random.default_rng(1).permutation(len(table)), 2), None]
    ):
        if row_indices is not None:
            pq.write_table(table.take(row_indices), source_dir / f"{batch_id}.parquet")
        yield read_parquet_stream(
            SparkSession.active(), str(source_dir), INPUT_TABLE_SCHEMAS[table_name]
        )


def make_readings_at(*minutes: str) -> DataFrame:
    return make_dataframe(
        READINGS_SCHEMA,
        [
            (reading_id, 1, parse_utc(f"2025-05-09 10:{minute}"), 0)
            for reading_id, minute in enumerate(minutes)
        ],
    )


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    assert_same_rows(
        actual_df.toArrow(), connect_duckdb(data_dir).sql(sql).to_arrow_table()
    )


def test_upsert_keeps_latest_prediction(stocked, awkward_dir, tmp_path, checkpoint):
    for predictions_df in stream_in_two_batches(
        awkward_dir, "prediction_batches", tmp_path
    ):
        forecasts.upsert_latest_predictions(predictions_df, stocked, checkpoint)
    assert_matches_sql(
        stocked.read("predictions").select(PREDICTION_COLUMNS),
        awkward_dir,
        streams.STREAM_PREDICTIONS_UPSERT_SQL,
    )
    null_keys_sql = "FROM prediction_batches WHERE station_id IS NULL OR ts IS NULL OR prediction_date IS NULL"
    assert_matches_sql(stocked.read("unplaced_predictions"), awkward_dir, null_keys_sql)


@pytest.mark.parametrize("order", [1, -1], ids=["actuals first", "forecasts first"])
def test_forecasts_join_actuals_regardless_of_arrival_order(
    stocked, awkward_dir, tmp_path, checkpoint, order
):
    join_sides = [
        (
            forecasts.match_arriving_actuals,
            stream_in_two_batches(awkward_dir, "station_readings", tmp_path),
        ),
        (
            forecasts.match_arriving_forecasts,
            stream_in_two_batches(awkward_dir, "prediction_batches", tmp_path),
        ),
    ]
    for match_fn, batches in join_sides[::order] * 3:
        match_fn(next(batches), stocked, f"{checkpoint}/{match_fn.__name__}")
    assert_matches_sql(
        stocked.read("forecast_matches"),
        awkward_dir,
        streams.STREAM_MONITORING_JOIN_SQL,
    )


def test_rolling_quality_does_not_double_count_buckets(
    stocked, awkward_dir, tmp_path, checkpoint
):
    for readings_df in stream_in_two_batches(awkward_dir, "station_readings", tmp_path):
        forecasts.track_rolling_quality(readings_df, stocked, checkpoint)
    assert_matches_sql(
        stocked.read("rolling_quality"), awkward_dir, streams.STREAM_ROLLING_QUALITY_SQL
    )


def test_rolling_quality_recovers_from_crash_between_table_writes(
    stocked, awkward_dir, tmp_path, checkpoint
):
    batches = stream_in_two_batches(awkward_dir, "station_readings", tmp_path)
    with crash_after("replace_days", DailyTable):
        forecasts.track_rolling_quality(next(batches), stocked, checkpoint)
    forecasts.track_rolling_quality(next(batches), stocked, checkpoint)
    assert_matches_sql(
        stocked.read("rolling_quality"), awkward_dir, streams.STREAM_ROLLING_QUALITY_SQL
    )


def test_older_reading_does_not_overwrite_station_status(
    stocked, awkward_dir, tmp_path, checkpoint
):
    for readings_df in stream_in_two_batches(awkward_dir, "station_readings", tmp_path):
        feeds.track_station_status(readings_df, stocked, checkpoint)
    assert_matches_sql(
        stocked.read("station_status"), awkward_dir, streams.STREAM_STATION_STATUS_SQL
    )


def test_late_readings_are_merged_into_sessions(
    stocked, awkward_dir, tmp_path, checkpoint
):
    for readings_df in stream_in_two_batches(awkward_dir, "station_readings", tmp_path):
        feeds.track_feed_sessions(readings_df, stocked, checkpoint)
    assert_matches_sql(
        stocked.read("feed_sessions"), awkward_dir, streams.STREAM_FEED_SESSIONS_SQL
    )


def test_duplicate_readings_raise_single_alert(
    stocked, awkward_dir, tmp_path, checkpoint
):
    registry = Registry(stocked)
    champions_df = with_test_error(registry.serving(CHAMPION), registry.runs)
    for readings_df in stream_in_two_batches(awkward_dir, "station_readings", tmp_path):
        raise_alerts(
            readings_df,
            champions_df,
            registry.holidays(),
            stocked.table("alerts"),
            checkpoint,
        )
    assert_matches_sql(
        stocked.read("alerts"), awkward_dir, streams.STREAM_CHAMPION_ALERTS_SQL
    )


@pytest.fixture
def deduplicate(spark, warehouse, tmp_path, checkpoint):
    def run_batch(*minutes: str) -> StreamReport:
        make_readings_at(*minutes).write.mode("append").parquet(str(tmp_path / "inbox"))
        return deduplicate_readings(
            warehouse,
            read_parquet_stream(spark, str(tmp_path / "inbox"), READINGS_SCHEMA),
            checkpoint,
        )

    return run_batch


def test_deduplication_counts_late_rows_and_evicts_expired_state(
    spark, deduplicate, checkpoint
):
    first_report = deduplicate("00", "10", "30", "50", "55")
    second_report = deduplicate("20", "29", "35", "40")
    assert first_report == StreamReport(
        rows_read=5, rows_written=4, rows_late=0, rows_skipped=0
    )
    assert second_report == StreamReport(
        rows_read=4, rows_written=1, rows_late=2, rows_skipped=0
    )
    state_df = spark.read.format("statestore").load(checkpoint)
    assert [ts.minute for (ts,) in collect_sorted_rows(state_df, "key.ts")] == [
        30,
        40,
        50,
    ]


def test_deduplication_recovers_from_crash(warehouse, deduplicate):
    with crash_after("append"):
        deduplicate("00", "50")
    deduplicate("05", "40", "55")
    assert [
        ts.minute
        for (ts,) in collect_sorted_rows(warehouse.read("bucketed_readings"), "ts")
    ] == [0, 40, 50]


def test_replayed_batch_rows_are_not_counted_as_late(warehouse, deduplicate):
    with crash_after("append"):
        deduplicate("00", "10", "20", "50")
    assert deduplicate() == StreamReport(
        rows_read=4, rows_written=4, rows_late=0, rows_skipped=0
    )
    assert warehouse.read("bucketed_readings").count() == 4


def test_deduplication_keeps_one_admissible_reading_per_key_across_runs(
    spark, data_dir
):
    admissible_rows = connect_duckdb(data_dir).sql(
        f"SELECT epoch(ts), * EXCLUDE ts FROM ({ingestion.ADMISSIBLE_READINGS_SQL})"
    )
    admissible_rows = set(admissible_rows.fetchall())
    deduped_rows = collect_sorted_rows(
        ingestion.stream_temporal_dedup(spark, data_dir).withColumn(
            "ts", unix_seconds("ts")
        )
    )
    assert set(deduped_rows) <= admissible_rows
    assert (
        len(deduped_rows)
        == len({row[:2] for row in deduped_rows})
        == len({row[:2] for row in admissible_rows})
    )


def test_deduplication_supports_batch_dataframes():
    deduped_df = deduplicate_by_first_arrival(
        make_readings_at("40", "55", "50"), ["reading_id"]
    )
    assert collect_sorted_rows(deduped_df, "ts", "reading_id") == [
        (parse_utc("2025-05-09 10:40"), 0),
        (parse_utc("2025-05-09 10:50"), 1),
    ]
