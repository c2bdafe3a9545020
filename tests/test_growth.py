"""Tests that scaling optimizations limit shuffle volume and task size without changing results."""

import math
import re
from datetime import date
from typing import NamedTuple

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from dockcast.jobs.ingestion import rebuild_gold
from dockcast.jobs.monitoring import run_monitoring
from dockcast.jobs.training import run_baseline
from dockcast.models import forest
from dockcast.models.boosting import DEFAULT_SETTINGS, fit_trees
from dockcast.models.histograms import cell_histograms
from dockcast.models.tasks import map_station_partitions
from dockcast.operators.monitoring import join_predictions
from dockcast.operators.profiles import compute_segment_statistics
from dockcast.operators.series import first_arrivals
from dockcast.plans import inference, ingestion, series, stations
from dockcast.plans.common import (
    NOW,
    read_observations,
    read_readings,
    create_warehouse_with_gold_table,
)
from dockcast.session import session_settings
from dockcast.sources import files, scratch
from dockcast.sources.inputs import DataFolder
from dockcast.sources.table import get_distinct_dates
from dockcast.streaming.runner import for_each_batch
from tests.support.comparing import assert_same_rows, connect_duckdb
from tests.support.rows import (
    GOLD_SCHEMA,
    READINGS_SCHEMA,
    parse_utc,
    make_dataframe,
    collect_sorted_rows,
)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_segment_statistics_avoid_explode_and_are_independent_of_chunk_size():
    values = [None, -2.5, 0.0, *(step / 7 for step in range(1, 400))]
    rows = [
        (
            date(2025, 5, day),
            [None, "1", "2"][i % 3],
            [None, True][i % 2],
            "error",
            value,
            1 + i % 4,
        )
        for day in (3, 4, 5)
        for i, value in enumerate(values[:: day - 2], day)
    ]
    rows.append((date(2025, 5, 20), "1", True, "error", math.nan, 2))
    schema = "day date, model_version string, empty boolean, column_name string, value double, n bigint"
    large_chunks_df, small_chunks_df = (
        compute_segment_statistics(make_dataframe(schema, rows), chunk_size)
        for chunk_size in (1000, 10)
    )
    assert "Generate" not in get_executed_plan(large_chunks_df)
    assert_same_rows(small_chunks_df.toArrow(), large_chunks_df.toArrow())


def test_first_arrivals_are_unchanged_when_partitioned_by_hour(spark, awkward_dir):
    edge_cases = make_dataframe(
        READINGS_SCHEMA,
        [
            (None, -1, parse_utc("2025-05-01"), 3),
            (-7, None, parse_utc("1969-12-31 23:49:59.5"), None),
        ],
    )
    readings = (
        read_readings(spark, awkward_dir).select(edge_cases.columns).union(edge_cases)
    )
    by_hour_df, by_bucket_df = (
        first_arrivals(readings, "reading_id", "bikes", by_hour=flag)
        for flag in (True, False)
    )
    assert collect_sorted_rows(by_hour_df) == collect_sorted_rows(by_bucket_df)


def test_batched_forest_training_matches_individual_training():
    rng = np.random.default_rng(0)
    cell_samples = [rng.choice(200_000, size, replace=False) for size in (1, 30, 30)]
    histograms = [
        (cells, rng.integers(1, 5, len(cells)), 40 * rng.random(len(cells)))
        for cells in cell_samples * 20
    ]
    expected = [
        forest.grow_trees(*histogram, DEFAULT_SETTINGS) for histogram in histograms
    ]
    assert list(forest.grow_forests(histograms, DEFAULT_SETTINGS)) == expected


def test_station_rows_stay_grouped_across_arrow_batches(spark):
    def count_station_rows(tables):
        return (
            {"station_id": table["station_id"][0].as_py(), "n": len(table)}
            for table in tables
        )

    df = spark.range(100).selectExpr("nullif(id % 4, 0) AS station_id")
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert collect_sorted_rows(
            map_station_partitions(df, count_station_rows, "n bigint", 2)
        ) == [(1, 25), (2, 25), (3, 25), (None, 25)]


def test_dates_without_predictions_bypass_monitoring_join():
    day = parse_utc("2025-05-02")
    gold = make_dataframe(
        GOLD_SCHEMA,
        [(1, day, 4), (None, day, 5), (1, parse_utc("2025-05-03"), 6), (1, None, 7)],
    )
    predictions = make_dataframe(
        "stored_predictions", [(1, day, 4.5, "1", day), (1, None, 1.0, "1", day)]
    )
    actual_df = join_predictions(gold, predictions, get_distinct_dates(predictions))
    expected_df = join_predictions(gold, predictions)
    assert "Union" in get_executed_plan(actual_df)
    assert (actual_df.dtypes, collect_sorted_rows(actual_df)) == (
        expected_df.dtypes,
        collect_sorted_rows(expected_df),
    )


class CapturedWrite(NamedTuple):
    """The executed plan, input files and maximum input split size in bytes of a write."""

    plan: str
    inputs: str
    split_bytes: int


@pytest.fixture
def writes(spark, monkeypatch) -> list[CapturedWrite]:
    captured_writes = []
    write_parquet = files.write_parquet

    def capture_write(df: DataFrame, *args: str) -> None:
        split_bytes = int(
            spark.conf.get("spark.sql.files.maxPartitionBytes").removesuffix("b")
        )
        captured_writes.append(
            CapturedWrite(get_executed_plan(df), " ".join(df.inputFiles()), split_bytes)
        )
        write_parquet(df, *args)

    monkeypatch.setattr(files, "write_parquet", capture_write)
    monkeypatch.setattr(scratch, "write_parquet", capture_write)
    return captured_writes


def test_monitoring_job_joins_only_dates_with_predictions(warehouse, writes):
    gold = make_dataframe(GOLD_SCHEMA, [(1, NOW, 4), (1, parse_utc("2025-04-03"), 6)])
    predictions = make_dataframe("stored_predictions", [(1, NOW, 4.5, "1", NOW)])
    monitoring = run_monitoring(
        warehouse.with_views(gold=gold, predictions=predictions)
    )
    assert collect_sorted_rows(monitoring, "bikes", "prediction") == [
        (4, 4.5),
        (6, None),
    ]
    assert "Union" in writes[0].plan


def test_state_store_row_tracking_is_opt_in(spark, awkward_dir, tmp_path):
    conf_key = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
    conf_values = []
    readings = DataFolder(spark, awkward_dir).stream("station_readings", "ts")
    for name, overrides in {"default": {}, "asked": {conf_key: "true"}}.items():
        with session_settings(spark, overrides):
            for_each_batch(
                readings,
                lambda batch_df, _: conf_values.append(
                    batch_df.sparkSession.conf.get(conf_key)
                ),
                f"{tmp_path}/{name}",
            )
    assert conf_values == ["false", "true"]


def assert_small_input_splits(
    writes: list[CapturedWrite], table: str = "station_readings"
) -> None:
    assert (
        max(write.split_bytes for write in writes if table in write.inputs) <= 8 * 2**20
    )


def test_neighbour_blocks_are_built_from_hourly_rows_with_small_input_splits(
    spark, awkward_dir, writes
):
    stations.neighbour_features(spark, awkward_dir)
    assert_small_input_splits(writes[-1:])
    assert "Generate explode" in writes[-1].plan


def test_gold_incremental_merge_uses_small_input_splits(spark, awkward_dir, writes):
    ingestion.gold_incremental_merge(spark, awkward_dir)
    assert_small_input_splits(writes)


def test_gold_rebuild_uses_small_input_splits(spark, awkward_dir, writes):
    ingestion.gold_rebuild(spark, awkward_dir)
    assert_small_input_splits(writes)


def test_limit_task_size_scales_partitions_and_restores_session_settings(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(files, "_stored_bytes", lambda df: 8 * 2**30)
    partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    split_size_key = "spark.sql.files.maxPartitionBytes"
    with session_settings(spark, {split_size_key: "1m"}):
        with files.limit_task_size(read_readings(spark, awkward_dir)):
            assert (spark.conf.get(partitions_key), spark.conf.get(split_size_key)) == (
                "1024",
                str(2**20),
            )
        assert (
            spark.conf.get(partitions_key, None),
            spark.conf.get(split_size_key),
        ) == (None, "1m")


def test_batched_station_fitting_adds_no_shuffle(spark, awkward_dir):
    histograms = cell_histograms(read_observations(spark, awkward_dir), [], lit(True))
    batched_df = fit_trees(histograms)
    per_station_df = fit_trees(histograms.withColumn("n_trees", lit(10)))
    assert "MapInArrow" in get_executed_plan(batched_df)
    assert get_executed_plan(batched_df).count("Exchange") == get_executed_plan(
        histograms
    ).count("Exchange")
    assert collect_sorted_rows(batched_df) == collect_sorted_rows(per_station_df)


def test_histogram_partitions_scale_with_input_size(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(files, "_stored_bytes", lambda df: 8 * 2**30)
    histograms = cell_histograms(read_observations(spark, awkward_dir), [], lit(True))
    assert ", 1024), REPARTITION_BY_NUM" in get_executed_plan(histograms)


def test_baseline_reads_gold_with_small_input_splits(spark, awkward_dir, writes):
    run_baseline(
        create_warehouse_with_gold_table(spark, awkward_dir, "model_configs"), now=NOW
    )
    assert_small_input_splits(writes, "/gold/")


def test_lateness_tradeoff_uses_small_input_splits(spark, awkward_dir, writes):
    series.lateness_tradeoff(spark, awkward_dir)
    assert_small_input_splits(writes)


def test_prediction_backfill_uses_small_input_splits(spark, awkward_dir, writes):
    inference.prediction_backfill_job(spark, awkward_dir)
    assert_small_input_splits(writes)
    assert_small_input_splits(writes, "stored_predictions")


def test_conflict_detection_uses_small_input_splits(spark, awkward_dir, writes):
    series.conflicting_readings(spark, awkward_dir)
    assert_small_input_splits(writes)


def test_station_history_scales_partitions_without_changing_periods(
    spark, awkward_dir, writes, monkeypatch
):
    monkeypatch.setattr(files, "_stored_bytes", lambda df: 100 * 2**20)
    periods = stations.station_history(spark, awkward_dir)
    assert re.findall(r"Exchange .*, (\d+)\), REPARTITION_BY_NUM", writes[-1].plan) == [
        "25",
        "25",
    ]
    assert_small_input_splits(writes)
    assert_same_rows(
        periods.toArrow(),
        connect_duckdb(awkward_dir).sql(stations.STATION_HISTORY_SQL).to_arrow_table(),
    )


def test_days_with_changes_are_excluded_before_counting_readings(
    spark, awkward_dir, writes
):
    stations.station_history(spark, awkward_dir)
    plan = writes[-2].plan
    assert plan.index("partial_count(distinct reading_id") < plan.index("LeftAnti")


def test_large_row_group_is_split_across_tasks_without_extra_shuffle(
    spark, warehouse, writes, tmp_path
):
    columns = (
        "id AS reading_id",
        "id % 100 AS station_id",
        "timestamp_seconds(id div 100 * 6) AS ts",
        "id AS bikes",
    )
    spark.range(0, 4_500_000, 1, 1).selectExpr(*columns).write.parquet(
        f"{tmp_path}/readings [1]"
    )
    gold = rebuild_gold(warehouse, spark.read.parquet(f"{tmp_path}/readings*"))
    assert (writes[0].plan.count("FileScan"), writes[0].plan.count("Exchange")) == (
        2,
        1,
    )
    assert (
        gold.count()
        == gold.filter("bikes = unix_seconds(ts) div 6 * 100 + station_id").count()
        == 45_000
    )


def test_only_large_scans_are_split_and_first_arrivals_are_unchanged(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(files, "_stored_bytes", lambda df: 16 * 2**20)
    readings = read_readings(spark, awkward_dir)
    single_scan_df = first_arrivals(readings, "reading_id", "bikes", by_hour=True)
    monkeypatch.setattr(files, "_ROWS_PER_SCAN", math.ceil(readings.count() / 5))
    split_scan_df = first_arrivals(readings, "reading_id", "bikes", by_hour=True)
    assert [
        get_executed_plan(df).count("FileScan")
        for df in (single_scan_df, split_scan_df)
    ] == [1, 5]
    assert collect_sorted_rows(split_scan_df) == collect_sorted_rows(single_scan_df)


def test_other_file_formats_are_not_read_as_parquet(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "_stored_bytes", lambda df: 16 * 2**20)
    make_dataframe(READINGS_SCHEMA, [(1, 7, NOW, 4)]).write.orc(f"{tmp_path}/readings")
    assert collect_sorted_rows(
        first_arrivals(spark.read.orc(f"{tmp_path}/readings"), "bikes", by_hour=True)
    ) == [(7, NOW, 4)]


def test_training_partitions_are_sized_by_row_count_for_highly_compressed_gold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "_stored_bytes", lambda df: 16 * 2**20)
    columns = (
        "id div 5000 AS station_id",
        "timestamp_seconds(id % 5000 * 600) AS ts",
        "3L AS bikes",
    )
    spark.range(4_500_000).selectExpr(*columns).write.parquet(f"{tmp_path}/gold")
    models = fit_trees(
        cell_histograms(spark.read.parquet(f"{tmp_path}/gold"), [], lit(True))
    )
    assert re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\)", get_executed_plan(models)
    ) == ["9"]
