"""Tests for physical query plans and for code paths used only on large or skewed inputs."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from dockcast.operators.arrivals import find_late_arrivals
from dockcast.operators.monitoring import join_predictions_on_time
from dockcast.operators.skew import hint_sort_merge, semi_join_distinct, salted_join
from dockcast.plans import inference, monitoring, series, snapshots, stations
from dockcast.plans.common import read_readings, read_series, read_table
from dockcast.session import session_settings
from tests.support.comparing import assert_same_rows, connect_duckdb


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def large_inputs(spark, many_tasks):
    """Disable automatic broadcast joins to simulate large inputs."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_time_features_prunes_columns_and_preaggregates_before_single_shuffle(
    spark, awkward_dir, plan_of
):
    plan = plan_of(series.time_features(spark, awkward_dir))
    assert (
        "ReadSchema: struct<reading_id:bigint,station_id:bigint,ts:timestamp,bikes:bigint>"
        in plan
    )
    assert "partial_min_by" in plan
    assert plan.count("hashpartitioning") == 1


def test_monitoring_join_reuses_series_partitioning(spark, awkward_dir, plan_of):
    plan = plan_of(monitoring.worst_predictions(spark, awkward_dir))
    assert len(re.findall(r"hashpartitioning\(station_id", plan)) == 2
    assert "GreaterThanOrEqual(ts," in plan
    assert "WindowGroupLimit" in plan
    assert "Broadcast" not in plan


def test_hint_forces_sort_merge_join_for_small_predictions_table(
    spark, awkward_dir, plan_of
):
    predictions_df = hint_sort_merge(
        read_table(spark, awkward_dir, "stored_predictions")
    )
    assert "SortMergeJoin" in plan_of(
        read_series(spark, awkward_dir).join(predictions_df, ["station_id", "ts"])
    )


def test_neighbour_features_read_precomputed_neighbours(
    spark, awkward_dir, large_inputs, plan_of
):
    plan = plan_of(stations.neighbour_features(spark, awkward_dir))
    assert plan.count("hashpartitioning") == 6
    assert plan.count("ReadSchema") == 4


def test_fixed_window_evaluation_pushes_down_time_filters(spark, awkward_dir, plan_of):
    plan = plan_of(inference.fixed_window_evaluation(spark, awkward_dir))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(ts,.*LessThan\(ts,", plan)


def test_flatten_stations_prunes_bike_list_and_avoids_shuffle(
    spark, awkward_dir, plan_of
):
    plan = plan_of(snapshots.flatten_stations(spark, awkward_dir))
    assert "bike_list" not in plan
    assert "Exchange" not in plan


def test_salted_join_spreads_hot_key_across_partitions(spark, large_inputs):
    skewed_df = spark.range(3000).select(
        "id", when(col("id") < 2000, 0).otherwise(col("id")).alias("key")
    )
    lookup_df = spark.range(3000).select(col("id").alias("key"))
    joined_df = salted_join(skewed_df, lookup_df, ["key"], col("id"), rows_per_salt=100)
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3000
    assert max(partition_sizes) < 1000


def test_semi_join_deduplicates_before_shuffle(spark, large_inputs, plan_of):
    duplicates_df = spark.range(1000).select(
        (col("id") % 2).alias("key"), (col("id") % 3).alias("value")
    )
    matched_df = semi_join_distinct(duplicates_df, spark.range(1).toDF("key"), ["key"])
    plan_nodes = re.findall(r"^\(\d+\) (\w+)", plan_of(matched_df), re.MULTILINE)
    assert (
        plan_nodes.index("HashAggregate")
        < plan_nodes.index("Exchange")
        < plan_nodes.index("SortMergeJoin")
    )
    assert matched_df.count() == 3


def test_station_history_merges_periods_across_chunks(spark, awkward_dir, large_inputs):
    expected = (
        connect_duckdb(awkward_dir).sql(stations.STATION_HISTORY_SQL).to_arrow_table()
    )
    assert_same_rows(stations.station_history(spark, awkward_dir).toArrow(), expected)


def test_late_arrivals_match_sql_without_broadcast(spark, awkward_dir, large_inputs):
    late_df = find_late_arrivals(
        read_readings(spark, awkward_dir), most_broadcast_buckets=10
    )
    assert_same_rows(
        late_df.toArrow(),
        connect_duckdb(awkward_dir).sql(series.LATE_READINGS_SQL).to_arrow_table(),
    )


def test_timestamp_join_matches_sql_without_broadcast(
    spark, awkward_dir, large_inputs, plan_of
):
    predictions_df = read_table(spark, awkward_dir, "stored_predictions")
    joined_df = join_predictions_on_time(
        read_series(spark, awkward_dir), predictions_df, most_broadcast_rows=10
    )
    assert "Broadcast" not in plan_of(joined_df)
    expected = (
        connect_duckdb(awkward_dir)
        .sql(monitoring.MONITORING_JOIN_ON_TIME_SQL)
        .to_arrow_table()
    )
    assert_same_rows(joined_df.toArrow(), expected)
