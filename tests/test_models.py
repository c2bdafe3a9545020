"""Tests that evaluate fitted models on held-out observations and against pandas reference implementations."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when
from dockcast.jobs.registry import Registry
from dockcast.jobs.training import configure_models, run_training_chain
from dockcast.models.boosting import train_and_test
from dockcast.models.clusters import cluster_profiles
from dockcast.models.seasonal import fit_seasonal, forecast_seasonal
from dockcast.plans import inference
from dockcast.plans.common import CUTOFF, read_observations, read_table
from dockcast.plans.shared_sql import CALENDAR_FEATURES_SQL, OBSERVATIONS_CTE
from tests.support.comparing import connect_duckdb
from tests.support.rows import (
    GOLD_SCHEMA,
    parse_utc,
    make_dataframe,
    collect_sorted_rows,
)

KEY_COLUMNS = ["station_id", "ts"]


def load_observations(data_dir: str) -> pd.DataFrame:
    df = (
        connect_duckdb(data_dir)
        .sql(
            f"WITH {OBSERVATIONS_CTE} SELECT *, {CALENDAR_FEATURES_SQL} FROM observations"
        )
        .df()
    )
    return df.assign(ts=df.ts.dt.tz_localize("UTC"))


def run_query_to_pandas(query, spark, data_dir: str) -> pd.DataFrame:
    return query(spark, data_dir).toArrow().to_pandas()


def mae(predicted: pd.Series, actual: pd.Series) -> float:
    return (predicted - actual).abs().mean(skipna=False)


def compute_station_mean_mae(train_df: pd.DataFrame, test_df: pd.DataFrame) -> float:
    return mae(
        test_df.station_id.map(train_df.groupby("station_id").bikes.mean()),
        test_df.bikes,
    )


def assert_same_observations(result: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert (
        len(result)
        == len(expected)
        == len(result.merge(expected, on=[*KEY_COLUMNS, "bikes"]))
    )


@pytest.fixture(scope="module")
def observed(sample_dir) -> pd.DataFrame:
    return load_observations(sample_dir)


def test_held_out_values_do_not_leak_into_training(spark, awkward_dir):
    observations = read_observations(spark, awkward_dir)
    perturbed_df = observations.withColumn(
        "bikes", when(col("ts") > lit(CUTOFF), 99).otherwise(col("bikes"))
    )
    cutoffs = read_table(spark, awkward_dir, "model_configs").withColumn(
        "cutoff", lit(CUTOFF)
    )
    original_models, perturbed_models = (
        collect_sorted_rows(train_and_test(df, cutoffs, []).drop("test_mae"))
        for df in (observations, perturbed_df)
    )
    assert original_models
    assert original_models == perturbed_models


def test_daily_cycle_forecast_outperforms_station_mean_baseline(
    spark, sample_dir, observed
):
    result = run_query_to_pandas(inference.daily_cycle_job, spark, sample_dir)
    assert_same_observations(
        result, observed[observed.ts.dt.floor("D") == inference.CYCLE_TIME]
    )
    scored_df = result.dropna(subset="prediction")
    train_df = observed[observed.ts <= parse_utc("2025-04-23")]
    assert scored_df.station_id.nunique() > 0.7 * train_df.station_id.nunique()
    assert set(
        zip(scored_df.model_version, scored_df.prediction_date, strict=True)
    ) == {("2", inference.CYCLE_TIME)}
    assert mae(scored_df.prediction, scored_df.bikes) < 0.8 * compute_station_mean_mae(
        train_df, scored_df
    )


def test_seasonal_forecast_equals_mean_for_short_history():
    history = make_dataframe(
        GOLD_SCHEMA,
        [
            (1, parse_utc("2025-05-01"), 2),
            (1, parse_utc("2025-05-01 00:10"), 6),
            (2, parse_utc("2025-05-01"), 9),
        ],
    )
    forecasts = forecast_seasonal(fit_seasonal(history), parse_utc("2025-06-01"))
    assert collect_sorted_rows(forecasts, "station_id", "yhat") == [(1, 4.0)] * 144


@pytest.mark.parametrize("n_shapes", [0, 1, 4])
def test_cluster_count_is_limited_by_distinct_profiles(n_shapes):
    profile_ids = [*range(n_shapes), *[0] * 10 * n_shapes]
    profiles = make_dataframe(
        "station_id bigint, profile array<double>",
        enumerate(np.eye(24)[profile_ids].tolist()),
    )
    assert collect_sorted_rows(cluster_profiles(profiles)) == [
        (station_id, profile_id, 0.0)
        for station_id, profile_id in enumerate(profile_ids)
    ]


def make_hourly_gold(
    counts_by_station: dict[int, list[int]], start: str = "2025-04-21"
):
    """Build a gold DataFrame with one bike count per station per hour."""
    rows = [
        (station_id, *entry)
        for station_id, counts in counts_by_station.items()
        for entry in enumerate(counts)
    ]
    return make_dataframe(
        GOLD_SCHEMA,
        [
            (station_id, parse_utc(start) + timedelta(hours=hours), bikes)
            for station_id, hours, bikes in rows
        ],
    )


def test_statutory_holidays_default_to_years_in_data(warehouse):
    registry = Registry(
        warehouse.with_views(gold=make_hourly_gold({1: [1, 2]}, "2010-12-31 23:00"))
    )
    assert {day.year for day in registry.holidays()} == {2010, 2011}
    assert date(2200, 12, 25) in registry.holidays([2200])


def test_retraining_respects_station_filter_and_evaluation_end(warehouse):
    warehouse = warehouse.with_views(
        gold=make_hourly_gold({1: [4, 4, 6, 99], 2: [1, 1, 1, 3]}, "2025-04-23 23:00")
    )
    configure_models(warehouse)
    run_training_chain(warehouse, "2025-04-24")

    def collect_other_station_rows() -> list:
        tables = ("model_runs", "model_versions", "model_aliases", "version_tags")
        return [
            collect_sorted_rows(warehouse.read(name).where("model_name = 'station_2'"))
            for name in tables
        ]

    rows_before = collect_other_station_rows()
    result = run_training_chain(
        warehouse,
        "2025-04-24",
        True,
        station_id=1,
        evaluation_end=parse_utc("2025-04-24 01:00"),
    )
    for runs_df in (result.baselines, result.trainings):
        assert collect_sorted_rows(runs_df, "model_name", "n_test", "test_mae") == [
            ("station_1", 1, 2.0)
        ]
    assert collect_sorted_rows(
        result.validations, "model_name", "champion_version"
    ) == [("station_1", "4")]
    assert collect_other_station_rows() == rows_before
