"""Retrain selected stations outside the daily schedule without affecting other stations.

The daily pipeline compares errors logged on different days. This job evaluates the new Baseline, the new boosted
model and the serving Champion on the same period, which has a fixed end time.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from dockcast.functions.clock import as_utc
from dockcast.jobs.registry import Registry, format_mae_tag, new_run_ids
from dockcast.models.boosting import DEFAULT_SETTINGS
from dockcast.models.contest import fit_and_compare
from dockcast.models.forest import TreeSettings
from dockcast.operators.promotion import retraining_outcome
from dockcast.operators.registry import (
    BASELINE,
    BASELINE_RUN,
    BOOSTED_RUN,
    CHALLENGER,
    CHAMPION,
    get_aliased_versions,
    with_next_version,
)
from dockcast.operators.series import filter_observations
from dockcast.operators.splits import with_cutoffs, with_overrides
from dockcast.sources.schemas import TREES_SCHEMA
from dockcast.sources.scratch import materialize
from dockcast.sources.warehouse import Warehouse

_REPORT_COLUMNS = (
    "model_name",
    "n_train",
    "n_test",
    "baseline_version",
    "baseline_mae",
    "test_mae",
    "champion_mae",
    "outcome",
)


def retrain_stations(
    warehouse: Warehouse,
    stations: int | Collection[int] | None = None,
    train_cutoff: str | None = None,
    evaluation_end: datetime | None = None,
    settings: TreeSettings = DEFAULT_SETTINGS,
    now: datetime | None = None,
) -> DataFrame:
    """Retrain the Baseline and boosted model of the selected stations, and promote boosted models that qualify.

    Args:
        warehouse: Contains ``gold``, ``model_configs`` and the registry.
        stations: One or more station ids. Defaults to stations whose model has ``force_retrain`` set.
        train_cutoff: End of the training period. Defaults to each model's configured cutoff.
        evaluation_end: Observations after this time are ignored. Defaults to ``now``.
        settings: Tree hyperparameters.
        now: Reference time for the run. Models without a valid cutoff train on data up to two weeks before it.

    Returns:
        ``retraining_outcomes``: each model's three MAEs and outcome: 'no_data', 'rejected', 'challenger' or 'champion'.
    """
    registry, now = Registry(warehouse), as_utc(now)
    selected_configs = with_overrides(
        registry.configs.filter(_is_selected_station(stations)),
        train_cutoff=train_cutoff,
    )
    models = materialize(
        with_next_version(with_cutoffs(selected_configs, now), registry.versions)
    )
    gold = warehouse.read("gold").join(models, "station_id", "left_semi")
    observations = filter_observations(gold).filter(
        col("ts") <= lit(as_utc(evaluation_end or now))
    )
    champions = get_aliased_versions(registry.aliases, registry.versions, CHAMPION)

    results = materialize(
        fit_and_compare(models, champions, observations, registry.holidays(), settings)
        .withColumn("outcome", retraining_outcome())
        .withColumn(
            "baseline_version", when(col("outcome") != "no_data", col("next_version"))
        )
    )
    outcomes = warehouse.table("retraining_outcomes").overwrite(
        results.select(*_REPORT_COLUMNS)
    )
    _register_models(registry, results.dropna(subset="baseline_version"))
    return outcomes


def _is_selected_station(stations: int | Collection[int] | None) -> Column:
    if stations is None:
        return col("force_retrain")
    return col("station_id").isin(
        [stations] if isinstance(stations, int) else list(stations)
    )


def _register_models(registry: Registry, trained: DataFrame) -> None:
    """Store the baseline and boosted runs and versions of each model, then update all aliases in a single write."""
    baselines = trained.select(
        "model_name",
        lit(None).cast("long").alias("station_id"),
        new_run_ids().alias("run_id"),
        col("baseline_version").alias("model_version"),
        col("baseline_train_mae").alias("train_mae"),
        col("baseline_mae").alias("test_mae"),
        col("mean_bikes").alias("base_score"),
        array().cast(TREES_SCHEMA).alias("trees"),
        lit(BASELINE_RUN).alias("type"),
        lit([BASELINE]).alias("aliases"),
    )
    aliases = when(col("outcome") == "champion", lit([CHALLENGER, CHAMPION])).otherwise(
        lit([CHALLENGER])
    )
    boosted_models = trained.withColumns(
        {
            "run_id": new_run_ids(),
            "model_version": (col("baseline_version").cast("long") + 1).cast("string"),
            "type": lit(BOOSTED_RUN),
            "aliases": aliases,
        }
    )
    versions = baselines.unionByName(
        boosted_models.filter(col("outcome") != "rejected").select(baselines.columns)
    )

    registry.warehouse.table("run_models").append(boosted_models)
    registry.log_runs(baselines, BASELINE_RUN)
    registry.log_runs(boosted_models, BOOSTED_RUN)
    registry.add_versions(versions)
    registry.set_tags(versions, test_mae=format_mae_tag(), type=col("type"))
    registry.set_alias(versions, explode("aliases"))
