"""The daily training job: baseline, boosted trees, promotion to Challenger, validation to Champion.

Every task processes all models in ``model_configs`` and reads its input from the warehouse. Explicit
arguments override the configured values for all models. Each task writes its decisions to a table
before updating the registry, and returns that table.

``station_id`` restricts a task to that station's model. ``evaluation_end`` excludes later
observations, so that runs from different days can be compared over the same period.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, format_string, initcap, lit, when

from dockcast.functions.clock import as_utc
from dockcast.jobs.registry import Registry, format_mae_tag, new_run_ids
from dockcast.models.baseline import fit_means
from dockcast.models.boosting import DEFAULT_SETTINGS, train_and_test
from dockcast.models.forest import TreeSettings
from dockcast.models.scoring import get_distinct_calendar_cells, with_can_predict
from dockcast.operators.promotion import (
    CHAMPION_OUTCOMES,
    decide_challengers,
    decide_champions,
    plan_latest_registrations,
)
from dockcast.operators.registry import (
    BASELINE,
    BASELINE_RUN,
    BOOSTED_RUN,
    CHALLENGER,
    CHAMPION,
    VALIDATION_TAGS,
    with_next_version,
)
from dockcast.operators.series import drop_null_stations, filter_observations
from dockcast.operators.splits import with_cutoffs, with_overrides
from dockcast.sources.schemas import TREES_SCHEMA
from dockcast.sources.scratch import materialize
from dockcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingChainResult:
    """The output written by each task of the training pipeline."""

    baselines: DataFrame
    trainings: DataFrame
    promotions: DataFrame
    validations: DataFrame


def configure_models(
    warehouse: Warehouse, target: str | None = None, station_id: int | None = None
) -> DataFrame:
    """Add a default model config for each station in gold that lacks one, optionally limited to ``station_id``.

    Returns:
        The new rows of ``model_configs``. The deploy target defaults to 'prod'.
    """
    stations = (
        drop_null_stations(warehouse.read("gold")).select("station_id").distinct()
    )
    if station_id is not None:
        stations = stations.filter(col("station_id") == station_id)
    defaults = {
        "model_name": format_string("station_%d", "station_id"),
        "deploy_target": lit(target or "prod"),
        "force_promotion": lit("False"),
        "force_retrain": lit(False),
        "train_cutoff": lit(""),
    }
    configs = warehouse.table("model_configs")
    return configs.append(
        stations.join(configs.read(), "station_id", "left_anti").withColumns(defaults)
    )


def run_baseline(
    warehouse: Warehouse,
    train_cutoff: str | None = None,
    force_retrain: bool | None = None,
    now: datetime | None = None,
    station_id: int | None = None,
    evaluation_end: datetime | None = None,
) -> DataFrame:
    """Register the training mean as the Baseline of every model that lacks one or has ``force_retrain`` set.

    Returns:
        ``baseline_outcomes``: each model's outcome ('skipped', 'no_data' or 'trained'), with metrics if trained.
    """
    warehouse = _filter_warehouse(warehouse, station_id, evaluation_end)
    registry = Registry(warehouse)
    configs = with_overrides(
        registry.configs, train_cutoff=train_cutoff, force_retrain=force_retrain
    )
    baselines = registry.aliases.filter(col("alias_name") == BASELINE).select(
        "model_name", "alias_name"
    )
    is_due = col("alias_name").isNull() | col("force_retrain").eqNullSafe(True)
    models = materialize(
        with_cutoffs(configs, now)
        .join(baselines, "model_name", "left")
        .withColumn("is_due", is_due)
    )
    to_train = models.filter("is_due")
    # Few models need training on a typical day. Catalyst can push the semi join below the gold aggregation.
    means = fit_means(
        filter_observations(
            warehouse.read("gold").join(to_train, "station_id", "left_semi")
        ),
        to_train,
    )

    is_trained = col("mean_bikes").isNotNull()
    metric_columns = ["n_train", "n_test", "mean_bikes", "train_mae", "test_mae"]
    outcomes = warehouse.table("baseline_outcomes").overwrite(
        with_next_version(models, registry.versions)
        .join(means, "station_id", "left")
        .select(
            "model_name",
            when(is_trained, "trained")
            .when(col("is_due"), "no_data")
            .otherwise("skipped")
            .alias("outcome"),
            *metric_columns,
            when(is_trained, col("next_version")).alias("model_version"),
            when(is_trained, new_run_ids()).alias("run_id"),
        )
    )

    trained = outcomes.filter(is_trained)
    registry.log_runs(
        trained.withColumn("station_id", lit(None).cast("long")), BASELINE_RUN
    )
    registry.add_versions(
        trained.withColumns(
            {"base_score": col("mean_bikes"), "trees": array().cast(TREES_SCHEMA)}
        )
    )
    registry.set_tags(trained, test_mae=format_mae_tag(), type=lit(BASELINE_RUN))
    registry.set_alias(trained, BASELINE)
    _log_outcomes("Baseline", outcomes)
    return outcomes


def run_training(
    warehouse: Warehouse,
    train_cutoff: str | None = None,
    settings: TreeSettings = DEFAULT_SETTINGS,
    now: datetime | None = None,
    station_id: int | None = None,
    evaluation_end: datetime | None = None,
) -> DataFrame:
    """Fit boosted trees for every model, save them in ``run_models`` and log a run for each.

    Returns:
        The new rows of ``run_models``: each model with its cutoff, row counts and error metrics.
    """
    warehouse = _filter_warehouse(warehouse, station_id, evaluation_end)
    registry = Registry(warehouse)
    cutoffs = with_cutoffs(
        with_overrides(registry.configs, train_cutoff=train_cutoff), now
    )
    models = train_and_test(
        filter_observations(warehouse.read("gold")),
        cutoffs,
        registry.holidays(),
        settings,
    )
    saved_models = warehouse.table("run_models").append(
        models.withColumn("run_id", new_run_ids())
    )
    registry.log_runs(saved_models, BOOSTED_RUN)
    if log.isEnabledFor(logging.INFO):
        totals = saved_models.agg(count("*"), F.sum("n_train"), F.sum("n_test")).first()
        log.info("Trained %s models on %s rows and tested them on %s rows", *totals)
    return saved_models


def run_promotion(
    warehouse: Warehouse, target: str | None = None, station_id: int | None = None
) -> DataFrame:
    """Promote each model's latest run to Challenger if it is no worse than the Baseline or the target is dev.

    Returns:
        ``promotion_outcomes``: the decision per model.
    """
    registry = Registry(_filter_warehouse(warehouse, station_id))
    configs = with_overrides(registry.configs, deploy_target=target)
    outcomes = warehouse.table("promotion_outcomes").overwrite(
        decide_challengers(configs, registry.runs, registry.versions, registry.aliases)
    )
    challengers = outcomes.withColumnRenamed(
        "challenger_version", "model_version"
    ).dropna(subset="model_version")
    registry.register_runs(challengers)
    registry.set_alias(challengers, CHALLENGER)
    _log_outcomes("Promotion", outcomes)
    return outcomes


def run_validation(
    warehouse: Warehouse,
    force_promotion: str | None = None,
    station_id: int | None = None,
) -> DataFrame:
    """Promote each Challenger to Champion if it has a lower error and can score every gold row, or if forced.

    Returns:
        ``validation_outcomes``: both check results and the decision for each model with a Challenger.
    """
    registry = Registry(warehouse)
    configs = with_overrides(
        _filter_warehouse(warehouse, station_id).read("model_configs"),
        force_promotion=force_promotion,
    )
    calendar_cells = get_distinct_calendar_cells(
        warehouse.read("gold"), registry.holidays()
    )
    challengers = with_can_predict(registry.aliased(CHALLENGER), calendar_cells)
    outcomes = warehouse.table("validation_outcomes").overwrite(
        decide_champions(configs, challengers, registry.aliased(CHAMPION))
    )
    validated = outcomes.withColumnRenamed("challenger_version", "model_version")
    registry.set_tags(
        validated, **{key: initcap(col(key).cast("string")) for key in VALIDATION_TAGS}
    )
    registry.set_alias(
        validated.filter(col("outcome").isin(*CHAMPION_OUTCOMES)), CHAMPION
    )
    _log_outcomes("Validation", outcomes)
    return outcomes


def run_training_chain(
    warehouse: Warehouse,
    train_cutoff: str | None = None,
    force_retrain: bool | None = None,
    target: str | None = None,
    force_promotion: str | None = None,
    settings: TreeSettings = DEFAULT_SETTINGS,
    now: datetime | None = None,
    station_id: int | None = None,
    evaluation_end: datetime | None = None,
) -> TrainingChainResult:
    """Run baseline, training, promotion and validation in order, using the same reference time.

    If a task fails, its exception propagates and downstream tasks do not run.
    """
    now = as_utc(now)
    baselines = run_baseline(
        warehouse, train_cutoff, force_retrain, now, station_id, evaluation_end
    )
    trainings = run_training(
        warehouse, train_cutoff, settings, now, station_id, evaluation_end
    )
    promotions = run_promotion(warehouse, target, station_id)
    return TrainingChainResult(
        baselines,
        trainings,
        promotions,
        run_validation(warehouse, force_promotion, station_id),
    )


def register_freshest(warehouse: Warehouse) -> DataFrame:
    """Promote each model's latest finished boosted run directly to Champion, without comparing metrics.

    Returns:
        ``registration_outcomes``: the run, its version, whether the version is new, and the previous Champion.
    """
    registry = Registry(warehouse)
    outcomes = warehouse.table("registration_outcomes").overwrite(
        plan_latest_registrations(registry.runs, registry.versions, registry.aliases)
    )
    new_versions = outcomes.filter("is_new")
    registry.register_runs(new_versions)
    registry.set_tags(new_versions, test_mae=format_mae_tag(), type=lit(BOOSTED_RUN))
    registry.set_alias(outcomes, CHAMPION)
    return outcomes


def _filter_warehouse(
    warehouse: Warehouse, station_id: int | None, evaluation_end: datetime | None = None
) -> Warehouse:
    if station_id is not None:
        matches_station = col("station_id") == station_id
        views = {
            name: warehouse.read(name).filter(matches_station)
            for name in ("model_configs", "gold")
            if warehouse.has(name)
        }
        warehouse = warehouse.with_views(**views)
    if evaluation_end is not None:
        gold = warehouse.read("gold").filter(col("ts") <= lit(as_utc(evaluation_end)))
        warehouse = warehouse.with_views(gold=gold)
    return warehouse


def _log_outcomes(task: str, outcomes: DataFrame) -> None:
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %s", task, dict(outcomes.groupBy("outcome").count().collect()))
