"""Rules for promoting runs to Challenger and Challengers to Champion, evaluated for all models at once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from dockcast.functions.parsing import parse_boolean_flag
from dockcast.operators.registry import (
    BASELINE,
    BOOSTED_RUN,
    CHAMPION,
    FINISHED,
    get_aliased_versions,
    get_latest_runs,
    version_number,
    with_next_version,
    with_test_error,
)

CHALLENGER_OUTCOMES = ("not_worse", "dev_override")
CHAMPION_OUTCOMES = ("promoted", "forced")


def challenger_outcome(test_mae: Column, baseline_mae: Column) -> Column:
    """Return a run's promotion outcome based on its MAE, the Baseline MAE and the ``deploy_target`` column."""
    return (
        when(test_mae.isNull() | baseline_mae.isNull(), "missing_metric")
        .when(test_mae <= baseline_mae, "not_worse")
        .when(col("deploy_target").startswith("dev"), "dev_override")
        .otherwise("rejected")
    )


def retraining_outcome() -> Column:
    """Return the immediate promotion outcome for a retrained model.

    ``test_mae``, ``baseline_mae`` and ``champion_mae`` must cover the same evaluation period.
    """
    test_mae = col("test_mae")
    champion_mae = col("champion_mae")
    return (
        when(test_mae.isNull(), "no_data")
        .when(
            ~challenger_outcome(test_mae, col("baseline_mae")).isin(
                *CHALLENGER_OUTCOMES
            ),
            "rejected",
        )
        .when(
            champion_mae.isNull()
            | (test_mae < champion_mae)
            | parse_boolean_flag(col("force_promotion")),
            "champion",
        )
        .otherwise("challenger")
    )


def decide_challengers(
    configs: DataFrame, runs: DataFrame, versions: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Decide whether each configured model's latest run becomes its Challenger, and under which version."""
    baselines = with_test_error(
        get_aliased_versions(aliases, versions, BASELINE), runs
    ).select(
        "model_name",
        col("test_mae").alias("baseline_mae"),
        lit(True).alias("has_baseline"),
    )
    mae_outcome = challenger_outcome(col("test_mae"), col("baseline_mae"))
    outcome = when(col("has_baseline"), mae_outcome).otherwise("no_baseline")
    return (
        with_next_version(configs, versions)
        .join(baselines, "model_name", "left")
        .join(get_latest_runs(runs), "model_name", "left")
        .withColumn("outcome", outcome)
        .withColumn(
            "challenger_version",
            when(col("outcome").isin(*CHALLENGER_OUTCOMES), col("next_version")),
        )
        .select(
            "model_name",
            "baseline_mae",
            "run_id",
            "test_mae",
            "outcome",
            "challenger_version",
        )
    )


def decide_champions(
    configs: DataFrame, challengers: DataFrame, champions: DataFrame
) -> DataFrame:
    """Decide whether each configured Challenger is promoted, and return the resulting Champion version.

    Args:
        configs: ``model_name`` and ``force_promotion``.
        challengers: ``model_name, model_version, test_mae, can_predict``.
        champions: ``model_name, model_version, test_mae``.
    """
    challengers = challengers.select(
        "model_name",
        col("model_version").alias("challenger_version"),
        col("test_mae").alias("challenger_mae"),
        "can_predict",
    )
    champions = champions.select(
        "model_name",
        col("model_version").alias("former_version"),
        col("test_mae").alias("champion_mae"),
    )
    mae_passed = col("metric_mae_passed")
    outcome = (
        when(mae_passed.isNull(), "missing_metric")
        .when(mae_passed & col("can_predict"), "promoted")
        .when(parse_boolean_flag(col("force_promotion")), "forced")
        .otherwise("rejected")
    )
    promoted_version = when(
        col("outcome").isin(*CHAMPION_OUTCOMES), col("challenger_version")
    )
    has_lower_mae = col("challenger_mae") < col("champion_mae")
    return (
        configs.join(challengers, "model_name")
        .join(champions, "model_name", "left")
        .withColumn("metric_mae_passed", col("former_version").isNull() | has_lower_mae)
        .withColumn("outcome", outcome)
        .select(
            "model_name",
            "challenger_version",
            "challenger_mae",
            "champion_mae",
            "metric_mae_passed",
            "can_predict",
            "outcome",
            coalesce(promoted_version, "former_version").alias("champion_version"),
        )
    )


def plan_latest_registrations(
    runs: DataFrame, versions: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return each model's latest finished boosted run with its existing or next version and the former Champion."""
    is_eligible = (
        (col("run_type") == BOOSTED_RUN)
        & (col("run_status") == FINISHED)
        & col("test_mae").isNotNull()
    )
    registered = versions.groupBy("model_name", "run_id").agg(
        F.max(version_number()).cast("string").alias("stored")
    )
    champions = aliases.filter(col("alias_name") == CHAMPION)
    return (
        with_next_version(get_latest_runs(runs.filter(is_eligible)), versions)
        .join(
            champions.select(
                "model_name", col("model_version").alias("former_champion")
            ),
            "model_name",
            "left",
        )
        .join(registered, ["model_name", "run_id"], "left")
        .select(
            "model_name",
            "run_id",
            "test_mae",
            coalesce("stored", "next_version").alias("model_version"),
            col("stored").isNull().alias("is_new"),
            "former_champion",
        )
    )
