"""Queries over the four model registry tables: runs, versions, aliases and tags."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    flatten,
    floor,
    lit,
    row_number,
    struct,
    unix_micros,
    when,
)

from dockcast.functions.calendar import FEATURES

BASELINE = "Baseline"
CHALLENGER = "Challenger"
CHAMPION = "Champion"
BASELINE_RUN, BOOSTED_RUN = "dummy", "boosted"
FINISHED = "FINISHED"
VALIDATION_TAGS = ("metric_mae_passed", "can_predict")

# Version numbers have at most nine digits, so the maximum number of blocks roughly equals the block size.
_VERSIONS_PER_BLOCK = 2**15


def version_number() -> Column:
    """Cast ``model_version`` to a number so that '10' sorts after '9'."""
    return col("model_version").cast("long")


def _newest_first() -> list[Column]:
    return [(-unix_micros("start_time")).alias("age"), col("run_id")]


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return each model's highest version with its run ID, creation time and the model's version count."""
    latest = F.max(
        struct(
            version_number().alias("number"), "model_version", "run_id", "created_at"
        )
    )
    return (
        versions.groupBy("model_name")
        .agg(latest.alias("highest"), count("*").alias("n_versions"))
        .select(
            "model_name",
            "highest.model_version",
            "highest.run_id",
            "highest.created_at",
            "n_versions",
        )
    )


def with_next_version(models: DataFrame, versions: DataFrame) -> DataFrame:
    """Add ``next_version``, the next version number to register for each ``model_name``."""
    max_versions = versions.groupBy("model_name").agg(
        F.max(version_number()).alias("highest")
    )
    next_version = (coalesce("highest", lit(0)) + 1).cast("string")
    return (
        models.join(max_versions, "model_name", "left")
        .withColumn("next_version", next_version)
        .drop("highest")
    )


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return ``run_id`` and ``test_mae`` for each model's most recently started run, breaking ties by lowest ID."""
    latest = F.min(struct(*_newest_first(), "test_mae")).alias("latest")
    return (
        runs.groupBy("model_name")
        .agg(latest)
        .select("model_name", "latest.run_id", "latest.test_mae")
    )


def get_latest_and_best_runs(runs: DataFrame) -> DataFrame:
    """Return the latest run and the run with the lowest test MAE for each model and run type."""
    mae_sort_key = when(
        col("test_mae").isNotNull(), struct("test_mae", *_newest_first())
    )
    return (
        runs.groupBy("model_name", "run_type")
        .agg(
            count("*").alias("n_runs"),
            F.min(struct(*_newest_first(), "test_mae")).alias("latest"),
            F.min(mae_sort_key).alias("best"),
        )
        .select(
            "model_name",
            "run_type",
            "n_runs",
            col("latest.run_id").alias("latest_run_id"),
            col("latest.test_mae").alias("latest_mae"),
            col("best.run_id").alias("best_run_id"),
            col("best.test_mae").alias("best_mae"),
        )
    )


def get_aliased_versions(
    aliases: DataFrame, versions: DataFrame, *alias_names: str
) -> DataFrame:
    """Return the versions referenced by the given aliases. Aliases whose version is missing are dropped."""
    return aliases.filter(col("alias_name").isin(*alias_names)).join(
        versions, ["model_name", "model_version"]
    )


def get_station_models(configs: DataFrame, aliased_versions: DataFrame) -> DataFrame:
    """Return the aliased versions of the configured models, each with its target ``station_id``."""
    return configs.select("model_name", "station_id").join(
        aliased_versions, "model_name"
    )


def with_test_error(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the ``test_mae`` of each version's run, or null if the run is not found."""
    return _with_run(versions, runs.select("run_id", "test_mae"))


def _with_run(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Left join versions to runs, salting null ``run_id`` keys to avoid skew."""
    salt = when(
        col("run_id").isNull(), F.hash("model_name", "model_version")
    ).otherwise(0)
    salted = versions.withColumn("salt", salt)
    return salted.join(
        runs.withColumn("salt", lit(0)), ["run_id", "salt"], "left"
    ).drop("salt")


def count_feature_usage(models: DataFrame) -> DataFrame:
    """Count the models and tree splits that use each feature, and flag whether it is available for scoring."""
    return (
        models.select(
            "model_name",
            explode(flatten(array_compact("trees"))["feature"]).alias("feature"),
        )
        .dropna()
        .groupBy("feature")
        .agg(
            count_distinct("model_name").alias("n_models"), count("*").alias("n_splits")
        )
        .withColumn("known", col("feature").isin(*FEATURES))
    )


def resolve_aliases(
    aliases: DataFrame, versions: DataFrame, runs: DataFrame, tags: DataFrame
) -> DataFrame:
    """Resolve each alias to its version, run and validation tags. ``link_state`` flags a missing version or run."""
    join_key = ["model_name", "model_version"]
    validation_tags = (
        tags.filter(col("tag_key").isin(*VALIDATION_TAGS))
        .groupBy(join_key)
        .agg(
            *(
                F.max(when(col("tag_key") == key, col("tag_value"))).alias(key)
                for key in VALIDATION_TAGS
            )
        )
    )
    link_state = (
        when(col("versions_behind").isNull(), "no_version")
        .when(col("run_found").isNull(), "no_run")
        .otherwise("ok")
    )
    return (
        aliases.join(_with_versions_behind(versions), join_key, "left")
        .join(validation_tags, join_key, "left")
        .transform(
            _with_run,
            runs.select("run_id", "run_type", "test_mae", lit(True).alias("run_found")),
        )
        .select(
            "model_name",
            "alias_name",
            "model_version",
            link_state.alias("link_state"),
            "run_type",
            "test_mae",
            "versions_behind",
            *VALIDATION_TAGS,
        )
    )


def _with_versions_behind(versions: DataFrame) -> DataFrame:
    """Add ``versions_behind``, the number of newer versions, counted in blocks to limit window partition size."""
    block = floor(version_number() / _VERSIONS_PER_BLOCK).alias("block")
    versions_with_block = versions.select(
        "model_name", "model_version", "run_id", block
    )
    descending_window = Window.partitionBy("model_name").orderBy(desc("block"))
    block_offsets = versions_with_block.groupBy("model_name", "block").agg(
        (F.sum(count("*")).over(descending_window) - count("*")).alias(
            "in_higher_blocks"
        )
    )
    rank_in_block = (
        row_number().over(
            Window.partitionBy("model_name", "block").orderBy(version_number().desc())
        )
        - 1
    )
    return versions_with_block.join(block_offsets, ["model_name", "block"]).select(
        "model_name",
        "model_version",
        "run_id",
        (col("in_higher_blocks") + rank_in_block).alias("versions_behind"),
    )
