"""Read and write access to the warehouse's model registry for use by jobs."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bround,
    concat,
    explode,
    lit,
    map_from_arrays,
    md5,
    year,
)

from dockcast.functions.clock import utc_date
from dockcast.models.scoring import MODEL_COLUMNS
from dockcast.operators.holidays import get_holiday_dates, build_statutory_holidays
from dockcast.operators.registry import (
    FINISHED,
    get_aliased_versions,
    get_station_models,
    with_test_error,
)
from dockcast.sources.warehouse import Warehouse


def new_run_ids() -> Column:
    """Generate a new ``run_id`` per ``model_name``. The ids are stable across Spark task retries."""
    return md5(concat(lit(uuid4().hex), "model_name"))


def format_mae_tag() -> Column:
    """Format ``test_mae`` as a tag value, rounded to two decimals."""
    return bround("test_mae", 2).cast("string")


@dataclass(frozen=True)
class Registry:
    """Registry of model runs, versions, aliases and tags. Each method operates on models in bulk.

    Jobs write runs, versions, tags and aliases in that order, so a partial failure never
    leaves a dangling alias.
    """

    warehouse: Warehouse

    @property
    def configs(self) -> DataFrame:
        """The job parameters of each station's model."""
        return self.warehouse.read("model_configs")

    @property
    def runs(self) -> DataFrame:
        """The log of training runs."""
        return self.warehouse.read("model_runs")

    @property
    def versions(self) -> DataFrame:
        """The registered versions, with their stored models."""
        return self.warehouse.read("model_versions")

    @property
    def aliases(self) -> DataFrame:
        """The mapping from aliases to model versions."""
        return self.warehouse.read("model_aliases")

    def holidays(self, years: Sequence[int] | None = None) -> list[date]:
        """Return the dates in ``public_holidays``, falling back to statutory holidays if the table is missing.

        The fallback covers ``years``, which defaults to the years present in the gold table.
        """
        if self.warehouse.has("public_holidays"):
            return get_holiday_dates(self.warehouse.read("public_holidays"))
        if years is None:
            years_df = (
                self.warehouse.read("gold").select(year(utc_date("ts"))).distinct()
            )
        else:
            years_df = self.warehouse.spark.range(1).select(explode(lit(list(years))))
        return get_holiday_dates(build_statutory_holidays(years_df.toDF("year")))

    def aliased(self, alias_name: str) -> DataFrame:
        """Return the versions with the given alias, along with the ``test_mae`` of their runs."""
        return with_test_error(
            get_aliased_versions(self.aliases, self.versions, alias_name), self.runs
        )

    def serving(self, *alias_names: str) -> DataFrame:
        """Return the versions of configured models that have the given aliases, each with its ``station_id``."""
        return get_station_models(
            self.configs,
            get_aliased_versions(self.aliases, self.versions, *alias_names),
        )

    def log_runs(self, results: DataFrame, run_type: str) -> None:
        """Log finished runs from ``run_id, model_name, station_id, train_mae, test_mae``."""
        metadata = {
            "run_type": lit(run_type),
            "run_status": lit(FINISHED),
            "start_time": lit(datetime.now(UTC)),
        }
        self.warehouse.table("model_runs").append(results.withColumns(metadata))

    def add_versions(self, models: DataFrame) -> None:
        """Append new versions from ``model_name, model_version, run_id, base_score, trees``."""
        self.warehouse.table("model_versions").append(
            models.withColumn("created_at", lit(datetime.now(UTC)))
        )

    def register_runs(self, registrations: DataFrame) -> None:
        """Register the model of each ``run_id`` as the new ``model_version`` of ``model_name``.

        The model comes from ``run_models`` or from an earlier version of the same run. If neither
        exists, the version is stored without a model and will fail validation.
        """
        join_keys = ["model_name", "run_id"]
        registrations = registrations.select(*join_keys, "model_version")
        saved_models = (
            self.warehouse.read("run_models")
            .select(*join_keys, *MODEL_COLUMNS)
            .unionByName(self.versions.select(*join_keys, *MODEL_COLUMNS))
        )
        models = (
            saved_models.dropna(subset=MODEL_COLUMNS)
            .join(registrations, join_keys, "left_semi")
            .dropDuplicates(join_keys)
        )
        self.add_versions(registrations.join(models, join_keys, "left"))

    def set_tags(self, versions: DataFrame, **tags: Column) -> None:
        """Upsert tags for each ``model_name, model_version``, overwriting existing values."""
        tag_map = map_from_arrays(lit(list(tags)), array(*tags.values()))
        updates = versions.select(
            "model_name",
            "model_version",
            explode(tag_map).alias("tag_key", "tag_value"),
        )
        self.warehouse.table("version_tags").upsert(
            updates, ["model_name", "model_version", "tag_key"]
        )

    def set_alias(self, versions: DataFrame, alias_name: Column | str) -> None:
        """Point an alias of each ``model_name`` at its ``model_version``. Other aliases are unchanged."""
        updates = versions.withColumn("alias_name", lit(alias_name))
        self.warehouse.table("model_aliases").upsert(
            updates, ["model_name", "alias_name"]
        )
