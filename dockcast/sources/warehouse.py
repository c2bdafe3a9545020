"""Access a deployment's tables by name."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from dockcast.sources.files import list_names, require_locations
from dockcast.sources.schemas import (
    INPUT_TABLE_SCHEMAS,
    PREDICTIONS_SCHEMA,
    TREES_SCHEMA,
    ingested_bronze_schema,
)
from dockcast.sources.table import DailyTable, Table

# Schemas for tables that jobs may read before the first write.
_SCHEMAS = INPUT_TABLE_SCHEMAS | {
    "bucketed_readings": "ts timestamp, station_id bigint, bikes bigint, reading_id bigint",
    "empty_files": "file_id bigint, feed_id bigint, filename string",
    "predictions": f"{PREDICTIONS_SCHEMA}, batch_id bigint",
    "run_models": (
        "run_id string, model_name string, station_id bigint, cutoff timestamp, n_train bigint, n_test bigint, "
        f"train_mae double, test_mae double, base_score double, trees {TREES_SCHEMA}"
    ),
    "silver": (
        "ts timestamp, station_id bigint, bikes bigint, maintenance boolean, station_name string, "
        "lat double, lng double, ingestion_time timestamp"
    ),
    "merged_gold": "station_id bigint, ts timestamp, reading_id bigint, load_number int, bikes bigint",
    "alerts": (
        "reading_id bigint, station_id bigint, ts timestamp, bikes bigint, prediction double, model_version string"
    ),
    "match_actuals": "station_id bigint, ts timestamp, reading_id bigint, bikes bigint",
    "match_forecasts": INPUT_TABLE_SCHEMAS["prediction_batches"],
    "forecast_matches": (
        "batch_id bigint, station_id bigint, ts timestamp, model_version string, prediction double, "
        "bikes bigint, error double"
    ),
    "rolling_pairs": "station_id bigint, ts timestamp, reading_id bigint, error double",
    "rolling_quality": "station_id bigint, window_start timestamp, n bigint, bias double, mae double",
    "station_status": (
        "station_id bigint, last_ts timestamp, bikes bigint, maintenance boolean, station_name string, silent boolean"
    ),
    "feed_sessions": "feed_id bigint, first_ts timestamp, last_ts timestamp, n_rows bigint, n_delayed bigint",
}

# These tables are merge targets, so each is partitioned by the UTC date of the given column.
_TIME_COLUMNS = {
    "predictions": "ts",
    "merged_gold": "ts",
    "match_actuals": "ts",
    "match_forecasts": "ts",
    "forecast_matches": "ts",
    "rolling_pairs": "ts",
    "rolling_quality": "window_start",
}

# Bronze is written by Spark's file sink, which keeps its own metadata log, so downstream streams can read it.
_BRONZE = "bronze"


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables stored under ``<catalog>/<schema>/``.

    Args:
        spark: The session used to read and write the tables.
        catalog: A root folder accessible to all executors.
        schema: The deployment name, such as ``prod``.
        views: DataFrames that override tables of the same name on read.
    """

    spark: SparkSession
    catalog: str
    schema: str
    views: Mapping[str, DataFrame] = field(default_factory=dict)

    def __post_init__(self) -> None:
        require_locations(catalog=self.catalog, schema=self.schema)

    def with_views(self, **views: DataFrame) -> Self:
        """Return a copy with external inputs added as views, e.g. ``with_views(gold=spark.table("gold"))``."""
        return replace(self, views={**self.views, **views})

    def location(self, name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.catalog.rstrip('/')}/{self.schema}/{name}"

    def table(self, name: str) -> Table | DailyTable:
        """Return a handle for writing a table or reading its earlier versions. The table need not exist yet."""
        if name in self.views or name == _BRONZE:
            raise ValueError(
                f"{name} is a view or a stream's folder, and can only be read"
            )
        if name in _TIME_COLUMNS:
            return DailyTable(
                self.spark, self.location(name), _SCHEMAS[name], _TIME_COLUMNS[name]
            )
        return Table(self.spark, self.location(name), _SCHEMAS.get(name))

    def has(self, name: str) -> bool:
        """Return whether a table or view with this name exists."""
        if name in self.views:
            return True
        if name == _BRONZE:
            return bool(list_names(self.spark, self.location(name)))
        return self.table(name).version() > 0

    def read(self, name: str) -> DataFrame:
        """Read the current contents of a table or view."""
        if name in self.views:
            return self.views[name]
        if name == _BRONZE:
            return self.spark.read.schema(ingested_bronze_schema()).parquet(
                self.location(name)
            )
        return self.table(name).read()

    def create_temp_views(self) -> list[str]:
        """Register the current version of each table as a temp view of the same name, and return the names."""
        names = sorted(
            filter(self.has, {*list_names(self.spark, self.location("")), *self.views})
        )
        for name in names:
            self.read(name).createOrReplaceTempView(name)
        return names

    def publish(self, database: str) -> list[str]:
        """Publish each versioned table as a view in a Spark catalog database, and return the names.

        Other jobs can then read ``<database>.gold`` by name. Views are pinned to the current version until republished.
        """
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)",
            {"database": database},
        )
        names = sorted(
            filter(
                self.has,
                set(list_names(self.spark, self.location(""))) - {*self.views, _BRONZE},
            )
        )
        for name in names:
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {database}.`{name}` AS {self.table(name).as_sql()}"
            )
        return names
