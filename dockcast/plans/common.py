"""Input readers, warehouse setup and the fixed clock shared by the queries."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from dockcast.functions.parsing import default_cutoff
from dockcast.jobs.ingestion import rebuild_gold
from dockcast.operators.holidays import get_holiday_dates
from dockcast.operators.registry import get_aliased_versions, get_station_models
from dockcast.operators.series import (
    first_arrivals,
    build_station_observations,
    build_station_series,
)
from dockcast.sources.inputs import DataFolder
from dockcast.sources.warehouse import Warehouse

# Queries use a fixed clock so that their results are reproducible.
NOW = datetime(2025, 5, 8, tzinfo=UTC)
CUTOFF = default_cutoff(NOW)

REGISTRY_TABLES = ("model_runs", "model_versions", "model_aliases", "version_tags")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data folder."""
    return DataFolder(spark, data_dir).read(name)


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flattened station readings, before deduplication."""
    return read_table(spark, data_dir, "station_readings")


def read_series(spark: SparkSession, data_dir: str, by_hour: bool = False) -> DataFrame:
    """Read every station's 10-minute series, including null counts."""
    return build_station_series(read_readings(spark, data_dir), by_hour)


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every station's 10-minute series, excluding null counts."""
    return build_station_observations(read_readings(spark, data_dir))


def read_holidays(spark: SparkSession, data_dir: str) -> list[date]:
    """Read the holiday dates used by the models."""
    return get_holiday_dates(read_table(spark, data_dir, "public_holidays"))


def read_serving_models(
    spark: SparkSession, data_dir: str, *alias_names: str
) -> DataFrame:
    """Read the configured models' stored versions for the given aliases, each with its ``station_id``."""
    data_folder = DataFolder(spark, data_dir)
    aliased_versions = get_aliased_versions(
        data_folder.read("model_aliases"),
        data_folder.read("model_versions"),
        *alias_names
    )
    return get_station_models(data_folder.read("model_configs"), aliased_versions)


def scratch_warehouse(spark: SparkSession, data_dir: str, *tables: str) -> Warehouse:
    """Create a scratch warehouse seeded with the given tables from the data folder."""
    return DataFolder(spark, data_dir).scratch_warehouse(*tables)


def create_warehouse_with_gold_table(
    spark: SparkSession, data_dir: str, *tables: str
) -> Warehouse:
    """Create a scratch warehouse with gold materialized from the readings, for jobs that read it several times."""
    warehouse = scratch_warehouse(spark, data_dir, *tables)
    rebuild_gold(warehouse, read_readings(spark, data_dir))
    return warehouse


def create_warehouse_with_gold_view(
    spark: SparkSession, data_dir: str, *tables: str
) -> Warehouse:
    """Create a scratch warehouse with gold as a view over the readings, for jobs that read it once."""
    gold = first_arrivals(read_readings(spark, data_dir), "bikes")
    return scratch_warehouse(spark, data_dir, *tables).with_views(gold=gold)
