"""Publish gold, predictions and monitoring to the Spark catalog for downstream consumers."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from dockcast.operators.changes import compute_content_hash
from dockcast.operators.monitoring import join_predictions
from dockcast.operators.series import first_arrivals
from dockcast.sources.catalog import CatalogSchema
from dockcast.sources.table import get_distinct_dates

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishingReport:
    """The tables with a newly written version, and the directories of expired versions."""

    written: list[str]
    expired_folders: list[str]


def refresh_catalog_tables(
    readings: DataFrame,
    predictions: DataFrame,
    catalog: str,
    schema: str,
    kept_versions: int = 2,
    location: str | None = None,
) -> PublishingReport:
    """Refresh ``gold``, ``predictions`` and ``monitoring`` in ``catalog.schema`` from their inputs.

    A table is rewritten only if its inputs have changed, as detected by content hashes computed in one pass without
    a shuffle. An interrupted run is completed by the next one. The latest ``kept_versions`` versions of each table
    remain readable. The schema is created if it does not exist, under ``location`` if provided.
    """
    catalog_schema = CatalogSchema(readings.sparkSession, catalog, schema)
    if kept_versions < 1:
        raise ValueError("The current version must be kept")
    catalog_schema.create_if_missing(location)

    readings = readings.select("reading_id", "station_id", "ts", "bikes")
    readings_hash = compute_content_hash(readings)
    predictions_hash = compute_content_hash(predictions)

    def build_gold() -> DataFrame:
        return first_arrivals(readings, "bikes", by_hour=True)

    def build_monitoring() -> DataFrame:
        published = catalog_schema.read("predictions")
        return join_predictions(
            catalog_schema.read("gold"), published, get_distinct_dates(published)
        )

    was_written = {
        "gold": catalog_schema.refresh("gold", build_gold, readings_hash),
        "predictions": catalog_schema.refresh(
            "predictions", predictions, predictions_hash
        ),
    }
    was_written["monitoring"] = catalog_schema.refresh(
        "monitoring", build_monitoring, f"{readings_hash} {predictions_hash}"
    )

    report = PublishingReport(
        written=[name for name in was_written if was_written[name]],
        expired_folders=[
            folder
            for name in was_written
            for folder in catalog_schema.expire(name, kept_versions)
        ],
    )
    log.info("%s.%s: %s", catalog, schema, report)
    return report
