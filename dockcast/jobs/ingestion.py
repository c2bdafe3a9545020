"""Ingest snapshot files into bronze (documents), silver (station rows) and gold (time series)."""

import logging
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from dockcast.functions.clock import as_utc, floor_time
from dockcast.operators.landing import FILE_KEY, validate_files, infer_fields
from dockcast.operators.series import (
    first_arrivals,
    merge_first_arrivals,
    filter_new_buckets,
)
from dockcast.operators.snapshots import (
    STANDARD_RULES,
    STATION_FIELDS,
    SnapshotRules,
    get_arrival_order_columns,
    to_station_rows,
    to_bronze,
)
from dockcast.session import SNAPSHOT_SCAN_CONF, session_settings
from dockcast.sources.files import require_locations
from dockcast.sources.inputs import (
    empty_files,
    read_landing_stream,
    read_parquet_stream,
)
from dockcast.sources.schemas import prune_countries_schema, ingested_bronze_schema
from dockcast.sources.warehouse import Warehouse
from dockcast.streaming.dedup import deduplicate_by_first_arrival, deduplicate_buckets
from dockcast.streaming.runner import (
    StreamReport,
    append_to_files,
    append_to_table,
    observe_skipped_rows,
)

log = logging.getLogger(__name__)

_BRONZE_READ_SCHEMA = ingested_bronze_schema(prune_countries_schema(STATION_FIELDS))


@dataclass(frozen=True)
class IngestionReport:
    """Row counts for both streams. Bronze skips empty files, and silver skips files with invalid names."""

    bronze: StreamReport
    silver: StreamReport


def run_ingestion(
    warehouse: Warehouse,
    landing: str,
    checkpoints: str,
    landing_format: str = "json",
    rules: SnapshotRules = STANDARD_RULES,
    now: datetime | None = None,
    recover_late: bool = False,
    batch_bytes: int | None = None,
) -> IngestionReport:
    """Load new files from ``landing`` into ``bronze``, then into ``silver``, and overwrite ``gold``.

    Each stream has its own checkpoint under ``checkpoints``. The job can be interrupted at any point and
    restarted without losing or duplicating rows, and a run with no new files writes nothing.
    ``recover_late`` adds a full scan of bronze to recover buckets dropped as late by this or an earlier
    run. ``batch_bytes`` sets how many bytes of input the bronze stream processes between checkpoints.
    """
    require_locations(landing=landing, checkpoints=checkpoints)
    bronze_report = load_bronze(
        warehouse, landing, f"{checkpoints}/bronze", landing_format, now, batch_bytes
    )
    silver_report = load_silver(
        warehouse, warehouse.location("bronze"), f"{checkpoints}/silver", rules
    )
    if recover_late:
        _recover_late_buckets(warehouse, rules)
    # Silver already has one row per station and bucket, so gold needs no shuffle.
    gold = warehouse.read("silver").select("station_id", "ts", "bikes")
    warehouse.table("gold").overwrite(
        gold, label=f"silver/{warehouse.table('silver').version()}"
    )
    return IngestionReport(bronze_report, silver_report)


def load_bronze(
    warehouse: Warehouse,
    landing: str,
    checkpoint: str,
    landing_format: str = "json",
    now: datetime | None = None,
    batch_bytes: int | None = None,
) -> StreamReport:
    """Append each new file to ``bronze`` exactly once, as a whole document with its file name and ingestion time.

    Spark skips zero-byte files when reading a directory, so they are recorded in ``empty_files`` instead.
    """
    require_locations(landing=landing)
    documents = to_bronze(
        read_landing_stream(warehouse.spark, landing, landing_format, batch_bytes),
        as_utc(now),
    )
    with session_settings(warehouse.spark, SNAPSHOT_SCAN_CONF):
        report = append_to_files(documents, warehouse.location("bronze"), checkpoint)
    if landing_format == "json":
        report = replace(report, rows_skipped=_record_empty_files(warehouse, landing))
    log.info("Bronze: %s", report)
    return report


def _record_empty_files(warehouse: Warehouse, landing: str) -> int:
    table = warehouse.table("empty_files")
    new_files = empty_files(warehouse.spark, landing).join(
        table.read(), "file_id", "left_anti"
    )
    return 0 if new_files.isEmpty() else table.append(new_files).count()


def load_silver(
    warehouse: Warehouse,
    bronze_path: str,
    checkpoint: str,
    rules: SnapshotRules = STANDARD_RULES,
) -> StreamReport:
    """Append the earliest-arriving row for each new (station, bucket) pair to ``silver``.

    Snapshots with no parsable timestamp in the file name are first appended to ``invalid_names`` by a
    metadata-only stream with its own checkpoint next to silver's. Depending on ``rules``, they may then fail the run.
    """
    require_locations(checkpoint=checkpoint)
    bronze = read_parquet_stream(warehouse.spark, bronze_path, _BRONZE_READ_SCHEMA)
    file_metadata = read_parquet_stream(
        warehouse.spark, bronze_path, bronze.drop("countries").schema
    )
    invalid_names = file_metadata.filter(
        replace(rules, fail_on_invalid_name=False).time().isNull()
    )
    n_invalid = append_to_table(
        invalid_names, warehouse.table("invalid_names"), f"{checkpoint}_names"
    ).rows_written
    if n_invalid:
        log.warning(
            "%d new snapshots have an invalid name; see the table invalid_names",
            n_invalid,
        )

    with session_settings(warehouse.spark, SNAPSHOT_SCAN_CONF):
        report = append_to_table(
            _to_silver(bronze, rules), warehouse.table("silver"), checkpoint, "update"
        )
    report = replace(report, rows_skipped=n_invalid)
    log.info("Silver: %s", report)
    if report.rows_late:
        log.warning(
            "%d buckets came too late for silver; their snapshots are still in bronze",
            report.rows_late,
        )
    return report


def _to_silver(bronze: DataFrame, rules: SnapshotRules) -> DataFrame:
    return deduplicate_by_first_arrival(
        to_station_rows(bronze, rules),
        [*get_arrival_order_columns(bronze, "snapshot_id"), "position"],
    )


def _recover_late_buckets(warehouse: Warehouse, rules: SnapshotRules) -> None:
    """Backfill silver from bronze with the buckets that were dropped as late.

    Once the stream has caught up, any missing bucket is behind the watermark, so the stream will never emit it.
    """
    bronze = warehouse.spark.read.schema(_BRONZE_READ_SCHEMA).parquet(
        warehouse.location("bronze")
    )
    silver = warehouse.table("silver")
    with session_settings(warehouse.spark, SNAPSHOT_SCAN_CONF):
        silver.append(filter_new_buckets(_to_silver(bronze, rules), silver.read()))


def quarantine_files(warehouse: Warehouse, landing: DataFrame) -> DataFrame:
    """Write each file's validation result to ``landing_verdicts`` and copy invalid files to ``quarantine``."""
    with session_settings(warehouse.spark, SNAPSHOT_SCAN_CONF):
        results = warehouse.table("landing_verdicts").overwrite(validate_files(landing))
        warehouse.table("quarantine").overwrite(
            landing.join(results.filter(col("verdict") != "ok"), FILE_KEY)
        )
    return results


def profile_fields(warehouse: Warehouse, landing: DataFrame) -> DataFrame:
    """Overwrite ``landing_fields`` with the fields found in the landing files, to detect schema drift."""
    with session_settings(warehouse.spark, SNAPSHOT_SCAN_CONF):
        return warehouse.table("landing_fields").overwrite(infer_fields(landing))


def deduplicate_readings(
    warehouse: Warehouse, readings: DataFrame, checkpoint: str
) -> StreamReport:
    """Deduplicate a stream of readings by station and bucket, and append the result to ``bucketed_readings``.

    ``rows_skipped`` counts the readings with a null timestamp.
    """
    deduplicated = deduplicate_buckets(observe_skipped_rows(readings, isnull("ts")))
    report = append_to_table(
        deduplicated, warehouse.table("bucketed_readings"), checkpoint
    )
    log.info("Bucketed readings: %s", report)
    return report


def rebuild_gold(warehouse: Warehouse, readings: DataFrame) -> DataFrame:
    """Overwrite ``gold`` from the full history of flat readings."""
    return warehouse.table("gold").overwrite(
        first_arrivals(readings, "bikes", by_hour=True)
    )


def merge_into_gold(
    warehouse: Warehouse, readings: DataFrame, load_number: int
) -> None:
    """Merge one batch of flat readings into ``merged_gold``, rewriting only the affected daily partitions.

    Other jobs can use it as gold via ``warehouse.with_views(gold=warehouse.read("merged_gold"))``.
    """
    valid_readings = readings.filter(col("ts").isNotNull())
    updates = valid_readings.withColumns(
        {"ts": floor_time("ts"), "load_number": lit(load_number)}
    )
    warehouse.table("merged_gold").merge(updates, merge_first_arrivals)
