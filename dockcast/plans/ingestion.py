"""Queries that load snapshots and readings into bronze, silver and gold."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from dockcast.jobs.ingestion import (
    deduplicate_readings,
    load_bronze,
    load_silver,
    merge_into_gold,
    run_ingestion,
)
from dockcast.operators.arrivals import split_by_arrival
from dockcast.operators.snapshots import (
    STANDARD_RULES,
    SnapshotRules,
    compute_document_sizes,
)
from dockcast.plans.common import (
    read_readings,
    read_table,
    scratch_warehouse,
    create_warehouse_with_gold_table,
)
from dockcast.plans.shared_sql import (
    HOME_PLACES_SQL,
    LANDED_CTE,
    FILENAME_TIME_SQL,
    PREFIX_TIME_SQL,
    bucket_sql,
)
from dockcast.session import SNAPSHOT_SCAN_CONF, session_settings
from dockcast.sources.files import write_parquet
from dockcast.sources.inputs import DataFolder, read_parquet_stream

INGESTION_TIME = datetime(2025, 5, 11, tzinfo=UTC)
FILES_STOPPED_AT = datetime(2025, 5, 10, tzinfo=UTC)
READINGS_STOPPED_AT = datetime(2025, 4, 28, tzinfo=UTC)
LOAD_TIMES = (datetime(2025, 5, 6, tzinfo=UTC), datetime(2025, 5, 7, tzinfo=UTC))
WARM_UP_END = datetime(2025, 5, 9, 18, tzinfo=UTC)

_SILVER_COLUMNS = """ts, place.number AS station_id, place.bikes AS bikes, place.maintenance AS maintenance,
    place.name AS station_name, place.lat AS lat, place.lng AS lng"""
_FIRST_PLACE = "row_number() OVER (PARTITION BY ts, place.number ORDER BY snapshot_id, place_position) = 1"
_CANDIDATES = f"""{LANDED_CTE},
places AS (
    SELECT snapshot_id, {bucket_sql(f"({FILENAME_TIME_SQL})")} AS ts, {HOME_PLACES_SQL},
        if(arrived_at::TIMESTAMP < TIMESTAMP '2025-05-10', 1, 2) AS run_number
    FROM landed),
candidates AS (
    SELECT *, max(ts) FILTER (run_number = 1) OVER () AS newest FROM places WHERE place.spot AND ts IS NOT NULL)"""
_FIRST_CANDIDATE = """
row_number() OVER (PARTITION BY ts, place.number ORDER BY run_number, snapshot_id, place_position) = 1"""


def _ingest(spark: SparkSession, data_dir: str, rules: SnapshotRules) -> DataFrame:
    data_folder = DataFolder(spark, data_dir)
    warehouse = data_folder.scratch_warehouse()
    landing_dir = data_folder.location("landing_files")
    checkpoint_dir = warehouse.location("checkpoints")
    run_ingestion(
        warehouse, landing_dir, checkpoint_dir, "parquet", rules, INGESTION_TIME
    )
    return warehouse.read("gold")


def ingestion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landing files through bronze and silver, and return the gold table."""
    return _ingest(spark, data_dir, STANDARD_RULES)


INGESTION_JOB_SQL = f"""
WITH {LANDED_CTE}, places AS (SELECT snapshot_id, {bucket_sql(f"({FILENAME_TIME_SQL})")} AS ts, {HOME_PLACES_SQL} FROM landed)
SELECT place.number AS station_id, ts, place.bikes AS bikes FROM places
WHERE place.spot AND ts IS NOT NULL QUALIFY {_FIRST_PLACE}
"""


def strict_ingestion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with timestamps parsed from the filename prefix, excluding undocked bikes and the warm-up period."""
    return _ingest(
        spark,
        data_dir,
        SnapshotRules(
            time_from_prefix=True, exclude_loose_bikes=True, start=WARM_UP_END
        ),
    )


STRICT_INGESTION_JOB_SQL = f"""
WITH {LANDED_CTE}, places AS (SELECT snapshot_id, {bucket_sql(f"({PREFIX_TIME_SQL})")} AS ts, {HOME_PLACES_SQL} FROM landed)
SELECT place.number AS station_id, ts, place.bikes AS bikes FROM places
WHERE place.spot AND NOT place.bike AND ts >= TIMESTAMP '2025-05-09 18:00:00' QUALIFY {_FIRST_PLACE}
"""


def _ingest_in_two_runs(
    spark: SparkSession, data_dir: str, recover_late: bool
) -> DataFrame:
    warehouse = scratch_warehouse(spark, data_dir)
    landing_dir = warehouse.location("landing")
    checkpoint_dir = warehouse.location("checkpoints")
    earlier, later = split_by_arrival(
        read_table(spark, data_dir, "landing_files"), FILES_STOPPED_AT
    )
    for files, run_time, should_recover in (
        (earlier, FILES_STOPPED_AT, False),
        (later, INGESTION_TIME, recover_late),
    ):
        with session_settings(spark, SNAPSHOT_SCAN_CONF):
            write_parquet(files, landing_dir, mode="append")
        run_ingestion(
            warehouse,
            landing_dir,
            checkpoint_dir,
            "parquet",
            now=run_time,
            recover_late=should_recover,
        )
    run_number = when(col("ingestion_time") == lit(FILES_STOPPED_AT), 1).otherwise(2)
    return (
        warehouse.read("silver")
        .withColumn("run_number", run_number)
        .drop("ingestion_time")
    )


def ingestion_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the files in two runs split by arrival time, and return silver with each row's run number."""
    return _ingest_in_two_runs(spark, data_dir, recover_late=False)


INGESTION_RESTART_SQL = f"""
WITH {_CANDIDATES} SELECT {_SILVER_COLUMNS}, run_number FROM candidates
WHERE run_number = 1 OR newest IS NULL OR ts > newest - INTERVAL 30 MINUTES QUALIFY {_FIRST_CANDIDATE}
"""


def ingestion_late_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the files in two runs, backfilling late-arriving rows from bronze in the second run."""
    return _ingest_in_two_runs(spark, data_dir, recover_late=True)


INGESTION_LATE_RECOVERY_SQL = f"""
WITH {_CANDIDATES} SELECT {_SILVER_COLUMNS}, run_number FROM candidates QUALIFY {_FIRST_CANDIDATE}
"""


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landing file into bronze, and return the size of each stored document."""
    data_folder = DataFolder(spark, data_dir)
    warehouse = data_folder.scratch_warehouse()
    load_bronze(
        warehouse,
        data_folder.location("landing_files"),
        warehouse.location("checkpoint"),
        "parquet",
        INGESTION_TIME,
    )
    return compute_document_sizes(warehouse.read("bronze"))


BRONZE_INGEST_SQL = f"""
WITH {LANDED_CTE},
cities AS (SELECT file_id, unnest(country.cities) AS city FROM (SELECT file_id, unnest(countries) country FROM landed)),
places AS (SELECT file_id, unnest(city.places) AS place FROM cities),
bikes AS (SELECT file_id, unnest(place.bike_list) AS bike FROM places)
SELECT file_id, filename, TIMESTAMP '2025-05-11' AS ingestion_time, countries IS NOT NULL AS has_countries,
    (SELECT count(city) FROM cities WHERE cities.file_id = landed.file_id) AS n_cities,
    (SELECT count(place) FROM places WHERE places.file_id = landed.file_id) AS n_places,
    (SELECT count(bike) FROM bikes WHERE bikes.file_id = landed.file_id) AS n_listed_bikes
FROM landed
"""


def silver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze snapshots into silver, keeping the first arrival per station and 10-minute bucket."""
    data_folder = DataFolder(spark, data_dir)
    warehouse = data_folder.scratch_warehouse()
    load_silver(
        warehouse,
        data_folder.location("bronze_snapshots"),
        warehouse.location("checkpoint"),
    )
    return warehouse.read("silver").drop("ingestion_time")


SILVER_STREAM_SQL = f"""
WITH places AS (SELECT snapshot_id, {bucket_sql(f"({FILENAME_TIME_SQL})")} AS ts, {HOME_PLACES_SQL} FROM bronze_snapshots)
SELECT {_SILVER_COLUMNS} FROM places WHERE place.spot AND ts IS NOT NULL QUALIFY {_FIRST_PLACE}
"""


def gold_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild gold from all flattened readings, with one bike count per station and 10-minute bucket."""
    return create_warehouse_with_gold_table(spark, data_dir).read("gold")


GOLD_REBUILD_SQL = f"""
SELECT station_id, {bucket_sql("ts")} AS ts, arg_min_null(bikes, reading_id) AS bikes
FROM station_readings WHERE ts IS NOT NULL GROUP BY ALL
"""


def gold_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge three daily loads into gold, and return each retained reading with its load number."""
    warehouse = scratch_warehouse(spark, data_dir)
    for load_number, batch in enumerate(
        split_by_arrival(read_readings(spark, data_dir), *LOAD_TIMES), start=1
    ):
        merge_into_gold(warehouse, batch, load_number)
    return warehouse.read("merged_gold").select(
        "station_id", "ts", "bikes", "load_number"
    )


GOLD_INCREMENTAL_MERGE_SQL = f"""
SELECT station_id, {bucket_sql("ts")} AS ts, arg_min_null(bikes, reading_id) AS bikes,
    arg_min(CASE WHEN arrived_at::TIMESTAMP < TIMESTAMP '2025-05-06' THEN 1
                 WHEN arrived_at::TIMESTAMP < TIMESTAMP '2025-05-07' THEN 2 ELSE 3 END, reading_id) AS load_number
FROM station_readings WHERE ts IS NOT NULL GROUP BY ALL
"""


def stream_temporal_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings in two runs of one stream, split by arrival time. The second run drops late data."""
    warehouse = scratch_warehouse(spark, data_dir)
    input_dir = warehouse.location("inbox")
    for batch in split_by_arrival(read_readings(spark, data_dir), READINGS_STOPPED_AT):
        input_rows = batch.select("ts", "station_id", "bikes", "reading_id")
        write_parquet(input_rows, input_dir, mode="append")
        readings = read_parquet_stream(spark, input_dir, input_rows.schema)
        deduplicate_readings(warehouse, readings, warehouse.location("checkpoint"))
    return warehouse.read("bucketed_readings")


# Deduplication candidates: the stream may keep any one of these readings per station and bucket.
ADMISSIBLE_READINGS_SQL = f"""
WITH readings AS (
    SELECT {bucket_sql("ts")} AS ts, station_id, bikes, reading_id, arrived_at::TIMESTAMP >= '2025-04-28' AS resumed
    FROM station_readings WHERE ts IS NOT NULL),
candidates AS (SELECT *, max(ts) FILTER (NOT resumed) OVER () AS newest FROM readings)
SELECT ts, station_id, bikes, reading_id FROM candidates
WHERE NOT resumed OR newest IS NULL OR ts > newest - INTERVAL 30 MINUTES
QUALIFY rank() OVER (PARTITION BY station_id, ts ORDER BY resumed) = 1
"""
