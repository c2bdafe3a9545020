"""Queries on snapshot files and their nested JSON documents."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from dockcast.jobs.ingestion import profile_fields, quarantine_files
from dockcast.operators import fleet
from dockcast.operators.snapshots import (
    STATION_COLUMNS,
    STATION_FIELDS,
    SnapshotRules,
    parse_file_timestamps,
    to_station_rows,
)
from dockcast.plans.common import read_table, scratch_warehouse
from dockcast.plans.shared_sql import (
    HOME_PLACES_SQL,
    LANDED_CTE,
    FILENAME_TIME_SQL,
    PREFIX_TIME_SQL,
    bucket_sql,
    distance_sql,
)
from dockcast.sources.inputs import DataFolder
from dockcast.sources.schemas import bronze_schema, prune_countries_schema

_PLACES = f"places AS (SELECT snapshot_id, feed_id, {FILENAME_TIME_SQL} AS ts, {HOME_PLACES_SQL} FROM bronze_snapshots)"
_CITIES = f"""
countries AS (
    SELECT snapshot_id, feed_id, {FILENAME_TIME_SQL} AS ts, generate_subscripts(countries, 1)::INT AS country_position,
        unnest(countries) AS country
    FROM bronze_snapshots),
cities AS (
    SELECT * EXCLUDE (country), generate_subscripts(country.cities, 1)::INT AS city_position,
        unnest(country.cities) AS city
    FROM countries)"""


def _read_bronze(
    spark: SparkSession, data_dir: str, place: Iterable[str], city: Iterable[str] = ()
) -> DataFrame:
    return DataFolder(spark, data_dir).read(
        "bronze_snapshots", bronze_schema(prune_countries_schema(place, city))
    )


def filename_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the observation timestamp from each filename, and derive its minute and 10-minute bucket."""
    return parse_file_timestamps(read_table(spark, data_dir, "landing_files"))


FILENAME_TIMESTAMPS_SQL = f"""
WITH timed AS (SELECT file_id, filename, {FILENAME_TIME_SQL} AS ts FROM landing_files)
SELECT file_id, CASE WHEN ts IS NULL THEN 'invalid' WHEN filename[14] = ':' THEN 'colon' ELSE 'dash' END AS name_form,
    ts, date_trunc('minute', ts) AS minute_ts, {bucket_sql("ts")} AS bucket_ts, {PREFIX_TIME_SQL} AS prefix_ts
FROM timed
"""


def flatten_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each snapshot to one row per station in its home city, without time bucketing or deduplication."""
    return to_station_rows(_read_bronze(spark, data_dir, STATION_FIELDS)).select(
        "snapshot_id", "ts", *STATION_COLUMNS
    )


FLATTEN_STATIONS_SQL = f"""
WITH {_PLACES}
SELECT snapshot_id, ts, place.number AS station_id, place.bikes AS bikes, place.maintenance AS maintenance,
    place.name AS station_name, place.lat AS lat, place.lng AS lng
FROM places WHERE place.spot
"""


def flatten_stations_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten snapshots to station rows, excluding places that are, or may be, free-floating bikes."""
    stations_df = to_station_rows(
        _read_bronze(spark, data_dir, STATION_FIELDS),
        SnapshotRules(exclude_loose_bikes=True),
    )
    return stations_df.select("snapshot_id", "ts", *STATION_COLUMNS)


FLATTEN_STATIONS_STRICT_SQL = f"{FLATTEN_STATIONS_SQL} AND NOT place.bike"


def inferred_snapshot_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the fields in the landing files, and flag those that the snapshot schema would drop."""
    return profile_fields(
        scratch_warehouse(spark, data_dir), read_table(spark, data_dir, "landing_files")
    )


def landing_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each landing file, and copy the files that fail to quarantine."""
    validation_df = quarantine_files(
        scratch_warehouse(spark, data_dir), read_table(spark, data_dir, "landing_files")
    )
    return validation_df.select("file_id", "verdict", "n_stations")


LANDING_VALIDATION_SQL = f"""
WITH {LANDED_CTE}, checked AS (
    SELECT *, {FILENAME_TIME_SQL} AS ts,
        coalesce(len(list_filter(countries[1].cities[1].places, lambda place: place.spot)), 0) AS n_stations
    FROM landed)
SELECT file_id,
    CASE WHEN ts IS NULL THEN 'bad_name' WHEN NOT readable THEN 'unreadable' WHEN n_stations = 0 THEN 'no_stations'
         WHEN file_id > min(file_id) OVER (PARTITION BY feed_id, ts, body) THEN 'resent' ELSE 'ok' END AS verdict,
    n_stations
FROM checked
"""


def city_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each city's declared place and bike totals against its list of places."""
    return fleet.reconcile_city_totals(
        _read_bronze(
            spark,
            data_dir,
            ["bikes_available_to_rent"],
            ["num_places", "available_bikes"],
        )
    )


CITY_TOTALS_CHECK_SQL = f"""
WITH {_CITIES}
SELECT snapshot_id, country_position, city_position, city.num_places AS declared_places,
    coalesce(len(list_filter(city.places, lambda place: place IS NOT NULL)), 0) AS counted_places,
    city.available_bikes AS declared_bikes,
    coalesce(list_sum(list_transform(city.places, lambda place: place.bikes_available_to_rent)), 0)::BIGINT
        AS counted_bikes,
    coalesce(declared_places = counted_places AND declared_bikes = counted_bikes, false) AS consistent
FROM cities WHERE city IS NOT NULL
"""


def rack_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly rack occupancy for each station."""
    return fleet.compute_hourly_occupancy(
        _read_bronze(spark, data_dir, ["spot", "number", "bikes", "bike_racks"])
    )


RACK_OCCUPANCY_SQL = f"""
WITH {_PLACES}, firsts AS (
    SELECT * FROM places WHERE place.spot AND ts IS NOT NULL AND place.number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY place.number, {bucket_sql("ts")} ORDER BY snapshot_id, place_position) = 1)
SELECT place.number AS station_id, date_trunc('hour', ts) AS hour_start, count(*) AS n_buckets,
    avg(place.bikes / place.bike_racks) AS mean_occupancy, count(*) FILTER (place.bikes >= place.bike_racks) AS n_full
FROM firsts WHERE place.bikes IS NOT NULL AND place.bike_racks > 0 GROUP BY ALL
"""


def fleet_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's bikes by type and last known state."""
    return fleet.compute_inventory(_read_bronze(spark, data_dir, ["bike", "bike_list"]))


FLEET_INVENTORY_SQL = f"""
WITH {_CITIES},
places AS (SELECT * EXCLUDE (city), generate_subscripts(city.places, 1) AS p, unnest(city.places) AS place FROM cities),
sightings AS (
    SELECT * EXCLUDE (place), place.bike AS loose, generate_subscripts(place.bike_list, 1) AS b,
        unnest(place.bike_list) AS bike
    FROM places),
last_seen AS (
    SELECT * FROM sightings WHERE ts IS NOT NULL AND bike.number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed_id, bike.number
        ORDER BY ts DESC, snapshot_id DESC, country_position DESC, city_position DESC, p DESC, b DESC) = 1)
SELECT feed_id, bike.bike_type AS bike_type, bike.state AS state, count(*) AS n_bikes,
    count(*) FILTER (bike.active) AS n_active, count(*) FILTER (loose) AS n_loose
FROM last_seen GROUP BY ALL
"""


def bike_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean duration of bike moves between each pair of stations."""
    return fleet.count_station_moves(
        _read_bronze(spark, data_dir, ["spot", "bike", "number", "bike_numbers"])
    )


BIKE_MOVES_SQL = f"""
WITH {_PLACES},
listed AS (
    SELECT feed_id, snapshot_id, ts, place.number AS to_station_id, unnest(place.bike_numbers) AS bike FROM places
    WHERE ts IS NOT NULL AND place.spot AND place.number IS NOT NULL AND place.bike IS NOT TRUE),
sightings AS (
    SELECT * FROM listed WHERE bike IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed_id, bike, ts ORDER BY snapshot_id, to_station_id) = 1),
steps AS (
    SELECT *, lag(to_station_id) OVER journey AS from_station_id, epoch(ts - lag(ts) OVER journey) / 60 AS minutes
    FROM sightings WINDOW journey AS (PARTITION BY feed_id, bike ORDER BY ts))
SELECT feed_id, from_station_id, to_station_id, count(*) AS n_moves, count(DISTINCT bike) AS n_bikes,
    avg(minutes) AS mean_minutes
FROM steps WHERE from_station_id <> to_station_id GROUP BY ALL
"""


def loose_bikes_nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each free-floating bike to the nearest station in the same snapshot."""
    return fleet.match_free_floating_bikes(
        _read_bronze(spark, data_dir, ["spot", "bike", "number", "lat", "lng"])
    )


LOOSE_BIKES_NEAREST_STATION_SQL = f"""
WITH {_PLACES}, located AS (
    SELECT snapshot_id, place_position, place.number AS number, place.spot AS spot, place.bike AS bike,
        place.lat AS lat, place.lng AS lng
    FROM places WHERE abs(place.lat) <= 90 AND abs(place.lng) <= 180)
SELECT b.snapshot_id, b.place_position::INT AS place_position, s.number AS station_id,
    CASE WHEN s.number IS NOT NULL THEN {distance_sql("b", "s")} END AS distance_meters
FROM located b LEFT JOIN located s
    ON s.snapshot_id = b.snapshot_id AND s.spot AND s.bike IS NOT TRUE AND s.number IS NOT NULL
WHERE b.bike
QUALIFY row_number() OVER (PARTITION BY b.snapshot_id, b.place_position ORDER BY distance_meters, station_id) = 1
"""


def distinct_bikes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct bike count per feed and day, with totals across feeds and days."""
    return fleet.estimate_distinct_bikes(
        _read_bronze(spark, data_dir, ["bike_numbers"])
    )
