"""Queries on stations, their positions and their neighbours."""

from pyspark.sql import DataFrame, SparkSession

from dockcast.operators import nearest, neighbours, stations
from dockcast.operators.zones import compute_walking_zones
from dockcast.plans.common import (
    read_observations,
    read_readings,
    read_series,
    scratch_warehouse,
)
from dockcast.plans.shared_sql import (
    DISTRICT_SQL,
    OBSERVATIONS_CTE,
    SERIES_CTE,
    distance_sql,
)

_POSITIONS = """positions AS (
    SELECT station_id, lat, lng FROM station_readings
    WHERE station_id IS NOT NULL AND ts IS NOT NULL AND abs(lat) <= 90 AND abs(lng) <= 180
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY ts DESC, reading_id DESC) = 1)"""
# Intentionally brute force: this is the reference result used to validate the spatial searches.
_DISTANCES = f"""{_POSITIONS}, distances AS (
    SELECT a.station_id, b.station_id AS other_station_id, {distance_sql("a", "b")} AS distance_meters
    FROM positions a JOIN positions b ON a.station_id <> b.station_id)"""
_NEIGHBOURS = f"""{_DISTANCES}, neighbours AS (
    SELECT *, (row_number() OVER (PARTITION BY station_id ORDER BY distance_meters, other_station_id))::INT
        AS neighbour_rank
    FROM distances QUALIFY neighbour_rank <= 5)"""


def _read_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.current_positions(read_readings(spark, data_dir))


def station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station dimension, with each station's current name, position and district."""
    return stations.current_stations(read_readings(spark, data_dir))


STATION_DIMENSION_SQL = f"""
WITH {_POSITIONS}, seen AS (
    SELECT station_id, min(ts)::TIMESTAMP AS first_ts, max(ts)::TIMESTAMP AS last_ts,
        count(DISTINCT station_name) AS n_names,
        first(station_name ORDER BY ts DESC, reading_id DESC) FILTER (station_name IS NOT NULL) AS station_name
    FROM station_readings WHERE station_id IS NOT NULL AND ts IS NOT NULL GROUP BY station_id)
SELECT station_id, station_name, lat, lng, {DISTRICT_SQL} AS district, first_ts, last_ts, n_names
FROM seen LEFT JOIN positions USING (station_id)
"""


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of each station's name and position as validity periods (SCD Type 2)."""
    return stations.validity_periods(read_readings(spark, data_dir))


STATION_HISTORY_SQL = """
WITH readings AS (
    SELECT DISTINCT station_id, ts::TIMESTAMP AS ts, reading_id, station_name, lat, lng FROM station_readings
    WHERE station_id IS NOT NULL AND ts IS NOT NULL AND station_name IS NOT NULL AND lat + lng IS NOT NULL),
starts AS (
    SELECT *, lag((station_name, lat, lng)) OVER (PARTITION BY station_id ORDER BY ts, reading_id)
        IS DISTINCT FROM (station_name, lat, lng) AS opens
    FROM readings),
numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY station_id ORDER BY ts, reading_id))::BIGINT AS period_number
    FROM starts)
SELECT station_id, period_number, station_name, lat, lng, min(ts) AS valid_from,
    lead(min(ts)) OVER (PARTITION BY station_id ORDER BY period_number) AS valid_to, count(*) AS n_readings
FROM numbered GROUP BY station_id, period_number, station_name, lat, lng
"""


def closest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of each station's five nearest neighbours."""
    neighbour_lists_df = nearest.neighbour_lists(
        nearest.nearest_stations(_read_positions(spark, data_dir))
    )
    return (
        scratch_warehouse(spark, data_dir)
        .table("closest_stations")
        .overwrite(neighbour_lists_df)
    )


CLOSEST_STATIONS_SQL = f"""
WITH {_NEIGHBOURS}
SELECT station_id, list(other_station_id ORDER BY neighbour_rank) AS closest_stations,
    list(distance_meters ORDER BY neighbour_rank) AS distances_meters
FROM neighbours GROUP BY station_id
"""


def closest_stations_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's neighbours at its five smallest distinct distances, including all ties."""
    return nearest.nearest_with_ties(_read_positions(spark, data_dir))


CLOSEST_STATIONS_WITH_TIES_SQL = f"""
WITH {_DISTANCES}
SELECT *, (dense_rank() OVER (PARTITION BY station_id ORDER BY distance_meters))::INT AS distance_rank
FROM distances QUALIFY distance_rank <= 5
"""


def closest_stations_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's five approximate nearest neighbours, with high recall at a fixed cost per station."""
    return nearest.nearly_nearest_stations(_read_positions(spark, data_dir))


def neighbour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each series row with the bike counts at the five nearest stations in the same time bucket."""
    neighbours_df = nearest.nearest_stations(_read_positions(spark, data_dir))
    return neighbours.with_close_bikes(
        read_series(spark, data_dir, by_hour=True), neighbours_df
    )


NEIGHBOUR_FEATURES_SQL = f"""
WITH {SERIES_CTE}, {_NEIGHBOURS}, gathered AS (
    SELECT s.station_id, s.ts, list(coalesce(o.bikes, 0) ORDER BY neighbour_rank) AS counts
    FROM series s JOIN neighbours n USING (station_id)
    LEFT JOIN series o ON o.station_id = n.other_station_id AND o.ts = s.ts GROUP BY ALL)
SELECT series.*, counts[1] AS close_bikes_1, counts[2] AS close_bikes_2, counts[3] AS close_bikes_3,
    counts[4] AS close_bikes_4, counts[5] AS close_bikes_5
FROM series LEFT JOIN gathered USING (station_id, ts)
"""


def neighbour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each station's bike count with those of its five nearest neighbours."""
    neighbours_df = nearest.nearest_stations(_read_positions(spark, data_dir))
    return neighbours.correlations(read_observations(spark, data_dir), neighbours_df)


NEIGHBOUR_CORRELATION_SQL = f"""
WITH {OBSERVATIONS_CTE}, {_NEIGHBOURS}, measured AS (
    SELECT n.station_id, neighbour_rank, count(*) AS n,
        CASE WHEN min(a.bikes) < max(a.bikes) AND min(b.bikes) < max(b.bikes) THEN corr(a.bikes, b.bikes) END
            AS correlation
    FROM neighbours n JOIN observations a USING (station_id)
    JOIN observations b ON b.station_id = n.other_station_id AND b.ts = a.ts GROUP BY ALL)
SELECT station_id, neighbour_rank, other_station_id, coalesce(n, 0) AS n, correlation
FROM neighbours LEFT JOIN measured USING (station_id, neighbour_rank)
"""


def station_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into walking zones: connected components with edges of up to 400 metres."""
    return compute_walking_zones(_read_positions(spark, data_dir))


STATION_ZONES_SQL = f"""
WITH RECURSIVE {_DISTANCES},
links AS (SELECT * FROM distances WHERE distance_meters <= 400),
reached AS (
    SELECT station_id, station_id AS member FROM positions
    UNION SELECT reached.station_id, other_station_id FROM reached JOIN links ON links.station_id = member)
SELECT station_id, min(member) AS zone_id, count(*) AS zone_size,
    (SELECT count(*) FROM links WHERE links.station_id = reached.station_id) AS n_links
FROM reached GROUP BY station_id
"""
