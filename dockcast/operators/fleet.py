"""Reports on snapshot data that the silver table omits: city totals, racks and individual bikes.

Each function takes bronze rows. Its docstring lists the required fields so that callers can prune
the read schema (see ``dockcast.sources.schemas.prune_countries_schema``).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_min,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    max_by,
    posexplode,
    struct,
    transform,
    xxhash64,
)

from dockcast.functions.clock import HOUR, MINUTE, floor_time, seconds_between, utc_date
from dockcast.functions.geo import distance_meters, on_globe
from dockcast.operators.nearest import nearest_station_of
from dockcast.operators.snapshots import (
    STANDARD_RULES,
    all_places,
    count_entries,
    get_arrival_order_columns,
    home_places,
    flatten_entries,
    explode_station_places,
)
from dockcast.sources.scratch import materialize

# Snapshots with more places than this use a spatial join instead of an in-row array search.
MAX_PLACES_PER_ROW = 1_000
# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def _with_snapshot_time(bronze: DataFrame) -> DataFrame:
    return bronze.withColumn("ts", STANDARD_RULES.time()).filter(col("ts").isNotNull())


def _extract_station_places(bronze: DataFrame) -> DataFrame:
    places = explode_station_places(bronze).withColumn(
        "station_id", col("place.number")
    )
    return places.filter(col("ts").isNotNull() & col("station_id").isNotNull())


def reconcile_city_totals(bronze: DataFrame) -> DataFrame:
    """Reconcile each city's declared totals with the totals computed from its places.

    Requires a place's ``bikes_available_to_rent`` and a city's ``num_places`` and ``available_bikes``.
    """
    zero = lit(0).cast("long")
    rentable_bikes = aggregate(
        array_compact("city.places.bikes_available_to_rent"),
        zero,
        lambda acc, n: acc + n,
    )
    place_counts_match = col("declared_places").eqNullSafe(col("counted_places"))
    bike_counts_match = col("declared_bikes").eqNullSafe(col("counted_bikes"))
    return (
        bronze.select(
            "snapshot_id", posexplode("countries").alias("country_index", "country")
        )
        .select(
            "snapshot_id",
            "country_index",
            posexplode("country.cities").alias("city_index", "city"),
        )
        .filter(col("city").isNotNull())
        .select(
            "snapshot_id",
            (col("country_index") + 1).alias("country_position"),
            (col("city_index") + 1).alias("city_position"),
            col("city.num_places").alias("declared_places"),
            count_entries(array_compact("city.places")).alias("counted_places"),
            col("city.available_bikes").alias("declared_bikes"),
            coalesce(rentable_bikes, zero).alias("counted_bikes"),
        )
        .withColumn("consistent", place_counts_match & bike_counts_match)
    )


def compute_hourly_occupancy(bronze: DataFrame) -> DataFrame:
    """Compute each station's hourly rack occupancy from the first arrival in each bucket.

    Requires ``spot``, ``number``, ``bikes`` and ``bike_racks``.
    """
    first_arrival = F.min(
        struct(
            *get_arrival_order_columns(bronze, "snapshot_id"),
            "position",
            "place.bikes",
            "place.bike_racks",
        )
    )
    bikes = col("first.bikes")
    racks = col("first.bike_racks")
    return (
        _extract_station_places(bronze)
        .groupBy("station_id", floor_time("ts").alias("bucket"))
        .agg(first_arrival.alias("first"))
        .filter(bikes.isNotNull() & (racks > 0))
        .groupBy("station_id", floor_time("bucket", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("n_buckets"),
            avg(bikes / racks).alias("mean_occupancy"),
            count_if(bikes >= racks).alias("n_full"),
        )
    )


def compute_inventory(bronze: DataFrame) -> DataFrame:
    """Count each feed's bikes by type and state, using the latest record for each bike.

    Requires ``bike`` and ``bike_list``.
    """
    recency_key = struct("ts", "snapshot_id", "place_index", "bike_index")
    status = struct(
        "bike.bike_type", "bike.state", "bike.active", col("place.bike").alias("loose")
    )
    return (
        _with_snapshot_time(bronze)
        .select(
            "*", posexplode(all_places(col("countries"))).alias("place_index", "place")
        )
        .select("*", posexplode("place.bike_list").alias("bike_index", "bike"))
        .filter(col("bike.number").isNotNull())
        .groupBy("feed_id", "bike.number")
        .agg(max_by(status, recency_key).alias("last"))
        .groupBy("feed_id", "last.bike_type", "last.state")
        .agg(
            count("*").alias("n_bikes"),
            count_if("last.active").alias("n_active"),
            count_if("last.loose").alias("n_loose"),
        )
    )


def count_station_moves(bronze: DataFrame) -> DataFrame:
    """Count bike moves between stations across successive snapshots.

    Records are deduplicated to one per bike and snapshot time before the window is applied, so a
    bike number listed at many stations does not skew its window partition.

    Requires ``spot``, ``bike``, ``number`` and ``bike_numbers``.
    """
    first_arrival = F.min(
        struct(*get_arrival_order_columns(bronze, "snapshot_id"), "station_id")
    )
    bike_locations = (
        _extract_station_places(bronze)
        .filter(~col("place.bike").eqNullSafe(True))
        .withColumn("bike_number", explode("place.bike_numbers"))
        .filter(col("bike_number").isNotNull())
        .groupBy("bike_number", "ts", "feed_id")
        .agg(first_arrival["station_id"].alias("to_station_id"))
    )
    bike_window = Window.partitionBy("bike_number", "feed_id").orderBy("ts")
    return (
        bike_locations.withColumn(
            "from_station_id", lag("to_station_id").over(bike_window)
        )
        .withColumn("seconds", seconds_between(lag("ts").over(bike_window), "ts"))
        .filter(col("from_station_id") != col("to_station_id"))
        .groupBy("feed_id", "from_station_id", "to_station_id")
        .agg(
            count("*").alias("n_moves"),
            count_distinct("bike_number").alias("n_bikes"),
            (avg("seconds") / MINUTE).alias("mean_minutes"),
        )
    )


def estimate_distinct_bikes(bronze: DataFrame) -> DataFrame:
    """Estimate the number of distinct bikes per feed and day, per feed, per day and overall.

    One HyperLogLog sketch is built per feed and day, and the sketches are merged for the totals.

    Requires ``bike_numbers``.
    """
    bike_numbers = flatten_entries(all_places(col("countries")), "bike_numbers")
    # Hash the values first, because the sketch would skip empty strings.
    sketch = hll_sketch_agg(xxhash64("bike_number"), _SKETCH_BITS)
    return (
        _with_snapshot_time(bronze)
        .withColumn("day", utc_date("ts"))
        .select("feed_id", "day", explode(bike_numbers).alias("bike_number"))
        .groupBy("feed_id", "day")
        .agg(count("*").alias("n"), sketch.alias("sketch"))
        .cube("feed_id", "day")
        .agg(
            F.sum("n").alias("n_sightings"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_bikes"),
        )
    )


def match_free_floating_bikes(
    bronze: DataFrame, most_places_in_row: int = MAX_PLACES_PER_ROW
) -> DataFrame:
    """Match each free-floating bike to the nearest station in the same snapshot, if there is one.

    Snapshots with at most ``most_places_in_row`` places are searched in-row, without a shuffle.

    Requires ``spot``, ``bike``, ``number``, ``lat`` and ``lng``.
    """
    snapshots = bronze.select("snapshot_id", home_places().alias("places"))
    is_large = array_size("places") > most_places_in_row
    matches = _find_nearest_in_row(snapshots.filter(~is_large))
    large_snapshots = snapshots.filter(is_large)
    return (
        matches
        if large_snapshots.isEmpty()
        else matches.unionByName(_find_nearest_by_join(large_snapshots))
    )


def _is_free_floating(place: Column) -> Column:
    return place["bike"] & on_globe(place["lat"], place["lng"])


def _is_located_station(place: Column) -> Column:
    is_station = (
        place["spot"] & ~place["bike"].eqNullSafe(True) & place["number"].isNotNull()
    )
    return is_station & on_globe(place["lat"], place["lng"])


def _find_nearest_in_row(snapshots: DataFrame) -> DataFrame:
    bike = col("place")

    def build_candidate(station: Column) -> Column:
        distance = distance_meters(
            bike["lat"], bike["lng"], station["lat"], station["lng"]
        )
        return struct(
            distance.alias("distance_meters"), station["number"].alias("station_id")
        )

    return (
        snapshots.withColumn("docks", F.filter("places", _is_located_station))
        .select("snapshot_id", "docks", posexplode("places").alias("index", "place"))
        .filter(_is_free_floating(bike))
        .withColumns(
            {
                "place_position": col("index") + 1,
                "nearest": array_min(transform("docks", build_candidate)),
            }
        )
        .select(
            "snapshot_id",
            "place_position",
            "nearest.station_id",
            "nearest.distance_meters",
        )
    )


def _find_nearest_by_join(snapshots: DataFrame) -> DataFrame:
    places = materialize(
        snapshots.select("snapshot_id", posexplode("places").alias("index", "place"))
    )
    place = col("place")
    location_columns = ["snapshot_id", "place.lat", "place.lng"]
    bikes = places.filter(_is_free_floating(place)).select(
        *location_columns, (col("index") + 1).alias("place_position")
    )
    stations = places.filter(_is_located_station(place)).select(
        *location_columns, place["number"].alias("station_id")
    )
    join_keys = ["snapshot_id", "place_position"]
    return bikes.select(join_keys).join(
        nearest_station_of(bikes, stations, ["snapshot_id"]).drop("lat", "lng"),
        join_keys,
        "left",
    )
