"""Parse snapshot files into bronze documents, and flatten the documents into station rows."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    from_json,
    get,
    lit,
    md5,
    posexplode,
    when,
)

from dockcast.functions.clock import MINUTE, floor_time
from dockcast.functions.parsing import (
    classify_filename,
    name_time,
    prefix_time,
    require_timestamp,
)
from dockcast.sources.schemas import COUNTRIES_SCHEMA

# Maps each column of a flattened station row to its source field in the place struct.
STATION_COLUMNS = {
    "station_id": "number",
    "bikes": "bikes",
    "maintenance": "maintenance",
    "station_name": "name",
    "lat": "lat",
    "lng": "lng",
}
STATION_FIELDS = (*STATION_COLUMNS.values(), "spot", "bike")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


@dataclass(frozen=True)
class SnapshotRules:
    """Rules for selecting the snapshots and places that produce station rows.

    Args:
        time_from_prefix: Parse the timestamp from the first 19 characters of the filename, ignoring the rest.
        fail_on_invalid_name: Fail the query if a filename has no valid timestamp.
        exclude_loose_bikes: Also require a station's ``bike`` flag to be false.
        start: Ignore snapshots taken before this time, such as a feed's warm-up period.
    """

    time_from_prefix: bool = False
    fail_on_invalid_name: bool = False
    exclude_loose_bikes: bool = False
    start: datetime | None = None

    def time(self) -> Column:
        """Parse the observation timestamp from the ``filename`` column."""
        filename = col("filename")
        ts = prefix_time(filename) if self.time_from_prefix else name_time(filename)
        return require_timestamp(ts, filename) if self.fail_on_invalid_name else ts

    def is_station(self, place: Column) -> Column:
        """Return whether a place counts as a station."""
        return (
            place["spot"] & ~place["bike"]
            if self.exclude_loose_bikes
            else place["spot"]
        )


STANDARD_RULES = SnapshotRules()


def parse_documents(
    landing: DataFrame, countries_schema: str = COUNTRIES_SCHEMA
) -> DataFrame:
    """Add ``readable``, true if ``body`` is exactly one complete JSON object, and in that case its ``countries``.

    Spark stops parsing after the first value and returns partial results for malformed JSON. The body
    is therefore wrapped in an array between two sentinels, which forces the parser to consume all of it.
    The sentinels contain the body's own digest, so the body cannot close the array and forge them.
    """
    sentinel = concat(lit('{"mark":"'), "body_digest", lit('"}'))
    wrapped = concat(
        lit('{"items":['), sentinel, lit(","), "body", lit(","), sentinel, lit("]}")
    )

    def parse(*fields: str) -> Column:
        item_schema = ", ".join(["mark: string", *fields])
        return from_json(
            wrapped,
            f"items array<struct<{item_schema}>>, error string",
            _STRICT_JSON_OPTIONS,
        )

    def is_complete(parsed: Column) -> Column:
        opening, document, closing = (get(parsed["items"], index) for index in range(3))
        has_sentinels = (opening["mark"] == col("body_digest")) & (
            closing["mark"] == col("body_digest")
        )
        return parsed["error"].isNull() & has_sentinels & document.isNotNull()

    # A parse error may be just a type mismatch, so rows with an error (and only those) are reparsed to check syntax.
    is_well_formed = exists(array(parse()), is_complete)
    readable = when(col("parsed.error").isNull(), is_complete(col("parsed"))).otherwise(
        is_well_formed
    )
    return (
        landing.withColumn("body_digest", md5("body"))
        .withColumn("parsed", parse(f"countries: {countries_schema}"))
        .withColumn("readable", readable.eqNullSafe(True))
        .withColumn(
            "countries", when(col("readable"), get("parsed.items", 1)["countries"])
        )
        .drop("body_digest", "parsed")
    )


def get_arrival_order_columns(files: DataFrame, id_column: str) -> list[str]:
    """Return the columns that sort files by arrival. Files from a folder have ``modified_at`` and unordered IDs."""
    return [name for name in ("modified_at", id_column) if name in files.columns]


def to_bronze(landing: DataFrame, ingestion_time: datetime) -> DataFrame:
    """Build one bronze row per landing file. Unreadable files are kept with null ``countries``."""
    documents = parse_documents(landing).withColumnRenamed("file_id", "snapshot_id")
    return documents.select(
        *get_arrival_order_columns(documents, "snapshot_id"),
        "feed_id",
        "filename",
        lit(ingestion_time).alias("ingestion_time"),
        "countries",
    )


def parse_file_timestamps(
    landing: DataFrame, rules: SnapshotRules = STANDARD_RULES
) -> DataFrame:
    """Return each file's filename format and observation timestamp, with its minute and 10-minute bucket."""
    filename = col("filename")
    return landing.withColumn("ts", rules.time()).select(
        "file_id",
        classify_filename(filename).alias("name_form"),
        "ts",
        floor_time("ts", MINUTE).alias("minute_ts"),
        floor_time("ts").alias("bucket_ts"),
        prefix_time(filename).alias("prefix_ts"),
    )


def home_places(countries: Column | str = "countries") -> Column:
    """Return the places of a feed's home city (the first city of the first country), or null if there is none."""
    return get(get(countries, 0)["cities"], 0)["places"]


def flatten_entries(parents: Column, field: str) -> Column:
    """Flatten the ``field`` arrays of an array of structs, dropping nulls and preserving document order."""
    return array_compact(flatten(array_compact(parents[field])))


def all_places(countries: Column) -> Column:
    """Return the non-null places of every city and country, in document order."""
    return flatten_entries(flatten_entries(countries, "cities"), "places")


def count_entries(entries: Column) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return coalesce(array_size(entries), lit(0)).cast("long")


def compute_document_sizes(bronze: DataFrame) -> DataFrame:
    """Count the cities, places and listed bikes in each bronze document."""
    return (
        bronze.withColumn("cities", flatten_entries(col("countries"), "cities"))
        .withColumn("places", flatten_entries(col("cities"), "places"))
        .select(
            col("snapshot_id").alias("file_id"),
            "filename",
            "ingestion_time",
            col("countries").isNotNull().alias("has_countries"),
            count_entries(col("cities")).alias("n_cities"),
            count_entries(col("places")).alias("n_places"),
            count_entries(flatten_entries(col("places"), "bike_list")).alias(
                "n_listed_bikes"
            ),
        )
    )


def explode_station_places(
    bronze: DataFrame, rules: SnapshotRules = STANDARD_RULES
) -> DataFrame:
    """Explode each snapshot into one row per home-city station, with the ``place`` struct and its array ``position``.

    ``ts`` is not floored, and is null if the filename is invalid.
    """
    timestamped = bronze.withColumn("ts", rules.time())
    if rules.start:
        timestamped = timestamped.filter(col("ts") >= lit(rules.start))
    places = timestamped.select(
        "*", posexplode(home_places()).alias("position", "place")
    ).drop("countries")
    return places.filter(rules.is_station(col("place")))


def to_station_rows(
    bronze: DataFrame, rules: SnapshotRules = STANDARD_RULES
) -> DataFrame:
    """Flatten documents into station rows. The file arrival columns and ``position`` define the rows' arrival order."""
    fields = [
        col("place")[field].alias(column) for column, field in STATION_COLUMNS.items()
    ]
    order_columns = [*get_arrival_order_columns(bronze, "snapshot_id"), "position"]
    return explode_station_places(bronze, rules).select(
        *order_columns, "ingestion_time", "ts", *fields
    )
