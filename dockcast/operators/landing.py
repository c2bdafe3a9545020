"""Validation and schema inference for snapshot files before they are loaded."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count_distinct,
    lit,
    schema_of_variant,
    sha2,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from dockcast.functions.parsing import name_time
from dockcast.operators.snapshots import (
    STANDARD_RULES,
    count_entries,
    get_arrival_order_columns,
    home_places,
    parse_documents,
)
from dockcast.session import session_settings
from dockcast.sources.schemas import COUNTRIES_SCHEMA, prune_countries_schema
from dockcast.sources.scratch import materialize

FILE_KEY = ["file_id", "feed_id", "filename"]

# Bit flags for JSON value types, so the types seen at a path can be combined with a bitwise OR.
_BOOLEAN = 1
_INTEGER = 2
_NUMBER = 4
_TEXT = 8
_NESTED = 16
# Snapshots nest objects and arrays ten levels deep. Deeper documents need additional passes.
_LEVELS_PER_PASS = 11


def validate_files(landing: DataFrame) -> DataFrame:
    """Return each file's ``n_stations`` and ``verdict``: bad_name, unreadable, no_stations, resent or ok.

    A file is marked resent if it duplicates an earlier file's feed, timestamp and body. Duplicates
    are detected by SHA-256 digest, so bodies are read once and never shuffled.
    """
    stations = F.filter(home_places(), STANDARD_RULES.is_station)
    file_metadata = materialize(
        parse_documents(landing, prune_countries_schema(["spot"])).select(
            *FILE_KEY,
            struct(*get_arrival_order_columns(landing, "file_id")).alias("delivery"),
            "readable",
            name_time(col("filename")).alias("ts"),
            count_entries(stations).alias("n_stations"),
            sha2("body", 256).alias("digest"),
        )
    )
    dedup_key = ["feed_id", "ts", "digest"]
    first_file_id = F.min("delivery")["file_id"].alias("file_id")
    originals = file_metadata.groupBy(dedup_key).agg(
        first_file_id, lit(True).alias("original")
    )
    verdict = (
        when(col("ts").isNull(), "bad_name")
        .when(~col("readable"), "unreadable")
        .when(col("n_stations") == 0, "no_stations")
        .when(col("original").isNull(), "resent")
        .otherwise("ok")
    )
    # Include file_id in the join key to avoid skew when a file has many duplicates.
    flagged_files = file_metadata.join(originals, ["file_id", *dedup_key], "left")
    return flagged_files.select(*FILE_KEY, verdict.alias("verdict"), "n_stations")


def infer_fields(landing: DataFrame) -> DataFrame:
    """Return each scalar JSON path, its inferred type, and whether the snapshot schema declares it.

    Spark's schema inference merges all files into one schema, which loses both the file count
    per path and the paths nested under a mixed-type field. The documents are therefore flattened as
    variants and reduced to one row per file and path before any shuffle.
    """
    type_flags = bit_or("kinds")
    inferred_type = (
        when(type_flags == _BOOLEAN, "boolean")
        .when(type_flags == _INTEGER, "bigint")
        .when(type_flags.isin(_NUMBER, _NUMBER | _INTEGER), "double")
        .otherwise("string")
    )
    declared_paths = list(
        _iter_scalar_paths(DataType.fromDDL(COUNTRIES_SCHEMA), "countries")
    )
    return (
        _infer_types_by_path(landing)
        .filter(col("kinds") != 0)
        .groupBy("path")
        .agg(
            inferred_type.alias("inferred_type"),
            count_distinct("file_id").alias("n_files"),
        )
        .withColumn("declared", col("path").isin(declared_paths))
    )


def _iter_scalar_paths(data_type: DataType, path: str) -> Iterator[str]:
    if isinstance(data_type, ArrayType):
        yield from _iter_scalar_paths(data_type.elementType, path)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_scalar_paths(field.dataType, f"{path}.{field.name}")
    else:
        yield path


def _infer_types_by_path(landing: DataFrame) -> DataFrame:
    """Return a bitmask of scalar types (``kinds``) for each readable ``file_id`` and dotted ``path``."""
    pass_results = []
    with session_settings(
        landing.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        values = parse_documents(landing, "array<struct<>>").selectExpr(
            "file_id",
            "string(NULL) AS path",
            "try_parse_json(if(readable, body, NULL)) AS value",
        )
        while True:
            flattened = _flatten_nested_values(values)
            pass_results.append(
                materialize(
                    flattened.groupBy("file_id", "path").agg(
                        bit_or("kind").alias("kinds")
                    )
                )
            )
            if pass_results[-1].filter(col("kinds") >= _NESTED).isEmpty():
                return reduce(DataFrame.union, pass_results).withColumn(
                    "kinds", col("kinds") % _NESTED
                )
            values = materialize(flattened.filter(col("kind") == _NESTED).drop("kind"))


def _flatten_nested_values(values: DataFrame) -> DataFrame:
    """Explode objects and arrays up to ``_LEVELS_PER_PASS`` levels and add each value's type flag as ``kind``."""
    for _ in range(_LEVELS_PER_PASS):
        members = values.sparkSession.tvf.variant_explode_outer(
            col("value").outer()
        ).toDF("place", "key", "member")
        values = (
            values.select("file_id", "path", "value")
            .lateralJoin(members)
            .selectExpr(
                "file_id",
                "if(key IS NULL, path, concat_ws('.', path, key)) AS path",
                "coalesce(member, value) AS value",
                "place IS NOT NULL AS is_unopened",
            )
        )
    type_name = col("type_name")
    type_flag = (
        when(type_name == "BIGINT", _INTEGER)
        .when(type_name == "STRING", _TEXT)
        .when(type_name == "BOOLEAN", _BOOLEAN)
        # Integers beyond 64 bits are read as decimals.
        .when((type_name == "DOUBLE") | type_name.startswith("DECIMAL"), _NUMBER)
        .when((type_name != "VOID") & col("is_unopened"), _NESTED)
        .otherwise(0)
    )
    typed_values = values.withColumn("type_name", schema_of_variant("value"))
    return typed_values.select("file_id", "path", "value", type_flag.alias("kind"))
