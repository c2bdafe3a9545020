"""Schemas for the nested JSON snapshots and the flat tables."""

from collections.abc import Iterable, Mapping


def _fields_of_type(sql_type: str, names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), sql_type)


def _struct_type(fields: Mapping[str, str]) -> str:
    return (
        "struct<"
        + ", ".join(
            f"`{name}`: {sql_type}" for name, sql_type in sorted(fields.items())
        )
        + ">"
    )


def _struct_array_type(fields: Mapping[str, str]) -> str:
    return f"array<{_struct_type(fields)}>"


# Fields of a feed's JSON snapshot, innermost level first. All fields are nullable.
_CORNER_SCHEMA = _struct_type(_fields_of_type("double", "lat lng"))
_BIKE_TYPES_SCHEMA = _struct_type(_fields_of_type("bigint", "150 297 undefined"))
_BIKE_FIELDS = {
    **_fields_of_type("string", "number state battery_pack pedelec_battery"),
    **_fields_of_type("bigint", "bike_type boardcomputer"),
    **_fields_of_type("boolean", "active electric_lock"),
    "lock_types": "array<string>",
}
_PLACE_FIELDS = {
    **_fields_of_type(
        "bigint", "number uid bikes bikes_available_to_rent booked_bikes"
    ),
    **_fields_of_type(
        "bigint", "bike_racks free_racks special_racks free_special_racks"
    ),
    **_fields_of_type("double", "lat lng"),
    **_fields_of_type("string", "name address place_type terminal_type"),
    **_fields_of_type("boolean", "spot bike maintenance rack_locks"),
    "bike_types": _BIKE_TYPES_SCHEMA,
    "bike_numbers": "array<string>",
    "bike_list": _struct_array_type(_BIKE_FIELDS),
}
_CITY_FIELDS = {
    **_fields_of_type(
        "bigint", "available_bikes booked_bikes num_places set_point_bikes uid zoom"
    ),
    **_fields_of_type("double", "lat lng"),
    **_fields_of_type("boolean", "break return_to_official_only"),
    **_fields_of_type("string", "alias maps_icon name refresh_rate website"),
    "bike_types": _BIKE_TYPES_SCHEMA,
    "bounds": _struct_type(_fields_of_type(_CORNER_SCHEMA, "north_east south_west")),
    "places": _struct_array_type(_PLACE_FIELDS),
}
_COUNTRY_FIELDS = {
    **_fields_of_type("bigint", "available_bikes booked_bikes set_point_bikes zoom"),
    **_fields_of_type("double", "lat lng"),
    **_fields_of_type("boolean", "capped_available_bikes no_registration"),
    **_fields_of_type(
        "boolean", "show_bike_type_groups show_bike_types show_free_racks"
    ),
    **_fields_of_type(
        "string",
        "country country_calling_code country_name currency domain email faq_url hotline",
    ),
    **_fields_of_type(
        "string", "language name policy pricing store_uri_android store_uri_ios"
    ),
    **_fields_of_type("string", "system_operator_address terms timezone vat website"),
    "cities": _struct_array_type(_CITY_FIELDS),
}

COUNTRIES_SCHEMA = _struct_array_type(_COUNTRY_FIELDS)
TREES_SCHEMA = "array<array<struct<feature: string, threshold: double, leaf: double>>>"


def prune_countries_schema(
    place_fields: Iterable[str], city_fields: Iterable[str] = ()
) -> str:
    """Return the ``countries`` schema pruned to the given place and city fields.

    Spark does not prune nested fields under an exploded array, so read with this schema to prune them explicitly.
    """
    places_schema = _struct_array_type(
        {name: _PLACE_FIELDS[name] for name in place_fields}
    )
    cities_schema = _struct_array_type(
        {name: _CITY_FIELDS[name] for name in city_fields} | {"places": places_schema}
    )
    return _struct_array_type({"cities": cities_schema})


def bronze_schema(countries_schema: str = COUNTRIES_SCHEMA) -> str:
    """Return the bronze schema, with ``countries`` either in full or pruned by :func:`prune_countries_schema`."""
    return f"snapshot_id bigint, feed_id bigint, filename string, ingestion_time timestamp, countries {countries_schema}"


def ingested_bronze_schema(countries_schema: str = COUNTRIES_SCHEMA) -> str:
    """Return the bronze schema written by ingestion. ``modified_at`` is null unless the source was a folder."""
    return f"{bronze_schema(countries_schema)}, modified_at timestamp"


PREDICTIONS_SCHEMA = "station_id bigint, ts timestamp, bikes double, model_version string, prediction_date timestamp"

INPUT_TABLE_SCHEMAS = {
    "landing_files": "file_id bigint, feed_id bigint, filename string, arrived_at timestamp, body string",
    "bronze_snapshots": bronze_schema(),
    "station_readings": (
        "reading_id bigint, station_id bigint, ts timestamp, bikes bigint, maintenance boolean, "
        "station_name string, lat double, lng double, feed_id bigint, arrived_at timestamp"
    ),
    "stored_predictions": PREDICTIONS_SCHEMA,
    "prediction_batches": f"batch_id bigint, {PREDICTIONS_SCHEMA}",
    "model_configs": (
        "station_id bigint, model_name string, deploy_target string, force_promotion string, "
        "force_retrain boolean, train_cutoff string"
    ),
    "model_runs": (
        "run_id string, model_name string, station_id bigint, run_type string, run_status string, "
        "start_time timestamp, train_mae double, test_mae double"
    ),
    "model_versions": (
        "model_name string, model_version string, run_id string, created_at timestamp, "
        f"base_score double, trees {TREES_SCHEMA}"
    ),
    "model_aliases": "model_name string, alias_name string, model_version string",
    "version_tags": "model_name string, model_version string, tag_key string, tag_value string",
    "public_holidays": "holiday_date date, country string, holiday_name string",
}
