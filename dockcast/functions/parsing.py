"""Parse timestamps from file names, cutoffs and flags from parameters, and districts from station names."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    raise_error,
    regexp_extract,
    substring,
    translate,
    when,
)

from dockcast.functions.clock import as_utc

DEFAULT_HOLD_OUT = timedelta(days=14)

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR = r"(?:[01]\d|2[0-3])"
_MINUTE_OR_SECOND = r"[0-5]\d"

# Snapshot file names: yyyy-MM-ddTHH-mm-ssZ.json or yyyy-MM-ddTHH:mm:ssZ.json.
_DASH_PREFIX = rf"\A{_DATE}T{_HOUR}-{_MINUTE_OR_SECOND}-{_MINUTE_OR_SECOND}"
_DASH_NAME = rf"{_DASH_PREFIX}Z\.json\z"
_COLON_NAME = rf"\A{_DATE}T{_HOUR}:{_MINUTE_OR_SECOND}:{_MINUTE_OR_SECOND}Z\.json\z"

# Training cutoffs. Capture groups: date, HH:mm, :ss, fractional seconds, UTC offset.
_ZONE = rf"Z|[+-](?:(?:0\d|1[0-7]):{_MINUTE_OR_SECOND}|18:00)"
_CUTOFF = rf"\A({_DATE})(?:[T ]({_HOUR}:{_MINUTE_OR_SECOND})(:{_MINUTE_OR_SECOND})?(\.\d{{1,6}})?({_ZONE})?)?\z"


def classify_filename(filename: Column) -> Column:
    """Return ``'dash'`` or ``'colon'`` for a valid snapshot file name, and ``'invalid'`` otherwise."""
    return (
        when(name_time(filename).isNull(), "invalid")
        .when(filename.contains(":"), "colon")
        .otherwise("dash")
    )


def name_time(filename: Column) -> Column:
    """Parse the observation timestamp from a file name in either format, or return null if the name is invalid."""
    return when(
        filename.rlike(f"{_DASH_NAME}|{_COLON_NAME}"), _parse_timestamp_prefix(filename)
    )


def prefix_time(filename: Column) -> Column:
    """Parse the first 19 characters of a file name as yyyy-MM-ddTHH-mm-ss, or return null if parsing fails."""
    return when(filename.rlike(_DASH_PREFIX), _parse_timestamp_prefix(filename))


def require_timestamp(ts: Column, filename: Column) -> Column:
    """Return ``ts``. If it is null, fail the query with an error that includes the file name."""
    message = concat(
        lit("Invalid snapshot file name: "), coalesce(filename, lit("<null>"))
    )
    return coalesce(ts, raise_error(message))


def _parse_timestamp_prefix(filename: Column) -> Column:
    time_of_day = translate(substring(filename, 12, 8), "-", ":")
    return concat(substring(filename, 1, 11), time_of_day, lit("Z")).try_cast(
        "timestamp"
    )


def given_cutoff(text: Column) -> Column:
    """Parse a cutoff parameter as a timestamp, or return null if it is not a date with an optional time.

    Seconds may be omitted even before a fraction (``2025-04-20T00:00.000``). A plain cast rejects
    that format and accepts a bare year, so the string is normalized to a full timestamp before casting.
    """

    def extract_group(group: int, default: str = "") -> Column:
        return coalesce(
            nullif(regexp_extract(text, _CUTOFF, group), lit("")), lit(default)
        )

    normalized = concat(
        extract_group(1),
        lit("T"),
        extract_group(2, "00:00"),
        extract_group(3, ":00"),
        extract_group(4),
        extract_group(5, "Z"),
    )
    return when(text.rlike(_CUTOFF), normalized.try_cast("timestamp"))


def default_cutoff(now: datetime | None) -> datetime:
    """Return the fallback training cutoff for models without a valid one."""
    return as_utc(now) - DEFAULT_HOLD_OUT


def parse_boolean_flag(text: Column) -> Column:
    """Check whether a string flag equals ``true``, ignoring case. The result is never null."""
    return lower(text).eqNullSafe("true")


def district(station_name: Column) -> Column:
    """Extract the district number from the first two characters of a station name, or return null if there is none."""
    prefix = substring(station_name, 1, 2)
    # Fast path: most names start with two digits and can skip the regex.
    is_two_digits = prefix.between("00", "99") & substring(station_name, 2, 1).between(
        "0", "9"
    )
    regex_match = nullif(
        regexp_extract(prefix, r"(?U)\A\s*([+-]?[0-9]+)\s*\z", 1), lit("")
    )
    return when(is_two_digits, prefix).otherwise(regex_match).cast("int")
