"""UTC calendar arithmetic on timestamps.

Everything is computed from the epoch offset. This makes results independent of the session time
zone and is cheaper than Spark's timezone-aware field extraction.
"""

from collections.abc import Collection
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    date_sub,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    weekday,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
BUCKET = 10 * MINUTE
BUCKETS_PER_DAY = DAY // BUCKET


def floor_time(ts: Column | str, seconds: int = BUCKET) -> Column:
    """Floor a timestamp to a multiple of ``seconds``, by default to its 10-minute bucket."""
    epoch_seconds = unix_seconds(ts)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(seconds)))


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds to a timestamp, regardless of daylight saving time."""
    return timestamp_micros(unix_micros(ts) + lit(seconds).cast("long") * 1_000_000)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return unix_seconds(end) - unix_seconds(start)


def period_number(ts: Column | str, seconds: int = BUCKET) -> Column:
    """Return the number of whole periods of length ``seconds`` since the epoch."""
    return floor(unix_seconds(ts) / seconds)


def _position(ts: Column | str, unit_seconds: int, cycle_seconds: int) -> Column:
    return pmod(
        period_number(ts, unit_seconds), lit(cycle_seconds // unit_seconds)
    ).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(ts, DAY).cast("int"))


def is_on_dates(ts: str, dates: Collection[date]) -> Column:
    """Check whether the timestamp column ``ts`` falls on any of the given UTC dates."""
    if not dates:
        return lit(False)
    epoch_days = sorted((day - date(1970, 1, 1)).days for day in dates)
    # The range filter allows predicate pushdown. The IN list is SQL text because ``isin`` makes a JVM call per value.
    start, end = (
        timestamp_seconds(lit(epoch_day * DAY))
        for epoch_day in (epoch_days[0], epoch_days[-1] + 1)
    )
    matches_date = expr(
        f"int(floor(unix_seconds(`{ts}`) / {DAY})) IN ({', '.join(map(str, epoch_days))})"
    )
    return (col(ts) >= start) & (col(ts) < end) & matches_date


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return _position(ts, HOUR, DAY)


def utc_minute(ts: Column | str) -> Column:
    """Return the UTC minute of the hour, from 0 to 59."""
    return _position(ts, MINUTE, HOUR)


def utc_weekday(ts: Column | str) -> Column:
    """Return the UTC day of the week, from 0 (Monday) to 6 (Sunday)."""
    return weekday(utc_date(ts))


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing ``day``."""
    return date_sub(day, weekday(day))


def as_utc(dt: datetime | None) -> datetime:
    """Convert a datetime to UTC, treating naive values as UTC. Return the current time if ``dt`` is None."""
    if dt is None:
        return datetime.now(UTC)
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def grid_bounds(now: datetime) -> tuple[datetime, datetime]:
    """Return the first and last of the 144 ten-minute timestamps covering the 24 hours from ``now``."""
    first_ts = datetime.fromtimestamp(as_utc(now).timestamp() // BUCKET * BUCKET, UTC)
    return first_ts, first_ts + timedelta(seconds=DAY - BUCKET)


def grid_times(now: datetime) -> Column:
    """Return an array of the 144 ten-minute timestamps covering the 24 hours from ``now``."""
    first_ts, last_ts = grid_bounds(now)
    return sequence(lit(first_ts), lit(last_ts), expr(f"INTERVAL {BUCKET} SECONDS"))
