"""Calendar features used by the forecast models.

Timestamps with the same five feature values form a *calendar cell*. A model predicts one value per
cell, and 10-minute timestamps map to at most 24,192 cells regardless of history length, so training
and scoring operate on cells.
"""

from collections.abc import Collection
from datetime import date
from math import prod

from pyspark.sql import Column
from pyspark.sql.functions import lit, month, when

from dockcast.functions.clock import (
    is_on_dates,
    utc_date,
    utc_hour,
    utc_minute,
    utc_weekday,
)

Holidays = Collection[date]

# Feature names in model input order, mapped to their exclusive upper bounds.
FEATURE_LIMITS = {
    "hour": 24,
    "minute": 60,
    "day_of_week": 7,
    "month": 13,
    "is_holiday": 2,
}
FEATURES = tuple(FEATURE_LIMITS)
# Cell ID increment between consecutive minutes of the same day.
CELL_STRIDE_PER_MINUTE = prod(
    FEATURE_LIMITS[name] for name in ("day_of_week", "month", "is_holiday")
)
SATURDAY = 5


def calendar_features(ts: str, holidays: Holidays) -> dict[str, Column]:
    """Return the five calendar features of a timestamp, keyed by name for use with ``withColumns``."""
    return {
        "hour": utc_hour(ts),
        "minute": utc_minute(ts),
        "day_of_week": utc_weekday(ts),
        "month": month(utc_date(ts)),
        "is_holiday": is_on_dates(ts, holidays).cast("int"),
    }


def calendar_cell(ts: str, holidays: Holidays) -> Column:
    """Encode the five calendar features as one mixed-radix integer, with ``FEATURE_LIMITS`` as the bases."""
    cell_id = lit(0)
    for name, feature in calendar_features(ts, holidays).items():
        cell_id = cell_id * FEATURE_LIMITS[name] + feature
    return cell_id


def day_type(ts: str, holidays: Holidays) -> Column:
    """Classify a timestamp as ``'holiday'``, ``'weekend'`` or ``'workday'``, in that order of precedence."""
    return (
        when(is_on_dates(ts, holidays), "holiday")
        .when(utc_weekday(ts) >= SATURDAY, "weekend")
        .otherwise("workday")
    )
