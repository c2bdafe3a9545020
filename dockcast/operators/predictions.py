"""Build the scoring grid and merge scored batches into the predictions table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, struct

from dockcast.functions.calendar import Holidays, calendar_features
from dockcast.functions.clock import grid_times

PREDICTION_KEY = ["station_id", "ts"]
PREDICTION_COLUMNS = [*PREDICTION_KEY, "bikes", "model_version", "prediction_date"]


def build_scoring_grid(
    stations: DataFrame, now: datetime, holidays: Holidays
) -> DataFrame:
    """Build a row with calendar features for each ``station_id`` and 10-minute step in the next 24 hours."""
    grid = stations.select("station_id", explode(grid_times(now)).alias("ts"))
    return grid.withColumns(calendar_features("ts", holidays))


def find_ambiguous_batches(batches: DataFrame) -> DataFrame:
    """Return batches that cannot be merged, with counts of keys that contain nulls or have conflicting values."""
    has_null_key = col("station_id").isNull() | col("ts").isNull()
    value = struct("bikes", "model_version", "prediction_date")
    return (
        batches.groupBy("batch_id", *PREDICTION_KEY)
        .agg((F.min(value) != F.max(value)).alias("conflicting"))
        .filter(has_null_key | col("conflicting"))
        .groupBy("batch_id")
        .agg(
            count_if(has_null_key).alias("n_incomplete_keys"),
            count_if(~has_null_key).alias("n_conflicting_keys"),
        )
    )


def _deduplicate_by_max(df: DataFrame, *order_by: str) -> DataFrame:
    """Keep the row with the highest ``order_by`` values for each prediction key. Nulls sort lowest."""
    return (
        df.groupBy(PREDICTION_KEY)
        .agg(F.max(struct(*order_by)).alias("winner"))
        .select(*PREDICTION_KEY, "winner.*")
    )


def deduplicate_by_latest_batch(batches: DataFrame) -> DataFrame:
    """Keep the row with the highest ``batch_id`` for each key, equivalent to upserting the batches in order."""
    return _deduplicate_by_max(
        batches, "batch_id", "bikes", "model_version", "prediction_date"
    )


def freshest(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Merge stored and incoming rows, keeping the latest scoring run for each key regardless of arrival order."""
    return _deduplicate_by_max(
        stored.unionByName(arrived),
        "prediction_date",
        "batch_id",
        "bikes",
        "model_version",
    )
