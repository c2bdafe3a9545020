"""Anomaly alerts for readings that deviate from the prediction of their station's Champion model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct

from dockcast.functions.calendar import Holidays
from dockcast.functions.clock import floor_time
from dockcast.models.scoring import MODEL_COLUMNS, with_predictions
from dockcast.operators.series import filter_bucket_range, get_time_range
from dockcast.operators.skew import salted_join
from dockcast.sources.scratch import materialized
from dockcast.sources.table import Table
from dockcast.streaming.runner import for_each_batch


def raise_alerts(
    readings: DataFrame,
    champions: DataFrame,
    holidays: Holidays,
    alerts_table: Table,
    checkpoint: str,
    tolerance: float = 3.0,
) -> None:
    """Append an alert for each reading whose absolute prediction error exceeds ``tolerance * test_mae``.

    Alerts are deduplicated, so a redelivered reading does not raise a second one.

    Args:
        readings: The stream of readings.
        champions: Champion models, with ``station_id``, ``model_version``, ``test_mae`` and the model columns.
        holidays: The holiday calendar.
        alerts_table: The table to append to.
        checkpoint: The stream's checkpoint location.
        tolerance: The maximum allowed error, as a multiple of the Champion's ``test_mae``.
    """
    limits = champions.select(
        "station_id",
        "model_version",
        (col("test_mae") * tolerance).alias("limit"),
        *MODEL_COLUMNS
    )
    limits = limits.dropna(subset="limit")

    def append_alerts(batch_df: DataFrame, _: str) -> None:
        bucketed_df = batch_df.withColumn("bucket", floor_time("ts"))
        # Include the input partition ID in the salt so duplicates of one reading are spread across tasks.
        salt_key = struct("reading_id", spark_partition_id())
        with materialized(
            _find_candidate_buckets(batch_df, limits, holidays)
        ) as candidates_df:
            joined_df = salted_join(
                bucketed_df, candidates_df, ["station_id", "bucket"], salt_key
            )
            existing_df = filter_bucket_range(
                alerts_table.read(), *get_time_range(candidates_df, "bucket")
            )
            alerts_table.append(
                joined_df.filter(_exceeds_error_limit("bikes"))
                .distinct()
                .join(existing_df, "reading_id", "left_anti")
            )

    for_each_batch(
        readings.select("reading_id", "station_id", "ts", "bikes").dropna(),
        append_alerts,
        checkpoint,
    )


def _exceeds_error_limit(actual_column: str) -> Column:
    return F.abs(col("prediction") - col(actual_column)) > col("limit")


def _find_candidate_buckets(
    readings: DataFrame, limits: DataFrame, holidays: Holidays
) -> DataFrame:
    """Return buckets whose min or max bike count is outside the error limit, scoring each bucket only once."""
    bucket_stats_df = readings.groupBy("station_id", floor_time("ts").alias("ts")).agg(
        F.min("bikes").alias("fewest"), F.max("bikes").alias("most")
    )
    return (
        with_predictions(bucket_stats_df, limits, holidays)
        .filter(_exceeds_error_limit("fewest") | _exceeds_error_limit("most"))
        .select(
            "station_id",
            col("ts").alias("bucket"),
            "prediction",
            "limit",
            "model_version",
        )
    )
