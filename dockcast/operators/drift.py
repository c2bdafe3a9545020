"""Distribution drift metrics for actual and predicted bike counts."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count_if,
    date_add,
    inline,
    lead,
    lit,
    log,
    struct,
    try_divide,
    when,
    zip_with,
)

from dockcast.functions.clock import utc_date, week_start
from dockcast.operators.quality import scoring_day

# Inclusive upper bounds of the population stability index (PSI) bins; a final overflow bin holds larger values.
PSI_BINS = (0, 2, 5, 10, 20)
_BIN_SMOOTHING = 0.5


def compute_period_drift(
    counts: DataFrame, keys: Sequence[str], period: str, next_period: Column
) -> DataFrame:
    """Compare each period's distribution with that of the previous period.

    Args:
        counts: A histogram with ``keys``, ``period``, ``value``, the row count ``n`` and the value sum ``total``.
        keys: The grouping columns that identify a distribution.
        period: The name of the period column.
        next_period: An expression for the period after each row's period.

    Returns:
        ``n``, ``n_before``, ``mean_shift``, ``ks_distance`` and ``wasserstein_distance`` per group
        and period, where both periods have rows.
    """

    def tag_period(comparison_period: Column, is_current: bool) -> Column:
        return struct(
            comparison_period.alias(period), lit(is_current).alias("is_current")
        )

    def sum_for_period(column: str, is_current: bool) -> Column:
        return F.sum(when(col("is_current") == is_current, col(column)).otherwise(0))

    period_tags = inline(
        array(tag_period(col(period), True), tag_period(next_period, False))
    )
    cumulative_window = Window.partitionBy(*keys, period).orderBy("value")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n = sum_for_period("n", True)
    n_before = sum_for_period("n", False)
    # The default range frame includes all rows with an equal value, so ties get the same CDF value.
    current_cdf, previous_cdf = (
        try_divide(count.over(cumulative_window), count.over(full_window))
        for count in (n, n_before)
    )
    return (
        counts.select(*keys, "value", "n", "total", period_tags)
        .withColumns(
            {
                "gap": F.abs(current_cdf - previous_cdf),
                "width": lead("value").over(cumulative_window) - col("value"),
            }
        )
        .filter(col("gap").isNotNull())
        .groupBy(*keys, period)
        .agg(
            n.alias("n"),
            n_before.alias("n_before"),
            (
                sum_for_period("total", True) / n
                - sum_for_period("total", False) / n_before
            ).alias("mean_shift"),
            F.max("gap").alias("ks_distance"),
            coalesce(F.sum(col("gap") * col("width")), lit(0.0)).alias(
                "wasserstein_distance"
            ),
        )
    )


def compute_daily_station_drift(scored_observations: DataFrame) -> DataFrame:
    """Compute the drift in each station's actual and predicted counts between consecutive scoring days."""
    counts = (
        scored_observations.select(
            "station_id", scoring_day(), col("bikes").cast("double"), "prediction"
        )
        .unpivot(["station_id", "day"], ["bikes", "prediction"], "column_name", "value")
        .groupBy("station_id", "day", "column_name", "value")
        .agg(F.count("*").alias("n"), F.sum("value").alias("total"))
    )
    drift = compute_period_drift(
        counts, ["station_id", "column_name"], "day", date_add("day", 1)
    )
    return drift.select(
        "station_id",
        "day",
        "column_name",
        "n",
        "n_before",
        "mean_shift",
        "ks_distance",
        "wasserstein_distance",
    )


def compute_weekly_psi(observations: DataFrame, cutoff: datetime) -> DataFrame:
    """Compute each station's weekly PSI after ``cutoff``, using its observations up to ``cutoff`` as the baseline."""
    bins = range(len(PSI_BINS) + 1)
    bin_index = sum(
        (col("bikes") > upper_bound).cast("int") for upper_bound in PSI_BINS
    )
    smoothed_count = F.count("*") + _BIN_SMOOTHING * len(bins)
    bin_shares = array(
        *(
            (count_if(bin_index == index) + _BIN_SMOOTHING) / smoothed_count
            for index in bins
        )
    )

    is_baseline = col("week_start").isNull()
    baseline = F.max(when(is_baseline, struct("n", "shares"))).over(
        Window.partitionBy("station_id")
    )
    psi_terms = zip_with(
        "shares",
        "baseline.shares",
        lambda actual, expected: (actual - expected) * log(actual / expected),
    )
    week = when(col("ts") > lit(cutoff), week_start(utc_date("ts")))
    return (
        observations.groupBy("station_id", week.alias("week_start"))
        .agg(F.count("*").alias("n"), bin_shares.alias("shares"))
        .withColumn("baseline", baseline)
        .filter(~is_baseline & col("baseline").isNotNull())
        .select(
            "station_id",
            "week_start",
            col("baseline.n").alias("n_baseline"),
            col("n").alias("n_week"),
            aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term).alias(
                "stability_index"
            ),
        )
    )
