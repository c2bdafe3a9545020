"""Column profiles and drift metrics for the monitoring table across all stations."""

from collections.abc import Iterator, Mapping
from functools import lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    date_add,
    explode,
    get,
    greatest,
    inline,
    lead,
    lit,
    monotonically_increasing_id,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from dockcast.functions.calendar import SATURDAY
from dockcast.functions.clock import (
    HOUR,
    seconds_between,
    utc_hour,
    utc_weekday,
    week_start,
)
from dockcast.operators.quality import explode_slices, scoring_day
from dockcast.sources.files import limit_task_size
from dockcast.sources.scratch import materialize

# Columns that identify a monitored distribution. A null model_version denotes the rollup over all versions.
SEGMENT_KEY = [
    "granularity",
    "model_version",
    "slice_key",
    "slice_value",
    "column_name",
]
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
DRIFT_COLUMNS = ["n_before", "mean_shift", "ks_distance", "wasserstein_distance"]

_DAY_PARTS = ["night", "morning", "afternoon", "evening"]
_WINDOW_DAYS = {"day": 1, "week": 7}
_ROWS_PER_CHUNK = 500_000
# Values sampled per chunk to choose range boundaries, which affect only load balancing, not the results.
_SAMPLES_PER_CHUNK = 30
_PART_COUNT_COLUMNS = ["part", "n_rows", "n_zero"]
_PART_METRIC_COLUMNS = [
    "min_value",
    "max_value",
    "total",
    "squares",
    "total_before",
    *QUARTILES,
    "widest_gap",
    "area",
]
_PART_STATS_SCHEMA = pa.schema(
    dict.fromkeys(_PART_COUNT_COLUMNS, pa.int64())
    | dict.fromkeys(_PART_METRIC_COLUMNS, pa.float64())
)


def _filter_scored_rows(monitoring: DataFrame) -> DataFrame:
    return monitoring.where(col("prediction_date").isNotNull())


def compute_daily_profile(monitoring: DataFrame) -> DataFrame:
    """Compute exact summary statistics of the actual and predicted counts per scoring day."""
    value = col("value")
    return (
        _filter_scored_rows(monitoring)
        .select(scoring_day(), col("bikes").cast("double"), "prediction")
        .unpivot("day", ["bikes", "prediction"], "column_name", "value")
        .groupBy("day", "column_name")
        .agg(
            count("*").alias("n_rows"),
            count_if(value.isNull()).alias("n_null"),
            count_if(value == 0).alias("n_zero"),
            count_distinct(value).alias("n_distinct"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
            stddev_samp(value).alias("stddev_value"),
        )
    )


def compute_daily_histograms(
    monitoring: DataFrame, slices: Mapping[str, Column] | None = None
) -> DataFrame:
    """Compute exact value counts for each measure by day, model version and slice combination.

    The measures are the actual count, the prediction, the error and the lead time in hours. The
    default slices are time of day, a weekend flag and an empty-station flag.
    """
    if slices is None:
        slices = {
            "day_part": get(
                lit(_DAY_PARTS), (utc_hour("ts") * len(_DAY_PARTS) / 24).cast("int")
            ),
            "weekend": utc_weekday("ts") >= SATURDAY,
            "empty": col("bikes") == 0,
        }
    measures = {
        "bikes": col("bikes").cast("double"),
        "prediction": col("prediction"),
        "error": col("prediction") - col("bikes"),
        "lead_hours": seconds_between("prediction_date", "ts") / HOUR,
    }
    grain = ["day", "model_version", *slices]
    return (
        _filter_scored_rows(monitoring)
        .withColumns({"day": scoring_day(), **slices, **measures})
        .unpivot(grain, list(measures), "column_name", "value")
        .groupBy(*grain, "column_name", "value")
        .agg(count("*").alias("n"))
    )


def compute_segment_statistics(
    histograms: DataFrame, rows_per_chunk: int = _ROWS_PER_CHUNK
) -> DataFrame:
    """Compute exact daily and weekly profiles per model version and slice, with drift from the previous window.

    The ``DRIFT_COLUMNS`` are null unless both windows have non-null values. A window can have as many
    distinct values as rows, so values are range-partitioned into chunks. Each cumulative sum covers one
    *part* (a segment's rows within one chunk) and is offset by the totals of the preceding parts.
    A histogram row belongs to dozens of segments but is shuffled only once, to its chunk.
    ``histograms`` is read several times, so materialize it first.
    """
    n_rows = histograms.count()
    n_chunks = max(
        histograms.sparkSession.sparkContext.defaultParallelism,
        ceil(n_rows / rows_per_chunk),
    )
    chunks = histograms.withColumn(
        "chunk", _chunk_number(histograms, n_chunks / max(n_rows, 1))
    )
    with limit_task_size(histograms):
        parts = materialize(_build_parts(chunks))

    n_values = F.max("size")
    n_values_before = F.max("size_before")
    mean = try_divide(F.sum("total"), n_values)
    squared_deviations = greatest(F.sum("squares") - mean * F.sum("total"), lit(0.0))
    mean_shift = mean - try_divide(F.sum("total_before"), n_values_before)
    drift = [
        n_values_before,
        mean_shift,
        F.max("widest_gap"),
        coalesce(F.sum("area"), lit(0.0)),
    ]
    both_have_values = (n_values > 0) & (n_values_before > 0)
    return (
        parts.join(_aggregate_part_stats(chunks, parts, n_chunks), "part")
        .groupBy("segment")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            (F.sum("n_rows") - n_values).alias("n_null"),
            F.sum("n_zero").alias("n_zero"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            mean.alias("mean_value"),
            when(n_values > 1, sqrt(squared_deviations / (n_values - 1))).alias(
                "stddev_value"
            ),
            *(F.min(name).alias(name) for name in QUARTILES),
            *(
                when(both_have_values, metric).alias(name)
                for name, metric in zip(DRIFT_COLUMNS, drift, strict=True)
            ),
        )
        .where(col("n_rows") > 0)
        .select("segment.*", "*")
        .drop("segment")
    )


def _chunk_number(histograms: DataFrame, chunks_per_row: float) -> Column:
    """Return a chunk ID that range-partitions each measure's values. IDs increase with value, nulls first."""
    fraction = min(1.0, _SAMPLES_PER_CHUNK * chunks_per_row)
    sample = (
        histograms.select("column_name", "value")
        .sample(fraction, seed=0)
        .dropna()
        .toArrow()
    )
    groups = sample.group_by("column_name").aggregate([("value", "list")]).to_pylist()
    bounds = {
        row["column_name"]: np.sort(row["value_list"])[
            _SAMPLES_PER_CHUNK // 2 :: _SAMPLES_PER_CHUNK
        ]
        for row in groups
    }

    @arrow_udf("int")
    def assign_chunk_ids(names: pa.Array, values: pa.Array) -> pa.Array:
        chunk_ids = np.zeros(len(values), np.int32)
        offset = 1
        values = values.fill_null(-np.inf).to_numpy()
        for name, measure_bounds in bounds.items():
            mask = _equality_mask(names, name)
            chunk_ids[mask] = offset + measure_bounds.searchsorted(values[mask])
            offset += len(measure_bounds) + 1
        return pa.array(chunk_ids)

    return assign_chunk_ids("column_name", "value")


def _equality_mask(
    values: pa.Array | pa.ChunkedArray, target: str | None
) -> np.ndarray:
    matches = (
        values.is_null()
        if target is None
        else pc.equal(values, target).fill_null(False)
    )
    return matches.to_numpy(zero_copy_only=False)


def _build_parts(chunks: DataFrame) -> DataFrame:
    """Assign part IDs and add, for both windows, the segment ``size`` and the count in preceding parts (``below``)."""
    preaggregated = chunks.groupBy(chunks.drop("value", "n").columns).agg(
        F.min("value").alias("value"), _count_non_null("n").alias("n")
    )
    aggs = [
        F.min("value").alias("least"),
        F.sum("n").alias("own"),
        F.sum("n_before").alias("own_before"),
    ]
    window = Window.partitionBy("segment")
    running_window = Window.partitionBy("segment").orderBy("chunk")
    columns = [
        monotonically_increasing_id().alias("part"),
        lead("least").over(running_window).alias("next_least"),
    ]
    for suffix in ("", "_before"):
        n = col(f"own{suffix}")
        columns += [
            (F.sum(n).over(running_window) - n).alias(f"below{suffix}"),
            F.sum(n).over(window).alias(f"size{suffix}"),
        ]
    return (
        _explode_segments(preaggregated)
        .groupBy("segment", "chunk")
        .agg(*aggs)
        .select("segment", "chunk", *columns)
    )


def _aggregate_part_stats(
    chunks: DataFrame, parts: DataFrame, n_partitions: int
) -> DataFrame:
    """Compute each part's sums, min/max, candidate quartiles and CDF differences from the previous window."""

    def compute_stats(counts: pa.Table, chunk_parts: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(_compute_chunk_stats(counts, chunk_parts)), _PART_STATS_SCHEMA
        )

    labelled_chunks = chunks.withColumns(
        {name: col(name).cast("string") for name in _get_slice_columns(chunks)}
    )
    cogroup_inputs = labelled_chunks, parts.select("*", "segment.*").drop("segment")
    grouped_counts, grouped_parts = (
        df.repartition(n_partitions, "chunk").groupBy("chunk") for df in cogroup_inputs
    )
    return grouped_counts.cogroup(grouped_parts).applyInArrow(
        compute_stats, from_arrow_schema(_PART_STATS_SCHEMA)
    )


def _compute_chunk_stats(counts: pa.Table, parts: pa.Table) -> Iterator[dict]:
    """Yield each part's statistics, sorting the chunk once and then filtering by version, window and slice."""
    counts = counts.sort_by("value")
    day = counts["day"].cast(pa.int32()).to_numpy()
    n = counts["n"].to_numpy()
    values = counts["value"].to_numpy()
    has_value = counts["value"].is_valid().to_numpy()

    @lru_cache(maxsize=1)
    def filter_by_version(version: str | None) -> tuple[np.ndarray, np.ndarray]:
        rows = (
            np.arange(len(day))
            if version is None
            else np.flatnonzero(_equality_mask(counts["model_version"], version))
        )
        return rows, day[rows]

    @lru_cache(maxsize=1)
    def filter_by_windows(
        version: str | None, start: int, window_days: int
    ) -> np.ndarray:
        rows, days = filter_by_version(version)
        return rows[(days >= start - window_days) & (days < start + window_days)]

    @lru_cache(maxsize=128)
    def get_slice_mask(key: str, label: str | None) -> np.ndarray:
        return (
            _equality_mask(counts[key], label)
            if key in counts.column_names
            else np.ones(len(day), bool)
        )

    parts = parts.append_column("start", parts["window_start"].cast(pa.int32()))
    for part in parts.sort_by(
        [(name, "ascending") for name in ("model_version", "granularity", "start")]
    ).to_pylist():
        rows = filter_by_windows(
            part["model_version"], part["start"], _WINDOW_DAYS[part["granularity"]]
        )
        rows = rows[get_slice_mask(part["slice_key"], part["slice_value"])[rows]]
        n_total = n[rows]
        n_current = n_total * (day[rows] >= part["start"])
        # Nulls are sorted last.
        valid = slice(np.count_nonzero(has_value[rows]))
        stats = (
            _compute_part_stats(
                part,
                values[rows[valid]],
                n_current[valid],
                (n_total - n_current)[valid],
            )
            if valid.stop
            else {}
        )
        yield {"part": part["part"], "n_rows": n_current.sum(), "n_zero": 0} | stats


def _compute_part_stats(
    part: dict, values: np.ndarray, n: np.ndarray, n_before: np.ndarray
) -> dict:
    """Compute a part's statistics from values sorted in ascending order. Duplicate values form one CDF step."""
    weighted = n * values
    current_values = values[n > 0]
    stats = {
        "n_zero": n[values == 0].sum(),
        "total": weighted.sum(),
        "squares": (weighted * values).sum(),
        "total_before": (n_before * values).sum(),
    }
    if len(current_values):
        stats |= {"min_value": current_values[0], "max_value": current_values[-1]}
    if not part["size"]:
        return stats

    step_ends = np.flatnonzero(
        np.append((values[:-1] != values[1:]) & ~np.isnan(values[:-1]), True)
    )
    step_values = values[step_ends]
    cdf = (part["below"] + n.cumsum()[step_ends]) / part["size"]
    stats |= {
        name: step_values[cdf.searchsorted(q)]
        for name, q in QUARTILES.items()
        if cdf[-1] >= q
    }
    if part["size_before"]:
        cdf_diff = np.abs(
            cdf
            - (part["below_before"] + n_before.cumsum()[step_ends])
            / part["size_before"]
        )
        widths = np.diff(
            step_values
            if part["next_least"] is None
            else np.append(step_values, part["next_least"])
        )
        stats |= {
            "widest_gap": cdf_diff.max(),
            "area": (cdf_diff[: len(widths)] * widths).sum(),
        }
    return stats


def _get_slice_columns(counts: DataFrame) -> list[str]:
    return counts.drop(
        "day", "model_version", "column_name", "value", "n", "chunk"
    ).columns


def _count_non_null(count_column: str) -> Column:
    return F.sum(when(col("value").isNotNull(), col(count_column)).otherwise(0))


def _explode_segments(counts: DataFrame) -> DataFrame:
    """Emit each count as ``n`` for every ``segment`` that contains it, and as ``n_before`` for the next window."""

    def build_entry(start: Column, n: Column, n_before: Column) -> Column:
        # Struct equality is null-safe for fields, which is required for the all-versions rollup rows.
        segment = struct(*SEGMENT_KEY, start.alias("window_start"))
        return struct(
            segment.alias("segment"), n.alias("n"), n_before.alias("n_before")
        )

    windows = create_map(lit("day"), col("day"), lit("week"), week_start("day"))
    start = col("window_start")
    n = col("n")
    zero = lit(0).cast("long")
    next_start = date_add(start, when(col("granularity") == "week", 7).otherwise(1))
    return (
        counts.select("*", explode_slices(_get_slice_columns(counts)))
        .select("*", explode(windows).alias("granularity", "window_start"))
        .withColumn(
            "model_version", explode(array_distinct(array("model_version", lit(None))))
        )
        .select(
            "chunk",
            "value",
            inline(
                array(build_entry(start, n, zero), build_entry(next_start, zero, n))
            ),
        )
    )
