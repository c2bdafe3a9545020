"""Score and evaluate models stored in the ``base_score`` and ``trees`` columns of a DataFrame.

There are as many models as stations, so they are never broadcast or joined onto the rows they
score. Models and series are cogrouped by station, and each model is scored once per calendar
cell. A corrupt model produces null predictions instead of failing the job.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, get, lit, posexplode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from dockcast.functions.calendar import CELL_STRIDE_PER_MINUTE, Holidays, calendar_cell
from dockcast.functions.clock import BUCKET, DAY, MINUTE, grid_times
from dockcast.models.forest import cell_features, decode_forests, walk_trees
from dockcast.models.histograms import StationHistogram, cell_histograms
from dockcast.session import get_task_count

MODEL_COLUMNS = ["base_score", "trees"]


def _apply_cogrouped(
    models: DataFrame,
    df: DataFrame,
    func: Callable[[pa.Table, pa.Table], Sequence],
    fields: Sequence[StructField],
) -> DataFrame:
    """Apply ``func`` to each station's models and rows. It must return one column per field."""
    schema = StructType(list(fields)).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_group(station_models: pa.Table, station_rows: pa.Table) -> pa.Table:
        # Input timestamps are labelled with the session time zone; the schema relabels them as UTC.
        return pa.table(func(station_models, station_rows), schema=arrow_schema)

    return (
        models.groupBy("station_id")
        .cogroup(df.groupBy("station_id"))
        .applyInArrow(process_group, schema)
    )


def with_predictions(
    series: DataFrame, models: DataFrame, holidays: Holidays
) -> DataFrame:
    """Add ``prediction`` and the model's metadata columns to each row, dropping stations without a model.

    Args:
        series: Bucketed rows with ``station_id`` and a non-null ``ts``.
        models: At most one row per ``station_id``.
        holidays: The dates that count as holidays.
    """
    series_columns = series.columns
    metadata_fields = [
        field
        for field in models.schema
        if field.name not in ("station_id", *MODEL_COLUMNS)
    ]
    metadata_columns = [field.name for field in metadata_fields]

    def score(model: pa.Table, rows: pa.Table) -> list[pa.Array]:
        rows = rows if len(model) else rows[:0]
        cells, cell_indices = np.unique(rows["cell"].to_numpy(), return_inverse=True)
        forests = decode_forests(*model.select(MODEL_COLUMNS))
        predictions = (
            walk_trees(forests[0], cell_features(cells))[cell_indices]
            if forests
            else np.empty(0)
        )
        metadata = model.select(metadata_columns).take(np.zeros(len(rows), dtype=int))
        return [
            *rows.select(series_columns),
            *metadata,
            pa.array(predictions, mask=np.isnan(predictions)),
        ]

    fields = [*series.schema, *metadata_fields, StructField("prediction", DoubleType())]
    return _apply_cogrouped(
        models, series.withColumn("cell", calendar_cell("ts", holidays)), score, fields
    )


def evaluate_models(
    models: DataFrame, observations: DataFrame, holidays: Holidays
) -> DataFrame:
    """Evaluate each model on its station's observations. A station may have several models.

    Returns:
        The metadata columns of ``models``, plus ``n_rows`` (observation count), ``n_scored``
        (observations with a prediction) and ``mae`` over the scored observations.
    """
    metadata_schema = models.drop(*MODEL_COLUMNS).schema
    metrics_schema = StructType.fromDDL("n_rows bigint, n_scored bigint, mae double")

    def evaluate(station_models: pa.Table, rows: pa.Table) -> list[pa.Array | list]:
        histogram = StationHistogram(rows)
        model_residuals = [
            histogram.residuals(forest)
            for forest in decode_forests(*station_models.select(MODEL_COLUMNS))
        ]
        return [
            *station_models.select(metadata_schema.names),
            [histogram.count.sum()] * len(station_models),
            [histogram.size(~np.isnan(residuals)) for residuals in model_residuals],
            [
                histogram.mae(residuals, ~np.isnan(residuals))
                for residuals in model_residuals
            ],
        ]

    return _apply_cogrouped(
        models,
        cell_histograms(observations, holidays, lit(False)),
        evaluate,
        [*metadata_schema, *metrics_schema],
    )


def get_distinct_calendar_cells(series: DataFrame, holidays: Holidays) -> list[int]:
    """Return the sorted distinct calendar cells of a 10-minute series (at most 24,192)."""
    cells = series.select(calendar_cell("ts", holidays)).distinct()
    return sorted(row[0] for row in cells.collect())


def with_can_predict(models: DataFrame, cells: Sequence[int]) -> DataFrame:
    """Add ``can_predict``: whether the model is stored and has a finite prediction for all ``cells``."""
    features = cell_features(np.array(cells, dtype=int))

    @arrow_udf("boolean")
    def has_finite_predictions(base_scores: pa.Array, trees: pa.Array) -> pa.Array:
        forecasts = (
            walk_trees(forest, features)
            for forest in decode_forests(base_scores, trees)
        )
        return pa.array(
            [np.isfinite(forecast).all() for forecast in forecasts], pa.bool_()
        )

    is_stored = col("base_score").isNotNull() & col("trees").isNotNull()
    return _repartition_models(models).withColumn(
        "can_predict", is_stored & has_finite_predictions(*MODEL_COLUMNS)
    )


def forecast_next_day(
    models: DataFrame, now: datetime, holidays: Holidays
) -> DataFrame:
    """Predict ``bikes`` for each model and each timestamp ``ts`` of the 24-hour grid from ``now``.

    A model that fails at any timestamp produces no rows.
    """
    grid = (
        models.sparkSession.tvf.explode(grid_times(now))
        .toDF("ts")
        .select(calendar_cell("ts", holidays))
    )
    features = cell_features(np.array([row[0] for row in grid.collect()]))

    @arrow_udf("array<double>")
    def score_grid(base_scores: pa.Array, trees: pa.Array) -> pa.Array:
        forecasts = (
            walk_trees(forest, features)
            for forest in decode_forests(base_scores, trees)
        )
        return pa.array(
            [None if np.isnan(forecast).any() else forecast for forecast in forecasts],
            pa.list_(pa.float64()),
        )

    metadata_columns = [name for name in models.columns if name not in MODEL_COLUMNS]
    scored = models.select(
        *metadata_columns, posexplode(score_grid(*MODEL_COLUMNS)).alias("step", "bikes")
    )
    return scored.select(
        *metadata_columns, get(grid_times(now), "step").alias("ts"), "bikes"
    )


def with_day_forecasts(models: DataFrame, holidays: Holidays) -> DataFrame:
    """Replace the model columns with ``forecast``, the 144 predictions for the UTC day starting at ``day_start``.

    The forecast is null if the model fails at any of those timestamps.
    """
    cell_offsets = np.arange(0, DAY, BUCKET) // MINUTE * CELL_STRIDE_PER_MINUTE

    @arrow_udf("array<double>")
    def score_day(
        base_scores: pa.Array, trees: pa.Array, day_start_cells: pa.Array
    ) -> pa.Array:
        cells = day_start_cells.to_pylist()
        features_by_cell = {
            cell: cell_features(cell + cell_offsets) for cell in set(cells)
        }
        forecasts = map(
            walk_trees,
            decode_forests(base_scores, trees),
            map(features_by_cell.get, cells),
        )
        return pa.array(
            [None if np.isnan(forecast).any() else forecast for forecast in forecasts],
            pa.list_(pa.float64()),
        )

    return models.withColumn(
        "forecast", score_day(*MODEL_COLUMNS, calendar_cell("day_start", holidays))
    ).drop(*MODEL_COLUMNS)


def _repartition_models(models: DataFrame) -> DataFrame:
    """Repartition to a fixed task count rather than by data size, since models are small but slow to score."""
    return models.repartition(get_task_count(models.sparkSession), "model_name")
