"""Per-station forecasts from a trend and daily and weekly seasonality, with a prediction interval.

The model is a ridge regression on a linear trend and Fourier terms. It is stored as its
coefficients, so forecasting needs no history.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    get,
    lit,
    posexplode,
    unix_seconds,
)

from dockcast.functions.clock import (
    BUCKET,
    BUCKETS_PER_DAY,
    DAY,
    WEEK,
    grid_bounds,
    grid_times,
)
from dockcast.models.tasks import apply_per_station

# The Unix epoch was a Thursday, so day offsets 2 and 3 are Saturday and Sunday.
_WEEKEND_DAYS = (2, 3)
_TREND_PENALTY_PER_ROW = 0.5
_SEASONALITY_PENALTY = 10.0


@dataclass(frozen=True)
class SeasonalSettings:
    """Hyperparameters for fitting a seasonal model. They are saved with the model.

    Args:
        daily_order: Fourier order (number of sine and cosine pairs) of the daily seasonality.
        weekly_order: Fourier order of the weekly seasonality.
        interval_width: Target coverage of the prediction interval.
        clipped_share: Fraction of a station's counts to winsorize in each tail before fitting, to limit the
            effect of sensor glitches such as 255. Set to 0 to disable clipping.
    """

    daily_order: int = 4
    weekly_order: int = 3
    interval_width: float = 0.8
    clipped_share: float = 0.005


DEFAULT_SETTINGS = SeasonalSettings()


def _build_design_matrix(
    seconds: np.ndarray, origin: int, daily_order: int, weekly_order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the design matrix and the minimum history, in seconds, required to fit each regressor."""

    def build_fourier_terms(period: int, order: int) -> np.ndarray:
        angles = np.outer(seconds % period, np.arange(1, order + 1)) * (
            2 * np.pi / period
        )
        return np.hstack([np.sin(angles), np.cos(angles)])

    daily_terms = build_fourier_terms(DAY, daily_order)
    is_weekend = np.isin(seconds % WEEK // DAY, _WEEKEND_DAYS)[:, None]
    blocks = [
        (np.ones((len(seconds), 1)), 0),
        ((seconds - origin)[:, None] / WEEK, WEEK),
        (daily_terms, DAY),
        (
            np.hstack(
                [
                    build_fourier_terms(WEEK, weekly_order),
                    is_weekend,
                    is_weekend * daily_terms,
                ]
            ),
            2 * WEEK,
        ),
    ]
    min_history = np.concatenate(
        [np.full(block.shape[1], min_seconds) for block, min_seconds in blocks]
    )
    return np.hstack([block for block, _ in blocks]), min_history


def fit_seasonal(
    history: DataFrame, settings: SeasonalSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit one model per station with at least two observations, returning its settings, coefficients and interval.

    Terms that require more history than the station has get a coefficient of 0.
    """
    tail_probability = (1 - settings.interval_width) / 2

    def fit(group: pa.Table) -> Iterator[dict]:
        group = group.sort_by("seconds")
        seconds = group["seconds"].to_numpy()
        bikes = group["bikes"].to_numpy()
        features, min_history = _build_design_matrix(
            seconds, seconds[-1], settings.daily_order, settings.weekly_order
        )
        features = features * (min_history <= seconds[-1] - seconds[0])
        penalties = np.full(len(min_history), _SEASONALITY_PENALTY)
        penalties[:2] = 0, _TREND_PENALTY_PER_ROW * len(bikes)
        clipped = bikes.clip(
            *np.quantile(bikes, (settings.clipped_share, 1 - settings.clipped_share))
        )
        coefficients = np.linalg.solve(
            features.T @ features + np.diag(penalties), features.T @ clipped
        )
        lower_offset, upper_offset = np.quantile(
            bikes - features @ coefficients, (tail_probability, 1 - tail_probability)
        )
        yield {
            "n_observations": len(bikes),
            "origin_seconds": seconds[-1],
            "coefficients": coefficients,
            "lower_offset": min(lower_offset, 0.0),
            "upper_offset": max(upper_offset, 0.0),
        }

    schema = (
        "n_observations bigint, origin_seconds bigint, coefficients array<double>, "
        "lower_offset double, upper_offset double"
    )
    series = history.select(
        "station_id", unix_seconds("ts").alias("seconds"), col("bikes").cast("double")
    )
    models = apply_per_station(series, fit, schema).filter(col("n_observations") >= 2)
    return models.withColumns(
        {name: lit(value) for name, value in asdict(settings).items()}
    )


def forecast_seasonal(models: DataFrame, start: datetime) -> DataFrame:
    """Predict ``yhat`` and its interval for each model and timestamp ``ds`` of the 24-hour grid from ``start``."""
    seconds = int(grid_bounds(start)[0].timestamp()) + BUCKET * np.arange(
        BUCKETS_PER_DAY
    )

    @arrow_udf("array<double>")
    def score_grid(coefficients: pa.Array, design_params: pa.Array) -> pa.Array:
        model_params = zip(
            coefficients.to_pylist(), design_params.to_pylist(), strict=True
        )
        return pa.array(
            [
                _build_design_matrix(seconds, *params)[0] @ weights
                for weights, params in model_params
            ],
            pa.list_(pa.float64()),
        )

    predictions = score_grid(
        "coefficients", array("origin_seconds", "daily_order", "weekly_order")
    )
    yhat = col("yhat")
    return models.select("*", posexplode(predictions).alias("step", "yhat")).select(
        "station_id",
        get(grid_times(start), "step").alias("ds"),
        yhat.cast("float"),
        (yhat + col("lower_offset")).cast("float").alias("yhat_lower"),
        (yhat + col("upper_offset")).cast("float").alias("yhat_upper"),
    )
