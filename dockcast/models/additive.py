"""Additive boosting with one effect per calendar feature, updated cyclically.

Unlike tree models, it has no split selection, so its errors are exactly reproducible.
"""

from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dockcast.functions.calendar import Holidays
from dockcast.models.forest import cell_features
from dockcast.models.histograms import StationHistogram, cell_histograms
from dockcast.models.tasks import apply_per_station
from dockcast.operators.splits import is_training


def learning_curves(
    observations: DataFrame,
    holidays: Holidays,
    cutoff: datetime,
    n_passes: int = 10,
    learning_rate: float = 0.3,
) -> DataFrame:
    """Return each station's training and test MAE after every boosting pass, indexed by ``round_number``.

    Predictions start at the training mean. Each pass iterates over the features in order and updates the
    predictions for each feature value by ``learning_rate`` times that value's mean training residual.
    """

    def fit_station(station_rows: pa.Table) -> Iterator[dict]:
        histogram = StationHistogram(station_rows)
        weights = histogram.count * histogram.training.astype(float)
        if not weights.any():
            return
        residuals = histogram.bikes - np.average(histogram.bikes, weights=weights)
        features = cell_features(histogram.cell)
        value_counts = [np.bincount(values, weights).clip(1) for values in features]
        for round_number in range(1, n_passes + 1):
            for values, counts in zip(features, value_counts, strict=True):
                residuals -= (
                    learning_rate * np.bincount(values, residuals * weights) / counts
                )[values]
            yield {
                "round_number": round_number,
                "train_mae": histogram.mae(residuals, histogram.training),
                "test_mae": histogram.mae(residuals, ~histogram.training),
            }

    histograms = cell_histograms(observations, holidays, is_training(cutoff))
    return apply_per_station(
        histograms, fit_station, "round_number int, train_mae double, test_mae double"
    )
