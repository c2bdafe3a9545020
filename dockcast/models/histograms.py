"""Per-station histograms that serve as sufficient statistics for the calendar models.

These models predict one value per calendar cell, and bike counts are small integers. The frequency of
each bike count per cell is therefore enough to fit a model and compute its absolute error exactly.
Spark aggregates the time series into this histogram, whose size is bounded regardless of history length.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from dockcast.functions.calendar import Holidays, calendar_cell
from dockcast.models.forest import (
    Forest,
    TreeSettings,
    cell_features,
    grow_trees,
    walk_trees,
)
from dockcast.sources.files import estimate_in_memory_task_count


def cell_histograms(
    observations: DataFrame, holidays: Holidays, is_training: Column
) -> DataFrame:
    """Return the ``count`` of observations per ``station_id``, ``training`` flag, calendar ``cell`` and ``bikes``.

    The result stays partitioned by station, so per-station tasks need no further shuffle. A short history
    has about as many histogram rows as observations, so partitions are sized for the unaggregated input.
    """
    cell = calendar_cell("ts", holidays).alias("cell")
    examples = observations.select(
        "station_id", is_training.alias("training"), cell, "bikes"
    )
    return (
        examples.repartition(estimate_in_memory_task_count(examples), "station_id")
        .groupBy(examples.columns)
        .count()
    )


class StationHistogram:
    """Executor-side view of one station's :func:`cell_histograms` rows, with one NumPy array per column."""

    def __init__(self, rows: pa.Table) -> None:
        self.training, self.bikes, self.count = (
            rows[name].to_numpy() for name in ("training", "bikes", "count")
        )
        self.cell = rows["cell"].to_numpy()
        cells, self._position = np.unique(self.cell, return_inverse=True)
        self._features = cell_features(cells)

    def training_totals(self) -> tuple[np.ndarray, ...]:
        """Return the cell, observation count and sum of bikes for each training row."""
        cell, count, bikes = (
            values[self.training] for values in (self.cell, self.count, self.bikes)
        )
        return cell, count, count * bikes.astype(float)

    def fit(self, settings: TreeSettings) -> Forest:
        """Fit boosted trees on the training set, which must not be empty."""
        return grow_trees(*self.training_totals(), settings)

    def residuals(self, forest: Forest) -> np.ndarray:
        """Return each row's bike count minus the model's prediction, or NaN where there is no prediction."""
        return self.bikes - walk_trees(forest, self._features)[self._position]

    def size(self, mask: np.ndarray) -> int:
        """Return the number of observations in the rows selected by ``mask``."""
        return int(self.count[mask].sum())

    def mae(self, residuals: np.ndarray, mask: np.ndarray) -> float | None:
        """Return the mean absolute error of the observations selected by ``mask``, or None if there are none."""
        n_observations = self.size(mask)
        # Sort first so the floating-point sum does not depend on row order.
        return (
            np.sort(np.abs(residuals * self.count)[mask]).sum() / n_observations
            if n_observations
            else None
        )
