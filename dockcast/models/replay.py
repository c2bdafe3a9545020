"""Backtest the daily retraining, promotion and forecasting pipeline for every station and historical day."""

from collections.abc import Iterator
from datetime import timedelta
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_seconds

from dockcast.functions.calendar import Holidays, calendar_cell
from dockcast.functions.clock import DAY
from dockcast.functions.parsing import DEFAULT_HOLD_OUT, parse_boolean_flag
from dockcast.models.boosting import DEFAULT_SETTINGS
from dockcast.models.forest import (
    Forest,
    TreeSettings,
    cell_features,
    grow_forests,
    walk_trees,
)
from dockcast.models.tasks import map_station_partitions
from dockcast.operators.promotion import CHALLENGER_OUTCOMES, challenger_outcome
from dockcast.sources.files import estimate_task_count

_REPLAY_DAY_SCHEMA = (
    "day date, n_train bigint, test_mae double, baseline_test_mae double, outcome string, champion_day date, "
    "n_day bigint, champion_mae double, fresh_mae double, baseline_mae double"
)
_STATION_BATCH_SIZE = 24


class _DailyFit(NamedTuple):
    """One day's training result: the baseline ``mean``, the tree predictions per cell, and the test MAE of each."""

    day: int
    mean: float
    by_cell: np.ndarray
    test_mae: float
    mean_test_mae: float


def replay_policy(
    observations: DataFrame,
    configs: DataFrame,
    holidays: Holidays,
    settings: TreeSettings = DEFAULT_SETTINGS,
    hold_out: timedelta = DEFAULT_HOLD_OUT,
) -> DataFrame:
    """Simulate the nightly training and inference jobs on historical data and evaluate their forecasts.

    At each midnight, a station's trees are fitted on observations up to ``hold_out`` earlier and tested
    on the hold-out period. The promotion rules then select the Champion that forecasts the day.
    Training totals are updated incrementally and each day's trees are evaluated once per calendar
    cell, so runtime is linear in the number of days.

    The Baseline is frozen after the first day unless retraining is forced. A Challenger must beat the
    Champion's logged error, so the Champion is the best Challenger so far, or the latest one if
    promotion is forced.

    Returns:
        One row per configured station and ``day`` that has training, test and same-day observations:
        the new model's ``n_train``, ``test_mae`` and ``outcome``; ``baseline_test_mae``, which it had
        to match; ``champion_day``, when the Champion was trained; and the errors of the Champion, the
        new model and the Baseline on the day's ``n_day`` observations, as ``champion_mae``,
        ``fresh_mae`` and ``baseline_mae``.
    """
    policies = configs.select(
        "station_id",
        "force_retrain",
        parse_boolean_flag(col("force_promotion")).alias("force_promotion"),
        # Precompute the promotion outcome for both possible results of the error comparison.
        challenger_outcome(lit(0), lit(0)).alias("if_not_worse"),
        challenger_outcome(lit(1), lit(0)).alias("if_worse"),
    )
    n_tasks = estimate_task_count(observations)
    examples = observations.select(
        "station_id",
        unix_seconds("ts").alias("seconds"),
        calendar_cell("ts", holidays).alias("cell"),
        "bikes",
    ).repartition(n_tasks, "station_id")
    replay_partition = partial(
        _replay_stations, settings=settings, held_out=int(hold_out.total_seconds())
    )
    return map_station_partitions(
        examples.join(policies, "station_id"),
        replay_partition,
        _REPLAY_DAY_SCHEMA,
        n_tasks,
    )


class _StationHistory:
    """A station's observations in time order, with the test and forecast row slices for each of its ``days``."""

    def __init__(self, rows: pa.Table, held_out: int) -> None:
        rows, (self.policy,) = (
            rows.select(["seconds", "cell", "bikes"]).sort_by("seconds"),
            rows[:1].to_pylist(),
        )
        seconds = rows["seconds"].to_numpy()
        self.bikes = rows["bikes"].to_numpy().astype(float)
        self.cells, self.position = np.unique(
            rows["cell"].to_numpy(), return_inverse=True
        )
        self.days = []
        for day, start, n_rows in zip(
            *np.unique(seconds // DAY, return_index=True, return_counts=True),
            strict=True
        ):
            n_train = np.searchsorted(seconds, day * DAY - held_out, side="right")
            if 0 < n_train < start:
                self.days.append(
                    (int(day), slice(n_train, start), slice(start, start + n_rows))
                )

    def training_totals(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each day's training cells with their cumulative observation counts and sums of bikes."""
        counts = np.zeros(len(self.cells), np.int64)
        sums = np.zeros(len(self.cells))
        n_processed = 0
        for _, test_rows, _ in self.days:
            new_rows = slice(n_processed, test_rows.start)
            n_processed = test_rows.start
            np.add.at(counts, self.position[new_rows], 1)
            np.add.at(sums, self.position[new_rows], self.bikes[new_rows])
            observed_idx = np.flatnonzero(counts)
            yield self.cells[observed_idx], counts[observed_idx], sums[observed_idx]


def _replay_stations(
    stations: Iterator[pa.Table], settings: TreeSettings, held_out: int
) -> Iterator[dict]:
    for histories in batched(
        (_StationHistory(rows, held_out) for rows in stations), _STATION_BATCH_SIZE
    ):
        forests = grow_forests(
            (totals for history in histories for totals in history.training_totals()),
            settings,
        )
        for history in histories:
            yield from _backtest_station(history, forests)


def _backtest_station(
    history: _StationHistory, forests: Iterator[Forest]
) -> Iterator[dict]:
    policy = history.policy
    bikes = history.bikes
    features = cell_features(history.cells)

    def compute_forest_mae(cell_predictions: np.ndarray, rows: slice) -> float:
        return np.abs(cell_predictions[history.position[rows]] - bikes[rows]).mean()

    def compute_baseline_mae(mean: float, rows: slice) -> float:
        return np.abs(mean - bikes[rows]).mean()

    baseline = champion = None
    for day, test_rows, forecast_rows in history.days:
        forest = next(forests)
        mean, cell_predictions = forest.base_score, walk_trees(forest, features)
        candidate = _DailyFit(
            day,
            mean,
            cell_predictions,
            compute_forest_mae(cell_predictions, test_rows),
            compute_baseline_mae(mean, test_rows),
        )

        if baseline is None or policy["force_retrain"]:
            baseline = candidate
        outcome = policy[
            (
                "if_not_worse"
                if candidate.test_mae <= baseline.mean_test_mae
                else "if_worse"
            )
        ]
        can_promote = (
            champion is None
            or candidate.test_mae < champion.test_mae
            or policy["force_promotion"]
        )
        if can_promote and outcome in CHALLENGER_OUTCOMES:
            champion = candidate
        yield {
            "station_id": policy["station_id"],
            "day": candidate.day,
            "n_train": test_rows.start,
            "test_mae": candidate.test_mae,
            "baseline_test_mae": baseline.mean_test_mae,
            "outcome": outcome,
            "champion_day": champion and champion.day,
            "n_day": forecast_rows.stop - forecast_rows.start,
            "champion_mae": champion
            and compute_forest_mae(champion.by_cell, forecast_rows),
            "fresh_mae": compute_forest_mae(cell_predictions, forecast_rows),
            "baseline_mae": compute_baseline_mae(baseline.mean, forecast_rows),
        }
