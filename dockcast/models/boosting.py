"""Fit boosted trees on calendar features, one model per station, all stations in parallel."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, replace
from datetime import datetime
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from dockcast.functions.calendar import Holidays
from dockcast.models.forest import Forest, TreeSettings, grow_forests
from dockcast.models.histograms import StationHistogram, cell_histograms
from dockcast.models.tasks import map_station_partitions, apply_per_station
from dockcast.operators.splits import is_training
from dockcast.sources.files import estimate_in_memory_task_count
from dockcast.sources.schemas import TREES_SCHEMA

DEFAULT_SETTINGS = TreeSettings()

_STATION_BATCH_SIZE = 64


def fit_trees(
    histograms: DataFrame, settings: TreeSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a model for each station with training observations and evaluate it on the training and test sets.

    A column in ``histograms`` with the same name as a setting overrides that setting per station.

    Returns:
        ``station_id, base_score, trees, n_train, train_mae, n_test, test_mae``.
    """
    override_cols = [name for name in asdict(settings) if name in histograms.columns]

    def fit_with_overrides(rows: pa.Table) -> Iterator[dict]:
        return _fit_stations(
            [rows],
            replace(
                settings, **{name: rows[name][0].as_py() for name in override_cols}
            ),
        )

    schema = f"base_score double, trees {TREES_SCHEMA}, n_train bigint, train_mae double, n_test bigint, test_mae double"
    if override_cols:
        return apply_per_station(histograms, fit_with_overrides, schema)
    return map_station_partitions(
        histograms,
        partial(_fit_stations, settings=settings),
        schema,
        estimate_in_memory_task_count(histograms),
    )


def _fit_stations(
    stations: Iterable[pa.Table], settings: TreeSettings
) -> Iterator[dict]:
    histograms = (
        (rows["station_id"][0].as_py(), StationHistogram(rows)) for rows in stations
    )
    for batch in batched(
        ((station_id, hist) for station_id, hist in histograms if hist.training.any()),
        _STATION_BATCH_SIZE,
    ):
        forests = grow_forests(
            (histogram.training_totals() for _, histogram in batch), settings
        )
        for (station_id, histogram), forest in zip(batch, forests, strict=True):
            train_mask = histogram.training
            test_mask = ~histogram.training
            residuals = histogram.residuals(forest)
            yield {
                "station_id": station_id,
                **forest.as_record(),
                "n_train": histogram.size(train_mask),
                "train_mae": histogram.mae(residuals, train_mask),
                "n_test": histogram.size(test_mask),
                "test_mae": histogram.mae(residuals, test_mask),
            }


def train_and_test(
    observations: DataFrame,
    cutoffs: DataFrame,
    holidays: Holidays,
    settings: TreeSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit each model in ``cutoffs`` on data up to its cutoff and evaluate it on the training and test sets.

    Returns:
        ``model_name``, ``cutoff`` and the columns of :func:`fit_trees`. Models are omitted if either set is empty.
    """
    histograms = cell_histograms(
        observations.join(cutoffs, "station_id"), holidays, is_training()
    )
    models = fit_trees(histograms, settings).filter(col("n_test") > 0)
    return models.join(
        cutoffs.select("station_id", "model_name", "cutoff"), "station_id"
    )


def grid_search(
    observations: DataFrame,
    holidays: Holidays,
    fit_until: datetime,
    validate_until: datetime,
    depths: Sequence[int] = (3, 6),
    tree_counts: Sequence[int] = (10, 30),
) -> DataFrame:
    """Grid search depth and tree count per station, flagging the trial with the lowest validation MAE as ``chosen``.

    Boosting adds trees sequentially, so only the largest forest is fitted for each depth.
    Smaller forests are evaluated as prefixes of it.
    """

    def evaluate_grid(rows: pa.Table) -> Iterator[dict]:
        histogram = StationHistogram(rows)
        split_sizes = {
            "n_fit": histogram.size(histogram.training),
            "n_validation": histogram.size(~histogram.training),
        }
        if not all(split_sizes.values()):
            return
        for depth in depths:
            base_score, trees = histogram.fit(
                replace(DEFAULT_SETTINGS, max_depth=depth, n_trees=max(tree_counts))
            )
            for n_trees in tree_counts:
                mae = histogram.mae(
                    histogram.residuals(Forest(base_score, trees[:n_trees])),
                    ~histogram.training,
                )
                yield {
                    "max_depth": depth,
                    "n_trees": n_trees,
                    "validation_mae": mae,
                } | split_sizes

    histograms = cell_histograms(
        observations.filter(is_training(validate_until)),
        holidays,
        is_training(fit_until),
    )
    schema = "max_depth int, n_trees int, n_fit bigint, n_validation bigint, validation_mae double"
    rank_window = Window.partitionBy("station_id").orderBy(
        "validation_mae", "max_depth", "n_trees"
    )
    return apply_per_station(histograms, evaluate_grid, schema).withColumn(
        "chosen", row_number().over(rank_window) == 1
    )


def refit_best(
    trials: DataFrame, observations: DataFrame, holidays: Holidays, cutoff: datetime
) -> DataFrame:
    """Refit each station with its best hyperparameters on all data up to ``cutoff`` and test on the rest."""
    best_params = trials.filter("chosen").select("station_id", "max_depth", "n_trees")
    histograms = cell_histograms(observations, holidays, is_training(cutoff))
    return best_params.join(
        fit_trees(histograms.join(best_params, "station_id")), "station_id"
    )
