"""Fit each station's mean baseline and boosted trees, and compare them with its Champion on the same test set."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dockcast.functions.calendar import Holidays
from dockcast.models.forest import Forest, TreeSettings, decode_forests
from dockcast.models.histograms import StationHistogram, cell_histograms
from dockcast.models.scoring import MODEL_COLUMNS
from dockcast.operators.splits import is_training
from dockcast.sources.schemas import TREES_SCHEMA

_RESULT_SCHEMA = (
    "station_id bigint, n_train bigint, n_test bigint, mean_bikes double, baseline_train_mae double, "
    f"baseline_mae double, base_score double, trees {TREES_SCHEMA}, train_mae double, test_mae double, champion_mae double"
)


def fit_and_compare(
    models: DataFrame,
    champions: DataFrame,
    observations: DataFrame,
    holidays: Holidays,
    settings: TreeSettings,
) -> DataFrame:
    """Add a newly fitted mean baseline and trees to each model, with test errors for both and for its Champion.

    Observations are scanned once. Each station is fitted and evaluated from its histogram in a single task.

    Args:
        models: One row per ``station_id``, with ``model_name`` and ``cutoff``.
        champions: ``model_name, base_score, trees`` for the models that have a Champion.
        observations: The time series up to the end of the evaluation period.
        holidays: Dates to treat as holidays.
        settings: Boosting hyperparameters.

    Returns:
        ``n_train`` and ``n_test`` for every model; the other results are null unless both are positive.
        ``champion_mae`` is also null if there is no Champion, or if it fails on any test observation.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RESULT_SCHEMA))

    def evaluate_station(model: pa.Table, rows: pa.Table) -> pa.Table:
        result = _fit_and_evaluate(
            StationHistogram(rows),
            decode_forests(*model.select(MODEL_COLUMNS))[0],
            settings,
        )
        return pa.Table.from_pylist(
            [{"station_id": model["station_id"][0].as_py(), **result}], schema
        )

    examples = observations.join(models.select("station_id", "cutoff"), "station_id")
    histograms = cell_histograms(examples, holidays, is_training())
    station_champions = models.join(champions, "model_name", "left").select(
        "station_id", *MODEL_COLUMNS
    )
    results = (
        station_champions.groupBy("station_id")
        .cogroup(histograms.groupBy("station_id"))
        .applyInArrow(evaluate_station, _RESULT_SCHEMA)
    )
    return models.join(results, "station_id")


def _fit_and_evaluate(
    histogram: StationHistogram, champion: Forest, settings: TreeSettings
) -> dict:
    train_mask = histogram.training
    test_mask = ~histogram.training
    split_sizes = {
        "n_train": histogram.size(train_mask),
        "n_test": histogram.size(test_mask),
    }
    if not all(split_sizes.values()):
        return split_sizes
    mean = np.average(
        histogram.bikes[train_mask].astype(float), weights=histogram.count[train_mask]
    )
    forest = histogram.fit(settings)
    baseline_residuals = histogram.bikes - mean
    forest_residuals = histogram.residuals(forest)
    champion_residuals = histogram.residuals(champion)
    return {
        **split_sizes,
        "mean_bikes": mean,
        "baseline_train_mae": histogram.mae(baseline_residuals, train_mask),
        "baseline_mae": histogram.mae(baseline_residuals, test_mask),
        **forest.as_record(),
        "train_mae": histogram.mae(forest_residuals, train_mask),
        "test_mae": histogram.mae(forest_residuals, test_mask),
        "champion_mae": (
            None
            if np.isnan(champion_residuals[test_mask]).any()
            else histogram.mae(champion_residuals, test_mask)
        ),
    }
