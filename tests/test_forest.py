"""Compare tree training and prediction with naive reference implementations."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dockcast.functions.calendar import FEATURE_LIMITS, FEATURES
from dockcast.models.forest import (
    Forest,
    TreeSettings,
    cell_features,
    grow_trees,
    walk_trees,
)

N_CELLS = math.prod(FEATURE_LIMITS.values())
TREE_TYPE = pa.list_(
    pa.struct({"feature": pa.string(), "threshold": pa.float64(), "leaf": pa.float64()})
)

_number_strategy = st.sampled_from([None, *np.arange(0, 14, 0.5).tolist()])
_node_field_strategies = {
    "feature": st.sampled_from([*FEATURES, "wind", *[None] * 4]),
    "threshold": _number_strategy,
    "leaf": _number_strategy,
}
_tree_strategy = (
    st.lists(st.fixed_dictionaries(_node_field_strategies), min_size=7, max_size=15)
    | st.lists(st.none(), max_size=1)
    | st.none()
)


def reference_tree_prediction(
    tree: list | None, features: dict, position: int = 1
) -> float:
    node = tree[position - 1] if tree and position <= len(tree) else None
    if node and node["feature"] is None and node["leaf"] is not None:
        return node["leaf"]
    if node is None or node["feature"] not in features or node["threshold"] is None:
        return math.nan
    return reference_tree_prediction(
        tree, features, 2 * position + (features[node["feature"]] >= node["threshold"])
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(_tree_strategy, max_size=2))
def test_predictions_match_reference_for_valid_and_malformed_trees(trees):
    features = cell_features(np.arange(0, N_CELLS, 7919))
    feature_rows = [dict(zip(FEATURES, values, strict=True)) for values in features.T]
    expected = [
        2.0 + sum(reference_tree_prediction(tree, row) for tree in trees)
        for row in feature_rows
    ]
    np.testing.assert_allclose(
        walk_trees(Forest(2.0, pa.array(trees, TREE_TYPE)), features), expected
    )


@pytest.mark.parametrize(
    "forest", [Forest(None, pa.array([], TREE_TYPE)), Forest(1.0, None)]
)
def test_incomplete_model_predicts_nan(forest):
    assert np.isnan(walk_trees(forest, cell_features(np.arange(3)))).all()


def fit_predict_greedy_tree(
    features: np.ndarray, residuals: np.ndarray, depth: int, l2_penalty: float
) -> np.ndarray:
    """Fit a regression tree to individual observations by exhaustive split search and return its fitted values."""

    def score(mask: np.ndarray) -> float:
        return residuals[mask].sum() ** 2 / (mask.sum() + l2_penalty)

    splits = [
        np.full(len(residuals), True),
        *(row < threshold for row in features for threshold in np.unique(row)[1:]),
    ]
    left_mask = max(splits, key=lambda mask: score(mask) + score(~mask))
    predictions = np.full(
        len(residuals), residuals.sum() / (len(residuals) + l2_penalty)
    )
    if depth and not left_mask.all():
        for mask in (left_mask, ~left_mask):
            predictions[mask] = fit_predict_greedy_tree(
                features[:, mask], residuals[mask], depth - 1, l2_penalty
            )
    return predictions


@pytest.mark.parametrize("n_cells", [1, 2, 150])
def test_boosting_on_cell_aggregates_matches_boosting_on_observations(n_cells):
    rng = np.random.default_rng(n_cells)
    tree_settings = TreeSettings(n_trees=4, max_depth=3, l2_penalty=2.0)
    observed_cells = rng.choice(rng.integers(0, N_CELLS, n_cells), 600)
    features = cell_features(observed_cells)
    bikes = (
        features[0] / 3
        + 4 * features[4] * (features[2] > 4)
        + rng.normal(size=len(observed_cells))
    )

    expected = np.full(len(bikes), bikes.mean())
    for _ in range(tree_settings.n_trees):
        expected += tree_settings.learning_rate * fit_predict_greedy_tree(
            features,
            bikes - expected,
            tree_settings.max_depth,
            tree_settings.l2_penalty,
        )

    cells, cell_indices = np.unique(observed_cells, return_inverse=True)
    forest = grow_trees(
        cells,
        np.bincount(cell_indices),
        np.bincount(cell_indices, bikes),
        tree_settings,
    )
    np.testing.assert_allclose(walk_trees(forest, features), expected)


def test_settings_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        TreeSettings(l2_penalty=0)
