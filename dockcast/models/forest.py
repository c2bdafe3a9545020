"""Executor-side training and prediction for per-station boosted trees.

A stored model is a base score and a list of trees. Each tree is a list of nodes in binary heap order:
the children of node ``i`` (1-based) are ``2i``, for values below the threshold, and ``2i + 1``. A node
without a feature is a leaf.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dockcast.functions.calendar import FEATURE_LIMITS, FEATURES

# The leading features encode the time of day; the rest encode the day type.
_N_TIME_FEATURES = 2
_N_DAY_KINDS = math.prod(list(FEATURE_LIMITS.values())[_N_TIME_FEATURES:])
# Number of grids buffered for grouping by axes, and number per stack (sized to fit the CPU cache).
_GRIDS_AT_HAND, _GRIDS_PER_STACK = 512, 16


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for squared-error gradient boosting.

    A few weeks of history provide only a few observations per calendar cell. Large forests overfit
    such data, so the defaults are small.
    """

    n_trees: int = 10
    max_depth: int = 4
    learning_rate: float = 0.3
    l2_penalty: float = 10.0

    def __post_init__(self) -> None:
        if min(self.n_trees, self.max_depth, self.learning_rate, self.l2_penalty) <= 0:
            raise ValueError(f"All tree settings must be positive: {self}")


class Forest(NamedTuple):
    """A stored boosted tree model. Either field may be missing."""

    base_score: float | None
    trees: pa.ListArray | None

    def as_record(self) -> dict[str, float | pa.ListScalar]:
        """Serialize the model to ``base_score`` and ``trees`` column values."""
        return {
            "base_score": self.base_score,
            "trees": pa.ListArray.from_arrays([0, len(self.trees)], self.trees)[0],
        }


def decode_forests(
    base_scores: pa.Array | pa.ChunkedArray, trees: pa.Array | pa.ChunkedArray
) -> list[Forest]:
    """Deserialize models from the ``base_score`` and ``trees`` columns."""
    return [
        Forest(score.as_py(), model_trees.values)
        for score, model_trees in zip(base_scores, trees, strict=True)
    ]


def cell_features(cells: np.ndarray) -> np.ndarray:
    """Unpack calendar cells into one row per feature."""
    return np.array(np.unravel_index(cells, tuple(FEATURE_LIMITS.values())))


def grow_trees(
    cells: np.ndarray, counts: np.ndarray, sums: np.ndarray, settings: TreeSettings
) -> Forest:
    """Fit boosted regression trees on observation counts and sums per calendar cell. Cells may repeat.

    With squared-error loss, this produces the same trees as the raw observations. Splits and leaves
    follow the L2-regularized objective of Chen and Guestrin (KDD 2016).

    Cells form a grid with one row per time of day and one column per day type. Each split partitions
    either rows or columns, so a node is a binary mask over the two concatenated axes, and a few small
    matrix products score all splits at a tree level.
    """
    (forest,) = grow_forests([(cells, counts, sums)], settings)
    return forest


def grow_forests(
    totals: Iterable[tuple[np.ndarray, ...]], settings: TreeSettings
) -> Iterator[Forest]:
    """Fit a forest for each ``cells, counts, sums`` tuple as in :func:`grow_trees`, preserving input order.

    Grids are small enough that NumPy call overhead dominates, so grids with identical axes are fitted in batches.
    """
    for grids in batched(
        (_build_grid(*cell_totals) for cell_totals in totals), _GRIDS_AT_HAND
    ):
        indices_by_axes, forests = defaultdict(list), {}
        for idx, grid in enumerate(grids):
            indices_by_axes[grid.times.tobytes(), grid.kinds.tobytes()].append(idx)
        for indices in indices_by_axes.values():
            for batch in batched(indices, _GRIDS_PER_STACK):
                forests.update(
                    zip(
                        batch,
                        _boost([grids[idx] for idx in batch], settings),
                        strict=True,
                    )
                )
        yield from (forests[idx] for idx in range(len(grids)))


class _ResidualGrid(NamedTuple):
    """Residual sums and observation counts by time of day and day type, stored as two ``layers``."""

    times: np.ndarray
    kinds: np.ndarray
    base_score: float
    layers: np.ndarray


def _build_grid(
    cells: np.ndarray, counts: np.ndarray, sums: np.ndarray
) -> _ResidualGrid:
    (times, row_idx), (day_types, col_idx) = (
        np.unique(part, return_inverse=True) for part in np.divmod(cells, _N_DAY_KINDS)
    )
    base_score = sums.sum() / counts.sum()
    layers = np.zeros((2, len(times), len(day_types)))
    residuals, cell_counts = layers
    for layer, values in ((residuals, sums), (cell_counts, counts)):
        layer.flat = np.bincount(row_idx * len(day_types) + col_idx, values, layer.size)
    residuals -= base_score * cell_counts
    return _ResidualGrid(times, day_types, base_score, layers)


def _boost(grids: list[_ResidualGrid], settings: TreeSettings) -> list[Forest]:
    """Fit one forest per grid for a batch of grids with identical axes. Axis 0 of the arrays is the batch dimension."""
    times, day_types = grids[0].times, grids[0].kinds
    layers = np.stack([grid.layers for grid in grids])
    residuals, cell_counts = layers.swapaxes(0, 1)

    feature, threshold, below_threshold, child_masks = _candidate_splits(
        cell_features(np.append(times * _N_DAY_KINDS, day_types)), len(times)
    )
    split_ids = np.zeros(
        (len(grids), settings.n_trees, 2 ** (settings.max_depth + 1) - 1), dtype=np.intp
    )
    leaves = np.zeros(split_ids.shape)
    for tree_idx in range(settings.n_trees):
        node_masks = np.ones((len(grids), 1, len(times) + len(day_types)))
        for depth in range(settings.max_depth + 1):
            level = slice(2**depth - 1, 2 ** (depth + 1) - 1)
            row_masks = node_masks[:, None, :, : len(times)]
            col_masks = node_masks[:, None, :, len(times) :]
            col_totals = (row_masks @ layers) * col_masks
            node_sums, node_counts = col_totals.sum(axis=3).swapaxes(0, 1)
            leaves[:, tree_idx, level] = (
                settings.learning_rate * node_sums / (node_counts + settings.l2_penalty)
            )
            if depth < settings.max_depth:
                marginals = np.concatenate(
                    [(col_masks @ layers.mT) * row_masks, col_totals], axis=3
                )
                split_ids[:, tree_idx, level] = best_ids = _best_splits(
                    *(marginals @ below_threshold).swapaxes(0, 1), settings.l2_penalty
                )
                node_masks = (node_masks[:, :, None] * child_masks[best_ids]).reshape(
                    len(grids), 2 ** (depth + 1), -1
                )
        residuals -= (
            (row_masks[:, 0].mT * leaves[:, None, tree_idx, level])
            @ col_masks[:, 0]
            * cell_counts
        )
    trees = map(_trees_to_arrow, feature[split_ids], threshold[split_ids], leaves)
    return [
        Forest(grid.base_score, model_trees)
        for grid, model_trees in zip(grids, trees, strict=True)
    ]


def _candidate_splits(axis_features: np.ndarray, n_rows: int) -> tuple[np.ndarray, ...]:
    """Return each split's feature, threshold, mask of rows or columns below the threshold, and two child masks.

    Split 0 is a no-op that sends everything left. It marks a leaf and is selected when no split has positive gain.
    """
    on_axis = (np.arange(len(FEATURES)) < _N_TIME_FEATURES)[:, None] == (
        np.arange(axis_features.shape[1]) < n_rows
    )
    splits = [
        (i, value)
        for i in range(len(FEATURES))
        for value in np.unique(axis_features[i, on_axis[i]])[1:]
    ]
    feature, threshold = (
        np.array(values) for values in zip((0, np.inf), *splits, strict=True)
    )
    below_threshold = on_axis[feature] & (axis_features[feature] < threshold[:, None])
    return (
        feature,
        threshold,
        below_threshold.T.astype(float),
        np.stack(
            [below_threshold | ~on_axis[feature], ~below_threshold], axis=1
        ).astype(float),
    )


def _best_splits(
    left_sum: np.ndarray, left_count: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Return the best split index per node, given the residual sum and observation count of each split's left child."""
    right_sum = left_sum[..., :1] - left_sum
    right_count = left_count[..., :1] - left_count
    score = left_sum**2 / (left_count + l2_penalty) + right_sum**2 / (
        right_count + l2_penalty
    )
    score[..., 1:] *= (left_count * right_count)[..., 1:] > 0
    return score.argmax(axis=-1)


def _trees_to_arrow(
    feature: np.ndarray, threshold: np.ndarray, leaf: np.ndarray
) -> pa.ListArray:
    is_leaf = np.isinf(threshold).ravel()
    fields = {
        "feature": pa.array(FEATURES).take(pa.array(feature.ravel(), mask=is_leaf)),
        "threshold": pa.array(threshold.ravel(), mask=is_leaf),
        "leaf": pa.array(leaf.ravel(), mask=~is_leaf),
    }
    nodes = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.arange(0, leaf.size + 1, leaf.shape[1], dtype=np.int32), nodes
    )


def walk_trees(forest: Forest, features: np.ndarray) -> np.ndarray:
    """Return the model's prediction for each column of ``features``, or NaN where the model is malformed."""
    n_samples = features.shape[1]
    if forest.base_score is None or forest.trees is None or forest.trees.null_count:
        return np.full(n_samples, np.nan)
    tree_sizes = forest.trees.value_lengths().to_numpy().astype(np.intp)
    feature_names, thresholds, leaves = forest.trees.flatten().flatten()
    feature_idx = (
        pc.index_in(feature_names, pa.array(FEATURES)).fill_null(-1).to_numpy()
    )
    threshold = thresholds.to_numpy(zero_copy_only=False)
    is_leaf = feature_names.is_null().to_numpy(zero_copy_only=False)

    # Nodes are indexed globally across trees. Leaves point to themselves, and invalid branches to a sentinel node.
    sentinel = len(feature_idx)
    roots = np.cumsum(tree_sizes) - tree_sizes
    node_idx = np.arange(sentinel)[:, None]
    root = roots.repeat(tree_sizes)[:, None]
    tree_size = tree_sizes.repeat(tree_sizes)[:, None]
    child = 2 * (node_idx - root) + np.array([1, 2])
    can_split = (child < tree_size) & ((feature_idx >= 0) & ~np.isnan(threshold))[
        :, None
    ]
    successors = np.where(
        is_leaf[:, None], node_idx, np.where(can_split, root + child, sentinel)
    )
    successors = np.append(successors, [sentinel, sentinel])
    feature_offsets = np.append(feature_idx.clip(0), 0).astype(np.intp) * n_samples
    threshold = np.append(threshold, np.nan)
    leaf_values = np.append(leaves.to_numpy(zero_copy_only=False), np.nan)

    feature_values = features.astype(float).ravel()
    sample_idx = np.arange(n_samples)
    node = np.where(tree_sizes > 0, roots, sentinel)[:, None]
    is_terminal = np.append(is_leaf, True)
    while not is_terminal[node].all():
        node = successors[
            2 * node
            + (feature_values[feature_offsets[node] + sample_idx] >= threshold[node])
        ]
    return np.full(n_samples, forest.base_score) + leaf_values[node].sum(axis=0)
