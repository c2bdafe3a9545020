"""Cover trees over integer vectors, and dual-tree maximum inner product search (MIPS)."""

from collections.abc import Mapping
from math import ceil, log

import numpy as np

from dockcast.llm.arrays import sizes_to_offsets, batch_by_size, concat_ranges

_BASE = 1.3
_LEAF_SIZE = 64
# Sibling leaves are batched, up to this many points, so that one matrix multiplication scores them all.
_BUNDLE_SIZE = 1024
_CANDIDATE_BATCH_SIZE = 256
_NO_SCORE = np.iinfo(np.int64).min + 1


class CoverTree:
    """A hierarchy of bounding balls, each centred on one of the points.

    A node's children cover its points with balls whose radius is the next smaller power of the base. Their centres are
    more than that radius apart, and the first child shares its parent's centre. Node ``i`` holds ``sizes[i]`` points
    from offset ``starts[i]``, all within ``radii[i]`` of ``centres[i]`` and with norm at most ``reaches[i]``. Node 0 is
    the root.
    """

    def __init__(self, points: np.ndarray, ids: np.ndarray):
        vectors = points.astype(float)
        norms = np.linalg.norm(vectors, axis=1)
        order = np.arange(len(points))
        nodes = [
            (0, _distances(vectors[:1], vectors).max(), norms.max(), 0, len(points))
        ]
        self.bundles: dict[int, list[np.ndarray]] = {}
        for node, (_, radius, _, start, size) in enumerate(nodes):
            # Distinct integer points are at least 1 apart, so a smaller radius means all points are duplicates.
            if size <= _LEAF_SIZE or radius < 1:
                continue
            members = order[start : start + size].copy()
            centres, nearest, dists = _greedy_cover(
                vectors[members], _BASE ** (ceil(log(radius, _BASE) - 1e-9) - 1)
            )
            sizes = np.bincount(nearest)
            offsets = sizes_to_offsets(sizes)[:-1]
            sort_order = np.lexsort((np.arange(size) != centres[nearest], nearest))
            order[start : start + size] = members[sort_order]
            radii, max_norms = (
                np.maximum.reduceat(values[sort_order], offsets)
                for values in (dists, norms[members])
            )
            children, is_leaf = (
                len(nodes) + np.arange(len(centres)),
                sizes <= _LEAF_SIZE,
            )
            leaf_bundles = [
                children[is_leaf][batch]
                for batch in batch_by_size(sizes[is_leaf], _BUNDLE_SIZE)
            ]
            self.bundles[node] = [*leaf_bundles, *children[~is_leaf, None]]
            nodes += zip(members[centres], radii, max_norms, start + offsets, sizes)
        centres, self.radii, self.reaches, self.starts, self.sizes = map(
            np.array, zip(*nodes)
        )
        self._centres = np.argsort(order)[centres]
        self.points = points[order].astype(
            np.min_scalar_type(-1 - np.abs(points).max(initial=0))
        )
        self.ids = ids[order]

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        """Return the centres of the given nodes."""
        return self.points[self._centres[nodes]].astype(float)

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of all points in the given nodes."""
        return concat_ranges(self.starts[nodes], self.sizes[nodes])


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_dists = (
        np.vecdot(left, left)[:, None] + np.vecdot(right, right) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_dists, 0))


def _greedy_cover(
    points: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Greedily select centres more than ``radius`` apart that cover all points.

    Returns the centre indices, each point's nearest centre, and its distance to that centre.
    """
    centres = []
    nearest = np.zeros(len(points), np.int64)
    min_dists = np.full(len(points), np.inf)
    while len(candidates := np.flatnonzero(min_dists > radius)[:_CANDIDATE_BATCH_SIZE]):
        is_far = _distances(points[candidates], points[candidates]) > radius
        is_centre = np.ones(len(candidates), bool)
        for i in range(len(candidates)):
            if is_centre[i]:
                is_centre[i + 1 :] &= is_far[i, i + 1 :]
        new_centres = candidates[is_centre]
        dists = _distances(points, points[new_centres])
        is_closer = dists.min(axis=1) < min_dists
        nearest[is_closer] = len(centres) + dists[is_closer].argmin(axis=1)
        min_dists[is_closer] = dists[is_closer].min(axis=1)
        nearest[new_centres], min_dists[new_centres] = (
            len(centres) + np.arange(len(new_centres)),
            0,
        )
        centres += new_centres.tolist()
    return np.array(centres), nearest, min_dists


class DualTreeSearch:
    """Finds each query's top ``k`` inner products, excluding points with its own id. Ties go to the smaller id.

    Both trees are traversed together. A node pair is pruned when its upper bound, derived from the covering radii, is
    below the lowest k-th score in its query node. ``n_scored`` counts the inner products computed.

    ``thresholds`` maps point indices in the query tree to k-th scores from other searches. Lower scores are skipped.
    """

    def __init__(
        self,
        queries: CoverTree,
        data: CoverTree,
        k: int,
        thresholds: Mapping[int, int] | None = None,
    ):
        self._queries = queries
        self._data = data
        self._k = k
        self._floors = np.full(len(queries.ids), _NO_SCORE)
        if thresholds:
            self._floors[list(thresholds)] = list(thresholds.values())
        self._scores = np.full((len(queries.ids), k), _NO_SCORE)
        self._ids = np.zeros_like(self._scores)
        # float64 represents integers exactly up to 2**53, and multiplies much faster than int64.
        self._exact_type = (
            float if queries.reaches[0] * data.reaches[0] < 2**52 else np.int64
        )
        self.n_scored = 0
        self._visit(np.array([0]), np.array([0]))

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query's index in its tree, the matched id and the score for every hit."""
        is_hit = self._scores != _NO_SCORE
        return np.nonzero(is_hit)[0], self._ids[is_hit], self._scores[is_hit]

    def _visit(self, query_nodes: np.ndarray, data_nodes: np.ndarray) -> None:
        """Recursively search the data nodes for the query nodes. Each side is one inner node or a bundle of leaves."""
        queries, data = self._queries, self._data
        thresholds = np.minimum.reduceat(
            self._floors[queries.members(query_nodes)],
            sizes_to_offsets(queries.sizes[query_nodes])[:-1],
        )
        is_candidate = (
            self._upper_bounds(query_nodes, data_nodes) >= thresholds[:, None]
        )
        query_nodes = query_nodes[is_candidate.any(axis=1)]
        data_nodes = data_nodes[is_candidate.any(axis=0)]
        if not len(query_nodes):
            return
        query_children = queries.bundles.get(query_nodes[0])
        data_children = data.bundles.get(data_nodes[0])
        if query_children and (
            not data_children
            or queries.radii[query_nodes[0]] >= data.radii[data_nodes[0]] / _BASE
        ):
            for bundle in query_children:
                self._visit(bundle, data_nodes)
        elif data_children:
            query_centroid = queries.centres(query_nodes).mean(axis=0)
            for bundle in sorted(
                data_children,
                key=lambda nodes: -(data.centres(nodes) @ query_centroid).max(),
            ):
                self._visit(query_nodes, bundle)
        else:
            self._score(queries.members(query_nodes), data.members(data_nodes))

    def _upper_bounds(
        self, query_nodes: np.ndarray, data_nodes: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the inner product for each pair of query node and data node."""
        queries, data = self._queries, self._data
        query_centre = queries.centres(query_nodes)
        centre = data.centres(data_nodes)
        query_radius = queries.radii[query_nodes, None]
        radius = data.radii[data_nodes]
        query_max_norm = queries.reaches[query_nodes, None]
        max_norm = data.reaches[data_nodes]
        query_norm = np.linalg.norm(query_centre, axis=1, keepdims=True)
        norm = np.linalg.norm(centre, axis=1)
        radius_bound = (
            query_centre @ centre.T
            + query_radius * norm
            + radius * query_norm
            + query_radius * radius
        )
        min_dist = np.maximum(
            _distances(query_centre, centre) - query_radius - radius, 0
        )
        distance_bound = (query_max_norm**2 + max_norm**2 - min_dist**2) / 2
        tolerance = 1e-6 * (query_max_norm + max_norm) ** 2
        return (
            np.minimum(
                np.minimum(radius_bound, distance_bound), query_max_norm * max_norm
            )
            + tolerance
        )

    def _score(self, rows: np.ndarray, columns: np.ndarray) -> None:
        queries = self._queries
        data = self._data
        k = self._k
        scores = (
            queries.points[rows].astype(self._exact_type)
            @ data.points[columns].astype(self._exact_type).T
        )
        scores = np.where(
            queries.ids[rows, None] == data.ids[columns],
            _NO_SCORE,
            scores.astype(np.int64),
        )
        self.n_scored += scores.size
        thresholds = self._floors[rows]
        if len(columns) > k and (thresholds == _NO_SCORE).any():
            thresholds = np.maximum(thresholds, np.partition(scores, -k, axis=1)[:, -k])
        row, column = np.nonzero(scores >= thresholds[:, None])
        updated, n_new = np.unique(row, return_counts=True)
        all_scores = np.concatenate(
            [self._scores[rows[updated]].ravel(), scores[row, column]]
        )
        all_ids = np.concatenate(
            [self._ids[rows[updated]].ravel(), data.ids[columns[column]]]
        )
        order = np.lexsort(
            (all_ids, -all_scores, np.concatenate([np.repeat(updated, k), row]))
        )
        top_k = order[sizes_to_offsets(n_new + k)[:-1, None] + np.arange(k)]
        self._scores[rows[updated]], self._ids[rows[updated]] = (
            all_scores[top_k],
            all_ids[top_k],
        )
        self._floors[rows] = np.maximum(thresholds, self._scores[rows, -1])
