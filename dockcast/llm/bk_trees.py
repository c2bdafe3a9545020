"""Vectorised BK-trees over 64-bit fingerprints, stored together in flat arrays."""

from collections.abc import Iterator

import numpy as np

from dockcast.llm.arrays import concat_ranges

# Each edge is labelled with the Hamming distance between parent and child, from 0 to 64.
_N_DISTANCES = 65
_MAX_VISITS_PER_BATCH = 2**17


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits between signed 64-bit values."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class BKForest:
    """One BK-tree per shard. Node ``i`` holds ``fingerprints[i]`` and belongs to tree ``shards[i]``.

    Shard ids are consecutive and start at 0. Edges are encoded as ``parent * 65 + distance`` in a sorted array,
    so a node's children within a distance range are contiguous.
    """

    def __init__(self, fingerprints: np.ndarray, shards: np.ndarray):
        self.fingerprints = fingerprints
        self.n_visits = 0
        _, self._roots = np.unique(shards, return_index=True)
        pending = np.delete(np.arange(len(shards)), self._roots)
        parents = self._roots[shards[pending]]
        edges, children = [pending[:0]], [pending[:0]]
        while len(pending):
            edge_keys = parents * _N_DISTANCES + hamming_distance(
                fingerprints[pending], fingerprints[parents]
            )
            level_edges, first_indices, inverse = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            edges.append(level_edges)
            children.append(pending[first_indices])
            pending, parents = np.delete(pending, first_indices), np.delete(
                pending[first_indices][inverse], first_indices
            )
        order = np.argsort(all_edges := np.concatenate(edges))
        self._edges = all_edges[order]
        self._children = np.concatenate(children)[order]

    def within(
        self, queries: np.ndarray, shards: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, fingerprint) pairs from the same shard within Hamming distance ``radius``.

        By the triangle inequality, only edges labelled within ``radius`` of the query-to-node distance can lead
        to a match.
        """
        stack = [(queries, self._roots[shards])]
        while stack:
            values, nodes = stack.pop()
            self.n_visits += len(nodes)
            distances = hamming_distance(values, self.fingerprints[nodes])
            if (is_match := distances <= radius).any():
                yield values[is_match], self.fingerprints[nodes[is_match]]
            lo = np.searchsorted(
                self._edges, nodes * _N_DISTANCES + np.maximum(distances - radius, 0)
            )
            hi = np.searchsorted(
                self._edges,
                nodes * _N_DISTANCES + np.minimum(distances + radius, 64),
                "right",
            )
            values = np.repeat(values, hi - lo)
            nodes = self._children[concat_ranges(lo, hi - lo)]
            for start in range(0, len(nodes), _MAX_VISITS_PER_BATCH):
                batch = slice(start, start + _MAX_VISITS_PER_BATCH)
                stack.append((values[batch], nodes[batch]))
