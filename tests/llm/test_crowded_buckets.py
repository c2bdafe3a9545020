"""Test that a large cluster of similar fingerprints is split into small buckets without missing near-duplicate pairs."""

from collections import defaultdict

import numpy as np

from dockcast.llm.bk_trees import hamming_distance
from dockcast.llm.components import reduce_to_star_edges
from dockcast.llm.simhash import (
    SimHashConfig,
    candidate_buckets,
    build_fingerprint_edges,
)
from tests.support.rows import make_dataframe, collect_sorted_rows


def test_splitting_oversized_bucket_preserves_near_duplicate_pairs():
    # All fingerprints share half their bits. Each variant differs from its original so that they share only that bucket.
    rng = np.random.default_rng(0)
    variable_bits = np.uint64(1) << np.array(
        [bit for bit in range(64) if bit % 4 >= 2], np.uint64
    )
    originals = (variable_bits * (rng.random((1000, 32)) < 0.2)).sum(axis=1)
    variants = (
        originals
        ^ rng.choice(variable_bits[::2], 1000)
        ^ rng.choice(variable_bits[1::2], 1000)
    )
    fingerprints = np.union1d(originals, variants).view(np.int64)
    left, right = (
        fingerprints[indices]
        for indices in np.nonzero(
            np.triu(hamming_distance(fingerprints[:, None], fingerprints) <= 2, 1)
        )
    )
    fingerprints_df = make_dataframe("fingerprint bigint", zip(fingerprints.tolist()))
    config = SimHashConfig(tree_size=20)

    bucket_rows = collect_sorted_rows(candidate_buckets(fingerprints_df, config))
    buckets = defaultdict(set)
    for fingerprint, bucket, _ in bucket_rows:
        buckets[fingerprint].add(bucket)
    assert all(buckets[a] & buckets[b] for a, b in zip(left, right))
    assert max(n_shards for _, _, n_shards in bucket_rows) <= 3

    edge_columns = (
        column.to_numpy()
        for column in build_fingerprint_edges(fingerprints_df, config).toArrow().columns
    )
    assert np.array_equal(
        reduce_to_star_edges(*edge_columns), reduce_to_star_edges(left, right)
    )
