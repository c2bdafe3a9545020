"""Test SimHash fingerprints, BK-trees and connected components against brute-force pairwise comparison."""

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, count, greatest, lit, lower, spark_partition_id

from dockcast.llm import queries
from dockcast.llm.bk_trees import BKForest, hamming_distance
from dockcast.llm.components import connected_components
from dockcast.llm.frames import salted_left_join
from dockcast.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    build_fingerprint_edges,
    cluster_near_duplicates,
)
from dockcast.session import session_settings
from tests.llm.corpus import (
    ascii_lower,
    make_corpus,
    sort_rows,
    odd_rows,
    generate_text,
    with_colliding_columns,
    words_in,
)
from tests.support.rows import make_dataframe, collect_sorted_rows


def reference_simhash(text: str | None) -> int:
    words = words_in(ascii_lower(text))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_component_labels(
    fingerprints: np.ndarray, labels: np.ndarray, radius: int
) -> np.ndarray:
    adjacency = hamming_distance(fingerprints[:, None], fingerprints) <= radius
    while not np.array_equal(
        labels,
        propagated_labels := np.where(adjacency, labels, labels.max()).min(axis=1),
    ):
        labels = propagated_labels
    return labels


def generate_fingerprints() -> np.ndarray:
    """Generate random walks of up to three bit flips per step, a dense cluster varying in ten bits, and isolated values."""
    rng = np.random.default_rng(5)
    bits = (1 << rng.integers(64, size=(4, 60, 3))) * (rng.random((4, 60, 3)) < 0.6)
    flips = np.bitwise_xor.reduce(bits, axis=2)
    walks = rng.integers(-(2**63), 2**63, (4, 1)) ^ np.bitwise_xor.accumulate(
        flips, axis=1
    )
    dense_cluster = (rng.integers(2, size=(150, 10)) << np.arange(0, 40, 4)).sum(axis=1)
    return np.unique(
        [*walks.ravel(), *dense_cluster, *rng.integers(-(2**63), 2**63, 100)]
    )


def test_matches_reference_on_edge_case_documents(spark, odd_dir):
    fingerprints = np.array(
        [reference_simhash(text) for _, text in odd_rows()], np.uint64
    )
    initial_labels = np.array(
        [np.inf if doc_id is None else doc_id for doc_id, _ in odd_rows()]
    )
    cluster_labels = [
        None if label == np.inf else label
        for label in reference_component_labels(fingerprints, initial_labels, 2)
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", label)
        for (doc_id, _), fingerprint, label in zip(
            odd_rows(), fingerprints, cluster_labels
        )
    ]
    assert collect_sorted_rows(queries.simhash_near_dedup(spark, odd_dir)) == sort_rows(
        expected
    )


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_forest_finds_all_matches_within_shard_without_full_scan(radius):
    fingerprints = generate_fingerprints()
    shards = np.arange(len(fingerprints)) % 2
    forest = BKForest(fingerprints, shards)
    actual = sorted(
        pair
        for batch in forest.within(fingerprints, shards, radius)
        for pair in zip(*batch)
    )
    left, right = np.nonzero(
        (hamming_distance(fingerprints[:, None], fingerprints) <= radius)
        & (shards[:, None] == shards)
    )
    assert actual == sorted(zip(fingerprints[left], fingerprints[right]))
    assert forest.n_visits < 0.6 * len(fingerprints) ** 2 / 2


@pytest.mark.parametrize(
    "method",
    [SimHashConfig(tree_size=20), SimHashConfig(max_distance=3)],
    ids=["split buckets", "wider"],
)
def test_fingerprint_edges_yield_same_components_as_brute_force(method):
    fingerprints = generate_fingerprints()
    edges_df = build_fingerprint_edges(
        make_dataframe("fingerprint bigint", zip(fingerprints.tolist())), method
    )
    roots = reference_component_labels(fingerprints, fingerprints, method.max_distance)
    assert collect_sorted_rows(connected_components(edges_df)) == [
        pair for pair in zip(fingerprints, roots) if pair[0] != pair[1]
    ]


def test_connected_components_handles_long_paths_and_large_star_across_partitions():
    shuffled_nodes = (1000 + np.random.default_rng(0).permutation(150)).tolist()
    edges = [*zip(range(1, 100), range(99)), *zip(shuffled_nodes, shuffled_nodes[1:])]
    edges += [(5000, node) for node in range(2000, 2300)]
    components_df = connected_components(
        make_dataframe("one bigint, other bigint", [*edges, (7, 7), (1, 0)]),
        edges_per_part=20,
    )
    non_root_nodes = [*range(1, 100), *range(1001, 1150), *range(2001, 2300), 5000]
    assert collect_sorted_rows(components_df) == [
        (node, min(node // 1000 * 1000, 2000)) for node in non_root_nodes
    ]


def test_salted_join_distributes_hot_key_across_partitions(spark, many_tasks):
    skewed_df = spark.range(3000).select(
        "id", greatest(col("id") - 2000, lit(0)).alias("key")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = salted_left_join(
            skewed_df,
            spark.range(500).selectExpr("id AS key", "id + 1 AS found"),
            "key",
            "id",
        )
        partition_counts = collect_sorted_rows(
            joined_df.groupBy(spark_partition_id()).agg(count("*"), count("found"))
        )
    assert [sum(column) for column in zip(*partition_counts)][1:] == [3000, 2500]
    assert max(size for _, size, _ in partition_counts) < 1000


def test_keeps_exactly_one_row_per_cluster():
    text = generate_text(1, 2000)
    other_text = generate_text(2, 50)
    rows = [
        (5, text),
        (3, f"{text} More."),
        (None, text),
        (7, other_text),
        (7, other_text),
        (7, "Unrelated."),
    ]
    docs_df = with_colliding_columns(
        make_corpus([*rows, (9, None), (8, ""), (None, "No id."), (None, "no ID.")])
    )
    actual = collect_sorted_rows(
        drop_near_duplicates(docs_df).select("doc_id", lower("text"), "row_key")
    )
    expected = [
        (3, f"{text} more."),
        (7, other_text),
        (7, "unrelated."),
        (8, ""),
        (None, "no id."),
    ]
    assert actual == sort_rows((*row, "extra") for row in expected)


def test_handles_colliding_columns_and_empty_input(spark, empty_dir):
    assert collect_sorted_rows(
        cluster_near_duplicates(
            with_colliding_columns(make_corpus([(2, ""), (1, None)]))
        )
    ) == [(1, 0, 1), (2, 0, 1)]
    assert collect_sorted_rows(queries.simhash_near_dedup(spark, empty_dir)) == []
