"""Test cover tree invariants and compare top-k search with brute force."""

import math
from operator import mul

import numpy as np
import pytest

from dockcast.llm import queries
from dockcast.llm.cover_trees import CoverTree, DualTreeSearch
from dockcast.llm.search import top_k
from tests.llm.corpus import run_duckdb_query, with_colliding_columns, write_tables
from tests.support.comparing import assert_same_rows
from tests.support.rows import make_dataframe, collect_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def make_clustered_vectors(n_points: int, n_dims: int, spread: int) -> np.ndarray:
    rng = np.random.default_rng(n_dims)
    centres = rng.integers(-1000, 1000, (25, n_dims))
    return centres[rng.integers(25, size=n_points)] + rng.integers(
        -spread, spread + 1, (n_points, n_dims)
    )


def brute_force_knn(
    query_rows: list[tuple], data_rows: list[tuple], k: int
) -> list[tuple]:
    hits = []
    for query_id, query in query_rows:
        scored = sorted(
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in data_rows
            if vec_id != query_id
        )
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(hits)


def test_cover_tree_satisfies_nesting_separation_and_covering_invariants():
    tree = CoverTree(make_clustered_vectors(3000, 4, 300), np.arange(3000))
    assert len(tree.bundles) > 10
    for node, child_groups in tree.bundles.items():
        children = np.sort(np.concatenate(child_groups))
        centres = tree.centres(children)
        assert (
            tree.members(children).tolist() == tree.members(np.array([node])).tolist()
        )
        assert (centres[0] == tree.centres(np.array([node]))).all()
        distances_to_centre = np.linalg.norm(
            tree.points[tree.members(children)]
            - np.repeat(centres, tree.sizes[children], 0),
            axis=1,
        )
        assert (
            distances_to_centre
            <= np.repeat(tree.radii[children], tree.sizes[children]) + 1e-9
        ).all()
        pairwise_distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
            np.triu_indices(len(children), 1)
        ]
        assert tree.radii[children].max() < min(
            pairwise_distances.min(), tree.radii[node]
        )


@pytest.mark.parametrize(
    ("points", "most_scored"),
    [
        (make_clustered_vectors(4000, 16, 20), 0.3),
        (make_clustered_vectors(4000, 64, 5000), 1),
        (make_clustered_vectors(4000, 2, 0) // 700, 1),
    ],
    ids=["clusters", "noise", "ties"],
)
def test_search_is_exact_and_prunes_clustered_data(points, most_scored):
    ids = np.arange(len(points))
    query_tree = CoverTree(points[::2], ids[::2])
    search = DualTreeSearch(query_tree, CoverTree(points, ids), 5)
    _, actual_ids, scores = search.results()
    dot_products = np.where(
        query_tree.ids[:, None] == ids,
        -np.inf,
        query_tree.points.astype(float) @ points.T,
    )
    expected_ids = np.argsort(-dot_products, axis=1, kind="stable")[:, :5]
    assert actual_ids.tolist() == expected_ids.ravel().tolist()
    assert (
        scores.tolist()
        == np.take_along_axis(dot_products, expected_ids, 1).ravel().tolist()
    )
    assert search.n_scored <= most_scored * dot_products.size


def test_top_k_matches_brute_force_with_multiple_trees_and_duplicate_vectors(
    many_tasks,
):
    rows = list(
        enumerate([*make_clustered_vectors(400, 8, 200).tolist(), *[[900] * 8] * 200])
    )
    result_df = top_k(
        make_dataframe(VECTORS_SCHEMA, rows[::3]),
        make_dataframe(VECTORS_SCHEMA, rows),
        k=4,
        components_per_tree=800,
    )
    assert collect_sorted_rows(result_df) == brute_force_knn(rows[::3], rows, 4)


def test_initial_score_lower_bounds_prune_entire_tree():
    points = make_clustered_vectors(500, 8, 20)
    ids = np.arange(500)
    lower_bounds = dict.fromkeys(range(50), 10**8)
    assert (
        DualTreeSearch(
            CoverTree(points[:50], ids[:50]), CoverTree(points, ids), 5, lower_bounds
        ).n_scored
        == 0
    )


def test_matches_duckdb_on_sample_data(spark, sample_dir):
    expected = run_duckdb_query(sample_dir, queries.TOP_K_SEARCH_SQL)
    assert_same_rows(queries.top_k_search(spark, sample_dir).toArrow(), expected)


def test_handles_edge_case_vectors(spark, tmp_path):
    large_vector = [2.0**24, 1 / 64]
    valid_rows = [
        (0, [1, -0.01]),
        (20, [0, 0]),
        (20, [0.5, 2]),
        (-40, large_vector),
        (1, large_vector),
        (2, [3]),
        (3, []),
    ]
    invalid_rows = [
        (40, None),
        (60, [1, None]),
        (4, [math.nan, 1]),
        (5, [-math.inf, 1]),
        (6, [1e30, 1]),
        (None, [1, 1]),
    ]
    quantized_rows = [
        (vec_id, [math.floor(64 * component) for component in vector])
        for vec_id, vector in valid_rows
    ]
    result_df = queries.top_k_search(
        spark,
        write_tables(tmp_path, vectors=[*valid_rows, *invalid_rows, valid_rows[0]]),
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_sorted_rows(result_df) == brute_force_knn(
        quantized_rows[:4], quantized_rows, 20
    )


def test_handles_colliding_columns_and_empty_input(spark, empty_dir):
    vectors_df = with_colliding_columns(
        make_dataframe(VECTORS_SCHEMA, [(1, [2]), (2, [-3])])
    )
    assert collect_sorted_rows(top_k(vectors_df, vectors_df)) == [
        (1, 1, 2, -6),
        (2, 1, 1, -6),
    ]
    assert collect_sorted_rows(queries.top_k_search(spark, empty_dir)) == []
