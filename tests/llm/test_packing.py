"""Test the configuration LP against its bounds, and check that sequence packing round-trips exactly."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dockcast.llm import queries
from dockcast.llm.configurations import (
    solve_knapsack,
    plan_sequences,
    round_packing,
    solve_lp_relaxation,
)
from dockcast.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from dockcast.sources.scratch import materialize
from tests.llm.corpus import (
    make_corpus,
    sort_rows,
    odd_rows,
    reference_token_ids,
    generate_text,
    with_colliding_columns,
)
from tests.support.rows import make_dataframe, collect_sorted_rows


def get_sequence_sizes(placements: list[tuple[int, int, int]]) -> list[int]:
    """Return sequence sizes from sorted ``(sequence_id, offset, length)`` rows, asserting that pieces are contiguous."""
    sizes = defaultdict(int)
    for sequence_id, offset, length in placements:
        assert offset == sizes[sequence_id]
        sizes[sequence_id] += length
    return list(sizes.values())


def test_knapsack_maximizes_value_for_every_capacity():
    values, solutions = solve_knapsack(np.array([0, 0, 0, 4, 0, 7, 0, 0, 0, 0.0]))
    assert values.tolist() == [0, 0, 0, 4, 4, 7, 8, 8, 11, 12]
    assert [sorted(solution) for solution in solutions[7:]] == [
        [3, 3],
        [3, 5],
        [3, 3, 3],
    ]


@settings(deadline=None, max_examples=25)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11]), min_size=1, max_size=24)
)
def test_plan_satisfies_demand_exactly(counts):
    demand = np.array([0, *counts])
    planned_counts = np.zeros(len(counts) + 1, np.int64)
    for configuration, n_sequences in plan_sequences(demand).items():
        assert 0 < sum(configuration) <= len(counts)
        np.add.at(planned_counts, list(configuration), n_sequences)
    assert planned_counts.tolist() == demand.tolist()


def test_lp_outperforms_greedy_packing_on_adversarial_input():
    # The optimum is 6,000 times (51, 26, 23) and 3,000 times (27, 27, 23, 23). Best fit alone needs 11,000 sequences.
    demand = np.bincount([51, 27, 26, 23], [6000, 6000, 6000, 12_000], 101).astype(int)
    assert sum(round_packing({}, demand).values()) == 11_000
    assert 9000 <= sum(plan_sequences(demand).values()) <= 9020


@pytest.mark.parametrize(("shortest", "longest"), [(1, 60), (257, 450), (1, 1024)])
def test_plan_is_within_one_percent_of_lower_bound(shortest, longest):
    demand = np.bincount(
        np.random.default_rng(0).integers(shortest, longest + 1, 200_000),
        minlength=1025,
    )
    solution = solve_lp_relaxation(demand)
    assert (
        1
        <= sum(round_packing(solution.uses, demand).values()) / solution.lower_bound
        < 1.01
    )


def test_packs_edge_case_documents(spark, odd_dir):
    expected = []
    for doc_id, text in odd_rows():
        ids = np.array([*reference_token_ids(text), 2], "<u4")
        stops = sorted(range(len(ids), 0, -1024))
        for piece, (start, stop) in enumerate(zip([0, *stops], stops)):
            expected.append(
                (doc_id, piece, start, stop - start, zlib.crc32(ids[start:stop]))
            )

    packed_df = materialize(queries.best_fit_packing(spark, odd_dir))
    assert [dtype for _, dtype in packed_df.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 5,
    ]
    assert collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sort_rows(expected)
    sizes = get_sequence_sizes(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length")
    )
    assert max(sizes) <= 1024
    assert len(sizes) <= sum(sizes) / 1024 + 2


def test_documents_round_trip_through_packed_sequences():
    texts = [generate_text(seed, 1 + seed) for seed in range(40)] + [
        " a" * 15,
        " a" * 16,
        " a" * 31,
    ]
    packed_df = materialize(
        pack_pieces(
            split_into_pieces(
                with_colliding_columns(make_corpus(enumerate(texts))), 16, end_id=7
            ),
            16,
        )
    )
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "token_ids")
    )
    restored_tokens = defaultdict(list)
    for doc_id, _, sequence_id, offset, length in collect_sorted_rows(
        packed_df, "doc_id", "piece", "sequence_id", "offset", "length"
    ):
        restored_tokens[doc_id] += np.frombuffer(sequences[sequence_id], "<u4")[
            offset : offset + length
        ].tolist()
    assert list(restored_tokens.values()) == [
        [*reference_token_ids(text), 7] for text in texts
    ]


def test_packing_is_deterministic_with_skew_ties_and_colliding_columns(many_tasks):
    pieces_df = with_colliding_columns(
        make_dataframe(
            "name int, length int", enumerate([10] * 900 + [6] * 300 + [2] * 600)
        )
    )
    packed_rows = collect_sorted_rows(
        pack_pieces(pieces_df, 10), "sequence_id", "offset", "length", "name", "draw"
    )
    assert get_sequence_sizes([row[:3] for row in packed_rows]) == [10] * 1200
    assert packed_rows == collect_sorted_rows(
        pack_pieces(pieces_df.repartition(3), 10),
        "sequence_id",
        "offset",
        "length",
        "name",
        "draw",
    )


def test_rejects_invalid_piece_lengths_and_handles_empty_input(spark, empty_dir):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(make_dataframe("length int", [(11,), (None,), (3,)]), 10)
    assert collect_sorted_rows(queries.best_fit_packing(spark, empty_dir)) == []
