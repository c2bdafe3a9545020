"""Test that the mixing exponent meets its targets and the sampled corpus meets per-source token quotas."""

import numpy as np
import pytest

from dockcast.llm import queries
from dockcast.llm.mixing import MixtureConfig, mix_sources, solve_exponent
from tests.llm.corpus import odd_rows, reference_token_ids, with_colliding_columns
from tests.support.rows import make_dataframe, collect_sorted_rows

TOKEN_COUNTS_SCHEMA = "doc_id bigint, source string, n_tokens bigint"
SIZES = np.array([100.0, 1000.0, 20_000.0])
N_SOURCES = np.array([2.0, 1.0, 1.0])


def compute_mixing_weights(exponent: float) -> np.ndarray:
    powers = np.array([100, 100, 1000, 20_000]) ** exponent
    return powers / powers.sum()


def test_exponent_meets_target_entropy():
    weights = compute_mixing_weights(
        solve_exponent(
            SIZES, N_SOURCES, MixtureConfig(target_entropy=0.8, max_epochs=1000)
        )
    )
    assert -weights @ np.log(weights) / np.log(4) == pytest.approx(0.8)


def test_max_epochs_takes_precedence_over_target_entropy():
    weights = compute_mixing_weights(
        solve_exponent(
            SIZES,
            N_SOURCES,
            MixtureConfig(budget=0.5, target_entropy=0.99, max_epochs=3),
        )
    )
    assert weights[0] * 0.5 * 21_200 / 100 == pytest.approx(3)


def test_exponent_is_one_when_target_entropy_is_already_met():
    assert solve_exponent(SIZES, N_SOURCES, MixtureConfig(target_entropy=0.1)) == 1
    assert (
        solve_exponent(SIZES[2:], N_SOURCES[2:], MixtureConfig(target_entropy=1)) == 1
    )


def test_rejects_infeasible_budget():
    with pytest.raises(ValueError, match="budget"):
        MixtureConfig(budget=3, max_epochs=2)


def test_each_source_meets_quota_with_shuffled_epochs(many_tasks):
    sources = ["hot"] * 1500 + ["middle"] * 300 + [None] * 60 + [""] * 40
    rows = [
        (doc_id, source, 1 + doc_id * 7 % 40) for doc_id, source in enumerate(sources)
    ]
    config = MixtureConfig(budget=1.2, target_entropy=0.9, max_epochs=4, n_blocks=16)
    docs_df = make_dataframe(TOKEN_COUNTS_SCHEMA, rows)
    mixed_rows = collect_sorted_rows(mix_sources(docs_df, config))
    assert mixed_rows == collect_sorted_rows(
        mix_sources(docs_df.repartition(5), config)
    )

    source_sizes = {
        source: sum(size for _, row_source, size in rows if row_source == source)
        for source in set(sources)
    }
    (exponent,) = {row[-1] for row in mixed_rows}
    assert 0 < exponent < 1
    for source, source_size in source_sizes.items():
        quota = (
            1.2
            * sum(source_sizes.values())
            * source_size**exponent
            / sum(size**exponent for size in source_sizes.values())
        )
        source_rows = sorted(
            (position, epoch, doc_id, size)
            for doc_id, row_source, size, epoch, position, *_ in mixed_rows
            if row_source == source
        )
        cumulative_tokens = np.cumsum([size for *_, size in source_rows])
        assert abs(cumulative_tokens[-1] - quota) <= 20
        assert [
            position * quota + size / 2 for position, *_, size in source_rows
        ] == pytest.approx(cumulative_tokens)
        epochs = [
            [doc_id for _, epoch, doc_id, _ in source_rows if epoch == epoch_index]
            for epoch_index in range(source_rows[-1][1] + 1)
        ]
        assert len(epochs) <= 4
        assert all(len(set(epoch)) == len(epoch) for epoch in epochs)
        assert all(len(epoch) == sources.count(source) for epoch in epochs[:-1])
        assert len({tuple(epoch[:12]) for epoch in epochs}) == len(epochs)


def test_handles_edge_case_rows_and_colliding_columns():
    rows = [(1, "a", 5), (1, "a", 5), (None, None, 10), (2, "a", 0), (3, "b", None)]
    mixed_df = mix_sources(
        with_colliding_columns(make_dataframe(TOKEN_COUNTS_SCHEMA, rows)),
        MixtureConfig(budget=1),
    )
    assert collect_sorted_rows(mixed_df, "doc_id", "epoch", "weight", "block") == [
        (doc_id, 0, 0.5, "extra") for doc_id in (1, 1, None)
    ]


def test_handles_edge_case_documents_and_empty_input(spark, odd_dir, empty_dir):
    sampled_docs = set(
        collect_sorted_rows(
            queries.temperature_mixing(spark, odd_dir), "doc_id", "n_tokens"
        )
    )
    assert len(sampled_docs) > 20
    assert sampled_docs <= {
        (doc_id, len(reference_token_ids(text))) for doc_id, text in odd_rows() if text
    }
    assert collect_sorted_rows(queries.temperature_mixing(spark, empty_dir)) == []
