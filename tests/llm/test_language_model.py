"""Test the attention model's mathematical properties and compare the unigram baseline with reference counts."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from dockcast.llm import queries
from dockcast.llm.arrays import sizes_to_offsets
from dockcast.llm.attention import PADDING, Architecture, AttentionModel
from dockcast.llm.language_model import score_documents, train_model
from dockcast.llm.tokenizing import token_ids
from dockcast.llm.unigrams import unigram_scores, with_word_counts
from tests.llm.corpus import (
    ascii_lower,
    make_corpus,
    sort_rows,
    odd_rows,
    reference_token_ids,
    with_colliding_columns,
    words_in,
)
from tests.support.rows import collect_sorted_rows

VOCAB_SIZE = 9


@pytest.fixture
def model() -> AttentionModel:
    """Return a model with random nonzero weights, so every parameter affects the output."""
    model = AttentionModel(VOCAB_SIZE, Architecture(width=4, window=6, stride=4))
    model.load(np.random.default_rng(0).uniform(0.1, 0.9, len(model.state())))
    return model


@pytest.mark.parametrize("sizes", [[0], [3, 4, 5, 0, 17]])
def test_windows_overlap_and_score_each_token_once(model, sizes):
    ids = np.arange(sum(sizes)) % VOCAB_SIZE
    offsets = sizes_to_offsets(sizes)
    windows, doc_indices = model.windows(ids, offsets)
    for doc_index, tokens in enumerate(np.split(ids, offsets[1:-1])):
        doc_windows = windows[doc_indices == doc_index]
        assert doc_windows[:, 3:][doc_windows[:, 3:] != PADDING].tolist() == [
            *tokens,
            VOCAB_SIZE,
        ]
        assert doc_windows[:, :3].tolist() == [
            [VOCAB_SIZE] * 3,
            *doc_windows[:-1, -3:].tolist(),
        ]


@pytest.mark.parametrize("position", range(4))
def test_predictions_are_normalized_and_causal(model, position):
    windows = np.random.default_rng(1).integers(VOCAB_SIZE, size=(VOCAB_SIZE + 1, 7))
    windows[:, : 3 + position], windows[:, 3 + position] = windows[
        0, : 3 + position
    ], np.arange(VOCAB_SIZE + 1)
    log_probs = model.log_probabilities(windows)
    assert np.exp(log_probs[:, position]).sum() == pytest.approx(1, abs=1e-5)
    np.testing.assert_allclose(
        log_probs[:, :position] - log_probs[0, :position], 0, atol=1e-6
    )


def test_gradients_match_finite_differences(model):
    windows, _ = model.windows(
        np.random.default_rng(2).integers(VOCAB_SIZE, size=14), np.array([0, 5, 14])
    )
    gradients, _ = model.gradients(windows.T)
    embedding_gradients = np.zeros_like(model.parameters["embeddings"])
    np.add.at(embedding_gradients, windows.T[:-1], gradients["embeddings"].mT)
    for name, gradient in (gradients | {"embeddings": embedding_gradients}).items():
        for index in np.ndindex(gradient.shape):
            log_likelihoods = []
            for step in (0.01, -0.02, 0.01):
                model.parameters[name][index] += step
                log_likelihoods.append(
                    model.log_probabilities(windows).sum(dtype=float)
                )
            assert gradient[index] == pytest.approx(
                (log_likelihoods[0] - log_likelihoods[1]) / 0.02, abs=5e-4
            ), name


def test_attention_learns_context_beyond_previous_token():
    # Two cycles of length four are interleaved, so the next token is predictable only from the second-to-last one.
    rng = np.random.default_rng(3)
    sequences = (
        (rng.integers(4, size=(16_000, 1, 2)) + np.arange(30)[:, None]) % 4
    ).reshape(16_000, 60)
    model = AttentionModel(4)
    model.learn(sequences[100:].ravel(), sizes_to_offsets([60] * 15_900))
    assert (
        10
        ** (
            -model.score(sequences[:100].ravel(), sizes_to_offsets([60] * 100)).sum()
            / 6100
        )
        < 2
    )


def reference_unigram_scores(
    rows: list[tuple], training_texts: list[str | None]
) -> list[tuple]:
    def tokenize(text: str | None) -> list[str | None]:
        return [*words_in(ascii_lower(text)), None]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    denominator = counts.total() + len(counts) + 1
    counts_per_doc = [
        (key, [counts[token] for token in tokenize(text)]) for key, text in rows
    ]
    return [
        (
            key,
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            sum(math.log10((n + 1) / denominator) for n in token_counts),
        )
        for key, token_counts in counts_per_doc
    ]


def assert_close(actual: list[tuple], expected: list[tuple]) -> None:
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=1e-10
    )


def test_scores_edge_case_documents(spark, odd_dir):
    def is_held_out(doc_id: int | None) -> bool:
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    scores_df = spark.createDataFrame(
        queries.language_model_scores(spark, odd_dir).toArrow()
    )
    expected = reference_unigram_scores(
        odd_rows(), [text for doc_id, text in odd_rows() if not is_held_out(doc_id)]
    )
    assert_close(
        collect_sorted_rows(
            scores_df, "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"
        ),
        sort_rows(expected),
    )
    assert collect_sorted_rows(
        scores_df, "doc_id", "held_out", "n_subwords"
    ) == sort_rows(
        (doc_id, is_held_out(doc_id), len(reference_token_ids(text)) + 1)
        for doc_id, text in odd_rows()
    )
    assert all(
        -math.inf < score < 0 for (score,) in collect_sorted_rows(scores_df, "score")
    )
    # Held-out prose has much lower perplexity than the uppercase document, even though the latter is in the training set.
    perplexities = dict(collect_sorted_rows(scores_df, "doc_id", "perplexity"))
    assert (
        3 * max(perplexities[doc_id] for doc_id in range(8, 36) if is_held_out(doc_id))
        < perplexities[38]
    )


def test_rare_word_join_matches_reference_scores():
    rows = [
        (1, "a A b c"),
        (1, "a A b c"),
        (2, "a b d " + "long" * 20),
        (3, "unseen a d"),
        (4, None),
    ]
    scores_df = unigram_scores(
        with_colliding_columns(make_corpus(rows)), make_corpus(rows[:3]), n_frequent=1
    ).drop("row_key")
    expected = reference_unigram_scores(rows[1:], [text for _, text in rows[:3]])
    assert_close(collect_sorted_rows(scores_df), sort_rows(row[1:] for row in expected))


def test_join_salts_hot_word_that_is_rare_in_training(spark, many_tasks):
    occurrences_df = spark.range(3000).selectExpr(
        "id AS number", "binary(string(IF(id < 2000, 0, id))) AS word"
    )
    counts_df = (
        spark.range(3000)
        .selectExpr("binary(string(id)) AS word", "1L AS count")
        .hint("merge")
    )
    joined_df = with_word_counts(occurrences_df, counts_df, uses_per_salt=100)
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            joined_df.groupBy(spark_partition_id()).sum("count")
        )
    ]
    assert sum(partition_sizes) == 3000
    assert max(partition_sizes) < 1000


def test_empty_training_set_gives_uniform_distribution():
    encoded_df = with_colliding_columns(
        token_ids(with_colliding_columns(make_corpus([(1, "hello world")])))
    )
    scores_df = score_documents(encoded_df, train_model(encoded_df.limit(0), 99_999))
    assert collect_sorted_rows(scores_df) == [(1, 3, pytest.approx(-15, abs=1e-3))]


def test_handles_empty_input(spark, empty_dir):
    assert collect_sorted_rows(queries.language_model_scores(spark, empty_dir)) == []
