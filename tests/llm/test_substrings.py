"""Test that substring deduplication matches exact n-gram counting regardless of sketch and block size."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from dockcast.llm import queries
from dockcast.llm.substrings import CountMinConfig, remove_repeated_passages
from tests.llm.corpus import (
    make_corpus,
    sort_rows,
    odd_rows,
    run_duckdb_query,
    with_colliding_columns,
    words_in,
)
from tests.support.comparing import assert_same_rows
from tests.support.rows import collect_sorted_rows


def reference_deduplicated_words(
    texts: list[str | None], window_size: int
) -> list[list[str]]:
    def get_ngrams(words: list[str]) -> list[tuple]:
        return [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]

    counts = Counter(ngram for text in texts for ngram in get_ngrams(words_in(text)))
    deduplicated = []
    for words in map(words_in, texts):
        removed_indices = {
            start + offset
            for start, ngram in enumerate(get_ngrams(words))
            if counts[ngram] > 1
            for offset in range(window_size)
        }
        deduplicated.append(
            [word for index, word in enumerate(words) if index not in removed_indices]
        )
    return deduplicated


def test_matches_reference_on_edge_case_documents(spark, odd_dir):
    expected = []
    for (doc_id, text), remaining_words in zip(
        odd_rows(), reference_deduplicated_words([text for _, text in odd_rows()], 35)
    ):
        n_words = len(words_in(text))
        expected.append(
            (
                doc_id,
                n_words,
                n_words - len(remaining_words),
                hashlib.sha256(" ".join(remaining_words).encode()).hexdigest(),
            )
        )
    assert collect_sorted_rows(queries.substring_dedup(spark, odd_dir)) == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    "sketch",
    [CountMinConfig(depth=1, width_bits=6), CountMinConfig(width_bits=12)],
    ids=["crude", "sharp"],
)
def test_matches_reference_across_blocks_and_shards(sketch, many_tasks):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "b ", "é\n", "cc\t ", "d "], k=rng.randrange(30)))
        for _ in range(150)
    ]
    texts += ["the same six words each time"] * 75
    deduplicated_df = remove_repeated_passages(
        make_corpus(enumerate(texts)), 6, sketch, block_bytes=400
    )
    assert [
        words_in(text)
        for _, text in collect_sorted_rows(deduplicated_df, "doc_id", "text")
    ] == reference_deduplicated_words(texts, 6)


def test_distributes_heavily_duplicated_rows_across_partitions(many_tasks):
    deduplicated_df = remove_repeated_passages(
        make_corpus([(None, "a b c d")] * 2000 + [(1, "b c d e")]), 3, block_bytes=1000
    )
    actual = collect_sorted_rows(deduplicated_df.select("text", spark_partition_id()))
    assert [text for text, _ in actual] == [""] * 2000 + ["e"]
    assert max(Counter(partition_id for _, partition_id in actual).values()) < 1000


def test_matches_duckdb_on_sample_data(spark, sample_dir):
    expected = run_duckdb_query(sample_dir, queries.SUBSTRING_DEDUP_SQL)
    assert_same_rows(queries.substring_dedup(spark, sample_dir).toArrow(), expected)


def test_count_min_sketch_never_underestimates_and_rarely_overestimates():
    hashes = np.random.default_rng(0).integers(2**32, size=4000, dtype=np.uint32)
    frequencies = np.array([300, 2] + [1] * 3998)
    estimates = CountMinConfig(width_bits=14).estimates(np.repeat(hashes, frequencies))
    true_counts = np.repeat(frequencies, frequencies)
    assert (estimates >= np.minimum(true_counts, 255)).all()
    assert (estimates > true_counts).mean() < 0.03


def test_preserves_whitespace_around_removed_spans():
    texts = [
        "x y z\n\nfirst  kept ",
        "head\tx y z tail",
        " lead  x  y z \n",
        " x y z ",
        None,
        "x y",
    ]
    deduplicated_df = remove_repeated_passages(
        with_colliding_columns(make_corpus(enumerate(texts))), window=3
    )
    assert collect_sorted_rows(
        deduplicated_df,
        "doc_id",
        "text",
        "n_words",
        "removed_spans.start",
        "removed_spans.stop",
        "block",
    ) == [
        (0, "first  kept ", 5, [0], [3], "extra"),
        (1, "head\ttail", 5, [1], [4], "extra"),
        (2, " lead", 4, [1], [4], "extra"),
        (3, "", 3, [0], [3], "extra"),
        (4, None, 0, [], [], "extra"),
        (5, "x y", 2, [], [], "extra"),
    ]


def test_handles_all_blank_texts_and_empty_input(spark, empty_dir):
    assert collect_sorted_rows(
        remove_repeated_passages(make_corpus([(1, None), (2, " ")])), "text", "n_words"
    ) == [(" ", 0), (None, 0)]
    assert collect_sorted_rows(queries.substring_dedup(spark, empty_dir)) == []
