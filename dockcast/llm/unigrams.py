"""Unigram language model with add-one smoothing, used as a baseline for learned model scores."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    log10,
    monotonically_increasing_id,
    size,
    when,
    xxhash64,
)

from dockcast.llm.arrays import sizes_to_offsets, offsets_to_group_ids
from dockcast.llm.frames import row_key
from dockcast.llm.tasks import (
    CachedBroadcast,
    arrow_schema,
    map_texts,
    to_record_batch,
    slice_batches,
    stored,
    text_bytes,
)
from dockcast.llm.text import LOWERCASE_TABLE, Words
from dockcast.llm.word_table import WordTable
from dockcast.operators.skew import salted_join

_COUNTS_SCHEMA = "word binary, count bigint"
_MAX_COUNT_BUFFER_BYTES = 12 * 2**20
_MAX_BROADCAST_WORD_LENGTH = 32
_OCCURRENCES_PER_SALT = 100_000


def word_counts(docs: DataFrame) -> DataFrame:
    """Count occurrences of each ``word`` after ASCII lowercasing. The empty word is the end-of-text token."""
    schema = arrow_schema(_COUNTS_SCHEMA)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, counts = WordTable(), np.zeros(1, np.int64)
        for _, texts in slice_batches(batches):
            new_counts = np.bincount(
                vocab.number(Words(texts, LOWERCASE_TABLE).array()),
                minlength=len(counts),
            )
            new_counts[: len(counts)] += counts
            new_counts[0] += len(texts)
            counts = new_counts
            if vocab.words.nbytes > _MAX_COUNT_BUFFER_BYTES:
                yield to_record_batch([vocab.words, counts], schema)
                vocab, counts = WordTable(), np.zeros(1, np.int64)
        if counts[0]:
            yield to_record_batch([vocab.words, counts], schema)

    # Each task pre-aggregates its counts, so repartition first to skip Spark's map-side aggregation.
    partial_counts = (
        docs.select(text_bytes())
        .mapInArrow(count_partition, _COUNTS_SCHEMA)
        .repartition("word")
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def unigram_scores(
    docs: DataFrame, train_docs: DataFrame, n_frequent: int = 500_000
) -> DataFrame:
    """Score ``docs`` using the word counts of ``train_docs``, returning one row per ``row_key``.

    A text's tokens are its words plus an end-of-text token. ``base_score`` sums log10((c + 1) / (N + V + 1)) over
    them, where c is the token's training count, N (``train_tokens``) is the number of training tokens and V is the
    vocabulary size. ``n_known`` of the ``n_tokens`` are in the vocabulary. A null text has only the end-of-text
    token. If the training set is empty, every token has probability 1.

    Up to ``n_frequent`` of the most frequent short words are broadcast, which shrinks the join that looks up the
    remaining words. ``n_frequent`` does not affect the result.
    """
    counts = stored(word_counts(train_docs))
    n_end_tokens = F.sum(when(length("word") == 0, col("count")))
    totals = counts.agg(F.sum("count"), count("*"), n_end_tokens).first()
    train_tokens, vocab_size, n_end_tokens = (total or 0 for total in totals)
    short_words = counts.filter(length("word") <= _MAX_BROADCAST_WORD_LENGTH)
    frequent = short_words.filter(
        col("count") > _find_count_threshold(short_words, n_frequent)
    ).toArrow()
    vocab = WordTable()
    frequent_ids = vocab.number(
        frequent["word"].combine_chunks().cast(pa.large_binary())
    )
    # The extra trailing entry handles index -1, used for words outside the broadcast vocabulary.
    frequent_log_counts = np.bincount(
        frequent_ids, np.log10(frequent["count"].to_numpy() + 1), len(vocab.words) + 1
    )
    broadcast = CachedBroadcast(docs.sparkSession, (vocab, frequent_log_counts))

    def score_frequent_words(texts: pa.Array) -> list:
        frequent_vocab, vocab_log_counts = broadcast.get()
        words = Words(texts, LOWERCASE_TABLE)
        word_ids = frequent_vocab.find(tokens := words.array())
        log_counts = vocab_log_counts[word_ids]
        rare_words = pa.LargeListArray.from_arrays(
            sizes_to_offsets(word_ids < 0)[words.bounds], tokens.filter(word_ids < 0)
        )
        return [
            np.diff(words.bounds),
            np.bincount(offsets_to_group_ids(words.bounds), log_counts, len(texts)),
            rare_words,
        ]

    schema = "n_words bigint, frequent_sum double, rare array<binary>"
    partial_scores = map_texts(
        docs.select("text", row_key()), score_frequent_words, schema, ["row_key"]
    )
    partial_scores = stored(
        partial_scores.withColumn("number", monotonically_increasing_id())
    )
    frequent_scores = partial_scores.groupBy("row_key").agg(
        count("*").alias("n_rows"),
        F.max("n_words").alias("n_words"),
        F.max(col("n_words") - size("rare")).alias("n_frequent"),
        F.max("frequent_sum").alias("frequent_sum"),
    )
    rare_scores = (
        with_word_counts(
            partial_scores.select("row_key", "number", explode("rare").alias("word")),
            counts,
        )
        .groupBy("row_key")
        .agg(
            count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("rare_sum")
        )
    )
    return frequent_scores.join(rare_scores, "row_key", "left").selectExpr(
        "row_key",
        "n_words + 1 AS n_tokens",
        f"n_frequent + nvl(n_rare, 0) div n_rows + {min(n_end_tokens, 1)} AS n_known",
        f"{train_tokens}L AS train_tokens",
        f"frequent_sum + nvl(rare_sum, 0) / n_rows + log10({n_end_tokens + 1})"
        f" - (n_words + 1) * log10({train_tokens + vocab_size + 1}) AS base_score",
    )


def with_word_counts(
    occurrences: DataFrame,
    counts: DataFrame,
    uses_per_salt: int = _OCCURRENCES_PER_SALT,
) -> DataFrame:
    """Join each ``word`` occurrence to its ``count``, dropping words that have none.

    A word that is long, or rare in training, can still appear in most of the scored texts and skew the join. Its
    occurrences are salted by the text's ``number``. Hot keys are tracked by hash because word length is unbounded.
    """
    occurrences, counts = (
        df.withColumn("word_hash", xxhash64("word")) for df in (occurrences, counts)
    )
    join_keys = ["word_hash", "word"]
    hashes = occurrences.select("word_hash")
    return salted_join(
        occurrences, counts, join_keys, col("number"), uses_per_salt, counted=hashes
    ).drop("word_hash")


def _find_count_threshold(counts: DataFrame, max_words: int) -> int:
    """Return a count threshold that at most ``max_words`` words exceed.

    The histogram is safe to collect because N tokens produce at most sqrt(2N) distinct counts.
    """
    histogram = (
        counts.groupBy("count")
        .agg(count("*").alias("n_words"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    exceeds_limit = np.cumsum(histogram["n_words"].to_numpy()) > max_words
    return int(histogram["count"].to_numpy()[exceeds_limit].max(initial=0))
