"""Toxicity scoring: deobfuscate each text, then score it with a weighted lexicon learned from labels."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    ln,
    nvl,
    xxhash64,
)

from dockcast.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    offsets_to_group_ids,
    run_start_mask,
)
from dockcast.llm.deobfuscation import Deobfuscator, count_corpus_ngrams
from dockcast.llm.tasks import (
    CachedBroadcast,
    arrow_schema,
    map_texts,
    to_record_batch,
    slice_batches,
    stored,
)
from dockcast.llm.text import ALPHANUMERIC_TABLE, Words

# A word's features are its prefixes of these lengths, with a trailing space as the end-of-word marker.
_STEM_LENGTHS = (4, 5, 6, 7, 8, 32)
_UNICODE_PUNCTUATION = "“”‘’„«»‹›¿¡–—…"
_FEATURE_COUNTS_SCHEMA = "feature string, n_docs bigint, n_toxic bigint"
# Minimum log-likelihood ratio for a candidate feature, reached by chance about once in 100,000.
_MIN_EVIDENCE = 9.0
_PENALTY, _N_STEPS = 0.05, 1000
# Toxic words tend to co-occur. Feature dropout trains each one to be sufficient on its own.
_DROPOUT = 0.4
# Prior probability that a text is toxic, weighted as one pseudo-observation.
_PRIOR = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression over stems. Each word maps to its top-ranked lexicon stem, counted once per text."""

    restorer: Deobfuscator
    lexicon: dict[str, float]
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic. ``texts`` must already be deobfuscated."""
        text_ids, feature_ids = _extract_first_stem_features(texts, list(self.lexicon))
        weights = np.fromiter(self.lexicon.values(), float)
        return _sigmoid(
            self.bias + np.bincount(text_ids, weights[feature_ids], len(texts))
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 20_000,
    max_features: int = 2_000,
) -> ToxicityModel:
    """Fit the character model on all ``docs`` and the lexicon on ``labels`` (``doc_id``, ``toxic``).

    The classifier trains on a hash-based sample of up to ``max_labels`` texts and keeps up to ``max_features``
    features. Null labels and ids are ignored. Texts are deduplicated and treated as toxic if any copy is labeled
    toxic. With no labels, every text scores 0.1.
    """
    deobfuscator = Deobfuscator(count_corpus_ngrams(docs))
    sample_df = stored(
        deobfuscate_texts(
            _sample_labeled_texts(docs, labels, max_labels), deobfuscator, ["toxic"]
        ).toDF("toxic", "text")
    )
    features = _select_features(sample_df, max_features)

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        text_ids, feature_ids = _extract_first_stem_features(texts, features)
        return [
            to_binary_array(
                feature_ids.astype("<i4"),
                np.searchsorted(text_ids, np.arange(len(texts) + 1)),
            )
        ]

    examples = map_texts(
        sample_df, extract_features, "features binary", ["toxic"]
    ).toArrow()
    examples = examples.sort_by([("toxic", "ascending"), ("features", "ascending")])
    feature_bytes, offsets = flatten_bytes(examples["features"].combine_chunks())
    weights, bias = _fit_logistic(
        offsets_to_group_ids(offsets // 4),
        feature_bytes.view("<i4"),
        examples["toxic"].to_numpy(),
        len(features),
    )
    return ToxicityModel(deobfuscator, dict(zip(features, weights.tolist())), bias)


def toxicity_scores(
    docs: DataFrame, model: ToxicityModel, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``keep_cols`` and a toxicity ``score`` from 0 to 1 that depends only on the row's full text.

    Null and empty texts score the same as a text with no toxic words. Text length does not dilute the score. Every row
    is scored, even if its id is null or duplicated. Other columns are not read, and empty input gives empty output.
    """
    broadcast_model = CachedBroadcast(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        return [
            broadcast_model.get().score(
                _deobfuscate_batch(texts, broadcast_model.get().restorer)
            )
        ]

    return map_texts(docs, score_batch, "score double", keep_cols)


def deobfuscate_texts(
    docs: DataFrame, deobfuscator: Deobfuscator, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``keep_cols`` and ``restored``, the lowercased and deobfuscated text. Nulls become empty strings."""
    broadcast_deobfuscator = CachedBroadcast(docs.sparkSession, deobfuscator)
    return map_texts(
        docs,
        lambda texts: [_deobfuscate_batch(texts, broadcast_deobfuscator.get())],
        "restored string",
        keep_cols,
    )


def _deobfuscate_batch(texts: pa.Array, deobfuscator: Deobfuscator) -> pa.Array:
    return pa.array(
        [
            deobfuscator.restore(text.decode(errors="replace"))
            for text in texts.to_pylist()
        ],
        pa.large_binary(),
    )


def _sample_labeled_texts(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    valid_labels_df = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("toxic")
    ).dropna()
    sampled_labels_df = (
        valid_labels_df.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(sample_size)
    )
    labeled_df = docs.select("doc_id", "text").join(
        broadcast(sampled_labels_df), "doc_id"
    )
    texts_df = stored(
        labeled_df.groupBy("text").agg(
            F.max("toxic").alias("toxic"), xxhash64("text").alias("draw")
        )
    )
    # Many texts may share an id, so apply the limit to the texts too.
    return texts_df.join(
        broadcast(texts_df.select("draw").orderBy("draw").limit(sample_size)),
        "draw",
        "left_semi",
    )


def _extract_stems(words: pa.Array) -> Iterator[pa.Array]:
    terminated_words = pc.binary_join_element_wise(
        pc.utf8_trim(words.cast(pa.string()), _UNICODE_PUNCTUATION), "", " "
    )
    return (
        pc.utf8_slice_codeunits(terminated_words, 0, length) for length in _STEM_LENGTHS
    )


def _lookup_stem_indices(words: pa.Array, features: pa.Array) -> list[np.ndarray]:
    """For each stem length, return the index of each word's stem in ``features``, or ``len(features)`` if absent."""
    return [
        pc.index_in(stems, features).fill_null(len(features)).to_numpy()
        for stems in _extract_stems(words)
    ]


def _distinct_text_feature_pairs(
    words: Words, feature_id_arrays: Iterable[np.ndarray], n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text, feature) index pairs, given arrays with one feature id per word."""
    text_keys = offsets_to_group_ids(words.bounds) << 32
    pairs = np.sort(
        np.concatenate(
            [
                (text_keys | feature_ids)[feature_ids < n_features]
                for feature_ids in feature_id_arrays
            ]
        )
    )
    return np.divmod(pairs[run_start_mask(pairs)], 2**32)


def _extract_first_stem_features(
    texts: pa.Array, features: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts, ALPHANUMERIC_TABLE)
    vocab, word_ids = words.vocabulary()
    top_feature_ids = np.minimum.reduce(
        _lookup_stem_indices(vocab, pa.array(features, pa.string()))
    )
    return _distinct_text_feature_pairs(
        words, [top_feature_ids[word_ids]], len(features)
    )


def _select_features(sample_df: DataFrame, max_features: int) -> list[str]:
    """Select the features overrepresented in toxic texts, ranked by descending log-likelihood ratio."""
    schema = arrow_schema(_FEATURE_COUNTS_SCHEMA)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slice_batches(batches):
            words = Words(texts, ALPHANUMERIC_TABLE)
            vocab, word_ids = words.vocabulary()
            features = pa.concat_arrays(list(_extract_stems(vocab))).unique()
            text_ids, feature_ids = _distinct_text_feature_pairs(
                words,
                (
                    stem_indices[word_ids]
                    for stem_indices in _lookup_stem_indices(vocab, features)
                ),
                len(features),
            )
            toxic_feature_ids = feature_ids[batch["toxic"].to_numpy()[text_ids] == 1]
            n_docs, n_toxic = (
                np.bincount(ids, minlength=len(features))
                for ids in (feature_ids, toxic_feature_ids)
            )
            yield to_record_batch([features, n_docs, n_toxic], schema)

    base_rate = sample_df.agg(
        (coalesce(F.sum("toxic"), lit(0)) + _PRIOR) / (count("*") + 1)
    ).first()[0]
    counts_df = (
        sample_df.mapInArrow(count_features, _FEATURE_COUNTS_SCHEMA)
        .groupBy("feature")
        .sum()
        .toDF("feature", "n_docs", "n_toxic")
    )
    n_docs = col("n_docs")
    n_toxic = col("n_toxic")
    n_clean = n_docs - n_toxic
    log_likelihood_ratio = n_toxic * ln(n_toxic / n_docs / base_rate) + nvl(
        n_clean * ln(n_clean / n_docs / (1 - base_rate)), lit(0)
    )
    significant_df = counts_df.filter(
        (n_toxic / n_docs >= (1 + base_rate) / 2)
        & (log_likelihood_ratio >= _MIN_EVIDENCE)
    )
    # Break ties with the longest stem that has no end-of-word marker, as it is least likely to match a benign word.
    ranked_df = significant_df.orderBy(
        log_likelihood_ratio.desc(),
        col("feature").endswith(" "),
        -F.length("feature"),
        "feature",
    )
    return [row.feature for row in ranked_df.limit(max_features).collect()]


def _fit_logistic(
    text_ids: np.ndarray, feature_ids: np.ndarray, labels: np.ndarray, n_features: int
) -> tuple[np.ndarray, float]:
    """Fit ridge logistic regression with RMSprop. Weights are non-negative, so benign words cannot lower a score."""
    params = np.zeros(n_features + 1)
    squared_grads = np.full(n_features + 1, 1e-6)
    params[-1] = np.log(
        (labels.sum() + _PRIOR) / (len(labels) - labels.sum() + 1 - _PRIOR)
    )
    rng = np.random.default_rng(0)
    for learning_rate in np.linspace(1, 0, _N_STEPS):
        keep_mask = rng.random(len(feature_ids)) >= _DROPOUT
        errors = (
            _sigmoid(
                params[-1]
                + np.bincount(text_ids, params[feature_ids] * keep_mask, len(labels))
            )
            - labels
        )
        weight_gradient = (
            np.bincount(feature_ids, errors[text_ids] * keep_mask, n_features)
            + _PENALTY * params[:-1]
        )
        gradient = np.append(
            weight_gradient, errors.sum() + _sigmoid(params[-1]) - _PRIOR
        )
        squared_grads = 0.95 * squared_grads + gradient**2
        params -= learning_rate * gradient / np.sqrt(squared_grads + 1)
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
