"""Train the attention model on every token of a corpus, and score documents with it."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from copy import deepcopy
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64

from dockcast.llm.arrays import to_binary_array, flatten_bytes
from dockcast.llm.attention import Architecture, AttentionModel
from dockcast.llm.tasks import (
    CachedBroadcast,
    arrow_schema,
    map_binary,
    to_record_batch,
    slice_batches,
    small_arrow_batches,
    stored,
)
from dockcast.llm.tokenizing import Encoder, token_ids

_DELTA_SCHEMA = "start bigint, n_tokens bigint, change binary"
_VALUES_PER_CHUNK = 2**15
_N_SAMPLES = 2**20


def encode_corpus(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    tokenizer_path: str | None = None,
) -> tuple[DataFrame, int]:
    """Tokenize and materialize the corpus, and return it with the vocabulary size.

    The result has the ``keep`` columns and ``token_ids``, packed using the smallest integer type that fits.
    """
    vocabulary_size = Encoder(tokenizer_path).vocabulary_size
    return (
        stored(token_ids(docs, keep, tokenizer_path, _token_id_dtype(vocabulary_size))),
        vocabulary_size,
    )


def train_model(
    encoded_docs: DataFrame,
    vocabulary_size: int,
    architecture: Architecture = Architecture(),
    average_after: Sequence[float] = (0.05, 0.25),
) -> AttentionModel:
    """Train for one epoch on the ``token_ids`` produced by :func:`encode_corpus`.

    Each task trains a local replica. The replicas are averaged, weighted by token count, after each fraction of the
    documents in ``average_after`` and at the end. Only the fixed-size average is collected to the driver. As with any
    local SGD, the result depends slightly on how the rows are partitioned.

    Null token ids are treated as empty text, duplicate rows count separately, and empty input leaves the model uniform.
    """
    model = AttentionModel(vocabulary_size, architecture)
    split_key = pmod(xxhash64("doc_id"), lit(_N_SAMPLES)) / _N_SAMPLES
    for low, high in pairwise([0, *sorted(average_after), 1]):
        model.load(
            _train_and_average(
                encoded_docs.filter((low <= split_key) & (split_key < high)), model
            )
        )
    return model


def score_documents(
    encoded_docs: DataFrame, model: AttentionModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score each document, returning the ``keep`` columns, ``n_subwords`` and ``score``.

    The score is the log10 probability of the ``token_ids`` plus one end token. Null and empty texts are scored on the
    end token alone, and long texts use as many windows as needed. Every row is scored, even with a null or duplicate
    id. Other columns are not read, and empty input returns no rows.
    """
    broadcast_model = CachedBroadcast(encoded_docs.sparkSession, model)

    def score_batch(packed_ids: pa.Array) -> list[np.ndarray]:
        ids, offsets = _unpack_token_ids(packed_ids, broadcast_model.get())
        return [np.diff(offsets) + 1, broadcast_model.get().score(ids, offsets)]

    return map_binary(
        encoded_docs, _ids(), score_batch, "n_subwords bigint, score double", keep
    )


def _ids() -> Column:
    return coalesce("token_ids", lit(b"")).alias("token_ids")


def _token_id_dtype(vocabulary_size: int) -> np.dtype:
    return np.min_scalar_type(vocabulary_size).newbyteorder("<")


def _unpack_token_ids(
    packed_ids: pa.Array, model: AttentionModel
) -> tuple[np.ndarray, np.ndarray]:
    (data, offsets), id_dtype = flatten_bytes(packed_ids), _token_id_dtype(model.end_id)
    return data.view(id_dtype), offsets // id_dtype.itemsize


def _train_and_average(encoded_docs: DataFrame, model: AttentionModel) -> np.ndarray:
    broadcast_model = CachedBroadcast(encoded_docs.sparkSession, model)
    schema = arrow_schema(_DELTA_SCHEMA)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = deepcopy(broadcast_model.get())
        n_tokens = 0
        initial_state = local_model.state()
        for _, packed_ids in slice_batches(batches, 0):
            ids, offsets = _unpack_token_ids(packed_ids, local_model)
            local_model.learn(ids, offsets)
            n_tokens += len(ids) + len(packed_ids)
        if n_tokens:
            # Deltas are zero for tokens this task has not seen, so they compress well.
            starts = np.arange(0, len(initial_state), _VALUES_PER_CHUNK)
            delta_chunks = to_binary_array(
                local_model.state() - initial_state,
                np.append(starts, len(initial_state)),
            )
            yield to_record_batch(
                [starts, np.full(len(starts), n_tokens), delta_chunks], schema
            )

    def average_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)
        token_totals = defaultdict(int)
        for batch, _ in slice_batches(batches, "change"):
            for start, n_tokens, delta in zip(*batch.to_pydict().values()):
                sums[start] += np.frombuffer(delta, np.float32) * np.float64(n_tokens)
                token_totals[start] += n_tokens
        for start, n_tokens in token_totals.items():
            yield to_record_batch(
                [
                    [start],
                    [n_tokens],
                    [(sums[start] / n_tokens).astype(np.float32).tobytes()],
                ],
                schema,
            )

    deltas = (
        encoded_docs.select(_ids())
        .mapInArrow(train_partition, _DELTA_SCHEMA)
        .repartition("start")
        .mapInArrow(average_deltas, _DELTA_SCHEMA)
    )
    state = model.state()
    with small_arrow_batches(encoded_docs.sparkSession):
        for start, _, delta in deltas.collect():
            state[start : start + _VALUES_PER_CHUNK] += np.frombuffer(delta, np.float32)
    return state
