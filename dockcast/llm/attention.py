"""A single-layer causal self-attention language model over subword ids, with manual backpropagation in numpy.

Each position attends to the embeddings of its own and earlier tokens in its window. The attention output is added to
its embedding (a residual connection), and a softmax of the sum gives mixture weights for a few latent classes, each a
distribution over the vocabulary. Next-token probabilities are thus exactly normalised, at a cost independent of
vocabulary size.

Activations have the axes (position, feature, window) and attention has (position, key, window). The other axes are
short, so numpy is fastest when its inner loops run across the windows of a batch.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from dockcast.llm.arrays import sizes_to_offsets, offsets_to_group_ids, concat_ranges

PADDING = -1

# Deliberately not a power of two, as such strides cause CPU cache conflicts.
_WINDOWS_PER_BATCH = 2064
_MAX_LOGIT = np.float32(30)
# Total probability mass that a class reserves for tokens it has never emitted.
_UNSEEN_MASS = 1e-3
_STEPS_PER_SMOOTHING = 256
_LEARNING_RATES = {
    "embeddings": 0.7,
    "query_key": 0.01,
    "value_output": 0.03,
    "distance_bias": 0.3,
}


@dataclass(frozen=True)
class Architecture:
    """Windows hold ``window`` tokens and advance by ``stride``. Each scores only its last ``stride`` positions."""

    width: int = 8
    window: int = 16
    stride: int = 12
    seed: int = 0

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.stride <= self.window:
            raise ValueError(
                "The width must be positive, and the stride between 1 and the window"
            )


class _Activations(NamedTuple):
    keys: np.ndarray
    own: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    read: np.ndarray
    classes: np.ndarray
    joint: np.ndarray


class AttentionModel:
    """Model parameters and optimiser state.

    The id ``vocabulary_size`` serves as both the BOS and EOS token: it fills the context before a document's first
    token, and it is the last token to be predicted.
    """

    def __init__(
        self, vocabulary_size: int, architecture: Architecture = Architecture()
    ):
        self.shape = architecture
        self.end_id = vocabulary_size
        self.n_steps = 0
        rng = np.random.default_rng(architecture.seed)
        n_ids = vocabulary_size + 1
        width = architecture.width
        self.parameters = {
            "embeddings": rng.standard_normal((n_ids, width), np.float32),
            "query_key": np.zeros((width, width), np.float32),
            "value_output": np.zeros((width, width), np.float32),
            "distance_bias": -np.abs(
                np.arange(architecture.window, dtype=np.float32) - 1
            )[:, None],
            "emissions": np.full((n_ids, width), 1 / n_ids, np.float32),
        }
        self._squares = {
            name: np.zeros(len(self.parameters[name]), np.float32)
            for name in _LEARNING_RATES
        }
        self._class_totals = np.ones(width, np.float32)
        self._overlap = architecture.window - architecture.stride
        self._distances = np.arange(self._overlap, architecture.window)[
            :, None
        ] - np.arange(architecture.window)

    def windows(
        self, token_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sliding windows that score every token and EOS exactly once, and each window's document index.

        Each row holds the window's tokens plus the next token. The last window of a document is padded.
        """
        stride, overlap = self.shape.stride, self._overlap
        n_windows = np.diff(offsets) // stride + 1
        doc_starts = sizes_to_offsets(n_windows * stride + overlap + 1)
        padded = np.full(doc_starts[-1] + self.shape.window + 1, PADDING, np.int32)
        for start, doc_tokens in zip(
            (doc_starts + overlap + 1).tolist(), np.split(token_ids, offsets[1:-1])
        ):
            padded[start - overlap - 1 : start + len(doc_tokens) + 1] = self.end_id
            padded[start : start + len(doc_tokens)] = doc_tokens
        doc_indices = offsets_to_group_ids(sizes_to_offsets(n_windows))
        window_starts = doc_starts[doc_indices] + stride * concat_ranges(
            np.zeros_like(n_windows), n_windows
        )
        return (
            sliding_window_view(padded, self.shape.window + 1)[window_starts],
            doc_indices,
        )

    def score(self, token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each document, including its EOS token."""
        windows, doc_indices = self.windows(token_ids, offsets)
        window_log_probs = np.empty(len(windows))
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            window_log_probs[batch] = self.log_probabilities(windows[batch]).sum(axis=1)
        return np.bincount(doc_indices, window_log_probs, len(offsets) - 1) / np.log(10)

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the natural log probability at each scored position of the windows, or 0 for padding."""
        tokens = windows.T.astype(np.intp, order="C")
        activations = self._forward(tokens)
        probabilities = activations.joint.sum(axis=1) / activations.classes.sum(axis=1)
        return (np.log(probabilities) * (tokens[self._overlap + 1 :] != PADDING)).T

    def _forward(self, tokens: np.ndarray) -> _Activations:
        parameters = self.parameters
        keys = _gather_transposed(parameters["embeddings"], tokens[:-1])
        residual = keys[self._overlap :]
        queries = parameters["query_key"] @ residual
        attention = _clip_logits(self._dots_with_keys(queries, keys))
        for position, scores in enumerate(attention):
            unmasked_scores = scores[: self._overlap + position + 1]
            np.exp(unmasked_scores, out=unmasked_scores)
        # Apply the causal mask: keys at a negative distance are future tokens.
        attention *= (
            np.exp(parameters["distance_bias"][self._distances])
            * (self._distances >= 0)[..., None]
        )
        attention *= 1 / attention.sum(axis=1, keepdims=True)
        context = self._sums_over_keys(attention, keys)
        logits = parameters["value_output"] @ context
        logits += residual
        class_weights = np.exp(_clip_logits(logits), out=logits)
        joint = _gather_transposed(parameters["emissions"], tokens[self._overlap + 1 :])
        joint *= 1 / self._class_totals[:, None]
        joint *= class_weights
        return _Activations(
            keys, residual, queries, attention, context, class_weights, joint
        )

    def gradients(self, tokens: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Compute the log-likelihood gradients and the class posterior at each scored position.

        ``tokens`` has one column per window. The embedding gradient is returned per key, in the activation layout.
        """
        keys, residual, queries, attention, context, prior, posterior = self._forward(
            tokens
        )
        loss_mask = tokens[self._overlap + 1 :, None] != PADDING
        prior *= loss_mask / prior.sum(axis=1, keepdims=True)
        posterior *= loss_mask / posterior.sum(axis=1, keepdims=True)
        d_logits = np.subtract(posterior, prior, out=prior)
        d_context = self.parameters["value_output"].T @ d_logits
        d_scores = self._dots_with_keys(d_context, keys)
        d_scores -= np.einsum("pfw,pfw->pw", d_context, context)[:, None]
        d_scores *= attention
        d_queries = self._sums_over_keys(d_scores, keys)
        d_keys = self._sums_over_positions(attention, d_context)
        d_keys += self._sums_over_positions(d_scores, queries)
        d_keys[self._overlap :] += d_logits
        d_keys[self._overlap :] += self.parameters["query_key"].T @ d_queries
        d_bias = np.bincount(
            np.maximum(self._distances, 0).ravel(),
            np.einsum("pkw->pk", d_scores).ravel(),
        )
        gradients = {
            "embeddings": d_keys,
            "query_key": (d_queries @ residual.mT).sum(axis=0),
            "value_output": (d_logits @ context.mT).sum(axis=0),
            "distance_bias": d_bias.astype(np.float32)[:, None],
        }
        return gradients, posterior

    def _dots_with_keys(self, vectors: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Compute each position's dot product with each key. This and the next two methods skip masked pairs."""
        dot_products = np.zeros(
            (self.shape.stride, self.shape.window, keys.shape[2]), np.float32
        )
        for position in range(self.shape.stride):
            unmasked = slice(self._overlap + position + 1)
            np.einsum(
                "fw,kfw->kw",
                vectors[position],
                keys[unmasked],
                out=dot_products[position, unmasked],
            )
        return dot_products

    def _sums_over_keys(self, weights: np.ndarray, keys: np.ndarray) -> np.ndarray:
        sums = np.empty((self.shape.stride, *keys.shape[1:]), np.float32)
        for position in range(self.shape.stride):
            unmasked = slice(self._overlap + position + 1)
            np.einsum(
                "kw,kfw->fw",
                weights[position, unmasked],
                keys[unmasked],
                out=sums[position],
            )
        return sums

    def _sums_over_positions(
        self, weights: np.ndarray, vectors: np.ndarray
    ) -> np.ndarray:
        sums = np.empty((self.shape.window, *vectors.shape[1:]), np.float32)
        for key in range(self.shape.window):
            unmasked = slice(max(key - self._overlap, 0), None)
            np.einsum(
                "pw,pfw->fw", weights[unmasked, key], vectors[unmasked], out=sums[key]
            )
        return sums

    def learn(self, token_ids: np.ndarray, offsets: np.ndarray) -> None:
        """Train for one epoch over the documents' shuffled windows, taking one step per batch."""
        windows, _ = self.windows(token_ids, offsets)
        order = np.random.default_rng([self.shape.seed, self.n_steps]).permutation(
            len(windows)
        )
        for batch in np.array_split(order, -(-len(order) // _WINDOWS_PER_BATCH)):
            self._step(windows.take(batch, axis=0).T.astype(np.intp, order="C"))

    def _step(self, tokens: np.ndarray) -> None:
        """Update the network with row-wise Adagrad and the class emissions with one step of online EM."""
        gradients, posterior = self.gradients(tokens)
        unique_ids, inverse = _unique_ids_with_inverse(tokens, self.end_id + 1)
        gradients["embeddings"] = _scatter_add(
            inverse[:-1], gradients["embeddings"], len(unique_ids)
        )
        for name, gradient in gradients.items():
            rows = unique_ids if name == "embeddings" else slice(None)
            self._squares[name][rows] += (
                np.einsum("rf,rf->r", gradient, gradient) / gradient.shape[1]
            )
            gradient *= (
                _LEARNING_RATES[name] / np.sqrt(self._squares[name][rows] + 1e-2)
            )[:, None]
            self.parameters[name][rows] += gradient

        self.n_steps += 1
        counts = _scatter_add(inverse[self._overlap + 1 :], posterior, len(unique_ids))
        # Weight later batches more heavily, since their class assignments come from better parameters.
        counts *= (
            self._class_totals.sum() * ((1 + 1 / self.n_steps) ** 6 - 1) / counts.sum()
        )
        self.parameters["emissions"][unique_ids] += counts
        self._class_totals += counts.sum(axis=0)
        if self.n_steps % _STEPS_PER_SMOOTHING == 0 or self._class_totals.max() > 100:
            self._smooth()

    def _smooth(self) -> None:
        """Rescale emission counts to a mean total of 1 per class, and apply a floor to avoid zero probabilities."""
        emissions = self.parameters["emissions"]
        emissions *= self.shape.width / emissions.sum()
        np.maximum(emissions, np.float32(_UNSEEN_MASS / len(emissions)), out=emissions)
        self._class_totals = emissions.sum(axis=0, dtype=np.float64).astype(np.float32)

    def state(self) -> np.ndarray:
        """Flatten the parameters and optimiser state into one vector, normalised so replicas can be averaged."""
        self._smooth()
        arrays = [
            *self.parameters.values(),
            *self._squares.values(),
            np.float32([self.n_steps]),
        ]
        return np.concatenate([array.ravel() for array in arrays])

    def load(self, state: np.ndarray) -> None:
        """Restore the model from a vector in the format returned by :meth:`state`."""
        arrays = [*self.parameters.values(), *self._squares.values()]
        for array, start in zip(
            arrays, sizes_to_offsets([array.size for array in arrays])
        ):
            array[...] = state[start : start + array.size].reshape(array.shape)
        self.n_steps = round(float(state[-1]))
        self._smooth()


def _clip_logits(logits: np.ndarray) -> np.ndarray:
    if logits.min() < -_MAX_LOGIT or logits.max() > _MAX_LOGIT:
        np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT, out=logits)
    return logits


def _gather_transposed(table: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(table.take(ids, axis=0).mT)


def _unique_ids_with_inverse(
    tokens: np.ndarray, n_ids: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique token ids and each token's index into them. Padding maps to one past the last index."""
    is_present = np.zeros(n_ids + 1, bool)
    is_present[tokens] = True
    unique_ids = np.flatnonzero(is_present[:PADDING])
    id_to_index = np.empty(n_ids + 1, np.intp)
    id_to_index[unique_ids], id_to_index[PADDING] = np.arange(len(unique_ids)), len(
        unique_ids
    )
    return unique_ids, id_to_index.take(tokens)


def _scatter_add(
    indices: np.ndarray, activations: np.ndarray, n_rows: int
) -> np.ndarray:
    sums = np.empty((n_rows, activations.shape[1]), np.float32)
    for feature in range(sums.shape[1]):
        sums[:, feature] = np.bincount(
            indices.ravel(), activations[:, feature].ravel(), n_rows
        )[:n_rows]
    return sums
