"""Incrementally assign IDs to words in a text stream without rehashing the vocabulary for each batch."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dockcast.llm.arrays import HASH_MULTIPLIER, flatten_bytes

_SLOT_BITS = 22


class WordTable:
    """Vocabulary of distinct ``words`` in insertion order. The empty word has ID 0.

    Arrow rebuilds its hash tables on every call. This table persists across calls: a cheap hash selects one candidate
    word, and an equality check confirms the match. Only the few words with slot collisions need an Arrow hash table.
    """

    def __init__(self) -> None:
        self.words = pa.array([b""], pa.large_binary())
        self._slots = np.zeros(2**_SLOT_BITS, np.int32)
        self._crowded_out = np.zeros(1, np.int64)

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's ID (its index in the table), or -1 if it is missing."""
        word_ids = self._slots.take(_slots_of(words))
        misses = np.flatnonzero(pc.not_equal(self.words.take(word_ids), words))
        overflow_idx = (
            pc.index_in(words.take(misses), self.words.take(self._crowded_out))
            .fill_null(-1)
            .to_numpy()
        )
        word_ids[misses] = np.where(
            overflow_idx < 0, -1, self._crowded_out[overflow_idx]
        )
        return word_ids

    def number(self, words: pa.Array) -> np.ndarray:
        """Insert any unseen words and return each word's ID."""
        word_ids = self.find(words)
        misses = np.flatnonzero(word_ids < 0)
        new_words = words.take(misses).dictionary_encode()
        new_ids = len(self.words) + np.arange(len(new_words.dictionary))
        slots = _slots_of(new_words.dictionary)
        is_free = self._slots[slots] == 0
        self._slots[slots[is_free]] = new_ids[is_free]
        self._crowded_out = np.concatenate(
            [self._crowded_out, new_ids[self._slots[slots] != new_ids]]
        )
        self.words = pa.concat_arrays([self.words, new_words.dictionary])
        word_ids[misses] = new_ids[new_words.indices.to_numpy()]
        return word_ids

    def keep_first(self, n_words: int) -> None:
        """Truncate the vocabulary to its first ``n_words`` words."""
        self.words = self.words[:n_words]
        self._slots *= self._slots < n_words
        self._crowded_out = self._crowded_out[self._crowded_out < n_words]


def _slots_of(words: pa.Array) -> np.ndarray:
    """Hash each word's first and last eight bytes to a slot index."""
    data, offsets = flatten_bytes(words)
    byte_windows = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    excess_bits = (64 - 8 * np.minimum(np.diff(offsets), 8)).astype(np.uint8)
    hashes = np.zeros(len(words), np.uint64)
    for starts in (offsets[:-1], np.maximum(offsets[1:] - 8, offsets[:-1])):
        hashes ^= byte_windows[starts] << excess_bits
        hashes ^= hashes >> 32
        hashes *= np.uint64(HASH_MULTIPLIER)
    return (hashes >> (64 - _SLOT_BITS)).view(np.int64)
