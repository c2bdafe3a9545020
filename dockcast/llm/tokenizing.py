"""Encode a corpus into subword token ids using a ``tokenizers`` tokenizer file."""

import json
import os
from collections.abc import Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from dockcast.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    batch_by_size,
)
from dockcast.llm.tasks import CachedBroadcast, map_texts
from dockcast.llm.word_table import WordTable

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 800_000
_MAX_CACHED_BYTES = 40 * 2**20
_BYTES_PER_CALL = 2**17
# The pre-tokenization regex that byte-level tokenizers apply before merging.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A space followed by Latin, Greek, Cyrillic or common punctuation, which all regex engines classify identically. A
# plain word never ends in whitespace, so plain words can be concatenated without changing how they split.
_PLAIN_WORD_PATTERN = (
    r"^ [\x00-\x{52F}\x{2010}-\x{2027}]{0,60}[!-~\x{A1}-\x{52F}\x{2010}-\x{2027}]$"
)


class Encoder:
    """Produces the same ids as the tokenizer, without special tokens, but caches the encoding of each distinct word.

    A byte-level tokenizer never merges a space with the preceding non-whitespace character, so a text can be split
    there and the ids of its segments concatenated. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_path: str | None = None):
        """Read a tokenizer file; by default ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names."""
        path = Path(
            tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        self._definition = path.read_text(encoding="utf-8")
        config = json.loads(self._definition)
        tokenizer = Tokenizer.from_str(self._definition)
        self.vocabulary_size = max(tokenizer.get_vocab().values()) + 1
        self._by_words = _splits_before_spaces(config)
        self._ranks = (
            _get_mergeable_ranks(config["model"], tokenizer) if self._by_words else None
        )
        self._added_tokens = [
            token["content"] for token in config.get("added_tokens", [])
        ]
        self._known_ids = pa.array([], pa.large_binary())

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        table, word_ids, text_offsets = self._look_up(texts)
        return (
            np.diff(
                sizes_to_offsets(np.diff(flatten_bytes(table)[1])[word_ids])[
                    text_offsets
                ]
            )
            // TOKEN_ID_DTYPE.itemsize
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        table, word_ids, text_offsets = self._look_up(texts)
        data, word_offsets = flatten_bytes(table.take(word_ids))
        return (
            data.view(TOKEN_ID_DTYPE),
            word_offsets[text_offsets] // TOKEN_ID_DTYPE.itemsize,
        )

    def _look_up(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return a lookup table of encoded words, each input word's index into it, and the text offsets in words."""
        if not self._by_words:
            return (
                self._encode_each(texts),
                np.arange(len(texts)),
                np.arange(len(texts) + 1),
            )
        words, text_offsets = _segment_at_spaces(texts)
        word_ids = self._known.number(words)
        cached_words = self._known.words
        table = self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(cached_words[len(self._known_ids) :])]
        )
        if (
            len(cached_words) > _MAX_CACHED_WORDS
            or cached_words.nbytes + table.nbytes > _MAX_CACHED_BYTES
        ):
            # Frequent words tend to appear early, so evict the newer half when the cache is full.
            self._known.keep_first(len(cached_words) // 2)
            self._known_ids = table[: len(cached_words) // 2]
        return table, word_ids, text_offsets

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode plain words in a single tiktoken call, which is several times faster, and the rest individually."""
        if self._ranks is None:
            return self._encode_each(words)
        is_plain = pc.match_substring_regex(
            words.view(pa.large_string()), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        for token in self._added_tokens:
            is_plain &= ~pc.match_substring(words, token).to_numpy(zero_copy_only=False)
        rank_encoder, token_sizes = self._rank_encoder
        data, offsets = flatten_bytes(words.filter(is_plain))
        ids = rank_encoder.encode_to_numpy(
            data.tobytes().decode(), disallowed_special=()
        )
        encoded_plain = to_binary_array(
            ids, np.searchsorted(sizes_to_offsets(token_sizes[ids]), offsets)
        )
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(encoded_plain) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays(
            [encoded_plain, self._encode_each(words.filter(~is_plain))]
        ).take(indices)

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.large_binary())]
        for row_slice in batch_by_size(
            np.diff(flatten_bytes(texts)[1]), _BYTES_PER_CALL
        ):
            strings = [
                text.decode(errors="replace")
                for text in texts[row_slice].to_numpy(zero_copy_only=False)
            ]
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            chunks.append(
                to_binary_array(
                    np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE),
                    sizes_to_offsets(list(map(len, ids))),
                )
            )
        return pa.concat_arrays(chunks)

    @cached_property
    def _known(self) -> WordTable:
        return WordTable()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism, as Spark allocates one core to this task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _rank_encoder(self) -> tuple[tiktoken.Encoding, np.ndarray]:
        token_sizes = np.zeros(self.vocabulary_size, np.int64)
        token_sizes[list(self._ranks.values())] = list(map(len, self._ranks))
        return (
            tiktoken.Encoding(
                "words",
                pat_str=_PRETOKENIZE_PATTERN,
                mergeable_ranks=self._ranks,
                special_tokens={},
            ),
            token_sizes,
        )


def _get_mergeable_ranks(model: dict, tokenizer: Tokenizer) -> dict[bytes, int] | None:
    """Map token bytes to ranks, or return None if rank-based merging could give different ids than the merge list.

    The two are equivalent when ids increase in merge order and every merged token encodes to itself: two adjacent
    tokens that concatenate to another token must then be that token's merge pair.
    """
    if model["type"] != "BPE" or any(
        map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix"))
    ):
        return None
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    # Visible Latin-1 characters map to their own byte value, and characters from U+0100 map to the remaining bytes.
    alphabet = sorted(ByteLevel.alphabet())
    byte_values = sorted(range(256), key=lambda byte: chr(byte) not in alphabet)
    char_to_byte = dict(zip(map(ord, alphabet), byte_values))
    if (
        ids != sorted(set(ids))
        or not model["vocab"].keys() >= set(alphabet)
        or any(len(tokenizer.model.tokenize(token)) != 1 for token in merged_tokens)
        or model.get("ignore_merges")
    ):
        return None
    return {
        token.translate(char_to_byte).encode("latin-1"): model["vocab"][token]
        for token in alphabet + merged_tokens
    }


def _splits_before_spaces(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            token["rstrip"] or " " in token["content"]
            for token in config.get("added_tokens", [])
        )
    )


def _segment_at_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, text_offsets = flatten_bytes(texts)
    spaces = np.flatnonzero((data[1:] == ord(" ")) & (data[:-1] > ord(" "))) + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = True
    # Don't split after possible non-ASCII whitespace: in UTF-8, two bytes starting with C2 or three with E1 to E3.
    after_multibyte = spaces[data[spaces - 1] >= 0x80]
    two_back = data.take(after_multibyte - 2, mode="clip")
    three_back = data.take(after_multibyte - 3, mode="clip")
    is_boundary[
        after_multibyte[
            (two_back == 0xC2) | ((three_back >= 0xE1) & (three_back <= 0xE3))
        ]
    ] = False
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, text_offsets)


def token_counts(
    docs: DataFrame,
    keep_cols: Sequence[str] = ("doc_id",),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return ``keep_cols`` and ``n_tokens``, the token count of the full text (0 if null or empty)."""
    encoder = CachedBroadcast(docs.sparkSession, Encoder(tokenizer_path))
    return map_texts(
        docs, lambda texts: [encoder.get().count(texts)], "n_tokens bigint", keep_cols
    )


def token_ids(
    docs: DataFrame,
    keep_cols: Sequence[str] = ("doc_id",),
    tokenizer_path: str | None = None,
    id_dtype: np.dtype = TOKEN_ID_DTYPE,
) -> DataFrame:
    """Return ``keep_cols`` and ``token_ids``, the full text's ids packed as binary (default: little-endian uint32)."""
    encoder = CachedBroadcast(docs.sparkSession, Encoder(tokenizer_path))

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = encoder.get().encode(texts)
        return [to_binary_array(ids.astype(id_dtype, copy=False), offsets)]

    return map_texts(docs, encode, "token_ids binary", keep_cols)
