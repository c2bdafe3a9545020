"""Normalize leetspeak, spaced-out letters and repeated characters with a noisy-channel model.

An obfuscated word has many possible decodings: each character can be kept, replaced by a letter it resembles, or
deleted. These choices form a lattice, and the Viterbi algorithm finds the lowest-cost path under the channel model and
a character-level language model of the corpus. Words with no sign of obfuscation have only one path.
"""

import re
from collections.abc import Iterator
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.llm.tasks import slice_batches, text_bytes

# Leetspeak characters and character sequences, mapped to the letters they can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "tl",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
    "()": "o",
    "/\\": "a",
    "\\/": "v",
    "|)": "d",
    "|<": "k",
}
SEPARATOR_CHARS = " .-_*"

# Channel model costs, in nats, of replacing a lookalike with a letter, deleting a separator, and deleting a repeat.
_SUBSTITUTION_COST = 0.5
_SPACER_COST = 0.2
_REPETITION_COST = 1.5

_NGRAM_ORDER = 4
# Model alphabet: word boundary, a to z, any digit, any other lookalike, any non-ASCII character.
_BREAK = 0
_DIGIT = 27
_SIGN = 28
_FOREIGN = 29
_N_SYMBOLS = 30
_N_CONTEXTS = _N_SYMBOLS ** (_NGRAM_ORDER - 1)
# Penalty for leaving a digit or sign next to a letter. The corpus also contains obfuscated words, so without this
# the model could learn to prefer them.
_MIXTURE_COST = 6.0
_MOST_REMEMBERED_SPANS = 200_000
_LONGEST_REMEMBERED_SPAN = 64

_LETTER = r"[^\W\d_]"
_GLYPH = r"(?:[^\W_]|[!$+@€])"
_SPACED_LETTERS_PATTERN = (
    rf"[^\w\s]*+{_GLYPH}(?:[ .\-_*]{{1,3}}{_GLYPH}(?![^\W_])){{2,}}"
)
_OBFUSCATION_HINT_PATTERN = (
    rf"[\d$@€][^\w\s]?{_LETTER}|({_LETTER})(?:\1\1|[\d$+@€]|[!()*./<\\_|-]++[^\W_])"
)
_OBFUSCATED_SPAN_RE = re.compile(
    rf"(?<!\S)(?:{_SPACED_LETTERS_PATTERN}|(?=[!+|]{_LETTER}|\S*?(?:{_OBFUSCATION_HINT_PATTERN}))\S*[\w$+@€])"
)


def _char_to_symbol(char: str) -> int:
    if not char.isascii():
        return _FOREIGN
    if char.isalpha():
        return ascii_lowercase.index(char.lower()) + 1
    return _DIGIT if char.isdigit() else _SIGN if char in "$+@|" else _BREAK


_BYTE_TO_SYMBOL = bytes(_char_to_symbol(chr(byte)) for byte in range(256))
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def count_corpus_ngrams(docs: DataFrame) -> np.ndarray:
    """Count symbol 4-grams across all documents. The result has 30 ** 4 entries regardless of corpus size."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_N_SYMBOLS**_NGRAM_ORDER, np.int64)
        for _, texts in slice_batches(batches):
            counts += count_text_ngrams(b" ".join(texts.to_pylist()))
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], ["gram", "count"]
        )

    partial_counts = docs.select(text_bytes()).mapInArrow(
        count_partition, "gram bigint, count bigint"
    )
    ngrams, totals = (
        col.to_numpy()
        for col in partial_counts.groupBy("gram").agg(F.sum("count")).toArrow().columns
    )
    return np.bincount(ngrams, totals, _N_SYMBOLS**_NGRAM_ORDER)


def count_text_ngrams(text: bytes) -> np.ndarray:
    """Count symbol 4-grams in one text. Words are modelled independently, so the context resets at word boundaries."""
    symbols = np.frombuffer(
        (b" " * _NGRAM_ORDER + text + b" ").translate(
            _BYTE_TO_SYMBOL, _CONTINUATION_BYTES
        ),
        np.uint8,
    )
    contexts = np.zeros(len(symbols) - _NGRAM_ORDER + 1, np.int32)
    for offset in range(_NGRAM_ORDER - 1):
        shifted = symbols[offset : offset + len(contexts)]
        contexts = (contexts * _N_SYMBOLS + shifted) * (shifted != _BREAK)
    counts = np.bincount(
        contexts * _N_SYMBOLS + symbols[_NGRAM_ORDER - 1 :],
        minlength=_N_SYMBOLS**_NGRAM_ORDER,
    )
    counts[0] = 0
    return counts


class Deobfuscator:
    """Deobfuscates text using a language model built from n-gram counts with Witten-Bell smoothing."""

    def __init__(self, counts: np.ndarray):
        probs = np.full(_N_SYMBOLS, 1 / _N_SYMBOLS)
        for order in range(1, _NGRAM_ORDER + 1):
            order_counts = counts.reshape(-1, *[_N_SYMBOLS] * order).sum(axis=0)
            backoff_weight = np.count_nonzero(order_counts, axis=-1, keepdims=True) + 1
            probs = (order_counts + backoff_weight * probs) / (
                order_counts.sum(axis=-1, keepdims=True) + backoff_weight
            )
        self._costs = -np.log(probs, dtype=np.float32).ravel()
        self._costs[0] = 0
        self._remembered: dict[str, str] = {}

    def restore(self, text: str) -> str:
        """Lowercase the text and replace each possibly obfuscated or spaced-out word with its most likely decoding."""
        return _OBFUSCATED_SPAN_RE.sub(self._reading, text.lower())

    def _reading(self, match: re.Match) -> str:
        if len(span := match[0]) > _LONGEST_REMEMBERED_SPAN:
            return self.decode(span)[0]
        if span not in self._remembered:
            if len(self._remembered) >= _MOST_REMEMBERED_SPANS:
                self._remembered.clear()
            self._remembered[span] = (
                self.decode(span)[0] if any(map(str.isalpha, span)) else span
            )
        return self._remembered[span]

    def decode(self, span: str) -> tuple[str, float]:
        """Return the lowest-cost decoding of a span and its cost. Viterbi states are (position, context) pairs."""
        trellis: dict[int, dict] = {0: {0: (0.0, None)}}
        for pos in range(len(span)):
            states = trellis.pop(pos)
            for end, output_char, channel_cost in lattice_arcs(span, pos):
                next_states = trellis.setdefault(end, {})
                for context, (cost, path) in states.items():
                    model_cost, next_context = self.advance(context, output_char)
                    cost += channel_cost + model_cost
                    if (
                        next_context not in next_states
                        or cost < next_states[next_context][0]
                    ):
                        next_states[next_context] = (cost, (output_char, path))
        candidates = (
            (cost + self.advance(context, " ")[0], path)
            for context, (cost, path) in trellis[len(span)].items()
        )
        cost, path = min(candidates, key=lambda candidate: candidate[0])
        reversed_chars = []
        while path:
            output_char, path = path
            reversed_chars.append(output_char)
        return "".join(reversed(reversed_chars)), cost

    def advance(self, context: int, output_char: str) -> tuple[float, int]:
        """Return the language model cost of emitting ``output_char``, which may be empty, and the next context."""
        if not output_char:
            return 0.0, context
        symbol = _BYTE_TO_SYMBOL[min(ord(output_char), 255)]
        prev_symbol = context % _N_SYMBOLS
        ngram = context * _N_SYMBOLS + symbol
        is_mixed = (
            symbol
            and prev_symbol
            and (symbol in (_DIGIT, _SIGN)) != (prev_symbol in (_DIGIT, _SIGN))
        )
        return self._costs.item(ngram) + _MIXTURE_COST * is_mixed, (
            ngram % _N_CONTEXTS if symbol else 0
        )


def lattice_arcs(span: str, pos: int) -> Iterator[tuple[int, str, float]]:
    """Yield (end position, output character, cost) for each arc leaving ``pos``. Deletions have an empty output."""
    char = span[pos]
    # Punctuation left inside a word is as unlikely as a digit there, so it gets the same penalty.
    is_inner_punctuation = (
        char in "!(*|" and 0 < pos < len(span) - 1 and span[pos + 1].isalnum()
    )
    yield pos + 1, char, _MIXTURE_COST * is_inner_punctuation
    # From its third consecutive occurrence, a character is repetition or decoration, so it is not substituted.
    if not span.endswith(2 * char, 0, pos):
        for end in range(pos + 1, min(pos + 2, len(span)) + 1):
            for letter in LOOKALIKES.get(span[pos:end], ""):
                yield end, letter, _SUBSTITUTION_COST
    if char in SEPARATOR_CHARS:
        yield pos + 1, "", _SPACER_COST
    elif pos and char == span[pos - 1] and char * 3 in span[max(pos - 2, 0) : pos + 2]:
        yield pos + 1, "", _REPETITION_COST
