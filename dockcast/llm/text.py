"""Split text into words, either as a column expression or as byte offsets into a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all

from dockcast.llm.arrays import to_binary_array, flatten_bytes

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = ord(" ")

# Byte translation tables, in order: split on whitespace; also lowercase A-Z; also split on ASCII punctuation.
WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWERCASE_TABLE = WHITESPACE_TABLE.lower()
ALPHANUMERIC_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else _SPACE for byte in LOWERCASE_TABLE
)


def split_words(text: Column | str) -> Column:
    """Split ``text`` on ASCII whitespace into an array of non-empty words."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


class Words:
    """Word offsets for a batch of texts.

    Bytes are first translated with ``table``, and any byte mapped to a space is a delimiter. Word ``i`` is
    ``data[starts[i]:ends[i]]``. Text ``t`` starts at byte ``text_starts[t]`` and contains the words from
    ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array, table: bytes = WHITESPACE_TABLE):
        empty = pa.scalar(b"", pa.large_binary())
        space = pa.scalar(b" ", pa.large_binary())
        data, self.text_starts = flatten_bytes(
            pc.binary_join_element_wise(texts, empty, space)
        )
        self.data = np.frombuffer(data.tobytes().translate(table), np.uint8)
        self._edges = np.flatnonzero(np.diff(self.data != _SPACE, prepend=False))
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.bounds = np.searchsorted(self._edges, self.text_starts) // 2

    def __len__(self) -> int:
        return len(self.starts)

    def array(self) -> pa.Array:
        """Return all words in order as an Arrow array."""
        words_and_gaps = to_binary_array(
            self.data, np.append(self._edges, len(self.data))
        )
        return words_and_gaps.take(np.arange(0, len(self._edges), 2))

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index into them."""
        encoded = self.array().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()
