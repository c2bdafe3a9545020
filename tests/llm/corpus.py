"""Small synthetic corpora covering common edge cases."""

import os
import random
import re
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit, timestamp_seconds
from tokenizers import Tokenizer

from tests.support.rows import make_arrow_table, make_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, toxic int"
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"

_SYLLABLES = "ba be ko la lu ma mé na ni or pa ra ri sa ta to ün ve wa zo".split()
# Output and intermediate column names used by the operators, plus some that need quoting.
_COLLIDING_COLUMN_NAMES = "kept N_WORDS score block carried row_key draw size epoch position offset salt value fingerprint a.b c`d"


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, a few per line. Texts from different seeds share no long passage."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    separators = rng.choices([" ", ". ", ".\n"], [27, 2, 1], k=n_words - 1)
    return "".join(
        word + separator
        for word, separator in zip(words, [*separators, "."], strict=True)
    )


def words_in(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


@cache
def tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    """Load one of the public tokenizers from ``TOKENIZER_DIR``."""
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(text: str | None) -> list[int]:
    """Return token IDs by encoding the full text directly with the tokenizer."""
    return tokenizer().encode(text or "", add_special_tokens=False).ids


@cache
def odd_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case rows: nulls, blanks, unusual whitespace, duplicates, shared passages and one very long text."""
    passage = generate_text(100, 60)
    original = generate_text(101, 400)
    texts = [None, "", " \t\n\v\f\r", "one", "Two WORDS"]
    texts += ["a\xa0b\u2003c \x85 ÉÀ \x00 日本語 😀 <|endoftext|> it's  \n x "]
    texts += [generate_text(seed, 10 + 9 * seed) for seed in range(30)]
    texts += [
        original,
        original,
        original.upper(),
        f"{original} Tail.",
        original.replace(" ", " \t "),
    ]
    texts += [
        f"{generate_text(102, 40)} {passage}",
        f"  {passage}\n{generate_text(103, 40)}\n",
    ]
    texts += [f"{generate_text(104, 9)} {passage} {generate_text(105, 9)}"]
    texts += [
        "again " * 90,
        f"{generate_text(106, 50)}\n" * 2,
        "a | b | c | d | #$ <e> " * 9,
        generate_text(107, 30_000),
    ]
    duplicate_id_rows = [
        (900, generate_text(108, 70)),
        (900, generate_text(108, 70)),
        (900, generate_text(109, 50)),
    ]
    return [
        *enumerate(texts),
        *duplicate_id_rows,
        (None, generate_text(110, 45)),
        (None, None),
        (-3, original),
    ]


def make_corpus(rows: Iterable[tuple[int | None, str | None]]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return make_dataframe("doc_id bigint, text string", rows)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names may collide with an operator's columns, plus an unhashable map column."""
    map_column = create_map(lit("seen"), timestamp_seconds(lit(0))).alias("notes")
    return df.select(
        "*",
        map_column,
        *(lit("extra").alias(name) for name in _COLLIDING_COLUMN_NAMES.split()),
    )


def write_tables(
    data_dir: Path,
    rows: Iterable[tuple] = (),
    labels: Iterable[tuple] = (),
    vectors: Iterable[tuple] = (),
) -> str:
    """Write the query input tables as Parquet. Half the documents share one source, and some have a null source."""
    sources = ["big", "small", "big", None, "big", "other"]
    documents = [
        (doc_id, text, None, sources[(doc_id or 0) % 6], text and len(text) or None)
        for doc_id, text in rows
    ]
    tables = {
        "documents": (DOCUMENTS_SCHEMA, documents),
        "labels": (LABELS_SCHEMA, labels),
        "embeddings": (EMBEDDINGS_SCHEMA, vectors),
    }
    for name, (schema, table_rows) in tables.items():
        pq.write_table(
            make_arrow_table(schema, table_rows), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the documents and embeddings tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection.sql(query).to_arrow_table()


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last, in the same order as ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
