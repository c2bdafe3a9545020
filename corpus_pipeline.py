"""Turn raw documents into packed training sequences: clean, deduplicate documents and substrings, mix and pack.

Every stage takes a Spark session, the previous stage's output and the input data directory. All stages except the last
return the ``documents`` schema, with ``n_chars`` kept in sync with the text. Extra columns are dropped, nulls in
``doc_id``, ``lang`` and ``source`` are preserved, long texts are not truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from dockcast.llm.mixing import mix_sources
from dockcast.llm.packing import split_into_pieces, pack_pieces
from dockcast.llm.quality import clean_lines
from dockcast.llm.queries import read_table
from dockcast.llm.simhash import drop_near_duplicates
from dockcast.llm.substrings import remove_repeated_passages
from dockcast.llm.tokenizing import token_counts
from dockcast.session import build_session
from dockcast.sources.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _replace_text(docs: DataFrame, column: str) -> DataFrame:
    return docs.withColumns(
        {"text": col(column), "n_chars": length(column).cast("long")}
    ).select(*DOCUMENT_COLUMNS)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules, including null and empty texts. Does not deduplicate."""
    return _replace_text(
        clean_lines(docs.select(*DOCUMENT_COLUMNS)).filter("kept"), "clean_text"
    )


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each group of near duplicates, exact duplicates or texts without words."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages from the documents.

    Documents that lose all their words, such as long duplicate rows, are dropped. Null and empty texts are kept.
    """
    deduplicated = remove_repeated_passages(docs.select(*DOCUMENT_COLUMNS))
    return _replace_text(
        deduplicated.filter("n_removed = 0 OR n_removed < n_words"), "text"
    )


def temperature_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to match the source mixture, dropping null and empty texts. A null source is its own group."""
    return mix_sources(token_counts(docs, DOCUMENT_COLUMNS)).select(*DOCUMENT_COLUMNS)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split all rows, including duplicates, into token pieces and pack them. A null or empty text is one EOS token."""
    packed = pack_pieces(split_into_pieces(docs)).withColumn(
        "ids_crc32", crc32("token_ids")
    )
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", simhash_near_dedup),
    ("substring_dedup", substring_dedup),
    ("temperature_mixing", temperature_mixing),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on the Spark master configured by spark-submit."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new Parquet folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
