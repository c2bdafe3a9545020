"""Predefined queries that run each operator with its production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from dockcast.llm.frames import row_key
from dockcast.llm.language_model import encode_corpus, score_documents, train_model
from dockcast.llm.lengths import compute_length_histogram
from dockcast.llm.licenses import scan_licenses
from dockcast.llm.mixing import mix_sources
from dockcast.llm.packing import split_into_pieces, pack_pieces
from dockcast.llm.quality import clean_lines
from dockcast.llm.search import quantize, top_k
from dockcast.llm.simhash import cluster_near_duplicates
from dockcast.llm.substrings import remove_repeated_passages
from dockcast.llm.tasks import stored
from dockcast.llm.text import WORD_PATTERN, split_words
from dockcast.llm.tokenizing import token_counts
from dockcast.llm.toxicity import fit_toxicity, toxicity_scores
from dockcast.llm.unigrams import unigram_scores
from dockcast.session import get_task_count
from dockcast.sources.files import is_file


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table. A single file may have only one row group, so it is repartitioned across all cores."""
    path = f"{data_dir}/{name}.parquet"
    table = spark.read.parquet(path)
    return table.repartition(get_task_count(spark)) if is_file(spark, path) else table


def _is_held_out(n_folds: int) -> Column:
    """Flag documents in the one fold of ``n_folds`` that is excluded from training. Null ids are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2).alias("held_out")
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents per token length, with the totals, the quantile and the truncated total at each length."""
    return compute_length_histogram(read_table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its removed line counts, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return clean_lines(docs).drop("text", "clean_text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a unigram and an attention model, both trained on 6 of 7 folds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded, vocabulary_size = encode_corpus(
        docs.select("*", row_key()), ("doc_id", "row_key")
    )
    model = train_model(encoded.filter(~_is_held_out(7)), vocabulary_size)
    scores = stored(score_documents(encoded, model, ("doc_id", "row_key")))
    joined_scores = scores.join(
        unigram_scores(docs, docs.filter(~_is_held_out(7))), "row_key"
    )
    perplexity = F.pow(10, -col("score") / col("n_subwords")).alias("perplexity")
    return joined_scores.select(
        "doc_id",
        _is_held_out(7),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
        perplexity,
    )


def temperature_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus with temperature-scaled source weights, returning one row per document occurrence."""
    return mix_sources(
        token_counts(read_table(spark, data_dir, "documents"), ("doc_id", "source"))
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity after deobfuscation, using a model trained on the labels of 3 of 4 folds."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out(4))
    )
    predicted = (col("score") >= 0.3).cast("int").alias("predicted")
    return toxicity_scores(docs, model).select(
        "doc_id", _is_held_out(4), "score", predicted
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document mentions a license family, and which license texts it matches."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.start").alias("first_word"),
        array_max("mentions.start").alias("last_word"),
        array_join(sort_array(array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other embeddings by inner product for every twentieth embedding."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors.filter(col("vec_id") % 20 == 0), vectors)


TOP_K_SEARCH_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 20 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages, returning each document's removed word count and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    kept_sha256 = sha2(concat_ws(" ", split_words("text")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", kept_sha256.alias("kept_sha256")
    )


SUBSTRING_DEDUP_SQL = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words
    FROM documents),
places AS (SELECT number, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, list(word) OVER (PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS ahead
    FROM places),
starts AS (SELECT *, len(ahead) = 35 AND count(*) OVER (PARTITION BY ahead) > 1 AS repeats FROM windows),
judged AS (SELECT *, bool_or(repeats) OVER (PARTITION BY number ORDER BY place ROWS 34 PRECEDING) AS gone FROM starts)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (number) GROUP BY number, doc_id
"""


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning each piece's position and a checksum of its token ids."""
    pieces = split_into_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )
