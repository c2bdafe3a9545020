"""Exact histogram of document token counts, with quantiles and truncation statistics derived from its suffix sums."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lead,
    lit,
)

from dockcast.llm.tasks import stored
from dockcast.llm.tokenizing import token_counts

_LENGTHS_PER_BAND = 4096


def compute_length_histogram(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return one row per distinct token count, with suffix sums over all documents of at least that length.

    - ``n_docs`` counts documents with exactly ``length`` tokens; ``shorter_length`` is the previous length, or -1;
    - ``docs_at_least`` and ``tokens_at_least`` are the suffix sums, ``total_docs`` and ``total_tokens`` the totals;
    - ``quantile`` is the fraction of documents with at most ``length`` tokens;
    - ``truncated_tokens`` is the number of tokens left after truncating every document to ``length``.

    Null and empty texts have length 0, and long texts are counted in full. Duplicate rows count separately, and empty
    input returns no rows. Only the text column is read. Counts are partially aggregated before the shuffle, so a very
    common length does not cause skew.
    """
    docs_by_length = token_counts(docs, (), tokenizer_path).groupBy(
        col("n_tokens").alias("length")
    )
    counts = stored(docs_by_length.agg(count("*").alias("n_docs"))).withColumns(
        {
            "n_tokens": col("length") * col("n_docs"),
            "band": floor(col("length") / _LENGTHS_PER_BAND),
        }
    )
    band_window = Window.partitionBy("band").orderBy(desc("length"))
    suffix_sums = counts.join(_band_sums(counts), "band").select(
        "length",
        "n_docs",
        coalesce(lead("length").over(band_window), "longest_below", lit(-1)).alias(
            "shorter_length"
        ),
        (col("docs_above") + F.sum("n_docs").over(band_window)).alias("docs_at_least"),
        (col("tokens_above") + F.sum("n_tokens").over(band_window)).alias(
            "tokens_at_least"
        ),
        "total_docs",
        "total_tokens",
    )
    return suffix_sums.selectExpr(
        "*",
        "(total_docs - docs_at_least + n_docs) / total_docs AS quantile",
        "total_tokens - tokens_at_least + length * docs_at_least AS truncated_tokens",
    )


def _band_sums(counts: DataFrame) -> DataFrame:
    """Compute suffix sums and totals across length bands.

    The unpartitioned window is safe: strings are under 2**31 bytes, so it has fewer than 2**19 rows.
    """
    bands = counts.groupBy("band").agg(
        F.sum("n_docs").alias("docs"),
        F.sum("n_tokens").alias("tokens"),
        F.max("length").alias("longest"),
    )
    desc_window = Window.orderBy(desc("band"))
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return bands.select(
        "band",
        lead("longest").over(desc_window).alias("longest_below"),
        *[
            (F.sum(name).over(desc_window) - col(name)).alias(f"{name}_above")
            for name in ("docs", "tokens")
        ],
        *[
            F.sum(name).over(full_window).alias(f"total_{name}")
            for name in ("docs", "tokens")
        ],
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the exact ``length`` quantile for each probability, which is reported in the ``share`` column.

    The quantile is the smallest length such that at least that fraction of documents are no longer than it.
    """
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("Shares must lie between 0 and 1")
    # Use decimals because 0.07 * 100 is greater than 7 in floating point.
    decimal_probabilities = array(
        *[lit(Decimal(str(p))).cast("decimal(13, 12)") for p in probabilities]
    )
    rank = greatest(ceil(col("share") * col("total_docs")), lit(1))
    n_shorter = col("total_docs") - col("docs_at_least")
    return (
        histogram.withColumn("share", explode(decimal_probabilities))
        .filter((n_shorter < rank) & (rank <= n_shorter + col("n_docs")))
        .select(col("share").cast("double"), "length")
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``kept_tokens``, ``lost_tokens`` and ``docs_cut`` after truncating to each ``context_limit``."""
    if any(limit < 0 for limit in limits):
        raise ValueError("Context limits must not be negative")
    # Match each limit to the smallest length at or above it, falling back to the maximum length.
    matched_df = histogram.withColumn(
        "context_limit", explode(lit(list(limits)).cast("array<bigint>"))
    ).filter(
        "shorter_length < context_limit AND (context_limit <= length OR docs_at_least = n_docs)"
    )
    return matched_df.selectExpr(
        "context_limit",
        "total_tokens - tokens_at_least + least(context_limit, length) * docs_at_least AS kept_tokens",
        "tokens_at_least - least(context_limit, length) * docs_at_least AS lost_tokens",
        "docs_at_least - if(context_limit < length, 0, n_docs) AS docs_cut",
    )
