"""Sorting and join helpers for large DataFrames with skewed keys."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from dockcast.session import get_task_count
from dockcast.sources.scratch import materialize

# Caps the broadcast list of keys to salt. Any remaining key holds under 1/10,000 of the rows.
_MAX_SALTED_KEYS = 10_000
# monotonically_increasing_id stores the row index in this many low bits and the partition ID above them.
_ROW_BITS = 33


def with_range_chunks(
    df: DataFrame, *order_by: Column | str, n_chunks: int | None = None
) -> DataFrame:
    """Range-partition by ``order_by`` into similarly sized chunks, and add their ID as ``chunk``.

    A window partitioned by chunk stays small regardless of skew. The boundaries are sampled, so the
    result must be materialized before it is reused. ``n_chunks`` sets the number of chunks, with
    one task each; by default the session configuration determines it.
    """
    partitioned = (
        df.repartitionByRange(n_chunks, *order_by)
        if n_chunks
        else df.repartitionByRange(*order_by)
    )
    chunks = partitioned.withColumn("chunk", spark_partition_id())
    # A window would hash-partition the chunks, giving some tasks several and others none.
    return chunks.repartitionById(n_chunks or get_task_count(df.sparkSession), "chunk")


def with_global_row_number(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add ``place``, the zero-based row number in the total order ``order_by``. Sorts in parallel and materializes."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("place", monotonically_increasing_id())
    )
    partition_id = shiftright("place", _ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=0,
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return sorted_df.withColumn("place", partition_offset + col("place") % 2**_ROW_BITS)


def hint_sort_merge(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, which can spill to disk, to prevent ``df`` from being broadcast.

    Series and predictions compress so well that Spark would otherwise broadcast millions of rows.
    """
    return df.hint("merge")


def semi_join_distinct(
    df: DataFrame, other: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the distinct rows of ``df`` whose ``join_keys`` occur in ``other``.

    If ``other`` is small enough to broadcast, Catalyst pushes the join down. Otherwise duplicates
    are dropped before the join, which would shuffle them all to one task.
    """
    return df.distinct().join(other, list(join_keys), "left_semi")


def salted_join(
    skewed: DataFrame,
    other: DataFrame,
    join_keys: Sequence[str],
    salt_by: Column,
    rows_per_salt: int = 10_000,
    how: str = "inner",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join on ``join_keys``, salting the hot keys of ``skewed`` to spread them across tasks.

    Rows with a hot key are salted by the hash of ``salt_by``, and the matching rows in ``other`` are
    replicated for each salt value. Unlike AQE skew handling this uses row counts, not bytes, so it
    also helps with compute-heavy joins. ``counted`` is an optional, cheaper DataFrame with a subset
    of the key columns, used to detect hot keys.
    """
    counted = skewed.select(*join_keys) if counted is None else counted
    hot_keys = (
        counted.groupBy(counted.columns)
        .agg(ceil(count("*") / rows_per_salt).alias("shares"))
        .filter(col("shares") > 1)
        .orderBy(desc("shares"))
        .limit(_MAX_SALTED_KEYS)
        .toArrow()
    )
    if not len(hot_keys):
        return skewed.join(other, list(join_keys), how)

    salt_counts = broadcast(skewed.sparkSession.createDataFrame(hot_keys))
    n_salts = coalesce("shares", lit(1))
    salted, replicated = (
        side.join(salt_counts, counted.columns, "left") for side in (skewed, other)
    )
    salted = salted.withColumn("salt", pmod(xxhash64(salt_by), n_salts)).drop("shares")
    replicated = replicated.withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    ).drop("shares")
    return salted.join(replicated, [*join_keys, "salt"], how).drop("salt")
