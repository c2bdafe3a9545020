"""Upserts, content hashing and change data capture for keyed tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)


def upserted(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows of ``updates``, plus the ``target`` rows that have no match on ``keys``."""
    return target.join(updates, list(keys), "left_anti").unionByName(updates)


def compute_content_hash(df: DataFrame) -> str:
    """Compute a checksum of all rows in a single scan, independent of row order and partitioning."""
    # Spark's hash skips nulls, so include null flags to distinguish which column holds a value.
    columns = [df[name] for name in df.columns]
    row_hash = xxhash64(*columns, *map(isnull, columns)).cast("decimal(28, 0)")
    n_rows, hash_sum = df.agg(count("*"), F.sum(row_hash)).first()
    return f"{n_rows}:{hash_sum or 0}"


def compute_change_feed(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the inserts, deletes and updates that turn ``old_df`` into ``new_df``.

    An update produces two rows, 'update_preimage' and 'update_postimage'. Value comparison is null-safe.
    Keys must be unique and non-null.
    """
    keys = list(keys)
    values = struct(*(name for name in new_df.columns if name not in keys))
    before, after = col("before"), col("after")

    def build_change(change_type: str, image: Column) -> Column:
        return struct(lit(change_type).alias("change_type"), image.alias("image"))

    changes = (
        when(before.isNull(), array(build_change("insert", after)))
        .when(after.isNull(), array(build_change("delete", before)))
        .otherwise(
            array(
                build_change("update_preimage", before),
                build_change("update_postimage", after),
            )
        )
    )
    return (
        old_df.select(*keys, values.alias("before"))
        .join(new_df.select(*keys, values.alias("after")), keys, "full")
        .filter(~before.eqNullSafe(after))
        .select(*keys, inline(changes))
        .select(*keys, "change_type", "image.*")
    )
