"""DataFrame helpers for passthrough columns and joins on skewed keys."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    lit,
    pmod,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from dockcast.session import SHUFFLE_PARTITIONS_KEY


def named(name: str) -> Column:
    """Return the column with exactly this name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def pack_passthrough_columns(df: DataFrame, *excluded: str) -> Column:
    """Pack all columns except ``excluded`` into a ``carried`` struct to avoid collisions with temporary columns."""
    return struct(*map(named, df.drop(*excluded).columns)).alias("carried")


def row_key() -> Column:
    """Return a 128-bit hash of the document id and text, as a join key that tolerates null and duplicate ids."""
    hash_input = concat_ws(":", coalesce(col("doc_id").cast("string"), lit("")), "text")
    return substring(unhex(sha2(hash_input, 256)), 1, 16).alias("row_key")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlining it in a lambda would evaluate it per element."""
    return transform(array(value), lambda x: body(x))[0]


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Left join ``df``, which may be skewed on ``join_key``, to a lookup table with unique keys.

    Rows are salted with the hash of ``salt_by``. Each lookup row is replicated only for the salts that occur with its
    key, so hot keys are spread across all tasks while rare keys add no overhead. ``df`` is read twice.
    """
    n_salts = 4 * int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))
    salted_df = df.withColumn("salt", pmod(xxhash64(salt_by), lit(n_salts)))
    replicated_df = (
        salted_df.select(join_key, "salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(replicated_df, [join_key, "salt"], "left").drop("salt")
