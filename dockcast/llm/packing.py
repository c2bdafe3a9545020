"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity."""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from dockcast.llm.configurations import Configuration, plan_sequences
from dockcast.llm.frames import pack_passthrough_columns
from dockcast.llm.tasks import arrow_schema, stored
from dockcast.llm.tokenizing import TOKEN_ID_DTYPE, token_ids

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)
_PIECES_PER_SHARD = 100_000
_MIN_SHARDS = 256


def split_into_pieces(
    docs: DataFrame,
    capacity: int = 1024,
    end_id: int = 2,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into ``doc_id, piece, start, length, token_ids`` rows.

    Only a document longer than ``capacity`` has multiple pieces. Its first piece holds the remainder, and the others
    are full. ``token_ids`` holds little-endian unsigned 32-bit ids. A null or empty text yields only the end id.
    Rows with null or duplicate ids each get their own pieces, and other columns are ignored.
    """
    id_bytes = TOKEN_ID_DTYPE.itemsize
    terminated_ids = concat(
        "token_ids", lit(np.array(end_id, TOKEN_ID_DTYPE).tobytes())
    )
    return (
        token_ids(docs, tokenizer_path=tokenizer_path)
        .select("doc_id", terminated_ids.alias("ids"))
        .selectExpr("*", f"length(ids) div {id_bytes} AS n_ids")
        .selectExpr(
            "*",
            f"posexplode(sequence((n_ids - 1) % {capacity} + 1, n_ids, {capacity})) AS (piece, stop)",
        )
        .selectExpr(
            "doc_id", "piece", "ids", "stop", f"greatest(stop - {capacity}, 0) AS start"
        )
        .selectExpr(
            "doc_id",
            "piece",
            "start",
            "stop - start AS length",
            f"substring(ids, int(start * {id_bytes} + 1), int((stop - start) * {id_bytes})) AS token_ids",
        )
    )


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Bin-pack pieces by ``length``, aiming for the fewest sequences, and add ``sequence_id`` and ``offset``.

    Only the length histogram is collected to the driver. The configuration solver turns it into slots, and the n-th
    piece of a length takes the n-th slot of that length. Sequences are numbered and filled contiguously from 0.

    Pieces of equal length are ordered by content hash, so the result does not depend on partitioning. Duplicate rows
    each get a slot, and empty input gives empty output. Other columns pass through, unless they share a name with a
    result column. Raises ``ValueError`` for a length that is null or outside 1 to ``capacity``, which
    :func:`split_into_pieces` never produces.
    """
    rows = pieces.select(
        pack_passthrough_columns(pieces, "sequence_id", "offset"),
        col("length").cast("long"),
    )
    rows = stored(rows.withColumn("draw", xxhash64(col("carried").cast("string"))))
    length_counts = np.zeros(capacity + 1, np.int64)
    valid_length = when(col("length").between(1, capacity), col("length"))
    for length, n_pieces in rows.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(
                f"{n_pieces} pieces have no length between 1 and {capacity}"
            )
        length_counts[length] = n_pieces
    # Safe to broadcast: the slot count is bounded by the capacity and the solver's fixed number of pricing rounds.
    slots = broadcast(_slots(pieces.sparkSession, plan_sequences(length_counts)))
    return (
        _rank_within_length(
            rows, max(_MIN_SHARDS, int(length_counts.max()) // _PIECES_PER_SHARD)
        )
        .join(slots, "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "carried.*",
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per ``sequence_id``, with ``token_ids``, ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "token_ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate(
                "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _rank_within_length(rows: DataFrame, n_shards: int) -> DataFrame:
    """Rank the pieces of each length from 0. Each length is sharded to avoid skew, as most pieces may be full."""
    sharded = rows.withColumn("share", pmod("draw", lit(n_shards)))
    shard_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("share")
    ) - col("count")
    offsets = (
        sharded.groupBy("length", "share")
        .count()
        .select("length", "share", shard_offset.alias("before"))
    )
    rank_in_shard = (
        row_number().over(Window.partitionBy("length", "share").orderBy("draw")) - 1
    )
    ranked = sharded.withColumn("place", rank_in_shard).join(
        offsets, ["length", "share"]
    )
    return ranked.selectExpr("carried", "length", "before + place AS rank")


def _slots(spark: SparkSession, plan: dict[Configuration, int]) -> DataFrame:
    """Build the slot table, which assigns a range of piece ranks to each length in each configuration."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for configuration, n_sequences in sorted(plan.items()):
        offset = 0
        for length, count in Counter(configuration).items():
            first_rank = next_rank[length]
            next_rank[length] += count * n_sequences
            slots.append(
                dict(
                    zip(
                        _SLOT_COLUMNS,
                        (
                            length,
                            first_rank,
                            next_rank[length],
                            count,
                            first_sequence,
                            offset,
                        ),
                    )
                )
            )
            offset += count * length
        first_sequence += n_sequences
    schema = ", ".join(f"{name} bigint" for name in _SLOT_COLUMNS)
    return spark.createDataFrame(pa.Table.from_pylist(slots, arrow_schema(schema)))
