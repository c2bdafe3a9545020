"""Near-duplicate detection using SimHash fingerprints, searched with sharded BK-trees."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    ceil,
    col,
    count,
    expr,
    lit,
    nvl,
    row_number,
    struct,
    when,
    xxhash64,
)

from dockcast.llm.arrays import run_start_mask
from dockcast.llm.bk_trees import BKForest
from dockcast.llm.components import connected_components, reduce_to_star_edges
from dockcast.llm.frames import pack_passthrough_columns, salted_left_join, row_key
from dockcast.llm.tasks import map_texts, stored

_SEED = 42
# At distance 2, two splits leave at most 15 of a bucket's 32 free bits, and so at most 32,768 fingerprints.
_MAX_SPLITS = 2
_TILE_KEYS = ("bucket", "tree_shard", "probe_shard")


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. Documents match if their word-shingle fingerprints differ in at most ``max_distance`` bits.

    ``tree_size`` is the number of fingerprints per tree. It bounds memory and has no effect on the result.
    """

    shingle_words: int = 3
    max_distance: int = 2
    tree_size: int = 20_000

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.tree_size < 1
            or not 0 <= self.max_distance <= 62
        ):
            raise ValueError(
                "Shingles and trees need a positive size, and the distance must lie between 0 and 62"
            )


def fingerprints(
    docs: DataFrame, shingle_words: int = 3, keep_columns: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``keep_columns`` and ``fingerprint``: the bits set in over half the XXH64 hashes of the text's shingles.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than one shingle is treated
    as a single shingle, and a text without words has fingerprint 0.
    """

    def compute_simhash(text: bytes) -> int:
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), ">u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return int.from_bytes(
            np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
        )

    return map_texts(
        docs,
        lambda texts: [list(map(compute_simhash, texts.to_pylist()))],
        "fingerprint bigint",
        keep_columns,
    )


def cluster_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its cluster.

    Clusters are the connected components of matching documents. Null, empty and blank texts share fingerprint 0 and
    match like any other. Duplicate rows are preserved. Documents with a null id still connect other documents; a
    cluster with only null ids has a null ``component_id``. Other columns are ignored, and empty input gives empty
    output. Long texts are fingerprinted in full, and a tied bit is 0.
    """
    doc_fingerprints = stored(fingerprints(docs, config.shingle_words))
    members = _with_component_roots(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")),
        config,
    )
    component_ids = members.groupBy("root").agg(F.min("first").alias("component_id"))
    clusters = salted_left_join(members, component_ids, "root", "fingerprint").select(
        "fingerprint", "component_id"
    )
    return salted_left_join(doc_fingerprints, clusters, "fingerprint", "doc_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each :func:`cluster_near_duplicates` cluster.

    The row with the smallest id is kept, with nulls ordered last. Exact duplicates are reduced to one row. Unrelated
    texts with the same id are separate documents, and all texts without words belong to one cluster.
    """
    keyed = docs.select("doc_id", "text", row_key())
    sort_key = struct(col("doc_id").isNull(), "doc_id", "row_key")
    doc_fingerprints = fingerprints(keyed, config.shingle_words, ("doc_id", "row_key"))
    members = _with_component_roots(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        config,
    )
    canonical_keys = (
        members.groupBy("root")
        .agg(F.min("first")["row_key"].alias("row_key"))
        .select("row_key")
    )
    # Spark also applies the row_number limit before the shuffle, so duplicate rows do not cause skew.
    dedup_window = Window.partitionBy("row_key").orderBy("variant")
    rows = docs.select(
        pack_passthrough_columns(docs),
        row_key(),
        xxhash64(pack_passthrough_columns(docs, "text").cast("string")).alias(
            "variant"
        ),
    )
    deduplicated = rows.withColumn("copy", row_number().over(dedup_window)).filter(
        "copy = 1"
    )
    return deduplicated.join(canonical_keys, "row_key", "left_semi").select("carried.*")


def _with_component_roots(
    distinct_fingerprints: DataFrame, config: SimHashConfig
) -> DataFrame:
    """Add a ``root`` column that identifies each distinct fingerprint's connected component."""
    distinct_fingerprints = stored(distinct_fingerprints)
    roots = connected_components(
        build_fingerprint_edges(distinct_fingerprints, config)
    ).withColumnRenamed("node", "fingerprint")
    return stored(
        distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
            "root", nvl("root", "fingerprint")
        )
    )


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Build edges between distinct ``fingerprint`` values with the same connected components as all matching pairs.

    Only the buckets from :func:`candidate_buckets` need trees. A bucket larger than one tree is split into shards, and
    each shard's tree is also paired with the probes of every later shard. Shards are replicated by shuffle, because a
    Spark broadcast would collect all fingerprints in one process.
    """
    tiles = (
        candidate_buckets(distinct_fingerprints, config)
        .selectExpr(
            "*",
            "pmod(hash(fingerprint), n_shards) AS own",
            "explode(sequence(0, n_shards - 1)) AS other",
        )
        .selectExpr(
            "*",
            "least(own, other) AS tree_shard",
            "greatest(own, other) AS probe_shard",
        )
        .selectExpr(
            *_TILE_KEYS,
            "fingerprint",
            "own <= other AS is_node",
            "own >= other AS is_probe",
        )
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_tile(batches):
            yield pa.record_batch(
                list(_search_tiles(rows, config.max_distance)), ["one", "other"]
            )

    return (
        tiles.repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
        .mapInArrow(search_partition, "one bigint, other bigint")
    )


def candidate_buckets(
    distinct_fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``fingerprint, bucket, n_shards`` rows such that any two matching fingerprints share a bucket.

    Matching fingerprints are equal under at least one of a few masks, so the masked bits form the bucket key. An
    oversized bucket is split the same way, using the bits that vary within it. With the default settings no bucket
    then has more than three shards, so the search stays linear even for a very large cluster of near duplicates.
    """
    n_groups = config.max_distance + 1
    size = col("size")
    varying_bits = (
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
    )
    is_oversized = (size > n_groups * config.tree_size) & (
        bit_count("varying") >= n_groups
    )
    initial_masks = array(
        *(lit(mask).cast("long") for mask in _build_bucket_masks(config.max_distance))
    )
    entries = _split(
        distinct_fingerprints.withColumns({"bucket": lit(0), "masks": initial_masks})
    )
    finalized = []
    for splits_left in range(_MAX_SPLITS, -1, -1):
        buckets = (
            entries.groupBy("bucket")
            .agg(count("*").alias("size"), varying_bits)
            .filter(size > 1)
        )
        masks = when(
            is_oversized & lit(splits_left > 0),
            _split_bits_round_robin("varying", n_groups),
        ).alias("masks")
        buckets = stored(
            buckets.select(
                "bucket", ceil(size / config.tree_size).alias("n_shards"), masks
            )
        )
        candidates = salted_left_join(entries, buckets, "bucket", "fingerprint").filter(
            "n_shards IS NOT NULL"
        )
        finalized.append(
            candidates.filter("masks IS NULL").select(
                "fingerprint", "bucket", "n_shards"
            )
        )
        if buckets.filter("masks IS NOT NULL").isEmpty():
            break
        entries = stored(_split(candidates))
    return reduce(DataFrame.unionByName, finalized)


def _split(entries: DataFrame) -> DataFrame:
    """Assign each fingerprint to one sub-bucket of its ``bucket`` per mask in ``masks``."""
    exploded = entries.selectExpr("fingerprint", "bucket", "explode(masks) AS mask")
    return exploded.selectExpr(
        "fingerprint", "xxhash64(bucket, mask, fingerprint & mask) AS bucket"
    )


def _split_bits_round_robin(column_name: str, n_groups: int) -> Column:
    """Distribute the set bits of a column round-robin across ``n_groups`` masks."""
    set_bits = f"filter(transform(sequence(0, 63), place -> {column_name} & shiftleft(1L, place)), bit -> bit != 0)"
    group_bits = f"filter({set_bits}, (bit, turn) -> turn % {n_groups} = hand)"
    return expr(
        f"transform(sequence(0, {n_groups - 1}), hand -> aggregate({group_bits}, 0L, (mask, bit) -> mask | bit))"
    )


def _build_bucket_masks(max_distance: int) -> list[int]:
    """Build a signed mask for each pair of ``max_distance + 2`` bit groups, as matches agree on at least two groups."""
    n_groups = max_distance + 2
    groups = [
        sum(1 << bit for bit in range(group, 64, n_groups)) for group in range(n_groups)
    ]
    return [
        int.from_bytes((left | right).to_bytes(8), signed=True)
        for left, right in combinations(groups, 2)
    ]


def _tile_start_mask(rows: pa.RecordBatch) -> np.ndarray:
    return np.logical_or.reduce(
        [run_start_mask(rows[name].to_numpy()) for name in _TILE_KEYS]
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile spans two batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_tile_start = np.flatnonzero(_tile_start_mask(rows))[-1]
        pending = [rows[last_tile_start:]]
        if last_tile_start:
            yield rows[:last_tile_start]
    yield from pending


def _search_tiles(rows: pa.RecordBatch, radius: int) -> tuple[np.ndarray, np.ndarray]:
    values = rows["fingerprint"].to_numpy()
    tile_ids = np.cumsum(_tile_start_mask(rows))
    is_node, is_probe = (
        rows[name].to_numpy(zero_copy_only=False) for name in ("is_node", "is_probe")
    )
    tiles_with_tree, tree_indices = np.unique(tile_ids[is_node], return_inverse=True)
    is_probe = is_probe & np.isin(tile_ids, tiles_with_tree)
    forest = BKForest(values[is_node], tree_indices)
    edges, n_edges = [(values[:0], values[:0])], 0
    for matches in forest.within(
        values[is_probe], np.searchsorted(tiles_with_tree, tile_ids[is_probe]), radius
    ):
        edges.append(matches)
        if (n_edges := n_edges + len(matches[0])) > 8 * len(values):
            edges = [reduce_to_star_edges(*map(np.concatenate, zip(*edges)))]
            n_edges = 0
    return reduce_to_star_edges(*map(np.concatenate, zip(*edges)))
