"""Exact top-k inner product search, using dual-tree traversal of cover trees over query blocks and data shards."""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from dockcast.llm.arrays import concat_ranges
from dockcast.llm.cover_trees import CoverTree, DualTreeSearch
from dockcast.llm.tasks import arrow_schema, to_record_batch
from dockcast.session import get_task_count
from dockcast.sources.scratch import materialize

_HITS_SCHEMA = "block int, place bigint, query_id bigint, vec_id bigint, score bigint"
_MIN_ROWS_PER_SHARD = 250
_ROUND_GROWTH_FACTOR = 8


def quantize(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Return ``vec_id`` and ``vector``, which holds floor(scale * x) for each component x of ``embedding``.

    Drops embeddings that are null, have null or non-finite components, or have a norm so large (2**31 after scaling)
    that their scores could overflow 64 bits.
    """
    scaled = transform("embedding", lambda component: component.cast("double") * scale)
    # A null component makes the sum null, and Spark sorts NaN above every number, so the filter drops both.
    squared_norm = aggregate(
        scaled, lit(0.0), lambda acc, component: acc + component * component
    )
    vector = transform(scaled, lambda component: floor(component))
    return embeddings.filter(squared_norm < 2.0**62).select(
        "vec_id", vector.alias("vector")
    )


def top_k(
    queries: DataFrame, data: DataFrame, k: int = 20, components_per_tree: int = 2**20
) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``query_id, rank, vec_id, score``.

    Both inputs need a ``vec_id`` and an integer ``vector``, as produced by :func:`quantize`. Ties are broken by the
    smaller id. A query never matches its own id, and gets fewer than ``k`` rows if there are too few candidates.
    Shorter vectors are zero-padded. Rows with a null id or vector are dropped, duplicate rows count once, and different
    vectors with the same id are treated separately. Other columns are ignored, and if either input is empty, so is
    the result.

    Rows are hash-partitioned into trees by id and vector, so duplicate vectors spread evenly. Each tree is built once,
    and a task holds one pair of trees, with sizes bounded by ``components_per_tree``. Shards are searched in rounds of
    increasing size, each using the current k-th scores as thresholds. Later rounds therefore prune more, and the
    number of hits per query grows only logarithmically with the number of shards.
    """
    if k < 1:
        raise ValueError("k must be positive")
    columns = [col("vec_id").cast("long"), "vector"]
    inputs = [
        materialize(df.select(columns).dropna().distinct()) for df in (queries, data)
    ]
    counts, dims = zip(
        *(df.agg(F.count("*"), F.max(size("vector"))).first() for df in inputs)
    )
    dim = max(dim or 1 for dim in dims)
    n_blocks, n_shards = (
        max(1, ceil(count * max(dim, k) / components_per_tree)) for count in counts
    )
    first_round_size = ceil(
        data.sparkSession.sparkContext.defaultParallelism / n_blocks
    )
    n_shards = max(n_shards, min(first_round_size, counts[1] // _MIN_ROWS_PER_SHARD))
    query_trees = materialize(
        _build_trees(inputs[0], n_blocks, dim, None).toDF("block", "tree")
    )
    data_trees = materialize(
        _build_trees(inputs[1], n_shards, dim, k + 1).toDF("shard", "tree")
    )

    rank_window = Window.partitionBy("block", "place").orderBy(desc("score"), "vec_id")
    top_hits = None
    round_shards = range(min(first_round_size, n_shards))
    while round_shards:
        hits = _search_tiles(
            _with_score_thresholds(query_trees, top_hits, k),
            range(n_blocks),
            data_trees,
            round_shards,
            k,
        )
        hits = hits if top_hits is None else hits.unionByName(top_hits.drop("rank"))
        top_hits = materialize(
            hits.withColumn("rank", row_number().over(rank_window)).filter(
                col("rank") <= k
            )
        )
        round_shards = range(
            round_shards.stop, min(round_shards.stop * _ROUND_GROWTH_FACTOR, n_shards)
        )
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _with_score_thresholds(
    query_trees: DataFrame, top_hits: DataFrame | None, k: int
) -> DataFrame:
    """Add the current k-th best scores to each query tree, as (query index, score) pairs."""
    if top_hits is None:
        return query_trees.withColumn("floors", array().cast("array<array<bigint>>"))
    kth_hits = top_hits.filter(col("rank") == k)
    thresholds = kth_hits.groupBy("block").agg(
        collect_list(array("place", "score")).alias("floors")
    )
    return query_trees.join(thresholds, "block", "left")


def _search_tiles(
    query_trees: DataFrame, blocks: range, data_trees: DataFrame, shards: range, k: int
) -> DataFrame:
    """Search every query block against each of the given shards and return the hits."""
    schema = arrow_schema(_HITS_SCHEMA)

    def search_tile(query_rows: pa.Table, data_rows: pa.Table) -> pa.Table:
        if not len(query_rows) or not len(data_rows):
            return schema.empty_table()
        (block,), (shard,) = query_rows.to_pylist(), data_rows.to_pylist()
        query_tree = cloudpickle.loads(block["tree"])
        data_tree = cloudpickle.loads(shard["tree"])
        query_indices, ids, scores = DualTreeSearch(
            query_tree, data_tree, k, dict(block["floors"] or [])
        ).results()
        columns = [
            np.full(len(query_indices), block["block"]),
            query_indices,
            query_tree.ids[query_indices],
            ids,
            scores,
        ]
        return pa.table(to_record_batch(columns, schema))

    def replicate_and_group(
        trees: DataFrame, column_name: str, id_range: range
    ) -> GroupedData:
        replicated = trees.withColumn(
            column_name, explode(sequence(lit(id_range[0]), lit(id_range[-1])))
        )
        # Trees are small relative to their compute cost, so AQE must not coalesce these partitions.
        return replicated.repartition(n_tasks, "block", "shard").groupBy(
            "block", "shard"
        )

    n_tasks = 4 * get_task_count(query_trees.sparkSession)
    shard_trees = data_trees.filter(col("shard").between(shards[0], shards[-1]))
    tiles = replicate_and_group(query_trees, "shard", shards).cogroup(
        replicate_and_group(shard_trees, "block", blocks)
    )
    return tiles.applyInArrow(search_tile, _HITS_SCHEMA)


def _build_trees(
    vectors: DataFrame, n_trees: int, dim: int, max_copies: int | None
) -> DataFrame:
    """Build cover trees, one per output row.

    Among identical vectors, only the ``max_copies`` smallest ids can be hits, so the rest are dropped.
    """

    def build_tree(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        ids = rows["vec_id"].to_numpy()
        sizes = pc.list_value_length(rows["vector"]).to_numpy()
        points = np.zeros((len(ids), dim), np.int64)
        points.ravel()[concat_ranges(dim * np.arange(len(ids)), sizes)] = (
            pc.list_flatten(rows["vector"]).to_numpy()
        )
        if max_copies:
            _, groups, n_copies = np.unique(
                points, axis=0, return_inverse=True, return_counts=True
            )
            keep_indices = np.argsort(groups, kind="stable")[
                concat_ranges(np.zeros_like(n_copies), n_copies) < max_copies
            ]
            points = points[np.sort(keep_indices)]
            ids = ids[np.sort(keep_indices)]
        return pa.table(
            {
                "number": rows["number"][:1],
                "tree": [cloudpickle.dumps(CoverTree(points, ids))],
            }
        )

    tree_id = pmod(xxhash64("vec_id", "vector"), lit(n_trees)).cast("int")
    return (
        vectors.withColumn("number", tree_id)
        .groupBy("number")
        .applyInArrow(build_tree, "number int, tree binary")
    )
