"""Distributed connected components over a DataFrame of edges."""

from itertools import cycle
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from dockcast.session import get_task_count
from dockcast.sources.scratch import materialize

_STEP_SCHEMA = "node bigint, node_part bigint, target bigint, target_part bigint, root bigint, is_settled boolean"


def reduce_to_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to one edge from each non-root node to the smallest node in its component."""
    nodes, inverse = np.unique(np.concatenate([left, right]), return_inverse=True)
    root = _label_components(len(nodes), *np.split(inverse, 2))
    is_non_root = root != np.arange(len(nodes))
    return nodes[is_non_root], nodes[root[is_non_root]]


def connected_components(edges: DataFrame, edges_per_part: int = 500_000) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Alternates large-star and small-star steps (Kiveris et al., 2014) in their partition-aware form (Park et al.,
    2016). Nodes are hash-partitioned, and a task merges the components within one partition. Only one node per
    partition points at a component's root, so even a giant component does not create a hot key. Each step takes one
    shuffle and is materialized to scratch space.
    """
    left, right = edges.columns
    edges = materialize(
        edges.select(
            greatest(left, right).alias("node"), least(left, right).alias("target")
        )
    )
    n_partitions = max(
        get_task_count(edges.sparkSession), ceil(edges.count() / edges_per_part)
    )
    partition_columns = {
        f"{name}_part": pmod(xxhash64(name), lit(n_partitions))
        for name in ("node", "target")
    }
    edges = edges.filter("node != target").withColumns(partition_columns)
    for is_large_star in cycle([True, False]):
        edges, has_converged = _star_step(edges, is_large_star)
        if has_converged:
            return edges.filter("root IS NOT NULL").select("node", "root")


def _star_step(edges: DataFrame, is_large_star: bool) -> tuple[DataFrame, bool]:
    """Run one large-star or small-star step. Return the new edges and whether all partitions have converged."""
    partitioned = edges.withColumn(
        "part", explode(array_distinct(array("node_part", "target_part")))
    )
    merged = partitioned.groupBy("part").applyInArrow(
        lambda table: _merge_partition(table, is_large_star), _STEP_SCHEMA
    )
    observation = Observation()
    new_edges = materialize(
        merged.observe(observation, count_if(~col("is_settled")).alias("n")).filter(
            "node != target"
        )
    )
    return new_edges, not observation.get["n"]


def _merge_partition(edges: pa.Table, is_large_star: bool) -> pa.Table:
    """Relink a partition's local nodes and their larger (large-star) or smaller (small-star) neighbours.

    Each cross-partition edge is thus handled by exactly one partition. A node points at the smallest connected node
    in its own partition, which in turn points at the smallest overall. Only local nodes get that ``root`` populated.
    """
    endpoints, endpoint_partitions = (
        np.concatenate([edges[f"node{suffix}"], edges[f"target{suffix}"]])
        for suffix in ("", "_part")
    )
    nodes, first_indices, inverse = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    larger, smaller = np.split(inverse, 2)
    partitions = endpoint_partitions[first_indices]
    root = _label_components(len(nodes), larger, smaller)

    def get_targets(members: np.ndarray) -> np.ndarray:
        _, leaders, group = np.unique(
            root[members] << 32 | partitions[members],
            return_index=True,
            return_inverse=True,
        )
        return np.where(
            members[leaders][group] == members, root[members], members[leaders][group]
        )

    is_local = partitions == edges["part"][0].as_py()
    relinked = np.union1d(
        np.flatnonzero(is_local), larger if is_large_star else smaller
    )
    target = get_targets(relinked)
    has_converged = np.array_equal(get_targets(np.arange(len(nodes)))[larger], smaller)
    return pa.table(
        {
            "node": nodes[relinked],
            "node_part": partitions[relinked],
            "target": nodes[target],
            "target_part": partitions[target],
            "root": pa.array(nodes[root[relinked]], mask=~is_local[relinked]),
            "is_settled": np.full(len(relinked), has_converged),
        }
    )


def _label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its component, using union-find with path compression."""
    root = np.arange(n_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    return root
