"""Cluster stations into zones: connected components of stations linked by walking distance.

Station-to-station edges are never enumerated, because their number is quadratic in dense areas. Space
is partitioned into *cells* so small that all stations in a cell are linked, as in grid-based DBSCAN
(Gan and Tao, SIGMOD 2015). Zones are then the connected components of the much smaller cell graph.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    lit,
    shiftleft,
    sqrt,
    struct,
)

from dockcast.functions.geo import (
    AXES,
    DISTANCE_SLACK,
    cartesian,
    curve_position,
    distance_meters,
)
from dockcast.operators.grid import grid_join
from dockcast.operators.skew import with_range_chunks, salted_join
from dockcast.session import get_task_count
from dockcast.sources.scratch import materialize

# Below this range cell indices would overflow their bits; above it, chord and arc distances diverge.
WALK_METERS_RANGE = range(15, 20_001)

_SITE_KEY = ["lat", "lng"]
_TILE_KEY = ["chunk", "cell", "tile"]
_ZONE_COLUMNS = ["zone_id", "zone_size", "n_links"]
_SITES_PER_TILE = 128
_TILES_PER_TASK = 256
_AXIS_BITS = 21
# Components are merged within blocks of 2^n cells per side. The last block covers the whole globe.
_BLOCK_BITS = (8, 11, 14, 17, _AXIS_BITS)


def compute_walking_zones(positions: DataFrame, walk_meters: int = 400) -> DataFrame:
    """Compute each station's ``zone_id`` (the zone's lowest station ID), ``zone_size`` and number of direct links.

    Args:
        positions: ``station_id, lat, lng``, one row per station.
        walk_meters: Maximum distance between linked stations, in whole metres.
    """
    if walk_meters not in WALK_METERS_RANGE:
        raise ValueError(
            f"A walk must be {WALK_METERS_RANGE.start} to {WALK_METERS_RANGE.stop - 1} whole metres"
        )
    positions = materialize(positions)
    tiles = materialize(_build_tiles(positions, walk_meters))
    nearby_counts = materialize(_count_nearby_stations(tiles, walk_meters))

    edges = nearby_counts.select(
        col("cell").alias("low"), col("other_cell").alias("high")
    )
    cells = tiles.groupBy("cell").agg(
        F.min("first_id").alias("first_id"), F.sum("n_stations").alias("n_stations")
    )
    cells = materialize(_with_component(cells, edges.filter(col("low") < col("high"))))
    zones = cells.groupBy("component").agg(
        F.min("first_id").alias("zone_id"), F.sum("n_stations").alias("zone_size")
    )

    zoned_cells = salted_join(
        cells.select("cell", "component"), zones, ["component"], col("cell")
    )
    link_counts = nearby_counts.groupBy(*_SITE_KEY, "cell").agg(
        (F.sum("n_near") - 1).alias("n_links")
    )
    sites = salted_join(
        link_counts,
        zoned_cells,
        ["cell"],
        struct(*_SITE_KEY),
        _TILES_PER_TASK,
        counted=tiles.select("cell"),
    )
    return salted_join(positions, sites, _SITE_KEY, col("station_id")).select(
        "station_id", *_ZONE_COLUMNS
    )


def _cell_side(walk_meters: int) -> float:
    return walk_meters / math.sqrt(len(AXES))


def _build_tiles(positions: DataFrame, walk_meters: int) -> DataFrame:
    """Group each cell's sites (distinct positions) into compact tiles of bounded size, with their bounding boxes."""
    indices = [floor(col(axis) / _cell_side(walk_meters)) for axis in AXES]
    sites = (
        positions.groupBy(_SITE_KEY)
        .agg(count("*").alias("n_stations"), F.min("station_id").alias("first_id"))
        .withColumns(cartesian())
        .withColumn(
            "cell",
            reduce(lambda acc, index: shiftleft(acc, _AXIS_BITS) + index, indices),
        )
        .withColumn("curve", curve_position())
    )
    row_number = F.row_number().over(
        Window.partitionBy("chunk", "cell").orderBy("curve", *_SITE_KEY)
    )
    return (
        with_range_chunks(sites, "cell", "curve", *_SITE_KEY)
        .withColumn("tile", ceil(row_number / _SITES_PER_TILE))
        .groupBy(_TILE_KEY)
        .agg(
            collect_list(struct(*_SITE_KEY, "n_stations")).alias("sites"),
            F.min("first_id").alias("first_id"),
            F.sum("n_stations").alias("n_stations"),
            *(((F.max(axis) + F.min(axis)) / 2).alias(axis) for axis in AXES),
            *(((F.max(axis) - F.min(axis)) / 2).alias(f"half_{axis}") for axis in AXES),
        )
    )


def _count_nearby_stations(tiles: DataFrame, walk_meters: int) -> DataFrame:
    """Return partial counts ``n_near`` of stations within walking distance, to be summed per site and ``other_cell``."""
    probe, target = col("probe"), col("target")

    def box_distance(sign: int) -> Column:
        """Return the minimum (-1) or maximum (+1) distance between points of the two bounding boxes."""
        spans = [
            F.abs(probe[a] - target[a])
            + sign * (probe[f"half_{a}"] + target[f"half_{a}"])
            for a in AXES
        ]
        return sqrt(sum(greatest(span, lit(0.0)) * span for span in spans))

    # Every site is within half the walking distance of its tile's centre.
    search_radius = 2 * walk_meters + DISTANCE_SLACK
    partitioned_tiles = tiles.repartition(
        get_task_count(tiles.sparkSession), *_TILE_KEY
    )
    pairs = grid_join(
        partitioned_tiles,
        partitioned_tiles,
        search_radius,
        targets_per_task=_TILES_PER_TASK,
    )
    other_cell = target["cell"].alias("other_cell")
    other_site = col("other")

    # Tiles fully within walking distance contribute equally to every site of the probe tile, so pre-aggregate them.
    full_match_counts = (
        pairs.filter(box_distance(1) <= walk_meters)
        .groupBy(*(probe[name].alias(name) for name in _TILE_KEY), other_cell)
        .agg(F.sum(target["n_stations"]).alias("n_near"))
        .join(tiles, _TILE_KEY)
        .select("cell", "other_cell", "n_near", inline("sites"))
    )
    boundary_counts = (
        pairs.filter(
            (box_distance(1) > walk_meters)
            & (box_distance(-1) <= walk_meters + DISTANCE_SLACK)
        )
        .select("probe.cell", "target", inline("probe.sites"))
        .withColumn("other", explode("target.sites"))
        .filter(
            distance_meters(
                col("lat"), col("lng"), other_site["lat"], other_site["lng"]
            )
            <= walk_meters
        )
        .groupBy(*_SITE_KEY, "cell", other_cell)
        .agg(F.sum(other_site["n_stations"]).alias("n_near"))
    )
    return boundary_counts.unionByName(full_match_counts.drop("n_stations"))


def _with_component(cells: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component``, the lowest cell ID reachable from each cell through the ``low, high`` edges.

    Each pass merges the components within a spatial block and keeps only cross-block edges for the
    next one. The number of passes is therefore bounded regardless of the graph's diameter.
    """
    cells = cells.withColumn("component", col("cell"))
    for bits in _BLOCK_BITS:
        edges = materialize(edges.distinct())
        if edges.isEmpty():
            break
        block_mask = sum(
            (2**_AXIS_BITS - 2**bits) << (axis_index * _AXIS_BITS)
            for axis_index in range(len(AXES))
        )
        block = col("low").bitwiseAND(block_mask)
        in_same_block = block == col("high").bitwiseAND(block_mask)
        blocks = edges.filter(in_same_block).withColumn("block", block).groupBy("block")
        roots = materialize(
            blocks.applyInArrow(_label_connected_components, "node bigint, root bigint")
        )
        cells = _relabel(cells, "component", roots)
        edges = _relabel(
            _relabel(edges.filter(~in_same_block), "low", roots), "high", roots
        )
    return cells


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", column), column, "left")
    return joined.withColumn(column, coalesce("root", column)).drop("root")


def _label_connected_components(edges: pa.Table) -> pa.Table:
    """Label each node in a block with its component's lowest node, using union-find with path compression."""
    nodes, endpoints = np.unique(
        [edges["low"].to_numpy(), edges["high"].to_numpy()], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    return pa.table({"node": nodes, "root": nodes[root]})
