"""Grid-based spatial clustering that avoids enumerating the point pairs within a cluster.

Cells are small enough that any two points in a cell are within the radius. Each cell becomes one
graph node, and neighbouring cells share an edge if any pair of their points is within the radius.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.functions.geo import EARTH_RADIUS_M, to_cartesian, distance_m
from waypost.operators.graphs import connected_components
from waypost.operators.grid import (
    AXES,
    CELL,
    TIE_MARGIN_M,
    Box,
    cell_of,
    explode_to_cells,
)
from waypost.operators.keyed import lookup, semi_join
from waypost.operators.nearest import nearest
from waypost.workspace import materialize

# Neighbour searches join on blocks with this many cells per edge.
_CELLS_PER_BLOCK = 4


def _cell_side(radius_m: int) -> float:
    """Return the side of a cube whose diagonal spans a great-circle distance of ``radius_m``."""
    return 2 * EARTH_RADIUS_M * math.sin(radius_m / (2 * EARTH_RADIUS_M)) / math.sqrt(3)


def link_close_points(
    points: DataFrame, radius_m: int, by: Sequence[str] = (), crowd: int = 256
) -> tuple[DataFrame, DataFrame]:
    """Build the connectivity graph of ``points`` (``node, lat, lng``) at distance ``radius_m``.

    Returns the points, each with the ``anchor`` (the lowest node id) of its cell, and the edges
    ``src, dst`` between anchors. Only points with equal, non-null ``by`` columns are connected.
    """
    side = _cell_side(radius_m)
    gridded = points.withColumns(to_cartesian()).withColumns(cell_of(side))
    cells = materialize(
        gridded.groupBy(*by, *CELL).agg(
            F.count("*").alias("size"),
            F.min("node").alias("anchor"),
            *(F.min_by(name, "node").alias(name) for name in ("lat", "lng")),
            *(F.min(axis).alias(f"low_{axis}") for axis in AXES),
            *(F.max(axis).alias(f"high_{axis}") for axis in AXES),
        )
    )
    anchored = lookup(gridded, cells.select(*by, *CELL, "anchor"), [*by, *CELL])
    members = materialize(anchored.select("node", "anchor", "lat", "lng", *AXES))
    pairs = materialize(_neighbouring_cells(cells, side, radius_m, by))
    anchor_edges = pairs.filter("anchors_close").select("src", "dst")
    member_edges = _connected_cell_pairs(
        pairs.filter(~F.col("anchors_close")), members, radius_m, crowd
    )
    return members, anchor_edges.union(member_edges)


def _cell_bounding_box(cell_col: str) -> Box:
    return Box(
        Box.of_point(f"{cell_col}.low_").low, Box.of_point(f"{cell_col}.high_").high
    )


def _neighbouring_cells(
    cells: DataFrame, side: float, radius_m: int, by: Sequence[str]
) -> DataFrame:
    """Return the cell pairs whose bounding boxes are within ``radius_m`` of each other.

    The cell with fewer points is ``dst``. The join key is a block, which has at most 64 cells.
    """
    block_side = side * _CELLS_PER_BLOCK
    search_radius = radius_m + TIE_MARGIN_M
    summary = F.struct(*cells.drop(*by, *CELL).columns)
    src_cells = explode_to_cells(
        cells.select(*by, summary.alias("a")),
        _cell_bounding_box("a").grown(search_radius),
        block_side,
    )
    dst_cells = cells.select(*by, summary.alias("b")).withColumns(
        cell_of(block_side, "b.low_")
    )
    return (
        src_cells.join(dst_cells.hint("merge"), [*by, *CELL])
        .filter(F.struct("a.size", "a.anchor") > F.struct("b.size", "b.anchor"))
        .filter(_cell_bounding_box("a").gap(_cell_bounding_box("b")) <= search_radius)
        .select(
            F.col("a.anchor").alias("src"),
            F.col("b.anchor").alias("dst"),
            (distance_m("a.lat", "a.lng", "b.lat", "b.lng") <= radius_m).alias(
                "anchors_close"
            ),
            "b",
        )
    )


def _connected_cell_pairs(
    pairs: DataFrame, members: DataFrame, radius_m: int, crowd: int
) -> DataFrame:
    """Return the cell pairs that have at least one pair of points within ``radius_m``.

    Each ``src`` point near the ``dst`` cell is compared with all of that cell's points. If the cell
    has more than ``crowd`` points, a nearest-neighbour search is used instead.
    """
    candidates = lookup(
        members.withColumnRenamed("anchor", "src"), pairs, ["src"], "inner"
    ).filter(Box.of_point().gap(_cell_bounding_box("b")) <= radius_m + TIE_MARGIN_M)
    targets = members.withColumnsRenamed({"anchor": "dst", "node": "target_id"})
    is_sparse = F.col("b.size") <= crowd
    edges = (
        candidates.filter(is_sparse)
        .join(targets.select("dst", F.struct("lat", "lng").alias("other")), "dst")
        .filter(distance_m("lat", "lng", "other.lat", "other.lng") <= radius_m)
        .select("src", "dst")
    )
    dense_pairs = pairs.filter(~is_sparse)
    if not dense_pairs.isEmpty():
        queries = candidates.filter(~is_sparse)
        dense_targets = semi_join(targets, dense_pairs.select("dst"))
        neighbours = nearest(
            queries, dense_targets, 1, radius_m, by=["dst"], crowd=crowd
        )
        matched = lookup(queries, neighbours, ["dst", "lat", "lng"], "left_semi")
        edges = edges.union(matched.select("src", "dst"))
    return edges.distinct()


def dbscan(points: DataFrame, radius_m: int, min_points: int) -> DataFrame:
    """Run exact DBSCAN, adding ``role`` and ``cluster`` to ``points`` (``node, lat, lng``).

    A cluster's id is its lowest core node id, and a border point joins the lowest cluster id within
    the radius. All points in a cell with at least ``min_points`` are core points, so neighbours are
    counted only for points in the other cells.
    """
    coord_cols = ["lat", "lng"]
    locations = materialize(
        points.groupBy(*coord_cols)
        .agg(F.min("node").alias("node"), F.count("*").alias("weight"))
        .withColumns(to_cartesian())
    )
    gridded = locations.withColumns(cell_of(_cell_side(radius_m)))
    cell_weights = gridded.groupBy(*CELL).agg(F.sum("weight").alias("weight"))
    sparse_points = lookup(
        gridded, cell_weights.filter(F.col("weight") < min_points), CELL, "left_semi"
    )
    non_core = materialize(
        _find_neighbours(sparse_points, locations, radius_m)
        .groupBy(*coord_cols, *AXES)
        .agg(F.sum("other.weight").alias("neighbours"))
        .filter(F.col("neighbours") < min_points)
    )

    members, edges = link_close_points(
        locations.join(non_core, coord_cols, "left_anti"), radius_m
    )
    components = connected_components(edges).withColumnRenamed("node", "anchor")
    core = materialize(
        lookup(members, components, ["anchor"]).select(
            *coord_cols, *AXES, F.coalesce("component", "anchor").alias("cluster")
        )
    )
    border = (
        _find_neighbours(non_core, core, radius_m)
        .groupBy(*coord_cols)
        .agg(F.min("other.cluster"))
    )
    roles = core.select(*coord_cols, "cluster", F.lit("core").alias("role")).union(
        border.withColumn("role", F.lit("border"))
    )
    return lookup(points, roles, coord_cols).fillna({"role": "noise"})


def _find_neighbours(
    sparse_points: DataFrame, targets: DataFrame, radius_m: int
) -> DataFrame:
    """Join each sparse point to all ``targets`` within ``radius_m``, as the struct ``other``.

    Each cell has few sparse points, which bounds the join fan-out per target.
    """
    block_side = _cell_side(radius_m) * _CELLS_PER_BLOCK
    search_radius = radius_m + TIE_MARGIN_M
    probes = explode_to_cells(
        sparse_points.select("lat", "lng", *AXES),
        Box.of_point().grown(search_radius),
        block_side,
    )
    target_index = targets.select(F.struct("*").alias("other")).withColumns(
        cell_of(block_side, "other.")
    )
    return (
        target_index.join(probes.hint("merge"), list(CELL))
        .filter(Box.of_point().gap(Box.of_point("other.")) <= search_radius)
        .filter(distance_m("lat", "lng", "other.lat", "other.lng") <= radius_m)
    )
