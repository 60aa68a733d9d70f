"""Find the nearest great-circle arc to each point, at any density of points and arcs.

Each point is compared with the arcs in its grid cell. A cell dense in both is subdivided first:
each child cell inherits the parent's arcs and prunes those that cannot be nearest to any of its
points. Point-arc pairs are aggregated in the task that generates them, so the full set is never
sorted, shuffled or materialized.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypost.functions.geo import EARTH_RADIUS_M, to_cartesian
from waypost.operators.grid import (
    AXES,
    CELL,
    TIE_MARGIN_M,
    Box,
    cell_of,
    explode_to_cells,
    length,
)
from waypost.operators.keyed import lookup, salted_join
from waypost.operators.ordered import partition_by_range
from waypost.workspace import ScratchSpace, materialize

# Each side length evenly divides the previous one.
_CELL_SIDES_M = (16_384, 4_096, 1_024, 256, 64, 16, 4)
# Comparing each point with up to this many arcs is cheaper than subdividing its cell.
_SMALL_ARC_COUNT = 64
# Leaves 25 bits of a bigint for the distance in metres, enough for half the Earth's circumference.
_RANK_BITS = 38

Vector = Sequence[Column]


def nearest_arcs(
    points: DataFrame, arcs: DataFrame, radius_m: int, split_threshold: int = 2_048
) -> DataFrame:
    """Return ``lat, lng, label, distance_m`` for each distinct point within ``radius_m`` of an arc.

    ``arcs`` must have a sortable ``label`` and endpoints ``start`` and ``end`` as ``lat, lng``
    structs. Distances are rounded to whole metres, and ties are broken by the lowest label. Only
    cells with more than ``split_threshold`` points are subdivided; this does not affect the result.
    """
    endpoint_cols = {
        f"{endpoint}_{axis}": value
        for endpoint in ("start", "end")
        for axis, value in to_cartesian(f"{endpoint}.lat", f"{endpoint}.lng").items()
    }
    arcs = arcs.groupBy("start", "end").agg(F.min("label").alias("label"))
    with ScratchSpace() as scratch:
        arcs = scratch.store(_with_label_rank(arcs))
        segments = arcs.withColumns(endpoint_cols).select("rank", *endpoint_cols)
        candidates = scratch.store(
            explode_to_cells(
                segments, _buffered_bounding_box(radius_m), _CELL_SIDES_M[0]
            )
        )
        points = scratch.store(points.select("lat", "lng").distinct())
        join_inputs = _split_dense_cells(
            scratch, candidates, points, radius_m, split_threshold
        )
        nearest = _nearest_arc_per_point(salted_join(*join_inputs, ["side", *CELL]))
        within_radius = nearest.filter(F.col("distance_m") <= radius_m)
        labelled = lookup(within_radius, arcs.select("rank", "label"), ["rank"])
        return materialize(labelled.select("lat", "lng", "label", "distance_m"))


def _with_label_rank(arcs: DataFrame) -> DataFrame:
    """Add a ``rank`` ordered by label. Gaps let each range partition be numbered independently."""
    partitioned, ordering = partition_by_range(arcs, [], ["label", "start", "end"])
    max_block_rows = (
        partitioned.groupBy(ordering.block).count().agg(F.max("count")).first()[0] or 0
    )
    row_num = F.row_number().over(
        Window.partitionBy(ordering.block).orderBy(*ordering.order)
    )
    return partitioned.withColumn(
        "rank", ordering.block.cast("bigint") * max_block_rows + row_num
    )


def _buffered_bounding_box(radius_m: int) -> Box:
    """Return an arc's bounding box, padded by ``radius_m`` and the arc's height above its chord."""
    start, end = _vector("start_"), _vector("end_")
    arc_height = length(_subtract(end, start)) ** 2 / (4 * EARTH_RADIUS_M)
    chord_box = Box(list(map(F.least, start, end)), list(map(F.greatest, start, end)))
    return chord_box.grown(arc_height + radius_m + TIE_MARGIN_M)


def _split_dense_cells(
    scratch: ScratchSpace,
    candidates: DataFrame,
    points: DataFrame,
    radius_m: int,
    threshold: int,
) -> list[DataFrame]:
    """Subdivide dense cells and return the candidate arcs and points, keyed by ``side``, `CELL`."""
    leaves = {}
    for side, child_side in pairwise((*_CELL_SIDES_M, None)):
        gridded = points.withColumns(to_cartesian()).withColumns(cell_of(side))
        leaves[side] = candidates, gridded
        if (
            not child_side
            or (
                dense_cells := scratch.store(
                    _find_dense_cells(candidates, gridded, threshold)
                )
            ).isEmpty()
        ):
            break
        leaves[side] = [
            lookup(df, dense_cells, CELL, "left_anti") for df in leaves[side]
        ]
        dense_arcs, dense_points = (
            lookup(df, dense_cells, CELL, "left_semi") for df in (candidates, gridded)
        )
        points = scratch.store(dense_points.select("lat", "lng"))
        candidates = scratch.store(
            _prune_candidate_arcs(
                dense_arcs, _occupied_cells(dense_points, child_side), radius_m
            )
        )
    levels = (
        [df.withColumn("side", F.lit(side)) for df in dfs]
        for side, dfs in leaves.items()
    )
    return [reduce(DataFrame.unionByName, tables) for tables in zip(*levels)]


def _find_dense_cells(
    candidates: DataFrame, points: DataFrame, threshold: int
) -> DataFrame:
    """Return the cells with many points and many arcs. Elsewhere the pair count grows linearly."""

    def cells_over_limit(df: DataFrame, limit: int) -> DataFrame:
        return df.groupBy(*CELL).count().filter(F.col("count") > limit).drop("count")

    return cells_over_limit(points, threshold).join(
        cells_over_limit(candidates, _SMALL_ARC_COUNT), [*CELL]
    )


def _occupied_cells(points: DataFrame, side: int) -> DataFrame:
    """Return one row per non-empty child cell (``inner``).

    Each row has the parent `CELL`, the centre of its points and their bounding radius (``spread``).
    """
    centre = [(F.min(axis) + F.max(axis)) / 2 for axis in AXES]
    surface_centre = (coord * EARTH_RADIUS_M / length(centre) for coord in centre)
    diagonal = length([F.max(axis) - F.min(axis) for axis in AXES])
    return (
        points.groupBy(_as_struct(cell_of(side)), *CELL)
        .agg(*surface_centre, diagonal / 2 + TIE_MARGIN_M)
        .toDF("inner", *CELL, *AXES, "spread")
    )


def _prune_candidate_arcs(
    arcs: DataFrame, cells: DataFrame, radius_m: int
) -> DataFrame:
    """Keep the arcs that could be nearest, or tied for nearest, to some point in each child cell.

    The pairs are computed twice, which is cheaper than shuffling them to join each cell's minimum
    distance.
    """

    def compute_distances(centres: DataFrame) -> DataFrame:
        return _with_arc_distance(lookup(arcs, centres.hint("merge"), CELL, "inner"))

    bounds = (
        compute_distances(cells)
        .groupBy(*cells.columns)
        .agg(F.min("metres").alias("closest"))
    )
    upper_bound = F.least(F.col("closest") + F.col("spread"), F.lit(radius_m))
    # explode() prevents filter pushdown into the join, which would duplicate the subexpressions
    # of the distance formula.
    is_candidate = F.explode(F.array(F.col("metres") - F.col("spread") <= upper_bound))
    candidates = (
        compute_distances(bounds)
        .withColumn("contends", is_candidate)
        .filter("contends")
    )
    return candidates.select("inner.*", *arcs.drop(*CELL).columns)


def _nearest_arc_per_point(pairs: DataFrame) -> DataFrame:
    """Return each point's minimum ``distance_m`` and the lowest arc ``rank`` at that distance."""
    # Pack both into one bigint to allow hash aggregation; a struct would force a sort of all pairs.
    packed = F.shiftleft(F.floor(F.col("metres") + 0.5), _RANK_BITS) + F.col("rank")
    nearest = (
        _with_arc_distance(pairs).groupBy("lat", "lng").agg(F.min(packed).alias("best"))
    )
    fields = {
        "distance_m": F.shiftright("best", _RANK_BITS),
        "rank": F.col("best") % 2**_RANK_BITS,
    }
    return nearest.withColumns(fields).drop("best")


def _with_arc_distance(pairs: DataFrame) -> DataFrame:
    """Add ``metres``, the distance from the point to the arc.

    This is the cross-track distance if the point projects onto the arc, and otherwise the distance
    to the nearer endpoint.
    """
    point = _vector()
    start = _vector("start_")
    end = _vector("end_")
    vectors = {
        "from_start_": _subtract(point, start),
        "from_end_": _subtract(point, end),
        "normal_": _cross(start, _subtract(end, start)),
    }
    temp_cols = {
        name + axis: coord
        for name in vectors
        for axis, coord in zip(AXES, vectors[name])
    }
    from_start, from_end, normal = map(_vector, vectors)
    past_start = _dot(_cross(start, from_start), normal) > 0
    before_end = _dot(_cross(end, from_end), normal) < 0
    plane_distance = F.abs(_dot(from_start, normal)) / length(normal)
    chord = F.least(length(from_start), length(from_end))
    angle = F.when(past_start & before_end, F.asin(plane_distance / EARTH_RADIUS_M))
    metres = EARTH_RADIUS_M * angle.otherwise(2 * F.asin(chord / (2 * EARTH_RADIUS_M)))
    return pairs.withColumns(temp_cols).withColumn("metres", metres).drop(*temp_cols)


def _vector(prefix: str = "") -> Vector:
    return [F.col(f"{prefix}{axis}") for axis in AXES]


def _as_struct(fields: dict[str, Column]) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _subtract(a: Vector, b: Vector) -> Vector:
    return [a_i - b_i for a_i, b_i in zip(a, b)]


def _dot(a: Vector, b: Vector) -> Column:
    return reduce(add, (a_i * b_i for a_i, b_i in zip(a, b)))


def _cross(a: Vector, b: Vector) -> Vector:
    return [a[i] * b[j] - a[j] * b[i] for i, j in ((1, 2), (2, 0), (0, 1))]
