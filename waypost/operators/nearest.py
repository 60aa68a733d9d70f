"""Exact k-nearest-neighbour join that handles skewed point density.

1. Queries are deduplicated, and only the k lowest target ids are kept at each coordinate.
2. The targets adjacent to a query on a Z-order curve give an upper bound on its search radius.
3. The query probes grid cells about the size of that radius: small in dense areas, large in sparse.
4. Dense cells, such as a town near a rural query, are subdivided and distant subcells are pruned.
5. In dense cells a few metres wide most distances tie, so targets are scanned in id order.

Steps 2, 4 and 5 only reduce the number of comparisons; they never change the result.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypost.functions.geo import EARTH_RADIUS_M, to_cartesian, distance_m
from waypost.operators.grid import (
    AXES,
    CELL,
    TIE_MARGIN_M,
    Box,
    cell_of,
    explode_to_cells,
    length,
)
from waypost.operators.keyed import lookup, top_n_per_key
from waypost.workspace import ScratchSpace, materialize

# Cell sides are powers of this number, in metres.
_CELL_SIDE_FACTOR = 4
_CURVE_BITS = 30
_SAMPLED_TARGETS_PER_DENSE_CELL = 32
_CANDIDATES_PER_NEIGHBOUR = 4
# Coordinate precision limit: points closer than this are indistinguishable.
_PRECISION_M = 1e-7


def nearest(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    radius_m: int,
    by: Sequence[str] = (),
    crowd: int = 1_024,
) -> DataFrame:
    """Find the ``k`` nearest ``targets`` within ``radius_m`` of each distinct query point.

    Both inputs need valid ``lat, lng`` and non-null ``by`` columns, which act as join keys. Returns
    ``by, lat, lng`` with ``target_id``, ``distance_m`` and ``rank``; ties go to the lower id.
    Cells with more than about ``crowd`` targets are treated as dense and are subdivided rather than
    compared with a query in full.
    """
    point_keys = [*by, "lat", "lng"]
    sides = [float(_CELL_SIDE_FACTOR)]
    while sides[-1] < radius_m + TIE_MARGIN_M:
        sides.append(sides[-1] * _CELL_SIDE_FACTOR)

    top_targets = top_n_per_key(
        targets.select(*point_keys, "target_id"), point_keys, ["target_id"], k, "rank"
    )
    targets = materialize(top_targets.drop("rank").withColumns(to_cartesian()))
    queries = queries.select(*point_keys).distinct().withColumns(to_cartesian())
    bounded_queries = materialize(
        _with_search_radius(queries, targets, k, radius_m, by)
    )
    probes, dense_probes = _build_probes(
        bounded_queries, _find_dense_cells(targets, sides, k, crowd, by), sides, by
    )

    target_index = _assign_cells(targets, sides).select(
        *by, "side", *CELL, F.struct("target_id", "lat", "lng", *AXES).alias("target")
    )
    # Force a sort-merge join: size estimates miss that both sides were exploded, so a broadcast is unsafe.
    pairs = probes.join(target_index.hint("merge"), [*by, "side", *CELL])
    distance = distance_m("lat", "lng", "target.lat", "target.lng").alias("distance_m")
    in_range = pairs.filter(
        Box.of_point().gap(Box.of_point("target.")) <= F.col("reach")
    )
    candidates = in_range.select(*point_keys, "target.target_id", distance)
    if dense_probes is not None:
        candidates = candidates.union(_search_dense_cells(dense_probes, targets, k, by))
    ranked = top_n_per_key(
        candidates, point_keys, ["distance_m", "target_id"], k, "rank"
    )
    return ranked.filter(F.col("distance_m") <= radius_m)


def _with_search_radius(
    queries: DataFrame, targets: DataFrame, k: int, radius_m: int, by: Sequence[str]
) -> DataFrame:
    """Add ``reach``, an upper bound on the Euclidean distance from a query to its neighbours."""
    tagged_targets = targets.select(*queries.columns, F.struct(*AXES).alias("target"))
    z_ordered = (
        queries.unionByName(tagged_targets, allowMissingColumns=True)
        .withColumn("position", _z_order_index())
        .repartitionByRange(*by, "position")
        .withColumn("stretch", F.spark_partition_id())
    )
    partition_window = Window.partitionBy("stretch", *by)
    neighbour_window = partition_window.orderBy("passed").rangeBetween(-k, k + 1)
    distances = F.transform(
        "beside", lambda t: length([t[axis] - F.col(axis) for axis in AXES])
    )
    search_radius = (
        F.least(F.get(F.sort_array(distances), k - 1), F.lit(radius_m)) + TIE_MARGIN_M
    )
    return (
        z_ordered.withColumn(
            "passed", F.count("target").over(partition_window.orderBy("position"))
        )
        .withColumn("beside", F.collect_list("target").over(neighbour_window))
        .filter(F.col("target").isNull())
        .select(*queries.columns, search_radius.alias("reach"))
    )


def _z_order_index() -> Column:
    """Return the Z-order (Morton) index of a point.

    Parsing binary digits as base 4 inserts a zero between bits, so two values can be interleaved.
    """

    def spread_bits(fraction: Column) -> Column:
        return F.conv(F.bin(F.floor(fraction * 2**_CURVE_BITS)), 4, 10).cast("bigint")

    return spread_bits((F.col("lat") + 90) / 360) * 2 + spread_bits(
        (F.col("lng") + 180) / 360
    )


def _assign_cells(targets: DataFrame, sides: Sequence[float]) -> DataFrame:
    exploded_sides = F.explode(F.lit(list(sides)).cast("array<double>"))
    return targets.withColumn("side", exploded_sides).withColumns(
        cell_of(F.col("side"))
    )


def _find_dense_cells(
    targets: DataFrame,
    sides: Sequence[float],
    k: int,
    dense_threshold: int,
    by: Sequence[str],
) -> DataFrame:
    """Detect dense cells by sampling. Each is guaranteed to contain at least ``k`` targets."""
    fraction = min(1.0, _SAMPLED_TARGETS_PER_DENSE_CELL / dense_threshold)
    cell_counts = (
        _assign_cells(targets.sample(fraction, seed=0), sides)
        .groupBy(*by, "side", *CELL)
        .count()
    )
    return materialize(
        cell_counts.filter(F.col("count") >= max(dense_threshold * fraction, k)).drop(
            "count"
        )
    )


def _build_probes(
    queries: DataFrame,
    dense_cells: DataFrame,
    sides: Sequence[float],
    by: Sequence[str],
) -> tuple[DataFrame, DataFrame | None]:
    """Return the cells within each query's search radius that can contain its neighbours.

    The first DataFrame holds the sparse cells. The second holds the cells that are still dense at
    the minimum cell size, or is None if there are none.
    """
    side = F.coalesce(*(F.when(F.col("reach") <= side, side) for side in sides))
    search_box = Box.of_point().grown(F.col("reach"))
    cells = _prune_cells(
        explode_to_cells(queries.withColumn("side", side), search_box, F.col("side"))
    )
    if dense_cells.isEmpty():
        return cells, None
    sparse_dfs = []
    dense_dfs = []
    is_min_side = F.col("side") == sides[0]
    while not (
        frontier := materialize(cells.join(dense_cells, dense_cells.columns, "semi"))
    ).isEmpty():
        sparse_dfs.append(cells.join(dense_cells, dense_cells.columns, "anti"))
        dense_dfs.append(frontier.filter(is_min_side))
        cells = _parts(_tighten_search_radius(frontier, by).filter(~is_min_side))
    dense_probes = reduce(DataFrame.unionByName, dense_dfs, frontier)
    return reduce(DataFrame.unionByName, sparse_dfs, cells), (
        None if dense_probes.isEmpty() else dense_probes
    )


def _tighten_search_radius(dense_probes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Cap each query's ``reach`` at the distance to the farthest corner of any of its dense cells.

    A dense cell contains at least k targets, so no neighbour can lie beyond that corner.
    """
    max_distance = Box.of_point().span(Box.of_cell(F.col("side"))) + TIE_MARGIN_M
    upper_bound = F.min(max_distance).over(Window.partitionBy(*by, "lat", "lng"))
    return dense_probes.withColumn("reach", F.least("reach", upper_bound))


def _parts(cells: DataFrame) -> DataFrame:
    """Subdivide each cell and keep the subcells within the search radius."""
    for cell_col in CELL:
        start = F.col(cell_col) * _CELL_SIDE_FACTOR
        cells = cells.withColumn(
            cell_col, F.explode(F.sequence(start, start + (_CELL_SIDE_FACTOR - 1)))
        )
    return _prune_cells(cells.withColumn("side", F.col("side") / _CELL_SIDE_FACTOR))


def _search_dense_cells(
    probes: DataFrame, targets: DataFrame, k: int, by: Sequence[str]
) -> DataFrame:
    """Return each query's top ``k`` ``target_id, distance_m`` within its minimum-size dense cells.

    Each query is compared with the lowest ids in a cell. The cell is subdivided only if another of
    its targets could outrank the current k-th neighbour, either by being a whole metre closer or by
    tying on distance with a lower id.
    """
    point_keys = [*by, "lat", "lng"]
    cell_keys = [*by, "side", *CELL]
    chord = Box.of_point().gap(Box.of_cell(F.col("side")))
    arc_length = 2 * EARTH_RADIUS_M * F.asin(chord / (2 * EARTH_RADIUS_M))
    min_distance = F.floor(arc_length + 0.5 - _PRECISION_M)
    lower_bound = F.struct(
        min_distance.alias("distance_m"), F.col("tried_up_to").alias("target_id")
    )
    may_improve = F.col("worst").isNull() | (lower_bound < F.col("worst"))
    distance = distance_m("lat", "lng", "target.lat", "target.lng").alias("distance_m")
    is_unvisited = F.col("tried_up_to").isNull() | (
        F.col("target_id") > F.col("tried_up_to")
    )

    side = float(_CELL_SIDE_FACTOR)
    scratch = ScratchSpace()
    top_k = None
    probes = probes.withColumn("tried_up_to", F.lit(None).cast("bigint"))
    while not probes.isEmpty():
        probed_cells = probes.select(*cell_keys).distinct()
        cell_targets = lookup(
            _assign_cells(targets, [side]), probed_cells, cell_keys, "left_semi"
        )
        targets = scratch.replace(targets, cell_targets)
        batch_size = k * _CANDIDATES_PER_NEIGHBOUR if side > _PRECISION_M else 2**31 - 1
        batch = top_n_per_key(targets, cell_keys, ["target_id"], batch_size, "rank")
        batch_targets = batch.select(
            *cell_keys, "target_id", F.struct("lat", "lng").alias("target")
        )
        candidates = lookup(probes, batch_targets, cell_keys, "inner").filter(
            is_unvisited
        )
        candidates = candidates.select(*point_keys, "target_id", distance)
        candidates = (
            candidates if top_k is None else candidates.union(top_k.drop("rank"))
        )
        ranked = top_n_per_key(
            candidates, point_keys, ["distance_m", "target_id"], k, "rank"
        )
        top_k = scratch.replace(top_k, ranked)

        truncated_cells = batch.filter(F.col("rank") == batch_size).select(
            *cell_keys, "target_id"
        )
        kth_neighbour = F.struct("distance_m", "target_id").alias("worst")
        pending = (
            lookup(probes, truncated_cells, cell_keys, "inner")
            .withColumn("tried_up_to", F.greatest("tried_up_to", "target_id"))
            .join(
                top_k.filter(F.col("rank") == k).select(*point_keys, kth_neighbour),
                point_keys,
                "left",
            )
        )
        subcells = _parts(pending.filter(may_improve)).filter(may_improve)
        probes = scratch.replace(probes, subcells.select(*probes.columns))
        side = side / _CELL_SIDE_FACTOR
    return top_k.drop("rank")


def _prune_cells(cells: DataFrame) -> DataFrame:
    """Drop cells that are outside the search radius or do not intersect the Earth's surface."""
    cell = Box.of_cell(F.col("side"))
    origin = Box([F.lit(0.0)] * 3, [F.lit(0.0)] * 3).grown(TIE_MARGIN_M)
    intersects_surface = F.lit(EARTH_RADIUS_M).between(
        cell.gap(origin), cell.span(origin)
    )
    return cells.filter(
        intersects_surface & (cell.gap(Box.of_point()) <= F.col("reach"))
    )
