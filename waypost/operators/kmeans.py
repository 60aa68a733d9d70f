"""Deterministic spherical k-means.

Coordinates are integer millimetres and are summed exactly, so results do not depend on
partitioning. Centres are initialised on a density grid of bounded size, then refined on all points.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.functions.geo import EARTH_RADIUS_M, to_cartesian
from waypost.operators.grid import AXES, cell_of

Point = tuple[float, float]

_MM_PER_M = 1_000
_RADIUS_MM = EARTH_RADIUS_M * _MM_PER_M
# Candidate cell sizes for the density grid. The largest, 268 km, gives about 11,000 cells globally.
_GRID_CELL_SIDES_MM = [4**power for power in range(15)]
_GRID_CELLS_PER_CENTRE = 200
_NUM_RESTARTS = 4
_ITERATIONS_PER_RESTART = 30


def fit_centres(
    points: DataFrame, k: int, tolerance_m: float = 1_000, max_iterations: int = 300
) -> list[Point]:
    """Return ``k`` cluster centres as (lat, lng), or one per distinct point if there are fewer.

    Every cluster is non-empty and its centre lies within ``tolerance_m`` of the cluster mean.
    Raises ``RuntimeError`` if the centres do not converge in ``max_iterations`` passes over the data.
    """
    vectors = points.select(
        *(value.alias(axis) for axis, value in _cartesian_mm().items())
    )
    cells, weights = _build_density_grid(vectors, k * _GRID_CELLS_PER_CENTRE)
    if not len(cells):
        return []
    centres = _init_centres(cells, weights, min(k, len(cells)))
    for _ in range(max_iterations):
        means, all_non_empty = _lloyd_step(vectors, centres)
        if (
            all_non_empty
            and np.linalg.norm(means - centres, axis=1).max() <= tolerance_m * _MM_PER_M
        ):
            x, y, z = centres.T
            degrees = np.degrees([np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)])
            return [tuple(centre) for centre in degrees.T.tolist()]
        centres = means
    raise RuntimeError(
        f"the centres have not settled to {tolerance_m} m after {max_iterations} scans"
    )


def with_nearest_centre(points: DataFrame, centres: Sequence[Point]) -> DataFrame:
    """Add ``centre``, the index of the nearest entry in ``centres``."""
    lat, lng = np.radians(np.reshape(centres, (-1, 2))).T
    unit_vectors = np.column_stack(
        [np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)]
    )
    assigned = _assign_clusters(
        points.withColumns(_cartesian_mm()), unit_vectors * _RADIUS_MM
    )
    return assigned.select(*points.columns, "centre")


def _cartesian_mm() -> dict[str, Column]:
    return {
        axis: F.floor(metres * _MM_PER_M + 0.5)
        for axis, metres in to_cartesian().items()
    }


def _axis_sums() -> list[Column]:
    return [F.sum(F.col(axis).cast("decimal(20,0)")).alias(axis) for axis in AXES]


def _project_to_sphere(vectors: Sequence[Sequence[float]]) -> np.ndarray:
    array = np.asarray(vectors, dtype=float).reshape(-1, 3)
    # Points that sum to the zero vector have no mean direction, so pick an arbitrary one.
    array[~array.any(axis=1), 0] = 1.0
    return array * (_RADIUS_MM / np.linalg.norm(array, axis=1, keepdims=True))


def _assign_clusters(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the index of the nearest ``centre`` and the squared ``distance`` to it."""
    # Build a SQL string so the hundreds of terms take one JVM call instead of one each.
    distance_exprs = (
        " + ".join(f"pow({axis} - {value!r}D, 2)" for axis, value in zip(AXES, centre))
        for centre in centres.tolist()
    )
    distances = F.expr(f"array({', '.join(distance_exprs)})").cast("array<double>")
    return (
        vectors.withColumn("distances", distances)
        .withColumn("distance", F.array_min("distances"))
        .withColumn(
            "centre", (F.array_position("distances", F.col("distance")) - 1).cast("int")
        )
    )


def _lloyd_step(vectors: DataFrame, centres: np.ndarray) -> tuple[np.ndarray, bool]:
    """Run one Lloyd iteration; return the new centres and whether all clusters were non-empty.

    The first empty cluster, if any, is reseeded at the point farthest from its assigned centre.
    """
    farthest = F.max(F.struct("distance", *AXES)).alias("remotest")
    clusters = (
        _assign_clusters(vectors, centres)
        .groupBy("centre")
        .agg(*_axis_sums(), farthest)
        .collect()
    )
    non_empty_ids = [cluster.centre for cluster in clusters]
    means = centres.copy()
    means[non_empty_ids] = _project_to_sphere(
        [[cluster[axis] for axis in AXES] for cluster in clusters]
    )
    empty_ids = sorted(set(range(len(centres))) - set(non_empty_ids))
    if empty_ids:
        means[empty_ids[0]] = _project_to_sphere(
            max(cluster.remotest for cluster in clusters)[1:]
        )
    return means, not empty_ids


def _build_density_grid(
    vectors: DataFrame, max_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroid and point count of each occupied cell.

    Uses the finest grid whose approximate number of occupied cells is at most ``max_cells``.
    """
    exploded = vectors.withColumn("side", F.explode(F.lit(_GRID_CELL_SIDES_MM)))
    cell_count = F.approx_count_distinct(
        F.xxhash64(*cell_of(F.col("side")).values())
    ).alias("cells")
    eligible_grids = (
        exploded.groupBy("side")
        .agg(cell_count)
        .filter(F.col("cells") <= max_cells)
        .collect()
    )
    side = min((row.side for row in eligible_grids), default=_GRID_CELL_SIDES_MM[-1])
    grouped = vectors.groupBy(*cell_of(side).values()).agg(
        *_axis_sums(), F.count("*").alias("points")
    )
    cells = sorted(grouped.select(*AXES, "points").collect())
    return _project_to_sphere([cell[:3] for cell in cells]), np.array(
        [float(c.points) for c in cells]
    )


def _init_centres(cells: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Run weighted k-means++ on the density grid several times and return the lowest-cost centres."""
    rng = np.random.default_rng(0)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((cells[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centres = cells[[rng.choice(len(cells), p=weights / weights.sum())]]
        while len(centres) < k:
            costs = weights * squared_distances(centres).min(axis=1)
            centres = np.vstack(
                [centres, cells[rng.choice(len(cells), p=costs / costs.sum())]]
            )
        for _ in range(_ITERATIONS_PER_RESTART):
            labels = squared_distances(centres).argmin(axis=1)
            for label in np.unique(labels):
                centres[label] = _project_to_sphere(
                    weights[labels == label] @ cells[labels == label]
                )
        return centres

    runs = [run_kmeans() for _ in range(_NUM_RESTARTS)]
    return min(
        runs, key=lambda centres: weights @ squared_distances(centres).min(axis=1)
    )
