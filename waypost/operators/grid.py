"""A global grid of cubic cells over the ``x, y, z`` of `waypost.functions.geo.to_cartesian`.

Euclidean distance increases with great-circle distance and never exceeds it, so a grid search
misses no matches, even across the antimeridian and at the poles.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AXES = ("x", "y", "z")
CELL = ("cell_x", "cell_y", "cell_z")
# Distances are compared in whole metres, so the search radius must be extended by this margin.
TIE_MARGIN_M = 1.001


@dataclass(frozen=True)
class Box:
    """An axis-aligned bounding box, defined by its minimum and maximum coordinate on each axis."""

    low: Sequence[Column]
    high: Sequence[Column]

    @classmethod
    def of_point(cls, prefix: str = "") -> "Box":
        corner = [F.col(f"{prefix}{axis}") for axis in AXES]
        return cls(corner, corner)

    @classmethod
    def of_cell(cls, side: Column) -> "Box":
        return cls(
            [F.col(c) * side for c in CELL], [(F.col(c) + 1) * side for c in CELL]
        )

    def grown(self, margin: Column | float) -> "Box":
        return Box(
            [low - margin for low in self.low], [high + margin for high in self.high]
        )

    def gap(self, other: "Box") -> Column:
        """Return the minimum distance between the two boxes."""
        bounds = zip(self.low, self.high, other.low, other.high)
        return length([F.greatest(a - d, c - b, F.lit(0.0)) for a, b, c, d in bounds])

    def span(self, other: "Box") -> Column:
        """Return the maximum distance between the two boxes."""
        bounds = zip(self.low, self.high, other.low, other.high)
        return length([F.greatest(b - c, d - a) for a, b, c, d in bounds])


def length(vector: Sequence[Column]) -> Column:
    return F.sqrt(reduce(add, (F.pow(component, 2) for component in vector)))


def cell_of(side: Column | float, prefix: str = "") -> dict[str, Column]:
    """Return the `CELL` columns for the grid cell that contains a point."""
    return {
        cell: F.floor(F.col(f"{prefix}{axis}") / side) for cell, axis in zip(CELL, AXES)
    }


def explode_to_cells(df: DataFrame, box: Box, side: Column | float) -> DataFrame:
    """Explode each row into one row per `CELL` that its ``box`` overlaps."""
    for cell, low, high in zip(CELL, box.low, box.high):
        indexes = F.sequence(F.floor(low / side), F.floor(high / side))
        df = df.withColumn(cell, F.explode(indexes))
    return df
