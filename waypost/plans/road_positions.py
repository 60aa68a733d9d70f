"""Estimate the positions of addresses within a town from known landmarks on the same roads.

Both ``queries_df`` and ``landmarks_df`` have the `TOWN_KEYS`, ``roads`` and ``number`` columns.
Positions are ``north, east`` offsets in degrees from the town centre, which avoids wraparound at
the antimeridian.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.operators.keyed import latest, lookup
from waypost.operators.ordered import Ordering, partition_by_range, last_seen

TOWN_KEYS = ("region", "town")
OFFSET_COLUMNS = ("north", "east")
_ROAD_KEYS = (*TOWN_KEYS, "road")
# Assumed distance between a landmark and its road, in degrees (about 20 metres).
_ROAD_WIDTH = 0.0002


def estimate_positions(queries_df: DataFrame, landmarks_df: DataFrame) -> DataFrame:
    """Return ``address, method, north, east`` for each query with a landmark on any of its roads."""
    precise_df = _interpolate_along_roads(queries_df, landmarks_df).unionByName(
        _match_known_intersections(queries_df, landmarks_df)
    )
    candidates_df = precise_df.withColumn("is_precise", F.lit(True)).unionByName(
        _estimate_from_road_geometry(queries_df, landmarks_df).withColumn(
            "is_precise", F.lit(False)
        )
    )
    return latest(candidates_df, ["address"], ["is_precise"]).drop("is_precise")


def _select_positions(
    df: DataFrame, method: Column, north: Column, east: Column
) -> DataFrame:
    return df.select("address", method, north, east).toDF(
        "address", "method", *OFFSET_COLUMNS
    )


def _mean_offset_columns() -> list[Column]:
    return [F.avg(name).alias(name) for name in OFFSET_COLUMNS]


def _match_known_intersections(
    queries_df: DataFrame, landmarks_df: DataFrame
) -> DataFrame:
    join_keys = [*TOWN_KEYS, "roads"]
    intersections_df = (
        landmarks_df.filter(F.size("roads") == 2)
        .groupBy(*join_keys)
        .agg(*_mean_offset_columns())
    )
    matched_df = lookup(queries_df, intersections_df, join_keys, "inner")
    return _select_positions(
        matched_df, F.lit("same_spot"), F.col("north"), F.col("east")
    )


def _interpolate_along_roads(
    queries_df: DataFrame, landmarks_df: DataFrame
) -> DataFrame:
    """Linearly interpolate each house number between the nearest known lower and higher numbers."""

    def filter_numbered_addresses(df: DataFrame) -> DataFrame:
        single_road_df = df.filter(F.col("number").isNotNull() & (F.size("roads") == 1))
        return single_road_df.withColumn("road", F.get("roads", 0))

    address_keys = [*_ROAD_KEYS, "number"]
    landmark = F.when(F.col("north").isNotNull(), F.struct("number", *OFFSET_COLUMNS))
    positions_df = (
        filter_numbered_addresses(landmarks_df)
        .unionByName(
            filter_numbered_addresses(queries_df).select(*address_keys),
            allowMissingColumns=True,
        )
        .groupBy(*address_keys)
        .agg(*_mean_offset_columns())
        .withColumn("countdown", -F.col("number"))
    )
    positions_df, ascending = partition_by_range(positions_df, _ROAD_KEYS, ["number"])
    descending = Ordering(
        _ROAD_KEYS, ["countdown"], -ascending.block, ascending.divided
    )
    segments_df = (
        positions_df.transform(last_seen, ascending, {"below": landmark})
        .transform(last_seen, descending, {"above": landmark})
        .withColumns(
            {"low": F.coalesce("below", "above"), "high": F.coalesce("above", "below")}
        )
        .dropna(subset=["low"])
    )

    span = F.col("high.number") - F.col("low.number")
    fraction = F.coalesce(
        F.try_divide(F.col("number") - F.col("low.number"), span), F.lit(0.0)
    )
    north, east = (
        F.col(f"low.{c}") * (1 - fraction) + F.col(f"high.{c}") * fraction
        for c in OFFSET_COLUMNS
    )
    method = (
        F.when(span > 0, "interpolated")
        .when(F.col("number") == F.col("low.number"), "same_spot")
        .otherwise("next_number")
    )
    return _select_positions(
        lookup(
            filter_numbered_addresses(queries_df), segments_df, address_keys, "inner"
        ),
        method,
        north,
        east,
    )


def _estimate_from_road_geometry(
    queries_df: DataFrame, landmarks_df: DataFrame
) -> DataFrame:
    """Estimate each position as the centroid of its road or the intersection of its two roads.

    A road is modelled by the mean and covariance ``nn, ne, ee`` of its landmarks. Inverse-covariance
    weighting of the means constrains the estimate tightly across each road and loosely along it.
    """
    road_stats_df = (
        landmarks_df.withColumn("road", F.explode("roads"))
        .groupBy(*_ROAD_KEYS)
        .agg(
            *_mean_offset_columns(),
            (F.var_pop("north") + _ROAD_WIDTH**2).alias("nn"),
            F.covar_pop("north", "east").alias("ne"),
            (F.var_pop("east") + _ROAD_WIDTH**2).alias("ee"),
        )
    )
    solution = _solve_symmetric_system()
    sums = (F.sum(value).alias(name) for name, value in solution.items())
    matched_df = lookup(
        queries_df.withColumn("road", F.explode("roads")),
        road_stats_df,
        _ROAD_KEYS,
        "inner",
    )
    totals_df = matched_df.groupBy("address").agg(
        F.count("*").alias("known_roads"), *sums
    )
    method = F.when(F.col("known_roads") == 2, "corner").otherwise("road")
    return _select_positions(totals_df, method, solution["north"], solution["east"])


def _solve_symmetric_system() -> dict[str, Column]:
    """Return the inverse of the symmetric matrix ``nn, ne, ee`` and its product with the offset."""
    determinant = F.col("nn") * F.col("ee") - F.col("ne") ** 2
    nn = F.col("ee") / determinant
    ne = -F.col("ne") / determinant
    ee = F.col("nn") / determinant
    north = nn * F.col("north") + ne * F.col("east")
    east = ne * F.col("north") + ee * F.col("east")
    return {"nn": nn, "ne": ne, "ee": ee, "north": north, "east": east}
