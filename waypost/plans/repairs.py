"""Repair data errors in a published catalogue that can be inferred from its other rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.functions.geo import distance_m, is_valid_point
from waypost.functions.text import address_key
from waypost.operators.keyed import lookup
from waypost.operators.ordered import median_points

_AREA_KEYS = ("state", "county")
_MAX_STATE_EDIT_DISTANCE = 2


def repaired(
    catalog_df: DataFrame, states_df: DataFrame, min_places: int, radius_m: int
) -> DataFrame:
    """Repair state names and coordinates, listing the fixes applied to each row in ``repairs``.

    States are repaired first, because a row with a misspelt state is not grouped with its county.
    """
    repaired_df = _with_coordinate_repairs(
        _with_state_repairs(catalog_df, states_df), min_places, radius_m
    )
    repairs = F.array_compact(F.array("state_repair", "point_repair"))
    return repaired_df.select(*catalog_df.columns, repairs.alias("repairs"))


def _with_state_repairs(catalog_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Normalize states given as a code, in the wrong case, or as a typo of the listing's state.

    A correctly spelt state is left unchanged, even if it differs from the listing's.
    """
    spellings_df = (
        states_df.withColumn("spelling", F.explode(F.array("state_code", "state_name")))
        .groupBy(address_key("spelling").alias("key"))
        .agg(F.collect_set("state_name").alias("meanings"))
    )
    listed_states_df = states_df.select(
        "state_code", F.col("state_name").alias("listed_state")
    )
    is_fuzzy_match = (
        F.levenshtein("key", address_key("listed_state")) <= _MAX_STATE_EDIT_DISTANCE
    )
    canonical_state = F.when(F.size("meanings") == 1, F.get("meanings", 0)).when(
        F.col("meanings").isNull() & is_fuzzy_match, F.col("listed_state")
    )
    return (
        catalog_df.withColumn("key", address_key("state"))
        .join(spellings_df, "key", "left")
        .join(listed_states_df, "state_code", "left")
        .withColumn(
            "state_repair", F.when(canonical_state != F.col("state"), "respelt_state")
        )
        .withColumn("state", F.coalesce(canonical_state, "state"))
    )


def _with_coordinate_repairs(
    catalog_df: DataFrame, min_places: int, radius_m: int
) -> DataFrame:
    """Fix swapped coordinates and flipped signs when that moves a point near its county's centre.

    The fixed point must be within ``radius_m`` of the county's median point. Counties with fewer
    than ``min_places`` valid points are skipped.
    """
    valid_points_df = catalog_df.filter(is_valid_point()).dropna(
        subset=list(_AREA_KEYS)
    )
    centres_df = median_points(valid_points_df, _AREA_KEYS).filter(
        F.col("points") >= min_places
    )

    def build_candidate(repair: str | None, lat: Column, lng: Column) -> Column:
        is_within_radius = distance_m(lat, lng, "centre_lat", "centre_lng") <= radius_m
        repair_name = F.lit(repair).cast("string").alias("repair")
        candidate = F.struct(repair_name, lat.alias("lat"), lng.alias("lng"))
        return F.when(
            F.col("points").isNotNull() & is_valid_point(lat, lng) & is_within_radius,
            candidate,
        )

    lat, lng = F.col("lat"), F.col("lng")
    first_valid_candidate = F.coalesce(
        build_candidate(None, lat, lng),
        build_candidate("swapped_point", lng, lat),
        build_candidate("mirrored_lng", lat, -lng),
        build_candidate("mirrored_lat", -lat, lng),
    )
    return (
        lookup(catalog_df, centres_df, _AREA_KEYS)
        .withColumn("reading", first_valid_candidate)
        .withColumn("point_repair", F.col("reading.repair"))
        .withColumns(
            {axis: F.coalesce(f"reading.{axis}", axis) for axis in ("lat", "lng")}
        )
    )
