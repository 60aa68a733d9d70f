"""Build highway segments from surveyed mileposts and match nearby attractions to them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.functions import geocoder
from waypost.functions.geo import distance_m, is_valid_point
from waypost.model import LOOKUP_ORDER
from waypost.operators.arcs import nearest_arcs
from waypost.operators.keyed import latest, lookup
from waypost.operators.ordered import partition_by_range, with_previous
from waypost.plans.answers import resolved_answers

# The same highway in a different town is treated as a separate road.
ROAD_KEYS = ("state", "locality", "highway")
_MILEPOST_PATTERN = r"(?s)^(.*) mile ([0-9]+)\z"


def latest_mileposts(survey: DataFrame) -> DataFrame:
    """Return the latest valid ``point`` per `ROAD_KEYS` and ``mile`` in the geocoder responses."""
    route = geocoder.component(F.col("best"), "route")
    valid_responses = resolved_answers(survey).filter(is_valid_point())
    mileposts = valid_responses.select(
        "state",
        geocoder.component(F.col("best"), "locality").alias("locality"),
        F.regexp_extract(route, _MILEPOST_PATTERN, 1).alias("highway"),
        F.regexp_extract(route, _MILEPOST_PATTERN, 2).try_cast("bigint").alias("mile"),
        F.struct("lat", "lng").alias("point"),
        *LOOKUP_ORDER,
    )
    return latest(mileposts.dropna(), [*ROAD_KEYS, "mile"], LOOKUP_ORDER).drop(
        *LOOKUP_ORDER
    )


def build_road_segments(mileposts: DataFrame, max_length_m: int) -> DataFrame:
    """Build the segments between consecutive `latest_mileposts`.

    Segments longer than ``max_length_m`` are dropped, as they indicate a gap or a geocoding outlier.
    """
    partitioned, ordering = partition_by_range(mileposts, ROAD_KEYS, ["mile"])
    mile_range = F.col("previous.mile").alias("from_mile"), F.col("mile").alias(
        "to_mile"
    )
    return (
        with_previous(partitioned, ordering, ["mile", "point"])
        .dropna(subset=["previous"])
        .select(F.struct(*ROAD_KEYS, *mile_range), "previous.point", "point")
        .toDF("label", "start", "end")
        .filter(
            distance_m("start.lat", "start.lng", "end.lat", "end.lng") <= max_length_m
        )
    )


def roadside_guide(
    catalog: DataFrame, survey: DataFrame, radius_m: int, max_segment_m: int
) -> DataFrame:
    """Return places within ``radius_m`` of a highway, with the nearest segment and its distance."""
    places = catalog.filter(is_valid_point()).select("place_id", "lat", "lng")
    nearest_segments = nearest_arcs(
        places, build_road_segments(latest_mileposts(survey), max_segment_m), radius_m
    )
    matched_places = lookup(places, nearest_segments, ["lat", "lng"], "inner")
    return matched_places.select("place_id", "label.*", "distance_m")
