"""Estimate coordinates for addresses that were never geocoded.

Resolved geocoder responses serve as reference points (landmarks). Each address is fuzzy-matched to
a town, allowing one typo, and then located by the best ``method`` the town's landmarks support:

``same_spot``      the same house number, mile or intersection with a different spelling
``interpolated``   between the nearest known numbers on its road
``next_number``    the nearest known number, if all are higher or all are lower
``corner``         the intersection of its two roads
``road``           the centre of its road
``town``           the centre of its town
``postal_code``    the centre of its postal code, if no town matches
``unlocated``      no coordinates
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.functions import geocoder, streets
from waypost.functions.geo import distance_m, is_valid_point, wrap_longitude
from waypost.operators.keyed import latest, lookup, partitioned_join
from waypost.operators.ordered import median_points
from waypost.plans.answers import resolved_answers
from waypost.plans.road_positions import OFFSET_COLUMNS, TOWN_KEYS, estimate_positions
from waypost.session import estimate_task_count
from waypost.workspace import materialize

_MIN_LETTERS_FOR_TYPO = 5
_TOWN_QUERY_KEYS = ("asked_region", "town_text")


def landmarks(lookups: DataFrame) -> DataFrame:
    """Return resolved responses located in the requested town, with parsed roads and number."""

    def get_component(component_type: str) -> Column:
        return geocoder.component(F.col("best"), component_type)

    normalized = resolved_answers(lookups).select(
        "lat",
        "lng",
        streets.words("address").alias("asked"),
        streets.words(get_component("locality")).alias("town"),
        streets.words(
            F.concat_ws(" ", get_component("street_number"), get_component("route"))
        ).alias("street"),
        get_component("postal_code").alias("postal_code"),
    )
    is_usable = (
        is_valid_point()
        & (F.col("town") != "")
        & F.col("asked").contains(F.col("town"))
    )
    parsed = _with_street_parts(normalized).withColumns(
        {
            "region": streets.split_address_suffix(F.col("asked"))["region"],
            "usable": is_usable,
        }
    )
    return materialize(parsed.drop("asked")).filter("usable").drop("usable")


def locate_addresses(addresses: DataFrame, landmark_points: DataFrame) -> DataFrame:
    """Add ``method``, ``town``, ``lat`` and ``lng`` to distinct addresses, using `landmarks`."""
    towns = materialize(_landmark_medians(landmark_points, TOWN_KEYS))
    parsed = materialize(
        addresses.withColumns(streets.split_address_suffix(streets.words("address")))
    )
    town_matches = materialize(_with_street_parts(_best_town_matches(parsed, towns)))
    offsets = lookup(landmark_points, towns, TOWN_KEYS).withColumns(
        {
            "north": F.col("lat") - F.col("middle.lat"),
            "east": wrap_longitude(F.col("lng") - F.col("middle.lng")),
        }
    )
    postal_centres = _landmark_medians(
        landmark_points, ["postal_code"]
    ).withColumnRenamed("middle", "district")
    estimates = (
        lookup(parsed, postal_centres, ["postal_code"])
        .join(town_matches.select("address", "town", "middle"), "address", "left")
        .join(estimate_positions(town_matches, offsets), "address", "left")
        .fillna(0, OFFSET_COLUMNS)
    )
    fallback_method = (
        F.when(F.col("middle").isNotNull(), "town")
        .when(F.col("district").isNotNull(), "postal_code")
        .otherwise("unlocated")
    )
    lat = F.coalesce(F.col("middle.lat") + F.col("north"), "district.lat")
    lng = F.coalesce(
        wrap_longitude(F.col("middle.lng") + F.col("east")), "district.lng"
    )
    method = F.coalesce("method", fallback_method).alias("method")
    return estimates.select(
        *addresses.columns, method, "town", lat.alias("lat"), lng.alias("lng")
    )


def _with_street_parts(df: DataFrame) -> DataFrame:
    abbreviated = df.withColumn(
        "street", streets.abbreviate_road_words(F.col("street"))
    )
    return abbreviated.withColumns(streets.parse_street(F.col("street"))).drop("street")


def _landmark_medians(landmark_points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the median point of each landmark group; a single outlier would skew a mean."""
    centre = F.struct(
        F.col("centre_lat").alias("lat"), F.col("centre_lng").alias("lng")
    )
    medians = median_points(landmark_points.dropna(subset=list(keys)), keys)
    return medians.select(
        *keys, centre.alias("middle"), F.col("points").alias("landmarks")
    )


def _best_town_matches(parsed_addresses: DataFrame, towns: DataFrame) -> DataFrame:
    """Return the best town match for each address.

    Candidates are ranked by same state, then name length, exact spelling and landmark count.
    """
    # An extra space counts as one typo and can make a name one word longer than any known town.
    max_words = (
        towns.agg(F.max(streets.word_count(F.col("town")))).first()[0] or 0
    ) + 1
    address_splits = parsed_addresses.select(
        "address",
        F.col("region").alias("asked_region"),
        F.inline(streets.street_town_splits(F.col("body"), max_words)),
    )
    # Force a sort-merge join: Spark would estimate the exploded splits from the size of the
    # addresses and might broadcast them.
    candidates = lookup(
        address_splits,
        _candidate_towns(address_splits, towns).hint("merge"),
        _TOWN_QUERY_KEYS,
        "inner",
    )
    is_same_region = F.col("asked_region") == F.col("region")
    is_exact_match = F.col("town_text") == F.col("town")
    rank_order = [
        is_same_region,
        F.length("town"),
        is_exact_match,
        "landmarks",
        *TOWN_KEYS,
        "street",
    ]
    best_matches = latest(candidates, ["address"], rank_order)
    return best_matches.select("address", *TOWN_KEYS, "middle", "street")


def _candidate_towns(address_splits: DataFrame, towns: DataFrame) -> DataFrame:
    """Match distinct `_TOWN_QUERY_KEYS` to ``towns``: exact in any state, fuzzy in the same one."""
    queries = _with_surrogate_id(
        address_splits.select(*_TOWN_QUERY_KEYS).distinct(), "text_no"
    )
    towns = _with_surrogate_id(towns, "town_no")
    num_partitions = estimate_task_count(
        towns.sparkSession,
        _total_length(queries, "town_text") + _total_length(towns, "town"),
    )

    def hash_variants(
        df: DataFrame, id_col: str, region_col: str, text_col: str
    ) -> DataFrame:
        variants = df.withColumn("spelling", F.explode(_spelling_variants(text_col)))
        return variants.select(id_col, F.xxhash64(region_col, "spelling").alias("hash"))

    join_inputs = hash_variants(queries, "text_no", *_TOWN_QUERY_KEYS), hash_variants(
        towns, "town_no", *TOWN_KEYS
    )
    candidate_pairs = (
        partitioned_join(*join_inputs, ["hash"], num_partitions).drop("hash").distinct()
    )
    fuzzy_matches = lookup(
        lookup(candidate_pairs, queries, ["text_no"], "inner"),
        towns,
        ["town_no"],
        "inner",
    ).filter(
        (F.col("asked_region") == F.col("region"))
        & (F.col("town_text") != F.col("town"))
        & F.arrays_overlap(_spelling_variants("town_text"), _spelling_variants("town"))
    )
    exact_matches = lookup(
        queries.withColumn("town", F.col("town_text")), towns, ["town"], "inner"
    )
    return fuzzy_matches.unionByName(exact_matches).drop("text_no", "town_no")


def _with_surrogate_id(df: DataFrame, id_col: str) -> DataFrame:
    return materialize(df.withColumn(id_col, F.monotonically_increasing_id()))


def _total_length(df: DataFrame, text_col: str) -> int:
    return df.agg(F.sum(F.length(text_col))).first()[0] or 0


def _spelling_variants(text_col: str) -> Column:
    text = F.col(text_col)
    typo_variants = F.when(
        F.length(text) >= _MIN_LETTERS_FOR_TYPO, streets.single_deletion_variants(text)
    )
    return typo_variants.otherwise(F.array(text))


def holdout_errors(lookups: DataFrame, cutoff: datetime) -> DataFrame:
    """Measure the distance error of `locate_addresses` per method.

    The holdout set is the addresses first requested at or after ``cutoff``.
    """
    training_lookups = lookups.filter(F.col("requested_at") < cutoff)
    ground_truth = (
        resolved_answers(lookups.filter(F.col("requested_at") >= cutoff))
        .filter(is_valid_point())
        .join(training_lookups.select("address").distinct(), "address", "left_anti")
        .select("address", F.struct("lat", "lng").alias("actual"))
    )
    error_m = F.when(
        F.col("lat").isNotNull(), distance_m("lat", "lng", "actual.lat", "actual.lng")
    )
    return (
        locate_addresses(ground_truth, landmarks(training_lookups))
        .groupBy("method")
        .agg(
            F.count("*").alias("addresses"),
            F.count_if(error_m <= 1_000).alias("within_1_km"),
            F.count_if(error_m <= 10_000).alias("within_10_km"),
            F.percentile_approx(error_m, 0.5).alias("median_error_m"),
        )
    )
