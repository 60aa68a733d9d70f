"""Locate addresses from stored answers, without calling the geocoder again."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.functions import geocoder
from waypost.functions.text import address_key, digits, is_non_empty
from waypost.model import LOOKUP_ORDER, RECORD_KEYS
from waypost.operators.keyed import latest, lookup, semi_join
from waypost.operators.ordered import median_points
from waypost.operators.similarity import edit_distance_join
from waypost.plans.answers import current_answers, is_resolved, parse_responses
from waypost.plans.geocoder_reports import address_demand
from waypost.workspace import materialize


def unasked_addresses(records: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return addresses never looked up, with their non-empty ``key`` and ``records`` count."""
    queried = lookups.select("address").distinct()
    unqueried = address_demand(records).join(queried, "address", "left_anti")
    keyed = unqueried.select("address", address_key("address").alias("key"), "records")
    return keyed.filter(F.col("key") != "")


def known_points(lookups: DataFrame) -> DataFrame:
    """Return each resolved address with its lookup, coordinates, ``town``, county and state."""
    return (
        _select_point_columns(current_answers(lookups))
        .filter(is_resolved())
        .drop("status")
    )


def _select_point_columns(answers: DataFrame) -> DataFrame:
    town = geocoder.component(F.col("best"), "locality").alias("town")
    return answers.select(
        "address", *LOOKUP_ORDER, "status", "lat", "lng", town, "county", "state"
    )


def _latest_per_address_key(geocoded: DataFrame) -> DataFrame:
    """Return the most recently resolved address for each address key, as ``matched_address``."""
    keyed = geocoded.drop("town").withColumn("key", address_key("address"))
    return latest(keyed, ["key"], LOOKUP_ORDER).withColumnRenamed(
        "address", "matched_address"
    )


def normalized_matches(unqueried: DataFrame, geocoded: DataFrame) -> DataFrame:
    """Match `unasked_addresses` to `known_points`, ignoring case, punctuation and whitespace."""
    matched = lookup(unqueried, _latest_per_address_key(geocoded), ["key"], "inner")
    return matched.select(
        "address", "matched_address", "lat", "lng", "county", "state", "records"
    )


def fuzzy_matches(
    unqueried: DataFrame, geocoded: DataFrame, max_edits: int
) -> DataFrame:
    """Match `unasked_addresses` to the closest `known_points` address by edit distance.

    Only addresses with the same digits are compared.
    """
    key_digits = digits("key")
    unqueried = materialize(unqueried.withColumn("digits", key_digits))
    points = geocoded.select("address", *LOOKUP_ORDER, "lat", "lng")
    keyed = points.withColumn("key", address_key("address"))
    targets = materialize(keyed.withColumn("digits", key_digits))
    queries = unqueried.select("digits", "key").distinct()
    pairs = materialize(
        edit_distance_join(queries, targets, ["digits"], max_edits).drop("digits")
    )
    matched_targets = semi_join(
        targets.drop("digits"), pairs.select(F.col("match").alias("key"))
    )
    candidates = lookup(
        pairs,
        _latest_per_address_key(matched_targets).withColumnRenamed("key", "match"),
        ["match"],
        "inner",
    )
    best_matches = latest(candidates, ["key"], [-F.col("edits"), *LOOKUP_ORDER])
    matched = lookup(unqueried.select("address", "key"), best_matches, ["key"], "inner")
    return matched.select("address", "matched_address", "edits", "lat", "lng")


def get_town_median_positions(
    records: DataFrame, geocoded: DataFrame, states: DataFrame
) -> DataFrame:
    """Impute each unresolved record's position as the median of the `known_points` in its town."""
    records_with_address = records.filter(is_non_empty("address")).select(
        *RECORD_KEYS, "address"
    )
    unresolved = lookup(
        records_with_address, geocoded.select("address"), ["address"], "left_anti"
    )
    return _with_town_centroids(unresolved, geocoded, states).select(
        *RECORD_KEYS,
        "town",
        F.coalesce("points", F.lit(0)).alias("donors"),
        F.col("centre_lat").alias("lat"),
        F.col("centre_lng").alias("lng"),
    )


def _with_town_centroids(
    records: DataFrame, geocoded: DataFrame, states: DataFrame
) -> DataFrame:
    """Add the median position of each record's ``town`` within the listing's state.

    The town is the second-to-last comma-separated part of the address.
    """
    centroids = median_points(
        geocoded.dropna(subset=["town", "state"]), ["town", "state"]
    )
    state_names = states.select("state_code", F.col("state_name").alias("state"))
    town = F.trim(F.try_element_at(F.split("address", ","), F.lit(-2)))
    records_with_town = records.withColumn("town", town).join(
        state_names, "state_code", "left"
    )
    return lookup(records_with_town, centroids, ["town", "state"])


def with_fallback_positions(
    records: DataFrame, lookups: DataFrame, states: DataFrame, max_edits: int
) -> DataFrame:
    """Assign each record a position from the first ``method`` that provides one.

    ``answer``          the address's current answer
    ``earlier_answer``  its last resolved answer, if a later lookup failed or returned no results
    ``respelt``         the answer for a fuzzy match, if the address was never looked up
    ``town``            the median position of its town
    ``unlocated``       no position
    """
    responses = _select_point_columns(
        parse_responses(lookups.filter(F.col("response").isNotNull()))
    )
    latest_lookup_id = F.max_by("lookup_id", F.struct(*LOOKUP_ORDER))
    best_responses = latest(
        responses, ["address"], [is_resolved(), *LOOKUP_ORDER], last_id=latest_lookup_id
    )
    latest_resolved = materialize(best_responses.filter(is_resolved()))
    is_current = F.col("lookup_id") == F.col("last_id")
    geocoded = latest_resolved.filter(is_current)

    answer_method = (
        F.when(is_current, "answer").otherwise("earlier_answer").alias("method")
    )
    exact_positions = latest_resolved.filter(is_non_empty("address")).select(
        "address", answer_method, "lat", "lng"
    )
    fuzzy_positions = fuzzy_matches(
        unasked_addresses(records, lookups), geocoded, max_edits
    )
    address_positions = exact_positions.union(
        fuzzy_positions.select("address", F.lit("respelt"), "lat", "lng")
    )
    record_positions = lookup(
        records.select(*RECORD_KEYS, "address"), address_positions, ["address"]
    )

    fallback_method = F.when(F.col("points").isNotNull(), "town").otherwise("unlocated")
    return _with_town_centroids(record_positions, geocoded, states).select(
        *RECORD_KEYS,
        F.coalesce("method", fallback_method).alias("method"),
        F.coalesce("lat", "centre_lat").alias("lat"),
        F.coalesce("lng", "centre_lng").alias("lng"),
    )
