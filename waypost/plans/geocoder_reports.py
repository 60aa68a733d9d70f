"""Geocoder log reports: pending requests and data quality checks on responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.functions import geocoder
from waypost.functions.geo import distance_m
from waypost.functions.text import is_non_empty
from waypost.model import LOOKUP_ORDER, RECORD_KEYS, RECORD_ORDER
from waypost.operators.ordered import time_order, with_previous
from waypost.plans import answers
from waypost.plans.places import get_resolved_places, resolve_records


def address_demand(records: DataFrame) -> DataFrame:
    """Return the record count and earliest harvest time for each non-null address."""
    return (
        records.dropna(subset=["address"])
        .groupBy("address")
        .agg(
            F.count("*").alias("records"), F.min("harvested_at").alias("waiting_since")
        )
    )


def pending_requests(records: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return addresses in ``records`` that were never requested or hit a service failure."""
    statuses = answers.build_answer_table(lookups).select(
        "address", F.col("status").alias("reason")
    )
    attempt_counts = lookups.groupBy("address").agg(
        F.count_distinct("lookup_id").alias("attempts")
    )
    return (
        address_demand(records.filter(is_non_empty("address")))
        .join(statuses.join(attempt_counts, "address"), "address", "left")
        .filter(
            F.col("reason").isNull() | F.col("reason").isin(*geocoder.SERVICE_FAILURES)
        )
        .fillna({"reason": "never_asked", "attempts": 0})
        .select("address", "reason", "records", "waiting_since", "attempts")
    )


def ambiguous_answers(
    records: DataFrame, lookups: DataFrame, min_spread_m: int
) -> DataFrame:
    """Return resolved addresses with another candidate over ``min_spread_m`` from the first."""

    def distance_from_first(candidate: Column, index: Column) -> Column:
        distance = distance_m(
            "lat", "lng", geocoder.latitude(candidate), geocoder.longitude(candidate)
        )
        return F.when((index > 0) & geocoder.has_point(candidate), distance)

    candidate_distances = answers.resolved_answers(lookups).select(
        "address", F.transform("candidates", distance_from_first).alias("distances")
    )
    spread = F.array_max("distances")
    ambiguous = candidate_distances.filter(spread > min_spread_m).select(
        "address",
        F.size(F.array_compact("distances")).alias("rivals"),
        spread.alias("spread_m"),
        F.array_position("distances", spread).cast("int").alias("farthest"),
    )
    record_counts = address_demand(records).select("address", "records")
    return ambiguous.join(record_counts, "address", "left").fillna({"records": 0})


def answer_drift(lookups: DataFrame, min_move_m: int) -> DataFrame:
    """Return resolved lookups that moved over ``min_move_m`` or changed county or state.

    Each is compared with the previous resolved lookup of the same address.
    """
    tracked_cols = ["lookup_id", "lat", "lng", "county", "state"]
    resolved = answers.parse_responses(lookups).filter(answers.is_resolved())
    distinct_lookups = resolved.select(
        "address", "requested_at", *tracked_cols
    ).distinct()
    lookup_pairs = with_previous(
        distinct_lookups, time_order(lookups, ["address"], LOOKUP_ORDER), tracked_cols
    )
    county_changed, state_changed = (
        F.col(area) != F.col(f"previous.{area}") for area in ("county", "state")
    )
    deltas = lookup_pairs.dropna(subset=["previous"]).select(
        "lookup_id",
        "address",
        "requested_at",
        F.col("previous.lookup_id").alias("previous_id"),
        distance_m("previous.lat", "previous.lng", "lat", "lng").alias("moved_m"),
        F.coalesce(county_changed | state_changed, F.lit(False)).alias("area_changed"),
    )
    return deltas.filter((F.col("moved_m") > min_move_m) | F.col("area_changed"))


def state_mismatches(
    records: DataFrame, lookups: DataFrame, states: DataFrame
) -> DataFrame:
    """Return places geocoded outside their listed state, with the first candidate inside it."""

    def to_alternative(candidate: Column, index: Column) -> Column:
        state = geocoder.admin_area(candidate, geocoder.STATE_TYPE)
        summary = F.struct(
            (index + 1).alias("alt_position"),
            geocoder.latitude(candidate).alias("alt_lat"),
            geocoder.longitude(candidate).alias("alt_lng"),
            state.alias("state"),
        )
        return F.when((index > 0) & geocoder.is_complete(candidate), summary)

    alternatives = F.array_compact(F.transform("candidates", to_alternative)).alias(
        "options"
    )
    state_names = states.select("state_code", F.col("state_name").alias("listed_state"))
    first_in_state = F.get(
        F.filter("options", lambda alt: alt["state"] == F.col("listed_state")), 0
    )
    return (
        get_resolved_places(records, answers.current_answers(lookups), [alternatives])
        .join(state_names, "state_code")
        .filter(F.col("state") != F.col("listed_state"))
        .withColumn("alternative", first_in_state.dropFields("state"))
        .select(*RECORD_KEYS, "link", "listed_state", "state", "alternative.*")
    )


def cross_listings(
    records: DataFrame, lookups: DataFrame, states: DataFrame
) -> DataFrame:
    """Return URLs listed under multiple states, with the state of their latest resolved place."""
    outcomes = resolve_records(
        records.filter(is_non_empty("url")), answers.current_answers(lookups)
    )
    recency = F.when(F.col("state").isNotNull(), F.struct(*RECORD_ORDER))
    url_summaries = outcomes.groupBy(F.col("link").alias("url")).agg(
        F.array_sort(F.collect_set("state_code")).alias("listed_in"),
        F.count("*").alias("records"),
        F.max_by("state", recency).alias("state"),
    )
    state_codes = states.groupBy(F.col("state_name").alias("state")).agg(
        F.collect_set("state_code").alias("codes")
    )
    home_code = F.array_min(F.array_intersect("listed_in", "codes")).alias("home_code")
    return (
        url_summaries.filter(F.size("listed_in") > 1)
        .join(state_codes, "state", "left")
        .select("url", "listed_in", "records", "state", home_code)
    )
