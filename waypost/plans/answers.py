"""Deduplicate and parse the geocoder log into one flattened answer per address."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.functions import geocoder
from waypost.model import LOOKUP_ORDER, PLACE_FIELDS, PLACE_FIELDS_SCHEMA
from waypost.operators.keyed import latest, prefilter

ANSWER_SCHEMA = (
    "address string, lookup_id bigint, requested_at timestamp, status string, "
    + PLACE_FIELDS_SCHEMA
)


def is_resolved() -> Column:
    return F.col("status") == "resolved"


def parse_responses(lookups: DataFrame) -> DataFrame:
    """Replace ``response`` with its ``candidates``, the ``best`` one, a ``status`` and flat fields.

    Only the first candidate is used. `PLACE_FIELDS` are populated whenever it has coordinates, even
    if it is incomplete, because later records can inherit its county and state.
    """
    parsed = lookups.withColumn(
        "candidates", geocoder.parse_candidates(F.col("response"))
    )
    # The generator blocks predicate pushdown, which would re-parse the JSON for each filter.
    with_best = parsed.withColumn("best", F.explode_outer(F.slice("candidates", 1, 1)))
    best = F.col("best")
    status = (
        F.when(geocoder.is_complete(best), "resolved")
        .when(F.col("response").isNull(), "no_answer")
        .when(F.col("candidates").isNull(), "unreadable")
        .when(F.size("candidates") == 0, "empty")
        .otherwise("incomplete")
    )
    fields = {
        "formatted_address": best["formatted_address"],
        "lat": geocoder.latitude(best),
        "lng": geocoder.longitude(best),
        "types": best["types"],
        "county": geocoder.admin_area(best, geocoder.COUNTY_TYPE),
        "state": geocoder.admin_area(best, geocoder.STATE_TYPE),
    }
    has_location = geocoder.is_located(best)
    place_cols = {name: F.when(has_location, value) for name, value in fields.items()}
    return with_best.withColumns({"status": status, **place_cols}).drop("response")


def current_answers(lookups: DataFrame) -> DataFrame:
    """Select the latest non-null response per address, then parse it with `parse_responses`."""
    answered = lookups.filter(F.col("response").isNotNull())
    return parse_responses(latest(answered, ["address"], LOOKUP_ORDER))


def answers_for_records(records: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the `current_answers` for the addresses in ``records``, possibly with extra rows.

    When ``records`` is small, such as one state's file, the log is prefiltered so that the rest of
    it is neither shuffled nor parsed.
    """
    return current_answers(prefilter(lookups, records.select("address")))


def resolved_answers(lookups: DataFrame) -> DataFrame:
    """Return the `current_answers` with status ``resolved``, from which places are built."""
    return current_answers(lookups).filter(is_resolved())


def located_answers(lookups: DataFrame) -> DataFrame:
    """Return ``address``, ``status`` and `PLACE_FIELDS` for the `current_answers` with coordinates.

    The other answers produce no place and have no county or state to inherit, so for a record they
    are equivalent to having no answer.
    """
    located = current_answers(lookups).filter(F.col("lat").isNotNull())
    return located.select("address", "status", *PLACE_FIELDS)


def build_answer_table(lookups: DataFrame) -> DataFrame:
    """Return one row per requested address, answered or not; place fields are null unless resolved."""
    dedup_order = [F.col("response").isNotNull(), *LOOKUP_ORDER]
    has_response = F.col("status") != "no_answer"
    return parse_responses(latest(lookups, ["address"], dedup_order)).select(
        "address",
        F.when(has_response, F.col("lookup_id")).alias("lookup_id"),
        F.when(has_response, F.col("requested_at")).alias("requested_at"),
        "status",
        *(F.when(is_resolved(), F.col(name)).alias(name) for name in PLACE_FIELDS),
    )
