"""Jobs that geocode addresses from stored responses, without calling the geocoder again."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from waypost.functions.times import parse_utc
from waypost.plans import free_form, matching
from waypost.sources.editions import publish
from waypost.sources.tables import GEOCODING_INPUTS, read_table, read_tables
from waypost.workspace import materialize


def match_normalized_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match unqueried addresses to stored responses, ignoring case, punctuation and spacing."""
    records, lookups = read_tables(spark, data_dir, *GEOCODING_INPUTS)
    unqueried_addresses = matching.unasked_addresses(records, lookups)
    return matching.normalized_matches(
        unqueried_addresses, matching.known_points(lookups)
    )


def match_misspelt_addresses(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Fuzzy-match misspelled addresses to the closest resolved one. Numbers must match exactly."""
    records, lookups = read_tables(spark, data_dir, *GEOCODING_INPUTS)
    unqueried_addresses = matching.unasked_addresses(records, lookups)
    return matching.fuzzy_matches(
        unqueried_addresses, matching.known_points(lookups), max_edits
    )


def locate_rejects_by_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the town's median position to records that the geocoder could not resolve."""
    records, lookups, states = read_tables(
        spark, data_dir, *GEOCODING_INPUTS, "state_codes"
    )
    return matching.get_town_median_positions(
        records, materialize(matching.known_points(lookups)), states
    )


def locate_with_fallbacks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_edits: int = 2
) -> DataFrame:
    """Assign each record its best position from stored responses and write ``positions``.

    ``method`` gives the source of the position and thus its reliability: the current response, an
    earlier response, a fuzzy match, or the town median.
    """
    inputs = read_tables(spark, data_dir, *GEOCODING_INPUTS, "state_codes")
    return publish(
        matching.with_fallback_positions(*inputs, max_edits), out_dir, "positions"
    )


def geocode_free_form_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode unqueried addresses, such as intersections, mile markers and new house numbers.

    Returns each address with its ``records`` count, the geocoding ``method`` (see
    `waypost.plans.free_form`), its ``town`` key and its estimated coordinates.
    """
    records, lookups = read_tables(spark, data_dir, *GEOCODING_INPUTS)
    unqueried_addresses = matching.unasked_addresses(records, lookups).drop("key")
    return free_form.locate_addresses(unqueried_addresses, free_form.landmarks(lookups))


def evaluate_free_form_geocoding(
    spark: SparkSession, data_dir: str, known_until: datetime | str = "2025-05-01"
) -> DataFrame:
    """Evaluate each free-form method against the geocoder on a time-based holdout set."""
    lookups = read_table(spark, data_dir, "geocode_responses")
    return free_form.holdout_errors(lookups, parse_utc(known_until))


def geocode_with_road_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `geocode_free_form_addresses`, with road survey responses as extra reference points.

    The survey covers several house numbers per road, so far more addresses can be positioned along
    their road.
    """
    records, lookups, survey = read_tables(
        spark, data_dir, *GEOCODING_INPUTS, "road_responses"
    )
    unqueried_addresses = matching.unasked_addresses(records, lookups).drop("key")
    return free_form.locate_addresses(
        unqueried_addresses, free_form.landmarks(lookups.union(survey))
    )


def evaluate_road_survey(
    spark: SparkSession, data_dir: str, known_until: datetime | str = "2025-05-01"
) -> DataFrame:
    """Evaluate free-form geocoding on a time-based holdout of the road survey responses."""
    survey = read_table(spark, data_dir, "road_responses")
    return free_form.holdout_errors(survey, parse_utc(known_until))
