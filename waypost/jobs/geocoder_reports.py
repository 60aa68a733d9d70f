"""Reports on pending geocoder requests and unreliable geocoder answers."""

from pyspark.sql import DataFrame, SparkSession

from waypost.plans import geocoder_reports
from waypost.sources.editions import publish
from waypost.sources.tables import GEOCODING_INPUTS, read_table, read_tables


def pending_geocode_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite ``geocode_requests`` with the distinct addresses to send to the geocoder."""
    requests = geocoder_reports.pending_requests(
        *read_tables(spark, data_dir, *GEOCODING_INPUTS)
    )
    return publish(requests, out_dir, "geocode_requests")


def ambiguous_geocodes(
    spark: SparkSession, data_dir: str, min_spread_m: int = 10_000
) -> DataFrame:
    """Flag addresses whose candidates are so far apart that the top candidate may be wrong."""
    records, responses = read_tables(spark, data_dir, *GEOCODING_INPUTS)
    return geocoder_reports.ambiguous_answers(records, responses, min_spread_m)


def geocode_drift(
    spark: SparkSession, data_dir: str, min_move_m: int = 1_000
) -> DataFrame:
    """Find addresses whose coordinates or area changed between consecutive geocoder calls."""
    responses = read_table(spark, data_dir, "geocode_responses")
    return geocoder_reports.answer_drift(responses, min_move_m)


def state_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find places geocoded outside their listed state, and suggest an in-state candidate."""
    inputs = read_tables(spark, data_dir, *GEOCODING_INPUTS, "state_codes")
    return geocoder_reports.state_mismatches(*inputs)


def cross_listed_attractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attractions listed under multiple states and report their geocoded state."""
    inputs = read_tables(spark, data_dir, *GEOCODING_INPUTS, "state_codes")
    return geocoder_reports.cross_listings(*inputs)
