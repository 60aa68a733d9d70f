"""Jobs that resolve detail records against the geocoder log to produce places and rejects."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.functions.records import types_text
from waypost.functions.times import HOUR_SECONDS
from waypost.model import RECORD_KEYS
from waypost.plans import answers, details, places
from waypost.plans.places import OUTCOME_COLUMNS
from waypost.sources.editions import (
    VersionedOutput,
    get_job_output,
    publish,
    write_parquet,
)
from waypost.sources.line_store import read_lines
from waypost.sources.place_csv import PLACES_PART, write_place_csv
from waypost.sources.tables import GEOCODING_INPUTS, read_table, read_tables
from waypost.workspace import materialize, run_concurrently

_log = logging.getLogger(__name__)


def publish_outcomes(
    outcomes: DataFrame, output: VersionedOutput, as_csv: bool = False, tag: str = ""
) -> DataFrame:
    """Atomically overwrite an output with three datasets, and return the stored ``outcomes``.

    ``outcomes`` holds every record. ``places`` and ``rejects`` split those records between them
    and are partitioned by state.
    """
    spark = output.spark
    outcome_rows = outcomes.select(*OUTCOME_COLUMNS)
    write_by_state = partial(write_parquet, partition_by="state_code")
    write_places = (
        partial(write_place_csv, order=["site_id", "line_no"])
        if as_csv
        else write_by_state
    )
    with output.writing(tag=tag) as version:
        write_parquet(outcome_rows, f"{version.path}/outcomes")
        stored_outcomes = spark.read.schema(outcome_rows.schema).parquet(
            f"{version.path}/outcomes"
        )
        run_concurrently(
            spark,
            lambda: write_places(
                places.places(stored_outcomes), f"{version.path}/{PLACES_PART}"
            ),
            lambda: write_by_state(
                places.rejects(stored_outcomes), f"{version.path}/rejects"
            ),
        )
    if _log.isEnabledFor(logging.INFO):
        _log.info(
            "records by outcome: %s",
            dict(stored_outcomes.groupBy("outcome").count().collect()),
        )
    return stored_outcomes


def geocode_lines(
    lines: DataFrame, answer_lookup: DataFrame, output: VersionedOutput, tag: str = ""
) -> DataFrame:
    """Resolve detail lines with forward-filled areas and publish the outcomes, with places as CSV.

    ``answer_lookup`` holds one flattened answer per address; see `waypost.plans.answers`.
    """
    records = details.parse_lines(lines).drop("field_count")
    outcomes = places.resolve_records(records, answer_lookup, carry_forward=True)
    return publish_outcomes(outcomes, output, as_csv=True, tag=tag)


def format_places_for_csv(outcomes: DataFrame) -> DataFrame:
    """Return the places in ``outcomes``, with ``types`` serialized in the CSV format."""
    return places.places(outcomes).withColumn("types", types_text(F.col("types")))


def geocode_detail_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lines_path: str | None = None,
) -> DataFrame:
    """Geocode pipe-delimited detail files and write place CSV and a rejects table to ``geocoded``.

    Lines come from the ``detail_lines`` table, or from the table or text files at ``lines_path``.
    They are not cleaned first, and a missing county or state is forward-filled within its file.
    """
    lines = read_lines(spark, data_dir, "detail_lines", lines_path)
    responses = read_table(spark, data_dir, "geocode_responses")
    answer_lookup = answers.current_answers(responses)
    return format_places_for_csv(
        geocode_lines(lines, answer_lookup, get_job_output(spark, out_dir, "geocoded"))
    )


def resolve_places(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    carry_forward: bool = False,
) -> DataFrame:
    """Enrich each record with its canonical address, coordinates, types, county and state.

    Places and rejects overwrite the ``resolved`` output. Unknown areas stay null by default.
    """
    records, responses = read_tables(spark, data_dir, *GEOCODING_INPUTS)
    outcomes = places.resolve_records(
        records, answers.current_answers(responses), carry_forward
    )
    return places.places(
        publish_outcomes(outcomes, get_job_output(spark, out_dir, "resolved"))
    )


def resolve_places_carry_forward(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve records, forward-filling a missing county or state within each file."""
    return resolve_places(spark, data_dir, out_dir, carry_forward=True)


def reject_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the unresolved records in ``rejects``, with their position and reject reason."""
    records, responses = read_tables(spark, data_dir, *GEOCODING_INPUTS)
    outcomes = places.resolve_records(records, answers.current_answers(responses))
    stored_outcomes = materialize(outcomes.select(*RECORD_KEYS, "address", "outcome"))
    return publish(
        places.rejects(stored_outcomes), out_dir, "rejects", partition_by="state_code"
    )


def audit_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the places that forward-filling areas alters or drops, with each value's source line."""
    records, responses = read_tables(spark, data_dir, *GEOCODING_INPUTS)
    return places.get_forward_filled_areas(records, answers.current_answers(responses))


def flatten_geocodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the geocoder log into the ``answers`` lookup table, with one row per address."""
    answer_table = answers.build_answer_table(
        read_table(spark, data_dir, "geocode_responses")
    )
    return publish(answer_table, out_dir, "answers")


def structured_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the house number, road, town and postal code for each resolved record."""
    return places.extract_address_components(
        *read_tables(spark, data_dir, *GEOCODING_INPUTS)
    )


def resolve_as_of_harvest(
    spark: SparkSession, data_dir: str, grace_hours: int = 24
) -> DataFrame:
    """Reproduce past runs by resolving each record as of its harvest time plus ``grace_hours``."""
    records, responses = read_tables(spark, data_dir, *GEOCODING_INPUTS)
    outcomes = places.resolve_records_as_of(
        records, responses, grace_hours * HOUR_SECONDS
    )
    return outcomes.select(
        *RECORD_KEYS, "outcome", "lookup_id", "lat", "lng", "county", "state"
    )
