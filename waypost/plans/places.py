"""Resolve records against geocoder answers. Each record becomes exactly one place or reject."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.functions import geocoder
from waypost.functions.text import is_non_empty, null_to_empty
from waypost.functions.times import DAY_SECONDS, add_seconds
from waypost.model import FILE_KEYS, PLACE_FIELDS, RECORD_KEYS
from waypost.operators.keyed import lookup, prefilter
from waypost.operators.ordered import last_seen, line_order, with_row_number, time_order
from waypost.plans.answers import current_answers, is_resolved, parse_responses
from waypost.workspace import materialize

PLACE_COLUMNS = (*RECORD_KEYS, "name", *PLACE_FIELDS, "link")
OUTCOME_COLUMNS = (*RECORD_KEYS, "outcome", "address", "name", *PLACE_FIELDS, "link")
ADDRESS_PARTS = ("street_number", "route", "locality", "postal_code")
_AREA_COLUMNS = ("county", "state")


def is_place() -> Column:
    return F.col("outcome") == "place"


def resolve_records(
    records: DataFrame, answers: DataFrame, carry_forward: bool = False
) -> DataFrame:
    """Assign every record an ``outcome``: ``place``, ``not_found`` or ``invalid_address``.

    ``url`` becomes ``link``, and `PLACE_FIELDS` are added for places. A county or state missing
    from the geocoder answer stays null. With ``carry_forward`` it is forward-filled within the
    record's file instead, and a record that still lacks one is marked ``not_found``.
    """
    joined = join_geocode_responses(records, answers)
    if not carry_forward:
        return _with_outcome(joined, is_resolved())
    filled = _with_area_sources(joined).withColumns(
        {area: F.col(f"{area}_source.value") for area in _AREA_COLUMNS}
    )
    return _with_outcome(filled, is_resolved() & _has_county_and_state())


def join_geocode_responses(records: DataFrame, answers: DataFrame) -> DataFrame:
    """Left-join each answer's ``status`` and `PLACE_FIELDS` to records on the exact address."""
    valid_answers = answers.filter(is_non_empty("address")).select(
        "address", "status", *PLACE_FIELDS
    )
    records_with_link = _replace_url_with_link(records)
    # Empty addresses never match, so salt their join key to avoid skewing a single task.
    salt = F.when(
        F.col("address") == "", F.xxhash64(*records_with_link.columns)
    ).otherwise(0)
    join_inputs = records_with_link.withColumn("loner", salt), valid_answers.withColumn(
        "loner", F.lit(0)
    )
    return lookup(*join_inputs, ["address", "loner"]).drop("loner")


def get_resolved_places(
    records: DataFrame, answers: DataFrame, extra_columns: Sequence[Column] = ()
) -> DataFrame:
    """Return only the places of `resolve_records`, computing ``extra_columns`` once per answer."""
    resolved_answers = answers.filter(is_non_empty("address") & is_resolved())
    place_fields = resolved_answers.select("address", *PLACE_FIELDS, *extra_columns)
    return lookup(_replace_url_with_link(records), place_fields, ["address"], "inner")


def _replace_url_with_link(records: DataFrame) -> DataFrame:
    text_columns = {
        "link": null_to_empty("url"),
        "name": null_to_empty("name"),
        "address": null_to_empty("address"),
    }
    return records.withColumns(text_columns).drop("url")


def _has_county_and_state() -> Column:
    return F.col("county").isNotNull() & F.col("state").isNotNull()


def _with_outcome(joined: DataFrame, is_found: Column) -> DataFrame:
    outcome = (
        F.when(F.col("address") == "", "invalid_address")
        .when(is_found, "place")
        .otherwise("not_found")
    )
    place_fields = {name: F.when(is_found, F.col(name)) for name in PLACE_FIELDS}
    return joined.withColumns({"outcome": outcome, **place_fields}).drop("status")


def _with_area_sources(joined: DataFrame) -> DataFrame:
    """Add ``county_source`` and ``state_source`` by forward-filling within each file.

    Each holds the last non-null value up to the current row and the line number it came from.
    """
    source_columns = {
        f"{area}_source": F.when(
            F.col(area).isNotNull(), F.struct(F.col(area).alias("value"), "line_no")
        )
        for area in _AREA_COLUMNS
    }
    return last_seen(materialize(joined), line_order(FILE_KEYS), source_columns)


def places(outcomes: DataFrame) -> DataFrame:
    """Return the places in the output of `resolve_records`."""
    return outcomes.filter(is_place()).select(*PLACE_COLUMNS)


def rejects(outcomes: DataFrame) -> DataFrame:
    """Return the rejects of `resolve_records`, numbered by position among their file's records."""
    reasons = outcomes.select(*RECORD_KEYS, "address", F.col("outcome").alias("reason"))
    numbered = with_row_number(reasons, line_order(FILE_KEYS), "record_no")
    rejected = numbered.filter(F.col("reason") != "place")
    return rejected.select(*RECORD_KEYS, "record_no", "address", "reason")


def get_forward_filled_areas(records: DataFrame, answers: DataFrame) -> DataFrame:
    """Report the forward-fill effect and source lines for each place missing a county or state."""
    joined = join_geocode_responses(records, answers).select(
        *RECORD_KEYS, "status", *_AREA_COLUMNS
    )
    with_sources = _with_area_sources(joined)
    filled = with_sources.filter(is_resolved() & ~_has_county_and_state()).select(
        *RECORD_KEYS,
        *(F.col(f"{area}_source.value").alias(area) for area in _AREA_COLUMNS),
        *(
            F.when(F.col(area).isNull(), F.col(f"{area}_source.line_no")).alias(
                f"{area}_from"
            )
            for area in _AREA_COLUMNS
        ),
    )
    effect = F.when(_has_county_and_state(), "inherited").otherwise("dropped")
    return filled.select(
        *RECORD_KEYS,
        effect.alias("effect"),
        *_AREA_COLUMNS,
        "county_from",
        "state_from",
    )


def extract_address_components(records: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the street number, route, locality and postal code of every place."""
    components = [
        geocoder.component(F.col("best"), part).alias(part) for part in ADDRESS_PARTS
    ]
    resolved_places = get_resolved_places(records, current_answers(lookups), components)
    return resolved_places.select(*RECORD_KEYS, "link", *ADDRESS_PARTS)


def resolve_records_as_of(
    records: DataFrame, lookups: DataFrame, grace_seconds: int = DAY_SECONDS
) -> DataFrame:
    """Resolve each record with the answer current ``grace_seconds`` after its ``harvested_at``.

    This is an as-of join variant of `resolve_records`. Lookups and record cutoffs are unioned into
    one timeline per address, and each cutoff takes the latest lookup at or before it. This avoids
    joining a record to every lookup of its address, and only the selected responses are parsed.
    """
    records_with_cutoff = _replace_url_with_link(records).withColumn(
        "moment", add_seconds("harvested_at", grace_seconds)
    )
    valid_lookups = lookups.filter(
        F.col("response").isNotNull() & is_non_empty("address")
    )
    cutoffs = records_with_cutoff.filter(is_non_empty("address")).select(
        "address", "moment"
    )

    def build_timeline(lookup_rows: DataFrame) -> DataFrame:
        lookup_events = lookup_rows.select(
            "address", F.col("requested_at").alias("moment"), "lookup_id"
        )
        events = lookup_events.unionByName(cutoffs, allowMissingColumns=True)
        return events.withColumn("is_deadline", F.col("lookup_id").isNull())

    # Compute range boundaries from the unfiltered lookups so that pass need not read the responses.
    ordering = time_order(
        build_timeline(lookups), ["address"], ["moment", "is_deadline", "lookup_id"]
    )
    as_of_matches = materialize(
        last_seen(
            build_timeline(valid_lookups).distinct(),
            ordering,
            {"chosen": F.col("lookup_id")},
        )
        .filter(F.col("is_deadline") & F.col("chosen").isNotNull())
        .select("address", "moment", F.col("chosen").alias("lookup_id"))
    )
    lookup_ids = as_of_matches.select("lookup_id")
    responses = prefilter(valid_lookups.select("lookup_id", "response"), lookup_ids)
    matched_responses = responses.dropDuplicates(["lookup_id"]).join(
        lookup_ids.distinct(), "lookup_id"
    )
    answers = parse_responses(matched_responses).select(
        "lookup_id", "status", *PLACE_FIELDS
    )
    as_of_answers = lookup(as_of_matches, answers, ["lookup_id"])
    return _with_outcome(
        lookup(records_with_cutoff, as_of_answers, ["address", "moment"]), is_resolved()
    ).drop("moment")
