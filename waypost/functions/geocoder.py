"""Parse geocoder responses: JSON arrays of candidates, best first. Malformed input yields null."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_COMPONENT_SCHEMA = "struct<long_name: string, types: array<string>>"
_CANDIDATE_SCHEMA_TEMPLATE = """struct<
    formatted_address: string,
    geometry: struct<location: struct<lat: double, lng: double>>,
    types: array<string>,
    address_components: array<{}>>"""
CANDIDATE_SCHEMA = _CANDIDATE_SCHEMA_TEMPLATE.format(_COMPONENT_SCHEMA)

# Address component types that the geocoder uses for county and state.
COUNTY_TYPE = "administrative_area_level_2"
STATE_TYPE = "administrative_area_level_1"

STATUSES = ("no_answer", "unreadable", "empty", "incomplete", "resolved")
# Statuses caused by the service rather than the address, so a retry may succeed.
SERVICE_FAILURES = ("no_answer", "unreadable")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_candidates(response: Column) -> Column:
    """Parse a response into candidates, or null unless it is a single well-formed JSON array."""
    # Parsing the response directly would accept a lone object or an array with trailing text. Only
    # a single JSON value is well-formed both as an object member and as an array element.
    wrapped_json = F.concat(F.lit('{"items":'), response, F.lit(',"closed":true}'))
    is_single_value = (
        F.json_array_length(F.concat(F.lit("["), response, F.lit("]"))) == 1
    )

    def parse_items(element_schema: str) -> Column:
        parsed = F.from_json(
            wrapped_json,
            f"items array<{element_schema}>, closed boolean",
            _STRICT_JSON_OPTIONS,
        )
        return _null_unless(parsed, lambda document: document["closed"])["items"]

    def has_all_components(candidates: Column) -> Column:
        return F.forall(
            candidates, lambda candidate: candidate["address_components"].isNotNull()
        )

    # A non-object element fails the typed parse of its array, so fall back to per-element parsing.
    fallback = F.transform(parse_items("string"), _parse_candidate)
    return F.when(
        is_single_value,
        F.coalesce(
            _null_unless(parse_items(CANDIDATE_SCHEMA), has_all_components), fallback
        ),
    )


def _null_unless(value: Column, condition: Callable[[Column], Column]) -> Column:
    """Return ``value`` if it satisfies ``condition``, else null. ``value`` is evaluated once."""
    return F.get(F.filter(F.array(value), condition), 0)


def _parse_candidate(text: Column) -> Column:
    def parse_components(candidate: Column) -> Column:
        raw_components = candidate["address_components"]
        components = F.transform(
            raw_components,
            lambda raw: F.from_json(raw, _COMPONENT_SCHEMA, _STRICT_JSON_OPTIONS),
        )
        return candidate.withField("address_components", components)

    partially_parsed = F.from_json(
        text, _CANDIDATE_SCHEMA_TEMPLATE.format("string"), _STRICT_JSON_OPTIONS
    )
    return F.transform(F.array(partially_parsed), parse_components)[0]


def latitude(candidate: Column) -> Column:
    return candidate["geometry"]["location"]["lat"]


def longitude(candidate: Column) -> Column:
    return candidate["geometry"]["location"]["lng"]


def has_point(candidate: Column) -> Column:
    return latitude(candidate).isNotNull() & longitude(candidate).isNotNull()


def is_located(candidate: Column) -> Column:
    """True if the candidate has coordinates, types and components. Empty arrays are accepted."""
    has_metadata = (
        candidate["types"].isNotNull() & candidate["address_components"].isNotNull()
    )
    return has_point(candidate) & has_metadata


def is_complete(candidate: Column) -> Column:
    """True if the candidate has all the fields required for a place."""
    return is_located(candidate) & candidate["formatted_address"].isNotNull()


def admin_area(candidate: Column, level: str) -> Column:
    """Return the name of the last component with a type that contains ``level`` as a substring."""
    return _last_component_name(
        candidate, lambda types: F.exists(types, lambda t: t.contains(level))
    )


def component(candidate: Column, component_type: str) -> Column:
    """Return the name of the last component with a type equal to ``component_type``."""
    return _last_component_name(
        candidate, lambda types: F.array_contains(types, component_type)
    )


def _last_component_name(
    candidate: Column, predicate: Callable[[Column], Column]
) -> Column:
    matches = F.filter(candidate["address_components"], lambda c: predicate(c["types"]))
    return F.try_element_at(matches, F.lit(-1))["long_name"]
