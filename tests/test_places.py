"""Tests for resolving records against geocoder responses. Malformed responses are synthetic."""

import json

import pytest

from tests.compare import rows
from tests.samples import at, make_candidate, response, table
from waypost.plans import answers, places


def area(counties=(), states=(), **kwargs):
    return make_candidate(counties=counties, states=states, **kwargs)


RESPONSES = {
    "a": response(area(states=["S1"])),
    "b": response(area(["C2"])),
    "c": response(),
    "d": response(area(["C5a", "C5b"], ["S5"]), area(["Other"], ["Other"])),
    "e": response(area(["C6"], ["S6"], omit="formatted_address")),
    "f": response(area()),
    "g": response(area(["C8"], ["S8"], omit="geometry"), area(["Other"], ["Other"])),
    "h": response(area(["C11"], ["S11"], suffix="_x")),
    "": response(area(["Never"], ["Never"])),
}
# State code, address, and the expected result without and with forward-filling county and state.
RECORDS = [
    ("AL", "a", (None, "S1"), "not_found"),
    ("AL", "b", ("C2", None), ("C2", "S1")),
    ("AL", "", "invalid_address", "invalid_address"),
    ("AL", "c", "not_found", "not_found"),
    ("AL", "d", ("C5b", "S5"), ("C5b", "S5")),
    ("AL", "e", "not_found", "not_found"),
    ("AL", "f", (None, None), ("C6", "S6")),
    ("AL", "g", "not_found", "not_found"),
    ("AL", None, "invalid_address", "invalid_address"),
    ("AL", "f", (None, None), ("C6", "S6")),
    ("AL", " ", "not_found", "not_found"),
    ("AL", "h", ("C11", "S11"), ("C11", "S11")),
    ("AK", "f", (None, None), "not_found"),
]


def lookups(spark, responses):
    lookup_rows = [
        (lookup_id, address, at(), body)
        for lookup_id, (address, body) in enumerate(responses)
    ]
    return table(spark, "geocode_responses", lookup_rows)


def records(spark, gap=1):
    numbered = enumerate(RECORDS, 1)
    record_rows = [
        (1, code, n * gap, "u", None, address, at())
        for n, (code, address, *_) in numbered
    ]
    return table(spark, "detail_records", record_rows)


@pytest.mark.parametrize("carry_forward", [False, True])
@pytest.mark.parametrize("gap", [1, 7_000, 10**9])
def test_every_record_is_resolved_or_rejected(spark, carry_forward, gap):
    answers_df = answers.current_answers(lookups(spark, RESPONSES.items()))
    outcomes_df = places.resolve_records(records(spark, gap), answers_df, carry_forward)
    resolved = [
        (r.line_no, (r.county, r.state)) for r in places.places(outcomes_df).collect()
    ]
    rejected = places.rejects(outcomes_df).collect()
    results = sorted(resolved + [(r.line_no, r.reason) for r in rejected])
    assert [result for _, result in results] == [
        record[2 + carry_forward] for record in RECORDS
    ]
    assert all(
        r.record_no == (r.line_no // gap if r.state_code == "AL" else 1)
        for r in rejected
    )


def test_forward_filled_areas_report_source_line(spark):
    answers_df = answers.current_answers(lookups(spark, RESPONSES.items()))
    audit_df = places.get_forward_filled_areas(records(spark), answers_df)
    assert rows(audit_df, "line_no", "effect", "county_from", "state_from") == [
        (1, "dropped", None, None),
        (2, "inherited", None, 1),
        (7, "inherited", 6, 6),
        (10, "inherited", 6, 6),
        (13, "dropped", None, None),
    ]


def test_malformed_responses_get_a_status_without_failing(spark):
    valid_response = response(make_candidate())
    expected = {
        valid_response: "resolved",
        json.dumps([make_candidate(lat=1, lng=-2e-5)], indent=2) + "\n": "resolved",
        response(
            make_candidate() | {"types": [], "address_components": []}
        ): "resolved",
        response(make_candidate(), 7, "text", [None]): "resolved",
        response(make_candidate(lat="32.5")): "incomplete",
        response(make_candidate(lat="NaN")): "incomplete",
        response(make_candidate(lat="NaN"), 7): "incomplete",
        response(make_candidate(lat=None), make_candidate()): "incomplete",
        response(None, make_candidate()): "incomplete",
        "[1]": "incomplete",
        " [ ] ": "empty",
        json.dumps(make_candidate()): "unreadable",
        valid_response[:-1]: "unreadable",
        valid_response[:-1] + ', {"cut': "unreadable",
        valid_response + "}": "unreadable",
        valid_response + " more": "unreadable",
        valid_response.replace('"', "'"): "unreadable",
        response(make_candidate(lat=float("nan"))): "unreadable",
        "null": "unreadable",
        "<html>": "unreadable",
        "": "unreadable",
        None: "no_answer",
    }
    answers_df = answers.build_answer_table(
        lookups(spark, [(str(body), body) for body in expected])
    )
    assert dict(rows(answers_df, "address", "status")) == {
        str(k): v for k, v in expected.items()
    }


def test_latest_non_null_response_is_used_even_if_unreadable(spark):
    valid_response = response(make_candidate())
    lookup_rows = [(1, "a", at(1), valid_response), (2, "a", at(2), None)]
    lookup_rows += [(3, "b", at(1), valid_response), (4, "b", at(1), "")]
    answers_df = answers.build_answer_table(
        table(spark, "geocode_responses", lookup_rows * 2)
    )
    assert rows(answers_df, "address", "lookup_id", "status") == [
        ("a", 1, "resolved"),
        ("b", 4, "unreadable"),
    ]


def test_as_of_join_includes_cutoff_and_excludes_later_responses(spark):
    lookup_rows = [
        (1, "a", at(5), response(make_candidate())),
        (2, "a", at(6, microseconds=1), "[]"),
    ]
    record_rows = [(1, "AL", day, "u", "n", "a", at(day)) for day in (3, 4, 5, 6)]
    resolved_df = places.resolve_records_as_of(
        table(spark, "detail_records", record_rows),
        table(spark, "geocode_responses", lookup_rows * 2),
    )
    assert rows(resolved_df, "line_no", "outcome", "lookup_id") == [
        (3, "not_found", None),
        (4, "place", 1),
        (5, "place", 1),
        (6, "not_found", 2),
    ]


def test_trailing_json_is_unreadable_and_malformed_components_are_skipped(spark):
    valid_candidate = make_candidate()
    malformed_candidate = {
        **valid_candidate,
        "address_components": [7, "x", *valid_candidate["address_components"], []],
    }
    responses = {
        "a": response(valid_candidate) + ',"status":"OK"',
        "b": '[],"status":"ZERO_RESULTS"',
        "c": '[],"closed":true}',
        "d": "[],[]",
        "e": response(malformed_candidate),
    }
    answers_df = answers.build_answer_table(lookups(spark, responses.items()))
    assert rows(answers_df, "address", "status", "county") == [
        *((address, "unreadable", None) for address in "abcd"),
        ("e", "resolved", "Elm County"),
    ]
