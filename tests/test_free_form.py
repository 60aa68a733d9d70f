"""Tests for geocoding free-form addresses from landmarks. The misspellings are synthetic."""

import pytest

from tests.awkward import generate_edge_case_tables
from tests.compare import run_duckdb_query, rows
from tests.samples import at, make_candidate, make_df, response, table, write_tables
from tests.work import get_executed_plan_nodes
from waypost.definitions import sql_definition
from waypost.jobs import matching
from waypost.plans import free_form

# Main Street runs east along latitude 10 and Oak Road north along longitude 20.03. The geocoder
# result for Stray Lane is an outlier, hundreds of kilometres away.
LANDMARKS = [
    ("100", "Main Street", "Port Elmwood", 10.0, 20.0),
    ("200", "Main Street", "Port Elmwood", 10.0, 20.02),
    ("5", "Oak Road", "Port Elmwood", 10.02, 20.03),
    ("9", "Oak Road", "Port Elmwood", 10.04, 20.03),
    ("1", "Stray Lane", "Port Elmwood", 15.0, 14.0),
    ("", "Hwy 7 mile 10", "Elmwood", 50.0, 179.9),
    ("", "Hwy 7 mile 20", "Elmwood", 50.0, -179.9),
    ("", "Ash Ln and Fir St", "Cornerton", 30.0, 30.0),
    ("1000000", "Long Road", "Lake of the Woods Village", 40.0, 40.0),
    ("5000000000", "Long Road", "Lake of the Woods Village", 40.0, 40.4999),
]
EXPECTED = {
    "100 MAIN ST. PORT ELMWOOD AL": ("same_spot", 10.0, 20.0),
    "125 Main St, Port Elmwood, AL 35000": ("interpolated", 10.0, 20.005),
    "900 Main St, Port Elmwod, AL": ("next_number", 10.0, 20.02),
    "Oak Rd &amp; Main St, Port Elmwood, AL": ("corner", 10.0, 20.03),
    "Oak Road, Port Elmwood": ("road", 10.03, 20.03),
    "Behind the mill, Port Elmwood, AL": ("town", 10.02, 20.02),
    "Highway 7 milepost 17, Elmwood, AL": ("interpolated", 50.0, -179.96),
    "Fir Street at Ash Lane, Cornerton, AL": ("same_spot", 30.0, 30.0),
    "9000000 Long Rd, Lake of the Woods Village, AL": ("interpolated", 40.0, 40.0008),
    "1 Elm St, Unheard, AL 00030": ("postal_code", 30.0, 30.0),
    "1 Elm St, Faraway, AL": ("unlocated", None, None),
    "🦖": ("unlocated", None, None),
}


def test_each_method_returns_expected_coordinates(spark):
    responses = [
        (
            0,
            "150 Main St, Port Elmwood, AL",
            at(),
            response(make_candidate(locality="Faraway")),
        )
    ]
    for number, route, town, lat, lng in LANDMARKS:
        components = {"route": route, "locality": town, "postal_code": f"{lat:05.0f}"}
        payload = response(make_candidate(lat, lng, street_number=number, **components))
        responses.append(
            (len(responses), f"{number} {route}, {town}, AL", at(), payload)
        )
    landmarks_df = free_form.landmarks(table(spark, "geocode_responses", responses))
    geocoded_df = free_form.locate_addresses(
        make_df(spark, "address string", zip(EXPECTED)), landmarks_df
    )
    assert rows(geocoded_df, "address", "method", "lat", "lng") == [
        pytest.approx((address, *result), abs=1e-4)
        for address, result in sorted(EXPECTED.items())
    ]


def make_town_landmarks(spark, towns):
    responses = [
        (
            i,
            f"{town}, {region}",
            at(),
            response(make_candidate(10.0 + i, locality=town)),
        )
        for i, (town, region) in enumerate(towns)
    ]
    return free_form.landmarks(table(spark, "geocode_responses", responses))


def test_fuzzy_town_match_requires_same_state(spark):
    landmarks_df = make_town_landmarks(
        spark, [("Elmwood", "AL"), ("Elmwoods", "AK"), ("Ashby", "AL")]
    )
    expected = {
        "Elmwood, AK": "elmwoods",
        "Elmwood, AZ": "elmwood",
        "Elmwod, AZ": None,
        "Emlwood, AL": "elmwood",
        "Elm wood, AL": "elmwood",
        "Ashb, AL": "ashby",
        "Ash, AL": None,
    }
    geocoded_df = free_form.locate_addresses(
        make_df(spark, "address string", zip(expected)), landmarks_df
    )
    assert dict(rows(geocoded_df, "address", "town")) == expected


def test_spelling_variants_and_candidate_parses_are_not_broadcast(spark):
    towns = [
        (f"Lake {initial}{vowel}wood Village", "AL")
        for initial in "BCDFGH"
        for vowel in "aeiou"
    ]
    landmarks_df = make_town_landmarks(spark, towns)
    addresses_df = make_df(
        spark, "address string", [(f"Old Mill, {town}, AL",) for town, _ in towns]
    )
    plan_nodes = get_executed_plan_nodes(
        lambda: free_form.locate_addresses(addresses_df, landmarks_df)
    )
    assert max(
        node.rows for node in plan_nodes if node.name == "BroadcastExchange"
    ) < 5 * len(towns)


def test_returns_one_row_per_unqueried_address(spark, tmp_path):
    data_dir = write_tables(tmp_path, **generate_edge_case_tables(seed=4))
    unqueried = run_duckdb_query(data_dir, sql_definition("unasked_addresses")).select(
        ["address", "records"]
    )
    geocoded_df = matching.geocode_free_form_addresses(spark, data_dir)
    assert rows(geocoded_df, "address", "records") == sorted(
        zip(*unqueried.to_pydict().values())
    )


def test_holdout_addresses_are_close_to_geocoder_results(spark, data_root):
    report = matching.evaluate_free_form_geocoding(
        spark, f"{data_root}/sf0.1"
    ).toPandas()
    assert report.within_10_km.sum() / report.addresses.sum() > 0.85
    median_errors = report.set_index("method").median_error_m
    assert median_errors["same_spot"] < 100 < median_errors["town"] < 1_000


def test_interpolation_on_surveyed_roads_has_low_error(spark, data_root):
    report = matching.evaluate_road_survey(spark, f"{data_root}/sf0.01").toPandas()
    assert report.set_index("method").median_error_m["interpolated"] < 100
