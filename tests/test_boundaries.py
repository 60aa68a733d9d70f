"""Boundary tests for the report jobs, with hand-computed expected results.

Every fetch and lookup log row is written twice to exercise deduplication.
"""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.compare import rows
from tests.samples import (
    BASE_URL,
    at,
    make_candidate,
    detail,
    item,
    listing,
    place,
    response,
    write_tables,
)
from waypost.jobs import (
    build,
    crawl_reports,
    geocoder_reports,
    geography,
    links,
    matching,
)
from waypost.jobs.geocoding import structured_addresses
from waypost.jobs.publishing import top_place_types
from waypost.plans.places import ADDRESS_PARTS

LISTING_PATH = "/location/al/all"
DEGREES_PER_METRE = 1 / 111_194.93


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the input tables and runs a job on them.

    ``fetches`` are (path, timestamp, status, body) tuples, ``calls`` are geocoder
    (address, response) tuples, and ``records`` are (state code, URL, address) tuples.
    """

    def run_job(job, fetches=(), calls=(), records=(), **tables):
        crawl_rows = [
            (
                fetch_id,
                1,
                BASE_URL + path,
                fetched_at,
                status,
                BASE_URL + body if status == 301 else None,
                body,
            )
            for fetch_id, (path, fetched_at, status, body) in enumerate(fetches)
        ]
        lookup_rows = [
            (lookup_id, call[0], at(), call[1]) for lookup_id, call in enumerate(calls)
        ]
        data_dir = write_tables(
            tmp_path,
            state_codes=[("AL", 1, "Alabama"), ("AK", 2, "Alaska")],
            guide_sites=[(1, BASE_URL)],
            crawl_pages=crawl_rows[::-1] * 2,
            geocode_responses=lookup_rows[::-1] * 2,
            road_responses=lookup_rows[::-1] * 2,
            detail_records=[
                (1, state_code, line_no, url, "Egg", address, at(line_no))
                for line_no, (state_code, url, address) in enumerate(records)
            ],
            **tables,
        )
        return job(spark, data_dir)

    return run_job


def path(column="url"):
    return F.substring(column, len(BASE_URL) + 1, 99)


def day(column):
    return (F.unix_seconds(column) - int(at().timestamp())) / 86_400


def north(metres, **options):
    return make_candidate(10 + metres * DEGREES_PER_METRE, 20.0, **options)


def test_funnel_drops_one_entry_per_stage(run):
    addresses = {"/full": "a", "/no-county": "b", "/unknown": "c", "/blank": " "}
    fetches = [(LISTING_PATH, at(), 200, listing(*addresses, "/unfetched"))]
    fetches += [
        (url, at(), 200, detail("Egg", address)) for url, address in addresses.items()
    ]
    calls = [
        ("a", response(make_candidate())),
        ("b", response(make_candidate(counties=[]))),
    ]
    assert rows(run(build.catalog_funnel, fetches, calls)) == [
        ("AK", 0, 0, 0, 0, 0, 0, None),
        ("AL", 1, 5, 4, 3, 2, 1, 0.4),
    ]


def test_page_is_stale_only_after_720_hours(run):
    fetches = [
        (LISTING_PATH, at(40), 200, listing("/exactly", "/older", "/older", "/failed")),
        ("/exactly", at(10), 200, ""),
        ("/older", at(10, microseconds=-1), 200, ""),
        ("/failed", at(40), 500, ""),
    ]
    queue_df = run(crawl_reports.detail_fetch_queue, fetches)
    assert rows(queue_df, path(), "reason", "entries", "attempts") == [
        ("/failed", "missing", 1, 1),
        ("/older", "stale", 2, 1),
    ]


def test_snapshots_with_equal_timestamps_are_ordered_by_fetch_id(run):
    pages = [listing("/a", "/b"), listing("/b", "/a", "/a"), None, listing("/a")]
    changes_df = run(
        crawl_reports.listing_changes,
        [(LISTING_PATH, at(), 200, html) for html in pages],
    )
    assert rows(changes_df, "fetch_id", path(), "change") == [
        (2, "/a", "removed"),
        (2, "/b", "removed"),
        (3, "/a", "added"),
    ]


def test_reverted_name_starts_new_version(run):
    pages = [(1, "Egg"), (2, None), (3, "Egg"), (3, "Hen"), (5, "Egg")]
    fetches = [
        ("/a", at(days), 200, name and detail(name, "x")) for days, name in pages
    ]
    history_df = run(crawl_reports.attraction_history, fetches)
    assert rows(
        history_df, "version_no", "name", day("valid_from"), day("valid_to"), "fetches"
    ) == [
        (1, "Egg", 1, 3, 2),
        (2, "Hen", 3, 5, 1),
        (3, "Egg", 5, None, 1),
    ]


def test_delisted_page_is_reported_as_unharvested(run):
    fetches = [
        (LISTING_PATH, at(), 200, listing("/dropped")),
        (LISTING_PATH, at(), 200, listing("/listed")),
    ]
    addresses = {"/dropped": "a", "/listed": "a", "/blank": " "}
    fetches += [
        (url, at(), 200, detail("Egg", address)) for url, address in addresses.items()
    ]
    assert rows(run(crawl_reports.unharvested_attractions, fetches), path()) == [
        ("/dropped",)
    ]


def test_dead_since_is_first_404_or_410_after_last_success(run):
    status_histories = {
        "/dead": [404, 200, 404, 410, 500],
        "/back": [404, 200],
        "/never": [500, 410],
    }
    fetches = [
        (url, at(days), status, "")
        for url, statuses in status_histories.items()
        for days, status in enumerate(statuses)
    ]
    fetches += [("/tie", at(), 200, ""), ("/tie", at(), 404, "")]
    catalog = [
        place(place_id, link=BASE_URL + url)
        for place_id, url in enumerate([*status_histories, "/tie"])
    ]
    dead_links_df = run(crawl_reports.dead_links, fetches, catalog_places=catalog)
    assert rows(
        dead_links_df, path("link"), "status", day("last_ok_at"), day("dead_since")
    ) == [
        ("/dead", 410, 1, 2),
        ("/never", 410, None, 1),
        ("/tie", 404, 0, 0),
    ]


def test_listing_audit_counts_each_extraction_failure_type(run):
    lines = [
        item("/a"),
        item("/a").upper(),
        item("/a") + "<strong>New</strong>",
        item("/b"),
    ]
    fetches = [(LISTING_PATH, at(), 200, "\n".join(lines)), ("/a", at(), 200, None)]
    assert rows(run(crawl_reports.audit_listing_extraction, fetches)) == [
        (1, "AL", 3, 1, 1, 1, 2)
    ]


def test_markup_drift_requires_rate_to_drop_by_over_half_and_ten_fetches(run):
    monthly_counts = {0: (10, 8), 59: (10, 4), 90: (11, 2), 120: (9, 0)}
    fetches = [
        (
            "/a",
            at(days),
            200,
            detail("Egg", "a") if i < n_with_address else "<h1>Egg</h1>",
        )
        for days, (n_fetches, n_with_address) in monthly_counts.items()
        for i in range(n_fetches)
    ]
    actual = rows(run(crawl_reports.detect_markup_drift, fetches), "month", "drifted")
    assert actual == [(date(2025, month, 1), month == 4) for month in (1, 3, 4, 5)]


def test_recovers_attraction_only_when_redirect_chain_resolves(run):
    redirects = {
        "/old": "/middle",
        "/middle": "/new",
        "/loop": "/loop",
        "/dangling": "/nowhere",
    }
    fetches = [(LISTING_PATH, at(), 200, listing("/old", "/loop", "/dangling", "/new"))]
    fetches += [(url, at(), 301, target) for url, target in redirects.items()]
    fetches.append(("/new", at(), 200, detail('"Egg"', " 1  Main St")))
    recovered_df = run(links.recover_moved_attractions, fetches)
    assert rows(
        recovered_df, path("listed_url"), path(), "hops", "name", "address"
    ) == [("/old", "/new", 2, "Egg", "1 Main St")]


def test_only_unrequested_addresses_and_service_failures_are_pending(run):
    calls = [
        ("silent", None),
        ("cut", "[]"),
        ("cut", "[{"),
        ("empty", "[]"),
        ("empty", None),
    ]
    records = [
        ("AL", "u", address)
        for address in ("silent", "cut", "empty", " ", " ", "", None)
    ]
    pending_df = run(
        geocoder_reports.pending_geocode_requests, calls=calls, records=records
    )
    assert rows(
        pending_df, "address", "reason", "records", day("waiting_since"), "attempts"
    ) == [
        (" ", "never_asked", 2, 3, 0),
        ("cut", "unreadable", 1, 1, 2),
        ("silent", "no_answer", 1, 0, 1),
    ]


def test_geocode_is_ambiguous_only_when_alternative_is_beyond_10000_metres(run):
    calls = [
        ("exactly", response(north(0), north(10_000))),
        (
            "beyond",
            response(
                north(0), {}, north(10_001, omit="types"), north(10_001), north(5)
            ),
        ),
    ]
    ambiguous_df = run(
        geocoder_reports.ambiguous_geocodes,
        calls=calls,
        records=[("AL", "u", "beyond")],
    )
    assert rows(ambiguous_df) == [("beyond", 3, 10_001, 3, 1)]


def test_geocode_drift_requires_move_beyond_1000_metres_or_non_null_area_change(run):
    locations = [(0, ["A"]), (1_000, []), (2_001, ["B"]), (2_001, ["C"])]
    calls = [
        ("a", response(north(metres, counties=counties)))
        for metres, counties in locations
    ]
    calls.insert(2, ("a", "[]"))
    drift_df = run(geocoder_reports.geocode_drift, calls=calls)
    assert rows(drift_df, "lookup_id", "previous_id", "moved_m", "area_changed") == [
        (3, 1, 1_001, False),
        (4, 3, 0, True),
    ]


def test_state_mismatch_suggests_first_complete_candidate_in_listed_state(run):
    candidates = [
        make_candidate(states=["Texas"]),
        make_candidate(1.0, omit="types"),
        make_candidate(2.0),
    ]
    calls = [
        ("a", response(*candidates, make_candidate())),
        ("stateless", response(make_candidate(states=[]))),
    ]
    records = [
        ("AL", "u", "a"),
        ("AK", "u", "a"),
        ("ZZ", "u", "a"),
        ("AL", "u", "stateless"),
    ]
    mismatches_df = run(geocoder_reports.state_mismatches, calls=calls, records=records)
    assert rows(mismatches_df, "listed_state", "state", "alt_position", "alt_lat") == [
        ("Alabama", "Texas", 3, 2.0),
        ("Alaska", "Texas", None, None),
    ]


def test_cross_listed_page_takes_home_state_from_latest_geocoded_record(run):
    calls = [
        ("al", response(make_candidate())),
        ("ak", response(make_candidate(states=["Alaska"]))),
    ]
    records = [("AK", "u", "ak"), ("AK", "u", "al"), ("AL", "u", "unknown")]
    records += [
        ("AL", "once", "al"),
        ("AL", "once", "al"),
        ("AL", "", "al"),
        ("AK", "", "al"),
    ]
    cross_listed_df = run(
        geocoder_reports.cross_listed_attractions, calls=calls, records=records
    )
    assert rows(cross_listed_df) == [("u", ["AK", "AL"], 3, "Alabama", "AL")]


def test_address_parts_use_last_component_with_exact_type_match(run):
    candidate = make_candidate(
        postal_code="00501", route="First Rd", Locality="Elm", sublocality="Old Elm"
    )
    candidate["address_components"] += [
        {"long_name": "Last Rd", "types": ["route"]},
        {},
    ]
    records = [("AL", "u", "a"), ("AL", "u", "a"), ("AL", "u", "unknown")]
    addresses_df = run(
        structured_addresses, calls=[("a", response(candidate))], records=records
    )
    assert rows(addresses_df, *ADDRESS_PARTS) == [(None, "Last Rd", None, "00501")] * 2


def test_address_matching_ignores_case_and_punctuation_but_not_accents(run):
    calls = [
        ("1 É St", response(north(0))),
        ("1 é st", response(north(9))),
        ("1-é-st", "[]"),
    ]
    records = [
        ("AL", "u", address) for address in (" 1,É.ST", " 1,É.ST", "1 E St", "1-é-st")
    ]
    matches_df = run(matching.match_normalized_addresses, calls=calls, records=records)
    assert rows(matches_df, "address", "matched_address", "records") == [
        (" 1,É.ST", "1 é st", 2)
    ]


def test_town_coordinates_are_lower_medians_of_geocoded_points(run):
    points = [(1.0, 8.0), (2.0, 7.0), (3.0, 6.0), (4.0, 5.0)]
    calls = [
        (str(point), response(make_candidate(*point, locality="Elm")))
        for point in points
    ]
    records = [
        ("AL", "u", "Mill,  Elm , AL"),
        ("AK", "u", "Elm, AK"),
        ("AL", "u", "Elm"),
    ]
    located_df = run(matching.locate_rejects_by_town, calls=calls, records=records)
    assert rows(located_df, "line_no", "town", "donors", "lat", "lng") == [
        (0, "Elm", 4, 2.0, 6.0),
        (1, "Elm", 0, None, None),
        (2, None, 0, None, None),
    ]


def test_outlier_requires_distance_beyond_200_km_and_five_places_in_county(run):
    offsets_m = {"Five": [0, 0, 0, 200_000, 200_001], "Four": [0, 0, 0, 900_000]}
    catalog = [
        place(
            metres + len(offsets_m[county]) * 10 + i,
            10 + metres * DEGREES_PER_METRE,
            county=county,
        )
        for county in offsets_m
        for i, metres in enumerate(offsets_m[county])
    ]
    outliers_df = run(geography.coordinate_outliers, catalog_places=catalog)
    assert rows(outliers_df, "county", "centre_lat", "distance_m") == [
        ("Five", 10.0, 200_001)
    ]


def test_place_type_ranking_breaks_ties_by_code_point(run):
    catalog = [
        place(1, types=["e", "d", "c", "b", "Z", "z", "z", None]),
        place(2, types=["z"]),
        place(3, types=None, state="Alaska"),
        place(4, types=[], state="Alaska"),
        place(5, types=["z"], state=None),
    ]
    ranked_df = run(top_place_types, catalog_places=catalog)
    actual = rows(ranked_df, "type_rank", "place_type", "share", "lift")
    assert actual == [
        (1, "z", 1, 2),
        *((rank, name, 0.5, 2) for rank, name in enumerate("Zbcd", 2)),
    ]


def test_places_match_nearest_highway_segment_including_across_antimeridian(run):
    mileposts = [
        ("B", 1, 179.95),
        ("B", 2, -179.95),
        ("B", 9, -179.0),
        ("A", 7, -179.95),
    ]
    mileposts += [("A", 8, 0.5), ("A", "08", -179.9)]
    calls = [
        (route, response(make_candidate(0.0, lng, route=route, locality="Elm")))
        for highway, mile, lng in mileposts
        for route in [f"{highway} mile {mile}"]
    ]
    points = [
        (5_000, 180.0),
        (5_001, 180.0),
        (-70, -179.95),
        (0, 179.95 - 30 * DEGREES_PER_METRE),
        (0, -179.4),
    ]
    catalog = [
        place(place_id, metres * DEGREES_PER_METRE, lng)
        for place_id, (metres, lng) in enumerate(points)
    ]
    matches_df = run(
        geography.attractions_along_highways, calls=calls, catalog_places=catalog
    )
    assert rows(
        matches_df, "place_id", "highway", "from_mile", "to_mile", "distance_m"
    ) == [
        (0, "B", 1, 2, 5_000),
        (2, "A", 7, 8, 70),
        (3, "B", 1, 2, 30),
    ]
