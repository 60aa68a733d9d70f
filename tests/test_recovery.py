"""Tests for recovering data dropped by line-based parsing. Malformed inputs are synthetic."""

import math

import pytest

from tests.compare import rows
from tests.samples import (
    BASE_URL,
    at,
    make_candidate,
    detail,
    item,
    place,
    response,
    write_tables,
)
from waypost.jobs import crawl_reports, matching, publishing, recovery
from waypost.sources.tables import read_table

STATES = [("AL", 1, "Alabama"), ("AK", 2, "Alaska")]


def make_crawl_pages(*pages):
    """Build rows for successful fetches on one site from ``(url, day, html)`` tuples."""
    return [
        (n, 1, url, at(day), 200, None, html)
        for n, (url, day, html) in enumerate(pages)
    ]


def lookups(*responses):
    return [
        (lookup_id, address, at(lookup_id), body)
        for lookup_id, (address, body) in enumerate(responses)
    ]


def test_recovers_skipped_list_items_and_missed_links(spark, tmp_path):
    lines = [
        item("/plain"),
        '<li><span><a href="/tight">No space</a></span></li>',
        "<LI><SPAN> <A HREF='/upper'>Upper</A>",
        '<li><span> <a href="/lost"><strong>Oak:</strong> Big Chair</a></span></li>',
        item("/crowded") + item("/last"),
        '<li><a href="/plain">Harvested above</a> <a href="/tight">Again</a> <a href="/about">',
        '<p><a href="/prose">No item</a></p>',
    ]
    paths = ["/plain", "/tight", "/upper", "/lost", "/crowded", "/last", "/prose"]
    pages = make_crawl_pages(
        (f"{BASE_URL}/location/al/all", 1, "\n".join(lines)),
        (f"{BASE_URL}/about", 1, "<h1>About us</h1>"),
        *((BASE_URL + path, 1, detail(path, "1 Main St")) for path in paths),
    )
    sites = [(1, BASE_URL)]
    data_dir = write_tables(
        tmp_path, state_codes=STATES, guide_sites=sites, crawl_pages=pages
    )
    recovered = rows(
        recovery.recover_skipped_entries(spark, data_dir), "line_no", "name"
    )
    assert recovered == [(2, "/tight"), (3, "/upper"), (4, "/lost"), (5, "/crowded")]


def test_recovers_unlinked_and_misparsed_addresses_by_label(spark, tmp_path):
    website_html = '<dt>Web:</dt><dd><a href="/w">Visit site</a></dd><dt>Hours:'
    pages = make_crawl_pages(
        ("right", 1, detail("Egg", "1 Main St")),
        ("overrun", 1, detail("Egg", "1 Main St").replace("<dt>Hours:", website_html)),
        ("unlinked", 1, "<h1>Egg</h1><dt>Address:</dt><dd>2  Oak Rd</dd><dt>"),
        ("without", 1, None),
    )
    lookup_rows = lookups(("1 Main St", response(make_candidate())))
    data_dir = write_tables(tmp_path, crawl_pages=pages, geocode_responses=lookup_rows)
    recovered_df = recovery.recover_misread_addresses(spark, data_dir)
    assert rows(recovered_df, "link", "harvested", "address", "outcome") == [
        ("overrun", "Visit site", "1 Main St", "place"),
        ("unlinked", "", "2 Oak Rd", "not_found"),
    ]


def test_distinguishes_delimiters_in_names_from_extra_fields(spark, tmp_path):
    lines = [
        '"u"|"Inn | Gift Shop"|"1 Main St"',
        "u::Tin::Man::Café::1 Main St::checked",
        '"u"|"Egg"|"1 Main St"|"1 Main St"',
        '"u"|"A|B"|"never asked"',
        '"u"|"Egg"|"1 Main St"',
    ]
    data_dir = write_tables(
        tmp_path,
        detail_lines=[(1, "AL", line_no, line) for line_no, line in enumerate(lines)],
        geocode_responses=lookups(("1 Main St", response(make_candidate()))),
    )
    recovered = rows(recovery.recover_shifted_lines(spark, data_dir), "name", "address")
    assert recovered == [
        ("Inn | Gift Shop", "1 Main St"),
        ("Tin::Man::Café", "1 Main St"),
    ]


def test_uses_first_fallback_with_coordinates(spark, tmp_path):
    lookup_rows = lookups(
        ("1 Main St, Elm, AL", response(make_candidate(lat=31.0, locality="Elm"))),
        ("2 Oak Rd, Elm, AL", response(make_candidate(lat=32.0, locality="Elm"))),
        ("2 Oak Rd, Elm, AL", "<html>"),
        ("3 Ash Ln, Elm, AL", response(make_candidate(lat=33.0, locality="Elm"))),
    )
    expected = {
        "1 Main St, Elm, AL": ("answer", 31.0),
        "2 Oak Rd, Elm, AL": ("earlier_answer", 32.0),
        "3 ASH LANE, Elm, AL": ("respelt", 33.0),
        "4 Ash Ln, Elm, AL": ("town", 31.0),
        "4 Ash Ln, Fir, AL": ("unlocated", None),
        None: ("unlocated", None),
    }
    record_rows = [
        (1, "AL", n, "u", "Egg", address, at()) for n, address in enumerate(expected)
    ]
    data_dir = write_tables(
        tmp_path,
        state_codes=STATES,
        detail_records=record_rows,
        geocode_responses=lookup_rows,
    )
    located = rows(
        matching.locate_with_fallbacks(spark, data_dir), "line_no", "method", "lat"
    )
    assert [row[1:] for row in located] == list(expected.values())


def test_repair_catalog_overwrites_table_and_is_idempotent(spark, tmp_path):
    catalog = [
        *(place(place_id) for place_id in range(10, 20)),
        place(1, -86.25, 32.5),
        place(2, 32.5, 86.25, state="AL"),
        place(3, -32.5, -86.25, state="Alabma"),
        place(4, None, None, state="ALASKA "),
        place(5, 45.0, -100.0),
        place(6, 0.0, 0.0, state="Alaska"),
        place(7, 32.5, 86.25, county="Lone County", state="Atlantis"),
    ]
    data_dir = write_tables(tmp_path, state_codes=STATES, catalog_places=catalog)
    assert rows(publishing.repair_catalog(spark, data_dir, data_dir)) == [
        (1, ["swapped_point"], "Alabama", 32.5, -86.25),
        (2, ["respelt_state", "mirrored_lng"], "Alabama", 32.5, -86.25),
        (3, ["respelt_state", "mirrored_lat"], "Alabama", 32.5, -86.25),
        (4, ["respelt_state"], "Alaska", None, None),
    ]
    assert read_table(spark, data_dir, "catalog_places").count() == len(catalog)
    assert publishing.repair_catalog(spark, data_dir, data_dir).isEmpty()


def test_staleness_increases_with_change_rate_and_fetch_age(spark, tmp_path):
    pages = make_crawl_pages(
        *(("busy", day, detail(f"Egg {day}", "a")) for day in (0, 10, 20)),
        *(("calm", day, detail("Egg", "a")) for day in (0, 10, 20)),
        ("calm", 15, "<html><bo"),
        ("fresh", 40, detail("Egg", "a")),
    )
    data_dir = write_tables(tmp_path, crawl_pages=pages * 2)
    staleness_df = crawl_reports.estimate_page_staleness(spark, data_dir, prior_days=20)
    # The smoothed site rate is 2 + 1 changes in 40 + 20 days, so each page's prior is 1 in 20 days.
    assert dict(rows(staleness_df, "url", "stale_chance")) == pytest.approx(
        {
            "busy": 1 - math.exp(-20 * 3 / 40),
            "calm": 1 - math.exp(-20 * 1 / 40),
            "fresh": 0.0,
        }
    )


def test_page_that_just_returned_http_gone_is_not_prioritized_for_recrawl(
    spark, tmp_path
):
    pages = make_crawl_pages(
        *((url, 10, detail("Egg", "a")) for url in ("back", "failing", "removed"))
    )
    errors = [("back", 5, 404), ("failing", 40, 500), ("removed", 40, 410)]
    pages += [
        (status, 1, url, at(day), status, None, None) for url, day, status in errors
    ]
    staleness_df = crawl_reports.estimate_page_staleness(
        spark, write_tables(tmp_path, crawl_pages=pages)
    )
    assert rows(staleness_df.selectExpr("url", "gone", "stale_chance > 0")) == [
        ("back", False, True),
        ("failing", False, True),
        ("removed", True, False),
    ]
