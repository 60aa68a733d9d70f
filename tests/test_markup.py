"""Tests for extracting fields from listing lines and detail pages. The malformed HTML is synthetic."""

import random
import re

from pyspark.sql import functions as F

from tests.awkward import HTML_FRAGMENTS, TEXT_FRAGMENTS
from tests.compare import evaluate, rows
from tests.samples import BASE_URL, at, make_df, item, table
from waypost.functions import markup
from waypost.functions.markup import Markers
from waypost.plans import listings, pages

ADDRESS_HTML = (
    '<dt>Address:</dt><dd><a href="/m">1 Main St, Elm, AL</a></dd><dt>Hours:</dt>'
)


def test_parses_entries_and_urls_from_listing_lines(spark):
    expected = {
        item("/story/1"): ('Elm <a href="/story/1">Giant Egg', "/story/1"),
        '<li><span> <a href="/map/2">map</a></span> <a href="/story/2">Tin Man</a></li>': (
            '<li><span> <a href="/map/2">map',
            "/map/2",
        ),
        '<li><span> <a href="/story/3"><strong>Oak:</strong> Big Chair</a></span></li>': (
            "Oak Big Chair",
            "Oak Big Chair",
        ),
        '<li><span> <a href="/story/4" class="x">Cave</a>': (
            '<li><span> <a href="/story/4" class="x">Cave',
            '/story/4" class="x',
        ),
        item("/1", "One", "A") + item("/2", "Two", "B"): ('B <a href="/2">Two', "/2"),
        '<li><span><a href="/story/6">No space</a>': None,
        '<LI><SPAN> <A HREF="/story/7">Upper</A>': None,
    }
    page_df = make_df(
        spark, "base_url string, html string", [("", "\n".join(expected))]
    )
    entries_df = listings.with_entry_urls(listings.listing_entries(page_df))
    assert rows(entries_df, "line_no", "entry", "url") == [
        (line_no, *entry) for line_no, entry in enumerate(expected.values(), 1) if entry
    ]


def fields(html, markers=markup.DEFAULT_MARKERS):
    return F.struct(
        markup.extract_page_name(html, markers),
        markup.extract_page_address(html, markers),
    )


def test_extracts_name_and_address_from_edge_case_pages(spark):
    expected = {
        f"<h1>Giant Egg</h1>\n{ADDRESS_HTML}": ("Giant Egg", "1 Main St, Elm, AL"),
        '<h1><a href="/al">Elm</a>: Tin  Man</h1>': (": Tin Man", ""),
        '<h1><a href="/x">All link</a></h1>': ("", ""),
        "<h1>A</h1><h1>B</h1>": ("A</h1><h1>B", ""),
        "<h1>A</h1>\n<h1>B</h1>": ("A B", ""),
        '<h1 class="t">A</h1>\n<h1>B\nC</h1>': ("", ""),
        "<h1>A &amp; B</h1>Address:<a>1 Main St</a></dd><dt>Web:</dt><dd><a>site</a></dd><dt>": (
            "A &amp; B",
            "site",
        ),
        "<dt>Address:</dt><dd>1 Main St</dd><dt>": ("", ""),
        '<h1><a href="/">Home</a> Café</h1>\nAddress:<a> 2  Oak Rd </a></dd><dt>': (
            " Café",
            " 2 Oak Rd ",
        ),
        "\n".join(f"Address:<a>{text}</a></dd><dt>" for text in ("A", "B", "")): (
            "",
            "A B",
        ),
        "<h1>A\rB</h1>\r\n": ("A\rB", ""),
        "": ("", ""),
        None: ("", ""),
    }
    assert evaluate(spark, fields, expected) == expected


def reference_page_fields(html):
    def extract_spans(start, end):
        matches = (
            line.partition(start)[2].rpartition(end)[0] for line in html.split("\n")
        )
        return [span for span in matches if span]

    def collapse_whitespace(text):
        return re.sub("[ \t\n]+", " ", text)

    name = (
        collapse_whitespace(" ".join(extract_spans("<h1>", "</h1")))
        .strip(" ")
        .rpartition("</a>")[2]
    )
    address = "\n".join(
        span.rpartition(">")[2] for span in extract_spans("Address:", "</a></dd><dt>")
    )
    return name, collapse_whitespace(address.rstrip("\n"))


def test_extraction_matches_reference_parser_on_random_markup(spark):
    rng = random.Random(0)
    fragments = HTML_FRAGMENTS + TEXT_FRAGMENTS + ["Address:", "</a></dd><dt>"] * 3
    documents = ["".join(rng.choices(fragments, k=40)) for _ in range(3_000)]
    assert evaluate(spark, fields, documents) == {
        html: reference_page_fields(html) for html in documents
    }


def test_parses_past_very_long_line_of_unclosed_markers(spark):
    html = "<h1>Address:<dt>a</dt><dd>" * 200_000 + f"\n<h1>Last</h1>{ADDRESS_HTML}"
    actual = evaluate(
        spark, lambda page: F.struct(fields(page), markup.page_facts(page)), [html]
    )
    assert actual[html] == (
        ("Last", "1 Main St, Elm, AL"),
        [("Address", "1 Main St, Elm, AL")],
    )


def test_markers_are_matched_literally(spark):
    markers = Markers(
        name_start="[(*", name_end="\\E)", address_start="$1?", address_end="."
    )
    html = "[(*Egg\\E)\n$1? 1 Main St. more"
    actual = evaluate(spark, lambda page: fields(page, markers), [html])
    assert actual[html] == ("Egg", " 1 Main St")


def test_page_facts_pairs_each_label_with_its_value(spark):
    expected = {
        "<dt>Address:</dt><dd><a> 1\tMain </a></dd><dt>Web::</dt><dd>a &amp; b <3</dd>": [
            ("Address", "1 Main"),
            ("Web:", "a &amp; b <3"),
        ],
        "<dt></dt><dd></dd><dt>Cut</dt><dd>off\n</dd>": [("", "")],
        "<dt><b>Fee</b></dt><dd>1</dd>": [],
    }
    assert evaluate(spark, markup.page_facts, expected) == expected


def test_current_pages_ignores_failed_fetches_and_breaks_ties_by_highest_id(spark):
    fetches = [
        (1, 1, "u", at(1), 200, None, "<h1>Old</h1>"),
        (3, 1, "u", at(2), 200, None, "<h1>New</h1>"),
        (3, 1, "u", at(2), 200, None, "<h1>New</h1>"),
        (2, 1, "u", at(2), 200, None, "<h1>Tied</h1>"),
        (4, 1, "u", at(3), 404, None, "<h1>Gone</h1>"),
        (5, 1, "never", at(3), None, None, None),
    ]
    current_df = pages.current_pages(table(spark, "crawl_pages", fetches))
    assert rows(current_df, "url", "html", "fetches") == [("u", "<h1>New</h1>", 4)]


def test_listing_pages_requires_exact_url_match(spark):
    urls = [
        f"{BASE_URL}/location/al/all",
        f"{BASE_URL}location/al/all",
        f"{BASE_URL}/location/AL/all",
    ]
    fetches = [(i, 9, url, at(), 200, None, "") for i, url in enumerate(urls)]
    crawl_df = table(spark, "crawl_pages", fetches)
    sites_df = table(spark, "guide_sites", [(1, BASE_URL), (2, BASE_URL)])
    listings_df = listings.listing_pages(
        sites_df, table(spark, "state_codes", [("AL", 1, "A")]), crawl_df
    )
    assert rows(listings_df, "site_id", "state_code", "url") == [
        (1, "AL", urls[0]),
        (2, "AL", urls[0]),
    ]
