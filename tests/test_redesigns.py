"""Tests for learning extraction markers from redesigned pages. Truncated pages are synthetic."""

from dataclasses import replace

from tests.awkward import generate_edge_case_tables
from tests.compare import run_duckdb_query, rows
from tests.samples import at, detail, write_tables
from waypost.functions.markup import DEFAULT_MARKERS
from waypost.jobs.pages import extract_page_fields
from waypost.jobs.redesigns import learn_extraction_markers, recover_redesigned_pages


def make_redesigned_page(name, address):
    return (
        f"<title>Guide</title>\n<main><h2 id=(t)>{name}</h2><p>Nice.</p>\n"
        f"<p>Find us:<span>{address}</span></p><p>Open:<span>9-5</span>"
    )


def test_learns_markers_from_new_markup_and_applies_them_to_new_pages(spark, tmp_path):
    crawl_rows = []

    def add_fetch(site_id, page, day, html):
        crawl_rows.append(
            (len(crawl_rows), site_id, f"{site_id}/{page}", at(day), 200, None, html)
        )

    # Site 1 is redesigned. Site 2 is not, but two of its pages are truncated after the address.
    for page in range(6):
        values = f"Stop {page}", f"{page}  Main St"
        add_fetch(1, page, 1, detail(*values))
        add_fetch(1, page, 9, make_redesigned_page(*values))
        add_fetch(2, page, 1, detail(*values))
        add_fetch(
            2,
            page,
            9,
            detail(*values).partition("</dd>")[0] if page < 2 else detail(*values),
        )
    add_fetch(1, "new", 9, make_redesigned_page("Unseen", "9 Oak Rd"))
    add_fetch(1, "empty", 9, None)
    data_dir = write_tables(tmp_path, crawl_pages=crawl_rows * 2)

    markers_df = learn_extraction_markers(spark, data_dir)
    assert rows(
        markers_df, "site_id", "field", "start_marker", "end_marker", "confirmed"
    ) == [
        (1, "address", "Find us:", "</span></p>", 6),
        (1, "name", "<h2 id=(t)>", "</h2>", 6),
    ]
    recovered_df = recover_redesigned_pages(spark, data_dir)
    assert recovered_df.count() == 14
    assert rows(recovered_df.filter("is_new"), "value") == [("9 Oak Rd",), ("Unseen",)]

    markers = DEFAULT_MARKERS
    for field, start, end in rows(markers_df, "field", "start_marker", "end_marker"):
        markers = replace(markers, **{f"{field}_start": start, f"{field}_end": end})
    assert ("1/new", "Unseen", "9 Oak Rd") in rows(
        extract_page_fields(spark, data_dir, markers)
    )


def test_detects_sample_sites_with_renamed_address_label(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    renamed_labels = run_duckdb_query(
        data_dir,
        """SELECT DISTINCT site_id,
            regexp_extract(html, '<dt>([^<]*)</dt><dd><a href="/map', 1) AS label
        FROM crawl_pages WHERE label NOT IN ('', 'Address:')""",
    )
    markers_df = learn_extraction_markers(spark, data_dir).filter("field = 'address'")
    assert rows(markers_df, "site_id", "start_marker") == sorted(
        zip(*renamed_labels.to_pydict().values())
    )


def test_random_corruption_is_not_detected_as_redesign(spark, tmp_path):
    data_dir = write_tables(tmp_path, **generate_edge_case_tables(seed=5))
    assert learn_extraction_markers(spark, data_dir).isEmpty()


def test_learns_distant_start_marker_and_long_end_marker(spark, tmp_path):
    opening_tags = "<i>" * 20
    closing_tags = "</i>" * 20

    def make_nested_page(page):
        fields_html = f"Find us:{opening_tags}{page} Main St{closing_tags}<br>Open:{opening_tags}9-5{closing_tags}"
        return f"<h1>Egg</h1>\n<p>{fields_html}</p>"

    crawl_rows = [
        (2 * page + day, 1, str(page), at(day), 200, None, html)
        for page in range(4)
        for day, html in enumerate(
            [detail("Egg", f"{page} Main St"), make_nested_page(page)]
        )
    ]
    markers_df = learn_extraction_markers(
        spark, write_tables(tmp_path, crawl_pages=crawl_rows)
    )
    assert rows(markers_df, "start_marker", "end_marker") == [
        ("Find us:", f"{closing_tags}<br>")
    ]
