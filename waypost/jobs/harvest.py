"""Harvest jobs that extract listing files and detail files from crawled pages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.functions.markup import DEFAULT_MARKERS, Markers
from waypost.functions.times import parse_utc
from waypost.model import RECORD_FIELDS, RECORD_KEYS
from waypost.operators.keyed import prefilter
from waypost.plans import details, listings
from waypost.plans.listings import ENTRY_COLUMNS
from waypost.plans.pages import page_fields
from waypost.sources.line_store import LineStore, read_lines
from waypost.sources.states import read_states
from waypost.sources.tables import LISTING_INPUTS, read_table, read_tables
from waypost.workspace import materialize, resolve_output_dir, run_concurrently


def open_listing_store(
    spark: SparkSession, out_dir: str | None, layout: str = "table"
) -> LineStore:
    """Open the store of listing files in the output directory."""
    return LineStore(
        spark, f"{resolve_output_dir(spark, out_dir)}/listings", layout, column="entry"
    )


def open_detail_store(
    spark: SparkSession, out_dir: str | None, layout: str = "packed"
) -> LineStore:
    """Open the store of detail files in the output directory."""
    return LineStore(spark, f"{resolve_output_dir(spark, out_dir)}/details", layout)


def _seed_store_if_empty(store: LineStore, data_dir: str, table: str) -> LineStore:
    """Seed an empty store from ``table``. The table is not required once the store exists."""
    if not store.exists():
        store.seed(read_table(store.spark, data_dir, table))
    return store


def harvest_attractions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layout: str = "packed",
    markers: Markers = DEFAULT_MARKERS,
) -> DataFrame:
    """Save the listings for all sites and states, and append one raw detail line per attraction.

    Not idempotent: a rerun overwrites ``listings`` but appends to ``details`` again. Use
    `resume_detail_harvest` to append only missing lines. Returns the new lines, keyed by the line
    numbers of their listing entries.
    """
    inputs = read_tables(spark, data_dir, *LISTING_INPUTS)
    out_dir = resolve_output_dir(spark, out_dir)
    records = materialize(details.harvest_records(*inputs, markers))
    lines = details.format_lines(records)
    run_concurrently(
        spark,
        lambda: open_listing_store(spark, out_dir, layout).replace_all(records),
        lambda: open_detail_store(spark, out_dir, layout).append(lines),
    )
    return lines


def extract_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layout: str = "packed",
    markers: Markers = DEFAULT_MARKERS,
) -> DataFrame:
    """Parse all state listing pages into one entry per attraction and overwrite ``listings``."""
    pages = listings.listing_pages(*read_tables(spark, data_dir, *LISTING_INPUTS))
    entries = materialize(
        listings.listing_entries(pages, markers).select(*ENTRY_COLUMNS)
    )
    open_listing_store(spark, out_dir, layout).replace_all(entries)
    return entries


def extract_details(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    listings_path: str | None = None,
    layout: str = "packed",
    markers: Markers = DEFAULT_MARKERS,
) -> DataFrame:
    """Enrich saved listing entries with URL, name and address, and append them to ``details``.

    Entries are read from the table or files at ``listings_path``, or ``saved_listings`` by default.
    """
    links = _read_saved_links(spark, data_dir, listings_path, markers)
    fields = page_fields(read_table(spark, data_dir, "crawl_pages"), markers)
    records = materialize(
        details.attach_fields(links, fields).select(*RECORD_KEYS, *RECORD_FIELDS)
    )
    open_detail_store(spark, out_dir, layout).append(details.format_lines(records))
    return records


def _read_saved_links(
    spark: SparkSession, data_dir: str, listings_path: str | None, markers: Markers
) -> DataFrame:
    saved_listings = read_lines(spark, data_dir, "saved_listings", listings_path)
    entries = saved_listings.join(read_table(spark, data_dir, "guide_sites"), "site_id")
    return listings.with_entry_urls(entries, markers).select(*RECORD_KEYS, "url")


def pending_listings(
    spark: SparkSession,
    data_dir: str,
    states_path: str | None = None,
    listings_path: str | None = None,
) -> DataFrame:
    """Return the listing downloads still pending after an interrupted harvest.

    ``states_path`` overrides the state table with a text file containing one code per line.
    ``listings_path`` overrides the ``saved_listings`` table with listing files.
    """
    sites, crawl = read_tables(spark, data_dir, "guide_sites", "crawl_pages")
    saved_listings = read_lines(spark, data_dir, "saved_listings", listings_path)
    if states_path:
        states = read_states(spark, states_path)
    else:
        states = read_table(spark, data_dir, "state_codes")
    return listings.pending_listings(sites, states, crawl, saved_listings)


def resume_listing_harvest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    markers: Markers = DEFAULT_MARKERS,
) -> DataFrame:
    """Resume an interrupted harvest, keeping saved listings and extracting only the missing ones.

    An empty store is seeded from the ``saved_listings`` table. Returns the store's contents, with
    ``origin`` set to ``extracted`` for lines added by this run and ``saved`` for the rest.
    """
    sites, states, crawl = read_tables(spark, data_dir, *LISTING_INPUTS)
    store = _seed_store_if_empty(
        open_listing_store(spark, out_dir), data_dir, "saved_listings"
    )
    unsaved_pages = listings.unsaved_listing_pages(sites, states, crawl, store.read())
    entries = listings.listing_entries(unsaved_pages, markers).select(*ENTRY_COLUMNS)
    new_version = store.add_files(materialize(entries))
    origin = F.when(F.col("edition") == new_version.number, "extracted").otherwise(
        "saved"
    )
    return store.read().select(*ENTRY_COLUMNS, origin.alias("origin"))


def refresh_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: datetime | str = "2025-05-01",
    markers: Markers = DEFAULT_MARKERS,
) -> DataFrame:
    """Overwrite only the saved listings whose page was fetched at or after ``since``.

    A listing is cleared if its page no longer has any entries. An empty store is seeded from the
    ``saved_listings`` table. Returns the store's contents, with lines written by this run flagged
    as ``refreshed``.
    """
    sites, states, crawl = read_tables(spark, data_dir, *LISTING_INPUTS)
    store = _seed_store_if_empty(
        open_listing_store(spark, out_dir), data_dir, "saved_listings"
    )
    recent_fetches = crawl.filter(F.col("fetched_at") >= parse_utc(since))
    pages = materialize(listings.listing_pages(sites, states, recent_fetches))
    new_version = store.replace_files(
        listings.listing_entries(pages, markers), files=pages
    )
    is_refreshed = F.col("edition") == new_version.number
    return store.read().select(*ENTRY_COLUMNS, is_refreshed.alias("refreshed"))


def resume_detail_harvest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    listings_path: str | None = None,
    markers: Markers = DEFAULT_MARKERS,
) -> DataFrame:
    """Resume an interrupted harvest, appending detail lines only for saved entries without one.

    An empty store is seeded from the ``detail_lines`` table. Returns the appended lines, each with
    the ``entry_no`` of its listing entry. A rerun returns no rows.
    """
    links = _read_saved_links(spark, data_dir, listings_path, markers)
    crawl = read_table(spark, data_dir, "crawl_pages")
    store = _seed_store_if_empty(
        open_detail_store(spark, out_dir, "table"), data_dir, "detail_lines"
    )
    pending_links = materialize(details.filter_unharvested(links, store.read()))
    fields = page_fields(prefilter(crawl, pending_links.select("url")), markers)
    lines = details.format_lines(details.attach_fields(pending_links, fields))
    appended_lines = store.append(materialize(lines))
    return appended_lines.withColumnRenamed("source_no", "entry_no")
