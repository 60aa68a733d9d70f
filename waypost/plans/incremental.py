"""Incremental catalogue updates that avoid reparsing old pages and responses.

Two narrow snapshot tables hold the state derived from the logs: each page's fields and listing
links, and each address's geocoder answer. New log rows update these tables, and only the affected
listings are resolved again and compared with the catalogue.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.functions.markup import DEFAULT_MARKERS
from waypost.functions.records import clean_field
from waypost.functions.times import parse_utc, utc_day
from waypost.model import FILE_KEYS, PLACE_FIELDS, PLACE_FIELDS_SCHEMA, RECORD_KEYS
from waypost.operators.keyed import latest, semi_join
from waypost.plans.listings import (
    attach_site_and_state,
    looks_like_listing,
    numbered_links,
)
from waypost.plans.pages import extract_raw_fields, get_latest_fetches
from waypost.plans.places import is_place, resolve_records

CATALOG_KEYS = (*FILE_KEYS, "link")
CATALOG_VALUES = ("name", *PLACE_FIELDS)

PAGE_SCHEMA = (
    "url string, fetched_at timestamp, fetch_id bigint, name string, address string, "
    "links array<struct<line_no: bigint, path: string>>"
)
CATALOG_SCHEMA = f"site_id bigint, state_code string, link string, name string, {PLACE_FIELDS_SCHEMA}"


def progress(crawl: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the row count and latest timestamp per log and day.

    A late-arriving row shows up as a change in its day's count.
    """
    timestamps = crawl.select(
        F.lit("fetches").alias("log"), F.col("fetched_at").alias("moment")
    ).union(lookups.select(F.lit("lookups"), "requested_at"))
    return timestamps.groupBy("log", utc_day("moment").alias("day")).agg(
        F.count("*").alias("rows"), F.max("moment").alias("reached")
    )


def scope_digest(sites: DataFrame, states: DataFrame) -> str:
    """Return a short hash that changes whenever the set of sites or states changes."""
    hashes = sites.select(F.xxhash64("site_id", "base_url").alias("hash")).union(
        states.select(F.xxhash64("state_code"))
    )
    return hashes.agg(F.hex(F.bit_xor("hash"))).first()[0] or "0"


def filter_by_days(log: DataFrame, time_column: str, days: Sequence[date]) -> DataFrame:
    """Keep the rows whose timestamp falls on one of ``days``.

    The lower bound lets the scan skip older files.
    """
    if not days:
        return log.limit(0)
    lower_bound_filter = F.col(time_column) >= parse_utc(min(days).isoformat())
    return log.filter(lower_bound_filter & utc_day(time_column).isin(list(days)))


def build_page_snapshot(crawl: DataFrame) -> DataFrame:
    """Return each URL's current name and address, plus entry ``links`` for candidate listings."""
    links = F.when(looks_like_listing(), numbered_links("html")).alias("links")
    return get_latest_fetches(extract_raw_fields(crawl, DEFAULT_MARKERS, links))


def explode_listing_urls(listings: DataFrame) -> DataFrame:
    """Explode ``listings`` into one row per entry, with the entry's ``url``.

    ``listings`` must be page snapshot rows with their site and state attached.
    """
    entries = listings.withColumnRenamed("url", "listing_url").select(
        "*", F.inline("links")
    )
    url = F.concat("base_url", "path").alias("url")
    return entries.select(*RECORD_KEYS, "listing_url", url)


def affected_listings(
    sites: DataFrame,
    states: DataFrame,
    pages: DataFrame,
    new_pages: DataFrame,
    new_answers: DataFrame,
) -> DataFrame:
    """Return the ``url``, site and state of listings that new pages or answers may affect.

    ``pages`` is the full page snapshot. It may include stale rows, which can only add listings to
    the result.
    """
    page_addresses = pages.select("url", clean_field(F.col("address")).alias("address"))
    pages_with_new_answers = semi_join(page_addresses, new_answers.select("address"))
    changed_urls = new_pages.select("url").union(pages_with_new_answers.select("url"))
    entries = explode_listing_urls(
        attach_site_and_state(pages.filter(looks_like_listing()), sites, states)
    )
    referring_listings = semi_join(entries, changed_urls).select("listing_url")
    affected_urls = (
        new_pages.filter(looks_like_listing())
        .select("url")
        .union(referring_listings)
        .distinct()
    )
    return attach_site_and_state(affected_urls, sites, states)


def build_catalog_rows(records: DataFrame, answers: DataFrame) -> DataFrame:
    """Resolve cleaned ``records`` to places, deduplicated to each link's first line per file."""
    places = resolve_records(records, answers).filter(is_place())
    catalog_rows = places.select(*CATALOG_KEYS, *CATALOG_VALUES, "line_no")
    return latest(catalog_rows, CATALOG_KEYS, [-F.col("line_no")]).drop("line_no")


def build_change_feed(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that turn ``old`` into ``new``.

    Deleted rows keep their old values.
    """
    values = F.struct(*CATALOG_VALUES)
    joined = old.select(*CATALOG_KEYS, values.alias("old")).join(
        new.select(*CATALOG_KEYS, values.alias("new")), list(CATALOG_KEYS), "full"
    )
    change_type = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .otherwise("update")
    )
    return (
        joined.filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            *CATALOG_KEYS,
            change_type.alias("change"),
            F.coalesce("new", "old").alias("row"),
        )
        .select(*CATALOG_KEYS, "change", "row.*")
    )
