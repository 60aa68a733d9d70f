"""State listing pages and the attraction entries on them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.functions import markup
from waypost.functions.markup import DEFAULT_MARKERS, Markers
from waypost.functions.text import null_to_empty
from waypost.model import FETCH_ORDER, FILE_KEYS
from waypost.operators.keyed import lookup, prefilter
from waypost.plans.pages import (
    extract_raw_fields,
    get_fetched_urls,
    is_http_ok,
    get_latest_fetches,
    explode_html_lines,
)
from waypost.workspace import materialize

# A listing URL is the site's base URL + LISTING_PATH + lower-case state code + LISTING_SUFFIX.
LISTING_PATH = "/location/"
LISTING_SUFFIX = "/all"

ENTRY_COLUMNS = (*FILE_KEYS, "line_no", "entry")
MAX_STATES = 10_000


def listing_url(base_url: Column | str, state_code: Column | str) -> Column:
    """Build a state's listing URL by plain concatenation.

    A base URL with a trailing slash produces a double slash, matching the URLs in the crawl.
    """
    return F.concat(
        base_url, F.lit(LISTING_PATH), F.lower(state_code), F.lit(LISTING_SUFFIX)
    )


def looks_like_listing() -> Column:
    return F.col("url").endswith(LISTING_SUFFIX)


def listing_fetches(crawl: DataFrame) -> DataFrame:
    """Return successful fetches of candidate listings. Both filters are pushed down to the scan."""
    return crawl.filter(is_http_ok() & looks_like_listing()).select(
        "url", *FETCH_ORDER, "html"
    )


def attach_site_and_state(
    pages: DataFrame, sites: DataFrame, states: DataFrame
) -> DataFrame:
    """Keep the rows whose ``url`` is a `listing_url` and add ``site_id, base_url, state_code``.

    Parsing the join keys out of the URL avoids a cross join of sites and states.
    """
    pattern = rf"(?s)^(.*){LISTING_PATH}(.*){LISTING_SUFFIX}\z"
    base_url, code = (F.regexp_extract("url", pattern, group) for group in (1, 2))
    return (
        pages.filter(F.col("url").rlike(pattern))
        .withColumns({"base_url": base_url, "code": code})
        .join(states.select("state_code", F.lower("state_code").alias("code")), "code")
        .join(sites.select("site_id", "base_url"), "base_url")
        .drop("code")
    )


def listing_pages(sites: DataFrame, states: DataFrame, crawl: DataFrame) -> DataFrame:
    """Return the current listing page of every site and state that has one."""
    return attach_site_and_state(
        get_latest_fetches(listing_fetches(crawl)), sites, states
    )


def listings_and_fields(
    sites: DataFrame,
    states: DataFrame,
    crawl: DataFrame,
    markers: Markers = DEFAULT_MARKERS,
) -> tuple[DataFrame, DataFrame]:
    """Return `listing_pages` and `waypost.plans.pages.page_fields` from a single scan of the HTML.

    Both come from one aggregate, whose shuffle Spark reuses within a query. The listing struct has
    its own copy of the URL to block predicate pushdown, which would make the two plans differ and
    prevent that reuse.
    """
    listing = F.when(looks_like_listing(), F.struct("url", "html")).alias("listing")
    latest_fetches = get_latest_fetches(
        extract_raw_fields(crawl.filter(F.col("url").isNotNull()), markers, listing)
    )
    pages = latest_fetches.select("listing.*", *FETCH_ORDER)
    return attach_site_and_state(pages, sites, states), latest_fetches.drop("listing")


def listing_entries(pages: DataFrame, markers: Markers = DEFAULT_MARKERS) -> DataFrame:
    """Explode ``html`` into one row per line with the item marker, adding ``line_no, entry``."""
    item_lines = explode_html_lines(pages).filter(F.col("line").contains(markers.item))
    return item_lines.withColumn(
        "entry", markup.extract_listing_entry(F.col("line"), markers)
    ).drop("line")


def numbered_links(html: Column | str, markers: Markers = DEFAULT_MARKERS) -> Column:
    """Return a listing page's entries as an array of ``line_no`` and ``path`` structs."""

    def parse_link(line: Column, index: Column) -> Column:
        path = markup.extract_entry_link(
            markup.extract_listing_entry(line, markers), markers
        )
        entry = F.struct(
            (index.cast("bigint") + 1).alias("line_no"), path.alias("path")
        )
        return F.when(line.contains(markers.item), entry)

    return F.array_compact(
        F.transform(markup.split_page_lines(null_to_empty(html)), parse_link)
    )


def distinct_links(html: Column | str, markers: Markers = DEFAULT_MARKERS) -> Column:
    """Return the distinct link paths of a listing page's entries."""
    return F.array_distinct(numbered_links(html, markers)["path"])


def with_entry_urls(
    entries: DataFrame, markers: Markers = DEFAULT_MARKERS
) -> DataFrame:
    """Add ``url`` by appending the entry's link to ``base_url``, without resolving or escaping."""
    link = markup.extract_entry_link(F.col("entry"), markers)
    return entries.withColumn("url", F.concat("base_url", link))


def filter_unsaved(df: DataFrame, saved: DataFrame) -> DataFrame:
    """Keep the rows whose site and state do not appear in ``saved``."""
    return lookup(df, saved.select(*FILE_KEYS).distinct(), FILE_KEYS, "left_anti")


def unsaved_listing_pages(
    sites: DataFrame, states: DataFrame, crawl: DataFrame, saved: DataFrame
) -> DataFrame:
    """Return the `listing_pages` that pass `filter_unsaved`.

    Fetches are prefiltered by URL before any HTML is shuffled.
    """
    fetches = listing_fetches(crawl)
    listing_urls = attach_site_and_state(
        fetches.select("url").distinct(), sites, states
    )
    unsaved = materialize(filter_unsaved(listing_urls, saved))
    return get_latest_fetches(prefilter(fetches, unsaved.select("url"))).join(
        unsaved, "url"
    )


def pending_listings(
    sites: DataFrame, states: DataFrame, crawl: DataFrame, saved: DataFrame
) -> DataFrame:
    """Return every site and state without a saved listing, and whether the crawl has its page."""
    state_rows = states.select("state_code", "state_no").take(MAX_STATES + 1)
    if len(state_rows) > MAX_STATES:
        raise ValueError(f"a state list may have at most {MAX_STATES} rows")
    states_array = F.arrays_zip(
        F.lit([row.state_code for row in state_rows])
        .cast("array<string>")
        .alias("state_code"),
        F.lit([row.state_no for row in state_rows])
        .cast("array<int>")
        .alias("state_no"),
    )
    unsaved = filter_unsaved(
        sites.select("site_id", "base_url", F.inline(states_array)), saved
    )
    return (
        unsaved.withColumn("url", listing_url("base_url", "state_code"))
        .transform(
            lookup, get_fetched_urls(crawl.filter(looks_like_listing())), ["url"]
        )
        .select(*FILE_KEYS, "state_no", F.col("url").alias("listing_url"), "has_page")
        .fillna({"has_page": False})
    )
