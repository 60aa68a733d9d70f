"""Deduplicate the crawl log to one current page per URL and extract its fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.functions import markup
from waypost.functions.markup import DEFAULT_MARKERS, Markers
from waypost.functions.text import null_to_empty
from waypost.model import FETCH_ORDER
from waypost.operators.keyed import latest

HTTP_OK = 200


def is_http_ok() -> Column:
    return F.col("status") == HTTP_OK


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest row per URL. Prune columns first, as every input column is shuffled."""
    return latest(fetches, ["url"], FETCH_ORDER)


def current_pages(crawl: DataFrame) -> DataFrame:
    """Return each URL's latest successful fetch, even if a later fetch failed."""
    pages = get_latest_fetches(
        crawl.filter(is_http_ok()).select("url", "site_id", *FETCH_ORDER, "html")
    )
    return pages.join(count_fetch_attempts(crawl).select("url", "fetches"), "url")


def count_fetch_attempts(crawl: DataFrame) -> DataFrame:
    """Count each URL's ``fetches`` of any status; ``page_at`` is the time of its last success."""
    return crawl.groupBy("url").agg(
        F.count_distinct("fetch_id").alias("fetches"),
        F.max(F.when(is_http_ok(), F.col("fetched_at"))).alias("page_at"),
    )


def get_fetched_urls(crawl: DataFrame) -> DataFrame:
    """Return the distinct URLs with a successful fetch, with ``has_page`` set to true."""
    return (
        crawl.filter(is_http_ok())
        .select("url")
        .distinct()
        .withColumn("has_page", F.lit(True))
    )


def extract_raw_fields(
    crawl: DataFrame, markers: Markers = DEFAULT_MARKERS, *extra_columns: Column
) -> DataFrame:
    """Extract the raw ``name`` and ``address`` of every successful fetch and drop its HTML."""
    return crawl.filter(is_http_ok()).select(
        "url",
        "site_id",
        *FETCH_ORDER,
        markup.extract_page_name(F.col("html"), markers).alias("name"),
        markup.extract_page_address(F.col("html"), markers).alias("address"),
        *extra_columns,
    )


def page_fields(crawl: DataFrame, markers: Markers = DEFAULT_MARKERS) -> DataFrame:
    """Return the `extract_raw_fields` output for each URL's current page.

    Extraction runs before deduplication, so no HTML is shuffled.
    """
    return get_latest_fetches(extract_raw_fields(crawl, markers))


def page_facts(crawl: DataFrame) -> DataFrame:
    """Return one row per labelled fact on each current page, numbered in page order."""
    facts = markup.page_facts("html").alias("facts")
    pages = get_latest_fetches(
        crawl.filter(is_http_ok()).select("url", *FETCH_ORDER, facts)
    )
    exploded = pages.select("url", F.posexplode("facts").alias("index", "fact"))
    return exploded.select(
        "url", (F.col("index") + 1).alias("fact_no"), "fact.label", "fact.value"
    )


def explode_html_lines(pages: DataFrame) -> DataFrame:
    """Explode ``html`` into one row per line, with a 1-based ``line_no``.

    Null HTML produces a single empty line.
    """
    lines = F.posexplode(markup.split_page_lines(null_to_empty("html"))).alias(
        "index", "line"
    )
    return (
        pages.select("*", lines)
        .withColumn("line_no", F.col("index").cast("bigint") + 1)
        .drop("html", "index")
    )


def extract_marked_lines(
    pages: DataFrame, markers: Markers = DEFAULT_MARKERS
) -> DataFrame:
    """Extract the name, entries and links of stand-alone pages with a ``page_id`` and ``html``.

    A page without an item marker produces one placeholder row, with ``line_no`` 0.
    """
    html = null_to_empty("html")
    pages_with_name = pages.select(
        "page_id",
        "html",
        markup.extract_page_name(html, markers).alias("name"),
        html.contains(markers.item).alias("has_items"),
    )
    is_item_line = F.col("line").contains(markers.item)
    is_placeholder = ~F.col("has_items") & (F.col("line_no") == 1)
    entry = F.when(is_item_line, markup.extract_listing_entry(F.col("line"), markers))
    return (
        explode_html_lines(pages_with_name)
        .filter(is_item_line | is_placeholder)
        .select(
            "page_id",
            F.when(is_item_line, F.col("line_no")).otherwise(0).alias("line_no"),
            "name",
            entry.alias("entry"),
            markup.extract_entry_link(entry, markers).alias("link"),
        )
    )
