"""Graph analysis of the links and redirects in the crawl."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.functions import markup
from waypost.model import FETCH_ORDER, RECORD_KEYS
from waypost.operators import graphs
from waypost.operators.keyed import lookup
from waypost.plans import details, listings
from waypost.plans.pages import is_http_ok, get_latest_fetches
from waypost.workspace import materialize


def linked_pages(crawl: DataFrame) -> DataFrame:
    """Return current pages with their ``name`` and link ``paths``; ``node`` is the fetch id."""
    fetches = crawl.filter(is_http_ok()).select(
        "url",
        "site_id",
        *FETCH_ORDER,
        markup.extract_page_name(F.col("html")).alias("name"),
        markup.extract_page_links("html").alias("paths"),
    )
    return materialize(
        get_latest_fetches(fetches).withColumnRenamed("fetch_id", "node")
    )


def link_edges(pages: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the distinct edges between `linked_pages`, using root-relative links only."""
    links = (
        pages.join(sites, "site_id")
        .select(
            F.col("node").alias("src"), "base_url", F.explode("paths").alias("path")
        )
        .filter(F.col("path").startswith("/"))
        .select("src", F.concat("base_url", "path").alias("url"))
    )
    targets = pages.select("url", F.col("node").alias("dst"))
    edges = lookup(links, targets, ["url"], "inner")
    return edges.filter(F.col("src") != F.col("dst")).select("src", "dst")


def link_depths(sites: DataFrame, states: DataFrame, crawl: DataFrame) -> DataFrame:
    """Return each page's shortest link distance from any listing, or null if unreachable."""
    pages = linked_pages(crawl)
    source_nodes = listings.attach_site_and_state(
        pages.select("url", "node"), sites, states
    )
    depths = graphs.hop_counts(link_edges(pages, sites), source_nodes)
    return pages.join(depths, "node", "left").select("url", "depth")


def page_rank_scores(
    sites: DataFrame, crawl: DataFrame, damping: float, iterations: int
) -> DataFrame:
    """Return each page's PageRank ``score`` and the number of pages that link to it."""
    pages = linked_pages(crawl)
    edges = materialize(link_edges(pages, sites))
    in_degrees = edges.groupBy(F.col("dst").alias("node")).agg(
        F.count("*").alias("in_links")
    )
    scored = graphs.page_rank(pages, edges, damping, iterations).join(
        in_degrees, "node", "left"
    )
    return scored.select("url", "name", "in_links", "score").fillna({"in_links": 0})


def resolve_redirects(crawl: DataFrame, max_hops: int) -> DataFrame:
    """Resolve each redirect chain to its final URL, using each URL's latest fetch of any status."""
    latest_fetches = materialize(
        get_latest_fetches(crawl.select("url", *FETCH_ORDER, "status", "redirect_to"))
    )
    redirects = latest_fetches.filter(F.col("status").between(300, 399)).dropna(
        subset=["redirect_to"]
    )
    edges = redirects.select(
        F.col("url").alias("src"), F.col("redirect_to").alias("dst")
    )
    final_urls = graphs.resolve_pointer_chains(edges, max_hops).toDF(
        "url", "final_url", "hops"
    )
    fetch_results = latest_fetches.select(
        F.col("url").alias("final_url"),
        F.when(is_http_ok(), "page").otherwise("failed").alias("result"),
    )
    fallback_outcome = F.when(F.col("hops").isNull(), "endless").otherwise("unfetched")
    outcome = F.coalesce("result", fallback_outcome).alias("outcome")
    return lookup(final_urls, fetch_results, ["final_url"]).select(
        "url", outcome, "final_url", "hops"
    )


def moved_attractions(
    sites: DataFrame, states: DataFrame, crawl: DataFrame, max_hops: int
) -> DataFrame:
    """Return cleaned records for listing entries that redirect to a page with a name or address."""
    listing_pages, fields = listings.listings_and_fields(sites, states, crawl)
    entries = listings.listing_entries(listing_pages)
    entry_urls = listings.with_entry_urls(entries).select(*RECORD_KEYS, "url")
    redirects = resolve_redirects(crawl, max_hops).filter(F.col("outcome") == "page")
    redirected_entries = lookup(
        entry_urls, redirects, ["url"], "inner"
    ).withColumnsRenamed({"url": "listed_url", "final_url": "url"})
    records = details.clean_records(details.attach_fields(redirected_entries, fields))
    non_empty_records = records.filter((F.col("name") != "") | (F.col("address") != ""))
    return non_empty_records.select(
        *RECORD_KEYS, "listed_url", "url", "hops", "name", "address"
    )
