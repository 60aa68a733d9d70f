"""Reports for operating the crawler and maintaining the extraction markers."""

from pyspark.sql import DataFrame, SparkSession

from waypost.functions.markup import DEFAULT_MARKERS, Markers
from waypost.functions.times import DAY_SECONDS
from waypost.plans import crawl_reports
from waypost.sources.editions import publish
from waypost.sources.tables import LISTING_INPUTS, read_table, read_tables


def detail_fetch_queue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_age_days: int = 30,
) -> DataFrame:
    """Overwrite ``fetch_queue`` with the distinct listed detail pages that are missing or stale."""
    inputs = read_tables(spark, data_dir, *LISTING_INPUTS)
    queue = crawl_reports.fetch_queue(*inputs, max_age_days * DAY_SECONDS)
    return publish(queue, out_dir, "fetch_queue")


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which attractions each recrawl added to or removed from a state's listing."""
    return crawl_reports.listing_changes(*read_tables(spark, data_dir, *LISTING_INPUTS))


def attraction_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``attraction_history``: each page's names and addresses with their validity periods."""
    history = crawl_reports.attraction_history(
        read_table(spark, data_dir, "crawl_pages")
    )
    return publish(history, out_dir, "attraction_history")


def estimate_page_staleness(
    spark: SparkSession, data_dir: str, prior_days: int = 365
) -> DataFrame:
    """Estimate the probability that each attraction page has changed, to prioritize recrawls."""
    return crawl_reports.page_staleness(
        read_table(spark, data_dir, "crawl_pages"), prior_days
    )


def unharvested_attractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crawled attraction pages that the harvest misses because no entry links to them."""
    return crawl_reports.unharvested_pages(
        *read_tables(spark, data_dir, *LISTING_INPUTS)
    )


def dead_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published places whose detail page has since been removed."""
    return crawl_reports.dead_links(
        *read_tables(spark, data_dir, "catalog_places", "crawl_pages")
    )


def audit_listing_extraction(
    spark: SparkSession, data_dir: str, markers: Markers = DEFAULT_MARKERS
) -> DataFrame:
    """Count items missed by the marker and entries with a dropped link, per listing page."""
    return crawl_reports.listing_audit(
        *read_tables(spark, data_dir, *LISTING_INPUTS), markers
    )


def detect_markup_drift(
    spark: SparkSession, data_dir: str, min_fetches: int = 10
) -> DataFrame:
    """Flag the months in which a site's pages stopped yielding names or addresses."""
    return crawl_reports.markup_drift(
        read_table(spark, data_dir, "crawl_pages"), min_fetches
    )
