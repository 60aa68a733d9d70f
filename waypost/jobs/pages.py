"""Jobs that extract data from individual pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.functions.markup import DEFAULT_MARKERS, Markers
from waypost.functions.text import null_to_empty
from waypost.model import RECORD_FIELDS
from waypost.plans import pages
from waypost.sources.editions import publish
from waypost.sources.tables import read_table

PLAIN_LIST_MARKERS = Markers(item="<li><a href=")


def current_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the crawl log into the ``current_pages`` table, with one row per URL.

    Returns that table with each page's HTML replaced by its length.
    """
    crawl = read_table(spark, data_dir, "crawl_pages")
    published_pages = publish(pages.current_pages(crawl), out_dir, "current_pages")
    html_chars = F.length(null_to_empty("html")).cast("bigint").alias("html_chars")
    return published_pages.select(
        "url", "fetch_id", "site_id", "fetched_at", html_chars, "fetches"
    )


def extract_page_fields(
    spark: SparkSession, data_dir: str, markers: Markers = DEFAULT_MARKERS
) -> DataFrame:
    """Extract the attraction name and address from the current page of every URL."""
    crawl = read_table(spark, data_dir, "crawl_pages")
    return pages.page_fields(crawl, markers).select(*RECORD_FIELDS)


def extract_page_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all labeled facts from the current pages, such as address, hours and website."""
    return pages.page_facts(read_table(spark, data_dir, "crawl_pages"))


def extract_with_custom_marker(
    spark: SparkSession, data_dir: str, markers: Markers = PLAIN_LIST_MARKERS
) -> DataFrame:
    """Extract names and list links from arbitrary web pages in the ``pages`` table."""
    return pages.extract_marked_lines(read_table(spark, data_dir, "pages"), markers)
