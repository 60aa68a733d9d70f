"""Jobs that analyze the crawl's link graph and redirects."""

from pyspark.sql import DataFrame, SparkSession

from waypost.plans import links
from waypost.sources.tables import LISTING_INPUTS, read_table, read_tables


def follow_redirects(
    spark: SparkSession, data_dir: str, max_hops: int = 20
) -> DataFrame:
    """Resolve redirect chains to their final URL to locate moved pages."""
    return links.resolve_redirects(read_table(spark, data_dir, "crawl_pages"), max_hops)


def recover_moved_attractions(
    spark: SparkSession, data_dir: str, max_hops: int = 20
) -> DataFrame:
    """Extract listed attractions whose page has moved, using the redirect target."""
    return links.moved_attractions(
        *read_tables(spark, data_dir, *LISTING_INPUTS), max_hops
    )


def crawl_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's link depth from the listings to show what a deeper harvest reaches."""
    return links.link_depths(*read_tables(spark, data_dir, *LISTING_INPUTS))


def rank_attractions_by_links(
    spark: SparkSession, data_dir: str, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute PageRank scores from each site's links, for use in ordering the catalog."""
    sites, crawl = read_tables(spark, data_dir, "guide_sites", "crawl_pages")
    return links.page_rank_scores(sites, crawl, damping, iterations)
