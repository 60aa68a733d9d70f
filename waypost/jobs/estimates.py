"""Estimates for planning crawls and geocoder budgets."""

from pyspark.sql import DataFrame, SparkSession

from waypost.plans import estimates
from waypost.sources.editions import publish
from waypost.sources.tables import read_table


def approx_geocoder_demand(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct addresses per state and month, and in total, to budget geocoder calls.

    The sketches are written to ``demand_sketches`` and can be unioned with those of later months.
    """
    sketches = estimates.demand_sketches(read_table(spark, data_dir, "detail_records"))
    return estimates.demand_estimates(publish(sketches, out_dir, "demand_sketches"))


def approx_repeated_lookups(
    spark: SparkSession, data_dir: str, min_share: float = 0.0005
) -> DataFrame:
    """Find the most frequently geocoded addresses, where caching would save the most calls."""
    return estimates.frequent_addresses(
        read_table(spark, data_dir, "geocode_responses"), min_share
    )


def approx_page_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly page size quantiles, to detect truncated downloads and oversized pages."""
    return estimates.page_size_quantiles(read_table(spark, data_dir, "crawl_pages"))
