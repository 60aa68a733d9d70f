"""End-to-end pipeline from the crawl and geocoder logs to places and rejected records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.functions.markup import DEFAULT_MARKERS, Markers
from waypost.plans.answers import current_answers
from waypost.plans.details import clean_records, harvest_records
from waypost.plans.listings import attach_site_and_state, listing_fetches
from waypost.plans.places import is_place, resolve_records


def catalog_outcomes(
    sites: DataFrame,
    states: DataFrame,
    crawl: DataFrame,
    lookups: DataFrame,
    markers: Markers = DEFAULT_MARKERS,
    carry_forward: bool = False,
) -> DataFrame:
    """Harvest, clean and resolve every listing entry.

    Fields stay in separate columns, so a pipe or ``::`` in a name cannot corrupt the address.
    """
    records = clean_records(
        harvest_records(sites, states, crawl, markers).drop("entry")
    )
    return resolve_records(records, current_answers(lookups), carry_forward)


def funnel(
    sites: DataFrame, states: DataFrame, crawl: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Count the listed attractions remaining after each stage of `catalog_outcomes`, per state."""
    stage_counts = (
        catalog_outcomes(sites, states, crawl, lookups)
        .groupBy("state_code")
        .agg(
            F.count("*").alias("entries"),
            F.count_if("has_page").alias("with_page"),
            F.count_if(F.col("outcome") != "invalid_address").alias("addressed"),
            F.count_if(is_place()).alias("places"),
            F.count("county").alias("with_county"),
        )
    )
    listing_urls = attach_site_and_state(
        listing_fetches(crawl).select("url").distinct(), sites, states
    )
    page_counts = listing_urls.groupBy("state_code").agg(
        F.count("*").alias("listing_pages")
    )
    return (
        states.select("state_code")
        .join(page_counts, "state_code", "left")
        .join(stage_counts, "state_code", "left")
        .fillna(0)
        .withColumn("place_rate", F.try_divide("places", "entries"))
    )
