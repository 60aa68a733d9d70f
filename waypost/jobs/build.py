"""End-to-end pipelines that build the catalogue from the crawl and the geocoder log."""

from pyspark.sql import DataFrame, SparkSession

from waypost.functions.markup import DEFAULT_MARKERS, Markers
from waypost.jobs.cleanup import clean_store
from waypost.jobs.geocoding import (
    format_places_for_csv,
    geocode_lines,
    publish_outcomes,
)
from waypost.jobs.harvest import open_detail_store, open_listing_store
from waypost.plans import answers, catalog, details, listings
from waypost.plans.pages import page_fields
from waypost.sources.editions import get_job_output, read_published
from waypost.sources.place_csv import read_place_csv
from waypost.sources.tables import BUILD_INPUTS, read_table, read_tables
from waypost.workspace import materialize, resolve_output_dir


def build_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    carry_forward: bool = False,
    markers: Markers = DEFAULT_MARKERS,
) -> DataFrame:
    """Build the catalogue in one pass and overwrite the ``build`` output with places and rejects.

    Returns every listing entry with its ``outcome``.
    """
    inputs = read_tables(spark, data_dir, *BUILD_INPUTS)
    outcomes = catalog.catalog_outcomes(*inputs, markers, carry_forward)
    return publish_outcomes(outcomes, get_job_output(spark, out_dir, "build"))


def build_catalog_through_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layout: str = "packed",
    markers: Markers = DEFAULT_MARKERS,
) -> DataFrame:
    """Run harvest, cleanup and geocoding in sequence, each reading the previous stage's text files.

    A rerun with the same ``out_dir`` resumes from the first unfinished stage. Unlike in
    `build_catalog`, missing counties and states are always forward-filled, and a line whose name
    contains a separator loses its address.
    """
    sites, states, crawl, responses = read_tables(spark, data_dir, *BUILD_INPUTS)
    out_dir = resolve_output_dir(spark, out_dir)
    listing_store = open_listing_store(spark, out_dir, layout)
    detail_store = open_detail_store(spark, out_dir, layout)
    geocoded_output = get_job_output(spark, out_dir, "geocoded")

    if not listing_store.editions.tagged("listed"):
        pages = listings.listing_pages(sites, states, crawl)
        entries = listings.listing_entries(pages, markers).select(
            *listings.ENTRY_COLUMNS
        )
        listing_store.replace_all(materialize(entries), tag="listed")
    if not detail_store.editions.tagged("harvested"):
        entries = listing_store.read().join(sites, "site_id")
        records = details.build_entry_records(
            entries, page_fields(crawl, markers), markers
        )
        detail_store.append(materialize(details.format_lines(records)), tag="harvested")
    if not detail_store.editions.tagged("cleaned"):
        clean_store(detail_store, tag="cleaned")
    if not geocoded_output.tagged("geocoded"):
        answer_lookup = answers.current_answers(responses)
        geocode_lines(
            detail_store.read(), answer_lookup, geocoded_output, tag="geocoded"
        )

    outcomes = read_published(spark, out_dir, "geocoded", "outcomes")
    return format_places_for_csv(outcomes).withColumnRenamed("line_no", "record_no")


def rerun_catalog_in_place(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run: str = "1",
    markers: Markers = DEFAULT_MARKERS,
) -> DataFrame:
    """Harvest, clean and geocode on top of an earlier run's files, and read the place CSV back.

    ``details`` holds one file per state, shared by all sites. If it does not exist, it is seeded
    from the ``detail_lines`` table and geocoded as is. The harvest is then appended, every line is
    cleaned once, and ``geocoded`` is overwritten. A restart with the same ``run`` name resumes from
    the first unfinished step; a new name appends another harvest.
    """
    sites, states, crawl, responses = read_tables(spark, data_dir, *BUILD_INPUTS)
    out_dir = resolve_output_dir(spark, out_dir)
    detail_store = open_detail_store(spark, out_dir)
    geocoded_output = get_job_output(spark, out_dir, "geocoded")
    harvested_tag, cleaned_tag, geocoded_tag = (
        f"{step}-{run}" for step in ("harvested", "cleaned", "geocoded")
    )
    answer_lookup = answers.located_answers(responses)

    if not detail_store.exists():
        detail_store.seed(
            materialize(
                details.merge_state_files(read_table(spark, data_dir, "detail_lines"))
            )
        )
    if not geocoded_output.exists():
        # This run geocodes twice, so materialize the parsed log to avoid recomputing it.
        answer_lookup = materialize(answer_lookup)
        geocode_lines(detail_store.read(), answer_lookup, geocoded_output)
    if not detail_store.editions.tagged(harvested_tag):
        lines = materialize(
            details.format_lines(details.harvest_records(sites, states, crawl, markers))
        )
        detail_store.append(
            details.merge_state_files(lines), harvested_tag, consecutive=True
        )
    if not detail_store.editions.tagged(cleaned_tag):
        clean_store(detail_store, cleaned_tag)
    if not geocoded_output.tagged(geocoded_tag):
        geocode_lines(detail_store.read(), answer_lookup, geocoded_output, geocoded_tag)
    return read_place_csv(spark, geocoded_output.root)


def catalog_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listed attractions that remain after each build stage, per state."""
    return catalog.funnel(*read_tables(spark, data_dir, *BUILD_INPUTS))
