"""Recover attractions that the line-based parsing rules miss.

Each function parses its source more leniently than the harvest or cleanup does. Lenient parsing
also yields false positives, so results are validated against other data: a page with an address,
or a geocoder response.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.functions import markup
from waypost.functions.markup import DEFAULT_MARKERS, Markers
from waypost.functions.records import (
    clean_field,
    clean_name,
    split_prefixed_fields,
    strip_leading_separator,
)
from waypost.functions.text import is_non_empty
from waypost.model import FILE_KEYS, PLACE_FIELDS, RECORD_FIELDS, RECORD_KEYS
from waypost.operators.keyed import latest, lookup
from waypost.plans import details, listings, pages, places
from waypost.plans.answers import answers_for_records, is_resolved
from waypost.workspace import materialize

_ADDRESS_INDEX = RECORD_FIELDS.index("address")


def skipped_entries(
    sites_df: DataFrame,
    states_df: DataFrame,
    crawl_df: DataFrame,
    markers: Markers = DEFAULT_MARKERS,
) -> DataFrame:
    """Return cleaned records for pages that a listing links to but has no entry for.

    Only pages with an address are included. Each appears once per listing, with the number of the
    first line that links to it.
    """
    listing_pages_df, fields_df = listings.listings_and_fields(
        sites_df, states_df, crawl_df, markers
    )
    line = F.col("line")
    entry_path = markup.extract_entry_link(
        markup.extract_listing_entry(line, markers), markers
    )
    paths = F.array_union(markup.extract_item_links(line), F.array("entry_path"))
    links_df = (
        pages.explode_html_lines(listing_pages_df)
        .withColumn("entry_path", F.when(line.contains(markers.item), entry_path))
        .withColumn("path", F.explode(paths))
        .dropna(subset=["path"])
        .groupBy(*FILE_KEYS, F.concat("base_url", "path").alias("url"))
        .agg(
            F.min("line_no").alias("line_no"),
            F.count_if(F.col("path") == F.col("entry_path")).alias("entries"),
        )
    )
    records_df = details.clean_records(
        details.attach_fields(links_df.filter("entries = 0"), fields_df)
    )
    return records_df.filter(is_non_empty("address")).select(
        *RECORD_KEYS, *RECORD_FIELDS
    )


def recover_misparsed_addresses(
    crawl_df: DataFrame, lookups_df: DataFrame, markers: Markers = DEFAULT_MARKERS
) -> DataFrame:
    """Re-resolve the latest pages whose first labelled address differs from the ``harvested`` one.

    The line-based rule extracts nothing if the address is not a link, and captures up to the
    line's last link if another link follows the address.
    """
    label = markers.address_start.removesuffix(":")
    address_facts = F.filter(
        markup.page_facts("html"), lambda fact: fact["label"] == label
    )
    labelled_address = F.get(address_facts, 0)["value"].alias("labelled")
    latest_pages_df = pages.get_latest_fetches(
        pages.extract_raw_fields(crawl_df, markers, labelled_address)
    ).select(
        "url",
        clean_name(F.col("name")).alias("name"),
        clean_field(F.col("address")).alias("harvested"),
        clean_field(F.col("labelled")).alias("address"),
    )
    is_mismatch = is_non_empty("address") & (F.col("address") != F.col("harvested"))
    misparsed_df = materialize(latest_pages_df.filter(is_mismatch))
    outcomes_df = places.resolve_records(
        misparsed_df, answers_for_records(misparsed_df, lookups_df)
    )
    return outcomes_df.select(
        "link", "name", "harvested", "address", "outcome", *PLACE_FIELDS
    )


def recover_misaligned_lines(lines_df: DataFrame, lookups_df: DataFrame) -> DataFrame:
    """Recover places from lines where a separator in the name shifts the address past field three.

    The address is the first field, starting from the third, that the geocoder has resolved. The
    name is the text between the URL and the address.
    """
    split_df = lines_df.select(
        *RECORD_KEYS, split_prefixed_fields(F.col("line")).alias("fields")
    )
    extra_fields_df = materialize(
        split_df.filter(F.size("fields") > len(RECORD_FIELDS))
    )
    candidates_df = (
        extra_fields_df.select(
            *RECORD_KEYS, F.posexplode("fields").alias("index", "field")
        )
        .filter(F.col("index") >= _ADDRESS_INDEX)
        .select(
            *RECORD_KEYS,
            "index",
            clean_field(strip_leading_separator(F.col("field"))).alias("address")
        )
        .filter(is_non_empty("address"))
    )
    resolved_df = (
        answers_for_records(candidates_df, lookups_df)
        .filter(is_resolved())
        .select("address", *PLACE_FIELDS)
    )
    first_match_df = latest(
        lookup(candidates_df, resolved_df, ["address"], "inner"),
        RECORD_KEYS,
        [-F.col("index")],
    )
    misaligned_df = first_match_df.filter(F.col("index") > _ADDRESS_INDEX).join(
        extra_fields_df, list(RECORD_KEYS)
    )
    name = strip_leading_separator(
        F.array_join(F.slice("fields", 2, F.col("index") - 1), "")
    )
    link = clean_field(strip_leading_separator(F.get("fields", 0))).alias("link")
    return misaligned_df.select(
        *RECORD_KEYS, "address", clean_name(name).alias("name"), *PLACE_FIELDS, link
    )
