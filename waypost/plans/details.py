"""Harvest, clean, parse and deduplicate detail records (``url, name, address``)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.functions import records
from waypost.functions.markup import DEFAULT_MARKERS, Markers
from waypost.functions.text import is_non_empty, count_occurrences
from waypost.model import FILE_KEYS, RECORD_FIELDS, RECORD_KEYS
from waypost.operators.keyed import latest, lookup
from waypost.operators.ordered import with_row_number, state_order
from waypost.plans.listings import listing_entries, listings_and_fields, with_entry_urls


def harvest_records(
    sites: DataFrame,
    states: DataFrame,
    crawl: DataFrame,
    markers: Markers = DEFAULT_MARKERS,
) -> DataFrame:
    """Apply `build_entry_records` to the current listings of all sites and states."""
    pages, fields = listings_and_fields(sites, states, crawl, markers)
    return build_entry_records(listing_entries(pages, markers), fields, markers)


def build_entry_records(
    entries: DataFrame, fields: DataFrame, markers: Markers = DEFAULT_MARKERS
) -> DataFrame:
    """Join each ``entry`` to its raw record. Entries must include their site's ``base_url``."""
    links = with_entry_urls(entries, markers).select(*RECORD_KEYS, "entry", "url")
    return attach_fields(links, fields)


def attach_fields(links: DataFrame, fields: DataFrame) -> DataFrame:
    """Add ``name``, ``address`` and ``has_page`` by ``url``. Missing pages get empty strings."""
    pages = fields.select(*RECORD_FIELDS, F.lit(True).alias("has_page"))
    return lookup(links, pages, ["url"]).fillna(
        {"name": "", "address": "", "has_page": False}
    )


def format_lines(df: DataFrame) -> DataFrame:
    """Serialize records as detail file lines."""
    return df.select(*RECORD_KEYS, records.format_line(*RECORD_FIELDS).alias("line"))


def clean_records(df: DataFrame) -> DataFrame:
    """Remove leftover markup, quotes and extra whitespace from the URL, name and address."""
    return df.withColumns(_clean_field_columns(*map(F.col, RECORD_FIELDS)))


def clean_lines(lines: DataFrame) -> DataFrame:
    """Split malformed lines into cleaned fields and rebuild ``line`` from them.

    Not idempotent, so apply it only once: removing a quote can join two colons into a new
    separator.
    """
    cleaned = lines.withColumns(
        _clean_field_columns(*records.split_fields(F.col("line")))
    )
    return cleaned.withColumn("line", records.format_line(*RECORD_FIELDS))


def clean_new_lines(lines: DataFrame) -> DataFrame:
    """Clean lines like `clean_lines`, but preserve the fields of those already ``cleaned``.

    All output lines are marked as ``cleaned``.
    """
    line = F.col("line")
    cleaned_fields = _clean_field_columns(*records.split_fields(line))
    # Cleaned fields contain no quotes, so splitting on quotes puts them at the even positions.
    existing_fields = (
        F.split_part(line, F.lit('"'), F.lit(position)) for position in (2, 4, 6)
    )
    fields = {
        name: F.when(F.col("cleaned"), field).otherwise(cleaned_fields[name])
        for name, field in zip(RECORD_FIELDS, existing_fields)
    }
    line_updates = {"line": records.format_line(*RECORD_FIELDS), "cleaned": F.lit(True)}
    return lines.withColumns(fields).withColumns(line_updates)


def merge_state_files(lines: DataFrame) -> DataFrame:
    """Concatenate the text of each state's files into a single file with ``site_id`` 0."""
    split_lines = lines.select(
        *RECORD_KEYS, F.posexplode(F.split("line", "\n")).alias("piece", "line")
    )
    numbered = with_row_number(split_lines, state_order("piece"), "position")
    site_id = F.lit(0).cast("bigint").alias("site_id")
    return numbered.select(
        site_id, "state_code", F.col("position").alias("line_no"), "line"
    )


def _clean_field_columns(
    url: Column, name: Column, address: Column
) -> dict[str, Column]:
    return {
        "url": records.clean_field(url),
        "name": records.clean_name(name),
        "address": records.clean_field(address),
    }


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into records, respecting quotes. Missing fields are '', and no line raises."""
    tokenized = lines.select(
        *RECORD_KEYS, records.split_quoted_fields(F.col("line")).alias("fields")
    )
    return tokenized.select(
        *RECORD_KEYS,
        *(
            records.unquote(F.get("fields", i)).alias(name)
            for i, name in enumerate(RECORD_FIELDS)
        ),
        F.size("fields").alias("field_count"),
    )


def filter_unharvested(links: DataFrame, stored_lines: DataFrame) -> DataFrame:
    """Return the ``links`` whose cleaned ``url`` is not in ``stored_lines`` for the same file."""

    def extract_cleaned_url(line: Column) -> Column:
        return records.clean_field(records.split_fields(line)[0]).alias("cleaned_url")

    harvested_urls = stored_lines.select(
        *FILE_KEYS, extract_cleaned_url(F.col("line"))
    ).distinct()
    keyed_links = links.select("*", extract_cleaned_url(F.col("url")))
    return lookup(
        keyed_links, harvested_urls, harvested_urls.columns, "left_anti"
    ).select(*links.columns)


def dedupe_records(df: DataFrame) -> DataFrame:
    """Keep the latest record per file and URL, and count its ``copies``.

    Records without a URL are all retained.
    """
    keyed = df.withColumn("loner", F.when(~is_non_empty("url"), F.col("line_no")))
    dedupe_keys = [*FILE_KEYS, "url", "loner"]
    deduped = latest(
        keyed, dedupe_keys, ["harvested_at", "line_no"], copies=F.count("*")
    )
    return deduped.select(*df.columns, "copies")


def cleanup_report(lines: DataFrame) -> DataFrame:
    """Count the lines cleanup would change, truncate or change again on a rerun, per state."""
    first_pass = clean_lines(lines.withColumn("raw", F.col("line")))
    second_pass = clean_lines(
        first_pass.withColumns(
            {"cleaned": F.col("line"), "unaddressed": F.col("address") == ""}
        )
    )
    separator_count = count_occurrences(
        records.normalize_separators(F.col("raw")), records.SEPARATOR
    )
    return second_pass.groupBy("state_code").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("cleaned") != F.col("raw")).alias("changed"),
        F.count_if(F.col("raw").contains(records.LEGACY_SEPARATOR)).alias("legacy"),
        F.count_if(separator_count < 2).alias("too_few"),
        F.count_if(separator_count > 2).alias("too_many"),
        F.count_if("unaddressed").alias("no_address"),
        F.count_if(F.col("line") != F.col("cleaned")).alias("unstable"),
    )
