"""Jobs that recover data dropped during harvest and cleanup."""

from pyspark.sql import DataFrame, SparkSession

from waypost.functions.markup import DEFAULT_MARKERS, Markers
from waypost.plans import recovery
from waypost.sources.line_store import read_lines
from waypost.sources.tables import LISTING_INPUTS, read_table, read_tables


def recover_skipped_entries(
    spark: SparkSession, data_dir: str, markers: Markers = DEFAULT_MARKERS
) -> DataFrame:
    """Recover listed attractions whose list item or link was missed by the line marker."""
    return recovery.skipped_entries(
        *read_tables(spark, data_dir, *LISTING_INPUTS), markers
    )


def recover_misread_addresses(
    spark: SparkSession, data_dir: str, markers: Markers = DEFAULT_MARKERS
) -> DataFrame:
    """Resolve pages whose address the harvest missed or parsed from the wrong link."""
    crawl, lookups = read_tables(spark, data_dir, "crawl_pages", "geocode_responses")
    return recovery.recover_misparsed_addresses(crawl, lookups, markers)


def recover_shifted_lines(
    spark: SparkSession, data_dir: str, lines_path: str | None = None
) -> DataFrame:
    """Resolve misaligned raw detail lines whose address cleanup would drop. Run before cleanup.

    Lines are read from the table or text files at ``lines_path``, or ``detail_lines`` by default.
    """
    lines = read_lines(spark, data_dir, "detail_lines", lines_path)
    return recovery.recover_misaligned_lines(
        lines, read_table(spark, data_dir, "geocode_responses")
    )
