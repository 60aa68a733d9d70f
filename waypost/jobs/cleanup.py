"""Jobs that read, repair and deduplicate detail files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.jobs.harvest import open_detail_store
from waypost.model import RECORD_FIELDS, RECORD_KEYS
from waypost.plans import details
from waypost.sources.editions import get_job_output
from waypost.sources.line_store import LineStore, is_line_store_compatible, read_lines
from waypost.sources.tables import InputTable, read_table
from waypost.sources.text_files import read_state_lines, write_text
from waypost.workspace import materialize


def clean_detail_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lines_path: str | None = None,
    layout: str = "packed",
) -> DataFrame:
    """Repair separators, markup, quotes and whitespace in detail files, cleaning each line once.

    A directory at ``lines_path`` is cleaned in place: later reads of that path return only cleaned
    lines, and a rerun cleans only newly appended ones. Lines from the ``detail_lines`` table,
    another table or a single file overwrite their corresponding files in ``details`` instead.
    """
    if lines_path and is_line_store_compatible(spark, lines_path):
        cleaned = clean_store(LineStore(spark, lines_path, layout))
    else:
        cleaned = details.clean_lines(
            read_lines(spark, data_dir, "detail_lines", lines_path)
        )
        cleaned = materialize(cleaned.withColumn("cleaned", F.lit(True)))
        open_detail_store(spark, out_dir, layout).replace_files(cleaned, files=cleaned)
    return cleaned.select(*RECORD_KEYS, *RECORD_FIELDS, "line")


def clean_store(store: LineStore, tag: str = "") -> DataFrame:
    """Clean a store's uncleaned lines and return all lines with their parsed fields."""
    store.take_in_loose_lines()
    cleaned = materialize(details.clean_new_lines(store.read()))
    store.replace_all(cleaned, tag)
    return cleaned


def read_detail_files(
    spark: SparkSession, data_dir: str, lines_path: str | None = None
) -> DataFrame:
    """Parse detail lines as quoted, pipe-delimited records, using the same parser as geocoding.

    Lines come from the ``detail_lines`` table, or from the table or text files at ``lines_path``.
    """
    lines = read_lines(spark, data_dir, "detail_lines", lines_path)
    return details.parse_lines(lines)


def read_state_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the detail lines to ``state_files`` as plain text per state, and read them back."""
    lines = read_table(spark, data_dir, "detail_lines")
    with get_job_output(spark, out_dir, "state_files").writing() as version:
        write_text(
            lines, version.path, F.col("line"), ["state_code"], ["site_id", "line_no"]
        )
    numbered_lines = read_state_lines(spark, version.path)
    return numbered_lines.select(
        "state_code", F.col("line_no").alias("position"), "line"
    )


def dedupe_detail_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove the duplicate records left by harvest reruns, and write ``detail_records``.

    If ``out_dir`` is ``data_dir``, the deduplicated records replace the stored ones for all later
    jobs. Those jobs also read any files added to the table afterwards.
    """
    records_table = InputTable(spark, data_dir, "detail_records")
    return records_table.publish(details.dedupe_records(records_table.read()), out_dir)


def audit_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the cleanup and report per state what it would change or discard."""
    return details.cleanup_report(read_table(spark, data_dir, "detail_lines"))
