"""Jobs that maintain, validate, aggregate and export the published catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.functions.text import is_non_empty
from waypost.model import PLACE_ORDER, RECORD_ORDER
from waypost.plans import published, repairs
from waypost.plans.answers import current_answers
from waypost.plans.places import get_resolved_places
from waypost.plans.published import MERGED_SCHEMA
from waypost.sources.editions import get_job_output, publish
from waypost.sources.place_csv import read_place_csv, write_place_csv
from waypost.sources.tables import GEOCODING_INPUTS, InputTable, read_table, read_tables
from waypost.sources.upsert_table import UpsertTable, newest
from waypost.workspace import materialize, resolve_output_dir


def open_merged_catalog(spark: SparkSession, out_dir: str) -> UpsertTable:
    """Open the catalog table maintained by `upsert_catalog`, which has one row per link."""
    return UpsertTable(spark, f"{out_dir}/catalog", MERGED_SCHEMA, newest(["link"]))


def upsert_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert newly resolved places into ``catalog``, keeping the latest row for each link.

    An empty catalog is seeded from the ``catalog_places`` table. Only inserted and updated rows
    are written, in a single commit. Rows without a link are written to ``unlinked``. Returns the
    merge ``action`` for each link.
    """
    existing_places, records, lookups = read_tables(
        spark, data_dir, "catalog_places", *GEOCODING_INPUTS
    )
    out_dir = resolve_output_dir(spark, out_dir)
    catalog = open_merged_catalog(spark, out_dir)
    if not catalog.exists():
        catalog.upsert(published.get_latest_per_link(existing_places, PLACE_ORDER))
    new_places = materialize(get_resolved_places(records, current_answers(lookups)))
    all_places = existing_places.unionByName(new_places, allowMissingColumns=True)
    publish(all_places.filter(~is_non_empty("link")), out_dir, "unlinked")
    updates = published.get_latest_per_link(new_places, RECORD_ORDER)
    merged = published.merge_by_link(catalog.read(), updates)
    catalog.upsert(merged.filter(F.col("action") != "kept"))
    return merged


def validate_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the catalog before release and quarantine rows that violate its rules.

    Writes ``validated`` in a single pass, partitioned into ``verdict=release`` and
    ``verdict=quarantine``. Returns one row per place and violated rule.
    """
    catalog, states = read_tables(spark, data_dir, "catalog_places", "state_codes")
    verdict = F.when(F.size("rules") == 0, "release").otherwise("quarantine")
    validated = published.with_rule_violations(catalog, states).withColumn(
        "verdict", verdict
    )
    with get_job_output(spark, out_dir, "validated").writing() as version:
        validated.write.parquet(version.path, partitionBy="verdict")
    written_rows = spark.read.schema(validated.schema).parquet(version.path)
    quarantined_rows = written_rows.filter(F.col("verdict") == "quarantine")
    return quarantined_rows.select("place_id", F.explode("rules").alias("rule"))


def repair_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_places: int = 5,
    radius_m: int = 200_000,
) -> DataFrame:
    """Fix misspelled states and swapped or sign-flipped coordinates, and write ``catalog_places``.

    If ``out_dir`` is ``data_dir``, the repaired catalog replaces the input table for all downstream
    jobs. Returns the changed places with their ``repairs`` and new values.
    """
    catalog = InputTable(spark, data_dir, "catalog_places")
    states = read_table(spark, data_dir, "state_codes")
    repaired_catalog = repairs.repaired(catalog.read(), states, min_places, radius_m)
    changed_places = catalog.publish(repaired_catalog, out_dir).filter(
        F.size("repairs") > 0
    )
    return changed_places.select("place_id", "repairs", "state", "lat", "lng")


def export_places_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite ``places_csv`` with the catalog as eight-column CSV per state, and read it back."""
    catalog = read_table(spark, data_dir, "catalog_places")
    output = get_job_output(spark, out_dir, "places_csv")
    with output.writing() as version:
        write_place_csv(catalog, version.path, ["place_id"])
    return read_place_csv(spark, output.root)


def display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build display names by cleaning up the HTML tags, entities and colons left by extraction."""
    return published.build_display_names(read_table(spark, data_dir, "catalog_places"))


def catalog_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count newly resolved attractions by county, by state and overall."""
    records, lookups = read_tables(spark, data_dir, *GEOCODING_INPUTS)
    return published.rollup_by_area(
        get_resolved_places(records, current_answers(lookups))
    )


def top_place_types(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Rank each state's most common place types and compare their share with the full catalog."""
    return published.get_top_types_by_state(
        read_table(spark, data_dir, "catalog_places"), count
    )
