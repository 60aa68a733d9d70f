"""Streaming jobs over detail lines, detail records and the geocoder log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.functions.geocoder import SERVICE_FAILURES, STATUSES
from waypost.functions.text import is_non_empty
from waypost.functions.times import utc_hour
from waypost.model import LOOKUP_ORDER, PLACE_FIELDS, PLACE_FIELDS_SCHEMA, RECORD_ORDER
from waypost.operators.keyed import latest, lookup, semi_join
from waypost.plans import details, places
from waypost.plans.answers import (
    ANSWER_SCHEMA,
    current_answers,
    is_resolved,
    parse_responses,
)
from waypost.plans.places import OUTCOME_COLUMNS
from waypost.sources.buckets import materialize_bucketed, prune_buckets
from waypost.sources.editions import INCREMENTAL, VersionedOutput
from waypost.sources.tables import read_table
from waypost.sources.upsert_table import newest
from waypost.streaming.ledger import SeenIdStore
from waypost.streaming.runner import StreamJob
from waypost.workspace import cached

_OUTCOME_SCHEMA = (
    "site_id bigint, state_code string, line_no bigint, outcome string, address string, "
    f"name string, {PLACE_FIELDS_SCHEMA}, link string"
)
_HEALTH_SCHEMA = "hour_start timestamp, " + ", ".join(
    f"{status} bigint" for status in STATUSES
)


def stream_resolve_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Clean and geocode raw detail lines as they arrive, appending to ``places`` and ``rejects``.

    Lines are resolved against a snapshot of the geocoder log taken when the job starts. Returns
    the union of both tables.
    """
    lookups_df = read_table(spark, data_dir, "geocode_responses")
    job = StreamJob(spark, out_dir, "resolved_lines", files_per_batch, poll_seconds)
    lines_df = job.source(data_dir, "detail_lines")
    geocodes_df = current_answers(lookups_df).select("address", "status", *PLACE_FIELDS)
    bucketed_geocodes_df = materialize_bucketed(
        geocodes_df, ["address"], about=lookups_df.count()
    )
    places_output, rejects_output = (
        VersionedOutput(spark, f"{job.root}/{name}") for name in ("places", "rejects")
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        batch_geocodes_df = semi_join(
            prune_buckets(bucketed_geocodes_df, batch_df, ["address"]),
            batch_df.select("address"),
        )
        with cached(
            places.resolve_records(batch_df, batch_geocodes_df).select(*OUTCOME_COLUMNS)
        ) as outcomes_df:
            for output, condition in (
                (places_output, places.is_place()),
                (rejects_output, ~places.is_place()),
            ):
                if not output.tagged(tag):
                    with output.writing(INCREMENTAL, tag) as version:
                        outcomes_df.filter(condition).write.parquet(version.path)

    job.run(details.clean_lines(lines_df).drop("line"), process_batch)
    output_dfs = [
        output.scan(output.live(), _OUTCOME_SCHEMA)
        for output in (places_output, rejects_output)
    ]
    return output_dfs[0].union(output_dfs[1]).select(*OUTCOME_COLUMNS)


def stream_live_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain the catalogue, one row per link, from the record and geocoder lookup streams.

    Each batch resolves its own records and reprocesses stored ones whose geocode it changes.
    """
    job = StreamJob(spark, out_dir, "live_catalog", files_per_batch, poll_seconds)
    geocodes_table = job.table(
        "answers", ANSWER_SCHEMA, newest(["address"], LOOKUP_ORDER), "address"
    )
    catalog_schema = f"{_OUTCOME_SCHEMA}, harvested_at timestamp"
    catalog_table = job.table(
        "catalog", catalog_schema, newest(["link"], RECORD_ORDER), "address"
    )
    records_df = job.source(data_dir, "detail_records").filter(is_non_empty("url"))
    lookups_df = job.source(data_dir, "geocode_responses")

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        is_lookup = F.col("lookup_id").isNotNull()
        new_geocodes_df = geocodes_table.upsert(
            current_answers(batch_df.filter(is_lookup).select(*lookups_df.columns)), tag
        )
        stale_outcomes_df = _find_stale_outcomes(
            catalog_table.versions(near=new_geocodes_df), new_geocodes_df
        )
        stale_records_df = stale_outcomes_df.withColumnRenamed("link", "url").select(
            *records_df.columns
        )
        new_records_df = batch_df.filter(~is_lookup).select(*records_df.columns)
        with cached(
            latest(new_records_df.unionByName(stale_records_df), ["url"], RECORD_ORDER)
        ) as affected_df:
            geocodes_df = geocodes_table.read(only=affected_df.select("address"))
            catalog_table.upsert(places.resolve_records(affected_df, geocodes_df), tag)

    job.run(records_df.unionByName(lookups_df, allowMissingColumns=True), process_batch)
    return catalog_table.read().select(
        "link", "outcome", "address", "name", *PLACE_FIELDS
    )


def _find_stale_outcomes(outcomes_df: DataFrame, geocodes_df: DataFrame) -> DataFrame:
    """Return the stored outcomes whose place fields differ from their match in ``geocodes_df``.

    Unchanged rows are skipped because a hot address is looked up in every batch, usually with the
    same result.
    """
    new_fields = F.when(is_resolved(), F.struct(*PLACE_FIELDS)).alias("offered")
    stored_fields = F.when(places.is_place(), F.struct(*PLACE_FIELDS))
    joined_df = lookup(
        outcomes_df, geocodes_df.select("address", new_fields), ["address"], "inner"
    )
    return joined_df.filter(~stored_fields.eqNullSafe(F.col("offered")))


def stream_geocoder_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Count geocoder lookups by hour and status, distinguishing outages from unknown addresses."""
    job = StreamJob(spark, out_dir, "geocoder_health", files_per_batch, poll_seconds)
    hourly_table = job.table("hours", _HEALTH_SCHEMA, _sum_hourly_counts)
    seen_ids = SeenIdStore(job, "lookup_id", "requested_at")

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        with seen_ids.first_deliveries(batch_df, tag) as new_lookups_df:
            status_counts = (
                F.count_if(F.col("status") == status).alias(status)
                for status in STATUSES
            )
            by_hour = new_lookups_df.groupBy(
                utc_hour("requested_at").alias("hour_start")
            )
            hourly_table.upsert(by_hour.agg(*status_counts), tag)

    lookups_df = parse_responses(job.source(data_dir, "geocode_responses"))
    job.run(lookups_df.select("lookup_id", "requested_at", "status"), process_batch)
    total = sum(F.col(status) for status in STATUSES)
    is_outage = (sum(F.col(status) for status in SERVICE_FAILURES) * 2 > total).alias(
        "outage"
    )
    return hourly_table.read().select(
        "hour_start", total.alias("lookups"), *STATUSES, is_outage
    )


def _sum_hourly_counts(hours: DataFrame) -> DataFrame:
    return hours.groupBy("hour_start").agg(
        *(F.sum(status).alias(status) for status in STATUSES)
    )
