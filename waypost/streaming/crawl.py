"""Streaming jobs over the crawl log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waypost.functions.markup import DEFAULT_MARKERS, Markers
from waypost.functions.records import clean_field, clean_name
from waypost.functions.times import add_seconds
from waypost.model import FETCH_ORDER
from waypost.plans import listings, pages
from waypost.sources.tables import read_tables
from waypost.sources.upsert_table import newest
from waypost.streaming.ledger import SeenIdStore
from waypost.streaming.runner import StreamJob

_RECORD_SCHEMA = (
    "url string, fetch_id bigint, fetched_at timestamp, name string, address string"
)
_URL_REGISTRY_SCHEMA = (
    "url string, site_id bigint, state_code string, fetch_id bigint, "
    "first_seen_at timestamp, last_seen_at timestamp"
)
_CRAWL_SESSION_SCHEMA = (
    "site_id bigint, started_at timestamp, ended_at timestamp, fetches bigint, failures bigint, "
    "last_id bigint, last_url string, deleted boolean"
)


def stream_page_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    markers: Markers = DEFAULT_MARKERS,
) -> DataFrame:
    """Upsert each page's latest cleaned name and address as fetches arrive."""
    job = StreamJob(spark, out_dir, "page_records", files_per_batch, poll_seconds)
    records_table = job.table("records", _RECORD_SCHEMA, newest(["url"], FETCH_ORDER))
    fields_df = pages.extract_raw_fields(job.source(data_dir, "crawl_pages"), markers)
    cleaned_df = fields_df.withColumns(
        {"name": clean_name(F.col("name")), "address": clean_field(F.col("address"))}
    )
    job.run(
        cleaned_df,
        lambda batch_df, tag: records_table.upsert(
            pages.get_latest_fetches(batch_df), tag
        ),
    )
    return records_table.read()


def stream_new_attractions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    markers: Markers = DEFAULT_MARKERS,
) -> DataFrame:
    """Maintain one row per listed URL, with its first observation and last-seen timestamp."""
    sites_df, states_df = read_tables(spark, data_dir, "guide_sites", "state_codes")
    job = StreamJob(spark, out_dir, "new_attractions", files_per_batch, poll_seconds)
    registry_table = job.table(
        "register", _URL_REGISTRY_SCHEMA, _merge_url_observations
    )
    crawl_df = job.source(data_dir, "crawl_pages")
    snapshots_df = listings.listing_fetches(crawl_df).select(
        "url", *FETCH_ORDER, listings.distinct_links("html", markers).alias("paths")
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        enriched_df = listings.attach_site_and_state(batch_df, sites_df, states_df)
        seen_at = F.col("fetched_at")
        observations_df = enriched_df.withColumn(
            "path", F.explode("paths")
        ).withColumns(
            {
                "url": F.concat("base_url", "path"),
                "first_seen_at": seen_at,
                "last_seen_at": seen_at,
            }
        )
        registry_table.upsert(_merge_url_observations(observations_df), tag)

    job.run(snapshots_df, process_batch)
    return registry_table.read()


def _merge_url_observations(sightings: DataFrame) -> DataFrame:
    first_observation = F.min(
        F.struct("first_seen_at", "fetch_id", "site_id", "state_code")
    ).alias("first")
    merged_df = sightings.groupBy("url").agg(
        first_observation, F.max("last_seen_at").alias("last_seen_at")
    )
    return merged_df.select("url", "first.*", "last_seen_at")


def stream_crawl_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    gap_minutes: int = 30,
) -> DataFrame:
    """Sessionize each site's fetches, tracking time range, fetch and failure counts and last URL.

    A gap of over ``gap_minutes`` ends a session. Late fetches extend or merge stored sessions.
    """
    job = StreamJob(spark, out_dir, "crawl_runs", files_per_batch, poll_seconds)
    sessions_table = job.table(
        "runs", _CRAWL_SESSION_SCHEMA, newest(["site_id", "started_at"]), "site_id"
    )
    seen_ids = SeenIdStore(job, "fetch_id", "fetched_at")
    gap_seconds = gap_minutes * 60

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        with seen_ids.first_deliveries(batch_df, tag) as fetches_df:
            stored_df = sessions_table.read(only=fetches_df.select("site_id")).drop(
                "deleted"
            )
            sessions_table.upsert(
                _compute_session_changes(
                    stored_df,
                    _build_partial_sessions(fetches_df, gap_seconds),
                    gap_seconds,
                ),
                tag,
            )

    crawl_df = job.source(data_dir, "crawl_pages")
    job.run(crawl_df.drop("html", "redirect_to"), process_batch)
    return sessions_table.read().drop("last_id", "deleted")


def _build_partial_sessions(fetches_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate fetches into one partial session per site and ``gap_seconds`` tumbling window.

    This bounds a site's row count by its time range rather than its fetch volume.
    """
    time_slot = F.floor(F.unix_seconds("fetched_at") / gap_seconds).alias("slot")
    is_failure = F.col("status").isNull() | (F.col("status") >= 400)
    fetch_struct = F.struct(
        F.col("fetched_at").alias("ended_at"),
        F.col("fetch_id").alias("last_id"),
        F.col("url").alias("last_url"),
    )
    sessions_df = fetches_df.groupBy("site_id", time_slot).agg(
        F.min("fetched_at").alias("started_at"),
        F.count("*").alias("fetches"),
        F.count_if(is_failure).alias("failures"),
        F.max(fetch_struct).alias("last"),
    )
    return sessions_df.select("site_id", "started_at", "fetches", "failures", "last.*")


def _compute_session_changes(
    stored_df: DataFrame, incoming_df: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return new and updated sessions, plus tombstones for the stored sessions merged into them."""
    combined_df = stored_df.withColumn("is_new", F.lit(False)).unionByName(
        incoming_df.withColumn("is_new", F.lit(True))
    )
    site_window = Window.partitionBy("site_id").orderBy("started_at", "is_new")
    previous_end = F.max("ended_at").over(
        site_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_df = (
        combined_df.withColumn(
            "opens", F.col("started_at") > add_seconds(previous_end, gap_seconds)
        )
        .withColumn("run", F.count_if("opens").over(site_window))
        .groupBy("site_id", "run")
        .agg(
            F.min("started_at").alias("start"),
            F.collect_set(F.when(~F.col("is_new"), F.col("started_at"))).alias(
                "stored_starts"
            ),
            F.sum("fetches").alias("fetches"),
            F.sum("failures").alias("failures"),
            F.max(F.struct("ended_at", "last_id", "last_url")).alias("last"),
            F.bool_or("is_new").alias("changed"),
        )
    )
    session_start = F.col("start")
    return (
        merged_df.filter("changed")
        .withColumn(
            "started_at",
            F.explode(F.array_union(F.array(session_start), "stored_starts")),
        )
        .withColumn("deleted", F.col("started_at") != session_start)
        .select("site_id", "started_at", "fetches", "failures", "last.*", "deleted")
    )
