"""Incremental catalog updates from new page fetches and geocoder lookups."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.functions.times import parse_utc
from waypost.model import FETCH_ORDER, FILE_KEYS, LOOKUP_ORDER
from waypost.plans import details, incremental
from waypost.plans.answers import ANSWER_SCHEMA, current_answers
from waypost.plans.incremental import CATALOG_KEYS, CATALOG_SCHEMA, PAGE_SCHEMA
from waypost.plans.listings import attach_site_and_state
from waypost.sources.editions import INCREMENTAL, OutputVersion, VersionedOutput
from waypost.sources.tables import BUILD_INPUTS, read_tables
from waypost.sources.upsert_table import MergeFunction, UpsertTable, newest
from waypost.workspace import materialize, resolve_output_dir, run_concurrently


class IncrementalCatalog:
    """Manages a ``catalog`` table, its change ``feed`` and its input snapshots under ``digest``.

    Each feed version stores an update's ``changes`` and a ``progress`` checkpoint of its inputs.
    Writing that version commits the update. Steps before the commit are idempotent, and steps
    after it are replayed by the next run if they did not complete.
    """

    def __init__(self, spark: SparkSession, root: str):
        def open_table(name: str, schema: str, merge_fn: MergeFunction) -> UpsertTable:
            return UpsertTable(spark, f"{root}/{name}", schema, merge_fn)

        self.spark = spark
        self.feed = VersionedOutput(spark, f"{root}/feed")
        self.catalog = open_table(
            "catalog", f"{CATALOG_SCHEMA}, deleted boolean", newest(CATALOG_KEYS)
        )
        self._pages = open_table(
            "digest/pages", PAGE_SCHEMA, newest(["url"], FETCH_ORDER)
        )
        self._answers = open_table(
            "digest/answers", ANSWER_SCHEMA, newest(["address"], LOOKUP_ORDER)
        )

    def update(
        self, sites: DataFrame, states: DataFrame, crawl: DataFrame, lookups: DataFrame
    ) -> DataFrame:
        """Ingest new and late-arriving rows from the append-only logs and return the changes.

        If ``sites`` or ``states`` have changed, all listings are recomputed from the snapshots.
        """
        previous_versions = [self.feed.latest()] if self.feed.exists() else []
        scope_tag = f"scope-{incremental.scope_digest(sites, states)}"
        is_same_scope = any(version.tag == scope_tag for version in previous_versions)
        progress = materialize(incremental.progress(crawl, lookups))
        if previous_versions:
            last_changes = self._apply(previous_versions[0])
            fetch_days, lookup_days = self._days_with_news(
                progress, previous_versions[0]
            )
            if is_same_scope and not fetch_days and not lookup_days:
                return last_changes.limit(0)
            crawl = incremental.filter_by_days(crawl, "fetched_at", fetch_days)
            lookups = incremental.filter_by_days(lookups, "requested_at", lookup_days)

        upsert_results = run_concurrently(
            self.spark,
            lambda: self._pages.upsert(incremental.build_page_snapshot(crawl)),
            lambda: self._answers.upsert(current_answers(lookups)),
        )
        if is_same_scope:
            affected = incremental.affected_listings(
                sites, states, self._pages.versions(), *upsert_results
            )
            changes = self._changes_of(materialize(affected))
        else:
            changes = self._all_changes(sites, states)
        with self.feed.writing(INCREMENTAL, scope_tag) as version:
            changes.write.parquet(f"{version.path}/changes")
            progress.write.parquet(f"{version.path}/progress")
        return self._apply(version)

    def _days_with_news(
        self, progress: DataFrame, since: OutputVersion
    ) -> tuple[list[date], list[date]]:
        changed_days = progress.subtract(
            self.spark.read.parquet(f"{since.path}/progress")
        ).collect()
        fetch_days = [row.day for row in changed_days if row.log == "fetches"]
        return fetch_days, [row.day for row in changed_days if row.log == "lookups"]

    def _all_changes(self, sites: DataFrame, states: DataFrame) -> DataFrame:
        pages = self._pages.read()
        entries = incremental.explode_listing_urls(
            attach_site_and_state(pages, sites, states)
        )
        records = details.clean_records(details.attach_fields(entries, pages))
        catalog_rows = incremental.build_catalog_rows(records, self._answers.read())
        return incremental.build_change_feed(self.catalog.read(), catalog_rows)

    def _changes_of(self, listings: DataFrame) -> DataFrame:
        """Compute the changes for ``listings``, reading only the relevant rows of each table."""
        listing_pages = listings.join(
            self._pages.read(only=listings.select("url")), "url"
        )
        entries = materialize(
            incremental.explode_listing_urls(listing_pages).drop("listing_url")
        )
        pages = self._pages.read(only=entries.select("url"))
        records = materialize(
            details.clean_records(details.attach_fields(entries, pages))
        )
        catalog_rows = incremental.build_catalog_rows(
            records, self._answers.read(only=records.select("address"))
        )
        return incremental.build_change_feed(
            self.catalog.read(only=listings.select(*FILE_KEYS)), catalog_rows
        )

    def _apply(self, version: OutputVersion) -> DataFrame:
        changes = self.spark.read.parquet(f"{version.path}/changes")
        flagged_changes = changes.withColumn("deleted", F.col("change") == "delete")
        self.catalog.upsert(flagged_changes, tag=f"feed-{version.number}")
        return changes


def update_catalog_incrementally(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_until: datetime | str | None = "2025-05-01",
) -> DataFrame:
    """Update the catalog under ``incremental`` and return its inserts, updates and deletes.

    If no catalog exists, it is first bootstrapped from rows timestamped before ``first_until``.
    A rerun without new input writes nothing and returns no rows.
    """
    sites, states, crawl, lookups = read_tables(spark, data_dir, *BUILD_INPUTS)
    catalog = IncrementalCatalog(
        spark, f"{resolve_output_dir(spark, out_dir)}/incremental"
    )
    if first_until and not catalog.feed.exists():
        cutoff = parse_utc(first_until)
        initial_fetches = crawl.filter(F.col("fetched_at") < cutoff)
        catalog.update(
            sites,
            states,
            initial_fetches,
            lookups.filter(F.col("requested_at") < cutoff),
        )
    return catalog.update(sites, states, crawl, lookups)
