"""Crawl log reports: pages to fetch, change history and gaps in harvest coverage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypost.functions import markup
from waypost.functions.markup import DEFAULT_MARKERS, Markers
from waypost.functions.text import is_blank, count_occurrences
from waypost.functions.times import DAY_SECONDS, add_seconds, utc_month
from waypost.model import FETCH_ORDER, FILE_KEYS
from waypost.operators.keyed import lookup
from waypost.operators.ordered import Ordering, running_total, time_order, with_previous
from waypost.plans import listings, pages
from waypost.workspace import materialize

GONE_STATUSES = (404, 410)


def fetch_queue(
    sites: DataFrame, states: DataFrame, crawl: DataFrame, max_age_seconds: int
) -> DataFrame:
    """Return the listed URLs whose page is missing or stale.

    A page is stale if it is more than ``max_age_seconds`` older than the listing.
    """
    entries = listings.listing_entries(listings.listing_pages(sites, states, crawl))
    listed_urls = (
        listings.with_entry_urls(entries)
        .groupBy("url")
        .agg(F.count("*").alias("entries"), F.max("fetched_at").alias("listed_at"))
    )
    is_stale = add_seconds("page_at", max_age_seconds) < F.col("listed_at")
    reason = F.when(F.col("page_at").isNull(), "missing").when(is_stale, "stale")
    attempts = F.coalesce("fetches", F.lit(0)).alias("attempts")
    return (
        listed_urls.join(pages.count_fetch_attempts(crawl), "url", "left")
        .select(
            "url", reason.alias("reason"), "entries", "listed_at", "page_at", attempts
        )
        .dropna(subset=["reason"])
    )


def unharvested_pages(
    sites: DataFrame, states: DataFrame, crawl: DataFrame
) -> DataFrame:
    """Return pages that have an address but are not linked from any current listing entry."""
    listing_pages, fields = listings.listings_and_fields(sites, states, crawl)
    entries = listings.listing_entries(listing_pages)
    listed_urls = listings.with_entry_urls(entries).select("url").distinct()
    unlisted_pages = fields.filter(~is_blank("address")).join(
        listed_urls, "url", "left_anti"
    )
    return unlisted_pages.select("url", "site_id", "name", "address", "fetched_at")


def listing_changes(sites: DataFrame, states: DataFrame, crawl: DataFrame) -> DataFrame:
    """Return the URLs added or removed between consecutive fetches of each listing."""
    fetches = listings.listing_fetches(crawl)
    snapshots = fetches.select(
        "url", *FETCH_ORDER, listings.distinct_links("html").alias("links")
    )
    ordering = time_order(fetches, ["url"], FETCH_ORDER)
    snapshot_pairs = with_previous(snapshots.distinct(), ordering, ["links"])
    link_diff = F.create_map(
        F.lit("added"),
        F.array_except("links", "previous.links"),
        F.lit("removed"),
        F.array_except("previous.links", "links"),
    )
    changes = snapshot_pairs.select(
        "url", *FETCH_ORDER, F.explode(link_diff).alias("change", "paths")
    )
    site_changes = listings.attach_site_and_state(
        changes.filter(F.size("paths") > 0), sites, states
    )
    return site_changes.withColumn("path", F.explode("paths")).select(
        *FILE_KEYS,
        "fetch_id",
        F.concat("base_url", "path").alias("url"),
        "fetched_at",
        "change",
    )


def attraction_history(crawl: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each URL's name and address.

    Consecutive fetches with the same values form one version with a validity interval.
    """
    ordering = time_order(crawl, ["url"], FETCH_ORDER)
    flagged = _flag_version_starts(crawl, ordering)
    tracked_values = F.struct("name", "address")
    numbered = running_total(flagged, ordering, F.col("starts").cast("int"), "own_no")

    # A fetch that starts a version is also assigned to the previous one, to set its valid_to.
    closes_previous = F.col("starts") & (F.col("own_no") > 1)
    version_numbers = F.sequence(
        F.col("own_no") - closes_previous.cast("int"), "own_no"
    )
    is_own_version = F.col("version_no") == F.col("own_no")
    versions = (
        numbered.withColumn("version_no", F.explode(version_numbers.cast("array<int>")))
        .groupBy("url", "version_no")
        .agg(
            F.any_value(F.when(is_own_version, tracked_values), True).alias("values"),
            F.min(F.when(is_own_version, F.col("fetched_at"))).alias("valid_from"),
            F.min(F.when(~is_own_version, F.col("fetched_at"))).alias("valid_to"),
            F.count_if(is_own_version).alias("fetches"),
        )
    )
    return versions.select(
        "url", "version_no", "values.*", "valid_from", "valid_to", "fetches"
    )


def _flag_version_starts(crawl: DataFrame, ordering: Ordering) -> DataFrame:
    """Return distinct fetches with a name or address, with ``starts`` marking each new version."""
    has_name_or_address = (F.col("name") != "") | (F.col("address") != "")
    fetches = (
        materialize(pages.extract_raw_fields(crawl))
        .filter(has_name_or_address)
        .distinct()
    )
    is_version_start = ~F.col("previous").eqNullSafe(F.struct("name", "address"))
    fetch_pairs = with_previous(fetches, ordering, ["name", "address"])
    return fetch_pairs.select(*fetches.columns, is_version_start.alias("starts"))


def page_staleness(crawl: DataFrame, prior_days: int) -> DataFrame:
    """Estimate each attraction page's change rate and the probability that it is stale.

    Changes are modelled as a Poisson process. A few fetches give a noisy rate, so each page is
    smoothed with a prior of ``prior_days`` at its site's rate, and each site with a prior of one
    change in ``prior_days``. Age is measured from the last fetch, or from the latest 404 or 410
    response if the page is now ``gone``.
    """
    detail_fetches = crawl.filter(~listings.looks_like_listing())
    flagged = _flag_version_starts(
        detail_fetches, time_order(detail_fetches, ["url"], FETCH_ORDER)
    )
    fetch_epoch = F.unix_seconds("fetched_at")
    page_stats = materialize(
        flagged.groupBy("url").agg(
            F.max_by("site_id", F.struct(*FETCH_ORDER)).alias("site_id"),
            (F.count_if("starts") - 1).alias("changes"),
            F.max("fetched_at").alias("last_seen_at"),
            (F.max(fetch_epoch) - F.min(fetch_epoch)).alias("span"),
        )
    )
    prior_seconds = prior_days * DAY_SECONDS
    site_rate = (F.sum("changes") + 1) / (
        F.sum(F.col("span").cast("double")) + prior_seconds
    )
    site_rates = page_stats.groupBy("site_id").agg(site_rate.alias("site_rate"))
    page_rate = (F.col("changes") + prior_seconds * F.col("site_rate")) / (
        F.col("span") + prior_seconds
    )
    as_of = crawl.agg(F.max("fetched_at")).scalar()
    gone_by_url = crawl.filter(F.col("status").isin(*GONE_STATUSES)).groupBy("url")
    with_gone_at = page_stats.join(
        gone_by_url.agg(F.max("fetched_at").alias("gone_at")), "url", "left"
    )
    age_seconds = F.unix_seconds(as_of) - F.unix_seconds(
        F.greatest("last_seen_at", "gone_at")
    )
    return lookup(with_gone_at, site_rates, ["site_id"]).select(
        "url",
        "site_id",
        "changes",
        "last_seen_at",
        (F.col("gone_at") > F.col("last_seen_at")).eqNullSafe(True).alias("gone"),
        (1 / page_rate / DAY_SECONDS).alias("days_per_change"),
        (1 - F.exp(-page_rate * age_seconds)).alias("stale_chance"),
    )


def dead_links(catalog: DataFrame, crawl: DataFrame) -> DataFrame:
    """Return places whose page has returned 404 or 410 since its last successful fetch.

    Other errors are ignored.
    """
    fetch_order = F.struct(*FETCH_ORDER)
    latest_ok = pages.get_latest_fetches(
        crawl.filter(pages.is_http_ok()).select("url", *FETCH_ORDER)
    )
    gone_fetches = crawl.filter(F.col("status").isin(*GONE_STATUSES)).select(
        "url", "status", *FETCH_ORDER
    )
    dead_urls = (
        lookup(
            gone_fetches, latest_ok.select("url", fetch_order.alias("last_ok")), ["url"]
        )
        .filter(F.col("last_ok").isNull() | (fetch_order > F.col("last_ok")))
        .groupBy(F.col("url").alias("link"))
        .agg(
            F.max_by("status", fetch_order).alias("status"),
            F.max("last_ok.fetched_at").alias("last_ok_at"),
            F.min("fetched_at").alias("dead_since"),
        )
    )
    affected_places = lookup(
        catalog.select("place_id", "link"), dead_urls, ["link"], "inner"
    )
    return affected_places.select(
        "place_id", "link", "status", "last_ok_at", "dead_since"
    )


def listing_audit(
    sites: DataFrame,
    states: DataFrame,
    crawl: DataFrame,
    markers: Markers = DEFAULT_MARKERS,
) -> DataFrame:
    """Count items the marker misses and entries without a link or page, per listing page."""
    line = F.col("line")
    is_entry = F.col("entry").isNotNull()
    lenient_pattern = rf"(?i)\Q{''.join(markers.item.split())}\E"
    entry = F.when(
        line.contains(markers.item), markup.extract_listing_entry(line, markers)
    )
    lines = pages.explode_html_lines(listings.listing_pages(sites, states, crawl))
    flags = {
        "entries": is_entry,
        "near_misses": ~is_entry
        & F.regexp_replace(line, "[ \t]+", "").rlike(lenient_pattern),
        "crowded": is_entry & (count_occurrences(line, markers.town_start) > 1),
        "lost_links": is_entry & ~F.col("entry").contains(markers.link_start),
    }
    flagged = (
        listings.with_entry_urls(lines.withColumn("entry", entry), markers)
        .withColumns(flags)
        .select(*FILE_KEYS, "url", *flags)
    )
    return (
        lookup(flagged, pages.get_fetched_urls(crawl), ["url"])
        .groupBy(*FILE_KEYS)
        .agg(
            *(F.count_if(flag).alias(flag) for flag in flags),
            F.count_if(F.col("entries") & F.col("has_page").isNull()).alias(
                "unfetched"
            ),
        )
    )


def markup_drift(crawl: DataFrame, min_fetches: int) -> DataFrame:
    """Count the detail fetches that yielded a name or an address, per site and month.

    A month is flagged as ``drifted`` if either extraction rate is less than half that of the
    site's previous month, and both months have at least ``min_fetches`` fetches.
    """
    extraction_flags = pages.extract_raw_fields(
        crawl.filter(~listings.looks_like_listing())
    ).select(
        "fetch_id",
        "site_id",
        utc_month("fetched_at").alias("month"),
        (F.col("name") != "").alias("named"),
        (F.col("address") != "").alias("addressed"),
    )
    monthly_counts = (
        extraction_flags.distinct()
        .groupBy("site_id", "month")
        .agg(
            F.count("*").alias("fetches"),
            F.count_if("named").alias("named"),
            F.count_if("addressed").alias("addressed"),
        )
    )

    def lag_count(count_col: str) -> Column:
        """Return the previous month's count, as a decimal so that products cannot overflow."""
        site_window = Window.partitionBy("site_id").orderBy("month")
        return F.lag(count_col).over(site_window).cast("decimal(18,0)")

    def has_rate_halved(count_col: str) -> Column:
        return 2 * F.col(count_col) * lag_count("fetches") < lag_count(
            count_col
        ) * F.col("fetches")

    has_enough_fetches = (F.col("fetches") >= min_fetches) & (
        lag_count("fetches") >= min_fetches
    )
    has_drifted = has_enough_fetches & (
        has_rate_halved("named") | has_rate_halved("addressed")
    )
    return monthly_counts.withColumn("drifted", F.coalesce(has_drifted, F.lit(False)))
