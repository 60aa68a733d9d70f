"""Single-pass estimates from compact summaries, for planning crawls and geocoder budgets."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waypost.functions.text import is_non_empty
from waypost.functions.times import utc_month
from waypost.operators.keyed import rollup
from waypost.plans.listings import looks_like_listing
from waypost.plans.pages import is_http_ok

# 2**14 registers give a standard error of 0.8% at 8 KB per sketch.
_HLL_PRECISION = 14
_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
# Per-task sketches are merged in this many groups first, so that no task has to merge them all.
_NUM_MERGE_GROUPS = 256


def demand_sketches(records: DataFrame) -> DataFrame:
    """Count records with an address and build an HLL sketch of addresses, per state and month."""
    return (
        records.filter(is_non_empty("address"))
        .groupBy("state_code", utc_month("harvested_at").alias("month"))
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_agg("address", _HLL_PRECISION).alias("sketch"),
        )
    )


def demand_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct addresses by month, state and overall from unioned `demand_sketches`."""
    aggregations = {
        "records": F.sum("records"),
        "addresses": F.hll_sketch_estimate(F.hll_union_agg("sketch")),
    }
    return rollup(sketches, {"state": "state_code", "month": "month"}, aggregations)


def frequent_addresses(lookups: DataFrame, min_share: float) -> DataFrame:
    """Find addresses with at least ``min_share`` of all calls, using a frequent-items sketch.

    For any input, the count error is less than a tenth of ``min_share`` of all calls. The threshold
    is lowered by that margin, so there are no false negatives. Only sketches are shuffled.
    """
    threshold = 0.9 * min_share
    # A sketch that tracks m items has a count error below 3 / m of all rows.
    max_items_tracked = F.lit(math.ceil(3 / (min_share - threshold)))
    merge_group = (F.spark_partition_id() % _NUM_MERGE_GROUPS).alias("group")
    partial_sketches = (
        lookups.select("address", merge_group)
        .groupBy("group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("address"), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    # Group by a constant so that an empty log produces no rows instead of an unusable sketch.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("rows").alias("total_calls"),
    )
    top_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / threshold))
    )
    estimated_counts = merged_sketch.select(
        F.inline(top_items).alias("address", "calls"), "total_calls"
    )
    return estimated_counts.filter(F.col("calls") >= threshold * F.col("total_calls"))


def page_size_quantiles(crawl: DataFrame) -> DataFrame:
    """Compute the fetch count, maximum size and size quantiles per page kind and month.

    Quantiles come from a histogram of exact sizes, which merges in parallel, whereas per-task
    quantile sketches would all be merged by a single task. The histogram stays small: a million
    distinct sizes would require 500 GB of pages.
    """
    kind = F.when(looks_like_listing(), "listing").otherwise("detail").alias("kind")
    size = F.coalesce(F.octet_length("html"), F.lit(0)).cast("bigint").alias("size")
    histogram = (
        crawl.filter(is_http_ok())
        .groupBy(kind, utc_month("fetched_at").alias("month"), size)
        .count()
    )
    window = Window.partitionBy("kind", "month")
    cumulative_share = F.sum("count").over(window.orderBy("size")) / F.sum(
        "count"
    ).over(window)
    quantile_aggs = (
        F.min(F.when(F.col("share") >= quantile, F.col("size"))).alias(name)
        for name, quantile in _QUANTILES.items()
    )
    return (
        histogram.withColumn("share", cumulative_share)
        .groupBy("kind", "month")
        .agg(
            F.sum("count").alias("fetches"),
            F.max("size").alias("max_bytes"),
            *quantile_aggs
        )
    )
