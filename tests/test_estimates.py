"""Verify that approximate aggregates stay within their stated error bounds of the exact values."""

import math

import pytest
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables
from tests.compare import run_duckdb_query, rows
from tests.samples import write_tables
from waypost.jobs import estimates as jobs
from waypost.plans import estimates
from waypost.sources.editions import read_published

MONTH_SQL = "date_trunc('month', timezone('UTC', {}))::DATE AS month"


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, spark, data_root, tmp_path_factory):
    if request.param == "sample":
        return f"{data_root}/sf0.1"
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=3)
    )


def test_approx_distinct_addresses_within_error_bounds(spark, data_dir, out_dir):
    exact = run_duckdb_query(
        data_dir,
        f"""SELECT state_code, {MONTH_SQL.format("harvested_at")}, count(*), count(DISTINCT address)
        FROM detail_records WHERE address <> '' GROUP BY ROLLUP (state_code, month)""",
    )
    counts = {
        (state, month): rest
        for state, month, *rest in map(dict.values, exact.to_pylist())
    }
    estimated = jobs.approx_geocoder_demand(spark, data_dir, out_dir).collect()
    assert len(estimated) == len(counts)
    for level, state, month, record_count, address_count in estimated:
        assert level == ("month" if month else "all" if state is None else "state")
        assert record_count == counts[state, month][0]
        assert address_count == pytest.approx(counts[state, month][1], rel=0.03, abs=1)

    sketches_df = read_published(spark, out_dir, "demand_sketches")
    merged_total = (
        estimates.demand_estimates(sketches_df.union(sketches_df))
        .filter("level = 'all'")
        .first()
    )
    assert merged_total.addresses == pytest.approx(counts[None, None][1], rel=0.03)


def assert_frequency_bounds(estimated, exact):
    total = sum(exact.values())
    assert {a for a, calls in exact.items() if calls >= 0.0005 * total} <= {
        r[0] for r in estimated
    }
    for address, calls, total_calls in estimated:
        assert total_calls == total
        assert exact[address] >= 0.0004 * total
        assert abs(calls - exact[address]) <= 0.00005 * total


def test_frequent_addresses_within_error_bounds(spark, data_dir):
    exact = run_duckdb_query(
        data_dir, "SELECT address, count(*) FROM geocode_responses GROUP BY address"
    )
    estimated = rows(jobs.approx_repeated_lookups(spark, data_dir))
    assert_frequency_bounds(estimated, dict(map(dict.values, exact.to_pylist())))


def test_frequent_addresses_when_cardinality_exceeds_sketch_capacity(spark):
    # 10% of the calls go to addresses with 1, 3, 5, ... calls, on both sides of the threshold.
    call_id = F.col("id")
    address_id = F.when(call_id % 10 == 0, -F.floor(F.sqrt(call_id / 10))).otherwise(
        call_id
    )
    lookups_df = spark.range(1_000_000, numPartitions=4).select(
        address_id.cast("string").alias("address")
    )
    exact = lookups_df.groupBy("address").count().toArrow()
    estimated = rows(estimates.frequent_addresses(lookups_df, 0.0005))
    assert len(estimated) > 50
    assert_frequency_bounds(estimated, dict(zip(*exact.to_pydict().values())))


def test_page_size_quantiles_within_error_bounds(spark, data_dir):
    exact = run_duckdb_query(
        data_dir,
        f"""SELECT if(ends_with(url, '/all'), 'listing', 'detail'), {MONTH_SQL.format("fetched_at")},
            list_sort(list(coalesce(strlen(html), 0)))
        FROM crawl_pages WHERE status = 200 GROUP BY ALL""",
    )
    groups = {
        (kind, month): sizes
        for kind, month, sizes in map(dict.values, exact.to_pylist())
    }
    estimated = jobs.approx_page_size_quantiles(spark, data_dir).collect()
    assert len(estimated) == len(groups)
    for kind, month, fetch_count, max_bytes, *quantiles in estimated:
        sizes = groups[kind, month]
        assert (fetch_count, max_bytes) == (len(sizes), sizes[-1])
        for probability, size in zip((0.01, 0.5, 0.99), quantiles, strict=True):
            min_index = max(math.floor((probability - 0.002) * fetch_count) - 1, 0)
            assert (
                size
                in sizes[min_index : math.ceil((probability + 0.002) * fetch_count) + 1]
            )
