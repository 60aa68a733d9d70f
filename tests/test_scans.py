"""Tests that scans and shuffles of the crawl and geocoder logs are kept to a minimum."""

import re

from tests.compare import get_query_plan, settings
from waypost.jobs.crawl_reports import dead_links
from waypost.operators.keyed import BROADCAST_KEYS_SETTING, prefilter
from waypost.plans.catalog import catalog_outcomes
from waypost.sources.tables import BUILD_INPUTS, read_tables


def get_crawl_scans(df):
    """Execute ``df`` and return the ``crawl_pages`` file scans in its final physical plan."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        df.collect()
        final_plan = get_query_plan(df).split("== Initial Plan ==")[0]
    return re.findall(r"FileScan parquet .*crawl_pages.*", final_plan)


def test_build_scans_crawl_log_once_with_status_filter_pushdown(spark, data_root):
    inputs = read_tables(spark, f"{data_root}/sf0.001", *BUILD_INPUTS)
    (scan,) = get_crawl_scans(catalog_outcomes(*inputs))
    assert "EqualTo(status,200)" in scan


def test_status_report_prunes_html_column(spark, data_root):
    scans = get_crawl_scans(dead_links(spark, f"{data_root}/sf0.01"))
    assert scans
    assert not any("html" in scan for scan in scans)


def test_prefilter_broadcasts_keys_only_within_threshold(spark):
    log_df, keys_df = spark.range(100), spark.range(3)
    with settings(spark, {BROADCAST_KEYS_SETTING: "3"}):
        filtered_df = prefilter(log_df, keys_df)
        assert filtered_df.count() == 3
        assert "hashpartitioning" not in get_query_plan(filtered_df)
    with settings(spark, {BROADCAST_KEYS_SETTING: "2"}):
        assert prefilter(log_df, keys_df) is log_df
