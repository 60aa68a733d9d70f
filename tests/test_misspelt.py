"""Tests for fuzzy matching of misspelt addresses. All addresses and misspellings are synthetic."""

from tests.compare import rows, settings
from tests.samples import at, make_df, table
from tests.work import get_executed_plan_nodes
from waypost.plans.matching import fuzzy_matches, unasked_addresses

POINTS_SCHEMA = "address string, lookup_id bigint, requested_at timestamp"


def add_location_columns(addresses_df):
    area_exprs = (f"'Elm' as {name}" for name in ("town", "county", "state"))
    return addresses_df.selectExpr(
        "*", "double(lookup_id) as lat", "0d as lng", *area_exprs
    )


def test_addresses_with_rare_numbers_are_not_exploded_before_shuffle(spark):
    num_addresses = 2_000
    geocoded_df = spark.range(num_addresses).selectExpr(
        "id || ' Main St' as address",
        "id as lookup_id",
        "timestamp(id) as requested_at",
    )
    unqueried_df = spark.range(0, num_addresses, 20).selectExpr(
        "id || ' Mian St' as address", "id || ' mian st' as key"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        nodes = get_executed_plan_nodes(
            lambda: fuzzy_matches(unqueried_df, add_location_columns(geocoded_df), 2)
        )
    assert (
        sum(node.rows for node in nodes if node.name == "Exchange") < 4 * num_addresses
    )


def test_ranks_matches_by_edit_distance_then_recency_with_nulls_and_duplicates(spark):
    geocoded_rows = [
        ("1 Main St", 1, at(1)),
        *[("1 MAIN ST.", 2, at(2))] * 2,
        ("1 main st", 3, None),
        ("1 Maine St", 4, at(3)),
        ("Oak Rd", 5, at(1)),
        ("", 6, at(1)),
        (None, 7, at(1)),
    ]
    addresses = [
        "1 Man St",
        "1 Man St",
        "2 Main St",
        "Oak Rd",
        "oak rd",
        "x",
        "?",
        "",
        None,
    ]
    records = [
        (1, "AL", i, "u", "n", address, at()) for i, address in enumerate(addresses)
    ]
    geocoded_df = add_location_columns(make_df(spark, POINTS_SCHEMA, geocoded_rows))
    unqueried_df = unasked_addresses(
        table(spark, "detail_records", records), geocoded_df
    )
    assert rows(fuzzy_matches(unqueried_df, geocoded_df, 2).drop("lng")) == [
        ("1 Man St", "1 MAIN ST.", 1, 2.0),
        ("oak rd", "Oak Rd", 0, 5.0),
        ("x", "", 1, 6.0),
    ]
