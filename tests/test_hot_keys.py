"""Verify that operators stay correct and parallel when one hot key holds a third of the rows."""

import random
import statistics
from itertools import groupby
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import sort_rows, get_query_plan, rows, settings
from tests.samples import make_df
from waypost.model import FILE_KEYS
from waypost.operators import keyed, ordered
from waypost.operators.ordered import Ordering
from waypost.plans import answers, places
from waypost.session import DEFAULT_SPARK_CONF, is_skew_join_enabled

NUM_ROWS = 300_000

# Cluster thresholds scaled down to the test data, with automatic broadcast joins disabled.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


def skewed(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5_000)
    return spark.range(NUM_ROWS, numPartitions=16).withColumn("key", key)


def largest_task_share(df):
    """Return the fraction of rows produced by the largest task in the final stage."""
    tasks_df = df.select(
        F.spark_partition_id().alias("task"), F.xxhash64("*").alias("content")
    )
    row_counts = [
        row[1]
        for row in tasks_df.groupBy("task")
        .agg(F.count("*"), F.max("content"))
        .collect()
    ]
    assert sum(row_counts) == NUM_ROWS
    return max(row_counts) / NUM_ROWS


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_resolve_records_spreads_hot_address_across_tasks(spark, adaptive):
    address = F.col("key").cast("string").alias("address")
    id_hash = F.md5(F.col("id").cast("string"))
    records_df = skewed(spark).select(
        address, id_hash.alias("url"), id_hash.alias("name")
    )
    responses_df = skewed(spark).select(
        address,
        F.col("id").alias("lookup_id"),
        F.timestamp_seconds("id").alias("requested_at"),
        F.lit("[]").alias("response"),
    )
    geocodes_df = answers.current_answers(responses_df)
    with settings(spark, SMALL_CLUSTER_CONF | {"spark.sql.adaptive.enabled": adaptive}):
        assert (
            largest_task_share(records_df.join(geocodes_df, "address", "left")) > 0.33
        )
        assert largest_task_share(places.resolve_records(records_df, geocodes_df)) < 0.1


def test_skew_join_with_many_partitions_requires_accurate_block_sizes():
    conf = DEFAULT_SPARK_CONF | {"spark.sql.shuffle.partitions": "20000"}
    assert is_skew_join_enabled(SimpleNamespace(conf=conf))
    del conf["spark.shuffle.accurateBlockSkewedFactor"]
    assert not is_skew_join_enabled(SimpleNamespace(conf=conf))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, how):
    keys = ["hot"] * 40 + ["twice", "unknown", None]
    left_df = make_df(
        spark, "key string, number int", [(key, n // 2) for n, key in enumerate(keys)]
    )
    right_rows = [("hot", 1), ("twice", 2), ("twice", 3), ("unused", 4), (None, 5)]
    right_df = make_df(spark, "key string, value int", right_rows)
    with settings(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        assert rows(keyed.lookup(left_df, right_df, ["key"], how)) == rows(
            left_df.join(right_df, "key", how)
        )


def test_int_and_bigint_join_keys_match(spark):
    int_df = make_df(spark, "id int", [(1,), (7,)])
    bigint_df = spark.range(3)
    assert rows(keyed.lookup(int_df, bigint_df, ["id"], "inner")) == [(1,)]
    assert rows(keyed.prefilter(int_df, bigint_df)) == [(1,)]


def test_row_numbering_spreads_hot_file_across_tasks(spark):
    lines_df = (
        skewed(spark).toDF("line_no", "site_id").withColumn("state_code", F.lit("AL"))
    )
    numbered_df = ordered.with_row_number(
        lines_df, ordered.line_order(FILE_KEYS), "rank"
    )
    with settings(spark, SMALL_CLUSTER_CONF):
        assert largest_task_share(numbered_df) < 0.1


@pytest.mark.parametrize("seconds_apart", [10, 0])
def test_splits_only_hot_keys_into_blocks_even_with_equal_timestamps(
    spark, seconds_apart
):
    events_df = skewed(spark).withColumn(
        "at", F.timestamp_seconds(F.col("id") * seconds_apart)
    )
    ordering = ordered.time_order(events_df, ["key"], ["at", "id"])
    assert rows(events_df.filter(ordering.divided).select("key").distinct()) == [(0,)]
    lagged_df = ordered.with_previous(events_df, ordering, ["id"])
    expected_df = events_df.select(
        "id", F.lag("id").over(Window.partitionBy("key").orderBy("id"))
    )
    assert lagged_df.select("id", "previous.id").exceptAll(expected_df).isEmpty()
    with settings(spark, SMALL_CLUSTER_CONF):
        assert largest_task_share(lagged_df) < 0.1


def test_salted_join_spreads_many_to_many_hot_key_across_tasks(spark):
    probes_df = spark.range(100).select(
        F.col("id").alias("probe"), F.lit("hot").alias("key")
    )
    members_df = make_df(
        spark, "member int, key string", [(n, "hot") for n in range(NUM_ROWS // 100)]
    )
    joined_df = keyed.salted_join(probes_df, members_df, ["key"], part_rows=10)
    assert joined_df.distinct().count() == NUM_ROWS
    with settings(spark, SMALL_CLUSTER_CONF):
        assert largest_task_share(joined_df) < 0.1


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_df = keyed.top_n_per_key(skewed(spark), ["key"], [F.desc("id")], 2, "rank")
    assert "row_number(), 2, Partial" in get_query_plan(top_df)
    assert rows(top_df.filter("key = 0"), "rank", "id") == [
        (1, NUM_ROWS - 3),
        (2, NUM_ROWS - 6),
    ]


@pytest.mark.parametrize("block_size", [1, 7, 1_000])
def test_window_results_are_independent_of_block_size(spark, block_size):
    rng = random.Random(block_size)
    data = [
        (
            rng.choice("aab"),
            position,
            rng.randint(-2, 5),
            rng.choice([None] * 3 + [position]),
        )
        for position in rng.sample(range(-100, 200), 150)
    ]
    expected = []
    for _, group in groupby(sorted(data), lambda row: row[0]):
        total, last_value, prev_position = 0, None, None
        for _, position, amount, value in group:
            total = total + amount
            last_value = last_value if value is None else value
            expected.append((position, total, last_value, prev_position))
            prev_position = position

    source_df = make_df(spark, "key string, position int, amount int, value int", data)
    ordering = Ordering(
        ["key"], ["position"], F.floor(F.col("position") / block_size), F.lit(True)
    )
    result_df = (
        source_df.transform(ordered.running_total, ordering, F.col("amount"), "total")
        .transform(ordered.last_seen, ordering, {"seen": F.col("value")})
        .transform(ordered.with_previous, ordering, ["position"])
    )
    assert rows(
        result_df, "position", "total", "seen", "previous.position"
    ) == sort_rows(expected)


def test_median_points_returns_exact_lower_median(spark):
    rng = random.Random(0)
    groups = {
        size: [
            (rng.choice([1.5, rng.uniform(-1, 2)]), rng.gauss(0, 0.01))
            for _ in range(size)
        ]
        for size in (1, 2, 3, 4, 101, 500)
    }
    data = [(size, *point) for size, points in groups.items() for point in points]
    medians_df = ordered.median_points(
        make_df(spark, "key int, lat double, lng double", data), ["key"]
    )
    assert rows(medians_df) == [
        (size, size, *map(statistics.median_low, zip(*points)))
        for size, points in groups.items()
    ]
