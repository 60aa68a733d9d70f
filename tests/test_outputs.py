"""Tests for input validation, the checkpoint directory, and atomic output commits."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.compare import rows, settings
from tests.samples import make_df
from waypost.sources import editions
from waypost.sources.buckets import BUCKET_ROWS_SETTING
from waypost.sources.editions import (
    VersionedOutput,
    get_job_output,
    publish,
    read_published,
)
from waypost.sources.tables import SchemaError, read_table, get_table_path
from waypost.sources.upsert_table import UpsertTable, newest
from waypost.storage import StoragePath, MissingInputError
from waypost.workspace import (
    ScratchSpace,
    materialize,
    run_concurrently,
    get_checkpoint_dir,
)


def test_read_table_validates_declared_schema(spark, tmp_path):
    def write_and_read(data_dir, *columns):
        spark.range(1).selectExpr(*columns).write.parquet(
            get_table_path(data_dir, "guide_sites")
        )
        return read_table(spark, data_dir, "guide_sites")

    with pytest.raises(MissingInputError, match="guide_sites"):
        read_table(spark, str(tmp_path), "guide_sites")
    with pytest.raises(SchemaError, match="needs base_url:string"):
        write_and_read(f"{tmp_path}/short", "id AS site_id")
    with pytest.raises(SchemaError, match="needs site_id:bigint"):
        write_and_read(f"{tmp_path}/typed", "'1' AS site_id", "'u' AS base_url")
    coerced_df = write_and_read(
        f"{tmp_path}/wide", "'u' AS base_url", "1 AS site_id", "2 AS extra"
    )
    assert coerced_df.dtypes == [("site_id", "bigint"), ("base_url", "string")]


def test_timestamp_ntz_is_read_as_utc(spark, tmp_path):
    columns = ["id AS lookup_id", "'a' AS address", "'[]' AS response"]
    ntz_df = spark.range(1).selectExpr(
        *columns, "timestamp_ntz'1970-01-01 00:01' AS requested_at"
    )
    ntz_df.write.parquet(get_table_path(str(tmp_path), "geocode_responses"))
    with settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        lookups_df = read_table(spark, str(tmp_path), "geocode_responses")
        assert rows(lookups_df, F.unix_seconds("requested_at")) == [(60,)]


def make_stub_session(master, conf):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode():
    configured_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session("yarn", {}))
    local_session = make_stub_session("local[2]", {})
    assert get_checkpoint_dir(local_session) == get_checkpoint_dir(local_session)


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_run_concurrently_returns_results_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)


def test_interrupted_write_preserves_previous_version(
    spark, out_dir, stop_before_commit
):
    with pytest.raises(MissingInputError):
        read_published(spark, out_dir, "numbers")
    first_df = publish(spark.range(2), out_dir, "numbers")
    stop_before_commit("numbers", publish, spark.range(9), out_dir, "numbers")
    assert rows(read_published(spark, out_dir, "numbers")) == [(0,), (1,)]

    publish(first_df.filter("id > 0"), out_dir, "numbers")
    assert rows(read_published(spark, out_dir, "numbers")) == [(1,)]
    superseded = get_job_output(spark, out_dir, "numbers").superseded()
    assert [Path(path).name for path in superseded] == [
        "edition=00000001",
        "edition=00000002",
    ]


def test_upserts_deletes_and_tags_survive_compaction(spark, out_dir):
    schema = "key string, version int, deleted boolean"
    table = UpsertTable(
        spark, out_dir, schema, newest(["key"], ["version"]), compact_after=2
    )
    assert table.read().isEmpty()
    batches = [
        ("one", [("a", 2, False), ("b", 1, False), ("c", 1, False)]),
        ("two", [("a", 1, False), ("b", 2, False)]),
        ("three", [("c", 1, True), ("d", 1, False)]),
        ("one", [("ignored", 1, False)]),
    ]
    for tag, batch in batches:
        table.upsert(make_df(spark, schema, batch), tag)
    assert rows(table.read(), "key", "version") == [("a", 2), ("b", 2), ("d", 1)]
    assert len(table.editions.live()) == 2
    keys_df = spark.range(2).select(F.lit("b").alias("key"))
    assert rows(table.read(only=keys_df), "key", "version") == [("b", 2)]


def test_key_lookup_prunes_buckets_of_compacted_table(spark, out_dir):
    table = UpsertTable(
        spark, out_dir, "id bigint, v int", newest(["id"]), 2, bucket_by=["id"]
    )
    with settings(spark, {BUCKET_ROWS_SETTING: "50"}):
        for version, count in enumerate([1_000, 5, 1]):
            table.upsert(spark.range(count).withColumn("v", F.lit(version)))
    keys_df = spark.range(0, 9, 4)
    assert rows(table.read(only=keys_df)) == [(0, 2), (4, 1), (8, 0)]
    assert table.versions(near=keys_df).count() < 150 < 1_000 == table.read().count()


@pytest.mark.parametrize("bucket_by", [[], ["id"]])
def test_compaction_skips_large_snapshot_until_upserts_exceed_its_size(
    spark, out_dir, bucket_by
):
    schema = "id bigint, v int, deleted boolean"
    table = UpsertTable(spark, out_dir, schema, newest(["id"]), 2, bucket_by)

    def upsert_range(start, end, value, deleted=False):
        ids_df = spark.range(start, end, numPartitions=1)
        table.upsert(ids_df.withColumns({"v": F.lit(value), "deleted": F.lit(deleted)}))

    upsert_range(0, 50, 0)
    upsert_range(1, 2, 1)
    upsert_range(2, 3, 2, deleted=True)
    snapshot = table.editions.live()[0]
    upsert_range(3, 100, 3)
    assert [version.number for version in table.editions.live()] == [
        snapshot.number,
        5,
        6,
    ]
    assert [int(path[-8:]) for path in table.editions.superseded()] == [1, 2, 4]
    assert rows(table.read(only=spark.range(4)), "id", "v") == [(0, 0), (1, 1), (3, 3)]

    upsert_range(0, 1, 4)
    assert snapshot.path in table.editions.superseded()
    assert rows(table.read(), "id", "v") == [
        (0, 4),
        (1, 1),
        *((n, 3) for n in range(3, 100)),
    ]
    assert table.versions().filter("deleted").isEmpty()


def test_failure_between_compaction_and_upsert_does_not_double_count(
    spark, out_dir, stop_before_commit
):
    def sum_counts(counts_df):
        return counts_df.groupBy("id").agg(F.sum("n").alias("n"))

    def make_ones_df(count):
        return spark.range(count, numPartitions=1).withColumn(
            "n", F.lit(1).cast("bigint")
        )

    table = UpsertTable(
        spark, out_dir, "id bigint, n bigint", sum_counts, compact_after=2
    )
    for count in (20, 1, 1):
        table.upsert(make_ones_df(count))
    stop_before_commit("last", table.upsert, make_ones_df(2), "last")
    assert rows(table.read().filter("id < 2")) == [(0, 3), (1, 1)]
    table.upsert(make_ones_df(2), "last")
    assert rows(table.read().filter("id < 3")) == [(0, 4), (1, 2), (2, 1)]


def test_commit_marker_listing_does_not_grow_with_history(spark, out_dir, monkeypatch):
    monkeypatch.setattr(editions, "_MARKERS_PER_PAGE", 4)
    output = VersionedOutput(spark, out_dir)
    listed_names = []
    list_names = StoragePath.names
    for number in range(1, 43):
        with output.writing(
            editions.INCREMENTAL if number % 10 else editions.FULL_SNAPSHOT,
            f"batch-{number}",
        ):
            pass
    assert [
        version.number for version in VersionedOutput(spark, out_dir).finished()
    ] == [*range(1, 43)]
    monkeypatch.setattr(
        StoragePath,
        "names",
        lambda *args: listed_names.extend(list_names(*args)) or list_names(*args),
    )
    assert [version.number for version in output.live()] == [40, 41, 42]
    assert output.tagged("batch-41") and not output.tagged("batch-43")
    assert len(set(listed_names)) <= 8


def test_scratch_space_deletes_replaced_data_and_cleans_up_on_exit(spark):
    with ScratchSpace() as scratch:
        first_df = scratch.store(spark.range(3))
        paths = [
            first_df.inputFiles()[0],
            scratch.replace(first_df, first_df.limit(1)).inputFiles()[0],
        ]
        assert [StoragePath(spark, path).exists() for path in paths] == [False, True]
    assert not StoragePath(spark, paths[1]).exists()
