"""Arrival order, batch boundaries, stops and restarts change no stream's result."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_definition, rows
from tests.samples import (
    at,
    make_candidate,
    append_table_files,
    detail,
    response,
    write_tables,
)
from waypost.jobs.cleanup import dedupe_detail_records
from waypost.sources.editions import read_published
from waypost.streaming import crawl, geocoding
from waypost.streaming.runner import StreamJob

# Each job, the tables that it streams, and the last table that a batch writes.
STREAMS = [
    (crawl.stream_page_records, ["crawl_pages"], "records"),
    (crawl.stream_new_attractions, ["crawl_pages"], "register"),
    (crawl.stream_crawl_runs, ["crawl_pages"], "seen"),
    (geocoding.stream_resolve_lines, ["detail_lines"], "rejects"),
    (geocoding.stream_live_catalog, ["detail_records", "geocode_responses"], "catalog"),
    (geocoding.stream_geocoder_health, ["geocode_responses"], "seen"),
]


@pytest.mark.parametrize(("job", "streamed", "last_table"), STREAMS)
def test_shuffled_deliveries_and_a_stop_within_a_batch(
    spark, tmp_path, out_dir, stop_before_commit, job, streamed, last_table
):
    tables = generate_edge_case_tables(seed=2)
    arriving = {name: tables.pop(name) for name in streamed}
    for arrivals in arriving.values():
        random.Random(0).shuffle(arrivals)
    data_dir = append_table_files(tmp_path / "data", **tables)

    def deliver_quarters(*quarters):
        for quarter in quarters:
            append_table_files(
                data_dir,
                **{name: all_rows[quarter::4] for name, all_rows in arriving.items()},
            )

    deliver_quarters(0, 1)
    stop_before_commit(
        f"/{last_table}/.*batch-1", job, spark, data_dir, out_dir, files_per_batch=1
    )
    deliver_quarters(2, 3)
    for _ in range(2):
        result = job(spark, data_dir, out_dir, files_per_batch=1)
        assert_matches_definition(result, data_dir, job.__name__)


def test_a_single_file_arrives_in_several_batches_with_skew_handling_on(
    spark, data_root, out_dir
):
    job = StreamJob(spark, out_dir, "probe")
    batches = []

    def handle(batch, tag):
        adaptive = batch.sparkSession.conf.get("spark.sql.adaptive.enabled")
        batches.append((tag, batch.count(), adaptive))

    job.run(job.source(f"{data_root}/sf0.001", "crawl_pages"), handle)
    assert [tag for tag, *_ in batches] == ["batch-0", "batch-1", "batch-2"]
    assert all(count > 0 and adaptive == "true" for _, count, adaptive in batches)


def streamed_line_numbers(spark, data_dir, out_dir):
    job, seen = StreamJob(spark, out_dir, "probe"), []
    job.run(
        job.source(data_dir, "detail_records"),
        lambda batch, _: seen.extend(batch.collect()),
    )
    return sorted(record.line_no for record in seen)


def test_a_restart_takes_in_what_a_single_file_has_gained(spark, tmp_path, out_dir):
    records = [(1, "AL", number, "u", "Egg", None, at()) for number in range(5)]
    for count, gained in [(2, [0, 1]), (5, [2, 3, 4]), (5, [])]:
        data_dir = write_tables(tmp_path / "in", detail_records=records[:count])
        assert streamed_line_numbers(spark, data_dir, out_dir) == gained


def test_a_stream_sees_a_replaced_table_as_batch_jobs_do(spark, tmp_path, out_dir):
    records = [(1, "AL", number, "u", "Egg", None, at()) for number in range(4)]
    data_dir = append_table_files(tmp_path / "in", detail_records=records[:2])
    dedupe_detail_records(spark, data_dir, data_dir)
    for record, gained in [(records[2], [1, 2]), (records[3], [3])]:
        append_table_files(data_dir, detail_records=[record])
        assert streamed_line_numbers(spark, data_dir, out_dir) == gained


def test_a_late_download_unites_two_runs(spark, tmp_path, out_dir):
    def runs_after(*minutes):
        status = {0: 200, 30: 404, 60: 200}
        fetches = [(m, 1, f"u{m}", at(minutes=m), status[m], None, "") for m in minutes]
        data_dir = append_table_files(tmp_path / "in", crawl_pages=fetches)
        runs = crawl.stream_crawl_runs(spark, data_dir, out_dir)
        return rows(runs, "last_url", "fetches", "failures")

    assert runs_after(0, 60) == [("u0", 1, 0), ("u60", 1, 0)]
    assert runs_after(30, 30, 60) == [("u60", 3, 1)]


def test_later_answers_complete_and_withdraw_a_stored_place(spark, tmp_path, out_dir):
    data_dir = append_table_files(
        tmp_path / "in", detail_records=[(1, "AL", 1, "u", "Egg", "a", at())]
    )

    def outcome_after(*calls):
        append_table_files(data_dir, geocode_responses=calls)
        return rows(
            geocoding.stream_live_catalog(spark, data_dir, out_dir), "outcome", "lat"
        )

    assert outcome_after() == [("not_found", None)]
    assert outcome_after((2, "a", at(2), response(make_candidate()))) == [
        ("place", 32.5)
    ]
    assert outcome_after((1, "a", at(1), "[]"), (3, "a", at(3), None)) == [
        ("place", 32.5)
    ]
    assert outcome_after((4, "a", at(4), "[]")) == [("not_found", None)]


def test_a_repeated_answer_rewrites_no_row_but_a_restored_one_does(
    spark, tmp_path, out_dir
):
    data_dir = append_table_files(
        tmp_path / "in", detail_records=[(1, "AL", 1, "u", "Egg", "a", at())]
    )

    def rewritten_after(day, lat):
        append_table_files(
            data_dir,
            geocode_responses=[(day, "a", at(day), response(make_candidate(lat)))],
        )
        assert rows(geocoding.stream_live_catalog(spark, data_dir, out_dir), "lat") == [
            (lat,)
        ]
        return read_published(spark, out_dir, "live_catalog/catalog").count()

    latitudes = [31.0, 31.0, 32.0, 31.0]
    assert [rewritten_after(*call) for call in enumerate(latitudes)] == [1, 0, 1, 1]


def test_a_polling_stream_takes_in_new_files_until_it_is_stopped(
    spark, tmp_path, out_dir
):
    def download(day, name):
        fetch = (day, 1, "u", at(day), 200, None, detail(name, "1 Main St"))
        return append_table_files(tmp_path / "in", crawl_pages=[fetch])

    data_dir = download(1, "Egg")
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            crawl.stream_page_records, spark, data_dir, out_dir, poll_seconds=1
        )
        while not spark.streams.active and not running.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            download(2, "Giant Egg")
            while sum(batch.numInputRows for batch in query.recentProgress) < 2:
                query.processAllAvailable()
            assert not running.done()
        finally:
            query.stop()
    assert rows(running.result(), "url", "name") == [("u", "Giant Egg")]
