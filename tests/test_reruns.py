"""Tests for batch job outputs, idempotency on rerun and recovery after a failure."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import assert_matches_definition, get_query_plan, rows
from tests.samples import (
    BASE_URL,
    at,
    make_candidate,
    append_table_files,
    detail,
    listing,
    place,
    response,
    write_tables,
)
from waypost.jobs import build, cleanup, geocoding, geography, harvest, publishing
from waypost.jobs.incremental import IncrementalCatalog, update_catalog_incrementally
from waypost.sources.editions import get_job_output, read_published
from waypost.sources.place_csv import read_place_csv
from waypost.sources.tables import read_table
from waypost.storage import ChangedInputError, MissingInputError

EGG, TIN, LOST = (f"{BASE_URL}/{name}" for name in ("egg", "tin", "lost"))
HARVESTED_LINES = [
    f'"{EGG}"|"The "Egg""|" 1 Main St"',
    f'"{TIN}"|"Tin|Man"|"2 Oak Rd"',
    f'"{LOST}"|""|""',
]


def make_fetch_row(fetch_id, url, day, html):
    return (fetch_id, 1, url, at(day), 200, None, html)


@pytest.fixture
def data_dir(spark, tmp_path):
    return append_table_files(
        tmp_path / "data",
        state_codes=[("AL", 1, "Alabama"), ("AK", 2, "Alaska"), ("TX", 3, "Texas")],
        guide_sites=[(1, BASE_URL)],
        crawl_pages=[
            make_fetch_row(
                1, f"{BASE_URL}/location/al/all", 1, listing("/egg", "/tin", "/lost")
            ),
            make_fetch_row(2, f"{BASE_URL}/location/ak/all", 150, listing()),
            make_fetch_row(3, EGG, 1, detail('The "Egg"', " 1  Main St")),
            make_fetch_row(4, TIN, 1, detail("Tin|Man", "2 Oak Rd")),
        ],
        geocode_responses=[
            (1, "1 Main St", at(2), response(make_candidate())),
            (2, "2 Oak Rd", at(160), response(make_candidate(lat=33.0))),
        ],
        saved_listings=[(1, code, 7, '<a href="/egg">Egg') for code in ("AK", "TX")],
        detail_lines=[
            (1, "AK", 4, f"{EGG}::Egg::1 Main St"),
            (1, "TX", 9, "u|n|2 Oak Rd"),
        ],
        detail_records=[
            (1, "AL", line_no, url, f"Egg {line_no}", "1 Main St", at(line_no))
            for line_no, url in enumerate([EGG, EGG, None, TIN], 1)
        ],
        catalog_places=[
            place(1, link=EGG),
            place(2, link=LOST, county=None, name="Stop 1"),
            place(3, link="", state_code="TX"),
        ],
    )


def texts(store):
    return [row[3] for row in rows(store.read())]


@pytest.mark.parametrize("layout", ["packed", "plain"])
def test_harvest_rerun_overwrites_listings_and_appends_details(
    spark, data_dir, out_dir, layout
):
    for _ in range(2):
        harvest.harvest_attractions(spark, data_dir, out_dir, layout)
    assert len(texts(harvest.open_listing_store(spark, out_dir))) == 3
    assert texts(harvest.open_detail_store(spark, out_dir)) == HARVESTED_LINES * 2


def test_stages_run_individually_on_shared_files(spark, data_dir, out_dir):
    harvest.extract_listings(spark, data_dir, out_dir)
    harvest.extract_details(
        spark, data_dir, out_dir, listings_path=f"{out_dir}/listings"
    )
    cleanup.clean_detail_files(
        spark, data_dir, out_dir, lines_path=f"{out_dir}/details"
    )
    geocoding.geocode_detail_files(
        spark, data_dir, out_dir, lines_path=f"{out_dir}/details"
    )

    edition_dir = Path(get_job_output(spark, out_dir, "geocoded").latest().path)
    assert [
        path.read_bytes().decode()
        for path in edition_dir.glob("places/state_code=AL/part-*")
    ] == [
        """The Egg,"1 Main St, Elm, AL 35000, USA",32.5,-86.25,"['museum', 'park']","""
        f"Elm County,Alabama,{EGG}\r\n"
    ]
    rejects_df = read_published(spark, out_dir, "geocoded", "rejects")
    assert rows(rejects_df, "record_no", "address", "reason") == [
        (2, "Man", "not_found"),
        (3, "", "invalid_address"),
    ]


def test_cleanup_atomically_overwrites_only_its_own_files(
    spark, data_dir, out_dir, stop_before_commit
):
    store = harvest.open_detail_store(spark, out_dir)
    store.seed(read_table(spark, data_dir, "detail_lines"))
    harvest.harvest_attractions(spark, data_dir, out_dir)
    original_lines = texts(store)
    stop_before_commit("details", cleanup.clean_detail_files, spark, data_dir, out_dir)
    assert texts(store) == original_lines
    cleanup.clean_detail_files(spark, data_dir, out_dir)
    assert texts(store) == [
        f'"{EGG}"|"Egg"|"1 Main St"',
        *HARVESTED_LINES,
        '"u"|"n"|"2 Oak Rd"',
    ]


def test_text_directory_is_cleaned_in_place_exactly_once(
    spark, data_dir, tmp_path, stop_before_commit
):
    def run_cleanup():
        return rows(
            cleanup.clean_detail_files(spark, data_dir, lines_path=lines_dir), "name"
        )

    def read_names():
        return rows(
            cleanup.read_detail_files(spark, data_dir, lines_dir), "line_no", "name"
        )

    text_path = tmp_path / "text" / "AL_details.txt"
    lines_dir = str(text_path.parent)
    text_path.parent.mkdir()
    text_path.write_text('u::A:":B::1 Main St\n')
    stop_before_commit("00000002", run_cleanup)
    assert read_names() == [(1, "")]
    assert run_cleanup() == [("A::B",)]
    with text_path.open("a") as text_file:
        text_file.write('v| "C" |2 Oak Rd\n')
    assert read_names() == [(1, "A::B"), (2, ' "C" ')]
    assert run_cleanup() == [("A::B",), ("C",)]
    places_df = geocoding.geocode_detail_files(spark, data_dir, lines_path=lines_dir)
    assert rows(places_df, "line_no", "name") == [(1, "A::B"), (2, "C")]
    text_path.write_text("rewritten\n")
    with pytest.raises(ChangedInputError, match="AL"):
        read_names()


def test_in_place_rerun_recovers_from_failures_without_stale_places(
    spark, data_dir, out_dir, stop_before_commit
):
    job = build.rerun_catalog_in_place
    # This line resolves to a place before cleanup, but not after cleanup splits its name.
    append_table_files(data_dir, detail_lines=[(1, "WY", 1, '"w"|"A|B"|"1 Main St"')])
    stop_before_commit("harvested-1", job, spark, data_dir, out_dir)
    initial_places_df = read_place_csv(spark, f"{out_dir}/geocoded")
    assert rows(initial_places_df, "state_code") == [("TX",), ("WY",)]
    for step in ("cleaned-1", "geocoded-1"):
        stop_before_commit(step, job, spark, data_dir, out_dir)
    for _ in range(2):
        places = rows(job(spark, data_dir, out_dir), "state_code", "row_no", "name")
        assert places == [("AK", 1, "Egg"), ("AL", 1, "The Egg"), ("TX", 1, "n")]


def test_in_place_rerun_parses_responses_and_numbers_lines_once(
    spark, data_dir, monkeypatch
):
    plans = []
    original_init = DataFrameWriter.__init__

    def init_spy(writer, df):
        plans.append(get_query_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", init_spy)
    build.rerun_catalog_in_place(spark, data_dir)
    assert sum("response#" in plan for plan in plans) == 1
    assert sum("last_no#" in plan for plan in plans) == 1


def test_in_place_rerun_preserves_outcomes_of_edge_case_lines_and_responses(
    spark, data_dir, out_dir
):
    # These lines and responses are synthetic, and some are deliberately malformed.
    addresses = [
        "partial",
        "cut off",
        "no county",
        "no county",
        "withdrawn",
        "unanswered",
        "",
    ]
    no_county_response = (11, "no county", at(1), response(make_candidate(counties=())))
    append_table_files(
        data_dir,
        detail_lines=[
            *(
                (1, "AL", 10 * n, f"u|{n}|{address}")
                for n, address in enumerate(addresses, 1)
            ),
            (1, "AL", 5, None),
        ],
        geocode_responses=[
            (
                10,
                "partial",
                at(1),
                response(make_candidate(counties=["Oak"], omit="formatted_address")),
            ),
            no_county_response,
            no_county_response,
            (12, "cut off", at(1), response(make_candidate())[:-9]),
            (13, "withdrawn", at(1), response(make_candidate())),
            (14, "withdrawn", at(2), response()),
            (15, "unanswered", at(1), None),
            (16, None, at(1), response(make_candidate())),
            (17, "", at(1), response(make_candidate())),
        ],
    )
    places_df = build.rerun_catalog_in_place(spark, data_dir, out_dir).filter(
        "state_code = 'AL'"
    )
    assert rows(places_df, "row_no", "name", "county") == [
        (1, "3", "Oak"),
        (2, "4", "Oak"),
        (3, "The Egg", "Elm County"),
    ]
    assert rows(
        read_published(spark, out_dir, "geocoded", "rejects"), "line_no", "reason"
    ) == [
        *((line_no, "not_found") for line_no in (1, 2, 5, 6)),
        (7, "invalid_address"),
        (9, "not_found"),
        (10, "invalid_address"),
    ]


def test_resume_extracts_only_missing_pages(spark, data_dir, monkeypatch):
    input_dfs, page_fields = [], harvest.page_fields
    monkeypatch.setattr(
        harvest,
        "page_fields",
        lambda *args: input_dfs.append(args[0]) or page_fields(*args),
    )
    harvest.resume_detail_harvest(spark, data_dir)
    assert rows(input_dfs[0], "url") == [(EGG,)]


def test_missing_input_raises_without_writing_output(spark, data_dir, out_dir):
    with pytest.raises(MissingInputError):
        geocoding.geocode_detail_files(
            spark, data_dir, out_dir, f"{data_dir}/AL_details.txt"
        )
    with pytest.raises(MissingInputError):
        build.build_catalog(spark, f"{data_dir}/elsewhere", out_dir)
    assert not Path(out_dir).exists()


def test_interrupted_listing_harvest_resumes_idempotently(
    spark, data_dir, out_dir, stop_before_commit
):
    job = harvest.resume_listing_harvest
    stop_before_commit("edition=00000002", job, spark, data_dir, out_dir)
    pending_df = harvest.pending_listings(
        spark, data_dir, listings_path=f"{out_dir}/listings"
    )
    assert rows(pending_df, "state_code", "has_page") == [("AL", True)]

    first_run, second_run = (rows(job(spark, data_dir, out_dir)) for _ in range(2))
    assert [row[-1] for row in first_run] == [
        "saved",
        "extracted",
        "extracted",
        "extracted",
        "saved",
    ]
    assert [row[:-1] for row in second_run] == [row[:-1] for row in first_run]


def test_pending_listings_reads_states_from_file(spark, data_dir, tmp_path):
    (tmp_path / "codes.txt").write_text("WY\nTX\nAL\n")
    pending_df = harvest.pending_listings(spark, data_dir, f"{tmp_path}/codes.txt")
    assert rows(pending_df, "state_code", "state_no", "has_page") == [
        ("AL", 3, True),
        ("WY", 1, False),
    ]


def test_interrupted_detail_harvest_appends_each_line_exactly_once(
    spark, data_dir, out_dir, stop_before_commit
):
    job = harvest.resume_detail_harvest
    stop_before_commit("edition=00000002", job, spark, data_dir, out_dir)
    assert rows(job(spark, data_dir, out_dir)) == [(1, "TX", 10, 7, HARVESTED_LINES[0])]
    assert job(spark, data_dir, out_dir).isEmpty()
    assert texts(harvest.open_detail_store(spark, out_dir))[1:] == [
        "u|n|2 Oak Rd",
        HARVESTED_LINES[0],
    ]


def test_refresh_clears_emptied_listing_and_preserves_older_listings(
    spark, data_dir, out_dir
):
    for _ in range(2):
        refreshed_df = harvest.refresh_listings(spark, data_dir, out_dir)
        assert rows(refreshed_df, "state_code", "line_no", "refreshed") == [
            ("TX", 7, False)
        ]


def test_initialized_store_does_not_require_seed_table(spark, tmp_path, out_dir):
    data_dir = append_table_files(
        tmp_path / "fresh",
        state_codes=[("AL", 1, "Alabama")],
        guide_sites=[(1, BASE_URL)],
        crawl_pages=[
            make_fetch_row(1, f"{BASE_URL}/location/al/all", 1, listing("/egg"))
        ],
    )
    harvest.extract_listings(spark, data_dir, out_dir)
    assert rows(harvest.resume_listing_harvest(spark, data_dir, out_dir), "origin") == [
        ("saved",)
    ]


@pytest.mark.parametrize("stage", ["listed", "harvested", "cleaned", "geocoded"])
def test_file_based_build_resumes_after_failure(
    spark, data_root, out_dir, stop_before_commit, stage
):
    job = build.build_catalog_through_files
    data_dir = f"{data_root}/sf0.001"
    stop_before_commit(f"{stage}$", job, spark, data_dir, out_dir)
    for _ in range(2):
        assert_matches_definition(job(spark, data_dir, out_dir), data_dir, job.__name__)
    committed_editions = harvest.open_detail_store(spark, out_dir).editions.finished()
    assert [edition.tag for edition in committed_editions] == ["harvested", "cleaned"]


def test_rebuild_overwrites_places_and_rejects(spark, data_dir, out_dir):
    def read_output(part, *columns):
        return rows(
            read_published(spark, out_dir, "build", part), "state_code", *columns
        )

    build.build_catalog(spark, data_dir, out_dir)
    assert read_output("places", "name") == [("AL", "The Egg"), ("AL", "Tin|Man")]
    assert read_output("rejects", "record_no", "reason") == [
        ("AL", 3, "invalid_address")
    ]
    append_table_files(
        data_dir,
        crawl_pages=[
            make_fetch_row(9, f"{BASE_URL}/location/al/all", 9, listing("/tin"))
        ],
    )
    build.build_catalog(spark, data_dir, out_dir)
    assert read_output("places", "name") == [("AL", "Tin|Man")]
    assert read_output("rejects", "record_no", "reason") == []


def test_incremental_updates_apply_late_rows_and_recover_from_failures(
    spark, data_dir, out_dir, stop_before_commit
):
    def run_update():
        return rows(
            update_catalog_incrementally(spark, data_dir, out_dir), "change", "name"
        )

    def interrupt_update(path_pattern):
        stop_before_commit(
            path_pattern, update_catalog_incrementally, spark, data_dir, out_dir
        )

    incremental_catalog = IncrementalCatalog(spark, f"{out_dir}/incremental")
    assert run_update() == [("insert", "Tin|Man")]
    assert run_update() == []
    assert len(incremental_catalog.feed.finished()) == 2

    append_table_files(
        data_dir,
        crawl_pages=[make_fetch_row(8, EGG, 3, detail("Big Egg", "1 Main St"))],
    )
    interrupt_update("feed/")
    assert run_update() == [("update", "Big Egg")]

    append_table_files(
        data_dir,
        crawl_pages=[
            make_fetch_row(9, f"{BASE_URL}/location/al/all", 170, listing("/egg"))
        ],
    )
    interrupt_update("catalog/")
    assert run_update() == []
    assert rows(incremental_catalog.catalog.read(), "link", "name") == [
        (EGG, "Big Egg")
    ]


def test_new_site_is_ingested_without_new_log_rows(spark, data_dir, out_dir):
    update_catalog_incrementally(spark, data_dir, out_dir, first_until=None)
    append_table_files(data_dir, guide_sites=[(2, BASE_URL)])
    changes_df = update_catalog_incrementally(spark, data_dir, out_dir)
    assert rows(changes_df, "site_id", "change", "link") == [
        (2, "insert", EGG),
        (2, "insert", TIN),
    ]


def test_upsert_is_atomic_and_idempotent(spark, data_dir, out_dir, stop_before_commit):
    catalog = publishing.open_merged_catalog(spark, out_dir)
    stop_before_commit(
        "edition=00000002", publishing.upsert_catalog, spark, data_dir, out_dir
    )
    assert rows(catalog.read(), "link", "name") == [(EGG, "Stop 1"), (LOST, "Stop 1")]
    for _ in range(2):
        publishing.upsert_catalog(spark, data_dir, out_dir)
        expected = [(EGG, "Egg 2"), (LOST, "Stop 1"), (TIN, "Egg 4")]
        assert rows(catalog.read(), "link", "name") == expected
    assert rows(read_published(spark, out_dir, "unlinked"), "name") == [
        ("Egg 3",),
        ("Stop 3",),
    ]


def test_deduplication_can_overwrite_source_table(spark, data_dir):
    first_run_df, second_run_df = (
        cleanup.dedupe_detail_records(spark, data_dir, data_dir) for _ in range(2)
    )
    assert rows(first_run_df, "line_no", "copies") == [(2, 2), (3, 1), (4, 1)]
    assert rows(second_run_df, "line_no", "copies") == [(2, 1), (3, 1), (4, 1)]
    assert geocoding.resolve_places(spark, data_dir).count() == 3


def test_rows_appended_after_table_overwrite_are_preserved(spark, data_dir):
    cleanup.dedupe_detail_records(spark, data_dir, data_dir)
    publishing.repair_catalog(spark, data_dir, data_dir)
    new_records = [
        (1, "AL", n, url, "Egg", "", at(n)) for n, url in [(5, EGG), (6, LOST)]
    ]
    append_table_files(data_dir, detail_records=new_records, catalog_places=[place(4)])
    deduped_df = cleanup.dedupe_detail_records(spark, data_dir, data_dir)
    assert rows(deduped_df, "line_no", "copies") == [(3, 1), (4, 1), (5, 2), (6, 1)]
    assert read_table(spark, data_dir, "detail_records").count() == 4
    assert rows(read_table(spark, data_dir, "catalog_places"), "place_id") == [
        *zip(range(1, 5))
    ]


def test_rewritten_source_file_supersedes_deduplicated_table(spark, tmp_path):
    records = [
        (1, "AL", line_no, url, "", "", at()) for line_no, url in enumerate("aab")
    ]
    data_dir = write_tables(tmp_path, detail_records=records[:2])
    cleanup.dedupe_detail_records(spark, data_dir, data_dir)
    assert read_table(spark, data_dir, "detail_records").count() == 1
    write_tables(tmp_path, detail_records=records)
    assert rows(cleanup.dedupe_detail_records(spark, data_dir, data_dir), "url") == [
        ("a",),
        ("b",),
    ]


def test_export_fully_overwrites_previous_export(spark, data_dir, tmp_path, out_dir):
    publishing.export_places_csv(spark, data_dir, out_dir)
    publishing.export_places_csv(
        spark, append_table_files(tmp_path, catalog_places=[place(9)]), out_dir
    )
    exported_df = read_place_csv(spark, f"{out_dir}/places_csv")
    assert rows(exported_df, "state_code", "name") == [("AL", "Stop 9")]


def test_catalog_jobs_write_full_rows(spark, data_dir, out_dir):
    def run_and_read(job, output_name, *columns):
        job(spark, data_dir, out_dir)
        return rows(read_published(spark, out_dir, output_name), "place_id", *columns)

    assert run_and_read(
        publishing.validate_catalog, "validated", "verdict", "rules"
    ) == [
        (1, "release", []),
        (2, "quarantine", ["no_area"]),
        (3, "quarantine", ["no_link"]),
    ]
    backfilled = run_and_read(
        geography.backfill_counties, "backfilled_catalog", "county", "link"
    )
    assert backfilled == [
        (1, "Elm County", EGG),
        (2, "Elm County", LOST),
        (3, "Elm County", ""),
    ]
    merged = run_and_read(
        geography.merge_duplicate_attractions, "attractions", "members", "link"
    )
    assert merged == [(2, 2, LOST), (3, 1, "")]
