"""Tests for text file, line store and place CSV I/O. The edge-case values are synthetic."""

import csv
import io
import random
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.awkward import TEXT_FRAGMENTS
from tests.compare import sort_rows, get_query_plan, rows, settings
from tests.samples import make_df, place, table
from waypost.jobs.harvest import open_detail_store
from waypost.sources.line_layouts import LAYOUTS
from waypost.sources.line_store import MAX_ACTIVE_VERSIONS, LineStore, read_lines
from waypost.sources.place_csv import CSV_COLUMNS, read_place_csv, write_place_csv
from waypost.sources.states import read_states
from waypost.sources.text_files import read_state_lines, write_text
from waypost.storage import MissingInputError

SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "0",
}


def write_files(directory, contents_by_name):
    for name, text in contents_by_name.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def test_reads_all_state_file_layouts(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "odd name+1",
        {
            "AL_details.txt": 'a\r\n\n \\"b" \nlast without line feed',
            "AL.txt": "a listing, not a detail file\n",
            "AK_details.txt": "",
            "TX/part-2": "third\n",
            "TX/part-1": "first\nsecond",
            "state_code=WY/site_id=7/lines.txt": "\n",
            "notes.md": "no state's\n",
        },
    )
    assert rows(read_state_lines(spark, input_dir)) == [
        (0, "AL", 1, "a\r"),
        (0, "AL", 2, ""),
        (0, "AL", 3, ' \\"b" '),
        (0, "AL", 4, "last without line feed"),
        (0, "TX", 1, "first"),
        (0, "TX", 2, "second"),
        (0, "TX", 3, "third"),
        (7, "WY", 1, ""),
    ]
    listings_df = read_lines(spark, "", "saved_listings", f"{input_dir}/AL.txt")
    assert rows(listings_df, "state_code", "entry") == [
        ("AL", "a listing, not a detail file")
    ]


def test_paths_are_parsed_per_split_not_per_line(spark, tmp_path):
    lines_df = read_state_lines(spark, write_files(tmp_path, {"AL_details.txt": "a\n"}))
    filters = [
        node for node in get_query_plan(lines_df).splitlines() if "Filter " in node
    ]
    assert filters
    assert not any("regexp_extract" in node for node in filters)


def test_missing_directory_raises(spark, tmp_path):
    with pytest.raises(MissingInputError, match="nowhere"):
        read_state_lines(spark, f"{tmp_path}/nowhere")


def test_preserves_line_order_across_files_and_splits(spark, out_dir):
    rng = random.Random(0)
    fragments = [fragment for fragment in TEXT_FRAGMENTS if fragment != "\n"]
    lines = [
        (0, "AL", n, "".join(rng.choices(fragments, k=n % 7))) for n in range(1, 3_000)
    ]
    shuffled_df = table(spark, "detail_lines", rng.sample(lines, len(lines)))
    with settings(spark, SMALL_PARTITION_CONF):
        write_text(shuffled_df, out_dir, F.col("line"), ["state_code"], ["line_no"])
        assert len(list(Path(out_dir).glob("state_code=AL/part-*"))) == 8
        assert rows(read_state_lines(spark, out_dir)) == lines


def test_reads_built_in_and_custom_state_lists(spark, tmp_path):
    built_in = dict(rows(read_states(spark)))
    assert (len(built_in), built_in["AL"], built_in["DC"], built_in["WY"]) == (
        53,
        1,
        9,
        53,
    )
    input_dir = write_files(tmp_path, {"states.txt": "WY\r\n\n AL\nAK"})
    assert rows(read_states(spark, f"{input_dir}/states.txt")) == [
        ("AK", 3),
        ("AL", 2),
        ("WY", 1),
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_appends_overwrites_and_truncates_files_independently(spark, out_dir, layout):
    def make_lines_df(*records):
        return table(spark, "detail_lines", records)

    def read_stored_lines():
        stored = rows(read_lines(spark, "", "detail_lines", out_dir))
        assert len({row[:3] for row in stored}) == len(stored)
        return [(site_id, state_code, line) for site_id, state_code, _, line in stored]

    store = LineStore(spark, out_dir, layout)
    assert store.read().isEmpty()
    store.seed(
        make_lines_df(
            (1, "AL", 9, "b\t\r"),
            (1, "AL", 2, ""),
            (2, "AL", 1, "c"),
            (2, "AK", 1, "d"),
        )
    )
    store.seed(make_lines_df((1, "AL", 1, "a second seed is ignored")))
    store.append(make_lines_df((1, "AL", 5, "y"), (1, "AL", 1, "x")))
    store.append(make_lines_df())
    first_file_lines = [(1, "AL", line) for line in ("", "b\t\r", "x", "y")]
    assert read_stored_lines() == [*first_file_lines, (2, "AK", "d"), (2, "AL", "c")]

    file_keys_df = make_df(
        spark, "site_id bigint, state_code string", [(2, "AL"), (2, "AK")]
    )
    store.replace_files(make_lines_df((2, "AL", 1, "new")), file_keys_df)
    store.append(make_lines_df((2, "AL", 1, "newer")))
    assert read_stored_lines() == [
        *first_file_lines,
        (2, "AL", "new"),
        (2, "AL", "newer"),
    ]

    store.replace_all(store.read().filter("site_id = 1"))
    assert read_stored_lines() == first_file_lines


def test_compaction_allows_deleting_superseded_versions(spark, out_dir):
    store = LineStore(spark, out_dir, "packed")
    expected = [
        (1, "AL", line_no, f"line {line_no}")
        for line_no in range(1, MAX_ACTIVE_VERSIONS + 2)
    ]
    for *file_key, _, line in expected:
        store.append(table(spark, "detail_lines", [(*file_key, 1, line)]), tag=line)
    assert len(store.editions.live()) == 2
    for version_dir in store.editions.superseded():
        shutil.rmtree(version_dir)
    assert rows(store.read().drop("edition", "cleaned")) == expected
    assert store.editions.tagged("line 1")


def test_plain_layout_writes_only_raw_lines(spark, out_dir):
    lines_df = table(
        spark, "detail_lines", [(3, "AL", 2, '"v"|""|""'), (3, "AL", 1, '"u"|"n"|"a"')]
    )
    version = LineStore(spark, out_dir, "plain").replace_all(lines_df)
    assert (
        read_part_files(f"{version.path}/state_code=AL/site_id=3")
        == '"u"|"n"|"a"\n"v"|""|""\n'
    )


def test_default_layout_is_csv_readable_and_detects_manual_edits(spark, out_dir):
    lines = [(7, "AL", 1, '"v"|""|""'), (3, "AL", 9, '"u"|"n"|"a"')]
    store = open_detail_store(spark, out_dir)
    version = store.replace_all(table(spark, "detail_lines", lines))
    partition_dir = f"{version.path}/state_code=AL"
    records = csv.reader(io.StringIO(read_part_files(partition_dir)), delimiter="|")
    assert list(records) == [["u", "n", "a"], ["v", "", ""]]
    assert rows(read_lines(spark, "", "detail_lines", store.editions.root)) == sorted(
        lines
    )
    next(Path(partition_dir).glob("part-*")).write_text("by hand\n")
    with pytest.raises(Exception, match="lines were altered"):
        rows(store.read())


def test_preserves_leading_byte_order_mark_on_any_row(spark, tmp_path):
    texts = ["\ufeffa", "\ufeff\ufeffb"]
    input_dir = write_files(
        tmp_path / "text", {"AL/1": "\n".join(texts), "AL/2": f"{texts[1]}\n"}
    )
    assert [row[3] for row in rows(read_state_lines(spark, input_dir))] == [
        *texts,
        texts[1],
    ]
    lines = [
        (1, "AL", line_no, text)
        for line_no, text in enumerate([*texts, "a", "\ufeff", ""])
    ]
    store = open_detail_store(spark, str(tmp_path))
    store.replace_all(table(spark, "detail_lines", lines))
    assert rows(store.read().drop("edition", "cleaned")) == lines
    catalog_df = table(
        spark, "catalog_places", [place(n, name=t) for n, t in enumerate(texts)]
    )
    write_place_csv(catalog_df, f"{tmp_path}/csv", ["place_id"])
    actual_df = read_place_csv(spark, f"{tmp_path}/csv")
    assert rows(actual_df, "row_no", "name") == [*enumerate(texts, 1)]


def read_part_files(directory):
    return b"".join(
        path.read_bytes() for path in sorted(Path(directory).glob("part-*"))
    ).decode()


def test_place_csv_matches_csv_writer_and_round_trips(spark, out_dir):
    rng = random.Random(0)
    fragments = [*TEXT_FRAGMENTS, "\r\n", "\0"]
    names = [None, *("".join(rng.choices(fragments, k=i % 5)) for i in range(600))]
    catalog = [place(i, name=name, link=name) for i, name in enumerate(names)]
    expected_rows = [
        (
            name or "",
            "1 Main St",
            32.5,
            -86.25,
            "['park']",
            "Elm County",
            "Alabama",
            name or "",
        )
        for name in names
    ]
    expected_csv = io.StringIO()
    csv.writer(expected_csv).writerows(expected_rows)
    with settings(spark, SMALL_PARTITION_CONF):
        write_place_csv(
            table(spark, "catalog_places", catalog[::-1]), out_dir, ["place_id"]
        )
        actual_rows = rows(read_place_csv(spark, out_dir), "row_no", *CSV_COLUMNS)
    assert read_part_files(f"{out_dir}/state_code=AL") == expected_csv.getvalue()
    assert actual_rows == sort_rows((i, *row) for i, row in enumerate(expected_rows, 1))
