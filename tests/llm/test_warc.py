"""Tests for WARC reading and writing. All pages and archives, including corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.sql import datasource

from tests.compare import get_query_plan, rows
from tests.llm.samples import make_corpus_df, add_conflicting_columns
from tests.samples import make_df
from waypost.llm.page_archives import archive_pages, list_archived_pages
from waypost.llm.warc_gzip import compress_record
from waypost.llm.warc_records import DamagedArchiveError, Record, format_record
from waypost.llm.warc_source import WarcReader, read_warc, write_warc

THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Note: one\r\n two\r\nX-Note: three\r\n"
    b"Content-Length: 4\r\n\r\ninfo\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://a.example/\r\n"
    b"Content-Type: application/http; msgtype=response\r\nContent-Length: 25\r\n\r\n"
    b"HTTP/1.1 200 OK\r\n\r\na\r\n\r\nb\r\n\r\n"
)


def read_without_spark(path, *filters, **options):
    reader = WarcReader({"path": str(path), **options})
    assert reader.pushFilters(list(filters)) == []
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return [row for batch in batches for row in batch.to_pylist()]


def test_round_trips_pages_and_deduplicates_payloads(spark, tmp_path):
    archive_dir = f"file:{tmp_path}/odd name%20"
    htmls = [
        None,
        "",
        "<p>é🦖",
        "<p>é🦖",
        "<p>é🦖",
        THIRD_PARTY_WARC.decode(),
        "long " * 1_000_000,
    ]
    pages = [
        (n, [None, "http://a/\r\nWARC-Type: x"][n % 2], html)
        for n, html in enumerate(htmls)
    ]
    pages_df = make_corpus_df(spark, "pages", [*pages, pages[2], (None, None, "no id")])
    archive_pages(
        add_conflicting_columns(pages_df, "payload", "original").repartition(3),
        archive_dir,
    )

    def build_expected_row(page_id, original_id):
        payload = (htmls[page_id] or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page_id,
            len(payload),
            digest,
            "revisit" if original_id else "response",
            original_id,
        )

    original_ids = [1, None, 4, 4, None, None, None]
    assert rows(list_archived_pages(spark, archive_dir)) == [
        build_expected_row(*r) for r in enumerate(original_ids)
    ]
    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*/*")
    )
    assert archive_bytes.count("<p>é🦖".encode()) == 1


def test_skips_dedup_below_min_revisit_bytes_and_handles_empty_input(spark, tmp_path):
    pages = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    archive_pages(
        make_corpus_df(spark, "pages", pages), f"{tmp_path}/some", min_revisit_bytes=3
    )
    record_types = sorted(
        record["record_type"] for record in read_without_spark(tmp_path / "some")
    )
    assert record_types == ["response", "response", "response", "revisit"]
    archive_pages(make_corpus_df(spark, "pages", []), f"{tmp_path}/none")
    assert rows(list_archived_pages(spark, f"{tmp_path}/none")) == []


@pytest.mark.parametrize(
    "condition",
    [
        "record_type = 'response' AND content_length >= 3 AND length(payload) < 9",
        "record_type NOT IN ('request', 'revisit') AND target_uri NOT LIKE 'http://a%'",
        "target_uri IS NULL AND (record_type = 'request' OR content_length = 0)",
    ],
)
def test_filter_pushdown_matches_spark_filtering(spark, out_dir, condition):
    record_types = ["response", "request", None]
    uris = [None, "http://a/", "http://b/", "ftp://a/"]
    records = [(record_types[n % 3], uris[n % 4], n, b"x" * n) for n in range(24)]
    schema = (
        "record_type string, target_uri string, content_length bigint, payload binary"
    )
    records_df = make_df(spark, schema, records)
    write_warc(records_df, out_dir, compress=False, file_bytes=500)
    filtered_df = read_warc(spark, out_dir).filter(condition)
    assert (
        rows(filtered_df, *records_df.columns)
        == rows(records_df.filter(condition))
        != []
    )
    post_scan_filters = [
        line for line in get_query_plan(filtered_df).splitlines() if " Filter " in line
    ]
    assert condition.split()[0] not in "".join(post_scan_filters)
    assert len(list(Path(out_dir).glob("*.warc"))) > 2


def test_pushed_filter_does_not_leak_into_later_queries(spark, tmp_path):
    (tmp_path / "foreign.warc").write_bytes(THIRD_PARTY_WARC)
    records_df = read_warc(spark, str(tmp_path))
    assert (
        records_df.filter("record_type = 'response'").count(),
        records_df.count(),
    ) == (1, 2)


@pytest.mark.parametrize("name", ["foreign.warc", "foreign.warc.gz"])
def test_skipped_third_party_payloads_are_not_decoded(tmp_path, monkeypatch, name):
    (tmp_path / name).write_bytes(
        gzip.compress(THIRD_PARTY_WARC) if name.endswith("gz") else THIRD_PARTY_WARC
    )
    (tmp_path / "lost-attempt.warc.open").write_bytes(THIRD_PARTY_WARC)
    decode_calls = []
    read_content = Record.read_content
    monkeypatch.setattr(
        Record, "read_content", lambda r: decode_calls.append(1) or read_content(r)
    )
    (response,) = read_without_spark(
        tmp_path, datasource.EqualTo(("record_type",), "response")
    )
    warcinfo, _ = read_without_spark(tmp_path / name, payloads="false")
    assert (response["http_headers"], response["payload"]) == (
        "HTTP/1.1 200 OK",
        b"a\r\n\r\nb",
    )
    assert (warcinfo["headers"], warcinfo["payload"]) == (
        [("x-note", "one two, three")],
        None,
    )
    assert len(decode_calls) == 1


def member(record_type, payload):
    return compress_record(format_record([("WARC-Type", record_type)], payload))


def test_skipped_payload_of_known_size_is_not_decompressed(tmp_path):
    bad_checksum_member = member("resource", b"unwanted " * 100_000)[:-8] + bytes(8)
    (tmp_path / "own.warc.gz").write_bytes(
        bad_checksum_member + member("response", b"wanted")
    )
    (response,) = read_without_spark(
        tmp_path, datasource.EqualTo(("record_type",), "response")
    )
    assert response["payload"] == b"wanted"
    with pytest.raises(DamagedArchiveError, match="own.warc.gz"):
        read_without_spark(tmp_path)


def test_reads_concatenated_gzip_members_of_mixed_sizes_and_writers(tmp_path):
    payloads = [b"x" * size for size in (0, *range(960, 1_030), 3_000_000)]
    native_members = b"".join(member("resource", payload) for payload in payloads)
    (tmp_path / "joined.warc.gz").write_bytes(
        native_members + gzip.compress(THIRD_PARTY_WARC) + native_members
    )
    expected = [*payloads, b"info", b"a\r\n\r\nb", *payloads]
    assert [record["payload"] for record in read_without_spark(tmp_path)] == expected
    assert len(read_without_spark(tmp_path, payloads="false")) == len(expected)


@pytest.mark.parametrize("payloads", ["true", "false"])
def test_detects_gzip_member_truncated_at_any_offset(tmp_path, payloads):
    full_member = member("response", b"some text")
    for end in range(1, len(full_member)):
        (tmp_path / "cut.warc.gz").write_bytes(full_member + full_member[:end])
        with pytest.raises(DamagedArchiveError, match="cut.warc.gz"):
            read_without_spark(tmp_path, payloads=payloads)


def test_groups_small_files_into_one_partition(tmp_path):
    for name, size in {"a": 900, "b": 100, "c": 100, "d": 100}.items():
        (tmp_path / f"{name}.warc").write_bytes(format_record([], b"x" * size))
    partitions = WarcReader(
        {"path": str(tmp_path), "partition_bytes": "300"}
    ).partitions()
    names = [[Path(path).stem for path in partition.paths] for partition in partitions]
    assert names == [["a"], ["b", "c"], ["d"]]


@pytest.mark.parametrize(
    "content",
    [
        THIRD_PARTY_WARC[:-8],
        THIRD_PARTY_WARC[:30],
        b"<html>",
        THIRD_PARTY_WARC + b"junk",
    ],
)
@pytest.mark.parametrize("payloads", ["true", "false"])
def test_corrupt_archive_error_includes_file_name(tmp_path, content, payloads):
    (tmp_path / "bad.warc").write_bytes(content)
    with pytest.raises(DamagedArchiveError, match="bad.warc"):
        read_without_spark(tmp_path, payloads=payloads)
