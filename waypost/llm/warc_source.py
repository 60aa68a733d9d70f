"""The Spark data source ``warc``, for plain and gzipped web archives.

Filters on the header columns are pushed down to the reader, which parses a record's headers first
and does not decode the payload of a filtered-out record. The payload is skipped in plain files and
in gzipped files written by this source (see `warc_gzip`); in other gzipped files it is
decompressed and discarded.
"""

import gzip
import io
import operator
import os
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain
from urllib.parse import quote, urlsplit
from uuid import uuid4
from weakref import WeakSet

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, datasource
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from waypost.llm.tasks import rows_to_batch, ship_library
from waypost.llm.warc_gzip import compress_record, read_gzipped_records
from waypost.llm.warc_records import (
    DamagedArchiveError,
    Record,
    format_record,
    read_records,
)

# Standard WARC headers that map to dedicated columns.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(HEADER_COLUMNS, pa.string()),
        "content_length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
    }
)
_RESERVED_HEADERS = {
    "content-length",
    *(name.lower() for name in HEADER_COLUMNS.values()),
}
_BATCH_BYTES = 4 << 20
_RECORD_OVERHEAD_BYTES = 1024
_BUFFER_BYTES = 1 << 16
_FILTER_OPERATORS: dict[type, Callable] = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, choices: value in choices
    or (None if None in choices else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}
_registered_sessions: WeakSet[SparkSession] = WeakSet()


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read one archive, or all ``.warc`` and ``.warc.gz`` files under a directory.

    Rows follow `RECORD_SCHEMA`. ``headers`` holds the headers without a dedicated column, keyed by
    lower-case name; missing headers are null. If ``payloads`` is false, no content block is
    decoded. A directory without archives returns no rows. A corrupt archive raises an error, unless
    the corruption is inside a skipped payload. Spark shares one reader across all uses of the
    result within a query, so call this once for each side of a join or union.
    """
    _register_data_source(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    records = spark.read.format("warc").option("payloads", payloads).load(path)
    # A query with no filter to push down would reuse the previous query's reader and its filters.
    return records.where("content_length >= 0")


def write_warc(
    records: DataFrame, path: str, compress: bool = True, file_bytes: int = 128 << 20
) -> None:
    """Append records to a directory as WARC files of about ``file_bytes`` each.

    ``records`` may have any subset of the `RECORD_SCHEMA` columns. Each record is compressed as a
    separate gzip member. Files become visible only after all tasks have succeeded.
    """
    _register_data_source(records.sparkSession)
    writer = records.write.format("warc").options(
        compress=compress, file_bytes=file_bytes
    )
    writer.mode("append").save(path)


def _register_data_source(spark: SparkSession) -> None:
    if spark not in _registered_sessions:
        ship_library(spark)
        spark.dataSource.register(WarcSource)
        _registered_sessions.add(spark)


class WarcSource(datasource.DataSource):
    """Data source for WARC files.

    Read options: ``payloads``, ``partition_bytes``. Write options: ``compress``, ``file_bytes``.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(RECORD_SCHEMA)

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are only ever added to; write to a new folder instead"
            )
        return WarcWriter(self.options)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path, which is not percent-encoded, to a file system and path."""
    if not urlsplit(path).scheme:
        return fs.LocalFileSystem(), os.path.abspath(path)
    return fs.FileSystem.from_uri(quote(path, safe=":/@").replace("s3a://", "s3://", 1))


@dataclass
class _FilePartition(datasource.InputPartition, datasource.WriterCommitMessage):
    paths: list[str]


class WarcReader(datasource.DataSourceReader):
    def __init__(self, options: Mapping[str, str]):
        self._path = options["path"]
        self._payloads = options.get("payloads", "true").lower() == "true"
        self._partition_bytes = int(options.get("partition_bytes", 16 << 20))
        self._conditions: list[datasource.Filter] = []

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        self._conditions = [
            condition for condition in filters if _is_header_filter(condition)
        ]
        return [condition for condition in filters if not _is_header_filter(condition)]

    def partitions(self) -> list[_FilePartition]:
        """Pack whole files into partitions, largest first; small files share a partition.

        Files are never split, because a payload can contain what looks like the start of a record.
        """
        partitions, remaining_bytes = [], 0
        for archive in sorted(
            self._archives(), key=lambda file: (-file.size, file.path)
        ):
            if not partitions or archive.size > remaining_bytes:
                partitions.append(_FilePartition([]))
                remaining_bytes = self._partition_bytes
            partitions[-1].paths.append(archive.path)
            remaining_bytes -= archive.size
        return partitions or [_FilePartition([])]

    def _archives(self) -> list[fs.FileInfo]:
        filesystem, root = _resolve_filesystem(self._path)
        if (root_info := filesystem.get_file_info(root)).is_file:
            return [root_info]
        return [
            entry
            for entry in filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            if entry.is_file and entry.base_name.endswith((".warc", ".warc.gz"))
        ]

    def read(self, partition: _FilePartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.paths)):
            rows.append(row)
            batch_bytes += _RECORD_OVERHEAD_BYTES + len(row[-1] or b"")
            if batch_bytes >= _BATCH_BYTES:
                yield rows_to_batch(rows, RECORD_SCHEMA)
                rows, batch_bytes = [], 0
        if rows:
            yield rows_to_batch(rows, RECORD_SCHEMA)

    def _rows(self, path: str) -> Iterator[tuple]:
        filesystem, _ = _resolve_filesystem(self._path)
        with io.BufferedReader(
            filesystem.open_input_file(path), _BUFFER_BYTES
        ) as stream:
            parse_records = (
                read_gzipped_records if path.endswith(".gz") else read_records
            )
            try:
                for record in parse_records(stream):
                    values = _header_values(record)
                    if all(
                        _evaluate_filter(condition, values)
                        for condition in self._conditions
                    ):
                        extra_headers = [
                            h
                            for h in record.headers.items()
                            if h[0] not in _RESERVED_HEADERS
                        ]
                        content = (
                            record.read_content() if self._payloads else (None, None)
                        )
                        yield *values.values(), extra_headers, *content
            except (
                DamagedArchiveError,
                EOFError,
                gzip.BadGzipFile,
                zlib.error,
            ) as error:
                raise DamagedArchiveError(f"{path}: {error}") from error


def _header_values(record: Record) -> dict[str, str | int | None]:
    values = {
        column: record.headers.get(name.lower())
        for column, name in HEADER_COLUMNS.items()
    }
    return {**values, "content_length": record.length}


def _is_header_filter(condition: datasource.Filter) -> bool:
    if isinstance(condition, datasource.Not):
        return _is_header_filter(condition.child)
    if not isinstance(
        condition, (*_FILTER_OPERATORS, datasource.IsNull, datasource.IsNotNull)
    ):
        return False
    return condition.attribute[0] in (*HEADER_COLUMNS, "content_length")


def _evaluate_filter(
    condition: datasource.Filter, values: Mapping[str, str | int | None]
) -> bool | None:
    """Evaluate a filter with SQL three-valued logic, returning None for unknown."""
    if isinstance(condition, datasource.Not):
        child_result = _evaluate_filter(condition.child, values)
        return None if child_result is None else not child_result
    value = values[condition.attribute[0]]
    if isinstance(condition, (datasource.IsNull, datasource.IsNotNull)):
        return (value is None) == isinstance(condition, datasource.IsNull)
    return (
        None
        if value is None
        else _FILTER_OPERATORS[type(condition)](value, condition.value)
    )


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes temporary files and renames them on commit.

    Readers ignore the temporary files, so a failed task attempt leaves no visible records.
    """

    _UNFINISHED = ".open"

    def __init__(self, options: Mapping[str, str]):
        self._path = options["path"]
        self._compress = options.get("compress", "true").lower() == "true"
        self._file_bytes = int(options.get("file_bytes", 128 << 20))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _FilePartition:
        filesystem, output_dir = _resolve_filesystem(self._path)
        filesystem.create_dir(output_dir)
        suffix = ".warc.gz" if self._compress else ".warc"
        records = self._encode(iterator)
        message = _FilePartition([])
        for first_record in records:
            message.paths.append(
                f"{output_dir}/{uuid4().hex}{suffix}{self._UNFINISHED}"
            )
            with filesystem.open_output_stream(
                message.paths[-1], None, _BUFFER_BYTES
            ) as archive:
                for record in chain([first_record], records):
                    archive.write(record)
                    if archive.tell() >= self._file_bytes:
                        break
        return message

    def _encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                for row in batch.slice(start, 256).to_pylist():
                    record = _row_to_record(row)
                    yield compress_record(record) if self._compress else record

    def commit(self, messages: list[_FilePartition]) -> None:
        filesystem, output_dir = _resolve_filesystem(self._path)
        filesystem.create_dir(output_dir)
        for path in chain.from_iterable(message.paths for message in messages):
            filesystem.move(path, path.removesuffix(self._UNFINISHED))


def _row_to_record(row: dict) -> bytes:
    headers = [(name, row.get(column)) for column, name in HEADER_COLUMNS.items()]
    headers += [
        h for h in row.get("headers") or () if h[0].lower() not in _RESERVED_HEADERS
    ]
    http_headers = (
        f"{row['http_headers']}\r\n\r\n".encode() if row.get("http_headers") else b""
    )
    return format_record(headers, http_headers + (row.get("payload") or b""))
