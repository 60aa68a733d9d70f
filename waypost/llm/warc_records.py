"""Serialize and parse WARC records (ISO 28500)."""

import io
import re
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")
_END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n")
_END_OF_RECORD = b"\r\n\r\n"


class DamagedArchiveError(ValueError):
    """Raised when a file is truncated or is not a valid sequence of WARC records."""


def format_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a record, omitting null headers and percent-encoding header control characters."""
    fields = (f"{name}: {value}" for name, value in headers if value is not None)
    lines = (_CONTROL_CHARS.sub(lambda match: quote(match[0]), line) for line in fields)
    header_text = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
    )
    return b"".join([header_text.encode(), block, _END_OF_RECORD])


class Record:
    """A WARC record with ``headers`` keyed by lowercase name and a lazily read content block."""

    def __init__(self, stream: BinaryIO):
        self.headers = _read_headers(stream)
        length = self.headers.get("content-length", "")
        if not length.isdecimal():
            raise DamagedArchiveError(f"a record has the length {length!r}")
        self.length = self.unread = int(length)
        self._stream = stream

    def read_content(self) -> tuple[str | None, bytes]:
        """Return the HTTP headers (None if the block is not an HTTP message) and the raw payload."""
        block, self.unread = self._stream.read(self.unread), 0
        if (
            not self.headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return None, block
        http_headers, *payload = _END_OF_HTTP_HEADERS.split(block, maxsplit=1)
        return http_headers.decode(errors="replace"), b"".join(payload)

    def finish(self) -> None:
        """Advance to the end of the record, skipping the content block if it was not read."""
        if self.unread:
            self._stream.seek(self.unread, io.SEEK_CUR)
        if self._stream.readline(2) not in (b"\r\n", b"\n"):
            raise DamagedArchiveError("a record does not end where its length says")


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from a seekable stream. Each is valid only until the iterator advances."""
    while line := stream.readline(64):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise DamagedArchiveError(f"a record starts with {line!r}")
        record = Record(stream)
        yield record
        record.finish()


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse headers, joining folded lines with a space and repeated header values with a comma."""
    headers: dict[str, str] = {}
    name = ""
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip(" \t")
            continue
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers
