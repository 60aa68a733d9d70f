"""Gzipped WARC archives that let readers skip a record without decompressing its payload.

Each record is a separate gzip member whose header stores its compressed size in an extra field
(RFC 1952), which other gzip readers ignore.
"""

import gzip
import io
import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO

from waypost.llm.warc_records import DamagedArchiveError, Record, read_records

# Gzip header with no timestamp, up to the four-byte value of its only extra field (ID "WS").
_SIZED_HEADER = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x08\x00WS\x04\x00"
_HEADER_BYTES = len(_SIZED_HEADER) + 4
# Roughly the size of a record's headers. Only this much of a skipped record is decompressed.
_READ_AHEAD_BYTES = 1024


def compress_record(record: bytes) -> bytes:
    """Compress a record into a gzip member whose header stores the number of bytes that follow."""
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    body = zlib.compress(record, 1, wbits=-zlib.MAX_WBITS) + trailer
    return _SIZED_HEADER + struct.pack("<I", len(body)) + body


def read_gzipped_records(stored: BinaryIO) -> Iterator[Record]:
    """Yield records from a gzipped stream, like `read_records`.

    Falls back to full decompression starting at the first member without a size field.
    """
    while (header := stored.read(_HEADER_BYTES)).startswith(_SIZED_HEADER):
        body_size = int.from_bytes(header[len(_SIZED_HEADER) :], "little")
        member = header + stored.read(body_size)
        if len(member) < _HEADER_BYTES + body_size:
            raise DamagedArchiveError("a compressed record is cut off")
        for record in read_records(
            io.BufferedReader(_GzipMemberReader(member), _READ_AHEAD_BYTES)
        ):
            yield record
            if record.unread:
                break
    stored.seek(-len(header), io.SEEK_CUR)
    yield from read_records(gzip.GzipFile(fileobj=stored, mode="rb"))


class _GzipMemberReader(io.RawIOBase):
    """A raw stream that lazily decompresses a single gzip member."""

    def __init__(self, compressed: bytes):
        self._inflater = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
        self._pending = compressed

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = self._inflater.decompress(self._pending, len(buffer))
        self._pending = self._inflater.unconsumed_tail
        if not decompressed and (not self._inflater.eof or self._inflater.unused_data):
            raise DamagedArchiveError(
                "a compressed record does not end where its size says"
            )
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)
