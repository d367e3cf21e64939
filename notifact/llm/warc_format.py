"""Serialize WARC 1.1 records (ISO 28500), one per gzip member, and read them from any byte offset."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

# A gzip member starts with two magic bytes followed by the compression method (deflate).
GZIP_MAGIC = b"\x1f\x8b\x08"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_VERSION_PREFIX = b"WARC/1."
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
# Deflate can store this many consecutive bytes verbatim, so an archive nested in a payload can look like real records.
_MAX_STORED_BLOCK_BYTES = 65_535
_READ_AHEAD_BYTES = 1 << 20
_CHUNK_BYTES = 1 << 13


class Record(NamedTuple):
    """A WARC record with the byte range of its gzip member and its header fields keyed by lowercase name."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes

    def http_head_and_payload(self) -> tuple[str | None, bytes]:
        if not self.fields.get("content-type", "").startswith("application/http"):
            return None, self.block
        header, _, payload = self.block.partition(_BLANK_LINE)
        return header.decode("latin-1"), payload


def build_gzip_member(
    fields: Mapping[str, str | None], block: bytes, level: int = 6
) -> bytes:
    """Serialize one record as a gzip member, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return zlib.compress(
        b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE]), level, _GZIP_WBITS
    )


class Archive:
    """A buffered reader for an open `.warc.gz` file."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file = file
        self._name = name
        self._size = file.size()
        self._buffer, self._buffer_start = b"", 0

    def records_starting_in(self, start: int, end: int) -> Iterator[Record]:
        """Yield records that start in [start, end), even if they end beyond it. Raise ValueError on corruption."""
        position = self._first_record_from(start, end) if start else 0
        if position is None:
            return
        while position < end:
            record = self._record_at(position)
            if record is None:
                raise ValueError(
                    f"{self._name} has no valid WARC record at byte {position}."
                )
            yield record
            position = record.end
        # The next split resumes here and would silently skip records that are closely followed by corrupt data.
        if not self._is_record_start(position):
            raise ValueError(
                f"{self._name} has no valid WARC record at or soon after byte {position}."
            )

    def _first_record_from(self, start: int, end: int) -> int | None:
        for offset in range(start, end, _CHUNK_BYTES):
            window = self._read(
                offset, min(_CHUNK_BYTES, end - offset) + len(GZIP_MAGIC) - 1
            )
            for candidate in re.finditer(GZIP_MAGIC, window):
                if self._is_record_start(offset + candidate.start()):
                    return offset + candidate.start()
        return None

    def _is_record_start(self, start: int) -> bool:
        """Return whether valid records run from `start` to EOF, or further than a nested archive's could."""
        position = start
        while position < self._size and position - start <= _MAX_STORED_BLOCK_BYTES:
            record = self._record_at(position)
            if record is None:
                return False
            position = record.end
        return True

    def _record_at(self, start: int) -> Record | None:
        """Parse the record at `start`. Return None if its gzip data, checksum, header or length is invalid."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        position = start
        while not decompressor.eof:
            compressed = self._read(position, _CHUNK_BYTES)
            position += len(compressed)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not _VERSION_PREFIX.startswith(
                content[: len(_VERSION_PREFIX)]
            ):
                return None
        header, _, body = bytes(content).partition(_BLANK_LINE)
        fields = _parse_header_fields(header)
        if (
            not _REQUIRED_FIELDS <= fields.keys()
            or not fields["content-length"].isdecimal()
        ):
            return None
        length = int(fields["content-length"])
        if body[length:] != _BLANK_LINE:
            return None
        return Record(
            start, position - len(decompressor.unused_data), fields, body[:length]
        )

    def _read(self, start: int, size: int) -> bytes:
        end = min(start + size, self._size)
        if start < self._buffer_start or end > self._buffer_start + len(self._buffer):
            self._buffer, self._buffer_start = (
                self._file.read_at(min(_READ_AHEAD_BYTES, self._size - start), start),
                start,
            )
        return self._buffer[start - self._buffer_start : end - self._buffer_start]


def _parse_header_fields(header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}
