"""Encode WARC 1.1 records as gzip members and read them starting from any file offset."""

import io
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

# Gzip member prefix: two magic bytes followed by the deflate compression method ID.
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FRAMING = 16 + zlib.MAX_WBITS
# Deflate stores incompressible data verbatim, in blocks of at most this many bytes.
_LONGEST_STORED_BLOCK = 65_535
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 16 << 10
_MAX_HEADER_BYTES = 16 << 20


class Record(NamedTuple):
    """A record spanning bytes ``offset`` to ``end``. Header names are lowercase; corrupt records have no headers."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


def format_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    """Serialise a header section with its terminating blank line, omitting headers whose value is None."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its headers, keyed by lowercase name, and its body."""
    section, _, body = message.partition(_BLANK_LINE)
    unfolded = (
        section.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {
        name.strip().lower(): value.strip(" \t")
        for name, colon, value in fields
        if colon
    }, body


def compress_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Compress a WARC record into a standalone gzip member."""
    record = (
        format_headers("WARC/1.1", {**headers, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )
    return zlib.compress(record, level, _GZIP_FRAMING)


class Archive:
    """Reader for a WARC file with one gzip member per record."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._size = file.seek(0, io.SEEK_END)

    def _read(self, offset: int) -> bytes:
        self._file.seek(offset)
        return self._file.read(_READ_BYTES)

    def _decode(self, offset: int) -> Record | None:
        """Decode the record at ``offset``, or return None if its headers, length or gzip checksum are invalid."""
        decompressor = zlib.decompressobj(_GZIP_FRAMING)
        content = bytearray()
        position = offset
        headers, length = None, _MAX_HEADER_BYTES
        while not decompressor.eof:
            compressed = self._read(position)
            position += len(compressed)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not b"WARC/".startswith(content[:5]):
                return None
            if headers is None and (header_end := content.find(_BLANK_LINE)) >= 0:
                headers = split_headers(bytes(content[:header_end]))[0]
                block_start = header_end + len(_BLANK_LINE)
                if not headers.get("content-length", "").isdecimal():
                    return None
                length = block_start + int(headers["content-length"]) + len(_BLANK_LINE)
            if len(content) > length:
                return None
        if (
            headers is None
            or len(content) != length
            or not content.endswith(_BLANK_LINE)
        ):
            return None
        block = bytes(content[block_start : -len(_BLANK_LINE)])
        return Record(offset, position - len(decompressor.unused_data), headers, block)

    def _scan(self, start: int, stop: int) -> Record | None:
        """Return the first valid record that starts in ``[start, stop)``, or None."""
        for offset in range(start, stop, _READ_BYTES - len(_GZIP_MAGIC)):
            window, match_index = self._read(offset), -1
            while (
                0
                <= (match_index := window.find(_GZIP_MAGIC, match_index + 1))
                < stop - offset
            ):
                if record := self._decode(offset + match_index):
                    return record
        return None

    def _is_outermost(self, record: Record) -> bool:
        """Check that valid members continue to EOF, or further than an archive nested in a payload could."""
        min_end = min(record.offset + _LONGEST_STORED_BLOCK + 1, self._size)
        while record and record.end < min_end:
            record = self._decode(record.end)
        return record is not None

    def _entry_point(self, start: int, stop: int) -> int | None:
        """Find a top-level record boundary to read the range from, or None if no member starts in the range."""
        lookback = _LONGEST_STORED_BLOCK
        while start > 0:
            record = self._scan(start, stop)
            if record is None or self._is_outermost(record):
                return record and record.offset
            start, lookback = start - lookback, 2 * lookback
        return 0

    def records(self, start: int, stop: int) -> Iterator[Record]:
        """Yield the records that start in ``[start, stop)``, even if they extend past ``stop``.

        Ranges that partition the file yield each record exactly once. A run of corrupt bytes is returned
        as a single record without headers and is assigned to the same range as the preceding record.
        """
        offset = self._entry_point(start, stop)
        in_split = start == 0
        while offset is not None and offset < self._size:
            if record := self._decode(offset):
                if offset >= stop:
                    return
                in_split = offset >= start
            else:
                next_record = self._scan(offset + 1, self._size)
                record = Record(
                    offset, next_record.offset if next_record else self._size, {}, b""
                )
            if in_split:
                yield record
            offset = record.end
