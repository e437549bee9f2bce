"""Encode and parse individual WARC 1.1 records (ISO 28500), uncompressed or one per gzip member."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa

_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_INITIAL_READ_BYTES = 2048
_MAX_READ_BYTES = 1024 * 1024
_VERSION_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*(?=\r\n)", re.IGNORECASE
)


@dataclass(frozen=True)
class Record:
    """A WARC record with its header ``fields``, keyed by lowercase name, and its content ``block``."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers removed."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


@dataclass(frozen=True)
class _Header:
    """A cached header scan. ``span`` runs up to a blank line; records beginning in ``starts`` share one successor."""

    span: range
    starts: range = range(0)
    successor: int | None = None


def base32_sha1(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest that WARC archives use to compare payloads."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_record(
    fields: Mapping[str, str | None], block: bytes, *, compressed: bool
) -> bytes:
    """Serialize a record, omitting fields set to ``None``. Field values must not contain line breaks."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    record = b"".join([header, _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, 1, _GZIP_WBITS) if compressed else record


class Split:
    """A byte range of an archive, buffered in memory. Records that start in it are read in full, even past its end."""

    def __init__(
        self, file: pa.NativeFile, start: int, end: int, *, compressed: bool
    ) -> None:
        self._file = file
        self._size = file.size()
        self._compressed = compressed
        self._magic = _GZIP_MAGIC if compressed else _PLAIN_MAGIC
        self.start, self.end = start, min(end, self._size)
        self._data = file.read_at(
            min(self.end + len(self._magic) - 1, self._size) - start, start
        )
        self._header = _Header(range(0))

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the offset and successor offset of each candidate record, including those embedded in a payload."""
        buffer_pos = self._data.find(self._magic)
        while buffer_pos >= 0:
            offset = self.start + buffer_pos
            successor = (
                self._inflate(offset)[1]
                if self._compressed
                else self._plain_successor(offset)
            )
            if successor is not None:
                yield offset, successor
            buffer_pos = self._data.find(self._magic, buffer_pos + 1)

    def record_at(self, offset: int) -> tuple[Record, int] | None:
        """Return the record at ``offset`` and its successor's offset, or ``None`` if no complete record starts there."""
        if self._compressed:
            content, successor = self._inflate(offset)
        elif (successor := self._plain_successor(offset)) is not None:
            content = self._read(offset, successor - offset)
        return None if successor is None else (_parse_record(content), successor)

    def _read(self, offset: int, size: int) -> bytes:
        size = min(size, self._size - offset)
        buffer_pos = offset - self.start
        if size <= 0:
            return b""
        return (
            self._data[buffer_pos : buffer_pos + size]
            if buffer_pos + size <= len(self._data)
            else self._file.read_at(size, offset)
        )

    def _plain_successor(self, offset: int) -> int | None:
        """Return the successor offset of an uncompressed record, or ``None`` if the record is invalid.

        Candidates before the same blank line share a cached scan, so a payload full of them takes linear time.
        """
        if not _VERSION_PATTERN.match(self._read(offset, _INITIAL_READ_BYTES)):
            return None
        if offset not in self._header.span:
            self._header = self._scan_header(offset)
        return self._header.successor if offset in self._header.starts else None

    def _scan_header(self, offset: int) -> _Header:
        read_size = _INITIAL_READ_BYTES
        while (
            _BLANK_LINE not in (data := self._read(offset, read_size))
            and len(data) == read_size
        ):
            read_size *= 8
        span = range(offset, offset + len(data.partition(_BLANK_LINE)[0]))
        record_length = _record_length(data)
        if (
            record_length is None
            or self._read(offset + record_length - len(_BLANK_LINE), len(_BLANK_LINE))
            != _BLANK_LINE
        ):
            return _Header(span)
        return _Header(
            span,
            range(offset, offset + _find_content_length(data).start()),
            offset + record_length,
        )

    def _inflate(self, offset: int) -> tuple[bytes, int | None]:
        """Decompress the gzip member at ``offset``; return its content and end offset if it is exactly one record."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        read_size = _INITIAL_READ_BYTES
        record_length = None
        while not decompressor.eof and (chunk := self._read(offset, read_size)):
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                break
            record_length = record_length or _record_length(content)
            if not _PLAIN_MAGIC.startswith(content[: len(_PLAIN_MAGIC)]) or len(
                content
            ) > (record_length or len(content)):
                break
            offset = offset + len(chunk) - len(decompressor.unused_data)
            read_size = min(4 * read_size, _MAX_READ_BYTES)
        return (
            (bytes(content), offset)
            if decompressor.eof and len(content) == record_length
            else (b"", None)
        )


def _find_content_length(data: bytes) -> re.Match[bytes] | None:
    """Find the last ``Content-Length`` in the header at the start of ``data``, if that header is complete."""
    header_end = data.find(_BLANK_LINE) if _VERSION_PATTERN.match(data) else -1
    return max(
        _CONTENT_LENGTH_PATTERN.finditer(data, 0, header_end + 2),
        key=re.Match.start,
        default=None,
    )


def _record_length(data: bytes) -> int | None:
    """Compute the total length of the record at the start of ``data`` from its header."""
    length_match = _find_content_length(data)
    return (
        data.find(_BLANK_LINE) + int(length_match[1]) + 2 * len(_BLANK_LINE)
        if length_match
        else None
    )


def _parse_record(content: bytes) -> Record:
    header, _, body = content.partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    fields = {
        name.strip().lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    return Record(fields, body[: -len(_BLANK_LINE)])
