"""Serialize WARC records (ISO 28500) and parse WARC files, recovering from corruption at any offset."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator, Mapping
from itertools import chain, islice
from typing import Any, BinaryIO, NamedTuple

CRLF = b"\r\n"
BLANK_LINE = CRLF + CRLF
VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 16 + zlib.MAX_WBITS
MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

CHUNK_BYTES = 16 * 1024
PAGE_BYTES = 16 * 1024**2
# Each record becomes one row. Records above these limits are quarantined to avoid executor OOMs.
MAX_HEADER_BYTES = 16 * 1024**2
MAX_BLOCK_BYTES = 1024**3

_RECORD_START_PATTERN = re.compile(
    b"|".join(map(re.escape, (GZIP_MAGIC, *VERSION_LINES)))
)
_FIELD_PATTERN = re.compile(rb"([\w.-]+):(.*)\r\n", re.DOTALL)


class CorruptRecordError(Exception):
    """Raised when a record fails validation. The message identifies the failed check."""


class Record(NamedTuple):
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP header removed."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


class Span(NamedTuple):
    """A byte range of a file, with either its parsed record or the reason it could not be parsed."""

    start: int
    end: int
    record: Record | None = None
    damage: str | None = None


def format_sha1_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def serialize_record(
    fields: Mapping[str, object], block: bytes, compress: bool
) -> bytes:
    """Serialize a record with its length and block digest, as a separate gzip member if ``compress`` is set."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = b"".join((VERSION_LINES[-1], header.encode(), CRLF, block, BLANK_LINE))
    return zlib.compress(record, wbits=GZIP_WBITS) if compress else record


def scan(source: BinaryIO, size: int, in_member: bool = False) -> Iterator[Span]:
    """Yield spans covering every byte of a file, each a valid record or a corrupt range.

    After a validation failure, the scan retries at each later gzip magic number or version line until a
    record passes all checks. The skipped bytes form one corrupt span, with the first failure as its reason.
    """
    position, corrupt_span = 0, None
    while position < size:
        source.seek(position)
        is_member = not in_member and source.read(len(GZIP_MAGIC)) == GZIP_MAGIC
        try:
            spans = (
                _read_gzip_member(source, position)
                if is_member
                else [_read_record(source, position, size)]
            )
        except CorruptRecordError as error:
            corrupt_span = corrupt_span or Span(position, size, damage=str(error))
            position = _find_next_record_start(source, position + 1, size)
            continue
        if corrupt_span:
            yield corrupt_span._replace(end=position)
        for span in spans:
            yield span
        position, corrupt_span = span.end, None
    if corrupt_span:
        yield corrupt_span


def _find_next_record_start(source: BinaryIO, position: int, size: int) -> int:
    for start in range(position, size, CHUNK_BYTES):
        source.seek(start)
        if match := _RECORD_START_PATTERN.search(
            source.read(CHUNK_BYTES + len(VERSION_LINES[0]))
        ):
            return start + match.start()
    return size


class _GzipMemberReader(io.RawIOBase):
    """Seekable reader for a gzip member of any size that keeps one decompressed page in memory at a time.

    The whole member is validated on construction. The decompressor state is saved before each page so
    that the page can be decompressed again on demand.
    """

    def __init__(self, source: BinaryIO, start: int) -> None:
        self._source = source
        self._page_starts = []
        self._states = []
        self.size = 0
        decompressor = zlib.decompressobj(GZIP_WBITS)
        position = start
        while not decompressor.eof:
            self._page_starts.append(self.size)
            self._states.append((decompressor.copy(), position))
            position = self._load(len(self._states) - 1, decompressor, position)
            self.size += len(self._page)
        self.end = position - len(decompressor.unused_data)
        self._at = 0

    def content(self) -> BinaryIO:
        return (
            io.BytesIO(self._page)
            if len(self._states) == 1
            else io.BufferedReader(self)
        )

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._at = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._at, io.SEEK_END: self.size}[whence]
        )
        return self._at

    def readinto(self, buffer: memoryview) -> int:
        page_idx = bisect_right(self._page_starts, self._at) - 1
        if page_idx != self._page_no:
            decompressor, position = self._states[page_idx]
            self._load(page_idx, decompressor.copy(), position)
        offset = self._at - self._page_starts[page_idx]
        chunk = self._page[offset : offset + len(buffer)]
        buffer[: len(chunk)] = chunk
        self._at += len(chunk)
        return len(chunk)

    def _load(self, page_idx: int, decompressor: Any, position: int) -> int:
        """Decompress the page at source offset ``position`` and return the source offset of the next page."""
        self._source.seek(position)
        page = io.BytesIO()
        while not decompressor.eof and page.tell() < PAGE_BYTES:
            chunk = self._source.read(CHUNK_BYTES)
            if not chunk:
                raise CorruptRecordError("truncated gzip member")
            try:
                page.write(decompressor.decompress(chunk))
            except zlib.error:
                raise CorruptRecordError("corrupt gzip member") from None
        self._page_no, self._page = page_idx, page.getvalue()
        return self._source.tell()


def _read_gzip_member(source: BinaryIO, start: int) -> Iterator[Span]:
    """Return the valid and corrupt spans in a gzip member, each with the byte range of the whole member."""
    member = _GzipMemberReader(source, start)
    spans = scan(member.content(), member.size, in_member=True)
    # Corrupt spans are never consecutive, so a member with any valid record has one in its first two spans.
    first_spans = list(islice(spans, 2))
    if not any(span.record for span in first_spans):
        raise CorruptRecordError(
            first_spans[0].damage if first_spans else "empty gzip member"
        )
    return (
        span._replace(start=start, end=member.end) for span in chain(first_spans, spans)
    )


def _read_record(source: BinaryIO, start: int, size: int) -> Span:
    source.seek(start)
    if source.read(len(VERSION_LINES[0])) not in VERSION_LINES:
        raise CorruptRecordError("no version line")
    fields = _read_fields(source)
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise CorruptRecordError("malformed length")
    block_start = source.tell()
    length = int(fields["content-length"])
    end = block_start + length + len(BLANK_LINE)
    if end > size:
        raise CorruptRecordError("truncated record")
    # Check the trailer first so that a corrupt length never loads a large part of the file.
    source.seek(block_start + length)
    if source.read(len(BLANK_LINE)) != BLANK_LINE:
        raise CorruptRecordError("wrong length")
    if length > MAX_BLOCK_BYTES:
        raise CorruptRecordError("oversized record")
    source.seek(block_start)
    record = Record(fields, source.read(length))
    if "warc-block-digest" in fields:
        _check_digest(fields["warc-block-digest"], record.block)
    elif "warc-payload-digest" in fields and fields["warc-type"] != "revisit":
        _check_digest(fields["warc-payload-digest"], record.payload)
    return Span(start, end, record)


def _read_fields(source: BinaryIO) -> dict[str, str]:
    fields, name, remaining_bytes = {}, None, MAX_HEADER_BYTES
    while (line := source.readline(remaining_bytes)) != CRLF:
        remaining_bytes -= len(line)
        if name and line.startswith((b" ", b"\t")):
            fields[name] += " " + line.strip().decode(errors="replace")
        elif match := _FIELD_PATTERN.fullmatch(line):
            name = match[1].decode().lower()
            # A truncated header runs into the next record's header, which shows up as a repeated field.
            if name in fields and name in MANDATORY_FIELDS:
                raise CorruptRecordError("repeated mandatory field")
            fields[name] = match[2].strip().decode(errors="replace")
        else:
            raise CorruptRecordError("malformed header")
    if not all(name in fields for name in MANDATORY_FIELDS):
        raise CorruptRecordError("missing mandatory field")
    return fields


def _check_digest(labelled_digest: str, content: bytes) -> None:
    algorithm, _, expected_digest = labelled_digest.lower().partition(":")
    if algorithm in DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if expected_digest.rstrip("=") not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        ):
            raise CorruptRecordError("wrong digest")
