"""Serialize WARC records (ISO 28500) and recover valid records from corrupt files."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import pyarrow as pa

# Records or gzip members with a larger declared or decompressed size are quarantined, not loaded.
MAX_RECORD_BYTES = 1 << 30

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 31
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_POSSIBLE_START = re.compile(_VERSION_LINE.pattern + b"|" + _GZIP_MAGIC)
_START_BYTES = len(b"WARC/1.1\r\n")
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}

_STEP_BYTES = 1 << 13
_BUFFER_BYTES = 1 << 22
_MAX_HEADER_BYTES = 1 << 24


@dataclass(frozen=True)
class Record:
    """A valid record. ``offset`` and ``length`` locate it, or its gzip member, in the file."""

    offset: int
    length: int
    headers: dict[str, str]
    block: bytes

    def content(self) -> tuple[dict[str, str], bytes]:
        """Return the HTTP headers (empty unless the block is an HTTP message) and the payload."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return {}, self.block
        head, _, payload = self.block.partition(_BLANK_LINE)
        return _parse_fields(head), payload


@dataclass(frozen=True)
class CorruptRange:
    """A quarantined byte range, with the reason validation failed at its start."""

    offset: int
    length: int
    reason: str


class CorruptRecordError(Exception):
    """Raised when the bytes at an offset are not a valid record or gzip member."""


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record with its non-null headers, adding the block's length and digest."""
    integrity_headers = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    return b"".join(
        [encode_head("WARC/1.1", {**headers, **integrity_headers}), block, _BLANK_LINE]
    )


def encode_head(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize the header section of a WARC record or an HTTP message."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def recover_records(
    file: pa.NativeFile, in_member: bool = False
) -> Iterator[Record | CorruptRange]:
    """Yield the valid records and corrupt ranges of a plain or gzipped archive, in file order.

    After a validation failure, parsing resumes at the next gzip header or version line that passes
    all checks. Records and corrupt ranges together cover every byte. Field names are lowercased.
    """
    reader = _BufferedReader(file)
    position, corrupt_range = 0, None
    while position < reader.size:
        try:
            if not in_member and reader.read(position, len(_GZIP_MAGIC)) == _GZIP_MAGIC:
                entries = _read_member(reader, position)
            else:
                entries = [_read_record(reader, position)]
        except CorruptRecordError as error:
            corrupt_range = corrupt_range or CorruptRange(position, 0, str(error))
            position = reader.next_possible_start(position + 1)
            continue
        if corrupt_range:
            yield replace(corrupt_range, length=position - corrupt_range.offset)
        yield from entries
        position = position + entries[0].length
        corrupt_range = None
    if corrupt_range:
        yield replace(corrupt_range, length=reader.size - corrupt_range.offset)


class _BufferedReader:
    """A random-access file reader backed by a single bounded buffer."""

    def __init__(self, file: pa.NativeFile):
        self.size = file.size()
        self._file = file
        self._start, self._buffer = 0, b""

    def read(self, position: int, length: int) -> bytes:
        end = min(position + length, self.size)
        if position >= end:
            return b""
        if position < self._start or end > self._start + len(self._buffer):
            read_size = min(max(length, _BUFFER_BYTES), self.size - position)
            self._start, self._buffer = position, self._file.read_at(
                read_size, position
            )
        return self._buffer[position - self._start : end - self._start]

    def next_possible_start(self, position: int) -> int:
        for start in range(position, self.size, _STEP_BYTES):
            if match := _POSSIBLE_START.search(
                self.read(start, _STEP_BYTES + _START_BYTES)
            ):
                return start + match.start()
        return self.size


def _read_member(reader: _BufferedReader, offset: int) -> list[Record | CorruptRange]:
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    content, position = bytearray(), offset
    while not decompressor.eof:
        compressed = reader.read(position, _STEP_BYTES)
        if not compressed:
            raise CorruptRecordError("truncated gzip member")
        try:
            content += decompressor.decompress(compressed)
        except zlib.error as error:
            raise CorruptRecordError("corrupt gzip member") from error
        if len(content) > MAX_RECORD_BYTES:
            raise CorruptRecordError("oversized gzip member")
        position += len(compressed) - len(decompressor.unused_data)
    if not content:
        raise CorruptRecordError("empty gzip member")
    entries = recover_records(pa.BufferReader(content), in_member=True)
    return [
        replace(entry, offset=offset, length=position - offset) for entry in entries
    ]


def _read_record(reader: _BufferedReader, offset: int) -> Record:
    head = _read_head(reader, offset)
    headers = _parse_fields(head)
    if not _MANDATORY_FIELDS <= headers.keys():
        raise CorruptRecordError("missing mandatory field")
    content_length = headers["content-length"]
    if (
        not re.fullmatch(r"[0-9]{1,18}", content_length)
        or int(content_length) > MAX_RECORD_BYTES
    ):
        raise CorruptRecordError("invalid content length")
    start = offset + len(head) + len(_BLANK_LINE)
    end = start + int(content_length)
    if reader.read(end, len(_BLANK_LINE)) != _BLANK_LINE:
        raise CorruptRecordError("block does not end where its length says")
    block = reader.read(start, end - start)
    if not _digest_matches(headers.get("warc-block-digest", ""), block):
        raise CorruptRecordError("block digest mismatch")
    return Record(offset, end + len(_BLANK_LINE) - offset, headers, block)


def _read_head(reader: _BufferedReader, offset: int) -> bytes:
    if not _VERSION_LINE.match(reader.read(offset, _START_BYTES)):
        raise CorruptRecordError("no version line")
    for length in _STEP_BYTES, _MAX_HEADER_BYTES:
        head, terminator, _ = reader.read(offset, length).partition(_BLANK_LINE)
        # Reject a second version line, or a truncated header would absorb the next record's fields.
        if terminator and not _VERSION_LINE.search(head, 1):
            return head
    raise CorruptRecordError("unterminated header")


def _parse_fields(head: bytes) -> dict[str, str]:
    lines = _FOLDED_LINE.sub(" ", head.decode(errors="replace")).split("\r\n")[1:]
    fields = (line.partition(":") for line in lines)
    return {
        name.strip().lower(): value.strip(" \t")
        for name, colon, value in fields
        if colon
    }


def _digest_matches(digest_header: str, block: bytes) -> bool:
    """Verify a hex or Base32 digest. Missing digests and unknown algorithms are accepted."""
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    if expected == digest.hex():
        return True
    return expected.rstrip("=") == base64.b32encode(digest).decode().lower().rstrip("=")
