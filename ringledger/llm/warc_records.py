"""Serialize and parse WARC 1.1 records (ISO 28500), and recover valid records from corrupt files."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa

MAX_RECORD_BYTES = 1 << 30

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_START_CANDIDATE_PATTERN = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_VERSION_LINE_BYTES = len("WARC/1.1\r\n")
_BLANK_LINE = b"\r\n\r\n"
# A header ends at a blank line. Also stop at control characters to keep the scan short in corrupt binary data.
_HEADER_END = re.compile(_BLANK_LINE + rb"|[\x00-\x08\x0e-\x1f]")
_FIELD_LINE = re.compile(r"[\w!#$%&'*+.^`|~-]+:[^\r\n]*", re.ASCII)
_MANDATORY_FIELDS = ("warc-record-id", "warc-type", "warc-date", "content-length")
_BUFFER_BYTES = 1 << 20
_READ_CHUNK_BYTES = 1 << 13
_MAX_IN_MEMORY_MEMBER_BYTES = 1 << 23
_MAX_SPARSE_CHECKPOINTS = 256
_MAX_RECENT_CHECKPOINTS = 64
_RECENT_CHECKPOINT_INTERVAL_BYTES = 1 << 18


class Record(NamedTuple):
    """A validated WARC record. Header field names are lowercase."""

    fields: dict[str, str]
    http_head: bytes
    payload: bytes


class Span(NamedTuple):
    """A byte range in a file, with either its parsed record or the ``problem`` that caused it to be quarantined."""

    offset: int
    length: int
    record: Record | None = None
    problem: str | None = None


class _CorruptRecordError(Exception):
    pass


def encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def serialize_record(
    fields: Mapping[str, object], block: bytes, compress: bool
) -> bytes:
    """Serialize a record with its length and block digest, optionally as its own gzip member. Null fields are omitted."""
    digest = encode_base32(hashlib.sha1(block).digest())
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{digest}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    record = b"".join(("\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE))
    return zlib.compress(record, wbits=_GZIP_WINDOW) if compress else record


class _BufferedFile:
    """A file reader with a single buffer, which makes backtracking after a validation failure cheap."""

    def __init__(self, file: pa.NativeFile | _StreamingGzipMember) -> None:
        self.size = file.size()
        self._file = file
        self._start = 0
        self._buffer = b""

    def read(self, offset: int, count: int) -> bytes:
        end = min(offset + count, self.size)
        if offset < end and (
            offset < self._start or end > self._start + len(self._buffer)
        ):
            read_size = min(max(count, _BUFFER_BYTES), self.size - offset)
            self._start, self._buffer = offset, self._file.read_at(read_size, offset)
        return self._buffer[offset - self._start : end - self._start]

    def find(
        self, pattern: re.Pattern[bytes], offset: int, stop: int | None = None
    ) -> int:
        """Return the offset of a short pattern's next match, or the file size if none. Scanning ends once past ``stop``."""
        for start in range(
            offset, self.size if stop is None else stop, _READ_CHUNK_BYTES
        ):
            if match := pattern.search(
                self.read(start, _READ_CHUNK_BYTES + _VERSION_LINE_BYTES)
            ):
                return start + match.start()
        return self.size


class _StreamingGzipMember:
    """A file-like view of a valid gzip member, decompressed on demand and never fully loaded into memory.

    Decompression cannot seek backwards, so reads resume from a checkpoint: the uncompressed position,
    the archive offset and the decompressor state at that point. A bounded number of sparse checkpoints
    covers the whole member, and a few more track the most recent reads.
    """

    def __init__(self, source: _BufferedFile, offset: int, size: int) -> None:
        self._source, self._size = source, size
        self._spread = [(0, offset, zlib.decompressobj(_GZIP_WINDOW))]
        self._recent = deque(maxlen=_MAX_RECENT_CHECKPOINTS)

    def size(self) -> int:
        return self._size

    def read_at(self, count: int, start: int) -> bytes:
        candidates = (
            checkpoint
            for checkpoint in (*self._spread, *self._recent)
            if checkpoint[0] <= start
        )
        checkpoint_position, resume_offset, state = max(candidates, key=itemgetter(0))
        position = checkpoint_position
        decompressor = state.copy()
        parts = []
        for chunk, offset in _inflate(self._source, resume_offset, decompressor):
            parts.append(chunk[max(start - position, 0) : start + count - position])
            position += len(chunk)
            if position >= start + count:
                break
            if position - checkpoint_position >= _RECENT_CHECKPOINT_INTERVAL_BYTES:
                checkpoint_position = position
                self._recent.append((position, offset, decompressor.copy()))
                if (
                    position - self._spread[-1][0]
                    > self._size // _MAX_SPARSE_CHECKPOINTS
                ):
                    self._spread.append(self._recent[-1])
        return b"".join(parts)


def recover_records(
    file: pa.NativeFile | _StreamingGzipMember,
    max_record_bytes: int = MAX_RECORD_BYTES,
    inflate: bool = True,
    start: int = 0,
    stop: int | None = None,
) -> Iterator[Span]:
    """Yield spans that cover every byte of a plain or compressed archive, each a valid record or a gap.

    After a validation failure, scanning resumes at the next byte and looks for a gzip member or
    version line that passes validation. A corrupt record's length is not trusted, as it could skip
    valid records. The skipped bytes form one gap, labelled with the first error. Records in the same
    gzip member share that member's span. ``max_record_bytes`` applies per record, not per member.

    Reading begins at ``start`` and ends with the span that reaches ``stop``, which is not truncated.
    """
    source = _BufferedFile(file)
    offset, gap = start, None
    while offset < source.size and (stop is None or offset < stop):
        try:
            inner_spans, end = _read_member_or_record(
                source, offset, max_record_bytes, inflate
            )
        except _CorruptRecordError as error:
            gap = gap or Span(offset, 0, problem=str(error))
            offset = source.find(_START_CANDIDATE_PATTERN, offset + 1)
            continue
        if gap:
            yield gap._replace(length=offset - gap.offset)
        yield from (
            span._replace(offset=offset, length=end - offset) for span in inner_spans
        )
        offset, gap = end, None
    if gap:
        yield gap._replace(length=offset - gap.offset)


def find_split_starts(
    file: pa.NativeFile, split_bytes: int, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[int]:
    """Yield 0, then the offset of the first valid gzip member or record in each subsequent range of ``split_bytes``.

    An offset may fall inside another record's payload. Only reading from the previous split start can detect this.
    """
    source = _BufferedFile(file)
    yield 0
    for boundary in range(split_bytes, source.size, split_bytes):
        offset = boundary - 1
        stop = min(boundary + split_bytes, source.size)
        while (
            offset := source.find(_START_CANDIDATE_PATTERN, offset + 1, stop)
        ) < stop:
            try:
                _read_member_or_record(source, offset, max_record_bytes, inflate=True)
            except _CorruptRecordError:
                continue
            yield offset
            break


def _read_member_or_record(
    source: _BufferedFile, offset: int, max_record_bytes: int, inflate: bool
) -> tuple[Iterable[Span], int]:
    if inflate and source.read(offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC:
        content, end = _read_member(source, offset)
        return recover_records(content, max_record_bytes, inflate=False), end
    record, end = _read_record(source, offset, max_record_bytes)
    return [Span(0, 0, record)], end


def _read_member(
    source: _BufferedFile, offset: int
) -> tuple[pa.NativeFile | _StreamingGzipMember, int]:
    """Return a gzip member's content and end offset, decompressing it fully first to verify the trailing checksum."""
    content, size, end = bytearray(), 0, offset
    for chunk, end in _inflate(source, offset, zlib.decompressobj(_GZIP_WINDOW)):
        size += len(chunk)
        if size <= _MAX_IN_MEMORY_MEMBER_BYTES:
            content += chunk
    if not size:
        raise _CorruptRecordError("gzip member empty")
    return (
        pa.BufferReader(content)
        if size == len(content)
        else _StreamingGzipMember(source, offset, size)
    ), end


def _inflate(
    source: _BufferedFile, offset: int, decompressor: zlib._Decompress
) -> Iterator[tuple[bytes, int]]:
    """Yield the rest of a gzip member as decompressed chunks, each with the archive offset reached so far."""
    while not decompressor.eof:
        chunk = source.read(offset, _READ_CHUNK_BYTES)
        if not chunk:
            raise _CorruptRecordError("gzip member cut short")
        try:
            decompressed = decompressor.decompress(chunk)
        except zlib.error as error:
            raise _CorruptRecordError("gzip member corrupt") from error
        offset += len(chunk) - len(decompressor.unused_data)
        yield decompressed, offset


def _read_record(
    source: _BufferedFile, offset: int, max_record_bytes: int
) -> tuple[Record, int]:
    if not _VERSION_LINE.match(source.read(offset, _VERSION_LINE_BYTES)):
        raise _CorruptRecordError("no version line")
    header_end = source.find(_HEADER_END, offset)
    if (
        source.read(header_end, len(_BLANK_LINE)) != _BLANK_LINE
        or header_end - offset > max_record_bytes
    ):
        raise _CorruptRecordError("header cut short")
    fields = _parse_fields(
        source.read(offset, header_end - offset)[_VERSION_LINE_BYTES:]
    )
    start = header_end + len(_BLANK_LINE)
    length = int(fields["content-length"])
    if source.read(start + length, len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("block does not end at its length")
    if length > max_record_bytes:
        raise _CorruptRecordError("record too large")

    http_head = b""
    payload = source.read(start, length)
    _verify_digest(fields.get("warc-block-digest"), payload, "block")
    if fields.get("content-type", "").startswith("application/http"):
        http_head, _, payload = payload.partition(_BLANK_LINE)
    # Skip revisit, segmented and truncated records: they do not contain the full payload that their digest covers.
    if fields["warc-type"] != "revisit" and not fields.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        _verify_digest(fields.get("warc-payload-digest"), payload, "payload")
    return Record(fields, http_head, payload), start + length + len(_BLANK_LINE)


def _parse_fields(header: bytes) -> dict[str, str]:
    fields = {}
    for line in re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    ):
        name, _, value = line.partition(":")
        name = name.lower()
        if not _FIELD_LINE.fullmatch(line) or (
            name in fields and name in _MANDATORY_FIELDS
        ):
            raise _CorruptRecordError("malformed header")
        fields[name] = value.strip(" \t")
    if not all(map(fields.get, _MANDATORY_FIELDS)) or not re.fullmatch(
        r"[0-9]{1,18}", fields["content-length"]
    ):
        raise _CorruptRecordError("mandatory field missing or malformed")
    return fields


def _verify_digest(digest_header: str | None, data: bytes, digest_type: str) -> None:
    """Verify a Base32 or hex digest. Missing digests and unsupported algorithms are skipped."""
    algorithm, _, expected = (digest_header or "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        if expected.rstrip("=") not in (
            encode_base32(digest).lower().rstrip("="),
            digest.hex(),
        ):
            raise _CorruptRecordError(f"{digest_type} digest differs")
