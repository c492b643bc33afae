"""Length-delimited binary records.

Each record has the following little-endian layout::

    uint64  length of the payload
    uint32  masked CRC-32 of those eight bytes
    bytes   payload
    uint32  masked CRC-32 of the payload

The length has its own checksum so that readers can validate it before use. Checksums are masked
because the CRC of data that embeds its own unmasked CRC is a constant, which would hide corruption.
"""

from __future__ import annotations

import struct
import zlib
from typing import BinaryIO

_LENGTH_STRUCT = struct.Struct("<Q")
_CHECKSUM_STRUCT = struct.Struct("<I")
_HEADER_BYTES = _LENGTH_STRUCT.size + _CHECKSUM_STRUCT.size
# Standard CRC masking constant, added after rotating the checksum right by 15 bits.
_MASK_OFFSET = 0xA282EAD8


class CorruptRecordError(OSError):
    """Raised when a record is truncated or fails checksum validation."""


def _masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return _CHECKSUM_STRUCT.pack(((crc >> 15 | crc << 17) + _MASK_OFFSET) & 0xFFFFFFFF)


def encode_frame(payload: bytes) -> bytes:
    length = _LENGTH_STRUCT.pack(len(payload))
    return b"".join(
        (length, _masked_checksum(length), payload, _masked_checksum(payload))
    )


def read_frame(stream: BinaryIO) -> bytes:
    """Read and validate the record at the current stream position, and return its payload."""
    header = stream.read(_HEADER_BYTES)
    length = header[: _LENGTH_STRUCT.size]
    if header[_LENGTH_STRUCT.size :] != _masked_checksum(length):
        raise CorruptRecordError("a record's length is cut short or fails its checksum")
    payload = stream.read(_LENGTH_STRUCT.unpack(length)[0])
    if stream.read(_CHECKSUM_STRUCT.size) != _masked_checksum(payload):
        raise CorruptRecordError(
            "a record's payload is cut short or fails its checksum"
        )
    return payload
