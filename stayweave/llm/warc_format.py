"""Serialize and parse the Zstandard WARC format: a dictionary frame, then one frame per record."""

from __future__ import annotations

import base64
import hashlib
import math
import struct
from collections.abc import Iterator, Mapping
from typing import NamedTuple, Protocol

import zstandard

# Zstandard frame magic numbers, including the one WARC reserves for the dictionary frame.
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_MAGIC = 0x184D2A5D
FIRST_SKIPPABLE_MAGIC = 0x184D2A50

# Supported WARC versions and the header fields required in every record.
VERSIONS = (b"WARC/1.0", b"WARC/1.1")
MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")

MAX_RECORD_BYTES = 1 << 30
_BLANK_LINE = b"\r\n\r\n"
_HEAD_BYTES = 8
_MAX_FRAME_HEADER_BYTES = 18
_READ_BYTES = 1 << 20


class ByteSource(Protocol):
    """The subset of the `bytes` interface the reader uses, so files need not fit in memory."""

    def __len__(self) -> int: ...

    def __getitem__(self, span: slice, /) -> bytes: ...


class InvalidRecordError(ValueError):
    """A frame or record is malformed."""


class Record(NamedTuple):
    """A validated WARC record with lowercase header field names."""

    fields: dict[str, str]
    http_fields: dict[str, str]
    payload: bytes


def serialize_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize header fields and a content block into a complete WARC record."""
    lines = [
        f"{name}: {value}"
        for name, value in {**fields, "Content-Length": len(block)}.items()
    ]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build a file's leading dictionary frame, or return empty bytes if there is no dictionary."""
    return (
        struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary
        if dictionary
        else b""
    )


def read_records(
    archive: ByteSource,
    start: int = 0,
    end: int | None = None,
    max_record_bytes: int | None = MAX_RECORD_BYTES,
) -> Iterator[tuple[int, Record | InvalidRecordError]]:
    """Yield each frame's offset with its record or error, continuing past invalid frames.

    Only frames that begin in `[start, end)` are read. See `find_split_offsets`.
    """
    try:
        decompressor, offset = _load_dictionary(archive)
    except (InvalidRecordError, zstandard.ZstdError) as error:
        yield start, InvalidRecordError(f"unusable dictionary: {error}")
        return
    offset = max(offset, start)
    while offset < (len(archive) if end is None else end):
        try:
            next_offset = _find_frame_end(archive, offset)
            if archive[offset : offset + 4] == FRAME_MAGIC:
                data = _decompress(
                    decompressor, archive, offset, next_offset, max_record_bytes
                )
                yield offset, _try_parse_record(data)
        except (InvalidRecordError, zstandard.ZstdError) as error:
            yield offset, InvalidRecordError(f"damaged frame: {error}")
            next_offset = _find_next_frame(archive, offset)
        offset = next_offset


def find_split_offsets(archive: ByteSource, split_bytes: int) -> list[int]:
    """Return frame offsets about `split_bytes` apart, without decompressing any data."""
    split_offsets, offset = [0], 0
    while offset < len(archive):
        if offset - split_offsets[-1] >= split_bytes:
            split_offsets.append(offset)
        try:
            offset = _find_frame_end(archive, offset)
        except (InvalidRecordError, zstandard.ZstdError):
            offset = _find_next_frame(archive, offset)
    return split_offsets


def parse_record(data: bytes) -> Record:
    """Parse a record and validate its version, required fields, length and payload digest."""
    header, separator, body = data.partition(_BLANK_LINE)
    version, _, header_lines = header.partition(b"\r\n")
    if not separator or version not in VERSIONS:
        raise InvalidRecordError("no WARC header")
    fields = _parse_header_fields(header_lines, strict=True)
    if missing := [name for name in MANDATORY_FIELDS if not fields.get(name)]:
        raise InvalidRecordError(f"missing {', '.join(missing)}")
    if parse_content_length(fields) != len(body) - len(
        _BLANK_LINE
    ) or not body.endswith(_BLANK_LINE):
        raise InvalidRecordError("Content-Length does not match the block")
    payload = body[: -len(_BLANK_LINE)]
    http_fields = {}
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(_BLANK_LINE)
        http_fields = _parse_header_fields(
            http_header.partition(b"\r\n")[2], strict=False
        )
    # These records do not store the payload verbatim, so their digest cannot be verified.
    skip_digest_check = (
        fields["warc-type"] == "revisit"
        or "warc-truncated" in fields
        or "transfer-encoding" in http_fields
    )
    if not skip_digest_check and not _digest_matches(
        fields.get("warc-payload-digest", ""), payload
    ):
        raise InvalidRecordError("WARC-Payload-Digest does not match the payload")
    return Record(fields, http_fields, payload)


def parse_content_length(fields: Mapping[str, str]) -> int | None:
    """The value of Content-Length, if it is a number."""
    value = fields.get("content-length", "")
    return (
        int(value) if value.isascii() and value.isdigit() and len(value) < 19 else None
    )


def _try_parse_record(data: bytes | None) -> Record | InvalidRecordError:
    if data is None:
        return InvalidRecordError("larger than max_record_bytes")
    try:
        return parse_record(data)
    except InvalidRecordError as error:
        return error


def _load_dictionary(archive: ByteSource) -> tuple[zstandard.ZstdDecompressor, int]:
    default_decompressor = zstandard.ZstdDecompressor()
    if archive[0:4] != DICTIONARY_MAGIC.to_bytes(4, "little"):
        return default_decompressor, 0
    end = _find_frame_end(archive, 0)
    dictionary = archive[_HEAD_BYTES:end]
    if dictionary.startswith(FRAME_MAGIC):
        dictionary = _decompress(
            default_decompressor, archive, _HEAD_BYTES, end, MAX_RECORD_BYTES
        )
    if dictionary is None:
        raise InvalidRecordError("too large")
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary)), end


def _find_frame_end(archive: ByteSource, start: int) -> int:
    """Return the end offset of the frame at `start`, using the sizes in its block headers."""
    header = archive[start : start + _MAX_FRAME_HEADER_BYTES]
    if len(header) < _HEAD_BYTES:
        raise InvalidRecordError("cut off")
    magic, size = struct.unpack_from("<II", header)
    if magic & ~0xF == FIRST_SKIPPABLE_MAGIC:
        end = start + _HEAD_BYTES + size
    elif header.startswith(FRAME_MAGIC):
        end = start + zstandard.frame_header_size(header)
        is_last_block = False
        while not is_last_block and end <= len(archive):
            block_header = int.from_bytes(archive[end : end + 3], "little")
            is_last_block = block_header & 1
            is_rle_block = block_header >> 1 & 3 == 1
            end += 3 + (1 if is_rle_block else block_header >> 3)
        end += 4 * zstandard.get_frame_parameters(header).has_checksum
    else:
        raise InvalidRecordError("not a Zstandard frame")
    if end > len(archive):
        raise InvalidRecordError("cut off")
    return end


def _find_next_frame(archive: ByteSource, offset: int) -> int:
    """Return the position of the next frame magic number after `offset`, or the archive length."""
    for start in range(offset + 1, len(archive), _READ_BYTES):
        index = archive[start : start + _READ_BYTES + len(FRAME_MAGIC)].find(
            FRAME_MAGIC
        )
        if index >= 0:
            return start + index
    return len(archive)


def _decompress(
    decompressor: zstandard.ZstdDecompressor,
    archive: ByteSource,
    start: int,
    end: int,
    max_bytes: int | None,
) -> bytes | None:
    """Decompress a frame, returning None as soon as its content is known to exceed `max_bytes`."""
    content_size = zstandard.frame_content_size(
        archive[start : start + _MAX_FRAME_HEADER_BYTES]
    )
    max_bytes = math.inf if max_bytes is None else max_bytes
    if content_size > max_bytes:
        return None
    # Use small chunks when the content size is unknown, since each chunk may expand enormously.
    chunk_size = _READ_BYTES if content_size >= 0 else _READ_BYTES >> 10
    stream = decompressor.decompressobj()
    data = bytearray()
    for offset in range(start, end, chunk_size):
        data += stream.decompress(archive[offset : min(offset + chunk_size, end)])
        if len(data) > max_bytes:
            return None
    if not stream.eof:
        raise InvalidRecordError("cut off")
    return bytes(data)


def _parse_header_fields(lines: bytes, strict: bool) -> dict[str, str]:
    unfolded = (
        lines.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields = {}
    for line in unfolded.split("\r\n"):
        name, colon, value = line.partition(":")
        if colon:
            fields[name.strip().lower()] = value.strip()
        elif strict:
            raise InvalidRecordError("header line without a colon")
    return fields


def _digest_matches(labelled_digest: str, payload: bytes) -> bool:
    """Check a hex or Base32 digest against the payload. Unknown algorithms always pass."""
    algorithm, _, expected = labelled_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, payload).digest()
    return expected == digest.hex() or (
        expected.rstrip("=") == base64.b32encode(digest).decode().lower().rstrip("=")
    )
