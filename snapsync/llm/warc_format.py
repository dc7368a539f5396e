"""Serialise WARC records (ISO 28500) and recover them from a possibly corrupt file.

A file is a sequence of units: gzip members, or uncompressed records that begin with a version line. A unit is accepted
only if it passes every check: checksum, header syntax, length, terminator and digests. After a failed check, the reader
scans for the start of the next valid unit and reports the skipped bytes as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

MAX_UNIT_BYTES = 256 << 20

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d{1,2}\r\n")
_UNIT_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_LONGEST_START = len(b"WARC/0.17\r\n")
_FIELD = re.compile(r"([!-9;-~]+):[ \t]*(.*)")
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_READ_BYTES = 1 << 13


class Record(NamedTuple):
    """A valid WARC record. `offset` and `length` refer to the enclosing unit, and field names are lowercase."""

    offset: int
    length: int
    fields: dict[str, str]
    http_head: bytes
    payload: bytes


class Gap(NamedTuple):
    """A byte range with no valid record. `fault` identifies the check that failed at its start."""

    offset: int
    length: int
    fault: str


class _ValidationError(Exception):
    pass


def compute_labelled_digest(data: bytes) -> str:
    """Return the SHA-1 of `data` in WARC digest format: `sha1:<base32>`."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def digest_to_hex(labelled_digest: str | None) -> str | None:
    """Convert a base32 or base16 digest field to lowercase hex."""
    algorithm, _, value = (labelled_digest or "").lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    value = value.rstrip("=")
    try:
        is_hex = len(value) == 2 * hashlib.new(algorithm).digest_size
        return (
            bytes.fromhex(value)
            if is_hex
            else base64.b32decode(value + "=" * (-len(value) % 8), True)
        ).hex()
    except ValueError:
        return None


def serialise_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialise an uncompressed record, adding the content length and block digest fields."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": compute_labelled_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in all_fields.items())]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _read_fields(stream: BinaryIO, max_bytes: int) -> dict[str, str]:
    if not _VERSION_LINE.fullmatch(stream.readline(_LONGEST_START)):
        raise _ValidationError("no_record_start")
    fields, name = {}, None
    while (line := stream.readline(max_bytes)) != b"\r\n":
        max_bytes -= len(line)
        text = line.decode(errors="replace").rstrip(" \t\r\n")
        if not line.endswith(b"\r\n"):
            raise _ValidationError(
                "bad_header" if line.endswith(b"\n") else "truncated"
            )
        if name and line[0] in b" \t":
            fields[name] += f" {text.lstrip()}"
        # A duplicate required field indicates a truncated header that runs into the next record's header.
        elif (field := _FIELD.fullmatch(text)) and (
            name := field[1].lower()
        ) not in _REQUIRED_FIELDS & fields.keys():
            fields[name] = field[2]
        else:
            raise _ValidationError("bad_header")
    if not _REQUIRED_FIELDS <= fields.keys() or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise _ValidationError("bad_header")
    return fields


def _check_digest(labelled_digest: str | None, data: bytes) -> None:
    algorithm = (labelled_digest or "").lower().partition(":")[0]
    if algorithm in _DIGEST_ALGORITHMS and hashlib.new(
        algorithm, data
    ).hexdigest() != digest_to_hex(labelled_digest):
        raise _ValidationError("bad_digest")


def _read_record(
    stream: BinaryIO, size: int, max_bytes: int
) -> tuple[dict[str, str], bytes, bytes]:
    fields = _read_fields(stream, max_bytes)
    start = stream.tell()
    length = int(fields["content-length"])
    if length > max_bytes:
        raise _ValidationError("oversized")
    if start + length + len(_BLANK_LINE) > size:
        raise _ValidationError("truncated")
    # Check the terminator first to avoid a large read when the length is corrupt.
    stream.seek(start + length)
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise _ValidationError("bad_length")
    stream.seek(start)
    block = stream.read(length)
    stream.seek(len(_BLANK_LINE), io.SEEK_CUR)
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    http_head, _, payload = (
        block.partition(_BLANK_LINE) if is_http else (b"", b"", block)
    )
    if "warc-block-digest" in fields:
        _check_digest(fields["warc-block-digest"], block)
    elif (
        fields["warc-type"] != "revisit"
        and "warc-truncated" not in fields
        and b"chunked" not in http_head.lower()
    ):
        _check_digest(fields.get("warc-payload-digest"), payload)
    return fields, http_head, payload


def _decompress_member(stream: BinaryIO, max_bytes: int) -> bytearray:
    decompressor = zlib.decompressobj(wbits=31)
    content = bytearray()
    while not decompressor.eof:
        if not (compressed := stream.read(_READ_BYTES)):
            raise _ValidationError("truncated")
        try:
            content += decompressor.decompress(compressed)
        except zlib.error:
            raise _ValidationError("bad_gzip") from None
        if len(content) > max_bytes:
            raise _ValidationError("oversized")
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return content


def _read_unit(
    stream: BinaryIO, offset: int, size: int, max_bytes: int
) -> list[Record]:
    """Read the records in the unit at `offset`, leaving the stream positioned at the end of the unit."""
    stream.seek(offset)
    is_gzip = stream.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    stream.seek(offset)
    if is_gzip:
        content, parsed = _decompress_member(stream, max_bytes), []
        decompressed = io.BytesIO(content)
        while decompressed.tell() < len(content):
            parsed.append(_read_record(decompressed, len(content), max_bytes))
    else:
        parsed = [_read_record(stream, size, max_bytes)]
    return [Record(offset, stream.tell() - offset, *parts) for parts in parsed]


def _find_next_unit_start(stream: BinaryIO, offset: int, size: int) -> int:
    """Return the position of the first candidate unit at or after `offset`, or the file size if there is none."""
    for start in range(offset, size, _READ_BYTES):
        stream.seek(start)
        match = _UNIT_START.search(stream.read(_READ_BYTES + _LONGEST_START))
        if match and match.start() < _READ_BYTES:
            return start + match.start()
    return size


def recover_records(
    stream: BinaryIO, size: int, max_unit_bytes: int = MAX_UNIT_BYTES
) -> Iterator[Record | Gap]:
    """Yield records and gaps in order from a seekable file of `size` bytes, holding one unit in memory at a time."""
    offset, gap = 0, None
    while offset < size:
        try:
            records = _read_unit(stream, offset, size, max_unit_bytes)
        except _ValidationError as error:
            gap = gap or Gap(offset, 0, str(error))
            offset = _find_next_unit_start(stream, offset + 1, size)
            continue
        if gap:
            yield gap._replace(length=offset - gap.offset)
        offset, gap = stream.tell(), None
        yield from records
    if gap:
        yield gap._replace(length=size - gap.offset)
