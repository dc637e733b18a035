"""Serialize and parse WARC 1.1 records (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

READ_BYTES = 1 << 15

# Spark cannot store a larger value, so no record written from a DataFrame exceeds this limit.
MAX_RECORD_BYTES = (1 << 31) + (1 << 20)

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"


class WarcError(ValueError):
    """Raised when an archive is corrupt."""


class WarcRecord(NamedTuple):
    """A verified record: header fields keyed by lowercase name, and the content block without HTTP headers."""

    fields: dict[str, str]
    payload: bytes


def format_digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in WARC header format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def parse_digest(header_value: str) -> tuple[str, bytes]:
    """Parse a Base32 or hexadecimal digest header into its algorithm name and raw digest."""
    algorithm, _, value = header_value.partition(":")
    try:
        hasher = hashlib.new(algorithm.lower().replace("-", ""))
        if len(value := value.rstrip("=")) == 2 * hasher.digest_size:
            return hasher.name, bytes.fromhex(value)
        return hasher.name, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError as error:
        raise WarcError(f"unreadable digest {header_value!r}") from error


def gzip_record(fields: Mapping[str, object], block: bytes, level: int = 1) -> bytes:
    """Serialize a record as one gzip member, omitting None fields and adding the content length and block digest."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": format_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in all_fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE]), level, _GZIP_WBITS
    )


def read_records(
    stream: BinaryIO, max_bytes: int = MAX_RECORD_BYTES
) -> Iterator[tuple[int, WarcRecord | WarcError]]:
    """Yield each gzip member's offset with its parsed record or error, holding one record in memory at a time.

    If a member cannot be decompressed, reading resumes at the next gzip header.
    """
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(READ_BYTES):
        try:
            content, compressed_size, buffer = _inflate_member(
                stream, buffer, max_bytes
            )
        except WarcError as error:
            yield offset, error
            offset, buffer = _find_next_member(stream, offset + 1)
            continue
        try:
            yield offset, _parse_record(content)
        except WarcError as error:
            yield offset, error
        offset += compressed_size


def _inflate_member(
    stream: BinaryIO, buffer: bytes, max_bytes: int
) -> tuple[bytes, int, bytes]:
    """Decompress the member that starts in ``buffer``. Return its content, compressed size and any leftover bytes."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    chunks = []
    bytes_read = 0
    remaining = max_bytes + 1
    while buffer:
        try:
            chunks.append(decompressor.decompress(buffer, remaining))
        except zlib.error as error:
            raise WarcError(f"broken gzip member ({error})") from error
        bytes_read = bytes_read + len(buffer)
        remaining = remaining - len(chunks[-1])
        if not remaining:
            raise WarcError(f"record of more than {max_bytes} bytes")
        if decompressor.eof:
            return (
                b"".join(chunks),
                bytes_read - len(decompressor.unused_data),
                decompressor.unused_data,
            )
        buffer = stream.read(READ_BYTES)
    raise WarcError("truncated gzip member")


def _find_next_member(stream: BinaryIO, offset: int) -> tuple[int, bytes]:
    stream.seek(offset)
    buffer = b""
    while chunk := stream.read(READ_BYTES):
        overlap = buffer[1 - len(_GZIP_MAGIC) :]
        offset = offset + len(buffer) - len(overlap)
        buffer = overlap + chunk
        if (index := buffer.find(_GZIP_MAGIC)) >= 0:
            return offset + index, buffer[index:]
    return offset, b""


def _parse_record(content: bytes) -> WarcRecord:
    header, _, body = content.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if not version.startswith("WARC/"):
        raise WarcError("no WARC version line")
    fields = {
        name.strip().lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }

    length = fields.get("content-length", "")
    if not length.isdecimal() or body[int(length) :] != _BLANK_LINE:
        raise WarcError(f"Content-Length {length!r} does not frame the block")
    payload = block = body[: int(length)]
    if fields.get("content-type", "").startswith("application/http"):
        payload = block.partition(_BLANK_LINE)[2]

    _verify_digest(fields, "warc-block-digest", block)
    # Revisit, segmented and truncated records do not contain the full payload that their digest covers.
    if (
        fields.get("warc-type") != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & fields.keys()
    ):
        _verify_digest(fields, "warc-payload-digest", payload)
    return WarcRecord(fields, payload)


def _verify_digest(fields: dict[str, str], field_name: str, content: bytes) -> None:
    if field_name in fields:
        algorithm, expected = parse_digest(fields[field_name])
        if hashlib.new(algorithm, content).digest() != expected:
            raise WarcError(f"{field_name} does not match")
