"""Streaming reader and writer for WARC 1.1 records (ISO 28500). Both hold at most one payload chunk in memory."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from typing import BinaryIO, NamedTuple

_LINE_END = b"\r\n"
_MAX_HEADER_BYTES = 2**20
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class Chunk(NamedTuple):
    """A chunk of a record's payload. ``bytes_so_far`` and ``sha1_so_far`` include this chunk."""

    record_no: int
    headers: dict[str, str]
    http_head: bytes
    chunk_no: int
    data: bytes
    is_last: bool
    bytes_so_far: int
    sha1_so_far: str


def labelled_digest(sha1_hex: str) -> str:
    """Convert a hex SHA-1 digest to the ``sha1:<base32>`` format used in WARC headers."""
    return "sha1:" + base64.b32encode(bytes.fromhex(sha1_hex)).decode()


def serialise_record(
    headers: Mapping[str, str],
    http_head: bytes,
    payload: Iterable[bytes],
    payload_bytes: int,
    level: int,
) -> Iterator[bytes]:
    """Serialise a record as a separate gzip member, so that readers can seek to any record."""
    fields = [f"{name}: {value}" for name, value in headers.items()]
    if any("\r" in field or "\n" in field for field in fields):
        raise ValueError(f"a header holds a line break: {dict(headers)}")
    header_block = "\r\n".join(
        [
            "WARC/1.1",
            *fields,
            f"Content-Length: {len(http_head) + payload_bytes}",
            "",
            "",
        ]
    )
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    bytes_written = 0
    yield compressor.compress(header_block.encode() + http_head)
    for data in payload:
        bytes_written += len(data)
        yield compressor.compress(data)
    if bytes_written != payload_bytes:
        raise ValueError(
            f"a record has {bytes_written} bytes of payload in place of {payload_bytes}: {dict(headers)}"
        )
    yield compressor.compress(2 * _LINE_END) + compressor.flush()


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the payload chunks of every record in an uncompressed stream, with lowercase header names.

    A record without a payload yields one empty chunk. Raises ``ValueError`` if the stream is truncated or
    malformed, or if a payload does not match its declared SHA-1 digest.
    """
    lines = iter(partial(stream.readline, _MAX_HEADER_BYTES), b"")
    for record_no, line in enumerate(filter(bytes.strip, lines)):
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected the start of a record, found {line[:40]!r}")
        headers = _parse_headers(_read_header_block(stream, _MAX_HEADER_BYTES))
        if not headers.get("content-length", "").isdigit():
            raise ValueError(f"a record has no length: {headers}")
        content_length = int(headers["content-length"])
        is_http = headers.get("content-type", "").startswith("application/http")
        http_head = (
            _read_header_block(stream, min(content_length, _MAX_HEADER_BYTES))
            if is_http
            else b""
        )
        for chunk_fields in _read_payload(
            stream, headers, content_length - len(http_head), chunk_bytes
        ):
            yield Chunk(record_no, headers, http_head, *chunk_fields)


def _read_payload(
    stream: BinaryIO, headers: dict[str, str], size: int, chunk_bytes: int
) -> Iterator[tuple]:
    """Read a payload in chunks, yielding the ``Chunk`` fields from ``chunk_no`` onward."""
    digest = hashlib.sha1()
    for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
        end = min(start + chunk_bytes, size)
        data = stream.read(end - start)
        if len(data) < end - start:
            raise ValueError(f"record {headers.get('warc-record-id')} is cut short")
        digest.update(data)
        if end == size:
            _check_digest(headers, digest.hexdigest())
        yield chunk_no, data, end == size, end, digest.hexdigest()


def _check_digest(headers: dict[str, str], sha1_hex: str) -> None:
    expected_digest = headers.get("warc-payload-digest", "").lower()
    # Revisit, truncated and segmented records declare the digest of a payload they do not fully contain.
    is_partial = headers.get("warc-type") == "revisit" or headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }
    if expected_digest.startswith("sha1:") and not is_partial:
        if expected_digest not in (
            f"sha1:{sha1_hex}",
            labelled_digest(sha1_hex).lower(),
        ):
            raise ValueError(
                f"record {headers.get('warc-record-id')} does not have its stated digest"
            )


def _read_header_block(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the next blank line, limited to ``max_bytes`` bytes."""
    header_block = bytearray()
    while line := stream.readline(max_bytes - len(header_block)):
        header_block += line
        if line in (_LINE_END, b"\n"):
            break
    return bytes(header_block)


def _parse_headers(header_block: bytes) -> dict[str, str]:
    """Parse headers keyed by lowercase name, joining folded lines with a space and repeated headers with a comma."""
    fields: dict[str, str] = {}
    name = ""
    for line in header_block.decode(errors="replace").rstrip().split("\n"):
        if line[:1] in (" ", "\t") and name:
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = (
                f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
            )
    return fields
