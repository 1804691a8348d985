"""Parse and serialize WARC records (ISO 28500)."""

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a base32 WARC header value."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers set to None and adding `Content-Length`."""
    fields = [
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    ]
    header = f"WARC/1.1\r\n{''.join(fields)}Content-Length: {len(block)}\r\n\r\n"
    return b"".join([header.encode(), block, b"\r\n\r\n"])


def open_decompressed(stream: BinaryIO) -> BinaryIO:
    """Decompress a buffered stream of gzip members, or return a plain stream unchanged."""
    return (
        gzip.GzipFile(fileobj=stream)
        if stream.peek(2).startswith(_GZIP_MAGIC)
        else stream
    )


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] = f"{headers[name]} {line.strip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip()
    return headers


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers (keyed by lowercase name) and payload of each record in a buffered stream.

    For HTTP messages the payload is the raw, undecoded body; otherwise it is the whole block.
    """
    stream = open_decompressed(stream)
    version_lines = (line for line in iter(stream.readline, b"") if not line.isspace())
    line = next(version_lines, None)
    while line:
        if not line.startswith(b"WARC/"):
            raise ValueError("no WARC record starts here")
        headers = _read_headers(stream)
        length = int(headers.get("content-length", -1))
        block = stream.read(max(length, 0))
        if len(block) != length:
            raise ValueError("a WARC record is cut off or has no length")
        if headers.get("content-type", "").lower().startswith("application/http"):
            separator = re.search(rb"\r?\n\r?\n", block)
            block = block[separator.end() :] if separator else b""
        # Read ahead so that gzip verifies this record's checksum before the record is yielded.
        line = next(version_lines, None)
        yield headers, block


def has_digest_mismatch(headers: Mapping[str, str], payload: bytes) -> bool:
    """Check whether a non-revisit record's payload differs from its declared SHA-1 digest."""
    declared = headers.get("warc-payload-digest", "").lower()
    if headers.get("warc-type") == "revisit" or not declared.startswith("sha1:"):
        return False
    actual = hashlib.sha1(payload).digest()
    return declared not in (format_digest(actual).lower(), f"sha1:{actual.hex()}")
