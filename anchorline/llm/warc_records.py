"""Serialize and parse individual WARC 1.1 records and the HTTP messages they contain."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:[^\n]*\bchunked\b", re.IGNORECASE | re.MULTILINE
)


def sha1_base32(data: bytes) -> str:
    """Return the base32-encoded SHA-1 digest used in web archives, without the ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete WARC record, omitting fields whose value is None."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    return (
        f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and block. Raises ValueError on invalid framing."""
    for version_line in stream:
        if not version_line.strip():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError("expected the start of a record")
        fields, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t" and name:
                fields[name] += " " + line.strip()
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip()
        yield fields, _read_block(stream, int(fields.get("content-length", "")))


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes in chunks, since ``read`` preallocates the requested size and a bad length may be huge."""
    if length < 0:
        raise ValueError("a record states a negative length")
    chunks = []
    while length and (chunk := stream.read(min(length, 1 << 20))):
        chunks.append(chunk)
        length -= len(chunk)
    if length:
        raise ValueError("the file ends within a record")
    return b"".join(chunks)


def build_http_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response for an HTML page using chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    return header + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message, decoding any chunked transfer encoding. Raises ValueError if malformed."""
    header, separator, body = message.partition(b"\r\n\r\n")
    if not separator:
        raise ValueError("the HTTP header has no end")
    if not _CHUNKED_ENCODING_PATTERN.search(header):
        return body
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, position):
        size = int(size_match[1], 16)
        if not size:
            return b"".join(chunks)
        position = size_match.end() + size + 2
        if body[position - 2 : position] != b"\r\n":
            break
        chunks.append(body[size_match.end() : position - 2])
    raise ValueError("broken chunked framing")
