"""Parse and serialize WARC 1.1 records and the HTTP messages they contain."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO

HeaderFields = Mapping[str, object]

_CRLF = b"\r\n"
_READ_BYTES = 16 * 2**20
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked\b", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")


class FramingError(ValueError):
    """Raised when a WARC record or HTTP message does not match its declared structure."""


def format_record(fields: HeaderFields, block: bytes) -> bytes:
    """Serialize a record, omitting null fields and percent-encoding header control characters."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    if _CONTROL_CHARS.search("".join(lines)):
        lines = [
            _CONTROL_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", line)
            for line in lines
        ]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return b"".join([header.encode(), block, _CRLF, _CRLF])


def format_segments(
    fields: HeaderFields, block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Serialize a record, using continuation records if the block exceeds ``segment_bytes``."""
    if len(block) <= segment_bytes:
        yield format_record(fields, block)
        return
    yield format_record({**fields, "WARC-Segment-Number": 1}, block[:segment_bytes])
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        stop = start + segment_bytes
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(fields["WARC-Record-ID"], segment_number),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": len(block) if stop >= len(block) else None,
        }
        yield format_record(continuation_fields, block[start:stop])


def record_id(*key_parts: object) -> str:
    """Build a deterministic record ID, so a record can reference one written elsewhere."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    while line := stream.readline(_READ_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise FramingError("a record does not start with a WARC version")
        fields, name = {}, ""
        while (line := stream.readline(_READ_BYTES).decode(errors="replace")).strip():
            if name and line[0] in " \t":
                fields[name] += " " + line.strip()
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip()
        yield fields, _read_exactly(
            stream, parse_non_negative_int(fields.get("content-length"))
        )


def parse_non_negative_int(text: str | None) -> int | None:
    return (
        int(text)
        if text and text.isascii() and text.isdigit() and len(text) < 19
        else None
    )


def format_response(payload: bytes | None, chunk_bytes: int) -> bytes:
    """Serialize an HTTP response, chunked above ``chunk_bytes``, or headers only for None."""
    headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if payload is None:
        return headers + _CRLF
    if len(payload) <= chunk_bytes:
        return b"%bContent-Length: %d\r\n\r\n%b" % (headers, len(payload), payload)
    chunks = (
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    )
    encoded_chunks = (b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
    return b"".join(
        [headers, b"Transfer-Encoding: chunked\r\n\r\n", *encoded_chunks, b"0\r\n\r\n"]
    )


def extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message, decoding chunked transfer encoding if present."""
    headers, *body = _BLANK_LINE.split(message, maxsplit=1)
    if not body:
        raise FramingError("the HTTP head does not end")
    return decode_chunked(body[0]) if _CHUNKED.search(headers) else body[0]


def decode_chunked(body: bytes) -> bytes:
    """Decode a chunked HTTP body, ignoring chunk extensions and trailers."""
    chunks, position = [], 0
    while size_line := _CHUNK_SIZE.match(body, position):
        if not (size := int(size_line[1], 16)):
            return b"".join(chunks)
        stop = min(size_line.end() + size, len(body))
        if not (line_end := _LINE_END.match(body, stop)):
            break
        chunks.append(body[size_line.end() : stop])
        position = line_end.end()
    raise FramingError("the chunked body is cut off or misframed")


def digest_matches(declared_digest: str | None, payload: bytes) -> bool:
    """Verify a hex or Base32 ``algorithm:value`` digest. Missing or unsupported digests pass."""
    algorithm, _, expected = (
        (declared_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, payload).digest()
    if expected == digest.hex():
        return True
    return expected.rstrip("=") == base64.b32encode(digest).decode().lower().rstrip("=")


def _read_exactly(stream: BinaryIO, length: int | None) -> bytes:
    """Read ``length`` bytes in chunks, so a corrupt length cannot cause an oversized allocation."""
    if length is None:
        raise FramingError("a record has no valid Content-Length")
    parts = []
    while length and (part := stream.read(min(length, _READ_BYTES))):
        parts.append(part)
        length -= len(part)
    if length:
        raise FramingError("a record is cut off")
    return b"".join(parts)
