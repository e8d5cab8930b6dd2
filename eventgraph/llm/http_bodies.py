"""Decode crawled HTTP response bodies, handling chunked encoding, compression and charsets."""

import re
import zlib
from collections.abc import Mapping

CHUNK_HEADER = re.compile(rb"(?:\r\n)?([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.ASCII | re.IGNORECASE)
# HTML must declare its charset within this many bytes.
DECLARATION_BYTES = 1024
MAX_INFLATED_BYTES = 256 * 1024 * 1024
# zlib wbits values for a stream with a gzip or zlib header, and for raw deflate.
DEFLATE_FORMATS = (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS)


def decode_body(fields: Mapping[str, str], payload: bytes) -> str | None:
    """Decode a payload according to its header fields, whose names must be lowercase.

    The charset comes from the header, falling back to the page's declaration and then UTF-8.
    Invalid bytes are replaced with U+FFFD. Return None if the compression is neither gzip nor
    deflate, the stream is corrupt, or it expands beyond ``MAX_INFLATED_BYTES`` (a decompression
    bomb). A truncated body is decoded as far as possible.
    """
    if "chunked" in fields.get("transfer-encoding", "").lower():
        payload = _dechunk(payload)
    compression = fields.get("content-encoding", "").lower()
    if compression in ("gzip", "x-gzip", "deflate"):
        payload = _decompress(payload)
    elif compression not in ("", "identity"):
        return None
    return (
        None
        if payload is None
        else _decode_charset(payload, fields.get("content-type", ""))
    )


def _dechunk(payload: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers dechunk the body but keep the header. Such payloads are returned unchanged.
    """
    chunks, offset = [], 0
    while header := CHUNK_HEADER.match(payload, offset):
        offset = header.end() + int(header[1], 16)
        chunks.append(payload[header.end() : offset])
    return b"".join(chunks) if chunks else payload


def _decompress(payload: bytes) -> bytes | None:
    for stream_format in DEFLATE_FORMATS:
        try:
            body = zlib.decompressobj(stream_format).decompress(
                payload, MAX_INFLATED_BYTES + 1
            )
        except zlib.error:
            continue
        return body if len(body) <= MAX_INFLATED_BYTES else None
    return None


def _decode_charset(body: bytes, content_type: str) -> str:
    for charset in CHARSET.findall(
        f"{content_type};{body[:DECLARATION_BYTES].decode('latin-1')}"
    ):
        try:
            # Re-encode to reject the lone surrogates that some codecs produce.
            return body.decode(charset, "replace").encode().decode()
        except (LookupError, UnicodeError):
            continue
    return body.decode(errors="replace")
