"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO, Self

BLANK_LINE = b"\r\n\r\n"
GZIP_FORMAT = 16 + zlib.MAX_WBITS
COMPRESSION_LEVEL = 3
READ_BYTES = 64 * 1024
ESCAPED_CONTROLS = {code: f"%{code:02X}" for code in (*range(0x21), 0x7F)}


def sha1_base32(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest that WARC archives use to identify a payload."""
    return base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()


def escape_url(url: str) -> str:
    """Percent-encode the spaces and control characters that would break a header line."""
    return url.translate(ESCAPED_CONTROLS)


@dataclass(frozen=True)
class Record:
    """A WARC record's header fields and content block (the HTTP response, for a web page)."""

    fields: Mapping[str, str]
    block: bytes

    @classmethod
    def of(cls, fields: Mapping[str, object], block: bytes) -> Self:
        """Build a record, dropping None fields and adding the block's digest and length."""
        headers = {
            name: str(value) for name, value in fields.items() if value is not None
        }
        digest = f"sha1:{sha1_base32(block)}"
        return cls(
            {**headers, "WARC-Block-Digest": digest, "Content-Length": str(len(block))},
            block,
        )

    @classmethod
    def parse(cls, data: bytes) -> Self:
        """Parse an uncompressed record, lowercasing field names. Raise if it is truncated."""
        header, _, body = data.partition(BLANK_LINE)
        fields = _parse_header_fields(header)
        length = int(fields.get("content-length", -1))
        if not header.startswith(b"WARC/") or not 0 <= length <= len(body):
            raise ValueError("Not a whole WARC record.")
        if body[length:].strip():
            raise ValueError("Each WARC record must be a gzip member of its own.")
        return cls(fields, body[:length])

    @classmethod
    def from_member(cls, member: bytes) -> Self:
        """Decompress and parse a gzip member. Raise on a checksum mismatch."""
        return cls.parse(zlib.decompress(member, GZIP_FORMAT))

    def member(self) -> bytes:
        """Serialize the record as a gzip member."""
        lines = [
            "WARC/1.1",
            *(f"{name}: {value}" for name, value in self.fields.items()),
        ]
        data = BLANK_LINE.join(["\r\n".join(lines).encode(), self.block, b""])
        return zlib.compress(data, COMPRESSION_LEVEL, GZIP_FORMAT)

    def http(self) -> tuple[dict[str, str], bytes]:
        """Split the content block into HTTP header fields and payload."""
        header, _, payload = self.block.partition(BLANK_LINE)
        return _parse_header_fields(header), payload


def iter_records(archive: BinaryIO) -> Iterator[tuple[int, int, Record]]:
    """Yield ``(offset, compressed length, record)`` for each record in a single pass."""
    offset, buffer = 0, b""
    while buffer := buffer or archive.read(READ_BYTES):
        decompressor = zlib.decompressobj(GZIP_FORMAT)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not buffer:
                raise ValueError(
                    f"The archive ends inside the record at byte {offset}."
                )
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = (
                decompressor.unused_data
                if decompressor.eof
                else archive.read(READ_BYTES)
            )
        yield offset, length, Record.parse(b"".join(chunks))
        offset += length


def _parse_header_fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}
