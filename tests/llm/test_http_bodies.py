"""Test decoding of crawled HTTP bodies. All payloads are synthetic, some deliberately corrupt."""

import gzip
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from eventgraph.llm import http_bodies
from eventgraph.llm.http_bodies import decode_body

CHARSETS = ["utf-8", "UTF-16"]
CONTENT_ENCODERS = [
    ("identity", bytes),
    ("GZip", gzip.compress),
    ("deflate", zlib.compress),
    ("deflate", lambda data: zlib.compress(data, wbits=-zlib.MAX_WBITS)),
]


@given(
    st.text(),
    st.sampled_from(CONTENT_ENCODERS),
    st.sampled_from(CHARSETS),
    st.integers(1, 40),
)
def test_text_round_trips_through_charset_compression_and_chunking(
    text, encoder, charset, chunk_size
):
    content_encoding, compress = encoder
    data = compress(text.encode(charset))
    chunks = [
        data[offset : offset + chunk_size] for offset in range(0, len(data), chunk_size)
    ]
    payload = b"".join(
        b"%x;a=b\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )
    fields = {
        "transfer-encoding": "chunked",
        "content-encoding": content_encoding,
        "content-type": f'text/html; charset="{charset}"',
    }
    assert decode_body(fields, payload) == text


@pytest.mark.parametrize(
    ("fields", "payload", "expected"),
    [
        ({}, b"", ""),
        ({}, b"caf\xe9", "caf\ufffd"),
        (
            {"content-type": "charset=none"},
            b"<meta charset=l1>\xe9",
            "<meta charset=l1>é",
        ),
        (
            {"content-type": "charset=utf-8"},
            b"<meta charset=l1>\xc3\xa9",
            "<meta charset=l1>é",
        ),
        ({"content-type": "charset=utf-7"}, b"+2AA-", "+2AA-"),
        ({"transfer-encoding": "chunked"}, b"already joined\r\n", "already joined\r\n"),
        ({"transfer-encoding": "chunked"}, b"ff\r\ncut off", "cut off"),
        ({"content-encoding": "gzip"}, b"\xffdamaged", None),
        ({"content-encoding": "br"}, b"unknown", None),
    ],
)
def test_decode_body_edge_cases(fields, payload, expected):
    assert decode_body(fields, payload) == expected


def test_rejects_decompression_bomb(monkeypatch):
    monkeypatch.setattr(http_bodies, "MAX_INFLATED_BYTES", 100)
    actual = [
        decode_body({"content-encoding": "gzip"}, gzip.compress(b"a" * n))
        for n in (100, 101)
    ]
    assert actual == ["a" * 100, None]
