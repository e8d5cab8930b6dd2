"""Test content-defined chunking against a bytewise reference, and containment on edited text."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventgraph.llm.fingerprints import (
    GEAR,
    NORMALISATION,
    ChunkingConfig,
    with_fingerprints,
)
from tests.llm.corpus import generate_text


def reference_chunks(
    data: bytes, config: ChunkingConfig = ChunkingConfig()
) -> list[bytes]:
    chunks = []
    start = 0
    rolling_hash = 0
    base_threshold = 2**16 // config.usual
    for end, byte in enumerate(data, 1):
        rolling_hash = ((rolling_hash << 1) + int(GEAR[byte])) % 2**16
        size = end - start
        threshold = (
            base_threshold // NORMALISATION
            if size < config.usual
            else base_threshold * NORMALISATION
        )
        if (
            (size >= config.least and rolling_hash < threshold)
            or size == config.greatest
            or end == len(data)
        ):
            chunks.append(data[start:end])
            start, rolling_hash = end, 0
    return chunks


@settings(deadline=None)
@given(
    st.lists(
        st.binary(max_size=900)
        | st.integers(0, 400).map(lambda n: generate_text(n, n).encode())
    )
)
def test_chunks_match_rolling_hash_reference(texts):
    assert ChunkingConfig().chunks(texts) == [reference_chunks(text) for text in texts]


def test_containment_is_fraction_of_bytes_in_shared_chunks(spark):
    text = generate_text(1, 3000)
    pairs = [
        (text, other)
        for other in (text, f"é{text}", text[: len(text) // 2], generate_text(2, 3000))
    ]
    pairs += [(text[5000:9000], text), ("ab" * 5000, "ab" * 900)]
    empty_pairs = [(None, ""), ("", "a"), ("a", None)]
    df = spark.createDataFrame(pairs + empty_pairs, "inner string, outer string")
    actual = [
        row.in_outer for row in with_fingerprints(df, "inner", ["outer"]).collect()
    ]
    for (inner, outer), containment in zip(pairs, actual, strict=False):
        inner_chunks = set(reference_chunks(inner.encode()))
        outer_chunks = set(reference_chunks(outer.encode()))
        assert containment == sum(map(len, inner_chunks & outer_chunks)) / sum(
            map(len, inner_chunks)
        )
    assert actual[:5] == pytest.approx([1, 1, 0.5, 0, 1], abs=0.06) and actual[6:] == [
        1,
        0,
        0,
    ]


def test_rejects_out_of_order_chunk_sizes():
    with pytest.raises(ValueError):
        ChunkingConfig(least=64, usual=32)
