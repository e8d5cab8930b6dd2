"""Test the array helpers against plain Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from eventgraph.llm.arrays import KeyTable
from eventgraph.llm.tasks import iter_block_slices
from eventgraph.llm.words import Words


def test_key_table_finds_only_stored_keys():
    keys = np.random.default_rng(0).permutation(200_000) - 100_000
    assert np.array_equal(
        KeyTable(keys[:90_000]).find(keys[:90_000]), np.arange(90_000)
    )
    assert (KeyTable(keys[:90_000]).find(keys[90_000:]) == -1).all()
    assert (KeyTable(keys[:0]).find(keys) == -1).all()


@settings(deadline=None)
@given(st.lists(st.text("aAbéÉ𝐀.\0 \n\xa0", max_size=12), max_size=6))
def test_words_match_str_split_and_hash_case_insensitively(texts):
    words = Words.of(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in text.split()]
    joined = "\n".join(texts)
    assert [
        joined[start:end] for start, end in zip(words.starts, words.ends)
    ] == expected
    assert np.diff(words.offsets).tolist() == [len(text.split()) for text in texts]
    pairs = set(zip(map(str.lower, expected), words.hashes.tolist(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len(set(words.hashes))


def test_blocks_cover_all_rows_without_splitting_long_rows():
    texts = pa.array(["ab", None, "c" * 50, "", "def", "ghijkl"])
    assert [(block.start, block.stop) for block in iter_block_slices(texts, 8)] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]
