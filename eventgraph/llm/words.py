"""Vectorized character classification, word tokenization and n-gram hashing for text batches."""

import sys
from dataclasses import dataclass
from functools import cache, cached_property
from typing import Self

import numpy as np
import pyarrow as pa

from eventgraph.llm.arrays import SpanHasher, lengths_to_offsets, ranges

SPACE = 1
LETTER = 2
CAPITAL = 4
DIGIT = 8
MARK = 16
ALPHANUMERIC = LETTER | DIGIT
VISIBLE = ALPHANUMERIC | MARK


def code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@cache
def character_kinds() -> np.ndarray:
    """Return a lookup table from code point to character class bitmask."""
    all_chars = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    char_classes = np.full(len(all_chars), MARK, np.uint8)
    char_classes[np.strings.isspace(all_chars)] = SPACE
    char_classes[np.strings.isnumeric(all_chars)] = DIGIT
    char_classes[np.strings.isalpha(all_chars)] = LETTER
    char_classes[np.strings.isupper(all_chars)] |= CAPITAL
    return char_classes


@cache
def lower_case() -> np.ndarray:
    """Return a lookup table from code point to lowercase code point."""
    lowercase_codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    uppercase_codes = np.flatnonzero(character_kinds() & CAPITAL)
    lowercase_codes[uppercase_codes] = [
        ord(chr(code).lower()[0]) for code in uppercase_codes
    ]
    return lowercase_codes


def texts_to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts with a newline after each, returning code points and start offsets."""
    strings = texts.to_pylist()
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    return code_points("\n".join([*strings, ""])), lengths_to_offsets(lengths + 1)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2].copy(), boundaries[1::2].copy()


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words indexed across the batch and hashed in lowercase.

    Text ``i`` starts at character ``text_starts[i]`` and spans the words from ``offsets[i]`` up to
    ``offsets[i + 1]``. Word ``j`` spans the characters from ``starts[j]`` up to ``ends[j]``.
    """

    codes: np.ndarray
    text_starts: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, char_classes: int = VISIBLE) -> Self:
        """Tokenize texts into runs of ``char_classes``, splitting on whitespace by default."""
        codes, text_starts = texts_to_code_points(texts)
        starts, ends = find_true_runs(character_kinds().take(codes) & char_classes > 0)
        hashes = SpanHasher(lower_case().take(codes))(starts, ends)
        return cls(
            codes,
            text_starts,
            np.searchsorted(starts, text_starts),
            starts,
            ends,
            hashes,
        )

    @cached_property
    def hash_between(self) -> SpanHasher:
        """A hasher for word spans, given their start and end word indices."""
        return SpanHasher(self.hashes)

    def text_at(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and hash of every ``size``-word n-gram within each text."""
        starts = ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - size + 1, 0)
        )
        return starts, self.hash_between(starts, starts + size)

    def shingles(
        self, span_starts: np.ndarray, span_lengths: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle count of each word span and the shingle hashes, including duplicates.

        A span of fewer than ``size`` words produces one shingle, even if it is empty.
        """
        counts = np.maximum(span_lengths - size + 1, 1)
        starts = ranges(span_starts, counts)
        ends = starts + np.repeat(np.minimum(span_lengths, size), counts)
        return counts, self.hash_between(starts, ends)
