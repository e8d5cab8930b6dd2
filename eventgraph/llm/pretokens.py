r"""Split texts into pre-tokens, the units within which byte-level BPE applies merges.

Pre-tokens are the matches of the standard pattern, computed per block with vectorized operations:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
import sys
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from eventgraph.llm.arrays import lengths_to_offsets
from eventgraph.llm.words import code_points

OTHER, LETTER, NUMBER, SPACE = range(4)
CLASS_PATTERNS = {LETTER: r"\p{L}", NUMBER: r"\p{N}", SPACE: r"\s"}
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
SURROGATES = range(0xD800, 0xE000)


class PreTokenizer:
    """Splits texts on special tokens, then splits the remaining text by the standard pattern."""

    def __init__(self, special_tokens: Sequence[str]) -> None:
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or r"\A(?!)")
        self._classes = _character_classes()

    def split(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the offset of each text's first pre-token, and all pre-tokens as UTF-8 bytes."""
        strings = texts.to_pylist()
        text_starts = lengths_to_offsets(
            np.fromiter(map(len, strings), np.int64, len(strings))
        )
        special_spans = [
            (start + match.start(), start + match.end())
            for start, text in zip(text_starts[:-1], strings, strict=True)
            for match in self._special.finditer(text)
        ]
        joined = "".join([*strings, "\0" * max(map(len, CONTRACTIONS))])
        codes, data = code_points(joined), joined.encode()
        is_boundary = np.zeros(len(codes), bool)
        is_boundary[text_starts] = is_boundary[np.array(special_spans, np.int64)] = True
        is_start = self._piece_starts(codes, is_boundary)
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        char_offsets = np.flatnonzero(is_start[: text_starts[-1] + 1])
        buffers = [
            None,
            pa.py_buffer(_byte_offsets(codes, char_offsets)),
            pa.py_buffer(data),
        ]
        pretokens = pa.Array.from_buffers(
            pa.large_binary(), len(char_offsets) - 1, buffers
        )
        return np.searchsorted(char_offsets, text_starts), pretokens

    def _piece_starts(self, codes: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
        """Return a mask of pre-token starts, forcing a split wherever ``is_boundary`` is set."""
        classes = self._classes.take(codes)
        is_start = is_boundary.copy()
        is_start[1:] |= classes[1:] != classes[:-1]
        is_last_space = (
            (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_boundary[1:]
        )
        is_start[:-1] |= is_last_space
        is_start[1:] &= ~(is_last_space & (codes[:-1] == ord(" ")))
        apostrophes = np.flatnonzero(is_start & (codes == ord("'")))
        for contraction in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(contraction[1:], 1):
                matches = matches[
                    (codes[matches + offset] == ord(letter))
                    & ~is_boundary[matches + offset]
                ]
            is_start[matches + 1] = False
            is_start[matches + len(contraction)] = True
        return is_start


def _byte_offsets(codes: np.ndarray, char_offsets: np.ndarray) -> np.ndarray:
    """Convert ascending code point offsets to UTF-8 byte offsets."""
    multibyte_indices = np.flatnonzero(codes >= 0x80)
    extra_bytes = (
        1 + (codes[multibyte_indices] >= 0x800) + (codes[multibyte_indices] >= 0x10000)
    )
    extra_per_segment = np.bincount(
        np.searchsorted(char_offsets, multibyte_indices, "right"),
        extra_bytes,
        len(char_offsets),
    )
    return char_offsets + np.cumsum(extra_per_segment).astype(np.int64)


@cache
def _character_classes() -> np.ndarray:
    """Return the character class of every code point, per the tokenizers library's Unicode version."""
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)

    def build_filter(pattern: str) -> normalizers.Replace:
        return normalizers.Replace(Regex(f"[^{pattern}]+"), "")

    any_class_filter = build_filter("".join(CLASS_PATTERNS.values()))
    filters = {
        char_class: build_filter(pattern)
        for char_class, pattern in CLASS_PATTERNS.items()
    }
    for start in range(0, len(classes), len(SURROGATES)):
        if start not in SURROGATES:
            codes = np.arange(start, start + len(SURROGATES), dtype="<u4")
            matched_chars = any_class_filter.normalize_str(
                codes.tobytes().decode("utf-32-le")
            )
            for char_class, class_filter in filters.items():
                classes[code_points(class_filter.normalize_str(matched_chars))] = (
                    char_class
                )
    return classes
