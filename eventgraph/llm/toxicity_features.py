"""Dense feature extraction for the toxicity model."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from typing import Self

import numpy as np
import pyarrow as pa

from eventgraph.llm.arrays import KeyTable, SpanHasher, mix64
from eventgraph.llm.words import (
    ALPHANUMERIC,
    CAPITAL,
    LETTER,
    MARK,
    Words,
    character_kinds,
    texts_to_code_points,
    code_points,
    lower_case,
    find_true_runs,
)

# Maps leetspeak characters to the letters they replace.
LEET_SUBSTITUTIONS = dict(zip("013457@$*", "oieastas*", strict=True))
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself yourselves u ur "
    "du dich dir dein deine euch "
    "tu toi ton tes vous votre "
    "tú usted ustedes vosotros contigo"
)
NEARBY_WORDS = 5
STEM_LETTERS = (4, 5)
STRENGTH_TIERS = (0.0, 0.7, 0.9)
LEET_FLAG = 32


@dataclass(frozen=True)
class Lexicon:
    """Hashed words and stems, each with a strength from 0 to 1."""

    terms: KeyTable
    strengths: np.ndarray

    @classmethod
    def of_words(cls, words: Sequence[str]) -> Self:
        """Build a lexicon of whole words, each with strength 1."""
        hashes = np.unique(normalise_words(pa.array([" ".join(words)]))[0].hashes)
        return cls(KeyTable(hashes), np.ones(len(hashes)))

    def hits(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and strengths of the ``terms`` that match the lexicon."""
        lexicon_indices = self.terms.find(terms)
        positions = np.flatnonzero(lexicon_indices >= 0)
        return positions, self.strengths[lexicon_indices[positions]]


def normalise_words(texts: pa.Array) -> tuple[Words, list[np.ndarray]]:
    """Split texts into words and hash them with case and leetspeak normalised.

    Return the words and their term hashes: one array for whole words, then one per stem length.
    """
    char_flags, letters = _character_tables()
    codes, text_starts = texts_to_code_points(texts)
    starts, ends = find_true_runs(
        char_flags.take(codes) & (ALPHANUMERIC | LEET_FLAG) > 0
    )
    hash_spans = SpanHasher(letters.take(codes))
    word_hashes = hash_spans(starts, ends)
    offsets = np.searchsorted(starts, text_starts)
    stem_hashes = [
        mix64(hash_spans(starts, np.minimum(ends, starts + length)) + length)
        for length in STEM_LETTERS
    ]
    return Words(codes, text_starts, offsets, starts, ends, word_hashes), [
        word_hashes,
        *stem_hashes,
    ]


def features(
    texts: pa.Array, learned_lexicon: Lexicon, seed_lexicon: Lexicon
) -> np.ndarray:
    """Return one feature row per text: word count, lexicon densities, second-person use and style."""
    words, terms = normalise_words(texts)
    word_counts = np.maximum(np.diff(words.offsets), 1)
    abusive = seed_lexicon.hits(words.hashes)[0]
    columns = [
        word_counts,
        _count_per_text(words, abusive),
        _count_per_text(words, abusive) / word_counts,
    ]
    for hashes in terms:
        positions, strengths = learned_lexicon.hits(hashes)
        max_strength = np.zeros(len(texts))
        np.maximum.at(max_strength, words.text_at(positions), strengths)
        columns.append(max_strength)
        columns += [
            _count_per_text(words, positions[strengths >= tier]) / word_counts
            for tier in STRENGTH_TIERS
        ]
        abusive = np.union1d(abusive, positions[strengths >= STRENGTH_TIERS[1]])
    pronouns = _second_person_lexicon().hits(words.hashes)[0]
    targeted = _filter_nearby_words(words, abusive, pronouns)
    columns += [
        _count_per_text(words, positions) / word_counts
        for positions in (abusive, pronouns, targeted)
    ]
    columns.append(
        _count_per_text(words, targeted)
        / np.maximum(_count_per_text(words, abusive), 1)
    )
    return np.column_stack([*columns, *_compute_style_features(words, word_counts)])


def _count_per_text(words: Words, sorted_positions: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(sorted_positions, words.offsets))


def _filter_nearby_words(
    words: Words, candidates: np.ndarray, anchors: np.ndarray
) -> np.ndarray:
    """Return the candidate positions within ``NEARBY_WORDS`` of an anchor in the same text."""
    text_indices = words.text_at(candidates)
    window_starts = np.maximum(candidates - NEARBY_WORDS, words.offsets[text_indices])
    window_ends = np.minimum(
        candidates + NEARBY_WORDS + 1, words.offsets[text_indices + 1]
    )
    return candidates[
        np.searchsorted(anchors, window_starts) < np.searchsorted(anchors, window_ends)
    ]


def _compute_style_features(words: Words, word_counts: np.ndarray) -> list[np.ndarray]:
    """Compute rates of capitals, consecutive capitals, punctuation, leetspeak and repeated letters."""
    codes = words.codes
    char_flags = _character_tables()[0].take(codes)
    is_letter, is_capital, is_mark = (
        char_flags & flag > 0 for flag in (LETTER, CAPITAL, MARK)
    )
    is_repeat = codes == np.roll(codes, 1)

    def count_chars(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.text_starts))

    letter_counts = np.maximum(np.diff(words.text_starts) - count_chars(~is_letter), 1)
    return [
        count_chars(is_capital) / letter_counts,
        count_chars(is_capital & np.roll(is_capital, 1)) / letter_counts,
        count_chars(is_mark) / word_counts,
        count_chars(is_mark & is_repeat) / word_counts,
        count_chars((codes == ord("!")) | (codes == ord("?"))) / word_counts,
        count_chars(
            (char_flags & LEET_FLAG > 0)
            & (np.roll(is_letter, 1) | np.roll(is_letter, -1))
        )
        / word_counts,
        count_chars(is_letter & is_repeat & np.roll(is_repeat, 1)) / word_counts,
    ]


@cache
def _second_person_lexicon() -> Lexicon:
    return Lexicon.of_words(SECOND_PERSON.split())


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from code point to character class flags and normalised lowercase letter."""
    char_flags = character_kinds().copy()
    letters = lower_case().copy()
    char_flags[code_points("".join(LEET_SUBSTITUTIONS))] |= LEET_FLAG
    letters[code_points("".join(LEET_SUBSTITUTIONS))] = code_points(
        "".join(LEET_SUBSTITUTIONS.values())
    )
    return char_flags, letters
