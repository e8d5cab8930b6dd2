"""Detect benchmark items in training texts, including edited or loosely reworded copies.

Passages are matched to items on rare word n-grams, and each candidate pair is scored with
Smith-Waterman alignment. The corpus is searched for one bounded block of items at a time, so
memory does not grow with the benchmark, the search shuffles no text, and a widely copied item
does not become a hot key.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil, log
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from eventgraph.llm.arrays import (
    KeyTable,
    build_list_array,
    lengths_to_offsets,
    ranges,
    build_struct_array,
)
from eventgraph.llm.tasks import (
    Batches,
    iter_block_slices,
    map_blocks,
    map_partitions,
    text_digest,
    to_valid_text,
)
from eventgraph.llm.words import ALPHANUMERIC, Words
from eventgraph.operators.joins import lookup
from eventgraph.operators.reshape import unique_column_name
from eventgraph.scratch import Stored, store, tidy, read_scratch_tables

MATCH, MISMATCH, GAP = 2, -1, -1
MAX_SEED_CHANCE = 1e-7
SEED_SPACING = 4
HITS_PER_BATCH = 100_000
CELLS_PER_BATCH = 100_000


@dataclass(frozen=True)
class LeakMatchConfig:
    """Thresholds for reporting a passage as a leak.

    A passage must share a rare n-gram of ``seed_words`` words with an item. Its alignment score
    must reach ``min_similarity`` of an exact copy's score, or the score of ``enough_words``
    matching words. Half of a short item is only a phrase, so the passage must also reach the
    score of ``least_words`` matching words, or match the whole item if it has fewer.
    """

    seed_words: int = 3
    min_similarity: float = 0.5
    enough_words: int = 20
    least_words: int = 6

    def least_scores(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the minimum alignment score that counts as a leak for each item length."""
        required_words = np.minimum(
            self.min_similarity * word_counts, self.enough_words
        )
        return MATCH * np.maximum(
            required_words, np.minimum(word_counts, self.least_words)
        )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    config: LeakMatchConfig = LeakMatchConfig(),
    block_bytes: int = 8 * 1024 * 1024,
) -> DataFrame:
    """Add a ``leaks`` column with the best passage for each matched item, most similar first.

    Each leak has a ``similarity`` of at most 1, the ``item_id``, and the passage's ``start`` and
    ``end`` in code points. Words are alphanumeric runs, compared case-insensitively. A match
    scores 2, and a substitution, insertion or deletion costs 1. Ties go to the last passage. Null
    and empty texts have no leaks. Items that are null or shorter than a seed never match, and
    benchmark rows are deduplicated.

    Each ``block_bytes`` of items requires two passes over the corpus: one to count word
    frequencies and one to search. The block size does not affect the result.
    """
    normalised = benchmark.select(
        col(item_id).alias("item_id"), to_valid_text(item_text).alias("text")
    )
    items = store(normalised.distinct())
    n_blocks = max(1, ceil(items.size / block_bytes))
    id_type = normalised.schema["item_id"].dataType.simpleString()
    return_type = f"array<struct<similarity: double, item_id: {id_type}, start: bigint, end: bigint>>"

    def search_block(block_id: int) -> Column:
        block = items.frame.where(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
        )
        index = SeedIndex.of(
            block.toArrow(), documents.select(to_valid_text(text)), config
        )
        return map_blocks(index.leaks, to_valid_text(text), return_type)

    digest_col, leaks_col = (
        unique_column_name(documents, name) for name in ("_digest", "_leaks")
    )
    df, leak_arrays = documents, []
    if n_blocks > 1:
        leaks_by_digest = _find_leaks_by_digest(
            documents, text, map(search_block, range(1, n_blocks))
        )
        renamed = leaks_by_digest.select(**{digest_col: "digest", leaks_col: "leaks"})
        df = lookup(
            documents.withColumn(digest_col, text_digest(text)),
            renamed,
            [digest_col],
            "left",
        )
        leak_arrays.append(coalesce(leaks_col, array()))
    leak_arrays.append(search_block(0))
    items.discard()
    return df.withColumn("leaks", sort_array(concat(*leak_arrays), asc=False)).drop(
        digest_col, leaks_col
    )


@tidy
def _find_leaks_by_digest(
    documents: DataFrame, text: str, searches: Iterable[Column]
) -> Stored:
    """Run the searches sequentially and aggregate the non-empty ``leaks`` by text digest."""
    results = []
    for search in searches:
        searched = documents.select(
            to_valid_text(text).alias("text"), search.alias("leaks")
        )
        contaminated = searched.where("size(leaks) > 0")
        results.append(
            store(
                contaminated.select(
                    text_digest("text").alias("digest"), "leaks"
                ).distinct()
            )
        )
    merged_leaks = flatten(collect_list("leaks")).alias("leaks")
    return store(read_scratch_tables(results).frame.groupBy("digest").agg(merged_leaks))


@dataclass(frozen=True)
class SeedIndex:
    """The items' words, with an inverted index from seeds to start positions (``places``)."""

    matching: LeakMatchConfig
    ids: pa.Array
    words: np.ndarray
    offsets: np.ndarray
    seeds: KeyTable
    place_offsets: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, corpus: DataFrame, config: LeakMatchConfig) -> Self:
        """Index the n-grams that are unlikely to occur by chance, given corpus word frequencies.

        Using n-gram frequencies instead would exclude the most heavily leaked items. The rarest
        n-gram in every ``SEED_SPACING`` is always kept, so every segment of an item has a seed.
        """
        texts = items["text"].combine_chunks()
        ngram_size = config.seed_words
        words = Words.of(texts, ALPHANUMERIC)
        unique_hashes, word_ids = np.unique(words.hashes, return_inverse=True)
        cumulative_log_probs = np.append(
            0, np.cumsum(_log_frequencies(corpus, unique_hashes)[word_ids])
        )
        starts, hashes = words.ngrams(ngram_size)
        log_probs = (
            cumulative_log_probs[starts + ngram_size] - cumulative_log_probs[starts]
        )
        is_segment_start = (
            starts - words.offsets[words.text_at(starts)]
        ) % SEED_SPACING == 0
        rarest_first = np.lexsort((log_probs.round(6), is_segment_start.cumsum()))
        is_seed = log_probs <= log(MAX_SEED_CHANCE)
        is_seed[rarest_first[is_segment_start]] = True
        seeds, counts = np.unique(hashes[is_seed], return_counts=True)
        postings = (
            KeyTable(seeds),
            lengths_to_offsets(counts),
            starts[is_seed][np.argsort(hashes[is_seed])],
        )
        ids = items["item_id"].combine_chunks()
        return cls(config, ids, words.hashes, words.offsets, *postings)

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the leaks in each text, keeping the best match per item."""
        words = Words.of(texts, ALPHANUMERIC)
        alignments = [
            self._aligned(words, *passages) for passages in self._passages(words)
        ]
        matches = np.concatenate([np.empty((5, 0), np.int64), *alignments], axis=1)
        matches = matches[:, np.lexsort(matches[::-1])]
        is_best = np.diff(matches[:2], axis=1, append=-1).any(axis=0)
        text_indices, items, scores, first_words, last_words = matches[:, is_best]
        leaks = build_struct_array(
            similarity=scores / (MATCH * np.diff(self.offsets)[items]),
            item_id=self.ids.take(items),
            start=words.starts[first_words] - words.text_starts[text_indices],
            end=words.ends[last_words] - words.text_starts[text_indices],
        )
        return build_list_array(np.bincount(text_indices, minlength=len(texts)), leaks)

    def _passages(self, words: Words) -> Iterator[np.ndarray]:
        """Yield batches of candidate passages as item index, start word and exclusive end word.

        Each seed hit implies a start position for its item. Rounding it down to a multiple of the
        item's length lets all seeds of one copy map to the same passage, which is padded by one
        item length on each side.
        """
        positions, hashes = words.ngrams(self.matching.seed_words)
        seeds = self.seeds.find(hashes)
        positions = positions[seeds >= 0]
        seeds = seeds[seeds >= 0]
        counts = self.place_offsets[seeds + 1] - self.place_offsets[seeds]
        split_points = np.flatnonzero(np.diff(counts.cumsum() // HITS_PER_BATCH)) + 1
        for batch in np.split(np.arange(len(positions)), split_points):
            postings = self.places[
                ranges(self.place_offsets[seeds[batch]], counts[batch])
            ]
            hits = positions[batch].repeat(counts[batch])
            items = np.searchsorted(self.offsets, postings, "right") - 1
            text_indices = words.text_at(hits)
            lengths = self.offsets[items + 1] - self.offsets[items]
            text_offsets = words.offsets[text_indices]
            starts = (
                text_offsets
                + (hits - text_offsets - postings + self.offsets[items])
                // lengths
                * lengths
            )
            ends = np.minimum(starts + 3 * lengths, words.offsets[text_indices + 1])
            passages = np.unique(
                [-lengths, items, np.maximum(starts - lengths, text_offsets), ends],
                axis=1,
            )
            while passages.size:
                batch_size = ceil(CELLS_PER_BATCH / (-4 * passages[0, 0]))
                yield passages[1:, :batch_size]
                passages = passages[:, batch_size:]

    def _aligned(
        self, words: Words, items: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Align the passages and return the text, item, score, first and last word of each leak."""
        item_starts = self.offsets[items]
        item_ends = self.offsets[items + 1]
        scores, first_offsets, last_offsets = smith_waterman(
            _pad_sequences(self.words, item_starts, item_ends, 0),
            _pad_sequences(words.hashes, starts, ends, 1),
        )
        is_leak = scores >= self.matching.least_scores(item_ends - item_starts)
        rows = [
            words.text_at(starts),
            items,
            scores,
            starts + first_offsets,
            starts + last_offsets,
        ]
        return np.stack(rows)[:, is_leak]


def smith_waterman(
    items: np.ndarray, passages: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row pair's best local alignment score and its first and last passage column.

    Each cell packs its score into the high 32 bits and its alignment's start column into the low
    32 bits. Horizontal gaps use a running maximum, so one step fills a row of every pair's matrix.
    """
    match = MATCH << 32
    mismatch = MISMATCH << 32
    gap = GAP << 32
    initial_row = np.arange(passages.shape[1] + 1)
    gap_penalties = initial_row * gap
    cells = np.tile(initial_row, (len(items), 1))
    column_max = cells.copy()
    for word in items.T:
        diagonal = cells[:, :-1] + np.where(passages == word[:, None], match, mismatch)
        cells[:, 1:] = np.maximum(
            np.maximum(diagonal, cells[:, 1:] + gap), initial_row[1:]
        )
        cells = np.maximum.accumulate(cells - gap_penalties, axis=1) + gap_penalties
        np.maximum(column_max, cells, out=column_max)
    best_cells = column_max.max(axis=1)
    return best_cells >> 32, best_cells & 0xFFFFFFFF, column_max.argmax(axis=1) - 1


def _pad_sequences(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, padding: int
) -> np.ndarray:
    indices = starts[:, None] + np.arange((ends - starts).max())
    return np.where(
        indices < ends[:, None], values.take(indices, mode="clip"), np.uint64(padding)
    )


def _log_frequencies(corpus: DataFrame, hashes: np.ndarray) -> np.ndarray:
    """Return the log of each word hash's smoothed relative frequency in the corpus."""
    table, vocab_size = KeyTable(hashes), len(hashes)

    def count_words(batches: Batches) -> Batches:
        counts = np.zeros(vocab_size + 1, np.int64)
        for batch in batches:
            for block in iter_block_slices(batch.column(0)):
                words = Words.of(batch.column(0)[block], ALPHANUMERIC)
                counts += np.bincount(
                    table.find(words.hashes) + 1, minlength=vocab_size + 1
                )
        yield pa.record_batch(
            {"word": np.flatnonzero(counts), "seen": counts[counts > 0]}
        )

    partial_counts = map_partitions(count_words, corpus, "word bigint, seen bigint")
    totals = partial_counts.groupBy("word").agg(F.sum("seen").alias("seen")).toArrow()
    counts = (
        np.bincount(
            totals["word"].to_numpy(), totals["seen"].to_numpy(), vocab_size + 1
        )
        + 1
    )
    return np.log(counts[1:] / counts.sum())
