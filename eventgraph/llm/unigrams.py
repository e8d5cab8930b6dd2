"""A smoothed word unigram model, used as the baseline for evaluating a language model.

Texts are split on ASCII whitespace and A to Z are lowercased. The end of each text counts as one
additional token.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    log10,
    log2,
    octet_length,
)

from eventgraph.llm.arrays import build_list_array, build_struct_array
from eventgraph.llm.tasks import (
    BATCH_BYTES,
    Batches,
    map_blocks,
    map_partitions,
    to_valid_text,
)
from eventgraph.operators.joins import shuffled_lookup
from eventgraph.scratch import Stored, store

SMOOTHING = 0.1
MAX_COMMON_WORDS = 400_000
COMMON_WORD_BYTES = 48
WORD_STATS_SCHEMA = (
    "struct<words: bigint, known: bigint, log_counts: double, rare: array<string>>"
)


@dataclass(frozen=True)
class WordCounts:
    """The frequency (``seen``) of each ``word`` in a corpus, and the number of texts.

    A bounded set of the most common words is looked up map-side. Only occurrences of the remaining
    words are shuffled, and those have no significant key skew.
    """

    table: Stored
    texts: int

    @classmethod
    def of(cls, documents: DataFrame, text_col: str) -> Self:
        """Count word occurrences across all documents."""
        texts_df = documents.select(to_valid_text(text_col))
        partial_counts_df = map_partitions(
            _count_words, texts_df, "word string, seen bigint"
        )
        counts_df = partial_counts_df.groupBy("word").agg(F.sum("seen").alias("seen"))
        return cls(store(counts_df, words=F.sum("seen")), documents.count())

    @property
    def tokens(self) -> int:
        """The total number of words and end-of-text tokens."""
        return (self.table.metrics["words"] or 0) + self.texts

    def tally(self, text_col: str, max_common_words: int = MAX_COMMON_WORDS) -> Column:
        """Aggregate each text's common-word statistics and list its ``rare`` words for later lookup."""
        common = self._commonest(max_common_words)
        words = common["word"]
        log_counts = np.log10(common["seen"].to_numpy() + SMOOTHING)

        def compute_word_stats(texts: pa.Array) -> pa.Array:
            tokens, text_indices = _split_words(texts)
            word_indices = pc.index_in(tokens, words).fill_null(-1).to_numpy()
            is_common = word_indices >= 0
            counts = np.bincount(text_indices, minlength=len(texts))
            rare_counts = np.bincount(text_indices[~is_common], minlength=len(texts))
            sums = np.bincount(
                text_indices[is_common], log_counts[word_indices[is_common]], len(texts)
            ).astype(float)
            rare_words = build_list_array(rare_counts, tokens.filter(~is_common))
            return build_struct_array(
                words=counts,
                known=counts - rare_counts,
                log_counts=sums,
                rare=rare_words,
            )

        return map_blocks(
            compute_word_stats,
            to_valid_text(text_col),
            WORD_STATS_SCHEMA,
            2 * BATCH_BYTES,
        )

    def scores(self, stats_df: DataFrame, key_col: str, stats_col: str) -> DataFrame:
        """Compute ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` per unique key."""
        rare_words_df = stats_df.select(
            key_col, explode(f"{stats_col}.rare").alias("word")
        )
        rare_stats_df = shuffled_lookup(
            rare_words_df, self.table, ["word"], "left"
        ).select(
            key_col,
            lit(0).alias("words"),
            col("seen").isNotNull().cast("bigint").alias("known"),
            log10(coalesce("seen", lit(0)) + SMOOTHING).alias("log_counts"),
        )
        combined_df = (
            stats_df.select(key_col, f"{stats_col}.*")
            .drop("rare")
            .unionByName(rare_stats_df)
        )
        end_token_known = min(self.texts, 1)
        n_tokens = F.sum("words") + 1
        smoothed_total = self.tokens + SMOOTHING * (
            self.table.rows + end_token_known + 1
        )
        log_counts = F.sum("log_counts") + log10(lit(self.texts + SMOOTHING))
        return combined_df.groupBy(key_col).agg(
            n_tokens.alias("n_tokens"),
            (F.sum("known") + end_token_known).alias("n_known"),
            lit(self.tokens).cast("bigint").alias("train_tokens"),
            (log_counts - n_tokens * log10(lit(smoothed_total))).alias("base_score"),
        )

    def _commonest(self, max_words: int) -> pa.Table:
        """Collect up to ``max_words`` of the most frequent short words, in whole log2-count buckets."""
        short_words_df = self.table.frame.where(
            octet_length("word") <= COMMON_WORD_BYTES
        )
        bucket_expr = floor(log2("seen"))
        running_total = 0
        for bucket, num_words in sorted(
            short_words_df.groupBy(bucket_expr).count().collect(), reverse=True
        ):
            running_total += num_words
            if running_total > max_words:
                return short_words_df.where(bucket_expr > bucket).toArrow()
        return short_words_df.toArrow()


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words and the index of the text each word came from."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    non_empty = pc.not_equal(split.values, "")
    return (
        split.values.filter(non_empty),
        pc.list_parent_indices(split).filter(non_empty).to_numpy(),
    )


def _count_words(batches: Batches) -> Batches:
    for batch in batches:
        counts = _split_words(batch.column(0))[0].value_counts()
        yield pa.record_batch(counts.flatten(), ["word", "seen"])
