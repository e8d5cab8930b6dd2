"""Cluster exact and near-duplicate documents using ProbMinHash."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    nullif,
    struct,
    when,
)

from eventgraph.llm.arrays import build_struct_array
from eventgraph.llm.banding import similar_classes, with_canonical_ids
from eventgraph.llm.rows import KEY, NULL_ID_SENTINEL, KeyedDocuments
from eventgraph.llm.signatures import SHINGLE_SET, BandingConfig, ShingleSets
from eventgraph.llm.tasks import map_blocks
from eventgraph.llm.words import Words
from eventgraph.operators.joins import lookup
from eventgraph.scratch import SizedFrame, Stored, store

SKETCH = "struct<digest_high: bigint, digest_low: bigint, buckets: array<bigint>>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and target recall for near-duplicate detection.

    Shingles are case-insensitive sequences of ``shingle_words`` whitespace-separated words; a
    shorter text is a single shingle. ``recall`` applies to pairs at the threshold and is higher for
    more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    signature_size: int = 192

    @property
    def bands(self) -> BandingConfig:
        """The most selective LSH banding that meets the target recall."""
        return BandingConfig.tuned(self.threshold, self.recall, self.signature_size)


def duplicate_classes(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    likeness: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Add ``class_id`` (the smallest id in the duplicate class) and ``class_size`` (its row count).

    Two texts match if the exact probability Jaccard similarity of their weighted shingles meets the
    threshold. A class is a connected component of these matches. Null, empty and blank texts form
    one class, and duplicate rows share a class. Ids must be integers; ``class_id`` is null if every
    id in the class is null.
    """
    corpus = KeyedDocuments.of(documents, doc_id, text)
    annotated_df = corpus.annotated(
        _find_class_members(corpus, likeness).select(*KEY, "class_id", "class_size")
    )
    is_singleton = col("class_size").isNull()
    class_id = when(is_singleton, col(doc_id)).otherwise(
        nullif("class_id", lit(NULL_ID_SENTINEL))
    )
    return annotated_df.withColumns(
        {"class_id": class_id, "class_size": expr("nvl(class_size, 1)")}
    )


def drop_near_duplicates(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    likeness: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Keep exactly one row, with the smallest id, from each of the :func:`duplicate_classes`."""
    corpus = KeyedDocuments.of(documents, doc_id, text)
    members = _find_class_members(corpus, likeness)
    unique_df = corpus.without(members.where("NOT stays OR rows > 1"))
    tied_members = store(members.frame.where("stays AND rows > 1"))
    return (
        unique_df.unionByName(corpus.once_each(tied_members))
        if tied_members.rows
        else unique_df
    )


def _find_class_members(corpus: KeyedDocuments, likeness: SimilarityConfig) -> Stored:
    """Return each document in a multi-row class with its class, row count and keep flag (``stays``)."""
    bands = likeness.bands

    def build_shingle_sets(texts: pa.Array) -> ShingleSets:
        words = Words.of(texts)
        text_ranges = (words.offsets[:-1], np.diff(words.offsets))
        return ShingleSets.of(
            *words.shingles(*text_ranges, likeness.shingle_words), weighted=True
        )

    def compute_sketches(texts: pa.Array) -> pa.Array:
        sets = build_shingle_sets(texts)
        return build_struct_array(
            **sets.digests(), buckets=bands.buckets(sets.probminhash(bands.size))
        )

    sketched_df = corpus.texts.withColumn(
        "sketch", map_blocks(compute_sketches, col("text"), SKETCH)
    )
    sketches = store(
        sketched_df.select(monotonically_increasing_id().alias("id"), *KEY, "sketch.*")
    )

    def get_shingle_sets(ids: SizedFrame) -> DataFrame:
        candidates = store(
            lookup(sketches.frame.select("id", *KEY), ids, ["id"], "semi")
        )
        shingle_set = map_blocks(
            lambda block: build_shingle_sets(block).to_arrow(), col("text"), SHINGLE_SET
        )
        return corpus.with_texts(candidates).select(
            expr("notes[0].id AS id"), shingle_set.alias("set")
        )

    canonicalized_df = with_canonical_ids(sketches.frame)
    classes = similar_classes(
        canonicalized_df.where("id = original"), get_shingle_sets, likeness.threshold
    )
    joined_df = lookup(
        canonicalized_df, classes.select("label", original="id"), ["original"], "left"
    )
    labelled_df = joined_df.select(*KEY, expr("nvl(label, original) AS label"))
    aggregations = (F.min(struct(*KEY)).alias("first"), count("*").alias("class_size"))
    multi_row_classes = store(
        labelled_df.groupBy("label").agg(*aggregations).where("class_size > 1")
    )
    members = sketches.replaced_by(
        lookup(labelled_df, multi_row_classes, ["label"])
        .withColumns(
            {"class_id": col("first.doc_id"), "stays": col("first") == struct(*KEY)}
        )
        .groupBy(*KEY, "class_id", "class_size", "stays")
        .agg(count("*").alias("rows"))
    )
    classes.discard()
    multi_row_classes.discard()
    return members
