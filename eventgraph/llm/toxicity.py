"""Score texts for toxicity with calibrated gradient-boosted trees."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    greatest,
    lit,
    min_by,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from eventgraph.llm.arrays import (
    KeyTable,
    build_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
)
from eventgraph.llm.boosting import BoostedTrees, IsotonicCalibrator
from eventgraph.llm.tasks import (
    Batches,
    iter_block_slices,
    map_blocks,
    map_partitions,
    to_valid_text,
)
from eventgraph.llm.toxicity_features import Lexicon, features, normalise_words
from eventgraph.llm.words import Words
from eventgraph.scratch import Stored, store

# Common English insults, used as a seed list for corpora with few labels.
INSULTS = (
    "asshole bastard bitch cretin dumb dumbass fool freak idiot idiots imbecile jerk loser losers "
    "moron morons pathetic scum scumbag stupid ugly worthless"
).split()
FOLDS = 5
MIN_TOXIC_EXAMPLES = 2
MIN_STRENGTH = 0.5
PRIOR_EXAMPLES = 2
GROUP_SHINGLE_WORDS = 8


@dataclass(frozen=True)
class ToxicityModel:
    """Calibrated boosted trees over features from a learned lexicon and a supplied word list."""

    learned: Lexicon
    listed: Lexicon
    trees: BoostedTrees
    calibration: IsotonicCalibrator

    def chances(self, texts: pa.Array) -> pa.Array:
        """Predict the probability that each text is labelled toxic."""
        margins = self.trees.margins(features(texts, self.learned, self.listed))
        return pa.array(self.calibration(margins))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 that depends only on the row's full text.

    Null text is scored as an empty string, whose densities and rates are all 0. Does not shuffle.
    """
    return documents.withColumn(
        "toxicity", map_blocks(model.chances, to_valid_text(text_col), "double")
    )


def fit_toxicity(
    examples: DataFrame,
    text_col: str = "text",
    label_col: str = "toxic",
    word_list: Sequence[str] = INSULTS,
    max_examples: int = 30_000,
    max_terms: int = 100_000,
    num_trees: int = 60,
    depth: int = 3,
    learning_rate: float = 0.2,
) -> ToxicityModel:
    """Fit a toxicity model on texts labelled 1 or 0, ignoring rows with a null label.

    At most ``max_examples`` rows are sampled by a hash of the text. Exact and near duplicates with
    the same label are deduplicated so that a frequently repeated text cannot make its neutral words
    look toxic. The lexicon holds at most ``max_terms`` words and stems. To avoid leakage, the trees
    are trained on out-of-fold lexicon features and the calibrator on out-of-fold margins.
    With no examples every text scores 0; with a single class every text scores that class's label.
    """
    sample = _sample_examples(examples, text_col, label_col, max_examples)
    *fold_lexicons, learned_lexicon = _fit_lexicons(sample, max_terms)
    seed_lexicon = Lexicon.of_words(word_list)
    feature_matrix, labels, folds = _build_feature_matrix(
        sample.frame, fold_lexicons, seed_lexicon
    )
    sample.discard()
    margins = np.zeros(len(feature_matrix))
    for fold in np.unique(folds):
        held_out = folds == fold
        fold_model = BoostedTrees.fit(
            feature_matrix[~held_out],
            labels[~held_out],
            num_trees,
            depth,
            learning_rate,
        )
        margins[held_out] = fold_model.margins(feature_matrix[held_out])
    final_model = BoostedTrees.fit(
        feature_matrix, labels, num_trees, depth, learning_rate
    )
    return ToxicityModel(
        learned_lexicon,
        seed_lexicon,
        final_model,
        IsotonicCalibrator.fit(margins, labels),
    )


def _sample_examples(
    examples: DataFrame, text_col: str, label_col: str, max_examples: int
) -> Stored:
    """Sample the examples with the lowest ``draw`` hashes, deduplicate them and assign folds."""
    toxic = (col(label_col).cast("int") > 0).cast("int").alias("toxic")
    labelled_df = examples.select(to_valid_text(text_col).alias("text"), toxic).dropna()
    hashed_df = labelled_df.withColumn("draw", xxhash64("text", "toxic"))
    cutoff = (
        hashed_df.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(max_examples)
        .agg(F.max("draw"))
        .first()[0]
    )
    sample_df = (
        hashed_df.where(col("draw") <= lit(cutoff))
        .withColumn("family", map_blocks(_compute_group_hashes, col("text"), "bigint"))
        .groupBy("family", "toxic")
        .agg(F.min("draw").alias("draw"), min_by("text", "draw").alias("text"))
    )
    return store(
        sample_df.withColumn("fold", pmod("family", lit(FOLDS))), prior=avg("toxic")
    )


def _compute_group_hashes(texts: pa.Array) -> pa.Array:
    """Return each text's minimum shingle hash (MinHash), which near duplicates usually share."""
    words = Words.of(texts)
    counts, hashes = words.shingles(
        words.offsets[:-1], np.diff(words.offsets), GROUP_SHINGLE_WORDS
    )
    return pa.array(
        np.minimum.reduceat(hashes.view(np.int64), lengths_to_offsets(counts)[:-1])
    )


def _fit_lexicons(sample: Stored, max_terms: int) -> list[Lexicon]:
    """Fit one lexicon with each fold held out, followed by one on all folds.

    A term's strength is its smoothed toxic rate, rescaled so that the overall toxic rate maps to 0
    and a rate of 1 maps to 1.
    """
    schema = "term bigint, fold bigint, toxic bigint, examples bigint"
    counts_df = map_partitions(_count_terms, sample.frame, schema)
    prior = sample.metrics["prior"] or 0.0
    strengths = []
    for held_out_fold in range(FOLDS + 1):
        toxic_count, total_count = (
            expr(f"sum(if(fold = {held_out_fold}, 0, {c}))")
            for c in ("toxic", "examples")
        )
        lift = try_divide(
            toxic_count - prior * total_count,
            (total_count + PRIOR_EXAMPLES) * (1 - prior),
        )
        strengths.append(when(toxic_count >= MIN_TOXIC_EXAMPLES, F.round(lift, 6)))
    strength_cols = [f"without_{fold}" for fold in range(FOLDS + 1)]
    terms = (
        counts_df.groupBy("term")
        .agg(
            *[
                strength.alias(name)
                for strength, name in zip(strengths, strength_cols, strict=True)
            ]
        )
        .where(greatest(*strength_cols) >= MIN_STRENGTH)
        .orderBy(greatest(*strength_cols).desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    lexicon_tables = [
        terms.select(["term", c]).filter(pc.field(c) >= MIN_STRENGTH)
        for c in strength_cols
    ]
    return [
        Lexicon(KeyTable(table[0].to_numpy()), table[1].to_numpy())
        for table in lexicon_tables
    ]


def _count_terms(batches: Batches) -> Batches:
    """Count the toxic and total examples containing each term, per block and fold."""
    for batch in batches:
        for block in iter_block_slices(batch["text"]):
            groups = _explode_distinct_terms(batch[block]).group_by(
                ["term", "fold"], use_threads=False
            )
            counts = groups.aggregate([("toxic", "sum"), ("toxic", "count")])
            yield from counts.rename_columns(
                ["term", "fold", "toxic", "examples"]
            ).to_batches()


def _explode_distinct_terms(examples: pa.RecordBatch) -> pa.Table:
    """Return one row per distinct term in each example, with the example's fold and label."""
    words, terms = normalise_words(examples["text"])
    example_indices = np.tile(
        lengths_to_parent_indices(np.diff(words.offsets)), len(terms)
    )
    occurrences = pa.table(
        {"term": np.concatenate(terms).view(np.int64), "example": example_indices}
    )
    distinct = occurrences.group_by(["term", "example"], use_threads=False).aggregate(
        []
    )
    example_columns = {
        name: examples[name].take(distinct["example"]) for name in ("fold", "toxic")
    }
    return pa.table({"term": distinct["term"], **example_columns})


def _build_feature_matrix(
    sample_df: DataFrame, fold_lexicons: Sequence[Lexicon], seed_lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect each example's features, label and fold in an order independent of partitioning."""

    def extract_features(batches: Batches) -> Batches:
        for batch in batches:
            for fold, lexicon in enumerate(fold_lexicons):
                fold_batch = batch.filter(pc.equal(batch["fold"], fold))
                for block in iter_block_slices(fold_batch["text"]):
                    matrix = features(fold_batch["text"][block], lexicon, seed_lexicon)
                    vectors = build_list_array(
                        np.full(len(matrix), matrix.shape[1]), matrix.ravel()
                    )
                    yield fold_batch[block].select(
                        ["draw", "fold", "toxic"]
                    ).append_column("row", vectors)

    schema = "draw bigint, fold bigint, toxic int, row array<double>"
    table = (
        map_partitions(extract_features, sample_df, schema).toArrow().sort_by("draw")
    )
    num_features = features(pa.array([""]), seed_lexicon, seed_lexicon).shape[1]
    matrix = pc.list_flatten(table["row"]).to_numpy().reshape(-1, num_features)
    return matrix, table["toxic"].to_numpy(), table["fold"].to_numpy()
