"""Train a causal self-attention language model on a corpus and use it to score documents."""

from collections.abc import Iterator
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from eventgraph.llm.attention import Architecture, AttentionModel, Trainer
from eventgraph.llm.bpe import ENCODING_BLOCK_BYTES
from eventgraph.llm.tasks import Batches, map_blocks, map_partitions, to_valid_text
from eventgraph.llm.unigrams import WordCounts
from eventgraph.llm.vocabulary import Vocabulary
from eventgraph.operators.reshape import unique_column_name
from eventgraph.scratch import store

# Fractions of the training data after which weights are averaged across tasks. Averaging is more
# frequent early on, because weights diverge fastest while they are far from convergence.
AVERAGING_POINTS = (0, 1 / 32, 1 / 4, 1)
DRAWS = 1024


def score_texts(
    documents: DataFrame,
    train_condition: Column,
    vocabulary: Vocabulary,
    text: str = "text",
    architecture: Architecture = Architecture(),
    epochs: int = 1,
) -> DataFrame:
    """Train on the documents matching ``train_condition``, then replace every text with its scores.

    ``score`` is the attention model's log10 probability of the subword tokens plus the end-of-text
    token. Windows overlap, so each token is scored once and with context at any text length.
    ``base_score`` is the log10 probability under a word-level unigram model with add-0.1 smoothing.
    For that model the text has ``n_tokens`` tokens, of which ``n_known`` occur among the
    ``train_tokens`` training tokens.

    A null or empty text contains only the end-of-text token. A null ``train_condition`` is treated
    as false. With no training data the attention model is uniform. Duplicate rows are kept in both
    the training data and the output.
    """
    row_id_col, is_train_col, ids_col, tally_col = (
        unique_column_name(documents, name)
        for name in ("row", "learns", "ids", "tally")
    )
    word_counts = WordCounts.of(documents.where(train_condition), text)
    temp_columns = {
        row_id_col: monotonically_increasing_id(),
        is_train_col: train_condition,
        ids_col: encode_packed_ids(text, vocabulary),
        tally_col: word_counts.tally(text),
    }
    encoded_df = store(documents.withColumns(temp_columns).drop(text)).frame
    model = train(
        encoded_df.where(col(is_train_col)).select(ids_col),
        vocabulary.size,
        architecture,
        epochs,
    )
    baseline_df = word_counts.scores(encoded_df, row_id_col, tally_col)
    scored_df = encoded_df.withColumn("score", log10_probability(ids_col, model))
    return (
        scored_df.drop(is_train_col, ids_col, tally_col, *baseline_df.columns[1:])
        .join(baseline_df, row_id_col)
        .drop(row_id_col)
    )


def encode_packed_ids(text: str, vocabulary: Vocabulary) -> Column:
    """Tokenize each text and pack its token ids into one binary value that is opaque to Spark."""
    dtype = _token_id_dtype(vocabulary.size)

    def pack(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        buffers = (
            ids.offsets.to_numpy() * dtype.itemsize,
            ids.values.to_numpy().astype(dtype),
        )
        return pa.Array.from_buffers(
            pa.binary(), len(ids), [None, *map(pa.py_buffer, buffers)]
        )

    return map_blocks(pack, to_valid_text(text), "binary", ENCODING_BLOCK_BYTES)


def train(
    packed_df: DataFrame,
    vocab_size: int,
    architecture: Architecture = Architecture(),
    epochs: int = 1,
) -> AttentionModel:
    """Fit a model with ``vocab_size`` token ids to a DataFrame of :func:`encode_packed_ids` output.

    Each epoch trains on every token, using federated averaging (McMahan et al., 2017): tasks start
    from shared weights and run gradient descent on their own partitions, and the resulting weights
    are averaged a few times per epoch.
    """
    model = AttentionModel.untrained(
        _count_token_ids(packed_df, vocab_size), architecture
    )
    hash_fraction = pmod(xxhash64(*packed_df.columns), lit(DRAWS)) / DRAWS
    for low, high in [*pairwise(AVERAGING_POINTS)] * epochs:
        model = _train_and_average(
            model,
            packed_df.where((hash_fraction >= low) & (hash_fraction < high)),
            vocab_size,
        )
    return model


def log10_probability(packed_col: str, model: AttentionModel) -> Column:
    """Return the model's log10 probability of each text in an :func:`encode_packed_ids` column."""

    def score(packed_ids: pa.Array) -> pa.Array:
        return pa.array(model.log10_probabilities(*_unpack(packed_ids, model.end)))

    return map_blocks(score, col(packed_col), "double")


def _count_token_ids(packed_df: DataFrame, vocab_size: int) -> np.ndarray:
    """Return the count of each token id, followed by the number of texts."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(vocab_size + 1, np.int64)
        for ids, lengths in _unpack_all(batches, vocab_size):
            counts += np.append(np.bincount(ids, minlength=vocab_size), len(lengths))
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "seen": counts[counts > 0]}
        )

    partial_counts_df = map_partitions(
        count_partition, packed_df, "id bigint, seen bigint"
    )
    totals = partial_counts_df.groupBy("id").agg(F.sum("seen").alias("seen")).toArrow()
    return np.bincount(
        totals["id"].to_numpy(), totals["seen"].to_numpy(), vocab_size + 1
    )


def _train_and_average(
    model: AttentionModel, packed_df: DataFrame, vocab_size: int
) -> AttentionModel:
    """Train a model replica on each partition and average the replicas, weighted by step count."""

    def train_partition(batches: Batches) -> Batches:
        trainer = Trainer(model)
        for ids, lengths in _unpack_all(batches, vocab_size):
            trainer.learn(ids, lengths)
        if trainer.steps:
            values = np.append(trainer.model.weights, float(trainer.steps))
            indices = np.arange(len(values))
            steps = np.full(len(values), trainer.steps)
            yield pa.record_batch({"place": indices, "value": values, "steps": steps})

    replicas_df = map_partitions(
        train_partition, packed_df, "place bigint, value double, steps bigint"
    )
    weighted_mean = expr("sum(value * steps) / sum(steps) AS value")
    values = (
        replicas_df.groupBy("place")
        .agg(weighted_mean)
        .toArrow()
        .sort_by("place")["value"]
        .to_numpy()
    )
    if not len(values):
        return model
    return replace(
        model, weights=values[:-1].astype(np.float32), steps=model.steps + values[-1]
    )


def _token_id_dtype(vocab_size: int) -> np.dtype:
    return np.min_scalar_type(vocab_size).newbyteorder("<")


def _unpack(packed_ids: pa.Array, vocab_size: int) -> tuple[np.ndarray, np.ndarray]:
    dtype = _token_id_dtype(vocab_size)
    lengths = pc.binary_length(packed_ids).to_numpy().astype(np.int64) // dtype.itemsize
    return np.frombuffer(b"".join(packed_ids.to_pylist()), dtype), lengths


def _unpack_all(
    batches: Batches, vocab_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (_unpack(batch.column(0), vocab_size) for batch in batches)
