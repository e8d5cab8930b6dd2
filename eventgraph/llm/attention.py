"""A small causal self-attention model over subword IDs, with manual backpropagation.

One attention layer with a residual connection predicts the frequency class of the next subword,
and corpus counts give each subword's probability within its class (Goodman, 2001). This
class-based softmax yields a normalized distribution over the full vocabulary at the cost of a
small softmax.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache, cached_property
from itertools import accumulate, pairwise
from math import gcd, log, prod, sqrt
from typing import NamedTuple, Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from eventgraph.llm.arrays import lengths_to_offsets, lengths_to_parent_indices, ranges

WINDOWS_PER_STEP = 64
SCORING_BATCH_SIZE = 128
# Blocks of this many rows use the BLAS small-matrix kernels, which avoid copying.
MATMUL_BLOCK_ROWS = 128
MAX_EXPONENT = 30.0
# Exponents are converted to base 2 because np.exp2 is twice as fast as np.exp.
LOG2_E = 1 / log(2)
COUNT_SMOOTHING = 0.1
WEIGHT_INIT_SCALE = 0.15
LEARNING_RATE = 0.03
STEPS_BEFORE_DECAY = 50
ADAM_BETAS = (0.9, 0.99)
ADAM_EPSILON = 1e-8


@dataclass(frozen=True)
class Architecture:
    """Model dimensions. Scoring windows of ``context`` tokens start ``stride`` tokens apart."""

    width: int = 16
    context: int = 32
    stride: int = 24
    classes: int = 64
    embeddings: int = 2048

    def __post_init__(self) -> None:
        if self.width % 2 or not 0 < self.stride <= self.context:
            raise ValueError(
                "The width must be even, and the stride from 1 up to the context."
            )

    @cached_property
    def layout(self) -> list[tuple[slice, tuple[int, ...]]]:
        """The slice and shape of the embeddings, positions, QKV projections, output and bias."""
        width = self.width
        shapes = [(self.embeddings, width), (self.context, width), (3, width, width)]
        shapes += [(width, self.classes), (self.classes,)]
        spans = pairwise(accumulate(map(prod, shapes), initial=0))
        return [
            (slice(*span), shape) for span, shape in zip(spans, shapes, strict=True)
        ]

    def unpack(self, weights: np.ndarray) -> list[np.ndarray]:
        """Split a flat weight vector into views shaped according to ``layout``."""
        return [weights[span].reshape(shape) for span, shape in self.layout]


@dataclass(frozen=True)
class Windows:
    """A batch of windows, each with a text index, input IDs, target IDs and a loss mask."""

    texts: np.ndarray
    inputs: np.ndarray
    targets: np.ndarray
    counted: np.ndarray


class Activations(NamedTuple):
    """Forward-pass activations saved for the backward pass.

    ``attention`` and ``odds`` (the exponentiated logits) are unnormalized, and ``odds`` also
    excludes the bias, since it is cheaper to apply those factors to narrower arrays.
    """

    states: np.ndarray
    turned: np.ndarray
    probes: np.ndarray
    attention: np.ndarray
    totals: np.ndarray
    gathered: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """Model weights, plus each token's embedding index, class and within-class log probability.

    The first ID past the vocabulary is the end-of-sequence (EOS) token, which also marks the start
    of a text.
    """

    architecture: Architecture
    embedding_of: np.ndarray
    class_of: np.ndarray
    log_share: np.ndarray
    weights: np.ndarray
    steps: float = 0.0

    @classmethod
    def untrained(cls, counts: np.ndarray, architecture: Architecture) -> Self:
        """Initialize a model that predicts the smoothed unigram distribution of ``counts``."""
        order = np.argsort(-counts, kind="stable")
        ranks = np.argsort(order)
        num_dedicated = architecture.embeddings * 3 // 4
        embedding_of = np.where(
            ranks < num_dedicated,
            ranks,
            num_dedicated + ranks % (architecture.embeddings - num_dedicated),
        )
        unigram_probs = (counts + COUNT_SMOOTHING) / (counts + COUNT_SMOOTHING).sum()
        class_of = _assign_frequency_classes(
            unigram_probs[order], architecture.classes
        )[ranks]
        class_probs = np.bincount(class_of, unigram_probs, architecture.classes)
        num_weights = sum(prod(shape) for _, shape in architecture.layout)
        weights = (
            np.random.default_rng(0)
            .normal(0, WEIGHT_INIT_SCALE, num_weights)
            .astype(np.float32)
        )
        *_, output, bias = architecture.unpack(weights)
        output[:], bias[:] = 0, np.log(np.maximum(class_probs, np.exp(-MAX_EXPONENT)))
        within_class_log_probs = np.log(unigram_probs / class_probs[class_of])
        return cls(
            architecture, embedding_of, class_of, within_class_log_probs, weights
        )

    @property
    def end(self) -> int:
        """The EOS token ID, which equals the vocabulary size."""
        return len(self.class_of) - 1

    @cached_property
    def layers(self) -> list[np.ndarray]:
        """Per-layer views of the flat weight vector."""
        return self.architecture.unpack(self.weights)

    def windows(
        self,
        token_ids: np.ndarray,
        lengths: np.ndarray,
        stride: int,
        shuffled: bool = False,
    ) -> Iterator[Windows]:
        """Yield batches of sliding windows, masked so each token and EOS is scored exactly once."""
        context = self.architecture.context
        token_stream = np.insert(
            token_ids.astype(np.int32), lengths_to_offsets(lengths), self.end
        )
        text_offsets = lengths_to_offsets(lengths + 1)
        window_counts = (
            1 + (np.maximum(lengths + 1 - context, 0) + stride - 1) // stride
        )
        text_indices = lengths_to_parent_indices(window_counts)
        window_indices = ranges(0, window_counts)
        positions = np.arange(context)
        if shuffled:
            order = np.random.default_rng(0).permutation(len(text_indices))
            batch_size = WINDOWS_PER_STEP
        else:
            order = np.argsort(window_indices > 0, kind="stable")
            batch_size = SCORING_BATCH_SIZE
        starts = text_offsets[text_indices] + window_indices * stride
        valid_lengths = np.minimum(text_offsets[text_indices + 1] - starts, context)
        prefix_masks = positions < np.arange(context + 1)[:, None]
        masks = np.concatenate(
            [prefix_masks, prefix_masks & (positions >= context - stride)]
        )
        mask_indices = valid_lengths + (window_indices > 0) * len(prefix_masks)
        all_windows = sliding_window_view(np.pad(token_stream, (0, context)), context)
        for batch_start in range(0, len(order), batch_size):
            batch_indices = order[batch_start : batch_start + batch_size]
            inputs, targets = all_windows[starts[batch_indices] + [[0], [1]]].astype(
                np.int64
            )
            yield Windows(
                text_indices[batch_indices],
                inputs,
                targets,
                masks.take(mask_indices[batch_indices], axis=0),
            )

    def log10_probabilities(
        self, token_ids: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each text's log10 probability, including EOS, given the concatenated token IDs."""
        text_log_probs = np.zeros(len(lengths))
        for batch in self.windows(token_ids, lengths, self.architecture.stride):
            start_pos = batch.counted.any(axis=0).argmax()
            masked_log_probs = (
                self.log_probabilities(batch, start_pos) * batch.counted[:, start_pos:]
            )
            np.add.at(text_log_probs, batch.texts, masked_log_probs.sum(axis=1))
        return text_log_probs / log(10)

    def log_probabilities(self, batch: Windows, start_pos: int = 0) -> np.ndarray:
        """Return the log probability of each target from ``start_pos`` on, given its prefix."""
        bias = self.layers[-1]
        exp_logits = self._forward(batch.inputs, start_pos).odds
        targets = batch.targets[:, start_pos:].ravel()
        classes = self.class_of.take(targets)
        ratio = exp_logits.take(_flat_column_indices(exp_logits, classes)) / (
            _flatten_tokens(exp_logits) @ np.exp(bias)
        )
        log_probs = np.log(ratio) + bias.take(classes) + self.log_share.take(targets)
        return log_probs.reshape(exp_logits.shape[:-1])

    def _forward(self, inputs: np.ndarray, start_pos: int = 0) -> Activations:
        """Run the forward pass.

        The key projection is folded into the queries, and the value projection is applied after
        the attention-weighted sum.
        """
        embeddings, positions, (query, key, value), output, _ = self.layers
        states = embeddings.take(self.embedding_of.take(inputs), axis=0)
        states += positions
        states_t = np.ascontiguousarray(states.mT)
        query_states = np.ascontiguousarray(states[:, start_pos:])
        projected_queries = _blocked_matmul(query_states, query @ key.T * LOG2_E)
        attention = _exp2_in_place(projected_queries @ states_t)
        attention *= _causal_mask(len(positions))[start_pos:]
        normalizers = _blocked_matmul(attention, _ones(positions.shape))
        context_vectors = attention @ states
        context_vectors /= normalizers
        hidden = _blocked_matmul(context_vectors, value)
        hidden += query_states
        np.tanh(hidden, out=hidden)
        is_bounded = np.abs(output).sum(axis=0).max() < 2 * MAX_EXPONENT
        exp_logits = _exp2_in_place(
            _blocked_matmul(hidden, output * LOG2_E), is_bounded
        )
        return Activations(
            states,
            states_t,
            projected_queries,
            attention,
            normalizers,
            context_vectors,
            hidden,
            exp_logits,
        )

    def gradient(self, batch: Windows) -> np.ndarray:
        """Compute the gradient of the mean negative log-likelihood over unmasked targets.

        Activation buffers are reused once no longer needed, to stay within the CPU cache.
        """
        activations = self._forward(batch.inputs)
        gradient = np.zeros_like(self.weights)
        d_embeddings, d_positions, d_projections, *d_output = self.architecture.unpack(
            gradient
        )
        d_states = self._back_through_output(batch, activations, *d_output)
        self._back_through_attention(activations, d_states, d_projections)
        d_states.sum(axis=0, out=d_positions)
        _scatter_add_rows(d_embeddings, self.embedding_of.take(batch.inputs), d_states)
        return gradient

    def _back_through_output(
        self,
        batch: Windows,
        activations: Activations,
        d_output: np.ndarray,
        d_bias: np.ndarray,
    ) -> np.ndarray:
        """Write the output layer's gradients in place and return the residual sum's gradient."""
        (*_, output, bias), (*_, hidden, exp_logits) = self.layers, activations
        classes = self.class_of.take(batch.targets).ravel()
        exp_bias = np.exp(bias)
        normalizers = _flatten_tokens(exp_logits) @ exp_bias
        exp_logits.ravel()[
            _flat_column_indices(exp_logits, classes)
        ] -= normalizers / exp_bias.take(classes)
        token_scale = batch.counted.ravel() / (normalizers * int(batch.counted.sum()))
        d_bias[:] = token_scale @ _flatten_tokens(exp_logits) * exp_bias
        d_residual = token_scale.repeat(hidden.shape[-1]).reshape(hidden.shape)
        scaled_hidden = hidden * d_residual
        d_output[:] = _sum_outer_products(scaled_hidden, exp_logits) * exp_bias
        scaled_hidden *= hidden
        d_residual -= scaled_hidden
        d_residual *= _blocked_matmul(
            exp_logits, (output * exp_bias).T, out=scaled_hidden
        )
        return d_residual

    def _back_through_attention(
        self, activations: Activations, d_states: np.ndarray, d_projections: np.ndarray
    ) -> None:
        """Write the projection gradients in place and add the input gradients to ``d_states``."""
        query, key, value = self.layers[2]
        (
            states,
            states_t,
            projected_queries,
            attention,
            normalizers,
            context_vectors,
            scratch,
            _,
        ) = activations
        d_value = _sum_outer_products(context_vectors, d_states)
        d_context_vectors = np.divide(
            _blocked_matmul(d_states, value.T, out=scratch),
            normalizers,
            out=normalizers,
        )
        context_vectors *= d_context_vectors
        d_scores = d_context_vectors @ states_t
        d_scores -= _blocked_matmul(context_vectors, _ones(states_t.shape[1:]))
        d_scores *= attention
        d_projected_queries = np.matmul(d_scores, states, out=context_vectors)
        d_query_key = _sum_outer_products(states, d_projected_queries)
        d_projections[:] = d_query_key @ key, d_query_key.T @ query, d_value
        projected_queries *= 1 / LOG2_E
        d_states += np.matmul(attention.mT, d_context_vectors, out=scratch)
        d_states += np.matmul(d_scores.mT, projected_queries, out=scratch)
        d_states += _blocked_matmul(d_projected_queries, key @ query.T, out=scratch)


class Trainer:
    """Trains a copy of a model with Adam on mini-batches of windows."""

    def __init__(self, model: AttentionModel) -> None:
        self.model = replace(model, weights=model.weights.copy())
        self.steps = 0
        self._sum, self._squares = np.zeros((2, len(model.weights)), np.float32)

    def learn(self, token_ids: np.ndarray, lengths: np.ndarray) -> None:
        """Train for one epoch on the given texts."""
        model, (beta1, beta2) = self.model, ADAM_BETAS
        for batch in model.windows(
            token_ids, lengths, model.architecture.context, shuffled=True
        ):
            self.steps += 1
            step_size = LEARNING_RATE / sqrt(
                1 + (model.steps + self.steps) / STEPS_BEFORE_DECAY
            )
            step_size *= (1 - beta1) / (1 - beta1**self.steps)
            step_size /= sqrt((1 - beta2) / (1 - beta2**self.steps))
            update = model.gradient(batch)
            # Keep the moment estimates of unused embeddings from decaying into slow subnormals.
            update += ADAM_EPSILON**2
            self._sum *= beta1
            self._sum += update
            self._squares *= beta2
            self._squares += np.square(update, out=update)
            np.sqrt(self._squares, out=update)
            update += ADAM_EPSILON
            np.divide(self._sum, update, out=update)
            update *= step_size
            np.subtract(model.weights, update, out=model.weights)


def _assign_frequency_classes(sorted_probs: np.ndarray, num_classes: int) -> np.ndarray:
    """Bin descending probabilities into classes, each with an even share of the remaining mass."""
    cumulative_probs = np.concatenate([[0], np.cumsum(sorted_probs)])
    boundaries = [0]
    for remaining_classes in range(num_classes, 1, -1):
        assigned_mass = cumulative_probs[boundaries[-1]]
        end = max(
            np.searchsorted(
                cumulative_probs,
                assigned_mass + (1 - assigned_mass) / remaining_classes,
            ),
            boundaries[-1] + 1,
        )
        boundaries.append(min(end, len(sorted_probs)))
    return lengths_to_parent_indices(np.diff([*boundaries, len(sorted_probs)]))


def _exp2_in_place(exponents: np.ndarray, is_bounded: bool = False) -> np.ndarray:
    limit = MAX_EXPONENT * LOG2_E
    if not (is_bounded or -limit <= exponents.min() <= exponents.max() <= limit):
        exponents.clip(-limit, limit, out=exponents)
    return np.exp2(exponents, out=exponents)


def _flatten_tokens(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, values.shape[-1])


def _split_row_blocks(values: np.ndarray) -> np.ndarray:
    width = values.shape[-1]
    return values.reshape(-1, gcd(values.size // width, MATMUL_BLOCK_ROWS), width)


def _blocked_matmul(
    values: np.ndarray, matrix: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Multiply each token's vector by ``matrix``, in blocks of rows."""
    out_blocks = None if out is None else _split_row_blocks(out)
    product = np.matmul(
        _split_row_blocks(values), np.ascontiguousarray(matrix), out=out_blocks
    )
    return product.reshape(*values.shape[:-1], -1)


def _flat_column_indices(values: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the flat index of the selected column in each token's row."""
    return np.arange(0, values.size, values.shape[-1]) + columns


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the per-token outer products of ``left`` and ``right``."""
    return (_split_row_blocks(left).mT @ _split_row_blocks(right)).sum(axis=0)


def _scatter_add_rows(
    table: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Scatter-add token vectors into table rows, two floats at a time via a complex view."""
    complex_view = table.view(f"c{2 * table.itemsize}")
    flat_indices = _flat_index_grid(complex_view.shape).take(row_indices, axis=0)
    np.add.at(
        complex_view.ravel(),
        flat_indices.ravel(),
        values.view(complex_view.dtype).ravel(),
    )


@cache
def _causal_mask(context: int) -> np.ndarray:
    return np.tri(context, dtype=np.float32)


@cache
def _ones(shape: tuple[int, ...]) -> np.ndarray:
    """Return a matrix of ones, used to compute and broadcast row sums in a single matmul."""
    return np.ones(shape, np.float32)


@cache
def _flat_index_grid(shape: tuple[int, ...]) -> np.ndarray:
    return np.arange(prod(shape)).reshape(shape)
