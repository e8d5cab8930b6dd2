"""Gradient-boosted trees and isotonic calibration, for a bounded sample of dense rows."""

from dataclasses import dataclass
from typing import Self

import numpy as np

BINS = 64
L2_REGULARISATION = 1.0
MIN_LEAF_ROWS = 2
MIN_GAIN = 4.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees whose leaf values sum to log odds.

    Node ``n`` of a tree sends a row to node ``2n + 2`` if its feature is above the threshold, and
    to ``2n + 1`` otherwise. A node that does not split has an infinite threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        n_trees: int,
        depth: int,
        learning_rate: float,
    ) -> Self:
        """Minimise logistic loss using Newton steps and histogram-based splits."""
        bin_edges = [_compute_bin_thresholds(column) for column in rows.T]
        bins = np.stack(
            [np.searchsorted(*pair) for pair in zip(bin_edges, rows.T, strict=True)]
        )
        prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
        split_shape = (n_trees, 2**depth - 1)
        row_indices = np.arange(len(rows))
        leaves = np.zeros((n_trees, 2**depth))
        model = cls(
            prior, np.zeros(split_shape, int), np.full(split_shape, np.inf), leaves
        )
        margins = np.full(len(rows), prior)
        for tree in range(n_trees):
            probabilities = 1 / (1 + np.exp(-margins))
            residuals, hessians = labels - probabilities, probabilities * (
                1 - probabilities
            )
            row_nodes = np.zeros(len(rows), int)
            for n_nodes in 2 ** np.arange(depth):
                features, split_bins = _find_best_splits(
                    bins, row_nodes, n_nodes, residuals, hessians
                )
                for position in np.flatnonzero(split_bins < BINS):
                    node = n_nodes - 1 + position
                    feature = features[position]
                    model.features[tree, node] = feature
                    model.thresholds[tree, node] = bin_edges[feature][
                        split_bins[position]
                    ]
                row_nodes = 2 * row_nodes + (
                    bins[features[row_nodes], row_indices] > split_bins[row_nodes]
                )
            residual_sums, hessian_sums = (
                np.bincount(row_nodes, values, 2**depth)
                for values in (residuals, hessians)
            )
            model.leaves[tree] = (
                learning_rate * residual_sums / (hessian_sums + L2_REGULARISATION)
            )
            margins += model.leaves[tree, row_nodes]
        return model

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each row."""
        trees = np.arange(len(self.leaves))
        n_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(rows), len(trees)), int)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return self.prior + self.leaves[trees, nodes - n_internal_nodes].sum(axis=1)


def _compute_bin_thresholds(column: np.ndarray) -> np.ndarray:
    """Return the midpoints between distinct values, evenly subsampled to fit ``BINS`` bins."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    return midpoints[
        np.linspace(0, len(midpoints) - 1, min(len(midpoints), BINS - 1)).astype(int)
    ]


def _find_best_splits(
    bins: np.ndarray,
    row_nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best feature and split bin for each node in a tree level.

    The split bin is the last bin sent to the left child, or ``BINS`` if the node does not split.
    """
    histogram_indices = row_nodes * BINS + bins

    def sum_by_child(weights: np.ndarray | None) -> np.ndarray:
        histograms = np.stack(
            [
                np.bincount(indices, weights, n_nodes * BINS)
                for indices in histogram_indices
            ]
        )
        left = (
            histograms.reshape(len(bins), n_nodes, BINS).swapaxes(0, 1).cumsum(axis=2)
        )
        return np.stack([left, left[..., -1:] - left])

    scores = (
        sum_by_child(residuals) ** 2 / (sum_by_child(hessians) + L2_REGULARISATION)
    ).sum(axis=0)
    has_min_rows = sum_by_child(None).min(axis=0) >= MIN_LEAF_ROWS
    gains = np.where(has_min_rows, scores - scores[..., -1:], 0).reshape(n_nodes, -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), BINS)
    return features, np.where(gains.max(axis=1) > MIN_GAIN, split_bins, BINS)


@dataclass(frozen=True)
class IsotonicCalibrator:
    """A non-decreasing mapping from margins to probabilities, fitted by isotonic regression."""

    margins: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> Self:
        """Fit with the pool adjacent violators algorithm. Without labels, always predict 0."""
        if not len(labels):
            return cls(np.zeros(1), np.zeros(1))
        unique_margins, groups = np.unique(margins, return_inverse=True)
        pools: list[tuple[float, int, int]] = []
        for positives, n_rows in zip(
            np.bincount(groups, labels), np.bincount(groups), strict=True
        ):
            pool = (positives, n_rows, 1)
            while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
                pool = tuple(map(sum, zip(pools.pop(), pool, strict=True)))
            pools.append(pool)
        positives, n_rows, widths = map(np.array, zip(*pools, strict=True))
        breakpoints = np.unique([widths.cumsum() - widths, widths.cumsum() - 1])
        return cls(
            unique_margins[breakpoints],
            np.repeat(positives / n_rows, widths)[breakpoints],
        )

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.chances)
