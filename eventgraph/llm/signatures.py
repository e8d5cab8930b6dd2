"""Shingle sets, their MinHash and ProbMinHash signatures, and their exact similarity."""

from dataclasses import dataclass
from itertools import pairwise
from math import ceil, log1p
from typing import Self

import numpy as np
import pyarrow as pa

from eventgraph.llm.arrays import (
    GOLDEN_GAMMA,
    generate_hash_constants,
    build_list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    build_struct_array,
)

SHINGLE_SET = "struct<shingles: array<bigint>, weights: array<float>>"
ARRIVALS_PER_BATCH = 200_000


@dataclass(frozen=True)
class ShingleSets:
    """Non-empty shingle sets stored as flat arrays: set sizes, hashes sorted per set, and weights."""

    sizes: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, hashes: np.ndarray, weighted: bool) -> Self:
        """Build sets from consecutive groups of shingle hashes, with group sizes in ``counts``.

        A shingle that occurs n times has weight 1 + ln n, or 1 if unweighted. Log scaling keeps a
        frequently repeated line from dominating the set.
        """
        offsets = lengths_to_offsets(counts)
        sorted_hashes = hashes.copy()
        for start, end in pairwise(offsets.tolist()):
            sorted_hashes[start:end].sort()
        is_first = sorted_hashes != np.roll(sorted_hashes, 1)
        is_first[offsets[:-1]] = True
        first_indices = np.flatnonzero(is_first)
        frequencies = (
            np.diff(first_indices, append=len(sorted_hashes))
            if weighted
            else np.ones(len(first_indices))
        )
        weights = 1 + np.log(frequencies, dtype=np.float32)
        return cls(
            np.diff(np.searchsorted(first_indices, offsets)),
            sorted_hashes[first_indices],
            weights,
        )

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow array with one ``SHINGLE_SET`` struct per set."""
        shingles = build_list_array(self.sizes, self.hashes.view(np.int64))
        return build_struct_array(
            shingles=shingles, weights=build_list_array(self.sizes, self.weights)
        )

    def digests(self) -> dict[str, np.ndarray]:
        """Return a 128-bit digest of each set's shingles and weights, as two 64-bit halves."""
        mixed_hashes = mix64(self.hashes + self.weights.view(np.uint32) * GOLDEN_GAMMA)
        halves = {"digest_high": mixed_hashes, "digest_low": mix64(mixed_hashes)}
        starts = lengths_to_offsets(self.sizes)[:-1]
        return {
            name: np.add.reduceat(half, starts).view(np.int64)
            for name, half in halves.items()
        }

    def minhash(self, size: int) -> np.ndarray:
        """Compute a MinHash signature of ``size`` values per set.

        Two signatures match at a given position with probability equal to the sets' Jaccard index.
        """
        starts = lengths_to_offsets(self.sizes)[:-1]
        high_bits = (self.hashes >> 32).astype(np.uint32)
        multipliers = generate_hash_constants(size).astype(np.uint32) | 1
        minima = [
            np.minimum.reduceat(high_bits * multiplier, starts)
            for multiplier in multipliers
        ]
        return np.stack(minima, axis=1).astype(np.uint64)

    def probminhash(self, size: int) -> np.ndarray:
        """Compute a ProbMinHash signature of ``size`` shingles per set (Ertl, 2020).

        The chance that two signatures match at a given position is the sets' probability Jaccard
        similarity. Each shingle is a Poisson process whose rate is its weight. Each arrival goes to
        a random register, which keeps the earliest one. A shingle is dropped once its arrival time
        is past every register of its set, so a long text costs one arrival per shingle.
        """
        min_times = np.full(len(self.sizes) * size, np.inf)
        signatures = np.zeros(len(min_times), np.uint64)
        set_indices = lengths_to_parent_indices(self.sizes)
        last_times = np.zeros(len(self.hashes))
        active = np.arange(len(self.hashes))
        num_arrivals = 0
        while len(active):
            batch_size = max(
                1, min(num_arrivals // 2, ARRIVALS_PER_BATCH // len(active))
            )
            arrival_indices = np.arange(
                num_arrivals, num_arrivals + batch_size, dtype=np.uint64
            )[:, None]
            random_bits = mix64(self.hashes[active] + arrival_indices * GOLDEN_GAMMA)
            times = (
                -np.log(((random_bits >> 24).view(np.int64) + 0.5) / 2**40)
                / self.weights[active]
            )
            for step in range(batch_size):
                times[step] += times[step - 1] if step else last_times[active]
            slots = ((random_bits & 0xFFFFFF) * size >> 24).view(np.int64)
            registers = (set_indices[active] * size + slots).ravel()
            np.minimum.at(min_times, registers, times.ravel())
            min_indices = np.flatnonzero(min_times[registers] == times.ravel())
            signatures[registers[min_indices]] = self.hashes[
                active[min_indices % len(active)]
            ]
            last_times[active], num_arrivals = times[-1], num_arrivals + batch_size
            active = active.compress(
                times[-1] < min_times.reshape(-1, size).max(axis=1)[set_indices[active]]
            )
        return signatures.reshape(-1, size)


@dataclass(frozen=True)
class BandingConfig:
    """LSH banding parameters: a signature is split into ``count`` bands of ``rows`` values."""

    count: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_signature_size: int) -> Self:
        """Choose the most rows per band that still achieves ``recall`` for pairs at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must be in (0, 1], and the recall in (0, 1)."
            )
        for rows in range(max_signature_size, 0, -1):
            log_miss_prob = log1p(-min(threshold**rows, recall))
            if log_miss_prob * (max_signature_size // rows) <= log1p(-recall):
                return cls(ceil(log1p(-recall) / log_miss_prob), rows)
        raise ValueError(
            f"{max_signature_size} values cannot reach a recall of {recall} at {threshold}."
        )

    @property
    def size(self) -> int:
        """The number of values in a signature."""
        return self.count * self.rows

    def buckets(self, signatures: np.ndarray) -> pa.ListArray:
        """Return each signature's LSH buckets by hashing every band together with its position."""
        salted_hashes = mix64(signatures + generate_hash_constants(self.size)).reshape(
            -1, self.rows
        )
        return build_list_array(
            np.full(len(signatures), self.count),
            salted_hashes.sum(axis=1).view(np.int64),
        )


def similarities(these: pa.Array, those: pa.Array) -> pa.Array:
    """Compute the exact probability Jaccard similarity of each pair of ``SHINGLE_SET`` values."""
    unpacked = [_unpack_shingle_sets(sets) for sets in (these, those)]
    scores = [
        probability_jaccard(*left, *right)
        for left, right in zip(*unpacked, strict=True)
    ]
    return pa.array(scores, pa.float64())


def probability_jaccard(
    hashes: np.ndarray,
    weights: np.ndarray,
    other_hashes: np.ndarray,
    other_weights: np.ndarray,
) -> float:
    """Compute the probability Jaccard similarity of two weighted sets (Moulton and Jiang, 2018).

    This is the sum over shared i of 1 / sum over all j of max(x[j] / x[i], y[j] / y[i]), which
    reduces to the Jaccard index for equal weights. After sorting by x / y, the maximum is the y term
    up to i and the x term after it, so all terms can be computed from cumulative sums.
    """
    other_indices = np.searchsorted(other_hashes, hashes)
    is_shared = other_hashes.take(other_indices, mode="clip") == hashes
    x = weights[is_shared]
    y = other_weights[other_indices[is_shared]]
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    x_suffix_sum = weights.sum() - x.cumsum()
    y_prefix_sum = other_weights.sum() - y.sum() + y.cumsum()
    return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())


def _unpack_shingle_sets(sets: pa.StructArray) -> list[tuple[np.ndarray, np.ndarray]]:
    shingles = sets.field("shingles")
    hashes = shingles.flatten().to_numpy().view(np.uint64)
    weights = sets.field("weights").flatten().to_numpy().astype(np.float64)
    bounds = pairwise(lengths_to_offsets(shingles.value_lengths().to_numpy()).tolist())
    return [(hashes[start:end], weights[start:end]) for start, end in bounds]
