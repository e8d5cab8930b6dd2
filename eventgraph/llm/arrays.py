"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from functools import lru_cache

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def generate_hash_constants(count: int) -> np.ndarray:
    """Generate pseudorandom 64-bit values that are stable across machines and releases."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def build_list_array(
    lengths: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an Arrow list array with one list per sequence."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class SpanHasher:
    """Polynomial rolling hash that uses prefix sums to hash any array span in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        powers, self._inverses = _build_power_tables(len(values).bit_length())
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.multiply(values, powers[: len(values)], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent 64-bit hash of each span."""
        polynomial = (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        return mix64(polynomial * GOLDEN_GAMMA + (ends - starts).astype(np.uint64))


@lru_cache(maxsize=4)
def _build_power_tables(bits: int) -> tuple[np.ndarray, ...]:
    bases = (int(GOLDEN_GAMMA), pow(int(GOLDEN_GAMMA), -1, 2**64))
    return tuple(np.cumprod(np.full(1 << bits, base, np.uint64)) for base in bases)


class KeyTable:
    """Immutable hash table of distinct 64-bit keys, with linear probing and vectorized lookups."""

    SLOTS_PER_KEY = 8

    def __init__(self, keys: np.ndarray) -> None:
        bits = max(10, (len(keys) * self.SLOTS_PER_KEY).bit_length())
        self._shift = 64 - bits
        self._mask = (1 << bits) - 1
        self._keys = np.append(keys.view(np.uint64), np.uint64(0))
        self._slots = np.full(1 << bits, -1, np.int32)
        pending = np.arange(len(keys))
        slots = self._home(self._keys[:-1])
        while len(pending):
            is_empty = self._slots[slots] < 0
            self._slots[slots[is_empty]] = pending[is_empty]
            collided = self._slots[slots] != pending
            pending = pending[collided]
            slots = (slots[collided] + 1) & self._mask

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key in the table's key array, or -1 if it is absent."""
        keys = keys.view(np.uint64)
        slots = self._home(keys)
        indices = self._slots[slots].astype(np.int64)
        pending = np.flatnonzero((indices >= 0) & (self._keys[indices] != keys))
        while len(pending):
            slots[pending] = (slots[pending] + 1) & self._mask
            indices[pending] = candidates = self._slots[slots[pending]]
            pending = pending[
                (candidates >= 0) & (self._keys[candidates] != keys[pending])
            ]
        return indices

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * GOLDEN_GAMMA) >> self._shift).view(np.int64)
