"""Fingerprint texts with content-defined chunking and measure containment between them.

Chunk boundaries come from a rolling gear hash of the last few bytes, so an insertion only moves
nearby boundaries. Chunk sizes are normalised: the boundary condition is stricter before the
target size and looser after it (Xia et al., 2016).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_size,
    lit,
    try_divide,
    when,
)
from xxhash import xxh3_64_intdigest

from eventgraph.llm.arrays import generate_hash_constants, lengths_to_offsets
from eventgraph.llm.tasks import map_blocks, to_valid_text

GEAR_BITS = 16
GEAR = generate_hash_constants(256).astype(np.uint16)
NORMALISATION = 4
LENGTH_MASK = 2**12 - 1


@dataclass(frozen=True)
class ChunkingConfig:
    """Minimum (``least``), target (``usual``) and maximum (``greatest``) UTF-8 bytes per chunk."""

    least: int = 16
    usual: int = 48
    greatest: int = 192

    def __post_init__(self) -> None:
        if not GEAR_BITS <= self.least <= self.usual <= self.greatest <= LENGTH_MASK:
            raise ValueError(
                f"Sizes must be in order, from {GEAR_BITS} to {LENGTH_MASK} bytes."
            )

    def chunks(self, texts: list[bytes]) -> list[list[bytes]]:
        """Split each text into chunks. Only its last chunk may be below the minimum size."""
        data = b"".join(texts)
        hashes = _gear_hashes(data)
        hash_threshold = 2**GEAR_BITS // self.usual
        find_strict_boundary = (hashes < hash_threshold // NORMALISATION).tobytes().find
        find_loose_boundary = (hashes < hash_threshold * NORMALISATION).tobytes().find
        min_offset = self.least - 1
        target_offset = self.usual - 1
        max_size = self.greatest
        chunked_texts = []
        for start, text_end in pairwise(
            lengths_to_offsets([len(text) for text in texts]).tolist()
        ):
            chunks = []
            while start < text_end:
                end = (
                    find_strict_boundary(
                        True, start + min_offset, start + target_offset
                    )
                    + 1
                    or find_loose_boundary(
                        True, start + target_offset, start + max_size
                    )
                    + 1
                    or start + max_size
                )
                chunks.append(data[start : end if end < text_end else text_end])
                start = end
            chunked_texts.append(chunks)
        return chunked_texts


def with_fingerprints(
    documents: DataFrame,
    text: str = "text",
    against: Sequence[str] = (),
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Add each text's :func:`fingerprint` and compare it with the row's ``against`` columns.

    For each of those columns, add ``<name>_fingerprint`` and ``in_<name>``, the
    :func:`containment` of the text in that column. No shuffle is required.
    """
    source_cols = {"fingerprint": text} | {
        f"{name}_fingerprint": name for name in against
    }
    fingerprinted = documents.withColumns(
        {name: fingerprint(source, chunking) for name, source in source_cols.items()}
    )
    containment_cols = {
        f"in_{name}": containment("fingerprint", f"{name}_fingerprint")
        for name in against
    }
    return fingerprinted.withColumns(containment_cols)


def fingerprint(
    text: Column | str, chunking: ChunkingConfig = ChunkingConfig()
) -> Column:
    """Return a text's distinct chunks as sorted integers with a 52-bit digest and 12-bit length.

    Equal texts have equal fingerprints. A null or empty text has an empty fingerprint.
    """

    def fingerprint_block(texts: pa.Array) -> pa.Array:
        fingerprints = [
            sorted(
                {
                    (xxh3_64_intdigest(chunk) & ~LENGTH_MASK | len(chunk)) - 2**63
                    for chunk in chunks
                }
            )
            for chunks in chunking.chunks(texts.cast(pa.binary()).to_pylist())
        ]
        return pa.array(fingerprints, pa.list_(pa.int64()))

    return map_blocks(fingerprint_block, to_valid_text(text), "array<bigint>")


def containment(inner: Column | str, outer: Column | str) -> Column:
    """Return the fraction of ``inner``'s chunks, weighted by bytes, that also occur in ``outer``.

    An empty ``inner`` scores 1 if ``outer`` is also empty and 0 otherwise. Nulls propagate.
    """
    ratio = try_divide(
        _sum_chunk_bytes(array_intersect(inner, outer)), _sum_chunk_bytes(inner)
    )
    empty_score = (array_size(outer) == 0).cast("double")
    return when(array_size(inner) == 0, empty_score).otherwise(ratio)


def _sum_chunk_bytes(chunks: Column | str) -> Column:
    zero = lit(0).cast("bigint")
    return aggregate(
        chunks, zero, lambda acc, chunk: acc + chunk.bitwiseAND(LENGTH_MASK)
    )


def _gear_hashes(data: bytes) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR[byte]`` at every byte, doubling the window each pass."""
    hashes = GEAR.take(np.frombuffer(data, np.uint8))
    window_size = 1
    while window_size < GEAR_BITS:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes
