"""Encode and decode columns of text with a byte-level BPE vocabulary, without a shuffle."""

import hashlib
import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from eventgraph.llm.arrays import lengths_to_offsets
from eventgraph.llm.tasks import map_blocks, to_valid_text
from eventgraph.llm.vocabulary import Vocabulary, read_vocabulary

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Each distinct word is encoded once per block, so larger blocks avoid more repeated work.
ENCODING_BLOCK_BYTES = 2_200_000


def load_vocabulary(tokenizer: str | None = None) -> Vocabulary:
    """Load a tokenizer file, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    return read_vocabulary(
        tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


def encode(
    documents: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column with the BPE encoding of each text.

    The output matches the tokenizers library with no inserted tokens, truncation or padding.
    Each word is tokenized by greedy longest match and every adjacent token pair is validated. Only
    words that fail validation or exceed 256 bytes fall back to step-by-step merging. Special
    token strings map to their ids. Null and empty texts produce no ids.
    """
    ids = map_blocks(
        vocabulary.encode, to_valid_text(text), "array<int>", ENCODING_BLOCK_BYTES
    )
    return documents.withColumn("token_ids", ids)


def decode_tokens(ids: str, vocabulary: Vocabulary) -> Column:
    """Decode a column of token id lists to text, including special tokens.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    return map_blocks(vocabulary.decode, col(ids), "string")


def ids_sha256(ids: str) -> Column:
    """Return the hex SHA-256 of each id list, serialised as little-endian uint32 values."""

    def hash_block(block: pa.ListArray) -> pa.Array:
        values = block.flatten().to_numpy().astype(np.dtype("<u4"))
        spans = pairwise(
            lengths_to_offsets(pc.list_value_length(block).fill_null(0).to_numpy())
        )
        return pa.array(
            [hashlib.sha256(values[start:end]).hexdigest() for start, end in spans],
            pa.string(),
        )

    return map_blocks(hash_block, col(ids), "string")
