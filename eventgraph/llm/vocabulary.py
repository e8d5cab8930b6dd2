"""A byte-level BPE vocabulary that encodes speculatively and then verifies the result.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes (Berglund and van der Merwe, 2023). A cheap greedy encoding can therefore be
verified pair by pair, and only the words that fail need the full merge algorithm.
"""

import heapq
import json
from collections.abc import Mapping, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventgraph.llm.arrays import KeyTable, build_list_array, lengths_to_offsets, ranges
from eventgraph.llm.pretokens import PreTokenizer

NO_MERGE_RANK = 2**30
NO_TOKEN = -1
# Vectorised encoding takes one step per byte, which only pays off when many words share each step.
LONG_WORD_BYTES = 256
# Bytes that represent themselves in a vocabulary file; the rest map to code points from 256 upwards.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class Vocabulary:
    """A BPE vocabulary: tokens by id, merges as id pairs in rank order, and special token ids."""

    def __init__(
        self,
        tokens: Sequence[bytes],
        merges: Sequence[tuple[int, int]],
        special_tokens: Mapping[str, int],
    ) -> None:
        token_to_id = {token: token_id for token_id, token in enumerate(tokens)}
        self.size = len(tokens)
        self._tokens = pa.array(tokens, pa.large_binary())
        self._lengths = np.array([len(token) for token in tokens])
        self._byte_ids = np.array([token_to_id[bytes([value])] for value in range(256)])
        self._splitter = PreTokenizer(list(special_tokens))

        self._left, self._right = np.array(merges, np.int64).reshape(-1, 2).T.copy()
        self._merges = KeyTable(self._left * self.size + self._right)
        self._merged = np.array(
            [token_to_id[tokens[a] + tokens[b]] for a, b in merges], np.int64
        )
        ranks = np.arange(len(merges))
        self._born = np.full(self.size, -1)
        self._born[self._merged] = ranks
        max_part_ranks = np.maximum(self._born[self._left], self._born[self._right])
        if np.any(self._born[self._merged] != ranks) or np.any(max_part_ranks >= ranks):
            raise ValueError(
                "Each token must come from one merge, after those of its parts."
            )

        reachable = self._born < 0
        for rank in np.flatnonzero(self._compatible(self._left, self._right, ranks)):
            reachable[self._merged[rank]] = (
                reachable[self._left[rank]] and reachable[self._right[rank]]
            )
        candidate_ids = [
            *self._merged[reachable[self._merged]].tolist(),
            *special_tokens.values(),
        ]
        self._edges, self._edge_tokens = _build_trie(
            {tokens[token_id]: token_id for token_id in candidate_ids}
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Each distinct word in the block is encoded only once."""
        piece_offsets, pieces = self._splitter.split(texts)
        distinct = pieces.dictionary_encode()
        ids_by_piece = self._encode_words(distinct.dictionary).take(distinct.indices)
        return pa.ListArray.from_arrays(
            ids_by_piece.offsets.take(piece_offsets), ids_by_piece.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        flat_ids = ids.flatten().fill_null(NO_TOKEN).to_numpy()
        known_ids = pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= self.size))
        tokens = self._tokens.take(known_ids).fill_null(b"")
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        joined = pc.binary_join(
            build_list_array(lengths, tokens), pa.scalar(b"", pa.large_binary())
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_words(self, words: pa.LargeBinaryArray) -> pa.ListArray:
        """Encode each word. Throughout, ``token_at`` holds each token id at its first byte's offset."""
        offsets = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1)
        data = np.frombuffer(words.buffers()[2], np.uint8, offsets[-1])
        starts, lengths = offsets[:-1], np.diff(offsets)
        is_short = lengths <= LONG_WORD_BYTES
        token_at = self._speculate(data, starts[is_short], offsets[1:][is_short])
        failed = self._failing_words(token_at, offsets)
        self._merge_words(data, starts[failed], lengths[failed], token_at)
        for start, end in zip(starts[~is_short], offsets[1:][~is_short], strict=True):
            token_at[start:end] = self._merge_long_word(data[start:end])
        positions = np.flatnonzero(token_at != NO_TOKEN)
        return build_list_array(
            np.diff(np.searchsorted(positions, offsets)),
            token_at[positions].astype(np.int32),
        )

    def _speculate(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Encode each word by greedy longest match, from left to right."""
        token_at = np.full(len(data), NO_TOKEN)
        while len(starts):
            nodes = data[starts].astype(np.int64)
            tokens, depth = self._byte_ids[nodes], 1
            active = np.flatnonzero(ends - starts > depth)
            while len(active):
                edges = self._edges.find(
                    nodes[active] * 256 + data[starts[active] + depth]
                )
                nodes[active], matched_ids, depth = (
                    edges + 256,
                    self._edge_tokens[edges],
                    depth + 1,
                )
                tokens[active] = np.where(
                    matched_ids == NO_TOKEN, tokens[active], matched_ids
                )
                active = active.compress(
                    (edges >= 0) & (ends[active] - starts[active] > depth)
                )
            token_at[starts] = tokens
            starts = starts + self._lengths[tokens]
            starts, ends = starts.compress(starts < ends), ends.compress(starts < ends)
        return token_at

    def _failing_words(self, token_at: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the words containing an adjacent token pair that BPE would not produce."""
        is_continuation = np.ones(len(token_at), bool)
        is_continuation[offsets[:-1]] = False
        positions = np.flatnonzero(token_at != NO_TOKEN)
        right_indices = np.flatnonzero(is_continuation[positions])
        pairs = pc.dictionary_encode(
            token_at[positions[right_indices - 1]] * self.size
            + token_at[positions[right_indices]]
        )
        left, right = np.divmod(pairs.dictionary.to_numpy(), self.size)
        is_compatible = self._compatible(
            left, right, np.full(len(left), NO_MERGE_RANK)
        )[pairs.indices.to_numpy()]
        failed = np.zeros(len(offsets) - 1, bool)
        failed[
            np.searchsorted(offsets, positions[right_indices[~is_compatible]], "right")
            - 1
        ] = True
        return failed

    def _compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the token pairs with no earlier merge across their boundary.

        The merges of both tokens are undone in reverse rank order, checking the boundary each time.
        """
        is_compatible = np.ones(len(left), bool)
        active = np.arange(len(left))
        while len(active):
            has_boundary_merge = self._rank(left, right) < rank_limit
            is_compatible[active[has_boundary_merge]] = False
            latest_rank = np.maximum(self._born[left], self._born[right])
            pending = ~has_boundary_merge & (latest_rank >= 0)
            active = active[pending]
            left = left[pending]
            right = right[pending]
            latest_rank = latest_rank[pending]
            # Merges with the same rank are applied from left to right.
            split_right = self._born[right] == latest_rank
            rank_limit = latest_rank + split_right
            left = np.where(split_right, left, self._right[latest_rank])
            right = np.where(split_right, self._left[latest_rank], right)
        return is_compatible

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._merges.find(left * self.size + right)
        return np.where(ranks < 0, NO_MERGE_RANK, ranks)

    def _merge_words(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        token_at: np.ndarray,
    ) -> None:
        """Run exact BPE in place on ``token_at``, applying each word's lowest-rank merge per step."""
        positions = ranges(starts, lengths)
        symbols = token_at[positions] = self._byte_ids[data[positions]]
        ranks = self._rank(symbols, np.roll(symbols, -1))
        while len(positions):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = NO_MERGE_RANK
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(positions)), offsets[:-1]
            )
            has_merge = best >> 32 < NO_MERGE_RANK
            merge_indices = best[has_merge] & 0xFFFFFFFF
            tokens = self._merged[best[has_merge] >> 32]
            (
                token_at[positions[merge_indices]],
                token_at[positions[merge_indices + 1]],
            ) = (tokens, NO_TOKEN)
            ranks[merge_indices - 1] = self._rank(
                token_at[positions[merge_indices - 1]], tokens
            )
            ranks[merge_indices] = self._rank(
                tokens, token_at[positions.take(merge_indices + 2, mode="wrap")]
            )
            keep_mask = np.repeat(has_merge, lengths)
            keep_mask[merge_indices + 1] = False
            positions = positions.compress(keep_mask)
            ranks = ranks.compress(keep_mask)
            lengths = lengths[has_merge] - 1

    def _merge_long_word(self, data: np.ndarray) -> np.ndarray:
        """Run exact BPE on one word of any length, applying all merges of one rank per step."""
        token_at = np.append(self._byte_ids[data], NO_TOKEN)
        prev_positions = np.arange(len(token_at)) - 1
        pending = np.arange(len(data))
        queue: list[tuple[int, int]] = []
        while True:
            next_tokens = token_at[pending + self._lengths[token_at[pending]]]
            ranks = np.where(
                next_tokens == NO_TOKEN,
                NO_MERGE_RANK,
                self._rank(token_at[pending], next_tokens),
            )
            for rank, pos in zip(ranks.tolist(), pending.tolist(), strict=True):
                if rank < NO_MERGE_RANK:
                    heapq.heappush(queue, (rank, pos))
            if not queue:
                return token_at[:-1]
            rank, changed = queue[0][0], set()
            left = self._left[rank]
            right = self._right[rank]
            token = self._merged[rank]
            while queue and queue[0][0] == rank:
                pos = heapq.heappop(queue)[1]
                if (
                    token_at[pos] == left
                    and token_at[pos + self._lengths[left]] == right
                ):
                    token_at[pos], token_at[pos + self._lengths[left]] = token, NO_TOKEN
                    prev_positions[pos + self._lengths[token]] = pos
                    changed.update((pos, max(prev_positions[pos], 0)))
            pending = np.fromiter(changed, np.int64, len(changed))


def _build_trie(token_to_id: Mapping[bytes, int]) -> tuple[KeyTable, np.ndarray]:
    """Build a trie, returning its edges keyed by (node, byte) and the token id each edge leads to.

    Nodes below 256 are single bytes, and edge ``n`` leads to node ``256 + n``. The last entry of
    the token array is a sentinel for a missing edge.
    """
    prefixes = sorted(
        {token[:end] for token in token_to_id for end in range(2, len(token) + 1)}
    )
    single_bytes = [bytes([value]) for value in range(256)]
    nodes = {prefix: node for node, prefix in enumerate(single_bytes + prefixes)}
    edges = np.array(
        [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes], np.int64
    )
    return KeyTable(edges), np.array(
        [token_to_id.get(prefix, NO_TOKEN) for prefix in [*prefixes, b""]]
    )


@lru_cache(maxsize=2)
def read_vocabulary(path: str) -> Vocabulary:
    """Read a Hugging Face ``tokenizers`` JSON file, rejecting anything but plain byte-level BPE."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    byte_decoder = dict(enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)), 256))
    token_to_id = model["vocab"]
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    tokens = {
        token_id: text.translate(byte_decoder).encode("latin-1")
        for text, token_id in token_to_id.items()
    }
    tokens |= {token_id: text.encode() for text, token_id in special_tokens.items()}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [(token_to_id[left], token_to_id[right]) for left, right in pairs]
    return Vocabulary(
        [tokens.get(i, b"") for i in range(max(tokens) + 1)], merges, special_tokens
    )
