"""Byte-level BPE encoding and decoding that matches the output of tiktoken.

Each batch of texts is pre-tokenized into pieces by ``pieces.piece_offsets``. Each distinct piece is
looked up in a per-worker cache, and cache misses are encoded together with vectorized BPE merges.
"""

import base64
import heapq
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderstrata.llm.documents import with_struct_fields
from orderstrata.llm.pieces import piece_offsets
from orderstrata.llm.texts import (
    Texts,
    as_binary,
    as_lists,
    as_struct,
    lengths_to_offsets,
    raw_bytes,
)
from orderstrata.llm.workers import apply_array_udf, apply_text_udf

CACHED_PIECES = 300_000
# Vectorized merging is quadratic in piece length, so longer pieces use a heap-based merge.
SHORT_PIECE_BYTES = 32

_NO_MERGE = np.iinfo(np.int32).max


class Vocabulary:
    """Maps token bytes to ids. A token's id is also its merge rank: lower ranks merge first."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte"
            )
        self.ranks = ranks
        self._cache: dict[bytes, bytes] = {}

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, texts: Texts) -> pa.Array:
        """Encode each text into ``token_ids`` and the starting byte offset of each token."""
        boundaries = piece_offsets(texts)
        pieces = as_binary(texts.data, boundaries).dictionary_encode()
        first_piece_idx = np.searchsorted(boundaries, texts.offsets)
        non_separator_idx = np.delete(
            pieces.indices.to_numpy(), first_piece_idx[1:] - 1
        )
        packed_ids, packed_offsets = raw_bytes(
            self._packed_ids(pieces.dictionary).take(non_separator_idx)
        )
        ids = packed_ids.view(np.int32)
        first_token_idx = (
            packed_offsets[first_piece_idx - np.arange(len(texts) + 1)] // 4
        )
        byte_offsets = lengths_to_offsets(self._token_lengths[ids])
        byte_offsets = byte_offsets[:-1] - np.repeat(
            byte_offsets[first_token_idx[:-1]], np.diff(first_token_idx)
        )
        return as_struct(
            token_ids=as_lists(ids, first_token_idx),
            token_offsets=as_lists(byte_offsets.astype(np.int32), first_token_idx),
        )

    def count(self, pieces: pa.Array) -> np.ndarray:
        """Return the token count of each piece."""
        dict_encoded = pieces.dictionary_encode()
        packed_lengths = pc.binary_length(self._packed_ids(dict_encoded.dictionary))
        return packed_lengths.take(dict_encoded.indices).to_numpy() // 4

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes. Raises an error on an unknown or null id."""
        tokens = self._tokens.take(token_ids.flatten())
        if tokens.null_count:
            raise ValueError("A token id is null or not in the vocabulary")
        data, byte_offsets = raw_bytes(tokens)
        token_counts = pc.list_value_length(token_ids).fill_null(0).to_numpy()
        return as_binary(data, byte_offsets[lengths_to_offsets(token_counts)])

    def _packed_ids(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids as a byte string of packed 32-bit integers."""
        if not self._cache or len(self._cache) > len(self.ranks) + CACHED_PIECES:
            self._cache = dict(self._whole_tokens)
        keys = pieces.to_numpy(zero_copy_only=False)
        packed_ids = np.array(list(map(self._cache.get, keys)), object)
        is_cache_miss = np.equal(packed_ids, None)
        lengths = pc.binary_length(pieces).to_numpy()
        short_idx = np.flatnonzero(is_cache_miss & (lengths <= SHORT_PIECE_BYTES))
        packed_ids[short_idx] = self._merge_in_step(pieces.take(short_idx)).to_numpy(
            zero_copy_only=False
        )
        self._cache.update(zip(keys[short_idx], packed_ids[short_idx], strict=True))
        for long_idx in np.flatnonzero(is_cache_miss & (lengths > SHORT_PIECE_BYTES)):
            packed_ids[long_idx] = np.int32(
                self._merge_with_heap(keys[long_idx])
            ).tobytes()
        return pa.array(packed_ids, pa.binary())

    def _merge_in_step(self, pieces: pa.Array) -> pa.Array:
        """Apply vectorized BPE merges to all pieces.

        Each iteration merges the lowest-rank pair in every piece, choosing the leftmost on ties.
        """
        data, offsets = raw_bytes(pieces)
        ids = self._byte_ids[data]
        pair_ranks = self._merged(ids, np.roll(ids, -1))
        pair_ranks[offsets[1:] - 1] = _NO_MERGE
        while pair_ranks.min(initial=_NO_MERGE) < _NO_MERGE:
            best_pairs = np.minimum.reduceat(
                pair_ranks << 32 | np.arange(len(ids)), offsets[:-1]
            )
            can_merge = best_pairs >> 32 < _NO_MERGE
            merge_idx = best_pairs[can_merge] & 0xFFFFFFFF
            ids[merge_idx] = pair_ranks[merge_idx]
            ids = np.delete(ids, merge_idx + 1)
            pair_ranks = np.delete(pair_ranks, merge_idx + 1)
            offsets = offsets - lengths_to_offsets(can_merge)
            merge_idx -= np.arange(len(merge_idx))
            changed_idx = np.concatenate([merge_idx - 1, merge_idx])
            pair_ranks[changed_idx] = self._merged(
                ids[changed_idx], ids.take(changed_idx + 1, mode="wrap")
            )
            pair_ranks[offsets[1:] - 1] = _NO_MERGE
        return as_binary(ids.astype(np.int32), 4 * offsets)

    def _merge_with_heap(self, piece: bytes) -> list[int]:
        """Apply the same merges as ``_merge_in_step`` to a single piece in O(n log n) time."""
        token_ends = list(range(1, len(piece) + 1))
        prev_starts = list(range(-1, len(piece)))
        heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int) -> None:
            if start >= 0 and token_ends[start] < len(piece):
                end = token_ends[token_ends[start]]
                if (rank := self.ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, end))

        for start in range(len(piece)):
            push_candidate(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = token_ends[start]
            # A heap entry is stale once either of its tokens has been merged with another.
            if 0 < middle < end and token_ends[middle] == end:
                token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
                push_candidate(prev_starts[start])
                push_candidate(start)
        return [
            self.ranks[piece[start:end]] for start, end in enumerate(token_ends) if end
        ]

    def _merged(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Look up the merged token id for each pair, or ``_NO_MERGE`` if there is none."""
        pair_keys, merged_ids = self._pairs
        lookup_keys = left_ids << 32 | right_ids
        positions = np.searchsorted(pair_keys, lookup_keys)
        return np.where(
            pair_keys[positions] == lookup_keys, merged_ids[positions], _NO_MERGE
        )

    @cached_property
    def _pairs(self) -> np.ndarray:
        """Sorted lookup table of token pairs to merged ids, ending in a non-matching sentinel."""
        ranks = self.ranks
        merges = [
            (ranks[token[:split_idx]] << 32 | ranks[token[split_idx:]], rank)
            for token, rank in ranks.items()
            for split_idx in range(1, len(token))
            if token[:split_idx] in ranks and token[split_idx:] in ranks
        ]
        return np.array([*sorted(merges), (np.iinfo(np.int64).max, _NO_MERGE)]).T.copy()

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        return np.array([self.ranks[bytes([byte])] for byte in range(256)])

    @cached_property
    def _whole_tokens(self) -> dict[bytes, bytes]:
        """Packed id of every vocabulary token, used to seed the cache.

        A piece that exactly matches a token encodes to it, even if no merge sequence produces it.
        """
        return {token: np.int32(rank).tobytes() for token, rank in self.ranks.items()}

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )

    @cached_property
    def _token_lengths(self) -> np.ndarray:
        return pc.binary_length(self._tokens).fill_null(0).to_numpy()


def with_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids`` and ``token_offsets``, the starting UTF-8 byte offset of each token.

    Both are empty for null or empty text. Special token strings are encoded as ordinary text. Rows
    are encoded independently, without a shuffle.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        Vocabulary(vocabulary.ranks)
    )
    tokens = apply_text_udf(
        lambda batch: broadcast_vocab.value.encode(batch),
        "token_ids array<int>, token_offsets array<int>",
        col("text"),
    )
    return with_struct_fields(docs, tokens)


def with_decoded(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, which is empty if ``token_ids`` is null.

    The column is binary because a token slice can start or end inside a multibyte character. An
    out-of-vocabulary id fails the job.
    """
    broadcast_vocab = rows.sparkSession.sparkContext.broadcast(
        Vocabulary(vocabulary.ranks)
    )
    decoded = apply_array_udf(
        lambda ids: broadcast_vocab.value.decode(ids), "binary", col("token_ids")
    )
    return rows.withColumn("decoded", decoded)
