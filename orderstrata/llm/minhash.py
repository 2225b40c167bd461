"""MinHash and parity sketches of word shingle sets, with exact Jaccard verification.

Words are split on ASCII whitespace, and only A to Z are lower-cased. A text shorter than the
shingle size produces a single shingle containing all its words.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from orderstrata.llm.texts import Texts, as_lists, as_struct, hash_windows, mix64

SHINGLES_PER_BATCH = 1024
MAX_PARITY_BITS = 1 << 17


@dataclass(frozen=True)
class CirculantMinHash:
    """MinHash signatures from just two permutations (Li and Li, "C-MinHash", 2022).

    Shingles are hashed into a universe, which the first permutation shuffles. Coordinate ``k`` of
    the signature is the minimum over the set of the second permutation, circularly shifted by
    ``k``. A shingle's values for all coordinates are therefore contiguous in memory.

    Two sets with Jaccard similarity ``j`` share no LSH band with probability ``(1 - j ** rows) **
    bands``. By default that is 3 in a million at 0.8, and 7 in a billion at 0.85.
    """

    bands: int = 32
    rows: int = 5
    universe: int = 1 << 22
    seed: int = 0

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no LSH band."""
        return (1 - similarity**self.rows) ** self.bands

    @cached_property
    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The initial permutation, and each element's values under every shift of the second."""
        rng = np.random.default_rng(self.seed)
        initial_permutation, ranks = (
            rng.permutation(np.arange(self.universe, dtype=np.uint32)) for _ in range(2)
        )
        num_hashes = self.bands * self.rows
        wrapped_ranks = np.concatenate([ranks, ranks[: num_hashes - 1]])
        return initial_permutation, sliding_window_view(wrapped_ranks, num_hashes)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a set of hashed shingles."""
        initial_permutation, shifted_ranks = self.permutations
        elements = initial_permutation[shingles % np.uint64(self.universe)]
        min_hashes = np.full(shifted_ranks.shape[1], self.universe, np.uint32)
        for start in range(0, len(elements), SHINGLES_PER_BATCH):
            values = shifted_ranks[elements[start : start + SHINGLES_PER_BATCH]]
            np.minimum(min_hashes, values.min(axis=0), out=min_hashes)
        return min_hashes

    def sketch(self, texts: Texts, shingle_words: int) -> pa.Array:
        """Return each text's distinct shingle count, shingle set digest and LSH band keys."""
        shingle_sets = list(hashed_shingles(texts, shingle_words))
        signatures = np.stack([self.signature(shingles) for shingles in shingle_sets])
        band_keys = mix64(np.arange(1, self.bands + 1))
        for row in range(self.rows):
            band_keys = mix64(band_keys + signatures[:, row :: self.rows])
        return as_struct(
            n_shingles=np.array([len(shingles) for shingles in shingle_sets]),
            digest=pa.array(
                [hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets]
            ),
            bands=as_lists(
                band_keys.view(np.int64).ravel(),
                self.bands * np.arange(len(shingle_sets) + 1),
            ),
        )


def hashed_shingles(texts: Texts, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct shingles."""
    words = Texts(pc.ascii_lower(texts.strings)).split()
    word_hashes = words.hashes()
    window_hashes = hash_windows(word_hashes, shingle_words)
    for start, end in pairwise(words.offsets.tolist()):
        if end - start < shingle_words:
            yield hash_windows(word_hashes[start:end], max(end - start, 1))
        else:
            shingles = np.sort(window_hashes[start : end - shingle_words + 1])
            yield shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]


def parity_bitmaps(texts: Texts, shingle_words: int) -> pa.Array:
    """Return each text's distinct shingle count and a bitmap in which each shingle flips one bit.

    Shared shingles flip the same bits, so the Hamming distance between two bitmaps is a lower bound
    on the size of the sets' symmetric difference. At four to eight bits per shingle, the bound is
    nearly tight.
    """
    sizes, bitmaps = [], []
    for shingles in hashed_shingles(texts, shingle_words):
        num_bits = min(1 << max(4 * len(shingles), 255).bit_length(), MAX_PARITY_BITS)
        flip_counts = np.bincount(
            shingles.view(np.int64) & (num_bits - 1), minlength=num_bits
        )
        sizes.append(len(shingles))
        bitmaps.append(np.packbits(flip_counts & 1).tobytes())
    return as_struct(size=np.array(sizes), bitmap=pa.array(bitmaps))


def fold(bitmap: bytes, num_bytes: int) -> np.ndarray:
    """XOR-fold a parity bitmap down to ``num_bytes`` bytes and return it as 64-bit words."""
    return np.bitwise_xor.reduce(
        np.frombuffer(bitmap, np.uint64).reshape(-1, num_bytes // 8)
    )


def are_similar(
    left_text: bytes, right_text: bytes, shingle_words: int, min_percent: int
) -> bool:
    """Return whether the exact Jaccard similarity of the unhashed shingles meets ``min_percent``."""
    left_set = _shingles(left_text, shingle_words)
    right_set = _shingles(right_text, shingle_words)
    num_shared = len(left_set & right_set)
    return num_shared > 0 and 100 * num_shared >= min_percent * (
        len(left_set) + len(right_set) - num_shared
    )


def _shingles(text: bytes, shingle_words: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    shifts = range(min(shingle_words, len(words)))
    return set(zip(*(words[shift:] for shift in shifts), strict=False))
