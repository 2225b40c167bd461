"""Blocks of texts as NumPy arrays, for vectorised word splitting and hashing within a task."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

# Character classes. Marks are accents and vowel signs, which combine with the preceding letter.
OTHER, SPACE, NUMBER, MARK, LETTER = range(5)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@cache
def character_kinds() -> np.ndarray:
    """Return a lookup table from code point to character class.

    Python's Unicode tables are older than those of the tokenizer libraries, and token boundaries
    must agree with the latter, so the table is derived from tiktoken, once per process.
    """
    kinds = np.full(0x110000, OTHER, np.uint8)
    characters = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for kind, pattern in {
        SPACE: r"\s",
        NUMBER: r"\p{N}",
        MARK: r"\p{M}",
        LETTER: r"\p{L}",
    }.items():
        matcher = tiktoken.Encoding(
            "sieve", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        kinds[_code_points(bytes(matcher.encode_ordinary(characters)))] = kind
    return kinds


class Texts:
    """Texts in one contiguous UTF-8 buffer, each followed by a line feed. Nulls become empty."""

    def __init__(self, strings: pa.Array):
        self.strings = strings.cast(pa.string()).fill_null("")
        self.data, self.offsets = raw_bytes(
            pc.binary_join_element_wise(self.strings, "", "\n")
        )

    @classmethod
    def of(cls, strings: Iterable[str | None]) -> "Texts":
        """Build a block from Python strings."""
        return cls(pa.array(strings, pa.string()))

    def __len__(self) -> int:
        return len(self.strings)

    def lower(self) -> "Texts":
        """Return the texts in lower case, preserving character positions."""
        return Texts(pc.utf8_lower(self.strings))

    @cached_property
    def kinds(self) -> np.ndarray:
        """The class of the character that each byte belongs to."""
        table = character_kinds()
        kinds = translate(self.data, table[:256]).copy()
        non_ascii = np.flatnonzero(self.data >= 0x80)
        points = _code_points(self.data[non_ascii].tobytes())
        kinds[non_ascii] = np.repeat(
            table[points], 2 + (points >= 0x800) + (points >= 0x10000)
        )
        return kinds

    @cached_property
    def continuations(self) -> np.ndarray:
        """The positions of the UTF-8 continuation bytes."""
        return np.flatnonzero(self.data & 0xC0 == 0x80)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def characters_before(self, positions: np.ndarray) -> np.ndarray:
        """Convert each byte position to a character offset within its text."""
        starts = self.offsets[self.owners(positions)]
        skipped = np.searchsorted(self.continuations, [starts, positions])
        return (positions - starts - (skipped[1] - skipped[0])).astype(np.int32)

    def runs(self, mask: np.ndarray) -> "Words":
        """Return the maximal byte runs where ``mask`` is true. It must be false for line feeds."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        return Words(self, mask, edges[0::2].copy(), edges[1::2].copy())

    def split(self) -> "Words":
        """Split the texts into words on ASCII whitespace."""
        return self.runs(
            (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        )

    def letter_words(self) -> "Words":
        """Return the runs of letters."""
        return self.runs(self.kinds >= MARK)

    def alphanumeric_words(self) -> "Words":
        """Return the runs of letters and digits."""
        return self.runs(self.kinds >= NUMBER)


@dataclass(frozen=True)
class Words:
    """The words of a block in order, as byte ranges."""

    texts: Texts
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def offsets(self) -> np.ndarray:
        """Word offsets: text ``i`` has the words from ``offsets[i]`` up to ``offsets[i + 1]``."""
        return np.searchsorted(self.starts, self.texts.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.texts)), np.diff(self.offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_ranges(self.texts.data, self.starts, self.ends)

    def interned(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the distinct words."""
        words = as_binary(
            self.texts.data[self.inside], lengths_to_offsets(self.ends - self.starts)
        )
        encoded = words.view(pa.string()).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def raw_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of an Arrow string or binary array."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    )
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def as_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and byte offsets, without copying the data."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from ``values`` and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_struct(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def translate(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Compute ``table[values]`` for byte arrays, several times faster than indexing."""
    full_table = table.astype(np.uint8).tobytes().ljust(256, b"\0")
    return np.frombuffer(values.tobytes().translate(full_table), np.uint8)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive slices to start offsets, plus the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def read_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Read up to eight bytes from each start offset as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    unaligned = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return unaligned[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range, reading eight bytes at a time."""
    lengths = ends - starts
    hashes = mix64(read_bytes(data, starts, lengths))
    long_ranges = np.flatnonzero(lengths > 8)
    if len(long_ranges):
        counts = (lengths[long_ranges] - 1) >> 3
        range_ids = np.repeat(long_ranges, counts)
        offsets = 8 * concat_ranges(np.ones_like(counts), counts)
        chunks = read_bytes(
            data, starts[range_ids] + offsets, lengths[range_ids] - offsets
        )
        chunk_hashes = mix64(chunks + offsets.astype(np.uint64) * _ODD_MULTIPLIER)
        hashes[long_ranges] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(counts)[:-1]
        )
    return mix64(hashes + lengths.astype(np.uint64))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` hashes."""
    count = max(len(hashes) - width + 1, 0)
    windows = hashes[:count]
    for step in range(1, width):
        windows = windows * _ODD_MULTIPLIER + hashes[step : step + count]
    return mix64(windows)


def hash_word_ngrams(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and the hash of each ``width``-word n-gram within one text."""
    windows = hash_windows(words.hashes(), width)
    starts = np.flatnonzero(words.owners[: len(windows)] == words.owners[width - 1 :])
    return starts, windows[starts]


def _code_points(utf8: bytes) -> np.ndarray:
    return np.frombuffer(utf8.decode().encode("utf-32-le"), "<u4")
