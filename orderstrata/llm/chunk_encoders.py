"""Tokenizers that count the tokens in a chunk and find stable token boundaries near its ends."""

import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import cached_property, partial
from itertools import pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Encoding, Tokenizer

from orderstrata.llm.bpe import Vocabulary
from orderstrata.llm.pieces import piece_offsets
from orderstrata.llm.texts import Texts, as_binary, lengths_to_offsets, concat_ranges

# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100 up.
PRINTABLE_BYTES = (*range(33, 127), *range(161, 173), *range(174, 256))

# Maximum number of characters a pre-tokenizer may read past the end of a pre-token.
LOOKAHEAD = 4

# Maps each boundary's position in the overlap to the number of tokens before it.
_BOUNDARIES_TYPE = pa.map_(pa.int32(), pa.int64())
_ENCODED_CHUNK_TYPE = pa.struct(
    [("tokens", pa.int64()), ("head", _BOUNDARIES_TYPE), ("tail", _BOUNDARIES_TYPE)]
)


class LibraryEncoder:
    """Encoder for any Hugging Face ``tokenizers`` tokenizer, built from its JSON definition."""

    def __init__(self, definition: str):
        self.definition = definition

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # The post-processor would only add special tokens or trim whitespace from the offsets.
        tokenizer.post_processor = None
        return tokenizer

    @cached_property
    def _margin(self) -> int:
        """Number of characters a chunk split can affect, allowing for a split special token."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return LOOKAHEAD + max(
            (len(token.content) for token in added_tokens), default=0
        )

    def count(self, texts: Texts) -> pa.Array:
        """Return the token count of each single-chunk text."""
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        # Encode one text at a time so the library does not use cores assigned to other tasks.
        return pa.array(
            [len(encode([text])[0]) for text in texts.strings.to_pylist()], pa.int64()
        )

    def encode_chunks(self, chunks: Texts, overlap: int) -> pa.Array:
        """Return each chunk's token count and the boundaries in its head and tail overlaps."""
        encoded = []
        for chunk in chunks.strings.to_pylist():
            encoding = self._tokenizer.encode(chunk, add_special_tokens=False)
            token_indices = range(1, len(encoding))
            head = self._boundaries(encoding, token_indices, 0, overlap)
            tail = self._boundaries(
                encoding, reversed(token_indices), len(chunk) - overlap, overlap
            )
            encoded.append((len(encoding), list(head), list(tail)))
        return pa.array(encoded, _ENCODED_CHUNK_TYPE)

    def _boundaries(
        self, encoding: Encoding, token_indices: Iterable[int], start: int, overlap: int
    ) -> Iterator[tuple[int, int]]:
        for index in token_indices:
            position = encoding.token_to_chars(index)[0] - start
            if not 0 <= position <= overlap:
                return
            starts_pre_token = encoding.token_to_word(index) != encoding.token_to_word(
                index - 1
            )
            if starts_pre_token and self._margin <= position <= overlap - self._margin:
                # A normalizer can expand one character into several pre-tokens; never split them.
                if encoding.token_to_chars(index - 1)[1] <= start + position:
                    yield position, index


class ByteLevelEncoder:
    """Plain byte-level BPE via ``bpe``. Matches ``LibraryEncoder`` but is several times faster."""

    def __init__(self, vocabulary: Vocabulary, special_tokens: list[str]):
        self._vocabulary = vocabulary
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(
            ("|".join(map(re.escape, longest_first)) or "(?!)").encode()
        )
        self._margin = LOOKAHEAD + max(map(len, special_tokens), default=0)

    def count(self, texts: Texts) -> pa.Array:
        """Return the token count of each single-chunk text."""
        starts, token_offsets = self._pre_tokens(texts)
        return pa.array(np.diff(token_offsets[np.searchsorted(starts, texts.offsets)]))

    def encode_chunks(self, chunks: Texts, overlap: int) -> pa.Array:
        """Return each chunk's token count and the boundaries in its head and tail overlaps."""

        def select_stable_boundaries(
            positions: np.ndarray, counts: np.ndarray
        ) -> list[tuple[int, int]]:
            is_stable = (self._margin <= positions) & (
                positions <= overlap - self._margin
            )
            return list(
                zip(
                    positions[is_stable].tolist(),
                    counts[is_stable].tolist(),
                    strict=True,
                )
            )

        starts, token_offsets = self._pre_tokens(chunks)
        char_offsets = chunks.characters_before(starts)
        encoded = []
        spans = pairwise(np.searchsorted(starts, chunks.offsets))
        for (first, end), length in zip(
            spans, pc.utf8_length(chunks.strings), strict=True
        ):
            # Skip the chunk's start and its trailing separator, which are not interior boundaries.
            interior = slice(first + 1, end - 1)
            tokens_before = token_offsets[interior] - token_offsets[first]
            head = select_stable_boundaries(char_offsets[interior], tokens_before)
            tail = select_stable_boundaries(
                char_offsets[interior] - (length.as_py() - overlap), tokens_before
            )
            encoded.append((token_offsets[end] - token_offsets[first], head, tail))
        return pa.array(encoded, _ENCODED_CHUNK_TYPE)

    def _pre_tokens(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte offset of each pre-token in a batch and the cumulative token counts."""
        special_spans = [
            match.span() for match in self._special.finditer(texts.data.tobytes())
        ]
        special_starts, special_ends = (
            np.array(special_spans, np.int64).reshape(-1, 2).T
        )
        special_tails = concat_ranges(
            special_starts + 1, special_ends - special_starts - 1
        )
        # A special token terminates the preceding text, so treat each of its bytes as a separator.
        separators = np.sort(
            np.concatenate([texts.offsets[1:] - 1, special_starts, special_tails])
        )
        segment_offsets = np.append(0, separators - np.arange(len(separators)))
        segments = Texts(
            as_binary(np.delete(texts.data, separators), segment_offsets).view(
                pa.string()
            )
        )
        offsets = piece_offsets(segments)
        counts = self._vocabulary.count(as_binary(segments.data, offsets))
        counts[np.searchsorted(offsets, separators)] = np.isin(
            separators, special_starts
        )
        placeholder_indices = np.searchsorted(offsets, special_tails)
        return np.delete(offsets[:-1], placeholder_indices), lengths_to_offsets(
            np.delete(counts, placeholder_indices)
        )


class SentencePieceEncoder:
    """Encoder for a serialized ``sentencepiece`` model.

    SentencePiece has no pre-tokens. However, if two characters are never adjacent in any piece, no
    token can span them, so the text on either side is encoded independently.
    """

    def __init__(self, model: bytes):
        self.model = model

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _spellings(self) -> dict[int, str]:
        """Piece text by id, excluding byte, unknown and control pieces."""
        processor = self._processor
        special_checks = (processor.is_byte, processor.is_unknown, processor.is_control)
        return {
            piece_id: processor.id_to_piece(piece_id)
            for piece_id in range(processor.get_piece_size())
            if not any(is_special(piece_id) for is_special in special_checks)
        }

    @cached_property
    def _joinable(self) -> set[tuple[str, str]]:
        return {pair for piece in self._spellings.values() for pair in pairwise(piece)}

    def count(self, texts: Texts) -> pa.Array:
        """Return the token count of each single-chunk text."""
        encode = self._processor.encode
        return pa.array(
            [len(encode(text)) for text in texts.strings.to_pylist()], pa.int64()
        )

    def encode_chunks(self, chunks: Texts, overlap: int) -> pa.Array:
        """Return each chunk's token count and the boundaries in its head and tail overlaps."""
        encoded = []
        for chunk in chunks.strings.to_pylist():
            encoding = self._processor.encode(chunk, out_type="offset_mapping")
            ids = encoding["ids"]
            offsets = encoding["offsets"]
            head = self._boundaries(ids, offsets, 0, overlap)
            tail = self._boundaries(ids, offsets, len(chunk) - overlap, overlap)
            encoded.append((len(ids), list(head), list(tail)))
        return pa.array(encoded, _ENCODED_CHUNK_TYPE)

    def _boundaries(
        self, ids: list[int], offsets: list[tuple[int, int]], start: int, overlap: int
    ) -> Iterator[tuple[int, int]]:
        first = bisect_left(offsets, start + LOOKAHEAD, key=itemgetter(0))
        end = bisect_right(offsets, start + overlap - LOOKAHEAD, key=itemgetter(0))
        for index in range(max(first, 1), end):
            left, right = map(self._spellings.get, ids[index - 1 : index + 1])
            (prev_start, _), (token_start, token_end) = offsets[index - 1 : index + 1]
            # A normalizer can expand one character into several tokens; never split them.
            if left and right and prev_start < token_start < token_end:
                if (left[-1], right[0]) not in self._joinable:
                    yield token_start - start, index


Encoder = LibraryEncoder | ByteLevelEncoder | SentencePieceEncoder


def load_encoder(tokenizer_file: str | Path) -> Encoder:
    """Load the fastest exact encoder for a ``tokenizers`` JSON file or ``sentencepiece`` model."""
    if Path(tokenizer_file).suffix == ".model":
        return SentencePieceEncoder(Path(tokenizer_file).read_bytes())
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    config = json.loads(definition)
    if not _is_plain_byte_level(config):
        return LibraryEncoder(definition)
    unprintable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    unicode_to_byte = dict(enumerate(unprintable, 256))
    merged_tokens = (
        "".join(merge).replace(" ", "") for merge in config["model"]["merges"]
    )
    tokens = [bytes([byte]) for byte in range(256)]
    tokens += [
        token.translate(unicode_to_byte).encode("latin-1") for token in merged_tokens
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    # If two merges produce the same token, token ranks cannot represent the merge order.
    if len(ranks) < len(tokens):
        return LibraryEncoder(definition)
    special_tokens = [token["content"] for token in config["added_tokens"]]
    return ByteLevelEncoder(Vocabulary(ranks), special_tokens)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (pre_tokenizer.get("type"), model.get("type"), config["normalizer"])
        == ("ByteLevel", "BPE", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, model_options))
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    )
