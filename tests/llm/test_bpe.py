"""Test that BPE encoding matches tiktoken and that decoding restores the original text."""

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from orderstrata.llm import bpe, queries
from orderstrata.llm.pieces import piece_offsets
from orderstrata.llm.texts import Texts
from tests.llm import brute_force
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_random_text,
    read_column_by_key,
)

EDGE_CASE_TEXTS_STRATEGY = st.lists(
    st.text("''' stmdrevlSa1٣.!\n\t  é́漢", max_size=30), max_size=5
)


@pytest.fixture(scope="module")
def library(vocabulary):
    return brute_force.build_tiktoken_encoding(vocabulary)


def encode(vocabulary, texts):
    return vocabulary.encode(Texts.of(texts)).field("token_ids").to_pylist()


@settings(max_examples=500, deadline=None)
@given(EDGE_CASE_TEXTS_STRATEGY.filter(bool))
def test_piece_offsets_match_split_pattern(texts):
    block = Texts.of(texts)
    pieces = [
        block.data[start:end].tobytes().decode()
        for start, end in pairwise(piece_offsets(block))
    ]
    matches_per_text = (
        regex.findall(brute_force.SPLIT_PATTERN, text) for text in texts
    )
    assert pieces == [
        piece for matches in matches_per_text for piece in [*matches, "\n"]
    ]


@settings(max_examples=200, deadline=None)
@given(texts=(EDGE_CASE_TEXTS_STRATEGY | st.lists(st.text())).filter(bool))
def test_token_ids_match_tiktoken(vocabulary, library, texts):
    assert encode(vocabulary, texts) == [
        library.encode_ordinary(text) for text in texts
    ]


def test_code_point_classification_matches_tiktoken(vocabulary, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x1F000, 3),
        *range(0x1F000, 0x110000, 211),
    ]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert encode(vocabulary, [text]) == [library.encode_ordinary(text)]


def test_long_pieces_match_tiktoken(vocabulary, library):
    texts = [
        "a" * 30_001,
        " " * 5_000 + "x",
        "=-" * 999,
        make_random_text(1, 900).replace(" ", ""),
        "9" * 33,
    ]
    assert encode(vocabulary, texts) == [
        library.encode_ordinary(text) for text in texts
    ]


def test_encodes_with_alternate_vocabulary_and_cache_overflow(monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_PIECES", 10)
    vocabulary = bpe.Vocabulary.load(
        queries.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    )
    library = brute_force.build_tiktoken_encoding(vocabulary)
    for text in [make_random_text(1, 50), *EDGE_CASE_TEXTS, make_random_text(1, 50)]:
        assert encode(vocabulary, [text]) == [library.encode_ordinary(text or "")]


def test_rejects_invalid_vocabularies_and_token_ids(vocabulary):
    with pytest.raises(ValueError, match="every single byte"):
        bpe.Vocabulary({b"a": 0})
    with pytest.raises(ValueError, match="null"):
        vocabulary.decode(pa.array([[1, None]]))
    with pytest.raises(IndexError):
        vocabulary.decode(pa.array([[10**6]]))
    assert vocabulary.decode(
        pa.array([None, []], pa.list_(pa.int32()))
    ).to_pylist() == [b"", b""]


def test_edge_case_texts_round_trip_with_correct_offsets(spark, vocabulary, library):
    encoded_df = bpe.with_tokens(documents(spark, EDGE_CASE_TEXTS), vocabulary)
    for row in bpe.with_decoded(encoded_df, vocabulary).collect():
        text_bytes = (row.text or "").encode()
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert row.decoded == text_bytes
        token_bytes = [
            text_bytes[start:end]
            for start, end in pairwise([*row.token_offsets, len(text_bytes)])
        ]
        assert token_bytes == library.decode_tokens_bytes(row.token_ids)


def test_round_trip_query_hashes_match_tiktoken(spark, corpus, library):
    def build_expected_row(doc_id, text):
        ids = np.array(library.encode_ordinary(text), "<u4")
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(x).hexdigest() for x in (ids, text.encode())),
        )

    texts = read_column_by_key(corpus, "documents", "text")
    actual = collect_by_id(queries.bpe_round_trip(spark, corpus))
    assert actual == {
        doc_id: build_expected_row(doc_id, text) for doc_id, text in texts.items()
    }
