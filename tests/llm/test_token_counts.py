"""Tests that token counts merged from chunks match the reference tokenizer on the full text."""

import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orderstrata.llm import queries, token_counts
from orderstrata.llm.chunk_encoders import (
    ByteLevelEncoder,
    LibraryEncoder,
    load_encoder,
)
from orderstrata.llm.texts import Texts
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_random_text,
    read_column_by_key,
)

# These fragments tokenize differently by context, so a bad chunk boundary would change the count.
FRAGMENTS = [
    "'",
    "re",
    "'ll",
    " ",
    "  ",
    "\n",
    "\n\n",
    "a",
    "漢",
    "😀",
    "12",
    "<|endoftext|>",
    "|>",
]


def reference_token_counts(tokenizer_path, texts):
    if tokenizer_path.suffix == ".model":
        processor = SentencePieceProcessor(model_file=str(tokenizer_path))
        return [len(processor.encode(text or "")) for text in texts]
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_from_small_chunks_match_reference(spark, name):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=400)) for _ in range(60)),
    ]
    texts += [
        make_random_text(0, 100)[:length] for length in (100, 163, 164, 165, 264, 265)
    ]
    tokenizer_path = queries.tokenizer_file(name)
    counts_df = token_counts.with_token_counts(
        documents(spark, texts), tokenizer_path, 100, overlap=64
    )
    assert [
        row.n_tokens for row in counts_df.orderBy("doc_id").collect()
    ] == reference_token_counts(tokenizer_path, texts)


def test_byte_level_encoder_matches_reference_counts_and_boundaries():
    tokenizer_path = queries.tokenizer_file("byte_bpe_50k.json")
    rng = random.Random(1)
    fast_encoder = load_encoder(tokenizer_path)
    reference_encoder = LibraryEncoder(tokenizer_path.read_text())
    assert isinstance(fast_encoder, ByteLevelEncoder)
    unicode_chars = [chr(code_point) for code_point in range(1, 0x3000, 7)]
    alphabets = [
        FRAGMENTS,
        FRAGMENTS * 100 + unicode_chars,
        "=-_.*#! ",
        "aeinrst",
    ] * 100
    texts = Texts.of(
        [
            *EDGE_CASE_TEXTS,
            *("".join(rng.choices(alphabet, k=120)) for alphabet in alphabets),
        ]
    )
    assert fast_encoder.count(texts) == reference_encoder.count(texts)
    for actual, expected in zip(
        *(
            encoder.encode_chunks(texts, 64)
            for encoder in (fast_encoder, reference_encoder)
        ),
        strict=True,
    ):
        assert actual["tokens"] == expected["tokens"]
        assert all(
            dict(actual[field].as_py()) == dict(expected[field].as_py())
            for field in ("head", "tail")
        )


def test_merging_sentencepiece_chunks_at_any_shared_boundary_matches_reference():
    tokenizer_path = queries.tokenizer_file("piece_bpe_32k.model")
    rng = random.Random(2)
    alphabets = [
        FRAGMENTS,
        "aeinrst  ",
        "的一是不了人我在",
        " \u2581=-<s>\U00010d50",
    ] * 200
    texts = ["".join(rng.choices(alphabet, k=150)) for alphabet in alphabets]
    encoder = load_encoder(tokenizer_path)
    n_merged = 0
    for text, expected_count in zip(
        texts, reference_token_counts(tokenizer_path, texts), strict=True
    ):
        left, right = encoder.encode_chunks(
            Texts.of([text[:100], text[36:]]), 64
        ).to_pylist()
        tail, head = dict(left["tail"]), dict(right["head"])
        merged_counts = {
            tail[boundary] + right["tokens"] - head[boundary]
            for boundary in tail.keys() & head.keys()
        }
        assert merged_counts <= {expected_count}
        n_merged += len(merged_counts)
    assert n_merged > 0.9 * len(texts)


def test_chunk_boundary_inside_long_word_requires_larger_overlap(spark):
    tokenizer_path = queries.tokenizer_file("byte_bpe_50k.json")
    broadcast_encoder = spark.sparkContext.broadcast(load_encoder(tokenizer_path))
    text = f"{make_random_text(1, 200)[:900]} {'ab' * 150} {make_random_text(2, 400)}"
    texts_df = documents(spark, [text]).toDF("doc", "text")

    def count_with_overlap(overlap):
        chunks_df = token_counts.encode_in_chunks(
            texts_df, broadcast_encoder, 1_000, overlap
        )
        return (
            token_counts.merge_chunk_counts(chunks_df)
            .select("aligned", "tokens")
            .first()
        )

    assert not count_with_overlap(100).aligned
    assert count_with_overlap(400) == (
        True,
        *reference_token_counts(tokenizer_path, [text]),
    )


def test_rejects_overlap_larger_than_chunk_size(spark):
    with pytest.raises(ValueError, match="overlap"):
        token_counts.with_token_counts(documents(spark, []), "unused", 10, overlap=11)


def test_document_token_counts_query_matches_reference(spark, corpus):
    texts = read_column_by_key(corpus, "documents", "text")
    expected_counts = reference_token_counts(
        queries.tokenizer_file("byte_bpe_50k.json"), texts.values()
    )
    assert collect_by_id(queries.document_token_counts(spark, corpus)) == {
        doc_id: (doc_id, len(text.encode()), count, count > 1024)
        for (doc_id, text), count in zip(texts.items(), expected_counts, strict=True)
    }
