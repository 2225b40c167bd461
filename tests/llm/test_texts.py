"""Tests that vectorised text helpers match plain Python and that samples respect size limits."""

import unicodedata

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from orderstrata.llm import samples, workers
from orderstrata.llm.documents import remove_lines
from orderstrata.llm.texts import Texts, hash_ranges, hash_word_ngrams
from tests.llm import brute_force
from tests.llm.builders import EDGE_CASE_TEXTS, documents


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab é\n\t漢 ", max_size=40), max_size=6))
def test_word_splitting_and_hashing_match_brute_force(texts):
    words = Texts.of(texts).split()
    expected = [brute_force.words(text) for text in texts]
    all_words = [word for doc_words in expected for word in doc_words]
    word_ids, distinct_words = words.interned()
    assert distinct_words.take(word_ids).to_pylist() == all_words
    assert np.diff(words.offsets).tolist() == [len(doc_words) for doc_words in expected]
    assert len(set(zip(words.hashes(), all_words, strict=True))) == len(
        set(words.hashes())
    )
    assert len(set(words.hashes())) == len(set(all_words))
    assert len(hash_word_ngrams(words, 3)[0]) == sum(
        max(len(doc_words) - 2, 0) for doc_words in expected
    )


def test_letter_words_preserve_combining_marks_and_offsets():
    text = unicodedata.normalize("NFD", "¡Él, 42 años! हिन्दी")
    words = Texts.of(["é first", text]).letter_words()
    starts, ends = (
        words.texts.characters_before(byte_offsets)[2:]
        for byte_offsets in (words.starts, words.ends)
    )
    actual = [text[start:end] for start, end in zip(starts, ends, strict=True)]
    assert [unicodedata.normalize("NFC", word) for word in actual] == [
        "Él",
        "años",
        "हिन्दी",
    ]


def test_hashes_depend_on_order_and_length():
    block = Texts.of(
        ["12345678abcdefghABCDEFGH", "12345678ABCDEFGHabcdefgh", "a", "a\0", ""]
    )
    assert (
        len(set(hash_ranges(block.data, block.offsets[:-1], block.offsets[1:] - 1)))
        == 5
    )


def test_blocks_preserve_all_texts_without_splitting_them(monkeypatch):
    monkeypatch.setattr(workers, "BLOCK_BYTES", 30)
    blocks = list(workers.blocks(pa.array(EDGE_CASE_TEXTS * 2)))
    assert len(blocks) > 4
    assert [text for block in blocks for text in block.strings.to_pylist()] == [
        text or "" for text in EDGE_CASE_TEXTS * 2
    ]


def test_removes_lines_by_index(spark):
    cases = [([], "a\n\nc\n"), (None, "a\n\nc\n"), ([0, 3], "\nc"), ([0, 1, 2, 3], "")]
    cases_df = spark.createDataFrame(cases, "numbers array<int>, expected string")
    output_df = cases_df.select(
        "expected", remove_lines(lit("a\n\nc\n"), col("numbers"))
    )
    assert all(expected == actual for expected, actual in output_df.collect())


def test_samples_are_stratified_bounded_and_deterministic(spark):
    docs = documents(
        spark, ["ten bytes."] * 3_000, lang=["big"] * 2_980 + ["small"] * 20
    )
    sampled_df = samples.stratified_sample(docs, col("lang"), col("doc_id"), 100)
    counts = dict(sampled_df.groupBy("lang").count().collect())
    assert counts["small"] == 20 and 70 < counts["big"] < 130

    row_limited = samples.collect_sample(
        sampled_df, "text", max_rows=30, max_bytes=10_000
    )
    byte_limited = samples.collect_sample(
        sampled_df.repartition(5), "text", max_rows=99, max_bytes=305
    )
    assert len(row_limited) == 30 and row_limited == byte_limited


def test_stratified_sample_rejects_too_many_labels(spark):
    with pytest.raises(ValueError, match="different labels"):
        samples.stratified_sample(spark.range(1_000), col("id"), col("id"), 1)
