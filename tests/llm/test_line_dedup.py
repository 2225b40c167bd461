"""Tests that line deduplication removes only blocks that appear in an earlier document."""

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderstrata.llm import queries
from orderstrata.llm.alignment import patience_diff
from orderstrata.llm.line_dedup import LineDedupConfig, with_deduplicated_lines
from tests.llm import brute_force
from tests.llm.builders import (
    collect_by_id,
    documents,
    make_random_text,
    read_column_by_key,
)


def lines(pattern: str) -> str:
    """Build a text with a 25-character line per letter and a blank line per space."""
    return "\n".join(char * 25 for char in pattern)


def deduplicate_texts(spark, texts, overlap=LineDedupConfig()):
    rows = (
        with_deduplicated_lines(documents(spark, texts), overlap)
        .orderBy("doc_id")
        .collect()
    )
    return [row.text for row in rows]


def test_patience_diff_anchors_on_unique_elements():
    assert patience_diff("xxxxA", "Axxxx") == [(4, 0)]
    assert patience_diff("pAxBxCq", "rAxxCs") == [(1, 1), (2, 2), (4, 3), (5, 4)]


@given(st.text("abcdefgh"), st.text("abcdefgh"))
def test_patience_diff_returns_common_subsequence(left, right):
    matches = patience_diff(left, right)
    assert all(left[i] == right[j] for i, j in matches)
    assert all(
        sorted(set(indices)) == list(indices) for indices in zip(*matches, strict=True)
    )
    assert len(patience_diff(left, left)) == len(left)


def test_removes_expected_duplicate_blocks(spark):
    cases = [
        ("abcdef", "abcdef"),
        ("abcdef", ""),
        ("gbch", "gh"),
        # One line is under the 50-character minimum; two form a block only if adjacent in both texts.
        ("icj", "icj"),
        ("ac", "ac"),
        ("akb", "akb"),
        ("ba", "ba"),
        # Reordered blocks, repeated blocks, and a block containing a blank line.
        ("eflab", "l"),
        ("cdmcd", "m"),
        ("n d e o", "n  o"),
        # Blocks repeated only within a single document are kept.
        ("pqpq", "pqpq"),
    ]
    texts = [lines(before) for before, _ in cases] + [
        "x" * 49,
        "x" * 49,
        f" {lines('ab')}\r",
    ]
    expected = [lines(after) for _, after in cases] + ["x" * 49, "x" * 49, ""]
    assert deduplicate_texts(spark, texts) == expected


def test_removes_duplicate_blocks_regardless_of_document_frequency(spark):
    footer = make_random_text(0, 12)
    passage = make_random_text(1, 60)
    duplicate_text = make_random_text(2, 12)
    unique_texts = [make_random_text(seed, 12) for seed in range(10, 410)]
    with_footer = [f"{text}\n{footer}" for text in unique_texts[:200]]
    with_passage = [f"{passage}\n{text}" for text in unique_texts[200:]]
    result = deduplicate_texts(
        spark, with_footer + with_passage + [duplicate_text] * 200
    )
    assert result[:200] == [with_footer[0], *unique_texts[1:200]]
    assert result[200:] == [
        with_passage[0],
        *unique_texts[201:],
        duplicate_text,
        *[""] * 199,
    ]


def test_removes_block_whose_lines_first_appear_in_separate_documents(spark):
    texts = [lines(pattern) for pattern in ("a", "b", "cabd", "eabf")]
    assert deduplicate_texts(spark, texts) == [*texts[:3], lines("ef")]


def test_removes_short_and_blank_lines_only_within_duplicate_blocks(spark):
    line_x, line_y = "x" * 50, "y" * 50
    texts = [
        line_x,
        line_y,
        "end",
        f"{line_x}\n\n{line_y}\nend",
        f"own\n{line_x}\n\n{line_y}\nend",
    ]
    assert deduplicate_texts(spark, texts) == [*texts[:3], "\nend", "own"]


@pytest.mark.parametrize("block_chars", [1, 50, 120])
def test_low_cardinality_lines_match_brute_force(spark, block_chars):
    rng = random.Random(block_chars)
    line_pool = [
        "",
        " \r",
        *("é" * length for length in (1, 7, 12, 25, 26, 49, 50, 80)),
    ]
    texts = [
        None,
        *("\n".join(rng.choices(line_pool, k=rng.randint(0, 14))) for _ in range(400)),
    ]
    deduplicated_df = with_deduplicated_lines(
        documents(spark, texts), LineDedupConfig(block_chars)
    ).orderBy("doc_id")
    expected = brute_force.find_duplicate_lines(texts, block_chars)
    assert [row.removed_lines for row in deduplicated_df.collect()] == expected


def test_deduplicates_long_document_with_many_short_matches_and_reversed_copy(spark):
    unique_lines = [make_random_text(seed, 12) for seed in range(3_000)]
    texts = [
        *unique_lines[:300],
        "\n".join(unique_lines),
        "\n".join(reversed(unique_lines)),
    ]
    assert deduplicate_texts(spark, texts) == [
        *unique_lines[:300],
        "\n".join(unique_lines[300:]),
        "",
    ]


def test_deduplicated_lines_query_keeps_first_occurrences_and_removes_duplicate_passages(
    spark, corpus
):
    texts = read_column_by_key(corpus, "documents", "text")
    actual = collect_by_id(queries.deduplicated_lines(spark, corpus))
    assert actual.keys() == texts.keys()
    seen = set()
    for doc_id, text in sorted(texts.items()):
        lines_by_index, row = dict(enumerate(text.split("\n"))), actual[doc_id]
        assert all(
            lines_by_index.pop(index).strip() in seen for index in row.removed_lines
        )
        assert row.text == "\n".join(lines_by_index.values())
        seen.update(line.strip() for line in text.split("\n"))
    doc_freq = Counter(
        line for row in actual.values() for line in set(row.text.split("\n"))
    )
    assert all(count == 1 for line, count in doc_freq.items() if len(line) >= 200)
    expected = brute_force.find_duplicate_lines(
        (texts[doc_id] for doc_id in sorted(texts)), block_chars=50
    )
    assert [actual[doc_id].removed_lines for doc_id in sorted(texts)] == expected
