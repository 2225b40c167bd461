"""Test that decontamination detects edited benchmark items and ignores incidental overlaps."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from orderstrata.llm import decontamination, queries
from orderstrata.llm.alignment import smith_waterman
from orderstrata.llm.decontamination import find_benchmark_matches, with_contamination
from tests.llm import brute_force
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_words,
    make_random_text,
    read_column_by_key,
)

SYMBOLS = st.lists(st.integers(0, 3), max_size=25)


def benchmark(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def embed_in_prose(text: str) -> str:
    return f"Élan {make_random_text(900, 300)} {text} {make_random_text(901, 300)}"


@settings(deadline=None)
@given(SYMBOLS, SYMBOLS)
def test_smith_waterman_matches_brute_force(query, target):
    score, start, end = smith_waterman(np.array(query), np.array(target))
    assert score == brute_force.local_alignment_score(query, target)
    assert score == brute_force.local_alignment_score(query, target[start:end])


def test_detects_edited_copies_and_ignores_incidental_overlaps(spark):
    item = make_random_text(1, 40)
    long_item = make_random_text(2, 200)
    short_item = make_random_text(3, 6)
    words = item.split()
    cases = [
        (item, 1.0),
        (",\n ".join(words).upper(), 1.0),
        (replace_words(item, range(3, 39, 4), seed=1), (31 * 2 - 9) / 80),
        (
            " ".join([*words[:10], "one", "two", *words[10:20], *words[23:]]),
            (37 * 2 - 5) / 80,
        ),
        (" ".join(words[:20]), 0.5),
        (" ".join(words[:19]), None),
        (" ".join(reversed(words)), None),
        (" ".join(long_item.split()[50:70]), 0.1),
        (" ".join(long_item.split()[50:69]), None),
        (short_item, 1.0),
        (replace_words(short_item, [5], seed=2), None),
    ]
    texts = [embed_in_prose(text) for text, _ in cases]
    benchmark_df = benchmark(
        spark, [item, long_item, short_item, item.title(), None, "", "a b c"]
    )
    actual = collect_by_id(
        with_contamination(documents(spark, texts + EDGE_CASE_TEXTS), benchmark_df)
    )
    expected = [similarity for _, similarity in cases] + [None] * len(EDGE_CASE_TEXTS)
    for doc_id, similarity in enumerate(expected):
        assert [match.similarity for match in actual[doc_id].copies] == [
            similarity
        ] * bool(similarity)
        assert actual[doc_id].contaminated == bool(similarity)
    (match,) = actual[0].copies
    assert (match.item_id, texts[0][match.start : match.end]) == (0, item)


def test_finds_widely_leaked_item_with_saturated_filter(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_CELL_BITS", 1)
    template = "which of the following statements is true of"
    items = [f"{template} {make_random_text(seed, 15)}" for seed in range(60)]
    texts = [f"{items[0]} {make_random_text(seed, 20)}" for seed in range(100, 400)]
    texts += [f"{template} {make_random_text(500, 15)}", " ".join(items)]
    matches = find_benchmark_matches(documents(spark, texts), benchmark(spark, items))
    expected = {(doc_id, 0) for doc_id in range(300)} | {
        (301, item_id) for item_id in range(60)
    }
    assert sorted(matches.select("doc_id", "item_id").collect()) == sorted(expected)


def test_empty_benchmark_flags_no_documents(spark):
    result_df = with_contamination(
        documents(spark, [make_random_text(1, 30), None]), benchmark(spark, [])
    )
    assert result_df.select("contaminated", "copies").collect() == [(False, [])] * 2


def test_query_flags_exactly_the_documents_containing_benchmark_items(spark, corpus):
    def normalize(text):
        return "".join(filter(str.isalnum, text.lower()))

    items = [
        normalize(text)
        for text in read_column_by_key(corpus, "benchmark", "text").values()
    ]
    actual = collect_by_id(queries.benchmark_contamination(spark, corpus))
    for doc_id, text in read_column_by_key(corpus, "documents", "text").items():
        normalized_text = normalize(text)
        assert actual[doc_id].contaminated == any(
            item in normalized_text for item in items
        )
    assert any(row.contaminated for row in actual.values())
