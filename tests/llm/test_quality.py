"""Tests that text statistics match brute force and that boilerplate is detected per host."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from orderstrata.llm import quality, queries
from orderstrata.llm.quality import QualityRules, with_quality
from orderstrata.llm.texts import Texts
from tests.llm import brute_force
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_random_text,
    read_column_by_key,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
FRAGMENTS = st.sampled_from(["a ", "b ", "é", "#<", "\n", "\r", " ", "a b a b a ", " "])


@settings(deadline=None)
@given(st.lists(st.none() | st.lists(FRAGMENTS).map("".join), min_size=1, max_size=4))
def test_text_stats_match_brute_force(texts):
    stats = quality._compute_text_stats(Texts.of(texts), window_words=5).to_pylist()
    for text, row in zip(texts, stats, strict=True):
        assert (
            tuple(row[name] for name in BASE_COLUMNS[:5])
            == brute_force.text_statistics(text)[:5]
        )


def test_base_rules_at_threshold_boundaries(spark):
    repeated_phrase = f"{make_random_text(0, 5)} {make_random_text(0, 5)}"
    texts = [
        make_random_text(1, 9),
        make_random_text(2, 10),
        f"{repeated_phrase} {make_random_text(3, 40)}",
        f"{repeated_phrase} {make_random_text(4, 39)}",
    ]
    texts += EDGE_CASE_TEXTS
    rows = collect_by_id(
        with_quality(documents(spark, texts, source=["host"] * len(texts)))
    )
    assert [rows[doc_id].kept for doc_id in range(4)] == [False, True, True, False]
    for doc_id, text in enumerate(texts):
        assert tuple(
            rows[doc_id][name] for name in BASE_COLUMNS
        ) == brute_force.text_statistics(text)
        assert rows[doc_id].text == text


def test_line_frequency_counts_distinct_documents_per_host(spark):
    unique_texts = [make_random_text(seed, 12) for seed in range(30)]
    legal_notice = make_random_text(99, 60)
    cases = [
        (
            0,
            "a",
            f"Page 1 of 20\n{unique_texts[0]}\n---\n{legal_notice}",
            f"{unique_texts[0]}\n---",
            False,
        ),
        (
            1,
            "a",
            f"{unique_texts[1]}\n---\npage 7 OF 31!\nPage 2 of 20",
            f"{unique_texts[1]}\n---",
            True,
        ),
        (
            2,
            "a",
            f"Page 3 of 20\n---\n{make_random_text(50, 8)}",
            f"---\n{make_random_text(50, 8)}",
            False,
        ),
        (
            3,
            "a",
            f"{legal_notice}\n{make_random_text(51, 30)}",
            make_random_text(51, 30),
            True,
        ),
        (4, "a", legal_notice, "", False),
        # Two distinct documents do not exceed the limit of two, even though one has three rows.
        *[(5, "b", f"Page 1 of 20\n{unique_texts[5]}", None, True)] * 3,
        (6, "b", f"Page 1 of 20\n{unique_texts[6]}", None, True),
        # Three of ten documents do not exceed the 30% threshold.
        *[
            (
                doc_id,
                "c",
                "Page 1 of 20\n" * (doc_id < 13) + unique_texts[doc_id],
                None,
                True,
            )
            for doc_id in range(10, 20)
        ],
        *[
            (doc_id, None, f"Menu\n{unique_texts[doc_id]}", unique_texts[doc_id], True)
            for doc_id in range(20, 23)
        ],
    ]
    doc_ids, hosts, texts, _, _ = zip(*cases, strict=True)
    docs = documents(spark, texts, doc_id=doc_ids, source=hosts)
    quality_df = with_quality(docs, QualityRules(line_documents=2, line_share=0.3))
    assert quality_df.orderBy("doc_id").select("text", "kept").collect() == [
        (before if after is None else after, is_kept)
        for _, _, before, after, is_kept in cases
    ]


def test_default_rules_match_brute_force_on_large_host(spark):
    docs_per_host = {"small": 100, "large": 4_000}
    lines_by_freq = {
        count: make_random_text(5_000 + count, 30) for count in (4, 5, 20, 21, 90)
    }
    pages = [
        (
            host,
            [
                make_random_text(i, 12),
                *(line for count, line in lines_by_freq.items() if i < count),
            ],
        )
        for host, n_docs in docs_per_host.items()
        for i in range(n_docs)
    ]
    doc_freq = Counter((host, line) for host, lines in pages for line in set(lines))
    texts = ["\n".join(lines) for _, lines in pages]
    hosts = [host for host, _ in pages]
    actual = collect_by_id(with_quality(documents(spark, texts, source=hosts)))
    for doc_id, (host, lines) in enumerate(pages):
        cleaned_text = "\n".join(
            line
            for line in lines
            if doc_freq[host, line] <= max(4, docs_per_host[host] / 200)
        )
        n_words, word_chars, *_ = brute_force.text_statistics(cleaned_text)
        is_depleted = (
            n_words < 10
            or 4 * word_chars < brute_force.text_statistics(texts[doc_id])[1]
        )
        assert (actual[doc_id].text, actual[doc_id].depleted) == (
            cleaned_text,
            is_depleted,
        )
    assert (actual[0].removed_lines, actual[100].removed_lines) == (
        [2, 3, 4, 5],
        [4, 5],
    )


def test_quality_verdicts_query_matches_brute_force(spark, corpus):
    def normalize_line(line):
        return "".join(
            "0" if char.isdigit() else char for char in line.lower() if char.isalnum()
        )

    texts, hosts = (
        read_column_by_key(corpus, "documents", column) for column in ("text", "source")
    )
    line_keys = {
        doc_id: [
            (hosts[doc_id], normalize_line(line)) for line in texts[doc_id].split("\n")
        ]
        for doc_id in texts
    }
    doc_freq = Counter(
        key for doc_keys in line_keys.values() for key in set(doc_keys) if key[1]
    )
    actual = collect_by_id(queries.quality_verdicts(spark, corpus))
    for doc_id, text in texts.items():
        base_stats = brute_force.text_statistics(text)
        keyed_lines = zip(text.split("\n"), line_keys[doc_id], strict=True)
        retained_lines = [line for line, key in keyed_lines if doc_freq[key] <= 4]
        n_words, word_chars, *_ = brute_force.text_statistics("\n".join(retained_lines))
        is_kept = (
            not base_stats[-1] and n_words >= 10 and 4 * word_chars >= base_stats[1]
        )
        assert actual[doc_id] == (
            doc_id,
            *base_stats,
            is_kept,
            len(line_keys[doc_id]) - len(retained_lines),
        )
