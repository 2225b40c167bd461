"""Tests that every operator returns one row per input row, regardless of values or column names."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, make_valid_utf8, substring

from orderstrata.llm import (
    bpe,
    decontamination,
    html_text,
    language,
    line_dedup,
    near_duplicates,
    quality,
    sharding,
    token_counts,
    toxicity,
)
from orderstrata.llm.queries import tokenizer_file
from tests.llm.builders import (
    CONFLICTING_COLUMNS,
    ITEM,
    SHARED,
    documents,
    make_edge_case_documents,
)


def contamination(docs):
    benchmark_df = documents(
        docs.sparkSession, [ITEM, ITEM, None], doc_id=[None, None, 1]
    )
    return decontamination.with_contamination(
        docs, benchmark_df.toDF("item_id", "text")
    )


def toxic(docs):
    rows = [(20, 1), (20, 0), (None, 1), (21, None), (22, 7), (10**9, 1)]
    labels_df = docs.sparkSession.createDataFrame(rows, "doc_id long, toxic int")
    return toxicity.with_toxicity(docs, toxicity.fit_toxicity(docs, labels_df))


def round_trip(docs):
    vocabulary = bpe.Vocabulary.load(tokenizer_file("byte_bpe_50k.tiktoken"))
    return bpe.with_decoded(bpe.with_tokens(docs, vocabulary), vocabulary)


def page_text(docs):
    pages_df = docs.withColumns({"page_id": col("doc_id"), "html": col("text")})
    return html_text.with_main_text(pages_df, html_text.fit_weights(pages_df)).drop(
        "page_id", "html"
    )


def counts(docs):
    return token_counts.with_token_counts(docs, tokenizer_file("byte_bpe_50k.json"))


def languages(docs):
    return language.with_language(docs, language.fit_languages(docs))


def shards(docs):
    return sharding.with_shards(docs, 3, slots=7)


# (operator, output expression, expected value for null text, expected value for ITEM with a null ID)
OPERATORS = [
    (contamination, "contaminated", False, True),
    (toxic, "toxicity < 0.5", True, True),
    (round_trip, "decoded", b"", ITEM.encode()),
    (
        near_duplicates.with_near_duplicates,
        "struct(component_id, kept)",
        (0, True),
        (None, True),
    ),
    (page_text, "text", "", ITEM),
    (line_dedup.with_deduplicated_lines, "text", None, ITEM),
    (counts, "n_tokens > 0", False, True),
    (shards, "shard BETWEEN 0 AND 2", True, True),
    (quality.with_quality, "struct(n_words, kept)", (0, False), (30, True)),
    (languages, "lang_pred", "und", "xx"),
]


@pytest.mark.parametrize(
    ("operator", "result", "of_null_text", "of_null_id"),
    OPERATORS,
    ids=[case[0].__name__ for case in OPERATORS],
)
def test_handles_edge_case_rows_and_conflicting_column_names(
    spark, operator, result, of_null_text, of_null_id
):
    docs = make_edge_case_documents(spark).withColumn(
        "was", substring(make_valid_utf8("text"), 1, 400)
    )
    output_df = operator(docs)
    assert len(set(output_df.columns)) == len(output_df.columns) and set(
        docs.columns
    ) <= set(output_df.columns)

    rows = output_df.select(
        "doc_id", "was", expr(result).alias("result"), *CONFLICTING_COLUMNS[:8]
    ).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        docs.select("doc_id", "was").collect()
    )
    assert all(set(row[3:]) == {"mine"} for row in rows)
    results = {row[:2]: row.result for row in rows}
    assert (results[0, None], results[None, ITEM]) == (of_null_text, of_null_id)
    assert [row.result for row in rows if row[:2] == (20, SHARED)] == [
        results[20, SHARED]
    ] * 2


@pytest.mark.parametrize("operator", [case[0] for case in OPERATORS])
def test_empty_table_returns_no_rows(spark, operator):
    assert operator(documents(spark, [], lang=[], source=[])).collect() == []
