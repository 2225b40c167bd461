"""Tests that queries match their reference SQL on realistic and edge-case documents."""

from importlib import resources

import duckdb
import pytest

from orderstrata.llm import queries
from tests.comparison import assert_same_rows
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    make_random_text,
)


@pytest.fixture
def odd_corpus(spark, tmp_path):
    original = make_random_text(1, 100)
    variants = [
        replace_words(original, range(10, 10 + 20 * step, 10), seed=1)
        for step in range(4)
    ]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "É", "é", *reversed(variants)]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("tables", ["corpus", "odd_corpus"])
def test_near_duplicate_groups_query_matches_reference_sql(spark, request, tables):
    corpus_dir = request.getfixturevalue(tables)
    sql = (resources.files("orderstrata.llm") / "near_duplicate_groups.sql").read_text()
    with duckdb.connect() as connection:
        connection.register(
            "documents", queries.read_table(spark, corpus_dir, "documents").toArrow()
        )
        expected = connection.sql(sql).fetchall()
    assert_same_rows(queries.near_duplicate_groups(spark, corpus_dir), expected)
