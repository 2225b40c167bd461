"""Tests that each pipeline stage applies its filters and that clean documents reach the output."""

import pytest

import corpus_pipeline
from orderstrata.sources.folders import materialize
from tests.llm import brute_force
from tests.llm.builders import (
    ITEM,
    collect_by_id,
    documents,
    replace_words,
    make_edge_case_documents,
    make_random_text,
)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = documents(spark, [ITEM]).toDF("item_id", "text")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_pipeline_filters_and_tokenizes_documents(spark, folder, vocabulary):
    clean_texts = [make_random_text(seed, 100) for seed in range(10)]
    rejected_texts = [
        "1234 ...",
        clean_texts[0],
        replace_words(clean_texts[1], [50], seed=1),
        f"{make_random_text(20, 50)} {ITEM}",
    ]
    texts = [
        *clean_texts,
        *rejected_texts,
        f"{clean_texts[2]}\n{make_random_text(21, 40)}",
    ]
    docs = documents(spark, texts, lang=["xx"] * 15, source=["host"] * 15)
    docs.selectExpr("*", "length(text) AS n_chars").write.parquet(
        f"{folder}/documents.parquet"
    )

    reference_encoder = brute_force.build_tiktoken_encoding(vocabulary)
    expected = {
        doc_id: reference_encoder.encode_ordinary(text)
        for doc_id, text in [*enumerate(clean_texts), (14, make_random_text(21, 40))]
    }
    actual = collect_by_id(corpus_pipeline.run(spark, folder))
    assert actual == {
        doc_id: (doc_id, token_ids, len(token_ids), True)
        for doc_id, token_ids in expected.items()
    }


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", [None, 0, 1, 2, 3, 5]),
        ("line_dedup", [21]),
        ("near_dedup", [20, 21]),
        ("decontamination", [None]),
        ("bpe_encoding", []),
    ],
)
def test_stage_drops_expected_edge_case_rows(spark, folder, name, dropped):
    docs = materialize(make_edge_case_documents(spark))
    output_df = materialize(dict(corpus_pipeline.STAGES)[name](spark, docs, folder))
    dropped_df = (
        docs.select("doc_id").exceptAll(output_df.select("doc_id")).orderBy("doc_id")
    )
    assert [row.doc_id for row in dropped_df.collect()] == dropped
    if name != "bpe_encoding":
        assert output_df.dtypes == docs.dtypes
        assert output_df.where("doc_id != 99").exceptAll(docs).isEmpty()


def test_resumed_run_reuses_completed_stages(spark, folder, monkeypatch):
    documents(spark, [make_random_text(1, 30), ITEM]).write.parquet(
        f"{folder}/documents.parquet"
    )
    *_, decontamination, encoding = corpus_pipeline.STAGES
    for stages in ([decontamination], [decontamination, encoding]):
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        first_report, *later_reports = corpus_pipeline.run_resumable(
            spark, folder, f"{folder}/out"
        ).collect()
    assert first_report[:4] == ("decontamination", 2, 1, True)
    assert later_reports[0][:4] == ("bpe_encoding", 1, 1, False)
    assert spark.read.parquet(later_reports[0].folder).first().round_trip


def test_empty_corpus_returns_no_rows(spark, folder):
    make_edge_case_documents(spark).limit(0).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, folder).collect() == []
