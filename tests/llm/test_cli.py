"""End-to-end tests of chained CLI commands. All texts are synthetic."""

import pytest
from pyspark.errors import AnalysisException

from orderstrata.llm import cli
from orderstrata.llm.queries import tokenizer_file
from tests.llm.builders import (
    ITEM,
    collect_by_id,
    documents,
    replace_words,
    make_random_text,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a runner that reads the ``source`` folder and writes to one named for the command."""

    def run_command(command, source, *options):
        cli.main(
            [
                str(arg)
                for arg in (command, tmp_path / source, tmp_path / command, *options)
            ]
        )
        return str(tmp_path / command)

    return run_command


def test_pipeline_converts_documents_to_token_shards(spark, run, tmp_path):
    clean_texts = [make_random_text(seed, 100) for seed in range(2)]
    texts = [
        *clean_texts,
        clean_texts[0],
        replace_words(clean_texts[1], [50], seed=1),
        ITEM,
    ]
    documents(spark, texts, source="aaaaa").write.parquet(str(tmp_path / "docs"))
    documents(spark, [ITEM]).toDF("item_id", "text").write.parquet(
        str(tmp_path / "items")
    )
    ranks_args = ("--ranks", tokenizer_file("byte_bpe_50k.tiktoken"))
    run("quality", "docs")
    run("dedup-lines", "quality")
    run("dedup", "dedup-lines")
    run("decontaminate", "dedup", "--benchmark", tmp_path / "items")
    run(
        "count-tokens",
        "decontaminate",
        "--tokenizer",
        tokenizer_file("byte_bpe_50k.json"),
    )
    run("encode", "count-tokens", *ranks_args)
    run("shard", "encode", "--shards", 2)
    rows = collect_by_id(spark.read.parquet(run("decode", "shard", *ranks_args)))
    assert {doc_id: row.decoded.decode() for doc_id, row in rows.items()} == dict(
        enumerate(clean_texts)
    )
    assert all(row.kept and row.n_tokens == len(row.token_ids) for row in rows.values())
    with pytest.raises(AnalysisException, match="already exists"):
        run("decode", "shard", *ranks_args)


def test_inference_commands_apply_fitted_models(spark, run, tmp_path):
    text = make_random_text(1, 60)
    pages = documents(
        spark, [f"<nav>Home</nav><article><p>{text}</p></article>"], lang=["xx"]
    )
    pages = pages.selectExpr("doc_id", "doc_id AS page_id", "text AS html", "lang")
    pages.write.parquet(str(tmp_path / "pages"))
    run("extract", "pages", "--model", run("fit-html", "pages"))
    run("languages", "extract", "--model", run("fit-languages", "extract"))
    scored_path = run(
        "toxicity", "languages", "--model", run("fit-toxicity", "extract")
    )
    (row,) = spark.read.parquet(scored_path).collect()
    assert (row.text, row.lang_pred) == (text, "xx") and row.toxicity < 0.5
