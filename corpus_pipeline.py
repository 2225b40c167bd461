"""Five-stage pipeline that turns raw documents into training tokens.

Each stage consumes the output of the previous one, and all but the last preserve the input
columns. Every stage accepts an empty DataFrame.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from orderstrata.llm import bpe, decontamination, language, line_dedup, near_duplicates
from orderstrata.llm.queries import read_table, tokenizer_file
from orderstrata.llm.stages import run_stages
from orderstrata.sources.folders import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a low language score, including null texts and texts with no letters.

    The model is trained on rows with a ``lang`` label, then scores every row on its text alone.
    If there are no labeled rows, only texts with no letters are dropped.
    """
    return language.filter_by_language_score(docs, language.fit_languages(docs))


def remove_repeated_blocks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove line blocks that appear in an earlier document, and drop documents left empty.

    ``n_chars`` is recomputed from the remaining text. Null and empty input texts pass through,
    and rows with the same id and text are treated as one document.
    """
    text_length = length("text").cast(docs.schema["n_chars"].dataType)
    return line_dedup.drop_duplicate_blocks(docs).withColumn("n_chars", text_length)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (5-word shingles, 0.8 similarity).

    Texts with no words and rows with a null id are kept without being clustered. Identical rows
    are deduplicated.
    """
    return near_duplicates.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a copy of a ``benchmark`` item. Null and empty texts pass through."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if the ids decode back to the original text. Returns one row per input
    row. Null and empty texts produce no tokens.
    """
    vocabulary = bpe.Vocabulary.load(tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded_df = bpe.with_tokens(docs.select("doc_id", "text"), vocabulary)
    return bpe.with_decoded(encoded_df, vocabulary).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit("")).cast("binary")).alias(
            "round_trip"
        ),
    )


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_repeated_blocks),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_resumable(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage under ``folder`` and return one row per stage.

    If the input tables are unchanged, a rerun resumes after the last completed stage.
    """
    docs, benchmark_df = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    stages = [(name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES]
    return run_stages(docs, stages, folder, side_inputs=[benchmark_df])
