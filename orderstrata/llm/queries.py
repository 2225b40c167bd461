"""Queries that expose each operator as a ``(spark, data_dir) -> DataFrame`` function.

``data_dir`` contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each stored as
``<table>.parquet``. Vocabulary files are read from the directory in the ``TOKENIZER_DIR``
environment variable unless another is specified.
"""

import hashlib
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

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
from orderstrata.llm.workers import apply_array_udf
from orderstrata.sources.folders import create_scratch_folder

CONTEXT_TOKENS = 1024
NUM_SHARDS = 256


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return a vocabulary file's path in ``tokenizer_dir``, falling back to ``TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, top similarity and matched items and positions."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.with_contamination(docs, benchmark).select(
        "doc_id",
        "contaminated",
        coalesce(array_max("copies.similarity"), lit(0.0)).alias("similarity"),
        "copies",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels for evaluation."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(0, folds=5)
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    return toxicity.with_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(
        tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    encoded = bpe.with_tokens(read_table(spark, data_dir, "documents"), vocabulary)
    return bpe.with_decoded(encoded, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        apply_array_udf(_digest_ids, "string", col("token_ids")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard threshold of 0.8."""
    similarity = near_duplicates.Similarity(shingle_words=4, min_percent=80)
    docs = read_table(spark, data_dir, "documents")
    grouped = near_duplicates.with_near_duplicates(docs, similarity)
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages with article markup."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = html_text.with_main_text(pages, html_text.fit_weights(pages))
    return extracted.drop("html").withColumn("n_chars", length("text").cast("long"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line blocks seen in earlier documents and return each text and its removed lines."""
    deduplicated = line_dedup.with_deduplicated_lines(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "text",
        size("removed_lines").alias("n_removed_lines"),
        "removed_lines",
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over a 1,024-token context window."""
    docs = read_table(spark, data_dir, "documents")
    docs_with_size = docs.withColumn(
        "n_bytes", coalesce(octet_length("text"), lit(0)).cast("long")
    )
    tokenizer_path = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    return token_counts.with_token_counts(docs_with_size, tokenizer_path).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to 256 shards in a scratch folder and read back their slots and shards."""
    sharded = sharding.with_shards(read_table(spark, data_dir, "documents"), NUM_SHARDS)
    folder = f"{create_scratch_folder(spark)}/shards"
    sharding.write_shards(sharded, folder)
    return (
        spark.read.schema(sharded.schema)
        .parquet(folder)
        .select("doc_id", "slot", "shard")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition statistics, boilerplate line count and quality flags."""
    return quality.with_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        size("removed_lines").cast("long").alias("n_removed_lines"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, folds=4)
    model = language.fit_languages(docs.where(~held_out))
    return language.with_language(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
        "lang_spans",
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Test fold membership with CRC32, so any tool can reproduce it. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _digest_ids(token_ids: pa.Array) -> pa.Array:
    """Return the SHA-256 of each token id list, packed as little-endian uint32 values."""
    packed = (ids.values.to_numpy().astype("<u4") for ids in token_ids)
    return pa.array([hashlib.sha256(ids).hexdigest() for ids in packed], pa.string())
