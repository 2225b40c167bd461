"""Exact token counts, without any task having to encode a huge document at once.

A long text is split into overlapping chunks, which are distributed over the cluster and encoded
with offsets. Tokens near a chunk's edges may be wrong, so adjacent chunks are merged at a stable
boundary: a position where both start a new pre-token, unaffected by either chunk's edge.

The merge is exact. The tokenizer scans pre-tokens from left to right, with only a few characters of
lookahead, and encodes each independently. The left chunk is correct up to the boundary, since it
was correct at the previous one and its end is beyond the lookahead. From the boundary on, the right
chunk's scan has the same state as a scan of the whole text. If an overlap has no such boundary, for
example inside a very long word, the document is re-encoded with wider overlaps.

For a SentencePiece model, a stable boundary lies between two characters that no piece spans.
"""

from collections.abc import Iterator
from functools import partial, reduce
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    coalesce,
    col,
    every,
    lead,
    make_valid_utf8,
    map_keys,
    octet_length,
    try_element_at,
    when,
)

from orderstrata.llm.chunk_encoders import load_encoder
from orderstrata.llm.documents import (
    join_document_attributes,
    document_key,
    temp_column_name,
    with_struct_fields,
)
from orderstrata.llm.workers import map_batches, apply_text_udf
from orderstrata.sources.folders import materialize

CHUNK_GROWTH_FACTOR = 8


def with_token_counts(
    docs: DataFrame,
    tokenizer_file: str | Path,
    chunk_chars: int = 16_384,
    overlap: int = 256,
) -> DataFrame:
    """Add ``n_tokens``, as counted by ``tokenizers`` (.json) or ``sentencepiece`` (.model).

    No special tokens are added. Their strings within a text count as that token for ``tokenizers``
    and as plain text for ``sentencepiece``. A null or empty text has no tokens, and duplicate rows
    get the same count. ``chunk_chars`` and ``overlap`` affect only how the work is split.
    """
    if not 0 < overlap <= chunk_chars:
        raise ValueError("The overlap must be positive and at most as long as a chunk")
    encoder = docs.sparkSession.sparkContext.broadcast(load_encoder(tokenizer_file))
    is_long = octet_length("text") > chunk_chars + overlap
    long_texts = docs.where(is_long).select(
        document_key().alias("doc"), make_valid_utf8("text").alias("text")
    )
    total_col = temp_column_name()
    totals = _count_in_chunks(long_texts, encoder, chunk_chars, overlap).toDF(
        "doc", total_col
    )
    short_text_count = apply_text_udf(
        lambda block: encoder.value.count(block), "long", when(~is_long, col("text"))
    )
    counted = join_document_attributes(
        docs.withColumn("n_tokens", short_text_count), totals, document_key()
    )
    return counted.withColumn("n_tokens", coalesce(total_col, "n_tokens")).drop(
        total_col
    )


def _count_in_chunks(
    texts: DataFrame, encoder: Broadcast, stride: int, overlap: int
) -> DataFrame:
    """Count ``tokens`` per ``doc``, retrying misaligned documents with wider overlaps.

    The loop terminates because a text that fits in one chunk has no boundaries to align.
    """
    results = []
    while True:
        totals = materialize(
            merge_chunk_counts(encode_in_chunks(texts, encoder, stride, overlap))
        )
        results.append(totals.where("aligned").select("doc", "tokens"))
        misaligned = totals.where("NOT aligned").select("doc")
        if misaligned.isEmpty():
            return reduce(DataFrame.union, results)
        texts = materialize(texts.join(misaligned, "doc", "left_semi"))
        overlap *= CHUNK_GROWTH_FACTOR
        stride = max(stride, overlap)


def encode_in_chunks(
    texts: DataFrame, encoder: Broadcast, stride: int, overlap: int
) -> DataFrame:
    """Return ``doc``, ``start``, ``tokens``, ``head`` and ``tail`` for each chunk of each text."""
    schema = (
        f"doc {texts.schema['doc'].dataType.simpleString()}, start long, chunk string"
    )
    chunks = map_batches(
        texts, partial(_split_into_chunks, stride=stride, overlap=overlap), schema
    )
    encoded = apply_text_udf(
        lambda block: encoder.value.encode_chunks(block, overlap),
        "tokens long, head map<int, long>, tail map<int, long>",
        col("chunk"),
    )
    # This shuffle deduplicates chunks from duplicate rows and spreads a text's chunks across tasks.
    return with_struct_fields(chunks.distinct(), encoded).drop("chunk")


def merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum ``tokens`` per ``doc``. The total is valid only if all its chunks are ``aligned``."""
    next_head = lead("head").over(Window.partitionBy("doc").orderBy("start"))
    boundary = array_min(array_intersect(map_keys("tail"), map_keys("next_head")))
    is_last = col("next_head").isNull()
    # Count up to the boundary, minus the next chunk's tokens before it, to avoid double counting.
    net_tokens = try_element_at("tail", boundary) - try_element_at(
        "next_head", boundary
    )
    return (
        chunks.withColumn("next_head", next_head)
        .select(
            "doc", when(is_last, col("tokens")).otherwise(net_tokens).alias("share")
        )
        .groupBy("doc")
        .agg(
            F.sum("share").alias("tokens"),
            every(col("share").isNotNull()).alias("aligned"),
        )
    )


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], stride: int, overlap: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, text in enumerate(batch["text"].to_pylist()):
            starts = range(0, max(len(text) - overlap, 1), stride)
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take([row] * len(starts)),
                    "start": pa.array(starts, pa.int64()),
                    "chunk": [
                        text[start : start + stride + overlap] for start in starts
                    ],
                }
            )
