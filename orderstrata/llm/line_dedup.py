"""Deduplicate blocks of lines across documents.

A block is a sequence of consecutive lines shared by two documents. If it meets the minimum length,
it is removed from the later document, the one with the higher ``doc_id``.

1. Trim and hash each line.
2. Hash the shortest runs of lines that meet the minimum block length. There are at most three per
   line, and every block is the union of the runs it contains.
3. Keep each run in its earliest document and remove it from all others.

This finds every block without pairwise comparisons, however many documents share it. A line is
never removed from the earliest document containing it, so every distinct line stays in the corpus.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    isnull,
    length,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from orderstrata.llm.documents import (
    join_document_attributes,
    document_key,
    temp_column_name,
    remove_lines,
)
from orderstrata.llm.texts import as_lists, as_struct, mix64, lengths_to_offsets
from orderstrata.llm.workers import apply_array_udf
from orderstrata.sources.folders import materialize

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_RUNS_SCHEMA = "array<struct<run: long, first: int, last: int>>"


@dataclass(frozen=True)
class LineDedupConfig:
    """Line deduplication settings.

    Blocks shorter than ``block_chars`` are kept, since short lines can match by chance.
    """

    block_chars: int = 50


def with_deduplicated_lines(
    docs: DataFrame, overlap: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove duplicate blocks from ``text`` and add their line numbers as ``removed_lines``.

    Lines are split on line feeds and numbered from 0. Blank lines are ignored when matching, but
    are removed if they fall inside a duplicate block. Null text stays null, and a fully duplicated
    text becomes empty. Rows with the same ID and text are treated as one document. Null IDs sort
    first, and a hash of the text breaks ties between different texts with the same ID.
    """
    return _remove_duplicate_lines(docs, overlap, "removed_lines").withColumn(
        "removed_lines", coalesce("removed_lines", array())
    )


def drop_duplicate_blocks(
    docs: DataFrame, overlap: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Like ``with_deduplicated_lines``, but add no column and drop rows emptied by deduplication."""
    removed_col = temp_column_name()
    has_text = btrim("text", lit(_WHITE_SPACE)) != ""
    return (
        _remove_duplicate_lines(docs, overlap, removed_col)
        .where(isnull(removed_col) | has_text)
        .drop(removed_col)
    )


def _remove_duplicate_lines(
    docs: DataFrame, overlap: LineDedupConfig, removed_col: str
) -> DataFrame:
    find_runs = partial(_compute_line_runs, block_chars=overlap.block_chars)
    runs_expr = apply_array_udf(find_runs, _RUNS_SCHEMA, _non_blank_lines(col("text")))
    keyed_df = docs.select(document_key().alias("doc"), runs_expr.alias("runs"))
    runs_df = materialize(keyed_df.select("doc", inline("runs")))
    # Joining directly to the aggregate would prevent Spark from splitting the skewed partitions
    # caused by frequent runs, so materialize it first.
    duplicate_runs_df = materialize(
        runs_df.groupBy("run")
        .agg(F.min("doc").alias("earliest"), count("*").alias("uses"))
        .where(col("uses") > 1)
        .drop("uses")
    )
    removed_lines_df = (
        runs_df.join(duplicate_runs_df, "run")
        .where("doc != earliest")
        .select("doc", explode(sequence("first", "last")).alias("number"))
        .groupBy("doc")
        .agg(sort_array(collect_set("number")).alias(removed_col))
    )
    joined_df = join_document_attributes(docs, removed_lines_df, document_key())
    return joined_df.withColumn("text", remove_lines(col("text"), col(removed_col)))


def _non_blank_lines(text: Column) -> Column:
    """Return the index (``number``), hash (``line``) and length (``chars``) of non-blank lines."""

    def to_line_struct(line: Column, line_number: Column) -> Column:
        trimmed = btrim(line, lit(_WHITE_SPACE))
        return struct(
            line_number.alias("number"),
            xxhash64(trimmed).alias("line"),
            length(trimmed).alias("chars"),
        )

    return F.filter(
        transform(split(text, "\n"), to_line_struct), lambda line: line["chars"] > 0
    )


def _compute_line_runs(texts: pa.Array, block_chars: int) -> pa.Array:
    """Compute each run's hash and first and last line numbers from each text's non-blank lines."""
    lines = texts.flatten()
    line_numbers, line_hashes, line_lengths = (
        lines.field(name).to_numpy() for name in ("number", "line", "chars")
    )
    text_offsets = lengths_to_offsets(texts.value_lengths().fill_null(0).to_numpy())
    first_indices, last_indices = _run_bounds(
        text_offsets, line_lengths, max(block_chars, 1)
    )
    runs = as_struct(
        run=_hash_runs(line_hashes.view(np.uint64), first_indices, last_indices).view(
            np.int64
        ),
        first=line_numbers[first_indices],
        last=line_numbers[last_indices],
    )
    return as_lists(runs, np.searchsorted(first_indices, text_offsets))


def _run_bounds(
    text_offsets: np.ndarray, line_lengths: np.ndarray, block_chars: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last line index of each run, in sorted order.

    The shortest runs starting at each line cover all of a block but its trailing short lines, which
    the shortest runs ending at each line cover. Neither spans the blank lines between two lines
    that each reach ``block_chars`` on their own, so such pairs are also emitted as runs.
    """
    num_lines = len(line_lengths)
    char_offsets = lengths_to_offsets(line_lengths)
    indices = np.arange(num_lines)
    ends = np.searchsorted(char_offsets, char_offsets[:-1] + block_chars) - 1
    starts = (
        np.searchsorted(char_offsets, char_offsets[1:] - block_chars, side="right") - 1
    )
    is_long = line_lengths >= block_chars
    pair_starts = np.flatnonzero(is_long[:-1] & is_long[1:])
    first_indices = np.r_[indices, starts, pair_starts]
    last_indices = np.r_[ends, indices, pair_starts + 1]
    in_same_text = np.equal(
        *np.searchsorted(text_offsets, [first_indices, last_indices], side="right")
    )
    return np.divmod(
        np.unique((first_indices * num_lines + last_indices)[in_same_text]), num_lines
    )


def _hash_runs(
    line_hashes: np.ndarray, first_indices: np.ndarray, last_indices: np.ndarray
) -> np.ndarray:
    """Combine each run's line hashes into an order-sensitive 64-bit hash."""
    run_hashes = np.zeros(len(first_indices), np.uint64)
    run_lengths = last_indices - first_indices + 1
    active_runs = np.arange(len(first_indices))
    for step in range(run_lengths.max(initial=0)):
        active_runs = active_runs[run_lengths[active_runs] > step]
        run_hashes[active_runs] = mix64(
            run_hashes[active_runs] + line_hashes[first_indices[active_runs] + step]
        )
    return run_hashes
