"""Quality filters for repetition within a text and boilerplate lines across a host's documents.

Menus, disclaimers and signatures appear in many documents from the same host. Each line is
normalised and hashed, its document frequency is computed per host, and lines above the thresholds
are removed. Documents with too little remaining content are rejected.

All statistics are computed in a single pass over the texts; the counting shuffles only hashes.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_distinct,
    inline,
    lit,
    sort_array,
    xxhash64,
)

from orderstrata.llm.documents import (
    join_document_attributes,
    document_key,
    with_struct_fields,
    remove_lines,
)
from orderstrata.llm.texts import (
    NUMBER,
    Texts,
    Words,
    as_lists,
    as_struct,
    hash_ranges,
    mix64,
    lengths_to_offsets,
    translate,
    hash_word_ngrams,
)
from orderstrata.llm.workers import apply_text_udf
from orderstrata.sources.folders import materialize

SYMBOLS = b"#*$%&|<>"

_STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_LINES_SCHEMA = "array<struct<number: int, line: long, words: int, chars: int>>"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filters.

    A text fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``repeat_percent`` percent of its words are in repeated n-grams of ``window_words`` words.

    A line is boilerplate if it appears in more than ``line_documents`` of a host's documents and in
    more than a ``line_share`` fraction of them. A document is flagged as depleted if boilerplate
    removal leaves fewer than ``min_words`` words, or less than ``left_percent`` percent of its word
    characters.
    """

    min_words: int = 10
    window_words: int = 5
    repeat_percent: int = 20
    line_documents: int = 4
    line_share: float = 0.005
    left_percent: int = 25


def with_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Remove each host's boilerplate lines from ``text`` and add quality statistics and flags.

    The statistics describe the original text, split into words on ASCII whitespace: ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines identical to an earlier line)
    and ``n_repeat_words``. They are followed by ``removed_lines`` (zero-based line numbers),
    ``base_failed``, ``depleted`` and ``kept``, which is true if neither flag is set.

    Lines are compared by their lowercased letters and digit positions; a line with no letters or
    digits is never removed. A null text stays null, has no words and fails the base rules. Rows
    with a null host are treated as one host. Rows with the same id, host and text count as one
    document.
    """
    stats_col = apply_text_udf(
        partial(_compute_text_stats, window_words=rules.window_words),
        ", ".join(
            [*(f"{name} long" for name in _STATISTICS), f"lines {_LINES_SCHEMA}"]
        ),
        col("text"),
    )
    keyed_docs = docs.select(
        document_key(host).alias("doc"), xxhash64(host).alias("host"), "text"
    )
    doc_stats = materialize(with_struct_fields(keyed_docs, stats_col).drop("text"))

    words = col("n_words")
    chars = col("word_chars")
    is_repetitive = 100 * col("n_repeat_words") > rules.repeat_percent * words
    base_failed = (words < rules.min_words) | is_repetitive
    too_few_chars = 100 * (chars - col("removed_chars")) < rules.left_percent * chars
    depleted = coalesce(
        too_few_chars | (words - col("removed_words") < rules.min_words), lit(False)
    )
    attributes = (
        doc_stats.select("doc", *_STATISTICS)
        .groupBy("doc")
        .agg(*(F.max(name).alias(name) for name in _STATISTICS))
        .join(_find_boilerplate_lines(doc_stats, rules), "doc", "left")
        .select(
            "doc",
            *_STATISTICS,
            coalesce("removed_lines", array()).alias("removed_lines"),
            base_failed.alias("base_failed"),
            depleted.alias("depleted"),
            (~base_failed & ~depleted).alias("kept"),
        )
    )
    annotated_docs = join_document_attributes(docs, attributes, document_key(host))
    return annotated_docs.withColumn(
        "text", remove_lines(col("text"), col("removed_lines"))
    )


def _find_boilerplate_lines(doc_stats: DataFrame, rules: QualityRules) -> DataFrame:
    """Return boilerplate line numbers and word and character totals for each affected document."""
    lines = doc_stats.select("doc", "host", inline("lines"))
    doc_count = count_distinct(xxhash64("doc"))
    host_counts = materialize(
        doc_stats.groupBy("host").agg(doc_count.alias("host_documents"))
    )
    frequent_lines = materialize(
        lines.groupBy("host", "line")
        .agg(doc_count.alias("documents"))
        .where(col("documents") > rules.line_documents)
    )
    boilerplate = materialize(
        frequent_lines.join(host_counts, "host")
        .where(col("documents") > rules.line_share * col("host_documents"))
        .select("host", "line")
    )
    return (
        lines.join(boilerplate, ["host", "line"], "left_semi")
        .select("doc", "number", "words", "chars")
        .distinct()
        .groupBy("doc")
        .agg(
            sort_array(collect_list("number")).alias("removed_lines"),
            F.sum("words").alias("removed_words"),
            F.sum("chars").alias("removed_chars"),
        )
    )


def _compute_text_stats(texts: Texts, window_words: int) -> pa.Array:
    """Compute per-text statistics, and the hash and size of each candidate boilerplate line."""
    words = texts.split()
    continuation_word_ids = np.searchsorted(
        words.ends, texts.continuations, side="right"
    )
    word_chars = (
        words.ends
        - words.starts
        - np.bincount(continuation_word_ids, minlength=len(words))
    )
    char_offsets = lengths_to_offsets(word_chars)
    symbol_positions = np.flatnonzero(
        translate(texts.data, np.isin(np.arange(256), list(SYMBOLS)))
    )

    line_offsets = _line_offsets(texts.data)
    text_line_offsets = np.searchsorted(line_offsets, texts.offsets)
    line_word_offsets = np.searchsorted(words.starts, line_offsets)
    text_ids = texts.owners(line_offsets[:-1])
    hashes, lengths = _hash_normalised_lines(texts)
    candidate_lines = np.flatnonzero(lengths)
    lines = as_struct(
        number=np.int32(candidate_lines - text_line_offsets[text_ids[candidate_lines]]),
        line=hashes[candidate_lines].view(np.int64),
        words=np.int32(np.diff(line_word_offsets)[candidate_lines]),
        chars=np.int32(np.diff(char_offsets[line_word_offsets])[candidate_lines]),
    )

    nonblank_lines = np.flatnonzero(np.diff(line_word_offsets))
    raw_hashes = hash_ranges(
        texts.data, line_offsets[nonblank_lines], line_offsets[nonblank_lines + 1]
    )
    _, first_indices = np.unique(
        raw_hashes ^ mix64(text_ids[nonblank_lines]), return_index=True
    )
    return as_struct(
        n_words=np.diff(words.offsets),
        word_chars=np.diff(char_offsets[words.offsets]),
        n_symbols=np.diff(np.searchsorted(symbol_positions, texts.offsets)),
        n_dup_lines=np.bincount(
            np.delete(text_ids[nonblank_lines], first_indices), minlength=len(texts)
        ),
        n_repeat_words=_count_repeated_words(words, window_words),
        lines=as_lists(lines, np.searchsorted(candidate_lines, text_line_offsets)),
    )


def _line_offsets(data: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.flatnonzero(data == ord("\n")) + 1])


def _hash_normalised_lines(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's hash and length, normalised to lowercase letters with digits as 0."""
    lower = texts.lower()
    normalised = lower.data[(lower.kinds >= NUMBER) | (lower.data == ord("\n"))]
    normalised[(normalised >= ord("0")) & (normalised <= ord("9"))] = ord("0")
    offsets = _line_offsets(normalised)
    return hash_ranges(normalised, offsets[:-1], offsets[1:] - 1), np.diff(offsets) - 1


def _count_repeated_words(words: Words, window_words: int) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    starts, ngram_hashes = hash_word_ngrams(words, window_words)
    ngram_ids = (
        pa.array(ngram_hashes ^ mix64(words.owners[starts]))
        .dictionary_encode()
        .indices.to_numpy()
    )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    covered = np.zeros(len(words), bool)
    for offset in range(window_words):
        covered[repeated_starts + offset] = True
    return np.bincount(words.owners[covered], minlength=len(words.texts))
