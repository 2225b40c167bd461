"""Match lexicon terms in texts and learn lexicons from labelled examples.

A term is a lower-case word, or a stem such as ``idio*`` that matches any word with that prefix.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderstrata.llm.texts import Texts, lengths_to_offsets
from orderstrata.llm.workers import blocks

STEM_LETTERS = (4, 5, 6)
# A learned term must be this many times as common in positive examples as in negative ones.
MIN_ODDS_RATIO = 20
BLOCKS_PER_BATCH = 8


@dataclass(frozen=True)
class TermOccurrences:
    """Sparse document-term matrix: term ``terms[i]`` occurs ``counts[i]`` times in ``texts[i]``."""

    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


def find_terms(texts: Texts, terms: pa.Array) -> TermOccurrences:
    """Count the occurrences of ``terms``, which must be distinct, in each text of a block."""
    words = texts.lower().letter_words()
    word_ids, vocab = words.interned()
    matches = []
    for forms in _words_and_stems(vocab):
        term_ids = pc.index_in(forms, terms).fill_null(-1).to_numpy().take(word_ids)
        match_indices = np.flatnonzero(term_ids >= 0)
        matches.append(words.owners[match_indices] << 32 | term_ids[match_indices])
    packed_pairs, counts = np.unique(np.concatenate(matches), return_counts=True)
    return TermOccurrences(packed_pairs >> 32, packed_pairs & 0xFFFFFFFF, counts)


def find_terms_in_sample(examples: pa.Array, terms: pa.Array) -> TermOccurrences:
    """Apply ``find_terms`` block by block to a sample that may be too large for one block."""
    parts, offset = [np.zeros((3, 0), np.int64)], 0
    for block in blocks(examples):
        matches = find_terms(block, terms)
        parts.append(np.stack([matches.texts + offset, matches.terms, matches.counts]))
        offset += len(block)
    return TermOccurrences(*np.hstack(parts))


def learn_lexicons(
    examples: pa.Array, labels: np.ndarray, nominees: int
) -> list[list[str]]:
    """Learn the terms that predict a label near 1: one word lexicon, and one per stem length.

    Duplicates of a positive text make all its rare words look significant. A term is therefore kept
    only if it ranks among the top ``nominees`` terms of at least one positive example.
    """
    word_counts = _count_words_by_label(examples, labels)
    lexicons = []
    for forms in _words_and_stems(word_counts["term"].combine_chunks()):
        term_counts = _sum_by_term(
            word_counts.drop_columns("term").append_column("term", forms).drop_null()
        )
        scores = _log_likelihood_ratio(
            term_counts["positive"].to_numpy(), term_counts["negative"].to_numpy()
        )
        # Among n terms, chance alone yields one with a log-likelihood ratio of about log n.
        is_significant = scores > np.log1p(len(term_counts))
        terms = term_counts["term"].combine_chunks().filter(is_significant)
        scores = scores[is_significant]
        matches = find_terms_in_sample(examples.filter(labels >= 0.5), terms)
        ranked_term_ids = matches.terms[
            np.lexsort((-scores[matches.terms], matches.texts))
        ]
        ranks = (
            np.arange(len(matches.texts))
            - lengths_to_offsets(np.bincount(matches.texts))[matches.texts]
        )
        lexicons.append(
            sorted(set(terms.take(ranked_term_ids[ranks < nominees]).to_pylist()))
        )
    return lexicons


def _words_and_stems(words: pa.Array) -> list[pa.Array]:
    """Return the words, then their stems of each length. A stem is null if its word is too short."""
    lengths, forms = pc.utf8_length(words), [words]
    for size in STEM_LETTERS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, size), "", "*"
        )
        forms.append(pc.if_else(pc.greater_equal(lengths, size), stems, None))
    return forms


def _count_words_by_label(examples: pa.Array, labels: np.ndarray) -> pa.Table:
    """Return each word as ``term``, with its ``positive`` and ``negative`` document frequencies."""
    schema = pa.schema(
        {"term": pa.string(), "positive": pa.float64(), "negative": pa.float64()}
    )
    tables, offset = [schema.empty_table()], 0
    for block in blocks(examples):
        words = block.lower().letter_words()
        word_ids, vocab = words.interned()
        packed_pairs = np.sort(words.owners << 32 | word_ids)
        packed_pairs = packed_pairs[np.diff(packed_pairs, prepend=-1) != 0]
        pair_word_ids = packed_pairs & 0xFFFFFFFF
        pair_labels = labels[offset + (packed_pairs >> 32)]
        columns = [
            vocab,
            np.bincount(pair_word_ids, pair_labels),
            np.bincount(pair_word_ids, 1 - pair_labels),
        ]
        tables.append(pa.table(columns, schema=schema))
        if len(tables) > BLOCKS_PER_BATCH:
            tables = [_sum_by_term(pa.concat_tables(tables)).select(schema.names)]
        offset += len(block)
    return _sum_by_term(pa.concat_tables(tables))


def _sum_by_term(term_counts: pa.Table) -> pa.Table:
    aggregations = [("positive", "sum"), ("negative", "sum")]
    totals = term_counts.group_by("term", use_threads=False).aggregate(aggregations)
    return totals.rename_columns(
        {"positive_sum": "positive", "negative_sum": "negative"}
    )


def _log_likelihood_ratio(positive: np.ndarray, negative: np.ndarray) -> np.ndarray:
    """Return each term's log-likelihood ratio against the overall positive rate.

    Terms whose odds ratio is below ``MIN_ODDS_RATIO`` score 0.
    """
    base_rate = (positive.sum() + 1) / (positive.sum() + negative.sum() + 2)
    term_rate = np.clip(positive / (positive + negative), 1e-9, 1 - 1e-9)
    llr = positive * np.log(term_rate / base_rate) + negative * np.log(
        (1 - term_rate) / (1 - base_rate)
    )
    return llr * (
        term_rate * (1 - base_rate) >= MIN_ODDS_RATIO * base_rate * (1 - term_rate)
    )
