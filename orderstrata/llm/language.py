"""Word- and document-level language identification with a linear-chain CRF.

Word features are prefixes, suffixes, byte n-grams and lexicon membership. Learned transitions
resolve ambiguous words from context while still allowing code-switching within a sentence. Labels
exist only at document level, so training chains are built by concatenating word segments from
different documents.
"""

import random
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, length, lit, pmod, substring

from orderstrata.llm import samples
from orderstrata.llm.crf import AdaGrad, ChainModel, Observations
from orderstrata.llm.documents import temp_column_name, with_struct_fields
from orderstrata.llm.texts import (
    LETTER,
    Texts,
    Words,
    as_lists,
    as_struct,
    mix64,
    concat_ranges,
    read_bytes,
)
from orderstrata.llm.workers import apply_text_udf

UNDETERMINED = "und"

FEATURE_BITS = 18
AFFIX_BYTES = (3, 4)
GRAM_BYTES = (2, 3)
# Minimum number of occurrences in a language's examples for a word to enter its lexicon.
MIN_LEXICON_COUNT = 3
# Maximum chain length in words. Each line is one chain, and longer lines are split.
CHAIN_WORDS = 256

RUN_WORDS = (2, 24)
RUNS_PER_CHAIN = 3
RUNS_PER_STEP = 384
TRAINING_STEPS = 120

_SPANS_SCHEMA = "array<struct<start: int, end: int, lang: string>>"
_RESULT_SCHEMA = f"lang_pred string, lang_score double, lang_spans {_SPANS_SCHEMA}"


@dataclass(frozen=True)
class LanguageModel:
    """A CRF that labels each word with one of ``languages``.

    ``listings`` holds a membership ID for each of ``listed_words``. Words that belong to the same
    set of lexicons share an ID.
    """

    languages: list[str]
    listed_words: pa.Array
    listings: np.ndarray
    chain: ChainModel

    def label(self, texts: Texts) -> pa.Array:
        """Predict each text's dominant language, its fraction of the words, and language spans."""
        lowercased = texts.lower()
        words = lowercased.letter_words()
        marginals = np.zeros((1, len(words)))
        if self.languages and len(words):
            marginals = self.chain.marginals(self.observe(words, _chain_lengths(words)))
        lang_codes = pa.array([*self.languages, UNDETERMINED])
        expected_counts = np.array(
            [np.bincount(words.owners, row, len(texts)) for row in marginals]
        )
        scores = np.minimum(
            expected_counts.max(axis=0) / np.maximum(np.diff(words.offsets), 1), 1.0
        )
        has_letter = np.logical_or.reduceat(
            lowercased.kinds == LETTER, lowercased.offsets[:-1]
        )
        return as_struct(
            lang_pred=lang_codes.take(
                np.where(
                    has_letter, expected_counts.argmax(axis=0), len(lang_codes) - 1
                )
            ),
            lang_score=scores * has_letter,
            lang_spans=_build_spans(words, marginals.argmax(axis=0), lang_codes),
        )

    def observe(self, words: Words, chain_lengths: np.ndarray) -> Observations:
        """Extract hashed features from lower-case words, once per distinct word."""
        word_ids, vocab = words.interned()
        padded = Texts(pc.binary_join_element_wise("", vocab, "", " "))
        data = padded.data
        starts = padded.offsets[:-1] + 1
        lengths = np.diff(padded.offsets) - 3
        vocab_ids = np.arange(len(vocab))

        lexicon_indices = pc.index_in(vocab, self.listed_words).fill_null(-1).to_numpy()
        groups = [
            (vocab_ids, lexicon_indices),
            (vocab_ids, np.append(self.listings, -1)[lexicon_indices]),
        ]
        for size in AFFIX_BYTES:
            affix_lengths = np.minimum(lengths, size)
            groups.append((vocab_ids, read_bytes(data, starts, affix_lengths)))
            groups.append(
                (
                    vocab_ids,
                    read_bytes(data, starts + lengths - affix_lengths, affix_lengths),
                )
            )
        for size in GRAM_BYTES:
            ngram_counts = lengths + 3 - size
            ngrams = read_bytes(data, concat_ranges(starts - 1, ngram_counts), size)
            groups.append((np.repeat(vocab_ids, ngram_counts), ngrams))

        multipliers = mix64(np.arange(1, len(groups) + 1)) | np.uint64(1)
        features = [
            (values.astype(np.uint64) + np.uint64(2)) * multiplier
            >> np.uint64(64 - FEATURE_BITS)
            for (_, values), multiplier in zip(groups, multipliers, strict=True)
        ]
        feature_word_ids = np.concatenate([ids for ids, _ in groups])
        return Observations(
            chain_lengths,
            word_ids,
            feature_word_ids,
            np.concatenate(features).view(np.int64),
        )


def fit_languages(
    docs: DataFrame,
    examples_per_language: int = 500,
    example_chars: int = 1_000,
    max_sample_bytes: int = 16 << 20,
) -> LanguageModel:
    """Train a language identifier on the documents that have both ``lang`` and ``text``.

    Samples about ``examples_per_language`` documents per language and takes ``example_chars``
    characters from a random offset in each, up to ``max_sample_bytes`` in total. With no examples,
    the model has no languages and labels every text as undetermined.
    """
    labelled_df = docs.select("doc_id", "text", col("lang").cast("string")).where(
        "lang IS NOT NULL"
    )
    max_offset = greatest(length("text") - example_chars, lit(0))
    start = pmod(F.hash("doc_id"), max_offset + 1) + 1
    excerpts_df = samples.stratified_sample(
        labelled_df, col("lang"), col("doc_id"), examples_per_language
    ).select("lang", "ticket", substring("text", start, example_chars).alias("text"))
    max_rows = 2 * examples_per_language * samples.MAX_STRATA
    return _train(
        samples.collect_sample(excerpts_df, "text", max_rows, max_sample_bytes)
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_spans``, predicted from ``text`` alone.

    The prediction is the language with the highest expected word count, with ties broken
    alphabetically. The score is that language's fraction of the words. Spans give the start and end
    character offsets of consecutive words with the same most likely label. Texts that are null or
    contain no letters get ``und`` and a score of 0.
    """
    return with_struct_fields(docs, _predict_languages(docs, model))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the rows, unchanged, where a known language scores at least ``min_score``.

    Texts that are null or contain no letters are always dropped. If the model has no languages, all
    other rows are kept.
    """
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    prediction_col = temp_column_name()
    is_known = col(prediction_col)["lang_pred"] != UNDETERMINED
    scored_df = docs.withColumn(prediction_col, _predict_languages(docs, model))
    return scored_df.where(
        is_known & (col(prediction_col)["lang_score"] >= min_score)
    ).drop(prediction_col)


def _predict_languages(docs: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return apply_text_udf(
        lambda block: broadcast_model.value.label(block), _RESULT_SCHEMA, col("text")
    )


def _train(examples: pa.Table) -> LanguageModel:
    rng = random.Random(0)
    runs = list(_split_into_runs(examples, rng))
    languages = sorted({lang for lang, _ in runs})
    crf = ChainModel.untrained(len(languages), 1 << FEATURE_BITS)
    model = LanguageModel(languages, *_build_lexicons(runs), crf)
    optimiser = AdaGrad(crf, feature_rate=0.05, transition_rate=0.3)
    for _ in range(max(TRAINING_STEPS, 2 * len(runs) // RUNS_PER_STEP) if runs else 0):
        batch = rng.choices(runs, k=RUNS_PER_STEP)
        words = Texts.of(" ".join(run) for _, run in batch).split()
        labels = np.array([languages.index(lang) for lang, _ in batch])[words.owners]
        optimiser.step(
            model.observe(words, np.bincount(words.owners // RUNS_PER_CHAIN)), labels
        )
    return model


def _split_into_runs(
    examples: pa.Table, rng: random.Random
) -> Iterator[tuple[str, list[str]]]:
    """Split the examples into random-length runs of words and yield ``(lang, words)`` pairs."""
    words = Texts(examples["text"].combine_chunks()).lower().letter_words()
    word_ids, vocab = words.interned()
    tokens = vocab.to_numpy(zero_copy_only=False)[word_ids].tolist()
    for example_index, lang in enumerate(examples["lang"].to_pylist()):
        start, end = words.offsets[example_index : example_index + 2]
        while start < end:
            run_end = min(start + rng.randint(*RUN_WORDS), end)
            yield lang, tokens[start:run_end]
            start = run_end


def _build_lexicons(runs: list[tuple[str, list[str]]]) -> tuple[pa.Array, np.ndarray]:
    """Return all lexicon words and, for each, an ID for the set of lexicons that contain it."""
    langs_by_word: dict[str, tuple[str, ...]] = {}
    counts = Counter((lang, word) for lang, run in runs for word in run)
    for lang, word in sorted(
        entry for entry, count in counts.items() if count >= MIN_LEXICON_COUNT
    ):
        langs_by_word[word] = (*langs_by_word.get(word, ()), lang)
    id_by_langs = {
        langs: index for index, langs in enumerate(sorted(set(langs_by_word.values())))
    }
    membership_ids = np.array(
        [id_by_langs[langs] for langs in langs_by_word.values()], np.int64
    )
    return pa.array(list(langs_by_word), pa.string()), membership_ids


def _chain_lengths(words: Words) -> np.ndarray:
    line_ends = np.searchsorted(
        words.starts, np.flatnonzero(words.texts.data == ord("\n"))
    )
    line_lengths = np.diff(line_ends, prepend=0)
    positions_in_line = concat_ranges(np.zeros_like(line_lengths), line_lengths)
    return np.diff(
        np.flatnonzero(positions_in_line % CHAIN_WORDS == 0), append=len(words)
    )


def _build_spans(words: Words, labels: np.ndarray, lang_codes: pa.Array) -> pa.Array:
    first_indices = np.flatnonzero(
        np.diff(words.owners * len(lang_codes) + labels, prepend=-1)
    )
    last_indices = np.append(first_indices, len(words))[1:] - 1
    spans = as_struct(
        start=words.texts.characters_before(words.starts[first_indices]),
        end=words.texts.characters_before(words.ends[last_indices]),
        lang=lang_codes.take(labels[first_indices]),
    )
    return as_lists(spans, np.searchsorted(first_indices, words.offsets))
