"""Detect benchmark contamination in training texts, including edited or paraphrased items.

1. Select rare word n-grams from the items as seeds. Rarity is based on word frequency rather than
   n-gram frequency, so an item that has leaked a million times keeps its seeds.
2. Scan the corpus once to extract passages with hits in a Bloom filter of the seeds. The rest of
   the corpus is never stored or shuffled.
3. Join passages to items on the seeds to get candidate pairs. This scales to any benchmark size.
4. Score each pair with word-level Smith-Waterman alignment: 2 for a match, -1 for a substitution,
   insertion or deletion.

Words are lowercased alphanumeric runs, so matching ignores case, spacing and punctuation.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    expr,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    make_valid_utf8,
    posexplode,
    row_number,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from orderstrata.llm.alignment import MATCH, smith_waterman
from orderstrata.llm.documents import (
    join_document_attributes,
    document_key,
    temp_column_name,
    with_struct_fields,
)
from orderstrata.llm.texts import Texts, as_lists, as_struct, hash_word_ngrams
from orderstrata.llm.workers import apply_array_udf, apply_text_udf
from orderstrata.sources.folders import materialize

# Smooth word frequencies as if the benchmark had this many extra words, each occurring once.
UNSEEN_WORDS = 10_000
# Always keep this many of each item's rarest n-grams, regardless of word frequency.
SEEDS_PER_ITEM = 8
# Minimum seed hits required to attempt alignment. A single shared n-gram is often a coincidence.
MIN_HITS = 2
# Context to search on each side of the seed hits, as a multiple of the item's length.
CONTEXT_LENGTH_FACTOR = 1.5

# Cap the Bloom filter at 2 ** 21 cells of 64 bits. A saturated filter yields more false-positive
# passages but does not change the result.
MAX_CELL_BITS = 21
_BLOOM_PROBE_SHIFTS = (0, 6, 12, 18)

_HIT_TYPE = pa.struct([("gram", pa.int64()), ("at", pa.int32())])
_PASSAGE_TYPE = pa.struct(
    [("start", pa.int32()), ("passage", pa.string()), ("hits", pa.list_(_HIT_TYPE))]
)
_PASSAGES_SCHEMA = "array<struct<start: int, passage: string, hits: array<struct<gram: long, at: int>>>>"


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds and seed settings for matching benchmark items.

    ``similarity`` is the alignment score divided by the exact-match score. A match must reach
    ``min_similarity`` and the score of ``min_words`` exact words, since a common phrase can make up
    much of a short item; items shorter than ``min_words`` must match exactly. Any alignment that
    reaches the score of ``sure_words`` exact words is a match, regardless of item length.

    Seeds are n-grams of ``seed_words`` words, rare enough that their combined random hit rate is
    about ``chance_rate`` per text position. Items no longer than a seed are never matched.
    """

    seed_words: int = 3
    chance_rate: float = 1e-4
    min_similarity: float = 0.5
    min_words: int = 9
    sure_words: int = 20


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``start``, ``end``, ``score`` and ``similarity`` per match.

    ``start`` and ``end`` are character offsets in the document. Only the best match per item and
    passage is returned. Items with identical words are reported under their smallest id.
    """
    return _find_matches(docs, benchmark, config).select("doc.doc_id", "copy.*")


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``copies``, a sorted array of ``find_benchmark_matches`` results, and ``contaminated``.

    ``benchmark`` must have ``item_id`` and ``text``. Null and empty texts on either side never
    match. Each row is evaluated on its own text, even if its id is null or duplicated.
    """
    matches = _find_matches(docs, benchmark, config)
    matches_by_doc = matches.groupBy("doc").agg(
        sort_array(collect_set("copy")).alias("copies")
    )
    return join_document_attributes(docs, matches_by_doc, document_key()).withColumns(
        {
            "contaminated": col("copies").isNotNull(),
            "copies": coalesce("copies", array()),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that ``with_contamination`` would flag, leaving the rest unchanged."""
    count_col = temp_column_name()
    match_counts = (
        _find_matches(docs, benchmark, config)
        .groupBy("doc")
        .agg(count("*").alias(count_col))
    )
    return (
        join_document_attributes(docs, match_counts, document_key())
        .where(col(count_col).isNull())
        .drop(count_col)
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    items = _deduplicate_items(benchmark, config.seed_words)
    seeds = materialize(_select_rare_seeds(items, config))
    max_item_length = items.agg(F.max(length("item_text"))).first()[0] or 0
    passages = _find_candidate_passages(
        docs,
        seeds,
        config.seed_words,
        math.ceil(CONTEXT_LENGTH_FACTOR * max_item_length),
    )
    candidates = materialize(
        passages.select("doc", "start", inline("hits"))
        .join(seeds, "gram")
        .groupBy("doc", "start", "item")
        .agg(
            F.min("at").alias("first"),
            F.max("at").alias("last"),
            count("*").alias("hits"),
        )
        .where(col("hits") >= MIN_HITS)
    )

    context_chars = ceil(CONTEXT_LENGTH_FACTOR * length("item_text")).cast("int")
    window_start = greatest(col("first") - context_chars, lit(0))
    window_text = substring(
        "passage", window_start + 1, col("last") + context_chars - window_start
    )
    alignment = apply_array_udf(
        _align_pairs,
        "score int, start int, end int",
        struct("item_text", window_text.alias("window")),
    )
    score = col("aligned.score")
    exact_score = MATCH * size("words")
    min_score = greatest(
        config.min_similarity * exact_score,
        least(exact_score, lit(MATCH * config.min_words)),
    )
    match_struct = struct(
        "item_id",
        *(
            (col("start") + window_start + col("aligned")[field]).alias(field)
            for field in ("start", "end")
        ),
        score.alias("score"),
        (score / exact_score).alias("similarity"),
    )
    return (
        candidates.join(items, "item")
        .join(passages.drop("hits"), ["doc", "start"])
        .withColumn("aligned", alignment)
        .where(score >= least(min_score, lit(MATCH * config.sure_words)))
        .select("doc", match_struct.alias("copy"))
    )


def _deduplicate_items(benchmark: DataFrame, seed_words: int) -> DataFrame:
    """Deduplicate on ``words``, with ``item`` (their hash), ``grams``, ``item_id`` and ``item_text``."""

    def hash_items(texts: Texts) -> pa.Array:
        words = texts.lower().alphanumeric_words()
        gram_starts, grams = hash_word_ngrams(words, seed_words)
        return as_struct(
            words=as_lists(words.hashes().view(np.int64), words.offsets),
            grams=as_lists(
                grams.view(np.int64), np.searchsorted(gram_starts, words.offsets)
            ),
        )

    hashes = apply_text_udf(
        hash_items, "words array<long>, grams array<long>", col("text")
    )
    return materialize(
        with_struct_fields(benchmark.select("item_id", "text"), hashes)
        .where(size("grams") >= MIN_HITS)
        .groupBy("words", "grams")
        .agg(
            F.min("item_id").alias("item_id"),
            F.min(make_valid_utf8("text")).alias("item_text"),
        )
        .withColumn("item", xxhash64("words"))
    )


def _select_rare_seeds(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Return ``item`` and ``gram`` for n-grams whose words are unlikely to co-occur by chance."""
    occurrences = items.select("item", posexplode(arrays_zip("words", "grams"))).select(
        "item", "pos", col("col.words").alias("word"), col("col.grams").alias("gram")
    )
    word_counts = materialize(occurrences.groupBy("word").count())
    total_words = UNSEEN_WORDS + (word_counts.agg(F.sum("count")).first()[0] or 0)
    item_window = Window.partitionBy("item")
    gram_window = item_window.orderBy("pos").rowsBetween(0, config.seed_words - 1)
    return (
        occurrences.join(word_counts, "word")
        .withColumn("bits", F.sum(log2(total_words / col("count"))).over(gram_window))
        .where("gram IS NOT NULL")
        .withColumn(
            "place", row_number().over(item_window.orderBy(desc("bits"), "pos"))
        )
        .where(
            (col("bits") >= math.log2(total_words / config.chance_rate))
            | (col("place") <= SEEDS_PER_ITEM)
        )
        .select("item", "gram")
        .distinct()
    )


def _find_candidate_passages(
    docs: DataFrame, seeds: DataFrame, seed_words: int, context_chars: int
) -> DataFrame:
    """Return ``doc``, ``start``, ``passage`` and ``hits`` for each passage that may contain a match."""
    bloom_broadcast = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(seeds)
    )
    passages_col = apply_text_udf(
        lambda batch: _extract_passages(
            batch, bloom_broadcast.value, seed_words, context_chars
        ),
        _PASSAGES_SCHEMA,
        col("text"),
    )
    doc_passages = docs.select(
        document_key().alias("doc"), passages_col.alias("passages")
    )
    return materialize(doc_passages.select("doc", inline("passages")).distinct())


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter: a seed's high bits select a cell, its low bits four bits in it."""
    cell_bits = min((4 * seeds.count() + 1).bit_length(), MAX_CELL_BITS)
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(gram, {shift}) & 63))"
            for shift in _BLOOM_PROBE_SHIFTS
        )
    )
    cell_index = shiftrightunsigned("gram", 64 - cell_bits)
    cell_indices, masks = seeds.groupBy(cell_index).agg(bit_or(mask)).toArrow().columns
    bloom_filter = np.zeros(1 << cell_bits, np.uint64)
    bloom_filter[cell_indices.to_numpy()] = masks.to_numpy().view(np.uint64)
    return bloom_filter


def _probe_bloom_filter(grams: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the ``grams`` that pass the Bloom filter."""
    cells = bloom_filter[grams >> np.uint64(65 - len(bloom_filter).bit_length())]
    hit_indices = np.flatnonzero(cells)
    for shift in _BLOOM_PROBE_SHIFTS:
        bit_positions = grams[hit_indices] >> np.uint64(shift) & np.uint64(63)
        hit_indices = hit_indices[
            cells[hit_indices] >> bit_positions & np.uint64(1) == 1
        ]
    return hit_indices


def _extract_passages(
    texts: Texts, bloom_filter: np.ndarray, seed_words: int, context_chars: int
) -> pa.Array:
    """Extract each text's clusters of hits with ``context_chars`` characters on both sides."""
    words = texts.lower().alphanumeric_words()
    gram_starts, grams = hash_word_ngrams(words, seed_words)
    hit_indices = _probe_bloom_filter(grams, bloom_filter)
    grams = grams[hit_indices].view(np.int64)
    text_indices = words.owners[gram_starts[hit_indices]]
    char_offsets = words.texts.characters_before(words.starts[gram_starts[hit_indices]])
    is_cluster_start = (np.diff(text_indices, prepend=-1) != 0) | (
        np.diff(char_offsets, prepend=0) > 2 * context_chars
    )

    passages: list[list[tuple]] = [[] for _ in range(len(texts))]
    for first, end in pairwise([*np.flatnonzero(is_cluster_start), len(hit_indices)]):
        if end - first >= MIN_HITS:
            text_passages = passages[text_indices[first]]
            if not text_passages:
                text = texts.strings[text_indices[first]].as_py()
            start = max(int(char_offsets[first]) - context_chars, 0)
            passage_hits = zip(
                grams[first:end], char_offsets[first:end] - start, strict=True
            )
            text_passages.append(
                (
                    start,
                    text[start : int(char_offsets[end - 1]) + context_chars],
                    list(passage_hits),
                )
            )
    return pa.array(passages, pa.list_(_PASSAGE_TYPE))


def _align_pairs(pairs: pa.StructArray) -> pa.Array:
    """Return the score and character span of each item's best alignment within its window."""
    items, windows = (
        Texts(column).lower().alphanumeric_words() for column in pairs.flatten()
    )
    item_words, window_words = (
        np.split(words.hashes(), words.offsets[1:-1]) for words in (items, windows)
    )
    scores, first_word_indices, ends = np.int32(
        list(map(smith_waterman, item_words, window_words))
    ).T
    starts = windows.starts.take(windows.offsets[:-1] + first_word_indices, mode="clip")
    ends = windows.ends.take(windows.offsets[:-1] + ends - 1, mode="clip")
    to_char_offsets = windows.texts.characters_before
    return as_struct(
        score=scores, start=to_char_offsets(starts), end=to_char_offsets(ends)
    )
