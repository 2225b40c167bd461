"""Near-duplicate detection with circulant MinHash, LSH banding and exact Jaccard verification.

1. Documents with identical shingle sets are linked to the one with the smallest id, which
   represents them in the remaining steps.
2. Documents whose signatures match in a band are placed in the same bucket.
3. Within buckets, each document is paired with its closest candidates from other groups. Each pair
   is verified against the full shingle sets, and the verified edges merge groups.
4. Step 3 is repeated with a larger search budget until the budget excludes no candidates.

This finds every link between groups without expanding a bucket into all of its pairs. The first
pass connects most of even a very large group with a few edges per document, and later passes only
consider pairs with a document outside the bucket's largest group. Buckets are split into blocks,
and each task compares two blocks, using a bitmap bound that prunes most dissimilar pairs with no
false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    make_valid_utf8,
    max_by,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from orderstrata.llm import minhash
from orderstrata.llm.components import connected_components
from orderstrata.llm.documents import (
    join_document_attributes,
    document_key,
    temp_column_name,
    with_struct_fields,
)
from orderstrata.llm.minhash import CirculantMinHash
from orderstrata.llm.workers import apply_array_udf, map_batches, apply_text_udf
from orderstrata.operators.presence import split_by_bloom_filter
from orderstrata.sources.folders import materialize

# With budget n, each document gets up to n candidates from blocks less than n away from its own.
INITIAL_SEARCH_BUDGET = 2
SEARCH_BUDGET_GROWTH = 16
MAX_MISS_PROBABILITY = 0.001

_CANDIDATE_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "group", "partner", "partner_group")]
    + [("distance", pa.float64())]
)


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and search settings for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``min_percent`` percent. ``block_size`` is the target number of documents
    per block of a bucket and does not affect the results.
    """

    shingle_words: int = 5
    min_percent: int = 80
    hashing: CirculantMinHash = CirculantMinHash()
    block_size: int = 128

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.block_size < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(f"Out of range: {self}")
        if self.hashing.miss_probability(self.min_percent / 100) > MAX_MISS_PROBABILITY:
            raise ValueError(
                f"{self.min_percent}% similarity needs more bands or fewer rows"
            )


def with_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Add the ``n_shingles``, ``component_id`` and ``kept`` columns.

    ``component_id`` is the smallest ``doc_id`` (an integer) in the document's connected component
    of near duplicates, and ``kept`` flags the document with that id. Null texts and texts without
    words have no shingles and match nothing. Rows with the same id belong to the same component,
    and any of their texts can link it to others. Rows with a null id are never compared and are
    kept, with a null ``component_id``.
    """
    return join_document_attributes(
        docs, _assign_duplicate_groups(docs, similarity), document_key()
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the distinct rows that ``with_near_duplicates`` flags as kept, unchanged."""
    kept_col = temp_column_name()
    flags = _assign_duplicate_groups(docs, similarity).select(
        "doc", col("kept").alias(kept_col)
    )
    return (
        join_document_attributes(docs, flags, document_key(), distinct=True)
        .where(col(kept_col))
        .drop(kept_col)
    )


def _assign_duplicate_groups(docs: DataFrame, similarity: Similarity) -> DataFrame:
    texts = docs.select(document_key().alias("doc"), col("doc_id").cast("long"), "text")
    # Each worker generates the permutations from the seed once and caches them on the broadcast.
    hasher_broadcast = docs.sparkSession.sparkContext.broadcast(
        replace(similarity.hashing)
    )
    shingle_words = similarity.shingle_words
    sketch = apply_text_udf(
        lambda block: hasher_broadcast.value.sketch(block, shingle_words),
        "n_shingles long, digest binary, bands array<long>",
        col("text"),
    )
    sketches = materialize(with_struct_fields(texts, sketch).drop("text"))
    valid_sketches = sketches.where((col("n_shingles") > 0) & col("doc_id").isNotNull())
    representatives = materialize(
        valid_sketches.groupBy("digest").agg(
            F.min("doc_id").alias("original"), F.first("bands").alias("bands")
        )
    )
    exact_edges = valid_sketches.join(representatives, "digest").select(
        "doc_id", "original"
    )
    components = _cluster_candidates(
        _find_candidate_docs(texts, representatives, shingle_words),
        exact_edges.where("doc_id != original"),
        similarity,
    )
    return (
        sketches.select("doc", "doc_id", "n_shingles")
        .distinct()
        .join(components, col("doc_id") == col("node"), "left")
        .select(
            "doc",
            "n_shingles",
            coalesce("root", "doc_id").alias("component_id"),
            col("root").isNull().alias("kept"),
        )
    )


def _find_candidate_docs(
    texts: DataFrame, representatives: DataFrame, shingle_words: int
) -> DataFrame:
    """Return documents that share an LSH band with another, with their buckets, text and bitmap."""
    band_keys = representatives.select(
        "original", "digest", explode("bands").alias("band")
    )
    # Derive the bucket id from its members, so that the many bands shared by two near duplicates
    # collapse into one bucket.
    shared_bands = materialize(
        band_keys.groupBy("band")
        .agg(bit_xor(xxhash64("digest")).alias("bucket"), count("*").alias("members"))
        .where("members > 1")
    )
    buckets = materialize(
        band_keys.join(shared_bands, "band")
        .groupBy(col("original").alias("doc_id"))
        .agg(collect_set("bucket").alias("buckets"))
    )
    bitmap = apply_text_udf(
        partial(minhash.parity_bitmaps, shingle_words=shingle_words),
        "size long, bitmap binary",
        col("text"),
    )
    candidate_texts, _ = split_by_bloom_filter(
        texts.select("doc_id", "text"), buckets, "doc_id"
    )
    # Deduplicate so that repeated rows do not exhaust their neighbors' search budgets.
    return materialize(
        with_struct_fields(candidate_texts.distinct().join(buckets, "doc_id"), bitmap)
    )


def _cluster_candidates(
    candidate_docs: DataFrame, exact_edges: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the connected components of ``exact_edges`` and all verified candidate pairs."""
    components = exact_edges.toDF("node", "root").limit(0)
    budget = INITIAL_SEARCH_BUDGET
    while True:
        members = candidate_docs.join(
            components, col("doc_id") == col("node"), "left"
        ).select(
            "doc_id",
            coalesce("root", "doc_id").alias("group"),
            "size",
            "bitmap",
            explode("buckets").alias("bucket"),
        )
        layouts = materialize(_plan_bucket_blocks(members, similarity.block_size))
        candidate_pairs = _generate_candidate_pairs(
            _build_tiles(members, layouts, budget), budget, similarity
        )
        verified = materialize(
            _verify_candidate_pairs(candidate_pairs, candidate_docs, similarity)
        )
        edges = verified.where("similar").select("group", "partner_group")
        if budget == INITIAL_SEARCH_BUDGET:
            components = connected_components(edges.union(exact_edges))
        elif edges.count():
            components = connected_components(edges.union(components))
        all_blocks_compared = layouts.where(col("blocks") > budget).count() == 0
        if all_blocks_compared and verified.where(col("choice") == budget).count() == 0:
            return components
        budget *= SEARCH_BUDGET_GROWTH


def _plan_bucket_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Compute the block layout of each bucket that still contains multiple groups.

    The largest group is distributed over all ``blocks``, the rest over the first ``mixed_blocks``.
    """
    total_count = F.sum("count")
    minority_count = F.sum("count") - F.max("count")
    return (
        members.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("group", "count").alias("largest"),
            ceil(total_count / block_size).alias("blocks"),
            ceil(minority_count / block_size).alias("mixed_blocks"),
        )
        .where("mixed_blocks > 0")
    )


def _build_tiles(members: DataFrame, layouts: DataFrame, budget: int) -> DataFrame:
    """Return one row of members per comparison tile.

    A tile is a mixed block, either alone or paired with another block less than ``budget`` away.
    """
    block = col("block")
    blocks = col("blocks")
    mixed_blocks = col("mixed_blocks")
    group_blocks = when(col("group") == col("largest"), blocks).otherwise(mixed_blocks)
    first = greatest(block - budget + 1, lit(0))
    last = (
        least(
            block + budget, when(block < mixed_blocks, blocks).otherwise(mixed_blocks)
        )
        - 1
    )
    member = struct("size", "doc_id", "group", "block", "bitmap")
    return (
        members.join(layouts, "bucket")
        .withColumn("block", pmod(xxhash64("doc_id", "bucket"), group_blocks))
        # Repartition to avoid skew: Spark would otherwise keep each bucket in its join task.
        .repartition("bucket", "block")
        .groupBy("bucket", "blocks", "mixed_blocks", "block")
        .agg(collect_list(member).alias("members"))
        .withColumn("other", explode(when(first <= last, sequence(first, last))))
        .groupBy("bucket", least("block", "other"), greatest("block", "other"))
        .agg(sort_array(flatten(collect_list("members"))).alias("members"))
        .select("members")
    )


def _generate_candidate_pairs(
    tiles: DataFrame, budget: int, similarity: Similarity
) -> DataFrame:
    """Return each document's ``budget`` nearest neighbors across tiles, ranked in ``choice``."""
    min_percent = similarity.min_percent

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [
                pair
                for tile in batch["members"]
                for pair in _find_nearest_neighbors(tile.values, budget, min_percent)
            ]
            if pairs:
                yield pa.record_batch(list(zip(*pairs, strict=True)), _CANDIDATE_SCHEMA)

    schema = (
        "doc_id long, group long, partner long, partner_group long, distance double"
    )
    distance_window = Window.partitionBy("doc_id").orderBy("distance", "partner")
    return (
        map_batches(tiles, generate_pairs, schema)
        .distinct()
        .withColumn("choice", row_number().over(distance_window))
        .where(col("choice") <= budget)
    )


def _find_nearest_neighbors(
    tile: pa.StructArray, budget: int, min_percent: int
) -> Iterator[tuple]:
    """Pair each member of a size-sorted tile with up to ``budget`` subsequent candidates."""
    sizes, ids, groups, blocks = (
        tile.field(name).to_numpy() for name in ("size", "doc_id", "group", "block")
    )
    bitmaps = tile.field("bitmap").to_pylist()
    # Pairs within a block are compared only in that block's own tile.
    sides = blocks if blocks.min() < blocks.max() else ids
    ends = np.searchsorted(sizes, sizes * 100 // min_percent, side="right")
    fold_offset = 0
    folded = np.zeros((0, 0), np.uint64)
    for i, end in enumerate(ends.tolist()):
        window = slice(i + 1, end)
        is_eligible = (groups[window] != groups[i]) & (sides[window] != sides[i])
        candidates = i + 1 + np.flatnonzero(is_eligible)
        if not len(candidates):
            continue
        if 8 * folded.shape[1] != (length := len(bitmaps[i])):
            fold_offset = i
            folded = np.stack([minhash.fold(bitmap, length) for bitmap in bitmaps[i:]])
        diff_bits = folded[candidates - fold_offset] ^ folded[i - fold_offset]
        hamming = np.bitwise_count(diff_bits).sum(axis=1, dtype=np.int64)
        size_sum = sizes[i] + sizes[candidates]
        # Sets that differ in d shingles have Jaccard similarity (size_sum - d) / (size_sum + d).
        may_match = 100 * (size_sum - hamming) >= min_percent * (size_sum + hamming)
        candidates = candidates[may_match]
        distances = (hamming / size_sum)[may_match]
        for index in np.argsort(distances, kind="stable")[:budget]:
            neighbor = candidates[index]
            yield ids[i], groups[i], ids[neighbor], groups[neighbor], distances[index]


def _verify_candidate_pairs(
    candidate_pairs: DataFrame, candidate_docs: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each pair's groups and ``choice``, with the exact Jaccard check as ``similar``."""
    shingle_words = similarity.shingle_words
    min_percent = similarity.min_percent

    def verify(pairs: pa.StructArray) -> pa.Array:
        left_texts, right_texts = (
            side.cast(pa.binary()).to_pylist() for side in pairs.flatten()
        )
        is_similar = [
            minhash.are_similar(left, right, shingle_words, min_percent)
            for left, right in zip(left_texts, right_texts, strict=True)
        ]
        return pa.array(is_similar, pa.bool_())

    texts = candidate_docs.where("size > 0").select(
        "doc_id", make_valid_utf8("text").alias("text")
    )
    pairs = candidate_pairs.join(texts, "doc_id").join(
        texts.toDF("partner", "partner_text"), "partner"
    )
    similar = apply_array_udf(verify, "boolean", struct("text", "partner_text"))
    return pairs.select("group", "partner_group", "choice", similar.alias("similar"))
