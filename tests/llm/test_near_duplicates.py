"""Tests that near-duplicate groups match a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderstrata.llm import components, minhash, queries
from orderstrata.llm.minhash import CirculantMinHash
from orderstrata.llm.near_duplicates import Similarity, with_near_duplicates
from orderstrata.llm.texts import Texts
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    make_random_text,
    read_column_by_key,
)

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "kept"]


def test_signature_uses_circular_shifts_of_one_permutation():
    hasher = CirculantMinHash(bands=4, rows=3, universe=101)
    initial_permutation, shifted_ranks = hasher.permutations
    ranks = shifted_ranks[:, 0]
    shingles = np.uint64([3, 50, 100])
    assert sorted(initial_permutation) == sorted(ranks) == list(range(101))
    expected = [
        np.roll(ranks, -shift)[initial_permutation[shingles]].min()
        for shift in range(12)
    ]
    assert hasher.signature(shingles).tolist() == expected


def test_signatures_estimate_jaccard_similarity():
    hasher = CirculantMinHash(bands=200, rows=5)
    shingles = np.random.default_rng(1).integers(0, 2**63, 4_000).astype(np.uint64)
    similarity = np.mean(
        hasher.signature(shingles[:3_000]) == hasher.signature(shingles[1_000:])
    )
    assert similarity == pytest.approx(0.5, abs=0.05)


@settings(deadline=None)
@given(st.lists(st.text("abA ", max_size=600), min_size=2, max_size=2))
def test_bitmap_hamming_distance_never_exceeds_symmetric_difference(texts):
    left_shingles, right_shingles = (brute_force.shingles(text, 2) for text in texts)
    sizes, bitmaps = minhash.parity_bitmaps(Texts.of(texts), 2).flatten()
    min_length = min(map(len, bitmaps.to_pylist()))
    differing_bits = np.bitwise_xor(
        *(minhash.fold(bitmap, min_length) for bitmap in bitmaps.to_pylist())
    )
    assert sizes.to_pylist() == [len(left_shingles), len(right_shingles)]
    assert np.bitwise_count(differing_bits).sum() <= len(left_shingles ^ right_shingles)


def test_connected_components_handles_long_path_star_and_loops(spark, with_settings):
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    path = random.Random(0).sample(range(-150, 150), 300)
    edges = [
        *zip(path, path[1:], strict=False),
        *((9_999, leaf) for leaf in range(500, 900)),
    ]
    edges += [(2_000, 2_000), (3_000, 3_001), (3_001, 3_000)]
    components_df = components.connected_components(
        spark.createDataFrame(edges).repartition(8)
    )
    roots = brute_force.roots({node for edge in edges for node in edge}, edges)
    assert_same_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_large_partition_is_contracted_in_batches(monkeypatch):
    monkeypatch.setattr(components, "EDGES_AT_ONCE", 3)
    edges = pa.table({"node": [5, 6, 6, 6, 7, 8], "root": [1, 4, 3, 2, 0, 7]})
    batches = [
        batch.to_pydict()
        for batch in components._contract_partition(edges.to_batches(3))
    ]
    assert batches[0] == {"node": [4, 5, 6], "root": [3, 1, 3]}
    assert batches[1] == {"node": [6, 7, 8], "root": [2, 0, 0]}


def test_similarity_threshold_transitive_matches_and_edge_cases(spark):
    words = make_random_text(0, 200).split()
    # The first text shares exactly 80% of its 100 shingles with the second and 79% with the third.
    texts = [" ".join(words[:104]), " ".join(words[:84]), " ".join(words[25:104])]
    chain_words = make_random_text(1, 200).split()
    texts += [
        " ".join(chain_words[offset : offset + 100]) for offset in range(90, -1, -10)
    ]
    texts += [
        "Two Words",
        "two\nWORDS ",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
        "a a a a",
    ]
    texts += EDGE_CASE_TEXTS * 2
    expected = brute_force.near_duplicate_rows(dict(enumerate(texts)), 5)
    assert [row[2] for row in expected[:13]] == [0, 0, 2, *[3] * 10]
    assert_same_rows(
        with_near_duplicates(documents(spark, texts)).select(RESULT_COLUMNS), expected
    )


def test_finds_all_matches_in_skewed_lsh_buckets(spark):
    rng = random.Random(0)
    passage = make_random_text(0, 120)
    texts = [passage] * 100
    for seed in range(1, 300):
        texts.append(
            replace_words(
                rng.choice(texts[-150:]), rng.sample(range(120), seed % 5), seed
            )
        )
    texts += [
        f"{passage} {make_random_text(seed, 14 + seed % 25)}"
        for seed in range(1_000, 1_100)
    ]
    rng.shuffle(texts)
    expected = brute_force.near_duplicate_rows(dict(enumerate(texts)), 5)
    assert 50 < sum(is_kept for *_, is_kept in expected) < 300
    groups_df = with_near_duplicates(documents(spark, texts), Similarity(block_size=6))
    assert_same_rows(groups_df.select(RESULT_COLUMNS), expected)


def test_duplicate_rows_do_not_mask_other_matches(spark):
    base_text = make_random_text(0, 104)
    texts = [
        base_text,
        *[f"{base_text} {make_random_text(1, 10)}"] * 5,
        f"{make_random_text(2, 20)} {base_text}",
    ]
    groups_df = with_near_duplicates(
        documents(spark, texts, doc_id=[0, 1, 1, 1, 1, 1, 2])
    )
    assert [row.component_id for row in groups_df.collect()] == [0] * 7


def test_rejects_config_with_low_lsh_recall():
    with pytest.raises(ValueError, match="more bands"):
        Similarity(min_percent=50)
    assert Similarity(min_percent=50, hashing=CirculantMinHash(bands=64, rows=2))


def test_near_duplicate_groups_query_matches_brute_force(spark, corpus):
    expected = brute_force.near_duplicate_rows(
        read_column_by_key(corpus, "documents", "text"), 4
    )
    assert_same_rows(queries.near_duplicate_groups(spark, corpus), expected)
