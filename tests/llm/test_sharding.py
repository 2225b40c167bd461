"""Tests that shard assignment is balanced, stable under resharding, and requires no shuffle."""

from collections import Counter
from itertools import cycle, islice
from unittest.mock import Mock

import pytest
import xxhash

from orderstrata.llm import queries
from orderstrata.llm.sharding import (
    build_slot_table,
    preferred_slots,
    with_shards,
    write_shards,
)
from tests.llm.builders import collect_by_id, documents, read_column_by_key


def test_slots_are_assigned_round_robin_in_preference_order():
    expected = {}
    for shard in islice(cycle(range(7)), 101):
        preferences = list(preferred_slots(shard, 101))
        assert sorted(preferences) == list(range(101))
        expected[next(slot for slot in preferences if slot not in expected)] = shard
    assert build_slot_table(7, 101) == [expected[slot] for slot in range(101)]


def test_slot_counts_are_proportional_to_shard_weights():
    assert set(Counter(build_slot_table(256)).values()) == {256, 257}
    assert Counter(build_slot_table({3: 1, 8: 3}, 401)) == {3: 100, 8: 301}


def test_removing_shard_reassigns_few_other_slots():
    before = build_slot_table(50)
    after = build_slot_table({shard: 1 for shard in range(50) if shard != 20})
    n_reassigned = sum(
        old not in (20, new) for old, new in zip(before, after, strict=True)
    )
    assert n_reassigned < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "slots"),
    [(4, 100), (4, 1), (0, 7), (8, 7), ({0: 0.0}, 7), (4, 2**31 - 1)],
)
def test_build_slot_table_rejects_invalid_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_slot_table(shards, slots)


def test_write_shards_preserves_all_rows(spark, tmp_path):
    docs = documents(
        spark, ["text", None] * 100, doc_id=[None, None, 7, 7, *range(196)]
    )
    sharded_df = with_shards(docs, 4, slots=401)
    output_dir = str(tmp_path / "shards")
    manifest = write_shards(sharded_df, output_dir).collect()
    assert {row.shard: row.n_documents for row in manifest} == Counter(
        row.shard for row in sharded_df.collect()
    )
    assert Counter(spark.read.parquet(output_dir).collect()) == Counter(
        sharded_df.collect()
    )


def test_document_shards_query_writes_full_documents_to_assigned_shards(spark, corpus):
    sharded_df = queries.document_shards(spark, corpus)
    (output_dir,) = {path.partition("/shard=")[0] for path in sharded_df.inputFiles()}
    written_df = spark.read.parquet(output_dir)
    docs = queries.read_table(spark, corpus, "documents")
    assert collect_by_id(written_df) == collect_by_id(with_shards(docs, 256))


def test_document_shards_query_uses_broadcast_lookup_without_shuffle(
    spark, corpus, monkeypatch
):
    def hash_to_slot(doc_id):
        digest = xxhash.xxh64(str(doc_id), seed=42).digest()
        return int.from_bytes(digest, signed=True) % 65_537

    write_spy = Mock(wraps=write_shards)
    monkeypatch.setattr("orderstrata.llm.sharding.write_shards", write_spy)
    slot_table = build_slot_table(256)
    sharded_df = queries.document_shards(spark, corpus)
    doc_ids = read_column_by_key(corpus, "documents", "doc_id")
    assert collect_by_id(sharded_df) == {
        doc_id: (doc_id, hash_to_slot(doc_id), slot_table[hash_to_slot(doc_id)])
        for doc_id in doc_ids
    }
    plan = write_spy.call_args.args[0]._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
