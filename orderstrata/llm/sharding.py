"""Shard assignment by consistent hashing with a lookup table (Eisenbud et al., "Maglev", 2016).

Each shard has its own permutation of the table's slots, derived only from its id. Shards take turns
claiming their most preferred free slot. Slot counts are therefore balanced to within one slot, and
adding or removing a shard leaves most other documents' assignments unchanged.
"""

import heapq
from collections.abc import Iterator, Mapping
from hashlib import sha256
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, count_distinct, pmod, xxhash64

from orderstrata.llm.documents import temp_column_name

DEFAULT_SLOTS = 65_537
# The table is broadcast, so its size is capped. This is enough slots for ten thousand shards.
MAX_SLOTS = 1_048_573


def build_slot_table(
    shards: int | Mapping[int, float], slots: int = DEFAULT_SLOTS
) -> list[int]:
    """Build the lookup table that maps each slot to a shard.

    ``shards`` is a number of equally weighted shards, or a mapping of shard id to weight. ``slots``
    must be prime, so that any stride visits all slots, and should be at least a hundred times the
    number of shards. Keep it fixed when the shards change.
    """
    weights = (
        dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else dict(shards)
    )
    if not 2 <= slots <= MAX_SLOTS or not all(
        slots % k for k in range(2, isqrt(slots) + 1)
    ):
        raise ValueError(f"The number of slots must be a prime of at most {MAX_SLOTS}")
    if not 0 < len(weights) <= slots or not all(
        weight > 0 for weight in weights.values()
    ):
        raise ValueError(f"There must be 1 to {slots} shards, all of positive weight")

    table: list[int | None] = [None] * slots
    preferences = {shard: preferred_slots(shard, slots) for shard in weights}
    # Weighted round-robin: a shard with twice the weight claims slots twice as often.
    heap = sorted((1 / weight, shard, 1) for shard, weight in weights.items())
    for _ in range(slots):
        _, shard, turn = heap[0]
        table[next(slot for slot in preferences[shard] if table[slot] is None)] = shard
        heapq.heapreplace(heap, ((turn + 1) / weights[shard], shard, turn + 1))
    return table


def preferred_slots(shard: int, slots: int) -> Iterator[int]:
    """Return all slots in the preference order of ``shard``."""
    digest = sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % slots
    stride = int.from_bytes(digest[8:16]) % (slots - 1) + 1
    return ((offset + step * stride) % slots for step in range(slots))


def with_shards(
    docs: DataFrame,
    shards: int | Mapping[int, float],
    slots: int = DEFAULT_SLOTS,
    key: str = "doc_id",
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns, using a broadcast lookup to avoid a shuffle.

    A row's assignment depends only on its ``key``, cast to a string. Rows with equal keys go to the
    same shard, as do all rows with a null key.
    """
    slot_col = temp_column_name()
    shard_col = temp_column_name()
    table = pa.table(
        {
            slot_col: pa.array(range(slots), pa.int32()),
            shard_col: pa.array(build_slot_table(shards, slots), pa.int32()),
        }
    )
    lookup = broadcast(docs.sparkSession.createDataFrame(table))
    return (
        docs.withColumn(
            "slot", pmod(xxhash64(col(key).cast("string")), slots).cast("int")
        )
        .join(lookup, col("slot") == col(slot_col))
        .withColumn("shard", col(shard_col))
        .drop(slot_col, shard_col)
    )


def write_shards(placed: DataFrame, folder: str) -> DataFrame:
    """Write the output of ``with_shards`` to a new ``folder`` as ``shard=N`` Parquet partitions.

    Large shards are written by multiple tasks. Returns ``shard``, ``n_documents`` and ``n_files``,
    computed from the written files; an empty shard has no partition and no row.
    """
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
    written = placed.sparkSession.read.schema(placed.schema).parquet(folder)
    return written.groupBy("shard").agg(
        count("*").alias("n_documents"),
        count_distinct(written.metadataColumn("_metadata")["file_path"]).alias(
            "n_files"
        ),
    )
