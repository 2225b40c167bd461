"""Bloom filter that excludes rows with no possible match from a shuffle join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# The bitmap has at most this many rows of 64 bits, so it is safe to broadcast.
CELLS = 1 << 20


def split_by_bloom_filter(
    rows: DataFrame, build_side: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may be in ``build_side`` and definite non-matches.

    The keys of ``build_side`` are hashed into a broadcast bitmap, so ``rows`` is not shuffled.
    Beyond about 50 million keys the bitmap saturates, and the false positive rate approaches 100%.
    The join key must have the same type on both sides.
    """
    cell_index = pmod(shiftright(xxhash64(key), 6), CELLS)
    bit_mask = call_function("shiftleft", lit(1).cast("long"), pmod(xxhash64(key), 64))
    bitmap = broadcast(
        build_side.groupBy(cell_index.alias("_cell")).agg(
            bit_or(bit_mask).alias("_bits")
        )
    )
    is_set = (cell_index == bitmap["_cell"]) & (
        bitmap["_bits"].bitwiseAND(bit_mask) != 0
    )
    return rows.join(bitmap, is_set, "semi"), rows.join(bitmap, is_set, "anti")
