"""Deterministic, size-bounded sampling for fitting the small models."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    shiftrightunsigned,
    when,
    xxhash64,
)

from orderstrata.sources.folders import materialize

MAX_STRATA = 256


def stratified_sample(
    df: DataFrame, stratum: Column, key: Column, rows_per_stratum: int
) -> DataFrame:
    """Sample about ``rows_per_stratum`` rows from each stratum, based on a hash of ``key``.

    Smaller strata are kept in full. The added ``ticket`` column is uniform between 0 and 1 in every
    stratum, so the rows with the lowest values form an unbiased subsample.
    """
    counts = df.groupBy(stratum).count().limit(MAX_STRATA + 1).collect()
    if len(counts) > MAX_STRATA:
        raise ValueError(f"There are more than {MAX_STRATA} different labels")
    inverse_fraction = coalesce(
        *(
            when(stratum == value, max(count / rows_per_stratum, 1.0))
            for value, count in counts
        ),
        lit(1.0),
    )
    uniform = shiftrightunsigned(xxhash64(key), 11) / 2**53
    return df.withColumn("ticket", uniform * inverse_fraction).where(col("ticket") < 1)


def collect_sample(
    df: DataFrame, text_col: str, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect the rows with the lowest ``ticket``, up to ``max_rows`` and ``max_bytes`` of text.

    Rows whose ``text_col`` exceeds an eighth of ``max_bytes`` are excluded.
    """
    size = coalesce(octet_length(text_col), lit(0))
    sanitized = df.withColumn(text_col, make_valid_utf8(text_col))
    sample = materialize(
        sanitized.withColumn("size", size).where(col("size") <= max_bytes // 8)
    )
    ranked = (
        sample.select("ticket", "size").orderBy("ticket").limit(max_rows + 1).toArrow()
    )
    cutoff = min(
        np.searchsorted(np.cumsum(ranked["size"].to_numpy()), max_bytes), max_rows
    )
    if cutoff < len(ranked):
        sample = sample.where(col("ticket") < ranked["ticket"][cutoff].as_py())
    return sample.toArrow().sort_by([("ticket", "ascending"), (text_col, "ascending")])
