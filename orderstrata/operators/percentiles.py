"""Exact percentiles per key, computed without sending all values of a hot key to one task.

A percentile is the value at ascending rank ceil(n * percent / 100), without interpolation.
Spark's built-in exact aggregates keep each key's distinct values in the memory of one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from orderstrata.operators.skew import SlicedWindow, sum_before, sum_overall


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    **count_conditions: Column,
) -> DataFrame:
    """Compute ``row_count`` and each ``p<percentile>`` per key, excluding rows with a null value.

    Each of ``count_conditions`` adds a column that counts the rows whose value meets the condition.
    """
    df = df.where(col(value_col).isNotNull())
    value_counts = df.groupBy(*keys, value_col).agg(count("*").alias("copies"))
    return _percentiles_from_counts(
        value_counts, SlicedWindow(df, keys, [value_col]), percentiles, count_conditions
    )


def medians_from_counts(
    value_counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute ``row_count`` and ``median`` per key from the value frequencies in ``copies``."""
    window = SlicedWindow(value_counts, keys, [value_col])
    return _percentiles_from_counts(value_counts, window, [50], {}).withColumnRenamed(
        "p50", "median"
    )


def _percentiles_from_counts(
    value_counts: DataFrame,
    window: SlicedWindow,
    percentiles: Sequence[int],
    count_conditions: dict[str, Column],
) -> DataFrame:
    """Compute percentiles from value frequencies (``copies``) aggregated before the shuffle."""
    (value_col,), frequency = window.order, col("copies")
    ranked = window.scan(
        value_counts, _below=sum_before(frequency), _all=sum_overall(frequency)
    )
    cumulative_count = coalesce("_below", lit(0)) + frequency
    return ranked.groupBy(*window.keys).agg(
        F.sum(frequency).alias("row_count"),
        *(
            F.min(
                when(cumulative_count * 100 >= col("_all") * p, col(value_col))
            ).alias(f"p{p}")
            for p in percentiles
        ),
        *(
            F.sum(when(condition, frequency).otherwise(0)).alias(name)
            for name, condition in count_conditions.items()
        ),
    )
