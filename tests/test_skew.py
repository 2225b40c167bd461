"""Skew-resistant joins and windows match the standard operators and balance rows across tasks."""

import math
import statistics
import time
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lag,
    last,
    lit,
    nullif,
    spark_partition_id,
    timestamp_micros,
    when,
    xxhash64,
)

from orderstrata.operators import percentiles, presence, skew
from tests.comparison import assert_same_rows

ROWS = 30_000


@pytest.fixture
def rows(spark):
    """Return skewed rows: a third have key 0, a third have a null key, and all tie on ``time``."""
    row_id = col("id")
    return spark.range(ROWS, numPartitions=16).select(
        when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id % 1000).alias("key"),
        timestamp_micros(lit(1_750_000_000_123_456)).alias("time"),
        xxhash64("id").alias("id"),
        when(row_id % 2000 < 3, row_id % 97).alias("rare"),
    )


@pytest.fixture
def fixed_shuffles(with_settings):
    """Disable broadcast joins and partition coalescing, which would not apply to large data."""
    with_settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
        }
    )


def max_rows_per_task(df):
    tagged_rows = df.withColumn("task", spark_partition_id()).collect()
    return max(Counter(row.task for row in tagged_rows).values())


@pytest.mark.parametrize("keys", [["key"], [], ["id"]])
def test_sliced_window_matches_standard_window(rows, keys):
    actual_df = skew.SlicedWindow(rows, keys, ["time", "id"]).scan(
        rows,
        count=skew.sum_before(lit(1)),
        total=skew.sum_before("rare"),
        overall=skew.sum_overall("rare"),
        greatest=skew.max_before("rare"),
        latest=skew.last_before("rare"),
        previous=skew.last_before("id"),
    )
    ordered_window = Window.partitionBy(*keys).orderBy("time", "id")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = rows.select(
        "*",
        F.sum(lit(1)).over(preceding_window),
        F.sum("rare").over(preceding_window),
        F.sum("rare").over(Window.partitionBy(*keys)),
        F.max("rare").over(preceding_window),
        last("rare", ignorenulls=True).over(preceding_window),
        lag("id").over(ordered_window),
    )
    assert_same_rows(actual_df, expected_df)


def test_biased_sample_does_not_change_result(rows):
    window = skew.SlicedWindow(rows.where(col("id") > 2**62), ["key"], ["id"])
    lag_col = lag("id").over(Window.partitionBy("key").orderBy("id"))
    assert_same_rows(
        window.scan(rows, previous=skew.last_before("id")), rows.select("*", lag_col)
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_window_distributes_hot_key(rows, fixed_shuffles, keys):
    window = skew.SlicedWindow(rows, keys, ["time", "id"])
    assert (
        max_rows_per_task(window.scan(rows, previous=skew.last_before("id"))) < ROWS / 8
    )


def test_query_planning_scales_to_thousands_of_slices(spark, with_settings):
    df = spark.range(skew.MAX_SLICES * skew.SAMPLES_PER_SLICE)
    with_settings({"spark.sql.shuffle.partitions": "4000"})
    ranked_df = skew.SlicedWindow(df, [], ["id"]).scan(df, rank=skew.sum_before(lit(1)))
    start = time.monotonic()
    assert ranked_df.where("id <> coalesce(rank, 0)").isEmpty()
    assert time.monotonic() - start < 60


def test_second_scan_reuses_first_pass_slices(rows):
    window = skew.SlicedWindow(rows, ["key"], ["id"])
    first_df = window.first_pass(
        window.gather(rows).distinct(), previous=skew.last_before("rare")
    )
    second_df = window.scan(
        first_df.where("id % 2 = 0"), total=skew.sum_before("previous")
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = rows.withColumn(
        "previous", last("rare", ignorenulls=True).over(preceding_window)
    )
    expected_df = expected_df.where("id % 2 = 0").select(
        "*", F.sum("previous").over(preceding_window)
    )
    assert_same_rows(second_df, expected_df)


def sums_around(by_step):
    preceding_window = by_step.rangeBetween(Window.unboundedPreceding, -1)
    full_window = by_step.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        "before": F.sum("weight").over(preceding_window),
        "so_far": F.sum("weight").over(by_step),
        "overall": F.sum("weight").over(full_window),
        "last_step": F.max("step").over(preceding_window),
    }


@pytest.mark.parametrize("keys", [["key"], ["id"]])
def test_window_sums_match_standard_window(rows, keys):
    df = rows.withColumn("step", nullif(col("id") % 9, lit(5)))
    expected_cols = sums_around(Window.partitionBy(*keys).orderBy("step"))
    assert_same_rows(
        skew.with_window_sums(df, keys, "step", {"weight": col("rare")}, sums_around),
        df.withColumn("weight", col("rare")).withColumns(expected_cols).drop("weight"),
    )


def test_window_sums_distribute_hot_key_with_single_step(rows, fixed_shuffles):
    df = rows.select("key", lit(1).alias("step"))
    sums_df = skew.with_window_sums(
        df, ["key"], "step", {"weight": lit(1)}, sums_around
    )
    assert max_rows_per_task(sums_df) < ROWS / 6


def test_split_by_hot_keys_preserves_all_rows(rows, fixed_shuffles):
    non_hot_df, hot_df = skew.split_by_hot_keys(rows, ["key"])
    assert_same_rows(non_hot_df.union(hot_df), rows)
    assert {row.key for row in hot_df.collect()} == {0, None}
    assert max_rows_per_task(non_hot_df) < ROWS / 16


@pytest.mark.parametrize("value", ["id", "rare"])
def test_medians_from_counts_returns_lower_median_per_key(rows, fixed_shuffles, value):
    df = rows.select("key", value)
    values_by_key = defaultdict(list)
    for key, number in df.dropna(subset=value).collect():
        values_by_key[key].append(number)
    expected = {
        key: (len(values), statistics.median_low(values))
        for key, values in values_by_key.items()
    }
    counts_df = (
        df.dropna(subset=value).groupBy("key", value).agg(F.count("*").alias("copies"))
    )
    actual_df = percentiles.medians_from_counts(counts_df, ["key"], value)
    assert_same_rows(actual_df, [(key, *expected[key]) for key in values_by_key])
    assert max_rows_per_task(actual_df) < ROWS / 8


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_null_safe_join(
    spark, rows, with_settings, how, broadcast_limit
):
    with_settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    # The join key is a 32-bit integer in the lookup table but a 64-bit integer on the left side.
    lookup_df = spark.sql("VALUES (0, 'a'), (null, 'b'), (4, 'c'), (-1, 'd')").toDF(
        "key", "value"
    )
    assert_same_rows(
        skew.salted_join(rows, lookup_df, ["key"], how),
        rows.join(lookup_df, rows.key.eqNullSafe(lookup_df.key), how).drop(
            lookup_df.key
        ),
    )


def test_salted_join_distributes_exact_duplicates(rows, fixed_shuffles):
    df = rows.select("key")
    assert (
        max_rows_per_task(skew.salted_join(df, df.groupBy("key").count(), ["key"]))
        < ROWS / 6
    )


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.dictionaries(st.none() | st.integers(-9, 9), st.integers(1, 90), min_size=1))
def test_exact_percentiles_use_nearest_rank(spark, value_counts):
    values = [value for value, count in value_counts.items() for _ in range(count)]
    df = spark.range(1).select(
        lit("k").alias("key"), explode(lit([0, *values])).alias("v")
    )
    sorted_values = sorted(value for value in [0, *values] if value is not None)
    expected = [
        sorted_values[math.ceil(len(sorted_values) * percent / 100) - 1]
        for percent in (1, 50, 99, 100)
    ]
    actual_df = percentiles.exact_percentiles(df, ["key"], "v", (1, 50, 99, 100))
    assert_same_rows(actual_df, [("k", len(sorted_values), *expected)])


@pytest.mark.parametrize("cells", [1, presence.CELLS])
def test_bloom_filter_negatives_bypass_join(spark, with_settings, monkeypatch, cells):
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(presence, "CELLS", cells)
    df = spark.range(-500, 500)
    excluded_df = spark.range(-100, 100, 10)
    candidates_df, _ = presence.split_by_bloom_filter(df, excluded_df, "id")
    assert 20 <= candidates_df.count() <= (20 if cells > 1 else 400)
    assert_same_rows(skew.anti_join(df, excluded_df, "id"), df.exceptAll(excluded_df))
