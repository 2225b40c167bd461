"""Tests that the Bloom filter produces no false negatives."""

from pyspark.sql.functions import lit, nullif

from orderstrata.operators.presence import split_by_bloom_filter


def test_bloom_filter_handles_null_keys_and_column_name_collisions(spark):
    df = spark.range(20).select(nullif("id", lit(0)).alias("key"))
    df = df.withColumns(dict.fromkeys(["_cell", "_bits"], lit("mine")))
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, df.where("key IS NULL OR key = 7"), "key"
    )
    assert {row.key for row in candidates_df.collect()} == {None, 7}
    assert unmatched_df.count() == 18 and unmatched_df.columns == df.columns
