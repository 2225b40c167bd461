"""Tests that compare sketch estimates and samples with exact counts."""

import math
from collections import defaultdict
from datetime import date

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from orderstrata.operators import curation, sketches
from orderstrata.queries import estimates
from orderstrata.queries.refresh import sample_customers_for_dev
from orderstrata.queries.snapshot import Snapshot
from orderstrata.sources.generator import generate_orders
from tests.builders import RUN_TIME, AdversarialDataGenerator, write_snapshot
from tests.comparison import assert_same_rows


@pytest.fixture(params=["sf0.001", "sf0.1", "hostile"])
def data_dir(request, data_root, tmp_path):
    if request.param == "hostile":
        return AdversarialDataGenerator(seed=3).snapshot(tmp_path)
    return str(data_root / request.param)


def test_distinct_customer_estimates_are_within_five_percent(spark, data_dir):
    customers = defaultdict(list)
    for row in pq.read_table(f"{data_dir}/orders_raw.parquet").to_pylist():
        day = row["order_date"]
        customer = row["customer_id"]
        if (
            None not in (day, customer, row["amount"], row["status"])
            and row["amount"] > 0
        ):
            customers["month", day.replace(day=1)].append(customer)
            customers[
                "quarter", date(day.year, (day.month - 1) // 3 * 3 + 1, 1)
            ].append(customer)
            customers["year", date(day.year, 1, 1)].append(customer)
            customers["total", None].append(customer)
    result = estimates.approx_distinct_customers(spark, data_dir).collect()
    assert (
        len(result) == len(customers)
        and {row[:2] for row in result} == customers.keys()
    )
    for level, period_start, row_count, estimate in result:
        assert row_count == len(customers[level, period_start])
        assert estimate == pytest.approx(
            len(set(customers[level, period_start])), rel=0.05
        )


def test_distinct_customer_estimate_is_zero_for_empty_input(spark, tmp_path):
    result = estimates.approx_distinct_customers(spark, write_snapshot(tmp_path))
    assert_same_rows(result, [("total", None, 0, 0)])


def test_saturated_sketches_stay_bounded_and_ignore_duplicates_and_row_order(spark):
    orders = generate_orders(spark, RUN_TIME, count=600_000, customers=10**9)

    def collect_estimates(df):
        monthly_sketches = sketches.monthly_customer_sketches(df)
        assert monthly_sketches.agg(F.max(length("customers"))).first()[0] < 140_000
        return (
            sketches.estimate_distinct_customers_by_period(monthly_sketches)
            .drop("row_count")
            .collect()
        )

    baseline = collect_estimates(orders.coalesce(1))
    assert_same_rows(baseline, collect_estimates(orders.union(orders).repartition(5)))
    assert max(row.approx_customers for row in baseline) == pytest.approx(
        600_000, rel=0.05
    )


def test_amount_quantiles_are_within_rank_error_bound(spark, data_dir):
    silver = Snapshot(spark, data_dir).silver.select(
        "order_year", "order_month", "amount"
    )
    amounts_by_month = dict(
        list(silver.fillna(0).toPandas().groupby(["order_year", "order_month"]).amount)
    )
    result = estimates.approx_amount_quantiles(spark, data_dir).fillna(0).collect()
    assert len(result) == 5 * len(amounts_by_month)
    for year, month, percentile, row_count, amount in result:
        amounts = amounts_by_month[year, month]
        assert row_count == len(amounts) and (amounts == amount).any()
        assert (amounts < amount).sum() <= (percentile / 100 + 0.001) * row_count + 1
        assert (amounts <= amount).sum() >= (percentile / 100 - 0.001) * row_count - 1


def test_heavy_hitters_include_frequent_and_exclude_infrequent_customers(
    spark, data_dir
):
    counts = pd.read_parquet(
        f"{data_dir}/orders_raw.parquet"
    ).customer_id.value_counts()
    total = counts.sum()
    result = estimates.approx_heavy_customers(spark, data_dir).collect()
    assert set(counts[counts >= 0.002 * total].index) <= {
        row.customer_id for row in result
    }
    for row in result:
        assert counts[row.customer_id] >= 0.001 * total and row.total_rows == total
        assert abs(row.approx_rows - counts[row.customer_id]) <= 0.001 * total


def test_dev_sample_contains_all_rows_for_ten_percent_of_customers(spark, data_dir):
    extract = Snapshot(spark, data_dir).extract
    sample = sample_customers_for_dev(spark, data_dir)
    all_ids = sorted(
        row[0] for row in extract.select("customer_id").dropna().distinct().collect()
    )
    sampled_ids = {row[0] for row in sample.select("customer_id").distinct().collect()}
    assert_same_rows(sample, extract.where(col("customer_id").isin(sampled_ids)))
    midpoint = len(all_ids) // 2
    for ids in (all_ids, all_ids[:midpoint], all_ids[midpoint:]):
        assert (
            abs(len(sampled_ids.intersection(ids)) - len(ids) / 10)
            <= 1.2 * math.sqrt(len(ids)) + 1
        )


def test_customer_sampling_is_deterministic_by_id_and_seed(spark):
    def sample_ids(num_customers, fraction=0.1, seed=42):
        customers = spark.range(num_customers).toDF("customer_id")
        return {
            row[0]
            for row in curation.sample_customers(customers, fraction, seed).collect()
        }

    assert sample_ids(500) == {
        customer for customer in sample_ids(1000) if customer < 500
    }
    assert sample_ids(1000) < sample_ids(1000, fraction=0.2)
    assert sample_ids(1000) != sample_ids(1000, seed=43)
