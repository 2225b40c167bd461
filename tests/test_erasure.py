"""Tests that erasure removes inactive customer IDs from all files and preserves other data."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from orderstrata.plans import erasure, layers
from orderstrata.queries.snapshot import create_temporary_environment
from tests.builders import RUN_TIME, make_dataframe, order
from tests.comparison import assert_same_rows

ERASED_ORDERS = [
    order(1, 1, "2024-06-30"),
    order(1, 1, "2024-06-30"),
    order(2, 1, None),
]
RETAINED_ORDERS = [
    order(3, 2, "2024-07-01"),  # Exactly on the 365-day retention boundary
    order(4, 3, "2024-06-01"),
    order(
        5, 3, "2025-06-01", amount="-1.00"
    ),  # Not a sale, but still counts as activity
    order(6, 4, None),
    order(7, None, "2020-01-01"),
]


def read_customer_ids_from_files(environment):
    files = Path(urlparse(environment.folder).path).rglob("part-*")
    rows = (row for file in files for row in pq.ParquetFile(file).read().to_pylist())
    return {row.get("customer_id") for row in rows}


def loaded(spark, by_month):
    environment = create_temporary_environment(spark, by_month)
    layers.overwrite_all_layers(
        environment, make_dataframe(spark, ERASED_ORDERS + RETAINED_ORDERS), RUN_TIME
    )
    layers.build_customer_metrics(environment)
    return environment


def assert_erased(environment):
    expected_df = make_dataframe(
        environment.spark,
        [row | {"customer_id": None} for row in ERASED_ORDERS] + RETAINED_ORDERS,
    )
    assert_same_rows(environment.bronze.read(), expected_df)
    silver_df = environment.silver.read().select(*expected_df.columns)
    assert_same_rows(silver_df, expected_df.where("amount > 0"))
    metrics_df = layers.customer_metrics_table(environment).read()
    order_counts_df = metrics_df.select("customer_id", "total_orders")
    assert_same_rows(order_counts_df, [(None, 4), (2, 1), (3, 1), (4, 1)])
    assert read_customer_ids_from_files(environment) == {None, 2, 3, 4}


@pytest.mark.parametrize("by_month", [False, True])
def test_erasure_affects_only_customers_past_retention_and_is_idempotent(
    spark, by_month
):
    environment = loaded(spark, by_month)
    gold_rows = environment.gold.read().collect()
    assert erasure.erase_inactive_customers(environment, RUN_TIME) == (1, 3, [])
    bronze_files = environment.bronze.read().inputFiles()
    assert erasure.erase_inactive_customers(environment, RUN_TIME) == (0, 0, [])
    assert sorted(environment.bronze.read().inputFiles()) == sorted(bronze_files)
    assert_same_rows(environment.gold.read(), gold_rows)
    assert_erased(environment)


def test_retry_completes_erasure_after_failure_at_each_table(spark, outage):
    environment = loaded(spark, by_month=True)
    for table_name, steps in [
        ("orders_curated", 1),
        ("customer_months", 0),
        ("customer_metrics_log", 1),
        ("orders_raw", 1),
    ]:
        with outage(table_name, after_steps=steps):
            erasure.erase_inactive_customers(environment, RUN_TIME)
    erasure.erase_inactive_customers(environment, RUN_TIME)
    assert_erased(environment)


def test_rejects_negative_retention_period(dev):
    with pytest.raises(ValueError, match="negative"):
        erasure.erase_inactive_customers(dev, RUN_TIME, retention_days=-1)
