"""Tests for the physical plan properties needed to run at scale."""

import re

import pytest

from orderstrata.operators.changes import plan_merge_actions
from orderstrata.operators.suspects import find_amount_outliers
from orderstrata.plans import nightly
from orderstrata.queries import discover_queries
from orderstrata.queries.snapshot import Snapshot
from tests.builders import make_dataframe, order, write_snapshot

QUERIES = discover_queries()
REPORTS = [
    name
    for name, query in QUERIES.items()
    if query.__module__.rpartition(".")[2] in ("sales", "customers", "quality")
]


@pytest.fixture
def plan_of(capsys, with_settings):
    """Return a function that captures a physical plan with auto-broadcast off, as on large data."""
    with_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.01")


def test_silver_avoids_shuffle_and_pushes_down_filters(spark, data_dir, plan_of):
    plan = plan_of(Snapshot(spark, data_dir).silver)
    assert "Exchange" not in plan
    assert "GreaterThan(amount,0.00)" in plan and "IsNotNull(status)" in plan


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("monthly_sales", {"order_id", "order_date", "amount", "status"}),
        (
            "customer_metrics",
            {"order_id", "customer_id", "order_date", "amount", "status"},
        ),
        ("status_mix_by_month", {"order_date", "amount", "status"}),
        ("approx_amount_quantiles", {"order_date", "amount", "status"}),
        ("approx_heavy_customers", {"customer_id"}),
    ],
)
def test_aggregation_shuffles_once_and_prunes_columns(
    spark, data_dir, plan_of, name, columns
):
    plan = plan_of(QUERIES[name](spark, data_dir))
    assert plan.count("Exchange") == 1 and "partial_" in plan
    assert set(re.findall(r"(\w+):", plan.partition("ReadSchema: ")[2])) == columns


def test_outlier_detection_scans_twice_and_shuffles_only_candidates(
    spark, data_dir, plan_of
):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    silver = Snapshot(spark, data_dir).silver
    outliers = find_amount_outliers(silver.mapInArrow(count_rows, silver.schema))
    assert re.search(
        "(?s)Exchange hash.*BroadcastHashJoin [^\n]* LeftSemi", plan_of(outliers)
    )
    assert outliers.collect() and rows_scanned.value == 2 * silver.count()


def test_nightly_report_scans_each_layer_once(dev, plan_of):
    assert plan_of(nightly.summarise_layers(dev)).count("FileScan") == 3


@pytest.mark.parametrize("name", ["suspected_double_orders", "customer_order_sequence"])
def test_order_level_report_shuffles_once_without_hot_keys(
    spark, tmp_path, plan_of, name
):
    data_dir = write_snapshot(tmp_path, orders_raw=[order(n, n) for n in range(9)])
    assert plan_of(QUERIES[name](spark, data_dir)).count("Exchange") == 1


def test_diff_scans_each_extract_once_without_joins(spark, data_dir, plan_of):
    plan = plan_of(QUERIES["extract_diff"](spark, data_dir))
    assert plan.count("FileScan") == 2 and "Join" not in plan


def test_small_change_log_filters_bronze_before_aggregation(
    spark, data_dir, plan_of, with_settings
):
    snapshot = Snapshot(spark, data_dir)
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    plan = plan_of(plan_merge_actions(snapshot.extract, snapshot.changes))
    assert re.search(
        "partial_collect_set.*BroadcastHashJoin [^\n]* LeftSemi", plan, re.DOTALL
    )


def test_quality_report_scans_each_table_once(spark, data_dir, plan_of):
    assert plan_of(QUERIES["quality_report"](spark, data_dir)).count("FileScan") == 2


def test_top_customers_applies_group_limit_before_shuffle(spark, data_dir, plan_of):
    plan = plan_of(QUERIES["top_customers_by_month"](spark, data_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_json_line_is_parsed_once(spark, data_dir, plan_of):
    assert (
        plan_of(QUERIES["json_schema_drift"](spark, data_dir)).count("from_json") == 1
    )


def test_reading_selected_months_prunes_partitions(spark, monthly_dev, plan_of):
    monthly_dev.bronze.replace(
        make_dataframe(spark, [order(1, day="2025-01-01"), order(2)])
    )
    assert re.search(
        r"PartitionFilters: \[.*202501", plan_of(monthly_dev.bronze.read([202501]))
    )


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_and_python_udfs(spark, data_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, data_dir))
    assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas", plan)
