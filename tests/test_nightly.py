"""Tests for warehouse bootstrap, environments and the nightly job."""

from dataclasses import replace
from datetime import timedelta
from itertools import product

import pytest
from pyspark.errors import AnalysisException

from orderstrata.plans import bootstrap, drills, layers, nightly
from orderstrata.queries import refresh
from orderstrata.sources.environments import Warehouse
from tests.builders import RUN_TIME, make_dataframe, order, write_snapshot
from tests.comparison import assert_same_rows


@pytest.fixture(params=[False, True], ids=["whole", "by_month"])
def warehouse(spark, request):
    return Warehouse.temporary(spark, by_month=request.param)


def create_silver_name_conflict(environment):
    """Create an unrelated view with the same name as the silver table."""
    environment.create_namespace()
    environment.spark.sql(
        f"CREATE VIEW {environment.silver.full_name} AS SELECT 1 AS other"
    )


def test_bootstrap_is_idempotent_and_preserves_data(spark, warehouse):
    assert [outcome.state for outcome in bootstrap.bootstrap(warehouse)] == [
        "created"
    ] * 12
    warehouse.environment("test").bronze.replace(make_dataframe(spark, [order(1)]))
    assert [outcome.state for outcome in bootstrap.bootstrap(warehouse)] == [
        "existed"
    ] * 12
    assert warehouse.environment("test").bronze.read().count() == 1
    assert warehouse.namespaces().count() == 3


def test_bootstrap_reports_error_and_continues(warehouse):
    create_silver_name_conflict(warehouse.environment("dev"))
    outcomes = bootstrap.bootstrap(warehouse, ["dev", "prod"])
    states = [outcome.state for outcome in outcomes]
    assert states == ["existed", "created", "failed"] + ["created"] * 5
    assert "other" in outcomes[2].error
    assert warehouse.namespaces().count() == 2


def test_full_refresh_aborts_if_bootstrap_fails(spark, warehouse):
    dev = warehouse.environment()
    create_silver_name_conflict(dev)
    with pytest.raises(bootstrap.BootstrapError, match="orders_curated"):
        nightly.full_refresh(dev, make_dataframe(spark, [order(1)]), RUN_TIME)
    assert dev.bronze.read().isEmpty()


def test_unknown_environment_falls_back_to_dev_with_warning(warehouse, caplog):
    assert warehouse.environment("prod").name == "prod" and not caplog.text
    assert warehouse.environment("PROD") == warehouse.environment()
    assert "'PROD'" in caplog.text


def test_each_environment_is_stored_under_its_own_root(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's 100% odd"), prefix="own_root")
    for _ in range(2):
        nightly.full_refresh(
            warehouse.environment("prod"), make_dataframe(spark, [order(1)])
        )
    assert [folder.name for folder in (tmp_path / "it's 100% odd").iterdir()] == [
        "prod"
    ]
    assert spark.table("own_root_prod.orders_agg").count() == 1


def test_full_refresh_reports_failed_check_and_is_idempotent(spark, warehouse, caplog):
    dev = warehouse.environment()
    extract = make_dataframe(
        spark, [order(1), order(2, status="returned"), order(3, amount="-1")]
    )
    report = nightly.full_refresh(dev, extract, RUN_TIME).collect()
    rows_by_layer = [table.read().collect() for table in dev.layers]
    assert [row.name for row in report if row.result == "FAIL"] == [
        "Valid order status"
    ]
    assert "Found 1 invalid statuses" in caplog.text
    assert list(map(len, rows_by_layer)) == [3, 2, 2]

    assert_same_rows(nightly.full_refresh(dev, extract, RUN_TIME), report)
    for table, rows in zip(dev.layers, rows_by_layer, strict=True):
        assert_same_rows(table.read(), rows)


def test_quality_checks_read_stored_tables(spark, dev):
    layers.overwrite_all_layers(
        dev, make_dataframe(spark, [order(1), order(2, status="pending")]), RUN_TIME
    )
    dev.gold.replace(dev.gold.read().where("status = 'pending'"))
    failed_checks = nightly.write_refresh_report(dev).where("result = 'FAIL'")
    assert [row.details for row in failed_checks.collect()] == [
        "Source: 200.00, Aggregated: 100.00"
    ]


def test_restart_leaves_no_partial_writes_or_duplicates(spark, warehouse):
    dev = warehouse.environment()
    nightly.full_refresh(dev, make_dataframe(spark, [order(1)]), RUN_TIME)
    result = drills.simulate_restart(
        dev, make_dataframe(spark, [order(1), order(2)]), RUN_TIME
    )
    assert_same_rows(
        result["phase", "order_count"], [("after_failure", 1), ("after_restart", 2)]
    )
    assert [table.read().count() for table in dev.layers] == [2, 2, 1]


def test_sql_parameters_prevent_injection(spark, dev):
    dev.bronze.replace(make_dataframe(spark, [order(1)]))
    statement = "SELECT * FROM IDENTIFIER(:bronze) WHERE status = :status"
    assert layers.run_sql(dev, statement, status="completed").count() == 1
    # Both SQL injection payloads are synthetic test inputs.
    assert layers.run_sql(dev, statement, status="' OR 1 = 1 --").isEmpty()
    with pytest.raises(AnalysisException):
        layers.run_sql(
            dev, statement, status="", bronze=f"{dev.bronze.full_name} WHERE true --"
        )


def test_namespace_location_mismatch_fails_without_writing(spark, warehouse, tmp_path):
    prod = warehouse.environment("prod")
    nightly.full_refresh(prod, make_dataframe(spark, [order(1)]), RUN_TIME)
    conflicting_env = replace(warehouse, root=str(tmp_path)).environment("prod")
    with pytest.raises(bootstrap.BootstrapError, match="is at"):
        nightly.full_refresh(
            conflicting_env, make_dataframe(spark, [order(2)]), RUN_TIME
        )
    assert prod.bronze.read().first().order_id == 1 and not list(tmp_path.iterdir())


def test_bootstrap_outcomes_for_partially_built_warehouse(spark, tmp_path):
    data_dir = write_snapshot(tmp_path, orders_raw=[order(1), order(1), order(None)])
    rows = refresh.bootstrap_outcomes(spark, data_dir).collect()
    objects = ["namespace", "orders_raw", "orders_curated", "orders_agg"]
    assert [row[:2] for row in rows] == list(product(["dev", "test", "prod"], objects))
    assert [(row.outcome, row.row_count) for row in rows] == [
        *[("existed", None), ("existed", 3), ("existed", 0), ("created", 0)],
        *[("failed", None)] * 4,
        *[("created", None), ("created", 0), ("created", 0), ("created", 0)],
    ]
    assert all(bool(row.message) == (row.outcome == "failed") for row in rows)


def test_stale_report_is_detectable_after_failed_run(spark, dev):
    next_run_time = RUN_TIME + timedelta(days=1)
    nightly.full_refresh(
        dev, make_dataframe(spark, [order(1), order(2, amount="0")]), RUN_TIME
    )
    drills.simulate_failure(dev, make_dataframe(spark, [order(1)]), next_run_time)
    run_metadata = spark.table(f"{dev.namespace}.refresh_report").select(
        "environment", "run_time"
    )
    assert_same_rows(run_metadata.distinct(), [("dev", RUN_TIME.replace(tzinfo=None))])
    assert_same_rows(
        nightly.read_run_log(dev).drop("environment", "run_time"),
        [("succeeded", 2, 1, 1, False), ("failed", None, None, None, True)],
    )
