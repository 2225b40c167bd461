"""Tests for incremental merges and backfills: rewrite scope, idempotency and failure recovery."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, input_file_name

from orderstrata import schemas
from orderstrata.operators import curation, metrics
from orderstrata.operators.changes import plan_merge_actions
from orderstrata.plans import derived, incremental, layers
from orderstrata.plans.drills import with_failing_task
from orderstrata.queries.changes import merge_changes_in_parts, merge_order_changes
from orderstrata.queries.snapshot import Snapshot
from orderstrata.sources.tables import MonthlyTable
from tests.builders import (
    RUN_TIME,
    at,
    make_change,
    make_dataframe,
    order,
    write_snapshot,
)
from tests.comparison import assert_same_rows
from tests.costs import count_rows_read

INCREMENTAL_RUN_TIME = at("2025-08-15 02:00")

ORDERS = [
    order(1, 10, "2025-01-10"),
    order(2, 20, "2025-02-10"),
    order(2, 21, "2025-02-11"),
    order(3, 30, "2025-03-10"),
    order(4, 40, "2025-04-10", updated_at=at("2025-07-09")),
    order(5, 50, "2025-05-10", updated_at=None),
    order(6, None, None, updated_at=at("2025-07-02")),
    order(None, 20, "2025-02-12"),
]
CHANGES = [
    make_change(
        1, "update", 2, "2025-07-02", customer_id=10, day="2025-06-01", amount="7.00"
    ),
    make_change(2, "delete", 3, "2025-07-02"),
    make_change(3, "delete", 4, "2025-07-02"),
    make_change(
        4, "update", 5, "2025-07-02", customer_id=50, day="2025-05-10", amount="0.00"
    ),
    make_change(5, "delete", 6, "2025-07-02"),
    make_change(
        6, "update", 6, "2025-07-02", customer_id=None, day=None, amount="6.00"
    ),
    make_change(7, "insert", 7, "2025-07-02", customer_id=70, day="2025-07-02"),
    make_change(8, "delete", 8, "2025-07-02"),
]
MERGED_ORDERS = [
    ORDERS[0],
    ORDERS[4],
    ORDERS[7],
    CHANGES[0],
    CHANGES[3],
    CHANGES[5],
    CHANGES[6],
]


@pytest.fixture
def stored(spark, monthly_dev):
    layers.overwrite_all_layers(monthly_dev, make_dataframe(spark, ORDERS), RUN_TIME)
    layers.build_customer_metrics(monthly_dev)
    return monthly_dev


@pytest.fixture
def changes(spark):
    return make_dataframe(spark, CHANGES + CHANGES[:3], schemas.CHANGES)


def assert_matches_full_refresh(environment, orders_df):
    silver_df = curation.curate_orders(orders_df, INCREMENTAL_RUN_TIME)
    assert_same_rows(environment.bronze.read(), orders_df)
    assert_same_rows(
        environment.silver.read()[orders_df.columns], silver_df[orders_df.columns]
    )
    assert_same_rows(
        environment.gold.read().drop("report_timestamp"),
        metrics.gold_rows(silver_df, INCREMENTAL_RUN_TIME).drop("report_timestamp"),
    )
    assert_same_rows(
        layers.customer_metrics_table(environment).read(),
        metrics.customer_metrics(silver_df),
    )


def list_partition_files(environment, months):
    return [
        sorted(table.read(months).select(input_file_name()).collect())
        for table in environment.layers
    ]


def test_merge_rewrites_only_affected_partitions_and_customers(spark, stored, changes):
    unaffected_files = list_partition_files(stored, [202501, 202504])
    merge = incremental.apply_changes(stored, changes, INCREMENTAL_RUN_TIME)
    assert merge.orders == {"inserted": 1, "replaced": 3, "deleted": 1, "ignored": 2}
    assert merge.months == [0, 202502, 202503, 202505, 202506, 202507]
    assert_matches_full_refresh(stored, make_dataframe(spark, MERGED_ORDERS))
    assert list_partition_files(stored, [202501, 202504]) == unaffected_files
    upserted_df = layers.customer_metrics_table(stored).log.read([1])
    assert {row.customer_id for row in upserted_df.collect()} == {
        10,
        20,
        21,
        30,
        50,
        70,
        None,
    }


def test_replayed_or_empty_change_log_is_noop(spark, stored, changes):
    incremental.apply_changes(stored, changes, INCREMENTAL_RUN_TIME)
    rows_after_first_merge = [table.read().collect() for table in stored.layers]
    for changes_df in (changes, changes.limit(0)):
        incremental.apply_changes(stored, changes_df, INCREMENTAL_RUN_TIME)
        for table, rows in zip(stored.layers, rows_after_first_merge, strict=True):
            assert_same_rows(table.read(), rows)
    assert_matches_full_refresh(stored, make_dataframe(spark, MERGED_ORDERS))


def test_already_merged_changes_do_not_rewrite_partitions(spark, stored, changes):
    incremental.apply_changes(stored, changes, INCREMENTAL_RUN_TIME)
    new_changes_df = make_dataframe(
        spark,
        [make_change(9, "insert", 9, "2025-07-03", day="2025-01-01")],
        schemas.CHANGES,
    )
    merge = incremental.apply_changes(
        stored, changes.union(new_changes_df), INCREMENTAL_RUN_TIME
    )
    assert merge.orders == {"inserted": 1, "replaced": 0, "deleted": 0, "ignored": 7}
    assert merge.months == [202501]


def test_stale_changes_in_later_batch_do_not_restore_or_overwrite_orders(
    spark, stored, changes
):
    incremental.apply_changes(stored, changes, INCREMENTAL_RUN_TIME)
    stale_changes = [
        make_change(10, "update", 3, "2025-07-01"),
        make_change(11, "insert", 8, "2025-07-01"),
        make_change(0, "update", 7, "2025-07-02", amount="1.00"),
    ]
    incremental.apply_changes(
        stored,
        make_dataframe(spark, stale_changes, schemas.CHANGES),
        INCREMENTAL_RUN_TIME,
    )
    assert_matches_full_refresh(stored, make_dataframe(spark, MERGED_ORDERS))


def test_replayed_batch_is_read_once_without_scanning_bronze(
    spark, monthly_dev, tmp_path
):
    row_count = 1000
    monthly_dev.bronze.replace(
        make_dataframe(spark, [order(n) for n in range(row_count)])
    )
    change_log = [
        make_change(n, "update", n % 2 * row_count, "2025-07-02")
        for n in range(row_count)
    ]
    batch_df = Snapshot(
        spark, write_snapshot(tmp_path, order_changes=change_log)
    ).changes
    merged_changes_df = make_dataframe(spark, change_log[-2:], schemas.CHANGES)

    def assert_merge_is_noop():
        merge = incremental.plan_merge(
            monthly_dev.bronze.read(), batch_df, merged_changes_df
        )
        assert merge.orders["ignored"] == 2 and merge.months == []

    assert (
        count_rows_read(spark, tmp_path / "log", assert_merge_is_noop) < 2 * row_count
    )


def test_edge_case_merge_actions_match_for_first_batch_and_full_log(spark, changes):
    null_id_df = make_dataframe(
        spark, [make_change(9, "update", None, "2025-07-02")], schemas.CHANGES
    )
    log_df = changes.union(null_id_df).withColumn(
        "order_id", col("order_id").cast("int")
    )
    bronze_df = make_dataframe(spark, ORDERS + ORDERS)
    assert_same_rows(
        plan_merge_actions(bronze_df, log_df, changes.limit(0)),
        plan_merge_actions(bronze_df, log_df),
    )


def test_change_log_is_reapplied_after_full_refresh(spark, stored, changes):
    incremental.apply_changes(stored, changes, INCREMENTAL_RUN_TIME)
    layers.overwrite_all_layers(stored, make_dataframe(spark, ORDERS), RUN_TIME)
    incremental.apply_changes(stored, changes, INCREMENTAL_RUN_TIME)
    assert_matches_full_refresh(stored, make_dataframe(spark, MERGED_ORDERS))


def test_failed_merge_preserves_existing_rows(spark, stored, changes, monkeypatch):
    original_replace = MonthlyTable.replace
    monkeypatch.setattr(
        MonthlyTable,
        "replace",
        lambda table, df, months: original_replace(
            table, with_failing_task(df), months
        ),
    )
    with pytest.raises(PySparkException):
        incremental.update_bronze(
            stored, incremental.plan_merge(stored.bronze.read(), changes)
        )
    assert_same_rows(stored.bronze.read(), make_dataframe(spark, ORDERS))


@pytest.mark.parametrize(
    ("table_name", "steps"),
    [
        ("orders_curated", 2),
        ("orders_agg", 1),
        ("customer_metrics_log", 1),
        ("orders_raw", 0),
        ("orders_raw", 4),
        ("merged_changes_log", 0),
        ("merged_changes_log", 2),
    ],
)
def test_merge_can_be_retried_after_failure_during_publish(
    spark, stored, changes, outage, forget, table_name, steps
):
    with outage(table_name, after_steps=steps):
        incremental.apply_changes(stored, changes, INCREMENTAL_RUN_TIME)
    bronze_committed = table_name == "merged_changes_log" and steps > 0
    assert_same_rows(
        stored.bronze.read(),
        make_dataframe(spark, MERGED_ORDERS if bronze_committed else ORDERS),
    )

    incremental.apply_changes(stored, changes, INCREMENTAL_RUN_TIME)
    forget(stored.namespace)
    for table in (*stored.layers, layers.customer_metrics_table(stored)):
        table.create()
    stale_update_df = make_dataframe(
        spark, [make_change(10, "update", 3, "2025-07-01")], schemas.CHANGES
    )
    assert (
        incremental.apply_changes(stored, stale_update_df, INCREMENTAL_RUN_TIME).months
        == []
    )
    assert_matches_full_refresh(stored, make_dataframe(spark, MERGED_ORDERS))


def test_backfill_from_stale_extract_preserves_merged_changes(spark, stored, changes):
    incremental.apply_changes(stored, changes, INCREMENTAL_RUN_TIME)
    month_range = date(2025, 1, 1), date(2025, 6, 1)
    incremental.backfill(
        stored, make_dataframe(spark, ORDERS), *month_range, INCREMENTAL_RUN_TIME
    )
    assert incremental.apply_changes(stored, changes, INCREMENTAL_RUN_TIME).months == []
    assert_matches_full_refresh(stored, make_dataframe(spark, MERGED_ORDERS))

    recreated_order = order(3, 30, "2025-03-11", updated_at=at("2025-07-03"))
    incremental.backfill(
        stored,
        make_dataframe(spark, [*MERGED_ORDERS, recreated_order]),
        *month_range,
        INCREMENTAL_RUN_TIME,
    )
    assert_matches_full_refresh(
        stored, make_dataframe(spark, [*MERGED_ORDERS, recreated_order])
    )


def test_merge_reads_only_affected_silver_partitions(stored, changes, monkeypatch):
    calls, original_read = [], MonthlyTable.read

    def spy_read(table, months=None):
        calls.append((table.name, months))
        return original_read(table, months)

    monkeypatch.setattr(MonthlyTable, "read", spy_read)
    merge = incremental.apply_changes(stored, changes, INCREMENTAL_RUN_TIME)
    assert [months for name, months in calls if name == "orders_curated"] == [
        merge.months
    ] * 3


def test_only_expired_recency_flags_are_recomputed(spark, monthly_dev):
    days = ["2025-05-31", "2025-06-01", "2025-07-15", "2025-07-16", "2025-08-01", None]
    layers.overwrite_all_layers(
        monthly_dev,
        make_dataframe(spark, [order(1, day=day) for day in days]),
        RUN_TIME,
    )
    assert incremental.expire_recent_flags(monthly_dev, INCREMENTAL_RUN_TIME) == [
        202506,
        202507,
    ]
    assert incremental.expire_recent_flags(monthly_dev, INCREMENTAL_RUN_TIME) == []
    assert_same_rows(
        monthly_dev.silver.read()["days_since_order", "is_recent_order"],
        [
            (31, False),
            (75, False),
            (31, False),
            (-15, True),
            (-31, True),
            (None, False),
        ],
    )


def test_backfill_overwrites_only_whole_months_in_range(spark, stored):
    orders_in_range = [order(11, day="2024-12-01"), order(12, day="2025-02-28")]
    extract_df = make_dataframe(
        spark, [*orders_in_range, order(13, day="2025-03-01"), order(14, day=None)]
    )
    unaffected_files = list_partition_files(stored, [0, 202503])
    for _ in range(2):
        incremental.backfill(
            stored,
            extract_df,
            date(2024, 12, 15),
            date(2025, 2, 1),
            INCREMENTAL_RUN_TIME,
        )
        assert_matches_full_refresh(
            stored, make_dataframe(spark, orders_in_range + ORDERS[3:7])
        )
    assert list_partition_files(stored, [0, 202503]) == unaffected_files


def test_full_refresh_keeps_customer_metrics_in_sync(spark, stored):
    layers.overwrite_all_layers(
        stored, make_dataframe(spark, MERGED_ORDERS), INCREMENTAL_RUN_TIME
    )
    assert_matches_full_refresh(stored, make_dataframe(spark, MERGED_ORDERS))


def test_backfill_requires_valid_range_and_monthly_partitioning(
    spark, dev, monthly_dev
):
    may, june = date(2025, 5, 1), date(2025, 6, 1)
    with pytest.raises(ValueError, match="ends before"):
        incremental.backfill(
            monthly_dev, make_dataframe(spark, []), june, may, INCREMENTAL_RUN_TIME
        )
    with pytest.raises(ValueError, match="by month"):
        incremental.backfill(
            dev, make_dataframe(spark, []), may, june, INCREMENTAL_RUN_TIME
        )


def test_write_latest_versions_deduplicates_and_quarantines_null_ids(spark, dev):
    latest_df = derived.write_latest_versions(
        dev, make_dataframe(spark, ORDERS + ORDERS[1:2])
    ).read()
    latest_row = latest_df.where("order_id = 2").first()
    assert (latest_row.customer_id, latest_row.row_count, latest_row.version_count) == (
        21,
        3,
        2,
    )
    assert_same_rows(
        spark.table(f"{dev.namespace}.orders_without_id"),
        make_dataframe(spark, ORDERS[7:]),
    )
