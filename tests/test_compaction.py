"""Tests that compaction rewrites a table's data files without changing its rows."""

from math import ceil
from pathlib import Path
from urllib.parse import urlparse

import pytest

from orderstrata import schemas
from orderstrata.queries import upkeep
from orderstrata.sources.folders import materialize
from orderstrata.sources.versions import Versions
from orderstrata.streaming import orders, replay
from tests.builders import make_dataframe, order, write_snapshot
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.costs import count_rows_read

MONTHLY_SALES_SQL = """
    SELECT CAST(year(order_date) AS INT) AS order_year,
           CAST(month(order_date) AS INT) AS order_month,
           count(*) AS row_count, count(order_id) AS order_count,
           CAST(sum(amount) AS DECIMAL(20, 2)) AS total_amount
    FROM orders_raw WHERE amount > 0 AND status IS NOT NULL GROUP BY ALL
"""

# January appears in one batch; June and orders with a null date appear in all three.
BATCHES = [
    [order(1), order(2, day=None), order(3, day="2025-01-05")],
    [order(1), order(None, day=None)],
    [order(4), order(5, day=None)],
]


def list_data_files(table):
    return set(Path(urlparse(table.folder).path).rglob("part-*"))


@pytest.fixture
def table(spark, dev):
    table = dev.appended_table("appended", schemas.BRONZE)
    for batch_id, rows in enumerate(BATCHES):
        table.append(make_dataframe(spark, rows), batch_id)
    return table


@pytest.fixture
def all_rows(spark):
    return make_dataframe(spark, [row for rows in BATCHES for row in rows]).collect()


def test_compacts_only_fragmented_partitions_and_allows_appends(
    spark, table, all_rows, forget
):
    (january_file,) = (
        file for file in list_data_files(table) if "=202501" in file.parent.name
    )
    assert table.compact() == [0, 202506]
    assert table.versions.expire() == []
    compacted_files = list_data_files(table)
    assert len(compacted_files) == 3 and january_file in compacted_files
    assert table.compact() == [] and list_data_files(table) == compacted_files

    late_df = make_dataframe(spark, [order(6)])
    table.append(late_df, 3)
    assert table.compact() == [202506]
    table.versions.expire()
    forget(table.namespace)
    table.create()
    assert_same_rows(table.read(), all_rows + late_df.collect())


def test_identical_rows_are_split_into_files_within_size_limits(spark, dev):
    table = dev.appended_table("appended", schemas.BRONZE)
    table.append(make_dataframe(spark, [order(1)] * 203), 0)
    assert table.compact(rows_per_file=10) == [202506]
    (stats,) = table.files().collect()
    assert (
        stats.row_count == 203 and stats.largest <= 10 and stats.files <= ceil(203 / 5)
    )
    assert table.compact(rows_per_file=10) == []


@pytest.mark.parametrize("steps", range(5))
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    table, all_rows, outage, steps
):
    with outage(table.name, after_steps=steps):
        table.compact()
    assert_same_rows(table.read(), all_rows)
    table.compact()
    table.versions.expire()
    assert_same_rows(table.read(), all_rows)
    assert len(list_data_files(table)) == 3


def test_replaying_current_batch_after_compaction_is_idempotent(spark, table, all_rows):
    assert table.compact(before_batch=2) == [0, 202506]
    table.append(make_dataframe(spark, BATCHES[2]), 2)
    assert_same_rows(table.read(), all_rows)


def test_stream_compacts_earlier_batches(spark, dev):
    df = make_dataframe(
        spark, [order(day, day=f"2025-06-0{day}") for day in range(1, 10)]
    )
    job = replay.replay_rows(
        df, "created_at", lambda s: orders.compacted_silver_job(dev, s, 2)
    )
    assert_same_rows(job.table.read().select(*df.columns), df)
    assert job.table.files().first().files == 2


def test_expire_lists_versions_from_other_runs_without_deleting_them(spark, tmp_path):
    (other_run_dir := tmp_path / "20200101T000000000000-earlier").mkdir()
    versions = Versions(spark, str(tmp_path))
    first_version = versions.new()
    second_version = versions.new()
    for version in (first_version, second_version):
        versions.mark(version)
    assert versions.expire() == [str(other_run_dir)]
    assert set(tmp_path.iterdir()) == {other_run_dir, Path(second_version)}


def test_compaction_query_preserves_sales_and_leaves_one_file_per_month(
    spark, data_root
):
    result_df = upkeep.compact_silver_files(spark, str(data_root / "sf0.01"))
    sales_df = result_df.drop("files_before", "files_after")
    assert_matches_sql(sales_df, MONTHLY_SALES_SQL, data_root / "sf0.01")
    assert result_df.selectExpr("max(files_before)", "max(files_after)").first() == (
        8,
        1,
    )


def test_compaction_reuses_precomputed_file_stats(spark, table, all_rows, tmp_path):
    stats_df = materialize(table.files())
    partition_count, rewritten_row_count = 3, 6
    rows_read = count_rows_read(
        spark, tmp_path / "log", lambda: table.compact(files=stats_df)
    )
    assert rows_read == partition_count + rewritten_row_count
    assert_same_rows(table.read(), all_rows)
    assert table.compact() == []


def test_compaction_query_preserves_duplicates_and_null_dates(spark, tmp_path):
    sales = [
        order(1),
        order(1),
        order(None),
        order(2, day=None),
        order(None, day="0001-01-01"),
    ]
    invalid_orders = [order(3, status=None), order(4, amount=None)]
    data_dir = write_snapshot(tmp_path, orders_raw=sales + invalid_orders)
    result_df = upkeep.compact_silver_files(spark, data_dir)
    expected = [
        (2025, 6, 3, 2, 300, 3, 1),
        (None, None, 1, 1, 100, 1, 1),
        (1, 1, 1, 0, 100, 1, 1),
    ]
    assert_same_rows(result_df, expected)


def test_compaction_query_returns_no_rows_for_empty_input(spark, tmp_path):
    assert upkeep.compact_silver_files(spark, write_snapshot(tmp_path)).collect() == []
