"""Tests for table writes: full overwrite, monthly partition overwrite, batch append and upsert."""

import os
from dataclasses import replace
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StringType

from orderstrata import schemas
from orderstrata.plans.drills import with_failing_task
from orderstrata.sources.environments import Warehouse
from orderstrata.sources.tables import TableMismatchError
from tests.builders import make_dataframe, order
from tests.comparison import assert_same_rows

KEY_VALUE_SCHEMA = schemas.build_schema(key=StringType(), value=LongType())


@pytest.fixture(params=["dev", "monthly_dev"])
def bronze(request):
    return request.getfixturevalue(request.param).bronze


def ids(table):
    return sorted(row.order_id for row in table.read().collect())


def test_replace_overwrites_all_rows(spark, bronze):
    bronze.replace(
        make_dataframe(spark, [order(n, day=f"2024-{n:02d}-01") for n in range(1, 13)])
    )
    bronze.replace(
        make_dataframe(
            spark, [order(21), order(22, day=None), order(23, day="2024-03-01")]
        )
    )
    assert ids(bronze) == [21, 22, 23]
    bronze.replace(make_dataframe(spark, []))
    assert ids(bronze) == [] and bronze.read().schema == schemas.BRONZE


def test_monthly_partition_is_sorted_by_order_id(spark, monthly_dev):
    monthly_dev.bronze.replace(
        make_dataframe(spark, [order(n * 7 % 20) for n in range(20)])
    )
    assert [row.order_id for row in monthly_dev.bronze.read().collect()] == list(
        range(20)
    )


def test_table_can_be_overwritten_from_itself(spark, bronze):
    bronze.replace(make_dataframe(spark, [order(1), order(2)]))
    bronze.replace(bronze.read().withColumn("order_id", col("order_id") * 10))
    assert ids(bronze) == [10, 20]


def test_failed_write_preserves_existing_rows(spark, bronze):
    bronze.replace(make_dataframe(spark, [order(1)]))
    with pytest.raises(PySparkException):
        bronze.replace(with_failing_task(make_dataframe(spark, [order(2)])))
    assert ids(bronze) == [1]


def test_columns_are_matched_by_name(spark, bronze):
    df = make_dataframe(spark, [order(1, customer_id=2)])
    bronze.replace(df.select(lit("extra"), *reversed(df.columns)))
    assert_same_rows(bronze.read(), df)
    with pytest.raises(ValueError, match="amount, status"):
        bronze.replace(df.drop("status", "amount"))


def test_superseded_files_are_retained_and_listed_as_unused(spark, bronze):
    bronze.replace(make_dataframe(spark, [order(1)]))
    (old_file,) = bronze.read().inputFiles()
    bronze.replace(make_dataframe(spark, [order(2)]))
    (new_file,) = bronze.read().inputFiles()
    unused_dirs = [Path(version_dir).name for version_dir in bronze.versions.unused()]
    assert any(name in old_file for name in unused_dirs)
    assert not any(name in new_file for name in unused_dirs)
    assert spark.read.parquet(old_file).first().order_id == 1


def test_only_superseded_partitions_are_listed_as_unused(spark, monthly_dev):
    bronze = monthly_dev.bronze
    bronze.replace(
        make_dataframe(spark, [order(n, day=f"2024-0{n}-01") for n in (1, 2, 3)])
    )
    bronze.replace(
        make_dataframe(spark, [order(20, day="2024-02-02")]), [202402, 202403]
    )
    make_dataframe(spark, [order(4)]).write.parquet(bronze.versions.new())
    first_version_dir, _ = bronze.versions.in_force()
    assert bronze.versions.unused() == [
        f"{first_version_dir}/year_month={n}" for n in (202402, 202403)
    ]


def test_new_catalog_recovers_last_successful_write(spark, bronze, forget):
    for order_id, day in [(1, "2024-01-01"), (2, "2024-02-01")]:
        bronze.replace(make_dataframe(spark, [order(order_id, day=day)]))
    with pytest.raises(PySparkException):
        bronze.replace(with_failing_task(make_dataframe(spark, [order(3)])))
    forget(bronze.namespace)
    assert bronze.create() and ids(bronze) == [2]


def test_new_catalog_recovers_latest_state_of_each_partition(
    spark, monthly_dev, forget
):
    bronze = monthly_dev.bronze
    bronze.replace(
        make_dataframe(spark, [order(n, day=f"2024-0{n}-01") for n in (1, 2, 3)])
    )
    bronze.replace(
        make_dataframe(spark, [order(20, day="2024-02-02")]), [202402, 202403]
    )
    bronze.replace(make_dataframe(spark, [order(40, day=None)]), [0])
    forget(bronze.namespace)
    assert bronze.create() and ids(bronze) == [1, 20, 40]


def test_table_layout_mismatch_is_rejected(spark, monthly_dev):
    with pytest.raises(TableMismatchError):
        replace(monthly_dev, by_month=False).bronze.replace(
            make_dataframe(spark, [order(1)])
        )


@pytest.mark.parametrize("other", [{"by_month": True}, {"file_format": "orc"}])
def test_file_layout_mismatch_is_rejected_with_existing_or_new_catalog(
    spark, dev, forget, other
):
    dev.bronze.replace(make_dataframe(spark, [order(1)]))
    for _ in range(2):
        with pytest.raises(TableMismatchError):
            replace(dev, **other).bronze.replace(make_dataframe(spark, [order(2)]))
        forget(dev.namespace)


@pytest.mark.parametrize("by_month", [False, True])
def test_orc_tables_support_relative_root_path(spark, tmp_path, by_month):
    root = os.path.relpath(tmp_path)
    dev = Warehouse(spark, root, f"orc_{uuid4().hex}", by_month, "orc").environment()
    dev.create_namespace()
    dev.bronze.replace(make_dataframe(spark, [order(1)]))
    assert_same_rows(dev.bronze.read(), make_dataframe(spark, [order(1)]))
    assert list(tmp_path.rglob("part-*.orc"))


@pytest.mark.parametrize("name", ["a b", "a;drop", "../a", "a.b", "A", ""])
def test_unsafe_table_names_are_rejected(dev, name):
    with pytest.raises(ValueError, match="lower-case"):
        dev.table(name, KEY_VALUE_SCHEMA)


def test_each_month_is_stored_in_its_own_partition(spark, monthly_dev):
    months = [year * 100 + month for year in (2023, 2024) for month in range(1, 13)]
    rows = [
        order(month, day=f"{month // 100}-{month % 100:02d}-28") for month in months
    ]
    monthly_dev.bronze.replace(make_dataframe(spark, [*rows, order(0, day=None)]))
    stored_df = spark.table(monthly_dev.bronze.full_name).select(
        "order_id", "year_month"
    )
    assert_same_rows(stored_df, [(month, month) for month in [0, *months]])


def test_replace_overwrites_only_specified_partitions(spark, monthly_dev):
    bronze = monthly_dev.bronze
    bronze.replace(
        make_dataframe(spark, [order(n, day=f"2024-0{n}-01") for n in (1, 2, 3)])
    )
    bronze.replace(
        make_dataframe(spark, [order(20, day="2024-02-02")]), [202402, 202403]
    )
    assert ids(bronze) == [1, 20]
    with pytest.raises(ValueError, match="202401"):
        bronze.replace(make_dataframe(spark, [order(10, day="2024-01-02")]), [202402])
    assert ids(bronze) == [1, 20]


def test_batch_append_is_idempotent(spark, dev):
    table = dev.batch_table("arrivals", schemas.BRONZE)
    for batch_id, order_id in [(0, 1), (1, 2), (1, 2)]:
        table.append(make_dataframe(spark, [order(order_id)]), batch_id)
    assert ids(table) == [1, 2]


@pytest.mark.parametrize("max_batches", [2, 32])
def test_upserts_survive_replay_compaction_and_catalog_loss(
    spark, dev, forget, max_batches
):
    table = replace(
        dev.upsert_table("pairs", KEY_VALUE_SCHEMA, ["key"]), max_batches=max_batches
    )
    batches = [
        {"a": 1, "b": 1, None: 1},
        {"a": None, None: 2},
        {},
        {"c": 4, "b": None},
        {"a": 5},
    ]
    expected = {}
    for batch_id, batch in enumerate(batches):
        previous_state = dict(expected)
        expected = {
            key: value for key, value in (expected | batch).items() if value is not None
        }
        rows = [
            {"key": k, "value": v, "is_deleted": v is None} for k, v in batch.items()
        ]
        for _ in range(2):
            table.upsert(make_dataframe(spark, rows, table.log.schema), batch_id)
            assert_same_rows(spark.table(table.full_name), expected.items())
            assert_same_rows(table.read(before_batch=batch_id), previous_state.items())
        assert len(table.log.partitions()) <= max_batches
        forget(dev.namespace)


def test_small_batches_are_compacted_without_rewriting_large_batch(spark, dev, forget):
    table = replace(dev.upsert_table("pairs", KEY_VALUE_SCHEMA, ["key"]), max_batches=3)
    table.upsert(spark.range(100).selectExpr("string(id) AS key", "0 AS value"))
    base_version = table.log.versions.partitions()["batch_id=0"]
    for value in range(1, 5):
        table.upsert(
            make_dataframe(
                spark, [{"key": str(value), "value": value}], KEY_VALUE_SCHEMA
            )
        )
    forget(dev.namespace)
    table.create()
    assert table.log.partitions() == [0, 3, 4]
    assert table.log.versions.partitions()["batch_id=0"] == base_version
    assert_same_rows(table.read(), [(str(n), n * (n < 5)) for n in range(100)])


@pytest.mark.parametrize("steps", range(5))
def test_multi_partition_overwrite_is_atomic(spark, monthly_dev, outage, forget, steps):
    bronze = monthly_dev.bronze
    bronze.replace(
        make_dataframe(spark, [order(n, day=f"2024-0{n}-01") for n in (1, 2, 3)])
    )
    with outage(bronze.name, after_steps=steps):
        bronze.replace(
            make_dataframe(spark, [order(10, day="2024-02-02")]), [202401, 202402]
        )
    assert ids(bronze) == [1, 2, 3]

    # The first step is the commit; both existing and new catalogs recover the committed state.
    committed_ids = [3, 10] if steps else [1, 2, 3]
    assert not bronze.create() and ids(bronze) == committed_ids
    forget(bronze.namespace)
    assert bronze.create() and ids(bronze) == committed_ids
