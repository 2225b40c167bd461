"""Tests for streaming jobs across micro-batches and crashes. The CSV lines are synthetic."""

import os
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, timestamp_seconds

from orderstrata import schemas
from orderstrata.operators.parsing import CSV_HEADER
from orderstrata.queries import read_reference_sql, streams
from orderstrata.queries.snapshot import Snapshot, create_temporary_environment
from orderstrata.sources import landing
from orderstrata.sources.environments import Environment
from orderstrata.streaming import changes, jobs, monitors, orders, overdue, replay
from tests.builders import (
    RUN_TIME,
    AdversarialDataGenerator,
    make_change,
    make_dataframe,
)
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.costs import count_rows_read


class ChangeStreamHarness:
    """Test harness for a CDC streaming job and its input directory."""

    def __init__(self, build_job, environment, folder):
        self._spark = environment.spark
        self._folder = str(folder)
        stream_df = jobs.read_parquet_stream(self._spark, self._folder, schemas.CHANGES)
        self.job = build_job(environment, stream_df)

    def deliver(self, *rows):
        """Append ``rows`` to the input, process all available data, and read the output table."""
        make_dataframe(self._spark, rows, schemas.CHANGES).write.mode("append").parquet(
            self._folder
        )
        self.job.catch_up()
        return self.job.table.read()


def crash_after_writing(job):
    """Run ``job`` and fail it after the batch is fully written but before the checkpoint commit."""

    def write_then_crash(batch_df, batch_id):
        job.write_batch(batch_df, batch_id)
        raise ConnectionError("crash staged by the test")

    with pytest.raises(StreamingQueryException, match="staged by the test"):
        replace(job, write_batch=write_then_crash).catch_up()


def test_files_are_ingested_exactly_once_after_crash(spark, dev, tmp_path):
    job = orders.csv_ingest_job(
        dev, landing.read_lines(jobs.create_file_stream_reader(spark), str(tmp_path))
    )
    csv_text = f"{CSV_HEADER}\n1,1,,2.50,x,,\n1,1,,2.50,x,,\n\nbroken\n"
    (tmp_path / "a.csv").write_text(csv_text)
    job.catch_up()
    (tmp_path / "again.csv").write_text(csv_text)
    crash_after_writing(job)
    job.catch_up()
    assert_same_rows(
        job.table.read(), [("a.csv", 2, 1, 2, 5), ("again.csv", 2, 1, 2, 5)]
    )
    counts_df = job.side_tables["bronze"].read().groupBy("file_name").count()
    assert_same_rows(counts_df, [("a.csv", 2), ("again.csv", 2)])
    assert_same_rows(
        job.side_tables["quarantine"].read().select("raw_line"), [("broken",)] * 2
    )


def test_only_newer_change_restores_deleted_order(dev, tmp_path):
    harness = ChangeStreamHarness(changes.order_state_job, dev, tmp_path)
    assert harness.deliver(make_change(1, "update", 7, "2025-07-01")).count() == 1
    assert harness.deliver(make_change(3, "delete", 7, "2025-07-03")).isEmpty()
    assert harness.deliver(make_change(2, "update", 7, "2025-07-03")).isEmpty()
    assert (
        harness.deliver(make_change(4, "insert", 7, "2025-07-03")).first().change_id
        == 4
    )


def test_gold_retracts_previous_versions_and_drops_empty_groups(dev, tmp_path):
    harness = ChangeStreamHarness(changes.gold_job, dev, tmp_path)
    columns = ["status", "order_count", "total_amount"]
    gold_df = harness.deliver(
        make_change(1, "insert", 1, "2025-07-01", status="pending"),
        make_change(2, "insert", 2, "2025-07-01", status="pending"),
    )
    assert_same_rows(gold_df[columns], [("pending", 2, 200)])
    gold_df = harness.deliver(make_change(3, "update", 1, "2025-07-02", amount="80"))
    assert_same_rows(gold_df[columns], [("pending", 1, 100), ("completed", 1, 80)])
    gold_df = harness.deliver(make_change(4, "delete", 2, "2025-07-02"))
    assert_same_rows(gold_df[columns], [("completed", 1, 80)])


def test_late_change_is_written_to_side_table_once(dev, tmp_path):
    harness = ChangeStreamHarness(monitors.hourly_sales_job, dev, tmp_path)
    on_time_change = make_change(1, "insert", 1, "2025-07-01 10:00", "2025-07-02 10:00")
    late_change = make_change(
        2, "insert", 2, "2025-07-01 10:59", "2025-07-02 10:59:00.000001"
    )
    harness.deliver(on_time_change, late_change, late_change)
    assert harness.deliver(on_time_change, late_change).first()[1:] == (
        1,
        100,
        0,
        1,
        100,
    )
    assert [
        row.change_id for row in harness.job.side_tables["late"].read().collect()
    ] == [2]


def test_alerts_are_raised_as_time_advances_and_retracted_by_late_changes(
    dev, tmp_path
):
    harness = ChangeStreamHarness(overdue.overdue_orders_job, dev, tmp_path)

    def get_alerts_after(*rows):
        return sorted(row.order_id for row in harness.deliver(*rows).collect())

    inserts = [make_change(n, "insert", n, "2025-07-01 10:00") for n in (1, 2)]
    assert get_alerts_after(*(row | {"status": "pending"} for row in inserts)) == []
    assert get_alerts_after(make_change(3, "update", 9, "2025-07-02 10:00")) == []
    assert get_alerts_after(
        make_change(4, "update", 9, "2025-07-02 10:00:00.000001")
    ) == [1, 2]
    update_at_deadline = make_change(5, "update", 1, "2025-07-02 10:00")
    delete_before_insert = make_change(6, "delete", 2, "2025-07-01")
    assert get_alerts_after(update_at_deadline, delete_before_insert) == [2]
    assert (
        get_alerts_after(
            make_change(7, "insert", 2, "2025-06-30 12:00", status="pending")
        )
        == []
    )


def test_job_resumes_with_new_catalog(dev, tmp_path, forget):
    harness = ChangeStreamHarness(changes.gold_job, dev, tmp_path)
    harness.deliver(
        *(make_change(n, "insert", n, "2025-07-01", status="pending") for n in (1, 2))
    )
    forget(dev.namespace)
    gold_df = harness.deliver(make_change(3, "update", 1, "2025-07-02"))
    assert_same_rows(
        gold_df["status", "order_count"], [("pending", 1), ("completed", 1)]
    )


def test_job_does_not_resume_when_output_tables_are_missing(dev, tmp_path):
    harness = ChangeStreamHarness(monitors.quality_job, dev, tmp_path)
    harness.deliver(make_change(1, "insert", 1, "2025-07-01"))
    table = harness.job.table
    missing_table = replace(
        table, log=replace(table.log, folder=str(tmp_path / "nowhere"))
    )
    with pytest.raises(RuntimeError, match="are lost"):
        replace(harness.job, table=missing_table).catch_up()


def test_replay_emits_each_row_once_in_event_time_order(spark):
    orders_df = make_dataframe(spark, AdversarialDataGenerator(seed=5).orders(300))
    batches = [
        batch_df.collect()
        for batch_df in replay.split_by_time(orders_df, "created_at", 3)
    ]
    assert len(batches) == 3 and all(batches)
    assert_same_rows([row for batch in batches for row in batch], orders_df)
    event_times = [
        sorted(row.created_at for row in batch if row.created_at) for batch in batches
    ]
    assert (
        event_times[0][-1] < event_times[1][0] <= event_times[1][-1] < event_times[2][0]
    )


def test_new_file_with_old_modification_time_is_ingested(spark, dev, tmp_path):
    job = orders.csv_ingest_job(
        dev, landing.read_lines(jobs.create_file_stream_reader(spark), str(tmp_path))
    )
    (tmp_path / "new.csv").write_text("1,,,,,,\n")
    job.catch_up()
    (tmp_path / "restored.csv").write_text("2,,,,,,\n")
    os.utime(tmp_path / "restored.csv", (10**9, 10**9))
    job.catch_up()
    assert_same_rows(job.side_tables["bronze"].read().select("order_id"), [(1,), (2,)])


def test_job_uses_rocksdb_state_store_in_any_session(spark, tmp_path):
    session = spark.newSession()
    config_key = "spark.sql.streaming.stateStore.providerClass"
    harness = ChangeStreamHarness(
        changes.order_state_job, create_temporary_environment(session), tmp_path
    )
    changes_df = make_dataframe(
        session, [make_change(1, "insert", 1, "2025-07-01")], schemas.CHANGES
    )
    changes_df.write.mode("append").parquet(str(tmp_path))
    query = harness.job.start()
    query.awaitTermination()
    (state_operator,) = query.lastProgress["stateOperators"]
    assert any(name.startswith("rocksdb") for name in state_operator["customMetrics"])
    assert session.conf.get(config_key, None) is None


def test_crash_right_after_compaction_does_not_change_result(
    spark, dev, tmp_path, monkeypatch
):
    original_upsert_table = Environment.upsert_table
    monkeypatch.setattr(
        Environment,
        "upsert_table",
        lambda *args, **kwargs: replace(
            original_upsert_table(*args, **kwargs), max_batches=2
        ),
    )
    data_dir = AdversarialDataGenerator(seed=7).snapshot(tmp_path / "tables")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = ChangeStreamHarness(changes.gold_job, dev, input_dir).job
    for batch_id, batch_df in enumerate(
        Snapshot(spark, data_dir).changes.randomSplit([1.0] * 4, 0)
    ):
        batch_df.write.mode("append").parquet(str(input_dir))
        (crash_after_writing if batch_id == 2 else jobs.StreamJob.catch_up)(job)
    assert job.table.log.partitions() == [2, 3]
    assert_matches_sql(
        job.table.read(), read_reference_sql(streams.stream_gold_orders), data_dir
    )


@pytest.mark.parametrize("build_job", [changes.gold_job, overdue.overdue_orders_job])
def test_small_batch_read_cost_grows_sublinearly_with_history(
    spark, tmp_path, build_job
):
    def measure_rows_read(history_size):
        input_dir = tmp_path / str(history_size)
        template_df = make_dataframe(
            spark, [make_change(0, "insert", 0, "2025-01-01")], schemas.CHANGES
        )
        ids_df = spark.range(history_size, numPartitions=4).crossJoin(template_df)
        updated_at = timestamp_seconds(
            int(RUN_TIME.timestamp()) - 600 * (history_size - col("id"))
        )
        history_df = ids_df.withColumns({"change_id": col("id"), "order_id": col("id")})
        history_df.withColumn("updated_at", updated_at).drop("id").write.parquet(
            str(input_dir)
        )
        harness = ChangeStreamHarness(
            build_job, create_temporary_environment(spark), input_dir
        )
        harness.job.catch_up()
        batch = [
            make_change(-n, "update", n, "2025-07-01 03:00")
            for n in (5, history_size - 1)
        ]
        return count_rows_read(
            spark, tmp_path / f"log{history_size}", lambda: harness.deliver(*batch)
        )

    assert measure_rows_read(500_000) < 2 * measure_rows_read(50_000)
