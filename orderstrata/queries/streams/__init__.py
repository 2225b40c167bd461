"""Streaming queries. Each replays a full table in batches, restarting the job between them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderstrata.queries.snapshot import (
    EXTRACT_TIME,
    Snapshot,
    create_temporary_environment,
)
from orderstrata.streaming import changes, monitors, orders, overdue
from orderstrata.streaming.replay import replay_lines, replay_rows


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files into bronze as they land and return one audit row per file."""
    job_factory = partial(orders.csv_ingest_job, create_temporary_environment(spark))
    return replay_lines(Snapshot(spark, data_dir).csv_lines, job_factory).table.read()


def stream_silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the extract's rows as they arrive, and append them to silver."""
    job_factory = partial(
        orders.silver_job, create_temporary_environment(spark), as_of=EXTRACT_TIME
    )
    return replay_rows(
        Snapshot(spark, data_dir).extract, "updated_at", job_factory
    ).table.read()


def stream_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each customer's lifetime metrics as the extract's rows arrive."""
    job_factory = partial(
        orders.customer_metrics_job, create_temporary_environment(spark)
    )
    return replay_rows(
        Snapshot(spark, data_dir).extract, "updated_at", job_factory
    ).table.read()


def stream_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest version of each order as CDC records arrive."""
    job_factory = partial(changes.order_state_job, create_temporary_environment(spark))
    return replay_rows(
        Snapshot(spark, data_dir).changes, "arrived_at", job_factory
    ).table.read()


def stream_gold_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly sales by status, retracting superseded order versions."""
    job_factory = partial(changes.gold_job, create_temporary_environment(spark))
    return replay_rows(
        Snapshot(spark, data_dir).changes, "arrived_at", job_factory
    ).table.read()


def stream_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate new order counts and amounts by hour, reporting late arrivals separately."""
    job_factory = partial(
        monitors.hourly_sales_job, create_temporary_environment(spark)
    )
    return replay_rows(
        Snapshot(spark, data_dir).changes, "arrived_at", job_factory
    ).table.read()


def stream_overdue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on orders that are not closed within 24 hours of being placed."""
    job_factory = partial(
        overdue.overdue_orders_job, create_temporary_environment(spark)
    )
    return replay_rows(
        Snapshot(spark, data_dir).changes, "arrived_at", job_factory
    ).table.read()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the amounts and statuses of incoming CDC records and maintain hourly results."""
    job_factory = partial(monitors.quality_job, create_temporary_environment(spark))
    return replay_rows(
        Snapshot(spark, data_dir).changes, "arrived_at", job_factory
    ).table.read()
