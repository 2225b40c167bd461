"""Incremental updates from the change log, backfills from a newer extract, and change log reports."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from orderstrata import schemas
from orderstrata.functions import money
from orderstrata.models import outcomes
from orderstrata.operators import changes, history
from orderstrata.plans import derived, incremental, layers, nightly
from orderstrata.queries.snapshot import (
    CHANGE_LOG_TIME,
    EXTRACT_TIME,
    Snapshot,
    create_temporary_environment,
)


def latest_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate orders and write the latest version of each, with its duplicate count."""
    extract = Snapshot(spark, data_dir).extract
    return derived.write_latest_versions(
        create_temporary_environment(spark), extract
    ).read()


def merge_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze, then merge the change log's inserts, updates and deletes into it."""
    snapshot = Snapshot(spark, data_dir)
    env = create_temporary_environment(spark, by_month=True)
    env.bronze.replace(snapshot.extract)
    incremental.update_bronze(
        env, incremental.plan_merge(env.bronze.read(), snapshot.changes)
    )
    return env.bronze.read()


def merge_changes_in_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log in three batches, the second late and the first replayed; return bronze."""
    snapshot = Snapshot(spark, data_dir)
    env = create_temporary_environment(spark, by_month=True)
    env.bronze.replace(snapshot.extract)
    arrived_at = col("arrived_at")
    interval = timedelta(days=15)
    in_first_batch = arrived_at <= EXTRACT_TIME + interval
    in_last_batch = arrived_at > EXTRACT_TIME + 2 * interval
    for batch_filter in (
        in_first_batch,
        in_last_batch,
        ~in_first_batch & ~in_last_batch,
        in_first_batch,
    ):
        incremental.merge_into_bronze(env, snapshot.changes.where(batch_filter))
    return env.bronze.read()


def incremental_silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver, then update it from the change log, curating only the changed orders."""
    snapshot = Snapshot(spark, data_dir)
    env = create_temporary_environment(spark, by_month=True)
    env.silver.replace(snapshot.silver)
    plan = incremental.plan_merge(snapshot.extract, snapshot.changes)
    incremental.update_silver(env, plan, CHANGE_LOG_TIME)
    return env.silver.read()


def incremental_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gold, then overwrite only the month partitions affected by the change log."""
    snapshot = Snapshot(spark, data_dir)
    env = create_temporary_environment(spark, by_month=True)
    env.silver.replace(snapshot.silver)
    layers.build_gold(env, EXTRACT_TIME)
    plan = incremental.plan_merge(snapshot.extract, snapshot.changes)
    incremental.update_silver(env, plan, CHANGE_LOG_TIME)
    incremental.update_gold(env, plan.months, CHANGE_LOG_TIME)
    return env.gold.read()


def incremental_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer metrics, then update only the customers affected by the change log."""
    snapshot = Snapshot(spark, data_dir)
    env = create_temporary_environment(spark, by_month=True)
    env.silver.replace(snapshot.silver)
    layers.build_customer_metrics(env)
    plan = incremental.plan_merge(snapshot.extract, snapshot.changes)
    incremental.update_silver(env, plan, CHANGE_LOG_TIME)
    incremental.update_customer_metrics(env, plan, snapshot.extract)
    return layers.customer_metrics_table(env).read()


def change_log_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all layers, merge the change log into each in one run, and check that they reconcile."""
    snapshot = Snapshot(spark, data_dir)
    env = create_temporary_environment(spark, by_month=True)
    layers.overwrite_all_layers(env, snapshot.extract, EXTRACT_TIME)
    incremental.apply_changes(env, snapshot.changes, CHANGE_LOG_TIME)
    return nightly.write_refresh_report(env, CHANGE_LOG_TIME).drop("details")


def expire_recent_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver, then re-curate only the rows whose recency flag has expired some weeks later."""
    env = create_temporary_environment(spark, by_month=True)
    env.silver.replace(Snapshot(spark, data_dir).silver)
    incremental.expire_recent_flags(env, CHANGE_LOG_TIME)
    return env.silver.read()


def backfill_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prior silver, backfill March to May from the current extract, and total by month."""
    snapshot = Snapshot(spark, data_dir)
    env = create_temporary_environment(spark, by_month=True)
    env.silver.replace(snapshot.prior_silver)
    incremental.backfill_silver(
        env, snapshot.extract, date(2025, 3, 1), date(2025, 5, 31), EXTRACT_TIME
    )
    return (
        env.silver.read()
        .groupBy(*schemas.MONTH_KEYS)
        .agg(
            count("*").alias("row_count"),
            money.order_total().alias("total_amount"),
            count_if("is_high_value").alias("high_value_rows"),
            count_if("is_recent_order").alias("recent_rows"),
            F.max("processing_timestamp").alias("processing_timestamp"),
        )
    )


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the status history: the time intervals that each order spent in each status."""
    change_log = Snapshot(spark, data_dir).changes
    return derived.write_status_history(
        create_temporary_environment(spark), change_log
    ).read()


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise order status transitions and the time spent in a status before each transition."""
    return history.compute_status_transitions(Snapshot(spark, data_dir).changes)


def status_outcome_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of an order ending completed, cancelled or stalled, by open status."""
    return outcomes.outcome_probabilities(Snapshot(spark, data_dir).changes)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving, duplicate and out-of-order changes per day."""
    return history.build_arrival_report(Snapshot(spark, data_dir).changes)


def nightly_status_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order counts and amounts per status as of each nightly run since the extract."""
    snapshot = Snapshot(spark, data_dir)
    return changes.compute_nightly_balances(
        snapshot.extract, snapshot.changes, EXTRACT_TIME, CHANGE_LOG_TIME
    )
