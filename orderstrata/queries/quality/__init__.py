"""Data quality queries: checks, rejected rows, profiling and reconciliation between runs."""

from pyspark.sql import DataFrame, SparkSession

from orderstrata.operators import metrics, profiling, quality, reconciliation, suspects
from orderstrata.plans import layers
from orderstrata.queries.snapshot import (
    EXTRACT_TIME,
    PRIOR_EXTRACT_TIME,
    Snapshot,
    create_temporary_environment,
)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store silver and gold, and run the amount, status and totals checks on them."""
    dev = create_temporary_environment(spark)
    dev.silver.replace(Snapshot(spark, data_dir).silver)
    layers.build_gold(dev, EXTRACT_TIME)
    return quality.quality_report(dev.silver.read(), dev.gold.read()).drop("violations")


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and return the quarantined rows with their reject reasons."""
    dev = create_temporary_environment(spark)
    dev.bronze.replace(Snapshot(spark, data_dir).extract)
    return layers.build_silver_with_rejects(dev, EXTRACT_TIME).read()


def bronze_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of each source field rule in the raw extract, by month."""
    extract_df = Snapshot(spark, data_dir).extract
    return quality.check_rules_by_month(
        extract_df, quality.build_source_rules(EXTRACT_TIME)
    )


def invalid_status_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid status value with its total amount and a suggested correction."""
    return quality.invalid_statuses(Snapshot(spark, data_dir).silver)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile current silver against a stale gold table built from the prior extract."""
    snapshot = Snapshot(spark, data_dir)
    dev = create_temporary_environment(spark)
    dev.gold.replace(metrics.gold_rows(snapshot.prior_silver, PRIOR_EXTRACT_TIME))
    dev.silver.replace(snapshot.silver)
    return reconciliation.reconcile_layers(dev.silver.read(), dev.gold.read())


def gold_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the change in monthly sales between the prior and current extracts by cause."""
    snapshot = Snapshot(spark, data_dir)
    return reconciliation.explain_restatement(snapshot.prior_silver, snapshot.silver)


def extract_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that were added, removed or changed since the prior extract."""
    snapshot = Snapshot(spark, data_dir)
    return reconciliation.diff_extracts(snapshot.prior_extract, snapshot.extract)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each extract column: nulls, distinct values, range and most frequent value."""
    return profiling.profile_columns(Snapshot(spark, data_dir).extract)


def order_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the extract's order IDs, which the source assigns sequentially."""
    return profiling.find_id_gaps(Snapshot(spark, data_dir).extract)


def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the field names and value types in the landed JSON, including undeclared ones."""
    return profiling.profile_json_fields(Snapshot(spark, data_dir).json_lines)


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily row counts with the weekday baseline to detect outages and duplicate loads."""
    return profiling.check_daily_volume(Snapshot(spark, data_dir).extract)


def suspected_double_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate orders: the same customer and amount within ten minutes."""
    return suspects.find_duplicate_orders(Snapshot(spark, data_dir).silver)


def customer_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders above ten times, or below a tenth of, the customer's median amount."""
    return suspects.find_amount_outliers(Snapshot(spark, data_dir).silver)
