"""Sales reports over the silver rows of the current extract."""

from pyspark.sql import DataFrame, SparkSession

from orderstrata.operators import metrics, sales
from orderstrata.queries.snapshot import EXTRACT_TIME, Snapshot


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and the total, average, max and min amount by month and status."""
    return metrics.monthly_sales(Snapshot(spark, data_dir).silver, EXTRACT_TIME)


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales and distinct customers by month, quarter and year, with a grand total."""
    return sales.period_rollup(Snapshot(spark, data_dir).silver)


def status_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales pivoted by status, with the cancellation rate."""
    return sales.status_mix(Snapshot(spark, data_dir).silver)


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month, year-over-year and year-to-date sales by month and status."""
    return sales.monthly_growth(
        metrics.gold_rows(Snapshot(spark, data_dir).silver, EXTRACT_TIME)
    )


def rolling_30_day_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling sales and distinct customers for each day, over orders at most 30 days old."""
    return sales.compute_rolling_sales(Snapshot(spark, data_dir).silver, days=30)


def recent_high_value_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by status, broken down by the recent and high-value flags."""
    return sales.sales_by_flags(Snapshot(spark, data_dir).silver)


def top_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers for each month and their share of monthly sales."""
    return sales.get_top_customers(Snapshot(spark, data_dir).silver, count=10)


def processing_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact percentiles of the time from order placement to close, by month and outcome."""
    return sales.compute_processing_times(Snapshot(spark, data_dir).silver)
