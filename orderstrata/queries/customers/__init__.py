"""Customer reports over the current extract."""

from pyspark.sql import DataFrame, SparkSession

from orderstrata.operators import customers, metrics
from orderstrata.queries.snapshot import EXTRACT_TIME, Snapshot


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, lifetime value, average order value, order dates and tenure per customer."""
    return metrics.customer_metrics(Snapshot(spark, data_dir).silver)


def customer_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by lifetime value and classify them by cumulative share of sales."""
    return customers.rank_customers_by_value(Snapshot(spark, data_dir).silver)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(Snapshot(spark, data_dir).silver, EXTRACT_TIME)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and spend in subsequent months for each monthly cohort of new customers."""
    return customers.cohort_retention(Snapshot(spark, data_dir).silver)


def customer_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned customers per month."""
    return customers.compute_growth_accounting(Snapshot(spark, data_dir).silver)


def customer_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its customer's point-in-time metrics from before the order date."""
    return customers.with_point_in_time_features(Snapshot(spark, data_dir).silver)


def open_order_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each customer's open order amounts by age bucket."""
    return customers.open_order_aging(Snapshot(spark, data_dir).extract, EXTRACT_TIME)
