"""Individual steps of the nightly job, for debugging unexpected results one rule at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from orderstrata import schemas
from orderstrata.functions import dates, rules
from orderstrata.operators import curation, metrics, quality
from orderstrata.queries.snapshot import (
    EXTRACT_TIME,
    PRIOR_EXTRACT_TIME,
    Snapshot,
    create_temporary_environment,
)


def conform_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the feed to the bronze schema, dropping records whose amount does not fit it."""
    valid_df, _ = curation.split_by_amount_validity(Snapshot(spark, data_dir).feed)
    return valid_df


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extract to bronze and read it back. The round trip must be lossless."""
    bronze = create_temporary_environment(spark).bronze
    bronze.replace(Snapshot(spark, data_dir).extract)
    return bronze.read()


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll bronze back to the prior extract, which must fully overwrite the current load."""
    snapshot = Snapshot(spark, data_dir)
    bronze = create_temporary_environment(spark).bronze
    bronze.replace(snapshot.extract)
    bronze.replace(snapshot.prior_extract)
    return bronze.read()


def filter_positive_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that pass silver's amount filter."""
    return Snapshot(spark, data_dir).extract.where(rules.has_positive_amount())


def filter_status_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that pass silver's status filter."""
    return Snapshot(spark, data_dir).extract.where(rules.has_status())


def order_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the calendar year from each order date."""
    return Snapshot(spark, data_dir).extract.select(
        "order_id", "order_date", dates.order_year()
    )


def order_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the month of the year from each order date."""
    return Snapshot(spark, data_dir).extract.select(
        "order_id", "order_date", dates.order_month()
    )


def order_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the calendar quarter from each order date."""
    return Snapshot(spark, data_dir).extract.select(
        "order_id", "order_date", dates.order_quarter()
    )


def days_since_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's age in days as of the run date."""
    age_days = dates.days_since("order_date", EXTRACT_TIME).alias("days_since_order")
    return Snapshot(spark, data_dir).extract.select("order_id", "order_date", age_days)


def flag_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag orders that are at most 30 days old."""
    order_age_df = days_since_order(spark, data_dir)
    return order_age_df.withColumn(
        "is_recent_order", rules.is_recent("days_since_order")
    )


def flag_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag orders with an amount above 500."""
    is_high_value = rules.is_high_value().alias("is_high_value")
    return Snapshot(spark, data_dir).extract.select("order_id", "amount", is_high_value)


def processing_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the run's processing timestamp to every row."""
    return curation.with_processing_timestamp(
        Snapshot(spark, data_dir).extract, EXTRACT_TIME
    )


def project_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gold rows without writing any tables."""
    return metrics.gold_rows(Snapshot(spark, data_dir).silver, EXTRACT_TIME)


def customer_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of days between each customer's first and last order."""
    customer_metrics_df = metrics.customer_metrics(Snapshot(spark, data_dir).silver)
    return customer_metrics_df.select("customer_id", "customer_tenure_days")


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the extract."""
    return metrics.compute_table_totals(Snapshot(spark, data_dir).extract).select(
        "row_count"
    )


def grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total order amount in silver."""
    return metrics.compute_table_totals(Snapshot(spark, data_dir).silver).select(
        "total_amount"
    )


def report_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver's row count and total amount, with the run date and timestamp."""
    totals_df = metrics.compute_table_totals(Snapshot(spark, data_dir).silver)
    return metrics.with_report_timestamp(totals_df, EXTRACT_TIME)


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the amount check on the raw extract, which unlike silver can have negative amounts."""
    return quality.check_non_negative(Snapshot(spark, data_dir).extract).drop(
        "violations"
    )


def check_status_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the status check on the raw extract."""
    return quality.check_status_domain(Snapshot(spark, data_dir).extract).drop(
        "violations"
    )


def check_totals_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check current silver totals against stale gold rows built from the prior extract."""
    snapshot = Snapshot(spark, data_dir)
    stale_gold_df = metrics.gold_rows(snapshot.prior_silver, PRIOR_EXTRACT_TIME)
    return quality.check_totals_match(snapshot.silver, stale_gold_df).drop("violations")


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five rows of the extract with the highest order IDs."""
    sort_order = [desc_nulls_last(name) for name in schemas.ORDER_COLUMNS]
    return metrics.preview(Snapshot(spark, data_dir).extract, 5, sort_order)
