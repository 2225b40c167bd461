"""Source-to-bronze and bronze-to-silver transformations. None requires a shuffle."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnan, lit, pmod, when, xxhash64

from orderstrata import schemas
from orderstrata.functions import dates, rules
from orderstrata.sources.tables import conform_to_schema


def split_by_amount_validity(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records with floating-point amounts into bronze rows and invalid records.

    Amounts are rounded to cents, half away from zero, and NaN becomes null. Records with an
    infinite or out-of-range amount are returned unchanged in the second DataFrame.
    """
    records = conform_to_schema(records, schemas.FEED)
    decimal_amount = col("amount").try_cast(schemas.AMOUNT_TYPE)
    is_valid = col("amount").isNull() | isnan("amount") | decimal_amount.isNotNull()
    return records.where(is_valid).withColumn("amount", decimal_amount), records.where(
        ~is_valid
    )


def sales(orders: DataFrame) -> DataFrame:
    """Return the rows with a positive amount and a status."""
    return orders.where(rules.is_sale())


def filter_attributable_orders(orders: DataFrame) -> DataFrame:
    """Return the rows that have the customer id and order date needed for customer history."""
    return orders.where(col("customer_id").isNotNull() & col("order_date").isNotNull())


def with_processing_timestamp(df: DataFrame, as_of: datetime) -> DataFrame:
    """Add the run timestamp to every row as ``processing_timestamp``."""
    return df.withColumn("processing_timestamp", lit(as_of))


def curate_orders(
    bronze: DataFrame, as_of: datetime, *passthrough_cols: str
) -> DataFrame:
    """Build silver rows from ``bronze`` sales, adding calendar fields, age at ``as_of`` and flags.

    Rows are not deduplicated or normalised, and ``passthrough_cols`` are kept unchanged. Supports
    both batch and streaming DataFrames.
    """
    age_days = dates.days_since("order_date", as_of)
    enriched = sales(bronze).select(
        *schemas.ORDER_COLUMNS,
        *passthrough_cols,
        dates.order_year(),
        dates.order_month(),
        dates.order_quarter(),
        age_days.alias("days_since_order"),
        rules.is_recent(age_days).alias("is_recent_order"),
        rules.is_high_value().alias("is_high_value"),
    )
    return with_processing_timestamp(enriched, as_of)


def get_rejected_orders(bronze: DataFrame) -> DataFrame:
    """Return the rows that ``curate_orders`` drops, with amount and status rejection reasons."""
    amount = col("amount")
    amount_problem = (
        when(amount.isNull(), "missing")
        .when(amount == 0, "zero")
        .when(amount < 0, "negative")
    )
    return bronze.where(rules.is_not_sale()).select(
        *schemas.ORDER_COLUMNS,
        amount_problem.alias("amount_problem"),
        (~rules.has_status()).alias("status_missing"),
    )


def sample_customers(orders: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Return all rows for a deterministic, hash-sampled ``fraction`` of the customers.

    Sampling by customer keeps per-customer metrics accurate. Selection depends only on id and seed,
    so the sample is stable across runs and a larger fraction yields a superset.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must lie between 0 and 1: {fraction}")
    num_buckets = 2**32
    bucket = pmod(xxhash64(lit(seed), "customer_id"), num_buckets)
    return orders.where(
        col("customer_id").isNotNull() & (bucket < int(fraction * num_buckets))
    )
