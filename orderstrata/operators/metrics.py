"""Gold layer aggregations: monthly sales, customer metrics and table-level totals."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, lit

from orderstrata import schemas
from orderstrata.functions import dates, money


def with_report_timestamp(df: DataFrame, as_of: datetime) -> DataFrame:
    """Add the run's date and time as ``report_date`` and ``report_timestamp``."""
    return df.withColumns(
        {"report_date": lit(dates.run_date(as_of)), "report_timestamp": lit(as_of)}
    )


def monthly_sales(silver: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the order count and the total, average, max and min amount per month and status.

    Rows with a null order id are included in the total and the average, but not in the count.
    """
    aggregated = silver.groupBy(*schemas.GOLD_KEYS).agg(
        count("order_id").alias("order_count"),
        money.order_total().alias("total_amount"),
        money.order_mean().alias("avg_amount"),
        F.max("amount").alias("max_amount"),
        F.min("amount").alias("min_amount"),
    )
    return with_report_timestamp(aggregated, as_of)


def gold_rows(silver: DataFrame, as_of: datetime) -> DataFrame:
    """Return monthly sales projected to the gold table's columns."""
    return monthly_sales(silver, as_of).select(*schemas.GOLD.names)


def tenure_days(first_order: Column, last_order: Column) -> Column:
    """Return the days between a customer's first and last order, or 0 for a single order."""
    return datediff(last_order, first_order)


def customer_metrics(sales: DataFrame) -> DataFrame:
    """Compute order count, lifetime value, average order value, order dates and tenure per customer.

    Includes all statuses. Rows with a null customer id form one group. Supports streaming input.
    """
    first_order = F.min("order_date")
    last_order = F.max("order_date")
    return sales.groupBy("customer_id").agg(
        count("order_id").alias("total_orders"),
        money.order_total().alias("lifetime_value"),
        money.order_mean().alias("avg_order_value"),
        last_order.alias("last_order_date"),
        first_order.alias("first_order_date"),
        tenure_days(first_order, last_order).alias("customer_tenure_days"),
    )


def customer_months(silver: DataFrame) -> DataFrame:
    """Compute partial aggregates per customer and month for ``roll_up_customer_months``."""
    return silver.groupBy("customer_id", *schemas.MONTH_KEYS).agg(
        count("*").alias("row_count"),
        count("order_id").alias("order_count"),
        money.order_total().alias("total_amount"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def roll_up_customer_months(monthly_metrics: DataFrame) -> DataFrame:
    """Compute ``customer_metrics`` from the output of ``customer_months`` instead of from orders."""
    first_order = F.min("first_order_date")
    last_order = F.max("last_order_date")
    return monthly_metrics.groupBy("customer_id").agg(
        F.sum("order_count").alias("total_orders"),
        money.total("total_amount").alias("lifetime_value"),
        money.safe_divide(money.total("total_amount"), F.sum("row_count")).alias(
            "avg_order_value"
        ),
        last_order.alias("last_order_date"),
        first_order.alias("first_order_date"),
        tenure_days(first_order, last_order).alias("customer_tenure_days"),
    )


def compute_table_totals(df: DataFrame, amount_col: str = "amount") -> DataFrame:
    """Return one row with ``row_count`` and ``total_amount``, which is null if there are no amounts."""
    sum_fn = (
        money.order_total
        if df.schema[amount_col].dataType == schemas.AMOUNT_TYPE
        else money.total
    )
    return df.agg(
        count("*").alias("row_count"), sum_fn(amount_col).alias("total_amount")
    )


def preview(
    df: DataFrame, num_rows: int, order_by: Sequence[str | Column] = ()
) -> DataFrame:
    """Return up to ``num_rows`` rows: arbitrary ones (cheap) or the first by ``order_by`` (full scan)."""
    return (df.orderBy(*order_by) if order_by else df).limit(num_rows)
