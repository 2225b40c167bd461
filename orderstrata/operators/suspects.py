"""Detects likely errors in sales: duplicate orders, and amounts off by a decimal place."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, xxhash64

from orderstrata.functions import dates
from orderstrata.operators.percentiles import medians_from_counts
from orderstrata.operators.presence import split_by_bloom_filter
from orderstrata.operators.skew import SlicedWindow, last_before
from orderstrata.sources.folders import materialize


def find_duplicate_orders(sales: DataFrame, within_seconds: int = 600) -> DataFrame:
    """Return orders placed at most ``within_seconds`` after one with the same customer and amount.

    Each result includes the previous order and the first order in the chain. Rows are deduplicated
    to each order's earliest ``created_at``, so an order is never flagged as a duplicate of itself.
    """
    keys = ["customer_id", "amount"]
    order_by = ["created_at", "order_id"]
    rows = sales.select(*keys, *order_by).dropna()
    window = SlicedWindow(rows, keys, order_by)
    deduplicated = (
        window.gather(rows)
        .groupBy(*keys, "order_id")
        .agg(F.min("created_at").alias("created_at"))
    )

    gap_micros = dates.micros_between("previous_at", "created_at")
    is_duplicate = coalesce(
        gap_micros <= within_seconds * dates.MICROS_PER_SECOND, lit(False)
    )
    with_previous = window.first_pass(
        deduplicated,
        previous_order_id=last_before("order_id"),
        previous_at=last_before("created_at"),
    ).withColumn("follows", is_duplicate)
    chain_start = when(~col("follows"), col("order_id"))
    return (
        window.scan(with_previous, first_order_id=last_before(chain_start))
        .where("follows")
        .select(*deduplicated.columns, "previous_order_id", "first_order_id")
    )


def find_amount_outliers(
    sales: DataFrame, factor: int = 10, min_rows: int = 5
) -> DataFrame:
    """Return rows strictly more than ``factor`` times above or below their customer's exact median.

    Customers with fewer than ``min_rows`` rows have no reliable baseline and are skipped.

    The orders are scanned twice: to count each customer's amounts, and to fetch the few outlier
    rows. No other row is shuffled.
    """
    rows = sales.where(col("customer_id").isNotNull()).select(
        "order_id", "customer_id", "order_date", "amount"
    )
    amount, median = col("amount"), col("median")
    direction = when(amount > median * factor, "high").when(
        amount * factor < median, "low"
    )
    keys = ["customer_id", "amount"]
    amount_counts = materialize(rows.groupBy(keys).agg(count("*").alias("copies")))
    medians = materialize(medians_from_counts(amount_counts, ["customer_id"], "amount"))
    with_medians = amount_counts.join(
        medians.where(col("row_count") >= min_rows), "customer_id"
    )
    outliers = materialize(with_medians.where(direction.isNotNull()))
    hashed = (df.withColumn("pair", xxhash64(*keys)) for df in (rows, outliers))
    candidates, _ = split_by_bloom_filter(*hashed, "pair")
    return candidates.join(outliers, keys).select(
        *rows.columns,
        median.alias("median_amount"),
        col("row_count").alias("customer_rows"),
        direction.alias("direction"),
    )
