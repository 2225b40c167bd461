"""Approximate aggregations that shuffle bounded-size sketches instead of orders or customers."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
)

from orderstrata import schemas
from orderstrata.operators.curation import filter_attributable_orders

# A theta sketch of 2^14 hashes is exact up to that many customers and has a standard error of 0.8%
# above that. Unlike HyperLogLog, its estimate does not depend on row order.
SKETCH_LOG2_SIZE = 14

# Each task emits one sketch per group for merging. Capping the number of tasks keeps the merge
# size bounded as the data grows.
MAX_SKETCHING_TASKS = 8192


def monthly_customer_sketches(sales: DataFrame) -> DataFrame:
    """Compute ``row_count`` and a mergeable theta sketch of ``customers`` per ``month_start``."""
    return (
        filter_attributable_orders(sales)
        .coalesce(MAX_SKETCHING_TASKS)
        .groupBy(trunc("order_date", "month").alias("month_start"))
        .agg(
            count("*").alias("row_count"),
            theta_sketch_agg("customer_id", SKETCH_LOG2_SIZE).alias("customers"),
        )
    )


def estimate_distinct_customers_by_period(monthly_sketches: DataFrame) -> DataFrame:
    """Merge sketches into row counts and customer estimates by month, quarter, year and grand total."""
    merged_sketch = theta_union_agg("customers", SKETCH_LOG2_SIZE)
    aggregations = (
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        theta_sketch_estimate(merged_sketch).alias("approx_customers"),
    )
    levels = explode(lit(["month", "quarter", "year"]))
    period_start = call_function("trunc", col("month_start"), col("period_level"))
    period_totals = (
        monthly_sketches.withColumn("period_level", levels)
        .groupBy("period_level", period_start.alias("period_start"))
        .agg(*aggregations)
    )
    grand_total = monthly_sketches.agg(
        lit("total").alias("period_level"), *aggregations
    )
    return period_totals.unionByName(grand_total, allowMissingColumns=True)


def estimate_amount_quantiles(
    silver: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate amount percentiles per month.

    Each estimate is an observed amount with a relative rank error of at most ``rank_error``.
    """
    fractions = [p / 100 for p in percentiles]
    quantiles = percentile_approx("amount", fractions, math.ceil(1 / rank_error))
    percentile_pairs = arrays_zip(
        lit(list(percentiles)).alias("percentile_rank"),
        col("amounts").alias("approx_amount"),
    )
    return (
        silver.coalesce(MAX_SKETCHING_TASKS)
        .groupBy(*schemas.MONTH_KEYS)
        .agg(count("*").alias("row_count"), quantiles.alias("amounts"))
        .select("*", inline(percentile_pairs))
        .select(*schemas.MONTH_KEYS, "percentile_rank", "row_count", "approx_amount")
    )


def find_heavy_hitter_customers(orders: DataFrame, share: float = 0.002) -> DataFrame:
    """Find all customers that account for at least ``share`` of the rows with a customer id.

    The result may include customers below ``share``, but none below half of it. The error in
    ``approx_rows`` is at most ``share * total_rows / 4``.
    """
    # A frequent-items sketch that tracks m items has a count error below 3 / m of all rows.
    max_items_tracked = math.ceil(12 / share)
    candidates = call_function(
        "approx_top_k",
        col("customer_id"),
        lit(math.ceil(2 / share)),
        lit(max_items_tracked),
    )
    return (
        orders.where(col("customer_id").isNotNull())
        .coalesce(MAX_SKETCHING_TASKS)
        .agg(candidates.alias("candidates"), count("*").alias("total_rows"))
        .select(inline("candidates").alias("customer_id", "approx_rows"), "total_rows")
        .where(col("approx_rows") >= 0.75 * share * col("total_rows"))
    )
