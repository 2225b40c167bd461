"""Sales reports over the silver layer. As in gold, duplicate rows and all statuses are included."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    call_function,
    col,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    get,
    grouping_id,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from orderstrata import schemas
from orderstrata.functions import dates, money, rules
from orderstrata.operators.curation import filter_attributable_orders
from orderstrata.operators.percentiles import exact_percentiles


def period_rollup(silver: DataFrame) -> DataFrame:
    """Roll up sales and exact distinct customer counts by month, quarter, year and grand total.

    A customer is counted in their first active month of each period. This makes the counts additive,
    so the rollup runs over one row per month instead of shuffling each customer once per level.
    Rows with a null order date count only in the grand total, which is reported even for empty input.
    """
    period_cols = ("order_year", "order_quarter", "order_month")
    levels = ("total", "year", "quarter", "month")
    aggregations = {
        "order_count": F.count("order_id"),
        "amount": money.order_total(),
        "amounts": F.count("amount"),
        "high_value_rows": count_if("is_high_value"),
    }
    customer_window = Window.partitionBy("customer_id").orderBy(*period_cols)
    first_month_flags = {}
    for depth, level in enumerate(levels):
        period_key = struct("customer_id", *period_cols[:depth])
        is_first = ~period_key.eqNullSafe(lag(period_key).over(customer_window))
        first_month_flags[level] = (is_first & col("customer_id").isNotNull()).cast(
            "int"
        )
    metric_cols = [*aggregations, *levels]
    monthly_totals = (
        silver.groupBy(*period_cols, "customer_id")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .withColumns(first_month_flags)
        .groupBy(*period_cols)
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
    )
    # A rollup of empty input has no grand total, so add an all-zero row with null period columns.
    zero_row = silver.sparkSession.range(1, numPartitions=1).select(
        *(lit(0).alias(name) for name in metric_cols)
    )
    depth = len(period_cols) - bit_count(grouping_id())
    return (
        monthly_totals.unionByName(zero_row, allowMissingColumns=True)
        .rollup(*period_cols)
        .agg(depth.alias("depth"), *(F.sum(name).alias(name) for name in metric_cols))
        .where((col("depth") == 0) | col("order_year").isNotNull())
        .select(
            get(lit(list(levels)), "depth").alias("period_level"),
            *period_cols,
            "order_count",
            col("amount").cast(schemas.TOTAL_TYPE).alias("total_amount"),
            money.safe_divide("amount", "amounts").alias("avg_amount"),
            "high_value_rows",
            get(array(*levels), "depth").alias("customer_count"),
        )
    )


def status_mix(silver: DataFrame) -> DataFrame:
    """Pivot monthly sales by status and compute the cancellation rate among closed rows."""
    status = col("status")
    return silver.groupBy(*schemas.MONTH_KEYS).agg(
        F.count("*").alias("row_count"),
        *(
            money.coalesce_zero(money.order_total(where=status == name)).alias(
                f"{name}_amount"
            )
            for name in rules.VALID_STATUSES
        ),
        money.coalesce_zero(money.order_total(where=rules.has_invalid_status())).alias(
            "other_amount"
        ),
        money.safe_divide(
            count_if(status == "cancelled"), count_if(rules.is_closed())
        ).alias("cancellation_rate"),
    )


def monthly_growth(gold: DataFrame) -> DataFrame:
    """Compute year-to-date sales and month-over-month and year-over-year growth per dated gold row.

    Growth is null if the comparison month had no sales for that status.
    """
    month_index = col("order_year") * 12 + col("order_month")
    status_window = Window.partitionBy("status").orderBy(month_index)
    year_window = Window.partitionBy("status", "order_year").orderBy("order_month")
    year_to_date = F.sum("total_amount").over(year_window).cast(schemas.TOTAL_TYPE)

    def compute_growth(lag_months: int) -> Column:
        baseline = F.max("total_amount").over(
            status_window.rangeBetween(-lag_months, -lag_months)
        )
        return money.safe_divide(col("total_amount") - baseline, baseline)

    return (
        gold.where(col("order_year").isNotNull())
        .withColumns(
            {"month_growth": compute_growth(1), "year_growth": compute_growth(12)}
        )
        .select(
            *schemas.GOLD_KEYS,
            "total_amount",
            year_to_date.alias("year_to_date_amount"),
            "month_growth",
            "year_growth",
        )
    )


def compute_rolling_sales(
    silver: DataFrame, days: int = rules.RECENT_DAYS
) -> DataFrame:
    """Compute daily rolling row counts, sales and exact distinct customers.

    The window includes orders up to ``days`` old. Only daily aggregates, never individual orders,
    are exploded across it. A customer is counted once per day because each of their order dates
    applies only until their next one.
    """
    daily_totals = (
        silver.where(col("order_date").isNotNull())
        .groupBy("customer_id", "order_date")
        .agg(F.count("*").alias("rows"), money.order_total().alias("amount"))
    )
    # A customer has at most one row per date here, which bounds the window partition size.
    next_order_date = lead("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    covered_days = least(datediff(next_order_date, "order_date"), lit(days + 1))
    age = col("age")
    return (
        daily_totals.withColumn("covered_days", covered_days)
        .groupBy("order_date", "covered_days")
        .agg(
            F.sum("rows").alias("rows"),
            money.total("amount").alias("amount"),
            F.count("customer_id").alias("customers"),
        )
        .withColumn("age", explode(sequence(lit(0), lit(days))))
        .groupBy(date_add("order_date", age).alias("report_date"))
        .agg(
            money.total_or_zero("amount", where=age == 0).alias("day_amount"),
            F.sum("rows").alias("window_rows"),
            money.total("amount").alias("window_amount"),
            F.sum(when(age < col("covered_days"), col("customers")).otherwise(0)).alias(
                "active_customers"
            ),
        )
    )


def sales_by_flags(silver: DataFrame) -> DataFrame:
    """Aggregate order count, customer count and sales by status and the recent and high-value flags."""
    status_total = F.sum("total_amount").over(Window.partitionBy("status"))
    return (
        silver.groupBy("status", "is_recent_order", "is_high_value")
        .agg(
            F.count("order_id").alias("order_count"),
            count_distinct("customer_id").alias("customer_count"),
            money.order_total().alias("total_amount"),
        )
        .withColumn("share_of_status", money.safe_divide("total_amount", status_total))
    )


def get_top_customers(silver: DataFrame, count: int = 10) -> DataFrame:
    """Return each month's top ``count`` customers and their share of all known customers' sales.

    Customers are ranked by total amount, with ties broken by ascending customer id.
    """
    orders = filter_attributable_orders(silver)
    monthly_totals = orders.groupBy(*schemas.MONTH_KEYS).agg(
        money.order_total().alias("month_amount")
    )
    customer_totals = orders.groupBy(*schemas.MONTH_KEYS, "customer_id").agg(
        F.count("order_id").alias("order_count"),
        money.order_total().alias("total_amount"),
    )
    # Spark applies the rank limit before the shuffle too, so a month's task sees only candidates.
    rank_window = Window.partitionBy(*schemas.MONTH_KEYS).orderBy(
        desc("total_amount"), "customer_id"
    )
    return (
        customer_totals.withColumn("customer_rank", row_number().over(rank_window))
        .where(col("customer_rank") <= count)
        .join(monthly_totals, list(schemas.MONTH_KEYS))
        .select(
            *schemas.MONTH_KEYS,
            "customer_rank",
            "customer_id",
            "order_count",
            "total_amount",
            money.safe_divide("total_amount", "month_amount").alias("share_of_month"),
        )
    )


def compute_processing_times(
    silver: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles of time to close, in whole seconds, per month and closed status.

    Rows with a null timestamp, or with ``updated_at`` before ``created_at``, are excluded.
    """
    duration_micros = dates.micros_between("created_at", "updated_at")
    durations = silver.where(rules.is_closed() & (duration_micros >= 0)).select(
        *schemas.GOLD_KEYS,
        call_function("div", duration_micros, lit(dates.MICROS_PER_SECOND)).alias(
            "seconds"
        ),
    )
    exceeds_sla = col("seconds") > rules.CLOSE_WITHIN_HOURS * dates.SECONDS_PER_HOUR
    return exact_percentiles(
        durations, schemas.GOLD_KEYS, "seconds", percentiles, over_24_hours=exceeds_sla
    ).withColumnsRenamed({f"p{p}": f"p{p}_seconds" for p in percentiles})
