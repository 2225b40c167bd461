"""Customer analytics over sales rows. As in gold, duplicate rows and all statuses are included.

Orders may be heavily skewed toward one customer. Such a customer's rows are pre-aggregated by day
or month before a window function runs, so the date range bounds the window partition size.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_if,
    first,
    inline,
    lag,
    lead,
    lit,
    struct,
    trunc,
    unix_date,
    when,
)

from orderstrata import schemas
from orderstrata.functions import dates, money, rules
from orderstrata.operators.curation import filter_attributable_orders
from orderstrata.operators.metrics import customer_metrics
from orderstrata.operators.percentiles import exact_percentiles
from orderstrata.operators.skew import (
    SlicedWindow,
    salted_join,
    sum_before,
    with_window_sums,
)
from orderstrata.sources.folders import materialize

# ABC analysis cutoffs: the cumulative percentage of total sales at which classes A and B end.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95

_QUINTILES = (20, 40, 60, 80)


def rank_customers_by_value(sales: DataFrame) -> DataFrame:
    """Rank all customers by lifetime value and add their cumulative share and ABC class.

    Ties are broken by ascending customer id.
    """
    customer_values = materialize(
        sales.where(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(money.order_total().alias("lifetime_value"))
    ).withColumn("descending", -col("lifetime_value"))
    grand_total = lit(
        customer_values.agg(money.total_or_zero("lifetime_value")).first()[0]
    )
    ranked = SlicedWindow(customer_values, [], ["descending", "customer_id"]).scan(
        customer_values,
        customers_ahead=sum_before(lit(1)),
        value_ahead=sum_before("lifetime_value"),
    )
    preceding_value = money.coalesce_zero("value_ahead")
    cumulative_value = (preceding_value + col("lifetime_value")).cast(
        schemas.TOTAL_TYPE
    )
    value_class = (
        when(preceding_value * 100 < grand_total * CLASS_A_PERCENT, "A")
        .when(preceding_value * 100 < grand_total * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "customer_id",
        "lifetime_value",
        (coalesce("customers_ahead", lit(0)) + 1).alias("value_rank"),
        cumulative_value.alias("cumulative_value"),
        money.safe_divide(cumulative_value, grand_total).alias("cumulative_share"),
        value_class.alias("value_class"),
    )


def compute_rfm_scores(sales: DataFrame, as_of: datetime) -> DataFrame:
    """Score each customer's recency, frequency and monetary value from 1 to 5 as of the run date.

    A score is 1 + floor(5 * the fraction of customers who rank strictly lower). That equals 1 plus
    the number of quintile thresholds exceeded, so twelve thresholds replace three global rankings.
    """
    past_sales = filter_attributable_orders(sales).where(
        col("order_date") <= dates.run_date(as_of)
    )
    customers = materialize(
        customer_metrics(past_sales).select(
            "customer_id",
            dates.days_since("last_order_date", as_of).alias("recency_days"),
            "total_orders",
            "lifetime_value",
        )
    )
    metrics = {
        "recency_score": (-col("recency_days")).cast(schemas.TOTAL_TYPE),
        "frequency_score": col("total_orders").cast(schemas.TOTAL_TYPE),
        "monetary_score": col("lifetime_value"),
    }
    unpivoted = customers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    thresholds = {
        row.score: [row[f"p{percent}"] for percent in _QUINTILES]
        for row in exact_percentiles(
            unpivoted, ["score"], "merit", _QUINTILES
        ).collect()
    }
    return customers.withColumns(
        {
            score: sum(
                ((metric > cutoff).cast("int") for cutoff in thresholds.get(score, [])),
                lit(1),
            )
            for score, metric in metrics.items()
        }
    )


def _aggregate_monthly_spend(sales: DataFrame) -> DataFrame:
    month = trunc("order_date", "month").alias("month")
    spend = money.order_total().alias("spent")
    return filter_attributable_orders(sales).groupBy("customer_id", month).agg(spend)


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and spend for customer cohorts defined by first order month."""
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    months_since = dates.month_index("month") - dates.month_index("cohort_month")
    by_cohort = Window.partitionBy("cohort_month").orderBy("months_since")
    size = first("active_customers").over(by_cohort)
    return (
        _aggregate_monthly_spend(sales)
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            count("*").alias("active_customers"),
            money.total("spent").alias("total_amount"),
        )
        .select(
            "cohort_month",
            "months_since",
            size.alias("cohort_size"),
            "active_customers",
            "total_amount",
            money.safe_divide("active_customers", size).alias("retention"),
            money.safe_divide(F.sum("total_amount").over(by_cohort), size).alias(
                "value_per_customer"
            ),
        )
    )


def compute_growth_accounting(sales: DataFrame) -> DataFrame:
    """Count active customers (split into new, retained and returning) and lapsed ones per month."""
    by_month = Window.partitionBy("customer_id").orderBy("month")
    prev_active = lag("month").over(by_month)
    next_active = lead("month").over(by_month)
    next_month = add_months("month", 1)
    activity_type = (
        when(prev_active.isNull(), "new")
        .when(prev_active == add_months("month", -1), "retained")
        .otherwise("returning")
    )
    lapse_month = when(~next_active.eqNullSafe(next_month), next_month)
    events = array(
        struct(col("month").alias("month_start"), activity_type.alias("kind")),
        struct(lapse_month.alias("month_start"), lit("lapsed").alias("kind")),
    )
    return (
        _aggregate_monthly_spend(sales)
        .select(events.alias("events"))
        .select(inline("events"))
        .where(col("month_start").isNotNull())
        .groupBy("month_start")
        .agg(
            count_if(col("kind") != "lapsed").alias("active_customers"),
            *(
                count_if(col("kind") == name).alias(f"{name}_customers")
                for name in ("new", "retained", "returning", "lapsed")
            ),
        )
    )


def with_point_in_time_features(sales: DataFrame) -> DataFrame:
    """Add customer features to each order, computed from orders placed before that day.

    Later orders never affect earlier ones, so the features do not leak future data into a model.
    """

    def build_features(by_day: WindowSpec) -> dict[str, Column]:
        prior_window = by_day.rangeBetween(Window.unboundedPreceding, -1)
        # Use two expanding frames, because a sliding frame would buffer a month of rows in memory.
        older_window = by_day.rangeBetween(
            Window.unboundedPreceding, -1 - rules.RECENT_DAYS
        )
        day = col("day")
        prior_value = money.coalesce_zero(F.sum("value").over(prior_window))
        older_value = money.coalesce_zero(F.sum("value").over(older_window))
        return {
            "prior_rows": coalesce(F.sum("rows").over(prior_window), lit(0)),
            "prior_value": prior_value,
            "prior_30_day_value": (prior_value - older_value).cast(schemas.TOTAL_TYPE),
            "days_since_previous": day - F.max(day).over(prior_window),
            "days_since_first": day - F.min(day).over(prior_window),
        }

    orders = filter_attributable_orders(sales).select(
        "order_id",
        "customer_id",
        "order_date",
        "amount",
        unix_date("order_date").alias("day"),
    )
    sum_exprs = {"rows": lit(1), "value": col("amount")}
    return with_window_sums(
        orders, ["customer_id"], "day", sum_exprs, build_features
    ).drop("day")


def open_order_aging(bronze: DataFrame, as_of: datetime) -> DataFrame:
    """Sum open order amounts per customer and age bucket.

    An order is closed if any of its rows has a closed status. This reads bronze because the row
    that closes an order may not have a valid amount.
    """
    closed_ids = bronze.where(rules.is_closed()).select("order_id").dropna().distinct()
    candidates = bronze.where(rules.is_open() & rules.has_positive_amount())
    age_days = dates.days_since("order_date", as_of)
    age_buckets: dict[str, Column] = {
        "recent_amount": age_days <= 30,
        "amount_31_to_90": age_days.between(31, 90),
        "amount_over_90": age_days > 90,
        "undated_amount": age_days.isNull(),
    }
    return (
        salted_join(candidates, closed_ids, ["order_id"], "anti")
        .groupBy("customer_id")
        .agg(
            count("*").alias("open_rows"),
            *(
                money.coalesce_zero(money.order_total(where=in_bucket)).alias(name)
                for name, in_bucket in age_buckets.items()
            ),
            F.min("order_date").alias("oldest_order_date"),
        )
    )
