"""Forecast each customer's repeat-purchase probability and spend over the next 90 days.

Both models train on point-in-time snapshots from ``build_snapshots``, taken at the dates from
``get_training_cutoffs`` and labelled with later outcomes. They score snapshots at a later cut-off.
"""

import json
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    tanh,
    when,
)

from orderstrata.functions import money
from orderstrata.models import regression
from orderstrata.operators.curation import filter_attributable_orders
from orderstrata.sources import folders

HORIZON_DAYS = 90

# Train on the latest complete horizon, and on the same season a year ago.
LOOK_BACK_DAYS = (HORIZON_DAYS, 365)

# An order's weight in a customer's order rate decays to 1/e over this many days.
MEMORY_DAYS = 240

# Approximate thresholds for logarithmic damping of an account's orders per horizon, and of a
# customer's busiest day (as a multiple of their typical day). This stops one account from
# dominating training, and a burst from inflating the order rate.
LARGE_ACCOUNT_ORDERS = 20
BURST_DAYS = 5

# Soft caps on the days since an order and the order days missed; larger values add little signal.
MAX_AGE_DAYS = 4 * 365
MAX_MISSED_DAYS = 20

# A customer's order amount is smoothed towards the overall mean, weighted as this many order days.
PRIOR_DAYS = 1


def get_training_cutoffs(cutoff: date) -> list[date]:
    """Return earlier cut-offs whose horizons end before ``cutoff``, to avoid data leakage."""
    return [cutoff - timedelta(days=days) for days in LOOK_BACK_DAYS]


def build_snapshots(sales: DataFrame, *cutoffs: date) -> DataFrame:
    """Aggregate history and next-horizon outcomes per cut-off and customer with earlier orders."""
    age = datediff("cutoff", "order_date")
    rows = col("rows")
    is_past = age > 0
    in_prev_horizon = age.between(1, HORIZON_DAYS)
    in_next_horizon = age.between(1 - HORIZON_DAYS, 0)
    past_rows = when(is_past, rows)
    decayed_rows = past_rows * exp(-age / MEMORY_DAYS)
    daily_baseline = (F.sum(past_rows) - F.max(past_rows) + 1) / greatest(
        count_if(is_past), lit(1)
    )
    burst_excess = F.max(decayed_rows) - _log_scale(
        F.max(decayed_rows), BURST_DAYS * daily_baseline
    )
    return (
        _aggregate_customer_days(sales)
        # Repartition before the explode to avoid shuffling each day once per cut-off.
        .repartition("customer_id")
        .withColumn("cutoff", explode(lit(list(cutoffs))))
        .groupBy("customer_id", "cutoff")
        .agg(
            F.sum(past_rows).alias("history_rows"),
            F.min(when(is_past, col("order_date"))).alias("first_order_date"),
            F.max(when(is_past, col("order_date"))).alias("last_order_date"),
            (F.sum(decayed_rows) - burst_excess).alias("weighted_rows"),
            count_if(is_past).alias("order_days"),
            avg(when(is_past, col("log_amount"))).alias("log_amount"),
            money.total_or_zero("spent", where=in_prev_horizon).alias("previous_value"),
            F.sum(when(in_next_horizon, rows).otherwise(0)).alias("actual_rows"),
            money.total_or_zero("spent", where=in_next_horizon).alias("actual_value"),
        )
        .where(col("history_rows") > 0)
    )


def _aggregate_customer_days(sales: DataFrame) -> DataFrame:
    return (
        filter_attributable_orders(sales)
        .groupBy("customer_id", "order_date")
        .agg(
            count("*").alias("rows"),
            money.order_total().alias("spent"),
            avg(log("amount")).alias("log_amount"),
        )
    )


def train_repeat_purchase(earlier: DataFrame, folder: str) -> None:
    """Train on ``earlier`` snapshots to predict a repeat purchase within the horizon."""
    examples = earlier.withColumns(
        {"label": (col("actual_rows") > 0).cast("double"), "weight": lit(1.0)}
    )
    regression.fit(examples, _repeat_features(), "binomial", folder)


def score_repeat_purchase(customers: DataFrame, folder: str) -> DataFrame:
    """Add ``repeat_probability`` to the snapshots of ``customers``."""
    return regression.predict(
        customers, _repeat_features(), folder, "repeat_probability"
    )


def train_value_forecast(earlier: DataFrame, folder: str) -> None:
    """Fit the ratios of future to past order rate and order amount on ``earlier`` snapshots.

    Amounts are averaged on a log scale, and the ratios of future to past amounts on a square-root
    scale. This limits the effect of mistyped amounts, and no step depends on the currency's scale.
    """
    order_rate = _recent_order_rate()
    account_size = greatest(order_rate, "actual_rows")
    damping = _log_scale(account_size, LARGE_ACCOUNT_ORDERS) / account_size
    examples = earlier.withColumns(
        {"label": col("actual_rows") / order_rate, "weight": order_rate * damping}
    )
    regression.fit(examples, _retention_features(), "poisson", f"{folder}/pace")

    overall_log_amount = earlier.agg(avg("log_amount")).first()[0] or 0.0
    ratio = money.safe_divide("actual_value", "actual_rows") / _smoothed_amount(
        overall_log_amount
    )
    weight = log1p("actual_rows")
    markup = earlier.agg(
        money.safe_divide(F.sum(weight * sqrt(ratio)), F.sum(weight)) ** 2
    ).first()[0]
    params = {"overall_log_amount": overall_log_amount, "markup": markup or 1.0}
    folders.write_text(
        earlier.sparkSession, f"{folder}/amounts.json", json.dumps(params)
    )


def score_value_forecast(customers: DataFrame, folder: str) -> DataFrame:
    """Add ``predicted_value``, expected orders x expected amount, to snapshots of ``customers``."""
    params = json.loads(
        folders.read_text(customers.sparkSession, f"{folder}/amounts.json")
    )
    scored = regression.predict(
        customers, _retention_features(), f"{folder}/pace", "pace_kept"
    )
    expected_amount = _smoothed_amount(params["overall_log_amount"]) * params["markup"]
    return scored.withColumn(
        "predicted_value", _recent_order_rate() * col("pace_kept") * expected_amount
    )


def _smoothed_amount(overall_log_amount: float) -> Column:
    days = col("order_days")
    smoothed = (days * col("log_amount") + PRIOR_DAYS * overall_log_amount) / (
        days + PRIOR_DAYS
    )
    return exp(smoothed)


def _log_scale(value: Column, scale: Column | float) -> Column:
    """Dampen ``value`` with asinh: roughly linear below ``scale`` and logarithmic above it."""
    return asinh(value / scale) * scale


def _soft_cap(value: Column, scale: float) -> Column:
    """Cap ``value`` with tanh: roughly linear for small values and saturating at ``scale``."""
    return tanh(value / scale) * scale


def _capped_days_since(date_col: str) -> Column:
    """Return the days up to the cut-off, soft-capped because decades-old dates are likely wrong."""
    return _soft_cap(datediff("cutoff", date_col) - 1, MAX_AGE_DAYS)


def _recent_order_rate() -> Column:
    """Return recent orders per horizon. An extra month of exposure smooths new customers' rates."""
    exposure_days = MEMORY_DAYS * -expm1(
        -_capped_days_since("first_order_date") / MEMORY_DAYS
    )
    return HORIZON_DAYS * (col("weighted_rows") + 0.1) / (exposure_days + 30)


def _retention_features() -> list[Column]:
    """Return customer retention features. All are bounded, even for the largest account."""
    recency = _capped_days_since("last_order_date")
    tenure = _capped_days_since("first_order_date")
    daily_order_prob = -expm1(-col("history_rows") / (tenure - recency + HORIZON_DAYS))
    order_days_missed = _soft_cap(recency * daily_order_prob, MAX_MISSED_DAYS)
    return [
        sqrt(recency / 365),
        sqrt(tenure / 365),
        log1p(order_days_missed),
        order_days_missed / 5,
        1 / sqrt("history_rows"),
        1 / (1 + _recent_order_rate()),
    ]


def _repeat_features() -> list[Column]:
    return [log1p(_recent_order_rate()), *_retention_features()]
