"""Registry of reports over an environment's stored layers. Each reads only the layers it needs."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from orderstrata.functions import dates
from orderstrata.models import daily_orders
from orderstrata.operators import (
    curation,
    customers,
    metrics,
    profiling,
    quality,
    reconciliation,
    sales,
    sketches,
    suspects,
)
from orderstrata.sources.environments import Environment

ReportBuilder = Callable[[Environment, datetime], DataFrame]


def _build_rule_checks_report(environment: Environment, as_of: datetime) -> DataFrame:
    return quality.check_rules_by_month(
        environment.bronze.read(), quality.build_source_rules(as_of)
    )


def _build_reconciliation_report(environment: Environment, _: datetime) -> DataFrame:
    return reconciliation.reconcile_layers(
        environment.silver.read(), environment.gold.read()
    )


def _build_daily_forecast_report(
    environment: Environment, as_of: datetime
) -> DataFrame:
    silver = environment.silver.read()
    return daily_orders.forecast(
        silver, daily_orders.train(silver, dates.run_date(as_of))
    )


REPORTS: dict[str, ReportBuilder] = {
    "quality_report": lambda env, _: quality.quality_report(
        env.silver.read(), env.gold.read()
    ),
    "layer_reconciliation": _build_reconciliation_report,
    "bronze_rule_checks": _build_rule_checks_report,
    "silver_rejects": lambda env, _: curation.get_rejected_orders(env.bronze.read()),
    "column_profile": lambda env, _: profiling.profile_columns(env.bronze.read()),
    "order_id_gaps": lambda env, _: profiling.find_id_gaps(env.bronze.read()),
    "daily_volume_anomalies": lambda env, _: profiling.check_daily_volume(
        env.bronze.read()
    ),
    "invalid_status_values": lambda env, _: quality.invalid_statuses(env.silver.read()),
    "suspected_double_orders": lambda env, _: suspects.find_duplicate_orders(
        env.silver.read()
    ),
    "customer_amount_outliers": lambda env, _: suspects.find_amount_outliers(
        env.silver.read()
    ),
    "monthly_sales": lambda env, as_of: metrics.monthly_sales(env.silver.read(), as_of),
    "monthly_growth": lambda env, _: sales.monthly_growth(env.gold.read()),
    "sales_rollup": lambda env, _: sales.period_rollup(env.silver.read()),
    "status_mix_by_month": lambda env, _: sales.status_mix(env.silver.read()),
    "rolling_30_day_sales": lambda env, _: sales.compute_rolling_sales(
        env.silver.read()
    ),
    "recent_high_value_sales": lambda env, _: sales.sales_by_flags(env.silver.read()),
    "top_customers_by_month": lambda env, _: sales.get_top_customers(env.silver.read()),
    "processing_time_percentiles": lambda env, _: sales.compute_processing_times(
        env.silver.read()
    ),
    "approx_amount_quantiles": lambda env, _: sketches.estimate_amount_quantiles(
        env.silver.read()
    ),
    "daily_order_forecast": _build_daily_forecast_report,
    "customer_metrics": lambda env, _: metrics.customer_metrics(env.silver.read()),
    "customer_value_ranking": lambda env, _: customers.rank_customers_by_value(
        env.silver.read()
    ),
    "customer_rfm_scores": lambda env, as_of: customers.compute_rfm_scores(
        env.silver.read(), as_of
    ),
    "cohort_retention": lambda env, _: customers.cohort_retention(env.silver.read()),
    "customer_growth_accounting": lambda env, _: customers.compute_growth_accounting(
        env.silver.read()
    ),
    "customer_order_sequence": lambda env, _: customers.with_point_in_time_features(
        env.silver.read()
    ),
    "open_order_aging": lambda env, as_of: customers.open_order_aging(
        env.bronze.read(), as_of
    ),
    "approx_heavy_customers": lambda env, _: sketches.find_heavy_hitter_customers(
        env.bronze.read()
    ),
}
