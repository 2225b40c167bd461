"""Applies a retention period: nulls out the IDs of inactive customers while keeping all sales."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, isnull, lit, when

from orderstrata.functions import dates
from orderstrata.operators.skew import salted_join
from orderstrata.plans import layers
from orderstrata.sources.environments import Environment
from orderstrata.sources.folders import materialize
from orderstrata.sources.tables import Table

log = logging.getLogger(__name__)

RETENTION_DAYS = 365


class ErasureResult(NamedTuple):
    """Counts of anonymized customers and bronze rows, and superseded folders that may hold the IDs."""

    customers: int
    rows: int
    folders_to_expire: list[str]


def find_inactive_customers(
    orders: DataFrame, as_of: datetime, retention_days: int
) -> DataFrame:
    """Return customers whose last order is over ``retention_days`` old, with row counts and months.

    Customers without any dated order are excluded.
    """
    return (
        orders.where(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            count("*").alias("rows"),
            collect_set(dates.order_year_month()).alias("months"),
        )
        .where(dates.days_since("last_order_date", as_of) > retention_days)
    )


def erase_inactive_customers(
    environment: Environment, as_of: datetime, retention_days: int = RETENTION_DAYS
) -> ErasureResult:
    """Set the inactive customers' IDs to null in bronze, silver and the customer metrics.

    Inactivity is determined from bronze, which is written last, so a rerun completes a failed run.
    Superseded files are removed if this run wrote them; the erasure is complete once a retention job
    has removed the ``folders_to_expire`` too. Quarantine, derived and streaming tables, exports and
    the sources are not covered, and a later refresh loads whatever IDs its extract contains.
    """
    if retention_days < 0:
        raise ValueError(f"A retention period cannot be negative: {retention_days}")
    tables = _get_tables_with_customer_ids(environment)
    for table in tables:
        table.create()
    inactive = materialize(
        find_inactive_customers(environment.bronze.read(), as_of, retention_days)
    )
    customer_count, row_count = inactive.agg(count("*"), F.sum("rows")).first()
    if customer_count:
        _erase_customers(environment, inactive)
    result = ErasureResult(
        customer_count, row_count or 0, [f for t in tables for f in t.versions.expire()]
    )
    log.info("Erased %d customers from %d rows in %s", *result[:2], environment.name)
    if result.folders_to_expire:
        log.warning("%d superseded folders await expiry", len(result.folders_to_expire))
    return result


def _get_tables_with_customer_ids(environment: Environment) -> list[Table]:
    optional_tables = (
        layers.customer_metrics_table(environment).log,
        layers.customer_months_table(environment),
    )
    return [
        environment.bronze,
        environment.silver,
        *(t for t in optional_tables if t.exists()),
    ]


def _erase_customers(environment: Environment, inactive: DataFrame) -> None:
    months = None
    if environment.by_month:
        months = [
            month
            for (month,) in inactive.select(explode("months")).distinct().collect()
        ]
    _anonymize_table(environment.silver, inactive, months)
    if layers.customer_metrics_table(environment).exists():
        layers.build_customer_metrics(environment, months)
    _anonymize_table(environment.bronze, inactive, months)


def _anonymize_table(
    table: Table, inactive: DataFrame, months: list[int] | None
) -> None:
    if months is None:
        table.replace(_nullify_customer_ids(table.read(), inactive))
    else:
        table.replace(_nullify_customer_ids(table.read(months), inactive), months)


def _nullify_customer_ids(orders: DataFrame, customers: DataFrame) -> DataFrame:
    erasure_flags = customers.select("customer_id", lit(True).alias("_erased"))
    return salted_join(orders, erasure_flags, ["customer_id"], "left").withColumn(
        "customer_id", when(isnull("_erased"), col("customer_id"))
    )
