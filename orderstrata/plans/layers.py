"""Overwrite one layer at a time, building each from the stored upstream layer."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit

from orderstrata import schemas
from orderstrata.operators import curation, metrics
from orderstrata.sources.environments import Environment
from orderstrata.sources.tables import MonthlyTable, Table
from orderstrata.sources.upserts import UpsertTable

log = logging.getLogger(__name__)


class WriteReport(NamedTuple):
    """Row count and preview of a table after an overwrite."""

    table: str
    rows_written: int
    preview: list[Row]


def overwrite_table(table: Table, df: DataFrame, preview_rows: int = 5) -> WriteReport:
    """Overwrite a table and return a write report. The row count comes from the file footers."""
    table.replace(df)
    stored_df = table.read()
    report = WriteReport(
        table.full_name,
        stored_df.count(),
        metrics.preview(stored_df, preview_rows).collect(),
    )
    log.info("Wrote %d rows to %s", report.rows_written, report.table)
    for row in report.preview:
        log.info("    %s", " | ".join(map(str, row)))
    return report


def merged_changes_table(environment: Environment) -> UpsertTable:
    """Return the table of each order's latest merged change since the last bronze load."""
    return environment.upsert_table(
        "merged_changes", schemas.MERGED_CHANGES, ["order_id"]
    )


def load_bronze(environment: Environment, orders: DataFrame) -> WriteReport:
    """Overwrite bronze with all rows of ``orders``, conformed to the declared schema."""
    report = overwrite_table(environment.bronze, orders)
    if (merged_changes := merged_changes_table(environment)).exists():
        merged_changes.clear()
    return report


def rejected_amounts_table(environment: Environment) -> Table:
    """Return the table of records from the last feed load whose amount does not fit bronze's type."""
    return environment.table("orders_unfit_amounts", schemas.FEED)


def load_feed(environment: Environment, records: DataFrame) -> WriteReport:
    """Overwrite bronze from records with floating-point amounts, quarantining invalid amounts."""
    valid_records, rejected_records = curation.split_by_amount_validity(records)
    rejected_amounts_table(environment).replace(rejected_records)
    return load_bronze(environment, valid_records)


def build_silver(environment: Environment, as_of: datetime) -> WriteReport:
    """Overwrite silver with cleaned and enriched rows from the bronze table."""
    passthrough_columns = [
        name
        for name in environment.silver.schema.names
        if name not in schemas.SILVER.names
    ]
    return overwrite_table(
        environment.silver,
        curation.curate_orders(environment.bronze.read(), as_of, *passthrough_columns),
    )


def build_silver_with_rejects(environment: Environment, as_of: datetime) -> Table:
    """Overwrite silver, write the rejected rows to a quarantine table and return that table."""
    build_silver(environment, as_of)
    quarantine = environment.table("orders_rejected", schemas.SILVER_REJECTS)
    quarantine.replace(curation.get_rejected_orders(environment.bronze.read()))
    return quarantine


def build_gold(environment: Environment, as_of: datetime) -> WriteReport:
    """Overwrite gold with monthly sales aggregated from the silver table."""
    monthly_sales = metrics.gold_rows(environment.silver.read(), as_of)
    return overwrite_table(environment.gold, monthly_sales, preview_rows=10)


def customer_metrics_table(environment: Environment) -> UpsertTable:
    """Return the customer lifetime metrics table. Once built, it is kept in sync with the layers."""
    return environment.upsert_table(
        "customer_metrics", schemas.CUSTOMER_METRICS, ["customer_id"]
    )


def customer_months_table(environment: Environment) -> MonthlyTable:
    """Return the table of monthly customer aggregates that merges use to update lifetime metrics."""
    return environment.monthly_table("customer_months", schemas.CUSTOMER_MONTHS)


def build_customer_metrics(
    environment: Environment, months: list[int] | None = None
) -> None:
    """Overwrite the customer metrics from silver. ``months``, if given, lists the changed months."""
    if not environment.by_month:
        customer_metrics = metrics.customer_metrics(environment.silver.read())
    else:
        customer_metrics = metrics.roll_up_customer_months(
            update_customer_months(environment, months)
        )
    customer_metrics_table(environment).replace(customer_metrics)


def update_customer_months(
    environment: Environment, months: list[int] | None
) -> DataFrame:
    """Recompute customer aggregates for ``months``, or for all months, and return the full table."""
    table = customer_months_table(environment)
    months = months if table.versions.newest() else None
    table.replace(metrics.customer_months(environment.silver.read(months)), months)
    return table.read()


def rebuild_from_bronze(environment: Environment, as_of: datetime) -> list[WriteReport]:
    """Rebuild silver, then gold and, if it exists, the customer metrics table."""
    write_reports = [build_silver(environment, as_of), build_gold(environment, as_of)]
    if customer_metrics_table(environment).exists():
        build_customer_metrics(environment)
    return write_reports


def overwrite_all_layers(
    environment: Environment, orders: DataFrame, as_of: datetime
) -> list[WriteReport]:
    """Overwrite bronze with ``orders``, rebuild downstream tables and return a report per layer."""
    return [load_bronze(environment, orders), *rebuild_from_bronze(environment, as_of)]


def compute_layer_totals(environment: Environment) -> DataFrame:
    """Return ``table_name``, ``row_count`` and ``total_amount`` (null if no amounts) per layer."""

    def compute_totals(table: Table, amount_column: str = "amount") -> DataFrame:
        totals = metrics.compute_table_totals(table.read(), amount_column)
        return totals.select(lit(table.name).alias("table_name"), "*")

    bronze, silver, gold = environment.layers
    return (
        compute_totals(bronze)
        .union(compute_totals(silver))
        .union(compute_totals(gold, "total_amount"))
    )


def run_sql(environment: Environment, statement: str, **params: object) -> DataFrame:
    """Run a parameterized SQL statement against the stored layers.

    Reference the layers as ``IDENTIFIER(:bronze)``, ``IDENTIFIER(:silver)`` and
    ``IDENTIFIER(:gold)``. Table names and any additional ``params`` are bound as parameters rather
    than interpolated, which prevents SQL injection.
    """
    table_names = {
        "bronze": environment.bronze.full_name,
        "silver": environment.silver.full_name,
        "gold": environment.gold.full_name,
    }
    return environment.spark.sql(statement, args=table_names | params)
