"""Derived tables outside the three layers. Each job overwrites its table and returns it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import BinaryType, DateType, LongType

from orderstrata import schemas
from orderstrata.operators import changes as change_log
from orderstrata.operators import history, sketches
from orderstrata.sources.environments import Environment
from orderstrata.sources.tables import Table

CUSTOMER_SKETCHES_SCHEMA = schemas.build_schema(
    month_start=DateType(), row_count=LongType(), customers=BinaryType()
)


def write_latest_versions(environment: Environment, orders: DataFrame) -> Table:
    """Write each order's latest version to ``orders_latest``, and null IDs to ``orders_without_id``."""
    without_id = orders.where(col("order_id").isNull())
    environment.table("orders_without_id", schemas.BRONZE).replace(without_id)
    table = environment.table("orders_latest", schemas.LATEST_VERSIONS)
    table.replace(change_log.get_latest_versions(orders))
    return table


def write_status_history(environment: Environment, changes: DataFrame) -> Table:
    """Write the periods that each order spent in each status to ``order_status_history``."""
    table = environment.table("order_status_history", schemas.STATUS_HISTORY)
    table.replace(history.build_status_periods(changes))
    return table


def write_customer_sketches(environment: Environment, sales: DataFrame) -> Table:
    """Write a sketch of each month's distinct customers to ``monthly_customer_sketches``."""
    table = environment.table("monthly_customer_sketches", CUSTOMER_SKETCHES_SCHEMA)
    table.replace(sketches.monthly_customer_sketches(sales))
    return table
