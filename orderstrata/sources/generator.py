"""Synthetic bronze orders for load tests and for seeding environments that have no data source."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    element_at,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from orderstrata import schemas
from orderstrata.functions import dates, money, rules

MAX_AGE_DAYS = 365
ROWS_PER_TASK = 4_000_000


def generate_orders(
    spark: SparkSession,
    as_of: datetime,
    count: int = 1000,
    customers: int = 100,
    seed: int = 42,
) -> DataFrame:
    """Generate valid orders with IDs 1 to ``count``, placed in the year up to ``as_of``.

    Customer, age, amount, status and update lag are uniformly distributed. Each is derived from a
    hash of the seed, field and order ID, so the output is deterministic across clusters and retries.
    """

    def uniform(field: str, low: int, high: int) -> Column:
        return low + pmod(xxhash64(lit(f"{seed}:{field}"), "id"), high - low + 1)

    age_micros = uniform("age", 0, MAX_AGE_DAYS) * dates.MICROS_PER_DAY
    lag_micros = uniform("lag", 0, rules.CLOSE_WITHIN_HOURS) * dates.MICROS_PER_HOUR
    created_micros = unix_micros(lit(as_of)) - age_micros
    cents = uniform("amount", rules.MIN_AMOUNT * 100, rules.MAX_AMOUNT * 100)
    status_index = uniform("status", 1, len(rules.VALID_STATUSES)).cast("int")
    num_partitions = max(spark.sparkContext.defaultParallelism, count // ROWS_PER_TASK)
    return spark.range(1, count + 1, numPartitions=num_partitions).select(
        col("id").alias("order_id"),
        uniform("customer", 1, customers).alias("customer_id"),
        dates.utc_date(timestamp_micros(created_micros)).alias("order_date"),
        (cents * money.CENT).cast(schemas.AMOUNT_TYPE).alias("amount"),
        element_at(lit(list(rules.VALID_STATUSES)), status_index).alias("status"),
        timestamp_micros(created_micros).alias("created_at"),
        timestamp_micros(created_micros + lag_micros).alias("updated_at"),
    )
