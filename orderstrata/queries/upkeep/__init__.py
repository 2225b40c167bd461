"""Table maintenance: small-file compaction and erasure of long-inactive customers."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, monotonically_increasing_id

from orderstrata import schemas
from orderstrata.functions import dates, money
from orderstrata.plans import erasure, layers
from orderstrata.queries.snapshot import (
    EXTRACT_TIME,
    Snapshot,
    create_temporary_environment,
)
from orderstrata.sources.folders import materialize

NUM_APPENDS = 8


def compact_silver_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append silver in eight batches, compact it, and return monthly sales and file counts."""
    silver_df = Snapshot(spark, data_dir).silver
    table = create_temporary_environment(spark).appended_table(
        "orders_appended", schemas.SILVER
    )
    # Assign batches by row position rather than value, so duplicates do not skew batch sizes.
    batched_df = materialize(
        silver_df.withColumn("batch_id", monotonically_increasing_id() % NUM_APPENDS)
    )
    for batch_id in range(NUM_APPENDS):
        table.append(batched_df.where(col("batch_id") == batch_id), batch_id)
    file_stats_df = materialize(table.files())
    before_df = file_stats_df.select("year_month", col("files").alias("files_before"))
    table.compact(files=file_stats_df)
    table.versions.expire()
    after_df = table.files().select("year_month", col("files").alias("files_after"))
    return (
        table.read()
        .groupBy(*schemas.MONTH_KEYS)
        .agg(
            count("*").alias("row_count"),
            count("order_id").alias("order_count"),
            money.order_total().alias("total_amount"),
        )
        .withColumn("year_month", dates.year_month(*schemas.MONTH_KEYS))
        .join(before_df.join(after_df, "year_month"), "year_month")
        .drop("year_month")
    )


def erase_inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase customers with no orders for over a year and summarize what remains per customer ID.

    Erased customers' orders are grouped under the null ID. Each metric is read from its own table.
    """
    dev = create_temporary_environment(spark)
    layers.overwrite_all_layers(dev, Snapshot(spark, data_dir).extract, EXTRACT_TIME)
    layers.build_customer_metrics(dev)
    erasure.erase_inactive_customers(dev, EXTRACT_TIME)
    table_dfs = (
        dev.bronze.read().select("customer_id", lit(1).alias("in_bronze")),
        dev.silver.read().select("customer_id", lit(1).alias("in_silver")),
        layers.customer_metrics_table(dev).read(),
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), table_dfs)
        .groupBy("customer_id")
        .agg(
            count("in_bronze").alias("bronze_rows"),
            count("in_silver").alias("silver_rows"),
            coalesce(F.sum("total_orders"), lit(0)).alias("total_orders"),
            money.total_or_zero("lifetime_value").alias("lifetime_value"),
        )
    )
