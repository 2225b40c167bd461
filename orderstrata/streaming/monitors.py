"""Monitoring jobs that compute hourly sales and data quality results from the change stream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, spark_partition_id, when
from pyspark.sql.types import LongType, StringType, TimestampType

from orderstrata import schemas
from orderstrata.functions import dates, rules
from orderstrata.operators import curation
from orderstrata.sources.environments import Environment
from orderstrata.streaming.jobs import StreamJob, add_to_stored_totals, cached

NUM_SALT_BUCKETS = 1024

HOURLY_SALES_SCHEMA = schemas.build_schema(
    hour_start=TimestampType(),
    order_count=LongType(),
    total_amount=schemas.TOTAL_TYPE,
    high_value_count=LongType(),
    late_count=LongType(),
    late_amount=schemas.TOTAL_TYPE,
)
HOURLY_CHECKS_SCHEMA = schemas.build_schema(
    hour_start=TimestampType(),
    row_count=LongType(),
    negative_amounts=LongType(),
    invalid_statuses=LongType(),
    dropped_rows=LongType(),
    result=StringType(),
)


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate by ``change_id``, emitting each change in the batch where it first arrives.

    Duplicates are dropped within salt buckets first, so a hot key does not overload a single task.
    Bucket assignment does not affect the result.
    """
    return (
        changes.withColumn("lane", spark_partition_id() % NUM_SALT_BUCKETS)
        .dropDuplicates(["change_id", "lane"])
        .dropDuplicates(["change_id"])
        .drop("lane")
    )


def hourly_sales_job(
    environment: Environment, changes: DataFrame, late_after_hours: int = 24
) -> StreamJob:
    """Build a job that aggregates the count and amount of deduplicated new orders per UTC hour.

    Changes delayed by more than ``late_after_hours`` are counted separately and also written to the
    ``late`` side table.
    """
    hourly_table = environment.upsert_table(
        "live_hourly_sales", HOURLY_SALES_SCHEMA, ["hour_start"]
    )
    late_table = environment.batch_table("live_late_changes", schemas.CHANGES)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        delay_micros = dates.micros_between("updated_at", "arrived_at")
        is_late = delay_micros > late_after_hours * dates.MICROS_PER_HOUR
        metrics = {
            "order_count": (~is_late).cast("int"),
            "total_amount": when(~is_late, col("amount")),
            "high_value_count": (~is_late & rules.is_high_value()).cast("int"),
            "late_count": is_late.cast("int"),
            "late_amount": when(is_late, col("amount")),
        }
        deltas_df = batch_df.withColumns(
            {"hour_start": dates.utc_hour_start("updated_at"), **metrics}
        )
        with cached(batch_df):
            hourly_table.upsert(
                add_to_stored_totals(hourly_table, deltas_df, list(metrics), batch_id),
                batch_id,
            )
            late_table.append(batch_df.where(is_late), batch_id)

    new_orders_df = deduplicate_changes(
        curation.sales(changes).where(rules.is_insert())
    )
    return StreamJob(
        environment, new_orders_df, write_batch, hourly_table, {"late": late_table}
    )


def quality_job(environment: Environment, changes: DataFrame) -> StreamJob:
    """Build a job that checks amounts and statuses per UTC arrival hour. A FAIL is non-blocking."""
    table = environment.upsert_table(
        "live_quality_verdicts", HOURLY_CHECKS_SCHEMA, ["hour_start"]
    )
    passed = (col("negative_amounts") == 0) & (col("invalid_statuses") == 0)
    results_df = (
        changes.where(~rules.is_delete())
        .groupBy(dates.utc_hour_start("arrived_at").alias("hour_start"))
        .agg(
            count("*").alias("row_count"),
            count_if(rules.has_negative_amount()).alias("negative_amounts"),
            count_if(rules.has_invalid_status()).alias("invalid_statuses"),
            count_if(rules.is_not_sale()).alias("dropped_rows"),
        )
        .withColumn("result", rules.verdict(passed))
    )
    return StreamJob(environment, results_df, table.upsert, table)
