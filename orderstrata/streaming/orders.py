"""Streaming jobs over append-only order rows or order files."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import LongType, StringType

from orderstrata import schemas
from orderstrata.operators import curation, metrics, parsing
from orderstrata.sources.environments import Environment
from orderstrata.streaming.jobs import StreamJob, add_to_stored_totals, cached

FILE_AUDIT_SCHEMA = schemas.build_schema(
    file_name=StringType(),
    loaded_rows=LongType(),
    rejected_lines=LongType(),
    skipped_lines=LongType(),
    loaded_amount=schemas.TOTAL_TYPE,
)


def csv_ingest_job(environment: Environment, lines: DataFrame) -> StreamJob:
    """Ingest CSV lines as their files arrive and maintain one audit row per file.

    Valid rows go to the ``bronze`` side table with their file name, invalid rows to ``quarantine``.
    """
    bronze = environment.batch_table(
        "live_orders_raw", schemas.build_schema(schemas.BRONZE, file_name=StringType())
    )
    quarantine = environment.batch_table("live_rejected_lines", schemas.REJECTED_LINES)
    audit = environment.upsert_table(
        "live_file_audit", FILE_AUDIT_SCHEMA, ["file_name"]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_skipped = parsing.is_csv_header_or_empty()
        is_valid = ~is_skipped & col("reject_reason").isNull()
        is_rejected = ~is_skipped & ~is_valid
        audit_metrics = {
            "loaded_rows": is_valid.cast("int"),
            "rejected_lines": is_rejected.cast("int"),
            "skipped_lines": is_skipped.cast("int"),
            "loaded_amount": when(is_valid, col("amount")),
        }
        with cached(parsing.parse_csv(batch_df)) as parsed_df:
            bronze.append(parsed_df.where(is_valid), batch_id)
            quarantine.append(parsed_df.where(is_rejected), batch_id)
            file_totals = add_to_stored_totals(
                audit,
                parsed_df.withColumns(audit_metrics),
                list(audit_metrics),
                batch_id,
            )
            audit.upsert(file_totals, batch_id)

    side_tables = {"bronze": bronze, "quarantine": quarantine}
    return StreamJob(environment, lines, write_batch, audit, side_tables)


def silver_job(
    environment: Environment, orders: DataFrame, as_of: datetime | None = None
) -> StreamJob:
    """Append curated bronze rows to silver, timestamped with ``as_of`` or the processing time."""
    silver = environment.batch_table("live_orders_curated", schemas.SILVER)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        silver.append(
            curation.curate_orders(batch_df, as_of or datetime.now(timezone.utc)),
            batch_id,
        )

    return StreamJob(environment, orders, write_batch, silver)


def compacted_silver_job(
    environment: Environment, orders: DataFrame, compact_every: int = 32
) -> StreamJob:
    """Like ``silver_job``, but partition by month and compact every ``compact_every`` batches."""
    silver = environment.appended_table("live_orders_by_month", schemas.SILVER)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id % compact_every == 0:
            silver.compact(before_batch=batch_id)
        silver.append(
            curation.curate_orders(batch_df, datetime.now(timezone.utc)), batch_id
        )

    return StreamJob(environment, orders, write_batch, silver)


def customer_metrics_job(environment: Environment, orders: DataFrame) -> StreamJob:
    """Maintain lifetime metrics per customer, upserting only the customers in each batch."""
    table = environment.upsert_table(
        "live_customer_metrics", schemas.CUSTOMER_METRICS, ["customer_id"]
    )
    updates = metrics.customer_metrics(curation.sales(orders))
    return StreamJob(environment, updates, table.upsert, table)
