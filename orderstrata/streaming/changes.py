"""Jobs that track each order's latest version in a CDC stream with duplicate, unordered events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructType

from orderstrata import schemas
from orderstrata.functions import dates, money, rules
from orderstrata.operators import curation
from orderstrata.operators.changes import id_ranges_predicate, get_latest_changes
from orderstrata.sources.environments import Environment
from orderstrata.sources.upserts import DELETED_COLUMN
from orderstrata.streaming.jobs import StreamJob, add_to_stored_totals, cached

CURRENT_ORDERS_SCHEMA = schemas.build_schema(schemas.BRONZE, change_id=LongType())
LIVE_GOLD_SCHEMA = StructType(
    [field for field in schemas.GOLD if field.name != "report_timestamp"]
)
_CONTRIBUTIONS_SCHEMA = StructType(
    [
        schemas.CHANGES[name]
        for name in (
            "order_id",
            "updated_at",
            "change_id",
            "op",
            "order_date",
            "amount",
            "status",
        )
    ]
)


def order_state_job(environment: Environment, changes: DataFrame) -> StreamJob:
    """Build a job that maintains the latest version of each non-deleted order.

    Deletes remain in state as tombstones, so an older change cannot restore a deleted order.
    """
    table = environment.upsert_table("live_orders", CURRENT_ORDERS_SCHEMA, ["order_id"])
    latest_df = get_latest_changes(changes.select("op", *CURRENT_ORDERS_SCHEMA.names))
    upserts_df = latest_df.withColumn(DELETED_COLUMN, rules.is_delete())
    return StreamJob(environment, upserts_df, table.upsert, table)


def gold_job(environment: Environment, changes: DataFrame) -> StreamJob:
    """Build a job that maintains sales by month and status, deleting groups that become empty.

    Aggregates are updated incrementally: each batch adds the latest versions of its orders and
    retracts their previous contributions. Each order's latest change, even a delete, is stored only
    in the ``contributions`` side table, where a batch reads just the pages covering its ID ranges.
    """
    gold = environment.upsert_table(
        "live_orders_agg", LIVE_GOLD_SCHEMA, schemas.GOLD_KEYS
    )
    contributions = environment.upsert_table(
        "live_contributions", _CONTRIBUTIONS_SCHEMA, ["order_id"], clustered=True
    )

    def to_deltas(orders_df: DataFrame, sign: int) -> DataFrame:
        return curation.sales(orders_df.where(~rules.is_delete())).select(
            dates.order_year(),
            dates.order_month(),
            "status",
            lit(sign).alias("order_count"),
            (col("amount") * sign).alias("total_amount"),
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_df = contributions.read(before_batch=batch_id).where(
            id_ranges_predicate(batch_df)
        )
        with cached(
            stored_df.join(batch_df.select("order_id").distinct(), "order_id", "semi")
        ) as prev_df:
            contributions.upsert(
                get_latest_changes(batch_df.unionByName(prev_df)), batch_id
            )
            deltas_df = to_deltas(contributions.log.read([batch_id]), 1).union(
                to_deltas(prev_df, -1)
            )
            totals_df = add_to_stored_totals(
                gold, deltas_df, ["order_count", "total_amount"], batch_id
            )
            derived_columns = {
                "avg_amount": money.safe_divide("total_amount", "order_count"),
                DELETED_COLUMN: col("order_count") == 0,
            }
            gold.upsert(totals_df.withColumns(derived_columns), batch_id)

    stream_df = changes.select(*_CONTRIBUTIONS_SCHEMA.names)
    return StreamJob(
        environment, stream_df, write_batch, gold, {"contributions": contributions}
    )
