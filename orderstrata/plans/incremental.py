"""Incrementally update stored tables from a change log, or backfill months from a newer extract.

These jobs require an environment with ``by_month``. They overwrite only the affected month
partitions and leave all other files untouched. ``operators.changes`` defines change precedence.
"""

import logging
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    last_day,
    lit,
    posexplode_outer,
)

from orderstrata import schemas
from orderstrata.functions import dates, rules
from orderstrata.operators import changes as change_log
from orderstrata.operators import curation, metrics
from orderstrata.operators.skew import null_safe_join, salted_join, anti_join
from orderstrata.plans import layers
from orderstrata.sources.environments import Environment
from orderstrata.sources.folders import materialize
from orderstrata.sources.tables import MonthlyTable, Table, conform_to_schema
from orderstrata.sources.upserts import DELETED_COLUMN

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergePlan:
    """Merge actions for a change log, computed once against bronze and applied to each table.

    ``orders`` holds the order count per outcome; ``months`` lists the affected partitions.
    """

    decisions: DataFrame
    orders: dict[str, int]
    months: list[int]

    @property
    def changed_ids(self) -> DataFrame:
        """Order IDs whose stored rows are removed. Includes inserts, as a failed run may leave rows."""
        return self.decisions.where(col("outcome") != change_log.IGNORED).select(
            "order_id"
        )

    @property
    def added_rows(self) -> DataFrame:
        """Bronze rows to write for inserted and replaced orders."""
        is_upsert = col("outcome").isin(change_log.INSERTED, change_log.REPLACED)
        return self.decisions.where(is_upsert).select(*schemas.ORDER_COLUMNS)


def plan_merge(
    bronze: DataFrame, changes: DataFrame, merged_changes: DataFrame | None = None
) -> MergePlan:
    """Determine the merge action for each order in ``changes`` without writing to any table."""
    decisions = materialize(
        change_log.plan_merge_actions(bronze, changes, merged_changes)
    )
    outcome_stats = (
        decisions.select(
            "outcome", posexplode_outer("touched_months").alias("nth", "month")
        )
        .groupBy("outcome")
        .agg(F.count("*") - count_if(col("nth") > 0), collect_set("month"))
        .collect()
    )
    counts = {outcome: count for outcome, count, _ in outcome_stats}
    plan = MergePlan(
        decisions,
        orders={outcome: counts.get(outcome, 0) for outcome in change_log.OUTCOMES},
        months=sorted({month for *_, months in outcome_stats for month in months}),
    )
    log.info("Orders per outcome: %s; months touched: %s", plan.orders, plan.months)
    return plan


def apply_changes(
    environment: Environment, changes: DataFrame, as_of: datetime
) -> MergePlan:
    """Merge a change log into all three layers and, if it exists, the customer metrics table.

    The merge is idempotent and order-independent: the log may arrive whole or in overlapping,
    out-of-order batches, and changes that were already merged trigger no rewrites.

    The plan is derived from bronze and the merged changes table, so these are updated last and a
    run that fails earlier computes the same plan on retry. Each table is updated atomically: it
    contains either all of the merge or none of it.
    """
    plan = _plan_next_merge(environment, changes)
    if plan.months:
        update_silver(environment, plan, as_of)
        update_gold(environment, plan.months, as_of)
        if layers.customer_metrics_table(environment).exists():
            update_customer_metrics(
                environment, plan, environment.bronze.read(plan.months)
            )
    return _finalize_merge(environment, plan)


def merge_into_bronze(environment: Environment, changes: DataFrame) -> MergePlan:
    """Like ``apply_changes``, but for bronze only. Use when downstream layers are rebuilt later."""
    return _finalize_merge(environment, _plan_next_merge(environment, changes))


def _plan_next_merge(environment: Environment, changes: DataFrame) -> MergePlan:
    merged_changes = layers.merged_changes_table(environment)
    merged_changes.create()
    return plan_merge(
        _require_monthly_table(environment.bronze).read(),
        changes,
        merged_changes.read(),
    )


def _finalize_merge(environment: Environment, plan: MergePlan) -> MergePlan:
    if plan.months:
        update_bronze(environment, plan)
    layers.merged_changes_table(environment).upsert(
        plan.decisions.where(~col("is_stale"))
    )
    return plan


def update_bronze(environment: Environment, plan: MergePlan) -> None:
    """Apply the plan's upserts and deletes to the bronze table."""
    _replace_changed_rows(environment.bronze, plan, plan.added_rows)


def update_silver(environment: Environment, plan: MergePlan, as_of: datetime) -> None:
    """Curate only the changed orders and replace their rows in the silver table."""
    _replace_changed_rows(
        environment.silver, plan, curation.curate_orders(plan.added_rows, as_of)
    )


def update_gold(environment: Environment, months: list[int], as_of: datetime) -> None:
    """Recompute the gold partitions for ``months`` from the silver table."""
    silver = _require_monthly_table(environment.silver).read(months)
    _require_monthly_table(environment.gold).replace(
        metrics.gold_rows(silver, as_of), months
    )


def update_customer_metrics(
    environment: Environment, plan: MergePlan, old_bronze: DataFrame
) -> None:
    """Upsert metrics for affected customers and delete customers with no remaining rows.

    First and last order dates cannot be reverted by subtraction, so the affected months are
    re-aggregated from silver and rolled up with the stored aggregates for the other months. Silver
    must already be updated. ``old_bronze`` identifies the customers of the removed rows.
    """
    old_sales = change_log.filter_by_id_range(
        curation.sales(old_bronze), plan.changed_ids
    )
    removed_sales = salted_join(old_sales, plan.changed_ids, ["order_id"], "semi")
    added_sales = curation.sales(plan.added_rows)
    affected_ids = materialize(
        removed_sales.select("customer_id")
        .union(added_sales.select("customer_id"))
        .distinct()
    )
    customer_months = layers.update_customer_months(environment, plan.months)
    updated_metrics = metrics.roll_up_customer_months(
        null_safe_join(customer_months, affected_ids, ["customer_id"], "semi")
    )
    layers.customer_metrics_table(environment).upsert(
        null_safe_join(
            affected_ids, updated_metrics, ["customer_id"], "left"
        ).withColumn(DELETED_COLUMN, col("total_orders").isNull())
    )


def expire_recent_flags(environment: Environment, as_of: datetime) -> list[int]:
    """Re-curate silver rows with an expired ``is_recent_order`` flag and return their months.

    A row's age and flag are computed at write time. When incremental merges replace the full
    refresh, this keeps the flag accurate at the cost of rewriting one or two month partitions.
    """
    silver = _require_monthly_table(environment.silver)
    recent_cutoff = dates.run_date(as_of) - timedelta(days=rules.RECENT_DAYS)
    has_expired = col("is_recent_order") & (col("order_date") < recent_cutoff)
    month_rows = (
        silver.read()
        .where(has_expired)
        .select(dates.order_year_month())
        .distinct()
        .collect()
    )
    if months := sorted(month for (month,) in month_rows):
        orders = silver.read(months)
        refreshed_orders = curation.curate_orders(orders.where(has_expired), as_of)
        silver.replace(orders.where(~has_expired).unionByName(refreshed_orders), months)
    return months


def backfill(
    environment: Environment,
    extract: DataFrame,
    start_date: date,
    end_date: date,
    as_of: datetime,
) -> None:
    """Backfill all layers from ``extract`` for the months of ``start_date`` through ``end_date``.

    Orders that a merged change has moved, updated or deleted keep their merged state, unless the
    extract contains a newer version.
    """
    months, orders = _select_month_range(extract, start_date, end_date)
    bronze = _require_monthly_table(environment.bronze)
    merged_changes = layers.merged_changes_table(environment)
    if merged_changes.exists():
        merged_changes.create()
        preserved_ids = materialize(
            change_log.drop_stale_changes(merged_changes.read(), extract).select(
                "order_id"
            )
        )
        preserved_orders = salted_join(
            bronze.read(months), preserved_ids, ["order_id"], "semi"
        )
        orders = anti_join(
            conform_to_schema(orders, bronze.schema), preserved_ids, "order_id"
        ).union(preserved_orders)
    bronze.replace(orders, months)
    backfill_silver(environment, bronze.read(months), start_date, end_date, as_of)
    update_gold(environment, months, as_of)
    if layers.customer_metrics_table(environment).exists():
        layers.build_customer_metrics(environment, months)


def backfill_silver(
    environment: Environment,
    extract: DataFrame,
    start_date: date,
    end_date: date,
    as_of: datetime,
) -> None:
    """Like ``backfill``, but for silver only. Months with no rows in the extract are emptied."""
    months, orders = _select_month_range(extract, start_date, end_date)
    _require_monthly_table(environment.silver).replace(
        curation.curate_orders(orders, as_of), months
    )


def _select_month_range(
    orders: DataFrame, start_date: date, end_date: date
) -> tuple[list[int], DataFrame]:
    month_indexes = range(
        start_date.year * 12 + start_date.month - 1, end_date.year * 12 + end_date.month
    )
    if not month_indexes:
        raise ValueError(
            f"The range of months ends before it begins: {start_date} to {end_date}"
        )
    in_range = col("order_date").between(
        start_date.replace(day=1), last_day(lit(end_date))
    )
    return [
        index // 12 * 100 + index % 12 + 1 for index in month_indexes
    ], orders.where(in_range)


def _replace_changed_rows(table: Table, plan: MergePlan, added_rows: DataFrame) -> None:
    table = _require_monthly_table(table)
    unchanged_rows = anti_join(table.read(plan.months), plan.changed_ids, "order_id")
    table.replace(unchanged_rows.unionByName(added_rows), plan.months)


def _require_monthly_table(table: Table) -> MonthlyTable:
    """Require a monthly table, sync the catalog to its last committed write and return it."""
    if not isinstance(table, MonthlyTable):
        raise ValueError(
            f"{table.full_name} must be stored by month to be updated in part"
        )
    table.create()
    return table
