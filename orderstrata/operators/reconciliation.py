"""Reconciliation between two layers or two extracts.

The two sides are unioned and grouped instead of joined. This makes matching null-safe, and
duplicate keys are aggregated before the shuffle and never cause fan-out.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    grouping,
    grouping_id,
    lit,
    when,
)

from orderstrata import schemas
from orderstrata.functions import dates, money, rules
from orderstrata.operators.quality import TOLERANCE
from orderstrata.operators.skew import split_by_hot_keys


def _union_old_and_new(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.withColumn("is_new", lit(False)).unionByName(
        new.withColumn("is_new", lit(True))
    )


def reconcile_layers(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Report silver and gold order counts and totals for each month and status in either layer.

    ``result`` shows whether the totals match.
    """
    combined = silver.select(*schemas.GOLD_KEYS, "order_id", "amount").unionByName(
        gold.select(*schemas.GOLD_KEYS, "order_count", "total_amount"),
        allowMissingColumns=True,
    )
    difference = (col("silver_amount") - col("gold_amount")).cast(schemas.TOTAL_TYPE)
    return (
        combined.groupBy(*schemas.GOLD_KEYS)
        .agg(
            count("order_id").alias("silver_orders"),
            coalesce(F.sum("order_count"), lit(0)).alias("gold_orders"),
            money.coalesce_zero(money.order_total()).alias("silver_amount"),
            money.total_or_zero("total_amount").alias("gold_amount"),
        )
        .withColumn("difference", difference)
        .withColumn("result", rules.verdict(F.abs("difference") < TOLERANCE))
    )


def explain_restatement(old_sales: DataFrame, new_sales: DataFrame) -> DataFrame:
    """Break down the difference between each month's old and new total by cause.

    Each order's change within the month is attributed to one cause: the order was ``added`` or
    ``removed``, ``moved`` from or to another month, was ``revalued`` within the month, or is
    ``unidentified`` because its id is null.
    """
    is_new = col("is_new")
    order_totals = (
        _union_old_and_new(old_sales, new_sales)
        .groupBy("order_id", dates.order_year(), dates.order_month())
        .agg(
            money.order_total(where=~is_new).alias("old"),
            money.order_total(where=is_new).alias("new"),
        )
    )
    # Window partitions stay small: an order has one row per month here, regardless of duplicates.
    order_window = Window.partitionBy("order_id")
    cause = (
        when(col("order_id").isNull(), "unidentified")
        .when(count("old").over(order_window) == 0, "added")
        .when(count("new").over(order_window) == 0, "removed")
        .when(col("old").isNotNull() & col("new").isNotNull(), "revalued")
        .otherwise("moved")
    )
    amount_change = money.coalesce_zero("new") - money.coalesce_zero("old")
    return (
        order_totals.withColumn("cause", cause)
        .groupBy(*schemas.MONTH_KEYS)
        .agg(
            money.total_or_zero("old").alias("old_total"),
            *(
                money.total_or_zero(amount_change, where=col("cause") == name).alias(
                    name
                )
                for name in ("added", "removed", "moved", "revalued", "unidentified")
            ),
            money.total_or_zero("new").alias("new_total"),
        )
    )


def diff_extracts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the order ids whose set of distinct rows differs between two extracts.

    ``change_type`` is added, removed or changed. For changed orders, ``changed_columns`` lists the
    columns whose set of values differs. Only changed orders, usually few, are compared by column.
    """
    combined = _union_old_and_new(old, new).where(col("order_id").isNotNull())
    regular_versions, hot_versions = map(
        _count_row_versions, split_by_hot_keys(combined, ["order_id"])
    )
    # Filtering out unchanged orders early requires a window, so the few hot keys skip this step.
    has_diff = bool_or(_is_one_sided()).over(Window.partitionBy("order_id"))
    candidates = (
        regular_versions.withColumn("differs", has_diff)
        .where("differs")
        .drop("differs")
    )
    return _describe_differences(candidates.union(hot_versions))


def _count_row_versions(rows: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row in the old and new extracts."""
    return rows.groupBy(*schemas.ORDER_COLUMNS).agg(
        count_if(~col("is_new")).alias("old_rows"), count_if("is_new").alias("new_rows")
    )


def _is_one_sided() -> Column:
    return (col("old_rows") == 0) | (col("new_rows") == 0)


def _describe_differences(versions: DataFrame) -> DataFrame:
    """Summarize each order's differences from the rows and column values found on only one side."""
    compare_cols = [name for name in schemas.ORDER_COLUMNS if name != "order_id"]
    grouping_sets = [
        list(schemas.ORDER_COLUMNS),
        *(["order_id", name] for name in compare_cols),
    ]
    value_counts = versions.groupingSets(grouping_sets, *schemas.ORDER_COLUMNS).agg(
        F.sum("old_rows").alias("old_rows"),
        F.sum("new_rows").alias("new_rows"),
        (grouping_id() == 0).alias("of_row"),
        *(
            ((grouping_id() > 0) & (grouping(c) == 0)).alias(f"of_{c}")
            for c in compare_cols
        ),
    )

    def differs_in(scope: str) -> Column:
        return bool_or(col(f"of_{scope}") & _is_one_sided())

    old_count = F.sum(when(col("of_row"), col("old_rows")))
    new_count = F.sum(when(col("of_row"), col("new_rows")))
    change_type = (
        when(old_count == 0, "added")
        .when(new_count == 0, "removed")
        .otherwise("changed")
    )
    changed_cols = concat_ws(
        ",", *(when(differs_in(name), name) for name in compare_cols)
    )
    return (
        value_counts.groupBy("order_id")
        .agg(
            change_type.alias("change_type"),
            old_count.alias("old_rows"),
            new_count.alias("new_rows"),
            when(change_type == "changed", changed_cols).alias("changed_columns"),
            differs_in("row").alias("differs"),
        )
        .where("differs")
        .drop("differs")
    )
