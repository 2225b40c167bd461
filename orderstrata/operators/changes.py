"""Resolve the latest version of each order and the effect of a change log on stored orders.

An order's latest change is the one with the greatest ``updated_at``, then ``change_id``. It
replaces all stored rows of the order, or removes them if it is a delete, unless one of those rows
was updated more recently. Merging is therefore idempotent and independent of arrival order.
"""

from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    date_add,
    explode,
    expr,
    greatest,
    lead,
    lit,
    sequence,
    shiftright,
    struct,
    when,
)

from orderstrata import schemas
from orderstrata.functions import dates, rules
from orderstrata.operators.presence import split_by_bloom_filter
from orderstrata.operators.skew import salted_join, split_by_hot_keys
from orderstrata.sources.folders import materialize

INSERTED, REPLACED, DELETED, IGNORED = OUTCOMES = (
    "inserted",
    "replaced",
    "deleted",
    "ignored",
)

# An order's latest stored row is the one that sorts highest by these columns. Nulls sort lowest.
_ROW_PRECEDENCE = (
    "updated_at",
    "created_at",
    "amount",
    "order_date",
    "customer_id",
    "status",
)
_CHANGE_PRECEDENCE = ("updated_at", "change_id")

# Number of buckets used to detect gaps between ids, and the maximum number of id ranges per scan.
_ID_CELLS = 4096
_ID_RANGES = 32


def get_latest_versions(orders: DataFrame) -> DataFrame:
    """Return the latest row per order id, with its ``row_count`` and distinct ``version_count``.

    Rows with a null order id are dropped.
    """
    non_hot, hot = split_by_hot_keys(
        orders.where(col("order_id").isNotNull()), ["order_id"]
    )
    return _aggregate_latest_versions(non_hot).union(_aggregate_latest_versions(hot))


def _aggregate_latest_versions(orders: DataFrame) -> DataFrame:
    return (
        orders.groupBy(*schemas.ORDER_COLUMNS)
        .agg(count("*").alias("copies"))
        .groupBy("order_id")
        .agg(
            F.max(struct(*_ROW_PRECEDENCE)).alias("latest"),
            F.sum("copies").alias("row_count"),
            count("*").alias("version_count"),
        )
        .select("*", "latest.*")
        .select(*schemas.ORDER_COLUMNS, "row_count", "version_count")
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per order, including deletes. Supports streaming DataFrames."""
    other_cols = [
        name
        for name in changes.columns
        if name not in ("order_id", *_CHANGE_PRECEDENCE)
    ]
    latest = F.max(struct(*_CHANGE_PRECEDENCE, *other_cols)).alias("newest")
    return changes.groupBy("order_id").agg(latest).select("order_id", "newest.*")


def filter_by_id_range(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Filter ``orders`` to ids between the minimum and maximum order id in ``changes``.

    Ids increase over time and most changes affect recent orders. Applied before a join with
    ``changes``, this preserves the result and lets the scan skip most files using their statistics.
    """
    min_id, max_id = changes.agg(F.min("order_id"), F.max("order_id")).first()
    return orders.where(col("order_id").between(min_id, max_id))


def id_ranges_predicate(changes: DataFrame) -> Column:
    """Build a predicate like ``filter_by_id_range`` that also excludes large gaps between ids.

    On a table sorted by id, a correction to an old order then reads one extra page instead of every
    later order. Requires a second pass over ``changes``.
    """
    order_id = col("order_id")
    min_id, max_id = changes.agg(F.min(order_id), F.max(order_id)).first()
    if min_id is None:
        return lit(False)
    bucket = shiftright(order_id, ((max_id - min_id) // _ID_CELLS).bit_length())
    buckets = (
        changes.where(order_id.isNotNull())
        .groupBy(bucket)
        .agg(F.min(order_id), F.max(order_id))
    )
    gaps = [(left[2], right[1]) for left, right in pairwise(sorted(buckets.collect()))]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _ID_RANGES - 1]
    )
    bounds = [min_id, *(bound for gap in widest_gaps for bound in gap), max_id]
    ranges = zip(bounds[::2], bounds[1::2], strict=True)
    return expr(
        " OR ".join(f"order_id >= {a:d}L AND order_id <= {b:d}L" for a, b in ranges)
    )


def drop_stale_changes(changes: DataFrame, orders: DataFrame) -> DataFrame:
    """Drop changes older than a matching row in ``orders``. Expects one change per order."""
    return _with_stored_state(changes, filter_by_id_range(orders, changes)).where(
        ~col("is_stale")
    )


def _with_stored_state(
    versions: DataFrame, orders: DataFrame, narrowed: bool = False
) -> DataFrame:
    """Add ``stored_months`` (null for an unknown order) and an ``is_stale`` flag to each version.

    ``orders`` is aggregated to one row per id first, so duplicate ids cannot skew the join.
    Set ``narrowed`` if it is already filtered to roughly the orders in ``versions``.
    """
    stored = orders.groupBy("order_id").agg(
        F.max("updated_at").alias("stored_at"),
        collect_set(dates.order_year_month()).alias("stored_months"),
    )
    # For a small change log, Spark pushes this semi join below the aggregation, so only matching
    # orders are shuffled.
    matched = stored if narrowed else stored.join(versions, "order_id", "semi")
    is_stale = coalesce(col("stored_at") > col("updated_at"), lit(False))
    return versions.join(matched, "order_id", "left").withColumn("is_stale", is_stale)


def _with_merged_state(
    versions: DataFrame, orders: DataFrame, merged: DataFrame
) -> DataFrame:
    """Like ``_with_stored_state``, but a version is also stale if ``merged`` has it or a newer one.

    ``merged`` is checked first, because only the remaining versions need a lookup in ``orders``.
    """
    rank = struct(*_CHANGE_PRECEDENCE)
    already_merged = coalesce(rank <= col("merged_rank"), lit(False))
    merged_ranks = merged.select("order_id", rank.alias("merged_rank"))
    joined = versions.join(merged_ranks, "order_id", "left")
    flagged = materialize(
        joined.select(*versions.columns, already_merged.alias("is_old"))
    )
    stored_id = col("order_id").cast(orders.schema["order_id"].dataType)
    pending = flagged.where(~col("is_old")).select(stored_id)
    candidates, _ = split_by_bloom_filter(
        filter_by_id_range(orders, pending), pending, "order_id"
    )
    with_state = _with_stored_state(flagged, candidates, narrowed=True)
    return with_state.withColumn("is_stale", col("is_stale") | col("is_old"))


def plan_merge_actions(
    orders: DataFrame, changes: DataFrame, merged: DataFrame | None = None
) -> DataFrame:
    """Determine the merge action for each order in ``changes``.

    Returns one row per order: the order columns and id of its latest change, an ``is_stale`` flag,
    the ``outcome``, and ``touched_months``, the months in which a row is added or removed.

    When merging a log incrementally, pass each order's latest change from earlier batches as
    ``merged``, because ``orders`` retains neither deletes nor change ids.
    """
    is_stored = col("stored_months").isNotNull()
    outcome = (
        when(col("is_stale"), IGNORED)
        .when(rules.is_delete(), when(is_stored, DELETED).otherwise(IGNORED))
        .otherwise(when(is_stored, REPLACED).otherwise(INSERTED))
    )
    new_month = when(~rules.is_delete(), dates.order_year_month())
    months = array_union(coalesce("stored_months", array()), array(new_month))
    touched_months = when(col("is_stale"), array()).otherwise(array_compact(months))
    latest_changes = get_latest_changes(
        changes.select("change_id", "op", *schemas.ORDER_COLUMNS)
    )
    if merged is None:
        with_state = _with_stored_state(
            latest_changes, filter_by_id_range(orders, changes)
        )
    else:
        with_state = _with_merged_state(latest_changes, orders, merged)
    return with_state.select(
        *schemas.ORDER_COLUMNS,
        "change_id",
        "is_stale",
        outcome.alias("outcome"),
        touched_months.alias("touched_months"),
    )


def compute_nightly_balances(
    orders: DataFrame, changes: DataFrame, first_run: datetime, last_run: datetime
) -> DataFrame:
    """Compute order counts and totals by status for each run from ``first_run`` to ``last_run``.

    Each nightly run reflects ``orders`` merged with the changes that had arrived by then. To avoid
    one merge per night, every row emits a positive delta when it appears and a negative delta when
    it is superseded; the balances are the running sums of those deltas.
    """
    num_nights = (last_run - first_run).days + 1
    candidates = filter_by_id_range(orders, changes)
    versions = materialize(
        _with_stored_state(
            _get_version_intervals(changes, first_run, num_nights), candidates
        )
        .where(~col("is_stale"))
        .select("order_id", "op", "status", "amount", "since", "until")
    )
    replaced_on = versions.groupBy("order_id").agg(F.min("since").alias("until"))
    upserts = versions.where(~rules.is_delete())

    def to_deltas(df: DataFrame, night: Column, sign: int) -> DataFrame:
        return df.where(rules.is_sale() & night.isNotNull()).select(
            "status",
            night.alias("night"),
            lit(sign).alias("rows"),
            when(col("order_id").isNull(), 0).otherwise(sign).alias("order_count"),
            (col("amount") if sign > 0 else -col("amount")).alias("amount"),
        )

    deltas = (
        to_deltas(orders, lit(0), 1)
        .union(
            to_deltas(
                salted_join(candidates, replaced_on, ["order_id"]), col("until"), -1
            )
        )
        .union(to_deltas(upserts, col("since"), 1))
        .union(to_deltas(upserts, col("until"), -1))
    )
    return _compute_running_balances(deltas, num_nights).select(
        date_add(lit(dates.run_date(first_run)), col("night")).alias("run_date"),
        "status",
        "order_count",
        col("amount").cast(schemas.TOTAL_TYPE).alias("total_amount"),
    )


def _get_version_intervals(
    changes: DataFrame, first_run: datetime, num_nights: int
) -> DataFrame:
    """Return each order's latest change per validity interval [``since``, ``until``), in nights.

    ``until`` is null for an open-ended interval.
    """
    arrival_offset = dates.micros_between(lit(first_run), "arrived_at")
    first_seen = greatest(ceil(arrival_offset / dates.MICROS_PER_DAY), lit(0)).cast(
        "int"
    )
    version = struct(*_CHANGE_PRECEDENCE, "op", "status", "amount")
    # The aggregation leaves at most one row per order and night, so window partitions are small.
    by_night = Window.partitionBy("order_id").orderBy("since")
    return (
        changes.where(first_seen < num_nights)
        .groupBy("order_id", first_seen.alias("since"))
        .agg(F.max(version).alias("version"))
        .select(
            "order_id",
            "since",
            lead("since").over(by_night).alias("until"),
            F.max("version").over(by_night).alias("version"),
        )
        .select("order_id", "since", "until", "version.*")
    )


def _compute_running_balances(deltas: DataFrame, num_nights: int) -> DataFrame:
    """Compute running totals of ``deltas`` per status, for each night on which it has rows."""
    metric_cols = ("rows", "order_count", "amount")
    by_night = Window.partitionBy("status").orderBy("night")
    return (
        deltas.groupBy("status", "night")
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
        .select(
            "status",
            *(F.sum(name).over(by_night).alias(name) for name in metric_cols),
            sequence("night", lead("night", 1, num_nights).over(by_night) - 1).alias(
                "nights"
            ),
        )
        .where(col("rows") > 0)
        .withColumn("night", explode("nights"))
    )
