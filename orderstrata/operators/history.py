"""Order change history analysis: status periods, status transitions and late-arriving data.

Each operator first deduplicates redelivered changes, and then scans every order's changes through
a ``SlicedWindow``, so an order with a very large number of changes does not cause a straggler task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from orderstrata.functions import dates, money, rules
from orderstrata.operators.skew import (
    SlicedWindow,
    last_before,
    salted_join,
    max_before,
    sum_before,
)
from orderstrata.sources.folders import materialize

_CHANGE_ORDERING = ("updated_at", "change_id")


def build_status_periods(changes: DataFrame) -> DataFrame:
    """Return one row per contiguous period that an order spent in one status, numbered from 1.

    A period ends with the next change that has a different status or deletes the order.
    """
    events = changes.select(
        "order_id", *_CHANGE_ORDERING, "status", rules.is_delete().alias("gone")
    )
    window = SlicedWindow(events, ["order_id"], _CHANGE_ORDERING)
    state = struct("gone", "status")
    state_changed = ~state.eqNullSafe(col("previous"))
    with_previous = window.first_pass(
        window.gather(events).distinct(), previous=last_before(state)
    )
    with_boundaries = with_previous.withColumns(
        {
            "opens": (state_changed & ~col("gone")).cast("int"),
            "closes": state_changed & ~col("previous.gone"),
        }
    )
    numbered = window.scan(with_boundaries, opened=sum_before("opens"))

    # A change can both belong to one period and close the previous one, so emit a row for each role.
    prior_periods = coalesce("opened", lit(0))
    roles = array(
        struct(
            when(~col("gone"), prior_periods + col("opens")).alias("period"),
            lit(True).alias("is_member"),
        ),
        struct(
            when(col("closes"), prior_periods).alias("period"),
            lit(False).alias("is_member"),
        ),
    )
    is_member = col("is_member")
    return (
        numbered.select("order_id", "status", "updated_at", inline(roles))
        .where(col("period").isNotNull())
        .groupBy("order_id", col("period").cast("int").alias("period_number"))
        .agg(
            F.max(when(is_member, col("status"))).alias("status"),
            F.min("updated_at").alias("valid_from"),
            F.max(when(~is_member, col("updated_at"))).alias("valid_to"),
            count_if(is_member).alias("change_count"),
        )
        .withColumn("is_current", col("valid_to").isNull())
    )


def _get_status_changes(changes: DataFrame) -> tuple[DataFrame, SlicedWindow]:
    """Return the deduplicated changes that set a status, and a per-order window over them."""
    events = changes.where(~rules.is_delete() & rules.has_status()).select(
        "order_id", *_CHANGE_ORDERING, "status"
    )
    window = SlicedWindow(events, ["order_id"], _CHANGE_ORDERING)
    return window.gather(events).distinct(), window


def compute_status_transitions(changes: DataFrame) -> DataFrame:
    """Compute transition counts, order counts, wait times and outgoing share per status pair.

    Wait time is measured from when the order entered ``from_status``.
    """
    events, window = _get_status_changes(changes)
    entries = (
        window.first_pass(events, from_status=last_before("status"))
        .where(~col("status").eqNullSafe(col("from_status")))
        .withColumnRenamed("status", "to_status")
    )
    wait_seconds = (
        dates.micros_between("entered_at", "updated_at") / dates.MICROS_PER_SECOND
    )
    transitions = materialize(
        window.scan(entries, entered_at=last_before("updated_at"))
        .where(col("from_status").isNotNull())
        .groupBy("from_status", "to_status")
        .agg(
            count("*").alias("move_count"),
            count_distinct("order_id").alias("order_count"),
            avg(wait_seconds).alias("avg_wait_seconds"),
            F.max(wait_seconds).alias("max_wait_seconds"),
        )
    )
    # Salt the join: statuses are free text, so one status can transition to any number of others.
    exit_counts = transitions.groupBy("from_status").agg(
        F.sum("move_count").alias("exits")
    )
    return salted_join(transitions, exit_counts, ["from_status"]).select(
        *transitions.columns,
        money.safe_divide("move_count", "exits").alias("share_of_moves")
    )


def count_status_entries(changes: DataFrame) -> DataFrame:
    """Count transitions from ``from_status`` to ``to_status`` for orders not previously closed.

    ``from_status`` is null for an order's first status. The counts are in ``entries``.
    """
    events, window = _get_status_changes(changes)
    scanned = window.scan(
        events,
        from_status=last_before("status"),
        was_closed=max_before(rules.is_closed()),
    )
    return (
        scanned.where(~col("was_closed").eqNullSafe(True))
        .where(~col("status").eqNullSafe(col("from_status")))
        .groupBy("from_status", col("status").alias("to_status"))
        .agg(count("*").alias("entries"))
    )


def build_arrival_report(changes: DataFrame) -> DataFrame:
    """Count duplicate, late and out-of-order changes per UTC arrival date.

    A change is out of order if a later change of the same order had arrived before it.
    """
    arrival_ordering = ("arrived_at", *_CHANGE_ORDERING)
    # Break arrival ties by update time, so simultaneous arrivals don't make each other out of order.
    window = SlicedWindow(changes, ["order_id"], arrival_ordering)
    delivery_count = count("*").alias("deliveries")
    deduplicated = (
        window.gather(changes)
        .groupBy("order_id", *arrival_ordering)
        .agg(delivery_count)
    )
    scanned = window.scan(deduplicated, newest_seen=max_before("updated_at"))
    delay = dates.micros_between("updated_at", "arrived_at")
    return scanned.groupBy(dates.utc_date("arrived_at").alias("arrival_date")).agg(
        count("*").alias("change_count"),
        F.sum(col("deliveries") - 1).alias("repeated_rows"),
        count_if(delay > dates.MICROS_PER_HOUR).alias("over_1_hour"),
        count_if(delay > dates.MICROS_PER_DAY).alias("over_24_hours"),
        (F.max(delay) / dates.MICROS_PER_SECOND).alias("max_delay_seconds"),
        count_if(col("newest_seen") > col("updated_at")).alias("out_of_order"),
    )
