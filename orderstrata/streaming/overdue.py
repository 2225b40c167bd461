"""Alerts for orders that are not closed or deleted within a deadline after their insert.

The stream's event time is the maximum ``updated_at`` seen so far. Once it passes an order's
deadline, an alert is raised even if the order never changes again. The alert is retracted if a
late-arriving change shows that the order closed on time.

A late-arriving insert can make any earlier close event relevant, so all of an order's close events
must be retained. They are stored in a table because one order can have more of them than fit in a
state store entry. The table is clustered by order id, and therefore roughly by time. Each batch
reads only the pages near its own orders and those that become due.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import BooleanType, LongType, TimestampType

from orderstrata import schemas
from orderstrata.functions import dates, rules
from orderstrata.operators.changes import id_ranges_predicate
from orderstrata.operators.skew import salted_join
from orderstrata.sources.environments import Environment
from orderstrata.sources.upserts import DELETED_COLUMN, UpsertTable
from orderstrata.streaming.jobs import StreamJob, cached

ALERTS_SCHEMA = schemas.build_schema(
    order_id=LongType(),
    placed_at=TimestampType(),
    due_at=TimestampType(),
    closed_at=TimestampType(),
)
# Timestamps are stored as epoch microseconds so Parquet has statistics under any session config.
# Each batch also writes one row with a null order_id that records the stream's event time.
_EVENTS_SCHEMA = schemas.build_schema(
    order_id=LongType(), micros=LongType(), places=BooleanType(), closes=BooleanType()
)


def overdue_orders_job(
    environment: Environment,
    changes: DataFrame,
    within_hours: int = rules.CLOSE_WITHIN_HOURS,
) -> StreamJob:
    """Maintain one alert for each order that stayed open for more than ``within_hours``."""
    monitor = _OverdueMonitor(
        alerts=environment.upsert_table(
            "live_overdue_orders", ALERTS_SCHEMA, ["order_id"], clustered=True
        ),
        events=environment.upsert_table(
            "live_overdue_events", _EVENTS_SCHEMA, _EVENTS_SCHEMA.names, clustered=True
        ),
        allowed_micros=within_hours * dates.MICROS_PER_HOUR,
    )
    events = changes.select(
        "order_id",
        unix_micros("updated_at").alias("micros"),
        rules.is_insert().alias("places"),
        (rules.is_delete() | rules.is_closed()).alias("closes"),
    )
    return StreamJob(
        environment,
        events,
        monitor.write_batch,
        monitor.alerts,
        {"events": monitor.events},
    )


@dataclass(frozen=True)
class _OverdueMonitor:
    alerts: UpsertTable
    events: UpsertTable
    allowed_micros: int

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update alerts for orders that were placed, were closed or became due in this batch."""
        previous_micros, current_micros = self._record(batch_df, batch_id)
        # Duplicate events are harmless, so read the raw log instead of its more expensive view.
        all_events = self.events.log.read()
        new_events = self.events.log.read([batch_id])
        is_due = col("micros").between(
            *(
                lit(micros) - self.allowed_micros
                for micros in (previous_micros, current_micros)
            )
        )
        newly_due = all_events.where(col("places") & is_due)
        # Caching gives Spark size statistics, so a small batch avoids shuffling older events.
        with cached(
            new_events.union(newly_due).select("order_id").distinct()
        ) as affected_ids:
            in_id_ranges = id_ranges_predicate(affected_ids)
            with cached(
                all_events.where(in_id_ranges).join(affected_ids, "order_id", "semi")
            ) as events:
                deadlines = self._deadlines(events, _get_placement_times(events))
                existing_alerts = self.alerts.read(before_batch=batch_id).where(
                    in_id_ranges
                )
                with cached(
                    _build_alert_updates(deadlines, existing_alerts, current_micros)
                ) as updates:
                    self.alerts.upsert(updates, batch_id)

    def _record(
        self, batch_df: DataFrame, batch_id: int
    ) -> tuple[int | None, int | None]:
        """Store the batch's events and return the stream's event time before and after it."""
        previous_clock = self.events.log.read([batch_id - 1]).where(
            col("order_id").isNull()
        )
        previous_df = previous_clock.withColumn("was", col("micros"))
        event_times = previous_df.unionByName(batch_df, allowMissingColumns=True)
        previous_micros, current_micros = event_times.agg(
            F.max("was"), F.max("micros")
        ).first()
        current_clock = batch_df.sparkSession.range(1, numPartitions=1).select(
            lit(current_micros).alias("micros")
        )
        events = batch_df.where(col("places") | col("closes"))
        self.events.upsert(
            events.unionByName(current_clock, allowMissingColumns=True).distinct(),
            batch_id,
        )
        return previous_micros, current_micros

    def _deadlines(self, events: DataFrame, placement_times: DataFrame) -> DataFrame:
        """Return each order's placement time, deadline and first close at or after placement."""
        closed_micros = when(
            col("closes") & (col("micros") >= col("placed")), col("micros")
        )
        return (
            salted_join(events, placement_times, ["order_id"])
            .groupBy("order_id")
            .agg(
                timestamp_micros(F.min("placed")).alias("placed_at"),
                timestamp_micros(F.min("placed") + self.allowed_micros).alias("due_at"),
                timestamp_micros(F.min(closed_micros)).alias("closed_at"),
            )
        )


def _get_placement_times(events: DataFrame) -> DataFrame:
    return (
        events.where("places").groupBy("order_id").agg(F.min("micros").alias("placed"))
    )


def _build_alert_updates(
    deadlines: DataFrame, existing_alerts: DataFrame, current_micros: int | None
) -> DataFrame:
    """Return upserts for overdue orders in ``deadlines`` and deletes for ones no longer overdue."""
    is_overdue = coalesce(unix_micros("closed_at"), lit(current_micros)) > unix_micros(
        "due_at"
    )
    previously_overdue = existing_alerts.select(
        "order_id", lit(True).alias("was_overdue")
    )
    updates = deadlines.join(previously_overdue, "order_id", "left").where(
        is_overdue | col("was_overdue")
    )
    return updates.withColumn(DELETED_COLUMN, ~is_overdue)
