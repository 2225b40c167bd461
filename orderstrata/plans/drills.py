"""A recovery drill: verifies that a failed run loses no data on a given catalog and storage."""

import logging
from dataclasses import fields
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, col, lit

from orderstrata.plans.nightly import full_refresh
from orderstrata.sources.environments import Environment
from orderstrata.sources.folders import materialize
from orderstrata.sources.tables import Table

log = logging.getLogger(__name__)

INJECTED_FAILURE_MESSAGE = "Write stopped on purpose by the recovery drill"


def with_failing_task(rows: DataFrame) -> DataFrame:
    """Append a partition whose task raises, so that writing ``rows`` fails partway through."""
    failing_partition = rows.sparkSession.range(1, numPartitions=1).where(
        assert_true(col("id") < 0, INJECTED_FAILURE_MESSAGE).isNull()
    )
    return rows.unionByName(failing_partition.drop("id"), allowMissingColumns=True)


class _FailingTable:
    """A table proxy that injects a failure into every ``replace`` call."""

    def __init__(self, table: Table) -> None:
        self._table = table

    def replace(self, rows: DataFrame) -> None:
        self._table.replace(with_failing_task(rows))

    def __getattr__(self, name: str):
        return getattr(self._table, name)


class _EnvironmentWithFailingGold(Environment):
    @property
    def gold(self):
        return _FailingTable(super().gold)


def simulate_failure(
    environment: Environment, extract: DataFrame, as_of: datetime
) -> None:
    """Run the nightly job, inject a failure during the gold write, and check that it propagates."""
    settings = {
        field.name: getattr(environment, field.name) for field in fields(environment)
    }
    try:
        full_refresh(_EnvironmentWithFailingGold(**settings), extract, as_of)
    except Exception as error:
        if INJECTED_FAILURE_MESSAGE not in str(error):
            raise
        log.info("The gold write broke off as planned")
    else:
        raise RuntimeError("The drill failed to break the gold write")


def simulate_restart(
    environment: Environment, extract: DataFrame, as_of: datetime
) -> DataFrame:
    """Run the nightly job, inject a failure during the gold write, and rerun the job.

    Returns the gold rows visible to readers in each ``phase``: ``after_failure``, which should
    match the previous run, and ``after_restart``, which should match an uninterrupted run.
    """

    def snapshot_gold(phase: str) -> DataFrame:
        return materialize(
            environment.gold.read().select(lit(phase).alias("phase"), "*")
        )

    simulate_failure(environment, extract, as_of)
    after_failure = snapshot_gold("after_failure")
    full_refresh(environment, extract, as_of)
    return after_failure.unionByName(snapshot_gold("after_restart"))
