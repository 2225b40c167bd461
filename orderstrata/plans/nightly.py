"""Nightly job: rebuild all three layers from a full extract, then run data quality checks."""

import logging
from collections.abc import Collection
from datetime import datetime, timezone
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct
from pyspark.sql.types import LongType, StringType, TimestampType

from orderstrata import schemas
from orderstrata.functions import money
from orderstrata.operators import quality
from orderstrata.plans import bootstrap, layers
from orderstrata.sources.environments import Environment
from orderstrata.sources.folders import materialize
from orderstrata.sources.tables import BatchTable, Table

log = logging.getLogger(__name__)

REPORT_SCHEMA = schemas.build_schema(
    name=StringType(),
    row_count=LongType(),
    total_amount=schemas.TOTAL_TYPE,
    result=StringType(),
    details=StringType(),
)
_RUN_METADATA_SCHEMA = schemas.build_schema(
    environment=StringType(), run_time=TimestampType()
)
_LAYER_COUNT_COLUMNS = ("bronze_rows", "silver_rows", "gold_rows")
RUN_LOG_SCHEMA = schemas.build_schema(
    _RUN_METADATA_SCHEMA,
    outcome=StringType(),
    **dict.fromkeys(_LAYER_COUNT_COLUMNS, LongType())
)


def full_refresh(
    environment: Environment, extract: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Overwrite all three layers from ``extract`` and return the result of ``write_refresh_report``.

    ``as_of`` (default: now) is the run's only timestamp, so rerunning with the same value produces
    the same tables. Each layer is overwritten atomically; to recover from a failure, rerun the job.
    A failed bootstrap raises ``BootstrapError``, whereas a failed quality check is non-blocking.
    Every run that passes the bootstrap is recorded, even if it then fails (see ``read_run_log``).
    """
    as_of = as_of or datetime.now(timezone.utc)
    bootstrap.raise_on_failure(bootstrap.bootstrap_environment(environment))
    try:
        write_reports = layers.overwrite_all_layers(environment, extract, as_of)
        report = write_refresh_report(environment, as_of)
    except Exception:
        try:
            _log_run(environment, as_of, "failed", [None] * len(_LAYER_COUNT_COLUMNS))
        except Exception:
            log.exception("The failure of this run could not be recorded")
        raise
    _log_run(
        environment, as_of, "succeeded", [layer.rows_written for layer in write_reports]
    )
    return report


def write_refresh_report(
    environment: Environment, as_of: datetime | None = None
) -> DataFrame:
    """Compute layer totals and quality checks, and write the six rows to ``refresh_report``.

    Layer rows contain ``row_count`` and ``total_amount``. Check rows contain ``result``,
    ``details`` and the violation count as ``row_count``. Stored rows also include ``environment``
    and ``run_time``, so a stale report cannot be mistaken for the current one.
    """
    run_time = as_of or datetime.now(timezone.utc)
    run_metadata = {"environment": lit(environment.name), "run_time": lit(run_time)}
    table = environment.table(
        "refresh_report", schemas.build_schema(REPORT_SCHEMA, _RUN_METADATA_SCHEMA)
    )
    table.replace(summarise_layers(environment).withColumns(run_metadata))
    return _log_failures(environment, table.read().drop(*run_metadata))


def build_report_for_months(
    environment: Environment, months: Collection[int]
) -> DataFrame:
    """Like ``write_refresh_report``, but scan only ``months`` and leave the stored report unchanged."""
    return _log_failures(
        environment, materialize(summarise_layers(environment, months))
    )


def _log_failures(environment: Environment, report: DataFrame) -> DataFrame:
    for check in report.where(col("result") == "FAIL").collect():
        log.warning(
            "Check %r failed in %s: %s", check.name, environment.name, check.details
        )
    return report


def summarise_layers(
    environment: Environment, months: Collection[int] | None = None
) -> DataFrame:
    """Compute the report rows in a single scan of each layer, optionally limited to ``months``."""

    def read_layer(table: Table) -> DataFrame:
        return table.read() if months is None else table.read(months)

    def build_row(**values: Column) -> Column:
        return struct(
            *(
                values.get(f.name, lit(None)).cast(f.dataType).alias(f.name)
                for f in REPORT_SCHEMA
            )
        )

    bronze, silver, gold = environment.layers
    layer_dfs = {
        bronze.name: read_layer(bronze).select(col("amount").alias("raw_amount")),
        silver.name: read_layer(silver).select("amount", "status"),
        gold.name: read_layer(gold).select("total_amount"),
    }
    totals = (
        money.order_total("raw_amount"),
        money.order_total(),
        money.total("total_amount"),
    )
    report_rows = [
        build_row(
            name=lit(name),
            row_count=count_if(col("layer") == name),
            total_amount=money.coalesce_zero(total),
        )
        for name, total in zip(layer_dfs, totals, strict=True)
    ]
    report_rows += [
        build_row(
            name=expr.check,
            row_count=expr.violations,
            result=expr.result,
            details=expr.details,
        )
        for expr in quality.build_check_expressions()
    ]
    unioned_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        (df.withColumn("layer", lit(name)) for name, df in layer_dfs.items()),
    )
    return unioned_df.agg(array(*report_rows).alias("rows")).select(inline("rows"))


def read_run_log(environment: Environment) -> DataFrame:
    """Return one row per full refresh of the environment, with ``is_latest`` flagging the last."""
    table = _runs_table(environment)
    table.create()
    latest_batch_id = F.max("batch_id").over(Window.partitionBy("environment"))
    runs = environment.spark.table(table.full_name)
    return runs.select(
        *RUN_LOG_SCHEMA.names, (col("batch_id") == latest_batch_id).alias("is_latest")
    )


def _runs_table(environment: Environment) -> BatchTable:
    return environment.batch_table("refresh_runs", RUN_LOG_SCHEMA)


def _log_run(
    environment: Environment,
    as_of: datetime,
    outcome: str,
    row_counts: list[int | None],
) -> None:
    table = _runs_table(environment)
    table.create()
    values = map(lit, (environment.name, as_of, outcome, *row_counts))
    summary = (
        environment.spark.range(1, numPartitions=1)
        .select(*values)
        .toDF(*RUN_LOG_SCHEMA.names)
    )
    table.append(summary, max(table.partitions(), default=-1) + 1)
