"""Runs the jobs from the command line or from a scheduler."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from orderstrata import schemas
from orderstrata.operators import curation
from orderstrata.plans import (
    bootstrap,
    erasure,
    export,
    incremental,
    ingest,
    layers,
    nightly,
    reports,
    scoring,
)
from orderstrata.queries import discover_queries
from orderstrata.session import build_session
from orderstrata.sources import generator, landing
from orderstrata.sources.environments import (
    DEFAULT_ENVIRONMENT,
    ENVIRONMENTS,
    FILE_FORMATS,
    Environment,
    Warehouse,
    drop_temporary_warehouses,
)
from orderstrata.streaming import changes, jobs, monitors, orders, overdue

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame]

# Each streaming job, and the schema of the Parquet files in its inbox (None for text files).
STREAMING_JOBS = {
    "csv-ingest": (orders.csv_ingest_job, None),
    "silver": (orders.silver_job, schemas.BRONZE),
    "compacted-silver": (orders.compacted_silver_job, schemas.BRONZE),
    "customer-metrics": (orders.customer_metrics_job, schemas.BRONZE),
    "order-state": (changes.order_state_job, schemas.CHANGES),
    "gold": (changes.gold_job, schemas.CHANGES),
    "hourly-sales": (monitors.hourly_sales_job, schemas.CHANGES),
    "overdue-orders": (overdue.overdue_orders_job, schemas.CHANGES),
    "quality": (monitors.quality_job, schemas.CHANGES),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show or write its result. A job that fails raises."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderstrata").setLevel(logging.INFO)
    spark = build_session(dict(args.conf))
    try:
        _write_or_show(args.command(spark, args), args)
    finally:
        drop_temporary_warehouses(spark)


def _write_or_show(result: DataFrame, args: Arguments) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=160)


def _create_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(spark, args.root, args.prefix, args.by_month, args.format)


def _init_environment(spark: SparkSession, args: Arguments) -> Environment:
    """The chosen environment, with its layers declared in this session's catalog."""
    environment = _create_warehouse(spark, args).environment(args.environment)
    bootstrap.raise_on_failure(bootstrap.bootstrap_environment(environment))
    return environment


def _bootstrap(spark: SparkSession, args: Arguments) -> DataFrame:
    """Create the namespaces and layer tables that are missing, and report on each."""
    outcomes = bootstrap.bootstrap(_create_warehouse(spark, args), args.environments)
    report = bootstrap.build_bootstrap_report(spark, outcomes)
    try:
        bootstrap.raise_on_failure(outcomes)
    except bootstrap.BootstrapError:
        _write_or_show(report, args)
        raise
    return report


def _refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the nightly job: replace bronze, silver and gold, then check and count them."""
    if args.extract:
        source = spark.read.parquet(args.extract)
    else:
        source = generator.generate_orders(
            spark, args.as_of, args.generate, seed=args.seed
        )
    if args.sample is not None:
        source = curation.sample_customers(source, args.sample, args.seed)
    environment = _create_warehouse(spark, args).environment(args.environment)
    return nightly.full_refresh(environment, source, args.as_of)


def _load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Like refresh, but from files that need validation; what fails it is set aside."""
    environment = _init_environment(spark, args)
    if args.kind == "csv":
        ingest.ingest_csv(environment, args.folder)
    elif args.kind == "json":
        ingest.ingest_json(environment, args.folder)
    else:
        layers.load_feed(environment, spark.read.parquet(args.folder))
    layers.rebuild_from_bronze(environment, args.as_of)
    return nightly.write_refresh_report(environment, args.as_of)


def _merge(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge a change log into the stored layers, rewriting only the months that it touches."""
    environment = _init_environment(spark, args)
    merge = incremental.apply_changes(
        environment, spark.read.parquet(args.changes), args.as_of
    )
    renewed = incremental.expire_recent_flags(environment, args.as_of)
    if args.check == "touched":
        return nightly.build_report_for_months(environment, {*merge.months, *renewed})
    return nightly.write_refresh_report(environment, args.as_of)


def _backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Redo a range of months in all layers from a newer extract."""
    environment = _init_environment(spark, args)
    extract = spark.read.parquet(args.extract)
    incremental.backfill(environment, extract, args.first, args.last, args.as_of)
    return nightly.write_refresh_report(environment, args.as_of)


def _runs(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the nightly job's runs, newest first, with their outcomes and row counts."""
    return nightly.read_run_log(_init_environment(spark, args)).sort(
        "run_time", ascending=False
    )


def _customers(spark: SparkSession, args: Arguments) -> DataFrame:
    """Store the customer metrics, which later refreshes, merges and backfills then keep current."""
    environment = _init_environment(spark, args)
    layers.build_customer_metrics(environment)
    return layers.customer_metrics_table(environment).read()


def _erase(spark: SparkSession, args: Arguments) -> DataFrame:
    """Erase the ids of long-inactive customers, and list the old folders that still hold them."""
    environment = _init_environment(spark, args)
    erased = erasure.erase_inactive_customers(
        environment, args.as_of, args.retention_days
    )
    schema = "customers long, rows long, folders_to_expire array<string>"
    return spark.createDataFrame([erased], schema)


def _export(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export stored silver as monthly CSV folders with control totals."""
    return export.export_orders(
        _init_environment(spark, args).silver.read(), args.folder
    ).control_totals


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run SQL over orders_raw, orders_curated and orders_agg."""
    environment = _init_environment(spark, args)
    environment.use()
    return layers.run_sql(environment, args.statement)


def _report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a quality, sales or customer report on the stored layers."""
    return reports.REPORTS[args.name](_init_environment(spark, args), args.as_of)


def _train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train a model on stored silver, and put it in use."""
    folder = scoring.train(_init_environment(spark, args), args.model, args.as_of)
    return spark.createDataFrame([(args.model, folder)], "model string, folder string")


def _score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score stored silver with the model that was trained last."""
    return scoring.score(_init_environment(spark, args), args.model, args.as_of)


def _unused(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the superseded folders of all tables and models, for a retention job to delete."""
    unused = (
        _create_warehouse(spark, args).environment(args.environment).unused_folders()
    )
    unused += [
        ("export", old)
        for at in args.exports
        for old in export.list_superseded_exports(spark, at)
    ]
    return spark.createDataFrame(unused, "name string, folder string")


def _stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Start or resume a streaming job on the files that land in a folder."""
    build_job, schema = STREAMING_JOBS[args.job]
    if schema:
        rows = jobs.read_parquet_stream(spark, args.inbox, schema)
    else:
        rows = landing.read_lines(jobs.create_file_stream_reader(spark), args.inbox)
    job = build_job(_init_environment(spark, args), rows)
    job.start(args.every).awaitTermination()
    return job.table.read()


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named report or job on a folder of source tables."""
    return discover_queries()[args.name](spark, args.data_dir)


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=timezone.utc)


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    anywhere = argparse.ArgumentParser(add_help=False)
    option = anywhere.add_argument
    option("--conf", type=_setting, action="append", default=[], metavar="KEY=VALUE")
    option(
        "--output",
        metavar="FOLDER",
        help="write the result as Parquet to this new folder",
    )
    option(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print otherwise"
    )

    in_warehouse = argparse.ArgumentParser(add_help=False, parents=[anywhere])
    option = in_warehouse.add_argument
    option("--root", required=True, help="storage root of the warehouse")
    option("--prefix", default="orders", help="namespaces are named PREFIX_ENVIRONMENT")
    option(
        "--by-month",
        action="store_true",
        help="the layers are partitioned by order month",
    )
    option(
        "--format",
        choices=FILE_FORMATS,
        default=FILE_FORMATS[0],
        help="of the tables' files",
    )

    in_environment = argparse.ArgumentParser(add_help=False, parents=[in_warehouse])
    option = in_environment.add_argument
    option(
        "--environment",
        default=DEFAULT_ENVIRONMENT,
        help="dev (the default), test or prod",
    )
    option(
        "--as-of",
        type=_instant,
        default=datetime.now(timezone.utc),
        help="run time, in UTC",
    )

    parser = argparse.ArgumentParser(prog="orderstrata", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        summary = command.__doc__
        added = commands.add_parser(
            name, parents=[shared], help=summary, description=summary
        )
        added.set_defaults(command=command)
        return added

    add(_bootstrap, in_warehouse).add_argument(
        "environments", nargs="*", default=ENVIRONMENTS
    )

    refresh = add(_refresh, in_environment)
    source = refresh.add_mutually_exclusive_group(required=True)
    source.add_argument("--extract", help="Parquet files with all orders")
    source.add_argument("--generate", type=int, nargs="?", const=1000, metavar="ORDERS")
    refresh.add_argument(
        "--sample", type=float, metavar="FRACTION", help="of the customers"
    )
    refresh.add_argument("--seed", type=int, default=42)

    load = add(_load, in_environment)
    load.add_argument("kind", choices=("csv", "json", "feed"))
    load.add_argument("folder")

    merge = add(_merge, in_environment)
    merge.add_argument("changes", help="Parquet files of the change log")
    merge.add_argument(
        "--check", choices=("touched", "all"), default="touched", help="months"
    )

    backfill = add(_backfill, in_environment)
    backfill.add_argument("extract", help="Parquet files with all orders")
    backfill.add_argument("first", type=_month, help="first month, as YYYY-MM")
    backfill.add_argument("last", type=_month, help="last month, as YYYY-MM")

    add(_customers, in_environment)
    add(_runs, in_environment)
    erase = add(_erase, in_environment)
    erase.add_argument("--retention-days", type=int, default=erasure.RETENTION_DAYS)
    unused = add(_unused, in_environment)
    unused.add_argument("--exports", action="append", default=[], metavar="FOLDER")
    add(_export, in_environment).add_argument("folder")
    add(_sql, in_environment).add_argument("statement")
    add(_train, in_environment).add_argument("model", choices=scoring.MODELS)
    add(_score, in_environment).add_argument("model", choices=scoring.MODELS)

    report = add(_report, in_environment)
    report.add_argument(
        "name", choices=reports.REPORTS, metavar="NAME", help="%(choices)s"
    )

    stream = add(_stream, in_environment)
    stream.add_argument("job", choices=STREAMING_JOBS)
    stream.add_argument("inbox")
    stream.add_argument(
        "--every", help='such as "1 minute"; by default, stop once caught up'
    )

    query = add(_query, anywhere)
    query.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="%(choices)s"
    )
    query.add_argument("data_dir")
    return parser
