"""Queries that ingest orders from CSV or JSON Lines files and export them as CSV."""

from pyspark.sql import DataFrame, SparkSession

from orderstrata.plans import all_sources, export, ingest
from orderstrata.queries.snapshot import (
    EXTRACT_TIME,
    Snapshot,
    create_temporary_environment,
)
from orderstrata.sources import landing
from orderstrata.sources.environments import Warehouse
from orderstrata.sources.folders import create_scratch_folder


def ingest_csv_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest archived CSV files into bronze and return each line's order or reject reason."""
    landing_dir = create_scratch_folder(spark)
    landing.restore_lines(Snapshot(spark, data_dir).csv_lines, landing_dir)
    return ingest.ingest_csv(
        create_temporary_environment(spark), landing_dir, numbered=True
    ).drop("file_name")


def ingest_json_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest archived JSON files into bronze and return each line's order or reject reason."""
    landing_dir = create_scratch_folder(spark)
    landing.restore_lines(Snapshot(spark, data_dir).json_lines, landing_dir)
    return ingest.ingest_json(
        create_temporary_environment(spark), landing_dir, numbered=True
    ).drop("file_name")


def export_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export silver as CSV partitioned by month and return control totals read from the files."""
    export_result = export.export_orders(
        Snapshot(spark, data_dir).silver, create_scratch_folder(spark)
    )
    return export_result.control_totals.drop("checksum")


def all_sources_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all layers from the extract, feed and landed files, and return sales by source."""
    snapshot = Snapshot(spark, data_dir)
    landed_files = {}
    for source, archive_df, validator in (
        ("order_csv_lines", snapshot.csv_lines, ingest.judge_csv),
        ("order_json_lines", snapshot.json_lines, ingest.judge_json),
    ):
        landing_dir = create_scratch_folder(spark)
        landing.restore_lines(archive_df, landing_dir)
        lines_df = landing.read_lines(spark.read, landing_dir, numbered=True)
        landed_files[source] = all_sources.LandedFiles(lines_df, archive_df, validator)
    dev = all_sources.SourcedEnvironment.like(Warehouse.temporary(spark).environment())
    extracts = {"orders_raw": snapshot.extract}
    feeds = {"order_feed": snapshot.feed}
    all_sources.refresh(dev, extracts, feeds, landed_files, EXTRACT_TIME)
    return all_sources.sales_by_source(dev)
