"""Exports orders as monthly CSV folders, and publishes them only after read-back validation.

Each export gets a sub-folder with ``orders`` and ``control_totals``. As with tables, a single commit
marker publishes it and supersedes all earlier versions, so a failed export replaces nothing.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from orderstrata import schemas
from orderstrata.functions import dates, money
from orderstrata.sources import csv_files
from orderstrata.sources.versions import Versions

_SUFFIX = ".export"


class ExportMismatchError(Exception):
    """Raised when the exported files do not match the source rows."""


class ExportResult(NamedTuple):
    """The location of an export's CSV files, and the control totals computed from them."""

    orders_folder: str
    control_totals: DataFrame


def export_orders(orders: DataFrame, folder: str) -> ExportResult:
    """Write ``orders`` under ``folder``, verify the files, and make them the current export."""
    spark = orders.sparkSession
    versions = Versions(spark, folder)
    version = versions.new(_SUFFIX)
    csv_files.write_by_month(orders, f"{version}/orders")
    read_back = csv_files.read_by_month(spark, f"{version}/orders")
    _compute_control_totals(read_back).write.parquet(f"{version}/control_totals")
    export = _open(spark, version)

    expected = _compute_control_totals(
        orders.select(*schemas.ORDER_COLUMNS, dates.order_year(), dates.order_month())
    )
    match_counts = (
        expected.unionByName(export.control_totals).groupBy(*expected.columns).count()
    )
    if not match_counts.where(col("count") != 2).isEmpty():
        raise ExportMismatchError(f"{export.orders_folder} differs from its source")
    versions.mark(version)
    return export


def get_current_export(spark: SparkSession, folder: str) -> ExportResult:
    """Return the latest published export under ``folder``."""
    version = Versions(spark, folder).newest()
    if version is None:
        raise FileNotFoundError(f"There is no export under {folder}")
    return _open(spark, version)


def list_superseded_exports(spark: SparkSession, folder: str) -> list[str]:
    """List the superseded exports under ``folder``, for a retention job to delete."""
    return [
        version
        for version in Versions(spark, folder).unused()
        if version.endswith(_SUFFIX)
    ]


def _open(spark: SparkSession, folder: str) -> ExportResult:
    return ExportResult(
        f"{folder}/orders", spark.read.parquet(f"{folder}/control_totals")
    )


def _compute_control_totals(orders: DataFrame) -> DataFrame:
    """Compute totals that a recipient can reconcile, and a row checksum, per month and status."""
    row_hash = xxhash64(*schemas.ORDER_COLUMNS).cast("decimal(19,0)")
    return orders.groupBy(*schemas.GOLD_KEYS).agg(
        count("*").alias("row_count"),
        count("order_id").alias("order_count"),
        money.order_total().alias("total_amount"),
        F.max("updated_at").alias("last_updated_at"),
        F.sum(row_hash).alias("checksum"),
    )
