"""Environments: dev, test and prod each have a namespace, a storage root and three layers."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import TypeVar
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StructType

from orderstrata import schemas
from orderstrata.sources import folders
from orderstrata.sources.appended import AppendTable
from orderstrata.sources.tables import (
    BatchTable,
    MonthlyTable,
    Table,
    validate_identifier,
)
from orderstrata.sources.upserts import DELETED_COLUMN, UpsertTable
from orderstrata.sources.versions import Versions

log = logging.getLogger(__name__)

ENVIRONMENTS = ("dev", "test", "prod")
DEFAULT_ENVIRONMENT = "dev"
FILE_FORMATS = ("parquet", "orc")

_TEMPORARY_PREFIX = f"tmp_{uuid4().hex[:12]}"

_T = TypeVar("_T", bound=Table)


class NamespaceMismatchError(Exception):
    """Raised when the namespace already exists with a different storage root."""


@dataclass(frozen=True)
class Environment:
    """The tables of one environment. Jobs only access the environment they are given.

    With ``by_month`` the layers are partitioned by order month. This adds one shuffle per layer
    to a full refresh, but lets merges and backfills overwrite individual partitions.
    """

    spark: SparkSession
    name: str
    namespace: str
    folder: str
    by_month: bool = False
    file_format: str = "parquet"

    @property
    def bronze(self) -> Table:
        """Raw orders as delivered by the source."""
        return self._layer("orders_raw", schemas.BRONZE)

    @property
    def silver(self) -> Table:
        """Cleaned orders with calendar fields and flags."""
        return self._layer("orders_curated", schemas.SILVER)

    @property
    def gold(self) -> Table:
        """Sales aggregated by month and status."""
        return self._layer("orders_agg", schemas.GOLD)

    @property
    def layers(self) -> tuple[Table, Table, Table]:
        """The bronze, silver and gold tables."""
        return self.bronze, self.silver, self.gold

    def create_namespace(self) -> bool:
        """Create the namespace at its storage root if missing. Return whether it was created."""
        if self.spark.catalog.databaseExists(self.namespace):
            root = unquote(self.spark.catalog.getDatabase(self.namespace).locationUri)
            if folders.qualify_path(self.spark, root) != self.folder:
                raise NamespaceMismatchError(
                    f"{self.namespace} is at {root}, not {self.folder}"
                )
            return False
        self.spark.sql(
            "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:namespace) LOCATION :folder",
            args={"namespace": self.namespace, "folder": self.folder},
        )
        return True

    def use(self) -> None:
        """Set this namespace as the current database so SQL can use unqualified table names."""
        self.spark.catalog.setCurrentDatabase(self.namespace)

    def unused_folders(self) -> list[tuple[str, str]]:
        """Return (table or model name, folder) for each folder that a retention job can expire."""
        return [
            (name, folder)
            for name in folders.list_subfolders(self.spark, self.folder)
            for folder in self.versions(name).unused()
        ]

    def versions(self, name: str) -> Versions:
        """Return the version store for the table or model ``name``."""
        return Versions(self.spark, f"{self.folder}/{name}")

    def table(self, name: str, schema: StructType) -> Table:
        """Declare a table in this environment that is overwritten in full."""
        return self._declare(Table, name, schema)

    def monthly_table(self, name: str, schema: StructType) -> MonthlyTable:
        """Declare a table whose monthly partitions can be overwritten individually."""
        return self._declare(MonthlyTable, name, schema)

    def batch_table(self, name: str, schema: StructType) -> BatchTable:
        """Declare a table in this environment that is written incrementally in batches."""
        return self._declare(BatchTable, name, schema)

    def appended_table(self, name: str, schema: StructType) -> AppendTable:
        """Declare an append-only orders table with per-month compaction."""
        return self._declare(AppendTable, name, schema)

    def upsert_table(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        clustered: bool = False,
    ) -> UpsertTable:
        """Declare a table in this environment that supports upserts on ``keys``."""
        log_schema = schemas.build_schema(schema, **{DELETED_COLUMN: BooleanType()})
        log_table = self.batch_table(f"{name}_log", log_schema)
        return UpsertTable(name, keys, log_table, clustered=clustered)

    def _layer(self, name: str, schema: StructType) -> Table:
        return self._declare(MonthlyTable if self.by_month else Table, name, schema)

    def _declare(self, table_cls: type[_T], name: str, schema: StructType) -> _T:
        folder = f"{self.folder}/{name}"
        return table_cls(
            self.spark, self.namespace, name, schema, folder, self.file_format
        )


@dataclass(frozen=True)
class Warehouse:
    """All environments: ``<prefix>_<name>`` in the catalog, stored under ``<root>/<name>``."""

    spark: SparkSession
    root: str
    prefix: str = "orders"
    by_month: bool = False
    file_format: str = "parquet"

    def __post_init__(self) -> None:
        validate_identifier(self.prefix)
        if self.file_format not in FILE_FORMATS:
            raise ValueError(
                f"Tables are stored as one of {FILE_FORMATS}: {self.file_format!r}"
            )

    @classmethod
    def temporary(cls, spark: SparkSession, by_month: bool = False) -> "Warehouse":
        """Create a warehouse in shared scratch space with a unique namespace prefix."""
        prefix = f"{_TEMPORARY_PREFIX}_{uuid4().hex[:12]}"
        return cls(spark, folders.create_scratch_folder(spark), prefix, by_month)

    def environment(self, name: str = DEFAULT_ENVIRONMENT) -> Environment:
        """Look up an environment by exact name, falling back to dev so typos cannot affect prod."""
        if name not in ENVIRONMENTS:
            log.warning("Unknown environment %r; using %r", name, DEFAULT_ENVIRONMENT)
            name = DEFAULT_ENVIRONMENT
        # Qualify the path, since the catalog and the writers resolve relative paths differently.
        namespace = f"{self.prefix}_{name}"
        folder = folders.qualify_path(self.spark, self.root, name)
        return Environment(
            self.spark, name, namespace, folder, self.by_month, self.file_format
        )

    def namespaces(self) -> DataFrame:
        """Return this warehouse's namespaces found in the catalog, in a ``namespace`` column."""
        pattern = "|".join(f"{self.prefix}_{name}" for name in ENVIRONMENTS)
        return self.spark.sql("SHOW SCHEMAS LIKE :pattern", args={"pattern": pattern})


def drop_temporary_warehouses(spark: SparkSession) -> None:
    """Drop this process's temporary warehouses from the catalog, which may outlive the process."""
    for namespace in spark.catalog.listDatabases(f"{_TEMPORARY_PREFIX}_*"):
        spark.sql(
            "DROP SCHEMA IDENTIFIER(:name) CASCADE", args={"name": namespace.name}
        )
