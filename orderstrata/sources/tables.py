"""Catalog tables whose contents are replaced atomically.

Spark's overwrite mode deletes the old files before writing the new ones, so a failed run loses the
table. Here, each write goes to a new folder and is committed with a marker file. A single statement
then points the catalog at the new version. If that statement fails, ``create`` repairs the catalog
entry before the next write.

Writes never delete files, because running queries may still be reading a superseded folder.
``versions`` identifies which folders a retention job can expire and which a new catalog should use.
"""

import json
import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from orderstrata.functions import dates
from orderstrata.sources import folders
from orderstrata.sources.versions import DROPPED_SUFFIX, Versions

# Row limit per Parquet page. When a batch is sorted by key, lookups skip non-matching pages.
PAGE_ROWS = 2048


class TableMismatchError(Exception):
    """Raised when a table already exists with a different schema or storage layout."""


def validate_identifier(name: str) -> str:
    """Return ``name``, raising ``ValueError`` if it is unsafe in SQL or as a folder name."""
    if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
        raise ValueError(
            f"Names consist of lower-case letters, digits and underscores: {name!r}"
        )
    return name


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the ``schema`` columns by name, raising ``ValueError`` if any is missing."""
    input_columns = set(rows.columns)
    if missing := [name for name in schema.names if name not in input_columns]:
        raise ValueError(f"The input lacks the declared columns {', '.join(missing)}")
    return rows.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


@dataclass(frozen=True, eq=False)
class Table:
    """A table that is fully overwritten on each write."""

    spark: SparkSession
    namespace: str
    name: str
    schema: StructType
    folder: str
    file_format: str = "parquet"

    partition_column: ClassVar[str | None] = None

    def __post_init__(self) -> None:
        for identifier in (self.namespace, self.name, self.file_format):
            validate_identifier(identifier)

    @property
    def full_name(self) -> str:
        """The qualified table name."""
        return f"{self.namespace}.{self.name}"

    @property
    def versions(self) -> Versions:
        """The store that tracks this table's version folders."""
        return Versions(self.spark, self.folder)

    def exists(self) -> bool:
        """Return whether the table exists in storage, regardless of which catalog created it."""
        return folders.exists(self.spark, self.folder)

    def create(self) -> bool:
        """Register the table and return True, or validate the existing entry and return False.

        A brand-new table is empty. Otherwise the catalog is synced to the last committed write, even
        if that write used another catalog or was interrupted right after its commit.
        """
        is_new = not self.spark.catalog.tableExists(self.full_name)
        if is_new:
            self._declare(self._last_commit())
        else:
            metadata = self._entry()
            actual = (self.spark.table(self.full_name).dtypes, metadata.get("provider"))
            if actual != (self._columns, self.file_format):
                raise TableMismatchError(f"{self.full_name} is declared as {actual}")
            self._catch_up(metadata)
        return is_new

    def read(self) -> DataFrame:
        """Return the table's current contents."""
        return self.spark.table(self.full_name)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        version = self._begin_write()
        conform_to_schema(rows, self.schema).write.save(version, self.file_format)
        self.versions.mark(version)
        self._switch(version)

    @property
    def _layout(self) -> str:
        """The folder name suffix that prevents a version from being read with the wrong layout."""
        return f".{self.partition_column or 'whole'}.{self.file_format}"

    @property
    def _columns(self) -> list[tuple[str, str]]:
        data_columns = [
            (field.name, field.dataType.simpleString()) for field in self.schema
        ]
        return data_columns + [(self.partition_column, "bigint")] * bool(
            self.partition_column
        )

    def _definition(self, name: str) -> str:
        columns = ", ".join(
            f"`{column}` {data_type}" for column, data_type in self._columns
        )
        return f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING {self.file_format}"

    def _last_commit(self) -> str | None:
        version = self.versions.newest()
        if version and not version.endswith(self._layout):
            raise TableMismatchError(f"{self.full_name} is stored as {version}")
        return version

    def _entry(self) -> dict:
        """Return the catalog metadata of the table that currently serves reads."""
        return self._describe(self.full_name)

    def _describe(self, name: str) -> dict:
        (description,) = self.spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").collect()
        return json.loads(description.json_metadata)

    def _declare(self, version: str | None) -> None:
        folder = version or self.versions.new(self._layout)
        folders.make_folder(self.spark, folder)
        self._execute(
            f"{self._definition(self.full_name)} LOCATION :folder", folder=folder
        )

    def _catch_up(self, metadata: dict) -> None:
        catalog_version = metadata.get("comment") or metadata["location"]
        if (version := self._last_commit()) and _basename(version) != _basename(
            catalog_version
        ):
            self._switch(version)

    def _switch(self, version: str) -> None:
        self._execute(
            f"ALTER TABLE {self.full_name} SET LOCATION :folder", folder=version
        )

    def _begin_write(self) -> str:
        self.create()
        return self.versions.new(self._layout)

    def _execute(self, statement: str, **values: str) -> None:
        self.spark.sql(statement, args=values)


class PartitionedTable(Table):
    """A table with integer-keyed partitions that can be overwritten independently.

    The partition column comes after the schema columns and is dropped by ``read``.
    """

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. Other partitions are pruned."""
        df = self.spark.table(self.full_name)
        if partitions is not None:
            df = df.where(col(self.partition_column).isin(list(partitions)))
        return df.drop(self.partition_column)

    def _declare_as(self, name: str, version: str | None) -> None:
        """Register table ``name`` over the active partitions, with ``version`` as its comment."""
        active = self.versions.partitions() if version else {}
        folders.make_folder(self.spark, self.folder)
        self._execute(
            f"{self._definition(name)} PARTITIONED BY ({self.partition_column})"
            " LOCATION :folder COMMENT :version",
            folder=self.folder,
            version=_basename(version or "empty"),
        )
        self._add(
            name,
            {_parse_partition_number(folder): path for folder, path in active.items()},
        )

    def _add(self, name: str, versions: Mapping[int, str]) -> None:
        """Register any missing partitions, each located in its version folder."""
        if versions:
            keys = {
                partition: f"folder{index}" for index, partition in enumerate(versions)
            }
            clauses = " ".join(
                f"{self._clause(p)} LOCATION :{key}" for p, key in keys.items()
            )
            locations = {
                key: self._subfolder(versions[p], p) for p, key in keys.items()
            }
            self._execute(
                f"ALTER TABLE {name} ADD IF NOT EXISTS {clauses}", **locations
            )

    def _subfolder(self, version: str, partition: int) -> str:
        return f"{version}/{self.partition_column}={partition:d}"

    def _clause(self, partition: int) -> str:
        return f"PARTITION ({self.partition_column} = '{partition:d}')"


class BlueGreenTable(PartitionedTable):
    """A table that supports atomic updates across multiple partitions.

    A catalog can relocate only one partition per statement, so the table is exposed as a view over
    one of two backing tables. Each update recreates the inactive table and switches the view to it.
    """

    @property
    def _turns(self) -> tuple[str, str]:
        return f"{self.full_name}_months_a", f"{self.full_name}_months_b"

    def _viewed(self) -> str:
        """Return the active backing table, or ``full_name`` if it is not a blue-green view."""
        source = self._describe(self.full_name).get("view_text", "").rpartition(" ")[2]
        return source if source in self._turns else self.full_name

    def _entry(self) -> dict:
        return self._describe(self._viewed())

    def _declare(self, version: str | None) -> None:
        self._point_view("CREATE VIEW IF NOT EXISTS", self._turns[0], version)

    def _switch(self, version: str) -> None:
        self._point_view(
            "ALTER VIEW", self._turns[self._viewed() == self._turns[0]], version
        )

    def _point_view(self, command: str, table: str, version: str | None) -> None:
        # The table is external, so dropping it does not delete its files.
        self._execute(f"DROP TABLE IF EXISTS {table}")
        self._declare_as(table, version)
        self._execute(f"{command} {self.full_name} AS SELECT * FROM {table}")


class MonthlyTable(BlueGreenTable):
    """A table partitioned by order month, using the values of ``dates.year_month``."""

    partition_column = "year_month"

    def replace(self, rows: DataFrame, months: Collection[int] | None = None) -> None:
        """Overwrite the given ``months``, or the whole table, with ``rows``.

        A listed month with no new rows becomes empty. Files of other months are not modified.
        All updated months become visible to readers atomically.
        """
        if "order_date" in self.schema.names:
            month = dates.order_year_month()
        else:
            month = dates.year_month("order_year", "order_month")
        version = self._begin_write()
        # Sorting by order ID lets a merge's ID range scan skip most pages of a month.
        sort_columns = [
            self.partition_column,
            *{"order_id"}.intersection(self.schema.names),
        ]
        # Rebalancing gives small months one file each and spreads large months over many tasks.
        (
            conform_to_schema(rows, self.schema)
            .withColumn(self.partition_column, month)
            .hint("rebalance", self.partition_column)
            .sortWithinPartitions(*sort_columns)
            .write.save(version, self.file_format, partitionBy=self.partition_column)
        )
        written_months = set(
            map(_parse_partition_number, folders.list_subfolders(self.spark, version))
        )
        target_months = written_months if months is None else set(months)
        if unexpected_months := written_months - target_months:
            raise ValueError(
                f"Rows of {sorted(unexpected_months)} lie outside the months to replace"
            )
        for empty_month in target_months - written_months:
            folders.make_folder(self.spark, self._subfolder(version, empty_month))
        self.versions.mark(version, replaces_all=months is None)
        self._switch(version)


class BatchTable(PartitionedTable):
    """A table partitioned by batch ID. Writes are idempotent: rewriting a batch replaces it."""

    partition_column = "batch_id"

    def partitions(self) -> list[int]:
        """Return the stored batch IDs in ascending order."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.full_name}").collect()
        return sorted(_parse_partition_number(row.partition) for row in partition_rows)

    def append(
        self, rows: DataFrame, batch_id: int, instead_of: Collection[int] = ()
    ) -> None:
        """Write ``rows`` as batch ``batch_id``, then drop the batches listed in ``instead_of``."""
        version = self._write(rows, batch_id)
        for dropped_id in instead_of:
            folders.make_folder(
                self.spark, self._subfolder(version, dropped_id) + DROPPED_SUFFIX
            )
        self.versions.mark(version, replaces_all=False)
        self._show(batch_id, version, instead_of)

    def replace(self, rows: DataFrame, batch_id: int = 0) -> None:
        """Overwrite the table with ``rows`` as a single batch."""
        version = self._write(rows, batch_id)
        self.versions.mark(version)
        self._show(batch_id, version, set(self.partitions()) - {batch_id})

    def _write(self, rows: DataFrame, batch_id: int) -> str:
        version = self._begin_write()
        writer = conform_to_schema(rows, self.schema).write.option(
            "parquet.page.row.count.limit", PAGE_ROWS
        )
        writer.save(self._subfolder(version, batch_id), self.file_format)
        return version

    def _show(self, batch_id: int, version: str, instead_of: Collection[int]) -> None:
        # Running both statements unconditionally is cheaper than listing potentially many batches.
        self._add(self.full_name, {batch_id: version})
        self._execute(
            f"ALTER TABLE {self.full_name} {self._clause(batch_id)} SET LOCATION :folder",
            folder=self._subfolder(version, batch_id),
        )
        if instead_of:
            clauses = ", ".join(map(self._clause, sorted(instead_of)))
            self._execute(f"ALTER TABLE {self.full_name} DROP {clauses}")

    def _declare(self, version: str | None) -> None:
        self._declare_as(self.full_name, version)

    def _catch_up(self, metadata: dict) -> None:
        """No-op: a batch missing from the catalog is registered when replayed with the same ID."""


def _parse_partition_number(folder_name: str) -> int:
    return int(folder_name.partition("=")[2])


def _basename(path: str) -> str:
    return path.rpartition("/")[2]
