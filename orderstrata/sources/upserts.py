"""A merge-on-read table that applies upserts and deletes by writing only the changed rows.

Changed keys are scattered across the table, so rewriting the affected files would rewrite nearly
all of it. Instead, each batch of changes is appended to a log, and a view with the table's name
returns the latest row for each key.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from orderstrata.sources.tables import BatchTable

DELETED_COLUMN = "is_deleted"


@dataclass(frozen=True)
class UpsertTable:
    """A view called ``name`` over ``log``, which has the table's columns plus ``is_deleted``.

    When the log reaches ``max_batches``, its recent batches are compacted into one, which caps the
    rows per key at that number. A large old batch is rewritten only once later batches add up to a
    comparable size.

    If ``clustered`` is set, each batch is sorted by the first key, so range filters on that key can
    skip irrelevant files and pages.
    """

    name: str
    keys: Sequence[str]
    log: BatchTable
    max_batches: int = 32
    clustered: bool = False

    @property
    def full_name(self) -> str:
        """The qualified name of the view of current rows."""
        return f"{self.log.namespace}.{self.name}"

    def exists(self) -> bool:
        """Return whether the table exists in storage, regardless of which catalog created it."""
        return self.log.exists()

    def create(self) -> None:
        """Register the log table and the view if they are not already in the catalog."""
        spark = self.log.spark
        if not spark.catalog.tableExists(self.full_name):
            self.log.create()
            spark.sql(
                f"CREATE VIEW IF NOT EXISTS {self.full_name} AS {self._live_rows()}"
            )

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Return the current rows, or the snapshot before the latest or an upcoming batch."""
        return self.log.spark.sql(self._live_rows(before_batch))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which must be unique by key."""
        self.create()
        latest_id = max(self.log.partitions(), default=-1)
        self.log.replace(
            self._laid_out(rows.withColumn(DELETED_COLUMN, lit(False))), latest_id + 1
        )

    def clear(self) -> None:
        """Truncate the table."""
        self.create()
        self.replace(self.read().limit(0))

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Upsert ``rows``, one per key. Setting the optional ``is_deleted`` flag deletes the key.

        Streaming jobs pass their own ``batch_id`` so that a replay overwrites the earlier attempt.
        """
        self.create()
        stored_ids = self.log.partitions()
        if batch_id is None:
            batch_id = max(stored_ids, default=-1) + 1
        # Compact only earlier batches: they are final, whereas this one may still be replayed.
        earlier_ids = [stored_id for stored_id in stored_ids if stored_id < batch_id]
        if len(earlier_ids) >= self.max_batches:
            self._fold(earlier_ids)
        if DELETED_COLUMN not in rows.columns:
            rows = rows.withColumn(DELETED_COLUMN, lit(False))
        self.log.append(self._laid_out(rows), batch_id)

    def _fold(self, batch_ids: list[int]) -> None:
        spark = self.log.spark
        row_counts = dict(
            spark.table(self.log.full_name).groupBy("batch_id").count().collect()
        )
        sizes = [row_counts.get(batch_id, 0) for batch_id in batch_ids]
        start = 0
        while start < len(batch_ids) - 2 and sizes[start] > 2 * sum(sizes[start + 1 :]):
            start += 1
        predicate = f"batch_id BETWEEN {batch_ids[start]:d} AND {batch_ids[-1]:d}"
        compacted_df = self._laid_out(spark.sql(self._newest_rows(predicate)))
        if start:
            self.log.append(compacted_df, batch_ids[-1], instead_of=batch_ids[start:-1])
        else:
            self.log.replace(compacted_df, batch_ids[-1])

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        key = self.keys[0]
        return (
            rows.repartitionByRange(key).sortWithinPartitions(key)
            if self.clustered
            else rows
        )

    def _newest_rows(self, predicate: str) -> str:
        keys = ", ".join(f"`{key}`" for key in self.keys)
        return f"""
            SELECT * FROM (
                SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY batch_id DESC) AS age
                FROM {self.log.full_name} WHERE {predicate}
            ) WHERE age = 1"""

    def _live_rows(self, before_batch: int | None = None) -> str:
        columns = ", ".join(
            f"`{name}`" for name in self.log.schema.names if name != DELETED_COLUMN
        )
        predicate = "true" if before_batch is None else f"batch_id < {before_batch:d}"
        return f"SELECT {columns} FROM ({self._newest_rows(predicate)}) WHERE NOT {DELETED_COLUMN}"
