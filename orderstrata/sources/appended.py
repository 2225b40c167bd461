"""An append-only orders table with per-month compaction of small files."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_set,
    count,
    create_map,
    input_file_name,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from orderstrata.functions import dates
from orderstrata.sources import folders
from orderstrata.sources.tables import BlueGreenTable, conform_to_schema
from orderstrata.sources.versions import DROPPED_SUFFIX

ROWS_PER_FILE = 1_000_000
# A large month is split across tasks that each write about this many files, all but the last full.
FILES_PER_TASK = 4

# Segment ID = year_month * this value + offset (0 for compacted rows, otherwise 1 + batch ID).
_SEGMENTS_PER_MONTH = 10**9


class AppendTable(BlueGreenTable):
    """Append-only table partitioned by segment: one month's rows from one append or compaction."""

    partition_column = "segment"

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append ``rows`` atomically. Replaying a batch is idempotent until it is compacted."""
        version = self._begin_write()
        (
            conform_to_schema(rows, self.schema)
            .withColumn("segment", _segment_id(1 + batch_id))
            .hint("rebalance", "segment")
            .write.save(version, self.file_format, partitionBy="segment")
        )
        self.versions.mark(version, replaces_all=False)
        self._switch(version)

    def replace(self, rows: DataFrame) -> None:
        """Raise ``TypeError``, since a stream appending to the table relies on earlier batches."""
        raise TypeError(f"{self.full_name} only takes appends")

    def files(self, before_batch: int | None = None) -> DataFrame:
        """Return ``row_count``, ``files``, ``largest`` and ``segments`` for each ``year_month``.

        ``largest`` is the row count of the largest file. No data columns are read.
        ``before_batch`` excludes that batch and all later ones.
        """
        df = self.spark.table(self.full_name)
        offset = pmod("segment", lit(_SEGMENTS_PER_MONTH))
        if before_batch is not None:
            df = df.where(offset <= before_batch)
        year_month = call_function(
            "div", col("segment") - offset, lit(_SEGMENTS_PER_MONTH)
        )
        return (
            df.select("segment", input_file_name().alias("file"))
            .groupBy("segment", "file")
            .count()
            .groupBy(year_month.alias("year_month"))
            .agg(
                F.sum("count").alias("row_count"),
                count("*").alias("files"),
                F.max("count").alias("largest"),
                collect_set("segment").alias("segments"),
            )
        )

    def compact(
        self,
        rows_per_file: int = ROWS_PER_FILE,
        before_batch: int | None = None,
        files: DataFrame | None = None,
    ) -> list[int]:
        """Compact and return the months with an oversized file or files averaging under half full.

        Readers switch to the new files atomically, after which the old files count as unused.
        A stream should pass its current batch as ``before_batch``, since it may still be replayed.
        If ``files(before_batch)`` has been materialized since the last write, pass the result as
        ``files`` to avoid a table scan.
        """
        if rows_per_file < 1:
            raise ValueError(
                f"A file must be allowed at least one row: {rows_per_file}"
            )
        self.create()
        monthly_stats = (self.files(before_batch) if files is None else files).collect()
        months_to_compact = [
            month
            for month in monthly_stats
            if month.largest > rows_per_file
            or month.files > ceil(2 * month.row_count / rows_per_file)
        ]
        if not months_to_compact:
            return []
        segments = [
            segment for month in months_to_compact for segment in month.segments
        ]
        tasks_per_month = {
            m.year_month: ceil(m.row_count / (FILES_PER_TASK * rows_per_file))
            for m in months_to_compact
        }
        version = self._begin_write()
        (
            self.read(segments)
            .withColumns(
                {
                    "segment": _segment_id(0),
                    "_task": _task_within_month(tasks_per_month),
                }
            )
            .repartition("segment", "_task")
            .drop("_task")
            .write.option("maxRecordsPerFile", rows_per_file)
            .save(version, self.file_format, partitionBy="segment")
        )
        self._publish(version, instead_of=segments)
        return sorted(tasks_per_month)

    def _publish(self, version: str, instead_of: list[int]) -> None:
        replaces_all = len(instead_of) == len(self.versions.partitions())
        if not replaces_all:
            # A month's compacted segment needs no tombstone: its replacement has the same ID.
            for segment in instead_of:
                if segment % _SEGMENTS_PER_MONTH:
                    folders.make_folder(
                        self.spark, self._subfolder(version, segment) + DROPPED_SUFFIX
                    )
        self.versions.mark(version, replaces_all)
        self._switch(version)


def _segment_id(offset: int) -> Column:
    return dates.order_year_month().cast("long") * _SEGMENTS_PER_MONTH + offset


def _task_within_month(tasks_per_month: dict[int, int]) -> Column:
    """Salt rows by scan position, which is stable on retry and spreads duplicates across tasks."""
    task_counts = create_map(
        *(lit(value) for entry in tasks_per_month.items() for value in entry)
    )
    return pmod(
        xxhash64(monotonically_increasing_id()), task_counts[dates.order_year_month()]
    )
