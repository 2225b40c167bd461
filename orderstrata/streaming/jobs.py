"""Shared streaming utilities: file sources, job startup, checkpoint recovery and running totals."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from orderstrata.operators.skew import null_safe_join
from orderstrata.session import STATE_STORE_SETTINGS
from orderstrata.sources import folders
from orderstrata.sources.appended import AppendTable
from orderstrata.sources.environments import Environment
from orderstrata.sources.tables import BatchTable
from orderstrata.sources.upserts import UpsertTable

# Maximum input size per micro-batch when processing a backlog.
MAX_BATCH_BYTES = 64 * 2**30

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

StreamTable = AppendTable | BatchTable | UpsertTable


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that ingests new files in micro-batches of bounded size."""
    # By default, Spark ignores files last modified more than a week before the newest file.
    return spark.readStream.options(
        maxBytesPerTrigger=MAX_BATCH_BYTES, maxFileAge="36500d"
    )


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream."""
    return create_file_stream_reader(spark).schema(schema).parquet(folder)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that writes each micro-batch to ``table`` and any ``side_tables``.

    After a crash, Spark replays the unfinished batch with the same ID. ``write_batch`` writes only
    under that ID and reads only the state from earlier batches, so replays are idempotent.

    ``partitions`` overrides the session's shuffle partition count for the job's state. The count
    cannot change after the first start. State is stored in RocksDB unless the session configures
    another state store.
    """

    environment: Environment
    rows: DataFrame
    write_batch: Callable[[DataFrame, int], None]
    table: StreamTable
    side_tables: Mapping[str, StreamTable] = field(default_factory=dict)
    partitions: int | None = None

    @property
    def progress_folder(self) -> str:
        """The checkpoint location for the job's offsets and state."""
        return f"{self.environment.folder}/stream_progress/{self.table.name}"

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start or resume the query at ``trigger_interval`` (e.g. "1 minute"), or until caught up."""
        spark = self.environment.spark
        is_resuming = folders.exists(spark, self.progress_folder)
        for table in (*self.side_tables.values(), self.table):
            if is_resuming and not table.exists():
                raise RuntimeError(
                    f"{self.progress_folder} records batches, but the files of "
                    f"{table.full_name} are lost; resuming would leave their rows out"
                )
            table.create()
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.rows.writeStream.queryName(self.table.full_name)
            .outputMode("update")
            .option("checkpointLocation", self.progress_folder)
            .foreachBatch(self.write_batch)
            .trigger(**trigger)
        )
        # The query copies the session config at startup, so the overrides can be reverted afterwards.
        original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)
        unset_keys = [
            key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_STORE_SETTINGS[key])
        spark.conf.set(
            _SHUFFLE_PARTITIONS_SETTING, self.partitions or original_partitions
        )
        try:
            return writer.start()
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, original_partitions)
            for key in unset_keys:
                spark.conf.unset(key)

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start().awaitTermination()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context for reuse across writes. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def add_to_stored_totals(
    table: UpsertTable,
    deltas_df: DataFrame,
    metric_columns: Sequence[str],
    batch_id: int,
) -> DataFrame:
    """Sum ``metric_columns`` per key in ``deltas_df`` and add the totals from before the batch."""
    batch_totals_df = deltas_df.groupBy(*table.keys).agg(
        *(F.sum(name).alias(f"_more_{name}") for name in metric_columns)
    )
    stored_df = table.read(before_batch=batch_id).select(*table.keys, *metric_columns)
    return null_safe_join(batch_totals_df, stored_df, table.keys, "left").select(
        *table.keys,
        *(
            (coalesce(name, lit(0)) + coalesce(f"_more_{name}", lit(0))).alias(name)
            for name in metric_columns
        ),
    )
