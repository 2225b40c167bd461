"""Replay an archived table through a streaming job, oldest first, to test it on historical data."""

from collections.abc import Callable
from dataclasses import replace
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds

from orderstrata.sources import folders, landing
from orderstrata.streaming.jobs import (
    StreamJob,
    create_file_stream_reader,
    read_parquet_stream,
)

NUM_DELIVERIES = 3
ROWS_PER_STATE_PARTITION = 2_000_000

JobBuilder = Callable[[DataFrame], StreamJob]


def replay_rows(
    archive: DataFrame, time_column: str, build_job: JobBuilder
) -> StreamJob:
    """Replay all of ``archive`` as Parquet files, restarting the job between deliveries."""
    spark = archive.sparkSession
    landing_dir = folders.create_scratch_folder(spark)
    # Unlike a live stream, a replay has a known row count, so use it to size the state partitions.
    required_partitions = archive.count() // ROWS_PER_STATE_PARTITION
    job = replace(
        build_job(read_parquet_stream(spark, landing_dir, archive.schema)),
        partitions=max(required_partitions, spark.sparkContext.defaultParallelism),
    )
    for delivery in split_by_time(archive, time_column, NUM_DELIVERIES):
        delivery.write.mode("append").parquet(landing_dir)
        job.catch_up()
    return job


def replay_lines(archive: DataFrame, build_job: JobBuilder) -> StreamJob:
    """Like ``replay_rows``, but replay archived lines as their original text files."""
    spark = archive.sparkSession
    landing_dir = folders.create_scratch_folder(spark)
    job = build_job(
        landing.read_lines(create_file_stream_reader(spark), landing_dir, numbered=True)
    )
    for delivery in split_by_time(archive, "landed_at", NUM_DELIVERIES):
        landing.restore_lines(delivery, landing_dir)
        job.catch_up()
    return job


def split_by_time(df: DataFrame, time_column: str, num_splits: int) -> list[DataFrame]:
    """Split ``df`` into at most ``num_splits`` consecutive time ranges with similar row counts.

    Every row belongs to exactly one split; rows with a null timestamp go to the first.
    """
    timestamp = col(time_column)
    quantiles = df.select(unix_seconds(timestamp).alias("seconds")).approxQuantile(
        "seconds", [index / num_splits for index in range(1, num_splits)], 0.01
    )
    boundaries = [
        timestamp_seconds(lit(int(seconds))) for seconds in sorted(set(quantiles))
    ]
    if not boundaries:
        return [df]
    return [
        df.where(timestamp.isNull() | (timestamp < boundaries[0])),
        *(
            df.where((timestamp >= start) & (timestamp < end))
            for start, end in pairwise(boundaries)
        ),
        df.where(timestamp >= boundaries[-1]),
    ]
