"""Pipeline runner that checkpoints each stage, so that an interrupted run can be resumed."""

import logging
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, xxhash64

from orderstrata.sources.versions import Versions

log = logging.getLogger(__name__)

Stage = tuple[str, Callable[[DataFrame], DataFrame]]


def run_stages(
    docs: DataFrame,
    stages: Sequence[Stage],
    folder: str,
    side_inputs: Sequence[DataFrame] = (),
) -> DataFrame:
    """Chain the stages in order, checkpointing each output as Parquet under ``folder``.

    ``docs`` and the ``side_inputs`` used by the stages must be read directly from files. A
    checkpoint is reused if it is complete and was produced from the same input files by stages with
    the same names. Rename a stage, or use a new folder, when its code or configuration changes.

    Returns ``stage``, ``rows_in``, ``rows_out``, ``reused`` and the output ``folder`` per stage.
    """
    spark = docs.sparkSession
    stage_path = f"{folder}/{_fingerprint_inputs([docs, *side_inputs])}"
    rows_in = docs.count()
    report = []
    for name, stage in stages:
        # Nest each stage's folder under the previous one, so the path encodes its full lineage.
        stage_path = f"{stage_path}/{name}"
        versions = Versions(spark, f"{stage_path}.results")
        version = versions.newest()
        reused = version is not None
        if not reused:
            version = versions.new()
            stage(docs).write.parquet(version)
            versions.mark(version)
        docs = spark.read.parquet(version)
        rows_out = docs.count()
        log.info(
            "Stage %s: %d rows in, %d out%s",
            name,
            rows_in,
            rows_out,
            ", reused" * reused,
        )
        report.append((name, rows_in, rows_out, reused, version))
        rows_in = rows_out
    schema = "stage string, rows_in long, rows_out long, reused boolean, folder string"
    return spark.createDataFrame(report, schema)


def _fingerprint_inputs(inputs: Sequence[DataFrame]) -> str:
    """Hash the path, size and modification time of all files with rows. Reads no data columns."""
    fields = ("file_path", "file_size", "file_modification_time")
    metadata_dfs = (
        df.select(*map(df.metadataColumn("_metadata").getField, fields))
        for df in inputs
    )
    files = reduce(DataFrame.union, metadata_dfs).toDF(*fields).distinct()
    (fingerprint,) = files.agg(bit_xor(xxhash64(*fields))).first()
    return f"{(fingerprint or 0) % 2**64:016x}"
