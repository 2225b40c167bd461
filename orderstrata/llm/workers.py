"""Arrow UDF helpers that keep Python worker memory independent of partition size."""

import io
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from orderstrata.llm.texts import Texts
from orderstrata.sources import folders

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20
# NumPy's temporary arrays are many times the size of the input text.
BLOCK_BYTES = 1 << 19

_ARCHIVE_NAME = "orderstrata-workers.zip"


def apply_text_udf(
    func: Callable[[Texts], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF, one block of whole texts at a time."""

    def process_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in blocks(batch):
                yield func(block)
        # Release pooled memory, which an idle worker would otherwise hold between tasks.
        pa.default_memory_pool().release_unused()

    return _nondeterministic_udf(process_blocks, result_type)(
        make_valid_utf8(text.cast("string"))
    )


def apply_array_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str, values: Column
) -> Column:
    """Apply ``func`` to ``values`` as an Arrow UDF, one batch at a time."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, batches)
        pa.default_memory_pool().release_unused()

    return _nondeterministic_udf(process_batches, result_type)(values)


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches."""
    _configure_workers(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def blocks(strings: pa.Array) -> Iterator[Texts]:
    """Split ``strings`` into blocks that exceed ``BLOCK_BYTES`` by at most one text."""
    sizes = pc.binary_length(strings).fill_null(0).to_numpy() + 1
    block_ids = (np.cumsum(sizes) - sizes) // BLOCK_BYTES
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1))
    for start, end in pairwise([*starts, len(strings)]):
        yield Texts(strings[start:end])


def _nondeterministic_udf(
    func: Callable, result_type: str
) -> Callable[[Column], Column]:
    _configure_workers(SparkSession.active())
    # Catalyst inlines a deterministic UDF into every filter on its result, and evaluates each copy.
    return arrow_udf(func, result_type).asNondeterministic()


def _configure_workers(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless configured, and ship this package to the workers."""
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    sc = spark.sparkContext
    if any(file.endswith(_ARCHIVE_NAME) for file in sc.listFiles):
        return
    package = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    path = f"{folders.create_scratch_folder(spark)}/{_ARCHIVE_NAME}"
    folders.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(folders.qualify_path(spark, path))
