"""Landing folders: text files of orders, read as ``line_id``, ``file_name`` and ``raw_line``.

A folder contains either plain source files or *numbered* files restored from the line archive. In
the numbered format, each original file becomes a subfolder so that tasks can write it in parallel,
and each line is prefixed with its archive ID and a tab.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    instr,
    lit,
    monotonically_increasing_id,
    replace,
    substr,
    substring_index,
    url_decode,
    url_encode,
)
from pyspark.sql.streaming import DataStreamReader

from orderstrata.sources import folders

# Escape line breaks so each archived record stays on a single line of a numbered file.
_ESCAPES = (("%", "%25"), ("\n", "%0A"), ("\r", "%0D"))


def read_lines(
    reader: DataFrameReader | DataStreamReader, folder: str, numbered: bool = False
) -> DataFrame:
    """Read all lines in ``folder`` as a batch or stream. ``line_id`` is null for plain files."""
    lines_df = reader.option("recursiveFileLookup", True).text(folder)
    if not numbered:
        return lines_df.select(
            lit(None).cast("bigint").alias("line_id"),
            _percent_decode(col("_metadata.file_name")).alias("file_name"),
            col("value").alias("raw_line"),
        )
    # Spark escapes the name once for the partition folder, and again for the path's URI.
    folder_name = substring_index(
        substring_index("_metadata.file_path", "/file=_", -1), "/", 1
    )
    text = substr("value", instr("value", "\t") + 1)
    for char, escaped in reversed(_ESCAPES):
        text = replace(text, lit(escaped), lit(char))
    return lines_df.select(
        substring_index("value", "\t", 1).cast("bigint").alias("line_id"),
        url_decode(_percent_decode(_percent_decode(folder_name))).alias("file_name"),
        text.alias("raw_line"),
    )


def read_lines_with_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Read the plain files in ``folder``, using per-file line numbers as ``line_id``.

    Lines are counted within each input split, so large files are still processed in parallel.
    """
    lines_df = spark.read.option("recursiveFileLookup", True).text(folder)
    indexed_df = folders.materialize(
        lines_df.select(
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id().alias("place"),
            _percent_decode(col("_metadata.file_name")).alias("file_name"),
            col("value").alias("raw_line"),
        )
    )
    block_keys = ["file_path", "file_block_start"]
    running_count = F.sum(count("*")).over(
        Window.partitionBy(block_keys[0]).orderBy(block_keys[1])
    )
    offsets_df = indexed_df.groupBy(block_keys).agg(
        (running_count - F.max("place")).alias("shift")
    )
    return indexed_df.join(offsets_df, block_keys).select(
        (col("place") + col("shift")).alias("line_id"), "file_name", "raw_line"
    )


def list_skipped_files(spark: SparkSession, folder: str) -> list[str]:
    """List entries skipped for a leading dot or underscore, except ``_SUCCESS`` and checksums."""
    hidden = folders.list_hidden_entries(spark, folder)
    return [name for name in hidden if not name.endswith(("_SUCCESS", ".crc"))]


def restore_lines(archive_df: DataFrame, folder: str) -> None:
    """Append archived lines to a landing folder as numbered files for reprocessing."""
    text = col("raw_line")
    for char, escaped in _ESCAPES:
        text = replace(text, lit(char), lit(escaped))
    # URL-encode names to ASCII. The underscore prevents an empty name from being stored as null.
    file_key = concat(lit("_"), url_encode("file_name"))
    numbered_df = archive_df.select(
        concat_ws("\t", "line_id", text).alias("value"), file_key.alias("file")
    )
    # The archive is unordered, so without rebalancing every task would write to every partition.
    numbered_df.hint("rebalance", "file").write.mode("append").partitionBy("file").text(
        folder
    )


def _percent_decode(path_segment: Column) -> Column:
    """Percent-decode a path segment. Unlike form decoding, this preserves plus signs."""
    return url_decode(replace(path_segment, lit("+"), lit("%2B")))
