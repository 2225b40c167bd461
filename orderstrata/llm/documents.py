"""Document keys and helpers for joining computed attributes back onto document rows."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    col,
    flatten,
    size,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from orderstrata.sources.folders import materialize


def document_key(*extra_cols: str) -> Column:
    """Return a struct key that identifies a document, even if its ``doc_id`` is null or duplicated.

    Rows with equal ``doc_id``, ``text`` and ``extra_cols`` values count as the same document. Keys
    sort by id, nulls first.
    """
    return F.struct("doc_id", xxhash64("text", *extra_cols).alias("version"))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` to ``df``, replacing columns with the same names."""
    struct_col = temp_column_name()
    return _flatten_struct(df.withColumn(struct_col, struct), struct_col)


def join_document_attributes(
    df: DataFrame, attributes: DataFrame, key: Column, distinct: bool = False
) -> DataFrame:
    """Left join ``attributes`` onto ``df``, matching ``key`` to the ``doc`` column.

    ``attributes`` must have at most one row per ``doc``. It grows with the corpus but is far
    smaller than the texts, so a shuffle hash join is used to avoid sorting them. It is materialized
    first so Spark can split partitions skewed by duplicate rows. If ``distinct`` is set, ``df`` is
    deduplicated by key.
    """
    left_key = temp_column_name()
    right_key = temp_column_name()
    struct_col = temp_column_name()
    fields = F.struct(*attributes.drop("doc").columns)
    lookup = materialize(attributes).select(
        col("doc").alias(right_key), fields.alias(struct_col)
    )
    keyed = df.withColumn(left_key, key)
    joined = (keyed.dropDuplicates([left_key]) if distinct else keyed).join(
        lookup.hint("shuffle_hash"), col(left_key) == col(right_key), "left"
    )
    return _flatten_struct(joined.drop(left_key, right_key), struct_col)


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines of ``text`` at ``line_numbers``, an ascending array of 0-based indices."""

    def join_remaining_lines(lines: Column) -> Column:
        segments = zip_with(
            array_prepend(line_numbers, -1),
            array_append(line_numbers, size(lines)),
            lambda prev_index, next_index: F.slice(
                lines, prev_index + 2, next_index - prev_index - 1
            ),
        )
        return array_join(flatten(segments), "\n")

    # Bind the lines to a lambda argument so the text is split once rather than once per segment.
    filtered_text = transform(array(split(text, "\n")), join_remaining_lines)[0]
    return when(size(line_numbers) > 0, filtered_text).otherwise(text)


def temp_column_name() -> str:
    """Return a unique name for a temporary column."""
    return f"_{uuid4().hex}"


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    field_names = df.schema[struct_col].dataType.names
    return df.withColumns({name: col(struct_col)[name] for name in field_names}).drop(
        struct_col
    )
