"""Raw data profiling to detect incomplete loads and schema or data drift."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    avg,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    dayofweek,
    explode,
    getbit,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    unix_date,
    when,
)
from pyspark.sql.types import StructField, TimestampType

from orderstrata import schemas
from orderstrata.functions import dates
from orderstrata.functions import lines as line_fields
from orderstrata.operators.skew import SlicedWindow, max_before
from orderstrata.sources.folders import materialize

_WORD_BITS = 64


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column: null count, exact distinct count, and min, max and mode as strings.

    Each column is read and aggregated separately in its native type. On a columnar table this reads
    no more data than a single full scan.
    """
    return reduce(
        DataFrame.unionByName, (_profile_column(df, field) for field in df.schema)
    )


def _profile_column(df: DataFrame, field: StructField) -> DataFrame:
    def to_string(value: Column) -> Column:
        is_timestamp = isinstance(field.dataType, TimestampType)
        return (
            dates.format_utc_timestamp(value) if is_timestamp else value.cast("string")
        )

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    value = col("value")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-col("count")).alias("rarity"), value))
    )
    value_counts = df.groupBy(df[field.name].alias("value")).count()
    return value_counts.agg(
        lit(field.name).alias("column_name"),
        count_rows_where(lit(True)).alias("row_count"),
        count_rows_where(value.isNull()).alias("null_count"),
        count(value).alias("distinct_count"),
        to_string(F.min(value)).alias("min_value"),
        to_string(F.max(value)).alias("max_value"),
        to_string(most_frequent["value"]).alias("top_value"),
        coalesce(-most_frequent["rarity"], lit(0)).alias("top_count"),
    )


def find_id_gaps(df: DataFrame, id_col: str = "order_id") -> DataFrame:
    """Return the ranges of missing ids between the minimum and maximum id.

    Ids are packed into 64-bit words before the shuffle, which makes it up to 64 times smaller.
    """
    id_value = col(id_col)
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), col("bit"))
    bit_positions = df.where(id_value.isNotNull()).select(
        id_value.alias("id"),
        (id_value - pmod(id_value, _WORD_BITS)).alias("word_start"),
        pmod(id_value, _WORD_BITS).cast("int").alias("bit"),
    )
    words = materialize(
        bit_positions.groupBy("word_start").agg(
            bit_or(bit_mask).alias("bits"), F.max("id").alias("last_id")
        )
    )
    with_previous = SlicedWindow(words, [], ["word_start"]).scan(
        words, id_before=max_before("last_id")
    )

    set_bits = F.filter(
        sequence(lit(0), lit(_WORD_BITS - 1)), lambda bit: getbit("bits", bit) == 1
    )
    present_ids = transform(set_bits, lambda bit: col("word_start") + bit)
    adjacent_ids = arrays_zip(
        array_prepend("present", col("id_before")).alias("below"),
        col("present").alias("above"),
    )
    lower_id = col("below")
    upper_id = col("above")
    return (
        with_previous.withColumn("present", present_ids)
        .select(inline(adjacent_ids))
        .where(upper_id - lower_id > 1)
        .select(
            (lower_id + 1).alias("first_missing"),
            (upper_id - 1).alias("last_missing"),
            (upper_id - lower_id - 1).alias("missing_count"),
        )
    )


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Profile top-level JSON fields by name and value type.

    Reports line and file counts, first and last landing times, and whether the field is in the
    order schema. Lines that are not exactly one JSON object are excluded.
    """
    json_type = line_fields.json_type(col("member")).alias("json_type")
    return (
        lines.withColumn("members", line_fields.parse_json_object(col("raw_line")))
        .select(
            "file_name", "landed_at", inline(line_fields.json_entries(col("members")))
        )
        .groupBy(col("name").alias("field_name"), json_type)
        .agg(
            count("*").alias("line_count"),
            count_distinct("file_name").alias("file_count"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .withColumn("is_declared", col("field_name").isin(*schemas.ORDER_COLUMNS))
    )


def check_daily_volume(
    orders: DataFrame,
    lookback_weeks: int = 4,
    min_ratio: float = 0.5,
    max_ratio: float = 1.5,
) -> DataFrame:
    """Compare rows created per UTC day with the same-weekday average over ``lookback_weeks``.

    Days with no rows are included. The ``verdict`` is low or high if the count is strictly outside
    ``min_ratio`` to ``max_ratio`` times that average, and unknown until there is enough history.
    """
    timestamped_orders = orders.where(col("created_at").isNotNull())
    daily_counts = materialize(
        timestamped_orders.groupBy(
            dates.utc_date("created_at").alias("created_date")
        ).agg(count("*").alias("row_count"))
    )
    epoch_day = unix_date("created_date")
    calendar = (
        daily_counts.agg(
            F.min(epoch_day).alias("first"), F.max(epoch_day).alias("last")
        )
        .select(explode(sequence("first", "last")).alias("day"))
        .select(date_from_unix_date("day").alias("created_date"))
    )

    weekday_window = Window.partitionBy(dayofweek("created_date")).orderBy(
        "created_date"
    )
    lookback_window = weekday_window.rowsBetween(-lookback_weeks, -1)
    actual = col("row_count")
    expected = col("expected_rows")
    verdict = (
        when(expected.isNull(), "unknown")
        .when(actual < min_ratio * expected, "low")
        .when(actual > max_ratio * expected, "high")
        .otherwise("normal")
    )
    return (
        calendar.join(daily_counts, "created_date", "left")
        .fillna(0, "row_count")
        .withColumn(
            "expected_rows",
            when(
                count("*").over(lookback_window) == lookback_weeks,
                avg(actual).over(lookback_window),
            ),
        )
        .withColumn("verdict", verdict)
    )
