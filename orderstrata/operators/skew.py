"""Skew-aware joins and windows that stay parallel when one key holds a large share of all rows.

Aggregations need no skew handling, since Spark partially aggregates each key before the shuffle. A
join or window sends all rows of a key to one task, though, and adaptive query execution splits
neither a window nor a join whose other side is an aggregate. These helpers detect hot keys from a
bounded sample and spread each over many tasks. Sampling affects only partitioning, never results.

The sampled DataFrame is also counted, so it should be a table scan or materialized.
"""

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    from_json,
    greatest,
    last,
    lit,
    max_by,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from orderstrata.functions import ColumnOrName, as_column
from orderstrata.operators.presence import split_by_bloom_filter
from orderstrata.sources.folders import materialize

# A slice is the number of rows that one key may send to one task: total rows / number of slices.
SLICES_PER_SHUFFLE_PARTITION = 4
MAX_SLICES = 8192
SAMPLES_PER_SLICE = 32

_SLICE_COLUMN = "_slice"
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


class HotKeys:
    """Detects the keys of ``rows`` that exceed one slice, and their ``order_by`` range boundaries.

    The boundary count is roughly capped by the slice count, regardless of data size, and every hot
    key has at least one boundary. So a DataFrame with a row per hot key or slice is safe to broadcast.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
    ) -> None:
        # Hashes depend on the data type, which may differ on the other side of a join.
        typed_keys = (col(key).try_cast(rows.schema[key].dataType) for key in keys)
        self._key_hash = xxhash64(lit(0), *typed_keys)
        self._position = struct(self._key_hash.alias("key_hash"), *order_by)

        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_slices = min(MAX_SLICES, SLICES_PER_SHUFFLE_PARTITION * num_partitions)
        fraction = min(1.0, SAMPLES_PER_SLICE * num_slices / max(1, rows.count()))
        sample = rows.sample(fraction, seed=0).select(self._position.alias("position"))
        row_number = F.row_number().over(
            Window.partitionBy("position.key_hash").orderBy("position")
        )
        # JSON lets the boundaries round-trip through Python, regardless of type or time zone.
        (boundaries_json,) = (
            sample.repartition(1)
            .withColumn("nth", row_number)
            .where(col("nth") % SAMPLES_PER_SLICE == 0)
            .agg(to_json(sort_array(collect_list("position")), _TIMESTAMP_OPTIONS))
            .first()
        )
        boundaries_schema = ArrayType(sample.schema["position"].dataType)
        self._cuts = from_json(
            lit(boundaries_json), boundaries_schema, _TIMESTAMP_OPTIONS
        )
        self._cuts_per_key = Counter(
            boundary["key_hash"] for boundary in json.loads(boundaries_json)
        )

    def __bool__(self) -> bool:
        return bool(self._cuts_per_key)

    @cached_property
    def is_hot(self) -> Column:
        """Whether a row's key is hot. Without hot keys, Spark prunes branches filtered on this."""
        return self._key_hash.isin(sorted(self._cuts_per_key))

    def salted(self, rows: DataFrame) -> DataFrame:
        """Add a salt column that assigns each row to one of its key's slices."""
        # The input partition ID separates even exact duplicates and is stable across task retries.
        return rows.withColumn(
            _SLICE_COLUMN, spark_partition_id() % self._slices_of_key
        )

    def replicated(self, rows: DataFrame) -> DataFrame:
        """Replicate each row for every salt value that ``salted`` can assign to its key."""
        return rows.withColumn(
            _SLICE_COLUMN, explode(sequence(lit(0), self._slices_of_key - 1))
        )

    def cut(self, rows: DataFrame) -> DataFrame:
        """Assign each row to a slice by range: the number of boundaries at or before the row."""
        position = col("_position")

        def advance(index: Column, step: Column) -> Column:
            reached_boundary = position >= try_element_at(self._cuts, index + step)
            return when(reached_boundary, index + step).otherwise(index)

        # Binary search. As chained column expressions, it would take exponential time to optimize.
        steps = [
            2**bit for bit in reversed(range(self._cuts_per_key.total().bit_length()))
        ]
        slice_id = when(position.isNull(), 0).otherwise(
            aggregate(lit(steps), lit(0), advance)
        )
        with_position = rows.withColumn("_position", when(self.is_hot, self._position))
        return with_position.select(*rows.columns, slice_id.alias(_SLICE_COLUMN))

    @cached_property
    def _slices_of_key(self) -> Column:
        # Map lookups are linear scans, so put the hottest key first.
        map_entries = ", ".join(
            f"{key}L, {count}" for key, count in self._cuts_per_key.most_common()
        )
        return when(
            self.is_hot, expr(f"map({map_entries})")[self._key_hash] + 1
        ).otherwise(1)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with one row per key, salting the hot keys of ``rows``.

    ``how`` is inner, left, semi or anti.
    """
    if _fits_broadcast_threshold(lookup) or not (hot_keys := HotKeys(rows, keys)):
        return null_safe_join(rows, lookup, keys, how)
    return null_safe_join(
        hot_keys.salted(rows), hot_keys.replicated(lookup), [*keys, _SLICE_COLUMN], how
    ).drop(_SLICE_COLUMN)


def anti_join(rows: DataFrame, excluded_keys: DataFrame, key: str) -> DataFrame:
    """Return the ``rows`` whose ``key`` is not in ``excluded_keys``, shuffling only possible matches."""
    if _fits_broadcast_threshold(excluded_keys):
        return null_safe_join(rows, excluded_keys, [key], "anti")
    candidates, unmatched = split_by_bloom_filter(rows, excluded_keys, key)
    return unmatched.union(
        salted_join(materialize(candidates), excluded_keys, [key], "anti")
    )


def _fits_broadcast_threshold(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``rows`` is within the auto-broadcast threshold."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return int(str(estimated_bytes)) <= threshold


def split_by_hot_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into non-hot keys, repartitioned by key, and hot keys, not repartitioned.

    On the first DataFrame, all aggregations and windows that include ``keys`` share one shuffle.
    On the second, each aggregation shuffles by all its grouping columns, which distributes and
    partially aggregates a hot key.
    """
    is_hot = HotKeys(rows, keys).is_hot
    return rows.where(~is_hot).repartition(*keys), rows.where(is_hot)


def with_window_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order_column: str,
    measures: Mapping[str, Column],
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add columns over the window ``PARTITION BY keys ORDER BY order_column``, in one shuffle.

    ``order_column`` must have low cardinality per key, as a date does. ``build_columns`` may use
    sums of the named ``measures``, and the min or max of ``order_column``, over range frames. A hot
    key's rows are salted across many tasks with null measures; each of those tasks receives the
    key's pre-aggregated sums per ``order_column`` value instead.
    """
    hot_keys = HotKeys(rows, keys)
    with_measures = rows.withColumns(dict(measures))
    if not hot_keys:
        window = Window.partitionBy(*keys).orderBy(order_column)
        return with_measures.withColumns(build_columns(window)).drop(*measures)
    hot_key_sums = (
        with_measures.where(hot_keys.is_hot)
        .groupBy(*keys, order_column)
        .agg(
            *(F.sum(name).alias(name) for name in measures), lit(True).alias("_is_sum")
        )
    )
    masked = rows.withColumns(
        {name: when(~hot_keys.is_hot, measures[name]) for name in measures}
    )
    return (
        hot_keys.salted(masked)
        .unionByName(hot_keys.replicated(hot_key_sums), allowMissingColumns=True)
        .withColumns(
            build_columns(
                Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(order_column)
            )
        )
        .where(col("_is_sum").isNull())
        .drop(*measures, "_is_sum", _SLICE_COLUMN)
    )


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate for ``SlicedWindow.scan``. Ignores nulls, and is null if there are no values."""

    value: Column
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    whole_key: bool = False


def _add(own: Column, carried: Column) -> Column:
    return coalesce(own + carried, own, carried)


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def sum_before(value: ColumnOrName) -> WindowAggregate:
    """Return the sum over the key's preceding rows."""
    return WindowAggregate(as_column(value), F.sum, _add)


def sum_overall(value: ColumnOrName) -> WindowAggregate:
    """Return the sum over all of the key's rows."""
    return WindowAggregate(as_column(value), F.sum, _add, whole_key=True)


def max_before(value: ColumnOrName) -> WindowAggregate:
    """Return the maximum over the key's preceding rows."""
    return WindowAggregate(as_column(value), F.max, greatest)


def last_before(value: ColumnOrName) -> WindowAggregate:
    """Return the last non-null value among the key's preceding rows."""
    return WindowAggregate(as_column(value), _last_non_null, coalesce)


class SlicedWindow:
    """A skew-aware window ``PARTITION BY keys ORDER BY order_by`` that splits hot keys across tasks.

    A hot key is range-partitioned into slices that are scanned in parallel. Partial aggregates of
    the other slices come from a summary with one row per slice, which is small enough to broadcast
    because the number of slices is bounded. Without hot keys this is a plain window.

    ``sample_source`` is sampled for the range boundaries. It can be any DataFrame that is cheap to
    read and distributed like the rows to be scanned. ``keys`` may be empty, for a global ordering.
    """

    def __init__(
        self, sample_source: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> None:
        self.keys = list(keys)
        self.order = list(order_by)
        self.hot = HotKeys(sample_source, keys, order_by)

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` by key so that an aggregation before the scan needs no extra shuffle.

        Does nothing if there are hot keys: the aggregation then keeps its own shuffle, which
        partially aggregates and distributes them.
        """
        return rows if self.hot or not self.keys else rows.repartition(*self.keys)

    def scan(self, rows: DataFrame, **aggregates: WindowAggregate) -> DataFrame:
        """Add a column per aggregate to ``rows``. The ordering must be unique within each key."""
        return self.first_pass(rows, **aggregates).drop(_SLICE_COLUMN)

    def first_pass(self, rows: DataFrame, **aggregates: WindowAggregate) -> DataFrame:
        """Like ``scan``, but keep the slice column so that a later ``scan`` avoids a shuffle."""
        if not self.hot:
            return rows.withColumns(self._within(self.keys, aggregates))
        sliced = rows if _SLICE_COLUMN in rows.columns else self.hot.cut(rows)
        slice_keys = [*self.keys, _SLICE_COLUMN]
        scanned = sliced.withColumns(self._within(slice_keys, aggregates))
        cross_slice_aggs = broadcast(self._from_other_slices(sliced, aggregates))
        return null_safe_join(scanned, cross_slice_aggs, slice_keys, "left").select(
            *sliced.columns,
            *(
                agg.merge(col(name), col(f"_carried_{name}")).alias(name)
                for name, agg in aggregates.items()
            ),
        )

    def _within(
        self, partition_by: list[str], aggregates: dict[str, WindowAggregate]
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_by).orderBy(*self.order)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        unbounded = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {
            name: agg.fold(agg.value).over(unbounded if agg.whole_key else preceding)
            for name, agg in aggregates.items()
        }

    def _from_other_slices(
        self, sliced: DataFrame, aggregates: dict[str, WindowAggregate]
    ) -> DataFrame:
        """For each hot key slice, aggregate the preceding slices, or all others if ``whole_key``."""
        partial_aggs = (
            sliced.where(self.hot.is_hot)
            .groupBy(*self.keys, _SLICE_COLUMN)
            .agg(*(self._summary(agg).alias(name) for name, agg in aggregates.items()))
        )
        window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        following = window.rowsBetween(1, Window.unboundedFollowing)

        def merge_partials(name: str, agg: WindowAggregate) -> Column:
            agg_expr = agg.fold(col(name))
            if agg.whole_key:
                return agg.merge(agg_expr.over(following), agg_expr.over(preceding))
            return agg_expr.over(preceding)

        return partial_aggs.select(
            *self.keys,
            _SLICE_COLUMN,
            *(
                merge_partials(name, agg).alias(f"_carried_{name}")
                for name, agg in aggregates.items()
            ),
        )

    def _summary(self, agg: WindowAggregate) -> Column:
        if agg.fold is _last_non_null:
            # groupBy does not preserve row order, so select the last value by its sort key.
            sort_key = when(agg.value.isNotNull(), struct(*self.order))
            return max_by(agg.value, sort_key)
        return agg.fold(agg.value)
