"""Order anomaly scoring based on amount, timing and customer behaviour.

The model is a set of histograms: the frequency of each binned *feature* value, conditioned on a
*context* for that feature. A feature's score is its surprisal in excess of the context's entropy,
in bits. An order's score is the sum: about 0 if typical, plus one for each halving of its
probability. Missing values score 0, since the rule checks report those.

Bins are logarithmic or calendar fields. This needs no distributional assumptions, and limits the
model to a few thousand rows for any amount of data.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    ceil,
    coalesce,
    datediff,
    floor,
    greatest,
    least,
    lit,
    log2,
    rint,
    signum,
    try_divide,
    unix_date,
    weekday,
    when,
)

from orderstrata.functions import dates, rules
from orderstrata.operators.skew import with_window_sums

FEATURES = (
    "amount",
    "amount_for_customer",
    "orders_that_day",
    "time_of_day",
    "update_lag",
    "order_date",
)

# A context and a bin are packed into one integer, the feature's *cell*. A bin's absolute value is
# always less than half of this.
_CELLS_PER_CONTEXT = 256

# Orders with a null date share one sentinel day, earlier than any real date.
_NULL_DAY_SENTINEL = -(2**30)


def with_feature_bins(sales: DataFrame) -> DataFrame:
    """Add a ``<feature>_cell`` column for each of ``FEATURES``; null where the value is missing."""
    log_amount = log2("amount")
    others_mean_log = try_divide(
        F.col("customer_logs") - log_amount, F.col("customer_rows") - 1
    )
    log_deviation = rint(log_amount - others_mean_log)
    customer_size = _signed_log2_bin(F.col("customer_rows"))
    created_date = dates.utc_date("created_at")
    lag_minutes = dates.micros_between("created_at", "updated_at") / (
        60 * dates.MICROS_PER_SECOND
    )
    status = array_position(lit(list(rules.VALID_STATUSES)), F.col("status"))
    features = {
        "amount": _cell(lit(0), floor(log_amount)),
        "amount_for_customer": _cell(least(customer_size, lit(4)), log_deviation),
        "orders_that_day": _cell(customer_size, _signed_log2_bin(F.col("day_rows"))),
        "time_of_day": _cell(weekday(created_date) >= 5, dates.utc_hour("created_at")),
        "update_lag": _cell(status, _signed_log2_bin(lag_minutes)),
        "order_date": _cell(
            lit(0), _signed_log2_bin(datediff("order_date", created_date))
        ),
    }
    return _with_customer_stats(sales).select(
        *sales.columns, *(features[name].alias(f"{name}_cell") for name in FEATURES)
    )


def _with_customer_stats(sales: DataFrame) -> DataFrame:
    """Add each customer's daily and total row counts, and the sum of their log amounts."""

    def build_stats(by_day: WindowSpec) -> dict[str, Column]:
        def frame_up_to(end: int) -> WindowSpec:
            return by_day.rangeBetween(Window.unboundedPreceding, end)

        n_rows = F.sum("_rows")
        all_days = frame_up_to(Window.unboundedFollowing)
        return {
            "day_rows": n_rows.over(frame_up_to(0))
            - coalesce(n_rows.over(frame_up_to(-1)), lit(0)),
            "customer_rows": n_rows.over(all_days),
            "customer_logs": F.sum("_logs").over(all_days),
        }

    has_customer = F.col("customer_id").isNotNull()
    summands = {
        "_rows": when(has_customer, 1),
        "_logs": when(has_customer, log2("amount")),
    }
    dated = sales.withColumn(
        "_day", coalesce(unix_date("order_date"), lit(_NULL_DAY_SENTINEL))
    )
    return with_window_sums(dated, ["customer_id"], "_day", summands, build_stats)


def train(binned: DataFrame, folder: str) -> None:
    """Build histograms from the output of ``with_feature_bins``, and save each cell's score."""
    context = Window.partitionBy("trait", rint(F.col("cell") / _CELLS_PER_CONTEXT))
    surprisal = -log2("share")
    entropy = F.sum(F.col("share") * surprisal).over(context)
    (
        binned.unpivot(
            [], [F.col(f"{n}_cell").alias(n) for n in FEATURES], "trait", "cell"
        )
        .where(F.col("cell").isNotNull())
        .groupBy("trait", "cell")
        .count()
        .withColumn("share", F.col("count") / F.sum("count").over(context))
        .withColumn("bits", greatest(surprisal - entropy, lit(0.0)))
        .write.parquet(folder)
    )


def score(binned: DataFrame, folder: str) -> DataFrame:
    """Replace the cell columns with ``anomaly_score`` and ``main_reason``, its top feature.

    A cell not seen in training is treated as rarer than any observed cell.
    """
    model = binned.sparkSession.read.parquet(folder)
    example_counts = dict(model.groupBy("trait").agg(F.sum("count")).collect())
    scored = binned
    for name in FEATURES:
        cell = F.col(f"{name}_cell")
        cell_scores = model.where(F.col("trait") == name).select("cell", "bits")
        unseen_bits = when(cell.isNotNull(), math.log2(example_counts.get(name, 0) + 1))
        scored = (
            scored.join(broadcast(cell_scores), cell == F.col("cell"), "left")
            .withColumn(f"{name}_bits", coalesce("bits", unseen_bits, lit(0.0)))
            .drop("cell", "bits")
        )
    bits = [F.col(f"{name}_bits") for name in FEATURES]
    max_bits = greatest(*bits)
    reasons = (
        when(col == max_bits, name) for name, col in zip(FEATURES, bits, strict=True)
    )
    return scored.select(
        *binned.drop(*(f"{name}_cell" for name in FEATURES)).columns,
        sum(bits).alias("anomaly_score"),
        when(max_bits > 0, coalesce(*reasons)).alias("main_reason"),
    )


def _cell(context: Column, value: Column) -> Column:
    return context.cast("int") * _CELLS_PER_CONTEXT + value.cast("int")


def _signed_log2_bin(value: Column) -> Column:
    """Return bin 0 for 0, then 1, 2, 3 ... as the magnitude doubles, with the sign of ``value``."""
    return signum(value) * ceil(log2(1 + F.abs(value)))
