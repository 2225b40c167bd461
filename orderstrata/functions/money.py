"""Exact sums of monetary amounts, and the averages and ratios derived from them."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    raise_error,
    rint,
    try_divide,
    try_sum,
    when,
)

from orderstrata.functions import ColumnOrName, as_column
from orderstrata.schemas import TOTAL_TYPE

CENT = Decimal("0.01")


def order_total(
    amount: ColumnOrName = "amount", *, where: Column | None = None
) -> Column:
    """Return the exact sum of order-level amounts matching ``where``, or null if there are none.

    Sums whole cents as 64-bit integers, which is twice as fast as ``total`` but raises an error
    beyond 9e16. Order amounts have at most ten digits, so casting through double loses no cents.
    """
    cents = rint(as_column(amount).cast("double") * 100).cast("bigint")
    # A plain sum would silently overflow when ANSI mode is disabled.
    total_cents = try_sum(_apply_condition(cents, where))
    overflow_error = when(
        count(_apply_condition(cents, where)) > 0, raise_error("A total is beyond 9e16")
    )
    return (coalesce(total_cents, overflow_error) * CENT).cast(TOTAL_TYPE)


def total(amount: ColumnOrName, *, where: Column | None = None) -> Column:
    """Like ``order_total``, but sum amounts of any size, such as pre-aggregated totals."""
    return F.sum(_apply_condition(as_column(amount), where)).cast(TOTAL_TYPE)


def total_or_zero(amount: ColumnOrName, *, where: Column | None = None) -> Column:
    """Like ``total``, but return 0.00 if there are no amounts to sum."""
    return coalesce_zero(total(amount, where=where))


def _apply_condition(value: Column, where: Column | None) -> Column:
    return value if where is None else when(where, value)


def coalesce_zero(amount: ColumnOrName) -> Column:
    """Cast ``amount`` to ``TOTAL_TYPE`` and replace null with 0.00."""
    return coalesce(as_column(amount).cast(TOTAL_TYPE), lit(0).cast(TOTAL_TYPE))


def order_mean(amount: ColumnOrName = "amount") -> Column:
    """Return the mean order amount at full double precision; ``avg`` keeps only six decimals."""
    return safe_divide(order_total(amount), count(amount))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if the denominator is null or zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
