"""Single source of truth for the order business rules."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from orderstrata.functions import ColumnOrName, as_column

# Valid order statuses, in lifecycle order. Values must match exactly.
OPEN_STATUSES = ("pending", "processing")
CLOSED_STATUSES = ("completed", "cancelled")
VALID_STATUSES = OPEN_STATUSES + CLOSED_STATUSES

# Thresholds for the recency and high-value flags in silver.
RECENT_DAYS = 30
HIGH_VALUE_AMOUNT = 500

# Source system contract: the allowed amount range and the maximum hours until the final update.
MIN_AMOUNT = 10
MAX_AMOUNT = 1000
CLOSE_WITHIN_HOURS = 24


def has_positive_amount(amount: ColumnOrName = "amount") -> Column:
    """Match positive amounts, excluding zero, negative and null values."""
    return as_column(amount) > 0


def has_status(status: ColumnOrName = "status") -> Column:
    """Match non-null statuses, including empty and unrecognized values."""
    return as_column(status).isNotNull()


def is_sale() -> Column:
    """Match rows that count as sales. These are the rows retained in silver."""
    return has_positive_amount() & has_status()


def is_not_sale() -> Column:
    """Match exactly the rows that ``is_sale`` filters out. Never evaluates to null."""
    return ~coalesce(is_sale(), lit(False))


def is_recent(age_days: ColumnOrName, within_days: int = RECENT_DAYS) -> Column:
    """Match orders at most ``within_days`` old, including future ones; false for a null age."""
    return coalesce(as_column(age_days) <= within_days, lit(False))


def is_high_value(
    amount: ColumnOrName = "amount", threshold: int = HIGH_VALUE_AMOUNT
) -> Column:
    """Match amounts strictly above ``threshold``; false for a null amount."""
    return coalesce(as_column(amount) > threshold, lit(False))


def has_negative_amount(amount: ColumnOrName = "amount") -> Column:
    """Flag negative amounts as data quality violations. Zero and null are not flagged."""
    return as_column(amount) < 0


def has_invalid_status(
    status: ColumnOrName = "status", allowed_statuses: tuple[str, ...] = VALID_STATUSES
) -> Column:
    """Flag unrecognized statuses as data quality violations. Null is not flagged."""
    return ~as_column(status).isin(*allowed_statuses)


def is_open(status: ColumnOrName = "status") -> Column:
    """Match orders that are pending or processing."""
    return as_column(status).isin(*OPEN_STATUSES)


def is_closed(status: ColumnOrName = "status") -> Column:
    """Match orders that are completed or cancelled."""
    return as_column(status).isin(*CLOSED_STATUSES)


def is_insert() -> Column:
    """Match change records that insert a new order."""
    return col("op") == "insert"


def is_delete() -> Column:
    """Match change records that delete an order. All other operations carry a full row image."""
    return col("op").eqNullSafe("delete")


def verdict(passed: Column) -> Column:
    """Convert a boolean check result to ``PASS`` or ``FAIL``."""
    return when(passed, "PASS").otherwise("FAIL")
