"""Date and time expressions. Days and hours are in UTC, regardless of the session time zone."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    datediff,
    floor,
    lit,
    pmod,
    quarter,
    struct,
    timestamp_seconds,
    to_csv,
    unix_micros,
    unix_seconds,
    when,
)

from orderstrata.functions import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

# Sentinel ``year_month`` for orders with a null date. It cannot collide with a real month.
UNKNOWN_YEAR_MONTH = 0


def run_date(as_of: datetime) -> date:
    """Return the UTC date of ``as_of``, which must be timezone-aware."""
    if as_of.tzinfo is None:
        raise ValueError(f"The run time needs a time zone: {as_of}")
    return as_of.astimezone(timezone.utc).date()


def order_year(date_col: ColumnOrName = "order_date") -> Column:
    """Return the calendar year."""
    return F.year(date_col).alias("order_year")


def order_month(date_col: ColumnOrName = "order_date") -> Column:
    """Return the month of the year, 1 to 12."""
    return F.month(date_col).alias("order_month")


def order_quarter(date_col: ColumnOrName = "order_date") -> Column:
    """Return the calendar quarter, 1 to 4."""
    return quarter(date_col).alias("order_quarter")


def year_month(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return a YYYYMM integer, such as 202503, or ``UNKNOWN_YEAR_MONTH`` for null input."""
    return coalesce(as_column(year) * 100 + as_column(month), lit(UNKNOWN_YEAR_MONTH))


def order_year_month(date_col: ColumnOrName = "order_date") -> Column:
    """Return the ``year_month`` of a date."""
    return year_month(F.year(date_col), F.month(date_col))


def month_index(date_col: ColumnOrName) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def days_since(date_col: ColumnOrName, as_of: datetime) -> Column:
    """Return the number of days from ``date_col`` to the run date; negative for future dates."""
    return datediff(lit(run_date(as_of)), date_col)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact signed duration from ``start`` to ``end`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return (pmod(unix_seconds(timestamp), SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast(
        "int"
    )


def utc_hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    epoch_seconds = unix_seconds(timestamp)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, SECONDS_PER_HOUR))


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Format ``timestamp`` as a UTC string with microsecond precision."""
    # Unlike date_format, to_csv accepts an explicit time zone.
    options = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timeZone": "UTC"}
    return when(as_column(timestamp).isNotNull(), to_csv(struct(timestamp), options))
