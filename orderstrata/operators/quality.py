"""Data quality checks. Checks report PASS or FAIL and never raise; the caller handles failures."""

from datetime import datetime
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    count_if,
    format_string,
    inline,
    lit,
    struct,
    translate,
    when,
)

from orderstrata import schemas
from orderstrata.functions import dates, money, rules

# Two totals match if they differ by strictly less than this.
TOLERANCE = Decimal("0.01")

# Space, tab, carriage return, line feed and no-break space.
_WHITESPACE_CHARS = " \t\r\n\u00a0"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _build_check_result(
    check_name: str, passed: Column, details: Column, violation_count: Column
) -> Column:
    return struct(
        lit(check_name).alias("check"),
        rules.verdict(passed).alias("result"),
        details.alias("details"),
        violation_count.cast("bigint").alias("violations"),
    )


def _non_negative_result(count: Column) -> Column:
    details = format_string("Found %d negative amounts", count)
    return _build_check_result("No negative amounts", count == 0, details, count)


def _status_domain_result(count: Column) -> Column:
    details = format_string("Found %d invalid statuses", count)
    return _build_check_result("Valid order status", count == 0, details, count)


def _totals_match_result(
    source_total: Column, aggregated_total: Column, tolerance: Decimal
) -> Column:
    details = format_string(
        "Source: %s, Aggregated: %s", source_total, aggregated_total
    )
    passed = F.abs(source_total - aggregated_total) < tolerance
    return _build_check_result("Aggregation totals match", passed, details, lit(None))


def _run_checks(df: DataFrame, *checks: Column) -> DataFrame:
    """Evaluate the aggregate ``checks`` in a single pass and return one row per check."""
    return df.agg(array(*checks).alias("outcomes")).select(inline("outcomes"))


def check_non_negative(df: DataFrame, amount_col: str = "amount") -> DataFrame:
    """Check that ``amount_col`` has no negative values. Returns one result row."""
    return _run_checks(
        df, _non_negative_result(count_if(rules.has_negative_amount(amount_col)))
    )


def check_status_domain(
    df: DataFrame,
    status_col: str = "status",
    allowed: tuple[str, ...] = rules.VALID_STATUSES,
) -> DataFrame:
    """Check that every non-null status exactly matches one of ``allowed``. Returns one result row."""
    return _run_checks(
        df,
        _status_domain_result(count_if(rules.has_invalid_status(status_col, allowed))),
    )


def check_totals_match(
    detail: DataFrame,
    summary: DataFrame,
    detail_amount_col: str = "amount",
    summary_amount_col: str = "total_amount",
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Check that both totals match, treating an empty input as 0.00. Returns one result row."""
    combined = detail.select(col(detail_amount_col).alias("source")).unionByName(
        summary.select(col(summary_amount_col).alias("aggregated")),
        allowMissingColumns=True,
    )
    source_total = money.total_or_zero("source")
    aggregated_total = money.total_or_zero("aggregated")
    return _run_checks(
        combined, _totals_match_result(source_total, aggregated_total, tolerance)
    )


def quality_report(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Run all three checks in one scan per table. Returns check, result, details and violations."""
    combined = silver.select("amount", "status").unionByName(
        gold.select("total_amount"), allowMissingColumns=True
    )
    return _run_checks(combined, *build_check_expressions())


def build_check_expressions() -> tuple[Column, Column, Column]:
    """Build the three checks as aggregates over silver ``amount`` and ``status`` and gold totals."""
    source_total = money.coalesce_zero(money.order_total())
    aggregated_total = money.total_or_zero("total_amount")
    return (
        _non_negative_result(count_if(rules.has_negative_amount())),
        _status_domain_result(count_if(rules.has_invalid_status())),
        _totals_match_result(source_total, aggregated_total, TOLERANCE),
    )


def build_source_rules(as_of: datetime) -> dict[str, Column]:
    """Map each bronze rule name to its violation condition. Nulls violate only ``missing_value``."""
    update_lag = dates.micros_between("created_at", "updated_at")
    return {
        "negative_amount": rules.has_negative_amount(),
        "amount_range": ~col("amount").between(rules.MIN_AMOUNT, rules.MAX_AMOUNT),
        "invalid_status": rules.has_invalid_status(),
        "future_date": col("order_date") > dates.run_date(as_of),
        "date_mismatch": col("order_date") != dates.utc_date("created_at"),
        "updated_early": update_lag < 0,
        "updated_late": update_lag > rules.CLOSE_WITHIN_HOURS * dates.MICROS_PER_HOUR,
        "missing_value": reduce(
            or_, (col(name).isNull() for name in schemas.ORDER_COLUMNS)
        ),
    }


def check_rules_by_month(
    orders: DataFrame, violation_conditions: dict[str, Column]
) -> DataFrame:
    """Count violations per order month and rule. All rules are evaluated in a single scan."""
    violation_counts = [
        struct(lit(name).alias("rule_name"), count_if(condition).alias("violations"))
        for name, condition in violation_conditions.items()
    ]
    return (
        orders.groupBy(dates.order_year(), dates.order_month())
        .agg(F.count("*").alias("row_count"), array(*violation_counts).alias("rules"))
        .select(*schemas.MONTH_KEYS, "row_count", inline("rules"))
        .select(*schemas.MONTH_KEYS, "rule_name", "row_count", "violations")
        .withColumn("result", rules.verdict(col("violations") == 0))
    )


def invalid_statuses(sales: DataFrame) -> DataFrame:
    """Summarize each invalid status: row count, total amount, date range and suggested correction.

    A correction is suggested only if the status is valid after ASCII lowercasing and trimming.
    """
    lowercase_status = translate("status", _UPPER_CASE, _UPPER_CASE.lower())
    normalized = btrim(lowercase_status, lit(_WHITESPACE_CHARS))
    return (
        sales.where(rules.has_invalid_status())
        .groupBy("status")
        .agg(
            F.count("*").alias("row_count"),
            money.order_total().alias("total_amount"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
        .withColumn(
            "suggested_status", when(~rules.has_invalid_status(normalized), normalized)
        )
    )
