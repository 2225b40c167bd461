"""Validation of landed CSV and JSON lines against the bronze schema.

The output has the input columns, the seven order columns and ``reject_reason``: null for a valid
line, ``malformed`` for an unparseable one, otherwise the name of the first invalid field. The order
columns of a rejected line are null. Nothing is trimmed, inferred or deduplicated.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, concat, get, lit, rtrim, when

from orderstrata import schemas
from orderstrata.functions import lines as line_fields

CSV_HEADER = ",".join(schemas.ORDER_COLUMNS)
MALFORMED = "malformed"

# Accepted field formats. Casts are more lenient, so they only reject nonexistent dates and times.
_ID_PATTERN = r"\d{1,18}"
_AMOUNT_PATTERN = r"-?\d{1,8}(?:\.\d{1,2})?"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_CSV_TIMESTAMP_PATTERN = _DATE_PATTERN + r" \d\d:\d\d:\d\d"
_JSON_TIMESTAMP_PATTERN = _DATE_PATTERN + r"T\d\d:\d\d:\d\dZ"


def is_csv_header_or_empty() -> Column:
    """Match empty lines and header lines, which are neither orders nor errors."""
    return col("raw_line").isin("", CSV_HEADER)


def parse_csv(lines: DataFrame) -> DataFrame:
    """Parse and validate each ``raw_line`` as seven CSV fields. Empty fields become null."""
    tokenized = lines.withColumn("_fields", line_fields.split_csv_line(col("raw_line")))
    raw_values = {
        name: line_fields.unquote_csv_field(get("_fields", index))
        for index, name in enumerate(schemas.ORDER_COLUMNS)
    }
    is_malformed = ~array_size("_fields").eqNullSafe(len(raw_values))
    is_present = {name: raw_value.isNotNull() for name, raw_value in raw_values.items()}
    return _parse_and_validate(
        tokenized,
        lines.columns,
        is_malformed,
        is_present,
        raw_values,
        _CSV_TIMESTAMP_PATTERN,
    )


def parse_json(lines: DataFrame) -> DataFrame:
    """Parse and validate each ``raw_line`` as one JSON object.

    Unknown fields are ignored and missing fields become null. A field may be a string or a number;
    a number is validated by its literal text.
    """
    tokenized = lines.withColumn(
        "_members", line_fields.parse_json_object(col("raw_line"))
    )
    members = {
        name: line_fields.get_json_member(col("_members"), lit(name))
        for name in schemas.ORDER_COLUMNS
    }
    raw_values = {
        name: line_fields.json_scalar_text(member) for name, member in members.items()
    }
    is_present = {name: member.isNotNull() for name, member in members.items()}
    return _parse_and_validate(
        tokenized,
        lines.columns,
        col("_members").isNull(),
        is_present,
        raw_values,
        _JSON_TIMESTAMP_PATTERN,
    )


def _parse_field(name: str, raw_value: Column, timestamp_pattern: str) -> Column:
    """Cast ``raw_value`` to the type of field ``name``, returning null if it is invalid."""

    def null_unless_matches(pattern: str) -> Column:
        return when(raw_value.rlike(rf"\A{pattern}\z"), raw_value)

    match name:
        case "order_id" | "customer_id":
            return null_unless_matches(_ID_PATTERN).try_cast("bigint")
        case "order_date":
            return null_unless_matches(_DATE_PATTERN).try_cast("date")
        case "amount":
            return null_unless_matches(_AMOUNT_PATTERN).try_cast(schemas.AMOUNT_TYPE)
        case "created_at" | "updated_at":
            naive_timestamp = rtrim(null_unless_matches(timestamp_pattern), lit("Z"))
            return concat(naive_timestamp, lit("Z")).try_cast("timestamp")
        case _:
            return raw_value


def _parse_and_validate(
    tokenized: DataFrame,
    passthrough_cols: list[str],
    is_malformed: Column,
    is_present: Mapping[str, Column],
    raw_values: Mapping[str, Column],
    timestamp_pattern: str,
) -> DataFrame:
    """Cast ``raw_values`` and set ``reject_reason``. A present field that parses to null is invalid."""
    fields = schemas.ORDER_COLUMNS
    parsed = tokenized.select(
        *passthrough_cols,
        is_malformed.alias("_malformed"),
        *(is_present[name].alias(f"_has_{name}") for name in fields),
        *(raw_values[name].alias(name) for name in fields),
    ).withColumns(
        {name: _parse_field(name, col(name), timestamp_pattern) for name in fields}
    )
    reason = when(col("_malformed"), MALFORMED)
    for name in fields:
        reason = reason.when(col(f"_has_{name}") & col(name).isNull(), name)
    is_valid = col("reject_reason").isNull()
    return parsed.withColumn("reject_reason", reason).select(
        *passthrough_cols,
        *(when(is_valid, col(name)).alias(name) for name in fields),
        "reject_reason",
    )
