"""Declared schemas of the source data and the stored tables. Every column is nullable."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Monetary amounts use decimals: sums of doubles depend on row order and would not reconcile.
AMOUNT_TYPE = DecimalType(10, 2)
TOTAL_TYPE = DecimalType(20, 2)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


BRONZE = build_schema(
    order_id=LongType(),
    customer_id=LongType(),
    order_date=DateType(),
    amount=AMOUNT_TYPE,
    status=StringType(),
    created_at=TimestampType(),
    updated_at=TimestampType(),
)
ORDER_COLUMNS = tuple(BRONZE.names)

# Schema for sources that deliver amounts as floating-point numbers.
FEED = StructType(
    [StructField(f.name, DoubleType()) if f.name == "amount" else f for f in BRONZE]
)

SILVER = build_schema(
    BRONZE,
    order_year=IntegerType(),
    order_month=IntegerType(),
    order_quarter=IntegerType(),
    days_since_order=IntegerType(),
    is_recent_order=BooleanType(),
    is_high_value=BooleanType(),
    processing_timestamp=TimestampType(),
)

GOLD = build_schema(
    order_year=IntegerType(),
    order_month=IntegerType(),
    status=StringType(),
    order_count=LongType(),
    total_amount=TOTAL_TYPE,
    avg_amount=DoubleType(),
    report_timestamp=TimestampType(),
)
MONTH_KEYS = ("order_year", "order_month")
GOLD_KEYS = (*MONTH_KEYS, "status")

CUSTOMER_METRICS = build_schema(
    customer_id=LongType(),
    total_orders=LongType(),
    lifetime_value=TOTAL_TYPE,
    avg_order_value=DoubleType(),
    last_order_date=DateType(),
    first_order_date=DateType(),
    customer_tenure_days=IntegerType(),
)

# Monthly partial aggregates of the customer metrics.
CUSTOMER_MONTHS = build_schema(
    customer_id=LongType(),
    order_year=IntegerType(),
    order_month=IntegerType(),
    row_count=LongType(),
    order_count=LongType(),
    total_amount=TOTAL_TYPE,
    first_order_date=DateType(),
    last_order_date=DateType(),
)

# A CDC record: an insert or update with the order's full after-image, or a delete.
CHANGES = build_schema(
    build_schema(change_id=LongType(), op=StringType()),
    BRONZE,
    arrived_at=TimestampType(),
)

# The latest change merged into bronze for each order.
MERGED_CHANGES = build_schema(
    order_id=LongType(), updated_at=TimestampType(), change_id=LongType()
)

# One archived line of a landed CSV or JSON Lines file.
LINES = build_schema(
    line_id=LongType(),
    file_name=StringType(),
    landed_at=TimestampType(),
    raw_line=StringType(),
)

REJECTED_LINES = build_schema(
    line_id=LongType(),
    file_name=StringType(),
    raw_line=StringType(),
    reject_reason=StringType(),
)

SILVER_REJECTS = build_schema(
    BRONZE, amount_problem=StringType(), status_missing=BooleanType()
)

LATEST_VERSIONS = build_schema(BRONZE, row_count=LongType(), version_count=LongType())

STATUS_HISTORY = build_schema(
    order_id=LongType(),
    period_number=IntegerType(),
    status=StringType(),
    valid_from=TimestampType(),
    valid_to=TimestampType(),
    change_count=LongType(),
    is_current=BooleanType(),
)
