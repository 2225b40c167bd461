"""Lossless CSV reader and writer for orders, partitioned by year and month.

The dialect is RFC 4180 in UTF-8 with a header. Nulls are empty fields; empty strings are ``""``.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType

from orderstrata import schemas
from orderstrata.functions import dates

# Multiline CSV files are not splittable, so a single task has to read each file in full.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def write_by_month(orders: DataFrame, folder: str) -> None:
    """Write the seven order columns to a new folder. Null order dates get their own partition."""
    (
        orders.select(*schemas.ORDER_COLUMNS, dates.order_year(), dates.order_month())
        .hint("rebalance", *schemas.MONTH_KEYS)
        .write.partitionBy(*schemas.MONTH_KEYS)
        .options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE)
        .csv(folder)
    )


def read_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Read orders with their year and month partition columns, failing on malformed records."""
    schema = schemas.build_schema(
        schemas.BRONZE, order_year=IntegerType(), order_month=IntegerType()
    )
    read_options = {
        "multiLine": True,
        "mode": "FAILFAST",
        # With the default nullValue, Spark also reads "" as null. Empty fields are null regardless.
        "nullValue": uuid4().hex,
        # The default is the NUL character, which would be stripped from quoted values.
        "charToEscapeQuoteEscaping": '"',
    }
    return spark.read.options(**_CSV_OPTIONS, **read_options).csv(folder, schema)
