"""Ingest CSV or JSON Lines files from a landing folder into bronze and quarantine invalid lines."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from orderstrata import schemas
from orderstrata.operators import parsing
from orderstrata.plans import layers
from orderstrata.sources import landing
from orderstrata.sources.environments import Environment
from orderstrata.sources.folders import materialize
from orderstrata.sources.tables import Table

SKIPPED = "skipped_file"


def quarantine_table(environment: Environment) -> Table:
    """Return the table of rejected lines and skipped files from the last load, with reasons."""
    return environment.table("rejected_lines", schemas.REJECTED_LINES)


def ingest_csv(
    environment: Environment, folder: str, numbered: bool = False
) -> DataFrame:
    """Overwrite bronze from CSV files and return a parse result per non-header, non-empty line."""
    return _ingest_files(environment, folder, numbered, judge_csv)


def ingest_json(
    environment: Environment, folder: str, numbered: bool = False
) -> DataFrame:
    """Overwrite bronze from JSON Lines files and return a parse result per non-empty line."""
    return _ingest_files(environment, folder, numbered, judge_json)


def judge_csv(lines: DataFrame) -> DataFrame:
    """Parse each CSV line into an order or a ``reject_reason``, skipping headers and empty lines."""
    return parsing.parse_csv(lines.where(~parsing.is_csv_header_or_empty()))


def judge_json(lines: DataFrame) -> DataFrame:
    """Parse each non-empty JSON line into an order or a ``reject_reason``."""
    return parsing.parse_json(lines.where(col("raw_line") != ""))


def _ingest_files(
    environment: Environment,
    folder: str,
    numbered: bool,
    parse: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    spark = environment.spark
    if numbered:
        parsed_lines = parse(landing.read_lines(spark.read, folder, numbered))
        skipped_files = []
    else:
        parsed_lines = parse(landing.read_lines_with_numbers(spark, folder))
        skipped_files = [
            (None, name, None, SKIPPED)
            for name in landing.list_skipped_files(spark, folder)
        ]
    is_rejected = col("reject_reason").isNotNull()
    # Parsing is expensive, so materialize it once. Only rejected lines still need their raw text.
    parse_results = materialize(
        parsed_lines.withColumn("raw_line", when(is_rejected, col("raw_line")))
    )
    rejected_lines = parse_results.where(is_rejected).select(
        *schemas.REJECTED_LINES.names
    )
    if skipped_files:
        rejected_lines = rejected_lines.union(
            spark.createDataFrame(skipped_files, schemas.REJECTED_LINES)
        )
    quarantine_table(environment).replace(rejected_lines)
    layers.load_bronze(environment, parse_results.where(~is_rejected))
    return parse_results.drop("raw_line")
