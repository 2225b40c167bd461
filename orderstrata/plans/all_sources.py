"""Runs a full refresh from all sources at once, recording each row's source for lineage.

The extract, the feed and the landed files are loaded into one bronze table. A file that was resent
under another name is loaded once; nothing else is deduplicated.
"""

from collections.abc import Callable, Mapping
from dataclasses import fields
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    lit,
    min_by,
    nullif,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from orderstrata import schemas
from orderstrata.functions import dates, money
from orderstrata.operators import curation
from orderstrata.operators.presence import split_by_bloom_filter
from orderstrata.operators.skew import (
    SlicedWindow,
    null_safe_join,
    salted_join,
    sum_before,
)
from orderstrata.plans import bootstrap, layers
from orderstrata.sources.environments import Environment
from orderstrata.sources.folders import materialize
from orderstrata.sources.tables import Table

QUARANTINE_SCHEMA = schemas.build_schema(
    source=StringType(), content=StringType(), reason=StringType()
)
FILE_REPORT_SCHEMA = schemas.build_schema(
    source=StringType(),
    file_name=StringType(),
    outcome=StringType(),
    repeats=StringType(),
)


class SourcedEnvironment(Environment):
    """An environment whose bronze and silver tables have a ``source`` column."""

    @classmethod
    def like(cls, environment: Environment) -> "SourcedEnvironment":
        """Reuse ``environment``'s namespace and folder, which must not hold layers without ``source``."""
        return cls(*(getattr(environment, field.name) for field in fields(environment)))

    @property
    def bronze(self) -> Table:
        return self._layer(
            "orders_raw", schemas.build_schema(schemas.BRONZE, source=StringType())
        )

    @property
    def silver(self) -> Table:
        return self._layer(
            "orders_curated", schemas.build_schema(schemas.SILVER, source=StringType())
        )

    @property
    def quarantine(self) -> Table:
        """The records rejected by the last refresh."""
        return self.table("rejected_records", QUARANTINE_SCHEMA)

    @property
    def file_report(self) -> Table:
        """Each landed file of the last refresh: loaded, or skipped as a duplicate of ``repeats``."""
        return self.table("landed_files", FILE_REPORT_SCHEMA)


class LandedFiles(NamedTuple):
    """The ``lines`` of a source's files, each file's ``landed_at`` time, and a line validator."""

    lines: DataFrame
    arrivals: DataFrame
    judge: Callable[[DataFrame], DataFrame]


def refresh(
    environment: SourcedEnvironment,
    extracts: Mapping[str, DataFrame],
    feeds: Mapping[str, DataFrame],
    landed_sources: Mapping[str, LandedFiles],
    as_of: datetime,
) -> None:
    """Overwrite the layers, the quarantine and the file report. Inputs are keyed by source name."""
    bootstrap.raise_on_failure(bootstrap.bootstrap_environment(environment))
    accepted = dict(extracts)
    rejected = {}
    file_reports = {}
    for source, records in feeds.items():
        accepted[source], invalid = curation.split_by_amount_validity(records)
        rejected[source] = invalid.select(to_json(struct("*")), lit("amount"))
    lines, report = (
        _read_landed_files(landed_sources) if landed_sources else (None, None)
    )
    for source, landed in landed_sources.items():
        source_lines, file_reports[source] = _filter_by_source(
            lines, source
        ), _filter_by_source(report, source)
        skipped = (
            file_reports[source].where(col("outcome") == "skipped").select("file_name")
        )
        validated = materialize(
            landed.judge(salted_join(source_lines, skipped, ["file_name"], "anti"))
        )
        is_valid = col("reject_reason").isNull()
        accepted[source] = validated.where(is_valid)
        rejected[source] = validated.where(~is_valid).select(
            "raw_line", "reject_reason"
        )

    for table, rows_by_source in (
        (environment.quarantine, rejected),
        (environment.file_report, file_reports),
    ):
        table.create()
        with_source = (
            rows.select(lit(source), "*") for source, rows in rows_by_source.items()
        )
        table.replace(reduce(DataFrame.union, with_source, table.read().limit(0)))
    orders = (
        rows.select(*schemas.ORDER_COLUMNS, lit(source).alias("source"))
        for source, rows in accepted.items()
    )
    layers.overwrite_all_layers(environment, reduce(DataFrame.union, orders), as_of)


def _read_landed_files(
    landed_sources: Mapping[str, LandedFiles],
) -> tuple[DataFrame, DataFrame]:
    """Return the lines and the file report for all sources, each with a ``source`` column."""
    lines, arrivals = [], []
    for source, landed in landed_sources.items():
        source_column = lit(source).alias("source")
        lines.append(
            landed.lines.select(source_column, "line_id", "file_name", "raw_line")
        )
        arrivals.append(landed.arrivals.select(source_column, "file_name", "landed_at"))
    all_lines = materialize(reduce(DataFrame.union, lines))
    report = find_duplicate_files(
        all_lines, reduce(DataFrame.union, arrivals), "source"
    )
    return all_lines, materialize(report)


def _filter_by_source(rows: DataFrame, source: str) -> DataFrame:
    return rows.where(col("source") == source).drop("source")


def find_duplicate_files(
    lines: DataFrame, arrivals: DataFrame, *group_keys: str
) -> DataFrame:
    """Return each ``file_name``, its ``outcome``, and any earlier file it duplicates (``repeats``).

    Files are compared by a 128-bit sum of hashes of their lines and line positions, so no task has
    to hold a whole file. Positions require a sort, so an order-independent checksum first filters
    out files that cannot be duplicates. Files are only compared within the same ``group_keys``.
    """
    file_keys = [*group_keys, "file_name"]
    checksum_keys = [*group_keys, "checksum"]
    content_keys = [*group_keys, "content"]
    checksum = xxhash64(count("*"), bit_xor(xxhash64("raw_line")))
    files = materialize(lines.groupBy(file_keys).agg(checksum.alias("checksum")))
    duplicate_checksums = files.groupBy(checksum_keys).count().where(col("count") > 1)
    candidates, _ = split_by_bloom_filter(
        lines, files.join(duplicate_checksums, checksum_keys, "semi"), "file_name"
    )

    hashes = {f"hash_{seed}": xxhash64(lit(seed), "raw_line") for seed in (0, 1)}
    hashed = materialize(
        candidates.withColumns(hashes).select(*file_keys, "line_id", *hashes)
    )
    with_position = SlicedWindow(hashed, file_keys, ["line_id"]).scan(
        hashed, position=sum_before(lit(1))
    )

    def compute_digest(hash_column: str) -> Column:
        return F.sum(xxhash64("position", hash_column).cast("decimal(19,0)"))

    digests = with_position.groupBy(file_keys).agg(
        array(*map(compute_digest, hashes)).alias("content")
    )
    first_arrivals = arrivals.groupBy(file_keys).agg(
        F.min("landed_at").alias("landed_at")
    )
    candidate_files = materialize(digests.join(first_arrivals, file_keys, "left"))
    earliest_file = min_by("file_name", struct("landed_at", "file_name"))
    originals = materialize(
        candidate_files.groupBy(content_keys).agg(earliest_file.alias("original"))
    )
    duplicate_of = nullif("original", "file_name")
    return null_safe_join(
        files, candidate_files.join(originals, content_keys), file_keys, "left"
    ).select(
        *file_keys,
        when(duplicate_of.isNull(), "loaded").otherwise("skipped").alias("outcome"),
        duplicate_of.alias("repeats"),
    )


def sales_by_source(environment: SourcedEnvironment) -> DataFrame:
    """Return row counts and sales per source and month, with the gold total for the whole month."""
    keys = ["source", *schemas.MONTH_KEYS]
    bronze, silver, gold = (table.read() for table in environment.layers)
    bronze_counts = bronze.groupBy(
        "source", dates.order_year(), dates.order_month()
    ).agg(count("*").alias("bronze_rows"))
    silver_totals = silver.groupBy(keys).agg(
        count("*").alias("kept"), money.order_total().alias("sold")
    )
    gold_totals = gold.groupBy(*schemas.MONTH_KEYS).agg(
        money.total("total_amount").alias("total")
    )
    return null_safe_join(
        null_safe_join(bronze_counts, silver_totals, keys, "left"),
        gold_totals,
        keys[1:],
        "left",
    ).select(
        *bronze_counts.columns,
        coalesce("kept", lit(0)).alias("silver_rows"),
        money.coalesce_zero("sold").alias("silver_amount"),
        money.coalesce_zero("total").alias("gold_amount"),
    )
