"""Creates missing namespaces and layer tables. Existing tables keep their data."""

import logging
from collections.abc import Callable, Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, count, inline, lit, sequence

from orderstrata.sources.environments import ENVIRONMENTS, Environment, Warehouse

log = logging.getLogger(__name__)


class BootstrapResult(NamedTuple):
    """The result of bootstrapping one namespace or table: ``state`` is created, existed or failed."""

    environment: str
    kind: str
    name: str
    state: str
    error: str | None = None


class BootstrapError(Exception):
    """Raised when an environment could not be bootstrapped."""


def bootstrap(
    warehouse: Warehouse, names: Iterable[str] = ENVIRONMENTS
) -> list[BootstrapResult]:
    """Bootstrap each named environment. A failure is reported and does not stop the others."""
    results = [
        result
        for name in names
        for result in bootstrap_environment(warehouse.environment(name))
    ]
    catalog_namespaces = {row.namespace for row in warehouse.namespaces().collect()}
    return [
        (
            result._replace(
                state="failed", error=result.error or "The catalog does not list it"
            )
            if result.kind == "namespace" and result.name not in catalog_namespaces
            else result
        )
        for result in results
    ]


def bootstrap_environment(environment: Environment) -> list[BootstrapResult]:
    """Create an environment's namespace and its three typed, empty layer tables if they are missing.

    If the namespace fails, e.g. because it exists under another storage root, its tables are skipped.
    """

    def try_create(kind: str, name: str, create: Callable[[], bool]) -> BootstrapResult:
        try:
            state = "created" if create() else "existed"
        except Exception as error:
            log.error("Could not create %s %s: %s", kind, name, error)
            return BootstrapResult(environment.name, kind, name, "failed", str(error))
        log.info("%s %s %s", kind, name, state)
        return BootstrapResult(environment.name, kind, name, state)

    results = [
        try_create("namespace", environment.namespace, environment.create_namespace)
    ]
    for table in environment.layers:
        if results[0].state == "failed":
            results.append(results[0]._replace(kind="table", name=table.full_name))
        else:
            results.append(try_create("table", table.full_name, table.create))
    return results


def build_bootstrap_report(
    spark: SparkSession, results: Iterable[BootstrapResult]
) -> DataFrame:
    """Return one row per result, with the ``row_count`` of each table that did not fail."""

    def build_report_row(result: BootstrapResult) -> DataFrame:
        if result.kind == "table" and result.state != "failed":
            count_df = spark.table(result.name).agg(count("*").alias("row_count"))
        else:
            count_df = spark.sql("SELECT CAST(NULL AS BIGINT) AS row_count")
        return count_df.select(
            lit(result.environment).alias("environment"),
            lit(result.name.partition(".")[2] or result.kind).alias("object_name"),
            lit(result.state).alias("outcome"),
            lit(result.error).cast("string").alias("message"),
            "row_count",
        )

    return reduce(DataFrame.union, map(build_report_row, results))


def raise_on_failure(results: Iterable[BootstrapResult]) -> None:
    """Raise ``BootstrapError`` if any namespace or table could not be created."""
    failures = [
        f"{result.name}: {result.error}"
        for result in results
        if result.state == "failed"
    ]
    if failures:
        raise BootstrapError("; ".join(failures))


def build_catalog_inventory(
    warehouse: Warehouse, names: Iterable[str] = ENVIRONMENTS
) -> DataFrame:
    """Return one row per column in each layer table's catalog schema, with the table's row count."""

    def describe_table(
        environment_name: str, table_name: str, df: DataFrame
    ) -> DataFrame:
        column_names, column_types = zip(*df.dtypes, strict=True)
        columns = arrays_zip(
            sequence(lit(1), lit(len(column_names))).alias("column_position"),
            lit(list(column_names)).alias("column_name"),
            lit(list(column_types)).alias("column_type"),
        )
        return df.agg(count("*").alias("row_count")).select(
            lit(environment_name).alias("environment"),
            lit(table_name).alias("table_name"),
            inline(columns),
            "row_count",
        )

    descriptions = [
        describe_table(environment.name, table.name, table.read())
        for environment in map(warehouse.environment, names)
        for table in environment.layers
    ]
    return reduce(DataFrame.unionByName, descriptions)
