"""Queries for the nightly full refresh, the layers it writes and the environments it runs in."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderstrata.operators import curation
from orderstrata.plans import bootstrap, drills, layers, nightly
from orderstrata.queries.snapshot import (
    EXTRACT_TIME,
    PRIOR_EXTRACT_TIME,
    Snapshot,
    create_temporary_environment,
)
from orderstrata.sources.environments import ENVIRONMENTS, Warehouse
from orderstrata.sources.folders import create_scratch_folder

STATUS_BY_LAYER_SQL = """
    WITH bronze AS (
        SELECT status, count(*) AS row_count, sum(amount) AS amount
        FROM IDENTIFIER(:bronze) GROUP BY status
    ), silver AS (
        SELECT status, count(*) AS row_count, sum(amount) AS amount
        FROM IDENTIFIER(:silver) GROUP BY status
    ), gold AS (
        SELECT status, count(*) AS row_count, CAST(sum(total_amount) AS DECIMAL(20, 2)) AS amount
        FROM IDENTIFIER(:gold) GROUP BY status
    )
    SELECT status,
           bronze.row_count AS bronze_rows,
           coalesce(silver.row_count, 0) AS silver_rows,
           coalesce(gold.row_count, 0) AS gold_rows,
           bronze.amount AS bronze_amount,
           silver.amount AS silver_amount,
           gold.amount AS gold_amount
    FROM bronze LEFT JOIN silver USING (status) LEFT JOIN gold USING (status)
"""


def nightly_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full nightly job in dev and report on each layer and quality check."""
    dev = Warehouse.temporary(spark).environment("dev")
    report_df = nightly.full_refresh(
        dev, Snapshot(spark, data_dir).extract, EXTRACT_TIME
    )
    return report_df.drop("details")


def bootstrap_environments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap all environments, load dev, bootstrap again, and list every table's columns."""
    warehouse = Warehouse.temporary(spark)
    bootstrap.raise_on_failure(bootstrap.bootstrap(warehouse))
    layers.load_bronze(warehouse.environment("dev"), Snapshot(spark, data_dir).extract)
    bootstrap.raise_on_failure(bootstrap.bootstrap(warehouse))
    return bootstrap.build_catalog_inventory(warehouse)


def environment_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh prod, dev and a mistyped name (routed to dev); return layer totals by environment."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    bootstrap.raise_on_failure(bootstrap.bootstrap(warehouse))
    nightly.full_refresh(
        warehouse.environment("prod"), snapshot.prior_extract, PRIOR_EXTRACT_TIME
    )
    nightly.full_refresh(
        warehouse.environment("dev"), snapshot.prior_extract, PRIOR_EXTRACT_TIME
    )
    nightly.full_refresh(warehouse.environment("PROD"), snapshot.extract, EXTRACT_TIME)
    totals_dfs = (
        layers.compute_layer_totals(environment).select(
            lit(environment.name).alias("environment"), "*"
        )
        for environment in map(warehouse.environment, ENVIRONMENTS)
    )
    return reduce(DataFrame.unionByName, totals_dfs)


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the gold table after a simulated failure mid-write and again after the restart."""
    snapshot = Snapshot(spark, data_dir)
    dev = Warehouse.temporary(spark).environment()
    nightly.full_refresh(dev, snapshot.prior_extract, PRIOR_EXTRACT_TIME)
    return drills.simulate_restart(dev, snapshot.extract, EXTRACT_TIME)


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, which has floating-point amounts, into the typed bronze table."""
    dev = create_temporary_environment(spark)
    layers.load_feed(dev, Snapshot(spark, data_dir).feed)
    return dev.bronze.read()


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver: bronze orders with a positive amount and a status, enriched and flagged."""
    dev = create_temporary_environment(spark)
    dev.bronze.replace(Snapshot(spark, data_dir).extract)
    layers.build_silver(dev, EXTRACT_TIME)
    return dev.silver.read()


def gold_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold: the count, total and average amount of silver orders by month and status."""
    dev = create_temporary_environment(spark)
    dev.silver.replace(Snapshot(spark, data_dir).silver)
    layers.build_gold(dev, EXTRACT_TIME)
    return dev.gold.read()


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all three layers and return their row counts."""
    dev = create_temporary_environment(spark)
    layers.overwrite_all_layers(dev, Snapshot(spark, data_dir).extract, EXTRACT_TIME)
    return layers.compute_layer_totals(dev).select("table_name", "row_count")


def sql_over_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts and amounts by status across bronze, silver and gold using SQL."""
    dev = create_temporary_environment(spark)
    layers.overwrite_all_layers(dev, Snapshot(spark, data_dir).extract, EXTRACT_TIME)
    return layers.run_sql(dev, STATUS_BY_LAYER_SQL)


def sample_customers_for_dev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load dev's bronze table with all rows for a deterministic 10% sample of customers."""
    dev = create_temporary_environment(spark)
    sample_df = curation.sample_customers(
        Snapshot(spark, data_dir).extract, fraction=0.1, seed=42
    )
    layers.load_bronze(dev, sample_df)
    return dev.bronze.read()


def bootstrap_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bootstrap outcomes when dev has no gold table and test has a mismatched location."""
    warehouse = Warehouse.temporary(spark)
    dev = warehouse.environment("dev")
    dev.create_namespace()
    dev.silver.create()
    dev.bronze.replace(Snapshot(spark, data_dir).extract)
    replace(warehouse, root=create_scratch_folder(spark)).environment(
        "test"
    ).create_namespace()
    return bootstrap.build_bootstrap_report(spark, bootstrap.bootstrap(warehouse))


def refresh_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh prod and dev, rerun prod with a failing gold write, and return the run logs."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    prod = warehouse.environment("prod")
    dev = warehouse.environment("dev")
    nightly.full_refresh(prod, snapshot.prior_extract, PRIOR_EXTRACT_TIME)
    nightly.full_refresh(dev, snapshot.extract, EXTRACT_TIME)
    drills.simulate_failure(prod, snapshot.extract, EXTRACT_TIME)
    return nightly.read_run_log(prod).union(nightly.read_run_log(dev))
