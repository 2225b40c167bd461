"""End-to-end tests for the CLI commands, from bootstrap to export."""

from uuid import uuid4

import pytest

from orderstrata import cli
from orderstrata.plans import export
from tests.builders import make_change, order, write_snapshot


@pytest.fixture
def prefix():
    return f"cli_{uuid4().hex}"


@pytest.fixture
def run(spark, tmp_path, prefix, capsys, forget):
    """Yield a CLI runner that simulates a new process on the same warehouse and returns stdout."""

    def run_command(*args):
        for namespace in spark.catalog.listDatabases(f"{prefix}_*"):
            forget(namespace.name)
        warehouse_args = ["--root", tmp_path / "lake", "--prefix", prefix, "--by-month"]
        cli.main([str(arg) for arg in (*args, *warehouse_args)])
        return capsys.readouterr().out

    yield run_command
    spark.catalog.setCurrentDatabase("default")


def test_bootstrap_reports_each_created_object(spark, run, prefix):
    assert run("bootstrap", "test", "prod").count("created") == 8
    namespaces = {
        namespace.name for namespace in spark.catalog.listDatabases(f"{prefix}_*")
    }
    assert namespaces == {f"{prefix}_test", f"{prefix}_prod"}


def test_generated_orders_pass_all_quality_checks(spark, run, prefix):
    assert run("refresh", "--generate", "--environment", "test").count("PASS") == 3
    assert spark.table(f"{prefix}_test.orders_curated").count() == 1000
    assert "succeeded" in run("runs", "--environment", "test")


def test_refresh_merge_backfill_and_export(spark, run, tmp_path):
    data_dir = write_snapshot(
        tmp_path / "tables",
        orders_raw=[order(1, day="2025-05-01"), order(2, day="2025-06-01")],
        orders_raw_prior=[order(1, day="2025-05-01", amount="11.11")],
        order_changes=[make_change(1, "update", 2, "2025-07-02", amount="22.22")],
    )
    run(
        "refresh",
        "--extract",
        f"{data_dir}/orders_raw.parquet",
        "--as-of",
        "2025-07-01T02:00",
    )
    assert "Aggregated: 22.22" in run("merge", f"{data_dir}/order_changes.parquet")
    assert "Aggregated: 122.22" in run(
        "merge", f"{data_dir}/order_changes.parquet", "--check", "all"
    )
    prior_path = f"{data_dir}/orders_raw_prior.parquet"
    assert "Aggregated: 33.33" in run("backfill", prior_path, "2025-05", "2025-05")
    assert "33.33" in run("sql", "SELECT sum(amount) FROM IDENTIFIER(:bronze)")
    assert "33.33" in run("sql", "SELECT sum(total_amount) FROM orders_agg")
    assert "33.33" in run("customers")
    assert "33.33" in run("report", "customer_value_ranking")
    run("export", tmp_path / "out")
    assert (
        export.get_current_export(spark, str(tmp_path / "out")).control_totals.count()
        == 2
    )


def test_unused_lists_directories_without_deleting_them(spark, run, tmp_path):
    for _ in range(2):
        run("refresh", "--generate", 3)
    run("unused", "--output", tmp_path / "unused")
    unused_dirs = dict(spark.read.parquet(str(tmp_path / "unused")).collect())
    assert unused_dirs.keys() == {
        "orders_raw",
        "orders_curated",
        "orders_agg",
        "refresh_report",
    }
    assert spark.read.parquet(unused_dirs["orders_raw"]).count() == 3


def test_score_uses_model_saved_by_train(run):
    run("refresh", "--generate")
    assert "model_segments" in run("train", "segments")
    assert "segment|" in run("score", "segments")


def test_load_and_stream_ingest_landing_directory(run, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.csv").write_text("1,1,2025-06-01,12.34,pending,,\n")
    assert "Aggregated: 12.34" in run("load", "csv", tmp_path / "landing")
    assert "12.34" in run("stream", "csv-ingest", tmp_path / "landing")


def test_query_writes_result_to_output_path(spark, data_root, tmp_path):
    cli.main(
        [
            "query",
            "row_count",
            str(data_root / "sf0.001"),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).first().row_count > 0


def test_query_does_not_leak_namespaces(spark, data_root):
    namespaces_before = {namespace.name for namespace in spark.catalog.listDatabases()}
    cli.main(["query", "table_scan", str(data_root / "sf0.001")])
    assert {
        namespace.name for namespace in spark.catalog.listDatabases()
    } <= namespaces_before
