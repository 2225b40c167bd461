"""Tests for file ingestion and CSV exports. All data, including corrupt records, is synthetic."""

import csv
import gzip
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from orderstrata import schemas
from orderstrata.operators.parsing import CSV_HEADER
from orderstrata.plans import all_sources, export, ingest
from orderstrata.queries.files import all_sources_refresh
from orderstrata.sources import csv_files, landing
from orderstrata.sources.environments import Warehouse
from tests.builders import (
    EDGE_CASE_STATUSES,
    RUN_TIME,
    make_archived_lines,
    at,
    make_dataframe,
    order,
    write_snapshot,
)
from tests.comparison import assert_same_rows
from tests.costs import count_rows_read


def generate_edge_case_texts(count):
    fragments = [
        *"a \",\\\t\r\n#%'\0é\ufeff \U0001f4e6",
        "\r\n",
        '""',
        "%0A",
        "%25",
        "NULL",
    ]
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randint(0, 5))) for _ in range(count)]


def test_csv_ingest_loads_valid_rows_and_quarantines_invalid_rows(dev, tmp_path):
    (tmp_path / "a 1+1.csv").write_bytes(
        f"{CSV_HEADER}\r\n1,2,,5,x,,\r\n\r\n2,guest,,,,,".encode()
    )
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b'3,2,,5,x,,\n4,"cut\n'))
    for _ in range(2):
        assert ingest.ingest_csv(dev, str(tmp_path)).count() == 4
    assert_same_rows(dev.bronze.read().select("order_id"), [(1,), (3,)])
    assert_same_rows(
        ingest.quarantine_table(dev).read().drop("line_id"),
        [
            ("a 1+1.csv", "2,guest,,,,,", "customer_id"),
            ("b.csv.gz", '4,"cut', "malformed"),
        ],
    )


def test_json_ingest_loads_valid_rows_and_quarantines_invalid_rows(dev, tmp_path):
    (tmp_path / "a.jsonl").write_text('{"order_id":1}\n\n{"amount":true}\n')
    ingest.ingest_json(dev, str(tmp_path))
    assert_same_rows(dev.bronze.read().select("order_id"), [(1,)])
    rejected_df = ingest.quarantine_table(dev).read().drop("line_id")
    assert_same_rows(rejected_df, [("a.jsonl", '{"amount":true}', "amount")])


def test_restored_lines_round_trip(spark, tmp_path):
    rows = make_archived_lines(generate_edge_case_texts(3000), files=3)
    for row, name in zip(rows, ["", "007", "a/file=b", "*"], strict=False):
        row["file_name"] = name
    archive_df = make_dataframe(spark, rows, schemas.LINES)
    landing.restore_lines(archive_df, str(tmp_path))
    assert_same_rows(
        landing.read_lines(spark.read, str(tmp_path), True),
        archive_df.drop("landed_at"),
    )


def test_export_round_trips(spark, tmp_path):
    statuses = [
        None,
        *EDGE_CASE_STATUSES,
        *generate_edge_case_texts(5000),
        "long " * 500_000,
    ]
    days = ["2025-06-15", "1969-12-31", "0001-01-01", None]
    microsecond_timestamp = at("2025-01-01 00:00:00.000001")
    rows = [
        order(i, None, days[i % 4], "0.10", status, updated_at=microsecond_timestamp)
        for i, status in enumerate(statuses)
    ]
    orders_df = make_dataframe(spark, [*rows, dict.fromkeys(schemas.ORDER_COLUMNS)])
    export_dir = export.export_orders(orders_df, str(tmp_path)).orders_folder
    exported_df = csv_files.read_by_month(spark, export_dir)[orders_df.columns]
    assert (
        exported_df.sort("order_id")
        .toArrow()
        .equals(orders_df.sort("order_id").toArrow())
    )
    assert len(list(Path(export_dir).glob("order_year=*/order_month=*"))) == 4


def test_exported_files_are_standard_csv(spark, tmp_path):
    statuses = [*EDGE_CASE_STATUSES, *generate_edge_case_texts(1000)]
    orders_df = make_dataframe(spark, [order(1, status=status) for status in statuses])
    exported_statuses = []
    for path in Path(
        export.export_orders(orders_df, str(tmp_path)).orders_folder
    ).rglob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            exported_statuses += [
                record["status"] for record in csv.DictReader(file, strict=True)
            ]
    assert sorted(exported_statuses) == sorted(statuses)


def test_export_supersedes_previous_unless_validation_fails(
    spark, tmp_path, monkeypatch
):
    def read_current_order_ids():
        export_dir = export.get_current_export(spark, str(tmp_path)).orders_folder
        return [
            row.order_id for row in csv_files.read_by_month(spark, export_dir).collect()
        ]

    export.export_orders(
        make_dataframe(spark, [order(1, day="2024-01-01")]), str(tmp_path)
    )
    export.export_orders(make_dataframe(spark, [order(2)]), str(tmp_path))
    assert read_current_order_ids() == [2]
    (superseded_dir,) = export.list_superseded_exports(spark, str(tmp_path))
    assert (
        csv_files.read_by_month(spark, f"{superseded_dir}/orders").first().order_id == 1
    )

    original_write = csv_files.write_by_month
    monkeypatch.setattr(
        csv_files,
        "write_by_month",
        lambda df, path: original_write(df.withColumn("customer_id", lit(0)), path),
    )
    with pytest.raises(export.ExportMismatchError):
        export.export_orders(make_dataframe(spark, [order(3)]), str(tmp_path))
    assert read_current_order_ids() == [2]


def test_quarantine_records_line_numbers_and_skipped_files(
    dev, tmp_path, with_settings
):
    with_settings({"spark.sql.files.maxPartitionBytes": "1000"})
    lines = [
        "broken" if line_no in (1, 250, 400) else "1,2,,5,x,,"
        for line_no in range(1, 401)
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    (tmp_path / "late").mkdir()
    for name in ("_b.csv", "late/.c.csv", "_SUCCESS"):
        (tmp_path / name).write_text("7,,,,,,")
    ingest.ingest_csv(dev, str(tmp_path))
    assert_same_rows(
        ingest.quarantine_table(dev).read().drop("raw_line"),
        [
            *((line_no, "a.csv", "malformed") for line_no in (1, 250, 400)),
            *((None, name, "skipped_file") for name in ("_b.csv", "late/.c.csv")),
        ],
    )


def build_archive_rows(files):
    """Build line archive rows from (file name, landing hour, lines) tuples."""
    lines = [
        (name, hour, line) for name, hour, file_lines in files for line in file_lines
    ]
    return [
        {
            "line_id": n,
            "file_name": name,
            "landed_at": at(f"2025-06-30 {hour}"),
            "raw_line": line,
        }
        for n, (name, hour, line) in enumerate(lines)
    ]


def test_duplicate_files_require_same_lines_in_same_order(spark):
    files = [
        ("a", 12, "xy"),
        ("c", 11, "xy"),
        ("b", 11, "xy"),
        ("d", 10, "yx"),
        ("e", 10, "xyy"),
    ]
    archive_df = make_dataframe(spark, build_archive_rows(files), schemas.LINES)
    assert_same_rows(
        all_sources.find_duplicate_files(archive_df, archive_df),
        [
            *((name, "skipped", "b") for name in "ac"),
            *((name, "loaded", None) for name in "bde"),
        ],
    )


def test_duplicate_detection_skips_sorting_unique_files(spark, tmp_path):
    rows = build_archive_rows(
        [(name, 10, [f"{name}{n}" for n in range(200)]) for name in "abc"]
    )
    archive_df = spark.read.parquet(
        f"{write_snapshot(tmp_path, order_csv_lines=rows)}/order_csv_lines.parquet"
    )

    def assert_no_duplicates():
        result_df = all_sources.find_duplicate_files(archive_df, archive_df)
        assert_same_rows(result_df, [(name, "loaded", None) for name in "abc"])

    assert count_rows_read(spark, tmp_path / "log", assert_no_duplicates) < 4 * len(
        rows
    )


def test_edge_case_files_are_deduplicated_per_source(spark):
    source1_rows = build_archive_rows(
        [("a", 10, ["", None]), ("b", 11, ["", None]), ("c", 12, [None, ""])]
    )
    source2_rows = build_archive_rows([("b", 11, ["", None]), (None, 10, "x")])
    source2_rows += 2 * build_archive_rows(
        [("c", 10, "yz"), ("d", 11, "yz"), ("e", 12, "vw")]
    )
    archive_df = make_dataframe(spark, source1_rows, schemas.LINES).withColumn(
        "source", lit(1)
    )
    archive_df = archive_df.union(
        make_dataframe(spark, source2_rows, schemas.LINES).withColumn("source", lit(2))
    )
    loaded_files = [(1, "a"), (1, "c"), (2, "b"), (2, None), (2, "c"), (2, "e")]
    assert_same_rows(
        all_sources.find_duplicate_files(archive_df, archive_df, "source"),
        [(1, "b", "skipped", "a"), (2, "d", "skipped", "c")]
        + [(*file, "loaded", None) for file in loaded_files],
    )


def test_refresh_succeeds_without_landing_files(spark):
    dev = all_sources.SourcedEnvironment.like(Warehouse.temporary(spark).environment())
    all_sources.refresh(
        dev, {"extract": make_dataframe(spark, [order(1)])}, {}, {}, RUN_TIME
    )
    assert (dev.bronze.read().count(), dev.file_report.read().count()) == (1, 0)


def test_refresh_tracks_source_lineage_of_sales(spark, tmp_path):
    csv_lines = [CSV_HEADER, "1,1,2025-06-01,5,x,,", "2,1,,0,x,,", "broken"]
    json_line = '{"order_date":"2025-05-31","amount":7,"status":"x"}'
    data_dir = write_snapshot(
        tmp_path,
        orders_raw=[order(1), order(1), order(2, status=None)],
        order_feed=[order(3) | {"amount": amount} for amount in (19.996, 1e12)],
        order_csv_lines=build_archive_rows(
            [("a", 10, csv_lines), ("again", 11, csv_lines)]
        ),
        order_json_lines=build_archive_rows([("a", 10, [json_line, json_line])]),
    )
    assert_same_rows(
        all_sources_refresh(spark, data_dir),
        [
            ("orders_raw", 2025, 6, 3, 2, 200, 225),
            ("order_feed", 2025, 6, 1, 1, 20, 225),
            ("order_csv_lines", 2025, 6, 1, 1, 5, 225),
            ("order_csv_lines", None, None, 1, 0, 0, 0),
            ("order_json_lines", 2025, 5, 2, 2, 14, 14),
        ],
    )
