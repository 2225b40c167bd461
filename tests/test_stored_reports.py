"""Tests for reports and models that read an environment's stored layers."""

from datetime import timedelta

import pytest

from orderstrata.plans import layers, scoring
from orderstrata.plans.reports import REPORTS
from orderstrata.queries import discover_queries, read_reference_sql
from orderstrata.queries.snapshot import (
    EXTRACT_TIME,
    Snapshot,
    create_temporary_environment,
)
from tests.comparison import assert_matches_sql, assert_same_rows

QUERIES = discover_queries()

# The named queries for these reports use a stale gold table and a holdout month, respectively.
REPORTS_WITH_DIFFERENT_INPUT = {"layer_reconciliation", "daily_order_forecast"}


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def stored(spark, data_dir):
    environment = create_temporary_environment(spark)
    layers.overwrite_all_layers(
        environment, Snapshot(spark, data_dir).extract, EXTRACT_TIME
    )
    return environment


@pytest.mark.parametrize("name", sorted(REPORTS.keys() - REPORTS_WITH_DIFFERENT_INPUT))
def test_report_matches_query_with_same_name(spark, stored, data_dir, name):
    report_df = REPORTS[name](stored, EXTRACT_TIME)
    if name == "quality_report":
        report_df = report_df.drop("violations")
    if sql := read_reference_sql(QUERIES[name]):
        assert_matches_sql(report_df, sql, data_dir)
    else:
        assert_same_rows(report_df, QUERIES[name](spark, data_dir))


def test_fresh_layers_reconcile(stored):
    results_df = (
        REPORTS["layer_reconciliation"](stored, EXTRACT_TIME)
        .select("result")
        .distinct()
    )
    assert_same_rows(results_df, [("PASS",)])


def test_daily_forecast_covers_four_weeks_from_run_date(stored):
    forecast = REPORTS["daily_order_forecast"](stored, EXTRACT_TIME).collect()
    expected = {EXTRACT_TIME.date() + timedelta(days=offset) for offset in range(28)}
    assert {row.forecast_date for row in forecast} == expected


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("segments", "segment"),
        ("cancellation", "cancel_probability"),
        ("repeat_purchase", "repeat_probability"),
        ("customer_value", "predicted_value"),
        ("anomalies", "anomaly_score"),
    ],
)
def test_model_scores_only_after_training(stored, name, column):
    with pytest.raises(scoring.NotTrainedError):
        scoring.score(stored, name, EXTRACT_TIME)
    scoring.train(stored, name, EXTRACT_TIME)
    scores = [
        row[column] for row in scoring.score(stored, name, EXTRACT_TIME).collect()
    ]
    assert len(set(scores)) > 1 and min(scores) >= 0


def test_failed_training_keeps_previous_model_active(spark, dev, monkeypatch):
    def train(silver, as_of, model_dir):
        spark.range(as_of.day).write.parquet(model_dir)
        if as_of.day == 3:
            raise ConnectionError

    model = scoring.Model(
        train, lambda silver, as_of, model_dir: spark.read.parquet(model_dir)
    )
    monkeypatch.setitem(scoring.MODELS, "days", model)
    for day in (1, 2):
        scoring.train(dev, "days", EXTRACT_TIME.replace(day=day))
    with pytest.raises(ConnectionError):
        scoring.train(dev, "days", EXTRACT_TIME.replace(day=3))
    assert scoring.score(dev, "days", EXTRACT_TIME).count() == 2
