"""Tests for model accuracy on holdout data, data leakage, and agreement with exact solutions."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from orderstrata import schemas
from orderstrata.models import anomalies, daily_orders, outcomes, segments
from orderstrata.operators import curation
from orderstrata.queries import estimates
from orderstrata.queries.snapshot import Snapshot
from tests.builders import (
    RUN_TIME,
    AdversarialDataGenerator,
    at,
    make_change,
    make_dataframe,
    order,
    write_snapshot,
)
from tests.comparison import assert_same_rows


@pytest.fixture(
    scope="module",
    params=["sf0.01", "sf0.1", "one large account", "one repeated row", "x50", "x0.02"],
)
def data_dir(request, data_root, tmp_path_factory):
    if request.param.startswith("sf"):
        return str(data_root / request.param)
    if request.param.startswith("x"):
        rows = pq.read_table(data_root / "sf0.01" / "orders_raw.parquet").to_pylist()
        for row in rows:
            row["amount"] = row["amount"] and round(
                row["amount"] * Decimal(request.param[1:]), 2
            )
        return write_snapshot(
            tmp_path_factory.mktemp("other_currency"), orders_raw=rows
        )
    rows = pq.read_table(data_root / "sf0.1" / "orders_raw.parquet").to_pylist()
    if request.param == "one repeated row":
        rows += [order(1, day="2025-03-20", amount="400")] * (len(rows) // 2)
    else:
        rows[::3] = [row | {"customer_id": 1} for row in rows[::3]]
    return write_snapshot(tmp_path_factory.mktemp("skewed"), orders_raw=rows)


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos = labels.sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (~labels).sum()
    )


def test_cancellation_risk_outperforms_amount_baseline(spark, data_dir):
    scored = estimates.cancellation_risk(spark, data_dir).toPandas()
    assert scored.cancel_probability.between(0, 1).all()
    closed = scored[scored.status.isin(["completed", "cancelled"])]
    is_cancelled = closed.status == "cancelled"
    baseline_auc = area_under_roc(closed.amount.astype(float), is_cancelled)
    assert (
        area_under_roc(closed.cancel_probability, is_cancelled) >= baseline_auc + 0.02
    )
    assert closed.cancel_probability.mean() == pytest.approx(
        is_cancelled.mean(), abs=0.05
    )


def test_repeat_purchase_probabilities_rank_well_and_are_calibrated(spark, data_dir):
    scored = estimates.repeat_purchase_odds(spark, data_dir).toPandas()
    probabilities = scored.repeat_probability
    labels = scored.ordered_again
    assert probabilities.between(0, 1).all()
    assert area_under_roc(probabilities, labels) >= area_under_roc(
        scored.last_order_date, labels
    )
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.08)
    assert ((probabilities - labels) ** 2).mean() < labels.var(ddof=0)


def test_value_forecast_outperforms_previous_quarter_baseline(spark, data_dir):
    forecast = (
        estimates.customer_value_forecast(spark, data_dir).toPandas().astype(float)
    )
    predicted = forecast.predicted_value
    actual = forecast.actual_value
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    assert (predicted - actual).abs().mean() < (
        forecast.previous_value - actual
    ).abs().mean()
    assert 0.6 <= predicted.sum() / actual.sum() <= 1.5


def test_daily_forecast_outperforms_recent_mean_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    forecast = estimates.daily_order_forecast(spark, data_dir).toPandas()
    orders = pd.read_parquet(f"{data_dir}/orders_raw.parquet").dropna(subset="amount")
    orders = orders[orders.amount > 0]
    counts = orders.groupby(["status", orders.created_at.dt.date]).size()
    assert len(forecast) == 112
    keys = zip(forecast.status, forecast.forecast_date, strict=True)
    assert list(forecast.actual_rows) == [counts.get(key, 0) for key in keys]
    recent_mean = (
        counts.loc[:, date(2025, 5, 4) : date(2025, 5, 31)].groupby("status").sum() / 28
    )
    baseline_error = (
        (forecast.status.map(recent_mean) - forecast.actual_rows).abs().sum()
    )
    assert (
        forecast.predicted_rows - forecast.actual_rows
    ).abs().sum() <= 0.8 * baseline_error


def test_daily_forecast_ignores_single_day_spike(spark):
    start = date(2025, 6, 1)
    dates = [start - timedelta(days=days_ago) for days_ago in range(1, 71)]
    rows = [
        order(1, day=str(day))
        for day in dates
        for _ in range(2 if day.weekday() > 4 else 5)
    ]
    sales = make_dataframe(
        spark, rows + [order(1, day="2025-05-20", status="pending")] * 900
    )
    for row in daily_orders.forecast(sales, daily_orders.train(sales, start)).collect():
        typical_count = 2 if row.forecast_date.weekday() > 4 else 5
        assert row.predicted_rows == pytest.approx(
            typical_count * (row.status == "completed")
        )


def test_daily_model_includes_but_downweights_old_orders(spark):
    start = date(2025, 6, 1)
    age_in_weeks = {"completed": 0, "cancelled": 156}
    rows = [
        order(1, day=str(start - timedelta(weeks=age, days=days_ago)), status=status)
        for status, age in age_in_weeks.items()
        for days_ago in range(1, 8)
    ]
    _, _, completed, cancelled = daily_orders.train(
        make_dataframe(spark, rows), start
    ).status_shares
    assert (completed, cancelled) == pytest.approx((10 / 11, 1 / 11), abs=0.005)


def close_everything(row):
    if (
        row["created_at"]
        and row["created_at"] >= at("2025-04-01")
        and row["status"] is not None
    ):
        return [row | {"status": "cancelled", "updated_at": None}]
    return [row]


def triple_by_date(row):
    return [row] * (
        3 if row["order_date"] and row["order_date"] >= date(2025, 4, 1) else 1
    )


def triple_by_creation(row):
    return [row] * (
        3 if row["created_at"] and row["created_at"] >= at("2025-06-01") else 1
    )


@pytest.mark.parametrize(
    ("query", "alter", "columns"),
    [
        (
            estimates.cancellation_risk,
            close_everything,
            ["order_id", "cancel_probability"],
        ),
        (
            estimates.repeat_purchase_odds,
            triple_by_date,
            ["customer_id", "repeat_probability"],
        ),
        (
            estimates.customer_value_forecast,
            triple_by_date,
            ["customer_id", "predicted_value"],
        ),
        (
            estimates.daily_order_forecast,
            triple_by_creation,
            ["forecast_date", "predicted_rows"],
        ),
    ],
)
def test_holdout_rows_do_not_leak_into_predictions(
    spark, data_root, tmp_path, query, alter, columns
):
    rows = pq.read_table(data_root / "sf0.001" / "orders_raw.parquet").to_pylist()
    altered_dir = write_snapshot(
        tmp_path, orders_raw=[new for row in rows for new in alter(row)]
    )
    assert_same_rows(
        query(spark, altered_dir).select(columns),
        query(spark, str(data_root / "sf0.001")).select(columns),
    )


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def best_kmeans_cost(points, restarts=25):
    rng, costs = np.random.default_rng(0), []
    for _ in range(restarts):
        centroids = rng.choice(points, 5, replace=False)
        for _ in range(30):
            labels = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == k].mean(axis=0) for k in np.unique(labels)]
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_converge_with_near_optimal_kmeans_cost(spark, data_root, scale):
    result = estimates.customer_segments(spark, str(data_root / scale)).toPandas()
    log_rfm = np.log(
        np.column_stack(
            [result.recency_days + 1, result.row_count, result.avg_order_value]
        )
    )
    points = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    assert set(result.segment) == set(range(5))
    distances = squared_distances(
        points, np.array([points[result.segment == k].mean(0) for k in range(5)])
    )
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.98
    assert distances[result.index, result.segment].sum() <= 1.15 * best_kmeans_cost(
        points
    )


def test_segmentation_separates_five_profiles_and_assigns_new_customers(
    spark, tmp_path
):
    amounts = ["10"] * 3000 + ["20", "40", "80", "900"]
    rows = [order(index, index, amount=amount) for index, amount in enumerate(amounts)]
    customers = segments.build_customer_profiles(make_dataframe(spark, rows), RUN_TIME)
    segments.train(customers, str(tmp_path / "model"))
    scored = segments.score(customers, str(tmp_path / "model")).select(
        "avg_order_value", "segment"
    )
    segment_by_amount = dict(scored.distinct().collect())
    assert sorted(segment_by_amount.values()) == list(range(5))
    new_customer = segments.build_customer_profiles(
        make_dataframe(spark, [order(1, -1, amount="850")]), RUN_TIME
    )
    assert (
        segments.score(new_customer, str(tmp_path / "model")).first().segment
        == segment_by_amount[900]
    )


def test_injected_anomalies_score_high_with_expected_reason(spark, data_root, tmp_path):
    def make_order(order_id, day="2025-03-12", amount="200", lag=timedelta(hours=9)):
        created = at("2025-03-12 11:00")
        return order(
            order_id,
            -order_id,
            day,
            amount,
            created_at=created,
            updated_at=created + lag,
        )

    reasons = {1: "amount", 2: "update_lag", 3: "order_date", 4: "amount_for_customer"}
    rows = [
        make_order(1, amount="7000000"),
        make_order(2, lag=timedelta(days=-90)),
        make_order(3, day="2023-01-04"),
        make_order(4, amount="990"),
        *(
            order(10 + offset, -4, f"2025-02-{offset + 1:02d}", "12")
            for offset in range(9)
        ),
        make_order(5),
    ]
    baseline_df = curation.sales(Snapshot(spark, str(data_root / "sf0.01")).extract)
    features_df = anomalies.with_feature_bins(
        baseline_df.unionByName(make_dataframe(spark, rows))
    )
    anomalies.train(features_df, str(tmp_path / "model"))
    scored = anomalies.score(features_df, str(tmp_path / "model")).toPandas()
    assert (
        len(scored) == baseline_df.count() + len(rows)
        and np.isfinite(scored.anomaly_score).all()
    )
    scored = scored.assign(place=scored.anomaly_score.rank(pct=True)).set_index(
        "order_id"
    )
    assert scored.main_reason[list(reasons)].to_dict() == reasons
    assert (scored.place[list(reasons)] > 0.97).all() and scored.place[5] < 0.5


def compute_absorption_probabilities(changes):
    """Compute reference outcome probabilities by iterating the Markov chain to convergence."""
    sequences = defaultdict(list)
    deduplicated = {row["change_id"]: row for row in changes}.values()
    for row in sorted(
        deduplicated, key=lambda row: (row["updated_at"], row["change_id"])
    ):
        if row["op"] != "delete" and row["status"] is not None:
            sequences[row["order_id"]].append(row["status"])
    transitions = defaultdict(Counter)
    for sequence in sequences.values():
        for source, target in pairwise(
            [*(status for status, _ in groupby(sequence)), None]
        ):
            if source in ("completed", "cancelled"):
                break
            transitions[source][target] += 1
    absorbing_states = dict(
        zip(("completed", "cancelled", None), np.eye(3), strict=True)
    )
    probs = dict.fromkeys(transitions, np.zeros(3)) | absorbing_states
    while any(probs[status].sum() < 1 - 1e-13 for status in transitions):
        for status, targets in transitions.items():
            probs[status] = (
                sum(probs[dst] * count for dst, count in targets.items())
                / targets.total()
            )
    return [
        (status, transitions[status].total(), *map(float, probs[status]))
        for status in transitions
    ]


def test_outcome_probabilities_match_reference(spark, data_root):
    data_dir = data_root / "sf0.1"
    expected = compute_absorption_probabilities(
        pq.read_table(data_dir / "order_changes.parquet").to_pylist()
    )
    assert_same_rows(
        outcomes.outcome_probabilities(Snapshot(spark, str(data_dir)).changes), expected
    )


@pytest.mark.parametrize("block_size", [3, 500])
def test_outcome_probabilities_are_independent_of_block_size(spark, block_size):
    changes = AdversarialDataGenerator(seed=2).changes(1500)
    changes.append(make_change(-1, "insert", -999, "2025-07-01", status="stalled"))
    result = outcomes.outcome_probabilities(
        make_dataframe(spark, changes, schemas.CHANGES), block_size
    )
    assert_same_rows(result, compute_absorption_probabilities(changes))
    assert result.where(col("status") == "stalled").count() == 1


def test_outcome_probabilities_propagate_through_long_status_chain(spark):
    steps = [f"step {index}" for index in range(3 * outcomes.BLOCK_SIZE)]
    paths = {1: [*steps, "completed"], 2: [*steps, "cancelled"], 3: steps[:700]}
    changes = [
        make_change(
            order_id * 10_000 + index, "update", order_id, "2025-07-01", status=status
        )
        for order_id, path in paths.items()
        for index, status in enumerate(path)
    ]
    expected = [(status, 3, 1 / 3, 1 / 3, 1 / 3) for status in steps[:700]]
    expected += [(status, 2, 0.5, 0.5, 0.0) for status in steps[700:]]
    assert_same_rows(
        outcomes.outcome_probabilities(make_dataframe(spark, changes, schemas.CHANGES)),
        expected,
    )


@pytest.mark.parametrize(
    ("statuses", "block_size"), [(500, 2048), (600, 500), (2000, 2048)]
)
def test_long_random_walks_match_direct_solution(spark, statuses, block_size):
    rng = np.random.default_rng(0)
    transitions = np.zeros((statuses, statuses + 3))
    changes = []
    for order_id in range(20):
        path = np.cumsum(rng.integers(1, statuses, 500)) % statuses
        np.add.at(transitions, (path, [*path[1:], statuses + order_id % 3]), 1)
        status_names = [
            *map(str, path),
            *[["completed"], ["cancelled"], []][order_id % 3],
        ]
        changes += [
            make_change(
                order_id * 1000 + index, "update", order_id, "2025-07-01", status=name
            )
            for index, name in enumerate(status_names)
        ]
    visited = np.flatnonzero(transitions.any(axis=1))
    totals = transitions[visited].sum(axis=1)
    solution = np.linalg.solve(
        np.diag(totals) - transitions[np.ix_(visited, visited)],
        transitions[visited, statuses:],
    )
    expected = zip(
        map(str, visited), map(int, totals), *solution.T.tolist(), strict=True
    )
    result = outcomes.outcome_probabilities(
        make_dataframe(spark, changes, schemas.CHANGES), block_size
    )
    assert_same_rows(result, expected)
