"""Boundary tests for reports, using small inputs and hand-computed expected results."""

from datetime import date

from orderstrata import schemas
from orderstrata.operators import (
    changes,
    curation,
    customers,
    history,
    reconciliation,
    sales,
)
from tests.builders import RUN_TIME, at, make_change, make_dataframe, order
from tests.comparison import assert_same_rows


def silver(spark, rows):
    return curation.curate_orders(make_dataframe(spark, rows), RUN_TIME)


def test_restatement_attributes_each_difference_to_one_cause(spark):
    may, june = "2025-05-31", "2025-06-01"
    old = [
        (1, may, "1"),
        (2, may, "2"),
        (3, may, "4"),
        (None, may, "8"),
        (4, june, "0"),
    ]
    new = [
        (1, may, "0"),
        (2, june, "2"),
        (3, may, "4"),
        (3, may, "16"),
        (4, june, "32"),
    ]
    silver_dfs = (
        silver(spark, [order(n, 1, *rest) for n, *rest in rows]) for rows in (old, new)
    )
    assert_same_rows(
        reconciliation.explain_restatement(*silver_dfs),
        [(2025, 5, 15, 0, -1, -2, 16, -8, 20), (2025, 6, 0, 32, 0, 2, 0, 0, 34)],
    )


def test_extract_diff_compares_distinct_rows(spark):
    old = [
        order(1),
        order(2),
        order(3),
        order(5, 1, amount="1"),
        order(5, 2, amount="2"),
    ]
    new = [
        order(1),
        order(1),
        order(3, None, status="Completed"),
        order(4),
        order(None),
    ]
    new += [order(5, 1, amount="2"), order(5, 2, amount="1")]
    assert_same_rows(
        reconciliation.diff_extracts(
            make_dataframe(spark, old), make_dataframe(spark, new)
        ),
        [
            (2, "removed", 1, 0, None),
            (3, "changed", 1, 1, "customer_id,status"),
            (4, "added", 0, 1, None),
            (5, "changed", 2, 2, ""),
        ],
    )


def test_nightly_balances_include_changes_received_by_run_time(spark):
    existing_orders = [
        order(n, status="pending", updated_at=at("2025-06-30")) for n in (1, 2, 3)
    ]
    change_log = [
        make_change(1, "update", 1, "2025-06-30", "2025-07-02 02:00"),
        make_change(2, "delete", 2, "2025-07-01", "2025-07-02 02:00:00.000001"),
        make_change(3, "delete", 3, "2025-06-29 23:59:59.999999", "2025-07-01 03:00"),
    ]
    input_dfs = make_dataframe(spark, existing_orders), make_dataframe(
        spark, change_log, schemas.CHANGES
    )
    expected = [(1, "pending", 3), (2, "pending", 2), (3, "pending", 1)]
    expected += [(2, "completed", 1), (3, "completed", 1)]
    assert_same_rows(
        changes.compute_nightly_balances(*input_dfs, RUN_TIME, at("2025-07-03 02:00")),
        [
            (date(2025, 7, day), status, count, 100 * count)
            for day, status, count in expected
        ],
    )


def test_rolling_window_spans_31_days(spark):
    rows = [order(1, 7, "2025-03-01", "1"), order(2, 7, "2025-03-31", "2")]
    rows += [order(3, 8, "2025-03-01", "4"), order(4, None, "2025-03-01", "8")]
    daily_metrics = {
        str(row[0]): row[1:]
        for row in sales.compute_rolling_sales(silver(spark, rows)).collect()
    }
    assert (min(daily_metrics), max(daily_metrics), len(daily_metrics)) == (
        "2025-03-01",
        "2025-04-30",
        61,
    )
    assert daily_metrics["2025-03-30"] == (0, 3, 13, 2)
    assert daily_metrics["2025-03-31"] == (2, 4, 15, 2)
    assert daily_metrics["2025-04-01"] == daily_metrics["2025-04-30"] == (0, 1, 2, 1)


def test_cohorts_use_calendar_months(spark):
    rows = [order(1, 1, "2024-12-31", "10"), order(2, 1, "2025-01-01", "20")]
    rows += [order(3, 2, "2024-12-01", "30"), order(4, 2, "2025-03-31", "40")]
    rows += [order(5, 3, "2025-01-01", "50"), order(6, None, "2024-12-01")]
    assert_same_rows(
        customers.cohort_retention(silver(spark, rows)),
        [
            (date(2024, 12, 1), 0, 2, 2, 40, 1.0, 20.0),
            (date(2024, 12, 1), 1, 2, 1, 20, 0.5, 30.0),
            (date(2024, 12, 1), 3, 2, 1, 40, 0.5, 50.0),
            (date(2025, 1, 1), 0, 1, 1, 50, 1.0, 50.0),
        ],
    )


def test_rfm_scores_count_only_strictly_lower_ranked_customers(spark):
    days = ["2025-07-01", "2025-06-30", "2025-06-30", "2025-06-29", "2025-06-28"]
    rows = [order(n, n, day, str(n)) for n, day in enumerate(days, 1)]
    rows += [
        order(6, 5, "2025-01-01", "1"),
        order(7, 4, "2025-07-02"),
        order(8, 6, "2025-07-02"),
    ]
    assert_same_rows(
        customers.compute_rfm_scores(silver(spark, rows), RUN_TIME),
        [
            (1, 0, 1, 1, 5, 1, 1),
            (2, 1, 1, 2, 3, 1, 2),
            (3, 1, 1, 3, 3, 1, 3),
            (4, 2, 1, 4, 2, 1, 4),
            (5, 3, 2, 6, 1, 5, 5),
        ],
    )


def test_transition_duration_starts_at_first_of_consecutive_equal_statuses(spark):
    change_log = [
        make_change(1, "insert", 1, "2025-07-01 00:00:00", status="a"),
        make_change(2, "update", 1, "2025-07-01 00:00:05", status="a"),
        make_change(3, "delete", 1, "2025-07-01 00:00:06"),
        make_change(5, "update", 1, "2025-07-01 00:00:10.5", status="a"),
        make_change(4, "update", 1, "2025-07-01 00:00:10.5", status="b"),
        make_change(6, "update", 1, "2025-07-01 00:00:12", status="b"),
        make_change(7, "insert", 2, "2025-07-01 00:00:00", status="a"),
        make_change(8, "update", 2, "2025-07-01 00:00:01", status="A"),
    ]
    assert_same_rows(
        history.compute_status_transitions(
            make_dataframe(spark, change_log + change_log[3:5], schemas.CHANGES)
        ),
        [
            ("a", "b", 2, 1, 6.0, 10.5, 2 / 3),
            ("a", "A", 1, 1, 1.0, 1.0, 1 / 3),
            ("b", "a", 1, 1, 0.0, 0.0, 1.0),
        ],
    )
