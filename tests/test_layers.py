"""Boundary-value tests for the silver and gold transformations and data quality checks."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
import xxhash
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    unix_seconds,
    when,
    xxhash64,
)

from orderstrata import schemas
from orderstrata.functions import money
from orderstrata.functions.rules import VALID_STATUSES
from orderstrata.operators import curation, metrics, quality
from orderstrata.plans import layers
from orderstrata.sources.generator import generate_orders
from tests.builders import RUN_TIME, at, make_dataframe, order
from tests.comparison import assert_same_rows

AS_OF = at("2024-03-31")


@pytest.fixture
def bronze(spark):
    return make_dataframe(
        spark,
        [
            order(1, 1, "2024-03-31", "100.00", "completed"),
            order(1, 1, "2024-03-31", "100.00", "completed"),
            order(2, 1, "2024-03-01", "500.00", "completed"),
            order(3, 1, "2024-02-29", "500.01", "pending"),
            order(4, 2, "2024-04-01", "0.01", "processing"),
            order(5, 2, "2023-12-31", "250.00", "cancelled"),
            order(6, 3, "2024-03-15", "0.00", "completed"),
            order(7, 3, "2024-03-15", "-5.00", "completed"),
            order(8, 3, "2024-03-15", None, "completed"),
            order(9, 3, "2024-03-15", "40.00", None),
            order(10, 4, "2024-03-15", "60.00", "Completed"),
            order(11, 5, None, "70.00", "pending"),
            order(12, 4, "2024-03-15", "10.00", ""),
            order(None, None, "2024-03-10", "30.00", "completed"),
        ],
    )


@pytest.fixture
def silver(bronze):
    return curation.curate_orders(bronze, AS_OF)


def test_silver_keeps_valid_sales_and_derives_flags(silver):
    assert silver.dtypes == [
        (f.name, f.dataType.simpleString()) for f in schemas.SILVER
    ]
    columns = (
        "order_id",
        "order_quarter",
        "days_since_order",
        "is_recent_order",
        "is_high_value",
    )
    assert_same_rows(
        silver.select(*columns),
        [
            (1, 1, 0, True, False),
            (1, 1, 0, True, False),
            (2, 1, 30, True, False),
            (3, 1, 31, False, True),
            (4, 2, -1, True, False),
            (5, 4, 91, False, False),
            (10, 1, 16, True, False),
            (11, None, None, False, False),
            (12, 1, 16, True, False),
            (None, 1, 21, True, False),
        ],
    )


def test_run_date_uses_utc(bronze):
    same_instant = AS_OF.astimezone(timezone(timedelta(hours=-8)))
    assert_same_rows(
        curation.curate_orders(bronze, same_instant),
        curation.curate_orders(bronze, AS_OF),
    )
    with pytest.raises(ValueError, match="time zone"):
        curation.curate_orders(bronze, datetime(2024, 3, 31))


def test_union_of_silver_and_rejects_equals_bronze(dev, bronze):
    dev.bronze.replace(bronze)
    rejected_df = layers.build_silver_with_rejects(dev, AS_OF).read()
    assert_same_rows(
        dev.silver.read()[bronze.columns].union(rejected_df[bronze.columns]), bronze
    )
    assert_same_rows(
        rejected_df.select("order_id", "amount_problem", "status_missing"),
        [
            (6, "zero", False),
            (7, "negative", False),
            (8, "missing", False),
            (9, None, True),
        ],
    )


def test_rows_with_null_order_id_are_summed_but_not_counted(silver):
    monthly_sales_df = metrics.monthly_sales(silver, AS_OF)
    assert monthly_sales_df.count() == 7
    assert monthly_sales_df.where("status = 'completed'").first()[3:9] == (
        *(3, Decimal("730.00"), 182.5),
        *(Decimal("500.00"), Decimal("30.00"), date(2024, 3, 31)),
    )


def test_cent_sums_match_decimal_sums_across_full_amount_range(spark):
    max_cents, row_id = 10**10 - 1, col("id")
    cents = array(
        row_id, max_cents - row_id, row_id - max_cents, xxhash64(row_id) % max_cents
    )
    df = spark.range(250_000).select(explode(cents).alias("cents"))
    df = df.withColumn("amount", (col("cents") * money.CENT).cast(schemas.AMOUNT_TYPE))
    sums_df = df.groupBy(col("cents") % 997).agg(
        money.order_total(), money.total("amount")
    )
    assert all(
        cents_sum == decimal_sum for _, cents_sum, decimal_sum in sums_df.collect()
    )


def test_customer_metrics(silver):
    assert_same_rows(
        metrics.customer_metrics(silver),
        [
            (
                1,
                4,
                Decimal("1200.01"),
                300.0025,
                date(2024, 3, 31),
                date(2024, 2, 29),
                31,
            ),
            (
                2,
                2,
                Decimal("250.01"),
                125.005,
                date(2024, 4, 1),
                date(2023, 12, 31),
                92,
            ),
            (4, 2, Decimal("70.00"), 35.0, date(2024, 3, 15), date(2024, 3, 15), 0),
            (5, 1, Decimal("70.00"), 70.0, None, None, None),
            (None, 0, Decimal("30.00"), 30.0, date(2024, 3, 10), date(2024, 3, 10), 0),
        ],
    )


def test_quality_report(silver):
    assert_same_rows(
        quality.quality_report(silver, metrics.gold_rows(silver, AS_OF)),
        [
            ("No negative amounts", "PASS", "Found 0 negative amounts", 0),
            ("Valid order status", "FAIL", "Found 2 invalid statuses", 2),
            (
                "Aggregation totals match",
                "PASS",
                "Source: 1620.02, Aggregated: 1620.02",
                None,
            ),
        ],
    )


def test_zero_and_null_values_are_not_violations(bronze):
    assert quality.check_non_negative(bronze).first()[1:] == (
        "FAIL",
        "Found 1 negative amounts",
        1,
    )
    assert quality.check_status_domain(bronze).first().violations == 2


def test_totals_check_fails_on_one_cent_mismatch(silver):
    one_cent = when(col("status") == "cancelled", Decimal("0.01")).otherwise(0)
    gold_df = metrics.gold_rows(silver, AS_OF)
    assert quality.check_totals_match(silver, gold_df).first().result == "PASS"
    mismatched_df = gold_df.withColumn("total_amount", col("total_amount") + one_cent)
    assert quality.check_totals_match(silver, mismatched_df).first().result == "FAIL"


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_feed_amounts_are_rounded_to_cents_or_rejected(spark, dev, with_settings, ansi):
    with_settings({"spark.sql.ansi.enabled": ansi})
    rounding_cases = {
        2.675: "2.68",
        -0.005: "-0.01",
        0.004: "0.00",
        99999999.994: "99999999.99",
    }
    out_of_range = [99999999.995, -1e8, float("inf")]
    amounts = [*rounding_cases, float("nan"), None, *out_of_range]
    feed_df = make_dataframe(
        spark, [order(1) | {"amount": amount} for amount in amounts], schemas.FEED
    )
    report = layers.load_feed(dev, feed_df)
    assert (report.rows_written, len(report.preview)) == (6, 5)
    expected = [(Decimal(text),) for text in rounding_cases.values()] + [(None,)] * 2
    assert_same_rows(dev.bronze.read().select("amount"), expected)
    assert_same_rows(
        layers.rejected_amounts_table(dev).read(),
        feed_df.where(feed_df.amount.isin(out_of_range)),
    )


def test_generated_orders_cover_value_ranges_and_pass_source_rules(spark):
    orders_df = generate_orders(spark, RUN_TIME, count=20_000)
    assert orders_df.dtypes == make_dataframe(spark, []).dtypes
    checks_df = quality.check_rules_by_month(
        orders_df, quality.build_source_rules(RUN_TIME)
    )
    assert checks_df.where("result = 'FAIL'").isEmpty()
    update_lag = unix_seconds("updated_at") - unix_seconds("created_at")
    columns = ("order_id", "customer_id", "order_date", "status", update_lag)
    assert orders_df.agg(*map(count_distinct, columns)).first() == (
        20_000,
        100,
        366,
        4,
        25,
    )


def test_generated_orders_depend_only_on_id_and_seed(spark):
    subset_df = generate_orders(spark, RUN_TIME, count=50)
    assert_same_rows(
        subset_df, generate_orders(spark, RUN_TIME).where("order_id <= 50")
    )
    assert subset_df.intersect(
        generate_orders(spark, RUN_TIME, count=50, seed=43)
    ).isEmpty()


def test_generated_orders_match_reference_implementation(spark):
    def sample(order_id, field, choices):
        seed = xxhash.xxh64_intdigest(f"42:{field}", seed=42)
        digest = xxhash.xxh64_digest(order_id.to_bytes(8, "little"), seed=seed)
        return choices[int.from_bytes(digest, signed=True) % len(choices)]

    def build_expected_row(order_id):
        created_at = RUN_TIME.replace(tzinfo=None) - timedelta(
            sample(order_id, "age", range(366))
        )
        return (
            order_id,
            sample(order_id, "customer", range(1, 101)),
            created_at.date(),
            Decimal(sample(order_id, "amount", range(1_000, 100_001))) / 100,
            sample(order_id, "status", VALID_STATUSES),
            created_at,
            created_at + timedelta(hours=sample(order_id, "lag", range(25))),
        )

    assert_same_rows(
        generate_orders(spark, RUN_TIME), map(build_expected_row, range(1, 1001))
    )
