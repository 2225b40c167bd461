"""Sketch and model queries. Predictions cover a holdout period that starts before the extract ends,
and include the actual values so that accuracy can be evaluated from the result."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderstrata import schemas
from orderstrata.models import (
    anomalies,
    cancellation,
    customer_outlook,
    daily_orders,
    segments,
)
from orderstrata.operators import sketches
from orderstrata.plans import derived
from orderstrata.queries.snapshot import (
    EXTRACT_TIME,
    Snapshot,
    create_temporary_environment,
)
from orderstrata.sources.folders import materialize, create_scratch_folder

HOLDOUT_QUARTER = datetime(2025, 4, 1, tzinfo=timezone.utc)
HOLDOUT_MONTH = date(2025, 6, 1)


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one sketch per month and estimate distinct customers per period from the sketches alone."""
    silver = Snapshot(spark, data_dir).silver
    sketch_table = derived.write_customer_sketches(
        create_temporary_environment(spark), silver
    )
    return sketches.estimate_distinct_customers_by_period(sketch_table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order amount quantiles per month."""
    return sketches.estimate_amount_quantiles(Snapshot(spark, data_dir).silver)


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter customers, with at least 0.2% of all orders, in a single pass."""
    return sketches.find_heavy_hitter_customers(
        Snapshot(spark, data_dir).extract, share=0.002
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and order size."""
    profiles = materialize(
        segments.build_customer_profiles(Snapshot(spark, data_dir).silver, EXTRACT_TIME)
    )
    model_folder = _model_folder(spark)
    segments.train(profiles, model_folder)
    return segments.score(profiles, model_folder)


def cancellation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cancellation probability of each holdout-quarter order, training on earlier ones."""
    silver = Snapshot(spark, data_dir).silver
    model_folder = _model_folder(spark)
    is_holdout = col("created_at") >= HOLDOUT_QUARTER
    cancellation.train(silver.where(~is_holdout), model_folder)
    holdout_df = silver.where(is_holdout).select(
        "order_id", "customer_id", "created_at", "amount", "status"
    )
    return cancellation.score(holdout_df, model_folder)


def repeat_purchase_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's 90-day repeat purchase probability and the actual outcome."""
    snapshots = _build_snapshots(spark, data_dir).drop(
        "log_amount", "previous_value", "actual_value"
    )
    (train_df, holdout_df), model_folder = _split_train_holdout(
        snapshots
    ), _model_folder(spark)
    customer_outlook.train_repeat_purchase(train_df, model_folder)
    return customer_outlook.score_repeat_purchase(holdout_df, model_folder).select(
        "customer_id",
        "history_rows",
        "last_order_date",
        (col("actual_rows") > 0).alias("ordered_again"),
        "repeat_probability",
    )


def customer_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's previous 90-day spend, with predicted and actual spend for the next 90."""
    train_df, holdout_df = _split_train_holdout(_build_snapshots(spark, data_dir))
    model_folder = _model_folder(spark)
    customer_outlook.train_value_forecast(train_df, model_folder)
    return customer_outlook.score_value_forecast(holdout_df, model_folder).select(
        "customer_id", "previous_value", "actual_value", "predicted_value"
    )


def daily_order_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual order counts per day and status over a four-week horizon."""
    silver = Snapshot(spark, data_dir).silver
    return daily_orders.forecast(
        silver, daily_orders.train(silver, HOLDOUT_MONTH), days=28
    )


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver order with its anomaly score, in bits, and the main reason for the score."""
    orders = Snapshot(spark, data_dir).silver.select(*schemas.ORDER_COLUMNS)
    features = materialize(anomalies.with_feature_bins(orders))
    model_folder = _model_folder(spark)
    anomalies.train(features, model_folder)
    return anomalies.score(features, model_folder)


def _build_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = Snapshot(spark, data_dir).silver
    cutoff = HOLDOUT_QUARTER.date()
    return customer_outlook.build_snapshots(
        silver, *customer_outlook.get_training_cutoffs(cutoff), cutoff
    )


def _split_train_holdout(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split snapshots into training and holdout sets, materializing first to scan the orders once."""
    materialized_df = materialize(snapshots)
    is_holdout = col("cutoff") == HOLDOUT_QUARTER.date()
    return materialized_df.where(~is_holdout), materialized_df.where(is_holdout)


def _model_folder(spark: SparkSession) -> str:
    return f"{create_scratch_folder(spark)}/model"
