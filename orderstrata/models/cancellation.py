"""Predict an order's cancellation probability from the data available when it is placed.

A logistic regression on the amount, the time of day and the customer's past cancellation rate.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    log,
    percentile,
    rint,
)

from orderstrata.functions import dates, rules
from orderstrata.models import regression
from orderstrata.operators.skew import salted_join
from orderstrata.sources import folders

# Smooth each customer's rate with this many average orders, so a short history has little effect.
PRIOR_ORDERS = 12
HOURS_PER_BLOCK = 3
# The amount's effect is piecewise linear, with knots at these quantiles of the training amounts.
KNOT_QUANTILES = (0.01, 0.4, 0.9, 0.99)


def train(sales: DataFrame, folder: str) -> None:
    """Train on the closed orders in ``sales``; save the customer history and the regression."""
    spark = sales.sparkSession
    closed = sales.where(rules.is_closed() & col("created_at").isNotNull()).withColumn(
        "label", (col("status") == "cancelled").cast("int")
    )
    closed.groupBy("customer_id").agg(
        count("*").alias("closed"), F.sum("label").alias("cancelled")
    ).write.parquet(f"{folder}/customers")
    history = spark.read.parquet(f"{folder}/customers")
    n_cancelled, n_closed = (
        history.agg(F.sum("cancelled"), F.sum("closed")).fillna(0).first()
    )
    base_rate = (n_cancelled + 1) / (n_closed + 2)

    # Use only the customer's other orders, to avoid target leakage.
    leave_one_out_counts = col("closed") - 1, col("cancelled") - col("label")
    # The features have limited cardinality, so the solver's input is bounded in size.
    examples = folders.materialize(
        _describe(closed, history, base_rate, *leave_one_out_counts)
        .groupBy("customer_odds", "log_amount", "time_block")
        .agg(avg("label").alias("label"), count("*").alias("weight"))
    )
    quantiles = examples.agg(
        percentile("log_amount", list(KNOT_QUANTILES), col("weight"))
    )
    knots = sorted(set(quantiles.first()[0] or []))
    regression.fit(examples, _build_features(knots), "binomial", f"{folder}/regression")
    params = json.dumps({"usual_rate": base_rate, "knots": knots})
    folders.write_text(spark, f"{folder}/traits.json", params)


def score(sales: DataFrame, folder: str) -> DataFrame:
    """Add ``cancel_probability``, using only the customer, amount and ``created_at``."""
    spark = sales.sparkSession
    params = json.loads(folders.read_text(spark, f"{folder}/traits.json"))
    history = spark.read.parquet(f"{folder}/customers")
    binned = _describe(
        sales, history, params["usual_rate"], col("closed"), col("cancelled")
    )
    features = _build_features(params["knots"])
    scored = regression.predict(binned, features, f"{folder}/regression", "probability")
    return scored.select(*sales.columns, col("probability").alias("cancel_probability"))


def _describe(
    orders: DataFrame,
    history: DataFrame,
    base_rate: float,
    closed: Column,
    cancelled: Column,
) -> DataFrame:
    """Add the three binned features. ``closed`` and ``cancelled`` are counts from ``history``."""
    smoothed_rate = (cancelled + PRIOR_ORDERS * base_rate) / (closed + PRIOR_ORDERS)
    rate = coalesce(smoothed_rate, lit(base_rate))
    return salted_join(orders, history.dropna(), ["customer_id"], "left").withColumns(
        {
            "customer_odds": rint(log(rate / (1 - rate)) * 20) / 20,
            "log_amount": rint(log("amount") * 10) / 10,
            "time_block": floor(dates.utc_hour("created_at") / HOURS_PER_BLOCK),
        }
    )


def _build_features(knots: list[float]) -> list[Column]:
    return [
        col("customer_odds"),
        *(greatest(col("log_amount") - knot, lit(0)) for knot in knots),
        *(
            col("time_block").eqNullSafe(block)
            for block in range(1, 24 // HOURS_PER_BLOCK)
        ),
    ]
