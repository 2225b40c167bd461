"""Forecast orders per day and status: level x seasonal factor x weekday factor x status share.

Spark aggregates the full history to daily counts, so the size of the training data depends on the
date range rather than the order volume. Older weeks are down-weighted. Peak days and outages are
excluded as outliers so that they do not affect the forecast.
"""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    get,
    inline,
    lit,
)

from orderstrata.functions import dates, rules

LEVEL_WEEKS = 4
WEEKS_PER_YEAR = 365.25 / 7

# Typical relative month-over-month change in order volume.
SEASONAL_PRIOR_STD = 0.08


@dataclass(frozen=True)
class DailyModel:
    """Expected row counts for the seven days from ``start``, and each valid status's share."""

    start: date
    week: list[float]
    status_shares: list[float]


def daily_counts(sales: DataFrame, start: date, days: int | None = None) -> DataFrame:
    """Count ``rows`` per valid status and UTC creation ``day``, where day 0 is ``start``.

    Covers ``days`` days beginning at ``start``, or all days before ``start`` if ``days`` is None.
    """
    start_ts = datetime.combine(start, time(), timezone.utc)
    created_at = col("created_at")
    if days is None:
        in_range = created_at < start_ts
    else:
        in_range = (created_at >= start_ts) & (
            created_at < start_ts + timedelta(days=days)
        )
    return (
        sales.where(in_range)
        .where(~rules.has_invalid_status())
        .groupBy(
            "status", datediff(dates.utc_date(created_at), lit(start)).alias("day")
        )
        .agg(count("*").alias("rows"))
    )


def train(sales: DataFrame, start: date) -> DailyModel:
    """Fit a model on the rows created before ``start`` to forecast the following weeks."""
    history = daily_counts(sales, start).collect()
    oldest_week = min((row.day // 7 for row in history), default=0)
    counts = np.zeros((-oldest_week, 7, len(rules.VALID_STATUSES)))
    for status, day, row_count in history:
        counts[day // 7, day % 7, rules.VALID_STATUSES.index(status)] = row_count
    counts_by_week = counts.sum(axis=2)
    is_active = counts.any(axis=(1, 2))
    if not is_active.any():
        return DailyModel(start, [0.0] * 7, [0.0] * len(rules.VALID_STATUSES))

    weights = _recency_weight(
        years=np.arange(len(counts_by_week))[::-1] / WEEKS_PER_YEAR
    )[is_active]
    weekday_shares = _trimmed_mean_shares(counts_by_week[is_active], weights)
    status_shares = _trimmed_mean_shares(counts.sum(axis=1)[is_active], weights)
    level = _weekly_level(
        counts_by_week[is_active.argmax() :][-LEVEL_WEEKS:], weekday_shares
    )
    season = _seasonal_factor(counts_by_week, weekday_shares)
    return DailyModel(
        start, (level * season * weekday_shares).tolist(), status_shares.tolist()
    )


def forecast(
    sales: DataFrame, model: DailyModel, days: int = 7 * LEVEL_WEEKS
) -> DataFrame:
    """Return ``predicted_rows`` and the ``actual_rows`` in ``sales`` per valid status and day."""
    day = col("day")
    statuses = arrays_zip(
        lit(list(rules.VALID_STATUSES)).alias("status"),
        lit(model.status_shares).alias("share"),
    )
    grid = sales.sparkSession.range(days, numPartitions=1).select(
        col("id").cast("int").alias("day"), inline(statuses)
    )
    return grid.join(
        daily_counts(sales, model.start, days), ["status", "day"], "left"
    ).select(
        "status",
        date_add(lit(model.start), day).alias("forecast_date"),
        coalesce("rows", lit(0)).alias("actual_rows"),
        (get(lit(model.week), day % 7) * col("share")).alias("predicted_rows"),
    )


def _recency_weight(years: np.ndarray | int) -> np.ndarray | float:
    """Return the time-decay weight of a week, given its age in ``years``."""
    return 1 / (1 + years * years)


def _trimmed_mean_shares(counts_by_week: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each column's weighted mean share of the weekly total, excluding outlier weeks."""
    shares = counts_by_week / counts_by_week.sum(axis=1, keepdims=True)
    deviation = np.abs(shares - np.median(shares, axis=0)).sum(axis=1)
    return np.average(
        shares, axis=0, weights=weights * (deviation <= np.quantile(deviation, 0.8))
    )


def _weekly_level(counts_by_week: np.ndarray, weekday_shares: np.ndarray) -> float:
    """Estimate rows per week from the days within three standard deviations of the median week."""
    median = np.median(counts_by_week.sum(axis=1))
    expected = median * weekday_shares
    is_inlier = np.abs(counts_by_week - expected) <= 3 * np.sqrt(
        1 + expected + (SEASONAL_PRIOR_STD * expected) ** 2
    )
    effective_weeks = (is_inlier * weekday_shares).sum()
    return (
        counts_by_week[is_inlier].sum() / effective_weeks if effective_weeks else median
    )


def _seasonal_factor(counts_by_week: np.ndarray, weekday_shares: np.ndarray) -> float:
    """Estimate the level change at this time in prior years, shrunk toward 1 to discount noise."""
    weighted_sum = 0.0
    precision = 1 / SEASONAL_PRIOR_STD**2
    for years in range(
        1, int((len(counts_by_week) - LEVEL_WEEKS) / WEEKS_PER_YEAR) + 1
    ):
        cutoff = len(counts_by_week) - round(years * WEEKS_PER_YEAR)
        before = _weekly_level(
            counts_by_week[cutoff - LEVEL_WEEKS : cutoff], weekday_shares
        )
        after = _weekly_level(
            counts_by_week[cutoff : cutoff + LEVEL_WEEKS], weekday_shares
        )
        if before and after:
            weight = _recency_weight(years - 1) * LEVEL_WEEKS / (1 / before + 1 / after)
            weighted_sum = weighted_sum + weight * np.log(after / before)
            precision = precision + weight
    return np.exp(weighted_sum / precision)
