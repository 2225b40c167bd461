"""Customer segmentation using k-means on standardised log recency, frequency and order size.

k-means converges to a local optimum, so it needs many restarts of many iterations each. These run
on a coarse, fixed-size histogram of the customers. Spark then refines the best centroids on the
full dataset; with this warm start it takes a few iterations instead of a few hundred.
"""

import json
from collections.abc import Sequence
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    asinh,
    avg,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log,
    log1p,
    rint,
    stddev_pop,
)

from orderstrata.functions import dates, money
from orderstrata.operators.curation import filter_attributable_orders
from orderstrata.sources import folders

FEATURES = ("recency", "frequency", "order_size")

# Number of histogram bins on either side of each feature's mean, giving at most 33^3 cells.
BINS_PER_SIDE = 16

# k-means has converged once another iteration would reassign at most this fraction of customers.
CONVERGENCE_THRESHOLD = 0.005

Point = Sequence[float]


def build_customer_profiles(sales: DataFrame, as_of: datetime) -> DataFrame:
    """Return ``recency_days`` (non-negative), ``row_count`` and ``avg_order_value`` by customer."""
    recency = greatest(dates.days_since(F.max("order_date"), as_of), lit(0))
    return (
        filter_attributable_orders(sales)
        .groupBy("customer_id")
        .agg(
            recency.alias("recency_days"),
            count("*").alias("row_count"),
            money.order_mean().alias("avg_order_value"),
        )
    )


def train(profiles: DataFrame, model_dir: str, k: int = 5, restarts: int = 30) -> None:
    """Cluster ``profiles`` and save the scaling and centroids. Scans the input several times."""
    moments = (array(avg(log_col), stddev_pop(log_col)) for log_col in _log_features())
    scaling = {
        feature: {"mean": mean or 0.0, "deviation": stddev or 1.0}
        for feature, (mean, stddev) in zip(
            FEATURES, profiles.agg(*moments).first(), strict=True
        )
    }
    points = _with_scaled_features(profiles, scaling).select(*FEATURES)
    centroids = _refine_centroids(points, _init_centroids(points, k, restarts), k)
    model_json = json.dumps({"scaling": scaling, "centres": centroids}, indent=2)
    folders.write_text(profiles.sparkSession, f"{model_dir}/segments.json", model_json)


def score(profiles: DataFrame, model_dir: str) -> DataFrame:
    """Add the index of the nearest saved centroid to ``profiles`` as ``segment``."""
    model = json.loads(
        folders.read_text(profiles.sparkSession, f"{model_dir}/segments.json")
    )
    return _with_scaled_features(profiles, model["scaling"]).select(
        *profiles.columns, _nearest_centroid(model["centres"]).alias("segment")
    )


def _log_features() -> list[Column]:
    return [log1p("recency_days"), log("row_count"), log("avg_order_value")]


def _with_scaled_features(
    profiles: DataFrame, scaling: dict[str, dict[str, float]]
) -> DataFrame:
    return profiles.withColumns(
        {
            feature: (log_col - scaling[feature]["mean"])
            / scaling[feature]["deviation"]
            for feature, log_col in zip(FEATURES, _log_features(), strict=True)
        }
    )


def _squared_distances(centroids: Sequence[Point]) -> Column:
    def squared_distance_to(centroid: Point) -> Column:
        diffs = (
            col(feature) - value
            for feature, value in zip(FEATURES, centroid, strict=True)
        )
        return sum(diff * diff for diff in diffs)

    return array(*map(squared_distance_to, centroids))


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _refine_centroids(points: DataFrame, centroids: list[Point], k: int) -> list[Point]:
    """Update each centroid to its cluster's mean until convergence (Lloyd's algorithm).

    Convergence is guaranteed because every iteration that reassigns a customer lowers the sum of
    squared distances.
    """
    prev_centroids = centroids
    prev_segment = lit(-1)
    while True:
        segment = _nearest_centroid(centroids)
        clusters = (
            points.select(
                *FEATURES,
                segment.alias("segment"),
                (segment != prev_segment).alias("has_moved"),
            )
            .groupBy("segment")
            .agg(
                count("*").alias("customers"),
                count_if("has_moved").alias("moved"),
                array(*map(avg, FEATURES)).alias("mean"),
            )
            .collect()
        )
        means = [cluster.mean for cluster in sorted(clusters)]
        if 0 < len(means) < k and (outlier := _find_farthest_point(points, means)):
            centroids = [*means, outlier]
            prev_segment = lit(-1)
        elif sum(c.moved for c in clusters) <= CONVERGENCE_THRESHOLD * sum(
            c.customers for c in clusters
        ):
            return prev_centroids
        else:
            prev_centroids = centroids
            prev_segment = segment
            centroids = means


def _find_farthest_point(points: DataFrame, centroids: Sequence[Point]) -> Point | None:
    """Return the farthest point to reseed an empty cluster, or None if all lie on a centroid."""
    distance = array_min(_squared_distances(centroids))
    return points.where(distance > 1e-26).orderBy(distance.desc(), *FEATURES).first()


def _init_centroids(points: DataFrame, k: int, restarts: int) -> list[Point]:
    """Return the lowest-cost centroids from ``restarts`` runs on a histogram of ``points``."""

    def to_bin(feature: str) -> Column:
        # Bins are a quarter of a standard deviation wide at the mean and widen toward the tails.
        raw_bin = rint(4 * asinh(feature))
        return greatest(least(raw_bin, lit(BINS_PER_SIDE)), lit(-BINS_PER_SIDE))

    histogram = points.groupBy(*map(to_bin, FEATURES)).agg(
        count("*"), *map(avg, FEATURES)
    )
    cells = np.array([cell[len(FEATURES) :] for cell in sorted(histogram.collect())])
    if not cells.size:
        return [[0.0] * len(FEATURES)]
    rng = np.random.default_rng(0)
    runs = (
        _fit_weighted_kmeans(cells[:, 1:], cells[:, 0], k, rng) for _ in range(restarts)
    )
    return min(runs)[1]


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, list[Point]]:
    """Run weighted k-means once with k-means++ initialisation and return the cost and centroids."""

    def squared_distances(centroids: Sequence[Point]) -> np.ndarray:
        return np.array(
            [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )

    centroids, sampling_weights = [], weights
    while len(centroids) < k and sampling_weights.any():
        centroids.append(
            rng.choice(points, p=sampling_weights / sampling_weights.sum()).tolist()
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=0)
    cost = np.inf
    while (
        new_cost := float(
            weights @ (distances := squared_distances(centroids)).min(axis=0)
        )
    ) < cost:
        labels = distances.argmin(axis=0)
        membership = weights * (labels == np.unique(labels)[:, None])
        cost, centroids = (
            new_cost,
            (membership @ points / membership.sum(axis=1)[:, None]).tolist(),
        )
    return cost, centroids
