"""K-means clustering of symbols by volatility, liquidity and price level.

MLlib's k-means initialization depends on partitioning, so its clusters change with the file layout, and
a single run often converges to a poor local optimum. This module initializes from the best of many restarts
on a coarse histogram of the symbols, then runs Lloyd's iterations as Spark aggregations with exact sums.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    lit,
    log,
    log1p,
    stddev_pop,
    stddev_samp,
    struct,
)

from candlemill.models.returns import MIN_RETURNS, with_returns
from candlemill.scratch import materialize

NUM_CLUSTERS = 4
FEATURES = ("volatility", "log_volume", "log_close")

_SCALED_FEATURES = tuple(f"z_{name}" for name in FEATURES)

# Histogram bins widen with distance from the mean. Each axis has at most 2 * _LAST_CELL + 1 bins.
_CELLS_PER_UNIT, _LAST_CELL = 5, 16
_NUM_RESTARTS = 40
_MIN_IMPROVEMENT = 2e-3


def symbol_features(bars: DataFrame) -> DataFrame:
    """Compute the three clustering features for each symbol with at least `MIN_RETURNS` returns."""
    return (
        with_returns(bars)
        .groupBy("symbol")
        .agg(
            stddev_samp("clipped_return").alias("volatility"),
            avg(log1p("volume")).alias("log_volume"),
            avg(log("close")).alias("log_close"),
            count("log_return").alias("returns"),
        )
        .filter(col("returns") >= MIN_RETURNS)
        .drop("returns")
    )


def _standardize_features(features: DataFrame) -> DataFrame:
    """Add a z-score column for each feature, set to 0 if the feature is constant."""
    moments = (
        struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
        for name in FEATURES
    )
    z_scores = {
        f"z_{name}": (
            F.round((col(name) - mean) / stddev, 9) if has_variance else lit(0.0)
        )
        for name, (mean, stddev, has_variance) in zip(
            FEATURES, features.agg(*moments).first(), strict=True
        )
    }
    return features.withColumns(z_scores)


def _centroid() -> Column:
    """Return a group's mean feature vector. Decimal sums make the result independent of row order."""
    return array(
        *(
            avg(col(name).cast("decimal(18,9)")).cast("double")
            for name in _SCALED_FEATURES
        )
    )


def _weighted_k_means(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> tuple[float, np.ndarray]:
    """Run weighted k-means on the histogram from one k-means++ initialization and return the cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    rng = np.random.default_rng(seed)
    centroids, sampling_weights = points[:0], weights
    while len(centroids) < k and sampling_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    previous_cost = np.inf
    while (cost := weights @ squared_distances(centroids).min(axis=1)) < previous_cost:
        labels = squared_distances(centroids).argmin(axis=1)
        member_weights = weights * (labels == np.unique(labels)[:, None])
        centroids, previous_cost = (
            member_weights @ points / member_weights.sum(axis=1, keepdims=True),
            cost,
        )
    return cost, centroids


def _init_centroids(points: DataFrame, k: int) -> list[list[float]]:
    bin_keys = (
        expr(
            f"greatest(-{_LAST_CELL}, least({_LAST_CELL}, round(asinh({name}) * {_CELLS_PER_UNIT})))"
        )
        for name in _SCALED_FEATURES
    )
    histogram = sorted(
        points.groupBy(*bin_keys)
        .agg(_centroid().alias("centre"), count("*").alias("size"))
        .collect()
    )
    if not histogram:
        return [[0.0] * len(FEATURES)]
    bin_means = np.array([row.centre for row in histogram])
    weights = np.array([row.size for row in histogram], float)
    restarts = (
        _weighted_k_means(bin_means, weights, k, seed) for seed in range(_NUM_RESTARTS)
    )
    _, centroids = min(restarts, key=lambda result: result[0])
    return centroids.tolist()


def _assign_clusters(points: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Add the `cluster_id` of the nearest centroid and the squared `distance` to it."""
    candidates = []
    for cluster_id, centroid in enumerate(centroids):
        terms = (
            f"pow({name} - ({value!r}D), 2)"
            for name, value in zip(_SCALED_FEATURES, centroid, strict=True)
        )
        candidates.append(
            f"struct({' + '.join(terms)} AS distance, {cluster_id} AS cluster_id)"
        )
    return points.selectExpr(
        "*", f"array_min(array({', '.join(candidates)})) AS nearest"
    ).select("*", "nearest.*")


def _fit_centroids(points: DataFrame, k: int) -> list[list[float]]:
    """Run Lloyd's algorithm until the cost converges, with no iteration limit.

    An empty cluster is reseeded with the farthest point. This also lowers the cost, so the loop always terminates.
    """
    centroids = _init_centroids(points, k)
    previous_cost = float("inf")
    farthest = F.max(struct("distance", array(*_SCALED_FEATURES).alias("point")))
    aggregates = (
        _centroid().alias("centre"),
        F.sum("distance").alias("cost"),
        farthest.alias("farthest"),
    )
    while True:
        centroids = sorted(centroids)
        clusters = sorted(
            _assign_clusters(points, centroids)
            .groupBy("cluster_id")
            .agg(*aggregates)
            .collect()
        )
        cost = sum(cluster.cost for cluster in clusters)
        if cost == 0 or (
            len(clusters) == k and cost >= previous_cost * (1 - _MIN_IMPROVEMENT)
        ):
            break
        centroids = [cluster.centre for cluster in clusters]
        previous_cost = cost
        if len(centroids) < k:
            centroids.append(max(cluster.farthest for cluster in clusters).point)
    return centroids


def cluster_symbols(bars: DataFrame, k: int = NUM_CLUSTERS) -> DataFrame:
    """Return each symbol's unscaled features and `cluster_id`. Cluster 0 has the lowest volatility."""
    points = _standardize_features(materialize(symbol_features(bars)))
    return _assign_clusters(points, _fit_centroids(points, k)).select(
        "symbol", *FEATURES, "cluster_id"
    )
