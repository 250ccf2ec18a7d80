"""Peer groups of tickers with similar drift, volatility and turnover."""

import warnings

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    stddev,
    stddev_pop,
    struct,
    when,
)

from barwright.operators.liquidity import get_traded_sessions
from barwright.operators.prices import (
    safe_daily_return,
    is_non_jump_return,
    build_ticker_series,
)
from barwright.plans.scratch import materialize

FEATURE_COLUMNS = ("drift", "volatility", "log_turnover")

_MAX_STARTS = 5
_MIN_CONVERGED_FRACTION = 0.98

# Below this squared distance per ticker, each cluster is a single point and cannot be split.
_ZERO_COST_TOLERANCE = 1e-28


def compute_ticker_features(prices: DataFrame, min_returns: int = 60) -> DataFrame:
    """Compute per-ticker mean and standard deviation of non-jump returns, and log mean turnover."""
    series = build_ticker_series(get_traded_sessions(prices), before=1)
    non_jump_return = when(is_non_jump_return("daily_return"), col("daily_return"))
    return (
        series.with_columns(daily_return=safe_daily_return(series))
        .result()
        .groupBy("ticker")
        .agg(
            count(non_jump_return).alias("returns"),
            avg(non_jump_return).alias("drift"),
            stddev(non_jump_return).alias("volatility"),
            log1p(greatest(avg("traded_value"), lit(0.0))).alias("log_turnover"),
        )
        .where(col("returns") >= min_returns)
        .drop("returns")
    )


def ticker_segments(
    prices: DataFrame, segments: int = 6, min_returns: int = 60
) -> DataFrame:
    """Cluster standardized :func:`compute_ticker_features` into ``segments`` groups with k-means.

    A good fit has no empty clusters, has at least 98 percent of tickers nearest to their own
    centroid, and explains at least half of the variance. Warns if no fit meets all three criteria.
    """
    features = materialize(compute_ticker_features(prices, min_returns))
    moments = (struct(avg(name), stddev_pop(name)) for name in FEATURE_COLUMNS)
    ticker_count, *stats = features.agg(count("*"), *moments).first()
    z_scores = [
        (col(name) - mean) / sd
        for name, (mean, sd) in zip(FEATURE_COLUMNS, stats)
        if sd
    ]
    if not z_scores:
        return features.withColumn("segment", lit(0))
    points = features.withColumn("point", array(*z_scores))
    points = points.withColumn("features", array_to_vector(col("point")))
    model = _fit_kmeans(points, len(z_scores), segments, ticker_count)
    return model.transform(points).select("ticker", *FEATURE_COLUMNS, "segment")


def _fit_kmeans(
    points: DataFrame, dimensions: int, segments: int, ticker_count: int
) -> KMeansModel:
    """Retry with new seeds until a fit passes all quality checks, or warn and return the best."""
    fits = []
    for seed in range(_MAX_STARTS):
        # More initialization steps find distinct points even when they lie very close together.
        k_means = KMeans(k=segments, seed=seed, initSteps=2 + 2 * seed, maxIter=200)
        model = k_means.setTol(5e-3 / 4**seed).setPredictionCol("segment").fit(points)
        predictions = model.transform(points)
        means = array(*(avg(col("point")[axis]) for axis in range(dimensions)))
        centroids = dict(predictions.groupBy("segment").agg(means).collect())
        distances = {
            label: _squared_distance(centroid) for label, centroid in centroids.items()
        }
        assigned_dist = coalesce(
            *(when(col("segment") == n, dist) for n, dist in distances.items())
        )
        min_dist = array_min(array(*distances.values()))
        cost, n_converged = predictions.agg(
            F.sum(assigned_dist), count_if(assigned_dist <= min_dist)
        ).first()
        failure_conditions = {
            "leaves a segment empty": len(centroids) < segments
            and cost > _ZERO_COST_TOLERANCE * ticker_count,
            "has many tickers nearer to another segment": n_converged
            < _MIN_CONVERGED_FRACTION * ticker_count,
            "explains under half of the variance": cost > ticker_count * dimensions / 2,
        }
        failures = [message for message, failed in failure_conditions.items() if failed]
        if not failures:
            return model
        fits.append((len(failures), cost, seed, failures, model))
    *_, failures, model = min(fits)
    warnings.warn(
        f"the best of {_MAX_STARTS} clusterings {' and '.join(failures)}", stacklevel=3
    )
    return model


def _squared_distance(centroid: list[float]) -> Column:
    return sum((col("point")[axis] - value) ** 2 for axis, value in enumerate(centroid))
