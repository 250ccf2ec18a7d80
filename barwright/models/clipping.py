"""Per-ticker outlier bounds for daily returns, computed by iterative sigma clipping."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    lit,
    pandas_udf,
    percentile_approx,
    stddev,
)

from barwright.operators.prices import compute_daily_returns, sessions
from barwright.plans.scratch import materialize
from barwright.plans.sizing import measure_groups

_RESULT_SCHEMA = (
    "outlier_count bigint, rounds bigint, lower_bound double, upper_bound double"
)


def compute_clipped_return_bounds(
    prices: DataFrame, num_stddevs: float = 4.0, min_returns: int = 30
) -> DataFrame:
    """Compute each ticker's return bounds by sigma clipping at ``num_stddevs`` until convergence.

    Tickers that fit in one task are clipped in a pandas UDF. Oversized tickers use repeated
    aggregation, so their returns are never collected into one task. Both paths center returns on
    the median; otherwise, rounding error in the mean could exceed the standard deviation of nearly
    equal returns.
    """
    if num_stddevs < 1 or min_returns < 2:
        raise ValueError("clipping needs at least one deviation and two returns")
    returns = compute_daily_returns(prices).select("ticker", "daily_return").dropna()
    ticker_sizes = measure_groups(sessions(prices), "ticker")
    if ticker_sizes.fit:
        return _clip_in_tasks(returns, num_stddevs, min_returns)
    regular_df = returns.join(ticker_sizes.oversized, "ticker", "left_anti")
    oversized_df = materialize(
        returns.join(ticker_sizes.oversized, "ticker", "left_semi")
    )
    return _clip_in_tasks(regular_df, num_stddevs, min_returns).unionByName(
        _clip_in_passes(oversized_df, num_stddevs, min_returns)
    )


def _has_outliers[Number: (float, Column)](
    min_value: Number, max_value: Number, lower: Number, upper: Number
) -> bool | Column:
    """Check for out-of-bounds values. Constant returns have none, despite rounding in the mean."""
    return (min_value < max_value) & ((min_value < lower) | (max_value > upper))


def _sigma_clip(
    returns: np.ndarray, num_stddevs: float
) -> tuple[int, int, float, float]:
    median = np.median(returns)
    inliers, iterations = returns - median, 0
    while True:
        mean = inliers.mean()
        margin = num_stddevs * inliers.std(ddof=1)
        lower, upper = mean - margin, mean + margin
        if not _has_outliers(inliers.min(), inliers.max(), lower, upper):
            return (
                len(returns) - len(inliers),
                iterations,
                median + lower,
                median + upper,
            )
        inliers = inliers[(lower <= inliers) & (inliers <= upper)]
        iterations = iterations + 1


def _clip_in_tasks(
    returns: DataFrame, num_stddevs: float, min_returns: int
) -> DataFrame:
    @pandas_udf(_RESULT_SCHEMA)
    def sigma_clip_udf(batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_sigma_clip(values, num_stddevs) for values in batch], columns=range(4)
        )

    return (
        returns.groupBy("ticker")
        .agg(
            count("*").alias("return_count"),
            collect_list("daily_return").alias("returns"),
        )
        .where(col("return_count") >= min_returns)
        .withColumn("clipped", sigma_clip_udf("returns"))
        .select("ticker", "return_count", "clipped.*")
    )


def _clip_in_passes(
    returns: DataFrame, num_stddevs: float, min_returns: int
) -> DataFrame:
    """Iteratively narrow each oversized ticker's interval. The number of such tickers is bounded."""
    state_columns = ("ticker", "return_count", "origin", "rounds", "floor", "ceiling")
    intervals = materialize(
        returns.groupBy("ticker")
        .agg(count("*").alias("return_count"), percentile_approx("daily_return", 0.5))
        .where(col("return_count") >= min_returns)
        .select("*", lit(0).cast("long"), lit(-math.inf), lit(math.inf))
        .toDF(*state_columns)
    )
    centered = col("daily_return") - col("origin")
    margin = stddev(centered) * num_stddevs
    lower = avg(centered) - margin
    upper = avg(centered) + margin
    while True:
        state = materialize(
            returns.join(broadcast(intervals), "ticker")
            .where(centered.between(col("floor"), col("ceiling")))
            .groupBy(*state_columns)
            .agg(
                (col("return_count") - count("*")).alias("outlier_count"),
                lower.alias("lower"),
                upper.alias("upper"),
                _has_outliers(F.min(centered), F.max(centered), lower, upper).alias(
                    "removes"
                ),
            )
        )
        if state.where("removes").isEmpty():
            bounds = ("origin + lower as lower_bound", "origin + upper as upper_bound")
            return state.selectExpr(
                "ticker", "return_count", "outlier_count", "rounds", *bounds
            )
        intervals = state.selectExpr(
            *state_columns[:3],
            "rounds + int(removes) as rounds",
            "if(removes, greatest(floor, lower), floor) as floor",
            "if(removes, least(ceiling, upper), ceiling) as ceiling",
        )
