"""Per-ticker beta against the equal-weight market."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    try_divide,
    var_pop,
)

from barwright.operators.prices import compute_daily_returns, is_non_jump_return


def compute_market_beta(prices: DataFrame, min_pairs: int = 60) -> DataFrame:
    """Regress each ticker's non-jump daily returns on market returns by ordinary least squares.

    The fit is null if market variance is zero, and ``r_squared`` is null if the ticker's is zero.
    """
    returns = compute_daily_returns(prices)
    # Only one row per date, so this is small enough to broadcast.
    market_returns = returns.groupBy("date").agg(avg("daily_return").alias("market"))
    moments = (
        returns.where(is_non_jump_return("daily_return"))
        .join(broadcast(market_returns), "date")
        .groupBy("ticker")
        .agg(
            count("*").alias("pair_count"),
            avg("market").alias("market_mean"),
            avg("daily_return").alias("own_mean"),
            var_pop("market").alias("market_variance"),
            var_pop("daily_return").alias("own_variance"),
            covar_pop("market", "daily_return").alias("covariance"),
        )
    )
    return (
        moments.where(col("pair_count") >= min_pairs)
        .withColumn("beta", try_divide("covariance", "market_variance"))
        .selectExpr(
            "ticker",
            "pair_count",
            "own_mean - beta * market_mean as alpha",
            "beta",
            "beta * try_divide(covariance, own_variance) as r_squared",
        )
    )
