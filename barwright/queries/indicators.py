"""Per-ticker time series queries: returns, moving averages, liquidity and momentum factors."""

from pyspark.sql import DataFrame, SparkSession

from barwright.jobs import strategy
from barwright.operators import liquidity as screen
from barwright.operators import momentum, prices, trend
from barwright.queries.dataset import (
    load_all_prices,
    load_trimmed_prices,
    create_target_paths,
)


def session_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each session's index, daily return and forward returns."""
    return prices.compute_session_returns(load_all_prices(spark, folder))


def job_sma(spark: SparkSession, folder: str) -> DataFrame:
    """Run the SMA job and return the 200-session averages, flagging closes above their SMA."""
    (target,) = create_target_paths(spark, "sma")
    strategy.sma(spark, load_all_prices(spark, folder), target)
    return spark.read.parquet(target)


def sma_multi_window(spark: SparkSession, folder: str) -> DataFrame:
    """Compute moving averages over windows of 20, 50, 100 and 200 sessions."""
    return trend.compute_moving_averages(load_all_prices(spark, folder))


def sma_crossovers(spark: SparkSession, folder: str) -> DataFrame:
    """Find crossovers of the 200-session SMA and how long each one lasted."""
    return trend.find_crossovers(load_all_prices(spark, folder))


def ema_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 200-session exponential moving average."""
    return trend.compute_ema(load_all_prices(spark, folder))


def liquidity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 20-session average traded value and a liquidity flag for each session."""
    return screen.liquidity(load_trimmed_prices(spark, folder))


def liquidity_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find when each ticker enters and leaves the liquid universe."""
    return screen.find_liquidity_spells(load_trimmed_prices(spark, folder))


def liquidity_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tickers that pass the liquidity screen per date at each of five thresholds."""
    return screen.sweep_liquidity_thresholds(load_trimmed_prices(spark, folder))


def momentum_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the four momentum factors for every session, regardless of liquidity."""
    return momentum.compute_momentum_factors(load_trimmed_prices(spark, folder))
