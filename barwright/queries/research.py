"""Research queries that evaluate the fixed rules: signal checks, estimates and fitted models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barwright.models import (
    anomalies,
    beta,
    clipping,
    hidden_states,
    principal_factor,
    reversals,
    score_weights,
    segments,
)
from barwright.operators import estimates, signals
from barwright.queries.dataset import load_all_prices, load_trimmed_prices, table

# The reversal classifier trains on jumps before this date and scores the rest as a holdout set.
HOLD_OUT_FROM = date(2015, 7, 1)


def score_weight_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare daily leaders and ranks across alternative score weights."""
    return signals.sweep_score_weights(load_trimmed_prices(spark, folder))


def rank_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute month-over-month ticker transitions between rank quintiles."""
    return signals.compute_rank_migration(load_trimmed_prices(spark, folder))


def factor_forward_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily rank correlations of the factors and score with one-month forward returns."""
    return signals.compute_forward_correlation(load_trimmed_prices(spark, folder))


def score_quintile_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate one-month forward returns by regime and score quintile."""
    return signals.compute_quintile_returns(load_trimmed_prices(spark, folder))


def approx_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate tail quantiles of daily returns per year, for tuning the jump threshold."""
    return estimates.estimate_return_quantiles(load_all_prices(spark, folder))


def approx_liquidity_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily quantiles of average traded value, for tuning the liquidity threshold."""
    return estimates.estimate_liquidity_cutoffs(load_trimmed_prices(spark, folder))


def approx_feed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct ticker and bar counts in the feed per month, per year and overall."""
    return estimates.estimate_feed_coverage(table(spark, folder, "provider_bars"))


def approx_momentum_score(spark: SparkSession, folder: str) -> DataFrame:
    """Compute momentum scores from approximate percentiles, for when exact ranks are not needed."""
    return estimates.approximate_scores(load_trimmed_prices(spark, folder))


def market_beta(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ticker's beta against the equal-weight market."""
    return beta.compute_market_beta(load_trimmed_prices(spark, folder))


def clipped_return_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-ticker outlier bounds for daily returns."""
    return clipping.compute_clipped_return_bounds(load_all_prices(spark, folder))


def principal_market_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ticker loadings on the first principal component."""
    return principal_factor.principal_market_factor(load_trimmed_prices(spark, folder))


def learned_score_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Refit the score weights each quarter using only the outcomes known at that time."""
    return score_weights.fit_score_weights(load_trimmed_prices(spark, folder))


def reversal_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each held-out jump's reversal probability as of the jump date."""
    return reversals.reversal_probabilities(
        load_all_prices(spark, folder), HOLD_OUT_FROM
    )


def ticker_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster tickers into six segments by drift, risk and turnover."""
    return segments.ticker_segments(load_trimmed_prices(spark, folder))


def learned_regimes(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each date's hidden market state from returns, breadth and dispersion."""
    return hidden_states.learned_regimes(load_trimmed_prices(spark, folder))


def bar_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an anomaly score for every stored bar, to catch issues the fixed audit rules miss."""
    return anomalies.bar_anomaly_scores(load_all_prices(spark, folder))
