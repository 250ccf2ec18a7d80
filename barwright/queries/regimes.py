"""Queries on the market index, market breadth and Risk-On/Risk-Off regimes."""

from pyspark.sql import DataFrame, SparkSession

from barwright.jobs import strategy
from barwright.operators import market, regimes, screens
from barwright.operators.leaders import DEFAULT_LEADER_COUNT
from barwright.operators.momentum import compute_momentum_ranking
from barwright.operators.trend import moving_average
from barwright.plans.scratch import materialize
from barwright.queries.dataset import (
    load_all_prices,
    load_trimmed_prices,
    create_target_paths,
    table,
)


def market_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the equal-weight market index and flag dates when it is above its 200-day SMA."""
    return market.market_index(load_trimmed_prices(spark, folder))


def index_without_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the market index with and without suspicious jumps and flag trend differences."""
    return market.compare_index_without_jumps(load_trimmed_prices(spark, folder))


def listing_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tickers traded, first seen and last seen in each month."""
    return market.count_listing_changes(load_all_prices(spark, folder))


def market_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily fraction of tickers that close above their 200-session SMA."""
    return market.compute_market_breadth(
        moving_average(load_trimmed_prices(spark, folder))
    )


def job_regime(spark: SparkSession, folder: str) -> DataFrame:
    """Run the regime job and return its daily labels, derived from index trend and breadth."""
    prices = load_trimmed_prices(spark, folder)
    index_path, breadth_path, regime_path = create_target_paths(
        spark, "market_index", "breadth", "regime"
    )
    strategy.regime(
        spark, prices, moving_average(prices), index_path, breadth_path, regime_path
    )
    return spark.read.parquet(regime_path)


def job_regime_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Run the regime diagnostics job and return its summary of durations and transitions."""
    periods_path, diagnostics_path = create_target_paths(
        spark, "regime_periods", "regime_diagnostics"
    )
    strategy.regime_diagnostics(
        spark,
        materialize(_compute_regime(spark, folder)),
        periods_path,
        diagnostics_path,
    )
    return spark.read.parquet(diagnostics_path)


def regime_by_market(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the index, breadth and regime separately for each market."""
    return market.compute_regime_by_market(load_trimmed_prices(spark, folder))


def regime_with_buffer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the regime with and without hysteresis around the breadth threshold."""
    return regimes.buffered_regime(_compute_regime(spark, folder))


def breadth_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count Risk-On days and regime transitions for a range of breadth thresholds."""
    return regimes.sweep_breadth_thresholds(_compute_regime(spark, folder))


def risk_on_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three tickers by momentum on Risk-On dates."""
    ranking = compute_momentum_ranking(
        load_trimmed_prices(spark, folder), top=DEFAULT_LEADER_COUNT
    )
    return screens.filter_risk_on_leaders(ranking, _compute_regime(spark, folder))


def regime_period_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Find the index return and most frequent leader for each regime period."""
    return screens.find_period_leaders(load_trimmed_prices(spark, folder))


def strength_against_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each ticker's six-month return with the index return over the same dates."""
    return screens.compute_strength_against_index(load_trimmed_prices(spark, folder))


def latest_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest price, liquidity, rank, quality status and regime per configured ticker."""
    return screens.build_latest_screen(
        load_trimmed_prices(spark, folder), table(spark, folder, "universe")
    )


def valid_regime_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the imported daily regime labels and drop incomplete and warm-up rows."""
    return regimes.filter_valid_regime_rows(table(spark, folder, "regime_archive"))


def regime_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Group the imported daily labels into contiguous periods with the same regime."""
    return regimes.regime_periods(table(spark, folder, "regime_archive"))


def transitions_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count regime transitions per year in the imported labels and flag the year with the most."""
    return regimes.count_transitions_by_year(regime_periods(spark, folder))


def _compute_regime(spark: SparkSession, folder: str) -> DataFrame:
    return market.compute_market_regime(load_trimmed_prices(spark, folder))
