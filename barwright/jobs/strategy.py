"""Jobs that publish indicators, rankings and regimes.

Only the moving-average job overwrites existing output. The others fail if a target exists, so that
a published ranking or regime is never changed by accident.
"""

from datetime import date

from pyspark.sql import SparkSession

from barwright.jobs.outputs import (
    diagnostics_tables,
    momentum_tables,
    build_period_tables,
    publish_tables,
    regime_tables,
    review_tables,
)
from barwright.operators import replay
from barwright.operators.momentum import rank_liquidity_table
from barwright.operators.trend import moving_average
from barwright.plans.scratch import caching, materialize, scratch_scope
from barwright.rules import (
    CUTOFF_DATE,
    SMA_WINDOW,
    MomentumRules,
    RegimeRules,
    require_positive,
)
from barwright.sources.schemas import BAR_COLUMNS, DELIVERY_COLUMNS
from barwright.sources.storage import Path
from barwright.sources.tables import (
    Source,
    check_targets,
    read_table_with_line_ids,
    read_table,
    require_sources,
)

_CLOSE_COLUMNS = ("date", "ticker", "close")
_SCREEN_COLUMNS = (*_CLOSE_COLUMNS, "volume", "avg_traded_value_20d", "liquid")
_REGIME_COLUMNS = ("date", "above_tasi_sma200", "breadth", "regime_valid", "regime")


@scratch_scope()
def sma(
    spark: SparkSession,
    source: Source,
    target: Path,
    *,
    window: int = SMA_WINDOW,
    date_format: str | None = None,
) -> dict[str, int]:
    """Publish each ticker's moving average and whether the close is above it."""
    require_positive(window=window)
    check_targets(spark, [target], [source], replace=True)
    averages = moving_average(
        read_table_with_line_ids(spark, source, _CLOSE_COLUMNS, date_format), window
    )
    return publish_tables({"sma": averages}, {"sma": target}, replace=True)


@scratch_scope()
def period_bars(
    spark: SparkSession,
    source: Source,
    weekly_target: Path,
    monthly_target: Path,
    *,
    date_format: str | None = None,
) -> dict[str, int]:
    """Aggregate daily prices into weekly and monthly bars with their returns."""
    targets = {"weekly_bars": weekly_target, "monthly_bars": monthly_target}
    check_targets(spark, targets.values(), [source])
    prices = read_table_with_line_ids(spark, source, BAR_COLUMNS, date_format)
    return publish_tables(build_period_tables(prices), targets)


@scratch_scope()
def momentum(
    spark: SparkSession,
    source: Source,
    liquidity_target: Path,
    ranking_target: Path,
    *,
    liquidity_threshold: float = MomentumRules.liquidity_threshold,
    date_format: str | None = None,
) -> dict[str, int]:
    """Screen the trimmed prices for liquidity and rank liquid tickers by momentum on each date."""
    targets = {"liquidity": liquidity_target, "ranking": ranking_target}
    check_targets(spark, targets.values(), [source])
    prices = read_table_with_line_ids(
        spark, source, (*_CLOSE_COLUMNS, "volume"), date_format
    )
    with caching() as cache:
        tables = momentum_tables(prices, cache, MomentumRules(liquidity_threshold))
        return publish_tables(tables, targets)


@scratch_scope()
def rank_screen(
    spark: SparkSession, source: Source, target: Path, *, date_format: str | None = None
) -> dict[str, int]:
    """Rank a stored liquidity table by momentum, using its existing liquid flags.

    Use this to rank an edited screen: a true flag includes a session regardless of its average
    traded value, and a false or null flag excludes it. The factors still use all sessions.
    """
    check_targets(spark, [target], [source])
    screen = read_table_with_line_ids(spark, source, _SCREEN_COLUMNS, date_format)
    # Materialize because a sorted write scans its input twice (first to sample range boundaries).
    ranking = materialize(rank_liquidity_table(screen))
    return publish_tables({"ranking": ranking}, {"ranking": target})


@scratch_scope()
def ranking_replay(
    spark: SparkSession,
    stored: Source,
    feed: Source,
    universe: Source,
    target: Path,
    *,
    liquidity_threshold: float = MomentumRules.liquidity_threshold,
    start: date = CUTOFF_DATE,
    end: date | None = None,
) -> dict[str, int]:
    """Publish the point-in-time ranking at each month start alongside its later restatement.

    History begins at ``start``. Delivered bars are included up to ``end``, which defaults to today.
    """
    check_targets(spark, [target], [stored, feed, universe])
    require_sources(spark, [stored, feed, universe])
    comparison = replay.ranking_replay(
        read_table_with_line_ids(spark, stored, (*_CLOSE_COLUMNS, "volume")),
        read_table(spark, feed, DELIVERY_COLUMNS),
        read_table(spark, universe, ["ticker"]),
        MomentumRules(liquidity_threshold),
        start,
        end,
    )
    return publish_tables({"ranking_replay": comparison}, {"ranking_replay": target})


@scratch_scope()
def ranking_review(
    spark: SparkSession,
    source: Source,
    review_target: Path,
    stability_target: Path,
    *,
    date_format: str | None = None,
) -> dict[str, int]:
    """Publish a stored ranking's top three tickers per date, and how often each ranks at the top."""
    targets = {"top3_review": review_target, "ranking_stability": stability_target}
    check_targets(spark, targets.values(), [source])
    ranking = read_table(spark, source, ("date", "ticker", "rank"), date_format)
    with caching() as cache:
        return publish_tables(review_tables(ranking, cache), targets)


@scratch_scope()
def regime(
    spark: SparkSession,
    source: Source,
    sma_source: Source,
    index_target: Path,
    breadth_target: Path,
    regime_target: Path,
    *,
    breadth_threshold: float = RegimeRules.breadth_threshold,
    date_format: str | None = None,
) -> dict[str, int]:
    """Publish the market index, breadth and regime from trimmed prices and their moving averages."""
    rules = RegimeRules(breadth_threshold=breadth_threshold)
    targets = {
        "market_index": index_target,
        "breadth": breadth_target,
        "regime": regime_target,
    }
    check_targets(spark, targets.values(), [source, sma_source])
    prices = read_table_with_line_ids(spark, source, _CLOSE_COLUMNS, date_format)
    averages = read_table(
        spark, sma_source, ("date", "ticker", "above_sma200"), date_format
    )
    with caching() as cache:
        return publish_tables(regime_tables(prices, averages, cache, rules), targets)


@scratch_scope()
def regime_diagnostics(
    spark: SparkSession,
    source: Source,
    periods_target: Path,
    diagnostics_target: Path,
    *,
    date_format: str | None = None,
) -> dict[str, int]:
    """Publish the periods of a stored regime table and a single-row summary of them."""
    targets = {
        "regime_periods": periods_target,
        "regime_diagnostics": diagnostics_target,
    }
    check_targets(spark, targets.values(), [source])
    labels = read_table_with_line_ids(spark, source, _REGIME_COLUMNS, date_format)
    with caching() as cache:
        return publish_tables(diagnostics_tables(labels, cache), targets)
