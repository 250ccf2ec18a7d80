"""Views that combine the momentum ranking, data quality audits and market regime.

Regime and index tables have one row per date, so broadcast sizes are bounded by the date count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    isnull,
    lag,
    lead,
    max_by,
    min_by,
    try_divide,
)

from barwright.functions.numeric import finite_or_null, round_columns
from barwright.operators.ingest import get_configured_tickers
from barwright.operators.jumps import ticker_quality
from barwright.operators.leaders import DEFAULT_LEADER_COUNT
from barwright.operators.liquidity import get_traded_sessions
from barwright.operators.market import (
    compute_daily_totals,
    compute_index_levels,
    compute_market_regime,
    compute_regime_from_totals,
)
from barwright.operators.momentum import (
    Contest,
    compute_momentum_features,
    compute_momentum_ranking,
    measure_date_groups,
)
from barwright.operators.prices import get_row_key_columns
from barwright.operators.regimes import with_period_ids
from barwright.plans.scratch import materialize
from barwright.rules import (
    RATIO_DECIMALS,
    RISK_ON,
    JumpRules,
    MomentumRules,
    RegimeRules,
)


def filter_risk_on_leaders(
    ranking: DataFrame, regime: DataFrame, top: int = DEFAULT_LEADER_COUNT
) -> DataFrame:
    """Return the top-ranked tickers on dates when the market regime is risk-on."""
    risk_on_dates = regime.where(col("regime") == RISK_ON).select("date", "breadth")
    leaders = ranking.where(col("rank") <= top).join(broadcast(risk_on_dates), "date")
    return leaders.select("date", "rank", "ticker", "close", "score", "breadth")


def find_period_leaders(
    prices: DataFrame,
    momentum_rules: MomentumRules = MomentumRules(),
    regime_rules: RegimeRules = RegimeRules(),
) -> DataFrame:
    """Return each regime period with its index return and most frequent leader."""
    level_col = "tasi_proxy_close"
    daily_regime = compute_regime_from_totals(
        compute_daily_totals(prices, regime_rules), regime_rules
    )
    daily_regime = daily_regime.withColumn(
        "level_before", lag(level_col).over(Window.orderBy("date"))
    )
    period_window = Window.partitionBy("period_id")
    growth = try_divide(
        max_by(level_col, "date").over(period_window),
        min_by("level_before", "date").over(period_window),
    )
    summary_cols = {
        "start_date": F.min("date").over(period_window),
        "end_date": F.max("date").over(period_window),
        "regime": col("regime"),
        "duration_days": count("*").over(period_window),
        "index_return": growth - 1,
    }
    leaders = compute_momentum_ranking(
        prices, momentum_rules, top=DEFAULT_LEADER_COUNT
    ).select("date", "ticker")
    leader_counts = (
        with_period_ids(daily_regime.where("regime_valid"))
        .withColumns(summary_cols)
        .join(broadcast(leaders), "date", "left")
        .groupBy(*summary_cols, "ticker")
        .agg(count("ticker").alias("slots"))
    )
    return leader_counts.groupBy(*summary_cols).agg(
        expr("min_by(ticker, struct(-slots, ticker)) as leader_ticker"),
        F.max("slots").alias("leader_slots"),
    )


def compute_strength_against_index(
    prices: DataFrame,
    momentum_rules: MomentumRules = MomentumRules(),
    regime_rules: RegimeRules = RegimeRules(),
) -> DataFrame:
    """Compute each session's long-lookback return in excess of the index over the same dates."""
    index_levels = broadcast(
        compute_index_levels(prices, regime_rules).select("date", "tasi_proxy_close")
    )
    return (
        compute_momentum_features(prices, momentum_rules)
        .where(finite_or_null("rs_126d").isNotNull())
        .join(index_levels.toDF("date", "level"), "date")
        .join(index_levels.toDF("base_date", "base_level"), "base_date")
        .withColumn("index_return", try_divide("level", "base_level") - 1)
        .selectExpr(
            *get_row_key_columns(prices),
            "base_date",
            "rs_126d",
            "index_return",
            "rs_126d - index_return as excess_return",
        )
    )


def build_latest_screen(
    prices: DataFrame,
    universe: DataFrame,
    momentum_rules: MomentumRules = MomentumRules(),
    regime_rules: RegimeRules = RegimeRules(),
    audit: JumpRules = JumpRules(),
) -> DataFrame:
    """Return each configured ticker's latest session, rank, quality status and that day's regime."""
    # Only dates that are the latest session of at least one ticker need to be ranked.
    latest_dates = broadcast(
        get_traded_sessions(prices)
        .groupBy("ticker")
        .agg(F.max("date").alias("date"))
        .select("date")
        .distinct()
        .withColumn("is_current", isnull(lead("date").over(Window.orderBy("date"))))
    )
    features = materialize(
        compute_momentum_features(prices, momentum_rules).join(latest_dates, "date")
    )
    candidates = Contest.among(
        features, measure_date_groups(features), momentum_rules.weights, "is_newest"
    )
    ranks = candidates.keeping("is_newest").ranked().where("is_newest")
    latest_sessions = features.where("is_newest").select(
        "ticker", "date", "is_current", "close", "liquid"
    )
    regime = compute_market_regime(prices, regime_rules).select("date", "regime")
    snapshot = latest_sessions.join(broadcast(regime), "date", "left").join(
        ranks.select("ticker", *round_columns(RATIO_DECIMALS, "score"), "rank"),
        "ticker",
        "left",
    )
    return (
        get_configured_tickers(universe)
        .join(snapshot, "ticker", "left")
        .join(
            ticker_quality(prices, audit).select("ticker", "quality_status"),
            "ticker",
            "left",
        )
        .selectExpr(
            "ticker",
            "name",
            "date as last_date",
            "coalesce(is_current, false) as is_current",
            "close",
            "liquid",
            "score",
            "rank",
            "quality_status",
            "regime",
        )
    )
