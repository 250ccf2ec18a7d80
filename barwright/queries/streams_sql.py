"""DuckDB SQL for the final output tables of the streaming jobs."""

from barwright.queries.common_sql import returns, rounded, count_where
from barwright.queries.feed_sql import (
    COERCED_BARS,
    TRIMMED_FEED_PRICES,
    DELIVERIES,
    FEED_PRICES,
    LATEST_BARS,
)
from barwright.queries.indicators_sql import moving_averages_sql, liquidity_sql
from barwright.queries.rankings_sql import ranking_sql
from barwright.queries.regimes_sql import market_regime_sql

DELIVERY_LOG = f"SELECT DISTINCT * EXCLUDE (adjusted_close) FROM {DELIVERIES}"

CURRENT_BARS = f"""
    SELECT * EXCLUDE (adjusted_close) FROM ({LATEST_BARS}) JOIN (
        SELECT date, ticker, min(fetched_at) AS first_fetched_at FROM {DELIVERIES} GROUP BY ALL)
    USING (date, ticker)"""

HOURLY_HEALTH = f"""
    SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
        count(*) AS row_count,
        {count_where("ticker IS NULL OR date IS NULL OR open + high + low + close + volume IS NULL")}
            AS incomplete_count,
        {count_where("least(open, high, low, close) <= 0")} AS nonpositive_count,
        {count_where("high < low OR least(open, close) < low OR greatest(open, close) > high")}
            AS out_of_range_count,
        {count_where("epoch(date) + 86400 <= epoch(fetched_at)")} AS late_count
    FROM ({COERCED_BARS}) GROUP BY 1"""

ACTIVE_ALERTS = f"""
    SELECT date, ticker, prev_date AS previous_date, prev_close AS previous_close, close,
        {rounded("daily_return", 6)} AS daily_return
    FROM {returns(FEED_PRICES)} r WHERE abs(r.daily_return) > 15e-2"""

TICKER_STATE = f"""
    WITH bars AS MATERIALIZED {FEED_PRICES}
    SELECT ticker, date AS last_date, a.close, sma200,
        CAST(a.close > sma200 AS INTEGER) AS above_sma200, avg_traded_value_20d, liquid
    FROM ({moving_averages_sql("bars")}) a JOIN {liquidity_sql("bars")} USING (date, ticker)
    QUALIFY date = max(date) OVER (PARTITION BY ticker)"""

LIVE_REGIME = (
    f"WITH bars AS MATERIALIZED {TRIMMED_FEED_PRICES} {market_regime_sql('bars')}"
)

LEADERBOARD = f"""
    SELECT rank, date, ticker, close, score FROM ({ranking_sql(TRIMMED_FEED_PRICES)})
    WHERE rank <= 10 QUALIFY date = max(date) OVER ()"""
