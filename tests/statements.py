"""Map each query that has an exact result to its reference SQL."""

from barwright.queries import (
    audits,
    audits_sql,
    feed,
    feed_sql,
    history,
    history_sql,
    indicators,
    indicators_sql,
    rankings,
    rankings_sql,
    regimes,
    regimes_sql,
    research,
    research_sql,
    streams,
    streams_sql,
)

SQL_BY_QUERY = {
    feed.coerce_bars: feed_sql.COERCED_BARS,
    feed.job_ingest: feed_sql.INGESTED_PRICES,
    feed.rejected_bars: feed_sql.REJECTED_BARS,
    feed.missing_tickers: feed_sql.MISSING_TICKERS,
    feed.read_flat_files: feed_sql.FLAT_FILE_BARS,
    feed.wide_to_long: feed_sql.WIDE_FILE_BARS,
    feed.file_column_check: feed_sql.FILE_COLUMN_CHECK,
    feed.job_ingest_files: feed_sql.BACKFILLED_PRICES,
    feed.latest_bars: feed_sql.LATEST_BARS,
    feed.bar_versions: feed_sql.BAR_VERSIONS,
    feed.bars_as_of: feed_sql.CLOSES_AS_OF,
    feed.feed_latency: feed_sql.DELIVERY_LATENCY,
    feed.feed_reconciliation: feed_sql.CLOSE_RECONCILIATION,
    feed.adjustment_factor_changes: feed_sql.ADJUSTMENT_FACTOR_CHANGES,
    audits.job_quality_audit: audits_sql.QUALITY_REPORT,
    audits.job_adjustment_audit: audits_sql.ADJUSTMENT_AUDIT,
    audits.feed_quality_audit: audits_sql.FEED_QUALITY_REPORT,
    audits.ticker_profile: audits_sql.TICKER_PROFILE,
    audits.suspicious_moves: audits_sql.SUSPICIOUS_MOVES,
    audits.ticker_quality: audits_sql.TICKER_QUALITY,
    audits.jump_clusters: audits_sql.JUMP_CLUSTERS,
    audits.unadjusted_splits: audits_sql.UNADJUSTED_SPLITS,
    audits.cut_date_review: audits_sql.CUT_DATE_REVIEW,
    audits.jump_threshold_sweep: audits_sql.JUMP_THRESHOLD_SWEEP,
    audits.coerce_prices: audits_sql.COERCED_PRICES,
    audits.price_violations: audits_sql.PRICE_VIOLATIONS,
    audits.duplicate_keys: audits_sql.DUPLICATE_KEYS,
    audits.traded_value_mismatches: audits_sql.TRADED_VALUE_MISMATCHES,
    audits.missing_sessions: audits_sql.MISSING_SESSIONS,
    audits.stale_price_runs: audits_sql.STALE_PRICE_RUNS,
    audits.mirrored_ticker_groups: audits_sql.MIRRORED_TICKER_GROUPS,
    indicators.session_returns: indicators_sql.SESSION_RETURNS,
    indicators.job_sma: indicators_sql.MOVING_AVERAGE,
    indicators.sma_multi_window: indicators_sql.MOVING_AVERAGES,
    indicators.sma_crossovers: indicators_sql.CROSSOVERS,
    indicators.ema_trend: indicators_sql.EXPONENTIAL_AVERAGE,
    indicators.liquidity: indicators_sql.LIQUIDITY,
    indicators.liquidity_spells: indicators_sql.LIQUIDITY_SPELLS,
    indicators.liquidity_threshold_sweep: indicators_sql.LIQUIDITY_THRESHOLD_SWEEP,
    indicators.momentum_factors: indicators_sql.MOMENTUM_FACTORS,
    rankings.job_momentum: rankings_sql.MOMENTUM_RANKING,
    rankings.job_ranking_review: rankings_sql.TOP3_REVIEW,
    rankings.factor_percentiles: rankings_sql.FACTOR_PERCENTILES,
    rankings.ranking_by_market: rankings_sql.RANKING_BY_MARKET,
    rankings.quality_gated_ranking: rankings_sql.QUALITY_GATED_RANKING,
    rankings.top_k_per_date: rankings_sql.NAMED_LEADERS,
    rankings.leader_streaks: rankings_sql.LEADER_STREAKS,
    rankings.leader_concentration: rankings_sql.LEADER_CONCENTRATION,
    rankings.leader_turnover: rankings_sql.LEADER_TURNOVER,
    rankings.leader_jump_exposure: rankings_sql.LEADER_JUMP_EXPOSURE,
    rankings.coerce_ranking: rankings_sql.IMPORTED_RANKS,
    rankings.ranking_stability: rankings_sql.RANKING_STABILITY,
    rankings.rank_conflicts: rankings_sql.RANK_CONFLICTS,
    regimes.market_index: regimes_sql.MARKET_INDEX,
    regimes.index_without_jumps: regimes_sql.INDEX_WITHOUT_JUMPS,
    regimes.listing_changes: regimes_sql.LISTING_CHANGES,
    regimes.market_breadth: regimes_sql.MARKET_BREADTH,
    regimes.job_regime: regimes_sql.MARKET_REGIME,
    regimes.job_regime_diagnostics: regimes_sql.REGIME_DIAGNOSTICS,
    regimes.regime_by_market: regimes_sql.REGIME_BY_MARKET,
    regimes.regime_with_buffer: regimes_sql.BUFFERED_REGIME,
    regimes.breadth_threshold_sweep: regimes_sql.BREADTH_THRESHOLD_SWEEP,
    regimes.risk_on_leaders: regimes_sql.RISK_ON_LEADERS,
    regimes.regime_period_leaders: regimes_sql.PERIOD_LEADERS,
    regimes.strength_against_index: regimes_sql.STRENGTH_AGAINST_INDEX,
    regimes.latest_screen: regimes_sql.LATEST_SCREEN,
    regimes.valid_regime_rows: regimes_sql.VALID_REGIME_ROWS,
    regimes.regime_periods: regimes_sql.REGIME_PERIODS,
    regimes.transitions_by_year: regimes_sql.TRANSITIONS_BY_YEAR,
    history.cut_history: history_sql.CUT_HISTORY,
    history.ordered_csv_export: history_sql.EXPORTED_PRICES,
    history.job_snapshot: history_sql.SNAPSHOT_ROW_COUNTS,
    history.job_full_run: history_sql.FULL_RUN_ROW_COUNTS,
    history.job_build_history: history_sql.CONSOLIDATED_HISTORY,
    history.job_period_bars: history_sql.PERIOD_BARS,
    history.job_ranking_replay: history_sql.REPLAYED_RANKING,
    history.prices_upsert: history_sql.MERGED_PRICES,
    history.sma_refresh: history_sql.MOVING_AVERAGE_CHANGES,
    history.ranking_append: history_sql.APPENDED_RANKING,
    streams.stream_ingest: streams_sql.DELIVERY_LOG,
    streams.stream_bar_upsert: streams_sql.CURRENT_BARS,
    streams.stream_jump_alerts: streams_sql.ACTIVE_ALERTS,
    streams.stream_ticker_state: streams_sql.TICKER_STATE,
    streams.stream_regime: streams_sql.LIVE_REGIME,
    streams.stream_leaders: streams_sql.LEADERBOARD,
    streams.stream_feed_health: streams_sql.HOURLY_HEALTH,
    research.score_weight_sweep: research_sql.WEIGHT_SWEEP,
    research.rank_migration: research_sql.RANK_MIGRATION,
    research.factor_forward_correlation: research_sql.FORWARD_CORRELATION,
    research.score_quintile_returns: research_sql.QUINTILE_RETURNS,
    research.market_beta: research_sql.MARKET_BETA,
}
