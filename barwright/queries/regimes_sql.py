"""DuckDB SQL for the market index and regime queries."""

from barwright.queries.audits_sql import ticker_quality_sql
from barwright.queries.common_sql import (
    TRIMMED_PRICES,
    TICKER_NAMES,
    day,
    number,
    rounded_exact,
    returns,
    rounded,
    sessions,
    count_where,
)
from barwright.queries.indicators_sql import LIQUIDITY, factors, sma_sql
from barwright.queries.rankings_sql import MARKET, MOMENTUM_RANKING


def _index_sql(source: str = TRIMMED_PRICES, market_expr: str = "''") -> str:
    return f"""(
        SELECT *, level_mean IS NOT NULL AS regime_valid,
            coalesce(level > level_mean, false) AS above_tasi_sma200,
            {rounded("level", 4)} AS tasi_proxy_close,
            {rounded("level_mean", 4)} AS tasi_proxy_sma200
        FROM (
            SELECT *, CASE WHEN count(*) OVER w = 200 THEN avg(level) OVER w END AS level_mean
            FROM (
                SELECT *, 100 * product(1 + move) OVER (PARTITION BY market ORDER BY date) AS level
                FROM (
                    SELECT {market_expr} AS market, date, coalesce(avg(plain_return), 0) AS move
                    FROM {returns(source)} GROUP BY ALL))
            WINDOW w AS (PARTITION BY market ORDER BY date ROWS 199 PRECEDING)))"""


def _breadth_sql(source: str = TRIMMED_PRICES, market_expr: str = "''") -> str:
    return f"""(
        SELECT *, {rounded("tickers_above_sma200 / tickers_with_sma200", 6)} AS breadth FROM (
            SELECT {market_expr} AS market, date, count(DISTINCT ticker) AS tickers_with_sma200,
                {count_where("above_sma200 = 1")} AS tickers_above_sma200
            FROM ({sma_sql(source)}) GROUP BY ALL))"""


def _regime_by_market_sql(source: str, market_expr: str) -> str:
    return f"""
        SELECT market, date, tasi_proxy_close, tasi_proxy_sma200, above_tasi_sma200,
            coalesce(b.breadth, 0) AS breadth, regime_valid,
            CASE WHEN NOT regime_valid THEN 'REGIME_UNAVAILABLE'
                WHEN above_tasi_sma200 AND b.breadth > 55e-2 THEN 'Risk-On'
                ELSE 'Risk-Off' END AS regime
        FROM {_index_sql(source, market_expr)} LEFT JOIN {_breadth_sql(source, market_expr)} b USING (market, date)"""


def market_regime_sql(source: str) -> str:
    whole_market_sql = _regime_by_market_sql(source, "''")
    return f"SELECT * EXCLUDE (market) FROM ({whole_market_sql})"


def regime_periods_sql(labels_sql: str, order: str = "date") -> str:
    return f"""
        SELECT period_id, regime, min(date) AS start_date, max(date) AS end_date,
            count(*) AS duration_days,
            {rounded_exact(f"first(breadth ORDER BY {order})", 6)} AS start_breadth,
            {rounded_exact(f"last(breadth ORDER BY {order})", 6)} AS end_breadth,
            first(above_tasi_sma200 ORDER BY {order}) AS start_above_tasi_sma200,
            last(above_tasi_sma200 ORDER BY {order}) AS end_above_tasi_sma200
        FROM (
            SELECT *, {count_where("flips")} OVER (ORDER BY {order}) AS period_id FROM (
                SELECT *, regime IS DISTINCT FROM lag(regime) OVER (ORDER BY {order}) AS flips
                FROM ({labels_sql})
                WHERE regime_valid AND regime IN ('Risk-On', 'Risk-Off')
                    AND date IS NOT NULL AND breadth IS NOT NULL))
        GROUP BY period_id, regime"""


def _parse_boolean(column: str) -> str:
    return rf"coalesce(regexp_full_match(lower({column}), '\s*(true|1|yes)\s*'), false)"


MARKET_INDEX = f"""
    SELECT date, {rounded("move", 6)} AS equal_weight_return, tasi_proxy_close, tasi_proxy_sma200,
        above_tasi_sma200, regime_valid
    FROM {_index_sql()}"""

MARKET_BREADTH = f"SELECT * EXCLUDE (market) FROM {_breadth_sql()}"
MARKET_REGIME = market_regime_sql(TRIMMED_PRICES)
REGIME_BY_MARKET = _regime_by_market_sql(TRIMMED_PRICES, MARKET)

_DURATIONS = ", ".join(
    f"{template.format(label)} AS {stat}_{regime_key}_duration"
    for stat, template in (
        ("avg", rounded_exact("avg(duration_days) FILTER (WHERE regime = '{0}')", 2)),
        (
            "median",
            "CAST(median(duration_days) FILTER (WHERE regime = '{0}') AS DOUBLE)",
        ),
        ("shortest", "min(duration_days) FILTER (WHERE regime = '{0}')"),
        ("longest", "max(duration_days) FILTER (WHERE regime = '{0}')"),
    )
    for regime_key, label in (("risk_on", "Risk-On"), ("risk_off", "Risk-Off"))
)

REGIME_DIAGNOSTICS = f"""
    WITH labels AS MATERIALIZED ({MARKET_REGIME}), periods AS ({regime_periods_sql("FROM labels")})
    SELECT (SELECT {count_where("regime_valid")} FROM labels) AS valid_days,
        (SELECT {count_where("regime = 'Risk-On'")} FROM labels) AS risk_on_days,
        (SELECT {count_where("regime = 'Risk-Off'")} FROM labels) AS risk_off_days,
        greatest(count(*) - 1, 0) AS transition_count, {_DURATIONS},
        (SELECT year(start_date) FROM periods WHERE period_id > 1
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS year_with_most_transitions,
        {count_where("duration_days <= 3")} AS very_short_regime_count_1_3_days
    FROM periods"""

BUFFERED_REGIME = f"""
    WITH RECURSIVE days AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY date) AS day_no FROM ({MARKET_REGIME})),
    walk AS (
        SELECT CAST(0 AS BIGINT) AS day_no, 'REGIME_UNAVAILABLE' AS buffered_regime
        UNION ALL
        SELECT d.day_no, CASE WHEN NOT regime_valid THEN regime
            WHEN NOT above_tasi_sma200 OR breadth <= 5e-1 THEN 'Risk-Off'
            WHEN breadth > 6e-1 THEN 'Risk-On'
            WHEN w.buffered_regime = 'REGIME_UNAVAILABLE' THEN regime ELSE w.buffered_regime END
        FROM walk w JOIN days d ON d.day_no = w.day_no + 1)
    SELECT date, breadth, regime, buffered_regime FROM days JOIN walk USING (day_no)"""

BREADTH_THRESHOLD_SWEEP = f"""
    WITH grid AS (SELECT unnest([40, 45, 50, 55, 60, 65, 70]) AS threshold_pct),
    labels AS (
        SELECT *, above_tasi_sma200 AND breadth > threshold_pct / 1e2 AS is_on
        FROM ({MARKET_REGIME}), grid WHERE regime_valid),
    periods AS (
        SELECT threshold_pct, is_on, count(*) AS days FROM (
            SELECT *, row_number() OVER (PARTITION BY threshold_pct ORDER BY date)
                - row_number() OVER (PARTITION BY threshold_pct, is_on ORDER BY date) AS run
            FROM labels)
        GROUP BY threshold_pct, is_on, run)
    SELECT threshold_pct, CAST(sum(if(is_on, days, 0)) AS BIGINT) AS risk_on_days,
        CAST(sum(if(NOT is_on, days, 0)) AS BIGINT) AS risk_off_days,
        greatest(count(days) - 1, 0) AS transition_count, {count_where("days <= 3")} AS very_short_count
    FROM grid LEFT JOIN periods USING (threshold_pct) GROUP BY threshold_pct"""

RISK_ON_LEADERS = f"""
    SELECT date, rank, ticker, close, score, breadth
    FROM ({MOMENTUM_RANKING}) JOIN ({MARKET_REGIME}) USING (date)
    WHERE rank <= 3 AND regime = 'Risk-On'"""

PERIOD_LEADERS = f"""
    WITH periods AS MATERIALIZED ({regime_periods_sql(MARKET_REGIME)}),
    levels AS (SELECT date, level, lag(level) OVER (ORDER BY date) AS earlier FROM {_index_sql()}),
    favourites AS (
        SELECT start_date, ticker, count(*) AS slots
        FROM periods JOIN ({MOMENTUM_RANKING}) ON date BETWEEN start_date AND end_date
        WHERE rank <= 3 GROUP BY start_date, ticker
        QUALIFY row_number() OVER (PARTITION BY start_date ORDER BY count(*) DESC, ticker) = 1)
    SELECT start_date, end_date, regime, duration_days,
        b.level / nullif(a.earlier, 0) - 1 AS index_return, ticker AS leader_ticker,
        coalesce(slots, 0) AS leader_slots
    FROM periods LEFT JOIN favourites USING (start_date)
    JOIN levels a ON a.date = start_date JOIN levels b ON b.date = end_date"""

STRENGTH_AGAINST_INDEX = f"""
    WITH levels AS {_index_sql()}
    SELECT line_id, f.date, ticker, base_date, rs_126d,
        b.level / nullif(a.level, 0) - 1 AS index_return, rs_126d - index_return AS excess_return
    FROM {factors()} f JOIN levels a ON a.date = base_date JOIN levels b ON b.date = f.date
    WHERE isfinite(rs_126d)"""

LATEST_SCREEN = f"""
    WITH newest AS (
        SELECT * FROM ({LIQUIDITY})
        QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC, line_id DESC) = 1)
    SELECT u.ticker, name, n.date AS last_date,
        coalesce(n.date = (SELECT max(date) FROM newest), false) AS is_current,
        n.close, n.liquid, score, rank, quality_status, regime
    FROM {TICKER_NAMES} u LEFT JOIN newest n ON n.ticker = u.ticker
    LEFT JOIN ({MOMENTUM_RANKING}) r ON r.line_id = n.line_id
    LEFT JOIN ({MARKET_REGIME}) m ON m.date = n.date
    LEFT JOIN ({ticker_quality_sql(TRIMMED_PRICES)}) g ON g.ticker = u.ticker"""

IMPORTED_LABELS = f"""
    SELECT line_id, {day("date")} AS date, {_parse_boolean("above_tasi_sma200")} AS above_tasi_sma200,
        {number("breadth")} AS breadth, {_parse_boolean("regime_valid")} AS regime_valid, regime
    FROM regime_archive"""

REGIME_PERIODS = regime_periods_sql(IMPORTED_LABELS, order="date, line_id")

TRANSITIONS_BY_YEAR = f"""
    SELECT *, row_number() OVER (ORDER BY transition_count DESC, year) = 1 AS is_busiest FROM (
        SELECT year(start_date) AS year, count(*) AS transition_count
        FROM ({REGIME_PERIODS}) WHERE period_id > 1 GROUP BY 1)"""

VALID_REGIME_ROWS = f"""
    SELECT * EXCLUDE (regime_valid) FROM ({IMPORTED_LABELS})
    WHERE regime_valid AND regime IN ('Risk-On', 'Risk-Off')
        AND date IS NOT NULL AND breadth IS NOT NULL"""

INDEX_WITHOUT_JUMPS = f"""
    WITH calm AS (
        SELECT date, {count_where("abs(plain_return) > 15e-2")} AS jump_count,
            100 * product(1 + coalesce(avg(plain_return) FILTER (abs(plain_return) <= 15e-2), 0))
                OVER (ORDER BY date) AS calm_index
        FROM {returns(TRIMMED_PRICES)} GROUP BY date)
    SELECT date, jump_count, level AS full_index, calm_index,
        above_tasi_sma200 <> (
            regime_valid AND calm_index > avg(calm_index) OVER (ORDER BY date ROWS 199 PRECEDING)
        ) AS trend_differs
    FROM calm JOIN {_index_sql()} USING (date)"""

LISTING_CHANGES = f"""
    WITH months AS (
        SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month FROM {sessions()}),
    lives AS (SELECT min(month) AS listed, max(month) AS delisted FROM months GROUP BY ticker)
    SELECT month, count(DISTINCT ticker) AS traded_tickers,
        (SELECT count(*) FROM lives WHERE listed = month) AS listed_tickers,
        CASE WHEN month < (SELECT max(delisted) FROM lives)
            THEN (SELECT count(*) FROM lives WHERE delisted = month) END AS delisted_tickers
    FROM months GROUP BY month"""
