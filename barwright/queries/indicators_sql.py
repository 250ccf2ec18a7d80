"""DuckDB SQL for the per-ticker time-series indicator queries."""

from barwright.queries.common_sql import (
    TRIMMED_PRICES,
    SERIES,
    exact_mean,
    finite_or_null,
    last,
    ratio,
    returns,
    rounded,
    sessions,
    ticks,
)


def _full_window_sum(column: str, size: int) -> str:
    return f"CASE WHEN count(*) OVER {last(size)} = {size} THEN sum({column}) OVER {last(size)} END"


def moving_averages_sql(source: str, windows: tuple[int, ...] = (200,)) -> str:
    sums = ", ".join(
        f"{_full_window_sum('units', size)} AS sum{size}" for size in windows
    )
    means = ", ".join(
        f"{exact_mean(f'sum{size}', size, 4)} AS sma{size}" for size in windows
    )
    return f"""
        SELECT line_id, date, ticker, {rounded("close", 4)} AS close, {means} FROM (
            SELECT *, {sums} FROM (
                SELECT *, CAST({ticks("close", 4)} AS HUGEINT) AS units
                FROM {sessions(source)}))"""


def sma_sql(source: str) -> str:
    return f"""
        SELECT *, CAST(close > sma200 AS INTEGER) AS above_sma200
        FROM ({moving_averages_sql(source)}) WHERE sma200 IS NOT NULL"""


def liquidity_sql(source: str = TRIMMED_PRICES) -> str:
    return f"""(
        SELECT line_id, date, ticker, {rounded("close", 4)} AS close, volume,
            CAST(cents AS DOUBLE) / 1e2 AS traded_value,
            {exact_mean("total", 20, 2)} AS avg_traded_value_20d,
            coalesce(total >= 40000000000, false) AS liquid, total
        FROM (
            SELECT *, {_full_window_sum("cents", 20)} AS total FROM (
                SELECT *, CAST({ticks("close * volume", 2)} AS HUGEINT) AS cents
                FROM {sessions(source)} WHERE volume IS NOT NULL)))"""


def factors(source: str = TRIMMED_PRICES) -> str:
    return f"""(
        SELECT *, {ratio("close", "back_63")} - 1 AS rs_63d,
            {ratio("close", "back_126")} - 1 AS rs_126d,
            {ratio("volume", "mean_volume")} AS volume_expansion,
            {ratio("close", "highest")} - 1 AS distance_52w_high,
            {finite_or_null(ratio("later", "close") + " - 1")} AS forward_return
        FROM (
            SELECT *, lag(close, 63) OVER w AS back_63, lag(close, 126) OVER w AS back_126,
                lag(date, 126) OVER w AS base_date, lead(close, 21) OVER w AS later,
                lead(date, 21) OVER w AS outcome_date,
                CAST({_full_window_sum("volume", 20)} AS DOUBLE) / 20 AS mean_volume,
                CASE WHEN row_number() OVER w >= 252 THEN max(close) OVER {last(252)} END AS highest
            FROM {liquidity_sql(source)} WINDOW w AS ({SERIES})))"""


SESSION_RETURNS = f"""
    SELECT line_id, date, ticker, session_index, close, prev_close, daily_return, next_1d_return,
        next_3d_return
    FROM {returns()}"""

MOVING_AVERAGE = sma_sql("prices")
MOVING_AVERAGES = moving_averages_sql("prices", (20, 50, 100, 200))

CROSSOVERS = f"""
    SELECT line_id, date, ticker, if(above_sma200 = 1, 'up', 'down') AS direction, close, sma200,
        coalesce(lead(place) OVER ({SERIES}), total + 1) - place AS sessions_held,
        lead(place) OVER ({SERIES}) IS NULL AS still_open
    FROM (
        SELECT *, row_number() OVER ({SERIES}) AS place,
            count(*) OVER (PARTITION BY ticker) AS total
        FROM ({MOVING_AVERAGE}) QUALIFY above_sma200 <> lag(above_sma200) OVER ({SERIES}))"""

EXPONENTIAL_AVERAGE = f"""
    WITH RECURSIVE series AS MATERIALIZED (
        SELECT line_id, date, ticker, close, session_index FROM {returns()}),
    means AS (
        SELECT ticker, max(session_index) AS session_index, avg(close) AS ema200
        FROM series WHERE session_index < 200 GROUP BY ticker HAVING count(*) = 200
        UNION ALL
        SELECT s.ticker, s.session_index, m.ema200 + 2e0 / 201 * (s.close - m.ema200)
        FROM means m JOIN series s ON s.ticker = m.ticker AND s.session_index = m.session_index + 1)
    SELECT line_id, date, ticker, close, ema200
    FROM series JOIN means USING (ticker, session_index)"""

LIQUIDITY = f"SELECT * EXCLUDE (total) FROM {liquidity_sql()}"

LIQUIDITY_SPELLS = f"""
    WITH marked AS (
        SELECT *, count(*) FILTER (WHERE NOT liquid) OVER ({SERIES}) AS run,
            lead(line_id) OVER ({SERIES}) IS NULL AS is_last
        FROM {liquidity_sql()})
    SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY run) AS spell_no,
        min(date) AS start_date, max(date) AS end_date, count(*) AS session_count,
        max(avg_traded_value_20d) AS peak_avg_traded_value, bool_or(is_last) AS still_open
    FROM marked WHERE liquid GROUP BY ticker, run"""

LIQUIDITY_THRESHOLD_SWEEP = f"""
    SELECT date, threshold,
        count(DISTINCT ticker) FILTER (WHERE total IS NOT NULL) AS measured_tickers,
        count(DISTINCT ticker) FILTER (WHERE total >= threshold * 2000) AS liquid_tickers
    FROM {liquidity_sql()}, (SELECT CAST(unnest([1, 5, 20, 50, 100]) AS BIGINT) * 1000000 AS threshold)
    GROUP BY ALL"""

MOMENTUM_FACTORS = f"""
    SELECT line_id, date, ticker, close, rs_63d, rs_126d, volume_expansion, distance_52w_high
    FROM {factors()}"""
