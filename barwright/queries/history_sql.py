"""DuckDB SQL for the queries that trim, export, rebuild and update the stored price history."""

from barwright.queries.audits_sql import (
    ticker_quality_sql,
    suspicious_moves_sql,
    quality_report_sql,
)
from barwright.queries.common_sql import (
    TRIMMED_PRICES,
    day,
    number,
    rounded,
    ticks,
    typed_prices,
)
from barwright.queries.feed_sql import (
    TRIMMED_FEED_PRICES,
    DELIVERIES,
    FLAT_FILE_TEXT,
    LATEST_BARS,
    WIDE_FILE_TEXT,
)
from barwright.queries.indicators_sql import liquidity_sql, sma_sql
from barwright.queries.rankings_sql import ranked, ranking_sql
from barwright.queries.regimes_sql import regime_periods_sql, market_regime_sql

CUT_HISTORY = f"SELECT * FROM {TRIMMED_PRICES}"

_NAN_AS_NULL = ", ".join(
    f"if(isnan({name}), NULL, {name}) AS {name}"
    for name in ("open", "high", "low", "close", "traded_value")
)

EXPORTED_PRICES = f"""
    SELECT * REPLACE (nullif(ticker, '') AS ticker, {_NAN_AS_NULL}) FROM (
        SELECT row_number() OVER (ORDER BY date NULLS LAST, ticker NULLS LAST, line_id)
            AS position, *
        FROM prices)"""

PERIOD_BARS = f"""
    WITH days AS (
        FROM {typed_prices()}
        WHERE COLUMNS(* EXCLUDE (traded_value)) IS NOT NULL
        QUALIFY line_id = max(line_id) OVER (PARTITION BY date, ticker)),
    bars AS (
        SELECT period, period_start, ticker, min(date) AS first_date, max(date) AS last_date,
            count(*) AS session_count, first(open ORDER BY date) AS open, max(high) AS high,
            min(low) AS low, last(close ORDER BY date) AS close,
            TRY_CAST(sum(volume) AS BIGINT) AS volume,
            sum({ticks("days.close * days.volume", 2)}) / 1e2 AS traded_value
        FROM (
            SELECT 'week' AS period, date - CAST(dayofweek(date) AS INTEGER) AS period_start, *
            FROM days
            UNION ALL SELECT 'month', CAST(date_trunc('month', date) AS DATE), * FROM days) days
        GROUP BY ALL)
    SELECT *, close / nullif(lag(close) OVER (PARTITION BY ticker, period ORDER BY period_start), 0)
        - 1 AS period_return
    FROM bars"""


def _row_counts_sql(table_queries: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table_name}' AS table_name, count(*) AS row_count FROM ({query})"
        for table_name, query in table_queries.items()
    )


_SNAPSHOT_TABLES = {
    "prices": "FROM published",
    "quality_report": quality_report_sql("published"),
    "suspicious_moves": suspicious_moves_sql("published"),
    "adjustment_audit": suspicious_moves_sql("published"),
    "ticker_quality": ticker_quality_sql("published"),
    "sma": sma_sql("published"),
}
_STRATEGY_TABLES = {
    "liquidity": f"FROM {liquidity_sql('published')}",
    "ranking": "FROM ranking",
    "top3_review": "SELECT DISTINCT date FROM ranking",
    "ranking_stability": "SELECT DISTINCT ticker FROM ranking",
    "market_index": "FROM labels",
    "breadth": f"SELECT DISTINCT date FROM ({sma_sql('published')})",
    "regime": "FROM labels",
    "regime_periods": regime_periods_sql("FROM labels"),
    "regime_diagnostics": "SELECT 1",
}

SNAPSHOT_ROW_COUNTS = f"WITH published AS MATERIALIZED {TRIMMED_PRICES} {_row_counts_sql(_SNAPSHOT_TABLES)}"

FULL_RUN_ROW_COUNTS = f"""
    WITH published AS MATERIALIZED {TRIMMED_FEED_PRICES},
        ranking AS MATERIALIZED ({ranking_sql("published")}),
        labels AS MATERIALIZED ({market_regime_sql("published")})
    {_row_counts_sql(_SNAPSHOT_TABLES | _STRATEGY_TABLES)}"""

_BAR_COLUMNS = "date, ticker, open, high, low, close, volume, traded_value"
_MERGE_CTES = f"""
    held AS MATERIALIZED (
        SELECT {_BAR_COLUMNS}, line_id FROM {typed_prices()}
        WHERE date IS NOT NULL AND ticker IS NOT NULL
        QUALIFY line_id = max(line_id) OVER (PARTITION BY date, ticker)),
    incoming AS MATERIALIZED (SELECT {_BAR_COLUMNS}, bar_id AS line_id FROM ({LATEST_BARS})),
    merged AS (
        SELECT *, 'kept' AS action FROM held ANTI JOIN incoming USING (date, ticker)
        UNION ALL SELECT *, 'replaced' FROM incoming SEMI JOIN held USING (date, ticker)
        UNION ALL SELECT *, 'inserted' FROM incoming ANTI JOIN held USING (date, ticker))"""

MERGED_PRICES = f"WITH {_MERGE_CTES} SELECT {_BAR_COLUMNS}, action FROM merged"

MOVING_AVERAGE_CHANGES = f"""
    WITH {_MERGE_CTES}
    SELECT date, ticker, if(b.sma200 IS NULL, 'inserted', 'updated') AS change, a.close, a.sma200,
        a.above_sma200, b.sma200 AS previous_sma200
    FROM ({sma_sql("merged")}) a LEFT JOIN ({sma_sql("held")}) b USING (date, ticker)
    WHERE b.sma200 IS NULL OR a.close <> b.close OR a.sma200 <> b.sma200"""

APPENDED_RANKING = f"""
    WITH {_MERGE_CTES}, recent AS (SELECT * FROM merged WHERE date >= DATE '2014-01-01')
    SELECT * EXCLUDE (line_id) FROM ({ranking_sql("recent")}) WHERE date >= DATE '2016-07-01'"""

_PRICE_COLUMNS = ("open", "high", "low", "close")
_ISO_DATE_TEXT = r"""regexp_replace(
    regexp_replace(date, '^ *([0-9]{4})/([0-9]{2})/([0-9]{2}) *$', '\1-\2-\3'),
    '^ *([0-9]{2})/([0-9]{2})/([0-9]{4}) *$', '\3-\2-\1')"""

CONSOLIDATED_HISTORY = f"""
    WITH texts AS (
        SELECT *, 'backfill' AS source, file_id AS batch, line_no AS line
        FROM (FROM {FLAT_FILE_TEXT} UNION ALL BY NAME FROM {WIDE_FILE_TEXT})
        UNION ALL BY NAME
        SELECT *, 'feed' AS source, epoch_us(fetched_at) AS batch, bar_id AS line
        FROM provider_bars),
    typed AS (
        SELECT source, batch, line, {day("iso")} AS date, upper(ticker) AS ticker,
            {", ".join(f"{number(name)} AS {name}" for name in _PRICE_COLUMNS)},
            CAST({ticks("shares", 0)} AS BIGINT) AS volume
        FROM (SELECT *, {_ISO_DATE_TEXT} AS iso, {number("volume")} AS shares FROM texts)
        UNION ALL BY NAME SELECT *, 'stored' AS source, line_id AS line FROM {typed_prices()}),
    candidates AS (
        SELECT * REPLACE ({", ".join(f"{rounded(name, 4)} AS {name}" for name in _PRICE_COLUMNS)})
        FROM typed
        WHERE ticker IN (SELECT upper(ticker) FROM universe) AND date < DATE '2017-12-28'
            AND {" AND ".join(f"{name} IS NOT NULL" for name in (*_PRICE_COLUMNS, "volume"))})
    SELECT date, ticker, open, high, low, close, volume,
        {rounded("close * volume", 2)} AS traded_value, source, count(*) OVER w AS candidate_count,
        min(close) OVER w <> max(close) OVER w AS close_conflict
    FROM candidates WINDOW w AS (PARTITION BY date, ticker)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY date, ticker
        ORDER BY source = 'feed' DESC, source = 'stored' DESC, batch DESC, line DESC, open DESC,
            high DESC, low DESC, close DESC, volume DESC)"""

# Prefix the ticker with as_of so that each point-in-time history gets its own window partitions.
REPLAYED_RANKING = f"""
    WITH {_MERGE_CTES},
    recent AS (SELECT * FROM merged WHERE date >= DATE '2014-01-01'),
    months AS (
        SELECT DISTINCT last_day(make_timestamp(epoch_us(fetched_at))) + 1 AS as_of
        FROM provider_bars),
    histories AS MATERIALIZED (
        SELECT * REPLACE (CAST(as_of AS VARCHAR) || ticker AS ticker)
        FROM months JOIN (FROM held UNION ALL BY NAME FROM {DELIVERIES}) offers
            ON date < as_of AND (fetched_at IS NULL OR epoch_us(fetched_at) < epoch_us(as_of))
        WHERE date >= DATE '2014-01-01'
        QUALIFY 1 = row_number() OVER (
            PARTITION BY as_of, date, offers.ticker
            ORDER BY fetched_at DESC NULLS LAST, bar_id DESC)),
    known AS MATERIALIZED (
        SELECT CAST(ticker[:10] AS DATE) AS as_of, ticker[11:] AS ticker, date,
            close AS known_close, {rounded("score", 6)} AS known_score, rank AS known_rank
        FROM {ranked("histories", "date, ticker[:10]")} r
        QUALIFY date = max(date) OVER (PARTITION BY r.ticker[:10])),
    settled AS (
        SELECT as_of, ticker, date, close AS final_close, {rounded("score", 6)} AS final_score,
            rank AS final_rank
        FROM {ranked("recent")} JOIN (SELECT DISTINCT as_of, date FROM known) USING (date))
    SELECT * FROM known FULL JOIN settled USING (as_of, ticker, date)"""
