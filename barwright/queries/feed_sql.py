"""DuckDB SQL for the provider feed queries."""

from barwright.queries.common_sql import (
    TICKER_NAMES,
    day,
    number,
    rounded,
    sessions,
    count_where,
    ticks,
)

COERCED_BARS = f"""
    SELECT bar_id, fetched_at, {day("date")} AS date, upper(ticker) AS ticker,
        {number("open")} AS open, {number("high")} AS high, {number("low")} AS low,
        {number("close")} AS close, {number("adj_close")} AS adjusted_close,
        {number("volume")} AS volume
    FROM provider_bars"""


def _clean_bars_sql(typed_bars_sql: str) -> str:
    price_columns = ("open", "high", "low", "close", "adjusted_close")
    rounded_prices = ", ".join(
        f"{rounded(name, 4)} AS {name}" for name in price_columns
    )
    return f"""(
        SELECT *, {rounded("close * volume", 2)} AS traded_value FROM (
            SELECT * REPLACE ({rounded_prices}, CAST({ticks("volume", 0)} AS BIGINT) AS volume)
            FROM ({typed_bars_sql})
            WHERE ticker IN (SELECT upper(ticker) FROM universe)
                AND date >= DATE '2010-01-01' AND date < DATE '2017-12-28'
                AND open + high + low + close + volume IS NOT NULL))"""


DELIVERIES = _clean_bars_sql(COERCED_BARS)

INGESTED_PRICES = f"""
    SELECT bar_id, date, ticker, open, high, low, close, volume, traded_value FROM {DELIVERIES}"""

REJECTED_BARS = f"""
    SELECT * FROM (
        SELECT bar_id, ticker AS raw_ticker, date AS raw_date, CASE
            WHEN ticker IS NULL THEN 'missing_ticker'
            WHEN upper(ticker) NOT IN (SELECT upper(ticker) FROM universe) THEN 'not_in_universe'
            WHEN {day("date")} IS NULL THEN 'missing_date'
            WHEN {day("date")} NOT BETWEEN DATE '2010-01-01' AND DATE '2017-12-27'
                THEN 'out_of_range'
            WHEN {number("open")} IS NULL THEN 'missing_open'
            WHEN {number("high")} IS NULL THEN 'missing_high'
            WHEN {number("low")} IS NULL THEN 'missing_low'
            WHEN {number("close")} IS NULL THEN 'missing_close'
            WHEN {number("volume")} IS NULL THEN 'missing_volume' END AS reason
        FROM provider_bars)
    WHERE reason IS NOT NULL"""

MISSING_TICKERS = f"""
    SELECT *, if(delivered_rows = 0, 'no_rows_returned', 'no_usable_rows') AS reason FROM (
        SELECT ticker, name,
            (SELECT count(*) FROM provider_bars b WHERE upper(b.ticker) = n.ticker)
                AS delivered_rows
        FROM {TICKER_NAMES} n WHERE ticker NOT IN (SELECT ticker FROM {DELIVERIES}))"""

_LINES = r"list_filter(regexp_split_to_array(coalesce(body, ''), '\r?\n'), lambda x: x <> '')"
_FIELDS = {"open": "open", "high": "high", "low": "low", "close": "close"}
_FIELDS |= {"adjusted_close": "adj_close", "volume": "volume"}


def _normalize_field_name(expr: str) -> str:
    return rf"replace(lower(regexp_replace({expr}, '^\s+|\s+$', '', 'g')), ' ', '_')"


_FLAT_FILES = f"""(
    SELECT *, list_transform(string_split(lines[1], ','), lambda x: {_normalize_field_name("x")}) AS names
    FROM (SELECT file_id, upper(ticker) AS ticker, {_LINES} AS lines FROM provider_files))"""

_FLAT_FIELD_EXPRS = ", ".join(
    f"cells[list_position(names, '{header}')] AS {name}"
    for name, header in _FIELDS.items()
)
_TYPED_LINE_COLUMNS = f"file_id, line_no, {day('date')} AS date, ticker, " + ", ".join(
    f"{number(name)} AS {name}" for name in _FIELDS
)

FLAT_FILE_TEXT = f"""(
    SELECT file_id, line_no, ticker, {_FLAT_FIELD_EXPRS},
        cells[coalesce(list_position(names, 'date'), list_position(names, 'index'))] AS date
    FROM (
        SELECT file_id, ticker, names, unnest(range(1, len(lines))) AS line_no,
            string_split(unnest(lines[2:]), ',') AS cells
        FROM {_FLAT_FILES}))"""

FLAT_FILE_BARS = f"SELECT {_TYPED_LINE_COLUMNS} FROM {FLAT_FILE_TEXT}"

FILE_COLUMN_CHECK = f"""
    SELECT file_id, ticker,
        CASE WHEN len(lines) = 0 THEN 'empty' WHEN len(absent) > 0 THEN 'missing_columns'
            WHEN len(lines) = 1 THEN 'no_rows' ELSE 'ok' END AS status,
        nullif(array_to_string(absent, ', '), '') AS missing_columns,
        greatest(len(lines) - 1, 0) AS data_lines
    FROM (
        SELECT *, list_filter(['date', 'open', 'high', 'low', 'close', 'volume'], lambda c:
            names IS NULL
            OR NOT (list_contains(names, c) OR c = 'date' AND list_contains(names, 'index'))
        ) AS absent
        FROM {_FLAT_FILES})"""

_WIDE_FIELD_POSITIONS = ", ".join(
    f"min(place) FILTER (WHERE field = '{header}') AS {name}"
    for name, header in _FIELDS.items()
)

WIDE_FILE_TEXT = f"""(
    WITH files AS (SELECT file_id, tickers, {_LINES} AS lines FROM provider_wide),
    headers AS (
        SELECT file_id, tickers, unnest(range(1, greatest(len(a), len(b)) + 1)) AS place,
            unnest(a) AS one, unnest(b) AS two
        FROM (
            SELECT *, string_split(lines[1], ',') AS a, string_split(lines[2], ',') AS b
            FROM files)),
    owned AS (
        SELECT * FROM (
            SELECT file_id, tickers, place, 1 AS way, one AS ticker, {_normalize_field_name("two")} AS field
            FROM headers
            UNION ALL SELECT file_id, tickers, place, 2, two, {_normalize_field_name("one")} FROM headers)
        WHERE place > 1 AND list_contains(tickers, ticker)
        QUALIFY way = min(way) OVER (PARTITION BY file_id, ticker)),
    layouts AS (SELECT file_id, ticker, {_WIDE_FIELD_POSITIONS} FROM owned GROUP BY ALL),
    lines AS (
        SELECT file_id, unnest(range(1, len(lines) - 1)) AS line_no,
            string_split(unnest(lines[3:]), ',') AS cells
        FROM files)
    SELECT file_id, line_no, ticker, cells[1] AS date,
        {", ".join(f"cells[layouts.{name}] AS {name}" for name in _FIELDS)}
    FROM lines JOIN layouts USING (file_id))"""

WIDE_FILE_BARS = f"SELECT {_TYPED_LINE_COLUMNS} FROM {WIDE_FILE_TEXT}"

_FILE_BARS = f"""
    SELECT * REPLACE (upper(ticker) AS ticker)
    FROM (({FLAT_FILE_BARS}) UNION ALL ({WIDE_FILE_BARS}))"""

BACKFILLED_PRICES = f"""
    SELECT date, ticker, open, high, low, close, volume, adjusted_close, traded_value
    FROM {_clean_bars_sql(_FILE_BARS)}"""

LATEST_BARS = f"""
    SELECT date, ticker, open, high, low, close, volume, adjusted_close, traded_value, bar_id,
        fetched_at
    FROM {DELIVERIES}
    QUALIFY row_number() OVER (
        PARTITION BY date, ticker ORDER BY fetched_at DESC, bar_id DESC) = 1"""

BAR_VERSIONS = f"""
    WITH marked AS (
        SELECT *, (open, high, low, close, volume)
            IS DISTINCT FROM lag((open, high, low, close, volume)) OVER w AS revised
        FROM (SELECT DISTINCT * FROM {DELIVERIES})
        WINDOW w AS (PARTITION BY date, ticker ORDER BY fetched_at, bar_id)),
    numbered AS (
        SELECT *, {count_where("revised")}
            OVER (PARTITION BY date, ticker ORDER BY fetched_at, bar_id) AS version
        FROM marked),
    versions AS (
        SELECT date, ticker, version, open, high, low, close, volume, count(*) AS delivery_count,
            min(fetched_at) AS valid_from
        FROM numbered GROUP BY ALL)
    SELECT *, lead(valid_from) OVER (PARTITION BY date, ticker ORDER BY version) AS valid_to
    FROM versions"""

CLOSES_AS_OF = f"""
    WITH months AS (
        SELECT CAST(unnest(generate_series(
            DATE '2016-05-01', DATE '2017-12-01', INTERVAL 1 MONTH)) AS DATE) AS as_of),
    known AS (
        SELECT as_of, ticker, bar_id, date, close
        FROM months JOIN {DELIVERIES} ON epoch(fetched_at) < epoch(as_of)
        QUALIFY row_number() OVER (
            PARTITION BY as_of, ticker ORDER BY date DESC, fetched_at DESC, bar_id DESC) = 1)
    SELECT known.*, settled.close AS final_close
    FROM known JOIN ({LATEST_BARS}) settled USING (date, ticker)"""

CLOSE_RECONCILIATION = f"""
    WITH held AS (
        SELECT date, ticker, {rounded("arg_max(close, line_id)", 4)} AS own
        FROM {sessions()} GROUP BY date, ticker)
    SELECT ticker, {count_where("own = close")} AS matching, {count_where("own <> close")} AS differing,
        {count_where("close IS NULL")} AS only_stored, {count_where("own IS NULL")} AS only_delivered,
        max(abs(own - close)) AS max_difference
    FROM held FULL JOIN ({LATEST_BARS}) USING (date, ticker)
    WHERE date BETWEEN DATE '2016-04-03' AND DATE '2016-06-30' GROUP BY ticker"""

ADJUSTMENT_FACTOR_CHANGES = f"""
    SELECT *, abs(raw_return) > 15e-2 AND NOT abs(adjusted_return) > 15e-2 AS explains_jump FROM (
        SELECT date, ticker, lag(adjusted_close / close) OVER w AS previous_factor,
            adjusted_close / close AS factor, close / lag(close) OVER w - 1 AS raw_return,
            adjusted_close / lag(adjusted_close) OVER w - 1 AS adjusted_return
        FROM ({LATEST_BARS}) WHERE close > 0 AND adjusted_close > 0
        WINDOW w AS (PARTITION BY ticker ORDER BY date))
    WHERE abs(factor / previous_factor - 1) > 5e-3"""

FEED_PRICES = f"(SELECT bar_id AS line_id, * FROM ({LATEST_BARS}))"
TRIMMED_FEED_PRICES = f"(SELECT * FROM {FEED_PRICES} WHERE date >= DATE '2014-01-01')"

DELIVERY_LATENCY = f"""
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS bar_count,
        {count_where("arrived > 0")} AS late_bars, max(arrived) AS max_days_late,
        count(corrected) AS corrected_bars, max(corrected) AS max_days_to_correction
    FROM (
        SELECT date, min(delay) AS arrived, max(delay) FILTER (WHERE changes) AS corrected
        FROM (
            SELECT *, CAST(floor((epoch(fetched_at) - epoch(date)) / 86400) AS BIGINT) AS delay,
                close <> lag(close) OVER (
                    PARTITION BY date, ticker ORDER BY fetched_at, bar_id) AS changes
            FROM {DELIVERIES})
        GROUP BY date, ticker)
    GROUP BY 1"""
