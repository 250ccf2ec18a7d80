"""DuckDB SQL for the data quality queries."""

from barwright.queries.common_sql import (
    SERIES,
    rounded_exact,
    returns,
    rounded,
    sessions,
    count_where,
    typed_prices,
)
from barwright.queries.feed_sql import COERCED_BARS

_PRICE_COLUMNS = ("open", "high", "low", "close")
_RANGE_CHECKS = {
    "high_less_than_low": "high < low",
    "open_outside_high_low": "open < low OR open > high",
    "close_outside_high_low": "close < low OR close > high",
}


def _reversal_sql(forward_return: str, threshold: str = "15e-2") -> str:
    opposite_sign = f"sign({forward_return}) = -sign(daily_return)"
    return f"coalesce({opposite_sign} AND abs({forward_return}) > {threshold}, false)"


def _quality_flags_sql(threshold: str = "15e-2") -> str:
    is_jump = f"coalesce(abs(daily_return) > {threshold}, false)"
    is_reversed = f"{_reversal_sql('next_1d_return', threshold)} OR {_reversal_sql('next_3d_return', threshold)}"
    return f"""{is_jump} AS jump, {is_jump} AND ({is_reversed}) AS reversal,
        coalesce(close < low OR close > high, false) AS outside"""


_GRADE = f"""CASE WHEN bool_or(outside OR reversal) OR {count_where("jump")} >= 5 THEN 'unreliable'
    WHEN bool_or(jump) THEN 'usable_with_warnings' ELSE 'clean' END"""


def suspicious_moves_sql(source: str) -> str:
    return f"""
        SELECT line_id, date, ticker, {rounded("prev_close", 4)} AS previous_close,
            {rounded("close", 4)} AS close, {rounded("daily_return", 6)} AS daily_return
        FROM {returns(source)} r WHERE abs(r.daily_return) > 15e-2"""


def ticker_quality_sql(source: str) -> str:
    return f"""
        SELECT ticker, count(*) AS row_count, {count_where("jump")} AS suspicious_moves_count,
            {count_where("outside")} AS close_outside_range_count, min(date) AS first_date,
            max(date) AS last_date, {_GRADE} AS quality_status
        FROM (SELECT *, {_quality_flags_sql()} FROM {returns(source)}) GROUP BY ticker"""


def quality_report_sql(source: str, eighth_column: str = "traded_value") -> str:
    def check_sql(section: str, check: str, query_tail: str) -> str:
        return f"""SELECT '{section}' AS section, '{check}' AS "check", {query_tail}"""

    date_range = "min(date) AS first_date, max(date) AS last_date"
    issue_stats = f"count(*) AS issue_count, {date_range}"
    trading_day_count = "count(DISTINCT date) AS trading_day_count"
    move_stats = f"""{issue_stats}, min(daily_return) AS min_value, max(daily_return) AS max_value,
        'threshold=+/-15.00%' AS notes FROM moves"""
    column_labels = {
        name: name for name in ("date", "ticker", *_PRICE_COLUMNS, "volume")
    }
    check_queries = [
        check_sql(
            "summary",
            "dataset_rows",
            f"{issue_stats}, {trading_day_count}, 'unique_tickers=' || count(DISTINCT ticker) AS notes FROM typed",
        ),
        check_sql(
            "coverage",
            "trading_day_count",
            f"""ticker, 0 AS issue_count, {trading_day_count}, {date_range}
            FROM typed WHERE ticker IS NOT NULL GROUP BY ticker""",
        ),
        *(
            check_sql(
                "missing_values",
                "missing_values",
                f"""'{label}' AS "column", count(*) AS issue_count
                FROM typed WHERE {name} IS NULL""",
            )
            for name, label in (column_labels | {"traded_value": eighth_column}).items()
        ),
        *(
            check_sql(
                "price_integrity",
                "price_less_or_equal_zero",
                f"""'{name}' AS "column", {issue_stats},
                (SELECT {rounded_exact(f"min({name})", 6)} FROM typed) AS min_value,
                (SELECT {rounded_exact(f"max({name})", 6)} FROM typed) AS max_value
                FROM typed WHERE {name} <= 0""",
            )
            for name in _PRICE_COLUMNS
        ),
        *(
            check_sql(
                "price_integrity", check, f"{issue_stats} FROM typed WHERE {condition}"
            )
            for check, condition in _RANGE_CHECKS.items()
        ),
        check_sql(
            "duplicates",
            "duplicate_date_ticker",
            f"{issue_stats} FROM (FROM typed QUALIFY count(*) OVER (PARTITION BY date, ticker) > 1)",
        ),
        check_sql("returns", "suspicious_daily_return", move_stats),
        check_sql(
            "returns",
            "suspicious_daily_return_by_ticker",
            f"ticker, {move_stats} GROUP BY ticker",
        ),
    ]
    return f"""
        WITH audited AS MATERIALIZED (FROM {source}), typed AS {typed_prices("audited")},
            moves AS ({suspicious_moves_sql("audited")})
        SELECT section, "check", ticker, "column", issue_count, trading_day_count, first_date,
            last_date, min_value, max_value, notes
        FROM ({" UNION ALL BY NAME ".join(check_queries)})"""


SUSPICIOUS_MOVES = suspicious_moves_sql("prices")
TICKER_QUALITY = ticker_quality_sql("prices")
QUALITY_REPORT = quality_report_sql("prices")
FEED_QUALITY_REPORT = quality_report_sql(
    f"(SELECT *, bar_id AS line_id, adjusted_close AS traded_value FROM ({COERCED_BARS}))",
    eighth_column="adj_close",
)

ADJUSTMENT_AUDIT = f"""
    WITH jumps AS (SELECT * FROM {returns()} WHERE abs(daily_return) > 15e-2),
    explained AS (
        SELECT *, concat_ws('|',
            CASE WHEN {_reversal_sql("next_1d_return")} THEN 'likely_adjustment_issue_reversal_1d'
                WHEN {_reversal_sql("next_3d_return")} THEN 'likely_adjustment_issue_reversal_3d' END,
            CASE WHEN count(*) OVER (PARTITION BY ticker ORDER BY session_index
                RANGE BETWEEN 5 PRECEDING AND 5 FOLLOWING) > 1
                THEN 'clustered_within_5_trading_days' END) AS reasons
        FROM jumps)
    SELECT line_id, ticker, date, {rounded("close", 4)} AS close,
        {rounded("prev_close", 4)} AS prev_close, {rounded("daily_return", 6)} AS daily_return,
        {rounded("next_1d_return", 6)} AS next_1d_return,
        {rounded("next_3d_return", 6)} AS next_3d_return,
        if(reasons = '', 'isolated_suspicious_move', reasons) AS suspected_reason
    FROM explained"""

JUMP_CLUSTERS = f"""
    WITH jumps AS (
        SELECT *, session_index - lag(session_index) OVER ({SERIES}) AS gap
        FROM {returns()} WHERE abs(daily_return) > 15e-2)
    SELECT ticker, cluster_id, min(date) AS first_date, max(date) AS last_date,
        count(*) AS cluster_size, max(session_index) - min(session_index) + 1 AS session_span
    FROM (SELECT *, {count_where("gap > 5")} OVER ({SERIES}) AS cluster_id FROM jumps) GROUP BY ALL"""

_PRICES_BY_CUTOFF_DATE = f"""(
    SELECT * REPLACE (CAST(cut_date AS VARCHAR) || ticker AS ticker) FROM prices JOIN (
        SELECT DISTINCT CAST(date_trunc('quarter', date) AS DATE) AS cut_date FROM {sessions()})
    ON date >= cut_date)"""

CUT_DATE_REVIEW = f"""
    SELECT CAST(ticker[:10] AS DATE) AS cut_date, CAST(sum(row_count) AS BIGINT) AS session_count,
        CAST(sum(suspicious_moves_count) AS BIGINT) AS jump_count,
        {count_where("quality_status = 'clean'")} AS clean_tickers,
        {count_where("quality_status = 'usable_with_warnings'")} AS warning_tickers,
        {count_where("quality_status = 'unreliable'")} AS unreliable_tickers
    FROM ({ticker_quality_sql(_PRICES_BY_CUTOFF_DATE)}) GROUP BY 1"""

JUMP_THRESHOLD_SWEEP = f"""
    WITH grid AS (
        FROM (VALUES (5), (10), (15), (20), (30)) a(threshold_pct),
            (VALUES (3), (5), (10)) b(cluster_gap)),
    flagged AS (SELECT *, {_quality_flags_sql("threshold_pct / 1e2")} FROM {returns()}, grid),
    counted AS (
        SELECT *, {count_where("jump")} OVER (
            PARTITION BY threshold_pct, cluster_gap, ticker ORDER BY session_index
            ROWS BETWEEN cluster_gap PRECEDING AND cluster_gap FOLLOWING) AS nearby
        FROM flagged),
    tickers AS (
        SELECT threshold_pct, cluster_gap, {count_where("jump")} AS jumps,
            {count_where("reversal")} AS reversals, {count_where("jump AND nearby > 1")} AS clustered,
            {_GRADE} AS grade
        FROM counted GROUP BY threshold_pct, cluster_gap, ticker)
    SELECT threshold_pct, cluster_gap, CAST(coalesce(sum(jumps), 0) AS BIGINT) AS jump_count,
        CAST(coalesce(sum(reversals), 0) AS BIGINT) AS reversal_count,
        CAST(coalesce(sum(clustered), 0) AS BIGINT) AS clustered_count,
        {count_where("grade = 'unreliable'")} AS unreliable_tickers
    FROM grid LEFT JOIN tickers USING (threshold_pct, cluster_gap) GROUP BY ALL"""

PRICE_VIOLATIONS = " UNION ALL ".join(
    f"SELECT line_id, '{name}' AS violation, date, ticker FROM {typed_prices()} WHERE {condition}"
    for name, condition in (
        {f"{column}_not_positive": f"{column} <= 0" for column in _PRICE_COLUMNS}
        | _RANGE_CHECKS
    ).items()
)

DUPLICATE_KEYS = f"""
    SELECT date, ticker, count(*) AS row_count,
        count(DISTINCT (open, high, low, close, volume)) AS version_count,
        min(line_id) AS first_line_id, max(line_id) AS last_line_id
    FROM {typed_prices()} GROUP BY date, ticker HAVING count(*) > 1"""

TRADED_VALUE_MISMATCHES = f"""
    SELECT line_id, date, ticker, {rounded("traded_value", 2)} AS stored_value,
        {rounded("close * volume", 2)} AS expected_value
    FROM {typed_prices()}
    WHERE close IS NOT NULL AND volume IS NOT NULL
        AND stored_value IS DISTINCT FROM expected_value"""

MISSING_SESSIONS = f"""
    SELECT ticker, prev_date AS last_seen, date AS resumed, count(*) AS missing_count
    FROM (SELECT * FROM {returns()} WHERE date - prev_date > 1)
    JOIN (SELECT DISTINCT date AS open_day FROM {sessions()})
        ON open_day > prev_date AND open_day < date
    GROUP BY ALL"""

STALE_PRICE_RUNS = f"""
    SELECT arg_min(line_id, session_index) AS start_line_id, ticker, min(date) AS start_date,
        max(date) AS end_date, count(*) AS session_count, close,
        {count_where("volume = 0")} AS zero_volume_count
    FROM (
        SELECT *, session_index
            - row_number() OVER (PARTITION BY ticker, close ORDER BY session_index) AS run
        FROM {returns()})
    GROUP BY ticker, close, run HAVING count(*) >= 5"""

MIRRORED_TICKER_GROUPS = f"""
    WITH RECURSIVE bars AS (SELECT * FROM {sessions()} WHERE volume > 0),
    links AS MATERIALIZED (
        SELECT a.ticker, b.ticker AS other
        FROM bars a JOIN bars b USING (date, open, high, low, close, volume)
        WHERE a.ticker <> b.ticker GROUP BY ALL HAVING count(DISTINCT date) >= 5),
    reach AS (
        SELECT ticker, other FROM links
        UNION SELECT reach.ticker, links.other FROM reach JOIN links ON reach.other = links.ticker)
    SELECT ticker, min(other) AS group_ticker, count(*) AS group_size,
        (SELECT count(*) FROM links WHERE links.ticker = reach.ticker) AS link_count
    FROM reach GROUP BY ticker"""

UNADJUSTED_SPLITS = f"""
    WITH ratios AS (
        SELECT unnest([part, 1 / part]) AS split_ratio
        FROM (SELECT unnest([5 / 4, 4 / 3, 3 / 2, 2, 5 / 2, 3, 4, 5, 10]) AS part)),
    lasting AS (
        SELECT * FROM {returns()}
        QUALIFY lead(date, 10) OVER ({SERIES}) IS NOT NULL AND {count_where("abs(daily_return) > 15e-2")}
            OVER ({SERIES} ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING) = 1)
    SELECT line_id, date, ticker, prev_close, open, close, split_ratio
    FROM lasting JOIN ratios ON abs(prev_close / nullif(open, 0) / split_ratio - 1) <= 2e-2
    WHERE abs(daily_return) > 15e-2 AND close > 0 AND prev_close > 0"""

COERCED_PRICES = f"""
    SELECT line_id, date, ticker, open, high, low, close, volume, traded_value
    FROM {typed_prices()}"""


def _count_with_date_range(alias: str, condition: str) -> str:
    return f"""{count_where(condition)} AS {alias},
        min(date) FILTER ({condition}) AS {alias}_first_date,
        max(date) FILTER ({condition}) AS {alias}_last_date"""


_IS_VALID_SESSION = "date IS NOT NULL AND ticker IS NOT NULL AND close IS NOT NULL"
_VIOLATION_CHECKS = {"repeated_rows": "copies > 1"} | {
    f"{col}_not_positive": f"{col} <= 0" for col in _PRICE_COLUMNS
}
_PROFILED_COLUMNS = ("date", "ticker", *_PRICE_COLUMNS, "volume", "traded_value")

TICKER_PROFILE = f"""
    SELECT ticker, count(*) AS row_count, count(DISTINCT date) AS date_count,
        min(date) AS first_date, max(date) AS last_date, {_count_with_date_range("sessions", _IS_VALID_SESSION)},
        {count_where(f"{_IS_VALID_SESSION} AND (close < low OR close > high)")} AS sessions_outside,
        {", ".join(_count_with_date_range(*check) for check in (_VIOLATION_CHECKS | _RANGE_CHECKS).items())},
        {", ".join(f"count(*) - count({name}) AS missing_{name}" for name in _PROFILED_COLUMNS)},
        {", ".join(f"min({name}) AS min_{name}, max({name}) AS max_{name}" for name in _PRICE_COLUMNS)}
    FROM (SELECT *, count(*) OVER (PARTITION BY date, ticker) AS copies FROM {typed_prices()})
    GROUP BY ticker"""
