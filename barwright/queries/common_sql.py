"""SQL fragments shared by the DuckDB reference queries.

The queries are deliberately naive, using whole-partition windows and pairwise joins, so that they
stay independent of the techniques used in the Spark code they are compared against.
"""

SERIES = "PARTITION BY ticker ORDER BY date, line_id"
TRIMMED_PRICES = "(SELECT * FROM prices WHERE date >= DATE '2014-01-01')"
TICKER_NAMES = (
    "(SELECT upper(ticker) AS ticker, min(name) AS name FROM universe GROUP BY 1)"
)


def last(window_size: int) -> str:
    return f"({SERIES} ROWS {window_size - 1} PRECEDING)"


def number(expr: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    parsed = f"TRY_CAST(trim({expr}, ' ') AS DOUBLE)"
    matches_format = f"regexp_full_match({expr}, '{pattern}')"
    return f"CASE WHEN {matches_format} AND abs({parsed}) < 1e18 THEN {parsed} END"


def day(expr: str) -> str:
    matches_format = (
        f"regexp_full_match({expr}, ' *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} *')"
    )
    return f"CASE WHEN {matches_format} AND trim({expr}) >= '0001' THEN TRY_CAST(trim({expr}) AS DATE) END"


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def ticks(expr: str, decimals: int) -> str:
    scaled = f"(({expr}) * 1e{decimals})"
    is_tie = f"abs({scaled} - trunc({scaled})) = 0.5"
    return f"(CASE WHEN {is_tie} THEN 2 * round({scaled} / 2) ELSE round({scaled}) END)"


def rounded(expr: str, decimals: int) -> str:
    return f"({ticks(expr, decimals)} / 1e{decimals})"


def rounded_exact(expr: str, decimals: int) -> str:
    """Return SQL that rounds a double based on its exact binary value."""
    return f"CAST(printf('%.{decimals}f', {expr}) AS DOUBLE)"


def exact_mean(tick_sum: str, count: int, decimals: int) -> str:
    """Return SQL for the mean of ``count`` tick values, rounded half to even in integer math."""
    quotient = f"abs({tick_sum}) // {count}"
    twice_remainder = f"2 * (abs({tick_sum}) % {count})"
    round_up = f"CAST({twice_remainder} + ({quotient}) % 2 > {count} AS INTEGER)"
    return (
        f"(CAST(sign({tick_sum}) * ({quotient} + {round_up}) AS DOUBLE) / 1e{decimals})"
    )


def ratio(numerator: str, denominator: str) -> str:
    return f"""(CASE WHEN {denominator} <> 0 THEN {numerator} / {denominator}
        WHEN {denominator} = 0 AND {numerator} <> 0 THEN sign({numerator}) * CAST('inf' AS DOUBLE) END)"""


def typed_prices(source: str = "prices") -> str:
    double_columns = ("open", "high", "low", "close", "traded_value")
    finite_exprs = ", ".join(
        f"{finite_or_null(name)} AS {name}" for name in double_columns
    )
    return f"(SELECT line_id, date, upper(ticker) AS ticker, volume, {finite_exprs} FROM {source})"


def sessions(source: str = "prices") -> str:
    return f"""(SELECT * FROM {typed_prices(source)}
        WHERE date IS NOT NULL AND ticker IS NOT NULL AND close IS NOT NULL)"""


def returns(source: str = "prices") -> str:
    return f"""(
        SELECT *, {ratio("close", "prev_close")} - 1 AS daily_return,
            close / nullif(prev_close, 0) - 1 AS plain_return,
            {ratio("in_1", "close")} - 1 AS next_1d_return,
            {ratio("in_3", "close")} - 1 AS next_3d_return
        FROM (
            SELECT *, row_number() OVER w - 1 AS session_index, lag(close) OVER w AS prev_close,
                lag(date) OVER w AS prev_date, lead(close) OVER w AS in_1,
                lead(close, 3) OVER w AS in_3
            FROM {sessions(source)} WINDOW w AS ({SERIES})))"""


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"
