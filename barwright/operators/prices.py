"""Transformations for the price table and its sessions.

A session is a valid row in a ticker's time series. Windows count sessions, not days, so gaps are
skipped and never filled. Rows with the same date are separate sessions, ordered by ``line_id`` if
present, else ``bar_id``. A table with neither must be unique by date and ticker, or evaluation fails.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    desc,
    expr,
    last_day,
    trunc,
    try_divide,
    when,
)

from barwright.functions.numeric import change
from barwright.functions.parsing import as_date, normalize_ticker
from barwright.plans.joins import lookup_join
from barwright.plans.scratch import materialize
from barwright.plans.series import POSITION, Series
from barwright.plans.sizing import Groups, measure_groups
from barwright.rules import CUTOFF_DATE, JumpRules
from barwright.sources.schemas import ROW_IDS, typed_price_columns


def get_row_id_columns(df: DataFrame) -> list[str]:
    """Return the tiebreaker column for rows with the same date and ticker, if there is one."""
    return [name for name in ROW_IDS if name in df.columns][:1]


def get_row_key_columns(df: DataFrame) -> list[str]:
    """Return the columns that identify a session."""
    return [
        *get_row_id_columns(df),
        *(name for name in ("date", "ticker") if name in df.columns),
    ]


def coerce_prices(prices: DataFrame) -> DataFrame:
    """Cast the price columns that are present and uppercase the ticker, keeping every row.

    Unparseable strings, NaN and infinities become null.
    """
    return prices.withColumns(
        typed_price_columns(prices) | {"ticker": normalize_ticker()}
    )


def trim_history(prices: DataFrame, start: date = CUTOFF_DATE) -> DataFrame:
    """Keep rows dated ``start`` or later. Values are unchanged and extra columns pass through."""
    return prices.withColumn("date", as_date(prices)).where(col("date") >= start)


def sessions(
    prices: DataFrame, *columns: str, required: Sequence[str] = ()
) -> DataFrame:
    """Return typed rows whose date, ticker, close and ``required`` columns are all non-null."""
    filtered_df = prices.where("ticker is not null")
    typed_df = coerce_prices(
        filtered_df.select(*get_row_key_columns(prices), "close", *columns, *required)
    )
    return typed_df.dropna(subset=["date", "close", *required])


def build_ticker_series(
    df: DataFrame,
    before: int = 0,
    after: int = 0,
    within: Sequence[str] = (),
    sizes: DataFrame | None = None,
    derive: Callable[[DataFrame], DataFrame] | None = None,
) -> Series:
    """Order each ticker's sessions for windows of ``before`` preceding and ``after`` following rows.

    Passing ``sizes``, the row ``count`` of each series, avoids the scan that detects skew.
    ``derive`` adds row-level columns after the shuffle so they do not increase its size.
    """
    keys = (*within, "ticker")
    if get_row_id_columns(df):
        groups = measure_groups(df, *keys, sizes=sizes)
        df = derive(groups.spread(df)) if derive else groups.spread(df)
        return Series.of(df, groups, ["date", *get_row_id_columns(df)], before, after)
    if derive:
        df = derive(df.repartition(*keys))
    # With one row per date, series length is bounded by the number of calendar days.
    series = Series.of(df, Groups(keys), ["date"])
    duplicate_error = (
        "raise_error(concat(ticker, ' repeats ', date, ' in a table without line_id'))"
    )
    validated = series.with_columns(_repeats=col("date") == series.lag("date"))
    validated = validated.where(f"if(_repeats, {duplicate_error}, true)")
    return replace(series, rows=validated.rows.drop("_repeats"))


def get_earliest_change_dates(changed_df: DataFrame) -> DataFrame:
    """Return each ticker in ``changed_df`` with its earliest date as ``changed_from``."""
    earliest_date = F.min(as_date(changed_df)).alias("changed_from")
    return changed_df.groupBy(normalize_ticker().alias("ticker")).agg(earliest_date)


def filter_to_recompute_window(
    df: DataFrame, changes: DataFrame, lookback: int
) -> DataFrame:
    """Return the sessions needed to recompute each ticker in ``changes`` from ``changed_from``.

    Keeps sessions from that date onward, plus enough whole months to cover ``lookback`` earlier
    sessions regardless of gaps. Older history is used only to count dates.
    """
    day_count = bit_count(bit_or(expr("shiftleft(1L, day(date))"))).alias("days")
    month_desc_window = Window.partitionBy("ticker").orderBy(desc("month"))
    unchanged_days = when(
        last_day("month") < col("changed_from"), col("days")
    ).otherwise(0)
    start_dates = materialize(
        df.groupBy("ticker", trunc("date", "month").alias("month"))
        .agg(day_count)
        .join(changes, "ticker")
        .withColumn(
            "covered", F.sum(unchanged_days).over(month_desc_window) - unchanged_days
        )
        .where(col("covered") < max(lookback, 1))
        .groupBy("ticker")
        .agg(F.min("month").alias("needed_from"))
    )
    (earliest_date,) = start_dates.agg(F.min("needed_from")).first()
    recent_df = lookup_join(
        df.where(col("date") >= earliest_date), start_dates, "ticker", "inner"
    )
    return recent_df.where("date >= needed_from").drop("needed_from")


def with_returns(series: Series) -> Series:
    """Add the daily return and the forward returns over one and three sessions."""
    return series.with_columns(
        prev_close=series.lag("close"),
        close_in_1=series.lead("close"),
        close_in_3=series.lead("close", 3),
    ).with_columns(
        daily_return=change("close", "prev_close"),
        next_1d_return=change("close_in_1", "close"),
        next_3d_return=change("close_in_3", "close"),
    )


def compute_session_returns(prices: DataFrame) -> DataFrame:
    """Compute each session's position, previous close, daily return and forward returns."""
    series = with_returns(build_ticker_series(sessions(prices), before=1, after=3))
    return_columns = ("daily_return", "next_1d_return", "next_3d_return")
    return series.result().select(
        *get_row_key_columns(prices), POSITION, "close", "prev_close", *return_columns
    )


def safe_daily_return(series: Series) -> Column:
    """Compute the daily return for use in statistics; null if the previous close is zero."""
    return try_divide("close", series.lag("close")) - 1


def is_non_jump_return(
    daily_return: Column | str, rules: JumpRules = JumpRules()
) -> Column:
    """Check that a return is non-null and within the jump threshold, so it is safe for modeling."""
    return F.abs(daily_return) <= rules.threshold


def compute_daily_returns(prices: DataFrame) -> DataFrame:
    """Return every session with its :func:`safe_daily_return` as ``daily_return``."""
    series = build_ticker_series(sessions(prices), before=1)
    returns = series.with_columns(daily_return=safe_daily_return(series)).result()
    return returns.select(*get_row_key_columns(prices), "daily_return")
