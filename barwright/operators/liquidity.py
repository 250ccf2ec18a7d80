"""Liquidity screen: check whether a ticker's average traded value qualifies it for ranking."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from barwright.functions.numeric import from_ticks, round_scaled, to_ticks
from barwright.operators.prices import (
    get_row_key_columns,
    sessions,
    build_ticker_series,
)
from barwright.plans.series import RollingMax, RollingSum, Series
from barwright.rules import MONEY_DECIMALS, PRICE_DECIMALS, MomentumRules


def get_traded_sessions(prices: DataFrame, *columns: str) -> DataFrame:
    """Return sessions with a non-null volume, with :func:`with_amounts` applied."""
    return with_amounts(sessions(prices, *columns, required=["volume"]))


def with_amounts(rows: DataFrame) -> DataFrame:
    """Round the close and recompute the traded value.

    The stored traded value is not trusted. ``cents`` holds the recomputed value in whole cents.
    """
    amounts = {
        "cents": to_ticks("close * volume", MONEY_DECIMALS),
        "traded_value": round_scaled("close * volume", MONEY_DECIMALS),
        "close": round_scaled("close", PRICE_DECIMALS),
    }
    return rows.withColumns(amounts)


def with_liquidity(
    series: Series, rules: MomentumRules, **extra_stats: RollingSum | RollingMax
) -> Series:
    """Add the average traded value and ``liquid``, which is false until the window is full.

    Rolling statistics in ``extra_stats`` are computed in the same passes.
    """
    window_size = rules.liquidity_window
    rolling_cents = RollingSum("cents", window_size, mean="avg_traded_value_20d")
    return series.with_rolling(window_cents=rolling_cents, **extra_stats).with_columns(
        avg_traded_value_20d=from_ticks("avg_traded_value_20d", MONEY_DECIMALS),
        liquid=coalesce(
            _meets_threshold(rules.liquidity_threshold, window_size), lit(False)
        ),
    )


def select_liquidity_columns(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the liquidity table's columns from sessions processed by :func:`with_liquidity`."""
    value_cols = ("close", "volume", "traded_value", "avg_traded_value_20d", "liquid")
    return rows.select(*get_row_key_columns(rows), *value_cols, *extra_cols)


def liquidity(prices: DataFrame, rules: MomentumRules = MomentumRules()) -> DataFrame:
    """Return each session with its average traded value and whether it meets the threshold."""
    return select_liquidity_columns(_build_liquidity_series(prices, rules).result())


def find_liquidity_spells(
    prices: DataFrame, rules: MomentumRules = MomentumRules()
) -> DataFrame:
    """Return one row per run of consecutive liquid sessions for each ticker."""
    series = _build_liquidity_series(prices, rules)
    series = series.with_columns(
        enters=~series.lag("liquid").eqNullSafe(True), ends=series.is_last()
    )
    return (
        series.where("liquid")
        .number_runs("spell_no", starts="enters")
        .groupBy("ticker", "spell_no")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("session_count"),
            F.max("avg_traded_value_20d").alias("peak_avg_traded_value"),
            F.max("ends").alias("still_open"),
        )
    )


def sweep_liquidity_thresholds(
    prices: DataFrame,
    thresholds: Sequence[int] = (
        1_000_000,
        5_000_000,
        20_000_000,
        50_000_000,
        100_000_000,
    ),
    rules: MomentumRules = MomentumRules(),
) -> DataFrame:
    """Count tickers with a rolling average, and those that pass, per date and threshold."""
    threshold_aggs = [
        struct(
            lit(threshold).cast("long").alias("threshold"),
            count("window_cents").alias("measured_tickers"),
            count_if(_meets_threshold(threshold, rules.liquidity_window)).alias(
                "liquid_tickers"
            ),
        )
        for threshold in sorted(set(thresholds))
    ]
    return (
        _build_liquidity_series(prices, rules)
        .result()
        .groupBy("ticker", "date")
        .agg(F.max("window_cents").alias("window_cents"))
        .groupBy("date")
        .agg(array(*threshold_aggs).alias("passing"))
        .select("date", inline("passing"))
    )


def _build_liquidity_series(prices: DataFrame, rules: MomentumRules) -> Series:
    series = build_ticker_series(
        get_traded_sessions(prices), before=rules.liquidity_window, after=1
    )
    return with_liquidity(series, rules)


def _meets_threshold(threshold: float, window_size: int) -> Column:
    """Compare sums rather than means to avoid division rounding errors at the threshold."""
    return col("window_cents") >= float(
        Decimal(str(threshold)) * 10**MONEY_DECIMALS * window_size
    )
