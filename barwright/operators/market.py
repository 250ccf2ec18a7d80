"""Market-level indicators: an equal-weight index, breadth, and the regime derived from both.

Sessions are aggregated to one row per date before market-level windows sort them, so window size is
bounded by the number of dates. ``within`` lists grouping columns, such as the market; each group
gets its own index.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    isnotnull,
    lead,
    lit,
    product,
    raise_error,
    trunc,
    when,
)

from barwright.functions.numeric import round_scaled, round_columns
from barwright.functions.parsing import (
    as_date,
    as_number,
    normalize_ticker,
    extract_market_suffix,
)
from barwright.operators.prices import (
    safe_daily_return,
    compute_daily_returns,
    is_non_jump_return,
    sessions,
    build_ticker_series,
)
from barwright.operators.trend import with_sma, with_ticks
from barwright.plans.series import POSITION
from barwright.rules import (
    PRICE_DECIMALS,
    RATIO_DECIMALS,
    RISK_OFF,
    RISK_ON,
    UNAVAILABLE,
    JumpRules,
    RegimeRules,
)

_INDEX_LEVEL_COLUMNS = ("tasi_proxy_close", "tasi_proxy_sma200")


def compute_market_contributions(
    prices: DataFrame, rules: RegimeRules = RegimeRules(), within: Sequence[str] = ()
) -> DataFrame:
    """Compute each session's contribution to the daily index and breadth in one pass.

    ``measured`` is true once per date for a ticker that has a moving average, so counting it gives
    distinct tickers without another shuffle.
    """
    rows = with_ticks(sessions(prices, *within))
    series = build_ticker_series(rows, before=rules.sma_window, within=within)
    warm_up = rules.sma_window - 1
    series = series.with_columns(
        daily_return=safe_daily_return(series), seen=series.lag("date")
    )
    measured_expr = f"{POSITION} = {warm_up} or ({POSITION} > {warm_up} and seen < date) as measured"
    rows = with_sma(series, rules.sma_window).result()
    return rows.selectExpr(
        *within, "date", "daily_return", "above_sma200", measured_expr
    )


def compute_daily_totals(
    prices: DataFrame, rules: RegimeRules = RegimeRules(), within: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean return and the breadth numerator and denominator for each date."""
    by_date = compute_market_contributions(prices, rules, within).groupBy(
        *within, "date"
    )
    return by_date.agg(_mean_return(), *breadth_counts())


def breadth_counts() -> list[Column]:
    """Return aggregates that count tickers with a moving average and rows above it.

    They apply to the output of :func:`compute_market_contributions`.
    """
    return [
        expr("count_if(measured) as tickers_with_sma200"),
        expr("count_if(above_sma200 = 1) as tickers_above_sma200"),
    ]


def compute_index_levels(
    prices: DataFrame, rules: RegimeRules = RegimeRules()
) -> DataFrame:
    """Compute the unrounded equal-weight index and its trend, one row per date."""
    return with_index(
        compute_daily_returns(prices).groupBy("date").agg(_mean_return()), rules
    )


def with_index(
    daily_returns: DataFrame, rules: RegimeRules, within: Sequence[str] = ()
) -> DataFrame:
    """Compound daily mean returns into an index and compare it with its moving average."""
    date_window = Window.partitionBy(*within).orderBy("date")
    growth = product(col("equal_weight_return") + 1)
    level = (
        growth.over(date_window.rowsBetween(Window.unboundedPreceding, 0))
        * rules.index_base
    )
    sma_window = date_window.rowsBetween(1 - rules.index_window, 0)
    close_col = "tasi_proxy_close"
    # Clamp to the window minimum so rounding errors cannot put a flat index above its average.
    sma = greatest(avg(close_col).over(sma_window), F.min(close_col).over(sma_window))
    is_window_full = count(close_col).over(sma_window) == rules.index_window
    return (
        daily_returns.withColumn(close_col, level)
        .withColumns(
            {
                "tasi_proxy_sma200": when(is_window_full, sma),
                "regime_valid": is_window_full,
            }
        )
        .withColumn(
            "above_tasi_sma200",
            expr(f"regime_valid and {close_col} > tasi_proxy_sma200"),
        )
    )


def market_index(prices: DataFrame, rules: RegimeRules = RegimeRules()) -> DataFrame:
    """Build the published index table. Flags are computed before values are rounded."""
    return compute_index_levels(prices, rules).select(
        "date",
        *round_columns(RATIO_DECIMALS, "equal_weight_return"),
        *round_columns(PRICE_DECIMALS, *_INDEX_LEVEL_COLUMNS),
        "above_tasi_sma200",
        "regime_valid",
    )


def compare_index_without_jumps(
    prices: DataFrame,
    rules: RegimeRules = RegimeRules(),
    jump_rules: JumpRules = JumpRules(),
) -> DataFrame:
    """Compute the index with and without jumps, and flag dates where their trends differ.

    A bad close can add returns of +100% and then -50%, which do not cancel in an equal-weight mean.
    """
    is_non_jump = is_non_jump_return("daily_return", jump_rules)
    non_jump_mean = coalesce(avg(when(is_non_jump, col("daily_return"))), lit(0.0))
    daily_returns = (
        compute_daily_returns(prices)
        .groupBy("date")
        .agg(
            _mean_return(),
            non_jump_mean.alias("calm_return"),
            count_if(~is_non_jump).alias("jump_count"),
        )
    )
    non_jump_returns = with_index(daily_returns, rules).selectExpr(
        "date",
        "jump_count",
        "tasi_proxy_close as full_index",
        "above_tasi_sma200 as full_above",
        "calm_return as equal_weight_return",
    )
    return with_index(non_jump_returns, rules).selectExpr(
        "date",
        "jump_count",
        "full_index",
        "tasi_proxy_close as calm_index",
        "full_above != above_tasi_sma200 as trend_differs",
    )


def count_listing_changes(prices: DataFrame) -> DataFrame:
    """Count tickers traded per month, and those trading for the first or last time.

    This churn moves the index and breadth even when no price changes. Delistings are null in the
    final month because detecting them requires a later month.
    """
    month = col("month")
    ticker_window = Window.partitionBy("ticker")
    ticker_months = (
        sessions(prices)
        .select("ticker", trunc("date", "month").alias("month"))
        .distinct()
    )
    counts = (
        ticker_months.withColumns(
            {
                "first": F.min(month).over(ticker_window),
                "last": F.max(month).over(ticker_window),
            }
        )
        .groupBy("month")
        .agg(
            count("*").alias("traded_tickers"),
            count_if(month == col("first")).alias("listed_tickers"),
            count_if(month == col("last")).alias("delisted_tickers"),
        )
    )
    has_later_month = isnotnull(lead(month).over(Window.orderBy(month)))
    return counts.withColumn(
        "delisted_tickers", when(has_later_month, col("delisted_tickers"))
    )


def compute_market_breadth(moving_averages: DataFrame) -> DataFrame:
    """Compute daily breadth: rows above their moving average divided by distinct tickers."""
    flags = moving_averages.select(
        as_date(moving_averages).alias("date"),
        normalize_ticker().alias("ticker"),
        as_number(moving_averages, "above_sma200").alias("above"),
    )
    counts = (
        flags.dropna()
        .groupBy("date")
        .agg(
            count_distinct("ticker").alias("tickers_with_sma200"),
            expr("count_if(above != 0) as tickers_above_sma200"),
        )
    )
    return counts.withColumn("breadth", _breadth())


def label_regime(
    index: DataFrame, breadth: DataFrame, rules: RegimeRules = RegimeRules()
) -> DataFrame:
    """Label each index date with its regime. Evaluation fails on duplicate dates in either table."""
    daily_breadth = _require_unique_dates(breadth.select("date", "breadth"), "breadth")
    daily_metrics = _require_unique_dates(index, "index").join(
        daily_breadth, "date", "left"
    )
    return select_regime_columns(_with_regime_label(daily_metrics, rules))


def compute_regime_from_totals(
    totals: DataFrame, rules: RegimeRules = RegimeRules(), within: Sequence[str] = ()
) -> DataFrame:
    """Derive the unrounded index, breadth and regime label from :func:`compute_daily_totals`."""
    return _with_regime_label(
        with_index(totals, rules, within).withColumn("breadth", _breadth()), rules
    )


def select_regime_columns(
    daily_metrics: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Select the columns of the published regime table, rounding the index levels."""
    regime_cols = ("above_tasi_sma200", "breadth", "regime_valid", "regime")
    return daily_metrics.select(
        *within,
        "date",
        *round_columns(PRICE_DECIMALS, *_INDEX_LEVEL_COLUMNS),
        *regime_cols,
    )


def compute_market_regime(
    prices: DataFrame, rules: RegimeRules = RegimeRules(), within: Sequence[str] = ()
) -> DataFrame:
    """Compute the market regime for each date directly from prices."""
    return select_regime_columns(
        compute_regime_from_totals(
            compute_daily_totals(prices, rules, within), rules, within
        ),
        within,
    )


def compute_regime_by_market(
    prices: DataFrame, rules: RegimeRules = RegimeRules()
) -> DataFrame:
    """Compute a separate index, breadth and regime for each market suffix."""
    return compute_market_regime(
        prices.withColumn("market", extract_market_suffix()), rules, within=["market"]
    )


def is_risk_on(breadth_threshold: Column | float) -> Column:
    """Check whether the index is above its moving average and breadth exceeds the threshold."""
    return col("above_tasi_sma200") & (col("breadth") > breadth_threshold)


def _mean_return() -> Column:
    return expr("coalesce(avg(daily_return), 0d) as equal_weight_return")


def _breadth() -> Column:
    return round_scaled(
        "try_divide(tickers_above_sma200, tickers_with_sma200)", RATIO_DECIMALS
    )


def _with_regime_label(daily_metrics: DataFrame, rules: RegimeRules) -> DataFrame:
    label = (
        when(~col("regime_valid"), UNAVAILABLE)
        .when(is_risk_on(rules.breadth_threshold), RISK_ON)
        .otherwise(RISK_OFF)
    )
    return daily_metrics.fillna({"breadth": 0.0}).withColumn("regime", label)


def _require_unique_dates(df: DataFrame, table_name: str) -> DataFrame:
    duplicate_error = raise_error(
        concat(lit(f"the {table_name} repeats "), col("date").cast("string"))
    )
    with_counts = df.withColumn("uses", count("*").over(Window.partitionBy("date")))
    return with_counts.where(
        when(col("uses") > 1, duplicate_error).otherwise(True)
    ).drop("uses")
