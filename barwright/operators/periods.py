"""Weekly and monthly bars aggregated from daily bars."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    lag,
    max_by,
    min_by,
    struct,
    try_divide,
    try_sum,
)

from barwright.functions.numeric import from_ticks, to_ticks
from barwright.operators.prices import get_row_id_columns, sessions
from barwright.plans.sizing import measure_groups
from barwright.rules import MONEY_DECIMALS
from barwright.sources.schemas import BAR_FIELDS

# SQL for the first calendar day of the period containing ``date``. Weeks start on Sunday.
PERIOD_STARTS = {
    "week": "date_sub(date, dayofweek(date) - 1)",
    "month": "trunc(date, 'month')",
}


def period_bars(prices: DataFrame) -> DataFrame:
    """Aggregate complete daily bars into one bar per ticker and week or month.

    Complete rows are deduplicated by date and ticker, keeping the last line even if its prices are
    implausible. Traded value is recomputed and summed in whole cents. ``period_return`` compares
    the close with the ticker's previous bar of the same period type, regardless of gaps; it is null
    if there is no such bar or its close is zero. Partial periods are included.
    """
    map_entries = ", ".join(
        f"'{period}', {start}" for period, start in PERIOD_STARTS.items()
    )
    period_window = Window.partitionBy("ticker", "period").orderBy("period_start")
    return (
        _deduplicate_daily_bars(prices)
        .selectExpr("*", f"explode(map({map_entries})) as (period, period_start)")
        .groupBy("period", "period_start", "ticker")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("session_count"),
            min_by("open", "date").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", "date").alias("close"),
            try_sum("volume").alias("volume"),
            F.sum(to_ticks("close * volume", MONEY_DECIMALS)).alias("traded_value"),
        )
        .withColumn("traded_value", from_ticks("traded_value", MONEY_DECIMALS))
        .withColumn(
            "period_return", try_divide("close", lag("close").over(period_window)) - 1
        )
    )


def _deduplicate_daily_bars(prices: DataFrame) -> DataFrame:
    """Return one complete row per date and ticker, partitioned by ticker for downstream steps.

    If a ticker is skewed, deduplicate before repartitioning to cap it at one row per calendar day.
    """
    sessions_df = sessions(
        prices, required=[name for name in BAR_FIELDS if name != "close"]
    )
    ticker_groups = measure_groups(sessions_df, "ticker")
    if ticker_groups.fit:
        sessions_df = ticker_groups.spread(sessions_df.repartition("ticker"))
    latest_row = F.max(struct(*get_row_id_columns(sessions_df), *BAR_FIELDS)).alias(
        "line"
    )
    daily_bars = (
        sessions_df.groupBy("ticker", "date")
        .agg(latest_row)
        .select("ticker", "date", "line.*")
    )
    return daily_bars if ticker_groups.fit else daily_bars.repartition("ticker")
