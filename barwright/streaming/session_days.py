"""Per-ticker session calendar, used to prune the bar partitions that a micro-batch reads.

A calendar has one row per ticker. Its ``days`` column maps each month to a bitmap of session days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    map_from_entries,
    struct,
)


def extend_calendar(calendar: DataFrame | None, bars: DataFrame) -> DataFrame:
    """Merge the dates in ``bars`` into the calendar. This operation is idempotent."""
    bitmaps = bars.selectExpr(
        "ticker", "trunc(date, 'month') as month", "1L << day(date) as days"
    )
    if calendar is not None:
        bitmaps = bitmaps.union(calendar.select("ticker", explode("days")))
    return (
        bitmaps.groupBy("ticker", "month")
        .agg(bit_or("days").alias("days"))
        .groupBy("ticker")
        .agg(map_from_entries(collect_list(struct("month", "days"))).alias("days"))
    )


def get_affected_months(
    calendar: DataFrame, changes: DataFrame, lookback: int
) -> DataFrame:
    """Return each ticker's months from ``changed_from`` to ``changed_to`` in the ``date`` column.

    The range is extended to cover ``lookback`` sessions on each side, even if the series has gaps.
    """
    count_before_expr = """bit_count(case when last_day(date) < changed_from then days
        when date < changed_from then days & ((1L << day(changed_from)) - 1) else 0 end)"""
    count_after_expr = """bit_count(case when date > changed_to then days
        when last_day(date) > changed_to then days >> (day(changed_to) + 1) else 0 end)"""
    cumulative_window = Window.partitionBy("ticker").orderBy("date")
    intervening_sessions = greatest(
        F.sum(expr(count_before_expr)).over(Window.partitionBy("ticker"))
        - F.sum(expr(count_before_expr)).over(cumulative_window),
        F.sum(expr(count_after_expr)).over(cumulative_window) - expr(count_after_expr),
    )
    return (
        calendar.join(changes, "ticker")
        .select(*changes.columns, explode("days").alias("date", "days"))
        .withColumn("nearer", intervening_sessions)
        .where(col("nearer") < max(lookback, 1))
        .select(*changes.columns, "date")
    )
