"""Moving averages of the close.

Simple moving averages sum integer ticks rather than floating-point prices, so a mean on a rounding
boundary rounds deterministically across clusters and runs.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, collect_list, count, expr, lit, when

from barwright.functions.numeric import from_ticks, to_ticks
from barwright.operators.prices import (
    get_row_key_columns,
    sessions,
    build_ticker_series,
)
from barwright.plans.series import POSITION, RollingSum, Series
from barwright.rules import PRICE_DECIMALS, SMA_WINDOW, require_positive

# As a double, e ** -746 underflows to zero, while e ** 200 can weight any price without overflow.
_UNDERFLOW_EXPONENT = 746
_SAFE_EXPONENT = 200


def with_ticks(rows: DataFrame) -> DataFrame:
    """Add the close as an integer ``ticks`` column, as required by :func:`with_sma`."""
    return rows.withColumn("ticks", to_ticks("close", PRICE_DECIMALS))


def with_sma(series: Series, window: int = SMA_WINDOW) -> Series:
    """Round the close and add ``sma200`` and ``above_sma200``, both null during the warm-up."""
    series = _with_moving_averages(series, {"sma200": window})
    return series.with_columns(above_sma200=expr("int(close > sma200)"))


def moving_average(prices: DataFrame, window: int = SMA_WINDOW) -> DataFrame:
    """Compute the SMA and whether the close is above it for each session with a full window."""
    require_positive(window=window)
    series = with_sma(
        build_ticker_series(sessions(prices), before=window - 1, derive=with_ticks),
        window,
    )
    full_window_rows = series.result().where(col(POSITION) >= window - 1)
    return full_window_rows.select(
        *get_row_key_columns(prices), "close", "sma200", "above_sma200"
    )


def compute_moving_averages(
    prices: DataFrame, windows: Sequence[int] = (20, 50, 100, 200)
) -> DataFrame:
    """Compute one ``sma<window>`` column per window for every session, using a single sort."""
    require_positive(windows=min(windows))
    series = build_ticker_series(with_ticks(sessions(prices)), before=max(windows) - 1)
    sma_windows = {f"sma{window}": window for window in windows}
    return (
        _with_moving_averages(series, sma_windows)
        .result()
        .select(*get_row_key_columns(prices), "close", *sma_windows)
    )


def find_crossovers(prices: DataFrame, window: int = SMA_WINDOW) -> DataFrame:
    """Find the sessions where the close crosses its SMA, and how long each crossover lasts."""
    require_positive(window=window)
    series = with_sma(
        build_ticker_series(with_ticks(sessions(prices)), before=window, after=1),
        window,
    )
    series = series.with_columns(
        crosses=col("above_sma200") != series.lag("above_sma200"), ends=series.is_last()
    )
    key_cols = get_row_key_columns(prices)
    crossover_cols = [name for name in key_cols if name != "ticker"] + [
        "close",
        "sma200",
    ]
    runs = (
        series.number_runs("crossing", starts="crosses")
        .where("crossing > 0")
        .groupBy("ticker", "crossing", "above_sma200")
        .agg(
            *(
                expr(f"max(if(crosses, {name}, null)) as {name}")
                for name in crossover_cols
            ),
            count("*").alias("sessions_held"),
            F.max("ends").alias("still_open"),
        )
    )
    direction = "if(above_sma200 = 1, 'up', 'down') as direction"
    return runs.selectExpr(
        *key_cols, direction, "close", "sma200", "sessions_held", "still_open"
    )


def compute_ema(prices: DataFrame, window: int = SMA_WINDOW) -> DataFrame:
    """Compute the EMA over each ticker's full history, seeded with the first SMA.

    The close minus the EMA follows the recurrence ``gap = decay * (previous gap + price change)``.
    This unrolls to a cumulative sum of price changes weighted by powers of ``decay``, which a
    window function can compute. To prevent overflow, the exponent resets in each block of rows
    (``era``), and the final gaps of earlier blocks are decayed and carried over.
    """
    if window < 2:
        raise ValueError("an exponential mean needs a window of at least 2")
    decay = 1 - 2 / (window + 1)
    block_size = int(_SAFE_EXPONENT / -math.log(decay))
    lookback = window + math.ceil(_UNDERFLOW_EXPONENT / -math.log(decay))

    series = build_ticker_series(sessions(prices), before=lookback)
    position = col(POSITION)
    steps_since_seed = f"greatest({POSITION} - {window - 1}, 0)"
    weight = when(position < window, position / window).otherwise(decay)
    series = series.with_columns(
        push=weight * (col("close") - series.lag("close")),
        era=expr(f"{steps_since_seed} div {block_size}"),
        age=expr(f"{steps_since_seed} % {block_size}"),
    )

    cumulative_frame = (Window.unboundedPreceding, Window.currentRow)
    decay_power = F.pow(lit(decay), "age")
    block_cumsum = F.sum(col("push") / decay_power).over(
        series.split_by("era").window.rowsBetween(*cumulative_frame)
    )
    series = series.with_columns(own_gap=decay_power * block_cumsum)

    preceding_window = series.window.orderBy("era", *series.order).rowsBetween(
        cumulative_frame[0], -1
    )
    block_end_gaps = collect_list(when(col("age") == block_size - 1, col("own_gap")))
    series = series.with_columns(era_ends=block_end_gaps.over(preceding_window))
    carryover_gap = aggregate(
        "era_ends", lit(0.0), lambda acc, gap: acc * decay**block_size + gap
    )
    ema = col("close") - col("own_gap") - decay_power * decay * carryover_gap
    full_window_rows = series.result().where(position >= window - 1)
    return full_window_rows.select(
        *get_row_key_columns(prices), "close", ema.alias("ema200")
    )


def diff_moving_averages(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return rows of ``after`` that are new or differ from ``before``. Both need unique keys."""
    previous = before.selectExpr(
        "date", "ticker", "close as old_close", "sma200 as previous_sma200"
    )
    return (
        after.join(previous, ["date", "ticker"], "left")
        .where("not (close <=> old_close and sma200 <=> previous_sma200)")
        .selectExpr(
            "date",
            "ticker",
            "if(old_close is null, 'inserted', 'updated') as change",
            "close",
            "sma200",
            "above_sma200",
            "previous_sma200",
        )
    )


def _with_moving_averages(series: Series, windows: dict[str, int]) -> Series:
    rolling_sums = {
        name: RollingSum("ticks", size, mean=name) for name, size in windows.items()
    }
    sma_cols = {name: from_ticks(name, PRICE_DECIMALS) for name in windows}
    close = from_ticks("ticks", PRICE_DECIMALS)
    return series.with_rolling(**rolling_sums).with_columns(close=close, **sma_cols)
