"""Row-level data quality checks that list the stored rows and runs counted in the report."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    expr,
    struct,
    when,
)

from barwright.functions.numeric import round_scaled
from barwright.operators.ingest import traded_value
from barwright.operators.prices import (
    coerce_prices,
    get_row_key_columns,
    sessions,
    build_ticker_series,
)
from barwright.plans.joins import lookup_join
from barwright.plans.sizing import materialize_if_needed
from barwright.rules import MONEY_DECIMALS
from barwright.sources.schemas import BAR_FIELDS, PRICE_FIELDS

# Predicates that identify invalid bars. A comparison with null never triggers a violation.
SIGN_VIOLATIONS = {f"{name}_not_positive": f"{name} <= 0" for name in PRICE_FIELDS}
RANGE_VIOLATIONS = {
    "high_less_than_low": "high < low",
    "open_outside_high_low": "open < low or open > high",
    "close_outside_high_low": "close < low or close > high",
}


def find_price_violations(prices: DataFrame) -> DataFrame:
    """Return one row for each integrity rule that a stored row violates."""
    rules = SIGN_VIOLATIONS | RANGE_VIOLATIONS
    violations = array(
        *(when(expr(condition), name) for name, condition in rules.items())
    )
    return (
        coerce_prices(prices)
        .where(" or ".join(rules.values()))
        .select("line_id", explode(violations).alias("violation"), "date", "ticker")
        .where("violation is not null")
    )


def find_duplicate_keys(prices: DataFrame) -> DataFrame:
    """Find duplicate (date, ticker) keys. A ``version_count`` of 1 means the bars are identical.

    The keys are identified first, so price columns are only shuffled for the duplicate rows.
    """
    # Wrapping the join key in a struct makes the join null-safe for dates and tickers.
    join_key = struct("date", "ticker").alias("key")
    typed_prices = coerce_prices(prices)
    duplicate_keys = materialize_if_needed(
        typed_prices.groupBy("date", "ticker")
        .count()
        .where("count > 1")
        .select(join_key)
    )
    return (
        lookup_join(
            typed_prices.select("*", join_key), duplicate_keys, "key", "left_semi"
        )
        .groupBy("date", "ticker")
        .agg(
            count("*").alias("row_count"),
            count_distinct(struct(*BAR_FIELDS)).alias("version_count"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
        )
    )


def find_traded_value_mismatches(prices: DataFrame) -> DataFrame:
    """Find rows whose stored traded value is null or differs from close * volume, to the cent."""
    traded_values = coerce_prices(prices).select(
        *get_row_key_columns(prices),
        round_scaled("traded_value", MONEY_DECIMALS).alias("stored_value"),
        traded_value().alias("expected_value"),
    )
    return traded_values.where(
        "expected_value is not null and not stored_value <=> expected_value"
    )


def find_missing_sessions(prices: DataFrame) -> DataFrame:
    """Find gaps in each ticker's series, measured in dates on which any other ticker has a close."""
    session_rows = sessions(prices)
    calendar = session_rows.select("date").distinct()
    # The calendar has one row per date, so the unpartitioned window and the broadcasts stay small.
    calendar = broadcast(
        calendar.withColumn("day", count("*").over(Window.orderBy("date")))
    )
    series = build_ticker_series(session_rows, before=1)
    date_pairs = series.with_columns(
        last_seen=series.lag("date"), resumed=col("date")
    ).result()
    return (
        date_pairs.join(calendar.toDF("last_seen", "from_day"), "last_seen")
        .join(calendar.toDF("resumed", "to_day"), "resumed")
        .selectExpr(
            "ticker", "last_seen", "resumed", "to_day - from_day - 1 as missing_count"
        )
        .where("missing_count > 0")
    )


def find_stale_price_runs(prices: DataFrame, min_sessions: int = 5) -> DataFrame:
    """Find runs of at least ``min_sessions`` equal closes, indicating a suspension or stale feed."""
    if min_sessions < 2:
        raise ValueError("a run of equal closes needs min_sessions of at least 2")
    series = build_ticker_series(sessions(prices, "volume"), before=1, after=1)
    close = col("close")
    stale_series = series.with_columns(
        opens=~close.eqNullSafe(series.lag(close)),
        continues=close == series.lead(close),
    ).where("continues or not opens")
    runs = (
        stale_series.number_runs("run", starts="opens")
        .groupBy("ticker", "run")
        .agg(
            expr("max(if(opens, line_id, null)) as start_line_id"),
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("session_count"),
            F.max("close").alias("close"),
            expr("count_if(volume = 0) as zero_volume_count"),
        )
    )
    return runs.where(col("session_count") >= min_sessions).select(
        "start_line_id",
        "ticker",
        "start_date",
        "end_date",
        "session_count",
        "close",
        "zero_volume_count",
    )
