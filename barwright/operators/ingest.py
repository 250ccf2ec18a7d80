"""Parse the provider's raw text bars into clean prices for the configured tickers."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_date,
    isnotnull,
    isnull,
    lit,
    when,
)

from barwright.functions.numeric import round_scaled, round_columns
from barwright.functions.parsing import (
    ISO_DATES,
    as_count,
    as_date,
    as_number,
    normalize_ticker,
)
from barwright.plans.joins import lookup_join
from barwright.plans.rows import with_columns_evaluated_once
from barwright.plans.sizing import is_small
from barwright.rules import INGEST_START, MONEY_DECIMALS, PRICE_DECIMALS
from barwright.sources.schemas import BAR_FIELDS, PRICE_FIELDS

_DELIVERY_COLUMNS = ("bar_id", "fetched_at")


def get_configured_tickers(universe: DataFrame) -> DataFrame:
    """Deduplicate the universe by upper-cased ticker, keeping the name that sorts first."""
    name = col("name") if "name" in universe.columns else lit(None).cast("string")
    return universe.groupBy(normalize_ticker().alias("ticker")).agg(
        F.min(name).alias("name")
    )


def coerce_bars(bars: DataFrame) -> DataFrame:
    """Cast raw bar columns. Unparseable values become null; nothing is rounded or dropped."""
    numeric_columns = _parse_numeric_columns(bars, adjusted=True)
    return bars.select(
        *_get_delivery_columns(bars),
        as_date(bars).alias("date"),
        normalize_ticker().alias("ticker"),
        *(value.alias(name) for name, value in numeric_columns.items()),
    )


def clean_bars(
    bars: DataFrame,
    universe: DataFrame,
    start: date | None = INGEST_START,
    end: date | None = None,
    keep_adjusted_close: bool = False,
) -> DataFrame:
    """Return complete, rounded bars for configured tickers in the date range ``[start, end)``.

    ``start=None`` includes all history. ``end`` is exclusive and defaults to today, whose bar is
    not yet final. Duplicates and implausible prices are kept for the audits to detect.
    """
    if is_small(universe):
        filtered_bars = filter_bars_by_date(
            filter_to_universe(bars, universe), start, end
        )
        return filter_complete_bars(filtered_bars, keep_adjusted_close)
    # A large universe needs a shuffle join. Parse first so that only the numeric values used
    # downstream are shuffled. Use an inner join, as Spark would push a semi join below the parsing.
    normalized_bars = bars.withColumn("ticker", normalize_ticker())
    typed_bars = filter_complete_bars(
        filter_bars_by_date(normalized_bars, start, end), keep_adjusted_close
    )
    tickers = get_configured_tickers(universe).select("ticker")
    matched_bars = lookup_join(
        typed_bars, tickers, "ticker", "inner", sized_like=normalized_bars
    )
    return matched_bars.withColumn("traded_value", traded_value()).select(
        typed_bars.columns
    )


def filter_to_universe(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Upper-case tickers and keep only the bars whose ticker is in the universe."""
    normalized_bars = bars.withColumn("ticker", normalize_ticker())
    return lookup_join(
        normalized_bars,
        universe.select(normalize_ticker().alias("ticker")),
        "ticker",
        "left_semi",
    )


def filter_bars_by_date(
    bars: DataFrame,
    start: date | None,
    end: date | None,
    formats: Sequence[str] = ISO_DATES,
) -> DataFrame:
    """Parse the date column and keep the bars in the range ``[start, end)``."""
    typed_bars = with_columns_evaluated_once(
        bars, {"date": as_date(bars, formats=formats)}
    )
    return typed_bars.where(_is_in_date_range(start, end))


def cast_delivery_columns(bars: DataFrame) -> DataFrame:
    """Cast ``bar_id`` and ``fetched_at``, which are strings when the feed is read from CSV."""
    fetched_at = col("fetched_at").try_cast("timestamp")
    return bars.withColumns(
        {"bar_id": as_count(bars, "bar_id"), "fetched_at": fetched_at}
    )


def filter_complete_bars(
    bars: DataFrame, keep_adjusted_close: bool = False, carry: Sequence[Column] = ()
) -> DataFrame:
    """Cast and round bars, dropping those missing a price or volume and preserving input order."""
    numeric_columns = _parse_numeric_columns(bars, keep_adjusted_close) | {
        "volume": as_count(bars, "volume")
    }
    complete_bars = with_columns_evaluated_once(bars, numeric_columns).dropna(
        subset=list(BAR_FIELDS)
    )
    return complete_bars.select(
        *_get_delivery_columns(bars),
        *carry,
        "date",
        "ticker",
        *round_columns(PRICE_DECIMALS, *PRICE_FIELDS),
        "volume",
        *(
            round_columns(PRICE_DECIMALS, "adjusted_close")
            if keep_adjusted_close
            else ()
        ),
    ).withColumn("traded_value", traded_value())


def traded_value() -> Column:
    """Return close times volume, rounded to the cent."""
    return round_scaled("close * volume", MONEY_DECIMALS)


def find_rejected_bars(
    bars: DataFrame,
    universe: DataFrame,
    start: date | None = INGEST_START,
    end: date | None = None,
) -> DataFrame:
    """Return the rows :func:`clean_bars` drops, with ``raw_`` input columns and the reason."""
    raw_columns = {
        f"raw_{name}": col(name)
        for name in bars.columns
        if name not in _DELIVERY_COLUMNS
    }
    tickers = get_configured_tickers(universe).select(
        "ticker", lit(True).alias("configured")
    )
    joined_bars = lookup_join(
        bars.withColumns(raw_columns).withColumn("ticker", normalize_ticker()),
        tickers,
        "ticker",
    )
    reason = (
        when(isnull("ticker"), "missing_ticker")
        .when(isnull("configured"), "not_in_universe")
        .when(isnull("date"), "missing_date")
        .when(~_is_in_date_range(start, end), "out_of_range")
    )
    for name in BAR_FIELDS:
        reason = reason.when(isnull(as_number(bars, name)), f"missing_{name}")
    parsed_bars = with_columns_evaluated_once(joined_bars, {"date": as_date(bars)})
    flagged_bars = with_columns_evaluated_once(parsed_bars, {"reason": reason})
    return flagged_bars.where("reason is not null").select(
        *_get_delivery_columns(bars), *raw_columns, "reason"
    )


def find_missing_tickers(
    bars: DataFrame,
    universe: DataFrame,
    start: date | None = INGEST_START,
    end: date | None = None,
) -> DataFrame:
    """Return configured tickers with no usable bars, and whether any rows were delivered."""
    is_usable = _is_in_date_range(start, end)
    for name in BAR_FIELDS:
        is_usable &= isnotnull(as_number(bars, name))
    row_counts = (
        bars.withColumns({"ticker": normalize_ticker(), "date": as_date(bars)})
        .groupBy("ticker")
        .agg(
            count("*").alias("delivered_rows"), count_if(is_usable).alias("usable_rows")
        )
    )
    reason = when(col("delivered_rows") == 0, "no_rows_returned").otherwise(
        "no_usable_rows"
    )
    return (
        get_configured_tickers(universe)
        .join(row_counts, "ticker", "left")
        .fillna(0, ["delivered_rows", "usable_rows"])
        .where("usable_rows = 0")
        .select("ticker", "name", "delivered_rows", reason.alias("reason"))
    )


def _get_delivery_columns(bars: DataFrame) -> list[str]:
    return [name for name in _DELIVERY_COLUMNS if name in bars.columns]


def _parse_numeric_columns(bars: DataFrame, adjusted: bool) -> dict[str, Column]:
    """Parse the numeric columns as doubles. The adjusted close is null if the provider omits it."""
    numeric_columns = {name: as_number(bars, name) for name in PRICE_FIELDS}
    if adjusted:
        names = [
            name for name in ("adj_close", "adjusted_close") if name in bars.columns
        ]
        null_double = lit(None).cast("double")
        numeric_columns["adjusted_close"] = (
            as_number(bars, names[0]) if names else null_double
        )
    return numeric_columns | {"volume": as_number(bars, "volume")}


def _is_in_date_range(start: date | None, end: date | None) -> Column:
    before_end = col("date") < (end or current_date())
    return (col("date") >= start) & before_end if start else before_end
