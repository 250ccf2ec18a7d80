"""Input table schemas and the column groups shared by operators."""

from pyspark.sql import Column, DataFrame

from barwright.functions.parsing import as_count, as_date, as_number

PRICE_FIELDS = ("open", "high", "low", "close")
BAR_FIELDS = (*PRICE_FIELDS, "volume")
BAR_COLUMNS = ("date", "ticker", *BAR_FIELDS)
DELIVERY_COLUMNS = ("bar_id", "fetched_at", *BAR_COLUMNS)
PRICE_COLUMNS = (*BAR_COLUMNS, "traded_value")

# Tiebreaker columns for rows with the same date and ticker, in order of preference.
ROW_IDS = ("line_id", "bar_id")

SCHEMAS = {
    "universe": "ticker string, name string",
    "provider_bars": (
        "bar_id bigint, fetched_at timestamp, ticker string, date string, open string,"
        " high string, low string, close string, adj_close string, volume string"
    ),
    "provider_files": "file_id bigint, ticker string, body string",
    "provider_wide": "file_id bigint, tickers array<string>, body string",
    "prices": (
        "line_id bigint, date date, ticker string, open double, high double, low double,"
        " close double, volume bigint, traded_value double"
    ),
    "rank_archive": "date string, ticker string, rank string",
    "regime_archive": (
        "line_id bigint, date string, above_tasi_sma200 string, breadth string,"
        " regime_valid string, regime string"
    ),
}

_PRICE_PARSERS = {
    "date": as_date,
    **dict.fromkeys((*ROW_IDS, "volume"), as_count),
    **dict.fromkeys((*PRICE_FIELDS, "adjusted_close", "traded_value"), as_number),
}


def typed_price_columns(prices: DataFrame) -> dict[str, Column]:
    """Return a typed expression for each known date or numeric column present in ``prices``."""
    names = (name for name in prices.columns if name in _PRICE_PARSERS)
    return {name: _PRICE_PARSERS[name](prices, name) for name in names}


def parse_price_text(prices: DataFrame) -> DataFrame:
    """Parse string-typed price columns, such as those read from CSV, leaving others unchanged."""
    dtypes = dict(prices.dtypes)
    exprs = typed_price_columns(prices)
    return prices.withColumns(
        {name: exprs[name] for name in exprs if dtypes[name] == "string"}
    )
