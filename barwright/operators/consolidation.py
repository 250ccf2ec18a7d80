"""Merge backfill files, stored prices and the feed into one deduplicated price history.

Each source provides *candidates*: complete, rounded bars with a ``standing`` struct that sets their
priority within and across sources. A single aggregation selects the highest-priority bars, so a
frequently fetched ticker is reduced map-side to one row per date in each task, before the only
shuffle of the candidates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, unix_micros

from barwright.functions.parsing import as_count, normalize_ticker
from barwright.operators.ingest import (
    filter_complete_bars,
    traded_value,
    cast_delivery_columns,
)
from barwright.operators.prices import get_row_id_columns
from barwright.sources.schemas import BAR_FIELDS

# Ordered from lowest to highest priority.
SOURCES = ("backfill", "stored", "feed")


def backfill_candidates(lines: DataFrame) -> DataFrame:
    """Return complete bars from dated backfill lines; later files, then lines, take priority."""
    return _build_candidates(
        lines, "backfill", as_count(lines, "file_id"), col("line_no")
    )


def stored_candidates(prices: DataFrame) -> DataFrame:
    """Return complete bars from dated stored prices; later rows take priority."""
    row_id = next(
        (as_count(prices, name) for name in get_row_id_columns(prices)), lit(0)
    )
    return _build_candidates(prices, "stored", lit(0), row_id)


def feed_candidates(bars: DataFrame) -> DataFrame:
    """Return complete bars from dated feed rows; later fetches, then higher IDs, take priority."""
    typed_bars = cast_delivery_columns(bars)
    return _build_candidates(
        typed_bars, "feed", unix_micros("fetched_at"), col("bar_id")
    )


def consolidate(candidates: DataFrame, universe: DataFrame) -> DataFrame:
    """Deduplicate to the highest-priority candidate per date and configured ticker.

    Ties are broken by the greatest open, high, low, close and volume, in that order. ``source`` is
    the selected bar's source, ``candidate_count`` counts all candidates including duplicates, and
    ``close_conflict`` flags whether their closes differ.
    """
    deduplicated = candidates.groupBy("date", "ticker").agg(
        F.max(struct("standing", *BAR_FIELDS)).alias("winner"),
        count("*").alias("candidate_count"),
        (F.min("close") != F.max("close")).alias("close_conflict"),
    )
    # Each ticker now has one row per date, so this join has no hot key. Spark pushes it below the
    # aggregation if the universe is small enough to broadcast.
    universe_bars = deduplicated.join(
        universe.select(normalize_ticker().alias("ticker")), "ticker", "left_semi"
    )
    return universe_bars.select("*", "winner.*").select(
        "date",
        "ticker",
        *BAR_FIELDS,
        traded_value().alias("traded_value"),
        lit(list(SOURCES))[col("standing.trust")].alias("source"),
        "candidate_count",
        "close_conflict",
    )


def _build_candidates(
    bars: DataFrame, source: str, batch_id: Column, row_id: Column
) -> DataFrame:
    priority = struct(
        lit(SOURCES.index(source)).alias("trust"),
        batch_id.cast("long").alias("batch"),
        row_id.cast("long").alias("line"),
    )
    complete_bars = filter_complete_bars(bars, carry=[priority.alias("standing")])
    return complete_bars.select(
        "date", normalize_ticker().alias("ticker"), *BAR_FIELDS, "standing"
    )
