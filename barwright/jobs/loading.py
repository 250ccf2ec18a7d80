"""Jobs that ingest provider data. Each overwrites its existing output."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from barwright.functions.parsing import ISO_DATES, normalize_ticker
from barwright.jobs.outputs import SORT_KEYS, publish_tables
from barwright.operators.consolidation import (
    backfill_candidates,
    consolidate,
    feed_candidates,
    stored_candidates,
)
from barwright.operators.ingest import (
    filter_complete_bars,
    filter_to_universe,
    filter_bars_by_date,
    find_rejected_bars,
)
from barwright.plans.ordering import sort_globally
from barwright.plans.scratch import scratch_scope
from barwright.rules import INGEST_START
from barwright.sources.provider_files import flat_bars, scan_landed_files, wide_bars
from barwright.sources.schemas import BAR_COLUMNS, DELIVERY_COLUMNS
from barwright.sources.storage import Path
from barwright.sources.tables import (
    Output,
    Source,
    check_targets,
    publish,
    read_table_with_line_ids,
    read_table,
    require_sources,
)

_PROBE_ROW_LIMIT = 50


@scratch_scope()
def ingest(
    spark: SparkSession,
    source: Source,
    universe: Source,
    target: Path,
    *,
    start: date | None = INGEST_START,
    end: date | None = None,
    keep_adjusted_close: bool = False,
) -> dict[str, int]:
    """Clean delivered bars and publish the daily price table for the configured tickers.

    ``end`` is exclusive and defaults to today. Tickers without bars are skipped.
    """
    check_targets(spark, [target], [source, universe], replace=True)
    bars = read_table(spark, source, BAR_COLUMNS)
    tickers = read_table(spark, universe, ["ticker"])
    bars_in_range = filter_bars_by_date(bars.drop("fetched_at"), start, end)
    return _publish_prices(bars_in_range, tickers, target, keep_adjusted_close)


@scratch_scope()
def ingest_files(
    spark: SparkSession,
    universe: Source,
    target: Path,
    *,
    landed_folder: Path | None = None,
    flat_files: Source | None = None,
    wide_files: Source | None = None,
    start: date | None = INGEST_START,
    end: date | None = None,
) -> dict[str, int]:
    """Load flat or wide backfill files into a single price table with adjusted closes.

    Accepts a folder of ``<ticker>.csv`` files, or tables with one file's contents per row. Files
    that are empty, contain an error message or lack a column are skipped without failing the job.
    """
    check_targets(
        spark, [target], [landed_folder, flat_files, wide_files, universe], replace=True
    )
    backfills = _read_backfill_bars(spark, landed_folder, flat_files, wide_files)
    if not backfills:
        raise ValueError(
            "give at least one of landed_folder, flat_files and wide_files"
        )
    bars = reduce(DataFrame.unionByName, backfills)
    tickers = read_table(spark, universe, ["ticker"])
    return _publish_prices(
        filter_bars_by_date(bars, start, end), tickers, target, keep_adjusted_close=True
    )


@scratch_scope()
def build_history(
    spark: SparkSession,
    universe: Source,
    target: Path,
    *,
    feed: Source | None = None,
    stored: Source | None = None,
    landed_folder: Path | None = None,
    flat_files: Source | None = None,
    wide_files: Source | None = None,
    date_formats: Sequence[str] = ISO_DATES,
    start: date | None = None,
    end: date | None = None,
) -> dict[str, int]:
    """Build a price history from the feed, stored prices and backfill files, in that precedence.

    Outputs one complete bar per date and configured ticker, with its source and a flag for
    conflicting closes. Date strings may use any of ``date_formats``. Without ``start`` there is no
    lower bound; ``end`` is exclusive and defaults to today. Invalid files are skipped.
    """
    files = (landed_folder, flat_files, wide_files)
    check_targets(spark, [target], [feed, stored, *files, universe], replace=True)
    require_sources(spark, [feed, stored, *files, universe])
    inputs = [
        (backfill_candidates, bars)
        for bars in _read_backfill_bars(spark, *files, date_formats)
    ]
    if stored is not None:
        inputs.append(
            (stored_candidates, read_table_with_line_ids(spark, stored, BAR_COLUMNS))
        )
    if feed is not None:
        inputs.append((feed_candidates, read_table(spark, feed, DELIVERY_COLUMNS)))
    if not inputs:
        raise ValueError("give at least one of feed, stored and the backfill files")
    candidate_dfs = (
        to_candidates(filter_bars_by_date(bars, start, end, date_formats))
        for to_candidates, bars in inputs
    )
    candidates = reduce(DataFrame.unionByName, candidate_dfs)
    tickers = read_table(spark, universe, ["ticker"])
    _require_usable_bar(candidates, tickers)
    history = consolidate(candidates, tickers)
    return publish_tables({"prices": history}, {"prices": target}, replace=True)


@scratch_scope()
def quarantine(
    spark: SparkSession,
    source: Source,
    universe: Source,
    target: Path,
    *,
    start: date | None = INGEST_START,
    end: date | None = None,
) -> dict[str, int]:
    """Publish the bars rejected by ingest, with their raw values and the rejection reason."""
    check_targets(spark, [target], [source, universe], replace=True)
    bars = read_table(spark, source, BAR_COLUMNS)
    tickers = read_table(spark, universe, ["ticker"])
    return publish(
        [Output(find_rejected_bars(bars, tickers, start, end), target)], replace=True
    )


def _read_backfill_bars(
    spark: SparkSession,
    landed_folder: Path | None,
    flat_files: Source | None,
    wide_files: Source | None,
    date_formats: Sequence[str] = ISO_DATES,
) -> list[DataFrame]:
    """Return a DataFrame of parsed bars for each backfill source provided."""
    inputs = []
    if landed_folder is not None:
        inputs.append((flat_bars, scan_landed_files(spark, landed_folder)))
    if flat_files is not None:
        inputs.append(
            (flat_bars, read_table(spark, flat_files, ["file_id", "ticker", "body"]))
        )
    if wide_files is not None:
        inputs.append(
            (wide_bars, read_table(spark, wide_files, ["file_id", "tickers", "body"]))
        )
    return [parse(files, date_formats) for parse, files in inputs]


def _publish_prices(
    bars: DataFrame, universe: DataFrame, target: Path, keep_adjusted_close: bool
) -> dict[str, int]:
    _require_usable_bar(filter_complete_bars(bars), universe)
    # Parse numbers after the sort, which scans its input twice (first to sample range boundaries).
    sort_keys = [key for key in SORT_KEYS["prices"] if key in bars.columns]
    prices = filter_complete_bars(
        sort_globally(filter_to_universe(bars, universe), sort_keys),
        keep_adjusted_close,
    )
    return publish([Output(prices, target)], replace=True)


def _require_usable_bar(complete_bars: DataFrame, universe: DataFrame) -> None:
    """Raise if no configured ticker has a usable bar, since an empty table implies a feed outage.

    Checking the first few ``complete_bars`` is usually enough; otherwise falls back to a full scan.
    """
    tickers = complete_bars.select(normalize_ticker().alias("ticker"))
    sample_tickers = {ticker for (ticker,) in tickers.take(_PROBE_ROW_LIMIT)}
    if (
        universe.where(normalize_ticker().isin(sample_tickers)).isEmpty()
        and filter_to_universe(tickers, universe).isEmpty()
    ):
        raise ValueError("no configured ticker has a usable bar")
