"""Provider feed queries: parsing, ingestion and revisions."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from barwright.functions.parsing import normalize_ticker
from barwright.jobs import loading
from barwright.operators import ingest, revisions
from barwright.plans.sizing import measure_groups
from barwright.queries.dataset import (
    RUN_DATE,
    load_all_prices,
    load_bars_and_universe,
    create_target_paths,
    table,
)
from barwright.sources import provider_files

# The month range for point-in-time queries, and the dates covered by both stored prices and feed.
AS_OF_MONTHS = (date(2016, 5, 1), date(2017, 12, 1))
OVERLAP_DATE_RANGE = (date(2016, 4, 3), date(2016, 6, 30))


def coerce_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Cast all provider bars to typed columns, setting unparseable values to null."""
    return ingest.coerce_bars(table(spark, folder, "provider_bars"))


def job_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingest job and return the cleaned prices for the configured tickers."""
    (target,) = create_target_paths(spark, "prices")
    loading.ingest(spark, *load_bars_and_universe(spark, folder), target, end=RUN_DATE)
    return spark.read.parquet(target)


def rejected_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quarantined bars, each with the first matching ingest rejection reason."""
    (target,) = create_target_paths(spark, "quarantine")
    loading.quarantine(
        spark, *load_bars_and_universe(spark, folder), target, end=RUN_DATE
    )
    return spark.read.parquet(target).select(
        "bar_id", "raw_ticker", "raw_date", "reason"
    )


def missing_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the configured tickers that have no valid bars in the feed."""
    return ingest.find_missing_tickers(
        *load_bars_and_universe(spark, folder), end=RUN_DATE
    )


def read_flat_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the single-ticker backfill files into a common typed schema."""
    return provider_files.flat_bars(table(spark, folder, "provider_files"))


def wide_to_long(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the multi-ticker backfill files to one bar per ticker and line."""
    return provider_files.wide_bars(table(spark, folder, "provider_wide"))


def file_column_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return each single-ticker file's validation status and missing required columns."""
    return provider_files.check_required_columns(table(spark, folder, "provider_files"))


def job_ingest_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the flat and wide backfill files and return the prices with adjusted closes."""
    (target,) = create_target_paths(spark, "prices")
    loading.ingest_files(
        spark,
        table(spark, folder, "universe"),
        target,
        flat_files=table(spark, folder, "provider_files"),
        wide_files=table(spark, folder, "provider_wide"),
        end=RUN_DATE,
    )
    return spark.read.parquet(target)


def latest_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate refetches and corrections, keeping the latest bar per ticker and date."""
    inputs = load_bars_and_universe(spark, folder)
    return revisions.get_latest_bars(*inputs, end=RUN_DATE, keep_adjusted_close=True)


def bar_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each bar with its validity interval."""
    return revisions.build_bar_versions(
        *load_bars_and_universe(spark, folder), end=RUN_DATE
    )


def bars_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticker's latest known close as of the start of each month."""
    deliveries = ingest.clean_bars(*load_bars_and_universe(spark, folder), end=RUN_DATE)
    return revisions.get_closes_as_of(deliveries, *AS_OF_MONTHS)


def feed_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Count late-arriving bars and bars with a corrected close per month."""
    bars, universe = load_bars_and_universe(spark, folder)
    ticker_sizes = measure_groups(
        bars.select(normalize_ticker().alias("ticker")), "ticker"
    )
    return revisions.compute_delivery_latency(
        ingest.clean_bars(bars, universe, end=RUN_DATE), ticker_sizes
    )


def feed_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile stored and provider closes per ticker over the overlapping date range."""
    start, end = OVERLAP_DATE_RANGE
    current_bars = revisions.get_latest_bars(
        *load_bars_and_universe(spark, folder), start, end + timedelta(1)
    )
    return revisions.reconcile_closes(
        load_all_prices(spark, folder), current_bars, start, end
    )


def adjustment_factor_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find changes in the provider's adjustment factor and flag those that explain a price jump."""
    return revisions.find_adjustment_factor_changes(latest_bars(spark, folder))
