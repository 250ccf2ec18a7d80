"""Data quality queries for stored prices and raw provider feeds."""

from pyspark.sql import DataFrame, SparkSession

from barwright.jobs import audits as jobs
from barwright.operators import jumps, mirrors, prices, quality, violations
from barwright.operators.profile import Profile
from barwright.queries.dataset import load_all_prices, create_target_paths, table


def job_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Run the quality audit job on the stored prices and return its report."""
    report_path, moves_path = create_target_paths(
        spark, "quality_report", "suspicious_moves"
    )
    jobs.quality_audit(spark, load_all_prices(spark, folder), report_path, moves_path)
    return spark.read.parquet(report_path)


def job_adjustment_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Run the adjustment audit job and return jumps labeled likely error, clustered or isolated."""
    audit_path, grades_path = create_target_paths(
        spark, "adjustment_audit", "ticker_quality"
    )
    jobs.adjustment_audit(
        spark, load_all_prices(spark, folder), audit_path, grades_path
    )
    return spark.read.parquet(audit_path)


def feed_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quality report for the raw provider feed, before cleaning."""
    return quality.build_feed_quality_report(table(spark, folder, "provider_bars"))


def suspicious_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Return sessions whose close moved more than 15 percent from the previous close."""
    return jumps.suspicious_moves(load_all_prices(spark, folder))


def ticker_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Grade each ticker as clean, usable with warnings or unreliable."""
    return jumps.ticker_quality(load_all_prices(spark, folder))


def ticker_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quality report's counts, date ranges and price ranges per ticker."""
    return Profile.of(load_all_prices(spark, folder)).tickers


def jump_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster each ticker's price jumps by proximity in time."""
    return jumps.find_jump_clusters(load_all_prices(spark, folder))


def unadjusted_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Return persistent overnight jumps that match a common stock split ratio."""
    return jumps.find_unadjusted_splits(load_all_prices(spark, folder))


def cut_date_review(spark: SparkSession, folder: str) -> DataFrame:
    """Report the history and quality issues remaining with each quarter start as a cutoff date."""
    return jumps.evaluate_cutoff_dates(load_all_prices(spark, folder))


def jump_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Report the adjustment audit's sensitivity to the jump threshold and cluster gap."""
    return jumps.sweep_jump_thresholds(load_all_prices(spark, folder))


def coerce_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize stored rows for auditing: uppercase tickers and set NaN or infinity to null."""
    return prices.coerce_prices(load_all_prices(spark, folder))


def price_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored rows that fail the quality report's price integrity checks."""
    return violations.find_price_violations(load_all_prices(spark, folder))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate (date, ticker) keys, distinguishing exact duplicates from conflicts."""
    return violations.find_duplicate_keys(load_all_prices(spark, folder))


def traded_value_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows whose stored traded value does not match close times volume."""
    return violations.find_traded_value_mismatches(load_all_prices(spark, folder))


def missing_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return gaps where a ticker has no close on market trading days."""
    return violations.find_missing_sessions(load_all_prices(spark, folder))


def stale_price_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return runs of five or more sessions in which a ticker's close is unchanged."""
    return violations.find_stale_price_runs(load_all_prices(spark, folder))


def mirrored_ticker_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return groups of tickers for which the provider delivered identical bars."""
    return mirrors.find_mirrored_tickers(load_all_prices(spark, folder))
