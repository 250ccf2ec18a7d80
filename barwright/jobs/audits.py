"""Jobs that audit and snapshot stored prices. None of them modifies price values."""

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barwright.functions.parsing import normalize_ticker
from barwright.jobs.outputs import (
    adjustment_tables,
    build_audit_and_sma_tables,
    publish_tables,
    quality_tables,
)
from barwright.operators.prices import trim_history
from barwright.plans.ordering import read_with_partition_ids
from barwright.plans.scratch import caching, scratch_scope
from barwright.plans.sizing import GroupSizeObserver
from barwright.rules import CUTOFF_DATE, JumpRules
from barwright.sources.schemas import PRICE_COLUMNS, parse_price_text
from barwright.sources.storage import Path
from barwright.sources.tables import Source, check_targets, read_table_with_line_ids

SNAPSHOT_TABLES = (
    "prices",
    "quality_report",
    "suspicious_moves",
    "adjustment_audit",
    "ticker_quality",
    "sma",
)


@scratch_scope()
def quality_audit(
    spark: SparkSession,
    source: Source,
    report_target: Path,
    moves_target: Path,
    *,
    return_threshold: float = JumpRules.threshold,
    date_format: str | None = None,
) -> dict[str, int]:
    """Publish the data quality report and suspicious moves, overwriting existing output."""
    rules = JumpRules(return_threshold)
    targets = {"quality_report": report_target, "suspicious_moves": moves_target}
    check_targets(spark, targets.values(), [source], replace=True)
    prices = read_table_with_line_ids(spark, source, PRICE_COLUMNS, date_format)
    with caching() as cache:
        return publish_tables(
            quality_tables(prices, cache, rules), targets, replace=True
        )


@scratch_scope()
def adjustment_audit(
    spark: SparkSession,
    source: Source,
    audit_target: Path,
    quality_target: Path,
    *,
    return_threshold: float = JumpRules.threshold,
    cluster_gap: int = JumpRules.cluster_gap,
    date_format: str | None = None,
) -> dict[str, int]:
    """Classify large price jumps and grade each ticker. Fails if a target already exists."""
    rules = JumpRules(return_threshold, cluster_gap)
    targets = {"adjustment_audit": audit_target, "ticker_quality": quality_target}
    check_targets(spark, targets.values(), [source])
    prices = read_table_with_line_ids(spark, source, PRICE_COLUMNS, date_format)
    with caching() as cache:
        return publish_tables(adjustment_tables(prices, cache, rules), targets)


def cut(
    spark: SparkSession,
    source: Source,
    target: Path,
    *,
    start: date = CUTOFF_DATE,
    date_format: str | None = None,
) -> dict[str, int]:
    """Publish prices on or after the start date, otherwise unchanged. Fails if the target exists."""
    check_targets(spark, [target], [source])
    raw_prices = read_table_with_line_ids(
        spark, source, ["date", "ticker"], date_format
    )
    return _publish_trimmed_prices(raw_prices, target, start)


def _publish_trimmed_prices(
    raw_prices: DataFrame,
    target: Path,
    start: date,
    observer: GroupSizeObserver | None = None,
) -> dict[str, int]:
    trimmed = trim_history(parse_price_text(raw_prices), start)
    return publish_tables(
        {"prices": observer.watch(trimmed) if observer else trimmed}, {"prices": target}
    )


@scratch_scope()
def snapshot(
    spark: SparkSession,
    source: Source,
    folder: Path,
    *,
    start: date = CUTOFF_DATE,
    date_format: str | None = None,
) -> dict[str, int]:
    """Trim the history, rerun both audits and the moving average, and publish all six tables.

    Previous closes and warm-up periods reset at the cutoff. The other tables are derived from the
    published prices, so they stay consistent even if the source changes. Fails if a table exists.
    """
    targets = {name: posixpath.join(folder, name) for name in SNAPSHOT_TABLES}
    check_targets(spark, targets.values(), [source])
    prices_path = targets.pop("prices")
    raw_prices = read_table_with_line_ids(spark, source, PRICE_COLUMNS, date_format)
    observer = GroupSizeObserver("ticker", normalize_ticker())
    row_counts = _publish_trimmed_prices(raw_prices, prices_path, start, observer)
    published_prices = read_with_partition_ids(spark, prices_path)
    ticker_groups = observer.groups(published_prices, row_counts[prices_path])
    with caching() as cache:
        tables = build_audit_and_sma_tables(
            published_prices, cache, tickers=ticker_groups
        )
        return row_counts | publish_tables(tables, targets)
