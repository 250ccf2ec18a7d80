"""End-to-end pipeline from delivered bars to the fifteen published tables."""

import posixpath
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barwright.jobs import outputs
from barwright.jobs.outputs import Tables, publish_tables
from barwright.operators.ingest import (
    clean_bars,
    filter_bars_by_date,
    traded_value,
    cast_delivery_columns,
)
from barwright.operators.revisions import get_latest_delivery
from barwright.operators.trend import moving_average
from barwright.plans.ordering import (
    get_partition_id_columns,
    repartition_by_date_range,
    read_with_partition_ids,
)
from barwright.plans.scratch import (
    Materializer,
    caching,
    scratch_scope,
    run_concurrently,
)
from barwright.plans.sizing import is_small, measure_groups
from barwright.rules import CUTOFF_DATE
from barwright.sources.schemas import DELIVERY_COLUMNS, PRICE_COLUMNS
from barwright.sources.storage import Path
from barwright.sources.tables import (
    Source,
    check_targets,
    is_write_complete,
    read_table,
)


@dataclass(frozen=True)
class _Job:
    """A job whose ``build`` takes the published tables in ``reads`` and returns those in ``writes``."""

    reads: tuple[str, ...]
    writes: tuple[str, ...]
    build: Callable[..., Tables]


# Jobs within a stage run concurrently. Both audits are published before ranking starts.
STAGES = (
    ("ingest",),
    ("audits_and_sma",),
    ("momentum", "regime"),
    ("ranking_review", "regime_diagnostics"),
)
_AUDIT_TABLES = (
    "quality_report",
    "suspicious_moves",
    "adjustment_audit",
    "ticker_quality",
)


def full_run(
    spark: SparkSession,
    source: Source,
    universe: Source,
    folder: Path,
    *,
    only: str | None = None,
    start: date = CUTOFF_DATE,
    end: date | None = None,
) -> dict[str, int]:
    """Run every job in order, or only the named one, publishing the tables under one folder.

    Completed tables are never rewritten, so a rerun resumes an interrupted run. A table is
    complete only once its write has committed.
    """
    jobs = _build_jobs(
        partial(_load_current_prices, spark, source, universe, start, end)
    )
    if only is not None and only not in jobs:
        raise ValueError(f"unknown job {only!r}; choose from {', '.join(jobs)}")
    paths = {
        name: posixpath.join(folder, name)
        for job in jobs.values()
        for name in job.writes
    }
    check_targets(spark, paths.values(), [source, universe], replace=True)

    def run_job(name: str) -> dict[str, int]:
        job = jobs[name]
        pending = {
            table: paths[table] for table in job.writes if not is_complete(table)
        }
        counts = {
            paths[table]: read_output(table).count()
            for table in job.writes
            if table not in pending
        }
        if pending:
            dependencies = job.reads + (
                _AUDIT_TABLES if "ranking" in job.writes else ()
            )
            if missing := [table for table in dependencies if not is_complete(table)]:
                raise FileNotFoundError(
                    f"job {name} needs finished tables: {', '.join(missing)}"
                )
            with scratch_scope(), caching() as cache:
                tables = job.build(*map(read_output, job.reads), cache)
                counts |= publish_tables(tables, pending, replace=True)
        return {paths[table]: counts[paths[table]] for table in job.writes}

    def is_complete(table: str) -> bool:
        return is_write_complete(spark, paths[table])

    def read_output(table: str) -> DataFrame:
        path = paths[table]
        return (
            read_with_partition_ids(spark, path)
            if table == "prices"
            else spark.read.parquet(path)
        )

    row_counts = {}
    for stage in [(only,)] if only else STAGES:
        for job_row_counts in run_concurrently(
            spark, [partial(run_job, name) for name in stage]
        ):
            row_counts |= job_row_counts
    return row_counts


def _build_jobs(ingest: Callable[[Materializer], Tables]) -> dict[str, _Job]:
    prices = ("prices",)
    return {
        "ingest": _Job((), prices, ingest),
        "quality_audit": _Job(prices, _AUDIT_TABLES[:2], outputs.quality_tables),
        "adjustment_audit": _Job(prices, _AUDIT_TABLES[2:], outputs.adjustment_tables),
        "sma": _Job(prices, ("sma",), lambda df, keep: {"sma": moving_average(df)}),
        "audits_and_sma": _Job(prices, (*_AUDIT_TABLES, "sma"), _build_audits_and_sma),
        "momentum": _Job(prices, ("liquidity", "ranking"), outputs.momentum_tables),
        "regime": _Job(
            ("prices", "sma"),
            ("market_index", "breadth", "regime"),
            outputs.regime_tables,
        ),
        "ranking_review": _Job(
            ("ranking",), ("top3_review", "ranking_stability"), outputs.review_tables
        ),
        "regime_diagnostics": _Job(
            ("regime",),
            ("regime_periods", "regime_diagnostics"),
            outputs.diagnostics_tables,
        ),
    }


def _build_audits_and_sma(prices: DataFrame, keep: Materializer) -> Tables:
    return outputs.build_audit_and_sma_tables(
        prices, keep, tickers=measure_groups(prices, "ticker")
    )


def _load_current_prices(
    spark: SparkSession,
    source: Source,
    universe: Source,
    start: date,
    end: date | None,
    keep: Materializer,
) -> Tables:
    bars = cast_delivery_columns(read_table(spark, source, DELIVERY_COLUMNS))
    tickers = read_table(spark, universe, ["ticker"])
    deliveries = clean_bars(bars, tickers, start, end).drop("traded_value")
    if not is_small(bars):
        # Range-partition by date so that deduplication and sorting share a single shuffle.
        date_counts = keep(
            filter_bars_by_date(bars.select("date"), start, end).groupBy("date").count()
        )
        if measure_groups(bars, "date", sizes=date_counts).fit:
            deliveries = repartition_by_date_range(deliveries, date_counts)
    partition_cols = get_partition_id_columns(deliveries)
    latest = get_latest_delivery(deliveries, *partition_cols).withColumn(
        "traded_value", traded_value()
    )
    return {
        "prices": latest.select(
            col("bar_id").alias("line_id"), *PRICE_COLUMNS, *partition_cols
        )
    }
