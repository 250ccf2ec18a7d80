"""Queries that trim, export, rebuild and update the stored price history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barwright.jobs import audits, incremental, loading, strategy
from barwright.jobs.full_run import full_run
from barwright.operators import prices as price_table
from barwright.operators.ingest import clean_bars
from barwright.operators.momentum import compute_momentum_ranking
from barwright.operators.revisions import (
    BAR_KEY,
    DELIVERY_ORDER,
    deduplicate_prices,
    get_latest_bars,
    merge_bars,
    get_latest_delivery,
)
from barwright.operators.trend import moving_average
from barwright.plans.scratch import materialize
from barwright.queries.dataset import (
    RUN_DATE,
    load_all_prices,
    load_bars_and_universe,
    load_trimmed_prices,
    create_target_paths,
    path,
    row_counts_to_df,
    table,
)
from barwright.sources.exchange import export_prices, import_prices

# The first date that the stored history does not cover.
FIRST_NEW_DATE = date(2016, 7, 1)

# Date formats the provider has used.
PROVIDER_DATE_FORMATS = ("YYYY-MM-DD", "YYYY/MM/DD", "DD/MM/YYYY")


def cut_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the prices from the cutoff date onward, with values unchanged."""
    (target,) = create_target_paths(spark, "prices")
    audits.cut(spark, path(folder, "prices"), target)
    return spark.read.parquet(target)


def ordered_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the prices to sorted CSV and read them back with each row's position."""
    (target,) = create_target_paths(spark, "prices.csv")
    export_prices(spark, load_all_prices(spark, folder), target)
    return import_prices(spark, target)


def job_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot the trimmed history and return row counts for the six output tables."""
    (target,) = create_target_paths(spark, "snapshot")
    return row_counts_to_df(
        spark, audits.snapshot(spark, path(folder, "prices"), target)
    )


def job_full_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline on the feed and return row counts for the fifteen output tables."""
    (target,) = create_target_paths(spark, "run")
    row_counts = full_run(
        spark, *load_bars_and_universe(spark, folder), target, end=RUN_DATE
    )
    return row_counts_to_df(spark, row_counts)


def job_build_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge feed, stored and backfill data into one bar per date and ticker, with its source."""
    (target,) = create_target_paths(spark, "prices")
    loading.build_history(
        spark,
        table(spark, folder, "universe"),
        target,
        feed=table(spark, folder, "provider_bars"),
        stored=load_all_prices(spark, folder),
        flat_files=table(spark, folder, "provider_files"),
        wide_files=table(spark, folder, "provider_wide"),
        date_formats=PROVIDER_DATE_FORMATS,
        end=RUN_DATE,
    )
    return spark.read.parquet(target)


def job_period_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Resample the stored prices to weekly and monthly bars with period returns."""
    weekly_target, monthly_target = create_target_paths(
        spark, "weekly_bars", "monthly_bars"
    )
    strategy.period_bars(spark, path(folder, "prices"), weekly_target, monthly_target)
    return spark.read.parquet(weekly_target, monthly_target)


def job_ranking_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the ranking as of each month start with the one after late and corrected bars."""
    (target,) = create_target_paths(spark, "ranking_replay")
    inputs = load_all_prices(spark, folder), *load_bars_and_universe(spark, folder)
    strategy.ranking_replay(spark, *inputs, target, end=RUN_DATE)
    return spark.read.parquet(target)


def prices_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest provider bars into the stored prices and return the result."""
    target_table = incremental.get_monthly_partitioned_table(
        spark, *create_target_paths(spark, "prices")
    )
    incremental.initialize_price_table(target_table, load_all_prices(spark, folder))
    incremental.upsert_prices(
        target_table,
        get_latest_bars(*load_bars_and_universe(spark, folder), end=RUN_DATE),
    )
    return target_table.read()


def sma_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the moving-average rows inserted or updated after merging the latest bars."""
    sma_table = incremental.get_monthly_partitioned_table(
        spark, *create_target_paths(spark, "sma")
    )
    stored = materialize(_get_current_prices(load_all_prices(spark, folder), "close"))
    incoming = materialize(_load_current_bars(spark, folder, "close"))
    sma_table.replace(moving_average(stored))
    merged = materialize(merge_bars(stored, incoming))
    return incremental.refresh_moving_average(sma_table, merged, incoming)


def ranking_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append rankings for the newly delivered dates and return the appended rows."""
    is_new = col("date") >= FIRST_NEW_DATE
    ranking_table = incremental.get_monthly_partitioned_table(
        spark, *create_target_paths(spark, "ranking")
    )
    ranking_table.replace(
        compute_momentum_ranking(
            load_trimmed_prices(spark, folder).where(~is_new)
        ).drop("line_id")
    )
    stored = _get_current_prices(load_trimmed_prices(spark, folder), "close", "volume")
    merged = materialize(
        merge_bars(stored, _load_current_bars(spark, folder, "close", "volume"))
    )
    incremental.append_ranking(
        ranking_table, price_table.trim_history(merged), start=FIRST_NEW_DATE
    )
    return ranking_table.read().where(is_new)


def _get_current_prices(prices: DataFrame, *value_columns: str) -> DataFrame:
    return deduplicate_prices(prices.select("line_id", *BAR_KEY, *value_columns))


def _load_current_bars(
    spark: SparkSession, folder: str, *value_columns: str
) -> DataFrame:
    deliveries = clean_bars(*load_bars_and_universe(spark, folder), end=RUN_DATE)
    current_bars = get_latest_delivery(
        deliveries.select(*BAR_KEY, *DELIVERY_ORDER, *value_columns)
    )
    return current_bars.select(*BAR_KEY, *value_columns)
