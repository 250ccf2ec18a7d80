"""Jobs that incrementally update versioned tables. Each is safe to interrupt and rerun."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from barwright.operators.momentum import (
    filter_eligible,
    compute_momentum_features,
    rank_for_writing,
)
from barwright.operators.prices import (
    get_earliest_change_dates,
    sessions,
    filter_to_recompute_window,
)
from barwright.operators.revisions import BAR_KEY, deduplicate_prices, merge_bars
from barwright.operators.trend import moving_average, diff_moving_averages
from barwright.plans.ordering import get_partition_id_columns
from barwright.plans.scratch import materialize, create_scratch_folder, scratch_scope
from barwright.rules import SMA_WINDOW, MomentumRules
from barwright.sources.schemas import PRICE_COLUMNS, ROW_IDS
from barwright.sources.storage import Path
from barwright.sources.versioned import VersionedTable, partition_by_month


def get_monthly_partitioned_table(spark: SparkSession, folder: Path) -> VersionedTable:
    """Return a versioned table partitioned by the month of its ``date`` column."""
    return VersionedTable(spark, folder, partition_by_month())


def initialize_price_table(table: VersionedTable, prices: DataFrame) -> None:
    """Initialize a price table from stored history, deduplicated by key. No-op if it exists."""
    if not table.exists():
        table.replace(
            deduplicate_prices(prices).select(
                *PRICE_COLUMNS, lit("kept").alias("action")
            )
        )


@scratch_scope()
def upsert_prices(table: VersionedTable, current_bars: DataFrame) -> None:
    """Upsert new and corrected bars into a price table, recording this merge's result in ``action``.

    Only rewrites monthly partitions with incoming bars or rows flagged by the previous merge.
    """
    incoming = materialize(current_bars.select(*PRICE_COLUMNS))
    previous_changes = table.read().where("action != 'kept'")
    if months := table.parts_of(
        incoming.select("date").union(previous_changes.select("date"))
    ):
        table.replace(merge_bars(table.read(months), incoming), months)


def refresh_moving_average(
    table: VersionedTable,
    prices: DataFrame,
    changed_bars: DataFrame,
    window: int = SMA_WINDOW,
) -> DataFrame:
    """Update a moving-average table after a merge into ``prices``, and return the changed rows.

    Each ticker is recomputed from its earliest date in ``changed_bars``, with a lookback of one
    window of sessions. Only monthly partitions with changes are rewritten.
    """
    changes_path = create_scratch_folder(prices.sparkSession, "changes")
    with scratch_scope():
        window_rows = filter_to_recompute_window(
            sessions(prices), get_earliest_change_dates(changed_bars), window - 1
        )
        recomputed = materialize(moving_average(window_rows, window))
        existing = table.read(table.parts_of(recomputed))
        # Rows after the last stored date are always inserts, so avoid shuffling them for the diff.
        in_stored_range = (
            col("date") <= existing.agg(F.max("date")).first()[0]
        ).eqNullSafe(True)
        overlap_changes = diff_moving_averages(
            existing, recomputed.where(in_stored_range)
        )
        inserts = diff_moving_averages(
            existing.limit(0), recomputed.where(~in_stored_range)
        )
        changes = materialize(overlap_changes.unionByName(inserts), changes_path)
    if months := table.parts_of(changes):
        updates = changes.where(in_stored_range)
        unchanged = table.read(months).join(updates, BAR_KEY, "left_anti")
        table.replace(unchanged.unionByName(changes.select(unchanged.columns)), months)
    return changes


@scratch_scope()
def append_ranking(
    table: VersionedTable,
    prices: DataFrame,
    rules: MomentumRules = MomentumRules(),
    start: date | None = None,
) -> None:
    """Append rankings for dates after the last published date and on or after ``start``.

    Window functions only process tickers traded on those dates, with history limited to the lookback.
    """
    is_new = col("date") >= start if start else lit(True)
    if months := table.parts():
        is_new &= col("date") > table.read(months[-1:]).agg(F.max("date")).first()[0]
    session_rows = sessions(prices, required=["volume"])
    window_rows = filter_to_recompute_window(
        session_rows,
        get_earliest_change_dates(session_rows.where(is_new)),
        rules.lookback,
    )
    features = compute_momentum_features(window_rows, rules).where(is_new)
    unused_cols = ("base_date", "is_newest", "volume", "traded_value")
    eligible = materialize(filter_eligible(features).drop(*unused_cols))
    ranking = rank_for_writing(
        eligible, materialize(eligible.groupBy("date").count()), rules
    )
    partition_cols = get_partition_id_columns(ranking)
    table.append(ranking.drop(*ROW_IDS, *partition_cols), dealt=bool(partition_cols))
