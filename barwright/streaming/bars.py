"""Streaming ingestion into a log of cleaned deliveries and a table of current bars."""

import math
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from barwright.functions.parsing import normalize_ticker
from barwright.operators.ingest import (
    clean_bars,
    filter_bars_by_date,
    find_rejected_bars,
)
from barwright.operators.revisions import (
    BAR_KEY,
    DELIVERY_ORDER,
    FETCH_DAY,
    resolve_bar_revisions,
    get_latest_with_first_fetch,
)
from barwright.plans.scratch import materialize, run_concurrently
from barwright.plans.sizing import get_partition_count
from barwright.rules import INGEST_START
from barwright.sources.schemas import BAR_FIELDS
from barwright.sources.storage import Path
from barwright.sources.versioned import (
    VersionedTable,
    partition_by_month,
    partition_by_month_and_ticker,
)
from barwright.streaming.feed import FeedJob

TICKERS_PER_BUCKET = 10_000
MAX_BUCKETS = 1024

# Maximum bars per month for one ticker, and for a full bucket.
MAX_SESSIONS_PER_MONTH = 23
PART_ROWS = MAX_SESSIONS_PER_MONTH * TICKERS_PER_BUCKET


class IngestJob(FeedJob):
    """A feed job that ingests bars for a static ``universe``, from ``start`` up to ``end``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: Path,
        universe: DataFrame,
        start: date | None = INGEST_START,
        end: date | None = None,
    ):
        super().__init__(spark, folder)
        self.universe = universe
        self.scope = (universe, start, end)


class DeliveryLog(IngestJob):
    """Appends each cleaned delivery exactly once and writes rejected rows to ``quarantine``."""

    @cached_property
    def output(self) -> VersionedTable:
        return self.table("deliveries", partition_by_month(FETCH_DAY))

    @cached_property
    def quarantine(self) -> VersionedTable:
        return self.table("quarantine")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        steps = [
            (self.output, self._append_unseen),
            (self.quarantine, self._append_rejected),
        ]
        pending = [step for table, step in steps if not table.has_batch(batch_id)]
        run_concurrently(
            batch_df.sparkSession,
            [partial(step, batch_df, batch_id) for step in pending],
        )

    def _append_unseen(self, batch_df: DataFrame, batch_id: int) -> None:
        new_deliveries = clean_bars(batch_df, *self.scope).distinct()
        if self.output.exists():
            # Duplicates share a fetch time, so only the matching month partitions need checking.
            existing = self.output.read(self.output.parts_of(batch_df))
            new_deliveries = new_deliveries.join(existing, "bar_id", "left_anti")
        self.output.append(new_deliveries, batch_id)

    def _append_rejected(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.append(find_rejected_bars(batch_df, *self.scope), batch_id)


class CurrentBars(IngestJob):
    """Upserts the latest fetched ``values`` per date and ticker, regardless of arrival order.

    Bars are partitioned by month and ticker bucket. Each micro-batch is merged with the affected
    partitions in a single shuffle, and only partitions with changed rows are overwritten.
    Keys are therefore unique in the stored files, and replaying a micro-batch is idempotent.
    """

    values: tuple[str, ...] = (*BAR_FIELDS, "traded_value")

    @cached_property
    def buckets(self) -> int:
        """The bucket count, derived from the universe size unless set before the first run."""
        return (
            min(math.ceil(self.universe.count() / TICKERS_PER_BUCKET), MAX_BUCKETS) or 1
        )

    @cached_property
    def bars(self) -> VersionedTable:
        return self.table("bars", partition_by_month_and_ticker(self.buckets))

    @cached_property
    def output(self) -> VersionedTable:
        return self.bars

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        _, start, end = self.scope
        batch_keys = filter_bars_by_date(
            batch_df.select("date", normalize_ticker().alias("ticker")), start, end
        )
        partition_sizes = dict(batch_keys.groupBy(self.bars.part()).count().collect())
        merged = self._merged(batch_df, partition_sizes)
        staged = self.bars.draft(merged, partition_sizes.keys(), dealt=True)
        revised = staged.read(partition_sizes.keys()).where("is_revised")
        revised = materialize(revised.select(*BAR_KEY, "has_new_values"))
        parts = self.bars.parts_of(revised)
        current = self.bars.trim(
            staged, parts, merged.drop("is_revised", "has_new_values").schema
        )
        if parts or not self.bars.exists():
            self.follow(current, revised.where("has_new_values"), batch_id)
            self.bars.publish(current)

    def follow(
        self, current: VersionedTable, changed_keys: DataFrame, batch_id: int
    ) -> None:
        """Update downstream tables for the ``changed_keys`` of the ``current`` bars.

        The bars are committed last, so this call is retried if the job stops before that commit.
        """

    def _merged(
        self, batch_df: DataFrame, partition_sizes: dict[str, int]
    ) -> DataFrame:
        """Merge a micro-batch with the stored bars, co-locating each partition in one task.

        ``partition_sizes`` maps each affected partition to its number of incoming deliveries.
        """
        incoming = clean_bars(batch_df, *self.scope).select(
            *BAR_KEY, *DELIVERY_ORDER, *self.values
        )
        if skewed_parts := [
            part for part, size in partition_sizes.items() if size > 2 * PART_ROWS
        ]:
            # Deduplicate partitions with many refetches before shuffling each to a single task.
            is_skewed = self.bars.part().isin(skewed_parts)
            deduped = get_latest_with_first_fetch(incoming.where(is_skewed))
            incoming = incoming.where(~is_skewed).unionByName(
                deduped, allowMissingColumns=True
            )
        candidates = (
            self.bars.read(
                partition_sizes.keys(), like=get_latest_with_first_fetch(incoming)
            )
            .withColumn(
                "first_fetched_at", expr("nullif(first_fetched_at, fetched_at)")
            )
            .withColumn("is_stored", lit(True))
            .unionByName(incoming, allowMissingColumns=True)
            .withColumn("part", self.bars.part())
            .repartition(
                get_partition_count(self.spark, len(partition_sizes) * PART_ROWS),
                "part",
            )
        )
        return resolve_bar_revisions(candidates, self.values, "part")
