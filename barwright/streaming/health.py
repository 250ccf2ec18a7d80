"""Hourly data quality metrics for the provider feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from barwright.operators.ingest import coerce_bars
from barwright.operators.revisions import FETCH_DAY
from barwright.operators.violations import RANGE_VIOLATIONS, SIGN_VIOLATIONS
from barwright.sources.schemas import BAR_FIELDS
from barwright.sources.storage import Path
from barwright.streaming.feed import FeedJob

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_STATE_PARTITIONS = 4


def hourly_health(bars: DataFrame) -> DataFrame:
    """Count incomplete, invalid and late bars per UTC hour in a streaming or batch DataFrame."""
    violations = {
        "incomplete_count": (
            f"{name} is null" for name in ("ticker", "date", *BAR_FIELDS)
        ),
        "nonpositive_count": SIGN_VIOLATIONS.values(),
        "out_of_range_count": RANGE_VIOLATIONS.values(),
    }
    hour = timestamp_seconds(floor(unix_seconds("fetched_at") / 3600) * 3600)
    return (
        coerce_bars(bars)
        .groupBy(hour.alias("hour_start"))
        .agg(
            count("*").alias("row_count"),
            *(
                count_if(expr(" or ".join(predicates))).alias(name)
                for name, predicates in violations.items()
            ),
            count_if(col("date") < expr(FETCH_DAY)).alias("late_count"),
        )
    )


class FeedHealth(FeedJob):
    """Persists :func:`hourly_health` metrics. Streaming state is one row of counters per hour."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: Path):
        super().__init__(spark, folder)
        self.output = self.table("health")

    def start(
        self, feed: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        # A streaming query copies the session config at startup and opens one state store per
        # shuffle partition. Hourly counters need only a few, regardless of the feed size.
        conf = feed.sparkSession.conf
        original_partitions = conf.get(_PARTITIONS_SETTING)
        conf.set(_PARTITIONS_SETTING, _STATE_PARTITIONS)
        try:
            return super().start(feed, trigger_interval)
        finally:
            conf.set(_PARTITIONS_SETTING, original_partitions)

    def prepare(self, feed: DataFrame) -> DataFrame:
        return hourly_health(feed)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.output.replace(batch_df)
