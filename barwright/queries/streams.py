"""Queries that replay the delivered bars through a streaming job and return its final table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barwright.queries.dataset import RUN_DATE, create_target_paths, path, table
from barwright.rules import CUTOFF_DATE, INGEST_START
from barwright.streaming.bars import CurrentBars, DeliveryLog, IngestJob
from barwright.streaming.feed import replay_feed
from barwright.streaming.health import FeedHealth
from barwright.streaming.live import (
    JumpAlerts,
    LiveLeaderboard,
    LiveRegime,
    TickerState,
)


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated log of valid deliveries."""
    return _run_replay(spark, folder, DeliveryLog)


def stream_bar_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest bar per ticker and date after upserting all refetches and corrections."""
    return _run_replay(spark, folder, CurrentBars)


def stream_jump_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the price jump alerts still active after corrections and late-arriving bars."""
    return _run_replay(spark, folder, JumpAlerts)


def stream_ticker_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticker's latest close, 200-session SMA and liquidity."""
    return _run_replay(spark, folder, TickerState)


def stream_regime(spark: SparkSession, folder: str) -> DataFrame:
    """Return the market index, breadth and regime for each delivered date from the cutoff on."""
    return _run_replay(spark, folder, LiveRegime, start=CUTOFF_DATE)


def stream_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten liquid tickers on the latest ranking date."""
    return _run_replay(spark, folder, LiveLeaderboard, start=CUTOFF_DATE)


def stream_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly counts of incomplete, invalid and late-arriving bars in the feed."""
    job = FeedHealth(spark, *create_target_paths(spark, "stream"))
    return job.catch_up(replay_feed(spark, path(folder, "provider_bars")))


def _run_replay(
    spark: SparkSession,
    folder: str,
    job_class: type[IngestJob],
    start: date = INGEST_START,
) -> DataFrame:
    universe = table(spark, folder, "universe")
    job = job_class(
        spark, *create_target_paths(spark, "stream"), universe, start, RUN_DATE
    )
    return job.catch_up(replay_feed(spark, path(folder, "provider_bars")))
