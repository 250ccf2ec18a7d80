"""Streaming readers for the provider feed, and the base class for jobs that consume it."""

import math
import os
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barwright.plans.scratch import create_scratch_folder, scratch_scope
from barwright.rules import require_positive
from barwright.sources.schemas import SCHEMAS
from barwright.sources.storage import Path
from barwright.sources.versioned import VersionedTable

_FEED_SCHEMA = SCHEMAS["provider_bars"]


def read_feed(
    spark: SparkSession, folder: Path, files_per_batch: int | None = None
) -> DataFrame:
    """Stream provider bars from the Parquet files in a landing folder."""
    reader = spark.readStream.schema(_FEED_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(os.fspath(folder))


def replay_feed(spark: SparkSession, source: Path, num_batches: int = 3) -> DataFrame:
    """Replay stored provider bars in roughly ``num_batches`` micro-batches, e.g. for a backfill.

    A file cannot span batches, so a table with too few files is first copied into smaller files.
    """
    require_positive(batches=num_batches)
    folder = os.fspath(source)
    bars = spark.read.schema(_FEED_SCHEMA).parquet(folder)
    num_files = len(bars.inputFiles())
    if num_files < 2 * num_batches:
        folder = f"{create_scratch_folder(spark, 'replay')}/bars"
        rows_per_file = math.ceil(
            bars.count() / (num_batches * spark.sparkContext.defaultParallelism)
        )
        writer = bars.write.option("parquet.enable.dictionary", False)
        writer.option("maxRecordsPerFile", rows_per_file).parquet(folder)
        num_files = len(spark.read.schema(_FEED_SCHEMA).parquet(folder).inputFiles())
    return read_feed(spark, folder, math.ceil(num_files / num_batches))


class FeedJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables under one ``folder``.

    Restarting with the same folder resumes from the checkpoint. Processing must be idempotent,
    because a micro-batch may be replayed after a restart.
    """

    output: VersionedTable
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.folder = os.fspath(folder)

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Process available data and stop, or trigger every ``interval`` (e.g. "1 minute")."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(feed)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(scratch_scope()(self.process))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, feed: DataFrame) -> DataFrame:
        """Process all available data and return the output table."""
        self.start(feed).awaitTermination()
        return self.output.read()

    def prepare(self, feed: DataFrame) -> DataFrame:
        """Apply streaming transformations before micro-batches are passed to :meth:`process`."""
        return feed

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch."""

    def table(self, name: str, partition_expr: str | None = None) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}", partition_expr)
