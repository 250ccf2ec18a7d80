"""Global sorting that skips the sampling pass when partition ranges are already known.

Spark evaluates a table twice to sort it, first sampling it to choose range boundaries. Rows that
already have a ``PARTITION_ID`` are shuffled directly to that partition.
"""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    floor,
    regexp_extract,
    spark_partition_id,
)

from barwright.plans.sizing import get_partition_count

PARTITION_ID = "_part"

# Minimum row count used to size range partitions, so that small tables produce few files.
MIN_PART_ROWS = 25_000

_PART_NUMBER_PATTERN = r"part-(\d+)[^/]*$"


def sort_globally(df: DataFrame, sort_cols: Sequence[Column | str]) -> DataFrame:
    """Sort within and across partitions. Any ``PARTITION_ID`` must be non-decreasing in sort order."""
    if get_partition_id_columns(df):
        metadata = df.schema[PARTITION_ID].metadata
        partitioned = (
            df
            if metadata.get("dealt")
            else df.repartitionById(metadata["parts"], PARTITION_ID)
        )
        return partitioned.drop(PARTITION_ID).sortWithinPartitions(*sort_cols)
    # The tiebreaker lets a large group of identical rows span several range partitions.
    return df.orderBy(*sort_cols, spark_partition_id())


def get_partition_id_columns(df: DataFrame) -> list[str]:
    """Return ``[PARTITION_ID]`` if this module added it, ignoring data columns of the same name."""
    return (
        [PARTITION_ID]
        if PARTITION_ID in df.columns and "parts" in df.schema[PARTITION_ID].metadata
        else []
    )


def read_with_partition_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read globally sorted Parquet, using each row's part file number as its ``PARTITION_ID``.

    Derived tables with the same sort order can then reuse the same partition ranges.
    """
    df = spark.read.parquet(path)
    matches = [re.search(_PART_NUMBER_PATTERN, file) for file in df.inputFiles()]
    if not all(matches):
        return df
    partition_id = regexp_extract("_metadata.file_name", _PART_NUMBER_PATTERN, 1)
    return df.drop(PARTITION_ID).select(
        "*", _part(partition_id, max(int(match[1]) for match in matches) + 1)
    )


def with_partition_ids_by_rank(ranking: DataFrame, date_counts: DataFrame) -> DataFrame:
    """Assign partition IDs for equal-sized (date, rank) ranges, given each date's row ``count``."""
    total_rows = date_counts.agg(F.sum("count")).first()[0] or 1
    max_partitions = int(ranking.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(math.ceil(total_rows / MIN_PART_ROWS), max_partitions)
    row_offset = F.sum("count").over(Window.orderBy("date")) - col("count")
    offsets = broadcast(date_counts.select("date", row_offset.alias("_rows_before")))
    partition_id = expr(
        f"(_rows_before + rank - 1) div {math.ceil(total_rows / num_partitions)}"
    )
    return ranking.join(offsets, "date").select(
        *ranking.columns, _part(partition_id, num_partitions)
    )


def repartition_by_date_range(df: DataFrame, date_counts: DataFrame) -> DataFrame:
    """Range-partition by date without splitting dates, given a ``count`` for each date in ``df``.

    Aggregations and windows whose keys include ``PARTITION_ID`` preserve this partitioning, as does
    a subsequent :func:`sort_globally`. No other shuffle may occur in between.
    """
    total_rows = date_counts.agg(F.sum("count")).first()[0] or 1
    num_partitions = min(
        math.ceil(total_rows / MIN_PART_ROWS),
        get_partition_count(df.sparkSession, total_rows),
    )
    row_offset = F.sum("count").over(Window.orderBy("date")) - col("count")
    partition_ids = date_counts.select(
        "date",
        _part(
            floor(row_offset * num_partitions / total_rows), num_partitions, dealt=True
        ),
    )
    return (
        df.drop(PARTITION_ID)
        .join(broadcast(partition_ids), "date")
        .repartitionById(num_partitions, PARTITION_ID)
    )


def _part(partition_id: Column, num_partitions: int, dealt: bool = False) -> Column:
    return partition_id.cast("int").alias(
        PARTITION_ID, metadata={"parts": num_partitions, "dealt": dealt}
    )
