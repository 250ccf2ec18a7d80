"""Size estimation and skew detection for deciding whether a plan must split large groups."""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    lit,
    nvl2,
    pmod,
    unix_date,
)

from barwright.plans.scratch import materialize
from barwright.sources.storage import Location

# Session config key for the maximum number of rows a task may process from one group.
MAX_GROUP_ROWS_SETTING = "spark.barwright.maxGroupRows"

# Inputs up to this row count have no groups worth splitting.
SMALL_INPUT_ROWS = 1_000_000

# Splitting roughly triples the work, so by default a group may hold three cores' share of the rows,
# capped at an eighth of the total and clamped to the limits below.
CORES_PER_GROUP = 3
MAX_GROUP_SHARE = 1 / 8
MIN_GROUP_ROWS = 100_000
MAX_GROUP_ROWS = 4_000_000

# Beyond this block count, the block size increases instead. This bounds every broadcast used for
# splitting: oversized keys, range boundaries and block offsets.
MAX_BLOCKS = 500_000

# Target row count per sort or aggregation task. Spark sizes tasks by compressed bytes, but price
# rows are 10 to 20 times larger in memory.
ROWS_PER_TASK = 400_000

_BLOCKS_PER_LIMIT = 16
_SAMPLES_PER_LIMIT = 200
_MAX_SMALL_TASKS = 16
_MAX_FOOTERS = 16
_DAYS_PER_WEEK = 7
_TURN = "_turn"
_MAX_FREQUENT_KEYS = 1000


@dataclass(frozen=True)
class Groups:
    """Sizing for ``total`` rows grouped by ``keys``. ``block_rows`` is set if a split is needed."""

    keys: tuple[str, ...]
    block_rows: int | None = None
    estimates: DataFrame | None = None
    small: bool = False
    total: float = 0

    @property
    def fit(self) -> bool:
        """Whether every group is small enough for one task."""
        return self.block_rows is None

    @cached_property
    def oversized(self) -> DataFrame:
        """The skewed keys and their ``estimated_rows``, materialized for consistent reads."""
        return broadcast(materialize(self.estimates))

    def spread(self, df: DataFrame) -> DataFrame:
        """Set the partition count for a window over whole groups, without an extra shuffle.

        Spark would coalesce a small input into one or two tasks, though windows are CPU-intensive.
        """
        if not self.small:
            return self.deal(df) if self.fit else df
        cores = df.sparkSession.sparkContext.defaultParallelism
        return df.repartition(min(cores, _MAX_SMALL_TASKS), *self.keys)

    def deal(self, df: DataFrame, *extra_keys: str) -> DataFrame:
        """Repartition a large input by the group keys and ``extra_keys``, sized by row count."""
        return repartition_by_size(df, self.total, *self.keys, *extra_keys)

    def deal_evenly(self, df: DataFrame) -> tuple[DataFrame, "Groups"]:
        """Like :meth:`deal`, but partition dates round-robin. Windows must use the returned keys.

        Larger inputs have more rows per date rather than more dates, so hashing would cause skew.
        """
        if self.keys != ("date",) or self.total <= ROWS_PER_TASK:
            return self.deal(df), self
        num_tasks = get_partition_count(df.sparkSession, self.total)
        if num_tasks % _DAYS_PER_WEEK == 0:
            # Each task would get a single day of the week, and some would get only weekends.
            num_tasks += 1
        keyed_df = df.withColumn(_TURN, pmod(unix_date("date"), lit(num_tasks)))
        return keyed_df.repartitionById(num_tasks, _TURN), replace(
            self, keys=(_TURN, *self.keys)
        )

    def reduce(
        self, df: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply an ``aggregate`` that groups by the single key plus high-cardinality columns.

        Map-side aggregation would hold a whole input split in memory for little benefit, so it is
        used only for skewed groups, which must be reduced before the shuffle.
        """
        if self.fit:
            return aggregate(self.deal(df))
        (key,) = self.keys
        skewed_keys = {row[key] for row in self.estimates.collect()}
        is_skewed = nvl2(
            key, col(key).isin(skewed_keys - {None}), lit(None in skewed_keys)
        )
        non_skewed_df = aggregate(self.deal(df.where(~is_skewed)))
        return non_skewed_df.unionByName(aggregate(df.where(is_skewed)))


def get_partition_count(spark: SparkSession, row_count: float) -> int:
    """Return the partition count for ``row_count``, rounded up to a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(math.ceil(row_count / ROWS_PER_TASK / cores), 1)


def repartition_by_size(
    df: DataFrame, total_rows: float, *keys: Column | str
) -> DataFrame:
    """Repartition by ``keys``, sized for ``total_rows``, unless the input fits in one task."""
    if total_rows <= ROWS_PER_TASK:
        return df
    return df.repartition(get_partition_count(df.sparkSession, total_rows), *keys)


def is_small(df: DataFrame) -> bool:
    """Return whether the combined sources of ``df`` are within the row and broadcast size limits.

    Byte size alone is unreliable, since millions of duplicate rows compress to almost nothing.
    """
    spark = df.sparkSession
    if spark.conf.get(MAX_GROUP_ROWS_SETTING, None):
        return False
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = [leaves.apply(index) for index in range(leaves.size())]
    max_bytes = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return (
        sum(source.stats().sizeInBytes() for source in sources) <= max_bytes
        and sum(_count_source_rows(spark, source) for source in sources)
        <= SMALL_INPUT_ROWS
    )


def _count_source_rows(spark: SparkSession, source: JavaObject) -> int:
    """Count the rows in a plan's source. For a few Parquet files, read footers to avoid a job."""
    apache = spark._jvm.org.apache
    jdf = apache.spark.sql.classic.Dataset.ofRows(spark._jsparkSession, source)
    files = jdf.inputFiles()
    if not 0 < len(files) <= _MAX_FOOTERS or not all(
        file.endswith(".parquet") for file in files
    ):
        return jdf.count()
    return sum(Location(spark, unquote(file)).parquet_rows() for file in files)


def materialize_if_needed(df: DataFrame) -> DataFrame:
    """Materialize an expensive ``df`` if :func:`measure_groups` would otherwise recompute it."""
    return df if is_small(df) else materialize(df)


def measure_groups(df: DataFrame, *keys: str, sizes: DataFrame | None = None) -> Groups:
    """Estimate group sizes by sampling the keys, unless ``sizes`` provides a ``count`` per group.

    The estimate affects only the plan, never the results. ``df`` may therefore be any cheap
    DataFrame whose groups are at least as large as those that will be processed.
    """
    if is_small(df):
        return Groups(keys, small=True)
    if sizes is None:
        limit = _get_configured_group_limit(df.sparkSession) or MIN_GROUP_ROWS
        fraction = min(1.0, _SAMPLES_PER_LIMIT / limit)
        sample_df = df.select(*keys).sample(fraction, seed=1)
        sizes = sample_df.groupBy(*keys).agg((F.count("*") / fraction).alias("count"))
    sizes = sizes.select(*keys, col("count").alias("estimated_rows"))
    total, max_group_size = sizes.agg(
        F.sum("estimated_rows"), F.max("estimated_rows")
    ).first()
    return (
        Groups(keys)
        if total is None
        else _plan_group_splits(keys, sizes, total, max_group_size)
    )


class GroupSizeObserver:
    """Tracks the largest groups during a write, grouping by ``key_expr`` aliased as ``key``.

    This avoids the extra scan in :func:`measure_groups`. Each task reports a fixed-size sketch.
    """

    def __init__(self, key: str, key_expr: Column):
        self._key = key
        self._value = key_expr
        self._seen = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        """Attach an observation that collects row and key counts on the next action."""
        top_keys = call_function("approx_top_k", self._value, lit(_MAX_FREQUENT_KEYS))
        return df.observe(
            self._seen, F.count("*").alias("rows"), top_keys.alias("frequent")
        )

    def groups(self, df: DataFrame, total_rows: int) -> Groups:
        """Return group sizing from the observed metrics, given the written ``df`` and its size."""
        if total_rows <= ROWS_PER_TASK:
            return Groups((self._key,), total=total_rows)
        metrics = self._seen.get
        # A sort evaluates its input twice, so rescale the observed counts to the actual total.
        counts = {
            key: count * total_rows / metrics["rows"]
            for key, count in metrics["frequent"]
        }
        schema_df = df.select(
            self._value.alias(self._key), lit(0.0).alias("estimated_rows")
        )
        sizes = df.sparkSession.createDataFrame(list(counts.items()), schema_df.schema)
        return _plan_group_splits(
            (self._key,), sizes, total_rows, max(counts.values(), default=0)
        )


def _get_configured_group_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, None) or 0)


def _plan_group_splits(
    keys: tuple[str, ...], sizes: DataFrame, total: float, max_group_size: float
) -> Groups:
    """Decide which groups to split, given the ``estimated_rows`` of at least the large ones."""
    spark = sizes.sparkSession
    share = min(
        CORES_PER_GROUP / spark.sparkContext.defaultParallelism, MAX_GROUP_SHARE
    )
    limit = _get_configured_group_limit(spark) or min(
        max(total * share, MIN_GROUP_ROWS), MAX_GROUP_ROWS
    )
    block_rows = int(max(limit / _BLOCKS_PER_LIMIT, total / MAX_BLOCKS, 1))
    limit = max(limit, block_rows)
    if max_group_size <= limit:
        return Groups(keys, total=total)
    return Groups(
        keys, block_rows, sizes.where(col("estimated_rows") > limit), total=total
    )
