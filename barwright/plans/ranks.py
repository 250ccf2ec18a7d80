"""Exact ranks within groups of any size.

Large groups are range-partitioned into blocks using sampled boundaries. Each block is ranked by its
own task, then offset by the exact row count of the preceding blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_set,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    rank,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    struct,
)

from barwright.plans.rows import with_columns_evaluated_once
from barwright.plans.scratch import materialize, run_concurrently
from barwright.plans.sizing import Groups

GROUP_ROWS = "group_rows"

_SAMPLES_PER_BLOCK = 16
_IS_TIE_BLOCK = "_block % 2 = 1"
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def with_row_numbers(
    df: DataFrame, groups: Groups, orderings: dict[str, Sequence[Column | str]]
) -> DataFrame:
    """Add a 1-based row number per group for each ascending ordering, plus ``group_rows``.

    Only identical rows may tie in an ordering.
    """
    if groups.fit:
        return _rank_unsplit_groups(df, groups, orderings, _row_number)
    # Break ties by source partition ID so that heavily duplicated rows can span several blocks.
    df = materialize(df.withColumn("_source", spark_partition_id()))
    layouts = _Blocks.cut(
        df, groups, [struct(*cols, "_source") for cols in orderings.values()]
    )
    for (name, order_by), blocks in zip(orderings.items(), layouts):
        window = Window.partitionBy("_block", *groups.keys).orderBy(*order_by)
        block_stats = {name: _row_number(window), GROUP_ROWS: _size(window)}
        df = blocks.shift(
            blocks.place(df).withColumns(block_stats), name, local_rank=name
        )
    return df.drop("_source")


def with_average_ranks(
    df: DataFrame, groups: Groups, columns: dict[str, str]
) -> DataFrame:
    """Rank rows within each group by each given non-null numeric column, and add ``group_rows``.

    Ties get their average rank: 10, 20, 20, 30 rank as 1, 2.5, 2.5, 4.
    """
    if groups.fit:
        orderings = {name: [value_col] for name, value_col in columns.items()}
        return _rank_unsplit_groups(df, groups, orderings, _average_rank)
    # Unpivot to narrow rows to rank all columns in one shuffle; wide rows are shuffled only once.
    df = materialize(df.withColumn("_row", monotonically_increasing_id()))
    unpivot = posexplode(F.array(*columns.values())).alias("_column", "_ranked")
    unpivoted_df = df.select("_row", *groups.keys, unpivot)
    keys = (*groups.keys, "_column")
    (blocks,) = _Blocks.cut(
        unpivoted_df, replace(groups, keys=keys), [F.col("_ranked")]
    )
    # A tie block's rank is derived from its row count, so its rows can be salted across tasks.
    salt = expr(f"if({_IS_TIE_BLOCK}, spark_partition_id(), 0)")
    window = Window.partitionBy("_block", *keys, "_salt").orderBy("_ranked")
    block_stats = {"_rank": _average_rank(window), GROUP_ROWS: _size(window)}
    ranked = (
        blocks.place(unpivoted_df).withColumn("_salt", salt).withColumns(block_stats)
    )
    ranked = blocks.shift(
        ranked, "_rank", f"if({_IS_TIE_BLOCK}, (_block_rows + 1) / 2, _rank)"
    )
    aggs = (
        f"max(if(_column = {i}, _rank, null)) as {name}"
        for i, name in enumerate(columns)
    )
    ranks_df = (
        ranked.select("_row", "_column", "_rank", GROUP_ROWS)
        .repartition("_row")
        .groupBy("_row")
        .agg(*map(expr, aggs), F.max(GROUP_ROWS).alias(GROUP_ROWS))
    )
    return df.drop(*columns, GROUP_ROWS).join(ranks_df, "_row").drop("_row")


def get_top_n_per_group(
    df: DataFrame,
    groups: Groups,
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row numbers in ``rank_col``.

    Spark pushes small limits down to each map task, so even skewed groups then need no splitting.
    """
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = with_row_numbers(df, groups, {rank_col: order_by})
    else:
        window = Window.partitionBy(*groups.keys).orderBy(*order_by)
        ranked_df = df.withColumn(rank_col, row_number().over(window))
    return ranked_df.where(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("long")
    )


def bisect(
    df: DataFrame, searches: dict[str, tuple[str, str]], max_length: int
) -> DataFrame:
    """Binary search sorted array columns to count the leading elements that match a predicate.

    ``searches`` maps each output column to an array column and a predicate such as ``"< price"``.
    No array may exceed ``max_length``. The loop is unrolled so that it runs as generated code.
    """
    df = df.withColumns(dict.fromkeys(searches, lit(0)))
    for step in (2**power for power in reversed(range(max_length.bit_length()))):
        next_positions = {
            name: expr(
                f"if(get({array}, {name} + {step - 1}) {pred}, {name} + {step}, {name})"
            )
            for name, (array, pred) in searches.items()
        }
        df = df.withColumns(next_positions)
    # Each step references the previous one three times. Without this barrier, the optimizer would
    # take exponential time to trace a join key or filter back through all the steps.
    return with_columns_evaluated_once(df, {name: F.col(name) for name in searches})


def _row_number(window: WindowSpec) -> Column:
    return row_number().over(window).cast("long")


def _average_rank(window: WindowSpec) -> Column:
    # The default frame ends at the last tied row, so the count is the highest rank of the tie.
    return (rank().over(window) + count("*").over(window)) / 2


def _size(window: WindowSpec) -> Column:
    return count("*").over(window.rowsBetween(*_UNBOUNDED_FRAME))


def _rank_unsplit_groups(
    df: DataFrame,
    groups: Groups,
    orderings: Mapping[str, Sequence[Column | str]],
    rank_fn: Callable[[WindowSpec], Column],
) -> DataFrame:
    """Compute the ranks for all orderings with a single shuffle on the group keys."""
    group_window = Window.partitionBy(*groups.keys)
    specs = [group_window.orderBy(*order_by) for order_by in orderings.values()]
    return df.withColumns(
        dict(zip(orderings, map(rank_fn, specs))) | {GROUP_ROWS: _size(specs[0])}
    )


@dataclass(frozen=True)
class _Blocks:
    """Range partitioning by ``value`` of each group in the materialized table ``stored``.

    Odd-numbered blocks hold the rows equal to a boundary, so any frequent value gets its own block.
    Groups too small to have a boundary stay unsplit in block 0.
    """

    stored: DataFrame
    keys: list[str]
    value: Column
    cuts: DataFrame
    most_cuts: int

    @classmethod
    def cut(
        cls, df: DataFrame, groups: Groups, values: Sequence[Column]
    ) -> list["_Blocks"]:
        """Sample range boundaries for each value, materialized for consistency across passes."""
        keys = list(groups.keys)
        stride = min(_SAMPLES_PER_BLOCK, groups.block_rows)
        sample_number = row_number().over(Window.partitionBy(*keys).orderBy("_value"))

        def sample_bounds(value: Column) -> "_Blocks":
            bounds = materialize(
                df.select(*keys, value.alias("_value"))
                .sample(stride / groups.block_rows, seed=1)
                .withColumn("_drawn", sample_number)
                .where(F.col("_drawn") % stride == 0)
                .groupBy(*keys)
                .agg(sort_array(collect_set("_value")).alias("_cuts"))
            )
            return cls(
                df,
                keys,
                value,
                bounds,
                bounds.agg(F.max(size("_cuts"))).first()[0] or 0,
            )

        return run_concurrently(
            df.sparkSession, [partial(sample_bounds, col) for col in values]
        )

    def place(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Assign each row its ``_block`` ID. An inner join keeps only the groups that are split."""
        df = df.withColumn("_value", self.value).join(
            broadcast(self.cuts), self.keys, how
        )
        return (
            bisect(df, {"_slot": ("_cuts", "< _value")}, self.most_cuts)
            .withColumn("_block", expr("2 * _slot + int(get(_cuts, _slot) <=> _value)"))
            .drop("_value", "_cuts", "_slot")
        )

    def shift(self, df: DataFrame, rank_col: str, local_rank: str) -> DataFrame:
        """Convert block-level ranks and row counts to group-level ones."""
        window = Window.partitionBy(*self.keys).orderBy("_block")
        offsets_df = (
            self.place(self.stored, "inner")
            .groupBy(*self.keys, "_block")
            .agg(count("*").alias("_block_rows"))
            .withColumn(
                "_rows_before", F.sum("_block_rows").over(window) - F.col("_block_rows")
            )
            .withColumn(
                "_all_rows",
                F.sum("_block_rows").over(window.rowsBetween(*_UNBOUNDED_FRAME)),
            )
        )
        return (
            df.join(broadcast(offsets_df), [*self.keys, "_block"], "left")
            .withColumn(rank_col, expr(f"coalesce(_rows_before, 0) + {local_rank}"))
            .withColumn(GROUP_ROWS, coalesce("_all_rows", GROUP_ROWS))
            .drop("_block", "_block_rows", "_rows_before", "_all_rows")
        )
