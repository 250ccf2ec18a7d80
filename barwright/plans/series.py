"""Row-based windows over ordered series of any length.

A series too long for one task is split into overlapping chunks. Each chunk includes copies of the
adjacent rows, so lags, leads and rolling frames give the same results as on the unsplit series.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    lit,
    row_number,
    struct,
)

from barwright.plans.ranks import GROUP_ROWS, with_row_numbers
from barwright.plans.sizing import Groups

POSITION = "session_index"

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNSPLIT_CHUNK_ID = -1


@dataclass(frozen=True)
class Series:
    """Rows partitioned for window functions, with a zero-based ``session_index`` per series.

    Added columns must stay within the lookback and lookahead declared in :meth:`of`. Finish with
    :meth:`result` or :meth:`number_runs` to get every input row back exactly once.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    partition: tuple[str, ...]
    order: tuple[str, ...]
    window: WindowSpec

    @classmethod
    def of(
        cls,
        df: DataFrame,
        groups: Groups,
        order_by: Sequence[str],
        before: int = 0,
        after: int = 0,
    ) -> "Series":
        """Build one series per group, with ``before`` rows of lookback and ``after`` of lookahead.

        Only identical rows may tie on ``order_by``.
        """
        partition_by = groups.keys
        order_by = tuple(order_by)
        index = lit(None).cast("long")
        if not groups.fit:
            df = groups.deal(
                _split_into_overlapping_chunks(df, groups, order_by, before, after),
                "_chunk",
            )
            partition_by = (*partition_by, "_chunk")
            order_by = (*order_by, "_at")
            index = col("_at")
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        df = df.withColumn(POSITION, coalesce(index, row_number().over(window) - 1))
        return cls(df, groups.keys, partition_by, order_by, window)

    def with_columns(self, **columns: Column) -> "Series":
        return replace(self, rows=self.rows.withColumns(columns))

    def where(self, condition: Column | str) -> "Series":
        """Filter rows. Subsequent lags and leads use only the remaining rows."""
        return replace(self, rows=self.rows.where(condition))

    def split_by(self, *columns: str) -> "Series":
        """Add ``columns`` to the partition keys of subsequent windows."""
        window = Window.partitionBy(*self.partition, *columns).orderBy(*self.order)
        return replace(self, window=window)

    def lag(self, column: Column | str, offset: int = 1) -> Column:
        return F.lag(column, offset).over(self.window)

    def lead(self, column: Column | str, offset: int = 1) -> Column:
        return F.lead(column, offset).over(self.window)

    def is_last(self) -> Column:
        """Return whether a row is the last in its series. Requires one row of lookahead."""
        return self.lead(self.order[0]).isNull()

    def with_rolling(self, **windows: "RollingSum | RollingMax") -> "Series":
        """Add rolling aggregates, each null until its window is full.

        Spark recomputes a sliding frame for every row. These aggregates share two cheap passes
        instead.
        """
        partials = {
            f"_{name}": rolling.partial(self) for name, rolling in windows.items()
        }
        totals = {
            name: rolling.total(self, f"_{name}") for name, rolling in windows.items()
        }
        outputs = {
            output_col: F.expr(f"if({POSITION} >= {rolling.size - 1}, {expr}, null)")
            for name, rolling in windows.items()
            for output_col, expr in rolling.results(name).items()
        }
        df = self.rows.withColumns(partials).withColumns(totals).withColumns(outputs)
        return replace(self, rows=df.drop(*partials))

    def result(self) -> DataFrame:
        """Return the DataFrame without the overlap rows copied between chunks."""
        if self.partition == self.keys:
            return self.rows
        return self.rows.where("_own").drop("_chunk", "_at", "_own")

    def number_runs(self, run_id_col: str, starts: str) -> DataFrame:
        """Like :meth:`result`, adding a running count of true ``starts`` as ``run_id_col``."""
        run_id = count_if(starts).over(self.window.rowsBetween(*_CUMULATIVE_FRAME))
        if self.partition == self.keys:
            return self.rows.withColumn(run_id_col, run_id)
        deduplicated_df = self.rows.where("_own")
        prior_chunks = (
            Window.partitionBy(*self.keys)
            .orderBy("_chunk")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets_df = (
            deduplicated_df.where(col("_chunk") != _UNSPLIT_CHUNK_ID)
            .groupBy(*self.partition)
            .agg(count_if(starts).alias("_started"))
            .select(
                *self.partition, F.sum("_started").over(prior_chunks).alias("_carried")
            )
        )
        return (
            deduplicated_df.withColumn(run_id_col, run_id)
            .join(broadcast(offsets_df), list(self.partition), "left")
            .withColumn(run_id_col, col(run_id_col) + coalesce("_carried", lit(0)))
            .drop("_chunk", "_at", "_own", "_carried")
        )


class RollingSum(NamedTuple):
    """Rolling sum of an integer-valued ``column`` over ``size`` rows, as the nearest double.

    If set, ``mean`` names an output column for the exact mean, rounded half to even to an integer.

    A running sum adds the incoming value and subtracts the outgoing one. To avoid precision loss,
    values are split into two base-``radix`` digits that are summed separately. Values that overflow
    two digits (about 1e26 and above) are summed again for each window that contains them.
    """

    column: str
    size: int
    mean: str | None = None

    @property
    def radix(self) -> int:
        return 2 ** (52 - self.size.bit_length())

    def partial(self, series: Series) -> Column:
        return F.lag(self.column, self.size, 0).over(series.window)

    def total(self, series: Series, lagged_col: str) -> Column:
        cumulative_window = series.window.rowsBetween(*_CUMULATIVE_FRAME)
        radix = self.radix
        is_small = f"abs(double({{0}})) < {radix}"
        overflows = f"abs(double({{0}})) >= {radix**2}d"

        def rolling_sum(template: str) -> Column:
            diff = f"double({template.format(self.column)}) - double({template.format(lagged_col)})"
            return F.expr(f"sum({diff})").over(cumulative_window)

        low = f"case when {is_small} then {{0}} when {overflows} then 0 else {{0}} % {radix} end"
        high = f"if({is_small} or {overflows}, 0, ({{0}} - {{0}} % {radix}) / {radix})"
        overflow_values = collect_list(
            F.expr(f"if({overflows}, double({{0}}), null)".format(self.column))
        )
        return struct(
            rolling_sum(low).alias("low"),
            rolling_sum(high).alias("high"),
            rolling_sum(f"int({overflows})").cast("int").alias("vast_count"),
            overflow_values.over(cumulative_window).alias("vast"),
        )

    def results(self, name: str) -> dict[str, str]:
        low, high, count = (
            f"{name}.{field}" for field in ("low", "high", "vast_count")
        )
        in_window = f"slice({name}.vast, -{count}, {count})"
        overflow = f"if({count} > 0, aggregate({in_window}, 0d, (sum, value) -> sum + value), 0d)"
        carry = f"if({high} = 0, 0d, {high} % {self.size})"
        mean = (
            f"({high} - {carry}) / {self.size} * {self.radix}"
            f" + rint(({carry} * {self.radix} + {low}) / {self.size}) + {overflow} / {self.size}"
        )
        results = {name: f"{high} * {self.radix} + {low} + {overflow}"}
        return results | {self.mean: mean} if self.mean else results


class RollingMax(NamedTuple):
    """Rolling maximum of ``column`` over ``size`` rows.

    Combines lagged maxima of a shorter frame to cover the window in ``2 * sqrt(size)`` steps.
    """

    column: str
    size: int

    @property
    def tile(self) -> int:
        return math.ceil(math.sqrt(self.size))

    def partial(self, series: Series) -> Column:
        return F.max(self.column).over(series.window.rowsBetween(1 - self.tile, 0))

    def total(self, series: Series, partial_col: str) -> Column:
        max_lag = self.size - self.tile
        lags = (min(lag, max_lag) for lag in range(self.tile, self.size, self.tile))
        return greatest(
            partial_col, self.column, *(series.lag(partial_col, lag) for lag in lags)
        )

    def results(self, name: str) -> dict[str, str]:
        return {name: name}


def _split_into_overlapping_chunks(
    df: DataFrame, groups: Groups, order_by: Sequence[str], before: int, after: int
) -> DataFrame:
    """Split oversized series into chunks, replicating rows needed for lookback and lookahead.

    ``_own`` marks a row's primary copy and ``_at`` is its series index. Other series stay unsplit.
    """
    keys = list(groups.keys)
    size = max(groups.block_rows, before + after)
    unsplit_df = df.join(groups.oversized, keys, "left_anti").selectExpr(
        "*", f"{_UNSPLIT_CHUNK_ID}L as _chunk", "bigint(null) as _at", "true as _own"
    )
    oversized_df = df.join(groups.oversized, keys, "left_semi")
    chunk_ids = (
        f"sequence(greatest(_at - {after}, 0) div {size}, (_at + {before}) div {size})"
    )
    chunked_df = (
        with_row_numbers(oversized_df, groups, {"_at": order_by})
        .withColumn("_at", col("_at") - 1)
        .withColumn("_chunk", explode(F.expr(chunk_ids)))
        .withColumn("_own", F.expr(f"_chunk = _at div {size}"))
        .drop(GROUP_ROWS)
    )
    return unsplit_df.unionByName(chunked_df)
