"""Live alerts, indicators, market regime and leaderboard, derived from the current bars.

Each micro-batch reads only the months around the changed bars and recomputes the affected tickers
with the same operators as the batch jobs. A late or corrected bar therefore gives the same result
as a full rebuild, and the cost of processing a new day is independent of the history length.
"""

from abc import abstractmethod
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, expr, last_day, lit

from barwright.functions.numeric import change, round_columns
from barwright.functions.parsing import normalize_ticker
from barwright.operators.jumps import is_jump
from barwright.operators.leaders import WATCHLIST_SIZE
from barwright.operators.liquidity import with_amounts, with_liquidity
from barwright.operators.market import (
    select_regime_columns,
    breadth_counts,
    compute_market_contributions,
    compute_regime_from_totals,
)
from barwright.operators.momentum import (
    filter_eligible,
    compute_momentum_features,
    rank_features,
    measure_date_groups,
)
from barwright.operators.prices import sessions, build_ticker_series
from barwright.operators.revisions import BAR_KEY
from barwright.operators.trend import with_sma, with_ticks
from barwright.plans.ranks import get_top_n_per_group
from barwright.plans.scratch import materialize
from barwright.plans.sizing import (
    Groups,
    repartition_by_size,
    is_small,
    materialize_if_needed,
)
from barwright.rules import (
    RATIO_DECIMALS,
    SMA_WINDOW,
    JumpRules,
    MomentumRules,
    RegimeRules,
)
from barwright.sources.versioned import (
    VersionedTable,
    partition_by_month,
    partition_by_month_and_ticker,
    partition_by_ticker,
)
from barwright.streaming.bars import MAX_SESSIONS_PER_MONTH, CurrentBars
from barwright.streaming.session_days import extend_calendar, get_affected_months


class LiveJob(CurrentBars):
    """Maintains the current bars, their session calendar and a derived ``output`` table."""

    values = ("close", "volume")

    @cached_property
    def calendar(self) -> VersionedTable:
        return self.table("calendar", partition_by_ticker(self.buckets))

    @property
    @abstractmethod
    def lookback(self) -> int:
        """The number of sessions needed before and after a change to recompute the output."""

    @abstractmethod
    def refresh(
        self, current_bars: VersionedTable, changes: DataFrame, batch_id: int
    ) -> None:
        """Update the output for each ``ticker``'s bars from ``changed_from`` to ``changed_to``."""

    def follow(
        self, current_bars: VersionedTable, changed_bars: DataFrame, batch_id: int
    ) -> None:
        date_bounds = F.min("date").alias("changed_from"), F.max("date").alias(
            "changed_to"
        )
        changes = materialize(changed_bars.groupBy("ticker").agg(*date_bounds))
        buckets = self.calendar.parts_of(changes)
        if not buckets and self.output.exists():
            return
        existing_calendar = (
            self.calendar.read(buckets) if self.calendar.exists() else None
        )
        self.calendar.replace(extend_calendar(existing_calendar, changed_bars), buckets)
        self.refresh(current_bars, changes, batch_id)

    def months(self, changes: DataFrame) -> DataFrame:
        """Return each ticker's months affected by ``changes``, including the lookback window."""
        calendar = self.calendar.read(self.calendar.parts_of(changes))
        return materialize(get_affected_months(calendar, changes, self.lookback))

    def bars_in(self, snapshot: VersionedTable, months: DataFrame) -> DataFrame:
        """Read each ticker's bars for the given ``months`` from a ``snapshot`` of the bars table.

        Stored bars compress so well that partitions sized by bytes would spill during sorting, so
        the bars are repartitioned by ticker, with the partition count based on the row count.
        """
        stored_bars = snapshot.read(snapshot.parts_of(months)).select(
            *BAR_KEY, *self.values
        )
        date_ranges = months.groupBy(col("ticker").alias("wanted")).agg(
            F.min("date").alias("first_day"), last_day(F.max("date")).alias("last_day")
        )
        # Operators partition their windows by the upper-cased ticker. Joining on the same
        # expression lets the join and those windows share one shuffle.
        join_condition = (normalize_ticker() == col("wanted")) & expr(
            "date between first_day and last_day"
        )
        date_ranges = materialize_if_needed(date_ranges)
        estimated_rows = months.count() * MAX_SESSIONS_PER_MONTH
        if is_small(date_ranges):
            matched_bars = stored_bars.join(
                broadcast(date_ranges), join_condition, "left_semi"
            )
            return repartition_by_size(matched_bars, estimated_rows, normalize_ticker())
        # Spark would push a semi join below the shuffle. A hash join avoids sorting unmatched bars.
        date_ranges = repartition_by_size(date_ranges, estimated_rows, "wanted").hint(
            "shuffle_hash"
        )
        return (
            repartition_by_size(stored_bars, estimated_rows, normalize_ticker())
            .join(date_ranges, join_condition)
            .select(stored_bars.columns)
        )


class JumpAlerts(LiveJob):
    """Maintains active price jump alerts. A corrected bar updates or retracts an alert."""

    values = ("close",)
    lookback = 1
    rules = JumpRules()

    @cached_property
    def output(self) -> VersionedTable:
        return self.table("alerts", partition_by_month_and_ticker(self.buckets))

    def refresh(
        self, current_bars: VersionedTable, changes: DataFrame, batch_id: int
    ) -> None:
        months = self.months(changes)
        date_ranges = months.groupBy("ticker", "changed_from").agg(
            F.max("date").alias("last_month")
        )
        is_recomputed = expr(
            "coalesce(date between changed_from and last_day(last_month), false)"
        )
        bars = self.bars_in(current_bars, months)
        new_alerts = self._alerts(bars)
        partitions = self.output.parts_of(months)
        existing_alerts = self.output.read(partitions, like=new_alerts).join(
            date_ranges, "ticker", "left"
        )
        merged_alerts = existing_alerts.where(~is_recomputed).unionByName(
            new_alerts.join(date_ranges, "ticker").where(is_recomputed)
        )
        self.output.replace(merged_alerts.select(new_alerts.columns), partitions)

    def _alerts(self, bars: DataFrame) -> DataFrame:
        series = build_ticker_series(sessions(bars))
        lag_columns = {
            "previous_date": series.lag("date"),
            "previous_close": series.lag("close"),
        }
        return (
            series.with_columns(**lag_columns)
            .with_columns(daily_return=change("close", "previous_close"))
            .result()
            .where(is_jump(self.rules.threshold))
            .select(
                "date",
                "ticker",
                *lag_columns,
                "close",
                *round_columns(RATIO_DECIMALS, "daily_return"),
            )
        )


class TickerState(LiveJob):
    """Maintains one row per ticker with its latest close, moving average and liquidity."""

    rules = MomentumRules()
    window = SMA_WINDOW

    @cached_property
    def output(self) -> VersionedTable:
        return self.table("tickers", partition_by_ticker(self.buckets))

    @property
    def lookback(self) -> int:
        return max(self.window, self.rules.liquidity_window)

    def refresh(
        self, current_bars: VersionedTable, changes: DataFrame, batch_id: int
    ) -> None:
        # Only a ticker's most recent sessions matter, regardless of which dates changed.
        tail_ranges = changes.withColumns(
            dict.fromkeys(("changed_from", "changed_to"), _date_literal(date.max))
        )
        months = self.months(tail_ranges)
        bars = self.bars_in(current_bars, months)
        _replace_tickers(self.output, months, self._states(bars))

    def _states(self, bars: DataFrame) -> DataFrame:
        session_bars = sessions(bars, required=["volume"])
        series = build_ticker_series(
            session_bars, derive=lambda df: with_ticks(with_amounts(df))
        )
        series = series.with_columns(is_newest=series.is_last())
        series = with_sma(with_liquidity(series, self.rules), self.window)
        latest_bars = (
            series.result().where("is_newest").withColumnRenamed("date", "last_date")
        )
        indicators = ("sma200", "above_sma200", "avg_traded_value_20d", "liquid")
        return latest_bars.select("ticker", "last_date", "close", *indicators)


class LiveLeaderboard(LiveJob):
    """Maintains a momentum leaderboard of liquid tickers for the latest date with a ranking.

    That date is the latest eligible session of every ticker eligible on it, so storing one row
    per ticker is enough to compute the ranking.
    """

    rules = MomentumRules()
    top = WATCHLIST_SIZE

    @cached_property
    def candidates(self) -> VersionedTable:
        return self.table("tickers", partition_by_ticker(self.buckets))

    @cached_property
    def output(self) -> VersionedTable:
        return self.table("board")

    @property
    def lookback(self) -> int:
        return self.rules.lookback

    def refresh(
        self, current_bars: VersionedTable, changes: DataFrame, batch_id: int
    ) -> None:
        _replace_tickers(
            self.candidates, changes, self._last_eligible(current_bars, changes)
        )
        candidates = self.candidates.read()
        latest_candidates = candidates.where(
            col("date") == candidates.agg(F.max("date")).first()[0]
        )
        leaderboard = rank_features(
            latest_candidates,
            measure_date_groups(latest_candidates),
            self.rules,
            self.top,
        )
        self.output.replace(
            leaderboard.select("rank", "date", "ticker", "close", "score")
        )

    def _last_eligible(
        self, current_bars: VersionedTable, changes: DataFrame
    ) -> DataFrame:
        """Return the latest eligible session for each changed ticker.

        A stored session dated before the change remains valid. Otherwise it is revalidated, and
        the full history is scanned only if the ticker has no eligible session from that date on.
        """
        if not self.candidates.exists():
            return self._search(current_bars, changes)
        stored_candidates = self.candidates.read(self.candidates.parts_of(changes))
        affected_candidates = stored_candidates.join(changes, "ticker")
        start_dates = changes.join(
            stored_candidates.select("ticker", "date"), "ticker", "left"
        ).selectExpr("ticker", "greatest(date, changed_from) as changed_from")
        recomputed = materialize(self._search(current_bars, start_dates))
        unmatched = affected_candidates.join(recomputed, "ticker", "left_anti")
        invalidated = unmatched.where("date >= changed_from").withColumn(
            "changed_from", _date_literal(date.min)
        )
        valid_candidates = recomputed.unionByName(
            unmatched.where("date < changed_from").select(recomputed.columns)
        )
        return (
            valid_candidates
            if invalidated.isEmpty()
            else valid_candidates.unionByName(self._search(current_bars, invalidated))
        )

    def _search(
        self, current_bars: VersionedTable, start_dates: DataFrame
    ) -> DataFrame:
        """Return each ticker's latest eligible session on or after ``changed_from``, if any."""
        date_ranges = start_dates.select(
            "ticker", "changed_from", _date_literal(date.max).alias("changed_to")
        )
        months = self.months(date_ranges)
        bars = self.bars_in(current_bars, months)
        features = filter_eligible(compute_momentum_features(bars, self.rules)).drop(
            "base_date", "is_newest"
        )
        latest_features = get_top_n_per_group(
            features, Groups(("ticker",)), [desc("date")], 1, "age"
        )
        with_start_dates = latest_features.join(
            months.select("ticker", "changed_from").distinct(), "ticker"
        )
        return with_start_dates.where("date >= changed_from").select(features.columns)


class LiveRegime(LiveJob):
    """Maintains the market index, breadth and regime for every date.

    Per-date totals are updated incrementally: each micro-batch subtracts the affected tickers' old
    contributions and adds the new ones. Returns are summed as decimals, so the subtraction is
    exact and the totals do not depend on how the feed was batched.
    """

    values = ("close",)
    rules = RegimeRules()

    _SUMS = ("returns", "return_sum", "tickers_with_sma200", "tickers_above_sma200")

    @cached_property
    def totals(self) -> VersionedTable:
        return self.table("totals", partition_by_month())

    @cached_property
    def output(self) -> VersionedTable:
        return self.table("regime")

    @property
    def lookback(self) -> int:
        return self.rules.sma_window

    def refresh(
        self, current_bars: VersionedTable, changes: DataFrame, batch_id: int
    ) -> None:
        if not self.totals.has_batch(batch_id):
            months = self.months(changes)
            new_bars = self.bars_in(current_bars, months)
            old_bars = (
                self.bars_in(self.bars, months)
                if self.bars.exists()
                else new_bars.limit(0)
            )
            contributions = self._signed_shares(old_bars, new_bars)
            partitions = self.totals.parts_of(months)
            contributions = contributions.unionByName(
                self.totals.read(partitions, like=contributions)
            )
            totals = contributions.groupBy("date").agg(
                *(F.sum(name).alias(name) for name in self._SUMS)
            )
            self.totals.replace(totals, partitions, batch_id)
        mean_return_expr = "coalesce(try_divide(double(return_sum), returns), 0d) as equal_weight_return"
        daily_totals = self.totals.read().selectExpr("*", mean_return_expr)
        self.output.replace(
            select_regime_columns(compute_regime_from_totals(daily_totals, self.rules))
        )

    def _signed_shares(self, old_bars: DataFrame, new_bars: DataFrame) -> DataFrame:
        """Return the new per-date contributions together with the negated old ones.

        Both inputs cover the same date ranges, so sessions before a change cancel out.
        """
        tagged_bars = new_bars.selectExpr("*", "true as is_new").union(
            old_bars.selectExpr("*", "false")
        )
        return (
            compute_market_contributions(tagged_bars, self.rules, within=["is_new"])
            .groupBy("is_new", "date")
            .agg(
                count("daily_return").alias("returns"),
                F.sum(col("daily_return").cast("decimal(38, 15)")).alias("return_sum"),
                *breadth_counts(),
            )
            .selectExpr(
                "date",
                *(f"if(is_new, {name}, -{name}) as {name}" for name in self._SUMS),
            )
        )


def _replace_tickers(
    table: VersionedTable, tickers: DataFrame, new_rows: DataFrame
) -> None:
    """Replace the rows for ``tickers`` with ``new_rows`` in a table partitioned by ticker."""
    buckets = table.parts_of(tickers)
    unchanged_rows = table.read(buckets, like=new_rows).join(
        tickers, "ticker", "left_anti"
    )
    table.replace(new_rows.unionByName(unchanged_rows), buckets)


def _date_literal(day: date) -> Column:
    return lit(day.isoformat()).cast("date")
