"""Analyze top-ranked tickers (leaders): membership, persistence and data quality.

A computed ranking has a fixed number of leaders per date, so leader tables grow with the number of
dates rather than the number of tickers. This makes it safe to sort them in an unpartitioned window.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    dense_rank,
    expr,
    lag,
    size,
    trunc,
    when,
)

from barwright.functions.parsing import as_date, as_number, normalize_ticker
from barwright.operators.ingest import get_configured_tickers
from barwright.operators.jumps import is_likely_error
from barwright.plans.rows import with_columns_evaluated_once

# Number of top ranks that count as leaders, and number included in the watchlist.
DEFAULT_LEADER_COUNT = 3
WATCHLIST_SIZE = 10


def coerce_ranking(ranking: DataFrame) -> DataFrame:
    """Parse date, ticker and rank, and drop rows missing any. Fractional ranks are truncated."""
    casts = {
        "date": as_date(ranking),
        "rank": as_number(ranking, "rank").try_cast("long"),
    }
    rows = with_columns_evaluated_once(ranking, casts)
    return rows.select("date", normalize_ticker().alias("ticker"), "rank").dropna()


def top3_review(ranking: DataFrame) -> DataFrame:
    """Pivot the top three ranks to one row per date. Evaluation fails if one is duplicated."""
    rank_aggs = [
        expr(
            f"if(count_if(rank = {rank}) > 1,"
            f" raise_error(concat('rank {rank} occurs more than once on ', string(date))),"
            f" max(if(rank = {rank}, ticker, null))) as rank_{rank}_ticker"
        )
        for rank in range(1, DEFAULT_LEADER_COUNT + 1)
    ]
    leaders = coerce_ranking(ranking).where(
        col("rank").between(1, DEFAULT_LEADER_COUNT)
    )
    return leaders.groupBy("date").agg(*rank_aggs)


def ranking_stability(
    ranking: DataFrame, tiers: Sequence[int] = (3, 5, 10)
) -> DataFrame:
    """Count each ranked ticker's days in each tier, with its first and last top-tier dates."""
    rank, top_tier = col("rank"), min(tiers)
    top_date = when(rank <= top_tier, col("date"))
    return (
        coerce_ranking(ranking)
        .groupBy("ticker")
        .agg(
            *(count_if(rank <= tier).alias(f"days_in_top{tier}") for tier in tiers),
            F.min(top_date).alias(f"first_top{top_tier}_date"),
            F.max(top_date).alias(f"last_top{top_tier}_date"),
        )
    )


def find_rank_conflicts(ranking: DataFrame) -> DataFrame:
    """Count an imported ranking's duplicate ranks and tickers per date; flag reviewable dates."""
    counts = (
        coerce_ranking(ranking)
        .groupingSets([["date", "rank"], ["date", "ticker"]], "date", "rank", "ticker")
        .agg(count("*").alias("uses"))
    )
    return counts.groupBy("date").agg(
        expr("sum(if(rank is null, 0, uses)) as row_count"),
        expr("count_if(rank is not null and uses > 1) as repeated_ranks"),
        expr("count_if(ticker is not null and uses > 1) as repeated_tickers"),
        expr("sum(if(rank < 1, uses, 0)) as ranks_below_one"),
        expr(
            f"count_if(rank between 1 and {DEFAULT_LEADER_COUNT} and uses > 1) = 0 as reviewable"
        ),
    )


def get_leaders_with_names(
    ranking: DataFrame, universe: DataFrame, top: int = WATCHLIST_SIZE
) -> DataFrame:
    """Return each date's first ``top`` ranks with company names, null for unconfigured tickers."""
    enriched = _filter_top_ranks(ranking, top).join(
        get_configured_tickers(universe), "ticker", "left"
    )
    return enriched.select("date", "rank", "ticker", "name", "score")


def find_leader_streaks(
    ranking: DataFrame, top: int = DEFAULT_LEADER_COUNT
) -> DataFrame:
    """Find runs of consecutive ranking dates on which a ticker is among the leaders."""
    date_index = dense_rank().over(Window.orderBy("date"))
    ticker_date_index = dense_rank().over(Window.partitionBy("ticker").orderBy("date"))
    return (
        _filter_top_ranks(ranking, top)
        .withColumn("streak", date_index - ticker_date_index)
        .groupBy("ticker", "streak")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count_distinct("date").alias("streak_days"),
            F.min("rank").alias("best_rank"),
        )
        .drop("streak")
    )


def compute_leader_concentration(
    ranking: DataFrame, top: int = DEFAULT_LEADER_COUNT
) -> DataFrame:
    """Compute each month's largest ticker share of the top ranks and the Herfindahl index."""
    slot_counts = (
        _filter_top_ranks(ranking, top)
        .groupBy(trunc("date", "month").alias("month"), "ticker")
        .agg(count("*").alias("slots"))
    )
    return slot_counts.groupBy("month").agg(
        F.sum("slots").alias("slot_count"),
        count("*").alias("leader_count"),
        expr("min_by(ticker, struct(-slots, ticker)) as top_ticker"),
        expr("max(slots) / sum(slots) as top_share"),
        expr("sum(slots * slots) / (sum(slots) * sum(slots)) as concentration"),
    )


def compute_leader_turnover(ranking: DataFrame, top: int = WATCHLIST_SIZE) -> DataFrame:
    """Count the leaders that enter, exit and stay between consecutive ranking dates."""
    date_window = Window.orderBy("date")
    return (
        _filter_top_ranks(ranking, top)
        .groupBy("date")
        .agg(collect_set("ticker").alias("now"))
        .withColumns(
            {
                "previous_date": lag("date").over(date_window),
                "before": lag("now").over(date_window),
            }
        )
        .where("previous_date is not null")
        .withColumn("stayed", size(array_intersect("now", "before")).cast("long"))
        .selectExpr(
            "date",
            "previous_date",
            "size(now) - stayed as entered",
            "size(before) - stayed as exited",
            "stayed",
            "(size(now) - stayed) / size(now) as turnover",
        )
    )


def compute_jump_exposure(leaders: DataFrame, audit: DataFrame) -> DataFrame:
    """Count the audited jumps in each leader's lookback interval, ``(base_date, date]``.

    Jumps and interval endpoints are unioned into one timeline per ticker. Each count is then the
    difference of two running totals, which avoids a range join between leaders and jumps.
    """
    daily_jumps = (
        audit.groupBy("ticker", col("date").alias("day"))
        .agg(count("*").alias("jumps"), count_if(is_likely_error()).alias("errors"))
        .withColumn("jump_day", col("day"))
    )
    key_cols = ["date", "rank", "ticker", "base_date"]
    endpoints = leaders.selectExpr(
        *key_cols, "stack(2, date, 1, base_date, -1) as (day, sign)"
    )
    ticker_window = Window.partitionBy("ticker").orderBy("day")
    signed_totals = {
        name: col("sign") * F.sum(name).over(ticker_window)
        for name in ("jumps", "errors")
    }
    return (
        endpoints.unionByName(daily_jumps, allowMissingColumns=True)
        .withColumns(
            signed_totals | {"jump_day": F.max("jump_day").over(ticker_window)}
        )
        .where("sign is not null")
        .groupBy(key_cols)
        .agg(
            expr("coalesce(sum(jumps), 0) as jump_count"),
            expr("coalesce(sum(errors), 0) as likely_error_count"),
            expr("max(if(jump_day > base_date, jump_day, null)) as last_jump_date"),
        )
    )


def _filter_top_ranks(ranking: DataFrame, top: int) -> DataFrame:
    return ranking.where(col("rank") <= top)
