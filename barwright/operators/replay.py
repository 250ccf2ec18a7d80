"""Point-in-time rankings at each month end, compared with rankings based on the latest data.

Stored prices and feed records are reduced to *versions*: at most one bar per ticker, date and month,
which bounds a ticker's row count however often it was fetched. Versions are shuffled by ticker
before being exploded into the months in which they were current and within a factor's lookback.
Months are represented as consecutive integers.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    dense_rank,
    explode,
    expr,
    first,
    greatest,
    lead,
    least,
    lit,
    sequence,
    when,
)

from barwright.functions.numeric import round_scaled
from barwright.operators.ingest import clean_bars, cast_delivery_columns
from barwright.operators.liquidity import get_traded_sessions
from barwright.operators.momentum import (
    FACTORS,
    Contest,
    filter_eligible,
    measure_date_groups,
    with_momentum,
)
from barwright.operators.prices import coerce_prices, trim_history, get_row_id_columns
from barwright.operators.revisions import (
    BAR_KEY,
    DELIVERY_ORDER,
    FETCH_DAY,
    get_latest_delivery,
)
from barwright.plans.scratch import materialize
from barwright.plans.series import Series
from barwright.plans.sizing import Groups, measure_groups
from barwright.rules import CUTOFF_DATE, RATIO_DECIMALS, MomentumRules


def ranking_replay(
    prices: DataFrame,
    bars: DataFrame,
    universe: DataFrame,
    rules: MomentumRules = MomentumRules(),
    start: date = CUTOFF_DATE,
    end: date | None = None,
) -> DataFrame:
    """Compare the latest ranking available at each ``as_of`` with the final ranking for its date.

    ``as_of`` is the first day after each UTC month in which data was fetched. The point-in-time
    history is the stored prices merged with the clean bars fetched by then, for dates from
    ``start`` up to ``as_of``. The final history merges in all bars dated before ``end``.

    Returns one row per ``as_of`` and ticker ranked in either history on ``date``, the latest ranked
    date in the point-in-time history. Close, score and rank are null on a side that does not rank
    the ticker. Feed records without a parseable fetch time are ignored.
    """
    bars = cast_delivery_columns(bars).where("fetched_at is not null")
    months = _collect_distinct_months(
        bars.select(_month_index(FETCH_DAY).alias("month"))
    )
    versions = _build_month_end_versions(
        trim_history(prices, start), clean_bars(bars, universe, start, end)
    )
    versions = materialize(_with_validity_ranges(versions, rules.lookback))

    latest_sessions = _get_latest_eligible_sessions(versions, months, rules)
    ranking_dates = broadcast(
        latest_sessions.groupBy("month").agg(F.max("date").alias("date"))
    )
    known_features = latest_sessions.join(ranking_dates, ["month", "date"], "left_semi")
    final_features = _compute_eligible_features(
        _repartition_by_ticker(versions.where("known_until is null")), rules
    )
    final_features = final_features.join(ranking_dates, "date", "left_semi")

    known_ranking = _ranked(
        known_features, measure_groups(latest_sessions, "month"), rules, "known"
    )
    final_ranking = _ranked(
        final_features, measure_date_groups(versions), rules, "final"
    ).join(ranking_dates, "date")
    as_of = expr("make_date(month div 12, month % 12 + 1, 1) as as_of")
    return (
        known_ranking.join(final_ranking, ["month", "ticker", "date"], "full")
        .select(as_of, "*")
        .drop("month")
    )


def _month_index(date_expr: str) -> Column:
    return expr(f"12 * year({date_expr}) + month({date_expr})")


def _collect_distinct_months(df: DataFrame) -> set[int]:
    """Collect the distinct months to the driver; there are at most twelve per year."""
    return {month for (month,) in df.select("month").distinct().collect()}


def _build_month_end_versions(prices: DataFrame, feed_bars: DataFrame) -> DataFrame:
    """Return each session's month-end versions, with ``known_from`` as the first month of each.

    Stored rows have no fetch time, so they are known from their own date and any feed record
    supersedes them.
    """
    bar_columns = (*BAR_KEY, "close", "volume")
    row_id_columns = (col(name).alias("bar_id") for name in get_row_id_columns(prices))
    candidates = feed_bars.select(*bar_columns, *DELIVERY_ORDER).unionByName(
        coerce_prices(prices)
        .select(*bar_columns, *row_id_columns)
        .dropna(subset=BAR_KEY),
        allowMissingColumns=True,
    )
    candidates = candidates.withColumn(
        "known_from", greatest(_month_index("date"), _month_index(FETCH_DAY))
    )
    return get_traded_sessions(
        get_latest_delivery(candidates, "known_from").drop("bar_id"), "known_from"
    )


def _with_validity_ranges(versions: DataFrame, lookback: int) -> DataFrame:
    """Add the last month in which a version is current, and the last in which a factor needs it.

    ``known_until`` is null for a final version. Once the next ``lookback`` sessions are all known,
    the version is outside the lookback window of every session in a later month.
    """
    revision_window = Window.partitionBy("ticker", "date").orderBy("known_from")
    ticker_window = Window.partitionBy("ticker")
    lookahead_window = ticker_window.orderBy("session").rangeBetween(
        Window.unboundedPreceding, lookback
    )
    return (
        _repartition_by_ticker(versions)
        .withColumn("known_until", lead("known_from").over(revision_window) - 1)
        .withColumn("first_known", first("known_from").over(revision_window))
        .withColumn("session", dense_rank().over(ticker_window.orderBy("date")))
        .withColumn("needed_until", F.max("first_known").over(lookahead_window))
        .drop("first_known", "session")
    )


def _get_latest_eligible_sessions(
    versions: DataFrame, months: set[int], rules: MomentumRules
) -> DataFrame:
    """Return, per month, each ticker's last eligible session that may be on the latest ranked date.

    That date is almost always within the month itself, so the lookback window is enough to find it.
    The full history is scanned only for months that contain no ranked date.
    """

    def find_latest_sessions(target_months: set[int], *end_columns: str) -> DataFrame:
        features = _compute_eligible_features(
            _explode_versions_by_month(versions, target_months, *end_columns),
            rules,
            "month",
        )
        latest_date = F.max("date").over(Window.partitionBy("ticker", "month"))
        return (
            features.withColumn("last", latest_date).where("date = last").drop("last")
        )

    recent_df = find_latest_sessions(months, "known_until", "needed_until")
    recent_df = materialize(recent_df.where(_month_index("date") == col("month")))
    missing_months = months - _collect_distinct_months(recent_df)
    return (
        recent_df.unionByName(
            materialize(find_latest_sessions(missing_months, "known_until"))
        )
        if missing_months
        else recent_df
    )


def _explode_versions_by_month(
    versions: DataFrame, months: Collection[int], *end_columns: str
) -> DataFrame:
    """Explode each version into the ``months`` from ``known_from`` to the least of ``end_columns``."""
    first_month = greatest("known_from", lit(min(months, default=0)))
    last_month = least(*end_columns, lit(max(months, default=0)))
    exploded_month = explode(
        when(first_month <= last_month, sequence(first_month, last_month))
    )
    return (
        _repartition_by_ticker(versions)
        .withColumn("month", exploded_month)
        .where(col("month").isin(*months))
    )


def _repartition_by_ticker(df: DataFrame) -> DataFrame:
    """Shuffle into a fixed number of partitions; AQE would size them by their pre-explode bytes."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, "ticker")


def _compute_eligible_features(
    sessions_df: DataFrame, rules: MomentumRules, *group_keys: str
) -> DataFrame:
    series = Series.of(sessions_df, Groups(("ticker", *group_keys)), ["date"])
    features = with_momentum(series, rules).result()
    return filter_eligible(features).select(
        *group_keys, *BAR_KEY, "close", "liquid", *FACTORS
    )


def _ranked(
    features: DataFrame, groups: Groups, rules: MomentumRules, prefix: str
) -> DataFrame:
    ranked_df = (
        Contest.among(features, groups, rules.weights, "close")
        .keeping("close")
        .ranked()
    )
    return ranked_df.select(
        *dict.fromkeys((*groups.keys, *BAR_KEY)),
        col("close").alias(f"{prefix}_close"),
        round_scaled("score", RATIO_DECIMALS).alias(f"{prefix}_score"),
        col("rank").alias(f"{prefix}_rank"),
    )
