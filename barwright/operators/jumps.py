"""Detect and classify large price moves (jumps), and grade ticker data quality from them.

A jump that reverses within days or occurs in a cluster is more likely an incorrect split or
dividend adjustment than a reaction to news. This module never modifies prices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    get,
    greatest,
    lag,
    least,
    lit,
    nullif,
    signum,
    struct,
    trunc,
    try_divide,
    when,
)

from barwright.functions.numeric import double_array_literal, round_columns
from barwright.operators.prices import (
    get_row_key_columns,
    sessions,
    build_ticker_series,
    with_returns,
)
from barwright.operators.violations import RANGE_VIOLATIONS
from barwright.plans.rows import create_placeholder_row
from barwright.plans.series import POSITION, Series
from barwright.rules import (
    CLEAN,
    PRICE_DECIMALS,
    RATIO_DECIMALS,
    UNRELIABLE,
    USABLE,
    JumpRules,
    require_positive,
)

# Labels used in suspected_reason. The cluster label is fixed regardless of the configured gap.
LIKELY_ERROR = "likely_adjustment_issue"
REVERSAL_1D = "likely_adjustment_issue_reversal_1d"
REVERSAL_3D = "likely_adjustment_issue_reversal_3d"
CLUSTERED = "clustered_within_5_trading_days"
ISOLATED = "isolated_suspicious_move"

# New shares per old share in common splits and bonus issues. Reverse splits are their inverses.
SPLIT_RATIOS = (5 / 4, 4 / 3, 3 / 2, 2, 5 / 2, 3, 4, 5, 10)

_CLOSE_OUTSIDE_RANGE = RANGE_VIOLATIONS["close_outside_high_low"]
_REVERSAL_HORIZON = 3


def is_jump(threshold: Column | float) -> Column:
    return F.abs("daily_return") > threshold


def is_reversal(threshold: Column | float, *forward_returns: str) -> Column:
    """Check whether any forward return opposes the daily return and exceeds the threshold."""
    opposite_sign = -signum("daily_return")
    return_cols = forward_returns or ("next_1d_return", "next_3d_return")
    return (
        greatest(lit(0.0), *(opposite_sign * col(name) for name in return_cols))
        > threshold
    )


def is_likely_error() -> Column:
    """Check whether an adjustment audit row is a jump that reversed."""
    return col("suspected_reason").contains(LIKELY_ERROR)


def suspicious_moves(prices: DataFrame, rules: JumpRules = JumpRules()) -> DataFrame:
    """Return sessions whose absolute close-to-close return exceeds the threshold."""
    series = with_returns(build_ticker_series(sessions(prices), before=1))
    jumps = series.result().where(is_jump(rules.threshold))
    return select_suspicious_moves(
        jumps.select(
            *get_row_key_columns(prices),
            *round_columns(PRICE_DECIMALS, "prev_close", "close"),
            *round_columns(RATIO_DECIMALS, "daily_return"),
        )
    )


def select_suspicious_moves(audit: DataFrame) -> DataFrame:
    """Select the suspicious-move columns from an existing adjustment audit."""
    previous_close = col("prev_close").alias("previous_close")
    return audit.select(
        *get_row_key_columns(audit), previous_close, "close", "daily_return"
    )


def adjustment_audit(prices: DataFrame, rules: JumpRules = JumpRules()) -> DataFrame:
    """Return every jump with its forward returns and the reasons it was flagged."""
    jumps = _build_return_series(prices, rules.cluster_gap).where(
        is_jump(rules.threshold)
    )
    return classify_jumps(
        jumps.with_columns(nearest=_distance_to_nearest_jump(jumps)).result(), rules
    )


def with_jump_details(series: Series, rules: JumpRules) -> Series:
    """Add a ``jump`` struct with the inputs to :func:`classify_jumps`, null for non-jump sessions.

    The series needs a lookback and a lookahead of :func:`get_jump_window_size` sessions.
    """
    series = with_returns(series)
    jump_condition = is_jump(rules.threshold)
    jump_position = when(jump_condition, col(POSITION))
    prev_jump = F.max(jump_position).over(
        series.window.rowsBetween(Window.unboundedPreceding, -1)
    )
    next_jump = F.min(jump_position).over(
        series.window.rowsBetween(1, rules.cluster_gap)
    )
    distance = least(jump_position - prev_jump, next_jump - jump_position).alias(
        "nearest"
    )
    return_cols = ("prev_close", "daily_return", "next_1d_return", "next_3d_return")
    return series.with_columns(
        jump=when(jump_condition, struct(*return_cols, distance))
    )


def get_jump_window_size(rules: JumpRules) -> int:
    return rules.cluster_gap + _REVERSAL_HORIZON


def classify_jumps(jumps: DataFrame, rules: JumpRules) -> DataFrame:
    """Build audit rows from each jump's returns and its session distance to the ``nearest`` jump."""
    reversal = when(is_reversal(rules.threshold, "next_1d_return"), REVERSAL_1D)
    reversal = reversal.when(
        is_reversal(rules.threshold, "next_3d_return"), REVERSAL_3D
    )
    reasons = concat_ws(
        "|", reversal, when(col("nearest") <= rules.cluster_gap, CLUSTERED)
    )
    return jumps.select(
        *(name for name in get_row_key_columns(jumps) if name != "date"),
        "date",
        *round_columns(PRICE_DECIMALS, "close", "prev_close"),
        *round_columns(
            RATIO_DECIMALS, "daily_return", "next_1d_return", "next_3d_return"
        ),
        coalesce(nullif(reasons, lit("")), lit(ISOLATED)).alias("suspected_reason"),
    )


def find_jump_clusters(prices: DataFrame, rules: JumpRules = JumpRules()) -> DataFrame:
    """Return one row per cluster: a ticker's successive jumps at most ``cluster_gap`` apart."""
    jumps = _build_return_series(prices, rules.cluster_gap).where(
        is_jump(rules.threshold)
    )
    position = col(POSITION)
    is_cluster_start = coalesce(
        position - jumps.lag(position) > rules.cluster_gap, lit(True)
    )
    return (
        jumps.with_columns(opens=is_cluster_start)
        .number_runs("cluster", starts="opens")
        .groupBy("ticker", (col("cluster") - 1).alias("cluster_id"))
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("cluster_size"),
            (F.max(position) - F.min(position) + 1).alias("session_span"),
        )
    )


def find_unadjusted_splits(
    prices: DataFrame,
    rules: JumpRules = JumpRules(),
    quiet: int = 10,
    tolerance: float = 0.02,
) -> DataFrame:
    """Find jumps that look like splits whose earlier prices were never back-adjusted.

    The overnight move must match a common split ratio within ``tolerance``. At least ``quiet``
    sessions must follow it, with no other jump within that many sessions on either side.
    """
    require_positive(quiet=quiet, tolerance=tolerance)
    series = _build_return_series(prices, quiet, "open")
    series = series.with_columns(held_until=series.lead("date", quiet))
    jumps = series.where(is_jump(rules.threshold))
    ratios = double_array_literal(
        (*SPLIT_RATIOS, *(1 / ratio for ratio in SPLIT_RATIOS))
    )
    overnight_ratio = try_divide("prev_close", "open")
    matches = F.filter(
        ratios, lambda ratio: F.abs(overnight_ratio / ratio - 1) <= tolerance
    )
    return (
        jumps.with_columns(
            nearest=_distance_to_nearest_jump(jumps), split_ratio=get(matches, 0)
        )
        .result()
        .where(f"close > 0 and prev_close > 0 and coalesce(nearest > {quiet}, true)")
        .dropna(subset=["held_until", "split_ratio"])
        .select(
            *get_row_key_columns(prices), "prev_close", "open", "close", "split_ratio"
        )
    )


def ticker_quality(
    prices: DataFrame, rules: JumpRules = JumpRules(), audit: DataFrame | None = None
) -> DataFrame:
    """Grade each ticker's history as clean, usable with warnings or unreliable.

    Pass a precomputed ``audit`` of the same prices to avoid sorting every series again.
    """
    coverage_aggs = [
        count("*").alias("row_count"),
        count_if(F.expr(_CLOSE_OUTSIDE_RANGE)).alias("outside"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    ]
    if audit is not None:
        coverage = sessions(prices, "high", "low").groupBy("ticker").agg(*coverage_aggs)
        return grade_tickers_from_coverage(coverage, audit, rules)
    by_ticker = _flag_sessions(prices, rules).result().groupBy("ticker")
    return _select_quality_grades(
        by_ticker.agg(*coverage_aggs, *_count_flags("jumps", "reversals")), rules
    )


def grade_tickers_from_coverage(
    coverage: DataFrame, audit: DataFrame, rules: JumpRules
) -> DataFrame:
    """Compute :func:`ticker_quality` from per-ticker session aggregates and the jump audit."""
    jump_counts = audit.groupBy("ticker").agg(
        count("*").alias("jumps"), count_if(is_likely_error()).alias("reversals")
    )
    return _select_quality_grades(
        coverage.join(jump_counts, "ticker", "left").fillna(0, ["jumps", "reversals"]),
        rules,
    )


def _select_quality_grades(counts: DataFrame, rules: JumpRules) -> DataFrame:
    return counts.select(
        "ticker",
        "row_count",
        col("jumps").alias("suspicious_moves_count"),
        col("outside").alias("close_outside_range_count"),
        "first_date",
        "last_date",
        _quality_grade(rules).alias("quality_status"),
    )


def evaluate_cutoff_dates(
    prices: DataFrame, rules: JumpRules = JumpRules()
) -> DataFrame:
    """Report the remaining data and ticker grades for a cutoff at the start of each quarter.

    All cutoffs are evaluated in one pass. A jump is retained only if its previous session is, so
    it is attributed to that session. Every metric is then a reverse cumulative sum over quarters.
    """
    series = _flag_sessions(prices, rules)
    shifted = series.with_columns(
        jumps=series.lead("jumps"), reversals=series.lead("reversals")
    )
    quarterly_counts = (
        shifted.result()
        .withColumn("outside", F.expr(_CLOSE_OUTSIDE_RANGE))
        .groupBy("ticker", trunc("date", "quarter").alias("cut_date"))
        .agg(
            count("*").alias("session_count"),
            *_count_flags("jumps", "reversals", "outside"),
        )
        .withColumn("jump_count", col("jumps"))
    )
    ticker_window = Window.partitionBy("ticker").orderBy(desc("cut_date"))
    issue_totals = {
        name: F.sum(name).over(ticker_window)
        for name in ("jumps", "reversals", "outside")
    }
    graded = (
        quarterly_counts.withColumns(issue_totals)
        .withColumn("grade", _quality_grade(rules))
        .withColumn("later_grade", lag("grade").over(ticker_window))
    )
    grades = {
        "clean_tickers": CLEAN,
        "warning_tickers": USABLE,
        "unreliable_tickers": UNRELIABLE,
    }
    delta_aggs = {name: F.sum(name) for name in ("session_count", "jump_count")} | {
        name: count_if(col("grade") == grade) - count_if(col("later_grade") == grade)
        for name, grade in grades.items()
    }
    deltas = graded.groupBy("cut_date").agg(
        *(expr.alias(name) for name, expr in delta_aggs.items())
    )
    cutoff_window = Window.orderBy(desc("cut_date"))
    return deltas.select(
        "cut_date",
        *(F.sum(name).over(cutoff_window).alias(name) for name in delta_aggs),
    )


def sweep_jump_thresholds(
    prices: DataFrame,
    percents: Sequence[int] = (5, 10, 15, 20, 30),
    gaps: Sequence[int] = (3, 5, 10),
    rules: JumpRules = JumpRules(),
) -> DataFrame:
    """Compute audit totals for every combination of jump threshold and cluster gap in one pass."""
    require_positive(percents=min(percents), gaps=min(gaps))
    threshold_pct = explode(lit(sorted(set(percents)))).alias("threshold_pct")
    threshold = col("threshold_pct") / 100
    series = _build_return_series(prices, max(gaps), "high", "low")
    anomalies = (
        series.with_columns(outside=F.expr(_CLOSE_OUTSIDE_RANGE))
        .where(is_jump(min(percents) / 100) | col("outside"))
        .with_columns(threshold_pct=threshold_pct)
        .with_columns(
            jumps=is_jump(threshold),
            reversals=is_jump(threshold) & is_reversal(threshold),
        )
        .split_by("threshold_pct", "jumps")
    )
    distance = when(col("jumps"), _distance_to_nearest_jump(anomalies))
    gap_flags = {f"within_{gap}": col("nearest") <= gap for gap in gaps}
    ticker_counts = (
        anomalies.with_columns(nearest=distance)
        .result()
        .withColumns(gap_flags)
        .groupBy("ticker", "threshold_pct")
        .agg(*_count_flags("jumps", "reversals", "outside", *gap_flags))
        .withColumn("unreliable", (_quality_grade(rules) == UNRELIABLE).cast("long"))
    )
    all_thresholds = create_placeholder_row(prices.sparkSession).select(threshold_pct)
    totals = (
        ticker_counts.unionByName(all_thresholds, allowMissingColumns=True)
        .groupBy("threshold_pct")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("jumps", "reversals", "unreliable", *gap_flags)
            )
        )
        .fillna(0)
    )
    gap_map_args = ", ".join(f"{gap}, within_{gap}" for gap in sorted(set(gaps)))
    return totals.selectExpr(
        "*", f"explode(map({gap_map_args})) as (cluster_gap, clustered)"
    ).selectExpr(
        "threshold_pct",
        "cluster_gap",
        "jumps as jump_count",
        "reversals as reversal_count",
        "clustered as clustered_count",
        "unreliable as unreliable_tickers",
    )


def _build_return_series(prices: DataFrame, gap: int, *columns: str) -> Series:
    """Build a series in which each row can access returns up to ``gap`` sessions on either side."""
    rows = sessions(prices, *columns)
    return with_returns(
        build_ticker_series(rows, before=gap + 1, after=gap + _REVERSAL_HORIZON)
    )


def _flag_sessions(prices: DataFrame, rules: JumpRules) -> Series:
    jump_condition = is_jump(rules.threshold)
    series = _build_return_series(prices, 1, "high", "low")
    return series.with_columns(
        jumps=jump_condition, reversals=jump_condition & is_reversal(rules.threshold)
    )


def _distance_to_nearest_jump(jumps: Series) -> Column:
    position = col(POSITION)
    return least(position - jumps.lag(position), jumps.lead(position) - position)


def _count_flags(*flag_cols: str) -> list[Column]:
    return [count_if(name).alias(name) for name in flag_cols]


def _quality_grade(rules: JumpRules) -> Column:
    """Derive a ticker's grade from its counts of jumps, reversals and out-of-range closes."""
    jump_count = col("jumps")
    is_unreliable = F.expr("outside > 0 or reversals > 0") | (
        jump_count >= rules.unreliable_jumps
    )
    return when(is_unreliable, UNRELIABLE).when(jump_count > 0, USABLE).otherwise(CLEAN)
