"""Builders for each job's output tables, keyed by name, and the sort order of each table.

``keep`` caches a small result until the job ends. Intermediate results with one row per session
that are shared by several tables are materialized in the scratch folder instead.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from barwright.operators.jumps import (
    adjustment_audit,
    select_suspicious_moves,
    classify_jumps,
    grade_tickers_from_coverage,
    get_jump_window_size,
    suspicious_moves,
    ticker_quality,
    with_jump_details,
)
from barwright.operators.leaders import ranking_stability, top3_review
from barwright.operators.liquidity import select_liquidity_columns
from barwright.operators.market import (
    label_regime,
    compute_market_breadth,
    market_index,
)
from barwright.operators.momentum import (
    FACTORS,
    is_eligible,
    compute_momentum_features,
    rank_for_writing,
)
from barwright.operators.periods import period_bars
from barwright.operators.prices import (
    get_row_key_columns,
    sessions,
    build_ticker_series,
)
from barwright.operators.profile import Profile
from barwright.operators.quality import build_report_from_profile, report_sort_keys
from barwright.operators.regimes import regime_diagnostics, regime_periods
from barwright.operators.trend import with_sma, with_ticks
from barwright.plans.ordering import (
    get_partition_id_columns,
    with_partition_ids_by_rank,
)
from barwright.plans.scratch import Materializer, materialize_split, run_concurrently
from barwright.plans.sizing import Groups, is_small
from barwright.rules import SMA_WINDOW, JumpRules, MomentumRules, RegimeRules
from barwright.sources.schemas import ROW_IDS
from barwright.sources.storage import Path
from barwright.sources.tables import Output, publish

Tables = dict[str, DataFrame]

# Sort keys per table. Keys missing from a table, such as line_id, are skipped.
_SESSION_SORT_KEYS = ("date", "ticker", *ROW_IDS)
SORT_KEYS = {
    "prices": _SESSION_SORT_KEYS,
    "suspicious_moves": _SESSION_SORT_KEYS,
    "adjustment_audit": ("ticker", "date", *ROW_IDS),
    "ticker_quality": ("ticker",),
    "sma": _SESSION_SORT_KEYS,
    "weekly_bars": ("period_start", "ticker"),
    "monthly_bars": ("period_start", "ticker"),
    "liquidity": _SESSION_SORT_KEYS,
    "ranking": ("date", "rank"),
    "ranking_replay": ("as_of", "ticker"),
    "top3_review": ("date",),
    "ranking_stability": ("ticker",),
    "market_index": ("date",),
    "breadth": ("date",),
    "regime": ("date",),
    "regime_periods": ("period_id",),
    "regime_diagnostics": (),
}


def publish_tables(
    tables: Tables, targets: Mapping[str, Path], replace: bool = False
) -> dict[str, int]:
    """Sort and write each table named in ``targets``, and return the row count per target."""
    outputs = []
    for name, target in targets.items():
        df = tables[name]
        if name == "quality_report":
            sort_keys = report_sort_keys()
        else:
            sort_keys = [key for key in SORT_KEYS[name] if key in df.columns]
        outputs.append(Output(df, target, sort_keys))
    return publish(outputs, replace)


def quality_tables(
    prices: DataFrame, keep: Materializer, rules: JumpRules = JumpRules()
) -> Tables:
    moves = keep(suspicious_moves(prices, rules))
    report = build_report_from_profile(Profile.of(prices), moves, rules)
    return {"quality_report": keep(report), "suspicious_moves": moves}


def adjustment_tables(
    prices: DataFrame, keep: Materializer, rules: JumpRules = JumpRules()
) -> Tables:
    audit = keep(adjustment_audit(prices, rules))
    return {
        "adjustment_audit": audit,
        "ticker_quality": ticker_quality(prices, rules, audit),
    }


def build_audit_and_sma_tables(
    prices: DataFrame,
    keep: Materializer,
    rules: JumpRules = JumpRules(),
    tickers: Groups | None = None,
) -> Tables:
    """Build both audits and the moving average in two scans of the prices.

    The first scan builds the profile: all counts for the report and grades, and the size of each
    series. The second sorts each series once to compute jumps and moving averages. For small tables
    no series needs splitting, so the scans run concurrently. For large tables, ticker group sizes
    are measured first unless ``tickers`` is provided.
    """
    compute_features = partial(_compute_jumps_and_sma, prices, rules)
    if is_small(prices):
        steps = [lambda: Profile.of(prices).stored(), compute_features]
        profile, (jumps, non_jumps) = run_concurrently(prices.sparkSession, steps)
    else:
        profile = Profile.of(prices, tickers).stored()
        jumps, non_jumps = compute_features(
            profile.coverage.withColumnRenamed("row_count", "count")
        )
    audit = keep(
        classify_jumps(
            jumps.select(*get_row_key_columns(prices), "close", "jump.*"), rules
        )
    )
    return {
        "quality_report": keep(
            build_report_from_profile(profile, select_suspicious_moves(audit), rules)
        ),
        "suspicious_moves": select_suspicious_moves(audit),
        "adjustment_audit": audit,
        "ticker_quality": keep(
            grade_tickers_from_coverage(profile.coverage, audit, rules)
        ),
        "sma": non_jumps.union(jumps.where("sma200 is not null")).drop("jump"),
    }


def _compute_jumps_and_sma(
    prices: DataFrame, rules: JumpRules, sizes: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Materialize and return the jump sessions, and the non-jump sessions with a moving average."""
    jump_window = get_jump_window_size(rules)
    partition_cols = get_partition_id_columns(prices)
    session_rows = sessions(prices, *partition_cols)
    series = build_ticker_series(
        session_rows,
        max(SMA_WINDOW - 1, jump_window),
        jump_window,
        sizes=sizes,
        derive=with_ticks,
    )
    features = with_sma(with_jump_details(series, rules)).result()
    output_rows = features.where("sma200 is not null or jump is not null")
    columns = (
        *get_row_key_columns(prices),
        *partition_cols,
        "close",
        "sma200",
        "above_sma200",
        "jump",
    )
    return materialize_split(output_rows.select(*columns), isnotnull("jump"))


def build_period_tables(prices: DataFrame) -> Tables:
    weekly, monthly = materialize_split(period_bars(prices), col("period") == "week")
    return {"weekly_bars": weekly, "monthly_bars": monthly}


def momentum_tables(
    prices: DataFrame, keep: Materializer, rules: MomentumRules = MomentumRules()
) -> Tables:
    """Build the liquidity screen and the ranking, partitioning the latter by eligible counts per date."""
    features = compute_momentum_features(prices, rules).drop("base_date", "is_newest")
    # Factor columns compress poorly and only eligible rows need them, so null them out elsewhere.
    factors = {name: when(is_eligible(), col(name)) for name in FACTORS}
    eligible, ineligible = materialize_split(
        features.withColumns(factors), is_eligible()
    )
    date_counts = keep(eligible.groupBy("date").count())
    ranking = rank_for_writing(eligible, date_counts, rules)
    return {
        "liquidity": select_liquidity_columns(
            eligible.union(ineligible), *get_partition_id_columns(features)
        ),
        "ranking": (
            ranking
            if get_partition_id_columns(ranking)
            else with_partition_ids_by_rank(ranking, date_counts)
        ),
    }


def review_tables(ranking: DataFrame, keep: Materializer) -> Tables:
    """Build both ranking reviews. Duplicate top ranks fail here, before anything is written."""
    review = keep(top3_review(ranking))
    review.count()
    return {"top3_review": review, "ranking_stability": ranking_stability(ranking)}


def regime_tables(
    prices: DataFrame,
    averages: DataFrame,
    keep: Materializer,
    rules: RegimeRules = RegimeRules(),
) -> Tables:
    index = keep(market_index(prices, rules))
    breadth = keep(compute_market_breadth(averages))
    regime = label_regime(index, breadth, rules)
    return {"market_index": index, "breadth": breadth, "regime": regime}


def diagnostics_tables(regime: DataFrame, keep: Materializer) -> Tables:
    periods = keep(regime_periods(regime))
    return {
        "regime_periods": periods,
        "regime_diagnostics": regime_diagnostics(periods),
    }
