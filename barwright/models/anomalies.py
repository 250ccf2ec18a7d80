"""Unsupervised anomaly scoring for stored price bars.

Each bar gets a few scale-invariant features, mostly relative to its ticker's recent sessions. A
feature's score is the negative log of its empirical tail probability over all bars, and the anomaly
score is the sum of the feature scores (after Li et al., ECOD, 2022). The model is one fixed-size
histogram per feature.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    expr,
    get,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from barwright.functions.numeric import (
    change,
    double_array_literal,
    relative_difference,
)
from barwright.operators.prices import (
    coerce_prices,
    get_row_key_columns,
    sessions,
    build_ticker_series,
)
from barwright.operators.violations import RANGE_VIOLATIONS, SIGN_VIOLATIONS
from barwright.plans.scratch import materialize
from barwright.rules import JumpRules
from barwright.sources.schemas import BAR_FIELDS, PRICE_COLUMNS

_BINS = 128
_RECENT_SESSIONS = 20
_MIN_BASELINE_MOVE = 0.004
_DEFAULT_BASELINE_MOVE = 0.02


def bar_anomaly_scores(prices: DataFrame, rules: JumpRules = JumpRules()) -> DataFrame:
    """Return each stored row's ``anomaly_score`` and its top contributing feature, ``main_cause``.

    ``audit_flags_it`` marks rows that the audits already report for a missing or invalid value, a
    jump or a duplicate session. Unflagged rows with high scores are anomalies the fixed rules miss.
    """
    features = _build_anomaly_features()
    bins = {
        name: expr(f"int(least(8 * log2(1 + 8 * coalesce({name}, 0)), {_BINS - 1}))")
        for name in features
    }
    context = (
        _with_session_context(prices, rules).withColumns(features).withColumns(bins)
    )
    is_jump = F.abs(change("close", "previous.close")) > rules.threshold
    is_flagged = coalesce(
        expr("broken_cells > 0 or repeats_date") | is_jump, lit(False)
    )
    binned = materialize(
        context.select(
            *get_row_key_columns(prices), *features, is_flagged.alias("audit_flags_it")
        )
    )

    counts = np.zeros((len(features), _BINS))
    feature_bins = binned.select(posexplode(array(*features)).alias("measure", "bin"))
    for feature_index, bin_index, count in (
        feature_bins.groupBy("measure", "bin").count().collect()
    ):
        counts[feature_index, bin_index] = count
    tail_counts = np.maximum(counts[:, ::-1].cumsum(axis=1)[:, ::-1], 1)
    score_tables = np.log(tail_counts[:, :1] / tail_counts)

    feature_scores = {
        name: get(double_array_literal(table), col(name))
        for name, table in zip(features, score_tables)
    }
    causes = (
        struct(col(name).alias("size"), lit(name).alias("name")) for name in features
    )
    return binned.withColumns(feature_scores).select(
        *get_row_key_columns(prices),
        expr(" + ".join(features)).alias("anomaly_score"),
        greatest(*causes)["name"].alias("main_cause"),
        "audit_flags_it",
    )


def _build_anomaly_features() -> dict[str, Column]:
    """Build non-negative feature expressions, where larger values are more anomalous."""
    violations = [f"{name} is null" for name in PRICE_COLUMNS]
    violations += [*SIGN_VIOLATIONS.values(), *RANGE_VIOLATIONS.values()]
    is_reversal = expr("(close - previous.close) * (close - next_close) > 0")
    spike = least(
        relative_difference("close", "previous.close"),
        relative_difference("close", "next_close"),
    )
    baseline_move = col("usual_move")
    return {
        "price_spike": when(is_reversal, spike) / baseline_move,
        "opening_gap": relative_difference("open", "previous.close") / baseline_move,
        "intraday_move": relative_difference("close", "open") / baseline_move,
        "wide_range": relative_difference("high", "low") / baseline_move,
        "odd_volume": expr("abs(log_volume - usual_log_volume)"),
        "traded_value_mismatch": relative_difference("traded_value", "close * volume")
        * 100,
        "repeated_bar": expr("int(bar = previous)"),
        "broken_cells": expr(
            " + ".join(f"if({violation}, 1, 0)" for violation in violations)
        ),
    }


def _with_session_context(prices: DataFrame, rules: JumpRules) -> DataFrame:
    """Return all typed rows, adding lag/lead values and rolling baselines to valid sessions."""
    session_rows = sessions(
        prices, "open", "high", "low", "volume", "traded_value"
    ).withColumns(
        {"bar": struct(*BAR_FIELDS), "log_volume": expr("log1p(abs(double(volume)))")}
    )
    series = build_ticker_series(session_rows, before=_RECENT_SESSIONS + 1, after=1)
    trailing_window = series.window.rowsBetween(-_RECENT_SESSIONS, -1)
    series = series.with_columns(
        previous=series.lag("bar"),
        next_close=series.lead("close"),
        repeats_date=col("date").isin(series.lag("date"), series.lead("date")),
        usual_log_volume=avg("log_volume").over(trailing_window),
    )
    move = relative_difference("close", "previous.close")
    baseline_move = avg(when((move > 0) & (move <= rules.threshold), move)).over(
        trailing_window
    )
    baseline_move = greatest(
        coalesce(baseline_move, lit(_DEFAULT_BASELINE_MOVE)), lit(_MIN_BASELINE_MOVE)
    )
    incomplete_rows = coerce_prices(prices).where(
        "date is null or ticker is null or close is null"
    )
    enriched_sessions = series.with_columns(usual_move=baseline_move).result()
    return enriched_sessions.unionByName(incomplete_rows, allowMissingColumns=True)
