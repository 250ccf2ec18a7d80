"""Approximate aggregates from mergeable sketches, avoiding exact sorts and distinct counts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    substring,
    year,
)

from barwright.functions.parsing import as_date, normalize_ticker
from barwright.operators.liquidity import liquidity
from barwright.operators.momentum import (
    FACTORS,
    filter_eligible,
    compute_momentum_features,
    weighted_score,
)
from barwright.operators.prices import compute_daily_returns, get_row_key_columns
from barwright.plans.joins import lookup_join
from barwright.plans.ranks import bisect
from barwright.plans.rows import create_placeholder_row, with_columns_evaluated_once
from barwright.plans.scratch import materialize
from barwright.rules import MomentumRules

RETURN_LEVELS = {"p001": 0.001, "p01": 0.01, "p50": 0.5, "p99": 0.99, "p999": 0.999}
LIQUIDITY_LEVELS = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p90": 0.9}


def estimate_return_quantiles(prices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate yearly median and tail quantiles of daily returns, within 1/accuracy in rank."""
    returns = compute_daily_returns(prices).withColumn(
        "year", year("date").cast("long")
    )
    return _estimate_group_quantiles(
        returns, "year", "daily_return", "return_count", RETURN_LEVELS, accuracy
    )


def estimate_liquidity_cutoffs(
    prices: DataFrame, rules: MomentumRules = MomentumRules(), accuracy: int = 250
) -> DataFrame:
    """Estimate quantiles of average traded value per date, within 1/accuracy in rank."""
    df = liquidity(prices, rules)
    return _estimate_group_quantiles(
        df, "date", "avg_traded_value_20d", "row_count", LIQUIDITY_LEVELS, accuracy
    )


def estimate_feed_coverage(bars: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Count rows and estimate distinct tickers and bars per month, per year and overall.

    Monthly HyperLogLog sketches are merged into the longer periods, so the feed is read once. The
    default sketch size gives a standard error of 0.8 percent.
    """
    parsed_bars = with_columns_evaluated_once(
        bars, {"date": as_date(bars), "ticker": normalize_ticker()}
    )
    monthly_sketches = (
        parsed_bars.dropna(subset=["date", "ticker"])
        .withColumn("day", col("date").cast("string"))
        .groupBy(substring("day", 1, 7).alias("month"))
        .agg(
            count("*").alias("rows"),
            # The sketch skips empty strings, so add a prefix to count empty tickers too.
            hll_sketch_agg(concat(lit("#"), "ticker"), sketch_bits).alias("tickers"),
            hll_sketch_agg(concat("day", "ticker"), sketch_bits).alias("bars"),
        )
        .withColumn("period", expr("explode(array(month, left(month, 4), 'all'))"))
    )
    total_placeholder = create_placeholder_row(bars.sparkSession).selectExpr(
        "'all' as period", "0L as rows"
    )

    def estimate_distinct_count(sketch_col: str) -> Column:
        return coalesce(hll_sketch_estimate(hll_union_agg(sketch_col, True)), lit(0))

    return (
        monthly_sketches.unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            F.sum("rows").alias("row_count"),
            estimate_distinct_count("tickers").alias("ticker_count"),
            estimate_distinct_count("bars").alias("bar_count"),
        )
    )


def approximate_scores(
    prices: DataFrame,
    rules: MomentumRules = MomentumRules(),
    grid_size: int = 127,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate momentum scores to within 0.02, without shuffling dates that have many rows.

    Each date's factors are summarized as a grid of evenly spaced quantiles. A value's percentile
    comes from the fractions of the grid below it and at or below it, with ties averaged as in the
    exact ranking. The quantiles come from a mergeable sketch of all the date's rows, each within
    1/accuracy in rank, so with the defaults a percentile is off by about 0.004 at most. For dates
    with at least ``accuracy / 2`` rows, scores can vary with partitioning within that bound.
    """
    eligible_df = filter_eligible(compute_momentum_features(prices, rules)).select(
        *get_row_key_columns(prices), *FACTORS
    )
    df = _with_approx_percentiles(materialize(eligible_df), grid_size, accuracy)
    return df.select(
        *get_row_key_columns(prices),
        weighted_score(rules.weights).alias("approx_score"),
    )


def _with_approx_percentiles(
    eligible_df: DataFrame, grid_size: int, accuracy: int
) -> DataFrame:
    midpoints = [(step + 0.5) / grid_size for step in range(grid_size)]
    sketches = (
        percentile_approx(name, midpoints, accuracy).alias(f"{name}_grid")
        for name in FACTORS
    )
    grids = materialize(
        eligible_df.groupBy("date").agg(count("*").alias("rivals"), *sketches)
    )
    df = lookup_join(eligible_df, grids, "date", "inner")
    for name in FACTORS:
        searches = {
            "below": (f"{name}_grid", f"< {name}"),
            "upto": (f"{name}_grid", f"<= {name}"),
        }
        percentile = expr(
            f"least((below + upto) / {2 * grid_size} + 0.5d / rivals, 1d)"
        )
        df = bisect(df, searches, grid_size).withColumn(f"{name}_pct", percentile)
    return df


def _estimate_group_quantiles(
    df: DataFrame,
    key: str,
    value_col: str,
    count_col: str,
    levels: Mapping[str, float],
    accuracy: int,
) -> DataFrame:
    sketch = percentile_approx(value_col, list(levels.values()), accuracy).alias(
        "quantiles"
    )
    groups = (
        df.groupBy(key)
        .agg(count(value_col).alias(count_col), sketch)
        .where(col(count_col) > 0)
    )
    quantile_columns = (
        get("quantiles", index).alias(name) for index, name in enumerate(levels)
    )
    return groups.select(key, count_col, *quantile_columns)
