"""Momentum signal diagnostics: predictive power and sensitivity to the score weights."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    expr,
    inline,
    lag,
    lit,
    struct,
    trunc,
)

from barwright.operators.leaders import WATCHLIST_SIZE
from barwright.operators.market import compute_market_regime
from barwright.operators.momentum import FACTORS, Contest, weighted_score
from barwright.plans.ranks import GROUP_ROWS, with_average_ranks, with_row_numbers
from barwright.plans.sizing import measure_groups, materialize_if_needed
from barwright.rules import OUTCOME_HORIZON, MomentumRules, RegimeRules, ScoreWeights

# Alternatives to the default score weights.
WEIGHT_VARIANTS = {
    "equal": ScoreWeights(0.25, 0.25, 0.25, 0.25),
    "six_month": ScoreWeights(1.0, 0.0, 0.0, 0.0),
    "three_month": ScoreWeights(0.0, 1.0, 0.0, 0.0),
    "no_volume": ScoreWeights(0.5, 0.375, 0.0, 0.125),
}

_MIN_CORRELATION_ROWS = 3
_QUINTILE = f"int(5 * (rank - 1) div {GROUP_ROWS}) + 1"


def sweep_score_weights(
    prices: DataFrame,
    variants: Mapping[str, ScoreWeights] = WEIGHT_VARIANTS,
    rules: MomentumRules = MomentumRules(),
) -> DataFrame:
    """Return the leader and the deviation from the default ranking per date and weight variant."""
    weights = {"default": rules.weights, **variants}
    rank_cols = {name: f"rank_{i}" for i, name in enumerate(weights)}
    candidates = Contest.daily(prices, rules).keeping(
        *(f"{factor}_pct" for factor in FACTORS)
    )
    sort_orders = {
        rank_cols[name]: candidates.order(weighted_score(weights[name]))
        for name in weights
    }
    default_rank_col = rank_cols["default"]
    variant_metrics = [
        struct(
            lit(name).alias("variant"),
            expr(f"max(if({rank_col} = 1, ticker, null)) as leader_ticker"),
            expr(
                f"count_if(greatest({rank_col}, {default_rank_col}) <= {WATCHLIST_SIZE}) as shared_top10"
            ),
            expr(f"avg(abs({rank_col} - {default_rank_col})) as mean_rank_shift"),
        )
        for name, rank_col in rank_cols.items()
    ]
    return (
        with_row_numbers(candidates.rows, candidates.groups, sort_orders)
        .groupBy("date")
        .agg(array(*variant_metrics).alias("outcomes"))
        .select("date", inline("outcomes"))
        .select("variant", "date", "leader_ticker", "shared_top10", "mean_rank_shift")
    )


def compute_rank_migration(
    prices: DataFrame, rules: MomentumRules = MomentumRules()
) -> DataFrame:
    """Compute transition frequencies between rank quintiles across consecutive calendar months.

    A ticker's monthly quintile is its best quintile on its last ranked date of that month. Only
    tickers ranked in both months are counted.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("month")
    transitions = (
        Contest.daily(prices, rules)
        .keeping()
        .ranked()
        .groupBy("ticker", trunc("date", "month").alias("month"))
        .agg(expr(f"max_by({_QUINTILE}, struct(date, -rank)) as to_quintile"))
        .withColumn("from_quintile", lag("to_quintile").over(ticker_window))
        .withColumn("from_month", lag("month").over(ticker_window))
        .where("add_months(from_month, 1) = month")
        .groupBy("from_quintile", "to_quintile")
        .agg(count("*").alias("move_count"))
    )
    from_quintile_total = F.sum("move_count").over(Window.partitionBy("from_quintile"))
    return transitions.withColumn("move_share", col("move_count") / from_quintile_total)


def compute_forward_correlation(
    prices: DataFrame,
    rules: MomentumRules = MomentumRules(),
    horizon: int = OUTCOME_HORIZON,
) -> DataFrame:
    """Compute the daily Spearman correlation of each factor and the score with forward returns."""
    signals = (*FACTORS, "score")
    candidates = Contest.daily(prices, rules, "forward_return", horizon=horizon)
    complete_rows = candidates.rows.select(
        *candidates.groups.keys, *signals, "forward_return"
    ).dropna()
    rank_cols = {f"{name}_rank": name for name in (*signals, "forward_return")}
    # Average ranks always have the mean (n + 1) / 2, so centring them is exact.
    centred_ranks = {
        name: expr(f"{name} - ({GROUP_ROWS} + 1) / 2") for name in rank_cols
    }

    def build_spearman_sql(signal: str) -> str:
        x, y = f"{signal}_rank", "forward_return_rank"
        return f"try_divide(sum({x} * {y}), sqrt(sum({x} * {x}) * sum({y} * {y}))) as {signal}"

    return (
        with_average_ranks(complete_rows, candidates.groups, rank_cols)
        .withColumns(centred_ranks)
        .groupBy("date")
        .agg(
            count("*").alias("row_count"),
            *(expr(build_spearman_sql(signal)) for signal in signals),
        )
        .where(col("row_count") >= _MIN_CORRELATION_ROWS)
        .unpivot(["date", "row_count"], list(signals), "signal", "rank_correlation")
        .select("date", "signal", "row_count", "rank_correlation")
    )


def compute_quintile_returns(
    prices: DataFrame,
    rules: MomentumRules = MomentumRules(),
    regime_rules: RegimeRules = RegimeRules(),
    horizon: int = OUTCOME_HORIZON,
) -> DataFrame:
    """Summarize forward returns by regime and rank quintile, where quintile 1 ranks highest.

    All rows fall into a few large groups, so the exact median is selected with a distributed row
    number. Spark's built-in median would collect each group into a single aggregation buffer.
    """
    candidates = Contest.daily(prices, rules, "forward_return", horizon=horizon)
    regime = compute_market_regime(prices, regime_rules).select("date", "regime")
    forward_returns = materialize_if_needed(
        candidates.keeping("forward_return")
        .ranked()
        .where("forward_return is not null")
        .join(broadcast(regime), "date")
        .selectExpr("regime", f"{_QUINTILE} as quintile", "forward_return")
    )
    groups = measure_groups(forward_returns, "regime", "quintile")
    middle_values_sql = (
        f"if(abs(2 * place - {GROUP_ROWS} - 1) <= 1, forward_return, null)"
    )
    return (
        with_row_numbers(forward_returns, groups, {"place": ["forward_return"]})
        .groupBy("regime", "quintile")
        .agg(
            count("*").alias("row_count"),
            avg("forward_return").alias("mean_return"),
            expr(f"avg({middle_values_sql}) as median_return"),
            expr("count_if(forward_return > 0) / count(*) as positive_share"),
        )
    )
