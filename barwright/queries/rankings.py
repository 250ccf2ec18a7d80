"""Queries on the momentum ranking and its leaders."""

from pyspark.sql import DataFrame, SparkSession

from barwright.jobs import strategy
from barwright.operators import leaders, momentum
from barwright.operators.jumps import adjustment_audit
from barwright.plans.scratch import materialize
from barwright.queries.dataset import (
    load_all_prices,
    load_trimmed_prices,
    create_target_paths,
    table,
)
from barwright.rules import MomentumRules


def job_momentum(spark: SparkSession, folder: str) -> DataFrame:
    """Run the momentum job and return its daily ranking of liquid tickers."""
    liquidity_path, ranking_path = create_target_paths(spark, "liquidity", "ranking")
    strategy.momentum(
        spark, load_trimmed_prices(spark, folder), liquidity_path, ranking_path
    )
    return spark.read.parquet(ranking_path)


def job_ranking_review(spark: SparkSession, folder: str) -> DataFrame:
    """Run the review job on a materialized ranking and return the top three tickers per date."""
    ranking = materialize(
        _compute_ranking(spark, folder).select("date", "ticker", "rank")
    )
    review_path, stability_path = create_target_paths(
        spark, "top3_review", "ranking_stability"
    )
    strategy.ranking_review(spark, ranking, review_path, stability_path)
    return spark.read.parquet(review_path)


def factor_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four cross-sectional factor percentiles used in each momentum score."""
    return momentum.compute_factor_percentiles(load_trimmed_prices(spark, folder))


def ranking_by_market(spark: SparkSession, folder: str) -> DataFrame:
    """Rank tickers by momentum within each market."""
    return momentum.rank_by_market(load_trimmed_prices(spark, folder))


def quality_gated_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank tickers by momentum, excluding those graded unreliable."""
    return momentum.compute_quality_gated_ranking(load_trimmed_prices(spark, folder))


def top_k_per_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten liquid tickers per date, with their company names."""
    ranking = _compute_ranking(spark, folder, leaders.WATCHLIST_SIZE)
    return leaders.get_leaders_with_names(ranking, table(spark, folder, "universe"))


def leader_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find each ticker's streaks of consecutive ranking dates in the top three."""
    return leaders.find_leader_streaks(
        _compute_ranking(spark, folder, leaders.DEFAULT_LEADER_COUNT)
    )


def leader_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly concentration of top-three ranks across tickers."""
    return leaders.compute_leader_concentration(
        _compute_ranking(spark, folder, leaders.DEFAULT_LEADER_COUNT)
    )


def leader_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Compute top-ten turnover between consecutive ranking dates."""
    return leaders.compute_leader_turnover(
        _compute_ranking(spark, folder, leaders.WATCHLIST_SIZE)
    )


def leader_jump_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Count suspicious price jumps in the lookback window of each top-ten entry."""
    daily_ranker = momentum.Contest.daily(
        load_trimmed_prices(spark, folder), MomentumRules(), "base_date"
    )
    audit = adjustment_audit(load_all_prices(spark, folder))
    return leaders.compute_jump_exposure(
        daily_ranker.ranked(leaders.WATCHLIST_SIZE), audit
    )


def coerce_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the imported ranking to the types the reviews expect and drop invalid rows."""
    return leaders.coerce_ranking(table(spark, folder, "rank_archive"))


def ranking_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Count each ticker's top 3, 5 and 10 appearances in the imported ranking."""
    return leaders.ranking_stability(table(spark, folder, "rank_archive"))


def rank_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report conflicts in the imported ranking per date and flag the reviewable dates."""
    return leaders.find_rank_conflicts(table(spark, folder, "rank_archive"))


def _compute_ranking(
    spark: SparkSession, folder: str, top_k: int | None = None
) -> DataFrame:
    return momentum.compute_momentum_ranking(
        load_trimmed_prices(spark, folder), top=top_k
    )
