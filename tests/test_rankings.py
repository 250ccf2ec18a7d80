from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from barwright.operators import leaders, momentum
from barwright.operators.jumps import ISOLATED, REVERSAL_1D
from barwright.operators.signals import compute_rank_migration
from barwright.queries.dataset import load_trimmed_prices
from barwright.rules import MomentumRules
from barwright.sources.schemas import SCHEMAS
from tests.building import day, make_df, prices, values
from tests.comparing import assert_same

ONE_DAY_RULES = MomentumRules(0, 1, 1, 1, 1, 1)


def make_ranks(spark, *tickers_by_day):
    rows = [
        (day(offset), ticker, rank)
        for offset, tickers in enumerate(tickers_by_day)
        for rank, ticker in enumerate(tickers, 1)
    ]
    return make_df(spark, "date date, ticker string, rank bigint", rows)


def test_ticker_is_first_ranked_on_252nd_session(spark):
    ranking = momentum.compute_momentum_ranking(
        prices(spark, OLD=[50.0] * 252, NEW=[50.0] * 251)
    )
    assert values(ranking, "ticker", "date", "score", "rank") == [
        ("OLD", day(251), 1.0, 1)
    ]


def test_ties_share_percentile_and_rank_by_ticker(spark):
    prices_df = prices(
        spark, A=[1.0, 10.0], C=[1.0, 20.0], B=[1.0, 20.0], D=[1.0, 30.0]
    )
    percentiles = momentum.compute_factor_percentiles(prices_df, ONE_DAY_RULES)
    assert values(percentiles, "rs_63d_pct", by=["ticker"]) == [0.25, 0.625, 0.625, 1.0]
    assert values(
        momentum.compute_momentum_ranking(prices_df, ONE_DAY_RULES),
        "ticker",
        by=["rank"],
    ) == list("DBCA")


def test_ranks_are_independent_of_future_dates_and_row_order(spark, awkward):
    prices_df = load_trimmed_prices(spark, awkward)
    before_cutoff = col("date") < date(2016, 1, 1)
    full_ranking = momentum.compute_momentum_ranking(prices_df.repartition(5))
    assert_same(
        full_ranking.where(before_cutoff),
        momentum.compute_momentum_ranking(prices_df.where(before_cutoff)),
    )


def test_top3_review_returns_null_for_missing_ranks(spark):
    review = leaders.top3_review(make_ranks(spark, "AB"))
    assert [tuple(row) for row in review.collect()] == [(day(0), "A", "B", None)]


def test_top3_review_raises_on_duplicate_rank(spark):
    rows = [("2012-01-01", "A", "2"), ("2012-01-01", "B", "2.9")]
    with pytest.raises(
        SparkRuntimeException, match="rank 2 occurs more than once on 2012-01-01"
    ):
        leaders.top3_review(make_df(spark, SCHEMAS["rank_archive"], rows)).collect()


def test_unranked_date_does_not_end_streak(spark):
    streaks = leaders.find_leader_streaks(
        make_ranks(spark, "AB", "", "AB", "BA", "AB"), top=1
    )
    lengths = values(streaks, "ticker", "streak_days", by=["start_date"])
    assert lengths == [("A", 2), ("B", 1), ("A", 1)]


def test_concentration_is_sum_of_squared_shares(spark):
    result = leaders.compute_leader_concentration(make_ranks(spark, "BACD", "BA"))
    assert values(result, *result.columns) == [(day(0), 5, 3, "A", 2 / 5, 9 / 25)]


def test_turnover_compares_with_previous_ranked_date(spark):
    result = leaders.compute_leader_turnover(
        make_ranks(spark, "ABC", "", "BCA", "C"), top=2
    )
    assert values(result, *result.columns) == [
        (day(2), day(0), 1, 1, 1, 0.5),
        (day(3), day(2), 0, 1, 1, 0),
    ]


def test_lookback_excludes_jump_on_base_date(spark):
    leaders_df = make_ranks(spark, *[""] * 5, "AB").withColumn("base_date", lit(day(1)))
    reasons = {1: REVERSAL_1D, 2: REVERSAL_1D, 5: ISOLATED, 6: ISOLATED}
    jumps = [("A", day(offset), reason) for offset, reason in reasons.items()] + [
        ("B", day(0), ISOLATED)
    ]
    audit = make_df(spark, "ticker string, date date, suspected_reason string", jumps)
    columns = ("ticker", "jump_count", "likely_error_count", "last_jump_date")
    result = values(leaders.compute_jump_exposure(leaders_df, audit), *columns)
    assert result == [("A", 2, 1, day(5)), ("B", 0, 0, None)]


def test_rank_migration_counts_quintile_swap_between_month_ends(spark):
    prices_df = prices(spark, A=[1.0] * 30 + [1.0, 2.0], B=[1.0] * 30 + [2.0, 2.0])
    result = compute_rank_migration(prices_df, ONE_DAY_RULES)
    assert values(result, *result.columns) == [(1, 3, 1, 1), (3, 1, 1, 1)]


@pytest.fixture
def imported(spark):
    rows = [
        *[
            ("2015-01-01", "a", "3.75"),
            ("2015-01-01", "A", " 3 "),
            ("2015-01-01", "B", "1e1"),
        ],
        *[
            ("2015-01-02", "A", "5.9"),
            ("2015-01-02", "B", "11"),
            ("2015-01-02", "C", "11"),
        ],
        *[
            ("2015-01-03", "A", "-0.5"),
            ("2015-02-30", "A", "1"),
            ("2015-01-03", "D", "first"),
        ],
    ]
    return make_df(spark, SCHEMAS["rank_archive"], rows)


def test_imported_ranks_are_truncated_towards_zero(imported):
    assert values(leaders.coerce_ranking(imported), "rank") == [0, 3, 3, 5, 10, 11, 11]


def test_stability_counts_duplicates_and_ranks_below_one(imported):
    result = leaders.ranking_stability(imported)
    assert values(result, *result.columns) == [
        ("A", 3, 4, 4, day(0), day(2)),
        ("B", 0, 0, 1, None, None),
        ("C", 0, 0, 0, None, None),
    ]


def test_only_duplicate_top_ranks_make_date_unreviewable(imported):
    result = leaders.find_rank_conflicts(imported)
    assert values(result, *result.columns) == [
        (day(0), 3, 1, 1, 0, False),
        (day(1), 3, 1, 0, 0, True),
        (day(2), 1, 0, 0, 1, True),
    ]
