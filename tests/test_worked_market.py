"""Check rankings and derived metrics against hand-calculated values for a four-ticker market.

On day 2 each factor orders the tickers differently:

    ticker   long (0.4)   short (0.3)   volume (0.2)   high (0.1)   score
    A.X       0.8  1       -0.1  1/4     1.5   3/4     -0.1  3/4    0.7
    B.Y       0.5  3/4      0.5  3/4     0.5   1/4      0    1      0.675
    C.X      -0.5  1/4      1    1       1     1/2     -0.5  1/4    0.525
    D.Y      -0.2  1/2      0    1/2     1.75  1       -0.2  1/2    0.6
"""

import pytest
from pyspark.sql.functions import col, expr

from barwright.operators import leaders, momentum, screens, signals
from barwright.operators.liquidity import liquidity
from barwright.rules import CLEAN, UNAVAILABLE, USABLE, JumpRules, MomentumRules
from barwright.sources.schemas import SCHEMAS
from tests.building import day, make_df, values
from tests.comparing import assert_same

RULES = MomentumRules(
    0, 1, short_lookback=1, long_lookback=2, volume_window=2, high_window=3
)
CLOSES_AND_VOLUMES = {
    "A.X": [(10, 1), (20, 1), (18, 3), (27, 1)],
    "B.Y": [(10, 1), (10, 3), (15, 1), (15, 1)],
    "C.X": [(20, 1), (5, 1), (10, 1), (5, 1)],
    "D.Y": [(10, 1), (8, 1), (8, 7), (10, 1)],
}


@pytest.fixture(scope="module")
def four_days(spark):
    bars = [
        (day(offset), ticker, close, close, close, close, volume, close * volume)
        for ticker, series in CLOSES_AND_VOLUMES.items()
        for offset, (close, volume) in enumerate(series)
    ]
    return make_df(
        spark, SCHEMAS["prices"], [(line_id, *bar) for line_id, bar in enumerate(bars)]
    )


@pytest.fixture(scope="module")
def market(four_days):
    return four_days.where(col("date") <= day(2))


def test_factors_scores_and_ranks(market):
    ranking = momentum.compute_momentum_ranking(market, RULES)
    assert values(ranking, "ticker", *momentum.FACTORS, "score", by=["rank"]) == [
        ("A.X", -0.1, 0.8, 1.5, -0.1, 0.7),
        ("B.Y", 0.5, 0.5, 0.5, 0, 0.675),
        ("D.Y", 0, -0.2, 1.75, -0.2, 0.6),
        ("C.X", 1, -0.5, 1, -0.5, 0.525),
    ]


def test_each_factor_is_null_until_its_window_is_full(market):
    factors = momentum.compute_momentum_factors(market.where("ticker = 'B.Y'"), RULES)
    result = values(factors, *momentum.FACTORS, by=["date"])
    assert result == [(None,) * 4, (0, None, 1.5, None), (0.5, 0.5, 0.5, 0)]


def test_ranking_uses_stored_liquidity_flags(market):
    screen = liquidity(market, RULES)
    ranked = momentum.rank_liquidity_table(screen, RULES)
    assert_same(ranked, momentum.compute_momentum_ranking(market, RULES))
    edited = screen.withColumn("liquid", expr("if(ticker like '%.Y', 'True', 'False')"))
    ranked = momentum.rank_liquidity_table(edited, RULES)
    assert values(ranked, "ticker", "score", by=["rank"]) == [
        ("B.Y", 0.9),
        ("D.Y", 0.6),
    ]


def test_percentiles_are_computed_per_market(market):
    result = values(momentum.rank_by_market(market, RULES), "market", "rank", "score")
    assert result == [("X", 1, 0.85), ("X", 2, 0.65), ("Y", 1, 0.9), ("Y", 2, 0.6)]


def test_excluding_unreliable_ticker_changes_leader(market):
    ranking = momentum.compute_quality_gated_ranking(
        market, RULES, JumpRules(threshold=0.6)
    )
    result = values(ranking, "ticker", "quality_status", "score", by=["rank"])
    assert result == [
        ("B.Y", CLEAN, 0.733333),
        ("A.X", USABLE, 0.7),
        ("D.Y", CLEAN, 0.566667),
    ]


def test_leader_name_lookup_returns_min_name_or_null(spark, market):
    universe = make_df(
        spark, SCHEMAS["universe"], [("a.x", "Zed"), ("A.X", "Abe"), ("D.Y", "Dee")]
    )
    result = leaders.get_leaders_with_names(
        momentum.compute_momentum_ranking(market, RULES, top=2), universe
    )
    assert values(result, "rank", "ticker", "name") == [
        (1, "A.X", "Abe"),
        (2, "B.Y", None),
    ]


def test_alternative_weights_change_ranks(market):
    sweep = signals.sweep_score_weights(market, rules=RULES)
    assert values(
        sweep, "variant", "leader_ticker", "shared_top10", "mean_rank_shift"
    ) == [
        ("default", "A.X", 4, 0),
        ("equal", "A.X", 4, 0),
        ("no_volume", "B.Y", 4, 1),
        ("six_month", "A.X", 4, 0),
        ("three_month", "C.X", 4, 1.5),
    ]


def test_rank_correlations_with_forward_return(four_days):
    result = signals.compute_forward_correlation(four_days, RULES, horizon=1)
    expected = dict(zip((*momentum.FACTORS, "score"), (-1, 0.8, 0.6, 0.4, 0.8)))
    assert dict(values(result, "signal", "rank_correlation")) == pytest.approx(expected)


def test_forward_returns_by_quintile(four_days):
    result = signals.compute_quintile_returns(four_days, RULES, horizon=1)
    columns = (
        "quintile",
        "row_count",
        "mean_return",
        "median_return",
        "positive_share",
    )
    assert values(result, *columns) == [
        (1, 1, 0.5, 0.5, 1),
        (2, 1, 0, 0, 0),
        (3, 1, 0.25, 0.25, 1),
        (4, 1, -0.5, -0.5, 0),
    ]


def test_relative_strength_is_excess_return_over_index(market):
    index_return = (1 + 0.05 / 4) * (1 + 1.4 / 4) - 1
    result = screens.compute_strength_against_index(market, RULES)
    assert values(result, "base_date", "date") == [(day(0), day(2))] * 4
    expected = [
        ticker_return - index_return for ticker_return in (0.8, 0.5, -0.5, -0.2)
    ]
    assert values(result, "excess_return", by=["ticker"]) == pytest.approx(expected)


def test_screen_ranks_each_ticker_on_its_latest_date(spark, four_days):
    prices_df = four_days.where((col("date") <= day(2)) | (col("ticker") == "A.X"))
    universe = make_df(
        spark, SCHEMAS["universe"], [("a.x", "Abe"), ("B.Y", None), ("NEW", "New")]
    )
    screen = screens.build_latest_screen(
        prices_df, universe, RULES, audit=JumpRules(threshold=0.6)
    )
    assert values(screen, *screen.columns) == [
        ("A.X", "Abe", day(3), True, 27, True, 1, 1, USABLE, UNAVAILABLE),
        ("B.Y", None, day(2), False, 15, True, 0.675, 2, CLEAN, UNAVAILABLE),
        ("NEW", "New", None, False, *[None] * 6),
    ]
