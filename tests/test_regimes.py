import pytest
from pyspark.errors import SparkRuntimeException

from barwright.operators import market, regimes, screens
from barwright.operators.momentum import compute_momentum_ranking
from barwright.rules import RISK_OFF, RISK_ON, UNAVAILABLE, MomentumRules, RegimeRules
from tests.building import day, make_df, prices, values

INDEX = (
    "date date, tasi_proxy_close double, tasi_proxy_sma200 double, above_tasi_sma200 boolean,"
    " regime_valid boolean"
)
LABELS_SCHEMA = "date date, above_tasi_sma200 boolean, breadth double, regime_valid boolean, regime string"
TWO_DAY_RULES = RegimeRules(index_window=2, sma_window=2)


def make_regime_labels(spark, breadths, step=1):
    """Build regime labels with the index above its SMA. A breadth of None marks a warm-up day."""

    def classify_regime(breadth):
        return (
            UNAVAILABLE if breadth is None else RISK_ON if breadth > 0.55 else RISK_OFF
        )

    rows = [
        (
            day(i * step),
            True,
            breadth or 0.0,
            breadth is not None,
            classify_regime(breadth),
        )
        for i, breadth in enumerate(breadths)
    ]
    return make_df(spark, LABELS_SCHEMA, rows)


def test_index_includes_new_ticker_from_first_return(spark):
    index = market.market_index(
        prices(spark, A=[100.0, 110.0, 99.0], B=[None, 50.0, 55.0])
    )
    assert values(index, "tasi_proxy_close", by=["date"]) == [100, 110, 110]


def test_flat_index_is_not_above_sma(spark):
    index = market.market_index(
        prices(spark, A=[1.0] * 12), RegimeRules(0.1, index_window=10)
    )
    flags = values(index, "regime_valid", "above_tasi_sma200", by=["date"])
    assert flags == [(False, False)] * 9 + [(True, False)] * 3


def test_breadth_can_exceed_one_with_duplicate_rows(spark):
    rows = [
        ("2015-01-01", "a", "1"),
        ("2015-01-01", "A", "1"),
        ("2015-01-01", "B", "junk"),
    ]
    sma_df = make_df(spark, "date string, ticker string, above_sma200 string", rows)
    assert values(market.compute_market_breadth(sma_df), "breadth") == [2.0]


def test_breadth_must_exceed_threshold_and_defaults_to_zero(spark):
    index = make_df(spark, INDEX, [(day(n), 2.0, 1.0, True, True) for n in range(3)])
    breadth = make_df(
        spark, "date date, breadth double", [(day(0), 0.55), (day(1), 0.6)]
    )
    result = values(
        market.label_regime(index, breadth), "breadth", "regime", by=["date"]
    )
    assert result == [(0.55, RISK_OFF), (0.6, RISK_ON), (0.0, RISK_OFF)]
    with pytest.raises(SparkRuntimeException, match="the index repeats 2015-01-0"):
        market.label_regime(index.union(index), breadth).collect()
    with pytest.raises(SparkRuntimeException, match="the breadth repeats 2015-01-0"):
        market.label_regime(index, breadth.union(breadth)).collect()


def test_invalid_row_does_not_split_period(spark):
    periods = regimes.regime_periods(make_regime_labels(spark, [0.9, None, 0.8, 0.1]))
    result = values(
        periods, "period_id", "duration_days", "start_breadth", "end_breadth"
    )
    assert result == [(1, 2, 0.9, 0.8), (2, 1, 0.1, 0.1)]


@pytest.mark.parametrize("days", [0, 4])
def test_diagnostics_are_null_for_missing_regime(spark, days):
    periods = regimes.regime_periods(make_regime_labels(spark, [0.9] * days))
    (summary,) = regimes.regime_diagnostics(periods).collect()
    assert (summary.valid_days, summary.risk_off_days, summary.transition_count) == (
        days,
        0,
        0,
    )
    assert summary.median_risk_on_duration == (days or None)
    assert (
        summary.avg_risk_off_duration is None
        and summary.year_with_most_transitions is None
    )


def test_tie_for_most_transitions_resolves_to_earliest_year(spark):
    periods = regimes.regime_periods(
        make_regime_labels(spark, [0.9, 0.1, 0.9, 0.1, 0.9], step=150)
    )
    years = values(
        regimes.count_transitions_by_year(periods),
        "year",
        "transition_count",
        "is_busiest",
    )
    assert years == [(2015, 2, True), (2016, 2, False)]
    assert values(
        regimes.regime_diagnostics(periods), "year_with_most_transitions"
    ) == [2015]


def test_previous_regime_is_carried_forward_within_buffer(spark):
    buffered = regimes.buffered_regime(
        make_regime_labels(spark, [None, 0.58, 0.52, 0.5, 0.6, 0.61])
    )
    expected = [UNAVAILABLE, RISK_ON, RISK_ON, RISK_OFF, RISK_OFF, RISK_ON]
    assert values(buffered, "buffered_regime", by=["date"]) == expected


def test_sweep_returns_row_per_threshold_without_valid_dates(spark):
    sweep = regimes.sweep_breadth_thresholds(make_regime_labels(spark, [None]))
    assert values(sweep, "risk_on_days") == [0] * 7


def test_index_and_regime_are_computed_per_market(spark):
    prices_df = prices(spark, **{"A.X": [10.0, 20.0, 40.0], "b.y": [40.0, 20.0, 10.0]})
    result = market.compute_regime_by_market(prices_df, TWO_DAY_RULES)
    assert values(result, "tasi_proxy_close", "regime", by=["market", "date"]) == [
        *[(100, UNAVAILABLE), (200, RISK_ON), (400, RISK_ON)],
        *[(100, UNAVAILABLE), (50, RISK_OFF), (25, RISK_OFF)],
    ]


def test_price_spike_permanently_inflates_index(spark):
    prices_df = prices(spark, A=[100.0, 200.0, 100.0], B=[100.0, 100.0, 87.5])
    result = market.compare_index_without_jumps(prices_df, TWO_DAY_RULES)
    assert values(result, *result.columns) == [
        (day(0), 0, 100, 100, False),
        (day(1), 1, 150, 100, True),
        (day(2), 1, 103.125, 87.5, False),
    ]


def test_listings_and_delistings_by_month(spark):
    prices_df = prices(spark, A=[1.0] * 70, B=[1.0] * 10, C=[None] * 40 + [1.0] * 5)
    result = market.count_listing_changes(prices_df)
    assert values(result, *result.columns[1:], by=["month"]) == [
        (2, 2, 1),
        (2, 1, 1),
        (1, 0, None),
    ]


def test_leaders_by_regime(spark):
    prices_df = prices(spark, A=[10.0, 15.0, 22.5, 11.25], B=[10.0, 25.0, 62.5, 31.25])
    rules = MomentumRules(0, 1, 1, 1, 1, 1)
    periods = screens.find_period_leaders(prices_df, rules, TWO_DAY_RULES)
    assert values(periods, *periods.columns) == [
        (day(1), day(2), RISK_ON, 2, 3, "A", 2),
        (day(3), day(3), RISK_OFF, 1, -0.5, "A", 1),
    ]
    ranking = compute_momentum_ranking(prices_df, rules)
    labels = market.compute_market_regime(prices_df, TWO_DAY_RULES)
    risk_on_leaders = values(
        screens.filter_risk_on_leaders(ranking, labels, top=1),
        "date",
        "ticker",
        "breadth",
    )
    assert risk_on_leaders == [(day(1), "B", 1), (day(2), "B", 1)]
