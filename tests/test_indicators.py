import random
from datetime import date
from fractions import Fraction

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from barwright.operators.liquidity import (
    liquidity,
    find_liquidity_spells,
    sweep_liquidity_thresholds,
)
from barwright.operators.prices import (
    compute_session_returns,
    sessions,
    filter_to_recompute_window,
)
from barwright.operators.trend import (
    find_crossovers,
    compute_ema,
    moving_average,
    compute_moving_averages,
)
from barwright.rules import MomentumRules
from tests.building import day, make_df, prices, override_skew_threshold, values


def test_sma_drops_warm_up_rows_and_does_not_flag_equal_close_as_above(spark):
    sma_df = moving_average(prices(spark, A=[1.0, 2.0, 3.0, 2.5]), window=3)
    assert values(sma_df, "sma200", "above_sma200", by=["date"]) == [(2.0, 1), (2.5, 0)]


def test_sma_rounds_half_to_even(spark):
    sma_df = moving_average(prices(spark, A=[10.0002, 10.0003, 10.0004]), window=2)
    assert values(sma_df, "sma200", by=["date"]) == [10.0002, 10.0004]


def test_sma_window_must_be_positive(spark):
    with pytest.raises(ValueError, match="window=0"):
        moving_average(prices(spark), window=0)


def test_liquidity_threshold_is_inclusive(spark):
    prices_df = prices(spark, 200_000, A=[100.0] * 20 + [99.99999995])
    actual = values(liquidity(prices_df), "avg_traded_value_20d", "liquid", by=["date"])
    assert actual == [(None, False)] * 19 + [(20_000_000, True), (20_000_000, False)]


@pytest.mark.parametrize("max_rows", [100_000, 1_000])
def test_ema_matches_recurrence_over_long_series(spark, max_rows):
    rng = random.Random(0)
    closes = [rng.uniform(1, 500) for _ in range(4000)]
    expected = [np.mean(closes[:3])]
    for close in closes[3:]:
        expected.append(expected[-1] + (close - expected[-1]) / 2)
    with override_skew_threshold(spark, max_rows):
        ema_df = compute_ema(prices(spark, A=closes), window=3)
    np.testing.assert_allclose(
        values(ema_df, "ema200", by=["date"]), expected, rtol=1e-12
    )


def test_ema_preserves_constant_series(spark):
    assert set(values(compute_ema(prices(spark, A=[0.1] * 300)), "ema200")) == {0.1}


@pytest.mark.parametrize("max_rows", [100_000, 50])
def test_rolling_means_are_exact_for_very_large_prices(spark, max_rows):
    rng = random.Random(0)
    closes = [rng.uniform(3e9, 7e11) * rng.choice([1, 1, -1]) for _ in range(500)]
    closes[3], closes[40] = 9e17, -7e17

    def compute_exact_means(amounts, window, scale):
        ticks = [round(amount * scale) for amount in amounts]
        sums = (sum(ticks[end - window : end]) for end in range(window, len(ticks) + 1))
        return [float(round(Fraction(total, window))) / scale for total in sums]

    with override_skew_threshold(spark, max_rows):
        prices_df = prices(spark, 10, A=closes)
        sma_df = moving_average(prices_df)
        liquidity_df = liquidity(prices_df)
    assert values(sma_df, "sma200", by=["date"]) == compute_exact_means(
        closes, 200, 1e4
    )
    expected_traded_values = compute_exact_means(
        [close * 10 for close in closes], 20, 1e2
    )
    assert (
        values(liquidity_df, "avg_traded_value_20d", by=["date"])[19:]
        == expected_traded_values
    )


def test_session_returns_skip_missing_closes(spark):
    actual = compute_session_returns(prices(spark, A=[8.0, None, 10.0, 5.0, 20.0]))
    assert values(actual, *actual.columns[3:], by=["date"]) == [
        (0, 8, None, None, 0.25, 1.5),
        (1, 10, 8, 0.25, -0.5, None),
        (2, 5, 10, -0.5, 3, None),
        (3, 20, 5, 3, None, None),
    ]


def test_each_moving_average_is_null_until_its_window_is_full(spark):
    actual = compute_moving_averages(prices(spark, A=[1.0, 2.0, 6.0]), (2, 3))
    assert values(actual, "sma2", "sma3", by=["date"]) == [
        (None, None),
        (1.5, None),
        (4, 3),
    ]


def test_crossovers_count_sessions_until_next_crossover(spark):
    actual = find_crossovers(prices(spark, A=[1.0, 2.0, 3.0, 3.0, 2.0, 4.0]), window=2)
    assert values(
        actual, "date", "direction", "sma200", "sessions_held", "still_open"
    ) == [
        (day(3), "down", 3, 2, False),
        (day(5), "up", 3, 1, True),
    ]


def test_liquidity_spells_and_threshold_sweep_counts(spark):
    # The rolling mean traded values are 10, 13, 8, 2 and 12 for A, and 1 for B.
    prices_df = prices(spark, 1, A=[8.0, 12.0, 14.0, 2.0, 2.0, 22.0], B=[1.0, 1.0])
    rules = MomentumRules(liquidity_threshold=10, liquidity_window=2)
    spells_df = find_liquidity_spells(prices_df, rules)
    assert values(spells_df, *spells_df.columns) == [
        ("A", 1, day(1), day(2), 2, 13, False),
        ("A", 2, day(5), day(5), 1, 12, True),
    ]
    sweep_df = sweep_liquidity_thresholds(prices_df, (1, 11), rules)
    counts = values(
        sweep_df, "measured_tickers", "liquid_tickers", by=["date", "threshold"]
    )
    assert counts[:6] == [(0, 0), (0, 0), (2, 2), (2, 0), (1, 1), (1, 1)]


def test_duplicate_dates_require_id_tiebreaker(spark):
    rows = [(9, day(0), "A", 4.0), (2, day(0), "A", 2.0), (5, day(1), "A", 8.0)]
    prices_df = make_df(
        spark, "bar_id bigint, date date, ticker string, close double", rows
    )
    assert values(moving_average(prices_df, 2), "bar_id", "sma200") == [(5, 6), (9, 3)]
    with pytest.raises(SparkRuntimeException, match="A repeats 2015-01-01"):
        moving_average(prices_df.drop("bar_id"), 2).collect()


def test_lookback_counts_sessions_and_prunes_older_months(spark):
    suspended_closes = [1.0] * 100 + [None] * 299 + [1.0]
    sessions_df = sessions(
        prices(spark, A=[1.0] * 400, B=suspended_closes, UNTOUCHED=[1.0] * 400)
    )
    changes_df = make_df(
        spark, "ticker string, changed_from date", [("A", day(399)), ("B", day(399))]
    )
    start_dates_df = (
        filter_to_recompute_window(sessions_df, changes_df, 40)
        .groupBy("ticker")
        .agg(F.min("date").alias("first"))
    )
    assert values(start_dates_df, "ticker", "first") == [
        ("A", date(2015, 12, 1)),
        ("B", date(2015, 3, 1)),
    ]
