"""Tests for point-in-time ranking replay and for ranking a stored screen."""

from datetime import date

import pytest

from barwright.jobs import strategy
from barwright.operators.replay import ranking_replay
from barwright.rules import MomentumRules
from barwright.sources.schemas import SCHEMAS
from tests.building import day, make_delivery, make_df, prices, values
from tests.comparing import assert_same

# Every factor has a one-session lookback, and any trade meets the liquidity threshold.
RULES = MomentumRules(1, 1, 1, 1, 1, 2)
FEBRUARY, MARCH, JUNE = (date(2015, month, 1) for month in (2, 3, 6))


def replay(spark, bars):
    universe = make_df(spark, "ticker string", ["A", "B", "C"])
    stored_prices = prices(spark, A=[10.0, 10.0, 10.0], B=[10.0, 10.0, 10.0], C=[10.0])
    return ranking_replay(
        stored_prices, make_df(spark, SCHEMAS["provider_bars"], bars), universe, RULES
    )


def test_late_and_corrected_bars_apply_from_month_after_fetch(spark):
    result = replay(
        spark,
        [
            make_delivery(1, 80, "A", 3, 12),
            make_delivery(2, 80, "B", 3, 11),
            # A correction at exactly 00:00 on 1 February, a late bar, and an invalid fetch in May.
            make_delivery(3, 31 * 24, "B", 3, 14),
            make_delivery(4, 40 * 24, "C", 3, 13),
            make_delivery(5, 130 * 24, None, 3, 1),
        ],
    )
    columns = (
        "as_of",
        "ticker",
        "date",
        "known_close",
        "known_rank",
        "final_close",
        "final_rank",
    )
    final = {"A": (12, 3), "B": (14, 1), "C": (13, 2)}
    assert values(result, *columns) == [
        (FEBRUARY, "A", day(3), 12, 1, 12, 3),
        (FEBRUARY, "B", day(3), 11, 2, 14, 1),
        (FEBRUARY, "C", day(3), None, None, 13, 2),
        *(
            (as_of, ticker, day(3), *close_and_rank, *close_and_rank)
            for as_of in (MARCH, JUNE)
            for ticker, close_and_rank in final.items()
        ),
    ]


def test_replay_is_empty_without_deliveries(spark):
    assert replay(spark, []).collect() == []


def test_ranking_from_csv_screen_matches_ranking_from_prices(spark, tmp_path):
    closes = {
        ticker: [30.0 + (n * step) % 7 for n in range(255)]
        for step, ticker in enumerate("ABC")
    }
    screen_path, direct_path, stored_path = (
        str(tmp_path / name) for name in ("screen.csv", "direct", "stored")
    )
    strategy.momentum(spark, prices(spark, **closes), screen_path, direct_path)
    assert strategy.rank_screen(spark, screen_path, stored_path) == {stored_path: 12}
    assert_same(spark.read.parquet(stored_path), spark.read.parquet(direct_path))


def test_rejects_existing_targets_and_screens_with_missing_columns(spark, tmp_path):
    missing_path = tmp_path / "nowhere"
    existing_path = tmp_path / "taken"
    existing_path.mkdir()
    with pytest.raises(FileExistsError, match="taken"):
        strategy.rank_screen(spark, missing_path, existing_path)
    with pytest.raises(FileExistsError, match="taken"):
        strategy.ranking_replay(
            spark, missing_path, missing_path, missing_path, existing_path
        )
    with pytest.raises(ValueError, match="columns: avg_traded_value_20d, liquid"):
        strategy.rank_screen(spark, prices(spark, A=[1.0]), tmp_path / "ranking")
