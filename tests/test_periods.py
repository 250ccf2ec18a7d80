"""Test weekly and monthly bars against hand-computed values. Day 0 is Thursday, 1 January 2015."""

import math

import pyarrow.parquet as pq
import pytest

from barwright.jobs import strategy
from barwright.operators.periods import period_bars
from barwright.sources.schemas import SCHEMAS
from tests.building import day, make_df, prices, values


def test_period_bars_use_last_valid_row_per_day(spark):
    rows = [
        (1, day(3), "a", 10.0, 12.0, 9.0, 11.005, 1, -1.0),
        (2, day(9), "A", 99.0, 99.0, 1.0, 99.0, 99, None),
        (3, day(9), "A", 11.0, 15.0, -2.0, 14.0, 20, None),
        (4, day(9), "A", math.inf, 1.0, 1.0, 1.0, 1, None),
        (5, day(8), "A", 1.0, 1.0, 1.0, 1.0, None, None),
        (6, None, "A", 1.0, 1.0, 1.0, 1.0, 1, None),
        (7, day(4), None, 1.0, 1.0, 1.0, 1.0, 1, None),
    ]
    expected_bar = ("A", day(3), day(9), 2, 10.0, 15.0, -2.0, 14.0, 21, 291.0, None)
    actual = period_bars(make_df(spark, SCHEMAS["prices"], rows)).collect()
    assert sorted(map(tuple, actual)) == [
        ("month", day(0), *expected_bar),
        ("week", day(3), *expected_bar),
    ]


def test_period_returns_span_gaps_and_are_null_after_zero_close(spark):
    closes = {0: 5.0, 2: 10.0, 3: 20.0, 70: 0.0, 100: 7.0}
    bars_df = period_bars(
        prices(spark, A=[closes.get(day_offset) for day_offset in range(101)])
    )
    weekly_df, monthly_df = (
        bars_df.where(f"period = '{period}'") for period in ("week", "month")
    )
    assert values(weekly_df, "period_start", "period_return") == [
        (day(-4), None),
        (day(3), 1.0),
        (day(66), -1.0),
        (day(94), None),
    ]
    assert values(monthly_df, "period_return", by=["period_start"]) == [
        None,
        -1.0,
        None,
    ]


def test_period_bars_use_single_shuffle(spark):
    plan = (
        period_bars(prices(spark, A=[1.0, 2.0]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 1


def test_job_writes_both_tables_sorted_and_rejects_existing_targets(spark, tmp_path):
    source, weekly_path, monthly_path = (
        tmp_path / name for name in ("prices.csv", "weekly", "monthly")
    )
    source.write_text("ticker,date,close\nA,2015-01-01,1\n")
    with pytest.raises(
        ValueError, match="lacks required columns: open, high, low, volume"
    ):
        strategy.period_bars(spark, source, weekly_path, monthly_path)
    lines = ["B,2015-01-05,2", "A,2015-01-05,3", "B,2015-01-01,1", "C,2015-01-01,N/A"]
    source.write_text(
        "ticker,date,close,open,high,low,volume\n" + ",1,1,1,1\n".join([*lines, ""])
    )
    assert strategy.period_bars(spark, source, weekly_path, monthly_path) == {
        str(weekly_path): 3,
        str(monthly_path): 2,
    }
    assert pq.read_table(weekly_path)["close"].to_pylist() == [1, 3, 2]
    with pytest.raises(FileExistsError, match="weekly, .*monthly"):
        strategy.period_bars(spark, source, weekly_path, monthly_path)
