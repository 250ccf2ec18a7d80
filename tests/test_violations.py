"""Tests for row-level data quality checks, using deliberately invalid synthetic rows."""

import math

import pytest

from barwright.operators import violations
from barwright.operators.prices import coerce_prices
from barwright.operators.quality import quality_report
from barwright.sources.schemas import SCHEMAS
from tests.building import day, make_df, prices, values

ROWS = [
    (0, day(0), "a", 5, 6, 4, 5, 10, 50),
    (1, day(0), "A", 5, 6, 4, 5, 10, 50.004),
    (2, day(1), "A", 0, 4, 6, 5, 10, 51),
    (3, day(1), "A", 7, 6, math.nan, 1, 10, math.inf),
    (4, day(2), "a ", 5, None, 4, -1, None, 1),
    (5, None, None, 5, 6, 4, 6, 1, 6),
    (6, None, None, 5, 6, 4, -math.inf, 1, 6),
]


@pytest.fixture(scope="module")
def faulty(spark):
    return make_df(spark, SCHEMAS["prices"], ROWS)


def test_coercion_preserves_rows_and_whitespace(faulty):
    assert values(coerce_prices(faulty), "ticker", "low", "close", by=["line_id"])[
        3:
    ] == [
        ("A", None, 1),
        ("A ", 4, -1),
        (None, 4, 6),
        (None, 4, None),
    ]


def test_range_check_applies_remaining_bound_when_one_is_missing(faulty):
    assert values(violations.find_price_violations(faulty), "line_id", "violation") == [
        (2, "close_outside_high_low"),
        (2, "high_less_than_low"),
        (2, "open_not_positive"),
        (2, "open_outside_high_low"),
        (3, "open_outside_high_low"),
        (4, "close_not_positive"),
        (4, "close_outside_high_low"),
    ]


def test_report_uses_date_range_of_violations_and_min_max_of_all_rows(faulty):
    result = quality_report(faulty).where("section = 'price_integrity'")
    columns = (
        "check",
        "column",
        "issue_count",
        "first_date",
        "last_date",
        "min_value",
        "max_value",
    )
    assert values(result, *columns) == [
        ("close_outside_high_low", None, 2, day(1), day(2), None, None),
        ("high_less_than_low", None, 1, day(1), day(1), None, None),
        ("open_outside_high_low", None, 2, day(1), day(1), None, None),
        ("price_less_or_equal_zero", "close", 1, day(2), day(2), -1, 6),
        ("price_less_or_equal_zero", "high", 0, None, None, 4, 6),
        ("price_less_or_equal_zero", "low", 0, None, None, 4, 6),
        ("price_less_or_equal_zero", "open", 1, day(1), day(1), 0, 7),
    ]


def test_distinguishes_duplicates_from_conflicts_with_null_safe_keys(faulty):
    result = violations.find_duplicate_keys(faulty)
    assert values(result, *result.columns) == [
        (None, None, 2, 2, 5, 6),
        (day(0), "A", 2, 1, 0, 1),
        (day(1), "A", 2, 2, 2, 3),
    ]


def test_traded_values_are_compared_to_the_cent(faulty):
    result = violations.find_traded_value_mismatches(faulty)
    assert values(result, "stored_value", "expected_value", by=["line_id"]) == [
        (51, 50),
        (None, 10),
    ]


def test_gap_counts_only_trading_days(spark):
    prices_df = prices(spark, A=[1.0, None, None, None, 1.0], B=[None, 1.0, None, 1.0])
    result = violations.find_missing_sessions(prices_df)
    assert values(result, *result.columns) == [("A", day(0), day(4), 2)]


def test_missing_row_does_not_split_stale_price_run(spark):
    prices_df = prices(spark, 0, A=[1.0, 2.0, 2.0, None, 2.0, 2.0, 2.0, *[3.0] * 4])
    result = violations.find_stale_price_runs(prices_df)
    assert values(result, *result.columns) == [(1, "A", day(1), day(6), 5, 2.0, 5)]
