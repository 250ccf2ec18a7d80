from datetime import date

import pytest

from barwright.operators import ingest, revisions
from barwright.sources.provider_files import (
    check_required_columns,
    flat_bars,
    scan_landed_files,
    wide_bars,
)
from barwright.sources.schemas import SCHEMAS
from tests.building import day, make_delivery, make_df, prices, values


@pytest.fixture
def universe(spark):
    return make_df(
        spark,
        SCHEMAS["universe"],
        [("a", "Zed"), ("A", "Abe"), ("B", None), ("C", "Cy")],
    )


def bars(spark, *rows):
    return make_df(spark, SCHEMAS["provider_bars"], rows)


def test_clean_bars_rounds_volume_half_to_even_and_drops_unparseable_rows(
    spark, universe
):
    rows = [
        (*make_delivery(i, 0, "a", i, 1.23456)[:-1], volume)
        for i, volume in enumerate(["2.5", "3.5", "abc"])
    ]
    clean_df = ingest.clean_bars(bars(spark, *rows), universe)
    actual = values(clean_df, "ticker", "close", "volume", "traded_value")
    assert actual == [("A", 1.2346, 2, 2.47), ("A", 1.2346, 4, 4.94)]


def test_date_range_includes_start_and_excludes_end(spark, universe):
    feed_df = bars(spark, *(make_delivery(i, 0, "A", i, 1) for i in range(4)))
    assert values(ingest.clean_bars(feed_df, universe, day(1), day(3)), "date") == [
        day(1),
        day(2),
    ]


def test_end_date_defaults_to_today(spark, universe):
    today_offset = (date.today() - day(0)).days
    feed_df = bars(
        spark,
        make_delivery(1, 0, "A", today_offset - 2, 1),
        make_delivery(2, 0, "A", today_offset + 1, 1),
    )
    assert values(ingest.clean_bars(feed_df, universe), "bar_id") == [1]


def test_rejected_bars_report_first_matching_reason(spark, universe):
    feed_df = bars(
        spark,
        make_delivery(1, 0, None, 0, "N/A"),
        make_delivery(2, 0, "A ", 0, "N/A"),
        make_delivery(3, 0, "B", -4000, "N/A"),
        make_delivery(4, 0, "B", 0, "N/A"),
        make_delivery(5, 0, "a", 0, -1),
    )
    reasons = values(
        ingest.find_rejected_bars(feed_df, universe), "reason", by=["bar_id"]
    )
    assert reasons == [
        "missing_ticker",
        "not_in_universe",
        "out_of_range",
        "missing_open",
    ]
    missing_tickers = values(
        ingest.find_missing_tickers(feed_df, universe),
        "ticker",
        "delivered_rows",
        "reason",
    )
    assert missing_tickers == [("B", 2, "no_usable_rows"), ("C", 0, "no_rows_returned")]


def test_revisions_are_ordered_by_fetch_time_then_id(spark, universe):
    original = make_delivery(9, 1, "A", 0, 10)
    redeliveries = [
        make_delivery(2, 2, "A", 0, 10),
        make_delivery(3, 3, "A", 0, 11),
        make_delivery(4, 3, "A", 0, 10),
    ]
    feed_df = bars(
        spark, original, original, *redeliveries, make_delivery(5, 4, "A", 0, "N/A")
    )
    assert values(revisions.get_latest_bars(feed_df, universe), "bar_id") == [4]
    versions = values(
        revisions.build_bar_versions(feed_df, universe),
        "version",
        "close",
        "delivery_count",
    )
    assert versions == [(1, 10, 2), (2, 11, 1), (3, 10, 1)]


def test_as_of_closes_exclude_bar_fetched_at_midnight_cutoff(spark, universe):
    february_start_hour = 31 * 24
    feed_df = bars(
        spark,
        make_delivery(1, 5, "A", 0, 10),
        make_delivery(2, february_start_hour, "A", 0, 12),
    )
    as_of_df = revisions.get_closes_as_of(
        ingest.clean_bars(feed_df, universe), day(0), date(2015, 4, 1)
    )
    assert values(as_of_df, "close", "final_close", by=["as_of"]) == [
        (10, 12),
        (12, 12),
        (12, 12),
    ]


def test_each_landed_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "1.zq.csv").write_text(
        " INDEX ,Volume,Adj Close\r\n2015-01-01,5,2.5\r\n\r\njunk"
    )
    (tmp_path / "A+B C.ZV.csv").write_text("Date,Open,High,Low,Close,Volume\n")
    files_df = scan_landed_files(spark, tmp_path)
    actual = values(
        flat_bars(files_df), "line_no", "ticker", "date", "close", "adjusted_close"
    )
    assert actual == [(1, "1.ZQ", day(0), None, 2.5), (2, "1.ZQ", None, None, None)]
    assert values(
        check_required_columns(files_df), "ticker", "status", "missing_columns"
    ) == [
        ("1.ZQ", "missing_columns", "open, high, low, close"),
        ("A+B C.ZV", "no_rows", None),
    ]


def test_wide_bars_accepts_header_rows_in_either_order(spark):
    ticker_header = "Ticker,A,B,C"
    field_header = "Price,Close,Close,Close"
    data_line = "2015-01-01,1,2,3"
    bodies = [
        f"{ticker_header}\n{field_header}\n{data_line}",
        f"{field_header}\n{ticker_header}\n{data_line}",
    ]
    rows = [(i, ["B", "A", "A", "X"], body) for i, body in enumerate(bodies)]
    result_df = wide_bars(make_df(spark, SCHEMAS["provider_wide"], rows))
    assert values(result_df, "ticker", "close") == [
        ("A", 1),
        ("A", 1),
        ("B", 2),
        ("B", 2),
    ]


def test_start_none_includes_full_history(spark, universe):
    feed_df = bars(spark, make_delivery(1, 0, "A", -20_000, 1))
    assert ingest.clean_bars(feed_df, universe).isEmpty()
    assert values(ingest.clean_bars(feed_df, universe, start=None), "date") == [
        day(-20_000)
    ]


def test_delivery_latency_counts_reverted_corrections(spark, universe):
    deliveries = [(0, 10), (30, 11), (60, 10), (200, 10)]
    rows = [
        make_delivery(i, fetch_hour, "A", 0, close)
        for i, (fetch_hour, close) in enumerate(deliveries)
    ]
    rows += [make_delivery(8, 100, "B", 0, 5), make_delivery(9, 300, "B", 0, 5)]
    result_df = revisions.compute_delivery_latency(
        ingest.clean_bars(bars(spark, *rows), universe)
    )
    assert result_df.first().asDict() == {
        "month": day(0),
        "bar_count": 2,
        "late_bars": 1,
        "max_days_late": 4,
        "corrected_bars": 1,
        "max_days_to_correction": 2,
    }


def test_reconciliation_compares_rounded_closes_within_date_range(spark):
    stored_df = prices(spark, a=[1.00004, 2.0, 3.0, None, 9.0], B=[1.0])
    delivered_df = prices(spark, A=[1.0, 2.5, None, 4.0, 1.0]).dropna()
    result_df = revisions.reconcile_closes(stored_df, delivered_df, day(0), day(3))
    assert values(result_df, *result_df.columns) == [
        ("A", 1, 1, 1, 1, 0.5),
        ("B", 0, 0, 1, 0, None),
    ]


def test_adjustment_factor_change_explains_jump_for_split_but_not_dividend(spark):
    closes = [(100, 25), (50, 25), (50, 25.1), (50, None), (50, 50)]
    rows = [(day(i), "A", *pair) for i, pair in enumerate(closes)]
    current_df = make_df(
        spark, "date date, ticker string, close double, adjusted_close double", rows
    )
    result_df = revisions.find_adjustment_factor_changes(current_df)
    assert values(
        result_df, "date", "previous_factor", "factor", "raw_return", "explains_jump"
    ) == [
        (day(1), 0.25, 0.5, -0.5, True),
        (day(4), 0.502, 1, 0, False),
    ]
