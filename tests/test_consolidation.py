"""Tests for merging sources into one price history. All bars, including corrupt ones, are synthetic."""

from datetime import date

import pytest

from barwright import cli
from barwright.functions.parsing import parse_date
from barwright.jobs.loading import build_history
from barwright.sources.schemas import SCHEMAS
from tests.building import day, make_delivery, make_df, values

HEADER = "date,ticker,open,high,low,close,volume\n"


@pytest.fixture
def universe(tmp_path):
    (tmp_path / "universe.csv").write_text("ticker\na\nA\n")
    return tmp_path / "universe.csv"


def test_parse_date_accepts_only_valid_dates_in_configured_formats(spark):
    date_strings = [
        " 03/02/2015 ",
        "02/13/2015",
        "20150203",
        "31/02/2015",
        "3/2/2015",
        "2015-02-03",
    ]
    df = make_df(
        spark, "n bigint, text string", enumerate([*date_strings, "01/01/0000", None])
    )
    parsed_df = df.withColumn(
        "date", parse_date("text", ["DD/MM/YYYY", "MM/dd/yyyy", "YYYYMMDD"])
    )
    valid_dates = [date(2015, 2, 3), date(2015, 2, 13), date(2015, 2, 3)]
    assert values(parsed_df, "date", by=["n"]) == valid_dates + [None] * 5
    for formats in ([], ["YY-MM-DD"], ["YYYY-MM-MM"], ["YYYY'MM'DD"]):
        with pytest.raises(ValueError, match="date format"):
            parse_date("text", formats)


def test_selects_highest_priority_complete_bar_and_counts_candidates(
    spark, tmp_path, universe
):
    body = (
        "Date,Open,High,Low,Close,Volume\n31/12/1969,1,1,1,1.23455,2.5\n"
        "2015-01-01,2,2,2,2,1\n2015-01-02,9,9,9,5.00001,1"
    )
    files_df = make_df(
        spark, SCHEMAS["provider_files"], [(1, "a", body), (2, "A", "Server error")]
    )
    stored_path = tmp_path / "stored.csv"
    stored_path.write_text(
        f"{HEADER}01/01/2015,A,3,3,3,3,1\n02/01/2015,A,8,8,8,5,1\n2015-01-02,a,4,4,4,5,10\n"
        "2015-01-02,A,,6,6,6,1\n2015-01-02,B,1,1,1,1,1\n2015-01-03,A,1,1,1,1,1\n"
    )
    bars = [make_delivery(1, 9, "A", 0, 7)] * 2
    bars += [make_delivery(2, 8, "A", 0, 8), make_delivery(3, 30, "A", 1, "")]
    rows_written = build_history(
        spark,
        universe,
        tmp_path / "history",
        feed=make_df(spark, SCHEMAS["provider_bars"], bars),
        stored=stored_path,
        flat_files=files_df,
        date_formats=["YYYY-MM-DD", "DD/MM/YYYY"],
        end=day(2),
    )
    assert rows_written == {str(tmp_path / "history"): 3}
    columns = (
        "date",
        "open",
        "traded_value",
        "source",
        "candidate_count",
        "close_conflict",
    )
    assert values(spark.read.parquet(*rows_written), *columns) == [
        (date(1969, 12, 31), 1, 2.47, "backfill", 1, False),
        (day(0), 7, 7e6, "feed", 5, True),
        (day(1), 4, 50, "stored", 3, False),
    ]


def test_overwrites_history_unless_result_is_empty(spark, tmp_path, universe, capsys):
    stored_path = tmp_path / "stored.csv"
    target = tmp_path / "history"
    stored_path.write_text(f"{HEADER}2015-01-01,A,1,1,1,1,1\n2015/01/02,A,2,2,2,2,1\n")
    assert build_history(spark, universe, target, stored=stored_path) == {
        str(target): 1
    }
    format_args = ["--date-formats", "YYYY/MM/DD", "YYYY-MM-DD"]
    cli.main(
        [
            "build-history",
            str(universe),
            str(target),
            "--stored",
            str(stored_path),
            *format_args,
        ]
    )
    assert capsys.readouterr().out == f"2\t{target}\n"
    with pytest.raises(ValueError, match="no configured ticker"):
        build_history(spark, universe, target, stored=stored_path, start=day(2))
    assert values(spark.read.parquet(str(target)), "close") == [1, 2]


def test_errors_list_all_missing_inputs_and_columns(spark, tmp_path, universe):
    target = tmp_path / "history"
    with pytest.raises(FileNotFoundError, match="no_feed, .*no_prices"):
        build_history(
            spark,
            universe,
            target,
            feed=tmp_path / "no_feed",
            stored=tmp_path / "no_prices",
        )
    with pytest.raises(
        ValueError, match="columns: date, open, high, low, close, volume"
    ):
        build_history(spark, universe, target, stored=universe)
