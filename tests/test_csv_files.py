"""Tests for CSV quote handling. All files are synthetic, and any corruption is intentional."""

import csv
import gzip
import io
import random
import re

import pytest

from barwright import cli
from barwright.jobs import strategy
from barwright.sources.csv_files import (
    MULTILINE_MARKER,
    MultilineCsv,
    find_quote_errors,
)
from barwright.sources.tables import Output, read_table, write_table
from tests.building import day, make_df, setting, values
from tests.measuring import measure_rows_read


def closes(overrides: dict[int, str], num_rows: int = 1000) -> str:
    """Return CSV text with close values overridden by line number (the header is line 1)."""
    lines = (
        f"{day(line)},A,{overrides.get(line, 10)},7" for line in range(2, num_rows + 2)
    )
    return "\n".join(["date,ticker,close,volume", *lines])


@pytest.mark.parametrize("cell", ['"10', '10"', '1"0', '"1"0', '"""'])
def test_stray_quote_drops_only_one_row(spark, tmp_path, cell):
    (tmp_path / "prices.csv").write_text(closes({6: cell}))
    rows_written = strategy.sma(
        spark, tmp_path / "prices.csv", tmp_path / "sma", window=1
    )
    assert list(rows_written.values()) == [999]


def test_rows_between_two_stray_quotes_are_preserved(spark, tmp_path):
    (tmp_path / "prices.csv").write_text(closes({6: '"10', 900: '10"'}))
    dates = values(read_table(spark, tmp_path / "prices.csv"), "date")
    assert dates == [str(day(line)) for line in range(2, 1002)]


def test_clean_csv_is_split_and_scanned_once(spark, tmp_path):
    (tmp_path / "prices.csv").write_text(closes({6: '"1,0"', 7: '"say ""10"""'}))
    with setting(spark, "spark.sql.files.maxPartitionBytes", 2000):
        assert (
            measure_rows_read(spark, lambda: read_table(spark, tmp_path).collect())
            < 1010
        )
        df = read_table(spark, tmp_path)
        assert df.selectExpr("spark_partition_id()").distinct().count() > 5
    assert set(values(df, "close")) == {"10", "1,0", 'say "10"'}


def test_check_quotes_reports_file_and_line_across_input_splits(
    spark, tmp_path, capsys
):
    source = tmp_path / "in"
    target = tmp_path / "faults"
    source.mkdir()
    (source / "a.csv").write_text(closes({6: '"10', 500: '"fine"', 900: '10"'}))
    (source / "b.csv.gz").write_bytes(gzip.compress(closes({3: '"1"0'}).encode()))
    with setting(spark, "spark.sql.files.maxPartitionBytes", 2000):
        cli.main(["check-quotes", str(source), str(target)])
    actual = values(spark.read.parquet(str(target)), "file", "line", "fault")
    assert [(file.rsplit("/")[-1], *rest) for file, *rest in actual] == [
        ("a.csv", 6, "unclosed_quote"),
        ("a.csv", 900, "stray_quote"),
        ("b.csv.gz", 3, "stray_quote"),
    ]
    assert capsys.readouterr().out == f"3\t{target}\n"


def test_multiline_option_allows_newlines_in_values(spark, tmp_path):
    source = tmp_path / "prices.csv"
    target = tmp_path / "cut"
    source.write_text(
        'date,ticker,note\n2015-01-01,A,"one\n\n""two"",\nthree"\n2015-01-02,B,x\n'
    )
    cli.main(["cut", str(source), str(target), "--multiline-csv"])
    actual = values(spark.read.parquet(str(target)), "line_id", "ticker", "note")
    assert actual == [(1, "A", 'one\n\n"two",\nthree'), (2, "B", "x")]


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        ({6: '"10'}, "unclosed quote in .*b.csv, line 6$"),
        ({6: '"10', 900: '"10'}, "unclosed quote in .*b.csv, line 6$"),
        ({6: '"1\n0"', 900: '10"'}, "stray quote in .*b.csv, line 901$"),
    ],
)
def test_malformed_multiline_record_raises_with_file_and_line(
    spark, tmp_path, damage, message
):
    source = tmp_path / "in"
    source.mkdir()
    (source / "a.csv").write_text(closes({9: '"1\n0"'}))
    (source / "b.csv").write_text(closes(damage))
    with pytest.raises(ValueError, match=message):
        strategy.sma(spark, MultilineCsv(source), tmp_path / "sma")
    assert not (tmp_path / "sma").exists()


def test_find_quote_errors_matches_whole_file_csv_grammar(spark, tmp_path):
    field_pattern = r'("([^"]|"")*"|[^",\n]*)'
    rng = random.Random(0)
    malformed = set()
    for file_index in range(150):
        buffer = io.StringIO()
        rows = [
            ["".join(rng.choices('a,"\n', k=3)) for _ in range(2)] for _ in range(3)
        ]
        csv.writer(buffer, lineterminator="\n").writerows(rows)
        body = buffer.getvalue()
        for offset in rng.sample(range(len(body)), file_index % 3):
            body = f'{body[:offset]}"{body[offset:]}'
        (tmp_path / f"{file_index}.csv").write_text(body)
        if not re.fullmatch(rf"{field_pattern}([,\n]{field_pattern})*", body):
            malformed.add(f"{file_index}.csv")
    actual = values(find_quote_errors(spark, MultilineCsv(tmp_path)), "file")
    assert {file.rsplit("/")[-1] for file in actual} == malformed and 50 < len(
        malformed
    ) < 100


@pytest.mark.parametrize("name", ['plain, "quoted"', "two\nlines"])
def test_export_writes_multiline_marker_only_for_embedded_newlines(
    spark, tmp_path, name
):
    target = tmp_path / "names.csv"
    write_table(Output(make_df(spark, "name string", [("old\nvalue",)]), target))
    write_table(Output(make_df(spark, "name string", [(name,)]), target), replace=True)
    assert (target / MULTILINE_MARKER).exists() == ("\n" in name) and (
        target / "_SUCCESS"
    ).exists()
    for source in (target, *target.glob("part-*")):
        assert values(read_table(spark, source), "name") == [name]
