import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from barwright import cli
from barwright.jobs import audits, incremental, loading, strategy
from barwright.jobs.full_run import full_run
from barwright.operators.jumps import adjustment_audit, suspicious_moves, ticker_quality
from barwright.operators.momentum import compute_momentum_ranking
from barwright.operators.quality import quality_report
from barwright.operators.trend import moving_average
from barwright.queries.dataset import RUN_DATE, load_trimmed_prices, path
from barwright.rules import MomentumRules
from barwright.sources.exchange import export_prices, import_prices
from barwright.sources.schemas import SCHEMAS
from barwright.sources.tables import read_table_with_line_ids
from barwright.sources.versioned import VersionedTable
from tests.building import (
    day,
    make_delivery,
    make_df,
    prices,
    setting,
    shared_folder,
    override_skew_threshold,
    values,
)
from tests.comparing import assert_same
from tests.measuring import measure_rows_read


def read_csv_rows(folder: Path) -> list[dict]:
    part_files = sorted(folder.glob("part-*"))
    return [
        row
        for file in part_files
        for row in csv.DictReader(file.read_text().splitlines())
    ]


def get_part_file_mtimes(folder: Path) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in folder.rglob("part-*")}


def test_errors_report_missing_input_and_all_missing_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        strategy.sma(spark, tmp_path / "nowhere", tmp_path / "sma")
    (tmp_path / "prices.csv").write_text("ticker,open\nA,1\n")
    with pytest.raises(ValueError, match="lacks required columns: date, close"):
        strategy.sma(spark, tmp_path / "prices.csv", tmp_path / "sma")


def test_existing_targets_are_rejected_before_reading_source(spark, tmp_path):
    for name in ("sma", "ticker_quality"):
        (tmp_path / "out" / name).mkdir(parents=True)
    with pytest.raises(FileExistsError, match="ticker_quality, .*sma"):
        audits.snapshot(spark, tmp_path / "nowhere", tmp_path / "out")
    assert len(list((tmp_path / "out").iterdir())) == 2


def test_overwrite_protects_source_and_unrelated_files(spark, tmp_path):
    source = tmp_path / "data" / "prices"
    prices(spark, A=[1.0]).write.parquet(str(source))
    for path_or_df in (source, spark.read.parquet(str(source))):
        with pytest.raises(ValueError, match="overlaps"):
            strategy.sma(spark, path_or_df, source)
    with pytest.raises(FileExistsError, match="not earlier output"):
        strategy.sma(spark, prices(spark, A=[1.0]), tmp_path / "data")
    assert spark.read.parquet(str(source)).count() == 1


def test_cli_reads_csv_and_overwrites_output(spark, tmp_path, capsys):
    source = tmp_path / "prices.csv"
    target = tmp_path / "sma.csv"
    lines = ["4,b,2015-01-02", "1,b,2015-01-01", "junk,b,2015-01-01", "2,b,2015-01-02"]
    source.write_text("\n".join(["close,ticker,date", *lines, "9,a,2015-01-02"]))
    cli.main(["sma", str(source), str(target), "--window", "1"])
    assert [row["close"] for row in read_csv_rows(target)] == [
        "1.0",
        "9.0",
        "4.0",
        "2.0",
    ]
    cli.main(["sma", str(source), str(target), "--window", "2"])
    assert [row["sma200"] for row in read_csv_rows(target)] == ["2.5", "3.0"]
    assert capsys.readouterr().out == f"4\t{target}\n2\t{target}\n"
    with pytest.raises(SystemExit, match="1"):
        cli.main(["sma", str(source), str(target), "--window", "0"])


def test_line_ids_follow_file_order_across_input_splits(spark, tmp_path):
    for filename, numbers in (("b.csv", range(301, 1001)), ("a.csv", range(1, 301))):
        (tmp_path / filename).write_text("\n".join(["place", *map(str, numbers)]))
    with setting(spark, "spark.sql.files.maxPartitionBytes", 500):
        actual = values(
            read_table_with_line_ids(spark, tmp_path, ["place"]), "line_id", "place"
        )
    assert actual == [(line_id, str(line_id)) for line_id in range(1, 1001)]


def test_empty_ingest_fails_and_preserves_existing_table(spark, tmp_path):
    universe_df = make_df(spark, SCHEMAS["universe"], [("A", None), ("SILENT", None)])
    feed_df = make_df(spark, SCHEMAS["provider_bars"], [make_delivery(1, 0, "a", 0, 5)])
    target = tmp_path / "prices"
    row_counts = loading.ingest(
        spark, feed_df, universe_df, target, keep_adjusted_close=True
    )
    assert row_counts == {str(target): 1}
    with pytest.raises(ValueError, match="no configured ticker"):
        loading.ingest(spark, feed_df, universe_df, target, start=day(1))
    assert pq.read_table(target)["adjusted_close"].to_pylist() == [5.0]


def test_ranking_review_writes_nothing_on_duplicate_ranks(spark, tmp_path):
    ranking_df = make_df(
        spark, SCHEMAS["rank_archive"], [("2012-01-01", ticker, "1") for ticker in "AB"]
    )
    with pytest.raises(SparkRuntimeException, match="more than once"):
        strategy.ranking_review(
            spark, ranking_df, tmp_path / "review", tmp_path / "stability"
        )
    assert not list(tmp_path.iterdir())


def test_cut_preserves_extra_columns_and_reports_empty_output(spark, tmp_path):
    prices_df = prices(spark, a=[1.0, 2.0]).withColumn("note", lit("kept"))
    audits.cut(spark, prices_df, tmp_path / "one", start=day(1))
    trimmed_df = spark.read.parquet(str(tmp_path / "one"))
    assert values(trimmed_df, "ticker", "date", "note") == [("a", day(1), "kept")]
    assert list(
        audits.cut(spark, trimmed_df, tmp_path / "none", start=day(2)).values()
    ) == [0]


def test_csv_prices_are_cast_but_otherwise_published_unchanged(spark, tmp_path):
    source = tmp_path / "stored.csv"
    header = "ticker,date,open,high,low,close,volume,traded_value"
    source.write_text(
        f"{header}\na ,2015-01-02,1,1,1,N/A,10,10\nb,2015-01-01,1,1,1,1.23456,5,9\n"
    )
    expected = [(1, day(1), "a ", None, 10), (2, day(0), "b", 1.23456, 5)]
    columns = ("line_id", "date", "ticker", "close", "volume")

    audits.snapshot(spark, source, tmp_path / "snapshot")
    assert (
        values(spark.read.parquet(str(tmp_path / "snapshot" / "prices")), *columns)
        == expected
    )
    for _ in range(2):
        export_prices(spark, source, tmp_path / "export.csv")
    imported_df = import_prices(spark, tmp_path / "export.csv")
    assert values(imported_df, *columns, by=["position"]) == expected[::-1]


def test_ingest_skips_invalid_landed_files(spark, tmp_path):
    landing_dir = tmp_path / "landed"
    universe_path = tmp_path / "universe.csv"
    landing_dir.mkdir()
    universe_path.write_text("ticker\nA.ZQ\nB.ZQ\nC.ZQ\n")
    (landing_dir / "a.zq.csv").write_text(
        "Date,Open,High,Low,Close,Volume\n2015-01-01,1,2,1,1.5,10\n"
    )
    (landing_dir / "B.ZQ.csv").write_text("")
    # Simulate an error response saved in place of CSV data.
    (landing_dir / "C.ZQ.csv").write_text("Too many requests\nTry again later\n")
    loading.ingest_files(
        spark, universe_path, tmp_path / "prices", landed_folder=landing_dir
    )
    loaded_df = spark.read.parquet(str(tmp_path / "prices"))
    assert values(loaded_df, "ticker", "adjusted_close", "traded_value") == [
        ("A.ZQ", None, 15)
    ]


def test_resumed_run_rebuilds_only_incomplete_tables(spark, awkward, tmp_path):
    def run_pipeline(only=None):
        inputs = path(awkward, "provider_bars"), path(awkward, "universe")
        return full_run(spark, *inputs, tmp_path, only=only, end=RUN_DATE)

    run_pipeline("ingest")
    with pytest.raises(
        FileNotFoundError, match="needs finished tables: quality_report"
    ):
        run_pipeline("momentum")
    row_counts = run_pipeline()
    assert len(row_counts) == 15
    baseline_tables = {target: pq.read_table(target) for target in row_counts}
    assert row_counts == {
        target: table.num_rows for target, table in baseline_tables.items()
    }
    ranking = baseline_tables[str(tmp_path / "ranking")]
    assert ranking == ranking.sort_by([("date", "ascending"), ("rank", "ascending")])

    incomplete_dirs = {tmp_path / "ranking", tmp_path / "breadth"}
    for table in incomplete_dirs:
        (table / "_SUCCESS").unlink()
        next(table.glob("part-*")).write_bytes(b"cut short")
    completed_mtimes = {
        f: mtime
        for f, mtime in get_part_file_mtimes(tmp_path).items()
        if f.parent not in incomplete_dirs
    }
    assert run_pipeline() == row_counts
    assert completed_mtimes.items() <= get_part_file_mtimes(tmp_path).items()
    for target, table in baseline_tables.items():
        assert_same(pq.read_table(target), table)


def test_interrupted_upsert_leaves_table_unchanged_until_retried(
    spark, tmp_path, monkeypatch
):
    def raise_interrupt(*args):
        raise KeyboardInterrupt

    incremental.initialize_price_table(
        incremental.get_monthly_partitioned_table(spark, tmp_path),
        prices(spark, A=[1.0] * 33),
    )
    january_files = {
        file for file in get_part_file_mtimes(tmp_path) if "2015-01" in str(file)
    }
    incoming_df = prices(spark, A=[2.0] * 34).where(col("date") >= day(32))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr("barwright.sources.storage.Location.rename", raise_interrupt)
        incremental.upsert_prices(
            incremental.get_monthly_partitioned_table(spark, tmp_path), incoming_df
        )

    table = incremental.get_monthly_partitioned_table(spark, tmp_path)
    assert values(table.read(), "close") == [1.0] * 33
    assert len(table.unused_folders()) == 1
    incremental.upsert_prices(table, incoming_df)
    february_df = table.read(["2015-02"])
    assert values(february_df, "action", by=["date"]) == [
        "kept",
        "replaced",
        "inserted",
    ]
    incremental.upsert_prices(table, incoming_df)
    assert values(table.read(), "close") == [1.0] * 32 + [2.0] * 2
    assert {
        file for file in get_part_file_mtimes(tmp_path) if "2015-01" in str(file)
    } == january_files


def test_versioned_table_expires_only_folders_written_by_same_instance(spark, tmp_path):
    prices_df = prices(spark, A=[1.0])
    VersionedTable(spark, tmp_path).replace(prices_df)
    previous_run_files = set(get_part_file_mtimes(tmp_path))
    table = VersionedTable(spark, tmp_path)
    for _ in range(4):
        previous_df = table.read()
        table.replace(prices_df)
    assert previous_run_files <= set(get_part_file_mtimes(tmp_path))
    assert len(table.unused_folders()) == 2 and previous_df.count() == 1


def test_concurrent_writer_cannot_overwrite_committed_version(spark, tmp_path):
    first_writer = VersionedTable(spark, tmp_path)
    second_writer = VersionedTable(spark, tmp_path)
    first_writer.replace(prices(spark, A=[1.0]))
    with pytest.raises(FileExistsError):
        second_writer.replace(prices(spark, A=[2.0]))
    assert values(VersionedTable(spark, tmp_path).read(), "close") == [1.0]


def test_moving_average_refresh_matches_full_rebuild_and_is_idempotent(spark, tmp_path):
    old_df = prices(spark, A=[1.0] * 40, B=[3.0] * 40).drop("line_id")
    new_df = prices(spark, A=[1.0] * 30 + [4.0] + [1.0] * 10, B=[3.0] * 40).drop(
        "line_id"
    )
    table = incremental.get_monthly_partitioned_table(spark, tmp_path)
    table.replace(moving_average(old_df, 3))
    affected_df = new_df.where("ticker = 'A'")
    changes_df = incremental.refresh_moving_average(table, new_df, affected_df, 3)
    assert values(changes_df, "change") == ["inserted", "updated", "updated", "updated"]
    assert incremental.refresh_moving_average(table, new_df, affected_df, 3).isEmpty()
    assert_same(table.read(), moving_average(new_df, 3))


def test_append_ranking_preserves_published_dates_and_is_idempotent(spark, tmp_path):
    rules = MomentumRules(0, 1, 1, 1, 1, 1)
    table = incremental.get_monthly_partitioned_table(spark, tmp_path)
    table.replace(
        compute_momentum_ranking(prices(spark, A=[1.0, 2.0]), rules).drop("line_id")
    )
    for _ in range(2):
        incremental.append_ranking(table, prices(spark, A=[1.0, 9.0, 3.0]), rules)
    assert values(table.read(), "date", "close") == [(day(1), 2.0), (day(2), 3.0)]


def test_full_run_without_bars_after_cutoff_publishes_empty_tables(spark, tmp_path):
    universe_df = make_df(spark, SCHEMAS["universe"], [("A", None)])
    feed_df = make_df(
        spark, SCHEMAS["provider_bars"], [make_delivery(1, 0, "A", -1000, 5)]
    )
    row_counts = full_run(spark, feed_df, universe_df, tmp_path)
    nonzero_counts = {
        Path(target).name: count for target, count in row_counts.items() if count
    }
    assert len(row_counts) == 15 and nonzero_counts == {
        "quality_report": 18,
        "regime_diagnostics": 1,
    }


def test_csv_export_with_quoted_newlines_round_trips_through_jobs(spark, tmp_path):
    prices_df = prices(spark, **{'Q"U,O\nTE': [1.0, 2.0]})
    export_prices(spark, prices_df, tmp_path / "export.csv")
    audits.cut(spark, tmp_path / "export.csv", tmp_path / "cut")
    assert_same(spark.read.parquet(str(tmp_path / "cut")), prices_df)


def test_sma_with_custom_date_format_matches_iso_dates(spark, tmp_path):
    csv_text = "date,ticker,close\n2015-01-02,A,4\n2015-01-01,A,1\n2015-01-02,A,2\n2015-02-30,A,9\n"
    (tmp_path / "iso.csv").write_text(csv_text)
    (tmp_path / "other.csv").write_text(csv_text.replace("-", "/"))
    strategy.sma(spark, tmp_path / "iso.csv", tmp_path / "a", window=2)
    strategy.sma(
        spark,
        tmp_path / "other.csv",
        tmp_path / "b",
        window=2,
        date_format="yyyy/MM/dd",
    )
    assert pq.read_table(tmp_path / "b")["sma200"].to_pylist() == [2.5, 3]
    assert_same(pq.read_table(tmp_path / "a"), pq.read_table(tmp_path / "b"))


def test_ingested_prices_are_sorted_and_give_same_sma_from_path_or_dataframe(
    spark, awkward, tmp_path
):
    source = str(tmp_path / "prices")
    loading.ingest(
        spark, path(awkward, "provider_bars"), path(awkward, "universe"), source
    )
    stored = pq.read_table(source)
    assert stored == stored.sort_by(
        [(key, "ascending") for key in ("date", "ticker", "bar_id")]
    )
    strategy.sma(spark, source, tmp_path / "a")
    strategy.sma(spark, spark.read.parquet(source).repartition(3), tmp_path / "b")
    assert_same(pq.read_table(tmp_path / "a"), pq.read_table(tmp_path / "b"))


def test_subsequent_upsert_marks_all_unaffected_keys_as_kept(spark, tmp_path):
    table = incremental.get_monthly_partitioned_table(spark, tmp_path)
    incoming_df = prices(spark, B=[2.0] * 33)
    incremental.initialize_price_table(table, prices(spark, A=[1.0]))
    incremental.upsert_prices(
        table, incoming_df.where(col("date").between(day(30), day(31)))
    )
    incremental.upsert_prices(table, incoming_df.where(col("date") == day(32)))
    assert values(table.read(), "action", by=["date"]) == [
        "kept",
        "kept",
        "kept",
        "inserted",
    ]


@pytest.mark.parametrize("max_rows", [10**6, 300])
def test_snapshot_matches_individual_operators_and_cleans_up_scratch(
    spark, awkward, tmp_path, max_rows
):
    scratch_dir = tmp_path / "scratch"
    with override_skew_threshold(spark, max_rows), shared_folder(spark, scratch_dir):
        audits.snapshot(spark, path(awkward, "prices"), tmp_path / "out")
    assert scratch_dir.exists() and not list(scratch_dir.iterdir())
    audit_operators = (
        adjustment_audit,
        suspicious_moves,
        ticker_quality,
        quality_report,
    )
    for name, operator in [
        ("sma", moving_average),
        *((operator.__name__, operator) for operator in audit_operators),
    ]:
        assert_same(
            pq.read_table(tmp_path / "out" / name),
            operator(load_trimmed_prices(spark, awkward)),
        )


def is_sorted(folder: Path, *sort_keys: str) -> bool:
    table = pq.read_table(folder, columns=list(sort_keys))
    return table == table.sort_by([(key, "ascending") for key in sort_keys])


def test_snapshot_reads_at_most_five_times_source_row_count(spark, dataset, tmp_path):
    source = path(dataset, "prices")
    # An explicit threshold forces skew detection to run, however small the input is.
    with (
        override_skew_threshold(spark, 10**6),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        rows_read = measure_rows_read(
            spark, lambda: audits.snapshot(spark, source, tmp_path, start=day(-9999))
        )
    assert rows_read <= 5 * pq.read_metadata(source).num_rows
    assert len(list((tmp_path / "sma").glob("part-*"))) > 4
    assert is_sorted(tmp_path / "sma", "date", "ticker", "line_id")


def test_full_run_writes_sorted_tables_without_sampling(
    spark, dataset, tmp_path, monkeypatch
):
    monkeypatch.setattr("barwright.plans.ordering.MIN_PART_ROWS", 100)
    feed_path = path(dataset, "provider_bars")
    universe_path = path(dataset, "universe")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        rows_read = measure_rows_read(
            spark,
            lambda: full_run(spark, feed_path, universe_path, tmp_path, end=RUN_DATE),
        )
    assert rows_read <= 7.5 * pq.read_metadata(feed_path).num_rows
    session_keys = ("date", "ticker", "line_id")
    for name, sort_keys in {
        "sma": session_keys,
        "liquidity": session_keys,
        "ranking": ("date", "rank"),
    }.items():
        assert len(list((tmp_path / name).glob("part-*"))) > 3
        assert is_sorted(tmp_path / name, *sort_keys)


def test_input_column_does_not_collide_with_range_partition_column(spark, tmp_path):
    audits.snapshot(
        spark, prices(spark, A=[1.0] * 201).withColumn("_part", lit("x")), tmp_path
    )
    assert set(pq.read_table(tmp_path / "prices")["_part"].to_pylist()) == {"x"}
    assert pq.read_table(tmp_path / "sma")["date"].to_pylist() == [day(199), day(200)]


def test_latest_batch_takes_precedence_regardless_of_landing_path(spark, tmp_path):
    universe_df = make_df(spark, SCHEMAS["universe"], [("A", None)])
    for i, landing_dir in enumerate(["here", "far away/+1", "z"]):
        for batch, close in {"2015 b": 20, "2015 a": 10, "2014": 5}.items():
            file = tmp_path / landing_dir / batch / "A.csv"
            file.parent.mkdir(parents=True)
            file.write_text(
                f"Date,Open,High,Low,Close,Volume\n2015-01-01,1,1,1,{close},1\n"
            )
        target = tmp_path / f"history-{i}"
        loading.build_history(
            spark, universe_df, target, landed_folder=tmp_path / landing_dir
        )
        assert pq.read_table(target)["close"].to_pylist() == [20]
