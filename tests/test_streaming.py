"""Check that streaming results are independent of batch boundaries, arrival order and restarts."""

import itertools
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from barwright.queries import feed_sql, streams_sql
from barwright.queries.dataset import RUN_DATE, path, table
from barwright.rules import CUTOFF_DATE, INGEST_START, MomentumRules, RegimeRules
from barwright.sources.schemas import SCHEMAS
from barwright.sources.storage import Location
from barwright.sources.versioned import VersionedTable
from barwright.streaming.bars import CurrentBars, DeliveryLog
from barwright.streaming.feed import read_feed
from barwright.streaming.health import FeedHealth
from barwright.streaming.live import (
    JumpAlerts,
    LiveLeaderboard,
    LiveRegime,
    TickerState,
)
from barwright.streaming.session_days import extend_calendar, get_affected_months
from tests.building import make_arrow_table, day, make_delivery, make_df, values
from tests.comparing import assert_same, run_sql
from tests.measuring import measure_rows_read


@pytest.fixture(scope="module")
def landing(awkward, tmp_path_factory):
    """Split the edge-case feed into three files that are not ordered by fetch time."""
    landing_dir = tmp_path_factory.mktemp("landing")
    bars = pq.read_table(path(awkward, "provider_bars"))
    for part in range(3):
        pq.write_table(
            bars.take(list(range(part, len(bars), 3))), landing_dir / f"{part}.parquet"
        )
    return landing_dir


def run_with_crash_and_restart(make_job, feed, monkeypatch, commits):
    """Crash after `commits` table commits, before the batch is checkpointed, then restart."""
    original_rename = Location.rename
    commit_counter = itertools.count(1)

    def rename_then_fail(temp_manifest, manifest):
        original_rename(temp_manifest, manifest)
        if next(commit_counter) == commits:
            raise OSError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated"
    ):
        patch.setattr(Location, "rename", rename_then_fail)
        make_job().catch_up(feed)
    return make_job().catch_up(feed)


@pytest.mark.parametrize(
    ("kind", "start", "commits", "statement"),
    [
        pytest.param(CurrentBars, INGEST_START, 2, streams_sql.CURRENT_BARS, id="bars"),
        pytest.param(
            JumpAlerts, INGEST_START, 5, streams_sql.ACTIVE_ALERTS, id="alerts"
        ),
        pytest.param(
            TickerState, INGEST_START, 4, streams_sql.TICKER_STATE, id="state"
        ),
        pytest.param(
            LiveLeaderboard, CUTOFF_DATE, 10, streams_sql.LEADERBOARD, id="leaders"
        ),
        pytest.param(
            LiveRegime, CUTOFF_DATE, 5, streams_sql.LIVE_REGIME, id="before totals"
        ),
        pytest.param(
            LiveRegime, CUTOFF_DATE, 10, streams_sql.LIVE_REGIME, id="after totals"
        ),
    ],
)
def test_recovers_from_mid_batch_crash(
    spark, awkward, landing, tmp_path, monkeypatch, kind, start, commits, statement
):
    def make_job():
        return kind(spark, tmp_path, table(spark, awkward, "universe"), start, RUN_DATE)

    result = run_with_crash_and_restart(
        make_job, read_feed(spark, landing, 1), monkeypatch, commits
    )
    assert_same(result, run_sql(awkward, statement))


def test_batch_replay_is_idempotent_for_log_and_quarantine(
    spark, awkward, landing, tmp_path, monkeypatch
):
    def make_job():
        return DeliveryLog(
            spark, tmp_path, table(spark, awkward, "universe"), end=RUN_DATE
        )

    result = run_with_crash_and_restart(
        make_job, read_feed(spark, landing, 1), monkeypatch, commits=3
    )
    assert_same(result, run_sql(awkward, streams_sql.DELIVERY_LOG))
    rejected = (
        make_job()
        .quarantine.read()
        .select("bar_id", "raw_ticker", "raw_date", "reason")
    )
    assert_same(rejected, run_sql(awkward, feed_sql.REJECTED_BARS))


def test_health_counts_recover_after_crash(
    spark, awkward, landing, tmp_path, monkeypatch
):
    feed = read_feed(spark, landing, 1)
    result = run_with_crash_and_restart(
        lambda: FeedHealth(spark, tmp_path), feed, monkeypatch, commits=2
    )
    assert_same(result, run_sql(awkward, streams_sql.HOURLY_HEALTH))
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 4
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_alerts_are_raised_updated_and_retracted(spark, tmp_path):
    universe = make_df(spark, SCHEMAS["universe"], [("A", None), ("B", None)])
    landing_dir = tmp_path / "landed"
    landing_dir.mkdir()

    def run_batch(*rows):
        file = landing_dir / f"{rows[0][0]}.parquet"
        pq.write_table(make_arrow_table(SCHEMAS["provider_bars"], rows), file)
        alerts = JumpAlerts(spark, tmp_path / "job", universe).catch_up(
            read_feed(spark, landing_dir)
        )
        return values(alerts, "ticker", "previous_date", "daily_return")

    unchanged_alert = ("B", day(0), 1.0)
    assert run_batch(make_delivery(0, 0, "A", 0, "N/A")) == []
    initial_bars = [make_delivery(1, 1, "A", 0, 100), make_delivery(2, 1, "A", 2, 150)]
    assert run_batch(
        *initial_bars, make_delivery(3, 1, "B", 0, 1), make_delivery(4, 1, "B", 1, 2)
    ) == [
        ("A", day(0), 0.5),
        unchanged_alert,
    ]
    assert run_batch(make_delivery(5, 2, "a", 1, 110)) == [
        ("A", day(1), 0.363636),
        unchanged_alert,
    ]
    assert run_batch(
        make_delivery(6, 3, "A", 2, 111), make_delivery(7, 0, "A", 2, 999)
    ) == [unchanged_alert]


def make_batch_runner(spark, base_dir, job):
    """Return a function that writes deliveries, runs the job and returns its output table."""
    landing_dir = base_dir / "landed"
    landing_dir.mkdir()

    def run_batch(rows):
        file = landing_dir / f"{rows[0][0]}.parquet"
        pq.write_table(make_arrow_table(SCHEMAS["provider_bars"], rows), file)
        job.start(read_feed(spark, landing_dir)).awaitTermination()
        return job.output

    return run_batch


def count_parquet_rows(files) -> int:
    return sum(
        pq.read_metadata(str(file).removeprefix("file://")).num_rows for file in files
    )


@pytest.mark.parametrize(
    "kind",
    [DeliveryLog, CurrentBars, JumpAlerts, TickerState, LiveLeaderboard, LiveRegime],
)
def test_single_correction_reads_and_writes_small_fraction_of_state(
    spark, tmp_path, monkeypatch, kind
):
    tickers = [f"T{i}" for i in range(160)]
    num_days = 400
    universe = make_df(
        spark, SCHEMAS["universe"], [(ticker, None) for ticker in tickers]
    )
    job = kind(spark, tmp_path / "job", universe)
    job.buckets = 16
    run_batch = make_batch_runner(spark, tmp_path, job)
    keys = list(itertools.product(tickers, range(num_days)))
    run_batch(
        [
            make_delivery(bar_id, 24 * offset, ticker, offset, 100)
            for bar_id, (ticker, offset) in enumerate(keys)
        ]
    )

    read_dfs, original_read = [], VersionedTable.read

    def spy_read(*args, **kwargs):
        read_dfs.append(original_read(*args, **kwargs))
        return read_dfs[-1]

    monkeypatch.setattr(VersionedTable, "read", spy_read)
    files_before = set(tmp_path.glob("job/**/*.parquet"))
    run_batch([make_delivery(len(keys), 24 * num_days, "T7", num_days - 2, 150)])
    assert (
        count_parquet_rows({file for df in read_dfs for file in df.inputFiles()})
        < len(keys) / 8
    )
    assert (
        0
        < count_parquet_rows(set(tmp_path.glob("job/**/*.parquet")) - files_before)
        <= 2 * num_days + 1
    )


def test_ticker_state_updates_on_late_and_corrected_bars(spark, tmp_path):
    job = TickerState(
        spark, tmp_path / "job", make_df(spark, SCHEMAS["universe"], [("A", None)])
    )
    job.window, job.rules = 3, MomentumRules(liquidity_window=2)
    run_batch = make_batch_runner(spark, tmp_path, job)

    def ingest_and_read(*rows):
        return tuple(run_batch(rows).read().first())[1:]

    assert ingest_and_read(make_delivery(1, 0, "A", 0, 10)) == (
        day(0),
        10,
        None,
        None,
        None,
        False,
    )
    later_bars = make_delivery(2, 1, "A", 40, 20), make_delivery(3, 1, "A", 100, 30)
    assert ingest_and_read(*later_bars) == (day(100), 30, 20, 1, 25e6, True)
    assert ingest_and_read(make_delivery(4, 2, "A", 70, 4)) == (
        day(100),
        30,
        18,
        1,
        17e6,
        False,
    )
    assert ingest_and_read(make_delivery(5, 3, "A", 100, 3)) == (
        day(100),
        3,
        9,
        0,
        3.5e6,
        False,
    )


def test_leaderboard_falls_back_to_earlier_date_when_latest_becomes_ineligible(
    spark, tmp_path
):
    job = LiveLeaderboard(
        spark, tmp_path / "job", make_df(spark, SCHEMAS["universe"], [("A", None)])
    )
    job.rules = MomentumRules(20e6, 1, 1, 1, 1, 1)
    run_batch = make_batch_runner(spark, tmp_path, job)
    closes = {0: 50, 1: 50, 60: 1, 120: 1, 180: 50}
    leaderboard = run_batch(
        [
            make_delivery(offset, 0, "A", offset, close)
            for offset, close in closes.items()
        ]
    )
    assert values(leaderboard.read(), "date") == [day(180)]
    assert values(run_batch([make_delivery(999, 1, "A", 180, 1)]).read(), "date") == [
        day(1)
    ]


def test_upsert_deduplicates_keys_and_skips_unchanged_partitions(spark, tmp_path):
    job = CurrentBars(
        spark, tmp_path / "job", make_df(spark, SCHEMAS["universe"], [("A", None)])
    )
    run_batch = make_batch_runner(spark, tmp_path, job)

    def ingest_and_read(*rows):
        files = sorted(
            file.removeprefix("file://") for file in run_batch(rows).read().inputFiles()
        )
        bars = (
            bar for file in files for bar in pq.ParquetFile(file).read().to_pylist()
        )
        return set(files), sorted((bar["date"], bar["close"]) for bar in bars)

    january_bars = make_delivery(1, 0, "A", 0, 10), make_delivery(2, 9, "A", 0, 11)
    files_before, _ = ingest_and_read(*january_bars, make_delivery(3, 0, "A", 40, 20))
    files_after, bars = ingest_and_read(
        make_delivery(4, 5, "A", 0, 99), *january_bars, make_delivery(5, 1, "A", 40, 21)
    )
    assert bars == [(day(0), 11), (day(40), 21)]
    assert ["2015-01" in file for file in files_before & files_after] == [True]


@pytest.mark.parametrize(
    ("kind", "rules"),
    [
        (JumpAlerts, JumpAlerts.rules),
        (TickerState, MomentumRules()),
        (LiveLeaderboard, MomentumRules(0, 20, 20, 20, 20, 20)),
        (LiveRegime, RegimeRules(sma_window=20)),
    ],
)
def test_daily_batch_read_cost_does_not_scale_with_history(
    spark, tmp_path, kind, rules
):
    tickers = [f"T{i}" for i in range(100)]
    bar_ids = itertools.count()
    job = kind(spark, tmp_path / "job", make_df(spark, "ticker string", zip(tickers)))
    job.rules, job.window = rules, 20
    run_batch = make_batch_runner(spark, tmp_path, job)

    def measure_batch_reads(days):
        keys = itertools.product(days, tickers)
        bars = [
            make_delivery(
                next(bar_ids), 24 * offset, ticker, offset, 100 + offset % 2 * 50
            )
            for offset, ticker in keys
        ]
        return measure_rows_read(spark, lambda: run_batch(bars))

    measure_batch_reads(range(280, 380))
    baseline_reads = measure_batch_reads([380])
    measure_batch_reads(range(-20, 280))
    # Allow for one more day in the current month and one more regime totals row per added date.
    assert measure_batch_reads([381]) <= baseline_reads + 4 * len(tickers) + 3 * 301 * (
        kind is LiveRegime
    )


def test_affected_months_match_session_window_around_changes(spark):
    rng = random.Random(0)
    bars = []
    changes = []
    expected = set()
    for ticker in map(str, range(60)):
        days = sorted(map(day, rng.sample(range(400), rng.choice([1, 8, 40, 300]))))
        first, last = sorted(rng.choices(range(len(days)), k=2))
        bars += [(ticker, bar_date) for bar_date in days]
        changes.append((ticker, days[first], days[last]))
        expected |= {
            (ticker, bar_date.replace(day=1))
            for bar_date in days[max(first - 3, 0) : last + 4]
        }
    bars = make_df(spark, "ticker string, date date", bars)
    calendar = extend_calendar(
        extend_calendar(None, bars.where("day(date) < 20")), bars.where("day(date) > 9")
    )
    changes = make_df(
        spark, "ticker string, changed_from date, changed_to date", changes
    )
    assert values(
        get_affected_months(calendar, changes, 3), "ticker", "date"
    ) == sorted(expected)
