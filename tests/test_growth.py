"""Scalability tests that bound shuffles per row and task sizes as tables grow."""

import itertools
import random
import string

import pyarrow.parquet as pq
import pytest

from barwright.functions.parsing import normalize_ticker
from barwright.jobs import audits, incremental
from barwright.jobs.full_run import full_run
from barwright.operators.ingest import clean_bars
from barwright.operators.momentum import Contest, compute_momentum_ranking
from barwright.operators.profile import Profile
from barwright.operators.quality import build_feed_quality_report
from barwright.operators.revisions import compute_delivery_latency
from barwright.operators.signals import compute_forward_correlation
from barwright.operators.trend import moving_average
from barwright.plans.sizing import GroupSizeObserver
from barwright.rules import MomentumRules
from barwright.sources.schemas import SCHEMAS
from barwright.streaming.bars import CurrentBars
from barwright.streaming.live import (
    JumpAlerts,
    LiveLeaderboard,
    LiveRegime,
    TickerState,
)
from tests.building import (
    day,
    make_delivery,
    make_df,
    timestamp_at_hour,
    prices,
    setting,
    override_skew_threshold,
    values,
)
from tests.measuring import (
    measure_shuffle_bytes,
    measure_shuffle_rows,
    collect_task_metrics,
)

TICKERS = [f"T{n}" for n in range(60)]
DAYS = 100
SHORT_WINDOW_RULES = MomentumRules(0, 2, 2, 2, 2, 2)


def make_bars(spark, day_offsets, first_id=0, close=100):
    keys = enumerate(itertools.product(TICKERS, day_offsets), first_id)
    rows = [
        make_delivery(bar_id, 24 * offset, ticker, offset, close)
        for bar_id, (ticker, offset) in keys
    ]
    return make_df(spark, SCHEMAS["provider_bars"], rows)


def make_universe(spark):
    return make_df(spark, "ticker string", zip(TICKERS))


def measure_shuffle_rows_per_correction(spark, output_dir, job_class) -> float:
    """Return the number of rows shuffled per bar when a batch corrects every stored bar."""
    job = job_class(spark, output_dir, make_universe(spark))
    job.process(make_bars(spark, range(DAYS)), 0)
    corrections = make_bars(spark, range(DAYS), first_id=10**6, close=101)
    # Simulate a large feed: this threshold broadcasts the universe but not the bars.
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", 4000):
        return measure_shuffle_rows(spark, lambda: job.process(corrections, 1)) / (
            len(TICKERS) * DAYS
        )


def test_upsert_shuffles_existing_and_incoming_bars_once(spark, tmp_path):
    assert measure_shuffle_rows_per_correction(spark, tmp_path, CurrentBars) < 2.1


def test_refetched_bars_are_deduplicated_before_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("barwright.streaming.bars.PART_ROWS", 100)
    job = CurrentBars(spark, tmp_path, make_universe(spark))
    rows = [make_delivery(n, n, "T0", 0, n) for n in range(1, 2001)] + [
        make_delivery(0, 5, "T1", 40, 7)
    ]
    batch = make_df(spark, SCHEMAS["provider_bars"], rows)
    assert measure_shuffle_rows(spark, lambda: job.process(batch, 0)) < 200
    actual = values(job.output.read(), "date", "close", "bar_id")
    assert actual == [(day(0), 2000, 2000), (day(40), 7, 0)]
    first_fetch_times = values(job.output.read(), "first_fetched_at")
    assert [ts.timestamp() for ts in first_fetch_times] == [
        timestamp_at_hour(1).timestamp(),
        timestamp_at_hour(5).timestamp(),
    ]


def test_live_leaderboard_adds_one_shuffle_per_current_bar(spark, tmp_path):
    assert measure_shuffle_rows_per_correction(spark, tmp_path, LiveLeaderboard) < 3.4


def test_ticker_state_adds_one_shuffle_per_current_bar(spark, tmp_path):
    assert measure_shuffle_rows_per_correction(spark, tmp_path, TickerState) < 3.4


def test_full_run_deduplicates_and_sorts_bars_in_one_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("barwright.plans.ordering.MIN_PART_ROWS", 100)
    feed = make_bars(spark, range(DAYS)).union(
        make_bars(spark, [7], first_id=10**6, close=101)
    )
    with override_skew_threshold(spark, 10**6):
        shuffled_rows = measure_shuffle_rows(
            spark,
            lambda: full_run(
                spark, feed, make_universe(spark), tmp_path, only="ingest"
            ),
        )
    assert shuffled_rows < 1.5 * len(TICKERS) * DAYS
    rows = pq.read_table(tmp_path / "prices").to_pylist()
    assert [(row["date"], row["ticker"], row["traded_value"]) for row in rows] == [
        (day(offset), ticker, 101e6 if offset == 7 else 100e6)
        for offset, ticker in itertools.product(range(DAYS), sorted(TICKERS))
    ]


def test_live_regime_does_not_merge_bars_twice(spark, tmp_path):
    assert measure_shuffle_rows_per_correction(spark, tmp_path, LiveRegime) < 4.9


@pytest.fixture
def largest_task(spark, monkeypatch):
    """Target 250 rows per task and return a function measuring max shuffle rows read per task."""
    monkeypatch.setattr("barwright.plans.sizing.ROWS_PER_TASK", 250)

    def measure(action) -> int:
        with override_skew_threshold(spark, 1000):
            tasks = collect_task_metrics(spark, action)
        return max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)

    return measure


def test_feed_audit_sizes_tasks_by_row_count(spark, largest_task):
    bars = make_bars(spark, range(DAYS))
    assert (
        largest_task(lambda: build_feed_quality_report(bars).collect())
        < len(TICKERS) * DAYS / 2
    )


def test_profile_handles_skewed_and_null_tickers(spark, largest_task):
    keys = (
        [(None, 0)] * 400
        + [("A", 0), ("A", 1)] * 200
        + [("B", n // 2) for n in range(50)]
    )
    rows = [
        (line_id, day(offset), ticker, 1, 2, 1, 3, None, 1)
        for line_id, (ticker, offset) in enumerate(keys)
    ]
    prices_df = make_df(spark, SCHEMAS["prices"], rows)
    columns = ("ticker", "row_count", "date_count", "repeated_rows", "missing_volume")
    with override_skew_threshold(spark, 100):
        actual = values(Profile.of(prices_df).tickers, *columns)
    assert actual == [
        (None, 400, 1, 400, 400),
        ("A", 400, 2, 400, 400),
        ("B", 50, 25, 50, 50),
    ]


def test_latency_report_sizes_tasks_by_row_count(spark, largest_task):
    deliveries = clean_bars(make_bars(spark, range(DAYS)), make_universe(spark))
    assert (
        largest_task(lambda: compute_delivery_latency(deliveries).collect())
        < len(TICKERS) * DAYS / 4
    )


def test_jump_alerts_add_one_shuffle_per_current_bar(spark, tmp_path):
    assert measure_shuffle_rows_per_correction(spark, tmp_path, JumpAlerts) < 3.4


def make_price_history(spark, num_days):
    closes = {
        ticker: [50 + n + offset * n % 7 for offset in range(num_days)]
        for n, ticker in enumerate(TICKERS)
    }
    return prices(spark, **closes)


def test_refresh_skips_join_for_rows_newer_than_stored_data(spark, tmp_path):
    history = make_price_history(spark, DAYS).drop("line_id")
    sma_table = incremental.get_monthly_partitioned_table(spark, tmp_path)
    sma_table.replace(moving_average(history.where(history.date < day(5)), 3))
    changed_df = history.where(history.date >= day(5))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        shuffled_rows = measure_shuffle_rows(
            spark,
            lambda: incremental.refresh_moving_average(
                sma_table, history, changed_df, 3
            ),
        )
    assert shuffled_rows < 3.6 * len(TICKERS) * DAYS
    assert sorted(sma_table.read().collect()) == sorted(
        moving_average(history, 3).collect()
    )


def test_daily_top_n_sizes_tasks_by_row_count(spark, largest_task):
    def collect_top_n():
        return (
            Contest.daily(
                make_price_history(spark, DAYS), SHORT_WINDOW_RULES, "base_date"
            )
            .ranked(10)
            .collect()
        )

    assert largest_task(collect_top_n) < len(TICKERS) * DAYS / 4


def test_append_ranking_writes_without_extra_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("barwright.plans.ordering.MIN_PART_ROWS", 100)
    history = make_price_history(spark, DAYS).drop("line_id")
    table = incremental.get_monthly_partitioned_table(spark, tmp_path)
    shuffled_rows = measure_shuffle_rows(
        spark, lambda: incremental.append_ranking(table, history, SHORT_WINDOW_RULES)
    )
    assert shuffled_rows < 2.5 * len(TICKERS) * DAYS
    expected = compute_momentum_ranking(history, SHORT_WINDOW_RULES)
    assert sorted(table.read().collect()) == sorted(expected.collect())


def test_quality_audit_sizes_tasks_by_row_count(spark, tmp_path, largest_task):
    history = make_price_history(spark, DAYS)
    targets = (tmp_path / "report", tmp_path / "moves")
    max_task_rows = largest_task(lambda: audits.quality_audit(spark, history, *targets))
    assert max_task_rows < len(TICKERS) * DAYS / 2


def test_ticker_profile_sizes_tasks_by_row_count(spark, largest_task):
    history = make_price_history(spark, DAYS)
    assert (
        largest_task(lambda: Profile.of(history).tickers.collect())
        < len(TICKERS) * DAYS / 2
    )


def test_forward_correlation_sizes_tasks_by_row_count(spark, largest_task):
    history = make_price_history(spark, DAYS)
    max_task_rows = largest_task(
        lambda: compute_forward_correlation(history, SHORT_WINDOW_RULES, 2).collect()
    )
    assert max_task_rows < len(TICKERS) * DAYS / 4


def test_live_regime_does_not_shuffle_raw_strings_with_large_universe(spark, tmp_path):
    rng, num_digits = random.Random(0), 2000
    # Synthetic prices with long random fractional parts, so they compress poorly.
    rows = [
        make_delivery(
            n,
            0,
            ticker,
            offset,
            "7.00000" + "".join(rng.choices(string.digits, k=num_digits)),
        )
        for n, (ticker, offset) in enumerate(itertools.product(TICKERS, range(20)))
    ]
    batch = make_df(spark, SCHEMAS["provider_bars"], rows)
    job = LiveRegime(spark, tmp_path, make_universe(spark))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        assert (
            measure_shuffle_bytes(spark, lambda: job.process(batch, 0))
            < len(rows) * num_digits / 5
        )
    assert values(job.output.read(), "tasi_proxy_close") == [100] * 20


def test_clean_bars_output_is_independent_of_universe_size(spark):
    universe = make_df(spark, "ticker string", zip(["A", "a", "A", "b", None]))
    rows = [make_delivery(0, 0, "a", 0, 1.23456)] * 30 + [
        make_delivery(1, 0, "B", 0, "N/A")
    ]
    rows += [
        make_delivery(n, 0, ticker, 1, 2)
        for n, ticker in enumerate(["B", " B", "C", None], 2)
    ]
    bars = make_df(spark, SCHEMAS["provider_bars"], rows)
    expected = clean_bars(bars, universe, keep_adjusted_close=True)
    with override_skew_threshold(spark, 10):
        actual = clean_bars(bars, universe, keep_adjusted_close=True)
    assert actual.dtypes == expected.dtypes
    assert sorted(actual.collect()) == sorted(expected.collect())
    assert values(actual, "bar_id") == [0] * 30 + [2]


@pytest.mark.parametrize("broadcast_bytes", [10**7, 1000])
def test_jump_alerts_size_sort_tasks_by_row_count(
    spark, tmp_path, monkeypatch, largest_task, broadcast_bytes
):
    monkeypatch.setattr("barwright.streaming.bars.PART_ROWS", 1000)
    upstream_job = CurrentBars(spark, tmp_path / "stored", make_universe(spark))
    doubled_close_df = make_bars(spark, range(40, DAYS), first_id=10**6, close=200)
    upstream_job.process(make_bars(spark, range(40)).union(doubled_close_df), 0)
    job = JumpAlerts(spark, tmp_path / "alerts", make_universe(spark))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_bytes):
        max_task_rows = largest_task(
            lambda: job.follow(upstream_job.bars, upstream_job.bars.read(), 0)
        )
    assert max_task_rows < len(TICKERS) * DAYS / 4
    actual = values(job.output.read(), "ticker", "date", "daily_return")
    assert actual == [(ticker, day(40), 1) for ticker in sorted(TICKERS)]


def test_joins_many_changed_tickers_to_bars_in_one_shuffle(
    spark, tmp_path, monkeypatch
):
    job = JumpAlerts(spark, tmp_path, make_universe(spark))
    job.bars.replace(clean_bars(make_bars(spark, range(DAYS)), make_universe(spark)))
    changed_months = make_df(
        spark, "ticker string, date date", itertools.product(TICKERS, [day(0), day(90)])
    )
    monkeypatch.setattr("barwright.plans.sizing.ROWS_PER_TASK", 1000)
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.shuffle.partitions", 200),
    ):
        shuffled_rows = measure_shuffle_rows(
            spark, lambda: job.bars_in(job.bars, changed_months).collect()
        )
    assert shuffled_rows < 1.2 * len(TICKERS) * DAYS


def test_task_sizing_adds_no_shuffle_to_live_regime(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("barwright.plans.sizing.ROWS_PER_TASK", 1000)
    monkeypatch.setattr("barwright.streaming.bars.PART_ROWS", 1000)
    assert measure_shuffle_rows_per_correction(spark, tmp_path, LiveRegime) < 4.9


def test_snapshot_audit_sizes_tasks_by_row_count(
    spark, tmp_path, monkeypatch, largest_task
):
    monkeypatch.setattr("barwright.plans.sizing.ROWS_PER_TASK", 1000)
    keys = [("hot", 0), ("HOT", 0), (None, 1), (None, 1)] * 1000
    rows = [
        (-1 - n, day(offset), ticker, 1, 1, 1, 1, 1, 1)
        for n, (ticker, offset) in enumerate(keys)
    ]
    history = make_price_history(spark, DAYS).union(
        make_df(spark, SCHEMAS["prices"], rows)
    )
    max_task_rows = []
    original_stored = Profile.stored

    def measure_and_store(profile):
        max_task_rows.append(largest_task(lambda: profile.rows.collect()))
        return original_stored(profile)

    monkeypatch.setattr(Profile, "stored", measure_and_store)
    with override_skew_threshold(spark, 1000):
        audits.snapshot(spark, history, tmp_path)
    assert max(max_task_rows) < len(TICKERS) * DAYS / 2
    report = spark.read.parquet(str(tmp_path / "quality_report"))
    assert values(report.where("check = 'duplicate_date_ticker'"), "issue_count") == [
        len(keys)
    ]


def test_group_size_observer_detects_skew_during_sorted_write(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("barwright.plans.sizing.ROWS_PER_TASK", 250)
    tickers = ["hot", "HOT", None, None] * 60 + ["near"] * 90 + TICKERS
    df = make_df(spark, "ticker string", zip(tickers))
    observer = GroupSizeObserver("ticker", normalize_ticker())
    observer.watch(df).orderBy("ticker").write.parquet(str(tmp_path / "rows"))
    with override_skew_threshold(spark, 100):
        groups = observer.groups(df, len(tickers))
    assert groups.total == len(tickers)
    assert values(groups.estimates, "ticker", "estimated_rows") == [
        (None, 120),
        ("HOT", 120),
    ]


def test_forward_correlation_spreads_large_date_groups_across_tasks(
    spark, largest_task
):
    closes = {
        f"T{n}": [50 + n + offset * n % 7 for offset in range(24)] for n in range(250)
    }
    history, actual = prices(spark, **closes), []
    max_task_rows = largest_task(
        lambda: actual.extend(
            compute_forward_correlation(history, SHORT_WINDOW_RULES, 2).collect()
        )
    )
    assert max_task_rows <= 2 * len(closes)
    assert sorted(actual) == sorted(
        compute_forward_correlation(history, SHORT_WINDOW_RULES, 2).collect()
    )
