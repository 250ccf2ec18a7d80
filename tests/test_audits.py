import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from barwright.operators import jumps
from barwright.operators.mirrors import find_mirrored_tickers, generate_tile_pairs
from barwright.operators.quality import build_feed_quality_report, quality_report
from barwright.queries.audits_sql import MIRRORED_TICKER_GROUPS
from barwright.rules import JumpRules
from barwright.sources.schemas import SCHEMAS
from tests.building import (
    make_arrow_table,
    day,
    make_delivery,
    make_df,
    make_price_rows,
    prices,
    setting,
    values,
)
from tests.comparing import assert_same, run_sql


def test_jump_threshold_is_compared_in_double_precision(spark):
    moves = jumps.suspicious_moves(prices(spark, UP=[100.0, 115.0], DOWN=[100.0, 85.0]))
    assert values(moves, "ticker", "daily_return") == [("DOWN", -0.15)]


def test_suspicious_moves_flags_zero_closes_and_skips_missing_closes(spark):
    prices_df = prices(spark, A=[10.0, 0.0, 0.0, 5.0], B=[100.0, None, math.nan, 120.0])
    assert values(jumps.suspicious_moves(prices_df), "daily_return") == [
        -1,
        0.2,
        math.inf,
    ]


def test_adjustment_audit_classifies_reversals_and_clusters(spark):
    prices_df = prices(
        spark,
        A=[100.0, 150.0, 100.0],
        B=[100.0, 150.0, 150.0, 150.0, 100.0],
        C=[100.0, 150.0, 150.0, 100.0, 150.0],
        D=[100.0, 150.0, 140.0],
    )
    audit = jumps.adjustment_audit(prices_df)
    assert values(
        audit.where(audit.date == day(1)), "suspected_reason", by=["ticker"]
    ) == [
        "likely_adjustment_issue_reversal_1d|clustered_within_5_trading_days",
        "likely_adjustment_issue_reversal_3d|clustered_within_5_trading_days",
        "clustered_within_5_trading_days",
        "isolated_suspicious_move",
    ]


def make_closes_with_jumps(*jump_sessions):
    return [
        2.0 ** sum(session >= jump for jump in jump_sessions) for session in range(60)
    ]


def test_clusters_jumps_at_most_five_sessions_apart(spark):
    clusters = jumps.find_jump_clusters(
        prices(spark, A=make_closes_with_jumps(10, 15, 20, 26))
    )
    assert values(clusters, "cluster_id", "cluster_size", "session_span") == [
        (0, 3, 11),
        (1, 1, 1),
    ]


def test_split_detection_requires_sustained_jump_by_common_ratio(spark):
    prices_df = prices(
        spark,
        SPLIT=[90.0] * 5 + [30.2] * 11,
        TOO_NEW=[90.0] * 5 + [30.0] * 10,
        SPIKE=[90.0] * 5 + [45.0] * 4 + [90.0] * 12,
        NEWS=[90.0] * 5 + [52.0] * 12,
    )
    assert values(jumps.find_unadjusted_splits(prices_df), "ticker", "split_ratio") == [
        ("SPLIT", 3)
    ]


def test_ticker_quality_matches_with_and_without_precomputed_audit(spark):
    prices_df = prices(
        spark,
        CALM=make_closes_with_jumps(),
        FIVE=make_closes_with_jumps(10, 20, 30, 40, 50),
        FOUR=make_closes_with_jumps(10, 20, 30, 40),
        SPIKE=[1.0, 2.0, 1.0],
    )
    quality_df = jumps.ticker_quality(prices_df)
    expected = ["clean", "unreliable", "usable_with_warnings", "unreliable"]
    assert values(quality_df, "quality_status", by=["ticker"]) == expected
    assert_same(
        jumps.ticker_quality(prices_df, audit=jumps.adjustment_audit(prices_df)),
        quality_df,
    )


def test_quality_report_counts_all_rows_with_duplicate_key(spark):
    rows = make_price_rows(A=[1.0, 1.0], B=[2.0])
    rows += [(line_id, *rows[0][1:]) for line_id in (10, 11)]
    report = quality_report(
        make_df(spark, SCHEMAS["prices"], rows), JumpRules(0.125)
    ).collect()
    assert len(report) == 18 + 2
    issue_counts = {row.check: row.issue_count for row in report if row.issue_count}
    assert issue_counts == {"dataset_rows": 5, "duplicate_date_ticker": 3}
    assert {row.notes for row in report} == {
        None,
        "unique_tickers=2",
        "threshold=+/-12.50%",
    }


def test_reports_return_fixed_rows_for_empty_input(spark):
    assert values(quality_report(prices(spark)), "issue_count") == [0] * 18
    assert values(jumps.sweep_jump_thresholds(prices(spark)), "jump_count") == [0] * 15


def test_jump_rules_error_lists_all_non_positive_settings():
    with pytest.raises(ValueError, match="threshold=0, cluster_gap=-1"):
        JumpRules(0, -1)


def test_mirrored_tickers_match_pairwise_search_across_tiles(spark, tmp_path):
    rng = random.Random(3)
    copies = {f"COPY{n}": [5.0] * 12 for n in range(20)}
    sparse = {
        f"RAG{n}": [rng.choice([5.0, 6.0, None]) for _ in range(14)] for n in range(40)
    }
    chain = {f"LINK{n * 7 % 12}": [None] * (5 * n) + [9.0] * 10 for n in range(12)}
    rows = make_price_rows(
        **copies, **sparse, **chain, FOUR1=[7.0] * 4, FOUR2=[7.0] * 4
    )
    # A second shared bar on the same four dates must not increase the distinct date count.
    rows += make_price_rows(four1=[8.0] * 4, four2=[8.0] * 4)
    pq.write_table(
        make_arrow_table(SCHEMAS["prices"], rows), tmp_path / "prices.parquet"
    )
    actual = find_mirrored_tickers(make_df(spark, SCHEMAS["prices"], rows), tile_size=8)
    assert_same(actual, run_sql(str(tmp_path), MIRRORED_TICKER_GROUPS))


def test_tile_pairs_for_skewed_bar_are_spread_across_partitions(spark):
    cells = spark.range(200).selectExpr("0 as bar", "id as tile", "2 as profiles")
    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
    ):
        partition_sizes = values(
            generate_tile_pairs(cells).groupBy(spark_partition_id()).count(), "count"
        )
    assert (
        sum(partition_sizes) == 200 * 201 / 2
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_link_counts_are_exact_when_each_ticker_has_half_the_bars(spark):
    bar_mask = np.random.default_rng(0).random((1500, 30)) < 0.5
    closes = {
        f"T{n:04}": [5.0 if has_bar else None for has_bar in row]
        for n, row in enumerate(bar_mask)
    }
    adjacency = (bar_mask.astype(int) @ bar_mask.T >= 5) & ~np.eye(
        len(bar_mask), dtype=bool
    )
    actual = find_mirrored_tickers(prices(spark, **closes), tile_size=80)
    assert values(actual, "link_count", by=["ticker"]) == adjacency.sum(axis=1).tolist()


def test_jump_forward_returns_match_known_values(spark):
    prices_df = prices(
        spark,
        A=[27.125, 32.625, 30.75, 30.75, 30.625],
        B=[43.5333, 65.775, 43.3, 42.7, 42.2, 42.55],
        C=[143.7126, 173.8523, 156.487, 156.487, 150.499],
        D=[166.4, 197.6, 191.0, 191.0, 202.0],
    )
    columns = ("daily_return", "next_1d_return", "next_3d_return", "suspected_reason")
    assert values(jumps.adjustment_audit(prices_df), *columns, by=["line_id"]) == [
        (0.202765, -0.057471, -0.061303, jumps.ISOLATED),
        (0.510912, -0.341695, -0.358419, f"{jumps.REVERSAL_1D}|{jumps.CLUSTERED}"),
        (-0.341695, -0.013857, -0.017321, jumps.CLUSTERED),
        (0.209722, -0.099885, -0.134328, jumps.ISOLATED),
        (0.1875, -0.033401, 0.022267, jumps.ISOLATED),
    ]


def test_cutoff_excludes_jump_on_first_retained_session(spark):
    actual = jumps.evaluate_cutoff_dates(
        prices(spark, A=[1.0] * 90 + [2.0] * 5, B=[1.0, 2.0, 1.0])
    )
    assert values(actual, *actual.columns) == [
        (day(0), 98, 3, 0, 1, 1),
        (day(90), 5, 0, 1, 0, 0),
    ]


def test_feed_audit_treats_invalid_values_as_missing_and_deliveries_as_sessions(spark):
    rows = [
        make_delivery(2, 0, "a", 0, 20),
        make_delivery(1, 1, "A", 0, 10),
        make_delivery(3, 0, "A", 1, "N/A"),
    ]
    report = build_feed_quality_report(
        make_df(spark, SCHEMAS["provider_bars"], rows)
    ).collect()
    assert len(report) == 18 + 1 + 1
    assert {
        row.column or row.check: row.issue_count for row in report if row.issue_count
    } == {
        "dataset_rows": 3,
        "duplicate_date_ticker": 2,
        **dict.fromkeys(("open", "high", "low", "close", "adj_close"), 1),
        **dict.fromkeys(
            ("suspicious_daily_return", "suspicious_daily_return_by_ticker"), 1
        ),
    }
    assert {row.max_value for row in report if row.section == "returns"} == {1.0}
