"""Tests that approximate results are within their stated error bounds of the exact results."""

import numpy as np
import pytest

from barwright.operators import estimates
from barwright.operators.momentum import compute_momentum_ranking
from barwright.queries import research
from barwright.queries.common_sql import returns
from barwright.queries.feed_sql import COERCED_BARS
from barwright.queries.indicators_sql import LIQUIDITY
from barwright.queries.rankings_sql import FACTORS, ranked
from barwright.rules import MomentumRules
from barwright.sources.schemas import SCHEMAS
from tests.building import make_df, override_skew_threshold
from tests.comparing import assert_same, run_sql


@pytest.fixture(params=["large_dataset", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(actual, exact, levels, rank_error):
    exact = exact.to_pandas().dropna().groupby("part")["value"]
    rows = actual.collect()
    assert len(rows) == exact.ngroups
    for group_key, count, *quantiles in rows:
        group = exact.get_group(group_key).to_numpy()
        assert count == len(group)
        for level, value in zip(levels.values(), quantiles):
            assert value in group
            assert (group < value).sum() <= (level + rank_error) * count
            assert (group <= value).sum() >= (level - rank_error) * count


def test_return_quantiles(spark, folder):
    exact = run_sql(
        folder, f"SELECT year(date) AS part, plain_return AS value FROM {returns()}"
    )
    actual = research.approx_return_quantiles(spark, folder)
    assert_quantiles(actual, exact, estimates.RETURN_LEVELS, 0.0002)


def test_liquidity_cutoffs(spark, folder):
    query = f"SELECT date AS part, avg_traded_value_20d AS value FROM ({LIQUIDITY})"
    exact = run_sql(folder, query)
    actual = research.approx_liquidity_cutoffs(spark, folder)
    assert_quantiles(actual, exact, estimates.LIQUIDITY_LEVELS, 0.01)


def test_feed_coverage(spark, folder):
    query = f"""
        SELECT period, count(*) AS n, count(DISTINCT ticker) AS t,
            count(DISTINCT (ticker, date)) AS b
        FROM (
            SELECT *, unnest([strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) AS period
            FROM ({COERCED_BARS}) WHERE date IS NOT NULL AND ticker IS NOT NULL)
        GROUP BY period ORDER BY period"""
    exact = [tuple(row.values()) for row in run_sql(folder, query).to_pylist()]
    actual = sorted(research.approx_feed_coverage(spark, folder).collect())
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    for approx_row, exact_row in zip(actual, exact):
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_feed_coverage_returns_total_row_for_empty_feed(spark):
    coverage = estimates.estimate_feed_coverage(
        make_df(spark, SCHEMAS["provider_bars"], [])
    )
    assert [tuple(row) for row in coverage.collect()] == [("all", 0, 0, 0)]


def test_momentum_scores(spark, folder):
    exact = run_sql(folder, f"FROM {ranked()} ORDER BY line_id").to_pandas()
    scores = research.approx_momentum_score(spark, folder)
    with override_skew_threshold(spark, exact["eligible_count"].max() - 1):
        assert_same(research.approx_momentum_score(spark, folder), scores)
    actual = scores.toArrow().sort_by("line_id").to_pandas()
    assert actual["line_id"].tolist() == exact["line_id"].tolist()
    np.testing.assert_allclose(
        actual["approx_score"], exact["score"], rtol=0, atol=1 / 127
    )
    assert actual["approx_score"].between(0, 1).all()
    tie_groups = actual["approx_score"].groupby(
        [exact[name] for name in ("date", *FACTORS)]
    )
    assert (tie_groups.nunique() == 1).all()


def test_scores_for_large_date_group_are_within_error_bound(spark):
    prices_df = spark.range(300_000).selectExpr(
        "id as line_id",
        "date_add(date'2015-01-01', int(id % 2)) as date",
        "string(id div 2) as ticker",
        "double(1 + pmod(xxhash64(id), 50)) as close",
        "1L as volume",
    )
    rules = MomentumRules(0, 1, 1, 1, 2, 2)
    scores = estimates.approximate_scores(prices_df, rules)
    joined_df = scores.join(compute_momentum_ranking(prices_df, rules), "line_id")
    count, max_error = joined_df.selectExpr(
        "count(*)", "max(abs(approx_score - score))"
    ).first()
    assert count == 150_000 and max_error < 0.02


def test_approx_percentiles_use_all_rows_of_large_date_group(spark):
    candidates_df = spark.range(200_000, numPartitions=4).selectExpr(
        "id as line_id",
        "date'2015-01-01' as date",
        "string(id) as ticker",
        *(f"double(id) as {name}" for name in FACTORS),
    )
    percentiles_df = estimates._with_approx_percentiles(candidates_df, 127, 10_000)
    error_exprs = (f"max(abs({name}_pct - (line_id + 1) / 200000))" for name in FACTORS)
    # The tolerance is the sum of half a grid step, the quantile sketch error, and one row.
    assert (
        max(percentiles_df.selectExpr(*error_exprs).first())
        <= 0.5 / 127 + 1 / 10_000 + 1 / 200_000
    )
