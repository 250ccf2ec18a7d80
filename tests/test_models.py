"""Validate fitted models against single-node references, synthetic ground truth and holdout data."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from barwright.models.anomalies import bar_anomaly_scores
from barwright.models.beta import compute_market_beta
from barwright.models.clipping import compute_clipped_return_bounds
from barwright.models.hidden_states import learned_regimes, estimate_state_probabilities
from barwright.models.principal_factor import principal_market_factor
from barwright.models.segments import FEATURE_COLUMNS, ticker_segments
from barwright.queries import research
from barwright.queries.audits_sql import ADJUSTMENT_AUDIT
from barwright.queries.common_sql import TRIMMED_PRICES, SERIES, returns
from barwright.queries.dataset import load_trimmed_prices
from barwright.queries.indicators_sql import LIQUIDITY
from barwright.queries.rankings_sql import ranked
from barwright.rules import ScoreWeights
from barwright.sources.schemas import SCHEMAS
from tests.building import (
    day,
    make_df,
    make_price_rows,
    prices,
    override_skew_threshold,
    values,
)
from tests.comparing import run_sql


def to_sorted_pandas(df, sort_key) -> pd.DataFrame:
    return df.toArrow().sort_by(sort_key).to_pandas()


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos = labels.sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (~labels).sum()
    )


@pytest.mark.parametrize(
    ("tables", "max_rows"),
    [("large_dataset", 10**6), ("awkward", 10**6), ("awkward", 440)],
)
def test_sigma_clipping_matches_pandas_reference(spark, request, tables, max_rows):
    dataset_dir = request.getfixturevalue(tables)
    query = f"""
        FROM {returns()} WHERE plain_return IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY ticker) >= 30"""
    returns_pdf = run_sql(dataset_dir, query).to_pandas()
    expected = []
    for ticker, inliers in returns_pdf.groupby("ticker")["plain_return"]:
        total, iterations = len(inliers), 0
        while not (
            in_bounds := (inliers - inliers.mean()).abs() <= 4 * inliers.std()
        ).all():
            inliers = inliers[in_bounds]
            iterations = iterations + 1
        bounds = inliers.mean() - 4 * inliers.std(), inliers.mean() + 4 * inliers.std()
        row = (ticker, total, total - len(inliers), iterations, *bounds)
        expected.append(pytest.approx(row, abs=1e-10))
    with override_skew_threshold(spark, max_rows):
        result_df = research.clipped_return_bounds(spark, dataset_dir)
    assert sorted(map(tuple, result_df.collect())) == expected


def test_clipping_constant_returns_matches_between_split_and_unsplit_plans(spark):
    growth_rates = {"A": 1.1, "B": 1.07, "C": 0.9, "D": 2.0, "E": 1.0}
    closes = {
        ticker: np.cumprod([rate] * 150).tolist()
        for ticker, rate in growth_rates.items()
    }
    prices_df = prices(spark, **closes, F=[10.0, 11.0] * 75)
    unsplit_rows = sorted(compute_clipped_return_bounds(prices_df).collect())
    with override_skew_threshold(spark, 50):
        split_rows = sorted(compute_clipped_return_bounds(prices_df).collect())
    assert len(unsplit_rows) == 6 and list(map(tuple, split_rows)) == [
        pytest.approx(tuple(r)) for r in unsplit_rows
    ]


def test_principal_factor_matches_dense_svd(spark, awkward):
    query = f"FROM {returns(TRIMMED_PRICES)} WHERE abs(plain_return) <= 0.15"
    returns_pdf = run_sql(awkward, query).to_pandas()
    matrix = returns_pdf.pivot_table(
        "plain_return", "date", "ticker", aggfunc="sum", fill_value=0
    )
    leading_vector = np.linalg.svd(matrix, full_matrices=False)[2][0]
    result_pdf = to_sorted_pandas(
        principal_market_factor(load_trimmed_prices(spark, awkward)), "ticker"
    )
    return_counts = dict(zip(result_pdf["ticker"], result_pdf["return_count"]))
    assert return_counts == returns_pdf["ticker"].value_counts().to_dict()
    np.testing.assert_allclose(
        result_pdf["loading"], leading_vector * np.sign(leading_vector.sum()), atol=1e-9
    )


def test_models_handle_constant_prices(spark):
    constant_df = prices(spark, A=[5.0] * 70, B=[5.0] * 70)
    assert values(principal_market_factor(constant_df), "loading") == pytest.approx(
        [0.5**0.5] * 2
    )
    assert (
        values(compute_market_beta(constant_df), "alpha", "beta", "r_squared")
        == [(None, None, None)] * 2
    )
    assert values(ticker_segments(constant_df), "segment") == [0, 0]
    assert all(
        0 < probability <= 1
        for probability in values(learned_regimes(constant_df), "probability")
    )


@pytest.mark.parametrize(
    "model",
    [principal_market_factor, ticker_segments, learned_regimes, bar_anomaly_scores],
)
def test_models_handle_empty_input(spark, model):
    assert model(prices(spark)).collect() == []


def test_learned_weights_match_point_in_time_least_squares(spark, dataset):
    ranked_pdf = run_sql(dataset, f"FROM {ranked()}").to_pandas()
    expected = []
    for quarter_start in sorted(
        {date(d.year, (d.month - 1) // 3 * 3 + 1, 1) for d in ranked_pdf["date"]}
    ):
        train_pdf = ranked_pdf.dropna(subset="forward_return")
        train_pdf = train_pdf[train_pdf["outcome_date"] < quarter_start].assign(
            unit=1.0
        )
        if len(train_pdf) >= 100:
            design_matrix = train_pdf[
                ["unit", *(f"{factor}_pct" for factor in ScoreWeights._fields)]
            ]
            coefficients = np.linalg.lstsq(
                design_matrix, train_pdf["forward_return"].clip(-0.5, 0.5)
            )[0]
            expected.append(
                pytest.approx((quarter_start, len(train_pdf), *coefficients), abs=1e-10)
            )
    assert expected
    assert (
        sorted(map(tuple, research.learned_score_weights(spark, dataset).collect()))
        == expected
    )


def test_classifier_predicts_reversals_on_holdout_jumps(spark, large_dataset):
    result_pdf = to_sorted_pandas(
        research.reversal_classifier(spark, large_dataset), "line_id"
    )
    holdout_query = f"FROM ({ADJUSTMENT_AUDIT}) WHERE date >= '{research.HOLD_OUT_FROM}' ORDER BY line_id"
    audit_pdf = run_sql(large_dataset, holdout_query).to_pandas()
    assert result_pdf["line_id"].tolist() == audit_pdf["line_id"].tolist()
    assert (
        result_pdf["reversed"].tolist()
        == audit_pdf["suspected_reason"].str.contains("likely").tolist()
    )
    assert result_pdf["probability"].between(0, 1).all()
    assert compute_roc_auc(result_pdf["probability"], result_pdf["reversed"]) > 0.85


def test_segments_are_compact_and_features_match_sql_reference(spark, large_dataset):
    result_pdf = to_sorted_pandas(
        research.ticker_segments(spark, large_dataset), "ticker"
    )
    query = f"""
        SELECT ticker, avg(r) AS drift, stddev(r) AS volatility,
            ln(1 + greatest(avg(traded_value), 0)) AS log_turnover
        FROM (
            SELECT *, close / nullif(lag(close) OVER ({SERIES}), 0) - 1 AS move,
                if(abs(move) <= 0.15, move, NULL) AS r
            FROM ({LIQUIDITY}))
        GROUP BY ticker HAVING count(r) >= 60 ORDER BY ticker"""
    expected_features = run_sql(large_dataset, query).to_pandas()
    pd.testing.assert_frame_equal(
        result_pdf.drop(columns="segment"), expected_features, rtol=0, atol=1e-10
    )

    features = result_pdf[list(FEATURE_COLUMNS)]
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(result_pdf["segment"]).mean()
    assert centroids.index.tolist() == list(range(6))
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == result_pdf["segment"]).mean() >= 0.98
    assert (
        squared_distances[result_pdf.index, result_pdf["segment"]].sum()
        <= (features**2).to_numpy().sum() / 2
    )


def test_six_distinct_price_levels_yield_six_segments_even_when_nearly_equal(spark):
    levels = [5.0] * 20 + [5.0001, 5.01, 6.0, 500.0, 5e6]
    prices_df = prices(
        spark, **{f"T{i}": [level] * 61 for i, level in enumerate(levels)}
    )
    assert set(values(ticker_segments(prices_df), "segment")) == set(range(6))


def test_learned_regimes_recover_simulated_market_states(spark):
    rng = np.random.default_rng(0)
    is_calm = np.repeat([True, False, True, False, True], [90, 50, 80, 40, 60])
    drift = np.where(is_calm, 0.003, -0.005)
    volatility = np.where(is_calm, 0.008, 0.025)
    price_paths = 50 * np.cumprod(
        1 + rng.normal(drift, volatility, (25, len(is_calm))), axis=1
    )
    closes = {f"T{i}": price_path.tolist() for i, price_path in enumerate(price_paths)}
    result_pdf = to_sorted_pandas(
        learned_regimes(prices(spark, **closes), states=2), "date"
    )
    assert (result_pdf["state"] == is_calm).mean() > 0.95
    # The live model uses only past data, so it can't separate the states until both have occurred.
    assert (result_pdf["live_state"] == is_calm)[126:].mean() > 0.9


def test_live_state_has_no_lookahead_bias(spark, awkward):
    prices_df = load_trimmed_prices(spark, awkward)
    before_cutoff = col("date") < date(2015, 7, 1)
    expected = values(
        learned_regimes(prices_df.where(before_cutoff)), "live_state", by=["date"]
    )
    assert expected[:63] == [None] * 63 and len(set(expected[63:])) > 1
    assert (
        values(
            learned_regimes(prices_df).where(before_cutoff), "live_state", by=["date"]
        )
        == expected
    )


def test_models_warn_on_non_convergence_or_low_explained_variance(spark, monkeypatch):
    monkeypatch.setattr("barwright.models.hidden_states._MAX_ITERATIONS", 2)
    with pytest.warns(UserWarning, match="still changed"):
        estimate_state_probabilities(np.random.default_rng(1).normal(size=(200, 3)), 3)
    with pytest.warns(UserWarning, match="under half of the variance"):
        monkeypatch.setattr("barwright.models.segments._MAX_STARTS", 1)
        ticker_segments(prices(spark, **generate_random_closes(60)), segments=2)


def generate_random_closes(n_tickers: int) -> dict[str, list[float]]:
    rng = np.random.default_rng(2)
    daily_returns = rng.normal(
        0, rng.uniform(0.005, 0.02, (n_tickers, 1)), (n_tickers, 70)
    )
    price_paths = rng.lognormal(5, 1, (n_tickers, 1)) * np.cumprod(
        1 + daily_returns, axis=1
    )
    return {f"T{i}": price_path.tolist() for i, price_path in enumerate(price_paths)}


def test_state_probabilities_sum_to_one_with_missing_values_and_outliers():
    signals = np.random.default_rng(1).normal(size=(200, 3))
    signals[:80, 1], signals[100] = np.nan, 1e6
    for probabilities in (
        *estimate_state_probabilities(signals, 3),
        *estimate_state_probabilities(signals[:1], 3),
    ):
        np.testing.assert_allclose(probabilities.sum(axis=1), 1)


def test_injected_anomalies_that_pass_audit_rules_rank_in_top_ten(spark):
    rng, rows = random.Random(0), []
    for ticker in "ABCD":
        close = 100.0
        for day_offset in range(250):
            open_price = close * rng.gauss(1, 0.002)
            close = close * rng.gauss(1, 0.008)
            high = max(open_price, close) * 1.003
            low = min(open_price, close) * 0.997
            volume = int(rng.lognormvariate(12, 0.3))
            bar = [open_price, high, low, close, volume, close * volume]
            rows.append([len(rows), day(day_offset), ticker, *bar])
    # Inject anomalies: a bar quoted 12 percent too high, and a volume in the wrong unit.
    for column_index in (3, 4, 5, 6, 8):
        rows[100][column_index] *= 1.12
    rows[600][7] *= 1000
    rows.append([len(rows), None, None, *[None] * 6])

    scores_pdf = to_sorted_pandas(
        bar_anomaly_scores(make_df(spark, SCHEMAS["prices"], rows)), "line_id"
    )
    assert (
        len(scores_pdf) == len(rows) and np.isfinite(scores_pdf["anomaly_score"]).all()
    )
    ranks = scores_pdf["anomaly_score"].rank(ascending=False)
    assert ranks[100] <= 10 and ranks[600] <= 10
    assert scores_pdf["main_cause"][100] == "price_spike"
    assert scores_pdf["main_cause"].iloc[-1] == "broken_cells"
    assert scores_pdf.index[scores_pdf["audit_flags_it"]].tolist() == [len(rows) - 1]


def test_anomaly_scores_mark_rows_flagged_by_audits(spark):
    rows = make_price_rows(A=[1.0, 1.1, 2.0, 2.0], B=[0.0])
    scores_df = bar_anomaly_scores(
        make_df(spark, SCHEMAS["prices"], [*rows, (9, *rows[3][1:])])
    )
    assert values(scores_df.where("audit_flags_it"), "line_id") == [2, 3, 4, 9]
