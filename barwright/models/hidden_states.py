"""Market states learned with a hidden Markov model, as an alternative to the fixed regime rule.

Spark aggregates the sessions into three signals per date. The model is fitted on that table, whose
size is bounded by the number of dates, using the Baum-Welch algorithm (Rabiner, 1989).
"""

import warnings

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, stddev, try_divide, when

from barwright.operators.market import breadth_counts, compute_market_contributions
from barwright.operators.prices import is_non_jump_return
from barwright.rules import RegimeRules, require_positive

SIGNALS = ("market_return", "breadth", "dispersion")

_MAX_ITERATIONS = 500
_TOLERANCE_PER_DATE = 1e-5
_MIN_VARIANCE = 0.01
_PSEUDO_COUNT = 0.01
_SMOOTHING_DATES = 21


def compute_market_signals(
    prices: DataFrame, rules: RegimeRules = RegimeRules()
) -> DataFrame:
    """Compute the daily mean and standard deviation of non-jump returns, and breadth if defined."""
    non_jump_return = when(is_non_jump_return("daily_return"), col("daily_return"))
    daily_stats = (
        compute_market_contributions(prices, rules)
        .groupBy("date")
        .agg(
            avg(non_jump_return).alias("market_return"),
            stddev(non_jump_return).alias("dispersion"),
            *breadth_counts(),
        )
    )
    breadth = try_divide("tickers_above_sma200", "tickers_with_sma200")
    return daily_stats.withColumn("breadth", breadth).select("date", *SIGNALS)


def learned_regimes(
    prices: DataFrame,
    states: int = 3,
    rules: RegimeRules = RegimeRules(),
    refit_every: int = 63,
) -> DataFrame:
    """Return each date's signals and most likely hidden ``state``.

    States are numbered from 0 by ascending mean return. ``state`` and its ``probability`` use the
    full history. ``live_state`` has no look-ahead bias: its model is trained on earlier dates only
    and refitted every ``refit_every`` dates. It is null until the first such model is fitted.
    """
    require_positive(states=states, refit_every=refit_every)
    daily_table = compute_market_signals(prices, rules).toArrow().sort_by("date")
    signals = np.column_stack(
        [daily_table[name].to_numpy().astype(float) for name in SIGNALS]
    )
    _, smoothed = estimate_state_probabilities(signals, states)
    live_states = [None] * min(refit_every, len(signals))
    for n_train in range(refit_every, len(signals), refit_every):
        filtered, _ = estimate_state_probabilities(
            signals[: n_train + refit_every], states, n_train
        )
        live_states += filtered[n_train:].argmax(axis=1).tolist()
    state_columns = {
        "state": pa.array(smoothed.argmax(axis=1), pa.int32()),
        "probability": pa.array(smoothed.max(axis=1), pa.float64()),
        "live_state": pa.array(live_states, pa.int32()),
    }
    for name, values in state_columns.items():
        daily_table = daily_table.append_column(name, values)
    return prices.sparkSession.createDataFrame(daily_table)


def estimate_state_probabilities(
    signals: np.ndarray, states: int, n_train: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return filtered and smoothed state probabilities of a Gaussian HMM, ignoring NaN signals.

    The scaling and the model are fitted on the first ``n_train`` dates, or on all by default.
    """
    if not len(signals):
        return np.empty((0, states)), np.empty((0, states))
    masked = np.ma.masked_invalid(signals)
    scaled = (masked - masked[:n_train].mean(axis=0)) / masked[:n_train].std(axis=0)
    values = scaled.filled(0.0)
    is_observed = ~np.ma.getmaskarray(scaled)
    means, variances, transitions = _baum_welch(
        values[:n_train], is_observed[:n_train], states
    )
    log_density = _log_density(values, is_observed, means, variances)
    filtered, smoothed, *_ = _forward_backward(log_density, transitions)
    state_order = means[:, 0].argsort(kind="stable")
    return filtered[:, state_order], smoothed[:, state_order]


def _baum_welch(
    values: np.ndarray, is_observed: np.ndarray, states: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit the means, variances and transition matrix. Warn if the fit does not converge."""
    # Initialize the states with equal-sized buckets of dates, ranked by smoothed market return.
    trend = np.convolve(values[:, 0], np.ones(_SMOOTHING_DATES))[
        _SMOOTHING_DATES // 2 :
    ]
    ranks = trend[: len(values)].argsort(kind="stable").argsort()
    smoothed = np.eye(states)[ranks * states // len(values)]
    counts = smoothed[:-1].T @ smoothed[1:]

    prev_log_likelihood = -np.inf
    for _ in range(_MAX_ITERATIONS):
        weight_sums = smoothed.T @ is_observed + _PSEUDO_COUNT
        means = smoothed.T @ values / weight_sums
        variances = np.maximum(
            smoothed.T @ values**2 / weight_sums - means**2, _MIN_VARIANCE
        )
        transitions = (counts + _PSEUDO_COUNT) / (counts + _PSEUDO_COUNT).sum(
            axis=1, keepdims=True
        )
        log_density = _log_density(values, is_observed, means, variances)
        _, smoothed, counts, log_likelihood = _forward_backward(
            log_density, transitions
        )
        if log_likelihood - prev_log_likelihood < _TOLERANCE_PER_DATE * len(values):
            break
        prev_log_likelihood = log_likelihood
    else:
        warnings.warn(
            f"the states still changed after {_MAX_ITERATIONS} steps", stacklevel=4
        )
    return means, variances, transitions


def _log_density(
    values: np.ndarray,
    is_observed: np.ndarray,
    means: np.ndarray,
    variances: np.ndarray,
) -> np.ndarray:
    deviance = (values[:, None] - means) ** 2 / variances + np.log(variances)
    return -0.5 * (deviance * is_observed[:, None]).sum(axis=2)


def _forward_backward(
    log_density: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Return filtered and smoothed probabilities, expected transition counts and log-likelihood."""
    max_log_density = log_density.max(axis=1)
    density = np.exp(log_density - max_log_density[:, None])
    filtered = np.empty_like(density)
    scales = np.empty(len(density))
    prior = np.full(len(transitions), 1 / len(transitions))
    for day, emission in enumerate(density):
        scales[day] = prior @ emission
        filtered[day] = prior * emission / scales[day]
        prior = filtered[day] @ transitions
    scaled = density / scales[:, None]
    backward = np.ones_like(density)
    for day in range(len(density) - 1, 0, -1):
        backward[day - 1] = transitions @ (scaled[day] * backward[day])
    transition_counts = transitions * (filtered[:-1].T @ (scaled * backward)[1:])
    smoothed = filtered * backward
    smoothed /= smoothed.sum(axis=1, keepdims=True)
    return (
        filtered,
        smoothed,
        transition_counts,
        np.log(scales).sum() + max_log_density.sum(),
    )
