"""Per-group minimum covariance determinant (MCD) estimation (Rousseeuw and Van Driessen, 1999)."""

import math
import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    floor,
    lit,
    log2,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from barwright.plans.joins import lookup_join
from barwright.plans.scratch import materialize

# Distances are binned on a logarithmic scale, so a group reduces to a few hundred rows of sums.
_BINS_PER_DOUBLING = 16

# The final reweighted estimate uses all points within this chi-squared quantile.
_REWEIGHTED_SHARE = 0.975

# A direction is degenerate if its variance is below this fraction of the fallback variance.
_SINGULARITY_TOLERANCE = 1e-6

_MIN_DEGREES_OF_FREEDOM = 10


@dataclass(frozen=True)
class McdConfig:
    """Settings for finding the ``support`` fraction of a group with minimum covariance determinant.

    The search converges when no log determinant decreases by more than ``tolerance`` in a step. It
    warns if it has not converged after ``max_steps``.
    """

    support: float = 0.6
    tolerance: float = 0.02
    max_steps: int = 30

    def __post_init__(self) -> None:
        if not 0.5 <= self.support < 1:
            raise ValueError("support must be at least 0.5 and below 1")


def fit_robust_covariance(
    points_df: DataFrame,
    fallback_std: Sequence[float],
    config: McdConfig = McdConfig(),
    limit: float = 1.0,
) -> DataFrame:
    """Estimate a ``center`` and ``precision`` matrix per ``group`` from materialized vectors ``x``.

    The raw :func:`fit_mcd` estimate is refitted to all of its inliers. A small-sample covariance is
    uncertain, so it is inflated to keep normally distributed points within the squared distance
    ``limit``.
    """
    raw_fits_df = materialize(fit_mcd(points_df, fallback_std, config))
    reweighted_df = _refit(
        points_df.selectExpr("group as key", "x"),
        raw_fits_df,
        fallback_std,
        limit=limit,
    )
    return reweighted_df.selectExpr("key as group", "center", "precision")


def fit_mcd(
    points_df: DataFrame, fallback_std: Sequence[float], config: McdConfig = McdConfig()
) -> DataFrame:
    """Return the fit with the smallest ``log_determinant`` found for each group (as ``key``).

    A fit is regularized only where it is singular: on a ``tied`` axis, where one value occurs at
    least half as many times as the support size, and in any other direction without variance.
    There, ``fallback_std`` gives the minimum standard deviation of each axis.

    The search is initialized from both the mean and the median. Each concentration step (C-step)
    refits to the points nearest to the previous fit. A step is a single aggregation of all points
    by distance, so no task has to hold a whole group in memory.
    """
    trials_df = points_df.withColumn("start", explode(lit([0, 1]))).select(
        struct("group", "start").alias("key"), "x"
    )
    fits_df = materialize(_initialize_fits(points_df, fallback_std, config.support))
    for _ in range(config.max_steps):
        fits_df = _refit(trials_df, fits_df, fallback_std, config.support)
        if fits_df.where(col("gain") > config.tolerance).isEmpty():
            break
    else:
        warnings.warn(
            f"the fits still improved after {config.max_steps} steps", stacklevel=2
        )
    best_fit = F.min(struct("log_determinant", "center", "precision", "tied")).alias(
        "fit"
    )
    return (
        fits_df.groupBy(col("key.group").alias("key"))
        .agg(best_fit)
        .select("key", "fit.*")
    )


def squared_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of ``x`` from ``center``, given ``precision``."""
    terms = (
        f"(x[{i}] - center[{i}]) * precision[{i * n_dims + j}] * (x[{j}] - center[{j}])"
        for i, j in product(range(n_dims), repeat=2)
    )
    return expr(" + ".join(terms))


def chi_squared_cdf(limit: float, n_dims: int) -> float:
    """Evaluate the chi-squared CDF with ``n_dims`` degrees of freedom at ``limit``."""
    powers = (n_dims / 2 + n for n in range(500))
    return sum(
        math.exp(p * math.log(limit / 2) - limit / 2 - math.lgamma(p + 1))
        for p in powers
    )


def chi_squared_quantile(probability: float, n_dims: int) -> float:
    """Invert :func:`chi_squared_cdf` by bisection."""
    low, high = 0.0, 400.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        too_low = chi_squared_cdf(middle, n_dims) < probability
        low, high = (middle, high) if too_low else (low, middle)
    return high


def _initialize_fits(
    points_df: DataFrame, fallback_std: Sequence[float], support: float
) -> DataFrame:
    """Build two initial fits per group, centered on the mean and on the median.

    Rounding limits the number of distinct values that the exact median has to count.
    """
    summary_sql = f"""struct(
        axis,
        sum(value * count) / sum(count) as mean,
        percentile(round(value, 2), 0.5, count) as median,
        max(count) > 1 and max(count) >= {support / 2}d * sum(count) as tied) as summary"""
    return (
        points_df.select("group", posexplode("x").alias("axis", "value"))
        .groupBy("group", "axis", "value")
        .count()
        .groupBy("group", "axis")
        .agg(expr(summary_sql))
        .groupBy("group")
        .agg(sort_array(collect_list("summary")).alias("axes"))
        .select(
            "*", posexplode(array("axes.mean", "axes.median")).alias("start", "center")
        )
        .select(
            struct("group", "start").alias("key"),
            "center",
            lit(np.diag(np.power(fallback_std, -2.0)).ravel().tolist()).alias(
                "precision"
            ),
            lit(math.inf).alias("log_determinant"),
            col("axes.tied").alias("tied"),
        )
    )


def _refit(
    points_df: DataFrame,
    fits_df: DataFrame,
    fallback_std: Sequence[float],
    support: float | None = None,
    limit: float | None = None,
) -> DataFrame:
    """Refit each ``key`` to its nearest ``support`` fraction of points, or all inliers if unset."""
    n_dims = len(fallback_std)
    fraction = support or _REWEIGHTED_SHARE
    cutoff = chi_squared_quantile(fraction, n_dims)
    # Truncating a normal distribution at the cutoff scales its covariance down by this factor.
    truncation_factor = chi_squared_cdf(cutoff, n_dims + 2) / fraction

    def fit_group(bins: pa.Table) -> pa.Table:
        bins = bins.sort_by("bin")
        sums = np.array(bins["sums"].to_pylist())
        counts = sums[:, 0]
        n_inliers = counts[bins["nearest"].to_numpy() <= cutoff].sum()
        n_support = math.ceil(
            support * counts.sum() if support else max(n_inliers, counts.sum() / 2)
        )
        bin_weights = np.clip((n_support - (np.cumsum(counts) - counts)) / counts, 0, 1)
        moments = np.zeros((n_dims + 1, n_dims + 1))
        moments[np.triu_indices(n_dims + 1)] = bin_weights @ sums / n_support
        moments += np.triu(moments, 1).T
        center = moments[0, 1:]
        covariance = (moments[1:, 1:] - np.outer(center, center)) / truncation_factor
        if limit:
            covariance *= _student_t_correction(counts.sum(), limit)
        covariance = _regularize_covariance(
            covariance, bins["tied"][0].as_py(), np.array(fallback_std)
        )
        log_determinant = np.linalg.slogdet(covariance).logabsdet
        return pa.table(
            {
                "key": bins["key"][:1],
                "tied": bins["tied"][:1],
                "center": [center],
                "precision": [np.linalg.inv(covariance).ravel()],
                "log_determinant": [log_determinant],
                "gain": [bins["log_determinant"][0].as_py() - log_determinant],
            }
        )

    values = [lit(1.0), *(col("x")[axis] for axis in range(n_dims))]
    sums = array(*(F.sum(a * b) for a, b in combinations_with_replacement(values, 2)))
    bins_df = (
        lookup_join(points_df, fits_df, "key", "inner")
        .withColumn("distance", squared_distance(n_dims))
        .withColumn("bin", floor(log2(F.abs("distance") + 0.01) * _BINS_PER_DOUBLING))
        .groupBy("key", "tied", "log_determinant", "bin")
        .agg(sums.alias("sums"), F.min("distance").alias("nearest"))
    )
    fit_ddl = "center array<double>, precision array<double>, log_determinant double, gain double"
    schema = StructType(
        [bins_df.schema["key"], bins_df.schema["tied"], *StructType.fromDDL(fit_ddl)]
    )
    return materialize(bins_df.groupBy("key").applyInArrow(fit_group, schema))


def _student_t_correction(n_points: float, limit: float) -> float:
    """Approximate the ratio of squared Student's t and normal quantiles at ``limit``."""
    dof = max(n_points / 2, _MIN_DEGREES_OF_FREEDOM)
    return dof * math.expm1(limit / dof) / limit


def _regularize_covariance(
    covariance: np.ndarray, tied: Sequence[bool], fallback_std: np.ndarray
) -> np.ndarray:
    """Floor the standard deviation of tied axes and degenerate directions at ``fallback_std``."""
    scale = np.outer(fallback_std, fallback_std)
    scaled = covariance / scale
    scaled += np.diag(np.maximum(1 - scaled.diagonal(), 0) * tied)
    eigenvalues, eigenvectors = np.linalg.eigh(scaled)
    null_basis = eigenvectors[:, eigenvalues < _SINGULARITY_TOLERANCE]
    return (scaled + null_basis @ null_basis.T) * scale
