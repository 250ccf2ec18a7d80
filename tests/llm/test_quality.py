import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from barwright.llm import queries
from barwright.llm.quality import COUNTS, FEATURES, evaluate_quality
from barwright.llm.robust_covariance import (
    McdConfig,
    chi_squared_quantile,
    chi_squared_cdf,
    fit_robust_covariance,
    fit_mcd,
)
from barwright.plans.scratch import materialize
from tests.building import values
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    count_row_occurrences,
    documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)


def compute_expected_metrics(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_metrics_and_base_rules_on_edge_case_rows(spark):
    rng, fragments = random.Random(0), [
        "a",
        "A",
        "é#",
        "|",
        " ",
        " ",
        "\n",
        "\r\n",
        "\u00a0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)]
    unique_words = [f"u{number}" for number in range(50)]
    texts += [
        " ".join(unique_words[:num_unique] + ["r"] * num_repeated)
        for num_unique, num_repeated in ((25, 25), (25, 26))
    ]
    texts += [
        " ".join(unique_words[:49]),
        " ".join(unique_words),
        "a b",
        "a b",
        "a a a a",
    ]
    rows = [*EDGE_CASE_DOCUMENTS, *enumerate(texts, 100)]
    result_df = evaluate_quality(with_conflicting_columns(documents(spark, rows)))
    expected = Counter((row[0], *compute_expected_metrics(row[1])) for row in rows)
    assert (
        count_row_occurrences(result_df, "doc_id", *COUNTS[:-1], "base_failed")
        == expected
    )
    for base_failed, kept, distance in count_row_occurrences(
        result_df, "base_failed", "kept", "distance"
    ):
        assert (distance is None) == base_failed and kept == (
            not base_failed and distance <= 5.7773
        )


def find_min_covariance_determinant_subset(points: np.ndarray, size: int) -> np.ndarray:
    """Return the subset of `size` points with the smallest covariance determinant, by brute force."""
    subsets = points[np.array(list(combinations(range(len(points)), size)))]
    centered = subsets - subsets.mean(axis=1, keepdims=True)
    return subsets[np.linalg.det(centered.swapaxes(1, 2) @ centered).argmin()]


def test_mcd_fit_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    # The standard deviation is far below the fallback scale, which must not affect a nonsingular fit.
    groups = rng.normal(0, 0.01, (20, 15, 2))
    groups[:, :6] += rng.normal(0, 1, (20, 6, 2))
    rows = [(group, x) for group, points in enumerate(groups.tolist()) for x in points]
    points_df = materialize(spark.createDataFrame(rows, "group int, x array<double>"))
    fits_df = fit_mcd(points_df, [0.1, 0.1], McdConfig(tolerance=1e-9))
    for (center, precision), points in zip(
        values(fits_df, "center", "precision", by=["key"]), groups
    ):
        mcd_subset = find_min_covariance_determinant_subset(points, 9)
        np.testing.assert_allclose(center, mcd_subset.mean(axis=0))
        product = (
            np.reshape(precision, (2, 2))
            @ np.cov(mcd_subset.T, bias=True)
            / compute_shrinkage_factor(0.6, 2)
        )
        np.testing.assert_allclose(product, np.eye(2), atol=1e-6)


def compute_shrinkage_factor(support_fraction: float, dimensions: int) -> float:
    return (
        chi_squared_cdf(
            chi_squared_quantile(support_fraction, dimensions), dimensions + 2
        )
        / support_fraction
    )


def test_query_matches_brute_force_fit(spark, tmp_path):
    # These texts differ only in word length, so the other three features are constant.
    lengths = [
        800,
        812,
        820,
        833,
        841,
        850,
        866,
        871,
        885,
        940,
        1000,
        2900,
        3100,
        4000,
        320,
    ]
    texts = [
        " ".join(f"{n:03}" for n in range(100)) + "x" * (size - 300) for size in lengths
    ]
    x = np.rint(np.log(np.array(lengths) / 100) * 1024) / 1024
    mcd_subset = find_min_covariance_determinant_subset(x[:, None], 9)
    inliers = x[
        (x - mcd_subset.mean()) ** 2
        / mcd_subset.var()
        * compute_shrinkage_factor(0.6, 4)
        <= chi_squared_quantile(0.975, 4)
    ]
    threshold = chi_squared_quantile(1 - 1e-6, len(FEATURES))
    variance = (
        inliers.var()
        / compute_shrinkage_factor(0.975, 4)
        * 10
        * np.expm1(threshold / 10)
        / threshold
    )
    distances = np.abs(x - inliers.mean()) / variance**0.5

    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = sorted(
        map(tuple, queries.quality_verdicts(spark, str(tmp_path)).collect())
    )
    assert actual == [
        (
            doc_id,
            *compute_expected_metrics(text),
            distance**2 <= threshold,
            pytest.approx(distance),
        )
        for doc_id, (text, distance) in enumerate(zip(texts, distances))
    ]
    assert [row[0] for row in actual if not row[-2]] == [11, 12, 13, 14]


@pytest.mark.parametrize("others", [0, 60])
def test_rejects_low_quality_text_regardless_of_group_size(spark, others):
    noisy_text = generate_text(150, 0).replace(" ", " #$% ")
    rows = [
        (0, noisy_text, "xx", "a"),
        *((n, generate_text(150, n), "xx", "a") for n in range(1, 5)),
    ]
    rows += [(n, generate_text(150, n), "en", "b") for n in range(100, 100 + others)]
    rows += [(5, noisy_text, "alone", None)]
    assert values(
        evaluate_quality(documents(spark, rows)).where("not kept"), "doc_id"
    ) == [0, 5]


def test_fit_is_robust_when_one_third_of_points_are_clustered_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[4, 1.5], [1.5, 1]])
    inliers = rng.multivariate_normal([10, -5], covariance, 4000)
    points = np.vstack([inliers, rng.normal([0, 10], 1, (2000, 2))])
    rows = [(group, (x + group).tolist()) for group in (0, 100) for x in points]
    points_df = materialize(spark.createDataFrame(rows, "group int, x array<double>"))
    fits = fit_robust_covariance(points_df, [0.01, 0.01]).collect()
    assert len(fits) == 2
    for group, center, precision in fits:
        np.testing.assert_allclose(center, inliers.mean(axis=0) + group, atol=0.1)
        np.testing.assert_allclose(
            np.linalg.inv(np.reshape(precision, (2, 2))), covariance, 0.15
        )


def test_detects_outliers_per_language_and_source(spark):
    def make_table_text(seed: int) -> str:
        return generate_text(150, seed).replace(" ", " | ")

    rows = [(n, generate_text(150, n), "en", "books") for n in range(40)]
    rows += [(n, make_table_text(n), "en", "books") for n in range(40, 50)]
    rows += [(n, make_table_text(n), "en", None) for n in range(50, 80)]
    rows += [
        (n, make_table_text(n) if n == 80 else generate_text(150, n), None, f"s{n}")
        for n in range(80, 110)
    ]
    rejected_df = evaluate_quality(documents(spark, rows)).where("not kept")
    assert values(rejected_df, "doc_id") == [*range(40, 50), 80]


def test_flags_excessive_duplicate_lines_or_repeated_words_as_outliers(spark):
    def make_text_with_duplicate_lines(count: int, seed: int) -> str:
        short_lines = generate_text(6, -1).split()
        # Randomize the order so that lines repeat but word trigrams rarely do.
        duplicate_lines = random.Random(seed).choices(short_lines, k=count)
        return "\n".join(
            [generate_text(600, seed, line_words=200), *short_lines, *duplicate_lines]
        )

    def make_text_with_repeated_words(count: int, seed: int) -> str:
        return (
            f"{generate_text(600 - count, seed, 600)} {generate_text(count, seed, 600)}"
        )

    texts = [generate_text(600, n) for n in range(40)]
    texts += [
        make_text_with_duplicate_lines(21, 40),
        make_text_with_repeated_words(120, 41),
    ]
    texts += [
        make_text_with_duplicate_lines(1, 42),
        make_text_with_repeated_words(10, 43),
    ]
    rows = [(n, text, "en", "books") for n, text in enumerate(texts)]
    rejected_df = evaluate_quality(documents(spark, rows)).where("not kept")
    assert values(rejected_df, "doc_id", "base_failed") == [(40, False), (41, False)]


def test_keeps_high_quality_and_rejects_low_quality_documents(spark, dataset):
    labels_df = spark.read.parquet(f"{dataset}/labels.parquet")
    result_df = (
        queries.quality_verdicts(spark, dataset)
        .where("not base_failed")
        .join(labels_df, "doc_id")
    )
    retention_rates = result_df.toPandas().groupby("quality")["kept"].mean()
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.1


def test_chi_squared_quantiles_match_reference_tables():
    assert chi_squared_quantile(0.975, 4) == pytest.approx(11.143, abs=1e-3)
    assert chi_squared_quantile(0.5, 1) == pytest.approx(0.455, abs=1e-3)
