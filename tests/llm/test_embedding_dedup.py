"""Test binary codes and embedding deduplication against brute force. All vectors are synthetic."""

import math
from collections import Counter

import numpy as np
import pytest

from barwright.llm import embedding_dedup
from barwright.llm.binary_codes import CosineSimilarityConfig, Codes, unit
from barwright.llm.direction_bands import Bands, collision_probability
from barwright.llm.embedding_dedup import find_near_duplicate_embeddings
from tests.building import override_skew_threshold
from tests.llm.corpus import count_row_occurrences, embeddings, with_conflicting_columns


def make_random_unit_vectors(count: int, seed: int, dimensions: int = 64) -> np.ndarray:
    return unit(np.random.default_rng(seed).normal(size=(count, dimensions)))


def make_vectors_at_cosines(
    vectors: np.ndarray, cosines: np.ndarray | float, seed: int = 99
) -> np.ndarray:
    """For each unit vector, return another with exactly the given cosine similarity to it."""
    noise = make_random_unit_vectors(len(vectors), seed, vectors.shape[1])
    orthogonal = unit(noise - vectors * np.vecdot(noise, vectors)[:, None])
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def brute_force_dedup(vectors: np.ndarray, min_cosine: float = 0.9) -> Counter:
    adjacency = unit(vectors) @ unit(vectors).T >= min_cosine
    roots = np.arange(len(vectors))
    while not np.array_equal(
        roots, next_roots := np.where(adjacency, roots, len(roots)).min(axis=1)
    ):
        roots = next_roots
    degrees = adjacency.sum(axis=1) - 1
    return Counter(
        (n, int(degrees[n]), int(root), bool(n == root)) for n, root in enumerate(roots)
    )


def groups(
    spark,
    vectors: np.ndarray,
    config: CosineSimilarityConfig = CosineSimilarityConfig(),
) -> Counter:
    embeddings_df = embeddings(spark, enumerate(vectors.tolist())).repartition(4)
    return count_row_occurrences(
        find_near_duplicate_embeddings(embeddings_df, config), "*"
    )


@pytest.fixture
def suspects(monkeypatch) -> list:
    """Capture the DataFrame of candidate nodes whose vectors are fetched for verification."""
    captured_dfs = []
    original_confirmed = embedding_dedup._confirmed
    monkeypatch.setattr(
        embedding_dedup,
        "_confirmed",
        lambda *args: captured_dfs.append(args[0]) or original_confirmed(*args),
    )
    return captured_dfs


@pytest.mark.parametrize("cosine", [0.0, 0.5, 0.9])
def test_cosine_estimate_is_unbiased_over_rotations(cosine):
    pair = np.vstack(
        [
            anchor := make_random_unit_vectors(1, 0, 16),
            make_vectors_at_cosines(anchor, cosine),
        ]
    )
    estimates = (Codes.of(pair, seed).estimates() for seed in range(600))
    products = [first[0] @ second[1] for first, second in estimates]
    assert np.mean(products) == pytest.approx(cosine, abs=0.01)


@pytest.mark.parametrize("dimensions", [3, 64, 300])
def test_bounds_and_bands_meet_miss_rate_at_threshold(dimensions):
    config = CosineSimilarityConfig(miss_rate=0.1)
    count = 3000
    anchors = make_random_unit_vectors(count, 1, dimensions)
    vectors = np.vstack([anchors, make_vectors_at_cosines(anchors, 0.9)])
    codes = Codes.of(vectors, 0)
    passes_filter = codes.may_be_close(
        slice(count), slice(count, None), config
    ).diagonal()
    labels = Bands.plan(10**7, config).labels(vectors).T
    shares_bucket = (labels[:, :count] == labels[:, count:]).any(axis=0)
    assert (
        passes_filter.mean() >= 0.95 and (passes_filter & shares_bucket).mean() >= 0.9
    )


@pytest.mark.parametrize(
    ("cosine", "directions", "dimensions"),
    [(0.9, 16, 2), (0.9, 400, 64), (0.5, 50, 300)],
)
def test_collision_probability_matches_observed_rate(cosine, directions, dimensions):
    anchors = make_random_unit_vectors(500, 2, dimensions)
    bands = Bands(400, 1, directions, 0)
    observed_rate = np.mean(
        bands.labels(anchors) == bands.labels(make_vectors_at_cosines(anchors, cosine))
    )
    assert collision_probability(cosine, directions) == pytest.approx(
        observed_rate, abs=0.015
    )


def test_band_plan_bounds_bucket_size_and_band_count():
    config = CosineSimilarityConfig(bucket_rows=100)
    count = 40_000
    for labels in (
        Bands.plan(count, config).labels(make_random_unit_vectors(count, 2)).T
    ):
        assert np.bincount(labels)[labels].mean() <= config.bucket_rows
    assert Bands.plan(10**9, CosineSimilarityConfig()).count < 150


def test_pairs_are_counted_once_across_bands_and_passes(spark, monkeypatch, suspects):
    monkeypatch.setattr(embedding_dedup, "BANDS_PER_PASS", 16)
    vectors = np.vstack(
        [
            anchors := make_random_unit_vectors(400, 10),
            make_vectors_at_cosines(anchors, 0.901),
        ]
    )
    assert groups(
        spark, vectors, CosineSimilarityConfig(bucket_rows=16)
    ) == brute_force_dedup(vectors)
    assert len(vectors) < suspects[0].count() < 3 * len(vectors)


def test_near_threshold_pairs_and_chains_match_brute_force(spark, suspects):
    anchors = make_random_unit_vectors(2500, 3)
    chain = [make_random_unit_vectors(1, 4)]
    for step in range(40):
        chain.append(make_vectors_at_cosines(chain[-1], 0.92, seed=100 + step))
    neighbors = make_vectors_at_cosines(
        anchors[:600], np.repeat([0.9 + 1e-9, 0.9 - 1e-9], 300)
    )
    vectors = np.vstack([anchors, 3 * neighbors, *chain])
    assert groups(spark, vectors) == brute_force_dedup(vectors)
    assert (
        suspects[0].select("node").distinct().count()
        < 2 * len(neighbors) + len(chain) + 20
    )


def test_skewed_duplicates_and_clusters_match_brute_force_with_small_tiles(spark):
    centers = make_random_unit_vectors(3, 5)
    uniform = np.random.default_rng(6).uniform
    duplicates, tight, loose = (np.repeat([center], 300, axis=0) for center in centers)
    tight = make_vectors_at_cosines(tight, uniform(0.97, 1, 300))
    loose = make_vectors_at_cosines(loose, uniform(0.9, 0.99, 300))
    vectors = np.vstack(
        [
            make_random_unit_vectors(200, 7),
            duplicates,
            tight,
            loose,
            tight[:9],
            loose[:9],
        ]
    )
    with override_skew_threshold(spark, 200):
        actual = groups(
            spark, vectors, CosineSimilarityConfig(bucket_rows=32, tile_rows=64)
        )
    assert actual == brute_force_dedup(vectors)


def test_dense_cluster_is_grouped_without_pairwise_verification(spark, suspects):
    cluster = make_vectors_at_cosines(
        np.repeat(make_random_unit_vectors(1, 8), 6000, axis=0), 0.99
    )
    assert groups(spark, cluster) == Counter((n, 5999, 0, n == 0) for n in range(6000))
    assert suspects[0].isEmpty()


def test_handles_edge_case_rows(spark):
    long_vector = make_random_unit_vectors(1, 9, 9000)
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        *[
            (20, [1e300, 1e300]),
            (21, [1e-310, 1e-310]),
            (None, [2.0, 2.0]),
            (22, [1.0, 1.0, 0.0]),
        ],
        *[(30, [1.0, 0.0, 0.0, 0.0]), (31, [9.0, 3.0, 3.0, 1.0])],
        *[(40, [-5.0])] * 2,
        *[
            (41, [5.0]),
            (None, None),
            (50, long_vector[0].tolist()),
            (51, make_vectors_at_cosines(long_vector, 0.91)[0].tolist()),
        ],
    ]
    result_df = find_near_duplicate_embeddings(
        with_conflicting_columns(embeddings(spark, rows))
    )
    assert count_row_occurrences(result_df, "*") == Counter(
        [
            *(
                (vec_id, 0, vec_id, True)
                for vec_id in (*range(len(invalid_vectors)), 22, 41, None)
            ),
            *[(20, 2, 20, True), (21, 2, 20, False), (None, 2, 20, False)],
            *[
                (30, 1, 30, True),
                (31, 1, 30, False),
                (50, 1, 50, True),
                (51, 1, 50, False),
            ],
            *[(40, 1, 40, True)] * 2,
        ]
    )
