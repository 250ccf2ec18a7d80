"""Test bit-plane arithmetic and k-means against plain integer arithmetic. All vectors are synthetic."""

import math
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from barwright.llm.bit_planes import BitPlanes
from barwright.llm.clustering import KMeansConfig, cluster_embeddings
from barwright.llm.queries import embedding_clusters
from barwright.llm.text import Lists, sizes_to_offsets
from tests.building import values
from tests.llm.corpus import (
    count_row_occurrences,
    make_embedding_table,
    embeddings,
    with_conflicting_columns,
)


def brute_force_kmeans(
    rows, config: KMeansConfig
) -> tuple[list[tuple], list[list[int]]]:
    """Return the (id, cluster, squared distance) of each valid vector, and the final centroids."""
    vectors = [
        (vec_id, [math.floor(config.scale * x) for x in vector])
        for vec_id, vector in rows
        if vector is not None
        and len(vector) == config.dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]

    def init_sort_key(row):
        return row[0] is None, sha256(f"{config.seed}:{row[0]}".encode()).hexdigest()

    def find_nearest_centroid(vector):
        distances = [
            sum((a - b) ** 2 for a, b in zip(vector, centroid))
            for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    centroids = [
        vector for _, vector in sorted(vectors, key=init_sort_key)[: config.clusters]
    ]
    for _ in range(config.passes):
        clusters = [[] for _ in centroids]
        for _, vector in vectors:
            clusters[find_nearest_centroid(vector)[0]].append(vector)
        means = (
            [sum(axis) // len(cluster) for axis in zip(*cluster)]
            for cluster in clusters
        )
        centroids = [mean or previous for mean, previous in zip(means, centroids)]
    return [
        (vec_id, *find_nearest_centroid(vector)) for vec_id, vector in vectors
    ], centroids


def assert_matches_brute_force(spark, rows, config):
    embeddings_df = with_conflicting_columns(embeddings(spark, rows)).repartition(5)
    assignments_df, clusters_df = cluster_embeddings(embeddings_df, config)
    expected, centroids = brute_force_kmeans(rows, config)
    assert count_row_occurrences(
        assignments_df, "vec_id", "cluster", "distance"
    ) == Counter(expected)
    distances_by_cluster = [
        [row[2] for row in expected if row[1] == n] for n in range(len(centroids))
    ]
    actual = values(clusters_df, "centroid", "size", "inertia", by=["cluster"])
    assert actual == [
        (centroid, len(distances), sum(distances))
        for centroid, distances in zip(centroids, distances_by_cluster)
    ]


@given(st.sampled_from([1, 63, 64, 65, 130]), st.integers(0, 27), st.integers(0, 27))
def test_popcount_dot_products_are_exact(dimensions, left_bits, right_bits):
    rng = np.random.default_rng(left_bits)
    left = rng.integers(-(2**left_bits), 2**left_bits, (5, dimensions))
    right = rng.integers(-(2**right_bits), 2**right_bits, (3, dimensions))
    assert np.array_equal(BitPlanes.of(left).dots(BitPlanes.of(right)), left @ right.T)

    serialized = [BitPlanes.of(part).to_lists() for part in (left, right)]
    sizes = np.concatenate([part.sizes for part in serialized])
    lists = Lists(
        np.concatenate([part.values for part in serialized]), sizes_to_offsets(sizes)
    )
    stacked = np.vstack([left, right])
    planes = BitPlanes.from_lists(lists, dimensions)
    assert np.array_equal(planes.squares(), (stacked**2).sum(axis=1))
    assert np.array_equal(planes.total([0, 6])[:dimensions], stacked[0] + stacked[6])


def test_bit_plane_packs_64_components_into_one_word():
    planes = BitPlanes.of(np.array([[-2, 1] + [0] * 61 + [1]]))
    assert planes.words.tolist() == [[[2**63 + 2], [1]]]
    assert planes.weights.tolist() == [1, -2]


def test_query_matches_brute_force_on_edge_case_rows(spark, tmp_path):
    rng = np.random.default_rng(1)
    rows = list(enumerate((rng.normal(size=(150, 64)) / 8).tolist()))
    rows += [(200 + n, rows[0][1]) for n in range(80)] + [
        (300, [0.0] * 64),
        (301, [-1e5] * 64),
    ]
    rows += [(400, None), (401, []), (402, [1.0] * 63), (403, [1.0] * 50_000)]
    rows += [
        (500 + n, [0.5] * 63 + [invalid])
        for n, invalid in enumerate([None, math.nan, -math.inf])
    ]
    pq.write_table(make_embedding_table(rows), tmp_path / "embeddings.parquet")
    assignments, centroids = brute_force_kmeans(rows, KMeansConfig())
    inertias = [
        sum(row[2] for row in assignments if row[1] == cluster) for cluster in range(8)
    ]
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    expected = [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in assignments
    ]
    assert count_row_occurrences(
        embedding_clusters(spark, str(tmp_path)), "*"
    ) == Counter(expected)


def test_handles_ties_empty_clusters_negative_means_and_duplicate_rows(spark):
    points = [[-1.0, 0.0], [1.0, 0.0], [0.0, 0.0], [-0.5, -3.0]]
    rows = (
        [(n, points[n % 4]) for n in range(30)]
        + [(None, [7.0, 7.0])]
        + [(5, points[1])] * 3
    )
    assert_matches_brute_force(
        spark, rows, KMeansConfig(clusters=6, passes=4, dimensions=2, scale=1)
    )


def test_handles_high_dimensions_and_fewer_vectors_than_clusters(spark):
    rows = list(enumerate(np.random.default_rng(2).normal(size=(40, 100)).tolist()))
    assert_matches_brute_force(
        spark, rows, KMeansConfig(clusters=3, passes=2, dimensions=100, seed=9)
    )
    assert_matches_brute_force(spark, rows[:2], KMeansConfig(dimensions=100))


def test_vectors_overflowing_int64_get_null_cluster(spark):
    embeddings_df = embeddings(
        spark, [(1, [1.0]), (2, [3.0]), (3, [1e308]), (4, [-3e38])]
    )
    assignments_df, _ = cluster_embeddings(
        embeddings_df, KMeansConfig(clusters=1, dimensions=1, scale=1)
    )
    actual = values(assignments_df, "cluster", "distance", by=["vec_id"])
    assert actual == [(0, 1), (0, 1), (None, None), (None, None)]


@pytest.mark.parametrize("settings", [{"clusters": 0}, {"clusters": 2**20}])
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        KMeansConfig(**settings)
