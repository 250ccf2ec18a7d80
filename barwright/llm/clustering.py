"""K-means clustering in exact integer arithmetic, with distances from bit-plane popcounts.

Only the vectors and the centroids are rounded, both down, so the result is deterministic regardless
of row order or hardware.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    count,
    expr,
    lit,
    nvl2,
    posexplode,
    sha2,
    size,
    try_sum,
    xxhash64,
    zeroifnull,
)

from barwright.llm.bit_planes import BitPlanes
from barwright.llm.memory import releasing
from barwright.llm.text import Lists
from barwright.plans.scratch import materialize
from barwright.rules import require_positive

# The squared distance between two vectors below this squared norm fits in 63 bits.
MAX_SQUARED_LENGTH = 2e18

# The centroids are sent to every task, so their total number of components is capped.
MAX_CENTROID_COMPONENTS = 2**22

# Distances are computed in blocks of about this many words, so each block fits in the CPU cache.
_BLOCK_WORDS = 2**16


@dataclass(frozen=True)
class KMeansConfig:
    """Settings for ``passes`` iterations of Lloyd's algorithm on vectors of ``floor(scale * x)``.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``.
    """

    clusters: int = 8
    passes: int = 10
    dimensions: int = 64
    scale: int = 1024
    seed: int = 3

    def __post_init__(self) -> None:
        require_positive(
            clusters=self.clusters, dimensions=self.dimensions, scale=self.scale
        )
        if self.clusters * self.dimensions > MAX_CENTROID_COMPONENTS:
            raise ValueError(
                f"centroids may have {MAX_CENTROID_COMPONENTS} components in all"
            )


class ClusteringResult(NamedTuple):
    """Cluster assignments and per-cluster statistics.

    ``members`` has each ``vec_id`` with its ``cluster`` and its squared ``distance``. ``clusters``
    has each ``cluster`` with its ``centroid``, ``size`` and ``inertia``, the sum of its distances.
    """

    members: DataFrame
    clusters: DataFrame


def cluster_embeddings(
    embeddings: DataFrame, config: KMeansConfig = KMeansConfig()
) -> ClusteringResult:
    """Run k-means on the rows (``vec_id``, ``embedding``) that have a complete, finite vector.

    Each iteration assigns every vector to its nearest centroid, breaking ties by lowest index, and
    updates the centroid of each non-empty cluster to the floor of its mean. A final pass assigns
    the vectors to the resulting centroids.

    Vectors that are null, have the wrong dimension, or contain a null or non-finite component are
    dropped. A vector whose norm is too large for 64-bit distances is excluded from training and
    gets a null cluster and distance; an inertia that overflows 64 bits is also null. Duplicate rows
    all count, null ids are picked last as initial centroids, and other columns are ignored. The
    number of clusters is capped at the number of vectors, and empty input gives two empty tables.

    The bit planes are packed and materialized once. Each iteration reads them without a shuffle,
    and each task emits only its partial sums per cluster.
    """
    packed = materialize(_pack_embeddings(embeddings, config))
    vectors = packed.where("in_range")
    centroids = _initialize_centroids(vectors, config)
    for _ in range(config.passes):
        previous = centroids
        centroids = _update_centroids(vectors, centroids)
        if np.array_equal(previous, centroids):
            break
    out_of_range = packed.where("not in_range").select("vec_id")
    members = materialize(
        _assign_clusters(vectors, centroids).unionByName(
            out_of_range, allowMissingColumns=True
        )
    )
    centroid_columns = {
        "cluster": pa.array(range(len(centroids)), pa.int32()),
        "centroid": pa.array(centroids.tolist(), pa.list_(pa.int64())),
    }
    cluster_stats = members.groupBy("cluster").agg(
        count("*").alias("size"), try_sum("distance").alias("inertia")
    )
    clusters = (
        embeddings.sparkSession.createDataFrame(pa.table(centroid_columns))
        .join(cluster_stats, "cluster", "left")
        .withColumns(
            {"size": zeroifnull("size"), "inertia": nvl2("size", "inertia", lit(0))}
        )
    )
    return ClusteringResult(members, clusters)


def _pack_embeddings(embeddings: DataFrame, config: KMeansConfig) -> DataFrame:
    ((_, id_type),) = embeddings.select("vec_id").dtypes

    @releasing
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = Lists.from_arrow(batch["embedding"]).values.reshape(
                -1, config.dimensions
            )
            is_finite = np.isfinite(vectors).all(axis=1)
            with np.errstate(over="ignore"):
                scaled = np.floor(config.scale * vectors[is_finite])
                in_range = np.square(scaled).sum(axis=1) < MAX_SQUARED_LENGTH
            planes = BitPlanes.of(
                np.where(in_range[:, None], scaled, 0).astype(np.int64)
            )
            ids = batch.drop_columns("embedding").filter(is_finite)
            columns = [*ids.columns, planes.to_lists().to_arrow(), in_range]
            yield pa.record_batch(columns, ["vec_id", "hash", "planes", "in_range"])

    return (
        embeddings.select("vec_id", col("embedding").cast("array<double>"))
        .where(size("embedding") == config.dimensions)
        .withColumn("hash", xxhash64("embedding"))
        .mapInArrow(
            pack, f"vec_id {id_type}, hash long, planes array<long>, in_range boolean"
        )
    )


def _initialize_centroids(vectors: DataFrame, config: KMeansConfig) -> np.ndarray:
    sort_key = sha2(concat(lit(f"{config.seed}:"), col("vec_id").cast("string")), 256)
    ordered = vectors.withColumn("draw", sort_key).orderBy(
        asc_nulls_last("draw"), "hash"
    )
    packed = pa.array(
        [row.planes for row in ordered.take(config.clusters)], pa.list_(pa.int64())
    )
    planes = BitPlanes.from_lists(Lists.from_arrow(packed), config.dimensions)
    unpacked = [planes.total([row])[: config.dimensions] for row in range(len(packed))]
    return np.array(unpacked, np.int64).reshape(-1, config.dimensions)


def _iter_centroid_distances(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, BitPlanes, np.ndarray]]:
    """Yield blocks with their planes and squared centroid distances, minus their squared norms."""
    centroid_planes = BitPlanes.of(centroids)
    squared_norms = centroid_planes.squares()
    block_rows = _BLOCK_WORDS // (centroid_planes.words.size + 1) + 1
    for batch in batches:
        for block in (
            batch.slice(start, block_rows) for start in range(0, len(batch), block_rows)
        ):
            planes = BitPlanes.from_lists(
                Lists.from_arrow(block["planes"]), centroids.shape[1]
            )
            yield block, planes, squared_norms - 2 * planes.dots(centroid_planes)


def _update_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one iteration of Lloyd's algorithm and return the updated centroids."""

    @releasing
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(centroids)
        sizes = np.zeros(len(centroids), np.int64)
        for _, planes, distances in _iter_centroid_distances(batches, centroids):
            nearest = distances.argmin(axis=1)
            sizes += np.bincount(nearest, minlength=len(sizes))
            for cluster in np.unique(nearest):
                sums[cluster] += planes.total(nearest == cluster)[: sums.shape[1]]
        if len(nonempty := np.flatnonzero(sizes)):
            yield pa.record_batch(
                {
                    "cluster": nonempty,
                    "size": sizes[nonempty],
                    "sums": list(sums[nonempty]),
                }
            )

    means = (
        vectors.select("planes")
        .mapInArrow(compute_partial_sums, "cluster long, size long, sums array<long>")
        .select("cluster", "size", posexplode("sums").alias("axis", "part"))
        .groupBy("cluster", "axis")
        .agg(
            expr("sum(cast(part as decimal(28))) as total"), F.sum("size").alias("size")
        )
        .selectExpr("cluster", "axis", "(total - pmod(total, size)) div size as mean")
        .toArrow()
    )
    updated = centroids.copy()
    updated[means["cluster"].to_numpy(), means["axis"].to_numpy()] = means[
        "mean"
    ].to_numpy()
    return updated


def _assign_clusters(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    ((_, id_type),) = vectors.select("vec_id").dtypes

    @releasing
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, planes, distances in _iter_centroid_distances(batches, centroids):
            yield pa.record_batch(
                {
                    "vec_id": block["vec_id"],
                    "cluster": distances.argmin(axis=1).astype(np.int32),
                    "distance": distances.min(axis=1) + planes.squares(),
                }
            )

    schema = f"vec_id {id_type}, cluster int, distance long"
    return vectors.select("vec_id", "planes").mapInArrow(assign, schema)
