"""Detection of crowds: dense clusters in which every pair of vectors is guaranteed to be similar.

Two vectors within half the maximum angle of a center are within that angle of each other. Links
inside a crowd can therefore be counted directly, avoiding a quadratic pairwise search.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from barwright.llm.binary_codes import MAX_CODE_BITS, CosineSimilarityConfig, unit
from barwright.llm.text import Lists

# Maximum sample size for finding centers. The choice of centers affects performance, not results.
SAMPLE_VECTORS = 2048

_MIN_SAMPLED = 8
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class Crowds:
    """Unit-norm ``centers`` keyed by dimension, and the minimum cosine to one for membership."""

    centers: dict[int, np.ndarray]
    min_cosine: float

    @classmethod
    def find(
        cls, vectors: DataFrame, num_vectors: int, config: CosineSimilarityConfig
    ) -> "Crowds":
        """Find crowds of at least a quarter of a bucket among ``num_vectors`` distinct vectors."""
        fraction = min(SAMPLE_VECTORS / max(num_vectors, 1), 1.0)
        sample_df = (
            vectors.select("vector")
            .where(size("vector") <= MAX_CODE_BITS)
            .sample(fraction, 1)
        )
        sample = Lists.from_arrow(sample_df.limit(SAMPLE_VECTORS).toArrow()["vector"])
        min_size = max(fraction * config.bucket_rows / 4, _MIN_SAMPLED)
        centers = {}
        for dimensions in np.unique(sample.sizes).tolist():
            same_dim = sample.take(np.flatnonzero(sample.sizes == dimensions))
            unit_vectors = unit(same_dim.values.reshape(-1, dimensions))
            if dense_centers := _find_dense_centers(
                unit_vectors, config.min_cosine, min_size
            ):
                centers[dimensions] = unit(np.array(dense_centers))
        return cls(centers, math.sqrt((1 + config.min_cosine) / 2) + _ROUNDING_MARGIN)

    def cliques(self, vectors: np.ndarray, node_ids: np.ndarray) -> np.ndarray:
        """Return each vector's clique id: a negative crowd id if it has one, else its node id."""
        dimensions = vectors.shape[1]
        if dimensions not in self.centers:
            return node_ids
        is_member = unit(vectors) @ self.centers[dimensions].T >= self.min_cosine
        crowd_ids = -(dimensions * SAMPLE_VECTORS + is_member.argmax(axis=1))
        return np.where(is_member.any(axis=1), crowd_ids, node_ids)


def _find_dense_centers(
    unit_vectors: np.ndarray, min_cosine: float, min_size: float
) -> list[np.ndarray]:
    """Greedily pick the largest neighbourhoods of at least ``min_size`` and return their means."""
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine
    centers = []
    while (sizes := adjacency.sum(axis=1)).max() >= min_size:
        members = np.flatnonzero(adjacency[sizes.argmax()])
        centers.append(unit_vectors[members].mean(axis=0))
        adjacency[:, members] = False
    return centers
