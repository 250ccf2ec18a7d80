"""Locality-sensitive hashing by direction (concomitant hashing; Eshghi and Rajaram, 2008).

A vector hashes to the random direction onto which its projection is largest. Similar vectors
collide far more often than under sign-bit hashing with the same number of buckets, so fewer bands
are needed to find them. The directions are Gaussian, so the collision probability depends only on
the cosine similarity and the bands are mutually independent.
"""

import math
from dataclasses import dataclass

import numpy as np

from barwright.llm.binary_codes import CosineSimilarityConfig, reduce_dimensions, unit

MIN_BUCKETS = 16

# Each direction costs a projection, so larger bucket counts combine several hashes instead.
MAX_DIRECTIONS = 512

_NORMAL_GRID = np.linspace(-6, 6, 1201)


@dataclass(frozen=True)
class Bands:
    """``count`` LSH bands, each combining ``picks`` hashes over ``directions`` projections."""

    count: int
    picks: int
    directions: int
    seed: int

    @classmethod
    def plan(cls, num_vectors: int, config: CosineSimilarityConfig) -> "Bands":
        """Choose enough buckets for ``num_vectors`` and enough bands to meet half the miss rate.

        Directions with larger norms are selected more often, so the mean bucket size is set to half
        the limit to allow for skew.
        """
        num_buckets = max(2 * num_vectors / config.bucket_rows, MIN_BUCKETS)
        hashes_per_band = math.ceil(math.log(num_buckets, MAX_DIRECTIONS))
        num_directions = math.ceil(num_buckets ** (1 / hashes_per_band))
        p_collision = (
            collision_probability(config.min_cosine, num_directions) ** hashes_per_band
        )
        num_bands = math.ceil(math.log(config.miss_rate / 2) / math.log1p(-p_collision))
        return cls(num_bands, hashes_per_band, num_directions, config.seed)

    @property
    def early(self) -> int:
        """The number of bands in the first sixth, where nearly all similar pairs collide."""
        return math.ceil(self.count / 6)

    def labels(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket label of each row in each band. All rows must be nonzero."""
        unit_vectors = unit(reduce_dimensions(vectors, self.seed)).astype(np.float32)
        shape = unit_vectors.shape[1], self.directions
        rng = np.random.default_rng([self.seed, *shape])
        labels = np.zeros((len(unit_vectors), self.count), np.int32)
        for band in np.repeat(range(self.count), self.picks):
            hashes = (unit_vectors @ rng.standard_normal(shape, np.float32)).argmax(
                axis=1
            )
            labels[:, band] = labels[:, band] * self.directions + hashes
        return labels


def collision_probability(cosine: float, num_directions: int) -> float:
    """Estimate the probability that two vectors at this cosine hash to the same direction.

    Their projections are bivariate normal pairs with that correlation. They collide if one pair
    exceeds all others in both coordinates. This is integrated over a grid on which ties count as
    misses, so the result is a slight underestimate.
    """
    x, y = _NORMAL_GRID[:, None], _NORMAL_GRID
    mass = np.exp((2 * cosine * x * y - x**2 - y**2) / (2 - 2 * cosine**2))
    mass /= mass.sum()
    cdf = mass.cumsum(axis=0).cumsum(axis=1)[:-1, :-1]
    return num_directions * float((mass[1:, 1:] * cdf ** (num_directions - 1)).sum())
