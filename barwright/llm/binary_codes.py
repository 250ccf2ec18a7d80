"""Binary codes of randomly rotated vectors, with correction factors (Gao and Long, 2024).

A code holds the signs of a rotated unit vector, and its factor is the cosine between the two. The
code divided by its factor equals the vector in expectation over all rotations. Each vector gets two
codes from independent rotations, so the dot product of one vector's first estimate and another's
second is an unbiased estimate of their cosine, with an error bound that depends only on the factors.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

from barwright.rules import require_positive

# Shorter vectors are padded to this many components, which makes their codes more precise.
MIN_CODE_BITS = 256

# Longer vectors are first reduced to this many components, as rotation matrices grow quadratically.
MAX_CODE_BITS = 1024

# A plain dict, because a function wrapped in ``functools.cache`` cannot be serialized with a task.
_ROTATION_CACHE: dict[tuple[int, int], np.ndarray] = {}
_MAX_CACHED_ROTATIONS = 8


@dataclass(frozen=True)
class CosineSimilarityConfig:
    """Settings for finding vector pairs with a cosine similarity of at least ``min_cosine``.

    Banding and confidence bounds together miss a pair exactly at the threshold with probability
    ``miss_rate``, and more similar pairs far less often. A bucket holds up to about ``bucket_rows``
    unrelated vectors, and a task compares two tiles of about ``tile_rows`` rows.
    """

    min_cosine: float = 0.9
    miss_rate: float = 1e-6
    bucket_rows: int = 1024
    tile_rows: int = 1536
    seed: int = 0

    def __post_init__(self) -> None:
        require_positive(bucket_rows=self.bucket_rows, tile_rows=self.tile_rows)
        if not (0 < self.min_cosine < 1 and 0 < self.miss_rate < 1):
            raise ValueError("min_cosine and miss_rate must lie between 0 and 1")

    @property
    def deviations(self) -> float:
        """The z-score of a confidence bound. A pair's four bounds share half of the miss rate."""
        return -NormalDist().inv_cdf(self.miss_rate / 8)


@dataclass(frozen=True)
class Codes:
    """``words[v, w, c]`` is word ``w`` of code ``c`` of vector ``v``, with ``factors[v, c]``."""

    words: np.ndarray
    factors: np.ndarray
    dimensions: int
    seed: int

    @classmethod
    def of(cls, vectors: np.ndarray, seed: int) -> "Codes":
        """Encode the rows of a matrix. All rows must be nonzero."""
        dimensions = vectors.shape[1]
        rotated = unit(reduce_dimensions(vectors, seed)).astype(
            np.float32
        ) @ _get_rotations(dimensions, seed)
        words = np.packbits(rotated > 0, axis=2, bitorder="little").view(np.uint64)
        factors = np.abs(rotated).sum(axis=2) / math.sqrt(rotated.shape[2])
        return cls(words.transpose(1, 2, 0), factors.T, dimensions, seed)

    def estimates(self) -> np.ndarray:
        """Return unbiased estimates of the unit vectors, one matrix for each of the two codes."""
        packed = np.ascontiguousarray(self.words.transpose(2, 0, 1)).view(np.uint8)
        signs = np.unpackbits(packed, axis=2, bitorder="little") * np.float32(2) - 1
        scales = self.factors.T[:, :, None] * math.sqrt(signs.shape[2])
        return (
            signs @ _get_rotations(self.dimensions, self.seed).swapaxes(1, 2) / scales
        )

    def may_be_close(
        self, left: slice, right: slice, config: CosineSimilarityConfig
    ) -> np.ndarray:
        """Return a mask of the ``left`` x ``right`` pairs whose confidence bounds allow a match.

        A code's error points in a uniformly random direction orthogonal to its vector. So the dot
        product of one vector's first estimate and a similar vector is at least ``lower_bounds``,
        and replacing that vector with its second estimate lowers the product by at most
        ``orthogonal_norms * errors[1]``. A pair must pass in both directions.
        """
        first, second = self.estimates()
        min_cosine = config.min_cosine
        num_bits = 64 * self.words.shape[1]
        errors = config.deviations * np.sqrt(
            np.abs(self.factors.T**-2 - 1) / (num_bits - 1)
        )
        lower_bounds = min_cosine - errors[0] * math.sqrt(1 - min_cosine**2)
        orthogonal_norms = np.sqrt(
            np.abs(np.square(first).sum(axis=1) - np.maximum(lower_bounds, 0) ** 2)
        )
        probes = np.column_stack([first, orthogonal_norms, -lower_bounds])
        targets = np.column_stack([second, errors[1], np.ones_like(lower_bounds)])
        rejected = probes[left] @ targets[right].T < 0
        return ~(
            rejected
            | (rejected.T if right is left else targets[left] @ probes[right].T < 0)
        )


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale rows by powers of two, which is exact, to avoid overflow or underflow when squaring."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def reduce_dimensions(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Sum random groups of components with random signs, approximately preserving angles."""
    dimensions = vectors.shape[1]
    if dimensions <= MAX_CODE_BITS:
        return vectors
    rng = np.random.default_rng([seed, dimensions])
    shuffled = unit(vectors)[:, rng.permutation(dimensions)] * rng.choice(
        [-1, 1], dimensions
    )
    return np.add.reduceat(
        shuffled, np.arange(MAX_CODE_BITS) * dimensions // MAX_CODE_BITS, axis=1
    )


def _get_rotations(dimensions: int, seed: int) -> np.ndarray:
    key = min(dimensions, MAX_CODE_BITS), seed
    if key not in _ROTATION_CACHE:
        if len(_ROTATION_CACHE) == _MAX_CACHED_ROTATIONS:
            _ROTATION_CACHE.popitem()
        _ROTATION_CACHE[key] = _generate_orthonormal_rows(*key)
    return _ROTATION_CACHE[key]


def _generate_orthonormal_rows(num_rows: int, seed: int) -> np.ndarray:
    """Return the first ``num_rows`` rows of two independent, uniformly random rotation matrices."""
    rng = np.random.default_rng([seed, num_rows])
    num_bits = max(MIN_CODE_BITS, num_rows + -num_rows % 64)
    rotations = np.empty((2, num_rows, num_bits), np.float32)
    for rotation in rotations:
        q, r = np.linalg.qr(rng.standard_normal((num_bits, num_rows)))
        rotation[:] = (q * np.sign(r.diagonal())).T
    return rotations
