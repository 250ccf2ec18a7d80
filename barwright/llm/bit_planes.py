"""Integer vectors as bit planes, on which a dot product is a weighted sum of AND-popcounts."""

from dataclasses import dataclass

import numpy as np

from barwright.llm.text import Lists

WORD_BITS = 64


@dataclass(frozen=True)
class BitPlanes:
    """``words[v, p, w]`` holds bit ``p`` of 64 components of vector ``v``, starting at ``64 * w``.

    Components are in two's complement, so the last plane holds sign bits and has a negative weight.
    """

    words: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "BitPlanes":
        """Pack the rows of an integer matrix into the fewest planes that cover its value range."""
        num_planes = (
            int(max(vectors.max(initial=0), ~vectors.min(initial=0))).bit_length() + 1
        )
        padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % WORD_BITS)))
        bits = ((padded >> plane & 1).astype(bool) for plane in range(num_planes))
        packed = [np.packbits(plane, axis=1, bitorder="little") for plane in bits]
        return cls(np.stack(packed, axis=1).view(np.uint64))

    @classmethod
    def from_lists(cls, lists: Lists, dimensions: int) -> "BitPlanes":
        """Invert :meth:`to_lists`, sign-extending vectors that have fewer planes."""
        num_words = -(-dimensions // WORD_BITS)
        planes = lists.values.view(np.uint64).reshape(-1, num_words)
        plane_counts = lists.sizes // num_words
        plane_indices = np.minimum(
            np.arange(plane_counts.max(initial=1)), plane_counts[:, None] - 1
        )
        return cls(planes[lists.bounds[:-1, None] // num_words + plane_indices])

    def to_lists(self) -> Lists:
        num_vectors, num_planes, num_words = self.words.shape
        return Lists(
            self.words.ravel(), np.arange(num_vectors + 1) * num_planes * num_words
        )

    @property
    def weights(self) -> np.ndarray:
        powers = 1 << np.arange(self.words.shape[1])
        return np.append(powers[:-1], -powers[-1])

    def dots(self, other: "BitPlanes") -> np.ndarray:
        """Return exact pairwise dot products with ``other``, one row per vector in ``self``."""
        return self._products(other.words[None], other.weights)

    def squares(self) -> np.ndarray:
        """Return the exact squared norm of each vector."""
        return self._products(self.words[:, None], self.weights)[:, 0]

    def total(self, selection: np.ndarray) -> np.ndarray:
        """Return the sum of the selected vectors, zero-padded to a word boundary."""
        bits = np.unpackbits(
            self.words[selection].view(np.uint8), axis=2, bitorder="little"
        )
        return self.weights @ bits.sum(axis=0, dtype=np.int64)

    def _products(
        self, other_words: np.ndarray, other_weights: np.ndarray
    ) -> np.ndarray:
        popcounts = (
            np.bitwise_count(plane[:, None, None] & other_words)
            for plane in self.words.swapaxes(0, 1)
        )
        return sum(
            np.einsum("vopw,p->vo", counts, weight * other_weights)
            for weight, counts in zip(self.weights, popcounts)
        )
