"""b-bit MinHash (Li and König, 2010): signatures, LSH band keys and similarity comparisons."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_intersect, expr, size

from barwright.llm.text import (
    Lists,
    TextBlock,
    sizes_to_offsets,
    mix64,
    apply_text_udf,
    shingles,
)


@dataclass(frozen=True)
class MinHashConfig:
    """Parameters for MinHash near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``min_percent`` percent. A signature stores the low ``bits`` bits of ``permutations``
    MinHash values. For a pair exactly at the threshold, LSH banding and the signature estimate each
    have a false negative rate of at most ``miss_rate``.
    """

    shingle_words: int = 5
    min_percent: int = 80
    permutations: int = 256
    bits: int = 2
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingles need a word, and min_percent must lie between 1 and 100"
            )
        if self.bits not in (1, 2, 4, 8) or self.permutations * self.bits % 64:
            raise ValueError(
                "a signature has whole 64-bit words, of 1, 2, 4 or 8 bits per minimum"
            )
        if (1 - self.min_percent / 100) ** self.permutations > self.miss_rate:
            raise ValueError("these permutations cannot reach the miss rate")

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The band count and rows per band, using the longest bands that satisfy ``miss_rate``."""
        return next(
            (num_bands, band_size)
            for band_size in range(self.permutations, 0, -1)
            for num_bands in range(1, self.permutations // band_size + 1)
            if (1 - (self.min_percent / 100) ** band_size) ** num_bands
            <= self.miss_rate
        )

    @cached_property
    def min_estimate(self) -> float:
        """The estimated similarity below which a pair is rejected without an exact comparison."""
        num_perm = self.permutations
        p_diff = (1 - self.min_percent / 100) * (1 - 2.0**-self.bits)
        binomial_pmf = (
            math.comb(num_perm, k) * p_diff**k * (1 - p_diff) ** (num_perm - k)
            for k in range(num_perm)
        )
        max_mismatches = sum(
            cdf < 1 - self.miss_rate for cdf in accumulate(binomial_pmf)
        )
        return self.estimate(max_mismatches + 0.5)

    def estimate[Count: (float, np.ndarray, Column)](self, mismatches: Count) -> Count:
        """Estimate similarity from the mismatched field count, correcting for random collisions."""
        return 1 - mismatches / (self.permutations * (1 - 2.0**-self.bits))

    @property
    def field_mask(self) -> np.int64:
        """A bitmask selecting the lowest bit of each field in a 64-bit signature word."""
        return np.uint64(sum(1 << shift for shift in range(0, 64, self.bits))).view(
            np.int64
        )


def sketch(text: Column, config: MinHashConfig) -> Column:
    """Return a struct of the text's ``n_shingles``, packed ``signature`` and LSH ``buckets``."""
    multipliers = mix64(np.arange(1, config.permutations + 1, dtype=np.uint64))
    num_bands, band_size = config.banding
    shifts = np.arange(0, 64, config.bits, dtype=np.uint64)
    signature_words = config.permutations // len(shifts)

    def sketch_block(block: TextBlock) -> pa.Array:
        shingle_sets = _compute_shingle_sets(block, config)
        non_empty = shingle_sets.sizes > 0
        starts = shingle_sets.bounds[:-1][non_empty]
        hashes = shingle_sets.values.astype(np.uint32) | 1
        min_hashes = np.empty((config.permutations, len(starts)), np.uint32)
        permuted = np.empty_like(hashes)
        for row, multiplier in zip(min_hashes, multipliers.astype(np.uint32) | 1):
            np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), starts, out=row
            )
        # The low bits of a product are poorly distributed, so rehash the values before truncating.
        min_hashes = mix64(min_hashes.T + multipliers)
        fields = (min_hashes & (2**config.bits - 1)).reshape(-1, len(shifts))
        signatures = (fields << shifts).sum(axis=1)
        buckets = (
            min_hashes[:, : num_bands * band_size].reshape(-1, band_size).sum(axis=1)
        )
        columns = {
            "n_shingles": shingle_sets.sizes,
            "signature": Lists(
                signatures, sizes_to_offsets(non_empty) * signature_words
            ).to_arrow(),
            "buckets": Lists(
                buckets, sizes_to_offsets(non_empty) * num_bands
            ).to_arrow(),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    return_type = (
        "struct<n_shingles: long, signature: array<long>, buckets: array<long>>"
    )
    return apply_text_udf(sketch_block, return_type, text)


def shingle_set(text: Column, config: MinHashConfig) -> Column:
    """Return the 64-bit hashes of the text's distinct shingles."""
    return apply_text_udf(
        lambda block: _compute_shingle_sets(block, config).to_arrow(),
        "array<long>",
        text,
    )


def estimated_similarity(left: str, right: str, config: MinHashConfig) -> Column:
    """Estimate Jaccard similarity by counting the mismatched fields of two signature columns."""
    folded_xor = " | ".join(
        f"shiftrightunsigned(a ^ b, {shift})" for shift in range(config.bits)
    )
    mismatch_count = f"bit_count(({folded_xor}) & {config.field_mask}L)"
    per_word = f"zip_with({left}, {right}, (a, b) -> {mismatch_count})"
    return config.estimate(
        expr(f"aggregate({per_word}, 0, (sum, count) -> sum + count)")
    )


def meets_jaccard_threshold(left: str, right: str, config: MinHashConfig) -> Column:
    """Check whether the exact Jaccard similarity of two shingle set columns meets the threshold."""
    overlap = size(array_intersect(left, right)).cast("long")
    return 100 * overlap >= config.min_percent * (size(left) - overlap + size(right))


def get_candidate_mask(
    signatures: np.ndarray,
    components: np.ndarray,
    num_probes: int,
    config: MinHashConfig,
) -> np.ndarray:
    """Use signatures to flag the rows whose shingle sets :func:`find_spanning_links` may need."""
    is_candidate = np.zeros(len(signatures), bool)
    for probe in range(num_probes):
        candidates = _find_candidate_matches(probe, signatures, components, config)
        is_candidate[candidates] = True
        is_candidate[probe] |= len(candidates) > 0
    return is_candidate


def find_spanning_links(
    signatures: np.ndarray,
    sets: Lists,
    components: np.ndarray,
    num_probes: int,
    config: MinHashConfig,
) -> Iterator[tuple[int, int]]:
    """Yield links from each of the first ``num_probes`` rows to later rows that match it.

    Candidates are prefiltered by signature, then verified by exact Jaccard similarity. Rows already
    connected through ``components`` or an earlier link are skipped, so there are fewer links than
    rows.
    """
    components = components.copy()
    vocabulary, codes = np.unique(sets.values, return_inverse=True)
    encoded_sets = Lists(codes, sets.bounds)
    sizes = sets.sizes
    in_probe = np.zeros(len(vocabulary), bool)
    for probe in range(num_probes):
        candidates = _find_candidate_matches(probe, signatures, components, config)
        if not len(candidates):
            continue
        probe_set = codes[sets.bounds[probe] : sets.bounds[probe + 1]]
        candidate_sets = encoded_sets.take(candidates)
        in_probe[probe_set] = True
        overlap = candidate_sets.sums(in_probe[candidate_sets.values])
        in_probe[probe_set] = False
        matches = candidates[
            100 * overlap
            >= config.min_percent * (len(probe_set) + sizes[candidates] - overlap)
        ]
        matched_components, first_indices = np.unique(
            components[matches], return_index=True
        )
        components[np.isin(components, matched_components)] = components[probe]
        yield from ((probe, other) for other in matches[first_indices].tolist())


def _find_candidate_matches(
    probe: int, signatures: np.ndarray, components: np.ndarray, config: MinHashConfig
) -> np.ndarray:
    """Return the indices of later rows in other components that pass the signature filter."""
    candidates = probe + np.flatnonzero(components[probe:] != components[probe])
    xor = folded_xor = signatures[candidates] ^ signatures[probe]
    for shift in range(1, config.bits):
        folded_xor = folded_xor | xor >> shift
    mismatches = np.bitwise_count((folded_xor & config.field_mask).view(np.uint64)).sum(
        axis=1
    )
    return candidates[config.estimate(mismatches) >= config.min_estimate]


def _compute_shingle_sets(block: TextBlock, config: MinHashConfig) -> Lists:
    block = block.ascii_lower()
    return shingles(block.hashes(*block.words), config.shingle_words).as_sets()
