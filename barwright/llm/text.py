"""Words, lines and shingles of a batch of texts, as NumPy arrays inside a task."""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from barwright.llm.memory import releasing

# The characters that separate words: space, tab, line feed, vertical tab, form feed and return.
WHITESPACE = " \t\n\v\f\r"

# Texts are worked on in blocks of about this size, so that temporary arrays stay in the CPU cache.
BLOCK_BYTES = 2**19

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_table(members: bytes) -> bytes:
    """A table for :meth:`TextBlock.marks`."""
    return bytes(byte in members for byte in range(256))


_WHITESPACE_TABLE = build_byte_table(WHITESPACE.encode())
_ASCII_NON_WORD_TABLE = build_byte_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the constants of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these sizes begin, followed by their total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The concatenation of ``range(start, start + size)`` for each pair."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


class Lists(NamedTuple):
    """One list of numbers per row: row ``i`` has ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> "Lists":
        sizes = pc.list_value_length(lists).fill_null(0)
        return cls(
            np.asarray(pc.list_flatten(lists)), sizes_to_offsets(np.asarray(sizes))
        )

    @classmethod
    def joined(cls, parts: Sequence["Lists"]) -> "Lists":
        sizes = np.concatenate([part.sizes for part in parts])
        return cls(
            np.concatenate([part.values for part in parts]), sizes_to_offsets(sizes)
        )

    def to_arrow(self) -> pa.Array:
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), values)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def sums(self, amounts: np.ndarray) -> np.ndarray:
        """Per row, the total of whole ``amounts``, of which there is one for each value."""
        return np.diff(sizes_to_offsets(amounts)[self.bounds])

    def section(self, rows: slice) -> "Lists":
        bounds = self.bounds[rows.start : rows.stop + 1]
        return Lists(self.values[bounds[0] : bounds[-1]], bounds - bounds[0])

    def take(self, rows: np.ndarray) -> "Lists":
        starts = self.bounds[rows]
        sizes = self.bounds[rows + 1] - starts
        return Lists(self.values[concat_ranges(starts, sizes)], sizes_to_offsets(sizes))

    def where(self, keep: np.ndarray) -> "Lists":
        kept = np.flatnonzero(keep)
        return Lists(self.values[kept], np.searchsorted(kept, self.bounds))

    def as_sets(self) -> "Lists":
        """Each row's distinct values, in ascending order."""
        values = self.values.copy()
        for row in np.split(values, self.bounds[1:-1]):
            row.sort()
        fresh = np.ones(len(values) + 1, bool)
        fresh[1:-1] = values[1:] != values[:-1]
        fresh[self.bounds] = True
        return Lists(values, self.bounds).where(fresh[:-1])


@dataclass(frozen=True)
class TextBlock:
    """Whole texts in UTF-8, each followed by a line feed; text ``i`` begins at ``bounds[i]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TextBlock":
        pieces = [
            (text or b"") + b"\n" for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return cls(b"".join(pieces), sizes_to_offsets([len(piece) for piece in pieces]))

    def ascii_lower(self) -> "TextBlock":
        return TextBlock(self.data.lower(), self.bounds)

    def marks(self, members: bytes) -> np.ndarray:
        """For each byte, whether it is in a :func:`byte_set`."""
        return np.frombuffer(self.data.translate(members), bool)

    def count(self, places: np.ndarray) -> np.ndarray:
        """Per text, how many of these ascending byte offsets lie in it."""
        return np.diff(np.searchsorted(places, self.bounds))

    def between(self, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs between ``separators``, which include the line feed."""
        return _find_runs_between_separators(self.marks(separators))

    def alphanumeric_runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of letters, digits and combining marks, in any script."""
        data = np.frombuffer(self.data, np.uint8)
        separating = self.marks(_ASCII_NON_WORD_TABLE).copy()
        places = np.flatnonzero(data >= 0x80)
        others = data[places].tobytes().decode(errors="surrogateescape")
        points = np.frombuffer(others.encode("utf-32-le", "surrogatepass"), "<u4")
        distinct, kinds = np.unique(points, return_inverse=True)
        characters = list(map(chr, distinct.tolist()))
        sizes = np.array(
            [len(each.encode(errors="surrogateescape")) for each in characters], int
        )
        parts = np.array(
            [unicodedata.category(each)[0] not in "LMN" for each in characters], bool
        )
        separating[places] = np.repeat(parts[kinds], sizes[kinds])
        return _find_runs_between_separators(separating)

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        return self.between(_WHITESPACE_TABLE)

    @cached_property
    def continuations(self) -> np.ndarray:
        """The offsets of the bytes that do not begin a code point."""
        return np.flatnonzero(np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> Lists:
        """Per text, a 64-bit hash of each of these spans, read eight bytes at a time."""
        padded = np.frombuffer(self.data + bytes(8), np.uint8)
        eights = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        steps = (ends - starts + 7) >> 3
        firsts = sizes_to_offsets(steps)
        places = np.arange(0, 8 * firsts[-1], 8) + np.repeat(
            starts - 8 * firsts[:-1], steps
        )
        left = np.repeat(ends, steps) - places
        chunks = eights[places] & _LOW_BYTE_MASKS[np.minimum(left, 8)]
        totals = np.zeros(len(chunks) + 1, np.uint64)
        np.cumsum(
            mix64(chunks + left.view(np.uint64) * _HASH_MULTIPLIER), out=totals[1:]
        )
        return Lists(np.diff(totals[firsts]), np.searchsorted(starts, self.bounds))


def _find_runs_between_separators(
    separating: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(separating, prepend=True))
    return edges[0::2], edges[1::2]


def shingles(words: Lists, width: int) -> Lists:
    """Hashes of each text's windows of ``width`` words, in order.

    A text with fewer words, but at least one, has a single window that holds them all.
    """
    starts = words.bounds + np.arange(len(words.bounds)) * width
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], words.sizes)] = words.values
    windows = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        windows = windows * _HASH_MULTIPLIER + padded[shift : shift + len(windows)]
    counts = np.maximum(words.sizes - width + 1, words.sizes > 0)
    return Lists(
        mix64(windows[concat_ranges(starts[:-1], counts)]), sizes_to_offsets(counts)
    )


def iter_batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows of these sizes into runs that exceed ``limit`` by their last row at most."""
    cuts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit)) + 1
    edges = [0, *cuts.tolist(), len(sizes)]
    return map(slice, edges, edges[1:])


def apply_text_udf(
    work: Callable[[TextBlock], pa.Array], returns: str, text: Column
) -> Column:
    """A column of type ``returns``, computed by ``work`` for block after block. Null is empty."""

    @arrow_udf(returns)
    @releasing
    def in_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes = np.asarray(pc.binary_length(texts).fill_null(0))
            blocks = (
                TextBlock.of(texts[part])
                for part in iter_batch_slices(sizes, BLOCK_BYTES)
            )
            yield pa.concat_arrays([work(block) for block in blocks])

    return in_blocks(text.cast("string"))


def word_count(text: Column) -> Column:
    """The number of words of a text; 0 for null."""
    return apply_text_udf(
        lambda block: pa.array(block.count(block.words[0])), "long", text
    )
