"""An adaptive radix tree (Leis, Kemper and Neumann, 2013) over byte keys, built inside a task.

A full node grows into the next larger layout: sorted lists of 4 and 16 children, an index into 48
slots, and a direct table of 256. Path compression merges non-branching bytes into a single edge.
"""

from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple


class SortedLayout:
    """Node4 or Node16: up to 4 or 16 children, with a parallel sorted list of their key bytes."""

    __slots__ = ("capacity", "labels", "nodes")

    def __init__(self, capacity: int = 4):
        self.capacity = capacity
        self.labels = bytearray()
        self.nodes = []

    def find(self, byte: int) -> "Node | None":
        index = self.labels.find(byte)
        return None if index < 0 else self.nodes[index]

    def add(self, byte: int, node: "Node") -> "Layout":
        if len(self.nodes) == self.capacity:
            return _copy_children(
                self, SortedLayout(16) if self.capacity == 4 else IndexedLayout()
            ).add(byte, node)
        index = bisect(self.labels, byte)
        self.labels.insert(index, byte)
        self.nodes.insert(index, node)
        return self

    def items(self) -> list[tuple[int, "Node"]]:
        return list(zip(self.labels, self.nodes))


class IndexedLayout:
    """Node48: up to 48 children, looked up in a table of one-byte slot indices (0 means none)."""

    __slots__ = ("nodes", "slots")
    capacity = 48

    def __init__(self) -> None:
        self.slots, self.nodes = bytearray(256), [None]

    def find(self, byte: int) -> "Node | None":
        return self.nodes[self.slots[byte]]

    def add(self, byte: int, node: "Node") -> "Layout":
        if len(self.nodes) > self.capacity:
            return _copy_children(self, DirectLayout()).add(byte, node)
        self.slots[byte] = len(self.nodes)
        self.nodes.append(node)
        return self

    def items(self) -> list[tuple[int, "Node"]]:
        return [
            (byte, self.nodes[slot]) for byte, slot in enumerate(self.slots) if slot
        ]


class DirectLayout:
    """Node256: one child slot for each possible byte value."""

    __slots__ = ("nodes",)
    capacity = 256

    def __init__(self) -> None:
        self.nodes = [None] * self.capacity

    def find(self, byte: int) -> "Node | None":
        return self.nodes[byte]

    def add(self, byte: int, node: "Node") -> "Layout":
        self.nodes[byte] = node
        return self

    def items(self) -> list[tuple[int, "Node"]]:
        return [(byte, node) for byte, node in enumerate(self.nodes) if node]


Layout = SortedLayout | IndexedLayout | DirectLayout


@dataclass(slots=True)
class Node:
    """The node for prefix ``keys[entry][:depth]``. If a key ends here, ``entry`` is its index."""

    entry: int
    depth: int
    children: Layout = field(default_factory=SortedLayout)


class Prefix(NamedTuple):
    """The prefix ``keys[entry][:length]``, with the index of its ``parent`` prefix."""

    parent: int | None
    entry: int
    length: int


class RadixTree:
    """A set of keys, indexed in insertion order. A key may be a prefix of another."""

    def __init__(self) -> None:
        self.keys: list[bytes] = []
        self.root = Node(0, 0)

    def insert(self, key: bytes) -> None:
        entry = len(self.keys)
        node = self.root
        match_len = 0
        self.keys.append(key)
        while True:
            node_key = self.keys[node.entry]
            match_len = _find_first_mismatch(
                key, node_key, match_len, min(node.depth, len(key))
            )
            if match_len < node.depth:
                suffix_node = Node(node.entry, node.depth, node.children)
                node.depth, node.children = match_len, SortedLayout().add(
                    node_key[match_len], suffix_node
                )
            if match_len == len(key):
                node.entry = entry
                return
            child = node.children.find(key[match_len])
            if child is None:
                node.children = node.children.add(key[match_len], Node(entry, len(key)))
                return
            node = child

    def prefixes(self, width: int) -> Iterator[Prefix]:
        """Yield the distinct key prefixes whose length is a multiple of ``width``, in key order.

        Prefixes are indexed from 0 as they are yielded, so a parent has a lower index than its
        children. A compressed edge may yield several; a branch between two multiples yields none.
        """
        stack, next_index = [(self.root, 0, None)], 0
        while stack:
            node, parent_depth, parent = stack.pop()
            for length in range(
                parent_depth - parent_depth % width + width, node.depth + 1, width
            ):
                yield Prefix(parent, node.entry, length)
                parent, next_index = next_index, next_index + 1
            stack += [
                (child, node.depth, parent) for _, child in node.children.items()[::-1]
            ]


def _copy_children(source: Layout, target: Layout) -> Layout:
    for byte, node in source.items():
        target.add(byte, node)
    return target


def _find_first_mismatch(left: bytes, right: bytes, start: int, end: int) -> int:
    """Return the first index in ``[start, end)`` where the keys differ, or ``end`` if none."""
    diff_bits = int.from_bytes(left[start:end]) ^ int.from_bytes(right[start:end])
    return end - (diff_bits.bit_length() + 7) // 8
