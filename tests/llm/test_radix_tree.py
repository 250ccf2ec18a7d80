"""Test the adaptive radix tree, using a sorted set of prefixes as the reference."""

import random

from hypothesis import given
from hypothesis import strategies as st

from barwright.llm.radix_tree import RadixTree


def build_tree(keys):
    tree = RadixTree()
    for key in keys:
        tree.insert(key)
    return tree


def count_nodes(node):
    return 1 + sum(count_nodes(child) for _, child in node.children.items())


@given(
    st.lists(st.lists(st.sampled_from([0, 1, 255]), max_size=9).map(bytes)),
    st.integers(1, 3),
)
def test_yields_width_aligned_prefixes_in_key_order(keys, width):
    actual = list(build_tree(keys).prefixes(width))
    prefixes = [keys[entry][:length] for _, entry, length in actual]
    assert prefixes == sorted(
        {key[:end] for key in keys for end in range(width, len(key) + 1, width)}
    )
    for (parent, entry, _), prefix in zip(actual, prefixes):
        assert prefix[:-width] == (b"" if parent is None else prefixes[parent])
        assert (keys[entry] == prefix) == (prefix in keys)


def test_node_grows_through_four_layouts_and_preserves_children():
    insertion_order = random.Random(0).sample(range(256), 256)
    tree, capacities = RadixTree(), []
    for count, byte in enumerate(insertion_order, 1):
        tree.insert(bytes([byte]))
        children = tree.root.children
        capacities.append(children.capacity)
        assert [label for label, _ in children.items()] == sorted(
            insertion_order[:count]
        )
        assert [
            children.find(label).entry for label in insertion_order[:count]
        ] == list(range(count))
        assert not any(map(children.find, insertion_order[count:]))
    assert capacities == [4] * 4 + [16] * 12 + [48] * 32 + [256] * 208


def test_path_compression_adds_no_nodes_for_non_branching_bytes():
    tree = build_tree([bytes(4000) + b"left", bytes(4000) + b"lean", bytes(2000)])
    assert count_nodes(tree.root) == 5
    assert len(list(tree.prefixes(4))) == 1002
