"""A prefix trie over conversation turns, built with adaptive radix trees.

A turn's id is a 128-bit hash of its role and text. Each conversation is split into *segments* with
a bounded number of turns. A segment's key is a *prefix hash* of all preceding turns followed by the
ids of its own turns, each as 16 big-endian bytes. No text is shuffled, and the number of turns per
task is bounded regardless of conversation length or how many conversations share a prefix.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    expr,
    lead,
    length,
    lit,
    sha2,
    size,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from barwright.llm.memory import releasing
from barwright.llm.radix_tree import RadixTree
from barwright.llm.text import iter_batch_slices
from barwright.plans.joins import salted_join
from barwright.plans.ranks import with_row_numbers
from barwright.plans.scratch import materialize
from barwright.plans.sizing import measure_groups
from barwright.rules import require_positive

ID_BYTES = 16

_TOTAL_COLUMNS = ("n_children", "n_leaves", "saved_tokens")
_COUNT_COLUMNS = ("n_convs", *_TOTAL_COLUMNS)
_INTEGER_COLUMNS = (
    "conv_id",
    "parent_conv_id",
    "level",
    "step",
    "size",
    *_COUNT_COLUMNS,
)
_NODE_SCHEMA = pa.schema(
    dict.fromkeys(("node", "parent", "path"), pa.binary())
    | dict.fromkeys(_INTEGER_COLUMNS, pa.int64())
)


@dataclass(frozen=True)
class TrieLimits:
    """Maximum turns per segment and approximate maximum per tree. Neither affects the results."""

    segment_turns: int = 128
    tree_turns: int = 50_000

    def __post_init__(self) -> None:
        require_positive(segment_turns=self.segment_turns, tree_turns=self.tree_turns)


class PrefixTrie(NamedTuple):
    """A trie's ``nodes``, and ``ends``, which maps each ``conv_id`` to its terminal ``node``."""

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    limits: TrieLimits = TrieLimits(),
) -> PrefixTrie:
    """Build a prefix trie from ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Each distinct prefix of turns is a node, with the empty prefix as the root. A node's members are
    the conversations that start with its prefix. Besides its binary id ``node``, each node has:

    - ``depth``, ``conv_id`` (its smallest member id) and ``parent_conv_id`` (that of its parent);
    - ``n_convs`` (member count), ``n_children`` and ``n_leaves`` (leaf count of its subtree);
    - ``saved_tokens`` (code points saved in its subtree by storing each shared turn once).

    Turns are ordered by ``turn``, nulls first, with ties broken by turn id. Duplicate rows count as
    separate turns. A null role or text is treated as empty, and texts are not truncated. Turns with
    a null ``conv_id`` are ignored, as are other columns. A ``conv_id`` that appears only in
    ``conversations`` has no turns and ends at the root. With no conversations, the trie is empty
    and has no root.
    """
    segments = materialize(_build_segments(turns, conversations, limits.segment_turns))
    nodes = _build_trie_nodes(_with_descendant_totals(segments, limits), limits)
    # The root of a later segment duplicates the last node of the previous segment.
    distinct_nodes = nodes.where("step > 0 or level = 0")
    depth = (col("level") * limits.segment_turns + col("step")).alias("depth")
    last_segments = segments.where("not continues and (size(sizes) > 0 or level = 0)")
    return PrefixTrie(
        distinct_nodes.select(
            "node", "conv_id", depth, "parent_conv_id", *_COUNT_COLUMNS
        ),
        last_segments.select("conv_id", _digest(col("key")).alias("node")),
    )


def _digest(value: Column) -> Column:
    return unhex(substring(sha2(value, 256), 1, 2 * ID_BYTES))


def _build_segments(
    turns: DataFrame, conversations: DataFrame | None, segment_turns: int
) -> DataFrame:
    """Return each segment's ``level``, ``key``, text ``sizes`` and whether more turns follow.

    The last segment of a conversation is never full, so it may be empty.
    """
    conv_id = col("conv_id").cast("long")
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    turn_id = _digest(concat_ws(":", length(role), role, text)).alias("turn_id")
    hashed_turns = materialize(
        turns.where(conv_id.isNotNull()).select(
            conv_id,
            lit(False).alias("closes"),
            "turn",
            turn_id,
            length(text).alias("size"),
        )
    )
    conv_ids = hashed_turns.select("conv_id")
    if conversations is not None:
        conv_ids = conv_ids.union(conversations.select(conv_id).dropna())
    end_markers = conv_ids.distinct().withColumn("closes", lit(True))
    numbered = with_row_numbers(
        hashed_turns.unionByName(end_markers, allowMissingColumns=True),
        measure_groups(hashed_turns, "conv_id"),
        {"place": ["closes", "turn", "turn_id"]},
    )
    conv_window = Window.partitionBy("conv_id").orderBy("level")
    preceding_window = conv_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_hashes = (
        bit_xor(xxhash64(lit(seed), "level", "ids")).over(preceding_window)
        for seed in (0, 1)
    )
    turns_expr = "sort_array(collect_list(if(closes, null, struct(place, turn_id, size)))) as turns"
    return (
        numbered.groupBy("conv_id", expr(f"(place - 1) div {segment_turns} as level"))
        .agg(expr(turns_expr))
        .withColumn(
            "ids", expr("aggregate(turns.turn_id, X'', (ids, id) -> concat(ids, id))")
        )
        .select(
            "conv_id",
            "level",
            concat(_digest(concat_ws(":", "level", *prefix_hashes)), "ids").alias(
                "key"
            ),
            col("turns.size").alias("sizes"),
            (lead(size("turns"), 1, 0).over(conv_window) > 0).alias("continues"),
        )
    )


def _with_descendant_totals(segments: DataFrame, limits: TrieLimits) -> DataFrame:
    """Add the totals that later segments contribute to each segment's last node.

    The subtree totals for each prefix hash are attributed to its smallest ``conv_id``. A reverse
    cumulative sum per conversation then propagates them to all ancestors in one pass, at any depth.
    """
    with_zero_totals = segments.withColumns(dict.fromkeys(_TOTAL_COLUMNS, lit(0)))
    later_segments = with_zero_totals.where("level > 0")
    if later_segments.isEmpty():
        return with_zero_totals
    roots = _build_trie_nodes(later_segments, limits).where(
        "step = 0 and n_children > 0"
    )
    subtree_totals = roots.selectExpr("conv_id", "level - 1 as level", *_TOTAL_COLUMNS)
    reverse_window = Window.partitionBy("conv_id").orderBy(desc("level"))
    is_full = size("sizes") == limits.segment_turns
    return (
        segments.where(is_full)
        .join(subtree_totals, ["conv_id", "level"], "left")
        .fillna(0, list(_TOTAL_COLUMNS))
        .withColumns(
            {
                name: F.sum(name).over(reverse_window)
                for name in ("n_leaves", "saved_tokens")
            }
        )
        .unionByName(with_zero_totals.where(~is_full))
    )


def _build_trie_nodes(segments: DataFrame, limits: TrieLimits) -> DataFrame:
    """Build the trie nodes by merging duplicate keys and building one tree per sorted key range."""

    @releasing
    def build_node_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turn_counts = np.asarray(pc.binary_length(batch["key"])) // ID_BYTES
            yield from (
                _build_node_batch(batch[key_range])
                for key_range in iter_batch_slices(turn_counts, limits.tree_turns)
            )

    keys = segments.groupBy("key", "level", "sizes").agg(
        F.min("conv_id").alias("conv_id"),
        count("*").alias("n_convs"),
        bool_or("continues").alias("continues"),
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
    )
    tree_nodes = materialize(
        keys.orderBy("key").mapInArrow(
            build_node_batches, from_arrow_schema(_NODE_SCHEMA)
        )
    )
    boundary_nodes = materialize(_merged(tree_nodes.where("path is not null")))
    nodes = tree_nodes.where("path is null").unionByName(
        boundary_nodes, allowMissingColumns=True
    )
    needs_parent = expr("step > 0 and parent_conv_id is null")
    parents = boundary_nodes.selectExpr("node as parent", "conv_id as parent_conv_id")
    resolved_nodes = salted_join(
        nodes.where(needs_parent).drop("parent_conv_id"), parents, "parent"
    )
    return nodes.where(~needs_parent).unionByName(resolved_nodes)


def _build_node_batch(keys: pa.RecordBatch) -> pa.RecordBatch:
    """Build a radix tree from sorted keys and compute subtree totals for each turn-aligned prefix.

    Only prefixes of the first or last key can also occur in another key range. These boundary nodes
    are returned with their ``path``, and their children without a ``parent_conv_id``.
    """
    tree = RadixTree()
    entries = keys.to_pylist()
    nodes = []
    parents = []
    for entry in entries:
        tree.insert(entry["key"])
    for parent, key_index, prefix_length in tree.prefixes(ID_BYTES):
        entry = entries[key_index]
        step = prefix_length // ID_BYTES - 1
        path = entry["key"][:prefix_length]
        terminal_entry = entry if prefix_length == len(entry["key"]) else {}
        is_boundary = tree.keys[0].startswith(path) or tree.keys[-1].startswith(path)
        parents.append(None if parent is None else nodes[parent])
        nodes.append(
            {
                name: terminal_entry.get(name, 0)
                for name in (*_COUNT_COLUMNS, "continues")
            }
            | {
                "node": sha256(path).digest()[:ID_BYTES],
                "path": path if is_boundary else None,
                "conv_id": entry["conv_id"],
                "level": entry["level"],
                "step": step,
                "size": entry["sizes"][step - 1] if step else 0,
            }
        )
    for node, parent in zip(reversed(nodes), reversed(parents)):
        node["n_leaves"] += not (node["n_children"] or node["continues"])
        node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
        if parent:
            parent["conv_id"] = min(parent["conv_id"], node["conv_id"])
            parent["n_children"] += 1
            for name in ("n_convs", "n_leaves", "saved_tokens"):
                parent[name] += node[name]
    for node, parent in zip(nodes, parents):
        if parent and parent["path"]:
            node["parent"] = parent["node"]
        elif parent:
            node["parent_conv_id"] = parent["conv_id"]
    return pa.RecordBatch.from_pylist(nodes, _NODE_SCHEMA)


def _merged(partial_nodes: DataFrame) -> DataFrame:
    """Merge the partial aggregates of nodes that appear in multiple trees.

    Each tree counted the node as a child, counted its text as stored once, and treated it as a leaf
    if it had no descendants there. This double counting is corrected in the node and its ancestors.
    """
    sum_exprs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    totals = partial_nodes.groupBy(
        "path", "node", "parent", "level", "step", "size"
    ).agg(
        *sum_exprs,
        F.min("conv_id").alias("conv_id"),
        (count("*") - 1).alias("repeats"),
        count_if(col("n_children") == 0).alias("false_leaves"),
    )
    corrections = (
        totals.where("repeats > 0")
        .withColumn("up", expr("explode(sequence(0L, step))"))
        .selectExpr(
            f"substring(path, 1, int(step - up + 1) * {ID_BYTES}) as path",
            "if(up = 1, -repeats, 0) as n_children",
            "-false_leaves as n_leaves",
            "repeats * size as saved_tokens",
        )
    )
    min_exprs = (
        F.min(name).alias(name)
        for name in ("node", "parent", "level", "step", "conv_id")
    )
    corrected = totals.unionByName(corrections, allowMissingColumns=True)
    return corrected.groupBy("path").agg(*sum_exprs, *min_exprs)
