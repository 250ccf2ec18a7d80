"""Test the conversation trie against a dictionary of all prefixes. All turns are synthetic."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from barwright.llm.digests import compute_id_list_digests
from barwright.llm.prefix_trie import TrieLimits, build_prefix_trie
from barwright.llm.queries import build_trie_report
from tests.building import make_df, setting, override_skew_threshold, values
from tests.llm.corpus import (
    TURNS_SCHEMA,
    count_row_occurrences,
    with_conflicting_columns,
)

COLUMNS = [
    *("conv_id", "depth", "parent_conv_id", "n_convs"),
    *("n_children", "n_leaves", "saved_tokens", "ends_sha256"),
]


def hash_ids(ids) -> str:
    return sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def brute_force_trie(conversations: dict[int, list[tuple[str, str]]]) -> Counter:
    ids_by_prefix = defaultdict(list)
    subtrees = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for prefix in ids_by_prefix:
        for depth in range(len(prefix) + 1):
            subtrees[prefix[:depth]].append(prefix)
    return Counter(
        (
            min(ids_by_prefix[prefix]),
            len(prefix),
            min(ids_by_prefix[prefix[:-1]]) if prefix else None,
            len(ids_by_prefix[prefix]),
            sum(len(node) == len(prefix) + 1 for node in subtree),
            sum(len(subtrees[node]) == 1 for node in subtree),
            sum(
                (len(ids_by_prefix[node]) - 1) * len(node[-1][1])
                for node in subtree
                if node
            ),
            hash_ids(
                member_id
                for member_id in ids_by_prefix[prefix]
                if len(conversations[member_id]) == len(prefix)
            ),
        )
        for prefix, subtree in subtrees.items()
    )


def report(spark, conversations, limits=TrieLimits()) -> Counter:
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    ids_df = make_df(spark, "conv_id bigint", zip(conversations))
    report_df = build_trie_report(
        build_prefix_trie(make_df(spark, TURNS_SCHEMA, rows), ids_df, limits)
    )
    assert report_df.dtypes == [
        *((name, "bigint") for name in COLUMNS[:-1]),
        (COLUMNS[-1], "string"),
    ]
    return count_row_occurrences(report_df, *COLUMNS)


def generate_conversations(
    count: int, max_turns: int
) -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(count)
    turns = [("user", "hi"), ("bot", "hi"), ("user", "größer \U0001f600")]
    return {
        conv_id: rng.choices(turns, [8, 1, 1], k=rng.randint(0, max_turns))
        for conv_id in rng.sample(range(-50, 5000), count)
    }


def test_small_trie_matches_hand_computed_report(spark):
    hello = ("user", "hello")
    yes = ("bot", "yes")
    no = ("bot", "no")
    conversations = {
        10: [hello, yes],
        9: [hello, yes],
        3: [hello],
        7: [hello, no],
        1: [],
    }
    assert report(spark, conversations) == Counter(
        [
            (1, 0, None, 5, 1, 2, 18, hash_ids([1])),
            (3, 1, 1, 4, 2, 2, 18, hash_ids([3])),
            (9, 2, 3, 2, 0, 1, 3, sha256(b"9,10").hexdigest()),
            (7, 2, 3, 1, 0, 1, 0, hash_ids([7])),
        ]
    )


@pytest.mark.parametrize(
    "limits", [TrieLimits(), TrieLimits(128, 25), TrieLimits(3, 7), TrieLimits(1, 1)]
)
def test_trie_matches_brute_force_across_segment_and_tree_limits(spark, limits):
    conversations = generate_conversations(300, 12)
    assert report(spark, conversations, limits) == brute_force_trie(conversations)


def test_handles_skewed_prefix_many_duplicates_and_long_conversations(spark):
    prompt = ("system", "Be brief.")
    long_conversation = [("user", str(number % 7)) for number in range(600)]
    conversations = {n: [prompt, ("user", str(n))] for n in range(400)}
    conversations |= dict.fromkeys(range(400, 800), [prompt])
    conversations |= {
        900: long_conversation,
        901: long_conversation[:256],
        902: [*long_conversation[:500], prompt],
    }
    with override_skew_threshold(spark, 100):
        actual = report(spark, conversations, TrieLimits(tree_turns=300))
    assert actual == brute_force_trie(conversations)


def test_handles_edge_case_rows(spark):
    long_text = "ÿ" * 300_000
    rows = [
        *[(1, 5, "a", "b"), (1, None, None, None)],
        *[(2, -1, "", ""), (2, 0, "ab", "")],
        *[(3, 0, "a", long_text), (4, 0, "a", long_text), (5, 0, "a", long_text + "!")],
        *[(6, 0, "a", "b")] * 2,
        *[(7, 0, "x", "1"), (7, 0, "x", "2"), (8, 3, "x", "2"), (8, 3, "x", "1")],
        *[
            (9, 0, "a:", "b"),
            (10, 0, "a", ":b"),
            (None, 0, "a", "b"),
            (None, None, None, None),
        ],
    ]
    expected = {
        1: [("", ""), ("a", "b")],
        2: [("", ""), ("ab", "")],
        6: [("a", "b")] * 2,
    }
    expected |= {
        3: [("a", long_text)],
        4: [("a", long_text)],
        5: [("a", long_text + "!")],
    }
    expected |= dict.fromkeys((7, 8), [("x", "1"), ("x", "2")])
    expected |= {9: [("a:", "b")], 10: [("a", ":b")]}
    trie = build_prefix_trie(
        with_conflicting_columns(make_df(spark, TURNS_SCHEMA, rows))
    )
    assert count_row_occurrences(build_trie_report(trie), *COLUMNS) == brute_force_trie(
        expected
    )
    terminal_nodes_df = trie.ends.join(trie.nodes.drop("conv_id"), "node")
    assert dict(values(terminal_nodes_df, "conv_id", "depth")) == {
        conv_id: len(turns) for conv_id, turns in expected.items()
    }


def test_empty_conversations_yield_only_root_and_empty_input_yields_no_nodes(spark):
    assert report(spark, {4: [], 2: []}) == Counter(
        [(2, 0, None, 2, 0, 1, 0, hash_ids([2, 4]))]
    )
    assert report(spark, {}) == Counter()


def test_ids_are_hashed_in_sorted_order_across_batches(spark):
    ids_df = spark.range(-500, 20_000).selectExpr(
        "binary(string(id % 50 = 0)) as kind", "id"
    )
    with (
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 64),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        actual = dict(
            values(compute_id_list_digests(ids_df, "kind", "id"), "kind", "digest")
        )
    assert actual == {
        b"true": hash_ids(range(-500, 20_000, 50)),
        b"false": hash_ids(number for number in range(-500, 20_000) if number % 50),
    }
