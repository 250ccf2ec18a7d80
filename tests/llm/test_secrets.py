"""Test secret detection. All credentials in this module are fake."""

import hashlib
import random
import re
import time

import numpy as np
import pyarrow.parquet as pq
import pytest

from barwright.llm import queries
from barwright.llm.automaton import Automaton, SpanMatcher
from barwright.llm.secrets import FORMAT_RULES, SecretRule, find_secrets
from tests.building import values
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_edge_case_documents,
    make_documents_from_texts,
)

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def find_expected_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(spark, texts, *rules):
    secrets_df = find_secrets(
        make_documents_from_texts(spark, texts).coalesce(1), *rules
    )
    return [
        [tuple(span) for span in spans]
        for spans in values(secrets_df, "secrets", by=["doc_id"])
    ]


def test_automaton_accepts_at_every_match_end():
    patterns = [rb"ab+c?", rb"(?i)(a|bc){2,3}", rb"c[^a]*d", rb"d.\d{2,}"]
    rng = random.Random(0)
    automaton = Automaton.searching(patterns)
    data = bytes(rng.choices(b"abcdAB1\n", k=400)) + b"c" + b"b" * 300 + b"d-123"
    accept_masks = automaton.accepts[automaton.states(data)]
    for bit, pattern in enumerate(patterns):
        anchored_regex = re.compile(pattern + rb"\Z")
        ends = [
            end for end in range(len(data)) if anchored_regex.search(data, 0, end + 1)
        ]
        assert np.flatnonzero(accept_masks >> bit & 1).tolist() == ends != []


def test_equivalent_patterns_minimize_to_same_state_count():
    state_counts = [
        len(Automaton.searching([p]).accepts) for p in (rb"[ab]c+", rb"acc*|bc|bcc+")
    ]
    assert state_counts == [3, 3]


@pytest.mark.parametrize("pattern", [rb"^a", rb"(a)\1", rb"a(?=b)", rb"a*", rb"a+?"])
def test_automaton_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        Automaton.searching([pattern])


def test_single_pass_scan_matches_per_rule_regex_search(spark):
    rng = random.Random(1)
    parts = [
        "token",
        "PassWd",
        "api_KEY",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "é",
        "\U0001f511",
        "\n",
    ]
    parts += ["AKIA", "0123456789", "ABCDEFG", "deadbeef", "=a.b/c"]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(1500)]
    texts += [
        "token=token =abcdefg",
        "0" * 23,
        "0" * 24,
        "é" * 300_000 + " " + "f" * 900_000,
    ]
    texts += ["secret=" + "x" * 2_000_000]
    expected = [find_expected_spans(text) for text in texts]
    assert {span[0] for spans in expected for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert collect_secret_spans(spark, texts) == expected


def test_detects_known_credential_formats(spark):
    texts = [
        "-----BEGIN EC PRIVATE KEY-----",
        "ghp_" + "X" * 36,
        "xoxb-" + "X" * 20,
        ".".join(["eyJ" + "X" * 12] * 3),
        "ftp://user:madeup@example.org",
        "ghp_short at https://example.org:8080/",
    ]
    kinds = [
        [span[0] for span in spans] for spans in collect_secret_spans(spark, texts)
    ]
    assert kinds == [["private_key"], ["github"], ["slack"], ["jwt"], ["url_login"], []]


@pytest.mark.parametrize(
    "pattern", [rb"a|ab|b+c", rb"a|a[ab]*c", rb"(ab){2,3}|bab?", rb"c?a[^c]b"]
)
def test_matches_are_leftmost_longest(pattern):
    data, expected, start = bytes(random.Random(2).choices(b"aabbc", k=300)), [], 0
    while start < len(data):
        ends = [
            end for end in range(start, 301) if re.fullmatch(pattern, data[start:end])
        ]
        expected += [(start, end) for end in ends[-1:]]
        start = max(ends, default=start + 1)
    assert list(SpanMatcher(pattern).matches(data)) == expected != []


def test_format_rule_spans_and_groups_match_backtracking_search():
    parts = [
        "eyJ",
        ".eyJ",
        ".",
        "://u:",
        ":",
        "@",
        "ab",
        "-",
        "ghp_",
        "xoxb-",
        " ",
        "-----BEGIN ",
    ]
    data = "".join(
        random.Random(3).choices([*parts, "PRIVATE KEY-----"], k=20_000)
    ).encode()
    for rule in FORMAT_RULES:
        matcher = SpanMatcher(rule.pattern.encode(), rule.group)
        actual = [
            (span, matcher.group(data[slice(*span)])) for span in matcher.matches(data)
        ]
        regex_matches = re.finditer(rule.pattern.encode(), data)
        assert (
            actual
            == [(match.span(), match[rule.group]) for match in regex_matches]
            != []
        )


def test_catastrophic_backtracking_inputs_scan_in_linear_time(spark):
    text = "token=" + "eyJ" * 700_000 + "=" + ".".join(["eyJ" + "X" * 12] * 3)
    start_time = time.monotonic()
    assert collect_secret_spans(spark, [text]) == [
        [("assign", 0, len(text)), ("jwt", 2_100_007, len(text))]
    ]
    assert len(list(SpanMatcher(rb"a|a+b").matches(b"a" * 100_000))) == 100_000
    assert time.monotonic() - start_time < 120


def test_matches_do_not_cross_document_boundaries(spark):
    rules = [SecretRule("gap", r"a\s+b?")]
    assert collect_secret_spans(spark, ["a", "b a\nb"], rules) == [[], [("gap", 2, 5)]]


def test_edge_case_documents_have_no_secrets(spark):
    docs = make_edge_case_documents(spark)
    secrets_df = find_secrets(docs)
    assert secrets_df.columns == [*docs.columns, "secrets"]
    assert values(secrets_df, "secrets", by=["doc_id"]) == [[]] * len(
        EDGE_CASE_DOCUMENTS
    )


def test_secret_scan_counts_and_hashes_generic_rule_spans(spark, dataset):
    rows_by_doc_id = {
        row["doc_id"]: row for row in queries.secret_scan(spark, dataset).collect()
    }
    for document in pq.read_table(f"{dataset}/documents.parquet").to_pylist():
        spans, row = (
            find_expected_spans(document["text"]),
            rows_by_doc_id[document["doc_id"]],
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))
        for kind, *_ in REFERENCE_RULES:
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
