"""A secret scanner that evaluates all rules in a single pass over the bytes."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barwright.llm.automaton import Automaton, SpanMatcher
from barwright.llm.text import TextBlock, sizes_to_offsets, apply_text_udf


@dataclass(frozen=True)
class SecretRule:
    """An ASCII ``pattern`` whose matches count if capture ``group`` is at least ``min_length``."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Credentials identified by a documented prefix or format.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN (RSA |DSA |EC |OPENSSH |ENCRYPTED )?PRIVATE KEY-----",
    ),
    SecretRule("github", r"gh[opsur]_[A-Za-z0-9]+", min_length=40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_length=20),
    SecretRule(
        "jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", min_length=40
    ),
    SecretRule(
        "url_login", r"://[A-Za-z0-9_.%-]+:([A-Za-z0-9_.%-]+)@", min_length=4, group=1
    ),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = GENERIC_RULES + FORMAT_RULES
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each credential found.

    Offsets are zero-based code points, with an exclusive end. Spans are ordered by start, then by
    rule. Each rule finds its non-overlapping leftmost-longest matches, then drops those that are
    too short; spans from different rules may overlap. Null and empty texts have no matches, and
    long texts are scanned in full in linear time. All rows, including duplicates, and all columns
    are preserved, except that an existing ``secrets`` column is replaced. Empty input gives an
    empty result. No shuffle is required.

    A combined automaton for all rules scans the bytes for candidate spans. Each matching rule's own
    automata then run on just those spans to find the match and capture group boundaries.
    """
    patterns = [rule.pattern.encode("ascii") for rule in rules]
    automaton = Automaton.searching(patterns)
    matchers = [
        SpanMatcher(pattern, rule.group) for pattern, rule in zip(patterns, rules)
    ]
    kinds = pa.array([rule.kind for rule in rules])

    def scan_block(block: TextBlock) -> pa.Array:
        spans = sorted(
            (start + match_start, rule_index, start + match_end)
            for start, end, rule_mask in _iter_candidate_spans(automaton, block)
            for rule_index, (rule, matcher) in enumerate(zip(rules, matchers))
            if rule_mask >> rule_index & 1
            for match_start, match_end in matcher.matches(block.data[start:end])
            if len(matcher.group(block.data[start + match_start : start + match_end]))
            >= rule.min_length
        )
        starts, rule_indices, ends = np.array(spans, np.int64).reshape(-1, 3).T
        counts = block.count(starts)
        byte_offsets = np.stack([np.repeat(block.bounds[:-1], counts), starts, ends])
        doc_starts, starts, ends = byte_offsets - np.searchsorted(
            block.continuations, byte_offsets
        )
        fields = [kinds.take(rule_indices), starts - doc_starts, ends - doc_starts]
        matches = pa.StructArray.from_arrays(fields, ["kind", "start", "end"])
        return pa.ListArray.from_arrays(
            pa.array(sizes_to_offsets(counts), pa.int32()), matches
        )

    return_type = "array<struct<kind: string, start: long, end: long>>"
    return docs.withColumn(
        "secrets", apply_text_udf(scan_block, return_type, col("text"))
    )


def _iter_candidate_spans(
    automaton: Automaton, block: TextBlock
) -> Iterator[tuple[int, int, int]]:
    """Iterate over the start, end and matching-rule bitmask of each span that contains matches.

    A span starts right after the automaton was last idle (state 0), so no match can begin before
    it, and ends with the last byte that completes a match.
    """
    states = automaton.states(block.data)
    # The line feed after each text is only a separator, and matches must not cross it.
    states[block.bounds[1:] - 1] = 0
    hits = np.flatnonzero((automaton.accepts > 0).take(states))
    idle = np.concatenate([[-1], np.flatnonzero(states == 0)])
    starts, first_hits, counts = np.unique(
        idle[np.searchsorted(idle, hits) - 1] + 1, return_index=True, return_counts=True
    )
    rule_masks = np.bitwise_or.reduceat(automaton.accepts[states[hits]], first_hits)
    return zip(
        starts.tolist(),
        (hits[first_hits + counts - 1] + 1).tolist(),
        rule_masks.tolist(),
    )
