"""Minimal DFAs for multi-pattern regular expression search and for finding match spans."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _compiler, _parser
from typing import NamedTuple

import numpy as np

MAX_PATTERNS = 63
MAX_STATES = 100_000

# The input is split into lanes of this many bytes, and NumPy vectorizes each step across lanes.
_LANE_BYTES = 128

# Start state of an anchored automaton, for which state 0 is the dead state.
_ANCHOR = 1


@dataclass(frozen=True)
class Automaton:
    """A table-driven DFA. State 0 means that no match is in progress.

    ``classes`` maps each byte to a column of ``transitions``, which has a row for each state.
    ``accepts`` holds, for each state, a bitmask of the patterns accepted in that state.
    """

    classes: bytes
    transitions: np.ndarray
    accepts: np.ndarray

    @classmethod
    def searching(cls, patterns: Sequence[bytes]) -> "Automaton":
        """Compile patterns made of literals, character classes, groups, alternations and repeats.

        Anchors, lookarounds, backreferences, lazy quantifiers and patterns that match the empty
        string are rejected.
        """
        if not 0 < len(patterns) <= MAX_PATTERNS:
            raise ValueError(f"an automaton takes 1 to {MAX_PATTERNS} patterns")
        return _compile_automaton(*map(_parser.parse, patterns))

    def walk(self, data: bytes | memoryview, state: int) -> Iterator[tuple[int, int]]:
        """Run sequentially from ``state``, yielding the state and accept mask after each byte."""
        classes = self.classes
        num_classes = self.transitions.shape[1]
        transitions = memoryview(self.transitions.ravel())
        accepts = memoryview(self.accepts)
        for byte in data:
            state = transitions[state * num_classes + classes[byte]]
            yield state, accepts[state]

    def states(self, data: bytes) -> np.ndarray:
        """Return the state after each byte.

        All lanes run speculatively from state 0. If a match is in progress at a lane boundary,
        states are recomputed sequentially from there until they converge with the speculative ones.
        """
        class_ids = data.translate(self.classes)
        lanes = np.frombuffer(class_ids + bytes(-len(data) % _LANE_BYTES), np.uint8)
        table = self.transitions.ravel()
        num_classes = self.transitions.shape[1]
        states = np.zeros((_LANE_BYTES + 1, len(lanes) // _LANE_BYTES), table.dtype)
        for step, column in enumerate(lanes.reshape(-1, _LANE_BYTES).T.copy()):
            states[step + 1] = table.take(states[step] * num_classes + column)
        states = states[1:].T.ravel()[: len(data)]

        boundaries = np.arange(_LANE_BYTES, len(data), _LANE_BYTES)
        states_view = memoryview(states)
        table_view = memoryview(table)
        for boundary in boundaries[states[boundaries - 1] > 0].tolist():
            for offset in range(boundary, len(data)):
                state = table_view[
                    states_view[offset - 1] * num_classes + class_ids[offset]
                ]
                if state == states_view[offset]:
                    break
                states_view[offset] = state
        return states


class SpanMatcher:
    """Finds the leftmost-longest matches of one pattern, and its ``group``, without backtracking.

    The group must not be nested in another group, a repeat or an alternation. 0 is the full match.
    """

    def __init__(self, pattern: bytes, group: int = 0):
        parsed = _parser.parse(pattern)
        self._starts = _compile_automaton(parsed, backwards=True)
        self._whole = _compile_automaton(parsed, anchored=True)
        self._cuts = None
        if group:
            groups = [
                args[0] if opcode is _parser.SUBPATTERN else None
                for opcode, args in parsed
            ]
            if group not in groups:
                raise ValueError(f"{pattern!r} has no outermost group {group}")
            index = groups.index(group)
            rest = parsed[index:]
            self._cuts = _Cut.between(parsed[:index], rest), _Cut.between(
                rest[:1], rest[1:]
            )

    def matches(self, data: bytes) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each non-overlapping match.

        A reverse scan marks every match start. From each eligible start, a forward scan finds the
        longest match, stopping at the dead state or at an (offset, state) pair known to fail.
        """
        starts = bytes(accepts for _, accepts in self._starts.walk(data[::-1], 0))[::-1]
        view, end, failed = memoryview(data), 0, set()
        while (start := starts.find(1, end)) >= 0:
            steps = self._whole.walk(view[start:], _ANCHOR)
            trailing_states = []
            for offset, (state, accepts) in enumerate(steps, start):
                if accepts:
                    end, trailing_states = offset + 1, []
                elif not state or (offset, state) in failed:
                    break
                else:
                    trailing_states.append(state)
            failed.update(enumerate(trailing_states, end))
            yield start, end

    def group(self, match: bytes) -> bytes:
        """Extract the group from a match, taking the longest prefix and then the longest group."""
        if self._cuts is None:
            return match
        before, after = self._cuts
        rest = match[before.place(match) :]
        return rest[: after.place(rest)]


class _Cut(NamedTuple):
    """A split point in a pattern: ``head`` is matched forwards and ``tail`` backwards."""

    head: Automaton
    tail: Automaton

    @classmethod
    def between(cls, head: _parser.SubPattern, tail: _parser.SubPattern) -> "_Cut":
        return cls(
            _compile_automaton(head, anchored=True),
            _compile_automaton(tail, anchored=True, backwards=True),
        )

    def place(self, data: bytes) -> int:
        """Return the last offset where the head matches the prefix and the tail the suffix."""
        valid_splits = (
            _get_prefix_match_mask(self.head, data)
            & _get_prefix_match_mask(self.tail, data[::-1])[::-1]
        )
        return int(np.flatnonzero(valid_splits)[-1])


def _get_prefix_match_mask(anchored: Automaton, data: bytes) -> np.ndarray:
    """Return a mask of the prefixes of ``data`` that match, indexed by length from 0."""
    mask = bytearray([anchored.accepts[_ANCHOR]])
    for state, accepts in anchored.walk(data, _ANCHOR):
        if not state:
            break
        mask.append(accepts)
    return np.frombuffer(mask.ljust(len(data) + 1, b"\0"), bool)


class _Fragment(NamedTuple):
    """The first and last position sets of a subpattern, and whether it matches the empty string."""

    first: frozenset[int] = frozenset()
    last: frozenset[int] = frozenset()
    optional: bool = True


class _GlushkovNfa:
    """Glushkov NFA with one position per character class and a follow set for each position."""

    def __init__(self, backwards: bool):
        self.direction = -1 if backwards else 1
        self.members: list[list[bool]] = []
        self.follow: list[set[int]] = []

    def add(self, parsed: _parser.SubPattern, flags: int) -> _Fragment:
        items = parsed.data[:: self.direction]
        return reduce(
            self._chain, (self._item(*item, flags) for item in items), _Fragment()
        )

    def after_anchor(self, fragment: _Fragment) -> _Fragment:
        """Anchor the fragment by prepending a position that matches no byte."""
        return self._chain(self._position([False] * 256), fragment)

    def _position(self, members: list[bool]) -> _Fragment:
        self.members.append(members)
        self.follow.append(set())
        position = frozenset([len(self.follow) - 1])
        return _Fragment(position, position, False)

    def _item(self, opcode: object, args: object, flags: int) -> _Fragment:
        if opcode in (_parser.LITERAL, _parser.NOT_LITERAL, _parser.IN, _parser.ANY):
            regex = _compiler.compile(
                _parser.SubPattern(_parser.State(), [(opcode, args)]), flags
            )
            return self._position(
                [bool(regex.match(bytes([byte]))) for byte in range(256)]
            )
        if opcode is _parser.SUBPATTERN:
            _, flags_on, flags_off, inner = args
            return self.add(inner, (flags | flags_on) & ~flags_off)
        if opcode is _parser.BRANCH:
            first, last, optional = zip(
                *(self.add(branch, flags) for branch in args[1])
            )
            return _Fragment(
                frozenset().union(*first), frozenset().union(*last), any(optional)
            )
        if opcode is _parser.MAX_REPEAT:
            min_count, max_count, inner = args
            unbounded = max_count is _parser.MAXREPEAT
            parts = [
                self.add(inner, flags)
                for _ in range(max(min_count, 1) if unbounded else max_count)
            ]
            if unbounded:
                self._chain(parts[-1], parts[-1])
            parts[min_count:] = [
                part._replace(optional=True) for part in parts[min_count:]
            ]
            return reduce(self._chain, parts, _Fragment())
        raise ValueError(f"an automaton cannot express {opcode}")

    def _chain(self, head: _Fragment, tail: _Fragment) -> _Fragment:
        for position in head.last:
            self.follow[position] |= tail.first
        return _Fragment(
            head.first | tail.first if head.optional else head.first,
            head.last | tail.last if tail.optional else tail.last,
            head.optional and tail.optional,
        )


def _compile_automaton(
    *patterns: _parser.SubPattern, anchored: bool = False, backwards: bool = False
) -> Automaton:
    nfa = _GlushkovNfa(backwards)
    fragments = [nfa.add(parsed, parsed.state.flags) for parsed in patterns]
    if anchored:
        fragments = [nfa.after_anchor(fragment) for fragment in fragments]
    if any(fragment.optional for fragment in fragments):
        raise ValueError("a pattern must not match the empty text")
    return _minimize_dfa(_determinize(nfa, fragments, anchored))


def _determinize(
    nfa: _GlushkovNfa, fragments: Sequence[_Fragment], anchored: bool
) -> Automaton:
    """Build a DFA by subset construction, with one state per reachable set of NFA positions."""
    start_positions = frozenset().union(*(fragment.first for fragment in fragments))
    class_masks, classes = np.unique(
        np.array(nfa.members).T, axis=0, return_inverse=True
    )
    positions_by_class = [
        frozenset(np.flatnonzero(mask).tolist()) for mask in class_masks
    ]

    subsets = [frozenset(), start_positions] if anchored else [frozenset()]
    transitions = []
    state_ids = {subset: state_id for state_id, subset in enumerate(subsets)}
    for subset in subsets:
        candidates = start_positions.union(
            *(nfa.follow[position] for position in subset)
        )
        targets = [candidates & positions for positions in positions_by_class]
        for target in targets:
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
        if len(subsets) > MAX_STATES:
            raise ValueError(
                "the patterns need too many states; use fewer counted repeats"
            )
        transitions.append([state_ids[target] for target in targets])
    accepts = [
        sum(
            1 << bit for bit, fragment in enumerate(fragments) if subset & fragment.last
        )
        for subset in subsets
    ]
    return Automaton(
        bytes(classes.tolist()), np.array(transitions), np.array(accepts, np.int64)
    )


def _minimize_dfa(automaton: Automaton) -> Automaton:
    """Minimize with Moore's algorithm, refining blocks until each holds only equivalent states."""
    in_progress = np.arange(len(automaton.accepts)) > 0
    signatures, num_blocks = np.column_stack([in_progress, automaton.accepts]), 0
    while True:
        block_ids: dict[bytes, int] = {}
        blocks = np.array(
            [block_ids.setdefault(row.tobytes(), len(block_ids)) for row in signatures]
        )
        transitions = blocks.astype(np.int32)[automaton.transitions]
        if len(block_ids) == num_blocks:
            _, representatives = np.unique(blocks, return_index=True)
            return Automaton(
                automaton.classes,
                transitions[representatives],
                automaton.accepts[representatives],
            )
        signatures, num_blocks = np.column_stack([blocks, transitions]), len(block_ids)
