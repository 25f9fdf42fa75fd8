"""Compile multiple regular expressions into one minimal DFA over bytes.

Patterns support ASCII literals and character classes, negated classes, groups, alternation, greedy
quantifiers and the `(?i)` flag. Anchors, lookarounds and backreferences are rejected.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from re import _parser as syntax
from typing import NamedTuple

import numpy as np

# Delimits texts in a shared buffer: this byte never occurs in UTF-8 and no pattern matches it.
SEPARATOR = 0xFF

_LANE_BYTES = 256
_DEAD, _START = 0, 1


@dataclass(frozen=True)
class Automaton:
    """A table-driven DFA. Bit i of `accepts[state]` is set if the state accepts pattern i."""

    byte_classes: np.ndarray
    transitions: np.ndarray
    accepts: np.ndarray
    start: int
    dead: int

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into lanes that run in lockstep, each speculatively from the start state.
        A lane that should have started in another state is then rerun until it converges with its
        previous run, which takes a few bytes on typical text.
        """
        padded = np.pad(data, (0, -len(data) % _LANE_BYTES))
        inputs = np.ascontiguousarray(
            self.byte_classes.take(padded).reshape(-1, _LANE_BYTES).T
        )
        table = self.transitions.ravel()
        num_classes = self.transitions.shape[1]
        states = np.empty(inputs.shape, np.int32)
        current = np.full(inputs.shape[1], self.start, np.int32)
        for step, classes in enumerate(inputs):
            states[step] = current = table.take(current * num_classes + classes)
        lanes = np.arange(1, inputs.shape[1])
        while len(lanes):
            current = states[-1, lanes - 1]
            for step in range(_LANE_BYTES):
                current = table.take(current * num_classes + inputs[step, lanes])
                changed = current != states[step, lanes]
                lanes, current = lanes[changed], current[changed]
                if not len(lanes):
                    break
                states[step, lanes] = current
            lanes = lanes[lanes + 1 < inputs.shape[1]] + 1
        return states.T.ravel()[: len(data)]

    def longest_match(
        self, data: bytes, start: int, pattern_id: int
    ) -> tuple[int, int]:
        """Return the end of a pattern's longest match at `start`, and the accept bitmask there."""
        state, longest = self.start, (start, 0)
        for position in range(start, len(data)):
            state = self.transitions.item(state, self.byte_classes.item(data[position]))
            if state == self.dead:
                break
            if self.accepts.item(state) >> pattern_id & 1:
                longest = position + 1, self.accepts.item(state)
        return longest


def compile_matcher(patterns: Sequence[str]) -> Automaton:
    """Compile a DFA that accepts at the end of each match anchored at the first input byte."""
    nfa = _GlushkovNFA(patterns)
    return _determinize(nfa.symbols, nfa.follow, nfa.first, nfa.last, False)


def compile_finder(patterns: Sequence[str]) -> Automaton:
    """Compile an unanchored DFA that scans text in reverse and accepts at each match start."""
    nfa = _GlushkovNFA(patterns)
    return _determinize(nfa.symbols, nfa.precede, nfa.last, nfa.first, True)


class _Fragment(NamedTuple):
    may_be_empty: bool = True
    first: frozenset[int] = frozenset()
    last: frozenset[int] = frozenset()


class _GlushkovNFA:
    """A Glushkov NFA, with one state per literal or character class in the patterns."""

    def __init__(self, patterns: Sequence[str]) -> None:
        self.symbols: list[np.ndarray] = []
        self.follow: list[set[int]] = []
        self.precede: list[set[int]] = []
        trees = [syntax.parse(pattern.encode("ascii")) for pattern in patterns]
        fragments = [self._sequence(tree, tree.state.flags) for tree in trees]
        if not 0 < len(fragments) < 64 or any(
            fragment.may_be_empty for fragment in fragments
        ):
            raise ValueError(
                "Give 1 to 63 patterns, none of which matches the empty text."
            )
        self.first = [fragment.first for fragment in fragments]
        self.last = [fragment.last for fragment in fragments]

    def _sequence(self, nodes: Iterable, flags: int) -> _Fragment:
        return self._chain(self._node(opcode, args, flags) for opcode, args in nodes)

    def _chain(self, fragments: Iterable[_Fragment]) -> _Fragment:
        result = _Fragment()
        for fragment in fragments:
            self._link(result.last, fragment.first)
            result = _Fragment(
                result.may_be_empty and fragment.may_be_empty,
                result.first | fragment.first if result.may_be_empty else result.first,
                result.last | fragment.last if fragment.may_be_empty else fragment.last,
            )
        return result

    def _node(self, opcode, args, flags: int) -> _Fragment:
        if opcode is syntax.SUBPATTERN:
            _, add_flags, del_flags, body = args
            return self._sequence(body, (flags | add_flags) & ~del_flags)
        if opcode is syntax.BRANCH:
            nullable, first, last = zip(
                *(self._sequence(branch, flags) for branch in args[1])
            )
            return _Fragment(
                any(nullable), frozenset().union(*first), frozenset().union(*last)
            )
        if opcode is syntax.MAX_REPEAT:
            min_count, max_count, body = args
            is_unbounded = max_count == syntax.MAXREPEAT
            num_copies = max(min_count, 1) if is_unbounded else max_count
            copies = [self._sequence(body, flags) for _ in range(num_copies)]
            if is_unbounded:
                self._link(copies[-1].last, copies[-1].first)
            optional = [copy._replace(may_be_empty=True) for copy in copies[min_count:]]
            return self._chain(copies[:min_count] + optional)
        self.symbols.append(_byte_set(opcode, args, flags))
        self.follow.append(set())
        self.precede.append(set())
        positions = frozenset([len(self.symbols) - 1])
        return _Fragment(False, positions, positions)

    def _link(self, sources: frozenset[int], targets: frozenset[int]) -> None:
        for source in sources:
            self.follow[source] |= targets
        for target in targets:
            self.precede[target] |= sources


def _byte_set(opcode, args, flags: int) -> np.ndarray:
    mask = np.zeros(256, bool)
    negated = opcode is syntax.NOT_LITERAL
    for item_opcode, item_args in args if opcode is syntax.IN else [(opcode, args)]:
        if item_opcode in (syntax.LITERAL, syntax.NOT_LITERAL):
            mask[item_args] = True
        elif item_opcode is syntax.RANGE:
            mask[item_args[0] : item_args[1] + 1] = True
        elif item_opcode is syntax.NEGATE:
            negated = True
        else:
            raise ValueError(f"A pattern cannot use {item_opcode}.")
    if flags & re.IGNORECASE:
        mask |= mask[list(bytes(range(256)).swapcase())]
    mask ^= negated
    mask[SEPARATOR] = False
    return mask


def _determinize(
    symbols: list[np.ndarray],
    follow: list[set[int]],
    first: list[frozenset[int]],
    last: list[frozenset[int]],
    unanchored: bool,
) -> Automaton:
    """Convert an NFA to a minimal DFA by subset construction over byte equivalence classes."""
    class_masks, byte_classes = np.unique(
        np.array(symbols).T, axis=0, return_inverse=True
    )
    positions_by_class = [
        frozenset(np.flatnonzero(mask).tolist()) for mask in class_masks
    ]
    initial = frozenset().union(*first)
    follow = [*follow, initial]
    subsets = [frozenset(), frozenset([len(symbols)])]
    state_ids = dict(zip(subsets, (_DEAD, _START)))
    transitions = []
    for subset in subsets:
        reachable = (initial if unanchored else frozenset()).union(
            *(follow[position] for position in subset)
        )
        targets = [reachable & positions for positions in positions_by_class]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        transitions.append([state_ids[target] for target in targets])
    accepts = [
        sum(1 << i for i, finals in enumerate(last) if subset & finals)
        for subset in subsets
    ]
    return _minimize(
        byte_classes.astype(np.uint8), np.array(transitions), np.array(accepts)
    )


def _minimize(
    byte_classes: np.ndarray, transitions: np.ndarray, accepts: np.ndarray
) -> Automaton:
    """Minimize a DFA with Moore's algorithm, splitting groups until their states are equivalent."""
    groups, num_groups = accepts, 0
    while True:
        signatures = np.column_stack([groups, groups[transitions]])
        _, representatives, groups = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if len(representatives) == num_groups:
            table = groups[transitions[representatives]].astype(np.int32)
            start = groups.item(_START)
            dead = groups.item(_DEAD)
            return Automaton(byte_classes, table, accepts[representatives], start, dead)
        num_groups = len(representatives)
