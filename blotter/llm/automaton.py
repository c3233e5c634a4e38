"""Many regular expressions as one deterministic automaton over bytes.

The expressions become one non-deterministic automaton, subset construction makes it deterministic,
and merging equal states makes it minimal. The result is a flat transition array, with which numpy
advances thousands of pieces of text by one byte at a time, whatever the number of rules.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from re import _constants as ops
from re import _parser

import numpy as np

MAX_COUNT = 16  # longer counted repeats are cut to "so many or more"
MAX_STATES = 30_000


class _Nfa:
    """States are numbers; ``steps`` has (bytes, next state), ``free`` the moves without a byte."""

    def __init__(self) -> None:
        self.steps: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.steps.append([])
        self.free.append([])
        return len(self.steps) - 1

    def add(self, items, at: int, any_case: bool) -> int:
        """Append a parsed expression behind state ``at``; returns its last state."""
        for op, arg in items:
            if op in (ops.LITERAL, ops.IN):
                chars = _bytes([(op, arg)] if op is ops.LITERAL else arg)
                if any_case:
                    chars |= {ord(c) for b in chars for c in (chr(b).lower(), chr(b).upper()) if ord(c) < 128}
                end = self.state()
                self.steps[at].append((frozenset(chars), end))
            elif op is ops.SUBPATTERN:
                end = self.add(arg[3], at, any_case or bool(arg[1] & re.IGNORECASE))
            elif op is ops.BRANCH:
                end = self.state()
                for part in arg[1]:
                    self.free[self.add(part, at, any_case)].append(end)
            elif op is ops.MAX_REPEAT:
                least, most, part = arg
                for _ in range(min(least, MAX_COUNT)):
                    at = self.add(part, at, any_case)
                end = self.state()
                self.free[at].append(end)
                if most is ops.MAXREPEAT or most > MAX_COUNT:
                    self.free[self.add(part, end, any_case)].append(end)
                else:
                    for _ in range(most - least):
                        at = self.add(part, at, any_case)
                        self.free[at].append(end)
            else:
                raise ValueError(f"rules may not use {op}")
            at = end
        return at


def _bytes(items) -> set[int]:
    found: set[int] = set()
    for op, arg in items:
        if op is ops.LITERAL:
            found.add(arg)
        elif op is ops.RANGE:
            found.update(range(arg[0], arg[1] + 1))
        else:
            raise ValueError(f"rules may not use {op} in a class")
    if max(found) > 127:
        raise ValueError("rules are in ASCII")
    return found


@dataclass(frozen=True)
class Automaton:
    """``table[state * classes + kind[byte]]`` is the next state. State 0 is the start, state 1 means
    that some rule has matched and is never left. ``resets`` marks bytes that lead to the start from
    everywhere else: no match crosses them, so the text between two of them can be scanned alone."""

    kind: np.ndarray
    classes: int
    table: np.ndarray
    resets: np.ndarray

    def matching_pieces(self, data: np.ndarray) -> list[tuple[int, int]]:
        """The pieces between resetting bytes in which some rule matches, in order."""
        cuts = np.flatnonzero(self.resets[data])
        starts = np.concatenate(([0], cuts + 1))
        lengths = np.concatenate((cuts, [len(data)])) - starts
        starts, lengths = starts[lengths > 0], lengths[lengths > 0]
        order = np.argsort(-lengths, kind="stable")
        at, size = starts[order], lengths[order]
        kinds = self.kind[data]
        state = np.zeros(len(at), dtype=np.int32)
        longest = int(size[0]) if len(size) else 0
        # Pieces longer than i come first, so each step works on a prefix of the lanes.
        active = np.searchsorted(-size, -np.arange(longest), side="left")
        for i in range(longest):
            k = active[i]
            state[:k] = self.table[state[:k] * self.classes + kinds[at[:k] + i]]
        found = np.sort(order[state == 1])
        return [(int(starts[k]), int(starts[k] + lengths[k])) for k in found]


def compile_rules(patterns: Sequence[str]) -> Automaton:
    """One automaton that finds any of the patterns anywhere in a text.

    Counted repeats above ``MAX_COUNT`` are shortened, so a match of the automaton is necessary for a
    match of a rule; the rule itself then confirms it.
    """
    nfa = _Nfa()
    start, done = nfa.state(), nfa.state()
    for pattern in patterns:
        nfa.free[nfa.add(_parser.parse(pattern), start, False)].append(done)

    # Bytes that no rule tells apart share one class.
    sets = list({chars for steps in nfa.steps for chars, _ in steps})
    profiles: dict[tuple, int] = {}
    kind = np.array([profiles.setdefault(tuple(b in s for s in sets), len(profiles)) for b in range(256)])
    samples = [int(np.flatnonzero(kind == c)[0]) for c in range(len(profiles))]

    @cache
    def reached(state: int) -> frozenset[int]:
        """The state and those that follow without a byte, as far as they lead on."""
        todo, seen = [state], {state}
        while todo:
            for nxt in nfa.free[todo.pop()]:
                if nxt not in seen:
                    seen.add(nxt)
                    todo.append(nxt)
        return frozenset(s for s in seen if nfa.steps[s] or s == done)

    @cache
    def moves(state: int) -> list[frozenset[int]]:
        """Where a state leads by each kind of byte."""
        return [frozenset().union(*(reached(nxt) for chars, nxt in nfa.steps[state] if byte in chars)) for byte in samples]

    first = reached(start)
    numbers = {first: 0, frozenset({done}): 1}
    rows: list[list[int]] = []
    queue = [first, frozenset({done})]
    for subset in queue:
        row = []
        for k in range(len(samples)):
            if subset == {done}:
                row.append(1)
                continue
            target = first.union(*(moves(s)[k] for s in subset))  # a match may begin at any byte
            if done in target:
                target = frozenset({done})
            if target not in numbers:
                if len(numbers) >= MAX_STATES:
                    raise ValueError("the rules need too many states")
                numbers[target] = len(numbers)
                queue.append(target)
            row.append(numbers[target])
        rows.append(row)

    # Minimise: split groups of states until all members move to the same groups.
    table = np.array(rows)
    group = (np.arange(len(table)) == 1).astype(np.int64)
    while True:
        _, refined = np.unique(np.column_stack((group, group[table])), axis=0, return_inverse=True)
        refined = refined.ravel()
        if refined.max() == group.max():
            break
        group = refined
    # Number the groups so that the start stays 0 and the match stays 1.
    names = {group[0]: 0, group[1]: 1}
    for g in group:
        names.setdefault(g, len(names))
    small = np.zeros((len(names), len(samples)), dtype=np.int32)
    for g, row in zip(group, table):
        small[names[g]] = [names[group[t]] for t in row]
    to_start = np.array([all(small[s, c] == 0 for s in range(len(small)) if s != 1) for c in range(len(samples))])
    return Automaton(kind.astype(np.int32), len(samples), small.ravel(), to_start[kind])
