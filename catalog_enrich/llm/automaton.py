"""One deterministic automaton for many regular expressions.

The expressions are turned into a nondeterministic automaton that can start at
every byte, then by subset construction into a deterministic one, which is
minimised.  All accepting states are merged into one that is never left, so that
a scan is one table look-up for each byte, whatever the number of expressions.
"""

from __future__ import annotations

import re
from re import _constants as op
from re import _parser as regex_parser

import numpy as np

ALL_BYTES = frozenset(range(256))


class _Nondeterministic:
    """States with byte sets on their moves, and moves that read nothing."""

    def __init__(self) -> None:
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def add(self, tree, at: int, any_case: bool) -> int:
        """Append a parsed expression after state ``at``; returns the state behind it."""
        for kind, value in tree:
            if kind is op.MAX_REPEAT:
                least, most, part = value
                for _ in range(least):
                    at = self.add(part, at, any_case)
                if most == op.MAXREPEAT:
                    loop = self.state()
                    self.free[at].append(loop)
                    self.free[self.add(part, loop, any_case)].append(loop)
                    at = loop
                else:
                    end = self.state()
                    for _ in range(most - least):
                        self.free[at].append(end)
                        at = self.add(part, at, any_case)
                    self.free[at].append(end)
                    at = end
            elif kind is op.SUBPATTERN:
                at = self.add(value[3], at, any_case or bool(value[1] & re.I))
            elif kind is op.BRANCH:
                end = self.state()
                for part in value[1]:
                    self.free[self.add(part, at, any_case)].append(end)
                at = end
            else:
                after = self.state()
                self.moves[at].append((_byte_set(kind, value, any_case), after))
                at = after
        return at


def _byte_set(kind, value, any_case: bool) -> frozenset[int]:
    if kind is op.LITERAL:
        found = {value}
    elif kind is op.RANGE:
        found = set(range(value[0], value[1] + 1))
    elif kind is op.IN:
        negated = value[0][0] is op.NEGATE
        found = set().union(*(_byte_set(k, v, any_case) for k, v in value[negated:]))
        return frozenset(ALL_BYTES - found if negated else found)
    else:
        raise ValueError(f"not supported in a scan rule: {kind}")
    if any_case:
        found |= {b ^ 32 for b in found if chr(b).isascii() and chr(b).isalpha()}
    return frozenset(found)


def compile_rules(patterns: list[bytes]) -> np.ndarray:
    """Transition table (states x 256) of the minimal automaton; state 0 starts, the last state accepts for good."""
    net = _Nondeterministic()
    begin = net.state()
    ends = {net.add(regex_parser.parse(p), begin, False) for p in patterns}

    def closure(states) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for state in net.free[todo.pop()]:
                if state not in found:
                    found.add(state)
                    todo.append(state)
        return frozenset(found)

    # Bytes that no move tells apart share a column.
    sets = sorted({s for moves in net.moves for s, _ in moves}, key=sorted)
    columns: dict[tuple, int] = {}
    column_of = [columns.setdefault(tuple(b in s for s in sets), len(columns)) for b in range(256)]
    sample = [column_of.index(c) for c in range(len(columns))]

    start = closure({begin})
    numbers, todo, table = {start: 0}, [start], []
    for states in todo:
        row = []
        for byte in sample:
            after = closure({t for s in states for bytes_, t in net.moves[s] if byte in bytes_} | {begin})
            if after & ends:
                row.append(-1)
                continue
            if after not in numbers:
                numbers[after] = len(numbers)
                todo.append(after)
            row.append(numbers[after])
        table.append(row)
    accept = len(table)
    full = np.array([[accept if t < 0 else t for t in row] for row in table] + [[accept] * len(sample)])
    return _minimised(full)[:, column_of]


def _minimised(table: np.ndarray) -> np.ndarray:
    """Merge states that no input tells apart; the last state is the accepting one."""
    group = np.zeros(len(table), dtype=np.int64)
    group[-1] = 1
    count = 2
    while True:
        _, group_new = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)
        group_new = group_new.reshape(-1)
        if group_new.max() + 1 == count:
            break
        group, count = group_new, group_new.max() + 1
    order = [group[0], *(g for g in range(count) if g not in (group[0], group[-1])), group[-1]]
    place = np.empty(count, dtype=np.int64)
    place[order] = np.arange(count)
    first = np.unique(group, return_index=True)[1]
    return place[group[table[first[order]]]]


def scanner(table: np.ndarray):
    """A function that tells whether any rule occurs in some bytes."""
    rows: list[list] = [[None] * 256 for _ in table]
    for row, after in zip(rows, table.tolist(), strict=True):
        row[:] = [rows[t] for t in after]
    start, accept = rows[0], rows[-1]

    def occurs(data: bytes) -> bool:
        row = start
        for byte in data:
            row = row[byte]
        return row is accept

    return occurs
