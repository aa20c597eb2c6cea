"""One deterministic automaton for many regular expressions.

The expressions are joined into one nondeterministic automaton that may start
at any byte, made deterministic by subset construction and minimised by
refining classes of equal states.  The result is a plain transition array over
classes of equal bytes, so that scanning costs one look-up a byte however many
rules there are.

Supported syntax: literals, classes, ``|``, groups, ``?``, ``*``, ``+`` and
counted repeats, over ASCII.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

WIDTH = 2048


@dataclass
class Automaton:
    """``step[state * classes + byte_class[byte]]`` is the next state;
    bit ``r`` of ``found[state]`` is set where rule ``r`` has just matched."""

    step: np.ndarray
    byte_class: np.ndarray
    classes: int
    found: np.ndarray
    dead: int  # the state that no match leaves; -1 if matches may start anywhere

    def scan(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions (of a match's last byte) and their rule bits, in order.

        The bytes are cut into lanes that advance together.  Every lane first
        assumes the start state; lanes whose predecessor ended in another state
        run again from that one until all agree, so the outcome is that of one
        pass from the first byte to the last."""
        lanes = max(1, -(-len(data) // WIDTH))
        padded = np.zeros(lanes * WIDTH, np.uint8)
        padded[:len(data)] = self.byte_class[data]
        columns = np.ascontiguousarray(padded.reshape(lanes, WIDTH).T)
        begin = np.zeros(lanes, np.int32)
        end = np.zeros(lanes, np.int32)
        hits: dict[int, list] = {}
        todo = np.arange(lanes)
        while len(todo):
            state = begin[todo]
            part = columns if len(todo) == lanes else np.ascontiguousarray(columns[:, todo])
            where, bits = [], []
            for at in range(WIDTH):
                state = self.step[state * self.classes + part[at]]
                seen = self.found[state]
                if seen.any():
                    lane = np.flatnonzero(seen)
                    where.append(todo[lane] * WIDTH + at)
                    bits.append(seen[lane])
            end[todo] = state
            again = set(todo.tolist())
            if where:
                flat, flags = np.concatenate(where), np.concatenate(bits)
                order = np.argsort(flat)
                flat, flags = flat[order], flags[order]
                cuts = np.flatnonzero(np.diff(flat // WIDTH)) + 1
                for lane in again:
                    hits.pop(lane, None)
                for p, b in zip(np.split(flat, cuts), np.split(flags, cuts)):
                    hits[int(p[0]) // WIDTH] = (p, b)
            else:
                for lane in again:
                    hits.pop(lane, None)
            follow = np.concatenate([[0], end[:-1]]).astype(np.int32)
            todo = np.flatnonzero(follow != begin)
            begin = follow
        if not hits:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        found = [hits[lane] for lane in sorted(hits)]
        at = np.concatenate([p for p, _ in found])
        flags = np.concatenate([b for _, b in found])
        return at[at < len(data)], flags[at < len(data)]

    def longest(self, data: np.ndarray, start: int) -> tuple[int, int]:
        """Ends (exclusive) of the shortest and the longest match that start at
        ``start``, for an automaton without free starts; -1 if there is none."""
        state, at, first, last = 0, start, -1, -1
        while at < len(data):
            row = self.step[state * self.classes:(state + 1) * self.classes]
            to = int(row[self.byte_class[data[at]]])
            if to == state:  # a repeat: leap to the byte that ends it
                near = row[self.byte_class[data[at:at + WIDTH]]] != state
                at += int(near.argmax()) if near.any() else len(near)
            else:
                state, at = to, at + 1
            if self.found[state]:
                first, last = at if first < 0 else first, at
            elif state == self.dead:
                break
        return first, last


class _Graph:
    """Nondeterministic automaton: edges on sets of bytes, and free moves.
    If ``backward``, expressions are added from their ends to their starts."""

    def __init__(self, backward: bool = False):
        self.backward = backward
        self.edges: list[list[tuple[frozenset, int]]] = []
        self.free: list[list[int]] = []

    def node(self) -> int:
        self.edges.append([])
        self.free.append([])
        return len(self.edges) - 1

    def add(self, parsed, at: int, fold: bool) -> int:
        """Append ``parsed`` behind node ``at``; returns the last node."""
        for kind, value in reversed(list(parsed)) if self.backward else parsed:
            kind = str(kind)
            if kind in ("LITERAL", "IN"):
                end = self.node()
                self.edges[at].append((_bytes(kind, value, fold), end))
            elif kind == "SUBPATTERN":
                _, on, _, inner = value
                end = self.add(inner, at, fold or bool(on & re.IGNORECASE))
            elif kind == "BRANCH":
                end = self.node()
                for option in value[1]:
                    self.free[self.add(option, at, fold)].append(end)
            elif kind == "MAX_REPEAT":
                least, most, inner = value
                end = at
                for _ in range(least):
                    end = self.add(inner, end, fold)
                if str(most) == "MAXREPEAT":
                    loop = self.node()
                    self.free[end].append(loop)
                    self.free[self.add(inner, loop, fold)].append(loop)
                    end = loop
                else:
                    last = self.node()
                    for _ in range(most - least):
                        self.free[end].append(last)
                        end = self.add(inner, end, fold)
                    self.free[end].append(last)
                    end = last
            else:
                raise ValueError(f"unsupported in a rule: {kind}")
            at = end
        return at

    def closure(self, nodes) -> frozenset:
        seen, todo = set(nodes), list(nodes)
        while todo:
            for node in self.free[todo.pop()]:
                if node not in seen:
                    seen.add(node)
                    todo.append(node)
        return frozenset(seen)


def _bytes(kind: str, value, fold: bool) -> frozenset:
    if kind == "LITERAL":
        chars = {value}
    else:
        chars = set()
        for what, x in value:
            what = str(what)
            if what == "LITERAL":
                chars.add(x)
            elif what == "RANGE":
                chars.update(range(x[0], x[1] + 1))
            else:
                raise ValueError(f"unsupported in a class: {what}")
    if max(chars) > 127:
        raise ValueError("rules are ASCII only")
    if fold:
        chars |= {ord(f(chr(c))) for c in chars for f in (str.lower, str.upper)}
    return frozenset(chars)


def compile_rules(patterns: list[str], anywhere: bool = True, backward: bool = False) -> Automaton:
    """The automaton that finds every one of ``patterns`` in one pass, wherever
    they start or, if not ``anywhere``, at the first byte only.  If ``backward``,
    it finds them in reversed text."""
    graph = _Graph(backward)
    start = graph.node()
    final: dict[int, int] = {}
    for rule, pattern in enumerate(patterns):
        first = graph.node()
        graph.free[start].append(first)
        tree = re._parser.parse(pattern)
        final[graph.add(tree, first, bool(tree.state.flags & re.IGNORECASE))] = 1 << rule

    # Bytes that no edge tells apart share a class; class 0 holds those of no edge.
    sets = {chars for edges in graph.edges for chars, _ in edges}
    signature = [tuple(c in chars for chars in sets) for c in range(256)]
    numbers = {(False,) * len(sets): 0}
    byte_class = np.array([numbers.setdefault(s, len(numbers)) for s in signature], np.uint8)
    classes = len(numbers)
    members = {chars: {int(byte_class[c]) for c in chars} for chars in sets}

    # Subset construction; where matches begin anywhere, the start is always alive.
    first = graph.closure([start])
    base = first if anywhere else frozenset()
    states, table, todo = {first: 0}, [], [first]
    for state in todo:
        moves: list[set] = [set() for _ in range(classes)]
        for node in state:
            for chars, target in graph.edges[node]:
                for c in members[chars]:
                    moves[c].add(target)
        row = []
        for move in moves:
            to = graph.closure(move) | base if move else base
            if to not in states:
                states[to] = len(states)
                todo.append(to)
            row.append(states[to])
        table.append(row)
    step = np.array(table, np.int64)
    found = np.array([sum(final.get(node, 0) for node in state) for state in todo], np.int64)

    # Minimisation: split classes of states until successors agree.
    group, count = np.unique(found, return_inverse=True)[1], 0
    while group.max() + 1 != count:
        count = group.max() + 1
        group = np.unique(np.column_stack([group, group[step]]), axis=0, return_inverse=True)[1].ravel()
    order = np.unique(group, return_index=True)[1]
    order = np.concatenate([[0], order[order != order[group[0]]]])  # the start comes first
    rank = np.empty(len(order), np.int64)
    rank[group[order]] = np.arange(len(order))
    dead = -1 if anywhere else int(rank[group[states[base]]])
    return Automaton(rank[group[step[order]]].astype(np.int32).ravel(), byte_class, classes,
                     found[order].astype(np.int32), dead)
