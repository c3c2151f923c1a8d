"""A double-array trie over byte strings that looks up many positions of a text at once."""

from __future__ import annotations

import numpy as np

_FREE = -1
# Rounds in which states look for shared room; what is left then gets room of its own.
_ROUNDS = 30


class Trie:
    """Phrases as paths of bytes.  The child of ``state`` for byte b is slot ``base[state] + b``, if that slot's
    owner is ``state``; ``entry`` is the number of the phrase that ends at a state, or -1.
    """

    ROOT = 0

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Phrase i is ``data[starts[i]:ends[i]]``; all states of one depth are placed together."""
        self._draw = np.random.default_rng(11)
        self.base = np.zeros(0, np.int32)
        self.owner = np.zeros(0, np.int32)
        self.entry = np.zeros(0, np.int32)
        self._used = 0
        self._grow(1024)
        self.owner[self.ROOT] = -2
        state = np.zeros(len(starts), np.int64)
        open_ = np.arange(len(starts))
        at = np.asarray(starts, np.int64).copy()
        while len(open_):
            over = at[open_] == ends[open_]
            self.entry[state[open_[over]]] = open_[over]
            open_ = open_[~over]
            steps, step_of = np.unique((state[open_] << 8) + data[at[open_]], return_inverse=True)
            if len(steps):
                state[open_] = self._place(steps >> 8, steps & 255)[step_of]
            at[open_] += 1
        del self._draw

    def _grow(self, slots: int) -> None:
        more = slots - len(self.owner)
        if more > 0:
            self.base = np.append(self.base, np.zeros(more, np.int32))
            self.owner = np.append(self.owner, np.full(more, _FREE, np.int32))
            self.entry = np.append(self.entry, np.full(more, -1, np.int32))

    def _place(self, parents: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Give every parent a base at which the slots of all its children are free; returns the children's slots."""
        first = np.flatnonzero(np.diff(parents, prepend=-1))
        family = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(parents))))
        self._used += len(parents)
        self._grow(4 * self._used + 512)
        base = np.zeros(len(first), np.int64)
        waiting = np.arange(len(parents))
        claim = np.zeros(len(self.owner), np.int32)
        for _ in range(_ROUNDS):
            tried = self._draw.integers(1, len(self.owner) - 256, len(first))
            slots = tried[family[waiting]] + symbols[waiting]
            claim[slots] = family[waiting]
            lost = np.zeros(len(first), bool)
            lost[family[waiting[(self.owner[slots] != _FREE) | (claim[slots] != family[waiting])]]] = True
            placed = ~lost[family[waiting]]
            base[family[waiting[placed]]] = tried[family[waiting[placed]]]
            self.owner[slots[placed]] = parents[waiting[placed]]
            waiting = waiting[~placed]
        rest, place = np.unique(family[waiting], return_inverse=True)
        base[rest] = len(self.owner) + 256 * np.arange(len(rest))
        self._grow(len(self.owner) + 256 * len(rest))
        self.owner[base[rest][place] + symbols[waiting]] = parents[waiting]
        self.base[parents[first]] = base
        return base[family] + symbols

    def walk(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, state: int = ROOT) -> np.ndarray:
        """The state that each ``data[start:end]`` leads to from ``state``, or -1; all positions advance together."""
        reached = np.full(len(starts), -1, np.int64)
        row, at, end = np.arange(len(starts)), starts, ends
        states = np.full(len(starts), state, np.int64)
        while len(row):
            over = at == end
            reached[row[over]] = states[over]
            slots = self.base[states] + data[np.minimum(at, len(data) - 1)]
            on = np.flatnonzero(~over & (self.owner[slots] == states))
            row, at, end, states = row[on], at[on] + 1, end[on], slots[on].astype(np.int64)
        return reached

    def entries(self, states: np.ndarray) -> np.ndarray:
        """Numbers of the phrases that end at ``states``; -1 for none and for state -1."""
        return np.where(states >= 0, self.entry[states], -1)
