"""Generalised suffix automaton over word sequences.

The automaton accepts every run of consecutive words of every sequence it was
built from.  Streaming a text through it gives, at each word, the length of the
longest run that ends there and occurs in some sequence (its matching
statistic).  The automaton has at most two states for each word of the
sequences, so its size is bounded by theirs and not by the texts'.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence


class SuffixAutomaton:
    """Automaton of ``sequences``; ``window`` is the run length from which matches are reported.

    A sequence shorter than ``window`` is reported when a text holds it whole.
    Empty sequences never match.
    """

    def __init__(self, sequences: Iterable[Sequence[bytes]], window: int):
        self.window = window
        self.ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        ends = []
        for words in sequences:
            state, path = 0, []
            for word in words:
                state = self._extend(state, self.ids.setdefault(word, len(self.ids)))
                path.append(state)
            ends.append(path)
        self._mark(ends)

    def _state(self, length: int, link: int, edges: dict[int, int]) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, parent: int, word: int) -> int:
        """The state reached from ``parent`` by ``word`` that holds no longer run than ``parent`` plus that word."""
        target = self.next[parent][word]
        if self.length[target] == self.length[parent] + 1:
            return target
        copy = self._state(self.length[parent] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while parent >= 0 and self.next[parent].get(word) == target:
            self.next[parent][word] = copy
            parent = self.link[parent]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        state = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._split(last, word)
        return state

    def _mark(self, ends: list[list[int]]) -> None:
        """Note which sequences each state's runs stand for.

        ``windows[state]``: (sequence, its words up to the run's end) for runs of exactly ``window`` words;
        ``wholes[state]``: (length, sequence) of the short sequences that end every run of the state;
        ``least[state]``: length from which a match in the state is worth reporting.
        """
        size = len(self.link)
        self.windows: dict[int, list[tuple[int, int]]] = {}
        self.wholes: dict[int, list[tuple[int, int]]] = {}
        for number, path in enumerate(ends):
            if 0 < len(path) < self.window:
                self.wholes.setdefault(path[-1], []).append((len(path), number))
            for at in range(self.window, len(path) + 1):
                self.windows.setdefault(self.window_state(path[at - 1]), []).append((number, at))
        self.least = [self.window] * size
        for state in sorted(range(1, size), key=self.length.__getitem__):
            above = self.wholes.get(self.link[state])
            if above:
                self.wholes[state] = self.wholes.get(state, []) + above
            if state in self.wholes:
                self.least[state] = min(self.window, *(length for length, _ in self.wholes[state]))

    def window_state(self, state: int) -> int:
        """The state of the last ``window`` words of the state's longest run."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def matches(self, words: Sequence[bytes]) -> list[tuple[int, int, int]]:
        """(words up to the match's end, its length, its state) wherever the match is long enough to report."""
        follow, link, length, least = self.next, self.link, self.length, self.least
        found, state, matched, at = [], 0, 0, 0
        for word in map(self.ids.get, words):
            at += 1
            if word is None:
                state = matched = 0
                continue
            edges = follow[state]
            while word not in edges and state:
                state = link[state]
                matched = length[state]
                edges = follow[state]
            if word in edges:
                state = edges[word]
                matched += 1
                if matched >= least[state]:
                    found.append((at, matched, state))
        return found
