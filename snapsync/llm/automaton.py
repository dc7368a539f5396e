"""A generalised suffix automaton over the words of benchmark items (Blumer et al., 1987).

It accepts every word-level substring of any item and has at most two states per item word. Scanning a text finds the
longest matching substring that ends at each word, in amortised constant time per word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

ROOT = 0
_NO_STATE = -1


class Matches(NamedTuple):
    """Matches between a text and the items. `spans` are half-open ranges of word indices, and may overlap."""

    n_words: int
    spans: list[tuple[int, int]]
    item_ids: set[str | None]
    longest: int


class SuffixAutomaton(NamedTuple):
    """Lists indexed by state: transitions, suffix link, longest substring length, and the windows that end there.

    A *window* is an n-gram of `window` words from an item, or the whole item if it is shorter. It is stored as its
    word count and the ids of the items that contain it.
    """

    window: int
    edges: list[dict[bytes, int]]
    link: list[int]
    longest: list[int]
    windows: list[tuple[tuple[int, frozenset], ...]]

    @classmethod
    def of(
        cls, items: Sequence[tuple[str | None, Sequence[bytes]]], window_size: int
    ) -> SuffixAutomaton:
        """Build the automaton from (id, words) pairs."""
        automaton = cls(window_size, [{}], [_NO_STATE], [0], [()])
        for _, words in items:
            state = ROOT
            for word in words:
                state = automaton._extend(state, word)
        automaton._mark_windows(items)
        return automaton

    def _add_state(self, edges: dict[bytes, int], link: int, longest: int) -> int:
        self.edges.append(edges)
        self.link.append(link)
        self.longest.append(longest)
        self.windows.append(())
        return len(self.edges) - 1

    def _extend(self, last_state: int, word: bytes) -> int:
        if word in self.edges[last_state]:
            return self._exact_successor(last_state, word)
        new_state = self._add_state({}, ROOT, self.longest[last_state] + 1)
        state = last_state
        while state != _NO_STATE and word not in self.edges[state]:
            self.edges[state][word] = new_state
            state = self.link[state]
        if state != _NO_STATE:
            self.link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: bytes) -> int:
        """Return the state whose longest substring is that of `state` plus `word`, cloning a state if needed."""
        target = self.edges[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self.edges[target]), self.link[target], self.longest[state] + 1
        )
        self.link[target] = clone
        while state != _NO_STATE and self.edges[state].get(word) == target:
            self.edges[state][word] = clone
            state = self.link[state]
        return clone

    def _mark_windows(
        self, items: Sequence[tuple[str | None, Sequence[bytes]]]
    ) -> None:
        item_ids_by_window = defaultdict(set)
        for item_id, words in items:
            size, state = min(self.window, len(words)), ROOT
            for n_read, word in enumerate(words, start=1):
                state = self.edges[state][word]
                while self.longest[self.link[state]] >= size:
                    state = self.link[state]
                if n_read >= size:
                    item_ids_by_window[state, size].add(item_id)
        interned_windows = {}
        for (state, size), item_ids in item_ids_by_window.items():
            window = (size, frozenset(item_ids))
            self.windows[state] += (interned_windows.setdefault(window, window),)
        for state in sorted(range(1, len(self.edges)), key=self.longest.__getitem__):
            self.windows[state] += self.windows[self.link[state]]

    def scan(self, words: Iterable[bytes]) -> Matches:
        """Run the automaton over `words`, recording each window that is a suffix of the current match."""
        window_size, edges, link, longest, windows = self
        vocabulary = edges[ROOT]
        spans, matched_id_sets = [], set()
        state = match_length = n_read = max_hit_length = 0
        for n_read, word in enumerate(words, start=1):
            if word not in vocabulary:
                state = match_length = 0
                continue
            while word not in edges[state]:
                state = link[state]
                match_length = longest[state]
            state = edges[state][word]
            match_length += 1
            for size, item_ids in windows[state]:
                if size <= match_length:
                    matched_id_sets.add(item_ids)
                    hit_length = match_length if size == window_size else size
                    max_hit_length = max(max_hit_length, hit_length)
                    if spans and spans[-1][0] == n_read - hit_length:
                        spans.pop()
                    spans.append((n_read - hit_length, n_read))
        return Matches(n_read, spans, set().union(*matched_id_sets), max_hit_length)
