"""A generalised suffix automaton over the words of benchmark items.

Based on Blumer et al., "The smallest automaton recognizing the subwords of a text" (1985). For
each word in a stream, it finds the longest n-gram ending there that occurs in any item.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

ROOT = 0


class BenchmarkItem(NamedTuple):
    """A benchmark item. Any `window` consecutive words from it count as a match."""

    name: str | None
    words: Sequence[bytes]
    window: int


class SuffixAutomaton:
    """Recognises every n-gram in the items and reports those of their item's window length."""

    def __init__(self, items: Sequence[BenchmarkItem]):
        self._moves: list[dict[bytes, int]] = [{}]
        self._link, self._longest = [-1], [0]
        for item in items:
            state = ROOT
            for word in item.words:
                state = self._extend(state, word)

        self._windows: dict[int, dict[int, set[str | None]]] = {}
        for item in items:
            self._mark_windows(item)
        # The nearest state with windows along each state's suffix links, itself included.
        self._marked = [ROOT] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._longest.__getitem__):
            has_windows = state in self._windows
            self._marked[state] = (
                state if has_windows else self._marked[self._link[state]]
            )

    def longest_matches(self, words: Iterable[bytes]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word."""
        state, length = ROOT, 0
        for word in words:
            while state != ROOT and word not in self._moves[state]:
                state = self._link[state]
                length = self._longest[state]
            if word in self._moves[state]:
                state = self._moves[state][word]
                length = length + 1
            yield state, length

    def windows_in(
        self, words: Iterable[bytes]
    ) -> Iterator[tuple[int, int, set[str | None]]]:
        """Yield the start index, exclusive end index and item names of each matching window."""
        for end, (state, match_length) in enumerate(self.longest_matches(words), 1):
            state = self._marked[state]
            while state != ROOT:
                for length, names in self._windows[state].items():
                    if length <= match_length:
                        yield end - length, end, names
                state = self._marked[self._link[state]]

    def _mark_windows(self, item: BenchmarkItem) -> None:
        state = ROOT
        for end, word in enumerate(item.words, 1):
            state = self._moves[state][word]
            while self._longest[self._link[state]] >= item.window:
                state = self._link[state]
            if end >= item.window:
                self._windows.setdefault(state, {}).setdefault(item.window, set()).add(
                    item.name
                )

    def _extend(self, state: int, word: bytes) -> int:
        if word in self._moves[state]:
            return self._solid_target(state, word)
        new_state = self._add_state({}, ROOT, self._longest[state] + 1)
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._solid_target(state, word)
        return new_state

    def _solid_target(self, state: int, word: bytes) -> int:
        """Return the target state for `word`, cloning it if it also represents longer n-grams."""
        target = self._moves[state][word]
        if self._longest[target] == self._longest[state] + 1:
            return target
        transitions = dict(self._moves[target])
        clone = self._add_state(
            transitions, self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[bytes, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._link) - 1
