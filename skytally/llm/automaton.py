"""Generalized suffix automaton that accepts every substring of a set of word sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Suffix automaton built online (Blumer et al., 1985), with at most two states per word."""

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self._next: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        for sequence in sequences:
            state = ROOT
            for word in sequence:
                state = self._extend(state, word)

        # Per state: (sequence index, exclusive end offset) of each occurrence of its substrings.
        self.places: list[list[tuple[int, int]]] = [[] for _ in self._next]
        # Per state: (sequence index, length) of each complete sequence that is a suffix of its
        # longest substring.
        self.endings: list[list[tuple[int, int]]] = [[] for _ in self._next]
        for index, sequence in enumerate(sequences):
            for end, (state, _) in enumerate(self.matching_statistics(sequence), 1):
                if end == len(sequence):
                    self.endings[state].append((index, end))
                while state != ROOT:
                    self.places[state].append((index, end))
                    state = self._link[state]
        for state in sorted(range(1, len(self._next)), key=self._longest.__getitem__):
            self.endings[state] += self.endings[self._link[state]]

    def matching_statistics(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word."""
        state, length = ROOT, 0
        for word in words:
            while state != ROOT and word not in self._next[state]:
                state = self._link[state]
                length = self._longest[state]
            if word in self._next[state]:
                state = self._next[state][word]
                length = length + 1
            yield state, length

    def _extend(self, last: int, word: int) -> int:
        if word in self._next[last]:
            return self._exact_successor(last, word)
        new_state = self._add_state({}, ROOT, self._longest[last] + 1)
        while last != -1 and word not in self._next[last]:
            self._next[last][word] = new_state
            last = self._link[last]
        if last != -1:
            self._link[new_state] = self._exact_successor(last, word)
        return new_state

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the next state for ``word``, cloning it if it also covers longer substrings."""
        target = self._next[state][word]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self._next[target]), self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state != -1 and self._next[state].get(word) == target:
            self._next[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._next.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._next) - 1
