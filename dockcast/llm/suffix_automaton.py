"""A generalized suffix automaton: a compact state machine that recognizes every substring of a set of sequences."""

from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple


class Match(NamedTuple):
    """A common substring of ``length`` symbols, at ``start`` in the text and ``offset`` in sequence ``source``."""

    source: int
    start: int
    offset: int
    length: int


class SuffixAutomaton:
    """Finds the substrings that a text shares with any of ``sequences``, in a single pass over the text.

    A match must be at least ``least_length`` symbols long or cover an entire sequence.
    """

    def __init__(self, sequences: Sequence[Sequence[Hashable]], least_length: int):
        self._moves: list[dict] = [{}]
        self._links, self._longest = [-1], [0]
        self._least_lengths = [
            min(least_length, len(sequence)) for sequence in sequences
        ]
        for sequence in sequences:
            state = 0
            for symbol in sequence:
                state = self._extend(state, symbol)
        self._endings = self._find_endings(sequences)

    def matching_statistics(
        self, text: Iterable[Hashable]
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest indexed substring ending at each position of ``text``."""
        state = length = 0
        for symbol in text:
            while state and symbol not in self._moves[state]:
                state = self._links[state]
                length = self._longest[state]
            if symbol in self._moves[state]:
                state = self._moves[state][symbol]
                length = length + 1
            yield state, length

    def matches(self, text: Iterable[Hashable], start_index: int = 0) -> list[Match]:
        """Return all maximal matches that meet the minimum length. Text positions are numbered from ``start_index``."""
        lengths = {}
        for stop, (state, match_length) in enumerate(
            self.matching_statistics(text), start_index + 1
        ):
            for (source, end), max_length in self._endings[state].items():
                if (length := min(match_length, max_length)) >= self._least_lengths[
                    source
                ]:
                    lengths[source, stop - length, end - length] = length
        return [Match(*location, length) for location, length in lengths.items()]

    def _extend(self, last: int, symbol: Hashable) -> int:
        if symbol in self._moves[last]:
            return self._split(last, symbol)
        new_state = self._add_state({}, 0, self._longest[last] + 1)
        while last >= 0 and symbol not in self._moves[last]:
            self._moves[last][symbol] = new_state
            last = self._links[last]
        if last >= 0:
            self._links[new_state] = self._split(last, symbol)
        return new_state

    def _split(self, state: int, symbol: Hashable) -> int:
        """Return the state whose longest string is that of ``state`` plus ``symbol``, cloning the target if needed."""
        target = self._moves[state][symbol]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._links[target], self._longest[state] + 1
        )
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(symbol) == target:
            self._moves[state][symbol] = clone
            state = self._links[state]
        return clone

    def _add_state(self, transitions: dict, suffix_link: int, max_length: int) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1

    def _find_endings(
        self, sequences: Sequence[Sequence[Hashable]]
    ) -> list[dict[tuple[int, int], int]]:
        """For each state, map (source, end position) to suffix length, for suffixes that meet the minimum length."""
        end_positions: list[dict] = [{} for _ in self._moves]
        for source, sequence in enumerate(sequences):
            for end, (state, _) in enumerate(self.matching_statistics(sequence), 1):
                while self._longest[state] >= self._least_lengths[source]:
                    end_positions[state][source, end] = self._longest[state]
                    state = self._links[state]
        for state in sorted(
            range(1, len(end_positions)), key=self._longest.__getitem__
        ):
            end_positions[state] = (
                end_positions[self._links[state]] | end_positions[state]
            )
        return end_positions
