"""A generalized suffix automaton that accepts every substring of any item, using at most two states per token."""

from collections.abc import Iterable, Iterator, Sequence

from tallyloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

_ROOT = 0


class SuffixAutomaton:
    """Suffix automaton over `items`, which are sequences of token IDs, each with its own window (n-gram) length."""

    def __init__(
        self, items: Sequence[Sequence[int]], window_lengths: Sequence[int]
    ) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        for item in items:
            state = _ROOT
            for token in item:
                state = self._extend(state, token)
        self._windows: dict[int, dict[int, set[int]]] = {}
        for item_index, (item, window_length) in enumerate(zip(items, window_lengths)):
            self._mark_windows(item_index, item, window_length)
        # Map each state to the nearest state on its suffix link path, including itself, that has a window.
        self._marked = [_ROOT] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._longest.__getitem__):
            self._marked[state] = (
                state if state in self._windows else self._marked[self._link[state]]
            )

    def follow(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """For each token, yield the state and the length of the longest item substring ending at that token."""
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        state, match_length = _ROOT, 0
        for token in tokens:
            while state != _ROOT and token not in transitions[state]:
                state = suffix_links[state]
                match_length = max_lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                match_length = match_length + 1
            yield state, match_length

    def windows(self, state: int, match_length: int) -> Iterator[tuple[int, set[int]]]:
        """For each window that is a suffix of the match, yield its length and the indices of items containing it."""
        state = self._marked[state]
        while state != _ROOT:
            yield from (
                window
                for window in self._windows[state].items()
                if window[0] <= match_length
            )
            state = self._marked[self._link[state]]

    def _extend(self, last: int, token: int) -> int:
        if token in self._moves[last]:
            return self._exact_successor(last, token)
        new_state = self._new_state(self._longest[last] + 1, _ROOT, {})
        state = last
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of `state` plus `token`, cloning a state if needed."""
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._new_state(
            self._longest[state] + 1, self._link[target], dict(self._moves[target])
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone

    def _new_state(
        self, max_length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self._longest.append(max_length)
        self._link.append(suffix_link)
        self._moves.append(transitions)
        return len(self._link) - 1

    def _mark_windows(
        self, item_index: int, item: Sequence[int], window_length: int
    ) -> None:
        state = _ROOT
        for prefix_length, token in enumerate(item, start=1):
            state = self._moves[state][token]
            while self._longest[self._link[state]] >= window_length:
                state = self._link[state]
            if prefix_length >= window_length:
                self._windows.setdefault(state, {}).setdefault(
                    window_length, set()
                ).add(item_index)
