"""Generalised suffix automaton that recognises every substring of multiple sequences, using linear space."""

from array import array
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate


class SuffixAutomaton:
    """Matches windows of the indexed sequences in a stream: any `widths[i]` consecutive symbols of sequence i.

    Each state represents the substrings with the same set of end positions. `length` is the length of its longest
    substring, and `link` is its suffix link. After construction, the automaton is packed into flat arrays.
    """

    def __init__(self, sequences: Sequence[Sequence[int]], widths: Sequence[int]):
        self.length = array("i", [0])
        self.link = array("i", [-1])
        transitions = [{}]
        for sequence in sequences:
            state = 0
            for symbol in sequence:
                state = self._extend(transitions, state, symbol)
        self.move_bounds = array("i", accumulate(map(len, transitions), initial=0))
        self.move_symbols = array(
            "i", (symbol for edges in transitions for symbol in sorted(edges))
        )
        self.move_targets = array(
            "i", (edges[symbol] for edges in transitions for symbol in sorted(edges))
        )
        del transitions
        self._mark_windows(sequences, widths)

    def scan(self, symbols: Sequence[int]) -> Iterator[tuple[int, int, int, int]]:
        """Yield (start, stop, length of the longest match ending at stop, sequence index) for every window match."""
        state = match_length = 0
        for stop, symbol in enumerate(symbols, 1):
            while (target := self._move(state, symbol)) is None and state:
                state = self.link[state]
                match_length = self.length[state]
            state, match_length = (
                (0, 0) if target is None else (target, match_length + 1)
            )
            window = self.first_window[state]
            while window >= 0:
                if self.window_width[window] <= match_length:
                    yield stop - self.window_width[
                        window
                    ], stop, match_length, self.window_sequence[window]
                window = self.next_window[window]

    def _move(self, state: int, symbol: int) -> int | None:
        stop = self.move_bounds[state + 1]
        index = bisect_left(self.move_symbols, symbol, self.move_bounds[state], stop)
        return (
            self.move_targets[index]
            if index < stop and self.move_symbols[index] == symbol
            else None
        )

    def _extend(self, transitions: list[dict], last: int, symbol: int) -> int:
        if symbol in transitions[last]:
            return self._solid_target(transitions, last, symbol)
        new_state = self._add_state(transitions, {}, self.length[last] + 1, 0)
        while last >= 0 and symbol not in transitions[last]:
            transitions[last][symbol] = new_state
            last = self.link[last]
        if last >= 0:
            self.link[new_state] = self._solid_target(transitions, last, symbol)
        return new_state

    def _solid_target(self, transitions: list[dict], state: int, symbol: int) -> int:
        """Return the state whose longest substring is that of `state` plus `symbol`, cloning the target if needed."""
        target = transitions[state][symbol]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add_state(
            transitions,
            dict(transitions[target]),
            self.length[state] + 1,
            self.link[target],
        )
        self.link[target] = clone
        while state >= 0 and transitions[state].get(symbol) == target:
            transitions[state][symbol] = clone
            state = self.link[state]
        return clone

    def _add_state(
        self, transitions: list[dict], edges: dict, length: int, link: int
    ) -> int:
        transitions.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(transitions) - 1

    def _mark_windows(
        self, sequences: Sequence[Sequence[int]], widths: Sequence[int]
    ) -> None:
        """Build a linked list of windows for each state, and chain its tail to the list of the state's suffix link."""
        self.first_window = array("i", [-1]) * len(self.link)
        self.next_window, self.window_width, self.window_sequence = (
            array("i"),
            array("i"),
            array("i"),
        )
        list_tails = {}
        for seq_id, (sequence, width) in enumerate(zip(sequences, widths)):
            state = 0
            for stop, symbol in enumerate(sequence, 1):
                state = self._move(state, symbol)
                while self.length[self.link[state]] >= width:
                    state = self.link[state]
                head = self.first_window[state]
                if stop >= width and (head < 0 or self.window_sequence[head] != seq_id):
                    list_tails.setdefault(state, len(self.next_window))
                    self.next_window.append(head)
                    self.first_window[state] = len(self.window_width)
                    self.window_width.append(width)
                    self.window_sequence.append(seq_id)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            suffix_head = self.first_window[self.link[state]]
            if state in list_tails:
                self.next_window[list_tails[state]] = suffix_head
            else:
                self.first_window[state] = suffix_head
