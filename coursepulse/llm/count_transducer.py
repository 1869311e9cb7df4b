"""Phrase counts as a weighted acyclic automaton over words."""

from __future__ import annotations

from collections.abc import Iterable

Arcs = dict[str, tuple[int, "State"]]


class State:
    """Where a phrase can go on: by word, the count of the phrase up to that word, and the next state."""

    __slots__ = ("arcs",)

    def __init__(self) -> None:
        self.arcs: Arcs = {}


class CountTransducer:
    """Maps phrases to counts; built in one pass from sorted phrases.

    When the next phrase leaves a branch, no later phrase can return to it. The states of that branch are
    final then, and each one that equals an earlier state, with its words, counts and targets, is replaced by
    it. So only one branch is ever open, and equal continuations are stored once.
    """

    def __init__(self, phrases: Iterable[tuple[list[str], int]]):
        self.root = State()
        self._known: dict[tuple, State] = {}
        branch: list[tuple[State, str]] = []
        for words, count in phrases:
            shared = 0
            while shared < min(len(branch), len(words)) and branch[shared][1] == words[shared]:
                shared += 1
            self._close(branch, shared)
            state = branch[-1][0].arcs[branch[-1][1]][1] if branch else self.root
            for word in words[shared:]:
                state.arcs[word] = (0, State())
                branch.append((state, word))
                state = state.arcs[word][1]
            last, word = branch[-1]
            last.arcs[word] = (count, state)
        self._close(branch, 0)

    def _close(self, branch: list[tuple[State, str]], keep: int) -> None:
        """Finish the states of ``branch`` beyond its first ``keep`` words, the last one first."""
        while len(branch) > keep:
            state, word = branch.pop()
            count, target = state.arcs[word]
            same = self._known.setdefault(tuple((w, n, id(s)) for w, (n, s) in target.arcs.items()), target)
            state.arcs[word] = (count, same)

    def __getitem__(self, words: list[str]) -> int:
        """The count of a phrase; 0 for phrases that were not given."""
        state, count = self.root, 0
        for word in words:
            count, state = state.arcs.get(word, (0, None))
            if state is None:
                return 0
        return count
