"""Approximate lookup of words in a lexicon: Levenshtein automata run over a trie.

A state is the set of trie nodes reachable with the letters read so far, each
with its number of edits. States are built when a word first needs them and
then kept, so that most words cost a few dictionary lookups, and all words
with a hopeless beginning cost one.
"""

from __future__ import annotations

HEAD = 4
# States and words remembered before the automaton starts afresh.
REMEMBERED = 300_000


class _Heads(dict):
    def __init__(self, alive):
        super().__init__()
        self.alive = alive

    def __missing__(self, head: str) -> bool:
        self[head] = found = self.alive(head)
        return found


class FuzzyLexicon:
    """Finds the term within ``edits`` insertions, deletions or substitutions of a word.

    Terms of fewer than ``exact_below`` letters must match exactly.
    """

    def __init__(self, terms: list[str], edits: int = 1, exact_below: int = 5):
        self.edits, self.exact_below = edits, exact_below
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.term.append(None)
                node = self.children[node][letter]
            self.term[node] = term
        self._start_afresh()

    def _start_afresh(self) -> None:
        self.states = [self._closed({0: 0})]
        self.numbers = {frozenset(self.states[0].items()): 0}
        self.steps: list[dict[str, int]] = [{}]
        self.found: dict[str, tuple[str, int] | None] = {}
        self.heads = _Heads(self._alive)

    def _closed(self, state: dict[int, int]) -> dict[int, int]:
        """Add the nodes reached by leaving letters of a term out of the word."""
        waiting = list(state.items())
        while waiting:
            node, used = waiting.pop()
            if used < self.edits:
                for child in self.children[node].values():
                    if state.get(child, self.edits + 1) > used + 1:
                        state[child] = used + 1
                        waiting.append((child, used + 1))
        return state

    def _step(self, number: int, letter: str) -> int:
        known = self.steps[number].get(letter)
        if known is not None:
            return known
        after: dict[int, int] = {}
        for node, used in self.states[number].items():
            for other, child in self.children[node].items():
                cost = used + (other != letter)
                if cost <= min(self.edits, after.get(child, self.edits)):
                    after[child] = cost
            if used < min(self.edits, after.get(node, self.edits + 1) - 1):
                after[node] = used + 1
        after = self._closed(after)
        key = frozenset(after.items())
        target = self.numbers.setdefault(key, len(self.states)) if after else -1
        if target == len(self.states):
            self.states.append(after)
            self.steps.append({})
        self.steps[number][letter] = target
        return target

    def _run(self, word: str) -> int:
        number = 0
        for letter in word:
            number = self._step(number, letter)
            if number < 0:
                break
        return number

    def _alive(self, head: str) -> bool:
        return self._run(head) >= 0

    def match(self, word: str) -> tuple[str, int] | None:
        """The nearest term and its number of edits, the first in the alphabet among equals."""
        if word in self.found:
            return self.found[word]
        if len(self.found) + len(self.states) + len(self.heads) > REMEMBERED:
            self._start_afresh()
        number = self._run(word)
        ends = [(used, self.term[node]) for node, used in self.states[number].items()
                if self.term[node] and (not used or len(self.term[node]) >= self.exact_below)] if number >= 0 else []
        used, term = min(ends, default=(0, None))
        self.found[word] = best = (term, used) if term else None
        return best

    def hits(self, words: list[str]) -> list[tuple[int, str, int]]:
        """(place, term, edits) of each word that is a term or close to one."""
        heads = self.heads
        likely = [i for i, w in enumerate(words) if heads[w[:HEAD]]]
        return [(i, *m) for i in likely if (m := self.match(words[i]))]
