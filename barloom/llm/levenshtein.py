"""Fuzzy matching of words against a lexicon by edit distance.

The Levenshtein automaton is intersected with the lexicon's trie: a state is the set of trie nodes
reachable from the input so far, each with its minimum edit distance. The DFA is built lazily, and
once a transition is cached each character costs one table lookup, regardless of lexicon size.
"""

from collections.abc import Iterable, Sequence

import numpy as np

from barloom.llm.arrays import code_points, translate

NO_TERM = -1
# A term ending in this wildcard is a stem and matches any suffix.
SUFFIX_WILDCARD = "*"

# Look-alike characters typed in place of letters. These substitutions do not count as edits.
_LEETSPEAK_MAP = dict(zip("013457!$@", "oieastisa", strict=True))
_DEAD, _START, _UNKNOWN = 0, 1, -1
# When the transition table exceeds this size, the state cache is cleared and rebuilt lazily.
_MAX_TRANSITIONS = 2**22

_AutomatonState = tuple[tuple[int, int], ...]


class LexiconAutomaton:
    """Matches words against `terms`, each with its own maximum edit distance."""

    def __init__(self, terms: Sequence[str], max_edits: Sequence[int]):
        alphabet = sorted(
            {_LEETSPEAK_MAP.get(char, char) for term in terms for char in term}
        )
        # Symbol 0 represents any character that appears in no term.
        self._symbols = {char: symbol for symbol, char in enumerate(alphabet, start=1)}
        self._max_edits = max_edits
        self._children: list[dict[int, int]] = [{}]
        # Per trie node: the maximum edit distance allowed by any term in its subtree.
        self._budget = [max(max_edits, default=0)]
        self._term_at: dict[int, int] = {}
        # Maps a stem's last node to its wildcard node, and the wildcard node to itself.
        self._ending: dict[int, int] = {}
        for term_id, term in enumerate(terms):
            self._term_at.setdefault(self._insert(term, max_edits[term_id]), term_id)
        self._forget_states()

    def match(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the closest matching term and its edit distance for each word.

        Ties go to the first term. The index is `NO_TERM` if no term is within its edit limit.
        """
        if self._table.size > _MAX_TRANSITIONS:
            self._forget_states()
        points, bounds = code_points(words)
        symbols = translate(points, self._symbol)
        lengths = np.diff(bounds)
        states = np.full(len(words), _START, np.int32)
        active, position = np.flatnonzero(lengths), 0
        while len(active):
            states[active] = self._step(
                states[active], symbols[bounds[active] + position]
            )
            position += 1
            active = active[(states[active] != _DEAD) & (lengths[active] > position)]
        edits, terms = np.array(self._accepted)[states].T
        return terms, edits

    def _symbol(self, char: str) -> int:
        return self._symbols.get(_LEETSPEAK_MAP.get(char, char), 0)

    def _insert(self, term: str, max_edits: int) -> int:
        node = 0
        for symbol in map(self._symbol, term.removesuffix(SUFFIX_WILDCARD)):
            node = self._extend(self._children[node], symbol, max_edits)
        if term.endswith(SUFFIX_WILDCARD):
            node = self._extend(self._ending, node, max_edits)
            self._ending[node] = node
        return node

    def _extend(self, edges: dict[int, int], label: int, max_edits: int) -> int:
        node = edges.setdefault(label, len(self._children))
        if node == len(self._children):
            self._children.append({})
            self._budget.append(0)
        self._budget[node] = max(self._budget[node], max_edits)
        return node

    def _forget_states(self) -> None:
        self._numbers: dict[_AutomatonState, int] = {}
        self._reaches: list[_AutomatonState] = []
        self._accepted: list[tuple[int, int]] = []
        self._table = np.full((2, len(self._symbols) + 1), _UNKNOWN, np.int32)
        self._state_of([])
        self._state_of([(0, 0)])

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        is_uncached = self._table[states, symbols] == _UNKNOWN
        for state, symbol in set(
            zip(states[is_uncached].tolist(), symbols[is_uncached].tolist())
        ):
            next_state = self._state_of(self._moves(self._reaches[state], symbol))
            self._table[state, symbol] = next_state
        return self._table[states, symbols]

    def _moves(
        self, nfa_states: _AutomatonState, symbol: int
    ) -> Iterable[tuple[int, int]]:
        """Yield transitions that consume `symbol` as an insertion, match, substitution or suffix."""
        for node, edits in nfa_states:
            if self._ending.get(node) == node:
                yield node, edits
            if symbol in self._children[node]:
                yield self._children[node][symbol], edits
            if edits < self._budget[node]:
                yield node, edits + 1
                yield from (
                    (child, edits + 1) for child in self._children[node].values()
                )

    def _state_of(self, transitions: Iterable[tuple[int, int]]) -> int:
        """Return the DFA state ID for the transitions' epsilon closure, which includes deletions."""
        min_edits, stack = {}, list(transitions)
        while stack:
            node, edits = stack.pop()
            if edits < min_edits.get(node, self._budget[node] + 1):
                min_edits[node] = edits
                stack.append((self._ending.get(node, node), edits))
                if edits < self._budget[node]:
                    stack += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        nfa_states = tuple(sorted(min_edits.items()))
        if nfa_states not in self._numbers:
            self._add_state(nfa_states)
        return self._numbers[nfa_states]

    def _add_state(self, state: _AutomatonState) -> None:
        matches = (
            (edits, self._term_at[node])
            for node, edits in state
            if node in self._term_at
        )
        valid_matches = (
            match for match in matches if match[0] <= self._max_edits[match[1]]
        )
        self._numbers[state] = len(self._reaches)
        self._reaches.append(state)
        self._accepted.append(min(valid_matches, default=(0, NO_TERM)))
        if len(self._reaches) > len(self._table):
            self._table = np.vstack([self._table, np.full_like(self._table, _UNKNOWN)])
