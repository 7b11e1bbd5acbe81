"""Fuzzy matching of words against all terms of a lexicon at once.

A Levenshtein automaton is intersected with the lexicon's trie: each state holds the trie nodes reachable from the
input so far, with their minimum edit counts. States and transitions are built lazily and cached, so later words
cost one table lookup per character, and most are rejected after two or three characters.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gradestar.llm.arrays import lengths_to_offsets, utf8_bytes

# A term allows one edit per this many letters; shorter terms must match exactly.
LETTERS_PER_EDIT = 5
NO_TERM = -1
# A term ending in this wildcard is a stem; the wildcard matches a suffix of 1 to MAX_SUFFIX_LENGTH letters.
STEM_WILDCARD = "*"
MAX_SUFFIX_LENGTH = 4

_REJECTED, _START, _NOT_MADE = 0, 1, -1
_ANY_LETTER = -1


class FuzzyLexicon:
    """A lexicon that allows one edit per five letters of a term, up to ``max_edits``.

    A stem such as ``dunc*`` allows no edits, and matches words that extend it by one to four letters.
    """

    def __init__(self, terms: Sequence[str], max_edits: int = 1):
        alphabet = sorted(set("".join(terms)))
        # Characters outside the alphabet map to symbol 0, including those clipped to the table's last entry.
        self._symbols = np.zeros(max(map(ord, alphabet), default=0) + 2, np.int64)
        self._symbols[list(map(ord, alphabet))] = range(1, len(alphabet) + 1)

        self.is_stem = np.array([term.endswith(STEM_WILDCARD) for term in terms], bool)
        self._children: list[dict[int, int]] = [{}]
        self._tolerated, self._ending = [0], {}
        for term_id, term in enumerate(terms):
            symbols = self._symbols[list(map(ord, term))].tolist()
            if self.is_stem[term_id]:
                for suffix_length in range(1, MAX_SUFFIX_LENGTH + 1):
                    self._add(
                        term_id,
                        symbols[:-1] + [_ANY_LETTER] * suffix_length,
                        tolerated=0,
                    )
            else:
                self._add(
                    term_id, symbols, min(max_edits, len(term) // LETTERS_PER_EDIT)
                )

        self._states = []
        self._numbers = {}
        self._accepted = []
        self._transitions = np.full((64, len(alphabet) + 1), _NOT_MADE, np.int32)
        self._state([])
        self._state([(0, 0)])

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's closest term id (or ``NO_TERM``) and edit distance. Ties go to the earlier term."""
        code_points = np.frombuffer(
            utf8_bytes(words)[0].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        states = np.full(len(words), _START)
        positions = offsets[:-1].copy()
        active = np.flatnonzero(np.diff(offsets))
        while len(active):
            symbols = self._symbols.take(code_points[positions[active]], mode="clip")
            states[active] = self._step(states[active], symbols)
            positions[active] += 1
            active = active[
                (states[active] != _REJECTED)
                & (positions[active] < offsets[active + 1])
            ]
        edits, term_ids = np.array(self._accepted)[states].T
        return term_ids, edits

    def _add(self, term_id: int, symbols: list[int], tolerated: int) -> None:
        path = [0]
        for symbol in symbols:
            path.append(
                self._children[path[-1]].setdefault(symbol, len(self._children))
            )
            if path[-1] == len(self._children):
                self._children.append({})
                self._tolerated.append(0)
        self._ending.setdefault(path[-1], (term_id, tolerated))
        for node in path:
            self._tolerated[node] = max(self._tolerated[node], tolerated)

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        is_uncached = self._transitions[states, symbols] == _NOT_MADE
        for state, symbol in set(
            zip(states[is_uncached].tolist(), symbols[is_uncached].tolist())
        ):
            frontier, matching_labels = [], (symbol, _ANY_LETTER)
            for node, edits in self._states[state]:
                frontier.append((node, edits + 1))
                frontier += [
                    (child, edits + (label not in matching_labels))
                    for label, child in self._children[node].items()
                ]
            next_state = self._state(frontier)
            self._transitions[state, symbol] = next_state
        return self._transitions[states, symbols]

    def _state(self, frontier: list[tuple[int, int]]) -> int:
        """Return the state id for these (node, edits) pairs and their closure under deletions, creating it if new."""
        min_edits = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, self._tolerated[node] + 1):
                min_edits[node] = edits
                frontier += [
                    (child, edits + 1) for child in self._children[node].values()
                ]
        state = frozenset(min_edits.items())
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            terminals = [
                (edits, *self._ending[node])
                for node, edits in state
                if node in self._ending
            ]
            matches = [
                (edits, term_id)
                for edits, term_id, max_edits in terminals
                if edits <= max_edits
            ]
            self._accepted.append(min(matches, default=(0, NO_TERM)))
            if len(self._states) > len(self._transitions):
                self._transitions = np.vstack(
                    [self._transitions, np.full_like(self._transitions, _NOT_MADE)]
                )
        return self._numbers[state]
