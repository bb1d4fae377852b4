"""Fuzzy lexicon lookup using Levenshtein automata over a trie."""

from collections.abc import Sequence

import numpy as np

# An automaton's state set must fit in a 64-bit mask.
MAX_WORD_LENGTH = 63
# Minimum term lengths that allow one and two edits. Shorter terms must match exactly.
EDIT_LENGTH_THRESHOLDS = (5, 9)
STEM_WILDCARD = "*"


class _TrieNode:
    """A shared prefix, with any term or stem ending here and its subtree's maximum edit budget."""

    def __init__(self) -> None:
        self.children: dict[str, _TrieNode] = {}
        self.term: int | None = None
        self.stem: int | None = None
        self.budget = 0


class Lexicon:
    """A trie of terms. A term ending in ``*`` is a stem and matches any word with that prefix."""

    def __init__(self, terms: Sequence[str]):
        self._budgets = np.searchsorted(
            EDIT_LENGTH_THRESHOLDS, [len(term) for term in terms], "right"
        )
        self._alphabet = set().union(*terms)
        self._root = _TrieNode()
        for term_idx, term in enumerate(terms):
            node = self._root
            is_stem = term.endswith(STEM_WILDCARD)
            for char in term.removesuffix(STEM_WILDCARD):
                node = node.children.setdefault(char, _TrieNode())
                node.budget = max(
                    node.budget, 0 if is_stem else self._budgets[term_idx]
                )
            if is_stem:
                node.stem = term_idx
            else:
                node.term = term_idx

    def closest(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's closest term index (-1 if none is within budget) and edit distance.

        Ties resolve to the earlier term. Bit ``i`` of ``states[e]`` is set if a word's first ``i``
        characters are within ``e`` edits of the node's prefix. All words are processed in one trie
        traversal, and a word is pruned from a branch once its automaton has no active states.
        """
        lengths = np.array([len(word) for word in words], dtype=np.uint64)
        accept_masks = 1 << np.minimum(lengths, MAX_WORD_LENGTH)
        position_masks = self._places(
            words, int(min(lengths.max(initial=1), MAX_WORD_LENGTH))
        )
        num_terms = len(self._budgets)
        best = np.full(len(words), (len(EDIT_LENGTH_THRESHOLDS) + 1) * num_terms)

        active = np.flatnonzero(lengths <= MAX_WORD_LENGTH)
        initial_states = [
            (2 << edits) - 1 for edits in range(len(EDIT_LENGTH_THRESHOLDS) + 1)
        ]
        states = [
            np.full(len(active), bits, dtype=np.uint64) for bits in initial_states
        ]
        stack = [(*edge, active, states) for edge in self._root.children.items()]
        while stack:
            char, node, active, states = stack.pop()
            states = _advance_states(
                states[: node.budget + 1], position_masks[char][active]
            )
            still_active = np.flatnonzero(states[-1] & (2 * accept_masks[active] - 1))
            active, states = active[still_active], [
                bits[still_active] for bits in states
            ]
            if node.stem is not None:
                matched = active[states[0] > 0]
                best[matched] = np.minimum(best[matched], node.stem)
            if node.term is not None:
                for edits in range(self._budgets[node.term] + 1):
                    matched = active[states[edits] & accept_masks[active] > 0]
                    best[matched] = np.minimum(
                        best[matched], edits * num_terms + node.term
                    )
            if len(active):
                stack += [(*edge, active, states) for edge in node.children.items()]
        edits, term_idx = np.divmod(best, max(num_terms, 1))
        return (
            np.where(
                (edits <= len(EDIT_LENGTH_THRESHOLDS)) & (num_terms > 0), term_idx, -1
            ),
            edits,
        )

    def _places(self, words: Sequence[str], width: int) -> dict[str, np.ndarray]:
        """Map each lexicon character to per-word bitmasks of its 1-based positions in the word."""
        code_points = (
            np.array(words, dtype=f"<U{width}").view("<u4").reshape(len(words), width)
        )
        alphabet = sorted(self._alphabet)
        alphabet_codes = np.array([0, *map(ord, alphabet)], dtype=np.uint32)
        masks = np.zeros((len(alphabet_codes), len(words)), dtype=np.uint64)
        rows = np.arange(len(words))
        for pos in range(width):
            rows = rows[code_points[rows, pos] > 0]
            char_idx = (
                np.searchsorted(alphabet_codes, code_points[rows, pos], "right") - 1
            )
            masks[
                char_idx * (alphabet_codes[char_idx] == code_points[rows, pos]), rows
            ] |= (2 << pos)
        return dict(zip(alphabet, masks[1:]))


def _advance_states(
    states: list[np.ndarray], position_masks: np.ndarray
) -> list[np.ndarray]:
    """Advance the automata by one character via match, deletion, substitution or insertion."""
    next_states = [states[0] << 1 & position_masks]
    for prev_row, row in zip(states, states[1:]):
        next_states.append(
            row << 1 & position_masks | prev_row | (prev_row | next_states[-1]) << 1
        )
    return next_states
