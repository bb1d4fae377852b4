"""Applies byte-pair encoding (BPE) merges to a batch of words."""

import heapq
from collections.abc import Sequence

import numpy as np

from zonetrail.llm.arrays import distinct, is_run_start

# Sentinels: the delimiter before and after every word, and the tombstone for a merged symbol.
BOUNDARY, _GONE = -1, -2


class MergeRules:
    """BPE merge rules (left symbol, right symbol, merged symbol), ordered by rank."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]):
        self._rules = np.array(rules, dtype=np.int64).reshape(-1, 3)
        left, right, merged = self._rules.T
        self._ranks = np.argsort(_pack_pair(left, right), kind="stable")
        self._pairs = _pack_pair(left, right)[self._ranks]
        ranks = np.arange(len(merged))
        first_use = np.full(self._rules.max(initial=0) + 1, len(merged))
        for operand in (left, right):
            np.minimum.at(first_use, operand, ranks)
        self._feeds_an_earlier_rule = first_use[merged] <= ranks

    def apply(self, symbols: np.ndarray) -> np.ndarray:
        """Apply merges within each word, lowest rank first, breaking ties from left to right.

        The symbols form a doubly linked list, and a priority queue holds pair start positions by
        rank. Deletion is lazy: entries invalidated by a neighbouring merge are skipped when popped.
        All words share the queue, so one step processes every occurrence of the same pair.
        """
        symbols = symbols.copy()
        positions = np.arange(len(symbols), dtype=np.int32)
        prev_pos = positions - 1
        next_pos = positions + 1
        queue = _Queue()
        self._enter(queue, positions[:-1], _pack_pair(symbols[:-1], symbols[1:]))
        while queue.ranks:
            rank, left_pos = queue.pop()
            left, right, merged = self._rules[rank].tolist()
            left_pos = left_pos[symbols[left_pos] == left]
            left_pos = left_pos[symbols[next_pos[left_pos]] == right]
            if not len(left_pos):
                continue
            left_pos = distinct(left_pos)
            if self._feeds_an_earlier_rule[rank]:
                is_leftmost = is_run_start(np.cumsum(symbols == BOUNDARY)[left_pos])
                queue.push(rank, left_pos[~is_leftmost])
                left_pos = left_pos[is_leftmost]
            elif left == right:
                left_pos = _drop_overlaps(left_pos, prev_pos[left_pos])

            right_pos = next_pos[left_pos]
            symbols[left_pos], symbols[right_pos] = merged, _GONE
            next_pos[left_pos] = next_pos[right_pos]
            prev_pos[next_pos[left_pos]] = left_pos
            changed = np.concatenate([prev_pos[left_pos], left_pos])
            self._enter(
                queue, changed, _pack_pair(symbols[changed], symbols[next_pos[changed]])
            )
        return symbols[symbols != _GONE]

    def _enter(self, queue: "_Queue", positions: np.ndarray, pairs: np.ndarray) -> None:
        """Enqueue the positions whose pair has a merge rule."""
        order = np.argsort(pairs)
        pairs, positions = pairs[order], positions[order]
        bounds = np.flatnonzero(np.append(is_run_start(pairs), True))
        pairs = pairs[bounds[:-1]]
        low = self._pairs.searchsorted(pairs)
        high = self._pairs.searchsorted(pairs, "right")
        matched = np.flatnonzero(low < high)
        entries = self._ranks[high[matched] - 1], bounds[matched], bounds[matched + 1]
        for rank, start, end in zip(*(column.tolist() for column in entries)):
            queue.push(rank, positions[start:end])


class _Queue:
    """A min-heap of merge ranks, each with its pending positions."""

    def __init__(self) -> None:
        self.ranks: list[int] = []
        self._places: dict[int, list[np.ndarray]] = {}

    def push(self, rank: int, positions: np.ndarray) -> None:
        if rank not in self._places:
            heapq.heappush(self.ranks, rank)
        self._places.setdefault(rank, []).append(positions)

    def pop(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self.ranks)
        return rank, np.concatenate(self._places.pop(rank), dtype=np.intp)


def _pack_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) + right


def _drop_overlaps(positions: np.ndarray, prev_pos: np.ndarray) -> np.ndarray:
    """Keep every other position in each run of identical symbols, starting from the left."""
    indices = np.arange(len(positions))
    starts_run = np.append(True, prev_pos[1:] != positions[:-1])
    return positions[(indices - np.maximum.accumulate(indices * starts_run)) % 2 == 0]
