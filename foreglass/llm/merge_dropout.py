"""Vectorised merge queue for BPE-dropout (Provilkov, Emelianenko and Voita, 2020) over a batch of words.

Every pair of adjacent symbols that forms a vocabulary piece is queued. Each step pops a run's highest-priority
candidate, breaking ties by leftmost position. A keyed hash of its position and piece decides whether it is permanently
dropped. Otherwise the pair is merged, and the pairs formed with its new neighbours are queued.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np

from foreglass.llm.hashing import GOLDEN_GAMMA, KeyTable, mix64, mix_one, scatter

TOMBSTONE = -1
NO_PENDING_MERGE = np.iinfo(np.int64).max
POSITION_BITS = 32
MAX_LOCKSTEP_LENGTH = 48


def pair_key(left, right):
    """Pack two symbol IDs into one integer key, element-wise for arrays."""
    return (left << 32) + right


class MergeTable:
    """Maps each :func:`pair_key` to its merged piece, and each piece to its rank. Lower ranks merge first."""

    def __init__(self, pieces: Mapping[int, int], ranks: np.ndarray):
        self.pieces, self.ranks = pieces, ranks
        self._table = KeyTable(np.fromiter(pieces, np.int64))
        self._results = np.append(np.fromiter(pieces.values(), np.int64), TOMBSTONE)
        self._priorities = np.append(
            ranks[self._results[:-1]] << POSITION_BITS, NO_PENDING_MERGE
        )

    def candidates(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's merged piece and queue entry.

        An entry packs rank and position into one integer, or is ``NO_PENDING_MERGE`` if the pair cannot be merged.
        """
        indices = self._table.find(pair_key(left, right))
        return self._results[indices], self._priorities[indices] | positions


class MergeQueue:
    """Merges ``symbols`` in place, marking removed symbols with ``TOMBSTONE``. The last symbol must be ``TOMBSTONE``.

    The merge into piece ``p`` at position ``i`` is dropped if ``mix64(keys[i] + p * GOLDEN_GAMMA) / 2 ** 64``
    is below ``dropout``.
    """

    def __init__(
        self, merges: MergeTable, symbols: np.ndarray, keys: np.ndarray, dropout: float
    ):
        self.merges = merges
        self.symbols = symbols
        self.keys = keys
        self.cutoff = round(dropout * 2**53)
        positions = np.arange(len(symbols))
        self.before = np.roll(positions, 1)
        self.after = positions + 1
        self.pieces, self.entries = merges.candidates(
            symbols, np.roll(symbols, -1), positions
        )

    def work_off(self, starts: np.ndarray, lengths: np.ndarray) -> None:
        """Drain the queue for symbol runs that no piece crosses. Short runs merge in lockstep; long runs use a heap."""
        for start, length in zip(
            starts[lengths > MAX_LOCKSTEP_LENGTH],
            lengths[lengths > MAX_LOCKSTEP_LENGTH],
        ):
            self._work_off_alone(start, length)
        buckets = {
            length: starts[lengths == length]
            for length in range(2, MAX_LOCKSTEP_LENGTH + 1)
        }
        while buckets := {
            length: run_starts
            for length, run_starts in buckets.items()
            if len(run_starts)
        }:
            selected_entries = []
            for length, run_starts in buckets.items():
                best_entries = self.entries[
                    np.arange(length - 1)[:, None] + run_starts
                ].min(axis=0)
                active_runs = np.flatnonzero(best_entries != NO_PENDING_MERGE)
                buckets[length] = run_starts[active_runs]
                selected_entries.append(best_entries[active_runs])
            self._step(np.concatenate(selected_entries) & (1 << POSITION_BITS) - 1)

    def _step(self, pos: np.ndarray) -> None:
        self.entries[pos] = NO_PENDING_MERGE
        pos = pos[
            mix64(self.keys[pos] + scatter(self.pieces[pos])) >> 11 >= self.cutoff
        ]
        merged = self.pieces[pos]
        prev_pos = self.before[pos]
        right_pos = self.after[pos]
        next_pos = self.after[right_pos]
        self.symbols[pos], self.symbols[right_pos], self.entries[right_pos] = (
            merged,
            TOMBSTONE,
            NO_PENDING_MERGE,
        )
        self.after[pos], self.before[next_pos] = next_pos, pos
        self.pieces[pos], self.entries[pos] = self.merges.candidates(
            merged, self.symbols[next_pos], pos
        )
        self.pieces[prev_pos], self.entries[prev_pos] = self.merges.candidates(
            self.symbols[prev_pos], merged, prev_pos
        )

    def _work_off_alone(self, start: int, length: int) -> None:
        run = slice(start, start + length)
        symbols = [*self.symbols[run].tolist(), TOMBSTONE]
        keys = self.keys[run].tolist()
        prev_pos = list(range(-1, length))
        next_pos = list(range(1, length + 2))
        heap = []

        def push_candidate(left: int) -> None:
            if left >= 0 and (
                piece := self.merges.pieces.get(
                    pair_key(symbols[left], symbols[next_pos[left]])
                )
            ):
                heapq.heappush(heap, (self.merges.ranks.item(piece), left, piece))

        for i in range(length):
            push_candidate(i)
        while heap:
            _, pos, piece = heapq.heappop(heap)
            is_stale = (
                self.merges.pieces.get(pair_key(symbols[pos], symbols[next_pos[pos]]))
                != piece
            )
            if (
                is_stale
                or mix_one(keys[pos] + piece * GOLDEN_GAMMA) >> 11 < self.cutoff
            ):
                continue
            symbols[pos], symbols[next_pos[pos]] = piece, TOMBSTONE
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            push_candidate(prev_pos[pos])
            push_candidate(pos)
        self.symbols[run] = symbols[:-1]
