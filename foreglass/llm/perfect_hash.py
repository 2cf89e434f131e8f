"""Minimal perfect hashing of 128-bit keys with BBHash (Limasset, Rizk, Chikhi and Peterlongo, 2017).

Keys are hashed into a bitmap. Collision-free keys set their bit, and colliding keys are rehashed into a smaller bitmap.
A key's slot is the rank of its bit (the number of set bits before it), so ``n`` keys fill slots 0 to ``n - 1`` exactly.
"""

from __future__ import annotations

import numpy as np

from foreglass.llm.hashing import lengths_to_offsets, mix64, mix_one

BITS_PER_KEY = 2

# Each level places about 60% of the pending keys, so only duplicate keys reach this limit.
MAX_LEVELS = 64


class PerfectHash:
    """Maps distinct keys to unique slots. Each key is a row of two unsigned 64-bit integers."""

    def __init__(self, keys: np.ndarray):
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        pending = keys
        while len(pending) and len(self._levels) < MAX_LEVELS:
            n_bits = 64 * (BITS_PER_KEY * len(pending) // 64 + 1)
            positions = _bit_positions(pending, len(self._levels), n_bits)
            is_collision_free = np.bincount(positions, minlength=n_bits) == 1
            words = np.packbits(is_collision_free, bitorder="little").view("<u8")
            self._levels.append(
                (
                    words,
                    len(keys)
                    - len(pending)
                    + lengths_to_offsets(np.bitwise_count(words)),
                )
            )
            pending = pending[~is_collision_free[positions]]
        slots = self._slots(keys)
        if len(pending) or (np.bincount(slots, minlength=len(keys)) != 1).any():
            raise ValueError("Two keys claim one slot, so they are not distinct")
        self.keys = np.empty_like(keys)
        self.keys[slots] = keys

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or -1 if absent. All 128 bits are compared, so there are no false positives."""
        slots = self._slots(keys)
        candidates = np.flatnonzero(slots >= 0)
        slots[
            candidates[(self.keys[slots[candidates]] != keys[candidates]).any(axis=1)]
        ] = -1
        return slots

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (words, ranks) in enumerate(self._levels):
            word_idx, bit_idx = np.divmod(
                _bit_positions(keys[pending], level, 64 * len(words)), 64
            )
            prefix_bits = words[word_idx] << (63 - bit_idx).astype(np.uint64)
            is_set = prefix_bits >> 63 == 1
            slots[pending[is_set]] = (
                ranks[word_idx[is_set]] + np.bitwise_count(prefix_bits[is_set]) - 1
            )
            pending = pending[~is_set]
        return slots


def _bit_positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (
        mix64(mix64(keys[:, 0] + np.uint64(mix_one(level + 1))) + keys[:, 1]) % n_bits
    ).astype(np.int64)
