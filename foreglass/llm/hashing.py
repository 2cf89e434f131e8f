"""Hashing, lookups and ragged indexing on NumPy arrays, for use inside tasks."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    values = (values ^ (values >> 30)) * np.uint64(MULTIPLIERS[0])
    values ^= values >> 27
    values *= np.uint64(MULTIPLIERS[1])
    values ^= values >> 31
    return values


def mix_one(value: int) -> int:
    """:func:`mix` for a single integer, taken modulo 2 ** 64."""
    value %= 2**64
    value = (value ^ value >> 30) * MULTIPLIERS[0] % 2**64
    value = (value ^ value >> 27) * MULTIPLIERS[1] % 2**64
    return value ^ value >> 31


def scatter(numbers: np.ndarray) -> np.ndarray:
    """Spread small numbers over 64 bits, so that adding one to a hash makes the hash specific to it."""
    return numbers.astype(np.uint64) * np.uint64(GOLDEN_GAMMA)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these lengths start, and where the last one ends."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All of ``range(start, start + length)``, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive pieces, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it. The first always does."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    return values[is_run_start(values)]


def is_repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each 64-bit key occurs more than once."""
    ordered = np.sort(keys)
    return KeyTable(distinct(ordered[~is_run_start(ordered)])).find(keys) >= 0


class KeyTable:
    """Finds many 64-bit keys at once among distinct known ones, several times faster than a binary search."""

    def __init__(self, keys: np.ndarray):
        bits = len(keys).bit_length() + 3
        self._shift = 64 - bits
        self._last = (1 << bits) - 1
        self._keys = np.append(keys.astype(np.uint64), np.uint64(0))
        self._slots = np.full(1 << bits, -1, np.int32)
        waiting = np.arange(len(keys))
        slots = self._home(self._keys[:-1])
        while len(waiting):
            free = self._slots[slots] < 0
            self._slots[slots[free]] = waiting[free]
            displaced = self._slots[slots] != waiting
            waiting = waiting[displaced]
            slots = (slots[displaced] + 1) & self._last

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(GOLDEN_GAMMA) >> self._shift).view(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's position among the known ones, or -1."""
        keys = keys.view(np.uint64)
        slots = self._home(keys)
        found = self._slots[slots].astype(np.int64)
        waiting = np.flatnonzero((found >= 0) & (self._keys[found] != keys))
        slots = slots[waiting]
        while len(waiting):
            slots = (slots + 1) & self._last
            found[waiting] = tried = self._slots[slots]
            other = (tried >= 0) & (self._keys[tried] != keys[waiting])
            waiting, slots = waiting[other], slots[other]
        return found
