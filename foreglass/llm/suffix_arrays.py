"""Suffix, longest common prefix (LCP) and longest previous factor (LPF) arrays for one shard of a corpus's suffixes."""

from __future__ import annotations

import numpy as np


def suffix_array(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes, given as the rows of a byte matrix, comparing up to the width of the matrix.

    Returns the sort order and the LCP array: the length of the common prefix of each sorted suffix and the next.
    """
    width = suffixes.shape[1]
    order = np.argsort(np.ascontiguousarray(suffixes).view(f"S{width}").ravel())
    sorted_suffixes = suffixes[order]
    mismatches = np.ones((len(order) - 1, width + 1), bool)
    np.not_equal(sorted_suffixes[:-1], sorted_suffixes[1:], out=mismatches[:, :width])
    return order, mismatches.argmax(axis=1)


def longest_previous_factors(
    suffixes: np.ndarray, positions: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return the length of the longest prefix that each suffix shares with a suffix at a strictly smaller position.

    The LCP never increases with distance in suffix order, so the best match is the previous or next smaller position
    in that order (Crochemore and Ilie, 2008). Matches shorter than ``min_length`` are pruned and reported as 0.
    """
    order, lcp = suffix_array(suffixes)
    ordered_positions = positions[order]
    previous_lcp = _match_with_previous_smaller(ordered_positions, lcp, min_length)
    next_lcp = _match_with_previous_smaller(
        ordered_positions[::-1], lcp[::-1], min_length
    )[::-1]
    lpf = np.empty(len(order), np.int64)
    lpf[order] = np.maximum(previous_lcp, next_lcp)
    return lpf


def _match_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding suffix that has a smaller position.

    Uses vectorised pointer jumping to skip positions that are not smaller, tracking the minimum LCP along the way.
    """
    pointers = np.arange(len(positions)) - 1
    lengths = np.append(0, lcp)
    active = np.flatnonzero(lengths >= min_length)
    while len(
        active := active[
            (lengths[active] >= min_length)
            & (positions[pointers[active]] >= positions[active])
        ]
    ):
        skipped = pointers[active]
        lengths[active], pointers[active] = (
            np.minimum(lengths[active], lengths[skipped]),
            pointers[skipped],
        )
    return np.where(lengths >= min_length, lengths, 0)
