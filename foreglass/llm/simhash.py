"""SimHash fingerprints of sliding windows, and exact search for fingerprints within a Hamming radius."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np

from foreglass.llm.hashing import lengths_to_offsets, distinct, concat_ranges

BITS = 64
MARK_BITS = 32
SIGNS = (
    2 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int8)
    - 1
)
SHINGLES_AT_ONCE = 1 << 15
PROBE_BATCH_SIZE = 1 << 20

# Sized so that the bit weights for this many shingles stay in CPU cache while every window size is processed.
CACHED_SHINGLES = 1 << 11
RUN_SHINGLES = 16


def window_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the SimHash (Charikar, 2002) of each window of weighted shingles. Starts and ends must be ascending.

    A bit is set if the shingles whose hashes have that bit outweigh those whose hashes do not. Windows share prefix
    sums of these bit weights, so the cost per window is independent of its length.
    """
    fingerprints = [np.zeros(0, np.uint64)]
    split_points = np.flatnonzero(np.diff(starts // SHINGLES_AT_ONCE)) + 1
    for batch_starts, batch_ends in zip(
        np.split(starts, split_points), np.split(ends, split_points)
    ):
        indices = covered(batch_starts, batch_ends)
        sums = _cumulative_bit_weights(
            hashes[indices],
            weights[indices],
            (batch_ends - batch_starts).max(initial=0),
        )
        bits = (
            sums[np.searchsorted(indices, batch_ends)]
            - sums[np.searchsorted(indices, batch_starts)]
            > 0
        )
        fingerprints.append(np.packbits(bits, axis=1).view(np.uint64).ravel())
    return np.concatenate(fingerprints)


def sliding_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, window_sizes: Sequence[int]
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield the SimHash of every window of each size, in batches of (window size, start offset, fingerprints)."""
    batch_size = max(SHINGLES_AT_ONCE, *window_sizes)
    for offset in range(0, len(hashes), batch_size):
        batch_slice = slice(offset, offset + batch_size + max(window_sizes))
        sums = _cumulative_bit_weights(
            hashes[batch_slice], weights[batch_slice], max(window_sizes)
        )
        batches = {
            size: np.empty(min(max(len(sums) - size, 0), batch_size), np.uint64)
            for size in window_sizes
        }
        for start in range(0, min(batch_size, len(sums)), CACHED_SHINGLES):
            for size, fingerprints in batches.items():
                end = min(start + CACHED_SHINGLES, len(fingerprints))
                bits = sums[start + size : end + size] - sums[start:end] > 0
                fingerprints[start:end] = np.packbits(bits).view(np.uint64)
        yield from (
            (size, offset, fingerprints) for size, fingerprints in batches.items()
        )


def _cumulative_bit_weights(
    hashes: np.ndarray, weights: np.ndarray, max_window_size: int
) -> np.ndarray:
    """Return per-bit prefix sums of the weights, counted as positive where the bit is set and negative otherwise.

    There is one row before each shingle and one after the last. The sums may wrap around: they use the smallest dtype
    that can hold their differences over ``max_window_size`` shingles.
    """
    dtype = np.min_scalar_type(-1 - int(max_window_size) * int(weights.max(initial=0)))
    runs = np.zeros((len(hashes) // RUN_SHINGLES + 1, RUN_SHINGLES, BITS), dtype)
    sums = runs.reshape(-1, BITS)[: len(hashes) + 1]
    SIGNS.astype(dtype).take(
        hashes[:, None].view(np.uint8),
        axis=0,
        out=sums[1:].reshape(-1, 8, 8),
        mode="wrap",
    )
    sums[1:] *= weights[:, None].astype(dtype)
    # Adding whole rows within short runs is several times faster than a single column-wise cumsum.
    for row in range(1, RUN_SHINGLES):
        runs[:, row] += runs[:, row - 1]
    runs[1:] += np.cumsum(runs[:-1, -1:], axis=0, dtype=dtype)
    return sums


def covered(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the distinct integers in the union of the ranges. Starts and ends must be ascending."""
    clipped_starts = np.maximum(starts, np.append(0, ends)[:-1])
    return concat_ranges(clipped_starts, ends - clipped_starts)


def popcount(values: np.ndarray) -> np.ndarray:
    """Count the set bits in each 64-bit integer."""
    return np.bitwise_count(values).astype(np.int64)


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    Fingerprints are split into ``m`` blocks with one table each. Two fingerprints within ``radius`` bits differ by at
    most ``radius // m`` bits in some block, so probing those few variants of every block finds all matches.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        # Probe and candidate counts are balanced when a table has about one bucket per fingerprint.
        self.block_bits = 8 if len(fingerprints) < 4096 else 16
        values = np.arange(1 << self.block_bits)
        self.flips = values[popcount(values) <= radius // (BITS // self.block_bits)]
        self.tables = [
            (
                np.argsort(block),
                lengths_to_offsets(np.bincount(block, minlength=len(values))),
            )
            for block in self._blocks(fingerprints)
        ]

    def _blocks(self, fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints[:, None].view(f"u{self.block_bits // 8}").T

    def within_radius(
        self, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all pairs within the radius, in sorted order, as (query indices, fingerprint indices, distances)."""
        step = max(PROBE_BATCH_SIZE // (len(self.flips) + len(self.fingerprints)), 1)
        matches = [
            self._search(queries[start : start + step], start)
            for start in range(0, max(len(queries), 1), step)
        ]
        return tuple(np.concatenate(column) for column in zip(*matches))

    def _search(
        self, queries: np.ndarray, query_offset: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pairs = []
        for block, (postings, offsets) in zip(self._blocks(queries), self.tables):
            probes = (block[:, None] ^ self.flips).ravel()
            bucket_sizes = offsets[probes + 1] - offsets[probes]
            query_idx = np.repeat(
                np.arange(len(probes)) // len(self.flips), bucket_sizes
            )
            pairs.append(
                query_idx * len(self.fingerprints)
                + postings[concat_ranges(offsets[probes], bucket_sizes)]
            )
        query_idx, candidate_idx = np.divmod(
            distinct(np.concatenate(pairs)), len(self.fingerprints)
        )
        distances = popcount(queries[query_idx] ^ self.fingerprints[candidate_idx])
        is_match = distances <= self.radius
        return (
            query_offset + query_idx[is_match],
            candidate_idx[is_match],
            distances[is_match],
        )


class ExpandedHammingIndex:
    """A variant of :class:`HammingIndex` optimised for few fingerprints and very many queries.

    Block variants are precomputed into bitmasks with one bit per fingerprint, so a query needs one lookup per block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        blocks = fingerprints[:, None].view(np.uint16)
        values = np.arange(1 << 16)
        flip_masks = values[popcount(values) <= radius // blocks.shape[1]]
        self.tables = np.zeros(
            (-(-len(fingerprints) // MARK_BITS), blocks.shape[1], len(values)),
            np.uint32,
        )
        for fingerprint_idx, fingerprint_blocks in enumerate(blocks):
            for table, block in zip(
                self.tables[fingerprint_idx // MARK_BITS], fingerprint_blocks
            ):
                table[block ^ flip_masks] |= 1 << fingerprint_idx % MARK_BITS

    def within_radius(
        self, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all pairs within the radius, in sorted order, as (query indices, fingerprint indices, distances)."""
        blocks = queries[:, None].view(np.uint16).T
        matches = [np.zeros((3, 0), np.int64)]
        for offset, tables in zip(
            range(0, len(self.fingerprints), MARK_BITS), self.tables
        ):
            masks = reduce(
                np.bitwise_or,
                (
                    table.take(block, mode="wrap")
                    for table, block in zip(tables, blocks)
                ),
            )
            query_idx = np.arange(len(queries))
            active_queries = queries
            candidate_idx = offset - 1 + np.arange(MARK_BITS + 1)
            candidates = self.fingerprints.take(candidate_idx, mode="clip")
            # Each iteration checks and clears the lowest set bit in every query's candidate mask.
            while n_active := np.count_nonzero(is_active := masks > 0):
                if 2 * n_active < len(masks):
                    active = np.flatnonzero(is_active)
                    query_idx = query_idx[active]
                    active_queries = active_queries[active]
                    masks = masks[active]
                masks_minus_one = masks - 1
                bit_positions = np.bitwise_count(masks ^ masks_minus_one)
                distances = np.bitwise_count(
                    active_queries ^ candidates.take(bit_positions, mode="wrap")
                )
                match_idx = np.flatnonzero(distances <= self.radius)
                match_idx = match_idx[masks[match_idx] > 0]
                matches.append(
                    [
                        query_idx[match_idx],
                        candidate_idx[bit_positions[match_idx]],
                        distances[match_idx],
                    ]
                )
                masks &= masks_minus_one
        pairs = np.hstack(matches)
        return tuple(pairs[:, np.lexsort(pairs[1::-1])])
