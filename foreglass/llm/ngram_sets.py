"""Executor-side functions for the Jaccard join: MinHash LSH band hashes and exact n-gram set similarities."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foreglass.llm.hashing import (
    lengths_to_offsets,
    distinct,
    mix64,
    segment_ids,
    scatter,
)
from foreglass.llm.texts import NOT_WHITESPACE, TextBuffer, ngrams
from foreglass.operators.arrays import from_matrix, to_matrix

MAX_MATRIX_CELLS = 1 << 22
LINK_SCHEMA = "node long, root long, n_links long"


def band_hashes(
    texts: pa.Array, n: int, n_bands: int, rows_per_band: int, seed: int
) -> pa.Array:
    """Compute each text's LSH bucket hashes, one per band of ``rows_per_band`` MinHash values."""
    hashes, offsets = _padded_ngrams(texts, n)
    values = hashes.astype(np.uint32)
    # An odd multiplier permutes the 32-bit integers.
    multipliers = (
        mix64(scatter(np.arange(n_bands * rows_per_band) + 1 + (seed << 20))).astype(
            np.uint32
        )
        | 1
    )
    minhashes = np.array(
        [
            np.minimum.reduceat(values * multiplier, offsets[:-1])
            for multiplier in multipliers
        ]
    )
    buckets = scatter(np.arange(n_bands))[:, None]
    for row in minhashes.reshape(rows_per_band, n_bands, -1):
        buckets = mix64(buckets + row)
    return from_matrix(buckets.view(np.int64).T)


def ngram_sets(texts: pa.Array | pa.ChunkedArray, n: int) -> list[np.ndarray]:
    """Return the distinct n-gram hashes of each text."""
    hashes, offsets = _padded_ngrams(texts, n)
    return [
        distinct(text_hashes)
        for text_hashes in np.split(hashes.view(np.int64), offsets[1:-1])
    ]


def similarities(
    texts: pa.Array | pa.ChunkedArray, n: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the Jaccard similarity matrix between the ``left`` and ``right`` rows. Self-pairs are undefined."""
    unique_rows, inverse = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = inverse[: len(left)], inverse[len(left) :]
    hashes, offsets = _padded_ngrams(texts.take(unique_rows), n)
    overlaps, set_sizes = count_overlaps(
        hashes, segment_ids(np.diff(offsets)), len(unique_rows), left, right
    )
    return overlaps / (set_sizes[left, None] + set_sizes[right] - overlaps)


def count_overlaps(
    hashes: np.ndarray,
    rows: np.ndarray,
    n_rows: int,
    left: np.ndarray,
    right: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection size of each left/right pair of hash sets, and each row's distinct hash count.

    Intersections are a product of incidence matrices over hashes found in multiple rows, so self-pairs are undefined.
    """
    hash_ids = np.unique(hashes, return_inverse=True)[1]
    ngram_ids, rows = np.divmod(distinct(hash_ids * n_rows + rows), n_rows)
    set_sizes = np.bincount(rows, minlength=n_rows)
    is_shared = np.bincount(ngram_ids) > 1
    rows = rows[is_shared[ngram_ids]]
    columns = (np.cumsum(is_shared) - 1)[ngram_ids[is_shared[ngram_ids]]]

    overlaps = np.zeros((len(left), len(right)))
    chunk_width = MAX_MATRIX_CELLS // n_rows
    for start in range(0, is_shared.sum(), chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros((n_rows, columns[chunk][-1] - start + 1), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        overlaps += incidence[left] @ incidence[right].T
    return overlaps, set_sizes


def split_tile_blocks(tile: pa.Table) -> list[np.ndarray]:
    """Return the row indices of a tile's ``left`` and ``right`` blocks."""
    return [
        np.flatnonzero(tile["block"].to_numpy() == tile[side][0].as_py())
        for side in ("left", "right")
    ]


def verify_tile(tile: pa.Table, n: int, threshold: float) -> pa.Table:
    """Verify the candidate pairs assigned to a tile and aggregate the matches with :func:`summarise_links`.

    Pairs with the same ``crowd`` value are excluded.
    """
    (left, right), group_ids = split_tile_blocks(tile), tile["crowd"].to_numpy()
    leaders = to_matrix(tile["leaders"])
    adjacency = _owned_pairs(leaders[left], leaders[right], tile["cell"][0].as_py())
    adjacency &= group_ids[left, None] != group_ids[right]
    if tile["left"][0] == tile["right"][0]:
        adjacency = np.triu(adjacency, 1)
    left_mask = adjacency.any(axis=1)
    right_mask = adjacency.any(axis=0)
    left = left[left_mask]
    right = right[right_mask]
    adjacency = adjacency[left_mask][:, right_mask]
    if adjacency.size:
        adjacency &= similarities(tile["text"], n, left, right) >= threshold
    return summarise_links(tile, left, right, adjacency)


def summarise_links(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> pa.Table:
    """Return the degree and connected component of each linked ``node`` within a tile.

    ``n_links`` counts neighbours including their duplicates, and ``root`` is the smallest node ID in the component.
    """
    nodes = tile["node"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    left_idx, right_idx = np.nonzero(adjacency)
    src = np.concatenate([left[left_idx], right[right_idx]])
    dst = np.concatenate([right[right_idx], left[left_idx]])
    n_links = np.bincount(src, copy_counts[dst], len(nodes)).astype(np.int64)
    roots = nodes.copy()
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
    return pa.table({"node": nodes, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def _padded_ngrams(
    texts: pa.Array | pa.ChunkedArray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    words = TextBuffer(pc.utf8_lower(texts)).runs(NOT_WHITESPACE)
    pad_lengths = np.maximum(n - words.counts, 0)
    padded = np.insert(words.hashes, np.repeat(words.bounds[1:], pad_lengths), 0)
    hashes, _, offsets = ngrams(
        padded, lengths_to_offsets(words.counts + pad_lengths), n
    )
    return hashes, offsets


def _owned_pairs(left: np.ndarray, right: np.ndarray, cell_id: int) -> np.ndarray:
    """Return a mask of the pairs this cell verifies: those whose smallest shared bucket leader is ``cell_id``."""
    is_owned = (left == cell_id).astype(np.float32) @ (right == cell_id).astype(
        np.float32
    ).T > 0
    has_smaller_leader = [
        ((leaders >= 0) & (leaders < cell_id)).any(axis=0) for leaders in (left, right)
    ]
    for band in np.flatnonzero(np.all(has_smaller_leader, axis=0)):
        is_owned &= (left[:, band, None] != right[:, band]) | (
            right[:, band] >= cell_id
        )
    return is_owned
