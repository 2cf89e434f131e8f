"""Task-level cosine similarity kernels that the embedding deduplicator runs on bounded sets of vectors.

A *tile* holds the rows of two blocks, ``left`` and ``right``, which may be the same block. Rows are compared in strips,
and matches are returned as a link count and a component root per row rather than as pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa

from foreglass.llm.batches import binary_column, to_buffer_and_offsets
from foreglass.llm.hashing import is_run_start, distinct
from foreglass.llm.lattice import LatticeIndex, encode
from foreglass.operators.arrays import normalise_rows

STRIP_ROWS = 256
MAX_CENTROIDS = 8

# Upper bound on the floating-point error of an angle, in radians.
ROUNDING_TOLERANCE = 1e-5

# Each row is a candidate to verify with its exact vector, a count of guaranteed links, or a host ball to compare with.
SCREENING_SCHEMA = pa.schema(
    (name, pa.int64())
    for name in (
        "ball",
        "cell",
        "left",
        "right",
        "block",
        "root",
        "n_links",
        "host",
        "host_weight",
        "weight",
    )
)


def pack_vectors(matrix: np.ndarray) -> pa.Array:
    """Serialise a matrix to a binary column with one value per row."""
    matrix = np.ascontiguousarray(matrix)
    return binary_column(
        matrix.ravel().view(np.uint8),
        np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize,
    )


def unpack_vectors(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialise a binary column written by :func:`pack_vectors` to a matrix."""
    return np.frombuffer(to_buffer_and_offsets(column)[0], dtype).reshape(
        len(column), -1
    )


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two, which is exact, to avoid overflow and underflow in norms."""
    return np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
    )


def directions(vectors: np.ndarray) -> np.ndarray:
    """Normalise vectors to unit length."""
    return normalise_rows(rescale_vectors(vectors))


def angles(cosines: np.ndarray) -> np.ndarray:
    """Convert cosines to angles in radians."""
    return np.arccos(np.clip(cosines, -1, 1))


def find_dense_centroids(sample: np.ndarray, radius: float) -> np.ndarray:
    """Return the quantised centroids of a sample's densest clusters. There is always at least one."""
    unit_vectors, centroids = directions(sample), []
    while len(unit_vectors) and len(centroids) < MAX_CENTROIDS:
        is_neighbour = (
            angles(unit_vectors @ unit_vectors.T) <= 2 * radius + ROUNDING_TOLERANCE
        )
        in_cluster = is_neighbour[is_neighbour.sum(axis=1).argmax()]
        if centroids and in_cluster.sum() == 1:
            break
        centroids.append(unit_vectors[in_cluster].mean(axis=0))
        unit_vectors = unit_vectors[~in_cluster]
    return encode(np.array(centroids))


def screen_bundle(
    bundle: pa.Table, indexes: Mapping[int, LatticeIndex], threshold: float
) -> pa.Table:
    """Run :func:`screen_tile` on each cell's tile, after a float32 prefilter drops rows with no candidate match."""
    bundle, results = bundle.sort_by("cell").combine_chunks(), [
        SCREENING_SCHEMA.empty_table()
    ]
    cells, blocks, radii = (
        bundle[name].to_numpy() for name in ("cell", "block", "radius")
    )
    sides, (buffer, offsets) = [
        bundle[side][0].as_py() for side in ("left", "right")
    ], to_buffer_and_offsets(bundle["code"])
    for start, end in pairwise([*np.flatnonzero(is_run_start(cells)), len(cells)]):
        if end - start > 1:
            codes = np.frombuffer(
                buffer[offsets[start] : offsets[end]], np.int8
            ).reshape(end - start, -1)
            rows = _find_candidate_rows(
                codes,
                blocks[start:end],
                sides,
                _min_candidate_cosine(threshold, radii[start:end]),
            )
            if len(rows):
                results.append(
                    screen_tile(bundle.take(start + rows), indexes, threshold)
                )
    return pa.concat_tables(results)


def screen_tile(
    tile: pa.Table, indexes: Mapping[int, LatticeIndex], threshold: float
) -> pa.Table:
    """Return ``SCREENING_SCHEMA`` rows for the pairs of balls that this cell owns and that may contain a link.

    By the triangle inequality, the angle between members of two balls differs from that between their codes by at most
    the sum of the radii. Pairs of singleton vectors are always deferred to :func:`verify_tile`.
    """
    balls, weights, radii = (
        tile[name].to_numpy() for name in ("ball", "weight", "radius")
    )
    codes = unpack_vectors(tile["code"], np.int8)
    max_angle = np.arccos(threshold)
    min_cosine = _min_candidate_cosine(threshold, radii)
    guaranteed_links = _LinkAccumulator(balls, weights)
    needs_verification = np.zeros(len(balls), bool)
    results = [SCREENING_SCHEMA.empty_table()]
    for left_rows, right_rows, cosines in _find_similar_pairs(
        tile, codes, min_cosine, indexes[codes.shape[1]]
    ):
        margins = max_angle - angles(cosines)
        error_bounds = radii[left_rows] + radii[right_rows] + ROUNDING_TOLERANCE
        is_candidate = margins >= -error_bounds
        is_singleton_pair = np.minimum(balls[left_rows], balls[right_rows]) >= 0
        is_guaranteed = ~is_singleton_pair & (margins >= error_bounds)
        guaranteed_links.add(left_rows[is_guaranteed], right_rows[is_guaranteed])
        for endpoints in (left_rows, right_rows):
            needs_verification[endpoints[is_candidate & is_singleton_pair]] = True
        is_unresolved = is_candidate & ~is_singleton_pair & ~is_guaranteed
        left_rows = left_rows[is_unresolved]
        right_rows = right_rows[is_unresolved]
        host_rows, probe_rows = np.where(
            weights[left_rows] >= weights[right_rows],
            [left_rows, right_rows],
            [right_rows, left_rows],
        )
        comparisons = {
            "ball": balls[probe_rows],
            "weight": weights[probe_rows],
            "host": balls[host_rows],
            "host_weight": weights[host_rows],
        }
        results.append(pa.table(comparisons))
    results += [
        guaranteed_links.rows(ball=balls),
        tile.select(["ball", "cell", "left", "right", "block"]).filter(
            needs_verification
        ),
    ]
    return pa.concat_tables(results, promote_options="default")


def verify_tile(
    tile: pa.Table, dtype: type, indexes: Mapping[int, LatticeIndex], threshold: float
) -> pa.Table:
    """Return each linked ``node`` with its ``ball``, its ``n_links`` in the tile and its component's ``root`` ball."""
    vectors = unpack_vectors(tile["vector"], dtype)
    balls = tile["ball"].to_numpy()
    index = None if tile["is_hosted"][0].as_py() else indexes[vectors.shape[1]]
    links = _LinkAccumulator(balls, np.ones_like(balls))
    for left_rows, right_rows, _ in _find_similar_pairs(
        tile, vectors, threshold, index
    ):
        links.add(left_rows, right_rows)
    return links.rows(node=tile["node"].to_numpy(), ball=balls)


def _min_candidate_cosine(threshold: float, radii: np.ndarray) -> float:
    """Return a lower bound on the cosine between the codes of any two of these balls that have linked members."""
    return math.cos(
        min(math.acos(threshold) + 2 * float(radii.max()) + ROUNDING_TOLERANCE, math.pi)
    )


def _find_candidate_rows(
    codes: np.ndarray, blocks: np.ndarray, sides: list[int], min_cosine: float
) -> np.ndarray:
    """Return the rows of all pairs that reach ``min_cosine``. Rounding may add a few false positives."""
    unit_vectors = normalise_rows(codes).astype(np.float32)
    has_candidate = np.zeros(len(codes), bool)
    left, right = (np.flatnonzero(blocks == side) for side in sides)
    right_vectors = unit_vectors[right]
    cutoff = min_cosine - (codes.shape[1] + 4) * np.finfo(np.float32).eps
    for start in range(0, len(left), STRIP_ROWS):
        strip = left[start : start + STRIP_ROWS]
        right_offset = start if sides[0] == sides[1] else 0
        is_similar = unit_vectors[strip] @ right_vectors[right_offset:].T >= cutoff
        if sides[0] == sides[1]:
            np.fill_diagonal(is_similar, False)
        has_candidate[strip] |= is_similar.any(axis=1)
        has_candidate[right[right_offset:]] |= is_similar.any(axis=0)
    return np.flatnonzero(has_candidate)


def _find_similar_pairs(
    tile: pa.Table, vectors: np.ndarray, min_cosine: float, index: LatticeIndex | None
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the rows and cosines of pairs that reach ``min_cosine``. Given an index, keep only pairs this cell owns."""
    blocks, (cell, *sides) = tile["block"].to_numpy(), (
        tile[name][0].as_py() for name in ("cell", "left", "right")
    )
    left, right = (np.flatnonzero(blocks == side) for side in sides)
    scaled = rescale_vectors(vectors)
    norms = np.linalg.norm(scaled, axis=1)
    right_vectors = scaled[right]
    ownership = _PairOwnership(vectors, cell, index) if index else None
    for start in range(0, len(left), STRIP_ROWS):
        right_offset = start if sides[0] == sides[1] else 0
        strip = left[start : start + STRIP_ROWS]
        right_rows = right[right_offset:]
        cosines = (
            scaled[strip]
            @ right_vectors[right_offset:].T
            / (norms[strip, None] * norms[right_rows])
        )
        is_similar = (
            np.triu(cosines >= min_cosine, 1)
            if sides[0] == sides[1]
            else cosines >= min_cosine
        )
        rows = np.flatnonzero(is_similar.any(axis=1))
        columns = np.flatnonzero(is_similar.any(axis=0))
        if len(rows):
            is_similar = is_similar[rows][:, columns]
            row_idx, col_idx = np.nonzero(
                is_similar & ownership.of(strip[rows], right_rows[columns])
                if ownership
                else is_similar
            )
            yield strip[rows[row_idx]], right_rows[columns[col_idx]], cosines[
                rows[row_idx], columns[col_idx]
            ]


class _PairOwnership:
    """Assigns each pair to the lowest cell that its vectors share, so that it is counted exactly once."""

    def __init__(self, vectors: np.ndarray, cell: int, index: LatticeIndex):
        self._vectors = vectors
        self._cell = cell
        self._index = index
        self._cells = np.zeros(
            (len(vectors), len(index.tables) * (index.probes + 1)), np.int64
        )
        self._is_known = np.zeros(len(vectors), bool)

    def of(self, left_rows: np.ndarray, right_rows: np.ndarray) -> np.ndarray:
        """Return a boolean matrix of which pairs of these rows this cell owns."""
        left = self._cells_of(left_rows)
        right = self._cells_of(right_rows)
        lower_cells = np.intersect1d(
            distinct(left[left < self._cell]),
            distinct(right.ravel()),
            assume_unique=True,
        )
        return (
            _incidence_matrix(left, lower_cells)
            @ _incidence_matrix(right, lower_cells).T
            == 0
        )

    def _cells_of(self, rows: np.ndarray) -> np.ndarray:
        if len(uncached := rows[~self._is_known[rows]]):
            self._cells[uncached], self._is_known[uncached] = (
                self._index.cells(encode(self._vectors[uncached])),
                True,
            )
        return self._cells[rows]


def _incidence_matrix(cells: np.ndarray, target_cells: np.ndarray) -> np.ndarray:
    rows, positions = np.nonzero(np.isin(cells, target_cells))
    incidence = np.zeros((len(cells), len(target_cells)), np.float32)
    incidence[rows, np.searchsorted(target_cells, cells[rows, positions])] = 1
    return incidence


class _LinkAccumulator:
    """Tracks the weighted link count of each row in a tile, and its connected component using union-find."""

    def __init__(self, balls: np.ndarray, weights: np.ndarray):
        self._balls, self._weights = balls, weights
        self._counts = np.zeros(len(balls), np.int64)
        self._roots = np.arange(len(balls))

    def add(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        """Link pairs of rows and merge their components."""
        np.add.at(self._counts, left_rows, self._weights[right_rows])
        np.add.at(self._counts, right_rows, self._weights[left_rows])
        while (needs_merge := self._roots[left_rows] != self._roots[right_rows]).any():
            left_rows = self._roots[left_rows[needs_merge]]
            right_rows = self._roots[right_rows[needs_merge]]
            np.minimum.at(
                self._roots,
                np.maximum(left_rows, right_rows),
                np.minimum(left_rows, right_rows),
            )
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents

    def rows(self, **id_columns: np.ndarray) -> pa.Table:
        """Return the linked rows with the given ID columns, their ``root`` and their ``n_links``."""
        return pa.table(
            {**id_columns, "root": self._balls[self._roots], "n_links": self._counts}
        ).filter(self._counts > 0)
