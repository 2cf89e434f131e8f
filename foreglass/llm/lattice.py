"""Locality-sensitive hashing (LSH) of vector directions using the E8 lattice.

Each vector is first quantised to a *code* of one byte per component. Each hash table projects the code onto a few
blocks of eight random directions and decodes every block to its nearest lattice point (Conway and Sloane, 1982). Those
points identify the code's Voronoi cell. Multi-probe lookup adds the neighbouring cells across the closest facets.

Projections use exact integer sums, so a code hashes to the same cells on any machine.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np

from foreglass.operators.arrays import normalise_rows

# The 240 shortest lattice vectors. Each is normal to one facet of a Voronoi cell.
ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if np.count_nonzero(root) == 2]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)

# Centre projections on a deep hole so they are evenly distributed over the 16 cells that meet there.
DEEP_HOLE = np.array([1.0, 0, 0, 0, 0, 0, 0, 0])
CELLS_PER_BLOCK = 16

# Standard deviation of a projection, in lattice units.
SPREAD = 0.2

DIRECTION_STEPS, POSITION_STEPS = 2**12, 2**20
TRIAL_PAIRS = 4096
TRIAL_VALUES = 1 << 23


def encode(vectors: np.ndarray) -> np.ndarray:
    """Quantise vectors to int8 codes. The vectors must be finite and non-zero."""
    return np.rint(vectors / np.abs(vectors).max(axis=1, keepdims=True) * 127).astype(
        np.int8
    )


def nearest_points(positions: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each 8-D row: the closer of the best integer and half-integer candidates."""
    integer = _nearest_with_even_sum(positions)
    half_integer = _nearest_with_even_sum(positions - 0.5) + 0.5
    use_integer = ((positions - integer) ** 2).sum(axis=1) <= (
        (positions - half_integer) ** 2
    ).sum(axis=1)
    return np.where(use_integer[:, None], integer, half_integer)


def _nearest_with_even_sum(positions: np.ndarray) -> np.ndarray:
    points = np.rint(positions)
    residuals = positions - points
    odd_rows = np.flatnonzero(points.sum(axis=1) % 2)
    max_error_dims = np.abs(residuals[odd_rows]).argmax(axis=1)
    points[odd_rows, max_error_dims] += np.where(
        residuals[odd_rows, max_error_dims] < 0, -1, 1
    )
    return points


@dataclass(frozen=True)
class LatticeTable:
    """An LSH table: a random projection and the multipliers that hash its lattice points to a cell ID."""

    directions: np.ndarray
    multipliers: np.ndarray

    @classmethod
    def draw(cls, n_dims: int, n_blocks: int, rng: np.random.Generator) -> LatticeTable:
        """Generate a random table whose directions are orthogonal as far as ``n_dims`` allows."""
        width = 8 * n_blocks
        basis = np.linalg.qr(rng.normal(size=(max(n_dims, width), width)))[0]
        directions = np.rint(
            basis[:n_dims] * np.sqrt(len(basis)) * SPREAD * DIRECTION_STEPS
        ).astype(np.int16)
        return cls(directions, rng.integers(0, 2**63, width))

    def cells(self, codes: np.ndarray, n_probes: int = 0) -> np.ndarray:
        """Return each code's cell ID, followed by the IDs of its ``n_probes`` nearest neighbouring cells."""
        codes, rows = codes.astype(np.float64), np.arange(len(codes))
        projections = (
            codes
            @ self.directions
            / (np.linalg.norm(codes, axis=1, keepdims=True) * DIRECTION_STEPS)
        )
        positions = (
            np.rint(projections * POSITION_STEPS).reshape(-1, 8) / POSITION_STEPS
            + DEEP_HOLE
        )
        points = nearest_points(positions)
        cell_ids = [
            (2 * points).astype(np.int64).reshape(len(codes), -1) @ self.multipliers
        ]
        if n_probes:
            hash_deltas = (
                self.multipliers.reshape(-1, 8) @ (2 * ROOTS).astype(np.int64).T
            ).ravel()
            facet_scores = ((positions - points) @ ROOTS.T).reshape(len(codes), -1)
            for _ in range(n_probes):
                nearest_facets = facet_scores.argmax(axis=1)
                facet_scores[rows, nearest_facets] = -np.inf
                cell_ids.append(cell_ids[0] + hash_deltas[nearest_facets])
        return np.column_stack(cell_ids)


@dataclass(frozen=True)
class LatticeIndex:
    """An LSH index for vectors of a fixed dimension. Codes that hash to or probe the same cell are candidate pairs."""

    tables: tuple[LatticeTable, ...]
    probes: int
    fine: LatticeTable
    """A finer table with two extra blocks, in which only near-duplicates produce large cells."""

    @classmethod
    def for_recall(
        cls,
        n_dims: int,
        n_blocks: int,
        n_probes: int,
        cosine: float,
        recall: float,
        seed: int,
    ) -> LatticeIndex:
        """Build an index, adding tables until it reaches ``recall`` on random pairs with similarity ``cosine``."""
        rng = np.random.default_rng([seed, n_dims])
        shape = min(TRIAL_PAIRS, TRIAL_VALUES // n_dims + 1), n_dims
        anchors = normalise_rows(rng.normal(size=shape))
        noise = rng.normal(size=shape)
        orthogonal = normalise_rows(
            noise - anchors * (noise * anchors).sum(axis=1, keepdims=True)
        )
        pairs = encode(anchors), encode(
            cosine * anchors + np.sqrt(1 - cosine**2) * orthogonal
        )
        tables, found = [], np.zeros(len(anchors), bool)
        while found.mean() < recall:
            tables.append(LatticeTable.draw(n_dims, n_blocks, rng))
            left, right = (tables[-1].cells(codes[~found], n_probes) for codes in pairs)
            found[~found] = (left[:, :, None] == right[:, None, :]).any(axis=(1, 2))
        return cls(
            tuple(tables), n_probes, LatticeTable.draw(n_dims, n_blocks + 2, rng)
        )

    def cells(self, codes: np.ndarray) -> np.ndarray:
        """Return each code's cell IDs across all tables, including probed cells."""
        return np.hstack([table.cells(codes, self.probes) for table in self.tables])
