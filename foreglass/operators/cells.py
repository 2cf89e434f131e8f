"""Partition dense vectors into k-means cells by cosine similarity, and compute per-cell bounds to prune searches."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, arrow_udf, col, count, lit, row_number

from foreglass.operators.arrays import to_matrix, normalise_rows
from foreglass.operators.splits import SEED
from foreglass.runtime import materialise

CELL = "cell"
MAX_CELLS = 16_384
TRAINING_ROWS_PER_CELL = 64
CLUSTERING_PASSES = 5
ROWS_PER_MATMUL = 512

# Large enough to cover rounding error in a similarity, or a tie at the ninth decimal place.
BOUND_TOLERANCE = 1e-6


def drop_excess_duplicates(corpus: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` lowest IDs per distinct vector, since further duplicates cannot be in any query's top ``k``."""
    ranked = corpus.withColumn(
        "copy_no", row_number().over(Window.partitionBy("vector").orderBy("id"))
    )
    return materialise(ranked.filter(col("copy_no") <= k).select("id", "vector"))


def fit_centroids(corpus: DataFrame, max_cells: int = MAX_CELLS) -> np.ndarray:
    """Fit about sqrt(corpus size) k-means centroids on a sample, up to ``max_cells``."""
    n_rows, n_dims = corpus.agg(count("*"), F.max(array_size("vector"))).first()
    n_cells = min(math.isqrt(n_rows), max_cells, MAX_CELLS)
    if n_cells < 2:
        return np.zeros((1, n_dims or 1))
    sample = corpus.sample(
        min(TRAINING_ROWS_PER_CELL * n_cells / n_rows, 1.0), seed=SEED
    )
    vectors = sample.select(array_to_vector("vector").alias("vector"))
    kmeans = KMeans(k=n_cells, initMode="random", maxIter=CLUSTERING_PASSES, seed=SEED)
    model = kmeans.fit(
        Normalizer(inputCol="vector", outputCol="features").transform(vectors)
    )
    return normalise_rows(np.array(model.clusterCenters()))


def explode_to_cells(
    df: DataFrame, selector: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
) -> DataFrame:
    """Emit each row once per selected cell. ``selector`` maps a small batch to (row indices, cell IDs)."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_MATMUL):
                chunk = batch.slice(start, ROWS_PER_MATMUL)
                row_indices, cell_ids = selector(chunk)
                for offset in range(0, len(row_indices), batch.num_rows):
                    span = slice(offset, offset + batch.num_rows)
                    yield chunk.take(row_indices[span]).append_column(
                        CELL, pa.array(cell_ids[span], pa.int32())
                    )

    return df.mapInArrow(explode_batches, df.withColumn(CELL, lit(0)).schema)


@dataclass(frozen=True)
class CellBounds:
    """Per-cell statistics used for pruning. The last cell has no centroid and holds the zero vectors."""

    centres: np.ndarray
    radii: np.ndarray
    """The maximum angle between each centroid and any vector in its cell."""
    sizes: np.ndarray
    least_ids: np.ndarray

    @classmethod
    def divide(cls, corpus: DataFrame, max_cells: int) -> tuple[DataFrame, CellBounds]:
        """Assign each row to the ``cell`` of its nearest centroid, and return the rows and the cell bounds."""
        centroids = fit_centroids(corpus, max_cells)
        centroids[~centroids.any(axis=1), 0] = 1
        centroids = np.vstack([centroids, np.zeros_like(centroids[0])])

        @arrow_udf(f"{CELL} int, angle double")
        def assign_cell(vectors: pa.Array) -> pa.Array:
            unit_vectors = normalise_rows(to_matrix(vectors))
            chunks = np.split(
                unit_vectors, range(ROWS_PER_MATMUL, len(unit_vectors), ROWS_PER_MATMUL)
            )
            cell_ids = np.concatenate(
                [(chunk @ centroids[:-1].T).argmax(axis=1) for chunk in chunks]
            )
            cell_ids[~unit_vectors.any(axis=1)] = len(centroids) - 1
            angles = np.arccos(
                np.clip((unit_vectors * centroids[cell_ids]).sum(axis=1), -1, 1)
            )
            return pa.StructArray.from_arrays(
                [cell_ids.astype(np.int32), angles], [CELL, "angle"]
            )

        assigned = materialise(
            corpus.withColumn("place", assign_cell("vector")).select(
                "id", "vector", "place.*"
            )
        )
        radii, (sizes, min_ids) = np.zeros(len(centroids)), np.zeros(
            (2, len(centroids)), np.int64
        )
        for cell_id, *stats in (
            assigned.groupBy(CELL)
            .agg(F.max("angle"), count("*"), F.min("id"))
            .collect()
        ):
            radii[cell_id], sizes[cell_id], min_ids[cell_id] = stats
        return assigned.drop("angle"), cls(centroids, radii, sizes, min_ids)

    def homes(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return each query's nearest cell with at least ``k`` vectors, or cell 0 if none is large enough."""
        return np.where(
            self.sizes >= k, normalise_rows(queries) @ self.centres.T, -np.inf
        ).argmax(axis=1)

    def ceilings(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on cosine similarity for each query and cell.

        A cell is bounded by its radius and by the bisecting hyperplane between its centroid and the query's nearest.
        """
        similarities = normalise_rows(queries) @ self.centres.T
        nearest = similarities[:, :-1].argmax(axis=1)
        angle_beyond_radius = np.arccos(np.clip(similarities, -1, 1)) - self.radii
        margins = (
            np.take_along_axis(similarities, nearest[:, None], axis=1) - similarities
        )
        centroid_distances = (
            np.sqrt(np.maximum(2 - 2 * self.centres[nearest] @ self.centres.T, 0))
            + BOUND_TOLERANCE
        )
        upper_bounds = np.cos(
            np.maximum(
                angle_beyond_radius,
                np.arcsin(np.clip(margins / centroid_distances, 0, 1)),
            )
        )
        upper_bounds[:, -1] = 0
        return upper_bounds + BOUND_TOLERANCE

    def promising(
        self, queries: np.ndarray, lower_bounds: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a query-by-cell mask of candidate cells, given a lower bound on each query's top-k similarities."""
        is_candidate = self.ceilings(queries) >= lower_bounds[:, None]
        # A zero query is equally similar to every vector, and ties are broken by lowest ID.
        non_empty_cells = np.flatnonzero(self.sizes)
        lowest_id_cells = non_empty_cells[
            np.argsort(self.least_ids[non_empty_cells])[:k]
        ]
        is_candidate[~queries.any(axis=1)] = np.isin(
            np.arange(len(self.sizes)), lowest_id_cells
        )
        return is_candidate & (self.sizes > 0)
