"""k-means in integer arithmetic, with heap-ordered bounds (Hamerly and Drake, 2015).

A vector's *gap* is its distance to the second-nearest centroid minus its distance to the nearest. A centroid update
shrinks the gap by at most the shift of the assigned centroid plus the largest shift of any other. This drift bound is
the same for a whole cluster, so each cluster keeps its vectors in a heap ordered by gap. Only vectors whose gap has
been used up by drift are popped and compared with all centroids, and only reassigned vectors update the cluster sums.
The result is identical to that of Lloyd's algorithm.

Vectors are never shuffled, and the driver holds only the centroids and cluster sums.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    asc_nulls_last,
    col,
    concat,
    floor,
    forall,
    greatest,
    least,
    lit,
    sha2,
    transform,
)

from foreglass.llm.gap_heaps import GapHeaps, lookup_by_cluster
from foreglass.operators.arrays import to_matrix
from foreglass.runtime import scratch_tables, materialise_as_parquet

# Squared distances between vectors of at most this norm fit in a long.
MAX_VECTOR_NORM = 1_500_000_000

# Gaps and drifts are fixed-point values in units of 1 / DISTANCE_SCALE, rounded conservatively.
DISTANCE_SCALE = 1024

MAX_DISTANCES_PER_BATCH = 1 << 20
UNASSIGNED = -1
ASSIGNMENT_SCHEMA = (
    "vec_id long, point array<int>, n_scans int, previous int, cluster int, gap long"
)


@dataclass(frozen=True)
class Clustering:
    """The final centroids, one per row, and each vector's cluster assignment."""

    centroids: np.ndarray
    members: DataFrame
    """``vec_id``, ``cluster``, squared ``distance`` to its centroid, and ``n_scans`` (count of full centroid scans)."""

    def with_inertia(self) -> DataFrame:
        """Return the members with per-cluster and total inertia columns. Sums that overflow a long are null."""
        totals = dict(
            self.members.groupBy("cluster")
            .agg(F.sum(col("distance").cast("decimal(28)")))
            .collect()
        )
        sums = [int(totals.get(cluster, 0)) for cluster in range(len(self.centroids))]
        *per_cluster, overall = [
            total if total < 2**63 else None for total in (*sums, sum(sums))
        ]
        columns = {
            "cluster_inertia": lookup_by_cluster(np.array(per_cluster, object)),
            "inertia": lit(overall).cast("long"),
        }
        return self.members.withColumns(columns)


@dataclass(frozen=True)
class HeapKMeans:
    """Clusters a DataFrame of ``vec_id`` and ``embedding``, after quantising each component x to ``floor(scale * x)``.

    Vectors are dropped if they are null, do not have ``dimensions`` components, or contain a null or non-finite value.
    The initial centroids are the first ``k`` valid vectors ordered by the SHA-256 of ``seed:vec_id``, or all of them
    if there are fewer. Null ids sort last, and vector components break ties on id. Rows are not deduplicated.

    Each of the ``rounds`` iterations assigns every vector to its nearest centroid (the lowest index on ties), then
    updates each non-empty cluster's centroid to the floor of its mean. A final assignment follows the last update.
    Input with no valid vectors yields no centroids and no members. Other columns are not read. A vector whose norm
    exceeds 1.5 billion after scaling fails the job, because its squared distances could overflow a long.
    """

    k: int = 16
    rounds: int = 3
    dimensions: int = 64
    scale: int = 64
    seed: int = 1

    def fit(self, vectors: DataFrame) -> Clustering:
        """Run up to ``rounds`` iterations, stopping early if no centroid changes. ``vectors`` is read twice."""
        points = self._points(vectors)
        centroids = self._first_centroids(points)
        totals = np.zeros((len(centroids), self.dimensions + 1), object)
        with scratch_tables(vectors.sparkSession, "cluster-heaps") as materialise:
            heaps = GapHeaps(len(centroids), materialise)
            unassigned_df = points.withColumns(
                {"cluster": lit(UNASSIGNED), "n_scans": lit(0)}
            )
            assigned_df = heaps.push(_assign_clusters(unassigned_df, centroids))
            for _ in range(self.rounds):
                totals += _compute_cluster_deltas(assigned_df, totals.shape)
                new_centroids = _update_centroids(totals, centroids)
                if np.array_equal(new_centroids, centroids):
                    break
                assigned_df = heaps.push(
                    _assign_clusters(
                        heaps.pop_expired(
                            compute_drift_bounds(centroids, new_centroids)
                        ),
                        new_centroids,
                    )
                )
                centroids = new_centroids
            return Clustering(
                centroids,
                materialise_as_parquet(
                    _with_distances(heaps.rows(), centroids), "cluster-members"
                ),
            )

    def _points(self, vectors: DataFrame) -> DataFrame:
        values = col("embedding").cast("array<double>")
        is_finite = forall(values, lambda value: F.abs(value) < float("inf"))
        limit = lit(MAX_VECTOR_NORM + 1)
        point = transform(
            values,
            lambda value: greatest(least(floor(value * self.scale), limit), -limit),
        )
        valid_df = vectors.filter(
            (array_size("embedding") == self.dimensions) & is_finite
        )
        return valid_df.select(
            col("vec_id").cast("long").alias("vec_id"),
            point.cast("array<int>").alias("point"),
        )

    def _first_centroids(self, points: DataFrame) -> np.ndarray:
        sort_key = sha2(concat(lit(f"{self.seed}:"), col("vec_id").cast("string")), 256)
        sample_df = (
            points.withColumn("draw", sort_key)
            .orderBy(asc_nulls_last("draw"), "point")
            .limit(self.k)
        )
        return np.array(
            [row["point"] for row in sample_df.collect()], np.int64
        ).reshape(-1, self.dimensions)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute the exact squared distance from every point to every centroid."""
    max_norm = max(
        np.linalg.norm(matrix, axis=1).max() for matrix in (points, centroids)
    )
    if max_norm > MAX_VECTOR_NORM:
        raise ValueError(
            f"A scaled vector is longer than {MAX_VECTOR_NORM}, so its distances do not fit a long"
        )
    # Floating-point matrix multiplication is much faster, and is exact as long as no sum reaches 2 ** 53.
    dtype = np.float64 if max_norm < 2**26 else np.int64
    dot_products = (points.astype(dtype) @ centroids.astype(dtype).T).astype(np.int64)
    return (
        _squared_norms(points)[:, None] + _squared_norms(centroids) - 2 * dot_products
    )


def nearest_and_gaps(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid and the cluster drift up to which that assignment is guaranteed to hold."""
    distances = squared_distances(points, centroids)
    row_indices = np.arange(len(points))
    nearest = distances.argmin(axis=1)
    upper_bounds = _distance_upper_bounds(distances[row_indices, nearest])
    distances[row_indices, nearest] = np.iinfo(np.int64).max
    lower_bounds = (
        np.floor(DISTANCE_SCALE * np.sqrt(distances.min(axis=1))).astype(np.int64) - 1
    )
    return nearest, np.maximum(lower_bounds - upper_bounds, 0)


def compute_drift_bounds(
    old_centroids: np.ndarray, new_centroids: np.ndarray
) -> np.ndarray:
    """Return the maximum gap decrease per cluster: its centroid's shift plus the largest shift of any other."""
    squared_shifts = _squared_norms(new_centroids - old_centroids)
    shifts = np.where(squared_shifts > 0, _distance_upper_bounds(squared_shifts), 0)
    second_largest, largest = np.sort(np.append(shifts, 0))[-2:]
    return shifts + np.where(shifts == largest, second_largest, largest)


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix, dtype=np.int64)


def _distance_upper_bounds(sq_distances: np.ndarray) -> np.ndarray:
    return np.ceil(DISTANCE_SCALE * np.sqrt(sq_distances)).astype(np.int64) + 1


def _update_centroids(totals: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    sums, counts = totals[:, :-1], totals[:, -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids).astype(
        np.int64
    )


def _split_batches(
    batches: Iterable[pa.RecordBatch], n_clusters: int
) -> Iterator[pa.RecordBatch]:
    n_rows = MAX_DISTANCES_PER_BATCH // (n_clusters + 1) + 1
    return (
        batch.slice(start, n_rows)
        for batch in batches
        for start in range(0, batch.num_rows, n_rows)
    )


def _assign_clusters(df: DataFrame, centroids: np.ndarray) -> DataFrame:
    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, len(centroids)):
            nearest, gaps = nearest_and_gaps(to_matrix(batch["point"]), centroids)
            yield batch.append_column(
                "cluster", pa.array(nearest, pa.int32())
            ).append_column("gap", pa.array(gaps))

    return df.selectExpr(
        "vec_id", "point", "n_scans + 1 AS n_scans", "cluster AS previous"
    ).mapInArrow(assign_partition, ASSIGNMENT_SCHEMA)


def _compute_cluster_deltas(
    assigned_df: DataFrame, shape: tuple[int, int]
) -> np.ndarray:
    """Compute the deltas that reassigned vectors contribute to each cluster's sums and count (the last column)."""

    def compute_partition_deltas(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # UNASSIGNED (-1) indexes the extra last row, which is discarded.
        deltas = np.zeros((shape[0] + 1) * shape[1], np.int64)
        for batch in _split_batches(batches, shape[0]):
            contributions = np.column_stack(
                [to_matrix(batch["point"]), np.ones(batch.num_rows, np.int64)]
            ).ravel()
            for cluster_col, sign in (("cluster", 1), ("previous", -1)):
                indices = batch[cluster_col].to_numpy().astype(np.int64)[
                    :, None
                ] * shape[1] + np.arange(shape[1])
                np.add.at(deltas, indices.ravel(), sign * contributions)
        indices = np.flatnonzero(deltas[: -shape[1]])
        yield pa.record_batch({"place": indices, "change": deltas[indices]})

    reassigned_df = assigned_df.filter("cluster != previous").select(
        "point", "cluster", "previous"
    )
    partials_df = reassigned_df.mapInArrow(
        compute_partition_deltas, "place long, change long"
    )
    summed = (
        partials_df.groupBy("place")
        .agg(F.sum(col("change").cast("decimal(28)")).alias("change"))
        .toArrow()
    )
    deltas = np.zeros(shape, object)
    deltas.ravel()[summed["place"].to_numpy()] = list(
        map(int, summed["change"].to_pylist())
    )
    return deltas


def _with_distances(df: DataFrame, centroids: np.ndarray) -> DataFrame:
    @arrow_udf("long")
    def squared_distance_udf(points: pa.Array, clusters: pa.Array) -> pa.Array:
        return pa.array(
            _squared_norms(to_matrix(points) - centroids[clusters.to_numpy()])
        )

    return df.select(
        "vec_id",
        "cluster",
        squared_distance_udf("point", "cluster").alias("distance"),
        "n_scans",
    )
