"""Vectorised conversion of array columns between Arrow batches and NumPy matrices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix."""
    return (
        pc.list_flatten(arrays).to_numpy(zero_copy_only=False).reshape(len(arrays), -1)
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a column with one array per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        pa.array(np.arange(n_rows + 1) * n_cols, pa.int32()), pa.array(matrix.ravel())
    )


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix.astype(np.float64, copy=False), axis=1, keepdims=True)
    return matrix / np.where(norms == 0, 1.0, norms)


def sum_over_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum the short vectors that ``batch_fn`` computes for each batch. The result is empty if there are no rows.

    Each task computes a partial sum and Spark aggregates them, so only the total is collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(batch_fn(batch) for batch in batches if batch.num_rows)
        if isinstance(partial_sum, np.ndarray):
            yield pa.record_batch(
                {"place": np.arange(len(partial_sum)), "amount": partial_sum}
            )

    totals_df = (
        df.mapInArrow(sum_partition, "place bigint, amount double")
        .groupBy("place")
        .agg(F.sum("amount"))
    )
    return totals_df.toArrow().sort_by("place").column(1).to_numpy()
