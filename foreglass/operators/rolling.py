"""Trailing-window statistics over consecutively indexed rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    sequence,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from foreglass.functions.columns import quoted
from foreglass.operators.arrays import from_matrix, to_matrix

ROLLING_WINDOW = 60
CHUNK_ROWS = 4096
MARGIN_COLUMNS = ("_rows_before", "_rows_after")


def rolling_feature_names(
    column: str, window: int = ROLLING_WINDOW
) -> tuple[str, str, str]:
    """Return the names of a column's rolling mean, rolling standard deviation and first difference."""
    return f"{column}_rmean{window}", f"{column}_rstd{window}", f"{column}_diff"


def rolling_features(
    df: DataFrame,
    keys: Sequence[str],
    index_col: str,
    columns: Sequence[str],
    window: int = ROLLING_WINDOW,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Add each column's mean and sample standard deviation over the last ``window`` rows, and its first difference.

    ``index_col`` must be a consecutive zero-based index within each key. Nulls in a window are skipped, and a null
    value gets null features. The standard deviation of a single value, or of equal values, is exactly 0, as is the
    difference when there is no previous value.

    To avoid skew, rows are split into fixed-size chunks that each overlap the end of the previous chunk, so task size
    does not depend on key size. The sums run in NumPy because a sliding SQL frame is recomputed for every row and is
    many times slower at this width.
    """
    chunk_rows = max(chunk_rows, window)
    first_chunk = expr(f"{quoted(index_col)} div {chunk_rows}")
    last_chunk = expr(f"({quoted(index_col)} + {window - 1}) div {chunk_rows}")
    feature_cols = [
        name for column in columns for name in rolling_feature_names(column, window)
    ]
    schema = StructType(
        df.schema.fields + [StructField(name, DoubleType()) for name in feature_cols]
    ).toNullable()
    input_cols = df.columns

    def add_features(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by(index_col)
        n_overlap = int(
            np.searchsorted(
                chunk[index_col].to_numpy(), chunk["_chunk"][0].as_py() * chunk_rows
            )
        )
        features = [
            pa.array(feature, from_pandas=True)
            for column in columns
            for feature in _trailing_window_stats(
                chunk[column].to_numpy().astype(np.float64), window
            )
        ]
        return pa.table(
            [*chunk.select(input_cols).columns, *features],
            names=input_cols + feature_cols,
        ).slice(n_overlap)

    chunked_df = df.withColumn("_chunk", explode(sequence(first_chunk, last_chunk)))
    return chunked_df.groupBy(*keys, "_chunk").applyInArrow(add_features, schema)


def rolling_features_within_partitions(
    blocks_df: DataFrame,
    keys: Sequence[str],
    index_col: str,
    columns: Sequence[str],
    window: int = ROLLING_WINDOW,
) -> DataFrame:
    """Compute :func:`rolling_features` directly on sorted ``OrderedRows`` output that includes ``MARGIN_COLUMNS``.

    Each partition is processed in its existing order, and only the columns needed for the features are sent to Python.
    The first rows of a block depend on the end of the previous block, so only rows near block boundaries are shuffled.
    ``blocks_df`` is read twice.
    """
    rows_before, rows_after = map(col, MARGIN_COLUMNS)
    needs_previous_block = coalesce(
        rows_before < least(col(index_col), lit(window - 1)), lit(False)
    )
    feature_cols = [
        name for column in columns for name in rolling_feature_names(column, window)
    ]

    @arrow_udf("array<double>")
    def compute_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        overlap = np.zeros((0, len(columns) + 2))
        for batch in batches:
            rows = np.vstack([overlap, to_matrix(batch)])
            yield from_matrix(_compute_rolling_features(rows, len(overlap), window))
            overlap = rows[-window:]

    inputs = array(
        col(index_col), coalesce(rows_before, col(index_col)), *map(quoted, columns)
    ).cast("array<double>")
    # The UDF keeps state across rows, so mark it nondeterministic to prevent filter pushdown.
    features_df = blocks_df.withColumn(
        "_rolled", compute_features.asNondeterministic()(inputs)
    ).where(~needs_previous_block)
    interior_df = features_df.selectExpr(
        "*",
        *[
            f"nanvl(_rolled[{i}], NULL) AS {quoted(name)}"
            for i, name in enumerate(feature_cols)
        ],
    )
    boundary_df = rolling_features(
        blocks_df.where(least(rows_before, rows_after) < window - 1),
        keys,
        index_col,
        columns,
        window,
    )
    return (
        interior_df.drop("_rolled")
        .unionByName(boundary_df.where(needs_previous_block))
        .drop(*MARGIN_COLUMNS)
    )


def _compute_rolling_features(
    rows: np.ndarray, n_overlap: int, window: int
) -> np.ndarray:
    """Compute features for all but the first ``n_overlap`` rows. Each row is (index, position in block, values...)."""
    indices = rows[:, 0]
    lookbacks = np.minimum(rows[:, 1], window - 1).astype(int)
    positions = np.arange(n_overlap, len(rows))
    if (positions < lookbacks[positions]).any() or (
        indices[positions - lookbacks[positions]] != (indices - lookbacks)[positions]
    ).any():
        raise ValueError("The rows of a block are not in order in one partition")
    features = [
        feature
        for values in rows[:, 2:].T
        for feature in _trailing_window_stats(values, window, lookbacks)
    ]
    return np.reshape(features, (-1, len(rows))).T[n_overlap:]


def _trailing_window_stats(
    values: np.ndarray, window: int, lookbacks: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return each row's rolling mean, rolling standard deviation and first difference.

    If given, ``lookbacks`` limits the number of preceding rows used for each row. Each window is centred on the current
    row's value before summing, which preserves precision for small deviations in large readings.
    """
    padded = np.concatenate([np.full(window - 1, np.nan), values])
    centred = sliding_window_view(padded, window) - values[:, None]
    diff = np.diff(values, prepend=np.nan)
    if lookbacks is not None:
        truncated = np.flatnonzero(lookbacks < window - 1)
        centred[truncated] = np.where(
            np.arange(window)[::-1] > lookbacks[truncated, None],
            np.nan,
            centred[truncated],
        )
        diff[lookbacks == 0] = np.nan
    is_missing = np.isnan(centred)
    centred[is_missing] = 0.0
    count = np.maximum(window - is_missing.sum(axis=1), 1)
    total = centred.sum(axis=1)
    sum_of_squares = np.einsum("ij,ij->i", centred, centred) - total * total / count
    stddev = np.sqrt(np.maximum(sum_of_squares, 0.0) / np.maximum(count - 1, 1))
    diff[np.isnan(diff)] = 0.0
    nan_if_missing = np.where(np.isnan(values), np.nan, 0.0)
    return values + total / count, stddev + nan_if_missing, diff + nan_if_missing
