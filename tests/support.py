"""Table comparison helpers and brute-force reference implementations."""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

NAN = float("nan")
FIRST_DAY = dt.date(2018, 1, 1)


def day(offset: int) -> dt.date:
    return FIRST_DAY + dt.timedelta(days=offset)


def timestamp_at_minute(offset: float) -> dt.datetime:
    """Return the timestamp `offset` minutes after 2024-03-10 01:30, half an hour before DST starts in New York."""
    return dt.datetime(2024, 3, 10, 1, 30) + dt.timedelta(minutes=offset)


def collect_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    pandas_df = df.toArrow().to_pandas()
    return (
        pandas_df.sort_values(list(sort_columns), ignore_index=True)
        if sort_columns
        else pandas_df
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def get_bytes_read(spark: SparkSession) -> int:
    """Return the total bytes read from files so far by this local-mode session."""
    return (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
        .get("file")
        .getLong("bytesRead")
    )


def read(folder: str | Path, name: str) -> pa.Table:
    return pq.read_table(Path(folder) / f"{name}.parquet")


def run_sql(folder: str | Path, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement against a folder of Parquet tables."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def export_csv(table: pa.Table, path: Path) -> str:
    """Write the table with Python's csv module to simulate an export from an external system."""
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, table.column_names, lineterminator="\n")
        writer.writeheader()
        writer.writerows(
            {name: None if value != value else value for name, value in row.items()}
            for row in table.to_pylist()
        )
    return str(path)


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within a tolerance."""
    assert actual.columns == expected.column_names
    actual_rows, expected_rows = (
        sorted(table.to_pylist(), key=_sort_key)
        for table in (actual.toArrow(), expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            list(actual_row.values()), list(expected_row.values())
        ), f"{actual_row} != {expected_row}"


def _sort_key(row: dict) -> tuple:
    exact_values = [
        str(value) for value in row.values() if not isinstance(value, (float, list))
    ]
    return exact_values, [
        f"{value:.9g}" for value in row.values() if isinstance(value, float)
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def roc_area(labels, scores) -> float:
    """Compute ROC AUC as the fraction of correctly ranked (positive, negative) pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )


def numeric_gradient(loss, weights: np.ndarray, step: float = 1e-6) -> np.ndarray:
    return np.array(
        [
            (loss(weights + delta) - loss(weights - delta)) / (2 * step)
            for delta in step * np.eye(len(weights))
        ]
    )
